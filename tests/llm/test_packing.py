"""Packing: exact round trips, gapless sequences, and a number of sequences close to the least."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

tokenizers = pytest.importorskip("tokenizers")

from vulnsheet.llm.packing import fullest, pack, plan_sequences, sequences, token_pieces

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def test_fullest_combination_is_the_best_of_all():
    random.seed(1)
    for _ in range(100):
        left = {random.randint(1, 30): random.randint(1, 3) for _ in range(random.randint(0, 6))}
        room = random.randint(0, 60)
        chosen = fullest(left, room)
        items = [x for x, n in left.items() for _ in range(n)]
        sums = {0}
        for x in items:
            sums |= {s + x for s in sums}
        assert sum(x * n for x, n in chosen.items()) == max(s for s in sums if s <= room)
        assert all(0 < n <= left[x] for x, n in chosen.items())


def least_bins(items: list[int], capacity: int) -> int:
    """Smallest number of bins, by trying all ways to place the items."""
    best = len(items)

    def place(k: int, bins: list[int]) -> None:
        nonlocal best
        if len(bins) >= best:
            return
        if k == len(items):
            best = len(bins)
            return
        for i in range(len(bins)):
            if bins[i] + items[k] <= capacity and bins[i] not in bins[:i]:
                place(k + 1, [*bins[:i], bins[i] + items[k], *bins[i + 1:]])
        place(k + 1, [*bins, items[k]])

    place(0, [])
    return best


def test_plan_uses_every_piece_and_few_sequences():
    random.seed(2)
    more = 0
    for _ in range(60):
        items = sorted((random.randint(1, 20) for _ in range(random.randint(1, 9))), reverse=True)
        plan = plan_sequences(Counter(items), 20)
        used = Counter()
        for times, chosen in plan:
            assert sum(x * n for x, n in chosen.items()) <= 20
            used.update({x: n * times for x, n in chosen.items()})
        assert used == Counter(items)
        more += sum(times for times, _ in plan) - least_bins(items, 20)
    assert more <= 2
    counts = {x: random.randint(0, 10**9) for x in range(1, 2049)}
    plan = plan_sequences(counts)
    tokens = sum(x * n for x, n in counts.items())
    assert len(plan) < 20_000 and sum(times for times, _ in plan) < 1.2 * tokens / 2048
    assert plan_sequences({}) == []


def test_rows_keep_their_columns_and_fill_sequences(spark):
    random.seed(4)
    rows = [(k, random.choice([1, 5, 5, 5, 9, 10]), "x", -1) for k in range(500)] + [(7, 5, None, None)] * 3
    packed = pack(spark.createDataFrame(rows, "id long, length int, share string, offset long").repartition(5), 10)
    assert packed.columns == ["id", "length", "share", "sequence_id", "offset"]
    found = packed.collect()
    assert Counter(r[:3] for r in rows) == Counter(tuple(r)[:3] for r in found)
    inside = defaultdict(list)
    for r in found:
        inside[r.sequence_id].append((r.offset, r.length))
    for places in inside.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 10
    assert pack(spark.createDataFrame([], "length long")).count() == 0
    with pytest.raises(Exception, match="capacity 10"):
        pack(spark.createDataFrame([(11,)], "length long"), 10).count()


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")
def test_packed_sequences_hold_the_texts_tokens(spark):
    # Made up for the test: special tokens as text, odd white space, texts longer than a sequence.
    texts = [None, "", "a", "one two  three", " x<|endoftext|> y ", "naïve\n\n café 漢字", "word " * 300, "tick tock\t" * 90, " " * 50_000 + "x", "a"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, piece int").repartition(3)
    file = f"{FOLDER}/byte_bpe_50k.json"
    pieces = token_pieces(docs, file, 64)
    packed = pack(pieces, 64)
    model = tokenizers.Tokenizer.from_file(file)
    expected = [[*model.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    found = defaultdict(list)
    for r in packed.collect():
        found[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for doc_id, ids in enumerate(expected):
        assert [p for p, _, _ in sorted(found[doc_id])] == list(range(-(-len(ids) // 64)))
        assert sum((x for _, _, x in sorted(found[doc_id])), []) == ids
        assert all(len(x) == 64 for _, _, x in sorted(found[doc_id])[1:])
        assert all(ids[start:start + len(x)] == x for _, start, x in found[doc_id])
    whole = sequences(packed).collect()
    assert sum(len(r.ids) // 4 for r in whole) == sum(map(len, expected))
    assert max(len(r.ids) // 4 for r in whole) <= 64
