"""Token alignment and packing against plain computations with the tokenisers themselves."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

sentencepiece = pytest.importorskip("sentencepiece")
tokenizers = pytest.importorskip("tokenizers")

from vulnsheet.llm.token_alignment import align_tokens, count_links, overlaps

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")
BYTE_LEVEL, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"

# Made up for the test: odd white space, special tokens as text, characters without a token.
ODD_TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a   b \n c", "\n\n x", "don't stop, it's 12345!", "<|endoftext|> x", "x <s></s>",
    "▁a", "x ▁ y", "naïve café", "é x", "漢字 かな　x", "🙂 🙃🙃", "a\x00b", " x   y", "tab\tx", "word " * 500, "x" * 3000, " " * 2000 + "x", "a\r\nb", "ﬁn",
]


def random_texts(n: int) -> list[str]:
    random.seed(7)
    parts = ["the", " ", "  ", "ing", "tion", "Ä", "é", "\n", ",", ".", "12", "zz", "\t", "'s", "-", "über", " of", " and", "🙂"]
    return ["".join(random.choices(parts, k=random.randint(1, 60))) for _ in range(n)]


def byte_map() -> dict[str, int]:
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def by_hand(texts: list[str | None]) -> list[dict]:
    """Both tokenisations of each whole text, their common offsets and all overlapping pairs."""
    a_model = tokenizers.Tokenizer.from_file(BYTE_LEVEL)
    a_model.encode_special_tokens = True
    b_model, chars, out, texts_with = sentencepiece.SentencePieceProcessor(model_file=PIECES), byte_map(), [], defaultdict(int)
    for text in texts:
        row = {"a": [], "b": [], "groups": [], "links": []}
        out.append(row)
        if not text:
            continue
        enc = a_model.encode(" " + text, add_special_tokens=False)
        a = [(i, bytes(chars[c] for c in t)) for i, t in zip(enc.ids, enc.tokens, strict=True)]
        b = [(i, bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()) for i in b_model.encode(text) for p in [b_model.id_to_piece(i)]]
        if b"".join(x for _, x in a) != (" " + text).encode() or b"".join(x for _, x in b) != (" " + text).encode():
            continue
        spans = []
        for tokens in (a, b):
            ends = np.cumsum([len(x) for _, x in tokens])
            spans.append([(int(e) - len(x), int(e), i) for e, (i, x) in zip(ends, tokens, strict=True)])
        row["a"], row["b"] = ([i for i, _ in tokens] for tokens in (a, b))
        common = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        start = 0
        for end in common:
            row["groups"].append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in spans))
            start = end
        row["links"] = [(x, y) for s, e, x in spans[0] for t, u, y in spans[1] if max(s, t) < min(e, u)] if len(text) < 4000 else None
        for pair in set(row["links"] or ()):
            texts_with[pair] += 1
    most = defaultdict(int)
    for (x, _), n in texts_with.items():
        most[x] = max(most[x], n)
    return [{
        "n_a": len(r["a"]), "n_b": len(r["b"]), "n_groups": len(r["groups"]), "n_links": len(r["links"]), "groups": ";".join(r["groups"]),
        "n_best": sum(texts_with[p] == most[p[0]] for p in r["links"]), "count_sum": sum(texts_with[p] for p in r["links"]),
    } for r in out]


def test_overlaps_of_token_ends():
    random.seed(3)
    for _ in range(200):
        n = random.randint(1, 80)
        a, b = (sorted({*random.sample(range(1, n + 1), random.randint(0, n)), n}) for _ in range(2))
        i, j = overlaps(np.array(a), np.array(b))
        starts = [[0, *x[:-1]] for x in (a, b)]
        expected = [(p, q) for p in range(len(a)) for q in range(len(b)) if max(starts[0][p], starts[1][q]) < min(a[p], b[q])]
        assert list(zip(i.tolist(), j.tolist(), strict=True)) == expected
    assert [x.tolist() for x in overlaps(np.array([], int), np.array([], int))] == [[], []]


def test_alignment_and_corpus_counts(spark):
    texts = ODD_TEXTS + random_texts(300) + ["the same text"] * 3
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, part string").repartition(3)
    found = align_tokens(docs, BYTE_LEVEL, PIECES)
    rows = count_links(found.withColumn("extra", F.length("groups")))
    groups = {r["doc_id"]: r["groups"] for r in found.select("doc_id", "groups").collect()}
    expected = by_hand(texts)
    result = {r["doc_id"]: r.asDict() for r in rows.collect()}
    assert len(result) == len(texts)
    for k, want in enumerate(expected):
        assert groups[k] == want["groups"], (k, texts[k])
        assert {c: result[k][c] for c in want if c != "groups"} == {c: v for c, v in want.items() if c != "groups"}, (k, texts[k])
    assert result[len(texts) - 1]["extra"] == len(groups[len(texts) - 1])


def test_alignment_of_no_documents(spark):
    assert count_links(align_tokens(spark.createDataFrame([], "doc_id long, text string"), BYTE_LEVEL, PIECES)).count() == 0
