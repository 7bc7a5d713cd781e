"""Search for passages of test items in documents."""

from __future__ import annotations

from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnsheet.llm.words import folded_words
from vulnsheet.session import shared_dir

HITS = "struct<n_words: long, n_hit: long, items: array<long>, spans: array<struct<first_word: long, last_word: long, first_char: long, last_char: long>>>"


class Passages:
    """One Aho-Corasick automaton over the word windows of some test items.

    Its alphabet is the items' words, so a document is scanned once, word by word, whatever its
    length; a word that no item has leads back to the start.
    """

    def __init__(self, items: list[tuple[int | None, bytes]], width: int):
        self.numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set] = {}
        for item, text in items:
            words = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in folded_words(text))
            for start in range(max(1, len(words) - width + 1)) if words else ():
                found.setdefault(words[start:start + width], set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for words, owners in found.items():
            self.automaton.add_word(words, (len(words), owners))
        self.automaton.make_automaton()
        self.empty = not found

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], set]:
        """Number of words, intervals of words inside occurrences (merged), and the items found."""
        words = folded_words(text)
        spans, items = [], set()
        if not self.empty and words:
            for end, (length, owners) in self.automaton.iter(tuple([self.numbers.get(w, 0) for w in words])):
                spans.append((end - length + 1, end))
                items |= owners
        return len(words), merged(spans), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first and last character of each folded word in the original text."""
    raw = np.frombuffer(text, np.uint8)
    word = np.concatenate([[False], char_table()[raw], [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    chars = np.cumsum((raw & 0xC0) != 0x80) - 1
    return chars[edges[::2]], chars[edges[1::2] - 1]


@cache
def char_table() -> np.ndarray:
    return np.array([bool(folded_words(bytes([c]))) for c in range(256)])


def mark_passages(docs: DataFrame, items: DataFrame, width: int = 10, block_bytes: int = 2 << 20) -> DataFrame:
    """Add a column ``passages`` that tells where ``docs.text`` repeats ``width`` consecutive words
    of an item of ``items`` (``item_id``, ``text``), letter case and punctuation aside.

    An item with fewer words is looked for as a whole; one without words is never found. Null texts
    have no words. ``passages`` holds ``n_words``, ``n_hit`` (words inside an occurrence), ``items``
    (found ids) and ``spans`` (hit words and their characters in the original text). All other
    columns stay as they are; one named ``passages`` is replaced.

    Test sets are small beside a corpus, but their size is checked: every ``block_bytes`` of item
    text get an automaton of their own, and the documents are scanned once for each, so that a
    task never holds more than one.
    """
    items = items.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = total // block_bytes + 1
    name = "passages"
    for block in range(n_blocks):
        rows = [tuple(x) for x in items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).collect()]
        scan = _scanner([(i, bytes(t)) for i, t in rows], width)
        before = F.col(name) if block else F.lit(None).cast(HITS)
        docs = docs.withColumn(name, scan(F.coalesce(F.col("text").cast("binary"), F.lit(b"")), before))
        if n_blocks > 1:
            shared_dir(docs.sparkSession)
            docs = docs.checkpoint()
    return docs


def _scanner(items: list[tuple[int | None, bytes]], width: int):
    built: list[Passages] = []

    @F.arrow_udf(HITS)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        if not built:
            built.append(Passages(items, width))
        out = []
        for text, earlier in zip(texts, before, strict=True):
            text, earlier = text.as_py(), earlier.as_py()
            n_words, spans, found = built[0].scan(text)
            if earlier:
                spans = merged([*spans, *((s["first_word"], s["last_word"]) for s in earlier["spans"])])
                found |= set(earlier["items"])
            first, last = word_places(text) if spans else ((), ())
            out.append({
                "n_words": n_words, "n_hit": sum(b - a + 1 for a, b in spans), "items": sorted(found, key=str),
                "spans": [{"first_word": a, "last_word": b, "first_char": int(first[a]), "last_char": int(last[b])} for a, b in spans],
            })
        return pa.array(out, pa.struct([
            ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())),
            ("spans", pa.list_(pa.struct([(k, pa.int64()) for k in ("first_word", "last_word", "first_char", "last_char")]))),
        ]))

    return scan
