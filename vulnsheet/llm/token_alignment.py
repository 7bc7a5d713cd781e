"""Alignment of two tokenisations of the same texts, and how often tokens go together in a corpus."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnsheet.llm import parts
from vulnsheet.llm.components import stored
from vulnsheet.llm.tokens import binary_array, pieces, rows_of, slices, sums, vocabulary
from vulnsheet.llm.words import text_bytes
from vulnsheet.session import shared_dir

ALIGNED = pa.schema([
    ("doc_id", pa.int64()), ("part", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups", pa.string()), ("links", pa.binary()),
])
COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all pairs of tokens whose bytes overlap, in text order.

    Both arrays hold the byte offsets at which the tokens of one text end. Where tokens go one to
    one, the arrays stay equal at the same shift of their indices: stretches of 1, 2, 4 and more ends
    are compared at once, and halved where they differ. The tokens up to the next common end are
    paired one by one, which gives the new shift.
    """
    a, b = ends_a.tolist(), ends_b.tolist()
    i = j = 0
    n = len(a)
    left, right, length = [], [], []
    while i < n:
        first, step = i, 1
        while i < n and a[i:i + step] == b[j:j + step]:
            i, j, step = i + step, j + step, step * 2
        while step > 1:
            step //= 2
            if i < n and a[i:i + step] == b[j:j + step]:
                i, j = i + step, j + step
        if i >= n:
            i, j = n, len(b)
        if i > first:
            left.append(first)
            right.append(j - i + first)
            length.append(i - first)
        while i < n:
            left.append(i)
            right.append(j)
            length.append(1)
            x, y = a[i], b[j]
            i += x <= y
            j += y <= x
            if x == y:
                break
    length = np.array(length, np.int64)
    inside = np.arange(length.sum()) - np.repeat(sums(length)[:-1], length)
    return np.repeat(np.array(left, np.int64), length) + inside, np.repeat(np.array(right, np.int64), length) + inside


def _names(n_a: int, n_b: int) -> pa.LargeBinaryArray:
    """Ids as text with the mark that follows them: A in a group, A at its end, B in a group, B at its end."""
    return pa.array([f"{i}{mark}".encode() for n, marks in ((n_a, ",|"), (n_b, ",;")) for mark in marks for i in range(n)], pa.large_binary())


class Aligner:
    """Aligns the texts of a batch by aligning each of their distinct pieces once."""

    def __init__(self, file_a: str, file_b: str):
        self.a, self.b = vocabulary(file_a), vocabulary(file_b)
        self.n_a, self.n_b = len(self.a.token_bytes), len(self.b.token_bytes)
        self.names = _names(self.n_a, self.n_b)

    def _same(self, found: pa.LargeBinaryArray, vocab, known: pa.LargeBinaryArray) -> np.ndarray:
        """Whether the bytes of each piece's tokens are those of the piece."""
        ids, starts = self._flat(found)
        data, offsets = text_bytes(vocab.token_bytes.take(pa.array(ids)))
        return np.asarray(pc.equal(binary_array(offsets[starts], data), known))

    @staticmethod
    def _flat(lists: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(lists)
        return data[offsets[0]:offsets[-1]].view("<u4"), (offsets - offsets[0]) // 4

    def rows(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Columns of ALIGNED for texts without nulls."""
        blank = [pa.scalar(x, pa.large_binary()) for x in (b"", b" ")]
        spaced = pc.binary_join_element_wise(blank[0], texts.cast(pa.large_binary()), blank[1])
        known, places, first = pieces(spaced)
        found_a, found_b = self.a.encode(known), self.b.encode(known)
        good = self._same(found_a, self.a, known) & self._same(found_b, self.b, known)
        empty = np.asarray(pc.binary_length(texts)) == 0
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        empty[owner[~good[places]]] = True
        places, first = places[~empty[owner]], sums(np.where(empty, 0, np.diff(first)))
        found_a, found_b = (pc.if_else(pa.array(good), x, pa.scalar(b"", pa.large_binary())) for x in (found_a, found_b))
        (ids_a, starts_a), (ids_b, starts_b) = self._flat(found_a), self._flat(found_b)
        ends_a, ends_b = (np.cumsum(v.token_sizes[ids]) for v, ids in ((self.a, ids_a), (self.b, ids_b)))
        of_a, of_b = overlaps(ends_a, ends_b)
        last = ends_a[of_a] == ends_b[of_b]  # links at the end of a group
        per_piece = lambda values, flags=None: sums(flags if flags is not None else np.ones(len(values)))[np.searchsorted(values, starts_a)]
        text_sums = lambda steps: np.diff(sums(np.diff(steps)[places])[first])
        codes = ids_a[of_a].astype(np.uint64) << np.uint64(32) | ids_b[of_b].astype(np.uint64)
        link_starts = per_piece(of_a)
        links = rows_of(binary_array(link_starts * 8, codes.view(np.uint8)), places, first)
        return {
            "n_a": text_sums(starts_a), "n_b": text_sums(starts_b), "n_groups": text_sums(per_piece(of_a, last)), "n_links": text_sums(link_starts),
            "groups": self._groups(ids_a, ids_b, of_a[last], of_b[last], starts_a + starts_b, places, first), "links": self._counted(links),
        }

    def _groups(self, ids_a, ids_b, last_a, last_b, starts, places, first) -> pa.Array:
        """Groups of each text as ``a1,a2|b1;a3|b2,b3``; ``last_a`` and ``last_b`` are the last tokens of the groups."""
        group_a = np.searchsorted(last_a, np.arange(len(ids_a)))
        group_b = np.searchsorted(last_b, np.arange(len(ids_b)))
        named = np.empty(len(ids_a) + len(ids_b), np.int64)
        end_a, end_b = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), bool)
        end_a[last_a] = end_b[last_b] = True
        named[np.arange(len(ids_a)) + np.concatenate([[0], last_b + 1])[group_a]] = ids_a + self.n_a * end_a
        named[np.arange(len(ids_b)) + (last_a + 1)[group_b]] = ids_b.astype(np.int64) + self.n_b * end_b + 2 * self.n_a
        data, offsets = text_bytes(self.names.take(pa.array(named)))
        joined = rows_of(binary_array(offsets[starts], data), places, first)
        return pc.binary_slice(joined.cast(pa.binary()), 0, -1).cast(pa.string())

    @staticmethod
    def _counted(links: pa.LargeBinaryArray) -> list[bytes]:
        """Distinct links of each text and how often it has them, packed."""
        data, offsets = text_bytes(links)
        codes, offsets = data[offsets[0]:offsets[-1]].view(np.uint64), (offsets - offsets[0]) // 8
        known, number = np.unique(codes, return_inverse=True)
        owner = np.repeat(np.arange(len(links), dtype=np.int64), np.diff(offsets))
        both, times = np.unique(owner << 32 | number, return_counts=True)
        cuts = np.searchsorted(both, np.arange(len(links) + 1, dtype=np.int64) << 32)
        codes, times = known[both & 0xFFFFFFFF] if len(known) else codes, times.astype(np.uint32)
        return [parts.pack(codes[x:y], times[x:y]) for x, y in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]


def align_tokens(docs: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """Align two tokenisations of every text, whole and with a space put before it.

    ``file_a`` is a byte-level BPE for ``tokenizers`` (.json), ``file_b`` a sentencepiece model that puts
    the space itself (.model); every machine needs both. Special tokens are plain text. Offsets at
    which tokens of both end cut a text into groups; a link is a pair of tokens whose bytes overlap.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``groups`` (ids, such as
    ``a1,a2|b1;a3|b2,b3``), and ``part`` and ``links`` for :func:`count_links`. Texts that are null,
    empty or changed by one of the tokenisers have no tokens.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, part = Aligner(file_a, file_b), TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end in slices(np.asarray(pc.binary_length(batch["text"]))):
                rows = batch.slice(start, end - start)
                found = aligner.rows(rows["text"])
                columns = {"doc_id": rows["doc_id"], "part": np.full(len(rows), part)} | found
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if not isinstance(columns[f.name], pa.Array) else columns[f.name] for f in ALIGNED], schema=ALIGNED)
                part += 1

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(align, "doc_id long, part long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary")


def count_links(aligned: DataFrame) -> DataFrame:
    """Compare the links of each text with those of all texts.

    A pair of ids counts once for each text that links it. Returns the rows of :func:`align_tokens`,
    ``part`` and ``links`` left out, with ``n_best`` (links whose count is the highest of their first
    id, ties included) and ``count_sum`` (sum of the counts over all links).

    Texts that were aligned together are a part. A part asks once for each of its pairs, so a pair
    that is in every text costs one row for each part.
    """
    rows = stored(aligned, f"{shared_dir(aligned.sparkSession)}/aligned-{uuid.uuid4().hex}")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, number = np.unique(np.asarray(batch["part"]), return_inverse=True)
            for k, owner in enumerate(owners):
                blocks = batch["links"].filter(pa.array(number == k))
                pairs, texts = np.unique(np.concatenate([parts.unpack(x.as_py(), np.uint32)[0] for x in blocks]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"part": np.full(len(pairs), owner), "pair": pairs.view(np.int64), "texts": texts})

    asked = rows.select("part", "links").mapInArrow(ask, "part long, pair long, texts long")
    counts = asked.groupBy("pair").agg(F.sum("texts").alias("count")).withColumn("a", F.shiftright("pair", 32))
    counts = stored(counts, f"{shared_dir(aligned.sparkSession)}/link-counts-{uuid.uuid4().hex}")
    best = counts.groupBy("a").agg(F.max("count").alias("most"))
    counts = counts.join(best, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    answers = asked.select("part", "pair").join(counts, "pair")
    kept = [f for f in rows.schema if f.name not in ("part", "links")]

    def finish(texts: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(np.asarray(answers["pair"]))
        pairs, count, best = (np.asarray(answers[c])[order] for c in ("pair", "count", "best"))
        n_best, total = [], []
        for block in texts["links"]:
            codes, times = parts.unpack(block.as_py(), np.uint32)
            at = np.searchsorted(pairs, codes.view(np.int64))
            total.append(int((count[at] * times).sum()))
            n_best.append(int(times[best[at]].sum()))
        return texts.select([f.name for f in kept]).append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(total, pa.int64()))

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n_best long, count_sum long"])
    return rows.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(finish, schema)
