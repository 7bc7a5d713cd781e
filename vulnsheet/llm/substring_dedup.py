"""Removal of word windows that an earlier document already has."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnsheet.llm import parts
from vulnsheet.llm.words import plain_words, window_hashes, word_hashes

LAST = (1 << 63) - 1


def remove_repeated_windows(docs: DataFrame, width: int = 13, part_bytes: int = parts.PART_BYTES) -> DataFrame:
    """Cut every word covered by a ``width``-word window that also starts in a document with a
    smaller ``doc_id``. The first document with a passage keeps it.

    Rabin-Karp hashes of all windows are compared across the corpus (see ``parts``). Parts are
    ranges of ``doc_id``, so a window is repeated when a lower part has its hash, or a smaller
    document of the same part. Overlapping repeated windows merge into maximal intervals. Windows
    are judged on the input, not on what is left. Two different windows share a 64-bit hash with a
    chance of 1 in 1.8e19.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and empty texts have no
    words. Rows with one ``doc_id`` never remove words from each other. Rows without a ``doc_id``
    count as the last document. Returns one row per input row: ``doc_id``, ``text`` (kept words
    joined by one space), ``n_words``, ``n_removed``.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(LAST)).cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    n_parts, n_buckets = parts.sizes(docs, part_bytes)

    def send(key: tuple, table: pa.Table) -> pa.Table:
        hashes, _ = window_hashes(*word_hashes(table["text"]), width)
        return parts.blocks(key[0].as_py(), n_buckets, np.unique(hashes))

    def combine(table: pa.Table) -> pa.Table:
        hashes, owner, first = parts.combined(table)
        later = first != np.arange(len(first))
        return parts.replies(owner[later], hashes[later])

    def finish(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids, texts = np.asarray(table["doc_id"]), table["text"]
        words, first = word_hashes(texts)
        hashes, starts = window_hashes(words, first, width)
        owner = np.repeat(ids, np.diff(first))[starts]
        order = np.argsort(hashes, kind="stable")
        seen_before = np.empty(len(order), bool)
        seen_before[order] = owner[order][parts.first_of_run(hashes[order])] < owner[order]
        repeated = starts[seen_before | parts.contains(parts.received(answers)[0], hashes)]
        edges = np.zeros(len(words) + 1, np.int32)
        edges[repeated] += 1
        edges[repeated + width] -= 1
        kept = np.cumsum(edges[:-1]) == 0
        n_words = np.diff(first)
        n_removed = n_words - np.diff(np.append(0, np.cumsum(kept))[first])
        out = []
        for text, a, b, cut in zip(texts, first[:-1], first[1:], n_removed, strict=True):
            found = plain_words(text.as_py())
            out.append(b" ".join(compress(found, kept[a:b].tolist()) if cut else found))
        return pa.table({"doc_id": pa.array(ids), "text": pa.array(out, pa.binary()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())})

    done = parts.exchange(parts.ranged_parts(docs, n_parts), send, combine, finish, "doc_id long, text binary, n_words long, n_removed long")
    return done.withColumns({"doc_id": F.nullif("doc_id", F.lit(LAST)), "text": F.col("text").cast("string")})
