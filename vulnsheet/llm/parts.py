"""Exchange of hashed items between groups of documents.

Corpus-wide counts of word windows, shingles or n-grams have about as many keys as the corpus has
words. Sent as rows they would be several times the input. Here the documents are dealt into
*parts* of some megabytes. Each part sends every distinct hash once, packed into one sorted block
for each *bucket* (range of hashes); buckets combine the blocks of all parts and send back only
what a part can't know by itself. A phrase found in a third of all documents is thus one entry for
each part, and no task holds more than one part or one bucket.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_BYTES = 8 << 20
BUCKET_ITEMS = 1 << 20
BLOCKS = "bucket int, part int, block binary"
REPLIES = "part int, block binary"


def sizes(docs: DataFrame, part_bytes: int = PART_BYTES) -> tuple[int, int]:
    """Number of parts and of buckets for documents with a ``text`` column.

    Parts hold ``part_bytes`` of text on average, and there are at least as many as shuffle
    partitions. A bucket gets about ``BUCKET_ITEMS`` hashes, at six bytes a word.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // part_bytes + 1)
    return n_parts, 1 << max(4, (total // 6 // BUCKET_ITEMS).bit_length())


def hashed_parts(docs: DataFrame, n_parts: int) -> DataFrame:
    """Add ``part``, drawn from ``doc_id``, and bring each part together."""
    return docs.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(n_parts)).cast("int")).repartition(n_parts, "part")


def ranged_parts(docs: DataFrame, n_parts: int) -> DataFrame:
    """Add ``part`` so that smaller parts hold smaller ``doc_id``, and bring each part together."""
    shares = [i / n_parts for i in range(1, n_parts)]
    limits = docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 4 * n_parts))).first()[0] if shares else None
    limits = sorted({float(x) for x in limits or []})
    if limits:
        splits = [-float("inf"), *limits, float("inf")]
        dealt = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(docs.withColumn("place", F.col("doc_id").cast("double")))
        docs = dealt.withColumn("part", F.col("range").cast("int")).drop("place", "range")
    else:
        docs = docs.withColumn("part", F.lit(0))
    return docs.repartition(n_parts, "part")


def pack(hashes: np.ndarray, *columns: np.ndarray) -> bytes:
    """Sorted hashes and columns beside them, as compressed gaps: bytes of equal weight together."""
    gaps = np.diff(hashes, prepend=np.uint64(0))
    arrays = [gaps, *columns]
    rows = [np.ascontiguousarray(x).view(np.uint8).reshape(len(hashes), x.dtype.itemsize).T.tobytes() for x in arrays]
    return zstandard.ZstdCompressor(level=1).compress(len(hashes).to_bytes(8, "little") + b"".join(rows))


def unpack(block: bytes, *kinds: type) -> list[np.ndarray]:
    raw = zstandard.ZstdDecompressor().decompress(block)
    n, at, out = int.from_bytes(raw[:8], "little"), 8, []
    for kind in (np.uint64, *kinds):
        width = np.dtype(kind).itemsize
        planes = np.frombuffer(raw, np.uint8, n * width, at).reshape(width, n)
        out.append(np.ascontiguousarray(planes.T).view(kind).reshape(n))
        at += n * width
    out[0] = np.cumsum(out[0], dtype=np.uint64)
    return out


def blocks(part: int, n_buckets: int, hashes: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """Rows of BLOCKS for the distinct, sorted hashes of a part."""
    shift = np.uint64(64 - (n_buckets.bit_length() - 1))
    cuts = np.searchsorted(hashes, np.arange(n_buckets, dtype=np.uint64) << shift)
    cuts = np.append(cuts, len(hashes))
    full = np.flatnonzero(np.diff(cuts))
    packed = [pack(hashes[cuts[b]:cuts[b + 1]], *(c[cuts[b]:cuts[b + 1]] for c in columns)) for b in full]
    return pa.table({"bucket": pa.array(full, pa.int32()), "part": pa.array([part] * len(full), pa.int32()), "block": pa.array(packed, pa.binary())})


def combined(table: pa.Table, *kinds: type) -> tuple[np.ndarray, ...]:
    """All items of a bucket, sorted by hash and then part: hashes, parts, columns, and the index
    of the first item of each item's hash."""
    parts = np.asarray(table["part"])
    order = np.argsort(parts, kind="stable")
    found = table["block"].to_pylist()
    arrays = [unpack(found[i], *kinds) for i in order]
    owner = np.repeat(parts[order], [len(x[0]) for x in arrays])
    joined = [np.concatenate([x[k] for x in arrays]) for k in range(1 + len(kinds))]
    by_hash = np.argsort(joined[0], kind="stable")
    joined = [x[by_hash] for x in joined]
    return joined[0], owner[by_hash], *joined[1:], first_of_run(joined[0])


def first_of_run(values: np.ndarray) -> np.ndarray:
    """For sorted values, the index at which each one's run of equal values starts."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))


def replies(parts: np.ndarray, hashes: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """Rows of REPLIES: the given items, one block for each part."""
    order = np.argsort(parts, kind="stable")
    owners, starts = np.unique(parts[order], return_index=True)
    packed = [pack(hashes[rows], *(c[rows] for c in columns)) for rows in np.split(order, starts[1:])] if len(owners) else []
    return pa.table({"part": pa.array(owners, pa.int32()), "block": pa.array(packed, pa.binary())})


def received(table: pa.Table, *kinds: type) -> list[np.ndarray]:
    """All replies to a part, sorted by hash."""
    arrays = [unpack(x, *kinds) for x in table["block"].to_pylist()]
    arrays.sort(key=lambda x: x[0][0])  # buckets are disjoint ranges
    return [np.concatenate([np.zeros(0, kind), *(x[k] for x in arrays)]) for k, kind in enumerate((np.uint64, *kinds))]


def contains(found: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is among the sorted ``found``."""
    if not len(found):
        return np.zeros(len(values), bool)
    return found[np.minimum(np.searchsorted(found, values), len(found) - 1)] == values


def exchange(parts: DataFrame, send: Callable, combine: Callable, finish: Callable, schema: str) -> DataFrame:
    """``send`` maps a part to BLOCKS, ``combine`` a bucket to REPLIES, and ``finish`` a part with
    its replies to rows of ``schema``. The documents are moved once and used twice."""
    asked = parts.groupBy("part").applyInArrow(send, BLOCKS)
    answered = asked.groupBy("bucket").applyInArrow(combine, REPLIES)
    return parts.groupBy("part").cogroup(answered.groupBy("part")).applyInArrow(finish, schema)
