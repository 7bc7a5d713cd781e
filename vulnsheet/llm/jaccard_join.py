"""Join of texts whose word shingles have a high Jaccard similarity."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnsheet.llm import parts
from vulnsheet.llm.components import components, stored
from vulnsheet.llm.words import mix, window_hashes, word_hashes
from vulnsheet.session import shared_dir

SETS = "doc_id long, n_shingles long, alone long, digest binary, shingles binary"
SMALL = 64
BLOCK = 2000


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text. A text of fewer words is one shingle."""
    words, first = word_hashes(texts, lower=True)
    hashes, starts = window_hashes(words, first, width)
    cuts = np.searchsorted(starts, first)
    out = []
    for k in range(len(first) - 1):
        a, b = first[k], first[k + 1]
        if 0 < b - a < width:
            short, _ = window_hashes(words[a:b], np.array([0, b - a]), b - a)
            out.append(mix(short + np.uint64(b - a)))
        else:
            out.append(np.unique(hashes[cuts[k]:cuts[k + 1]]))
    return out


def size_band(n: int, percent: int) -> int:
    """Bands are so wide that similar sets are in the same or in neighbouring ones."""
    return int(np.log(n) / -np.log(percent / 100) + 1e-9)


def sketch_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Join keys of a set: any two similar but different sets share one.

    For a band of sizes up to m, similar sets differ in at most t shingles. The sketch of a set has
    more than t cells; a shingle is XORed into one of them, so it changes one cell at most, and the
    number of different cells (the Hamming distance of the sketches) is no more than the number of
    different shingles. Hence some cells agree, and each cell that isn't empty is a key. There are so
    many cells that more than t are filled: for sets of over SMALL shingles, the chance of fewer is
    under one in a million. Smaller sets have a cell for every shingle. A set has the keys of its own
    band and of the one below, where it meets the smaller sets.
    """
    keys = []
    band = size_band(len(shingles), percent)
    for number in (band - 1, band):
        most = (100 / percent) ** (number + 1)
        if most <= SMALL * 100 / percent:
            cells = shingles
        else:
            differ = int(most * (100 - percent) / percent)
            n = differ * 5 // 4 + 8
            cell = (mix(shingles) % np.uint64(n)).astype(np.int64)
            order = np.argsort(cell, kind="stable")
            starts = np.flatnonzero(np.diff(cell[order], prepend=-1))
            cells = np.bitwise_xor.reduceat(shingles[order], starts) + mix(cell[order][starts].astype(np.uint64))
        keys.append(mix(cells + np.uint64(number + 2)))
    return np.unique(np.concatenate(keys)).view(np.int64)


def candidate_sets(docs: DataFrame, width: int, percent: int, part_bytes: int) -> DataFrame:
    """Rows of SETS: shingle sets of the documents that can have a similar one, null for others.

    Shingles that no other document has count against every partner. A document in which they are
    too many has none, so phrases that very many documents share do not make candidates of them.
    Parts exchange shortened hashes for that (see ``parts``): an accidental match only keeps a
    document that could have gone.
    """
    n_parts, n_buckets = parts.sizes(docs, part_bytes)
    short = np.uint64(max(0, 64 - 30 - n_buckets.bit_length()))

    def send(key: tuple, table: pa.Table) -> pa.Table:
        found = shingle_sets(table["text"], width)
        return parts.blocks(key[0].as_py(), n_buckets, np.unique(np.concatenate(found) >> short << short))

    def combine(table: pa.Table) -> pa.Table:
        hashes, owner, first = parts.combined(table)
        shared = np.bincount(first, minlength=len(first))[first] > 1
        return parts.replies(owner[shared], hashes[shared])

    def finish(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return pa.Table.from_pylist([], pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("alone", pa.int64()), ("digest", pa.binary()), ("shingles", pa.binary())]))
        found = shingle_sets(table["text"], width)
        elsewhere = parts.received(answers)[0]
        here, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]) >> short << short, return_counts=True)
        elsewhere = np.union1d(elsewhere, here[times > 1])
        rows = []
        for shingles in found:
            common = int(parts.contains(elsewhere, shingles >> short << short).sum())
            keep = common and 100 * common >= percent * len(shingles)
            rows.append((len(shingles), len(shingles) - common, hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if keep else None, parts.pack(shingles) if keep else None))
        n, alone, digests, sets = zip(*rows, strict=True)
        return pa.table({"doc_id": table["doc_id"], "n_shingles": pa.array(n, pa.int64()), "alone": pa.array(alone, pa.int64()), "digest": pa.array(digests, pa.binary()), "shingles": pa.array(sets, pa.binary())})

    return parts.exchange(parts.hashed_parts(docs, n_parts), send, combine, finish, SETS)


def compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Whether the sets of a leader ``a`` (given by ``rank_a``) and of ``b`` are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = parts.unpack(x.as_py())[0], parts.unpack(y.as_py())[0]
                both = int(parts.contains(x, y).sum())
                similar.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(similar, pa.bool_())], ["a", "b", "similar"])

    leaders = sets.select(F.col("id").alias("a"), F.col("rank").alias("rank_a"), F.col("shingles").alias("x"))
    others = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(others, "b").join(leaders, "rank_a").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long, similar boolean")


def links_between(results: DataFrame, roots: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Links of sets that are not in their leader's component with any other set of that leader.

    Both sides are cut into blocks of about BLOCK sets, and a task compares two blocks with an index
    of their shingles. It returns one link per set and component, never all pairs.
    """
    root_of = lambda side: roots.toDF(side, f"root_{side}")
    family = results.join(root_of("b"), "b", "left").join(root_of("a"), "a", "left")
    family = family.select("a", "b", F.coalesce("root_b", "b").alias("root"), F.coalesce("root_a", "a").alias("root_a"))
    family = stored(family.withColumn("open", F.col("root") != F.col("root_a")).drop("root_a"), folder)
    sizes = family.groupBy("a").agg(F.count("*").alias("n"), F.count_if("open").alias("n_open")).where("n_open > 0 and n > 1")
    sizes = sizes.select("a", F.expr(f"int(n DIV {BLOCK} + 1)").alias("blocks"), F.expr(f"int(n_open DIV {BLOCK} + 1)").alias("open_blocks"))
    rows = family.join(sizes, "a").join(sets.select(F.col("id").alias("b"), "shingles"), "b")
    number = lambda n: F.pmod(F.xxhash64("b"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["a", "i", "j", "b", "root", "shingles"]
    all_sets = rows.withColumn("i", number("blocks")).withColumn("j", every("open_blocks")).select(columns)
    open_sets = rows.where("open").withColumn("j", number("open_blocks")).withColumn("i", every("blocks")).select(columns).toDF(*columns)

    def compare(some: pa.Table, others: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        if len(some) and len(others):
            ids, owner_root = np.asarray(some["b"]), np.asarray(some["root"])
            arrays = [parts.unpack(x)[0] for x in some["shingles"].to_pylist()]
            length = np.array([len(x) for x in arrays])
            flat = np.concatenate(arrays)
            order = np.argsort(flat, kind="stable")
            flat, owner = flat[order], np.repeat(np.arange(len(arrays)), length)[order]
            for b, root, block in zip(*(others[c].to_pylist() for c in ("b", "root", "shingles")), strict=True):
                mine = parts.unpack(block)[0]
                low, high = np.searchsorted(flat, mine), np.searchsorted(flat, mine, "right")
                n = high - low
                places = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
                both = np.bincount(owner[places], minlength=len(arrays))
                near = np.flatnonzero((100 * both >= percent * (length + len(mine) - both)) & (owner_root != root))
                _, one = np.unique(owner_root[near], return_index=True)
                found += [(b, int(i)) for i in ids[near[one]]]
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    return all_sets.groupBy("a", "i", "j").cogroup(open_sets.groupBy("a", "i", "j")).applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, part_bytes: int = parts.PART_BYTES) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100, and give each the smallest ``doc_id`` that it reaches by links.

    Equal sets are merged first. Sets that share a sketch key (see ``sketch_keys``) are candidates.
    Each is compared with the leader of its key: the set with the fewest shingles of its own, which
    in a family of near copies is the original or close to it. That puts most of a family in one
    component with one comparison per copy. Sets that are not in their leader's component are then
    compared with all others of that leader, in blocks, so that no link between components is lost.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are plain, A-Z in lower
    case. A text of fewer words is one shingle; null and empty texts have none and no links.
    Repeated rows of a ``doc_id`` count as one document with several texts; rows without one are
    never linked. Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``.
    """
    folder = f"{shared_dir(docs.sparkSession)}/near-duplicates-{uuid.uuid4().hex}"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    found = stored(candidate_sets(docs, width, percent, part_bytes), folder)
    named = found.where("doc_id is not null and digest is not null")
    sets = named.groupBy("digest").agg(F.min("doc_id").alias("id"), F.min("alone").alias("alone"), F.any_value("shingles").alias("shingles"))
    # Numbered over the whole cluster in the order of (alone, id), so no two sets share a rank.
    sets = sets.repartitionByRange("alone", "id").sortWithinPartitions("alone", "id")
    sets = stored(sets.withColumn("rank", F.monotonically_increasing_id()), folder)

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [sketch_keys(parts.unpack(s.as_py())[0], percent) for s in batch["shingles"]]
            yield pa.RecordBatch.from_pydict({"key": np.concatenate([np.zeros(0, np.int64), *keys]), "rank": np.repeat(np.asarray(batch["rank"]), [len(k) for k in keys])})

    members = sets.select("rank", "shingles").mapInArrow(keys_of, "key long, rank long")
    leaders = members.groupBy("key").agg(F.min("rank").alias("rank_a"), F.max("rank").alias("last")).where("rank_a < last").select("key", "rank_a")
    pairs = members.join(leaders, "key").where("rank > rank_a").select("rank_a", "rank").distinct()
    results = stored(compared(pairs.join(sets.select("rank", F.col("id").alias("b")), "rank").select("rank_a", "b"), sets, percent), folder)
    copies = named.join(sets.select("digest", "id"), "digest").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    roots = components(copies.union(results.where("similar").select("a", "b")), folder)
    more = stored(links_between(results, roots, sets, percent, folder), folder)
    if not more.isEmpty():
        roots = components(roots.toDF("a", "b").union(more), folder)
    return found.join(roots.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
