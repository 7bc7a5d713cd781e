"""Packing of tokenised documents into as few sequences of a fixed size as possible."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnsheet.llm.components import stored
from vulnsheet.llm.tokens import binary_array, pieces, rows_of, slices, sums, vocabulary
from vulnsheet.llm.words import text_bytes
from vulnsheet.session import shared_dir

CAPACITY = 2048
PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Token ids of every whole text, then ``end_id``, cut only where a text has over ``capacity``.

    ``tokenizer_file`` is a byte-level BPE for ``tokenizers`` (.json), which every machine needs.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and each row is a document of its
    own. A null or empty text has the end alone. Returns one row per piece: ``doc_id``, ``piece`` (from
    0), ``start`` (tokens before it), ``length`` and ``ids`` (unsigned 32-bit little-endian numbers).
    The first piece has what is over when all others are full.
    """
    end = pa.scalar(int(end_id).to_bytes(4, "little"), pa.large_binary())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(tokenizer_file, specials=True)
        for batch in batches:
            for low, high in slices(np.asarray(pc.binary_length(batch["text"]))):
                rows = batch.slice(low, high - low)
                known, places, first = pieces(rows["text"])
                ids = pc.binary_join_element_wise(rows_of(words.encode(known), places, first), end, pa.scalar(b"", pa.large_binary()))
                data, offsets = text_bytes(ids)
                offsets = offsets // 4
                sizes = np.diff(offsets)
                count = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), count)
                piece = np.arange(len(doc)) - sums(count)[:-1][doc]
                start = np.where(piece > 0, sizes[doc] - (count[doc] - piece) * capacity, 0)
                cuts = np.append(offsets[doc] + start, offsets[-1])
                columns = [rows["doc_id"].take(pa.array(doc)), piece.astype(np.int32), start, np.diff(cuts), binary_array(cuts * 4, data).cast(pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], schema=PIECES)

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def fullest(left: dict[int, int], room: int) -> dict[int, int]:
    """The lengths, and how many of each, that fill ``room`` best.

    Bit n of ``reached`` says that some combination has n tokens. Lengths are added from the longest
    on, in doubling numbers of copies, until the room is full or all are in; the steps are then
    followed back, so short lengths are used only where they are needed.
    """
    reached, steps, mask = 1, [], (1 << room + 1) - 1
    for length in sorted((x for x in left if x <= room), reverse=True):
        copies, step = min(left[length], room // length), 1
        while copies and not reached >> room:
            step = min(step, copies)
            steps.append((length, step, reached))
            reached |= reached << length * step & mask
            copies, step = copies - step, step * 2
    total, chosen = reached.bit_length() - 1, {}
    for length, step, before in reversed(steps):
        if not before >> total & 1:
            total -= length * step
            chosen[length] = chosen.get(length, 0) + step
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Fill sequences one after the other, each with the longest piece left and the combination that
    leaves the smallest slack. Returns how often each combination is used.

    The next sequences get the same combination for as long as there are pieces for it, so the work
    depends on the number of different lengths and not on the number of pieces.
    """
    left, plan = {length: n for length, n in counts.items() if n}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest({x: n for x, n in left.items() if n}, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[x] // n for x, n in chosen.items())
        plan.append((times, chosen))
        for x, n in chosen.items():
            left[x] -= times * n
            if not left[x]:
                del left[x]
    return plan


class _Places:
    """Where the pieces go: those of each length, in order of their number, fill the plan's places."""

    def __init__(self, counts: dict[int, int], plan: list[tuple[int, dict[int, int]]], capacity: int):
        self.base = sums([counts.get(x, 0) for x in range(capacity + 1)])
        used, rows, sequence = self.base.copy(), [], 0
        for times, chosen in plan:
            offset = 0
            for length, n in sorted(chosen.items(), reverse=True):
                rows.append((used[length], n, sequence, offset))
                used[length] += times * n
                offset += n * length
            sequence += times
        self.first, self.each, self.sequence, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T

    def of(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = self.base[length] + number
        use = np.searchsorted(self.first, at, "right") - 1
        copy, slot = np.divmod(at - self.first[use], self.each[use])
        return self.sequence[use] + copy, self.offset[use] + slot * length


def pack(rows: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every row a place in one of as few sequences of ``capacity`` tokens as possible.

    ``rows`` needs ``length``, from 1 to ``capacity`` (other values are an error); all columns are kept,
    but for ``sequence_id`` and ``offset``, which are added. Each sequence is filled from offset 0
    without gaps. Repeated rows get places of their own.

    Only the number of pieces of each length, at most ``capacity`` numbers, goes to the driver, and the
    plan made from them to the tasks. The rows of one length are numbered within each task's share,
    and shares by their sums, so a length that very many rows have is no problem.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c not in ("sequence_id", "offset")]
    packed = rows.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.col("length").cast("long").alias("length"))
    packed = packed.withColumns({"share": F.spark_partition_id(), "at": F.monotonically_increasing_id()})
    found = stored(packed, f"{shared_dir(spark)}/packing-{uuid.uuid4().hex}")
    shares = found.groupBy("length", "share").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in shares.groupBy("length").agg(F.sum("n").alias("n")).where(F.col("length").between(1, capacity)).collect()}
    if not found.where(~F.coalesce(F.col("length").between(1, capacity), F.lit(False))).isEmpty():
        raise ValueError(f"lengths must be from 1 to the capacity {capacity}")
    places = _Places(counts, plan_sequences(counts, capacity), capacity)
    before = F.sum("n").over(Window.partitionBy("length").orderBy("share")) - F.col("n")
    inside = F.row_number().over(Window.partitionBy("length", "share").orderBy("at")) - 1
    numbered = found.withColumn("place", inside).join(shares.select("length", "share", before.alias("before")), ["length", "share"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.of(np.asarray(batch["length"]), np.asarray(batch["number"]))
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "sequence_id": sequence, "offset": offset})

    numbered = numbered.select("row", "length", (F.col("before") + F.col("place")).alias("number"))
    return numbered.mapInArrow(place, f"row {packed.schema['row'].dataType.simpleString()}, sequence_id long, offset long").select("row.*", "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``doc_ids`` in order and the joined ``ids``.

    ``packed`` is the result of :func:`pack` for rows of :func:`token_pieces`.
    """
    inside = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("inside")
    joined = F.aggregate("inside", F.lit(b""), lambda done, x: F.concat(done, x["ids"]))
    return packed.groupBy("sequence_id").agg(inside).select("sequence_id", F.col("inside.doc_id").alias("doc_ids"), joined.alias("ids"))
