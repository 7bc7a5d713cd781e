"""The trie of conversations that begin alike, with totals of every subtree."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnsheet.llm.components import stored
from vulnsheet.session import shared_dir

ROOT = "0:0"
WORD = r"[^\x20\x09-\x0D]+"
IDS_PER_ROW = 1000


def ordered_turns(turns: DataFrame, folder: str | None = None) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``role`` and ``text`` of every turn, in the order of ``turn``.

    Rows without a turn come first; ties go by role, then text. A null role or text is empty. Rows
    without a ``conv_id`` are left out, repeated rows are turns of their own, other columns are ignored.

    The rows are sorted once over the whole cluster. Turns are numbered within each task's share of a
    conversation, and shares by their sums, so a conversation of any length may be spread over tasks.
    """
    folder = folder or f"{shared_dir(turns.sparkSession)}/turns-{uuid.uuid4().hex}"
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first()]
    rows = turns.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order, "role", "text")
    rows = stored(rows.withColumns({"share": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), folder)
    shares = rows.groupBy("conv_id", "share").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("conv_id").orderBy("share")) - F.col("n")
    inside = F.row_number().over(Window.partitionBy("conv_id", "share").orderBy("at"))
    numbered = rows.withColumn("inside", inside).join(shares.select("conv_id", "share", before.alias("before")), ["conv_id", "share"])
    return numbered.select("conv_id", (F.col("before") + F.col("inside")).alias("place"), "role", "text")


def _paths(turns: DataFrame, folder: str) -> DataFrame:
    """The node that each turn leads to, and its parent.

    A node is named by two XORed 64-bit hashes of all turns up to it, each hashed with its place. So
    the names along a conversation are running totals, made like the places in ``ordered_turns``.
    """
    words = F.regexp_count("text", F.lit(WORD)).cast("long")
    hashes = {f"h{k}": F.xxhash64(F.lit(k), "place", "role", "text") for k in (1, 2)}
    rows = stored(turns.select("conv_id", "place", words.alias("words"), F.floor(F.col("place") / 4096).alias("share"), *(h.alias(k) for k, h in hashes.items())), folder)
    shares = rows.groupBy("conv_id", "share").agg(*(F.bit_xor(k).alias(f"all_{k}") for k in hashes))
    earlier = Window.partitionBy("conv_id").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select("conv_id", "share", *(F.coalesce(F.bit_xor(f"all_{k}").over(earlier), F.lit(0)).alias(f"before_{k}") for k in hashes))
    inside = Window.partitionBy("conv_id", "share").orderBy("place")
    summed = rows.withColumns({f"sum_{k}": F.bit_xor(k).over(inside) for k in hashes}).join(shares, ["conv_id", "share"])
    totals = [F.col(f"sum_{k}").bitwiseXOR(F.col(f"before_{k}")) for k in hashes]
    name = lambda values: F.concat_ws(":", *(F.hex(v) for v in values))
    parent = F.when(F.col("place") == 1, F.lit(ROOT)).otherwise(name([t.bitwiseXOR(F.col(k)) for t, k in zip(totals, hashes, strict=True)]))
    return summed.select("conv_id", F.col("place").alias("depth"), "words", name(totals).alias("node"), parent.alias("parent"))


def _messages(rows: DataFrame, stay: Column, values: list[str], *sent: tuple[Column, Column, dict[str, Column]]) -> DataFrame:
    """Let nodes write to other nodes and combine what each has received with its own row.

    A row stays where ``stay`` holds. Each of ``sent`` is a condition, the receiving node, and the
    columns sent. Numbers are added up, a new parent replaces the old one. Messages to one node are
    combined before they are moved, so it may get any number of them.
    """
    types = dict(rows.dtypes) | {"new_parent": "string"}
    message = lambda fields: F.struct(*(fields.get(c, F.lit(None)).cast(t).alias(c) for c, t in types.items()))
    own = F.when(stay, message({c: F.col(c) for c in rows.columns}))
    others = [F.when(condition, message({"node": node} | fields)) for condition, node, fields in sent]
    all_rows = rows.select(F.explode(F.array_compact(F.array(own, *others))).alias("x")).select("x.*")
    return all_rows.groupBy("node").agg(
        F.coalesce(F.max("new_parent"), F.max("parent")).alias("parent"), F.max("depth").alias("depth"), F.coalesce(F.sum("kids"), F.lit(0)).alias("kids"),
        F.max("child").alias("child"), F.coalesce(F.max("out"), F.lit(False)).alias("out"), *(F.sum(v).alias(v) for v in values))


def subtree_totals(nodes: DataFrame, values: list[str], folder: str | None = None) -> DataFrame:
    """``node`` and, for each of ``values`` (long columns), the sum over the node and all nodes below it.

    ``nodes`` has ``node``, ``parent`` (null for a root) and ``depth``. The forest is contracted in rounds.
    Each first rakes the leaves: their totals are known and go to their parents. Then it compresses
    chains: every other node with one child left is taken out, its own sum goes to its parent and its
    child moves up. Chains halve, so rounds grow with the logarithm of the depth, not with the depth.
    Going back through the rounds, a node taken out has its own sum and the total of its child.
    """
    folder = folder or f"{shared_dir(nodes.sparkSession)}/subtrees-{uuid.uuid4().hex}"
    live = nodes.select("node", "parent", "depth", F.lit(0).cast("long").alias("kids"), F.lit(None).cast("string").alias("child"), F.lit(False).alias("out"), *values)
    has_parent, zero, always = F.col("parent").isNotNull(), {v: F.lit(0) for v in values}, F.lit(True)
    live = _messages(live, always, values, (has_parent, F.col("parent"), {"kids": F.lit(1)} | zero))
    rounds = [stored(live, folder)]
    while not (live := rounds[-1].where("not out")).isEmpty():
        leaf, amounts = F.col("kids") == 0, {v: F.col(v) for v in values}
        rest = live.withColumns({"inner": ~leaf, "kids": F.lit(0).cast("long"), "child": F.lit(None).cast("string")})
        raked = _messages(
            rest, F.col("inner"), values, (has_parent & ~F.col("inner"), F.col("parent"), amounts),
            (has_parent & F.col("inner"), F.col("parent"), {"kids": F.lit(1), "child": F.col("node")} | zero))
        # The bit of the round tells neighbours in a chain apart, as lower bits did in earlier rounds.
        bit = F.shiftright("depth", (len(rounds) - 1) % 16).bitwiseAND(F.lit(1)) == 0
        chain = (F.col("kids") == 1) & has_parent & bit
        marked = _messages(raked, always, values, (chain, F.col("child"), {"out": F.lit(True)} | zero))
        marked = marked.withColumn("out", chain & ~F.col("out"))  # a node stays when its parent may go
        rounds.append(stored(_messages(marked, always, values, (F.col("out"), F.col("parent"), amounts), (F.col("out"), F.col("child"), {"new_parent": F.col("parent")} | zero)), folder))
    totals = nodes.select("node", *values).limit(0)
    for rows in reversed(rounds):
        leaves = rows.where("kids = 0 and not out").select("node", *values)
        later = totals.union(leaves).select(F.col("node").alias("child"), *(F.col(v).alias(f"below_{v}") for v in values))
        back = rows.where("out").join(later, "child").select("node", *((F.col(v) + F.col(f"below_{v}")).alias(v) for v in values))
        totals = totals.union(stored(leaves.union(back), folder))
    return totals


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending ``conv_id`` of each ``node``.

    Ids are sorted over the whole cluster and joined by the thousand. One task then streams the few
    rows of a node through the hash, so a node at which very many conversations end needs no memory.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[str, int, list[str]]] = []
            for node, conv_id in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
                if not rows or rows[-1][0] != node or len(rows[-1][2]) == IDS_PER_ROW:
                    rows.append((node, conv_id, []))
                rows[-1][2].append(str(conv_id))
            yield pa.RecordBatch.from_pydict({"node": [r[0] for r in rows], "first": pa.array([r[1] for r in rows], pa.int64()), "ids": [",".join(r[2]) for r in rows]})

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if node == last:
                    digest.update(b"," + ids.encode())
                else:
                    if digest:
                        done.append((last, digest.hexdigest()))
                    last, digest = node, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in done], pa.string()), "ends_sha256": pa.array([d for _, d in done], pa.string())})
        if digest:
            yield pa.RecordBatch.from_pydict({"node": [last], "ends_sha256": [digest.hexdigest()]})

    rows = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(joined, "node string, first long, ids string")
    return rows.repartition("node").sortWithinPartitions("node", "first").mapInArrow(hashed, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text`` (see :func:`ordered_turns` for nulls, ties and
    repeated rows). ``conversations`` may add ``conv_id`` of conversations without turns. Without any
    conversation there is no row.

    A conversation is a member of all nodes that it begins with. Returns ``node`` and ``parent`` (names),
    ``depth`` (number of turns), ``conv_id`` (smallest member), ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (nodes without children in the subtree), ``saved_tokens`` (words of the
    subtree's last turns that need not be read again because members share them) and ``ends_sha256``
    (digest of the members that end here).
    """
    folder = f"{shared_dir(turns.sparkSession)}/prefix-trie-{uuid.uuid4().hex}"
    paths = stored(_paths(ordered_turns(turns, folder), folder), folder)
    last = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    if conversations is not None:
        last = last.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(None).cast("string").alias("node")))
    ends = stored(last.groupBy("conv_id").agg(F.coalesce(F.max("node"), F.lit(ROOT)).alias("node")), folder)
    counted: list[Column] = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    root = ends.agg(*counted).where("n_convs > 0").select(F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("words"))
    nodes = paths.groupBy("node", "parent", "depth").agg(*counted, F.max("words").alias("words")).unionByName(root)
    kids = paths.select("node", "parent").distinct().groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(kids, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own = {"saved_tokens": (F.col("n_convs") - 1) * F.col("words"), "n_leaves": (F.col("n_children") == 0).cast("long")}
    nodes = stored(nodes.withColumns(own), folder)
    totals = subtree_totals(nodes, list(own), folder)
    empty = hashlib.sha256(b"").hexdigest()
    whole = stored(nodes.drop(*own).join(totals, "node").join(_digests(ends), "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(empty))), folder)
    # The root may have very many children, and its smallest member is known. Other parents with many are split by Spark.
    first = whole.where("depth = 0").select(F.col("conv_id").alias("first_id"))
    parents = whole.where("depth > 0 and n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    upper = whole.where("depth <= 1").join(F.broadcast(first)).withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.col("first_id"))).drop("first_id")
    columns = ["node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return upper.select(columns).union(whole.where("depth > 1").join(parents, "parent").select(columns))
