"""Mixing of sources to target weights.

Documents of a source are dealt into blocks by a hash, which also puts them in random order. The
mixture takes whole passes over a source and then a run of its blocks, the last one in part. A
splitting tree decides which output shard gets which block: a node's block quotas are divided
between its two children by a multivariate hypergeometric draw, so that the shards together get
every quota exactly and each shard is a fair sample of the mixture.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnsheet.session import shared_dir



# Selection sampling: while ``free`` of ``total`` blocks are still to go left, the next block goes
# left with the chance free / total. ``transform(array(x), ...)[0]`` names an intermediate value.
LEFT_QUOTAS = """
aggregate(
  quotas,
  transform(array(aggregate(quotas, 0L, (a, q) -> a + q)), t -> struct(t AS total, t DIV 2 AS free, CAST(array() AS array<bigint>) AS lefts))[0],
  (done, q) -> transform(
    array(aggregate(
      array_repeat(0, CAST(q AS int)),
      struct(done.total AS total, done.free AS free, 0L AS drawn),
      (s, i) -> transform(
        array(IF(pmod(xxhash64({seed}, node, s.total), 1000000007) * s.total < s.free * 1000000007, 1L, 0L)),
        x -> struct(s.total - 1 AS total, s.free - x AS free, s.drawn + x AS drawn))[0])),
    s -> struct(s.total AS total, s.free AS free, concat(done.lefts, array(s.drawn)) AS lefts))[0],
  done -> done.lefts)
"""


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: float) -> DataFrame:
    """Words to take from each source, from rows of ``source`` and ``size``.

    Sources in order of code points (null last) get the weights in turn and share ``share`` times
    all words. A target stops at ``max_repeats`` times its source; the excess goes to the others by
    weight. That is the level L at which the sum of min(limit, weight * L) is the whole: with
    sources in order of limit / weight, it follows from running sums. One row per source is sorted,
    never the documents.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    in_order = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    rows = per_source.withColumn("rank", in_order).withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("rank") - 1) % len(weights) + 1))
    rows = rows.withColumn("limit", F.col("source_size") * max_repeats)
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = filling.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    rows = rows.withColumn("level", level).withColumn("open", F.col("limit") > F.col("level") * F.col("weight"))
    found = F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), "rank", "level"))).over(everything)["level"]
    target = F.when(F.col("open"), F.col("weight") * found).otherwise(F.col("limit"))
    return rows.select("source", "rank", "source_size", "n_docs", target.alias("target"))


def plan_mixture(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: int = 2,
    block_docs: int = 512,
    shard_words: int = 20_000_000,
    seed: int = 17,
) -> DataFrame:
    """Decide how often each document enters the mixture, and in which output shards.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored. Null and empty
    texts have size 0. Each source's taken words miss its target by half of one of its shorter
    documents at most. The result depends on the rows and ``seed`` only. Returns one row per input row:
    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``copies`` and ``shards``
    (the shard of each copy).
    """
    shared_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("key")).checkpoint()
    total = sized.agg(F.sum("size")).first()[0] or 0
    levels = max(0, int(total * share) // shard_words).bit_length()

    sources = source_targets(sized, weights, share, max_repeats)
    passes = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    sources = sources.withColumns({"n_blocks": F.expr(f"n_docs DIV {block_docs} + 1"), "passes": passes})
    sources = sources.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")).checkpoint()

    placed = sized.join(sources.drop("n_docs").withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    placed = placed.withColumn("block", F.expr("pmod(key, n_blocks)"))
    blocks = placed.groupBy("rank", "block", "passes", "rest", "n_blocks").agg(F.sum("size").alias("words"))
    before = F.coalesce(F.sum("words").over(Window.partitionBy("rank").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.withColumn("room", F.col("rest") - before)

    quota = F.col("passes") * F.col("n_blocks") + F.coalesce(F.max(F.when(F.col("room") > 0, F.col("block") + 1)), F.lit(0))
    quotas = blocks.groupBy("rank", "passes", "n_blocks").agg(quota.alias("quota"))
    shards = split_quotas(quotas, levels, seed)
    drawn = shards.groupBy("rank", "block").agg(F.sort_array(F.collect_list(F.struct("turn", "shard")))["shard"].alias("turns"))
    blocks = blocks.select("rank", "block", "room").join(drawn, ["rank", "block"], "left")

    # The first documents of a block that fit, then the shortest of the others up to the nearest to the target.
    rows = placed.join(blocks, ["rank", "block"])
    block = Window.partitionBy("rank", "block")
    rows = rows.withColumn("run", F.sum("size").over(block.orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("fits", (F.col("room") > 0) & (F.col("run") <= F.col("room")))
    rows = rows.withColumn("left", F.col("room") - F.coalesce(F.max(F.when(F.col("fits"), F.col("run"))).over(block), F.lit(0)))
    short = F.sum(F.when(~F.col("fits"), F.col("size")).otherwise(0)).over(block.orderBy("size", "key", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("extra", F.col("fits") | ((F.col("room") > 0) & (short - F.col("size") / 2 <= F.col("left"))))
    rows = rows.withColumn("copies", (F.col("passes") + F.col("extra").cast("int")).cast("int"))
    shards_of = F.slice(F.coalesce("turns", F.array().cast("array<int>")), 1, F.col("copies"))
    return rows.select("doc_id", "source", "size", "source_size", "target", "copies", shards_of.alias("shards"))


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal each source's blocks among ``2 ** levels`` shards.

    The tree holds only counts: one array of quotas per node. A leaf then draws a run of each
    source's blocks, disjoint from all other leaves' runs. Returns ``rank`` (of the source),
    ``block``, ``turn`` (how many times the block was drawn before) and ``shard``.
    """
    ordered = F.sort_array(F.collect_list(F.struct("rank", "quota")))
    root = quotas.agg(ordered["quota"].alias("quotas"), ordered["rank"].alias("ranks")).withColumn("node", F.lit(0))

    def halve(nodes: DataFrame, level: int) -> DataFrame:
        split = nodes.withColumn("lefts", F.expr(LEFT_QUOTAS.format(seed=seed * 64 + level)))
        right = F.zip_with("quotas", "lefts", lambda q, x: q - x)
        children = F.array(F.struct((F.col("node") * 2).alias("node"), F.col("lefts").alias("quotas")), F.struct((F.col("node") * 2 + 1).alias("node"), right.alias("quotas")))
        return split.select("ranks", F.explode(children).alias("child")).select("ranks", "child.*")

    leaves = reduce(halve, range(levels), root)
    runs = leaves.select(F.col("node").alias("shard"), F.explode(F.arrays_zip("ranks", "quotas")).alias("x")).select("shard", F.col("x.ranks").alias("rank"), F.col("x.quotas").alias("n"))
    end = F.sum("n").over(Window.partitionBy("rank").orderBy("shard"))
    runs = runs.withColumn("end", end).where("n > 0").select("rank", "shard", F.explode(F.sequence(F.col("end") - F.col("n"), F.col("end") - 1)).alias("draw"))
    return runs.join(quotas, "rank").select("rank", F.expr("draw % n_blocks").alias("block"), F.expr("draw DIV n_blocks").alias("turn"), "shard")


def mix(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mixture itself: every copy of every taken document with all its columns and
    ``mixture_shard`` (which replaces a column of that name, as when a mixture is mixed again),
    shards together and each in random order. Options are those of ``plan_mixture``."""
    docs = docs.drop("mixture_shard")
    plan = plan_mixture(docs, seed=seed, **options).where("copies > 0").select(F.col("doc_id").alias("taken_id"), "shards").dropDuplicates(["taken_id"])
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id")).join(plan, F.col("id").eqNullSafe(F.col("taken_id")))
    copies = rows.select("row", "id", F.posexplode("shards").alias("turn", "shard"))
    copies = copies.withColumn("place", F.xxhash64(F.lit(seed), "shard", "turn", "id")).repartition("shard").sortWithinPartitions("shard", "place")
    return copies.select("row.*", F.col("shard").alias("mixture_shard"))
