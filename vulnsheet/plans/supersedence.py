"""Supersedence of security updates: which updates each update replaces, directly or in chains.

Updates of one product replace each other month after month, so almost all of what an update
replaces lies on a few long chains. Updates are dealt into disjoint chains, and reachability is kept
between chains: a row of ``Chains.reach`` says that every update up to position ``q`` of one
chain replaces another chain from position ``p`` on. The number of rows grows with the places where
chains meet, not with the number of pairs. Cycles need no special care. Each step's rows are
written to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnsheet.operators.documents import vulnerability_fields
from vulnsheet.plans.analytics import VENDOR_FIX, cve_rows
from vulnsheet.session import new_output_dir


def supersedence_edges(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(updates, edges): updates are trimmed non-empty vendor-fix texts; u -> v when u names v."""
    d = docs.select(F.explode(F.flatten(F.filter(vulnerability_fields("Remediations").getField("Remediations"),
                                                 lambda x: x.isNotNull()))).alias("r"))
    fixes = d.where(F.col("r.Type") == VENDOR_FIX).select(
        F.trim(F.col("r.Description.Value")).alias("u"), F.col("r.Supercedence").alias("sup"))
    fixes = fixes.where(F.col("u").isNotNull() & (F.col("u") != ""))
    updates = fixes.select(F.col("u").alias("update")).distinct()
    named = fixes.select("u", F.explode(F.split(F.coalesce("sup", F.lit("")), ";")).alias("v"))
    edges = named.select("u", F.trim("v").alias("v")).where(F.col("v") != "").distinct()
    return updates, edges


@dataclass
class Chains:
    """``places`` (node, chain, pos) has every node once; ``reach`` (chain, q, other, p) says that the
    nodes of ``chain`` up to position ``q`` reach ``other`` from position ``p`` on. That a node reaches
    the later ones of its own chain goes without saying."""

    places: DataFrame
    reach: DataFrame

    def reached_from(self, nodes: DataFrame) -> DataFrame:
        """Adds ``other`` and ``p`` to rows with ``chain`` and ``pos``: what each reaches, a row per chain."""
        onward = nodes.withColumns({"other": F.col("chain"), "p": F.col("pos") + 1})
        across = nodes.join(self.reach, "chain").where("q >= pos").drop("q")
        return onward.unionByName(across).groupBy(*nodes.columns, "other").agg(F.min("p").alias("p"))


class Steps:
    """Writes the rows of each step of an iteration to a folder of its own and reads them back."""

    def __init__(self, spark, name: str):
        self.spark, self.folder, self.n = spark, new_output_dir(spark, name), 0

    def save(self, rows: DataFrame) -> DataFrame:
        self.n += 1
        rows.write.parquet(f"{self.folder}/step={self.n}")
        return self.spark.read.parquet(f"{self.folder}/step={self.n}")


def chain_places(nodes: DataFrame, edges: DataFrame, steps: Steps) -> DataFrame:
    """Deal nodes into chains that follow edges: (node, chain, pos), the chain named by its first node.

    Updates are numbered in the order of their release, mostly, so a chain takes only edges that
    run one way in that order (the way of most edges). That rules out cycles. Positions come from
    pointer jumping, in as many rounds as the longest chain's length has binary digits.
    """
    rank = lambda c: F.struct(F.length(c), F.col(c))
    falls = rank("u") > rank("v")
    down, up = edges.where("u <> v").agg(F.count_if(falls), F.count_if(~falls)).first()
    nearest, back = (F.max, F.min) if down >= up else (F.min, F.max)
    links = edges.where("u <> v").where(falls if down >= up else ~falls)
    links = links.groupBy("u").agg(nearest(rank("v")).alias("v")).select("u", F.col("v.v").alias("v"))
    links = links.groupBy("v").agg(back(rank("u")).alias("u")).select(F.col("v").alias("node"), F.col("u.u").alias("before"))
    places = steps.save(nodes.join(links, "node", "left").select(
        "node", F.coalesce("before", "node").alias("chain"), F.col("before").isNotNull().cast("int").alias("pos"), F.lit(True).alias("moved")))
    while not places.where("moved").isEmpty():
        ahead = places.where("pos > 0").select(F.col("node").alias("chain"), F.col("chain").alias("further"), F.col("pos").alias("more"))
        places = steps.save(places.join(ahead, "chain", "left").select(
            "node", F.coalesce("further", "chain").alias("chain"), (F.col("pos") + F.coalesce("more", F.lit(0))).alias("pos"),
            F.col("further").isNotNull().alias("moved")))
    return places.drop("moved")


def _then(first: DataFrame, second: DataFrame) -> DataFrame:
    """What is reached by a row of ``first`` followed by one of ``second``."""
    second = second.select(F.col("chain").alias("other"), F.col("q").alias("until"), F.col("other").alias("last"), F.col("p").alias("start"))
    both = first.join(second, "other").where("p <= until")
    return both.select("chain", "q", F.col("last").alias("other"), F.col("start").alias("p"))


def chained_reach(nodes: DataFrame, edges: DataFrame) -> Chains:
    """Reachability by one or more edges between all ``nodes`` (node), which hold both ends of all ``edges`` (u, v).

    Rows found in one round are joined with all rows known, on either side, so paths double in length
    each round. Rows that another row implies are dropped, and the rest is final when a round adds none.
    """
    steps = Steps(nodes.sparkSession, "supersedence")
    places = chain_places(nodes, edges, steps)
    ends = [places.select(F.col("node").alias(end), F.col("chain").alias(chain), F.col("pos").alias(pos))
            for end, chain, pos in (("u", "chain", "q"), ("v", "other", "p"))]
    found = edges.join(ends[0], "u").join(ends[1], "v").select("chain", "q", "other", "p")
    # a row adds nothing if nodes further down its chain reach as much
    further = Window.partitionBy("chain", "other").orderBy(F.desc("q"), "p", "fresh").rowsBetween(Window.unboundedPreceding, -1)
    known = None
    while True:
        found = found.where("chain <> other or p <= q").groupBy("chain", "q", "other").agg(F.min("p").alias("p")).withColumn("fresh", F.lit(True))
        rows = found if known is None else found.unionByName(known.withColumn("fresh", F.lit(False)))
        rows = steps.save(rows.withColumn("best", F.min("p").over(further)).where("best is null or p < best").drop("best"))
        known, fresh = rows.drop("fresh"), rows.where("fresh").drop("fresh")
        if fresh.isEmpty():
            return Chains(places, known)
        found = _then(fresh, known).unionByName(_then(known, fresh))


def reach_counts(chains: Chains) -> DataFrame:
    """Per node: how many other nodes it reaches (``replaces``) and how many reach it (``replaced_by``).

    Both are running sums along each chain of what changes at a position, so no pairs are listed.
    """
    lengths = chains.places.groupBy(F.col("chain").alias("other")).agg(F.count("*").alias("length"))
    steps = Window.partitionBy("chain", "other").orderBy("q")
    spans = chains.reach.withColumn("low", F.coalesce(F.lag("q").over(steps) + 1, F.lit(0)))
    change = lambda chain, at, out, into: F.struct(F.col(chain).alias("chain"), F.expr(at).cast("int").alias("pos"), F.expr(out).cast("long").alias("out"), F.expr(into).cast("long").alias("into"))
    across = spans.where("chain <> other").join(lengths, "other").select(F.explode(F.array(
        change("chain", "low", "length - p", "0"), change("chain", "q + 1", "p - length", "0"), change("other", "p", "0", "q - low + 1"))).alias("x"))
    # on a cycle a node also reaches those before it on its own chain, from p up to itself
    cycles = spans.where("chain = other and q > p").withColumn("x", F.explode(F.expr("sequence(greatest(low, p + 1), q)")))
    cycles = cycles.select(F.explode(F.array(
        change("chain", "x", "x - p", "-1"), change("chain", "x + 1", "p - x", "0"), change("chain", "p", "0", "1"))).alias("x"))
    changes = across.union(cycles).select("x.*").groupBy("chain", "pos").agg(F.sum("out").alias("out"), F.sum("into").alias("into"))
    along = Window.partitionBy("chain").orderBy("pos")
    total = lambda c: F.coalesce(F.sum(c).over(along), F.lit(0))
    placed = chains.places.join(changes, ["chain", "pos"], "left").join(lengths.withColumnRenamed("other", "chain"), "chain")
    return placed.select("node", (F.col("length") - 1 - F.col("pos") + total("out")).alias("replaces"), (F.col("pos") + total("into")).alias("replaced_by"))


def _all_nodes(updates: DataFrame, edges: DataFrame) -> DataFrame:
    return updates.select(F.col("update").alias("node")).union(edges.select("v")).distinct()


def _stored_edges(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Updates and edges, read from the documents once."""
    steps = Steps(docs.sparkSession, "supersedence_edges")
    return tuple(steps.save(rows) for rows in supersedence_edges(docs))


def supersedence_chains(docs: DataFrame) -> DataFrame:
    """Per update: how many texts it replaces (directly or in chains), how many updates replace it,
    and whether it is current (no update names it)."""
    updates, edges = _stored_edges(docs)
    counts = reach_counts(chained_reach(_all_nodes(updates, edges), edges)).withColumnRenamed("node", "update")
    named = edges.select(F.col("v").alias("update")).distinct().withColumn("named", F.lit(True))
    return updates.join(counts, "update").join(named, "update", "left").select(
        "update", "replaces", "replaced_by", F.col("named").isNull().alias("current"))


def patch_plan(docs: DataFrame) -> DataFrame:
    """For each product, the updates worth installing and how many CVEs each closes.

    An update is left out when another one that also fixes something for the product replaces it,
    directly or in a chain, and isn't replaced by it in turn. ``own_cves`` counts the CVEs the update fixes
    for the product, ``all_cves`` also those fixed by updates it replaces; ``max_score`` is the highest base
    score of the product in any of these. Only a product's first update on each chain is held against the
    others, and only the updates kept are joined with what they replace.
    """
    steps = Steps(docs.sparkSession, "patch_plan")
    rows = cve_rows(docs, "Remediations", "CVSSScoreSets", doc_columns=())
    fixes = rows.select("cve", F.explode("v.Remediations").alias("r")).where(F.col("r.Type") == VENDOR_FIX)
    fixes = fixes.select("cve", F.trim("r.Description.Value").alias("update"), F.explode("r.ProductID").alias("product_id"))
    fixes = steps.save(fixes.where("update <> '' and product_id is not null").distinct())
    scores = rows.select("cve", F.explode("v.CVSSScoreSets").alias("s")).select("cve", F.col("s.BaseScore").alias("score"), F.explode("s.ProductID").alias("product_id"))
    scores = scores.groupBy("product_id", "cve").agg(F.max("score").alias("score"))

    names, edges = _stored_edges(docs)
    chains = chained_reach(_all_nodes(names, edges), edges)
    updates = steps.save(fixes.select("product_id", "update").distinct().join(chains.places.withColumnRenamed("node", "update"), "update"))
    here = updates.select("product_id", F.col("update").alias("by"), F.col("chain").alias("other"), F.col("pos").alias("place"))

    # an earlier update of a chain replaces all that a later one does, so the first one speaks for all
    first = updates.groupBy("product_id", "chain").agg(F.min("pos").alias("pos"))
    under = chains.reached_from(first).join(here, ["product_id", "other"]).where("place >= p").drop("p")
    back = chains.reach.toDF("from_chain", "until", "to_chain", "start")
    mutual = F.expr("other = from_chain and chain = to_chain and place <= until and pos >= start")
    replaced = under.join(back, mutual, "left_anti")
    replaced = replaced.select("product_id", F.col("by").alias("update"))
    kept = steps.save(updates.join(replaced, ["product_id", "update"], "left_anti"))

    closes = chains.reached_from(kept).join(here, ["product_id", "other"]).where("place >= p").select("product_id", "update", "by")
    closes = closes.union(kept.select("product_id", "update", "update"))
    closed = closes.join(fixes.withColumnRenamed("update", "by"), ["product_id", "by"])
    closed = closed.groupBy("product_id", "update", "cve").agg(F.max(F.col("by") == F.col("update")).alias("own"))
    return closed.join(scores, ["product_id", "cve"], "left").groupBy("product_id", "update").agg(
        F.count_if("own").alias("own_cves"), F.count("*").alias("all_cves"), F.max("score").alias("max_score"))
