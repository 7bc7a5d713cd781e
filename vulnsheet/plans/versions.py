"""Document versions: current versions, changes between consecutive versions, product history.

A publisher document (``tracking_id``) arrives as several versions (distinct ``doc_id``); its
versions are ordered by ``current_release``, then ``doc_id``. Rows landed late count like any
other, since order comes from the release time, never from the landing time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnsheet.functions.keys import cve_id, feed_id
from vulnsheet.operators.documents import distinct_documents, family_items, vulnerability_fields

VERSION_ORDER = ("current_release", "doc_id")


def latest_document_versions(docs: DataFrame) -> DataFrame:
    """One row per tracking_id: its current version (latest release, then largest doc_id)."""
    d = docs.select("tracking_id", "doc_id", "feed", "doc_key", "revision", "current_release", "landed_at")
    current = F.max(F.struct("current_release", "doc_id", "feed", "doc_key", "revision"))
    g = d.groupBy("tracking_id").agg(
        current.alias("c"), F.count_distinct("doc_id").alias("versions"),
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
    return g.select("tracking_id", F.col("c.doc_id").alias("doc_id"), F.col("c.feed").alias("feed"),
                    F.col("c.doc_key").alias("doc_key"), F.col("c.revision").alias("revision"),
                    F.col("c.current_release").alias("current_release"), "versions", "first_landed", "last_landed")


def consecutive_versions(docs: DataFrame) -> DataFrame:
    """(tracking_id, from_doc_id, to_doc_id) for each pair of consecutive versions."""
    v = docs.select("tracking_id", "doc_id", "current_release").distinct()
    w = Window.partitionBy("tracking_id").orderBy(*VERSION_ORDER)
    return v.select("tracking_id", F.lag("doc_id").over(w).alias("from_doc_id"),
                    F.col("doc_id").alias("to_doc_id")).where(F.col("from_doc_id").isNotNull())


def _doc_cves(docs: DataFrame) -> DataFrame:
    d = docs.select("doc_id", F.col("Vulnerability.CVE").alias("cves"))
    e = d.select("doc_id", F.explode("cves").alias("cve"))
    return e.select("doc_id", cve_id("cve").alias("cve")).where(F.col("cve").isNotNull()).distinct()


def doc_revision_diff(docs: DataFrame) -> DataFrame:
    """CVEs added or removed between consecutive versions of each publisher document."""
    pairs = consecutive_versions(docs)
    cves = _doc_cves(docs)
    later = pairs.join(cves.withColumnRenamed("doc_id", "to_doc_id"), "to_doc_id")
    added = later.join(cves.withColumnRenamed("doc_id", "from_doc_id"), ["from_doc_id", "cve"], "left_anti")
    earlier = pairs.join(cves.withColumnRenamed("doc_id", "from_doc_id"), "from_doc_id")
    removed = earlier.join(cves.withColumnRenamed("doc_id", "to_doc_id"), ["to_doc_id", "cve"], "left_anti")
    cols = ["tracking_id", "from_doc_id", "to_doc_id", "cve"]
    return added.select(*cols, F.lit("added").alias("change")).unionByName(
        removed.select(*cols, F.lit("removed").alias("change")))


def cve_score_changes(docs: DataFrame) -> DataFrame:
    """CVEs whose highest base score differs between consecutive versions (null differs from a number)."""
    pairs = consecutive_versions(docs)
    d = docs.select("doc_id", F.explode(vulnerability_fields("CVE", "CVSSScoreSets")).alias("v"))
    per = d.select("doc_id", cve_id("v.CVE").alias("cve"), F.explode_outer("v.CVSSScoreSets.BaseScore").alias("s"))
    scores = per.where(F.col("cve").isNotNull()).groupBy("doc_id", "cve").agg(F.max("s").alias("score"))
    old = scores.select(F.col("doc_id").alias("from_doc_id"), "cve", F.col("score").alias("old_score"))
    new = scores.select(F.col("doc_id").alias("to_doc_id"), "cve", F.col("score").alias("new_score"))
    j = pairs.join(old, "from_doc_id").join(new, ["to_doc_id", "cve"])
    return j.where(~F.col("old_score").eqNullSafe(F.col("new_score"))).select(
        "tracking_id", "from_doc_id", "to_doc_id", "cve", "old_score", "new_score")


def product_definitions(docs: DataFrame) -> DataFrame:
    """(feed, product_id, doc_id, current_release, family, name) per product item of distinct documents."""
    d = distinct_documents(docs, feed_id("feed").alias("feed"), "current_release", family_items().alias("F"))
    f = d.select("feed", "doc_id", "current_release", F.explode("F").alias("f"))
    i = f.select("feed", "doc_id", "current_release", F.col("f.Name").alias("family"), F.explode("f.Items").alias("i"))
    return i.select("feed", F.col("i.ProductID").alias("product_id"), "doc_id", "current_release", "family",
                    F.col("i.Value").alias("name")).where(F.col("product_id").isNotNull())


def product_name_history(docs: DataFrame) -> DataFrame:
    """Slowly changing dimension of product names: one row per unchanged stretch of documents."""
    defs = product_definitions(docs)
    per_doc = defs.groupBy("feed", "product_id", "doc_id", "current_release").agg(F.min("name").alias("name"))
    w = Window.partitionBy("feed", "product_id").orderBy(*VERSION_ORDER)
    changed = ~F.lag("name").over(w).eqNullSafe(F.col("name")) | F.lag("doc_id").over(w).isNull()
    marked = per_doc.withColumn("stretch", F.sum(changed.cast("int")).over(w))
    stretches = marked.groupBy("feed", "product_id", "stretch").agg(
        F.min(F.struct(*VERSION_ORDER, "name")).alias("first"), F.count("*").alias("documents"))
    w2 = Window.partitionBy("feed", "product_id").orderBy("stretch")
    return stretches.select(
        "feed", "product_id", F.col("first.name").alias("name"),
        F.col("first.current_release").alias("valid_from"),
        F.lead(F.col("first.current_release")).over(w2).alias("valid_to"), "documents")


def product_dimension(docs: DataFrame) -> DataFrame:
    """Current row per feed and product id: latest name and family, first and last seen, documents."""
    defs = product_definitions(docs)
    latest_doc = defs.groupBy("feed", "product_id").agg(
        F.max(F.struct(*VERSION_ORDER)).alias("latest"), F.min("current_release").alias("first_seen"),
        F.max("current_release").alias("last_seen"), F.count_distinct("doc_id").alias("documents"))
    by_name = defs.where(F.col("name").isNotNull()).groupBy("feed", "product_id", "doc_id", "name").agg(
        F.min("family").alias("family"))
    named = by_name.groupBy("feed", "product_id", "doc_id").agg(F.min(F.struct("name", "family")).alias("nf"))
    j = latest_doc.join(named, (latest_doc["feed"] == named["feed"]) & (latest_doc["product_id"] == named["product_id"])
                        & (F.col("latest.doc_id") == named["doc_id"]), "left")
    return j.select(latest_doc["feed"], latest_doc["product_id"], F.col("nf.name").alias("name"),
                    F.col("nf.family").alias("family"), "first_seen", "last_seen", "documents")
