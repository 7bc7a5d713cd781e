"""One consolidated record per vulnerability over all feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnsheet.functions.keys import cve_id, feed_id
from vulnsheet.operators.documents import elements, flat, non_null
from vulnsheet.plans.analytics import AFFECTED, EXPLOIT_STATUS, SEVERITY, VENDOR_FIX, exploit_flag

# Severities from worst to mildest.
SEVERITIES = ("critical", "important", "moderate", "low")


def current_documents(docs: DataFrame) -> DataFrame:
    """The rows of each publisher document's current version: the latest release, then the largest doc_id."""
    newest = docs.groupBy("tracking_id").agg(F.max(F.struct("current_release", "doc_id")).alias("x")).select("x.doc_id")
    return docs.join(newest, "doc_id", "left_semi")


def _of_type(records: str, kind: int) -> Column:
    return F.filter(F.coalesce(F.col(f"v.{records}"), F.array()), lambda r: r["Type"] == kind)


def _facts(kind: str, values: Column) -> Column:
    return F.transform(F.array_distinct(non_null(values)), lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("value")))


def cve_master_records(docs: DataFrame) -> DataFrame:
    """One row per CVE of the current document versions, its elements in all feeds pooled.

    ``title`` is the first one that is not null, from the newest document on; ``severity`` the worst stated;
    ``affected`` lists known affected products, ``unfixed`` those of them without a vendor fix, ``updates``
    the fixes. Lists are sorted and have no duplicates or nulls.

    One pass: every element becomes facts (a product, a fix, its feed), equal facts are merged before
    they are moved, and only distinct ones meet in a CVE's row. The feed's fact carries the single values.
    """
    rows = elements(current_documents(docs), "CVE", "Title", "Threats", "CVSSScoreSets", "ProductStatuses", "Remediations", doc_columns=("feed", "current_release"))
    rows = rows.withColumn("cve", cve_id("v.CVE")).where("cve is not null")
    text = lambda r: r["Description"]["Value"]
    rank = lambda r: F.nullif(F.array_position(F.array(*map(F.lit, SEVERITIES)), F.lower(F.trim(text(r)))), F.lit(0))
    fixes = _of_type("Remediations", VENDOR_FIX)
    updates = F.filter(F.transform(fixes, lambda r: F.trim(text(r))), lambda u: u != "")
    title = F.col("v.Title.Value")
    singles = {
        "title": F.when(title.isNotNull(), F.struct("current_release", "doc_id", (-F.col("position")).alias("place"), title.alias("title"))),
        "severity": -F.array_min(F.transform(_of_type("Threats", SEVERITY), rank)),
        "exploited": F.exists(_of_type("Threats", EXPLOIT_STATUS), lambda r: F.coalesce(exploit_flag(text(r)), F.lit(False))),
        "max_score": F.array_max(F.coalesce(F.col("v.CVSSScoreSets.BaseScore"), F.array().cast("array<double>"))),
    }
    facts = F.concat(
        _facts("affected", flat(F.transform(_of_type("ProductStatuses", AFFECTED), lambda s: s["ProductID"]))),
        _facts("fixed", flat(F.transform(fixes, lambda r: r["ProductID"]))), _facts("update", updates),
        F.array(F.struct(F.lit("feed").alias("kind"), feed_id("feed").alias("value"))))
    rows = rows.select("cve", *(c.alias(n) for n, c in singles.items()), F.explode(facts).alias("fact"))
    rows = rows.select("cve", "fact.*", *(F.when(F.col("fact.kind") == "feed", F.col(n)).alias(n) for n in singles))
    merged = rows.groupBy("cve", "kind", "value").agg(*(F.max(n).alias(n) for n in singles))
    every = lambda kind: F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.col("value")))).alias(kind)
    pooled = merged.groupBy("cve").agg(*(F.max(n).alias(n) for n in singles), *map(every, ("affected", "fixed", "update")), F.count_if(F.col("kind") == "feed").alias("feeds"))
    severity = F.when(F.col("severity").isNotNull(), F.get(F.array(*map(F.lit, SEVERITIES)), (-F.col("severity") - 1).cast("int")))
    return pooled.select(
        "cve", F.col("title.title").alias("title"), severity.alias("severity"), "exploited", "max_score", "affected",
        F.array_except("affected", "fixed").alias("unfixed"), F.col("update").alias("updates"), "feeds")
