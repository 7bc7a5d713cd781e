"""Document checks: the irregularities that break a report, flagged before reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnsheet.operators.documents import distinct_documents, family_items, vulnerability_fields

CHILD_COLLECTIONS = ("Notes", "ProductStatuses", "Threats", "CVSSScoreSets", "Remediations", "RevisionHistory")


def _count(array: Column, predicate) -> Column:
    """Elements of ``array`` meeting ``predicate``; 0 for a null array."""
    return F.coalesce(F.array_size(F.filter(array, predicate)), F.lit(0))


def _repeated(texts: Column) -> Column:
    """How many different texts an array holds more than once: equal neighbours in sorted order."""
    start = F.struct(F.lit(None).cast("string").alias("last"), F.lit(False).alias("again"), F.lit(0).alias("n"))

    def step(seen: Column, text: Column) -> Column:
        again = F.coalesce(seen["last"] == text, F.lit(False))
        return F.struct(text.alias("last"), again.alias("again"), (seen["n"] + (again & ~seen["again"]).cast("int")).alias("n"))

    return F.aggregate(F.array_sort(F.filter(texts, lambda t: t.isNotNull())), start, step, lambda seen: seen["n"])


def document_validation(docs: DataFrame, family: str = "Windows") -> DataFrame:
    """Per distinct document: counts of irregularities, and whether it is fit for a report.

    All counts are per-row array expressions, so the only shuffle is the doc_id de-duplication.
    """
    d = distinct_documents(docs, vulnerability_fields("CVE", *CHILD_COLLECTIONS).alias("V"),
                           family_items().alias("F"))
    v = F.col("V")
    missing = _count(v, lambda e: F.exists(F.array(*[e.getField(c).isNull() for c in CHILD_COLLECTIONS]),
                                           lambda x: x))
    sets = F.flatten(F.filter(F.transform(v, lambda e: e.getField("CVSSScoreSets")), lambda x: x.isNotNull()))
    unscored = _count(sets, lambda s: s.isNull() | F.coalesce(F.array_size(s.getField("ProductID")) == 0, F.lit(True)))
    repeated = F.coalesce(_repeated(F.transform(v, lambda e: e.getField("CVE"))), F.lit(0))
    has_family = F.exists(F.col("F"), lambda f: f.getField("Name") == family)
    out = d.select(
        "doc_id", F.coalesce(F.array_size(v), F.lit(0)).cast("int").alias("vulnerabilities"), missing.cast("int").alias("missing_children"),
        unscored.cast("int").alias("unscored_sets"),
        _count(v, lambda e: e.getField("CVE").isNull()).cast("int").alias("null_cves"),
        repeated.cast("int").alias("repeated_cves"), F.coalesce(has_family, F.lit(False)).alias("has_windows"))
    valid = ((F.col("vulnerabilities") >= 2) & (F.col("missing_children") == 0) & (F.col("unscored_sets") == 0)
             & F.col("has_windows"))
    return out.withColumn("valid", valid)
