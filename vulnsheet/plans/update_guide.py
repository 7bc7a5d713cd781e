"""The table that administrators patch by: what each vulnerability means for each affected product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnsheet.functions.keys import cve_id
from vulnsheet.operators.documents import distinct_documents, elements, family_items, flat
from vulnsheet.operators.nested import drop_tolerant
from vulnsheet.plans.analytics import AFFECTED, IMPACT, SEVERITY, VENDOR_FIX
from vulnsheet.plans.cve_records import SEVERITIES, current_documents

FACT = {"affected": "boolean", "impact": "string", "severity": "int", "score": "double", "update": "string", "build": "string"}


def _facts(records: str, **values) -> Column:
    """A fact for every product that a record lists, with ``values`` taken from the record."""
    def of_record(r: Column) -> Column:
        found = [(values[n](r) if n in values else F.lit(None)).cast(kind).alias(n) for n, kind in FACT.items()]
        return F.transform(r["ProductID"], lambda p: F.struct(p.alias("product_id"), *found))
    return F.coalesce(flat(F.transform(F.col(f"v.{records}"), of_record)), F.array())


def _texts(column: str) -> Column:
    return F.array_sort(F.collect_set(F.nullif(F.trim(column), F.lit(""))))


def update_guide(docs: DataFrame, omit: Sequence[str] = ("Notes_CVE",)) -> DataFrame:
    """One row per current document, CVE and product known to be affected.

    ``impacts``, ``updates`` and ``builds`` are sorted lists without duplicates, empty when the document
    says nothing; ``severity`` is the worst stated, ``max_score`` the highest base score, ``product_name``
    the first name by code point that the document's tree gives the product. A document's elements of one
    CVE are pooled. Columns named in ``omit`` are left out; names that the table lacks change nothing, so
    one list serves exports with and without notes.

    Every record becomes facts about single products. These are grouped within their document, so
    the grouping and the join of names reuse the documents' partitioning.
    """
    current = current_documents(docs)
    text = lambda r: r["Description"]["Value"]
    of_type = lambda kind, value: lambda r: F.when(r["Type"] == kind, value(r))
    rank = lambda r: F.nullif(F.array_position(F.array(*map(F.lit, SEVERITIES)), F.lower(F.trim(text(r)))), F.lit(0))
    facts = F.concat(
        _facts("ProductStatuses", affected=lambda r: r["Type"] == AFFECTED),
        _facts("Threats", impact=of_type(IMPACT, text), severity=of_type(SEVERITY, rank)),
        _facts("CVSSScoreSets", score=lambda r: r["BaseScore"]),
        _facts("Remediations", update=of_type(VENDOR_FIX, text), build=of_type(VENDOR_FIX, lambda r: r["FixedBuild"])))
    rows = elements(current, "CVE", "ProductStatuses", "Threats", "CVSSScoreSets", "Remediations", doc_columns=("tracking_id", "doc_key"))
    rows = rows.select("doc_id", "tracking_id", "doc_key", cve_id("v.CVE").alias("cve"), F.explode(facts).alias("fact"))
    rows = rows.select("doc_id", "tracking_id", "doc_key", "cve", "fact.*").where("cve is not null and product_id is not null")
    guide = rows.groupBy("doc_id", "cve", "product_id").agg(
        F.first("tracking_id").alias("tracking_id"), F.first("doc_key").alias("doc_key"), F.max("affected").alias("affected"),
        _texts("impact").alias("impacts"), F.get(F.array(*map(F.lit, SEVERITIES)), F.min("severity") - 1).alias("severity"),
        F.max("score").alias("max_score"), _texts("update").alias("updates"), _texts("build").alias("builds")).where("affected")

    named = distinct_documents(current, flat(family_items().getField("Items")).alias("items")).select("doc_id", F.explode("items").alias("item"))
    names = named.groupBy("doc_id", F.col("item.ProductID").alias("product_id")).agg(F.min("item.Value").alias("product_name"))
    guide = guide.join(names, ["doc_id", "product_id"], "left").select(
        "tracking_id", "doc_key", "cve", "product_id", "product_name", "impacts", "severity", "max_score", "updates", "builds")
    return drop_tolerant(guide, *omit)
