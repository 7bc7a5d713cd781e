"""Load of all landed documents into stored flat tables, partitioned by release month."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnsheet.plans import tables
from vulnsheet.sources.fs import exists

TABLES = {
    "vulnerabilities": tables.vulnerabilities,
    "revision_history": tables.revision_history,
    "cvss_scores": tables.cvss_scores,
    "notes": tables.notes,
    "product_statuses": tables.product_statuses,
    "threats": tables.threats,
    "remediations": tables.remediations,
    "product_catalog_all": lambda docs: tables.product_catalog_all(docs, tables.KEYS),
}
WITHOUT_DOC_KEY = ("product_catalog_all",)


def load_tables(docs: DataFrame, output_dir: str) -> DataFrame:
    """Store the eight advisory tables of ``docs`` under ``output_dir`` and count their rows by month.

    ``docs`` holds everything landed so far. Only months with a document that no earlier load
    finished are written, each replaced as a whole. The list of loaded documents is extended last, so
    a load that stops half way is made good by the next one. Returns ``table_name``, ``month``,
    ``rows`` and ``documents``, counted from the stored tables.
    """
    spark = docs.sparkSession
    month = F.lower(F.trim("doc_key"))
    ledger = os.path.join(output_dir, "_loaded")
    fresh = docs.select("doc_id", month.alias("month")).distinct()
    if exists(spark, ledger):
        fresh = fresh.join(spark.read.schema("doc_id long, month string").parquet(ledger), "doc_id", "left_anti")
    pending = os.path.join(output_dir, f"_pending-{uuid.uuid4().hex}")
    fresh.write.parquet(pending)
    fresh = spark.read.schema("doc_id long, month string").parquet(pending)
    changed = docs.withColumn("month", month).join(fresh.select("month").distinct(), "month", "left_semi").select(docs.columns)
    counts = []
    for name, table in TABLES.items():
        rows = table(changed).withColumn("month", month)
        if name in WITHOUT_DOC_KEY:
            rows = rows.drop("doc_key")
        path = os.path.join(output_dir, name)
        by_month = rows.hint("rebalance", F.col("month"))
        by_month.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
        stored = spark.read.schema(rows.schema).parquet(path)
        counts.append(stored.groupBy(F.lit(name).alias("table_name"), "month").agg(
            F.count("*").alias("rows"), F.count_distinct("doc_id").alias("documents")))
    fresh.write.mode("append").parquet(ledger)
    return reduce(DataFrame.unionByName, counts)
