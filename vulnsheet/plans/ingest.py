"""Ingest landed JSON files: validate, land valid documents by release month, quarantine the rest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsheet.operators.documents import family_items, non_null
from vulnsheet.plans.report import product_report
from vulnsheet.sources.cvrf_json import documents_from_files, file_summary, quarantine_rows, read_json_files, validate_files
from vulnsheet.streaming.core import batch_path, committed_batches, write_batch


def _last_batch(spark: SparkSession, folder: str) -> int:
    """Number of the newest batch whose write to ``folder`` finished; 0 for none."""
    return max(committed_batches(spark, folder), default=0)


def _batches(spark: SparkSession, folder: str, last: int) -> DataFrame:
    return spark.read.parquet(folder).where(F.col("batch_id") <= last).drop("batch_id")


def _land(files: DataFrame, out_dir: str, batch: int) -> None:
    """Write a batch's documents, quarantine rows and, last, its status rows."""
    checked = validate_files(files).persist()
    try:
        landed = documents_from_files(checked).withColumnRenamed("doc_id", "file_id")
        write_batch(landed, os.path.join(out_dir, "documents"), batch, partition_by=["doc_key"])
        write_batch(quarantine_rows(checked), os.path.join(out_dir, "quarantine"), batch)
        write_batch(file_summary(checked), os.path.join(out_dir, "status"), batch)
    finally:
        checked.unpersist()


def ingest_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Land valid documents under ``<out>/documents`` (partitioned by doc_key) and bad files under
    ``<out>/quarantine``; files already recorded by an earlier run are skipped.

    The file ids of a batch are written to ``<out>/planned`` before anything else, and its status
    rows after everything else. A run that finds a planned batch without status redoes exactly
    that batch, replacing its partial output, before it plans one for the files that came since.
    So every file lands once, wherever a run stopped. Returns the per-file summary (id, feed,
    doc_key, validity, reason, tracking id, vulnerabilities) over this and earlier runs.
    """
    spark = files.sparkSession
    planned_dir, status_dir = os.path.join(out_dir, "planned"), os.path.join(out_dir, "status")
    planned, done = _last_batch(spark, planned_dir), _last_batch(spark, status_dir)
    if planned > done:
        unfinished = spark.read.parquet(batch_path(planned_dir, planned))
        _land(files.join(unfinished, "file_id", "left_semi"), out_dir, planned)
    new = files.select("file_id")
    if planned:
        new = new.join(_batches(spark, planned_dir, planned), "file_id", "left_anti")
    if not planned or not new.isEmpty():
        planned += 1
        write_batch(new, planned_dir, planned)
        _land(files.join(spark.read.parquet(batch_path(planned_dir, planned)), "file_id", "left_semi"), out_dir, planned)
    return _batches(spark, status_dir, planned)


def report_from_files(files: DataFrame, out_dir: str, family: str = "Windows") -> DataFrame:
    """The family report over the valid landed files (doc_id = file_id).

    Bodies are parsed once: valid documents land as parquet under ``<out>/documents`` and
    invalid files are listed in ``<out>/quarantine``; the report then reads the landed table,
    so its scan is pruned to the fields the report uses.
    """
    spark = files.sparkSession
    docs_dir = os.path.join(out_dir, "documents")
    checked = validate_files(files).persist()
    try:
        quarantine_rows(checked).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
        documents_from_files(checked).write.mode("overwrite").parquet(docs_dir)
    finally:
        checked.unpersist()
    return product_report(spark.read.parquet(docs_dir), family)


def load_json_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load downloaded advisory files as a table that every report can read.

    Reads all ``.json`` files below ``folder`` and writes the valid ones to ``<out>/documents`` with
    ``ProductTree`` and ``Vulnerability`` as reports expect them (``doc_id`` is a hash of the file's path),
    and the others by name to ``<out>/quarantine``. Returns one row per valid file, read back from the
    table: its name and key, what identifies the document, and its numbers of vulnerabilities and
    products.
    """
    tracking = F.col("doc.DocumentTracking")
    checked = validate_files(read_json_files(spark, folder))
    parsed_dir = os.path.join(out_dir, "parsed")
    checked.write.mode("overwrite").parquet(parsed_dir)  # bodies are parsed once
    checked = spark.read.schema(checked.schema).parquet(parsed_dir)
    docs = checked.where("valid").select(
        F.xxhash64("path").alias("doc_id"), "file_name", "feed", "doc_key", tracking["Identification"]["ID"]["Value"].alias("tracking_id"),
        tracking["Version"].alias("revision"), F.col("doc.DocumentTitle.Value").alias("doc_title"), tracking["CurrentReleaseDate"].alias("current_release"),
        F.col("doc.ProductTree").alias("ProductTree"), F.col("doc.Vulnerability").alias("Vulnerability"))
    docs_dir = os.path.join(out_dir, "documents")
    docs.write.mode("overwrite").parquet(docs_dir)
    quarantine_rows(checked, "file_name", "path").write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    items = F.flatten(non_null(F.transform(family_items(), lambda f: f["Items"])))
    return spark.read.schema(docs.schema).parquet(docs_dir).select(
        "file_name", "doc_key", "tracking_id", "revision", "doc_title", "current_release",
        F.array_size("Vulnerability").cast("int").alias("vulnerabilities"), F.coalesce(F.array_size(items), F.lit(0)).cast("int").alias("products"))
