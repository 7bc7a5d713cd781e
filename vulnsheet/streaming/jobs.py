"""The streaming jobs. Each has a core ``run_*`` function (source path, output folder, optional early
stop) and a ``(spark, data_dir)`` job that runs it to completion and returns the final table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnsheet.functions.keys import feed_id
from vulnsheet.operators.documents import vulnerability_fields
from vulnsheet.plans.analytics import exploited_rows
from vulnsheet.plans.report import REPORT_COLUMNS, VULN_FIELDS, product_report
from vulnsheet.session import new_output_dir, tune
from vulnsheet.sources.cvrf_json import documents_from_files, file_summary, quarantine_rows, validate_files
from vulnsheet.sources.fs import committed, exists
from vulnsheet.sources.tables import table_path
from vulnsheet.streaming.core import batch_path, landing_stream, read_sink, run_to_completion, write_batch


def _dirs(out_dir: str) -> tuple[str, str]:
    return os.path.join(out_dir, "sink"), os.path.join(out_dir, "checkpoint")


# --- landing de-duplication ---------------------------------------------------------------------

LANDING_COLUMNS = ["doc_id", "feed", "tracking_id", "doc_key", "revision", "landed_at"]


def run_landing_dedup(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None,
                      max_batches: int | None = None) -> DataFrame:
    """Pass each landed doc_id once. The de-duplication state has no watermark: a re-delivery is
    dropped however late it comes (the RocksDB state store keeps the seen ids on disk)."""
    sink, checkpoint = _dirs(out_dir)
    stream = landing_stream(spark, source, files_per_batch).select(*LANDING_COLUMNS).dropDuplicates(["doc_id"])
    run_to_completion(stream, lambda df, i: write_batch(df, sink, i), checkpoint, max_batches=max_batches)
    return final_landings(spark, sink)


def final_landings(spark: SparkSession, sink: str) -> DataFrame:
    schema = spark.read.parquet(sink).drop("batch_id").schema
    rows = read_sink(spark, sink, schema)
    return rows.groupBy("doc_id").agg(*[F.first(c).alias(c) for c in LANDING_COLUMNS[1:-1]],
                                      F.min("landed_at").alias("landed_at")).select(*LANDING_COLUMNS)


def landing_dedup_stream(spark, data_dir):
    """Each landed doc_id once, from the landing stream."""
    tune(spark)
    return run_landing_dedup(spark, table_path(data_dir, "advisory_docs"), new_output_dir(spark, "landing_dedup"))


# --- first exploited alert per CVE --------------------------------------------------------------

ALERT_SCHEMA = "cve string, doc_id bigint, feed string, landed_at timestamp_ntz"


def run_exploited_alerts(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None,
                         max_batches: int | None = None) -> DataFrame:
    """One alert per CVE, naming its earliest exploited landing (then smallest doc_id).

    A batch that reports a CVE without an alert sends the alerts of all documents present in the
    source by then, so the result does not depend on how a backlog is cut into batches, and a
    backlog is searched once. A sent alert is final: CVEs alerted by earlier batches are skipped,
    and a replayed batch keeps the alerts that it wrote.
    """
    sink, checkpoint = _dirs(out_dir)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        if committed(spark, batch_path(sink, batch_id)):
            return
        earlier = read_sink(spark, sink, ALERT_SCHEMA, before=batch_id).select("cve")
        new = exploited_rows(df, doc_columns=("doc_id",)).join(earlier, "cve", "left_anti")
        if new.isEmpty():
            write_batch(spark.createDataFrame([], ALERT_SCHEMA), sink, batch_id)
            return
        present = spark.read.schema(df.schema).parquet(source)
        ex = exploited_rows(present, doc_columns=("doc_id", "feed", "landed_at"))
        first = ex.groupBy("cve").agg(F.min(F.struct("landed_at", "doc_id", "feed")).alias("f")).select(
            "cve", F.col("f.doc_id").alias("doc_id"), F.col("f.feed").alias("feed"),
            F.col("f.landed_at").alias("landed_at"))
        write_batch(first.join(earlier, "cve", "left_anti"), sink, batch_id)

    run_to_completion(landing_stream(spark, source, files_per_batch), on_batch, checkpoint, max_batches=max_batches)
    return read_sink(spark, sink, ALERT_SCHEMA).drop("batch_id")


def exploited_alert_stream(spark, data_dir):
    """One alert per CVE the first time a landed document reports it exploited."""
    tune(spark)
    return run_exploited_alerts(spark, table_path(data_dir, "advisory_docs"), new_output_dir(spark, "alerts"))


# --- daily counts per feed ----------------------------------------------------------------------

COUNT_SCHEMA = "feed string, day date, documents bigint, vulnerabilities bigint"


def run_feed_window_counts(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None,
                           max_batches: int | None = None) -> DataFrame:
    """Documents and vulnerabilities per feed and release day, updated as rows land.

    Landed copies are dropped by a stateful de-duplication on doc_id; the daily aggregation runs
    in update mode with no watermark, so a row landing hundreds of days late still updates its
    day. The sink is a table partitioned by day with one row per feed and day. A batch replaces only
    the partitions of the days it touched.
    """
    sink, checkpoint = _dirs(out_dir)
    totals, merged = os.path.join(out_dir, "totals"), os.path.join(out_dir, "merged")
    s = landing_stream(spark, source, files_per_batch).select(
        "doc_id", feed_id("feed").alias("feed"), F.to_date("current_release").alias("day"),
        F.coalesce(F.array_size("Vulnerability"), F.lit(0)).cast("long").alias("n"))
    counts = s.dropDuplicates(["doc_id"]).groupBy("feed", "day").agg(
        F.count("*").alias("documents"), F.sum("n").alias("vulnerabilities"))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, totals, batch_id)
        # stored before the sink changes: a batch stopped while it replaces partitions repeats just that
        if not committed(spark, batch_path(merged, batch_id)):
            new = spark.read.schema(COUNT_SCHEMA).parquet(batch_path(totals, batch_id))
            write_batch(touched_days(feed_counts(spark, sink), new), merged, batch_id)
        replace_days(spark.read.schema(COUNT_SCHEMA).parquet(batch_path(merged, batch_id)), sink)

    run_to_completion(counts, on_batch, checkpoint, output_mode="update", max_batches=max_batches)
    return feed_counts(spark, sink)


def feed_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The table of daily counts, empty before the first batch."""
    if not exists(spark, sink):
        return spark.createDataFrame([], COUNT_SCHEMA)
    return spark.read.schema(COUNT_SCHEMA).parquet(sink).select("feed", "day", "documents", "vulnerabilities")


def touched_days(table: DataFrame, new: DataFrame) -> DataFrame:
    """All rows of the days that ``new`` has totals for, its totals in place of the table's."""
    days = new.select(F.col("day").alias("touched")).distinct()
    old = table.join(days, F.col("day").eqNullSafe(F.col("touched")), "left_semi")
    rows = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    latest = F.max(F.struct("is_new", "documents", "vulnerabilities")).alias("x")
    return rows.groupBy("feed", "day").agg(latest).select("feed", "day", "x.documents", "x.vulnerabilities")


def replace_days(rows: DataFrame, sink: str) -> None:
    """Replace the partitions of the days in ``rows``; all other days stay as they are."""
    rows.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(sink)


def feed_window_counts_stream(spark, data_dir):
    """Documents and vulnerabilities per feed and release day, updated as rows land."""
    tune(spark)
    return run_feed_window_counts(spark, table_path(data_dir, "advisory_docs"), new_output_dir(spark, "feed_counts"))


# --- incremental family report ------------------------------------------------------------------

VERSION_SCHEMA = "tracking_id string, doc_id bigint, current_release timestamp_ntz"


def run_incremental_report(spark: SparkSession, source: str, out_dir: str, family: str = "Windows",
                           files_per_batch: int | None = None, max_batches: int | None = None) -> DataFrame:
    """Keep the family report of each publisher document's current version.

    Each batch finds, per tracking_id, the newest version it holds (latest release, then larger
    doc_id). Where that beats the version recorded by earlier batches, the batch records it and
    writes the report rows of that version. The report is the rows written with each tracking
    id's newest recorded version. A version released earlier, however late it lands, never wins.
    """
    sink, checkpoint = _dirs(out_dir)
    versions_sink = os.path.join(out_dir, "versions")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # the batch feeds the version check, the report pieces and the final join: cache it once,
        # without the notes and other fields that no report has
        df = batch.select("doc_id", "doc_key", "tracking_id", "current_release", "ProductTree",
                          vulnerability_fields(*VULN_FIELDS).alias("Vulnerability")).persist()
        try:
            write_current(df, batch_id)
        finally:
            df.unpersist()

    def write_current(df: DataFrame, batch_id: int) -> None:
        best = df.groupBy("tracking_id").agg(F.max(F.struct("current_release", "doc_id")).alias("b")).select(
            "tracking_id", F.col("b.doc_id").alias("doc_id"), F.col("b.current_release").alias("current_release"))
        known = read_sink(spark, versions_sink, VERSION_SCHEMA, before=batch_id).groupBy("tracking_id").agg(
            F.max(F.struct("current_release", "doc_id")).alias("k"))
        newer = best.join(known, "tracking_id", "left").where(
            F.col("k").isNull() | (F.struct("current_release", "doc_id") > F.col("k"))).select(
            "tracking_id", "doc_id", "current_release").persist()
        try:
            write_batch(newer, versions_sink, batch_id)
            chosen = df.join(newer.select("doc_id", "tracking_id"), ["doc_id", "tracking_id"], "left_semi")
            rows = product_report(chosen, family)
            tracked = rows.join(newer.select("doc_id", "tracking_id"), "doc_id")
            write_batch(tracked.select("tracking_id", *REPORT_COLUMNS), sink, batch_id)
        finally:
            newer.unpersist()

    run_to_completion(landing_stream(spark, source, files_per_batch), on_batch, checkpoint, max_batches=max_batches)
    return current_report(spark, sink, versions_sink)


def current_report(spark: SparkSession, sink: str, versions_sink: str) -> DataFrame:
    versions = read_sink(spark, versions_sink, VERSION_SCHEMA)
    w = Window.partitionBy("tracking_id").orderBy(F.col("current_release").desc(), F.col("doc_id").desc())
    current = versions.withColumn("r", F.row_number().over(w)).where("r = 1").select("tracking_id", "doc_id",
                                                                                      "batch_id")
    schema = spark.read.parquet(sink).drop("batch_id").schema
    rows = read_sink(spark, sink, schema)
    return rows.join(current, ["tracking_id", "doc_id", "batch_id"], "left_semi").select("tracking_id",
                                                                                           *REPORT_COLUMNS)


def incremental_report_stream(spark, data_dir):
    """The family report of each publisher document's current version, kept up to date."""
    tune(spark)
    return run_incremental_report(spark, table_path(data_dir, "advisory_docs"), new_output_dir(spark, "incremental"))


# --- continuous ingest of landed JSON files -----------------------------------------------------

STATUS_SCHEMA = ("file_id bigint, feed string, doc_key string, valid boolean, reason string, tracking_id string, "
                 "vulnerabilities int")


def run_files_ingest(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None,
                     max_batches: int | None = None) -> DataFrame:
    """Validate landed JSON files as they arrive: valid documents land partitioned by doc_key, bad
    files go to quarantine, and a status row records each file."""
    sink, checkpoint = _dirs(out_dir)
    docs_dir = os.path.join(out_dir, "documents")
    quarantine_dir = os.path.join(out_dir, "quarantine")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        checked = validate_files(df).persist()
        try:
            write_batch(documents_from_files(checked), docs_dir, batch_id, partition_by=["doc_key"])
            write_batch(quarantine_rows(checked), quarantine_dir, batch_id)
            write_batch(file_summary(checked), sink, batch_id)
        finally:
            checked.unpersist()

    run_to_completion(landing_stream(spark, source, files_per_batch), on_batch, checkpoint, max_batches=max_batches)
    return read_sink(spark, sink, STATUS_SCHEMA).drop("batch_id")


def cvrf_files_stream_ingest(spark, data_dir):
    """Continuous validation and landing of JSON files, with quarantine."""
    tune(spark)
    return run_files_ingest(spark, table_path(data_dir, "cvrf_files"), new_output_dir(spark, "files_ingest"))
