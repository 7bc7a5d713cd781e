"""Streaming jobs: stopped after a batch and restarted, they end with the batch jobs' results."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import multiset
from vulnsheet.functions.keys import feed_id
from vulnsheet.plans import analytics, report
from vulnsheet.plans.merge import current_versions, version_rows
from vulnsheet.sources.tables import read_table
from vulnsheet.streaming import jobs as sj


@pytest.fixture(scope="module")
def landed(spark, sf001, tmp_path_factory):
    """The landed documents of sf0.01 split into five files, landing order kept."""
    folder = str(tmp_path_factory.mktemp("landing") / "docs")
    read_table(spark, sf001, "advisory_docs").repartitionByRange(5, "landed_at").write.parquet(folder)
    return folder


def _run_twice(run, spark, source, out):
    run(spark, source, out, files_per_batch=1, max_batches=2)
    return run(spark, source, out, files_per_batch=1)


def test_landing_dedup_restart(spark, landed, tmp_path):
    out = _run_twice(sj.run_landing_dedup, spark, landed, str(tmp_path / "o"))
    docs = spark.read.parquet(landed)
    expected = docs.groupBy("doc_id").agg(*[F.first(c).alias(c) for c in sj.LANDING_COLUMNS[1:-1]],
                                          F.min("landed_at").alias("landed_at")).select(*sj.LANDING_COLUMNS)
    assert multiset(out.collect()) == multiset(expected.collect())


def _daily_counts(docs):
    d = docs.select("doc_id", feed_id("feed").alias("feed"), F.to_date("current_release").alias("day"),
                    F.coalesce(F.size("Vulnerability"), F.lit(0)).alias("n")).distinct()
    return d.groupBy("feed", "day").agg(F.count("*").alias("documents"), F.sum("n").alias("vulnerabilities"))


def test_feed_window_counts_restart(spark, landed, tmp_path, monkeypatch):
    replace, calls = sj.replace_days, []

    def stopped_half_way(rows, sink):
        calls.append(sink)
        if len(calls) == 2:  # the second batch replaces some of its days, then the job dies
            replace(rows.where("day(day) % 2 = 0"), sink)
            raise RuntimeError("stopped")
        replace(rows, sink)

    monkeypatch.setattr(sj, "replace_days", stopped_half_way)
    with pytest.raises(Exception, match="stopped"):
        sj.run_feed_window_counts(spark, landed, str(tmp_path / "o"), files_per_batch=1)
    out = sj.run_feed_window_counts(spark, landed, str(tmp_path / "o"), files_per_batch=1)
    expected = multiset(_daily_counts(spark.read.parquet(landed)).collect())
    assert multiset(out.collect()) == expected
    # the stored table itself has one row per feed and day
    stored = spark.read.parquet(str(tmp_path / "o" / "sink"))
    assert multiset(stored.select("feed", "day", "documents", "vulnerabilities").collect()) == expected


def test_only_touched_days_are_replaced(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(r, "feed string, day string, documents long, vulnerabilities long").withColumn("day", F.to_date("day"))
    sink = str(tmp_path / "sink")
    sj.replace_days(rows(("a", "2024-01-01", 1, 1), ("b", "2024-01-01", 2, 2), ("a", "2024-01-02", 3, 3), (None, None, 4, 4)), sink)
    before = {f.name: os.stat(f).st_mtime_ns for f in (tmp_path / "sink" / "day=2024-01-02").iterdir()}
    new = rows(("a", "2024-01-01", 5, 6), (None, None, 7, 8))
    changed = spark.createDataFrame(sj.touched_days(sj.feed_counts(spark, sink), new).collect(), sj.COUNT_SCHEMA)
    assert changed.count() == 3
    sj.replace_days(changed, sink)
    got = {(r.feed, r.day and str(r.day)): (r.documents, r.vulnerabilities) for r in sj.feed_counts(spark, sink).collect()}
    assert got == {("a", "2024-01-01"): (5, 6), ("b", "2024-01-01"): (2, 2), ("a", "2024-01-02"): (3, 3), (None, None): (7, 8)}
    assert before == {f.name: os.stat(f).st_mtime_ns for f in (tmp_path / "sink" / "day=2024-01-02").iterdir()}


def test_exploited_alerts_restart(spark, landed, tmp_path):
    out = _run_twice(sj.run_exploited_alerts, spark, landed, str(tmp_path / "o"))
    docs = spark.read.parquet(landed)
    expected = analytics.exploited_cves(docs).select("cve")
    assert out.count() == out.select("cve").distinct().count()
    assert multiset(out.select("cve").collect()) == multiset(expected.collect())
    ok = out.join(analytics.exploited_rows(docs, ("doc_id",)), ["cve", "doc_id"], "left_anti")
    assert ok.count() == 0


def test_alerts_name_the_first_landing_of_all_batches(spark, landed, tmp_path):
    source, out = str(tmp_path / "docs"), str(tmp_path / "o")
    docs = spark.read.parquet(landed)
    middle, last = docs.select(F.percentile(F.unix_seconds(F.col("landed_at").cast("timestamp")), F.array(F.lit(0.5), F.lit(0.9)))).first()[0]
    at = F.unix_seconds(F.col("landed_at").cast("timestamp"))
    for part in (docs.where(at > last), docs.where((at > middle) & (at <= last)), docs.where(at <= middle)):
        part.coalesce(1).write.mode("append").parquet(source)
    first = Window.partitionBy("cve").orderBy("landed_at", "doc_id")
    rows = analytics.exploited_rows(docs, ("doc_id", "feed", "landed_at")).withColumn("n", F.row_number().over(first))
    expected = multiset(rows.where("n = 1").select("cve", "doc_id", "feed", "landed_at").collect())
    sj.run_exploited_alerts(spark, source, out, files_per_batch=1, max_batches=1)
    # a document that lands after the alerts, with an earlier time, changes none: not when the stopped batch runs again either
    earlier = docs.withColumns({"landed_at": F.col("landed_at") - F.expr("interval 9 years"), "doc_id": F.col("doc_id") + 10**9})
    earlier.coalesce(1).write.mode("append").parquet(source)
    assert multiset(sj.run_exploited_alerts(spark, source, out, files_per_batch=1).collect()) == expected


def test_incremental_report_restart(spark, landed, tmp_path):
    out = _run_twice(sj.run_incremental_report, spark, landed, str(tmp_path / "o"))
    docs = spark.read.parquet(landed)
    current = current_versions(version_rows(docs)).select("tracking_id", "doc_id")
    latest = docs.join(current.select("doc_id"), "doc_id", "left_semi")
    expected = report.product_report(latest).join(current, "doc_id").select("tracking_id", *report.REPORT_COLUMNS)
    assert multiset(out.collect()) == multiset(expected.collect())


def test_files_ingest_restart(spark, sf001, tmp_path):
    from vulnsheet.plans.ingest import ingest_files
    source = str(tmp_path / "files")
    read_table(spark, sf001, "cvrf_files").repartition(3).write.parquet(source)
    out = _run_twice(sj.run_files_ingest, spark, source, str(tmp_path / "o"))
    expected = ingest_files(spark.read.parquet(source), str(tmp_path / "batch"))
    assert multiset(out.collect()) == multiset(expected.select(*out.columns).collect())
    landed = spark.read.parquet(os.path.join(str(tmp_path / "o"), "documents"))
    assert landed.count() == out.where("valid").count()
