"""Results that must not depend on session settings or partitioning."""

from pyspark.sql import functions as F

from vulnsheet import jobs
from vulnsheet.plans.quality import _repeated
from vulnsheet.plans.tables import parse_revision_date


def test_revision_dates_have_no_zone(spark):
    rows = [("2021-03-14T02:30:00",), ("2021-03-14T02:30:00Z",), ("03/14/2021",), ("2021-13-14T02:30:00",), ("14.3.2021",), (None,)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in spark.createDataFrame(rows, "d string").select(parse_revision_date("d").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2021-03-14 02:30:00", "2021-03-14 02:30:00", "2021-03-14 00:00:00", None, None, None]


def test_sample_does_not_depend_on_partitions(spark, sf001):
    found = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for n in ("8", "37"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        found.append(sorted(map(str, jobs.sampled_report(spark, sf001).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]
    rows = jobs.product_report(spark, sf001).count()
    assert abs(len(found[0]) - rows / 100) < 4 * (rows * 0.01 * 0.99) ** 0.5


def test_repeated_texts_are_counted_once(spark):
    rows = [(["a", "b", "a", "a", None, None, "c", "b"],), ([],), (None,)]
    assert [r[0] for r in spark.createDataFrame(rows, "x array<string>").select(_repeated(F.col("x"))).collect()] == [2, 0, None]


def test_validation_without_ansi_mode(spark, odd):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert jobs.document_validation(spark, odd).where("vulnerabilities < 0 or missing_children < 0 or repeated_cves < 0").isEmpty()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
