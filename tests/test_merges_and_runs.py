"""Merges are idempotent and order-free; restartable and per-request report runs write what they claim."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import multiset
from vulnsheet.plans import ingest, merge, report, versions
from vulnsheet.sources.tables import read_table


def _merged(upsert, folder, batches):
    """The stored table after merging batches in order."""
    for batch in batches:
        upsert(batch, folder)
    return multiset(merge.read_versioned(batches[0].sparkSession, os.path.join(folder, "current")).collect())


def test_latest_versions_merge_any_order_and_replay(spark, odd, tmp_path):
    docs = read_table(spark, odd, "advisory_docs")
    early = docs.where(F.col("landed_at") < "2020-01-01")
    late = docs.where(~(F.col("landed_at") < "2020-01-01"))
    a = _merged(merge.upsert_latest_versions, str(tmp_path / "a"), [late, early, late])
    b = _merged(merge.upsert_latest_versions, str(tmp_path / "b"), [early, late])
    assert a == b == multiset(versions.latest_document_versions(docs).collect())


def test_product_dimension_merge_any_order(spark, odd, tmp_path):
    docs = read_table(spark, odd, "advisory_docs")
    first = docs.where(F.col("current_release") < "2020-06-01")
    second = docs.where(~(F.col("current_release") < "2020-06-01"))
    a = _merged(merge.upsert_product_dimension, str(tmp_path / "a"), [first, second, first])
    b = _merged(merge.upsert_product_dimension, str(tmp_path / "b"), [second, first])
    assert a == b == multiset(versions.product_dimension(docs).collect())


def _lines(folder):
    files = [f for f in folder.iterdir() if f.suffix == ".csv"]
    assert all(f.read_text().splitlines()[0] == ",".join(report.REPORT_COLUMNS) for f in files) and files
    return files


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_ingest_restarts_after_a_stop_with_new_files(spark, sf001, tmp_path, monkeypatch, writes):
    """Stop once the plan, the documents or the quarantine of a batch is written; then a file comes."""
    files = read_table(spark, sf001, "cvrf_files")
    before = files.where(F.col("file_id") < files.agg(F.max("file_id")).first()[0])
    out, done, write = str(tmp_path), [], ingest.write_batch

    def stopping(*args, **options):
        if len(done) == writes:
            raise InterruptedError
        write(*args, **options)
        done.append(args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "write_batch", stopping)
        ingest.ingest_files(before, out)
    after = ingest.ingest_files(files, out)
    again = ingest.ingest_files(files, out)
    assert after.columns == again.columns == ["file_id", "feed", "doc_key", "valid", "reason", "tracking_id", "vulnerabilities"]
    assert multiset(after.collect()) == multiset(again.collect())
    landed = [r.file_id for r in spark.read.parquet(f"{out}/documents").select("file_id").collect()]
    bad = [r.file_id for r in spark.read.parquet(f"{out}/quarantine").collect()]
    everything = sorted(r.file_id for r in files.collect())
    assert sorted(landed + bad) == sorted(r.file_id for r in after.collect()) == everything


def test_ingest_of_no_files(spark, sf001, tmp_path):
    assert ingest.ingest_files(read_table(spark, sf001, "cvrf_files").limit(0), str(tmp_path)).count() == 0
