"""Every job with reference SQL returns the same multiset of rows as that SQL, on regular and on
irregular data (nulls, repeated rows, repeated keys)."""

import os

import pytest

from tests.compare import assert_same_rows
from vulnsheet import jobs
from vulnsheet.streaming import jobs as stream_jobs
from vulnsheet.plans import sql_statements


# Compat matching multiplies rows by design (about 12 million at sf0.01); those jobs are compared
# on sf0.001 unless VULNSHEET_FULL_COMPARE is set, which also runs them on the larger folders.
MULTIPLYING = {"product_report_compat", "denormalize_compat", "denormalize_inner_remediations"}
FULL = bool(os.environ.get("VULNSHEET_FULL_COMPARE"))
CASES = [(n, f) for n in sql_statements.names()
         for f in (("sf001", "odd") if n not in MULTIPLYING or FULL else ("sf0001",))]


@pytest.mark.parametrize("name,folder", CASES)
def test_job_matches_reference_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    job = getattr(jobs, name, None) or getattr(stream_jobs, name)
    df = job(spark, data)
    assert_same_rows(df, data, sql_statements.load(name))
