"""Physical plans: the properties that matter at scale, checked on the executed (adaptive) plan."""

import re

import pytest

from vulnsheet import jobs
from vulnsheet.plans import report
from vulnsheet.sources.tables import read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def executed_plan(df) -> str:
    """The final adaptive plan of ``df`` after running it (collect runs the frame's own plan)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def scans(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*)", plan)


@pytest.mark.parametrize("name", ["product_report", "product_report_compat", "denormalize", "family_reports"])
def test_report_shuffles_documents_once(spark, sf0001, name):
    # the job of all families returns a table it has stored, so its report is planned here
    rows = report.family_reports(read_table(spark, sf0001, "advisory_docs")) if name == "family_reports" else getattr(jobs, name)(spark, sf0001)
    plan = executed_plan(rows)
    assert not [f for f in FORBIDDEN if f in plan]
    # one exchange of the documents by doc_id; every other use of it is a reused exchange
    own = [line for line in plan.splitlines() if "Exchange hashpartitioning(doc_id" in line and "Reused" not in line]
    assert len(own) == 1, own
    assert "ReusedExchange" in plan
    # the remaining joins run inside that partitioning: no other exchange feeds a join
    others = [line for line in plan.splitlines() if re.search(r"\bExchange hashpartitioning\((?!doc_id)", line)]
    if name in ("product_report", "denormalize", "product_report_compat"):
        assert not others, others


def test_report_scan_reads_only_needed_fields(spark, sf0001):
    plan = executed_plan(jobs.product_report(spark, sf0001))
    for schema in scans(plan):
        assert "Acknowledgments" not in schema and "Notes" not in schema and "FullProductName" not in schema
        assert "landed_at" not in schema and "doc_title" not in schema


@pytest.mark.parametrize("name", ["cves_per_product_month", "affected_products", "exploited_cves",
                                  "approx_distinct_cves_per_feed", "cve_rollup_cube", "document_validation",
                                  "orphan_product_refs", "top_products_by_cves", "max_score_per_product"])
def test_analytics_plans(spark, sf0001, name):
    # the job of all families returns a table it has stored, so its report is planned here
    rows = report.family_reports(read_table(spark, sf0001, "advisory_docs")) if name == "family_reports" else getattr(jobs, name)(spark, sf0001)
    plan = executed_plan(rows)
    assert not [f for f in FORBIDDEN if f in plan]
    for schema in scans(plan):
        assert "Acknowledgments" not in schema and "doc_title" not in schema


def test_release_selection_pushes_down(spark, sf0001):
    df = jobs.select_release(spark, sf0001)
    plan = executed_plan(df)
    assert "PushedFilters: [In(doc_key" in plan or "PushedFilters: [IsNotNull(doc_key), EqualTo(doc_key" in plan
