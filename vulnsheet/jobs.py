"""Named jobs: each takes ``(spark, data_dir)``, reads the tables it needs and returns a DataFrame.

``data_dir`` holds one parquet table per name (``advisory_docs.parquet``, ``cvrf_files.parquet``,
``run_requests.parquet``, ``feeds.parquet``). Jobs that also write (exports, quarantine tables,
sinks) write into a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``), so a run never overwrites another run's output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsheet.plans import analytics, cve_records, load, quality, report, runs, supersedence, tables, update_guide as guide, versions
from vulnsheet.session import new_output_dir, tune
from vulnsheet.sources import cvrf_json
from vulnsheet.sources.csv import write_csv
from vulnsheet.sources.tables import read_table


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return read_table(spark, data_dir, "advisory_docs")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return read_table(spark, data_dir, "cvrf_files")


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written once and read back, for jobs that use their result more than once."""
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


# --- advisory tables --------------------------------------------------------------------------

def vulnerabilities(spark, data_dir):
    """One row per vulnerability of each document, with its position."""
    return tables.vulnerabilities(_docs(spark, data_dir))


def sliced_vulnerabilities(spark, data_dir):
    """Only the second and third vulnerability of each document."""
    return tables.sliced_vulnerabilities(_docs(spark, data_dir))


def revision_history(spark, data_dir):
    """Revision records per vulnerability, columns prefixed RevisionHistory_."""
    return tables.revision_history(_docs(spark, data_dir))


def cvss_scores(spark, data_dir):
    """CVSS score sets per vulnerability, columns prefixed CVSSScoreSets_."""
    return tables.cvss_scores(_docs(spark, data_dir))


def notes(spark, data_dir):
    """Notes per vulnerability, columns prefixed Notes_."""
    return tables.notes(_docs(spark, data_dir))


def product_statuses(spark, data_dir):
    """Product statuses per vulnerability; the product list stays a list."""
    return tables.product_statuses(_docs(spark, data_dir))


def threats(spark, data_dir):
    """Threats per vulnerability, including those without products."""
    return tables.threats(_docs(spark, data_dir))


def remediations(spark, data_dir):
    """Remediations per vulnerability and product id, affected files dropped."""
    return tables.remediations(_docs(spark, data_dir))


def distinct_remediations(spark, data_dir):
    """The remediation rows with whole-row duplicates removed."""
    return tables.distinct_remediations(_docs(spark, data_dir))


def status_product_rows(spark, data_dir):
    """One row per product id of each product status (one null row for an empty list)."""
    return tables.status_product_rows(_docs(spark, data_dir))


def score_product_keys(spark, data_dir):
    """Each score set's product list as one '; '-joined text key."""
    return tables.score_product_keys(_docs(spark, data_dir))


def threat_product_keys(spark, data_dir):
    """Each threat's product list (missing: empty) as one text key."""
    return tables.threat_product_keys(_docs(spark, data_dir))


def product_tree(spark, data_dir):
    """Product id to name table of the Windows family per document."""
    return tables.product_tree(_docs(spark, data_dir))


def product_catalog_all(spark, data_dir):
    """Every product of every family and branch of each product tree."""
    return tables.product_catalog_all(_docs(spark, data_dir))


def revision_dates(spark, data_dir):
    """Revision dates read into timestamps from their three text forms."""
    return tables.revision_dates(_docs(spark, data_dir))


def advisory_tables_load(spark, data_dir):
    """All flat advisory tables, stored by release month, with their row counts."""
    return load.load_tables(_docs(spark, data_dir), new_output_dir(spark, "advisory_tables"))


def select_release(spark, data_dir, keys=("2023-Jul",)):
    chosen = tables.select_release(_docs(spark, data_dir), keys)
    return chosen.select("doc_id", "feed", "tracking_id", "doc_key", "revision", "current_release")


# --- reports ----------------------------------------------------------------------------------

def product_report(spark, data_dir):
    """The Windows family report (scoped matching)."""
    return report.product_report(_docs(spark, data_dir))


def product_report_compat(spark, data_dir):
    """The Windows family report with the legacy text keys and right join."""
    return report.product_report(_docs(spark, data_dir), mode=report.COMPAT)


def sliced_compat_report(spark, data_dir):
    """The compat report over the second and third vulnerability of each document only."""
    return report.product_report(_docs(spark, data_dir), mode=report.COMPAT, positions=(1, 3))


def product_report_with_notes(spark, data_dir):
    """The Windows family report multiplied by each CVE's notes."""
    return report.product_report(_docs(spark, data_dir), include_notes=True)


def report_mode_diff(spark, data_dir):
    """What the Windows report gains, loses or multiplies in scoped matching against compat."""
    return report.report_mode_diff(_docs(spark, data_dir))


def denormalize(spark, data_dir):
    """The wide table of every product before names are attached (scoped matching)."""
    return report.denormalize(_docs(spark, data_dir))


def denormalize_compat(spark, data_dir):
    """The wide table with the legacy text keys and right join."""
    return report.denormalize(_docs(spark, data_dir), mode=report.COMPAT)


def denormalize_inner_remediations(spark, data_dir):
    """The compat wide table with remediations joined inner."""
    return report.denormalize(_docs(spark, data_dir), mode=report.COMPAT, remediation_join="inner")


def sampled_report(spark, data_dir):
    """A one-percent Bernoulli sample of the family report."""
    return report.sampled_report(_docs(spark, data_dir))


def family_reports(spark, data_dir):
    """The report of every family at once, also written as CSV folders per family."""
    out = new_output_dir(spark, "family_reports")
    rows = _stored(report.family_reports(_docs(spark, data_dir)), os.path.join(out, "table"))
    write_csv(rows, os.path.join(out, "csv"), partition_by=["family"])
    return rows


def csv_export(spark, data_dir):
    """The family report written as CSV and read back as text."""
    return runs.csv_export(_docs(spark, data_dir), new_output_dir(spark, "csv_export"))


def report_restart_after_stop(spark, data_dir):
    """The family report written month by month, stopped after one batch and restarted."""
    out = new_output_dir(spark, "report_restart")
    docs = _docs(spark, data_dir)
    runs.restartable_report(docs, out, stop_after=1)
    return runs.restartable_report(docs, out)


def release_keys(spark, data_dir):
    """Each run request's release key."""
    tune(spark)
    return runs.release_keys(read_table(spark, data_dir, "run_requests"))


def missing_documents(spark, data_dir):
    """Monthly documents that run requests need but no feed has delivered, with their addresses."""
    docs = _docs(spark, data_dir)
    return runs.missing_documents(read_table(spark, data_dir, "run_requests"), read_table(spark, data_dir, "feeds"), docs)


def monthly_report_run(spark, data_dir):
    """Every run request's report, written as CSV, with its row count."""
    docs = _docs(spark, data_dir)
    requests = read_table(spark, data_dir, "run_requests")
    feeds = read_table(spark, data_dir, "feeds")
    return runs.monthly_report_run(docs, requests, feeds, new_output_dir(spark, "monthly_report_run"))


def reports_by_output(spark, data_dir):
    """Every run request's report, written as CSV into the folder it names and read back."""
    docs = _docs(spark, data_dir)
    requests, feeds = (read_table(spark, data_dir, name) for name in ("run_requests", "feeds"))
    return runs.reports_by_output(docs, requests, feeds, new_output_dir(spark, "reports_by_output"))


# --- landed JSON files ------------------------------------------------------------------------

def ingest_cvrf_files(spark, data_dir):
    """Validate landed JSON files, land valid documents and quarantine the rest."""
    from vulnsheet.plans.ingest import ingest_files
    return ingest_files(_files(spark, data_dir), new_output_dir(spark, "ingest_cvrf_files"))


def scan_documents_strict(spark, data_dir):
    """Parse every landed file; fails on the first malformed body."""
    return cvrf_json.strict_scan(_files(spark, data_dir))


def scan_documents_inferred(spark, data_dir):
    """Parse valid landed files with a schema inferred from the bodies."""
    scanned = cvrf_json.scan_inferred(_files(spark, data_dir))
    return scanned.select("file_id", "doc_key", F.col("doc.DocumentTracking.Identification.ID.Value").alias(
        "tracking_id"), F.size(F.col("doc.Vulnerability")).cast("int").alias("vulnerabilities"), "doc")


def json_product_report(spark, data_dir):
    """The family report built from landed JSON files."""
    from vulnsheet.plans.ingest import report_from_files
    return report_from_files(_files(spark, data_dir), new_output_dir(spark, "json_product_report"))


# --- analytics --------------------------------------------------------------------------------

def affected_products(spark, data_dir):
    """Known-affected products of each CVE across all documents."""
    return analytics.affected_products(_docs(spark, data_dir))


def cves_per_product_month(spark, data_dir):
    """Distinct affecting CVEs per feed, month and product."""
    return analytics.cves_per_product_month(_docs(spark, data_dir))


def top_products_by_cves(spark, data_dir):
    """The ten products with the most affecting CVEs per feed."""
    return analytics.top_products_by_cves(_docs(spark, data_dir))


def max_score_per_product(spark, data_dir):
    """Highest base score, its CVE and scored CVEs per feed and product."""
    return analytics.max_score_per_product(_docs(spark, data_dir))


def cross_feed_cves(spark, data_dir):
    """CVEs published by two or more feeds, with their score range."""
    return analytics.cross_feed_cves(_docs(spark, data_dir))


def cve_first_seen(spark, data_dir):
    """When and where each CVE first appeared."""
    return analytics.cve_first_seen(_docs(spark, data_dir))


def new_cves_by_month(spark, data_dir):
    """CVEs appearing for the first time in each month."""
    return analytics.new_cves_by_month(_docs(spark, data_dir))


def impact_counts(spark, data_dir):
    """Distinct CVEs per impact and month."""
    return analytics.impact_counts(_docs(spark, data_dir))


def severity_counts(spark, data_dir):
    """Distinct CVEs per stated severity and document."""
    return analytics.severity_counts(_docs(spark, data_dir))


def exploited_cves(spark, data_dir):
    """CVEs reported exploited, with first release, feeds and highest score."""
    return analytics.exploited_cves(_docs(spark, data_dir))


def unfixed_affected_products(spark, data_dir):
    """Known-affected products without a vendor fix in the same document."""
    return analytics.unfixed_affected_products(_docs(spark, data_dir))


def approx_distinct_cves_per_feed(spark, data_dir):
    """Estimated distinct CVEs per feed and month (HLL sketches)."""
    return analytics.approx_distinct_cves_per_feed(_docs(spark, data_dir))


def approx_score_quantiles(spark, data_dir):
    """Approximate base-score quantiles per feed."""
    return analytics.approx_score_quantiles(_docs(spark, data_dir))


def approx_top_products(spark, data_dir):
    """The most frequently scored products."""
    return analytics.approx_top_products(_docs(spark, data_dir))


def cve_rollup_cube(spark, data_dir):
    """Distinct CVE counts by feed and month with subtotals and a total."""
    return analytics.cve_rollup_cube(_docs(spark, data_dir))


def note_keyword_search(spark, data_dir):
    """Notes that mention a phrase, with mention counts."""
    return analytics.note_keyword_search(_docs(spark, data_dir))


def family_names(spark, data_dir):
    """Every family name as spelled, with its loose form and usage."""
    return analytics.family_names(_docs(spark, data_dir))


def duplicate_product_ids(spark, data_dir):
    """Product ids defined twice or more in one product tree."""
    return analytics.duplicate_product_ids(_docs(spark, data_dir))


def orphan_product_refs(spark, data_dir):
    """Product ids referenced but not defined in the same document."""
    return analytics.orphan_product_refs(_docs(spark, data_dir))


def late_landings(spark, data_dir):
    """Document versions landed more than 30 days after release."""
    return analytics.late_landings(_docs(spark, data_dir))


def feed_month_gaps(spark, data_dir):
    """Months in which an active feed published nothing."""
    return analytics.feed_month_gaps(read_table(spark, data_dir, "feeds"), _docs(spark, data_dir))


def supersedence_chains(spark, data_dir):
    """Which updates each update replaces, directly or through chains."""
    return supersedence.supersedence_chains(_docs(spark, data_dir))


def patch_plan(spark, data_dir):
    """Updates worth installing for each product, and the CVEs each closes."""
    return supersedence.patch_plan(_docs(spark, data_dir))


def cve_master_records(spark, data_dir):
    """One consolidated record per CVE over all feeds."""
    return cve_records.cve_master_records(_docs(spark, data_dir))


def update_guide(spark, data_dir):
    """Impact, severity, score, updates and fixed builds for each vulnerability and affected product."""
    return guide.update_guide(_docs(spark, data_dir))


def document_validation(spark, data_dir):
    """Irregularity counts per document; invalid ones go to a quarantine table."""
    out = new_output_dir(spark, "document_validation")
    result = _stored(quality.document_validation(_docs(spark, data_dir)), os.path.join(out, "checks"))
    result.where(~F.col("valid")).write.parquet(os.path.join(out, "quarantine"))
    return result


# --- versions ---------------------------------------------------------------------------------

def latest_document_versions(spark, data_dir):
    """The current version of each publisher document, merged idempotently."""
    from vulnsheet.plans.merge import upsert_latest_versions
    return upsert_latest_versions(_docs(spark, data_dir), new_output_dir(spark, "latest_document_versions"))


def doc_revision_diff(spark, data_dir):
    """CVEs added or removed between consecutive document versions."""
    return versions.doc_revision_diff(_docs(spark, data_dir))


def cve_score_changes(spark, data_dir):
    """CVEs whose highest score changed between consecutive versions."""
    return versions.cve_score_changes(_docs(spark, data_dir))


def product_name_history(spark, data_dir):
    """Each product's name over time, one row per unchanged stretch."""
    return versions.product_name_history(_docs(spark, data_dir))


def product_dimension_merge(spark, data_dir):
    """The current name and family of each product, merged idempotently."""
    from vulnsheet.plans.merge import upsert_product_dimension
    return upsert_product_dimension(_docs(spark, data_dir), new_output_dir(spark, "product_dimension_merge"))


def cvss_vector_metrics(spark, data_dir):
    """Each distinct CVSS vector split into version and metrics."""
    return analytics.cvss_vector_metrics(_docs(spark, data_dir))


def cvss_recompute(spark, data_dir):
    """CVSS v3.1 scores recomputed from vectors, with mismatches flagged."""
    return analytics.cvss_recompute(_docs(spark, data_dir))


def affected_files_index(spark, data_dir):
    """Files named by fixes, with the CVEs and updates touching them."""
    return analytics.affected_files_index(_docs(spark, data_dir))


def exploited_classifier(spark, data_dir):
    """Exploit prediction trained on part of the documents, scored on the rest."""
    from vulnsheet.plans import learning
    return learning.exploited_classifier(_docs(spark, data_dir))


def note_topic_clusters(spark, data_dir):
    """Description and FAQ notes grouped into topics."""
    from vulnsheet.plans import learning
    return learning.note_topic_clusters(_docs(spark, data_dir))


def cvss_v30_recompute(spark, data_dir):
    """CVSS v3.0 scores of archived vectors, recomputed and compared with the published ones."""
    tune(spark)
    return analytics.cvss_v30_recompute(read_table(spark, data_dir, "archived_scores"))
