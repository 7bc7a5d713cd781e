"""The flat advisory tables: vulnerabilities, their six child collections and the product tree.

Each function takes the landed-documents DataFrame and returns a lazy plan. Landed copies of a
``doc_id`` count once; records and ids repeated inside a document stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnsheet.functions.keys import list_to_key
from vulnsheet.operators.documents import distinct_documents, elements, family_items, vulnerability_fields
from vulnsheet.operators.nested import (
    drop_strict,
    explode_list,
    filter_family,
    flatten_structs,
    prefix_columns,
    slice_records,
    unnest_path,
    unnest_records,
)

KEYS = ("doc_id", "doc_key")


def select_release(docs: DataFrame, keys=("2023-Jul",)) -> DataFrame:
    """The landed rows of the given release months (exact doc_key match; an empty list selects
    nothing). With documents stored partitioned by doc_key this is a partition filter."""
    return docs.where(F.col("doc_key").isin(list(keys)))


def vulnerabilities(docs: DataFrame) -> DataFrame:
    """One row per Vulnerability element, with its position in the array (from 0)."""
    e = elements(docs, "CVE", "Ordinal", "Title")
    flat = e.select(*KEYS, "position", "v.CVE", "v.Ordinal", "v.Title")
    return flatten_structs(flat, keep=KEYS + ("position",))


def sliced_vulnerabilities(docs: DataFrame, start: int = 1, stop: int = 3) -> DataFrame:
    """Only the elements at positions ``start`` .. ``stop - 1`` (the second and third by default)."""
    d = distinct_documents(docs, "doc_key", vulnerability_fields("CVE", "Ordinal", "Title").alias("V"))
    kept = d.select(*KEYS, F.posexplode(slice_records("V", start, stop)).alias("position", "v"))
    flat = kept.select(*KEYS, (F.col("position") + start).alias("position"), "v.CVE", "v.Ordinal", "v.Title")
    return flatten_structs(flat, keep=KEYS + ("position",))


def child_records(docs: DataFrame, collection: str) -> DataFrame:
    """One flattened row per record of a vulnerability's ``collection``, prefixed ``<collection>_``.

    The element's CVE is copied as given into ``<collection>_CVE``; an empty or null list gives no
    row; nested objects become ``_``-joined columns; lists stay lists.
    """
    e = elements(docs, "CVE", collection)
    parents = e.select(*KEYS, F.col("v.CVE").alias("CVE"), F.col("v").getField(collection).alias(collection))
    return unnest_records(parents, collection, meta=["CVE"], prefix=collection + "_")


def revision_history(docs: DataFrame) -> DataFrame:
    return child_records(docs, "RevisionHistory")


def cvss_scores(docs: DataFrame) -> DataFrame:
    return child_records(docs, "CVSSScoreSets")


def notes(docs: DataFrame) -> DataFrame:
    return child_records(docs, "Notes")


def product_statuses(docs: DataFrame) -> DataFrame:
    return child_records(docs, "ProductStatuses")


def threats(docs: DataFrame) -> DataFrame:
    return child_records(docs, "Threats")


def remediations(docs: DataFrame) -> DataFrame:
    """One row per remediation record and product id (null for an empty or null list).

    Affected files are dropped; repeated records and ids stay repeated.
    """
    records = child_records(docs, "Remediations")
    records = drop_strict(records, "Remediations_AffectedFiles")
    return explode_list(records, "Remediations_ProductID").select(*REMEDIATION_COLUMNS)


REMEDIATION_COLUMNS = [
    "doc_id", "doc_key", "Remediations_CVE", "Remediations_Type", "Remediations_SubType",
    "Remediations_Description_Value", "Remediations_URL", "Remediations_Supercedence",
    "Remediations_FixedBuild", "Remediations_RestartRequired_Value", "Remediations_ProductID",
]


def distinct_remediations(docs: DataFrame) -> DataFrame:
    """The exploded remediation rows with whole-row duplicates removed (nulls equal)."""
    return remediations(docs).distinct()


def status_product_rows(docs: DataFrame) -> DataFrame:
    """One row per id of each status's product list; an empty or null list keeps one null row."""
    e = elements(docs, "CVE", "ProductStatuses")
    st = e.select("doc_id", F.col("v.CVE").alias("CVE"), F.explode("v.ProductStatuses").alias("s"))
    return st.select(
        "doc_id", "CVE", F.col("s.Type").alias("status_type"),
        F.posexplode_outer("s.ProductID").alias("position", "product_id"),
    )


def score_product_keys(docs: DataFrame) -> DataFrame:
    """Each score set's product list joined into one text key (``'; '``, list order, '' if empty)."""
    e = elements(docs, "CVE", "CVSSScoreSets", position="vuln_position")
    s = e.select("doc_id", "vuln_position", F.col("v.CVE").alias("CVE"),
                 F.posexplode("v.CVSSScoreSets").alias("set_position", "s"))
    return s.select("doc_id", "vuln_position", "set_position", "CVE",
                    F.col("s.BaseScore").alias("BaseScore"), list_to_key("s.ProductID").alias("product_key"))


def threat_product_keys(docs: DataFrame) -> DataFrame:
    """Each threat's product list (missing: empty) joined into one text key."""
    e = elements(docs, "CVE", "Threats", position="vuln_position")
    t = e.select("doc_id", "vuln_position", F.col("v.CVE").alias("CVE"),
                 F.posexplode("v.Threats").alias("threat_position", "t"))
    return t.select("doc_id", "vuln_position", "threat_position", "CVE",
                    F.col("t.Type").alias("threat_type"), F.col("t.Description.Value").alias("description"),
                    list_to_key("t.ProductID").alias("product_key"))


def product_tree(docs: DataFrame, family: str = "Windows") -> DataFrame:
    """Product id to name table of one family (exact, case-sensitive name) per document.

    A matching family with no items gives one row of nulls; duplicates stay.
    """
    d = distinct_documents(docs, "doc_key", F.col("ProductTree.Branch").alias("Branch"))
    families = unnest_path(d, ["Branch", "Items"], keep=KEYS)
    chosen = filter_family(families, family).select(*KEYS, "Items")
    items = explode_list(chosen, "Items")
    flat = flatten_structs(items.select(*KEYS, F.col("Items.ProductID").alias("ProductID"),
                                        F.col("Items.Value").alias("Value")), keep=KEYS)
    return prefix_columns(flat, "ProductTree_")


def product_catalog_all(docs: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Every product of every family and branch of each document's product tree.

    ``keys`` are the document columns to keep, ``doc_id`` first.
    """
    d = distinct_documents(docs, *keys[1:], F.col("ProductTree.Branch").alias("Branch"))
    b = d.select(*keys, F.explode("Branch").alias("b"))
    f = b.select(*keys, F.col("b.Name").alias("branch"), F.explode("b.Items").alias("f"))
    p = f.select(*keys, "branch", F.col("f.Name").alias("family"), F.explode("f.Items").alias("p"))
    return p.select(*keys, "branch", "family", F.col("p.ProductID").alias("product_id"),
                    F.col("p.Value").alias("product_name"))


# Revision dates arrive in three text forms; each is matched exactly and brought to the first.
REVISION_DATE_FORMS = (
    (r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})$", "$1"),
    (r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})Z$", "$1"),
    (r"^(\d{2})/(\d{2})/(\d{4})$", "$3-$1-$2T00:00:00"),
)


def parse_revision_date(column) -> F.Column:
    """A revision's text date as a timestamp without zone; unknown forms give null."""
    c = F.col(column) if isinstance(column, str) else column
    forms = [F.when(c.rlike(pattern), F.regexp_replace(c, pattern, iso)) for pattern, iso in REVISION_DATE_FORMS]
    return F.coalesce(*forms).try_cast("timestamp_ntz")


def revision_dates(docs: DataFrame) -> DataFrame:
    """Revision records with their text dates read into timestamps."""
    e = elements(docs, "RevisionHistory")
    r = e.select("doc_id", "position", F.posexplode("v.RevisionHistory").alias("revision_position", "r"))
    return r.select("doc_id", "position", "revision_position", F.col("r.Number").alias("number"),
                    F.col("r.Date").alias("date_text"), parse_revision_date(F.col("r.Date")).alias("revised_at"))
