"""The wide vulnerability table and the product-family report.

Two matching rules are offered:

* ``scoped`` (default): children join a score row by document, CVE and product id. Each score
  set's product list is exploded, so every product gets its score. Remediations are
  de-duplicated records.
* ``compat``: the legacy report's keys. A score set's product list becomes one
  ``'; '``-joined text key. Threats join by that key alone, within the document. Remediations are
  exploded, not de-duplicated, and paired with the threat's key, null matching null. Every
  remediation row is kept (a right join). CVE joins treat null as equal to null.

All pieces come from one de-duplicated, ``doc_id``-partitioned projection of the documents, so
the joins below (all keyed by ``doc_id`` first) run without further shuffles. The joins are
written in the order that keeps intermediate results small: the selective family join and the
required remediation join come before the multiplying outer joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnsheet.functions.keys import list_to_key
from vulnsheet.operators.documents import distinct_documents, family_items, vulnerability_fields
from vulnsheet.operators.nested import drop_null_rows, slice_records

VULN_FIELDS = ("CVE", "Ordinal", "Title", "CVSSScoreSets", "RevisionHistory", "ProductStatuses", "Threats",
               "Remediations")

SCORE_COLUMNS = ["CVSSScoreSets_BaseScore", "CVSSScoreSets_TemporalScore", "CVSSScoreSets_Vector",
                 "CVSSScoreSets_ProductID"]
REVISION_COLUMNS = ["RevisionHistory_Number", "RevisionHistory_Date", "RevisionHistory_Description_Value"]
STATUS_COLUMNS = ["ProductStatuses_Type", "ProductStatuses_ProductID"]
THREAT_COLUMNS = ["Threats_Type", "Threats_Description_Value", "Threats_DateSpecified", "Threats_ProductID"]
REMEDIATION_COLUMNS = ["Remediations_Type", "Remediations_SubType", "Remediations_Description_Value",
                       "Remediations_URL", "Remediations_Supercedence", "Remediations_FixedBuild",
                       "Remediations_RestartRequired_Value", "Remediations_ProductID"]
NOTE_COLUMNS = ["Notes_Title", "Notes_Type", "Notes_Ordinal", "Notes_Value"]

WIDE_COLUMNS = (["doc_id", "doc_key", "CVE", "Ordinal", "Title_Value"] + SCORE_COLUMNS + REVISION_COLUMNS
                + STATUS_COLUMNS + THREAT_COLUMNS + REMEDIATION_COLUMNS)
REPORT_COLUMNS = WIDE_COLUMNS + ["ProductTree_Value"]

SCOPED = "scoped"
COMPAT = "compat"
MODES = (SCOPED, COMPAT)


class Pieces:
    """The per-document tables a report joins, all derived from one de-duplicated projection."""

    def __init__(self, docs: DataFrame, positions: tuple[int, int] | None = None, with_notes: bool = False,
                 doc_columns: tuple[str, ...] = ("doc_key",)):
        fields = VULN_FIELDS + (("Notes",) if with_notes else ())
        vulns = vulnerability_fields(*fields)
        if positions is not None:
            vulns = slice_records(vulns, *positions)
        self.doc_columns = doc_columns
        # One struct column, so every piece reads the same de-duplicated subtree and Spark runs
        # the scan and the doc_id exchange once, reusing it for all pieces.
        packed = F.struct(*[F.col(c) for c in doc_columns], vulns.alias("V"), family_items().alias("F"))
        deduped = distinct_documents(docs, packed.alias("d"))
        self.docs = deduped.select("doc_id", *[F.col("d").getField(c).alias(c) for c in doc_columns],
                                   F.col("d.V").alias("V"), F.col("d.F").alias("F"))
        keys = ["doc_id", *doc_columns]
        self.keys = keys
        self.elements = self.docs.select(*keys, F.explode("V").alias("v")).select(
            *keys, F.col("v.CVE").alias("CVE"), F.col("v.Ordinal").alias("Ordinal"),
            F.col("v.Title.Value").alias("Title_Value"), "v")

    def _children(self, collection: str, with_doc_columns: bool = False) -> DataFrame:
        keys = self.keys if with_doc_columns else ["doc_id"]
        return self.elements.select(*keys, "CVE", F.explode(F.col("v").getField(collection)).alias("r"))

    def score_sets(self) -> DataFrame:
        """Score sets with the element's own columns, product list kept."""
        return self.elements.select(*self.keys, "CVE", "Ordinal", "Title_Value",
                                    F.explode("v.CVSSScoreSets").alias("s")).select(
            *self.keys, "CVE", "Ordinal", "Title_Value",
            F.col("s.BaseScore").alias("CVSSScoreSets_BaseScore"),
            F.col("s.TemporalScore").alias("CVSSScoreSets_TemporalScore"),
            F.col("s.Vector").alias("CVSSScoreSets_Vector"),
            F.col("s.ProductID").alias("score_products"))

    def revisions(self) -> DataFrame:
        return self._children("RevisionHistory").select(
            "doc_id", F.col("CVE").alias("rev_cve"),
            F.col("r.Number").alias("RevisionHistory_Number"), F.col("r.Date").alias("RevisionHistory_Date"),
            F.col("r.Description.Value").alias("RevisionHistory_Description_Value"))

    def statuses(self) -> DataFrame:
        return self._children("ProductStatuses").select(
            "doc_id", F.col("CVE").alias("status_cve"),
            F.col("r.Type").alias("ProductStatuses_Type"), F.col("r.ProductID").alias("ProductStatuses_ProductID"))

    def threats(self) -> DataFrame:
        return self._children("Threats").select(
            "doc_id", F.col("CVE").alias("threat_cve"),
            F.col("r.Type").alias("Threats_Type"), F.col("r.Description.Value").alias("Threats_Description_Value"),
            F.col("r.DateSpecified").alias("Threats_DateSpecified"), F.col("r.ProductID").alias("threat_products"))

    def remediations(self) -> DataFrame:
        """Remediation records without affected files, product list kept."""
        return self._children("Remediations", with_doc_columns=True).select(
            "doc_id", *[c for c in self.doc_columns], F.col("CVE").alias("rem_cve"),
            F.col("r.Type").alias("Remediations_Type"), F.col("r.SubType").alias("Remediations_SubType"),
            F.col("r.Description.Value").alias("Remediations_Description_Value"),
            F.col("r.URL").alias("Remediations_URL"), F.col("r.Supercedence").alias("Remediations_Supercedence"),
            F.col("r.FixedBuild").alias("Remediations_FixedBuild"),
            F.col("r.RestartRequired.Value").alias("Remediations_RestartRequired_Value"),
            F.col("r.ProductID").alias("rem_products"))

    def notes(self) -> DataFrame:
        return self._children("Notes").select(
            "doc_id", F.col("CVE").alias("note_cve"), F.col("r.Title").alias("Notes_Title"),
            F.col("r.Type").alias("Notes_Type"), F.col("r.Ordinal").alias("Notes_Ordinal"),
            F.col("r.Value").alias("Notes_Value"))

    def family_products(self, family: str | None) -> DataFrame:
        """(doc_id, family, product id, name) of product items with a name; one family or all."""
        f = self.docs.select("doc_id", F.explode("F").alias("f"))
        f = f.where("f.Name is not null" if family is None else F.col("f.Name") == F.lit(family))
        items = f.select("doc_id", F.col("f.Name").alias("family"), F.explode("f.Items").alias("i")).select(
            F.col("doc_id").alias("tree_doc_id"), "family", F.col("i.ProductID").alias("tree_product"),
            F.col("i.Value").alias("ProductTree_Value"))
        return drop_null_rows(items, "ProductTree_Value")


def _eq(a: Column, b: Column, null_safe: bool) -> Column:
    return a.eqNullSafe(b) if null_safe else a == b


def _local(piece: DataFrame) -> DataFrame:
    """Mark a piece for a sort-merge join.

    Both sides are already hash-partitioned by doc_id, so the merge join adds no exchange. A
    broadcast would be chosen from estimates that ignore how much an explode multiplies rows.
    """
    return piece.hint("merge")


# ----------------------------------------------------------------------------------------------
# Joins. Each takes the running wide table and one piece; every condition starts with doc_id.
# ----------------------------------------------------------------------------------------------

def join_scores(vulns: DataFrame, scores: DataFrame, mode: str = COMPAT) -> DataFrame:
    """Vulnerability rows left-joined to score sets by CVE (compat: null CVE equals null CVE)."""
    s = scores.select(F.col("doc_id").alias("s_doc_id"), F.col("CVE").alias("s_cve"), *SCORE_COLUMNS)
    cond = (vulns["doc_id"] == s["s_doc_id"]) & _eq(vulns["CVE"], s["s_cve"], mode == COMPAT)
    return vulns.join(_local(s), cond, "left").drop("s_doc_id", "s_cve")


def join_revisions(wide: DataFrame, revisions: DataFrame, mode: str = SCOPED) -> DataFrame:
    """Multiply each row by its CVE's revisions (one null row when none)."""
    r = revisions.withColumnRenamed("doc_id", "r_doc_id")
    cond = (wide["doc_id"] == r["r_doc_id"]) & _eq(wide["CVE"], r["rev_cve"], mode == COMPAT)
    return wide.join(_local(r), cond, "left").drop("r_doc_id", "rev_cve")


def join_statuses(wide: DataFrame, statuses: DataFrame, mode: str = SCOPED) -> DataFrame:
    """Multiply each row by its CVE's product statuses, whatever the product."""
    s = statuses.withColumnRenamed("doc_id", "st_doc_id")
    cond = (wide["doc_id"] == s["st_doc_id"]) & _eq(wide["CVE"], s["status_cve"], mode == COMPAT)
    return wide.join(_local(s), cond, "left").drop("st_doc_id", "status_cve")


def join_notes(wide: DataFrame, notes: DataFrame) -> DataFrame:
    """Multiply each row by its CVE's notes (one null row when none)."""
    n = notes.withColumnRenamed("doc_id", "n_doc_id")
    cond = (wide["doc_id"] == n["n_doc_id"]) & (wide["CVE"] == n["note_cve"])
    return wide.join(_local(n), cond, "left").drop("n_doc_id", "note_cve")


def join_threats(wide: DataFrame, threats: DataFrame, mode: str = SCOPED) -> DataFrame:
    """Attach threats to score rows.

    scoped: threats of the same CVE whose product list holds the row's product id.
    compat: threats of the same document whose joined product key equals the row's score key,
    whatever their CVE; a missing threat list has key ''.
    """
    if mode == COMPAT:
        t = threats.select(F.col("doc_id").alias("t_doc_id"), *THREAT_COLUMNS[:-1],
                           list_to_key("threat_products").alias("Threats_ProductID"))
        cond = (wide["doc_id"] == t["t_doc_id"]) & (wide["CVSSScoreSets_ProductID"] == t["Threats_ProductID"])
        return wide.join(_local(t), cond, "left").drop("t_doc_id")
    t = _threats_by_product(threats).withColumnRenamed("doc_id", "t_doc_id")
    cond = ((wide["doc_id"] == t["t_doc_id"]) & (wide["CVE"] == t["threat_cve"])
            & (wide["CVSSScoreSets_ProductID"] == t["Threats_ProductID"]))
    return wide.join(_local(t), cond, "left").drop("t_doc_id", "threat_cve")


def _threats_by_product(threats: DataFrame) -> DataFrame:
    return threats.select("doc_id", "threat_cve", *THREAT_COLUMNS[:-1], F.explode(F.array_distinct("threat_products")).alias("Threats_ProductID"))


def _remediation_rows(remediations: DataFrame, mode: str) -> DataFrame:
    if mode == COMPAT:
        # exploded per product id, repeated records kept; empty or null list: one null id
        return remediations.select("*", F.explode_outer("rem_products").alias("Remediations_ProductID")).drop(
            "rem_products")
    # scoped: distinct records (product list included), one row per distinct id they list
    return remediations.distinct().select(
        "*", F.explode_outer(F.array_distinct("rem_products")).alias("Remediations_ProductID")).drop("rem_products")


def join_remediations(wide: DataFrame, remediations: DataFrame, mode: str = SCOPED, how: str = "right") -> DataFrame:
    """Pair remediation rows with score rows.

    scoped: same CVE and product id. compat: the remediation's product id equals the row's threat
    key, null equal to null, whatever the CVE. ``how='right'`` keeps every remediation row (an
    unpaired one carries only the document keys and its own columns); ``how='inner'`` keeps only
    paired rows.
    """
    rem = _remediation_rows(remediations, mode)
    keys = [c for c in rem.columns if c in wide.columns]
    rem = rem.withColumnsRenamed({k: "rem_" + k for k in keys})
    left = wide.withColumnsRenamed({k: "row_" + k for k in keys})
    if mode == COMPAT:
        cond = (left["row_doc_id"] == rem["rem_doc_id"]) & left["Threats_ProductID"].eqNullSafe(
            rem["Remediations_ProductID"])
    else:
        cond = ((left["row_doc_id"] == rem["rem_doc_id"]) & (left["CVE"] == rem["rem_cve"])
                & (left["CVSSScoreSets_ProductID"] == rem["Remediations_ProductID"]))
    joined = left.join(_local(rem), cond, how)
    out = joined.withColumnsRenamed({"rem_" + k: k for k in keys})
    return out.drop("rem_cve", *["row_" + k for k in keys])


def join_product_names(wide: DataFrame, products: DataFrame, keep_family: bool = False) -> DataFrame:
    """Inner join on the score row's product id, adding ``ProductTree_Value`` (rows of other
    families and null names are removed; a product defined twice gives two rows)."""
    cond = (wide["doc_id"] == products["tree_doc_id"]) & (wide["CVSSScoreSets_ProductID"] == products["tree_product"])
    joined = wide.join(_local(products), cond, "inner").drop("tree_doc_id", "tree_product")
    joined = drop_null_rows(joined, "ProductTree_Value")
    return joined if keep_family else joined.drop("family")


# ----------------------------------------------------------------------------------------------
# Pipelines
# ----------------------------------------------------------------------------------------------

def _scoped_score_rows(p: Pieces) -> DataFrame:
    s = p.score_sets()
    return s.select("*", F.explode_outer("score_products").alias("CVSSScoreSets_ProductID")).drop("score_products")


def _compat_score_rows(p: Pieces) -> DataFrame:
    """Element rows left-joined to score sets by CVE (null equal to null), score list as text key."""
    s = p.score_sets().select(
        "doc_id", "CVE", "CVSSScoreSets_BaseScore", "CVSSScoreSets_TemporalScore", "CVSSScoreSets_Vector",
        list_to_key("score_products").alias("CVSSScoreSets_ProductID"))
    vulns = p.elements.drop("v")
    return join_scores(vulns, s, COMPAT)


def _scoped_rows(p: Pieces, products: DataFrame | None, rem_how: str) -> DataFrame:
    rows = _scoped_score_rows(p)
    if products is not None:
        rows = join_product_names(rows, products, keep_family=True)
    rows = join_remediations(rows, p.remediations(), SCOPED, how="inner" if products is not None else rem_how)
    rows = join_threats(rows, p.threats(), SCOPED)
    rows = join_revisions(rows, p.revisions(), SCOPED)
    return join_statuses(rows, p.statuses(), SCOPED)


def _compat_rows(p: Pieces, products: DataFrame | None, rem_how: str) -> DataFrame:
    rows = _compat_score_rows(p)
    if products is not None:
        # Rows whose score key names no product of the family leave the report in the end, so the
        # family join is applied first; the right join below then pairs only reportable rows.
        rows = join_product_names(rows, products, keep_family=True)
    rows = join_revisions(rows, p.revisions(), COMPAT)
    rows = join_statuses(rows, p.statuses(), COMPAT)
    rows = join_threats(rows, p.threats(), COMPAT)
    return join_remediations(rows, p.remediations(), COMPAT, how="inner" if products is not None else rem_how)


def _rows(p: Pieces, mode: str, products: DataFrame | None, rem_how: str = "right") -> DataFrame:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    return _scoped_rows(p, products, rem_how) if mode == SCOPED else _compat_rows(p, products, rem_how)


def denormalize(docs: DataFrame, mode: str = SCOPED, positions: tuple[int, int] | None = None,
                remediation_join: str = "right") -> DataFrame:
    """The wide table of vulnerabilities, scores, revisions, statuses, threats and remediations.

    No family filter: products of every family, and ids missing from the product tree, stay.
    ``remediation_join='inner'`` keeps only remediation rows paired with a score row.
    """
    p = Pieces(docs, positions)
    return _rows(p, mode, None, remediation_join).select(*WIDE_COLUMNS)


def product_report(docs: DataFrame, family: str = "Windows", mode: str = SCOPED,
                   positions: tuple[int, int] | None = None, include_notes: bool = False) -> DataFrame:
    """The wide table for the products of one family (exact name), with product names.

    ``positions=(1, 3)`` keeps only the second and third vulnerability of each document;
    ``include_notes`` multiplies each row by its CVE's notes.
    """
    p = Pieces(docs, positions, with_notes=include_notes)
    rows = _rows(p, mode, p.family_products(family))
    columns = REPORT_COLUMNS
    if include_notes:
        rows = join_notes(rows, p.notes())
        columns = REPORT_COLUMNS + NOTE_COLUMNS
    return rows.select(*columns)


def family_reports(docs: DataFrame, mode: str = SCOPED) -> DataFrame:
    """The report of every family at once, with the family name in column ``family``.

    One plan for all families: score rows join every product item, and a product listed in two
    families of a document appears under each.
    """
    p = Pieces(docs)
    rows = _rows(p, mode, p.family_products(None))
    return rows.select("family", *REPORT_COLUMNS)


def sampled_report(docs: DataFrame, fraction: float = 0.01, seed: int = 17, family: str = "Windows") -> DataFrame:
    """Each report row kept independently with probability ``fraction`` (Bernoulli sampling).

    The draw is a hash of the seed, the row's content and its number among equal rows, so a seed
    gives the same sample however the rows are partitioned.
    """
    rows = product_report(docs, family)
    numbered = rows.select(F.struct("*").alias("row"), F.xxhash64(*rows.columns).alias("content"))
    numbered = numbered.withColumn("copy", F.row_number().over(Window.partitionBy("content").orderBy("content")))
    draw = F.pmod(F.xxhash64(F.lit(seed), "content", "copy"), F.lit(1_000_000_007))
    return numbered.where(draw < fraction * 1_000_000_007).select("row.*")


def _counts(rows: DataFrame, name: str, **keys: str) -> DataFrame:
    """Number of rows for each value of the columns in ``keys``, named by its keywords."""
    return rows.groupBy(*(F.col(column).alias(key) for key, column in keys.items())).agg(F.count("*").alias(name))


def _with(rows: DataFrame, counts: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join counts by ``keys``, null equal to null."""
    other = counts.withColumnsRenamed({k: f"other_{k}" for k in keys})
    same = reduce(Column.__and__, (rows[k].eqNullSafe(other[f"other_{k}"]) if k != "doc_id" else rows[k] == other["other_doc_id"] for k in keys))
    return rows.join(_local(other), same, how).drop(*(f"other_{k}" for k in keys))


def report_row_counts(docs: DataFrame, family: str = "Windows", mode: str = SCOPED) -> DataFrame:
    """Number of report rows for each ``doc_id``, ``cve`` and ``product_id`` (of the score set), without
    building the rows.

    All rows of such a group share their join keys, so each join multiplies the group by the number of
    rows it finds, or by one where a left join finds none. Only these numbers are joined.
    """
    p, cve, product = Pieces(docs), ["doc_id", "cve"], ["doc_id", "product_id"]
    names = _counts(p.family_products(family), "names", doc_id="tree_doc_id", product_id="tree_product")
    revisions = _counts(p.revisions(), "revisions", doc_id="doc_id", cve="rev_cve")
    statuses = _counts(p.statuses(), "statuses", doc_id="doc_id", cve="status_cve")
    remediations = _remediation_rows(p.remediations(), mode)
    once = lambda name: F.greatest(F.coalesce(name, F.lit(0)), F.lit(1))
    if mode == SCOPED:
        rows = _counts(_scoped_score_rows(p), "sets", doc_id="doc_id", cve="CVE", product_id="CVSSScoreSets_ProductID").where("cve is not null and product_id is not null")
        rows = _with(rows, names, product, "inner")
        rows = _with(rows, _counts(remediations, "fixes", doc_id="doc_id", cve="rem_cve", product_id="Remediations_ProductID"), [*cve, "product_id"], "inner")
        rows = _with(rows, _counts(_threats_by_product(p.threats()), "threats", doc_id="doc_id", cve="threat_cve", product_id="Threats_ProductID"), [*cve, "product_id"])
        paired = F.col("fixes") * once("threats")
    else:
        sets = p.score_sets().withColumn("key", list_to_key("score_products"))
        rows = _with(_counts(sets, "scores", doc_id="doc_id", cve="CVE", product_id="key"), names, product, "inner")
        rows = _with(rows, _counts(p.elements, "sets", doc_id="doc_id", cve="CVE"), cve).withColumn("sets", F.col("sets") * F.col("scores"))
        threats = p.threats().withColumn("key", list_to_key("threat_products"))
        rows = _with(rows, _counts(threats, "threats", doc_id="doc_id", product_id="key"), product)
        # rows without a threat have a null key there, which meets the remediations without a product
        fixes = _counts(remediations, "fixes", doc_id="doc_id", product_id="Remediations_ProductID")
        rows = rows.withColumn("wanted", F.when(F.col("threats") > 0, F.col("product_id")))
        rows = _with(rows, fixes.withColumnRenamed("product_id", "wanted"), ["doc_id", "wanted"], "inner")
        paired = F.col("fixes") * once("threats")
    total = F.col("sets") * F.col("names") * paired
    rows = _with(_with(rows, revisions, cve), statuses, cve)
    return rows.select("doc_id", "cve", "product_id", (total * once("revisions") * once("statuses")).alias("rows"))


def report_mode_diff(docs: DataFrame, family: str = "Windows") -> DataFrame:
    """How the scoped report differs from the compat one, by document, CVE and scored products.

    ``change`` is 'gained' for what only the scoped report has, 'lost' for what only the compat
    report has, 'resized' where their numbers of rows differ, else 'same'.
    """
    none = F.lit(0).cast("long")
    counted = lambda mode, scoped, compat: report_row_counts(docs, family, mode).select("doc_id", "cve", "product_id", scoped.alias("scoped_rows"), compat.alias("compat_rows"))
    both = counted(SCOPED, F.col("rows"), none).unionByName(counted(COMPAT, none, F.col("rows")))
    totals = both.groupBy("doc_id", "cve", "product_id").agg(
        F.sum("scoped_rows").alias("scoped_rows"), F.sum("compat_rows").alias("compat_rows"))
    change = F.when(F.col("compat_rows") == 0, "gained").when(F.col("scoped_rows") == 0, "lost").when(
        F.col("scoped_rows") == F.col("compat_rows"), "same").otherwise("resized")
    return totals.withColumn("change", change)
