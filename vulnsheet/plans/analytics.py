"""Cross-document analytics over the landed documents.

Conventions shared by these jobs: a CVE is its text trimmed and upper-cased (nulls ignored), a
feed is trimmed and lower-cased, and a month is the doc_key read case-insensitively. Counting is
by distinct values, so landed copies and repeated versions never count twice. Where a job needs
per-record counts, documents are first de-duplicated on doc_id.

Aggregations rely on Spark's two-phase (partial, then final) aggregation, so a hot key (one
feed, CVE or product holding a large share of the rows) is pre-aggregated on the map side before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnsheet.functions.keys import cve_id, feed_id, month_label, month_start
from vulnsheet.operators.documents import distinct_documents, family_items, flat, records, vulnerability_fields

AFFECTED = 3      # ProductStatuses.Type: known affected
VENDOR_FIX = 2    # Remediations.Type: vendor fix
IMPACT = 0        # Threats.Type: impact
EXPLOIT_STATUS = 1  # Threats.Type: exploit status
SEVERITY = 3      # Threats.Type: severity


def cve_rows(docs: DataFrame, *fields: str, doc_columns=("doc_id",), dedupe: bool = False) -> DataFrame:
    """(doc columns, cve, v) per Vulnerability element with a non-null CVE; ``v`` holds ``fields``."""
    base = ["CVE", *fields]
    vulns = vulnerability_fields(*base).alias("V")
    d = distinct_documents(docs, *[c for c in doc_columns if c != "doc_id"], vulns) if dedupe else docs.select(
        *doc_columns, vulns)
    e = d.select(*doc_columns, F.explode("V").alias("v"))
    return e.select(*doc_columns, cve_id("v.CVE").alias("cve"), "v").where(F.col("cve").isNotNull())


def _sorted_set(column: str | Column) -> Column:
    return F.array_sort(F.collect_set(column))


def affected_products(docs: DataFrame) -> DataFrame:
    """Per CVE: the sorted distinct ids listed as known affected anywhere, and the documents citing it."""
    rows = cve_rows(docs, "ProductStatuses")
    documents = rows.groupBy("cve").agg(F.count_distinct("doc_id").alias("documents"))
    statuses = rows.select("cve", F.explode("v.ProductStatuses").alias("s")).where(F.col("s.Type") == AFFECTED)
    ids = statuses.select("cve", F.explode("s.ProductID").alias("pid")).where(F.col("pid").isNotNull()).distinct()
    products = ids.groupBy("cve").agg(F.array_sort(F.collect_list("pid")).alias("products"))
    return documents.join(products, "cve", "left").select(
        "cve", F.coalesce("products", F.array().cast("array<string>")).alias("products"), "documents")


def affected_rows(docs: DataFrame) -> DataFrame:
    """Distinct (feed, month, doc_id, cve, product_id) where a status of Type 3 lists the product."""
    rows = cve_rows(docs, "ProductStatuses", doc_columns=("doc_id", "feed", "doc_key"))
    st = rows.select("doc_id", feed_id("feed").alias("feed"), month_label("doc_key").alias("month"), "cve",
                     F.explode("v.ProductStatuses").alias("s")).where(F.col("s.Type") == AFFECTED)
    return st.select("doc_id", "feed", "month", "cve", F.explode("s.ProductID").alias("product_id")).where(
        F.col("product_id").isNotNull())


def cves_per_product_month(docs: DataFrame) -> DataFrame:
    """Distinct CVEs known to affect each product per feed and release month."""
    a = affected_rows(docs).select("feed", "month", "product_id", "cve").distinct()
    return a.groupBy("feed", "month", "product_id").agg(F.count("cve").alias("cves"))


def top_products_by_cves(docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most distinct affecting CVEs per feed (ties by id).

    ``row_number() <= k`` over a feed window is planned as a window group limit, which keeps
    only the top rows of each partition before the shuffle, so a large feed is cut down early.
    """
    a = affected_rows(docs).select("feed", "product_id", "cve").distinct()
    counts = a.groupBy("feed", "product_id").agg(F.count("cve").alias("cves"))
    w = Window.partitionBy("feed").orderBy(F.col("cves").desc(), F.col("product_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("feed", F.col("rank").cast("int").alias("rank"), "product_id", "cves")


def scored_products(docs: DataFrame) -> DataFrame:
    """(feed, product_id, cve, score) for every id of every score set."""
    rows = cve_rows(docs, "CVSSScoreSets", doc_columns=("doc_id", "feed"))
    s = rows.select(feed_id("feed").alias("feed"), "cve", F.explode("v.CVSSScoreSets").alias("s"))
    return s.select("feed", "cve", F.col("s.BaseScore").alias("score"),
                    F.explode("s.ProductID").alias("product_id")).where(F.col("product_id").isNotNull())


def max_score_per_product(docs: DataFrame) -> DataFrame:
    """Highest base score, its CVE (smallest on ties) and distinct scored CVEs per feed and product."""
    s = scored_products(docs).distinct()
    best = F.min(F.when(F.col("score").isNotNull(), F.struct((-F.col("score")).alias("neg"), F.col("cve"))))
    g = s.groupBy("feed", "product_id").agg(
        F.max("score").alias("max_score"), best.alias("best"), F.count_distinct("cve").alias("cves"))
    return g.select("feed", "product_id", "max_score", F.col("best.cve").alias("top_cve"), "cves")


def cross_feed_cves(docs: DataFrame) -> DataFrame:
    """CVEs published by two or more feeds, with their feeds and base-score range."""
    rows = cve_rows(docs, "CVSSScoreSets", doc_columns=("feed",))
    feeds = rows.select("cve", feed_id("feed").alias("feed")).distinct().groupBy("cve").agg(
        F.array_sort(F.collect_list("feed")).alias("feeds"))
    scores = rows.select("cve", F.explode("v.CVSSScoreSets.BaseScore").alias("score")).groupBy("cve").agg(
        F.min("score").alias("min_score"), F.max("score").alias("max_score"))
    multi = feeds.where(F.size("feeds") >= 2)
    return multi.join(scores, "cve", "left").select("cve", "feeds", "min_score", "max_score")


def cve_first_seen(docs: DataFrame) -> DataFrame:
    """First publication of each CVE (earliest initial_release, smallest doc_id on ties) and its reach."""
    rows = cve_rows(docs, doc_columns=("doc_id", "feed", "tracking_id", "initial_release"))
    rows = rows.select("cve", "doc_id", "tracking_id", "initial_release", feed_id("feed").alias("feed"))
    g = rows.groupBy("cve").agg(
        F.min(F.struct("initial_release", "doc_id", "feed")).alias("first"),
        F.count_distinct("feed").alias("feeds"),
        F.count_distinct("tracking_id").alias("documents"))
    return g.select("cve", F.col("first.initial_release").alias("first_release"),
                    F.col("first.doc_id").alias("first_doc_id"), F.col("first.feed").alias("first_feed"),
                    "feeds", "documents")


def new_cves_by_month(docs: DataFrame) -> DataFrame:
    """Number of CVEs whose first release month (over all documents) is each month."""
    rows = cve_rows(docs, doc_columns=("doc_key",))
    first = rows.select("cve", month_start("doc_key").alias("m")).where(F.col("m").isNotNull()).groupBy(
        "cve").agg(F.min("m").alias("m"))
    return first.groupBy("m").agg(F.count("*").alias("new_cves")).select(
        F.date_format("m", "yyyy-MMM").alias("month"), "new_cves")


def _threat_rows(docs: DataFrame, threat_type: int, doc_columns) -> DataFrame:
    rows = cve_rows(docs, "Threats", doc_columns=doc_columns)
    t = rows.select(*doc_columns, "cve", F.explode("v.Threats").alias("t")).where(F.col("t.Type") == threat_type)
    return t.select(*doc_columns, "cve", F.trim(F.col("t.Description.Value")).alias("text")).where(
        F.col("text").isNotNull())


def impact_counts(docs: DataFrame) -> DataFrame:
    """Distinct CVEs per impact (Type 0 threat text, trimmed) in each release month, all feeds."""
    t = _threat_rows(docs, IMPACT, ("doc_key",)).select(month_label("doc_key").alias("month"),
                                                        F.col("text").alias("impact"), "cve").distinct()
    return t.groupBy("month", "impact").agg(F.count("cve").alias("cves"))


def severity_counts(docs: DataFrame) -> DataFrame:
    """Distinct CVEs per stated severity (Type 3 threat text, trimmed) in each document version."""
    t = _threat_rows(docs, SEVERITY, ("doc_id",)).select("doc_id", F.col("text").alias("severity"), "cve").distinct()
    return t.groupBy("doc_id", "severity").agg(F.count("cve").alias("cves"))


def exploit_flag(description: Column) -> Column:
    """True when an exploit-status text (``name:value;...``) says Exploited = Yes (case-insensitive)."""
    def says_exploited(pair: Column) -> Column:
        name = F.lower(F.trim(F.substring_index(pair, ":", 1)))
        value = F.lower(F.trim(F.regexp_replace(pair, "^[^:]*:", "")))
        return pair.contains(":") & (name == "exploited") & (value == "yes")
    return F.exists(F.split(description, ";"), says_exploited)


def exploited_rows(docs: DataFrame, doc_columns=("doc_id", "feed", "current_release")) -> DataFrame:
    """(doc columns, cve) where an exploit-status threat of the element says Exploited = Yes."""
    t = _threat_rows(docs, EXPLOIT_STATUS, doc_columns)
    return t.where(exploit_flag(F.col("text"))).select(*doc_columns, "cve")


def exploited_cves(docs: DataFrame) -> DataFrame:
    """CVEs reported exploited anywhere: earliest such release, feeds reporting it, highest score."""
    ex = exploited_rows(docs).select("cve", "current_release", feed_id("feed").alias("feed"))
    first = ex.groupBy("cve").agg(F.min("current_release").alias("first_release"),
                                  F.count_distinct("feed").alias("feeds"))
    scores = cve_rows(docs, "CVSSScoreSets", doc_columns=()).select(
        "cve", F.explode("v.CVSSScoreSets.BaseScore").alias("score"))
    best = scores.join(first.select("cve"), "cve", "left_semi").groupBy("cve").agg(F.max("score").alias("max_score"))
    return first.join(best, "cve", "left").select("cve", "first_release", "feeds", "max_score")


def unfixed_affected_products(docs: DataFrame) -> DataFrame:
    """Per document and CVE: ids known affected (Type 3) that no vendor fix (Type 2) lists."""
    rows = cve_rows(docs, "ProductStatuses", "Remediations")
    affected = rows.select("doc_id", "cve", F.explode("v.ProductStatuses").alias("s")).where(
        F.col("s.Type") == AFFECTED).select("doc_id", "cve", F.explode("s.ProductID").alias("product_id"))
    fixed = rows.select("doc_id", "cve", F.explode("v.Remediations").alias("r")).where(
        F.col("r.Type") == VENDOR_FIX).select("doc_id", "cve", F.explode("r.ProductID").alias("product_id"))
    affected = affected.where(F.col("product_id").isNotNull()).distinct()
    return affected.join(fixed, ["doc_id", "cve", "product_id"], "left_anti")


def approx_distinct_cves_per_feed(docs: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct CVEs per feed and month from mergeable HLL sketches, exact doc counts.

    lg_k = 14 gives about 0.8% relative standard error; small groups stay in the sketch's exact
    list mode. Sketches are built per partition and merged, so no CVE list is ever shuffled.
    """
    d = docs.select("doc_id", feed_id("feed").alias("feed"), month_label("doc_key").alias("month"),
                    F.col("Vulnerability.CVE").alias("cves"))
    groups = d.groupBy("feed", "month")
    documents = groups.agg(F.count_distinct("doc_id").alias("documents"))
    cves = d.select("feed", "month", F.explode("cves").alias("cve")).select(
        "feed", "month", cve_id("cve").alias("cve")).where(F.col("cve").isNotNull())
    sketch = cves.groupBy("feed", "month").agg(F.hll_sketch_agg("cve", lg_k).alias("sk"))
    est = sketch.select("feed", "month", F.hll_sketch_estimate("sk").cast("double").alias("cves_estimate"))
    return documents.join(est, ["feed", "month"], "left").select(
        "feed", "month", F.coalesce("cves_estimate", F.lit(0.0)).alias("cves_estimate"), "documents")


def approx_score_quantiles(docs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of base scores per feed (rank error about n / accuracy)."""
    d = distinct_documents(docs, feed_id("feed").alias("feed"),
                           records("CVSSScoreSets").getField("BaseScore").alias("scores"))
    s = d.select("feed", F.explode_outer("scores").alias("score"))
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    g = s.groupBy("feed").agg(F.count("score").alias("score_sets"), q.alias("q"))
    return g.select("feed", "score_sets", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def approx_top_products(docs: DataFrame, share: float = 0.01, least: int = 20) -> DataFrame:
    """The most frequently scored product ids: all with more than ``share`` of the occurrences, then
    the next most frequent ones until there are ``least``.

    Counts come from one partially aggregated pass and are exact, so they meet any error bound.
    At most ``1 / share`` ids can have such a share, so ranking the first ones is cheap.
    """
    d = distinct_documents(docs, flat(records("CVSSScoreSets").getField("ProductID")).alias("ids"))
    counts = d.select(F.explode("ids").alias("product_id")).where("product_id is not null").groupBy("product_id").agg(F.count("*").alias("count_estimate"))
    total = counts.agg(F.sum("count_estimate").alias("total"))
    order = [F.col("count_estimate").desc(), F.col("product_id")]
    first = counts.orderBy(*order).limit(max(least, int(1 / share) + 1))
    ranked = first.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).join(F.broadcast(total))
    return ranked.where((F.col("rank") <= least) | (F.col("count_estimate") > share * F.col("total"))).select("rank", "product_id", "count_estimate")


def cve_rollup_cube(docs: DataFrame) -> DataFrame:
    """Distinct CVEs and score-set counts by feed and month, with feed subtotals and a grand total."""
    per_doc = distinct_documents(
        docs, feed_id("feed").alias("feed"), month_label("doc_key").alias("month"),
        F.aggregate(F.col("Vulnerability.CVSSScoreSets"), F.lit(0).cast("long"),
                    lambda acc, s: acc + F.coalesce(F.array_size(s), F.lit(0))).alias("n_sets"))
    level = (F.when(F.grouping_id() == 0, 0).when(F.grouping_id() == 1, 1).otherwise(2)).cast("int")
    sets = per_doc.rollup("feed", "month").agg(F.coalesce(F.sum("n_sets"), F.lit(0)).cast("long").alias("score_sets"),
                                               level.alias("level"))
    cves = cve_rows(docs, doc_columns=("feed", "doc_key")).select(
        feed_id("feed").alias("feed"), month_label("doc_key").alias("month"), "cve").distinct()
    counts = cves.rollup("feed", "month").agg(F.count_distinct("cve").alias("cves"), level.alias("level"))
    j = sets.join(counts, (sets["level"] == counts["level"]) & sets["feed"].eqNullSafe(counts["feed"])
                  & sets["month"].eqNullSafe(counts["month"]), "left")
    return j.select(sets["level"], sets["feed"], sets["month"], F.coalesce(counts["cves"], F.lit(0)).alias("cves"),
                    "score_sets")


def note_keyword_search(docs: DataFrame, phrase: str = "use after free") -> DataFrame:
    """Notes whose text mentions ``phrase`` (Unicode lower-case, non-overlapping, left to right)."""
    needle = phrase.lower()
    d = distinct_documents(docs, vulnerability_fields("CVE", "Title", "Notes").alias("V"))
    e = d.select("doc_id", F.posexplode("V").alias("position", "v"))
    n = e.select("doc_id", "position", F.col("v.CVE").alias("cve"), F.col("v.Title.Value").alias("title"),
                 F.posexplode("v.Notes").alias("note_position", "n"))
    text = F.lower(F.col("n.Value"))
    mentions = F.when(F.lit(len(needle)) > 0, F.floor(
        (F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))) / len(needle))).cast("int")
    out = n.select("doc_id", F.col("position").cast("int").alias("position"),
                   F.col("note_position").cast("int").alias("note_position"), "cve", "title",
                   mentions.alias("mentions"))
    return out.where(F.col("mentions") > 0)


def family_names(docs: DataFrame, default: str = "Windows") -> DataFrame:
    """Every family name as spelled, its loose form, and how often it is used."""
    d = distinct_documents(docs, family_items().alias("F"))
    f = d.select("doc_id", F.explode("F").alias("f")).where(F.col("f.Name").isNotNull())
    g = f.groupBy(F.col("f.Name").alias("name")).agg(
        F.count_distinct("doc_id").alias("documents"),
        F.sum(F.coalesce(F.array_size("f.Items"), F.lit(0))).cast("long").alias("products"))
    loose = F.lower(F.trim("name"))
    return g.select("name", loose.alias("loose"), "documents", "products",
                    (F.col("name") == default).alias("exact_default"),
                    (loose == default.lower()).alias("loose_default"))


def duplicate_product_ids(docs: DataFrame) -> DataFrame:
    """Product ids defined by two or more product items of one document."""
    d = distinct_documents(docs, family_items().alias("F"))
    items = d.select("doc_id", F.explode("F.Items").alias("items")).select("doc_id", F.explode("items").alias("i"))
    items = items.select("doc_id", F.col("i.ProductID").alias("product_id"), F.col("i.Value").alias("name")).where(
        F.col("product_id").isNotNull())
    g = items.groupBy("doc_id", "product_id").agg(F.count("*").alias("occurrences"),
                                                  F.array_sort(F.collect_set("name")).alias("names"))
    return g.where(F.col("occurrences") >= 2)


REFERENCE_SOURCES = (("score", "CVSSScoreSets"), ("status", "ProductStatuses"), ("threat", "Threats"),
                     ("remediation", "Remediations"))


def orphan_product_refs(docs: DataFrame) -> DataFrame:
    """Ids referenced by a vulnerability's records that the same document's product tree never defines.

    References and definitions come from one de-duplicated projection, so the anti join and the
    count run inside the doc_id partitioning without another shuffle.
    """
    fields = [c for _, c in REFERENCE_SOURCES]
    packed = F.struct(vulnerability_fields(*fields).alias("V"), family_items().alias("F"))
    d = distinct_documents(docs, packed.alias("d"))
    refs = None
    for source, collection in REFERENCE_SOURCES:
        ids = flat(flat(F.col("d.V").getField(collection)).getField("ProductID"))
        part = d.select("doc_id", F.lit(source).alias("source"), F.explode(ids).alias("product_id"))
        refs = part if refs is None else refs.unionByName(part)
    refs = refs.where(F.col("product_id").isNotNull())
    defined = d.select(F.col("doc_id").alias("def_doc"), F.explode(flat(F.col("d.F.Items"))).alias("i")).select(
        "def_doc", F.col("i.ProductID").alias("def_id")).where(F.col("def_id").isNotNull())
    orphans = refs.join(defined.hint("merge"), (refs["doc_id"] == defined["def_doc"])
                        & (refs["product_id"] == defined["def_id"]), "left_anti")
    return orphans.groupBy("doc_id", "source", "product_id").agg(F.count("*").alias("refs"))


def late_landings(docs: DataFrame, days: float = 30) -> DataFrame:
    """Document versions that landed more than ``days`` after their current release."""
    d = docs.select("doc_id", "feed", "current_release", "landed_at").distinct()
    delay = F.expr("timestampdiff(MICROSECOND, current_release, landed_at)") / 86_400_000_000.0
    return d.select("doc_id", "feed", "current_release", "landed_at", delay.alias("delay_days")).where(
        F.col("delay_days") > days)


def feed_month_gaps(feeds: DataFrame, docs: DataFrame) -> DataFrame:
    """Months from each active feed's first month to the latest month in the data with no document."""
    months = docs.select(feed_id("feed").alias("feed"), month_start("doc_key").alias("m")).where(
        F.col("m").isNotNull()).distinct()
    last = months.agg(F.max("m")).scalar()
    active = feeds.where(F.col("active")).select(feed_id("feed").alias("feed"),
                                                  month_start("first_month").alias("first"))
    spans = active.select("feed", "first", last.alias("last")).where(F.col("first") <= F.col("last"))
    every = spans.select("feed", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("m"))
    gaps = every.join(months, ["feed", "m"], "left_anti")
    return gaps.select("feed", F.date_format("m", "yyyy-MMM").alias("month"))


def _score_sets(docs: DataFrame) -> DataFrame:
    """Every CVSS score-set record of distinct documents: Vector, BaseScore, TemporalScore."""
    d = distinct_documents(docs, records("CVSSScoreSets").alias("sets"))
    s = d.select(F.explode("sets").alias("s"))
    return s.select(F.col("s.Vector").alias("vector"), F.col("s.BaseScore").alias("base_score"),
                    F.col("s.TemporalScore").alias("temporal_score"))


def cvss_vector_metrics(docs: DataFrame) -> DataFrame:
    """Each distinct CVSS vector split into its version and metric values, with its use count."""
    from vulnsheet.functions.cvss import METRICS, vector_metric, vector_version
    counts = _score_sets(docs).where(F.col("vector").isNotNull()).groupBy("vector").agg(
        F.count("*").alias("score_sets"))
    v = F.col("vector")
    return counts.select("vector", vector_version(v).alias("version"),
                         *[vector_metric(v, m).alias(m) for m in METRICS], "score_sets")


def cvss_recompute(docs: DataFrame) -> DataFrame:
    """CVSS v3.1 base and temporal scores recomputed from each vector, flagged where stated ones differ."""
    from vulnsheet.functions.cvss import with_scores
    sets = _score_sets(docs).where(F.col("vector").startswith("CVSS:3.1/"))
    return _flag_scores(with_scores(_counted_scores(sets)))


def cvss_v30_recompute(scores: DataFrame) -> DataFrame:
    """CVSS v3.0 scores recomputed for archived vectors, flagged where published ones differ.

    Malformed vectors (unknown or repeated metrics, or a base metric missing) get null scores.
    """
    from vulnsheet.functions.cvss import is_well_formed, roundup_exact, with_scores
    out = with_scores(_counted_scores(scores.where(F.col("vector").startswith("CVSS:3.0/"))), round_up=roundup_exact)
    valid = is_well_formed(F.col("vector"))
    return _flag_scores(out.withColumns({c: F.when(valid, F.col(c)) for c in ("base_calc", "temporal_calc")}))


def _counted_scores(sets: DataFrame) -> DataFrame:
    return sets.groupBy("vector", "base_score", "temporal_score").agg(F.count("*").alias("score_sets"))


def _flag_scores(scored: DataFrame) -> DataFrame:
    return scored.select("vector", "base_score", "temporal_score", "base_calc", "temporal_calc",
                         F.coalesce(F.col("base_score") == F.col("base_calc"), F.lit(False)).alias("base_ok"),
                         F.coalesce(F.col("temporal_score") == F.col("temporal_calc"), F.lit(False)).alias("temporal_ok"),
                         "score_sets")


def affected_files_index(docs: DataFrame) -> DataFrame:
    """Per file named by a remediation: the CVEs and updates touching it and the documents naming it."""
    rows = docs.select("doc_id", F.explode(vulnerability_fields("CVE", "Remediations")).alias("v"))
    r = rows.select("doc_id", cve_id("v.CVE").alias("cve"), F.explode("v.Remediations").alias("r"))
    f = r.select("doc_id", "cve", F.col("r.Description.Value").alias("update"),
                 F.explode("r.AffectedFiles").alias("file")).select(
        "doc_id", "cve", "update", F.col("file.FileName").alias("file_name")).where(F.col("file_name").isNotNull())
    return f.groupBy("file_name").agg(F.array_sort(F.collect_set("cve")).alias("cves"),
                                      F.array_sort(F.collect_set("update")).alias("updates"),
                                      F.count_distinct("doc_id").alias("documents"))
