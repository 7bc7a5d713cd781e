"""Supersedence closure against brute force, approximate results within their bounds, and the
classifier's held-out accuracy."""

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from vulnsheet.plans import analytics, learning, supersedence
from vulnsheet.sources.tables import read_table


def _reach(edges):
    out = defaultdict(set)
    nodes = {u for u, _ in edges} | {v for _, v in edges}
    nxt = defaultdict(set)
    for u, v in edges:
        nxt[u].add(v)
    for start in nodes:
        stack, seen = list(nxt[start]), set()
        while stack:
            n = stack.pop()
            if n not in seen:
                seen.add(n)
                stack.extend(nxt[n])
        out[start] = seen
    return out


def test_supersedence_matches_brute_force(spark, sf001):
    docs = read_table(spark, sf001, "advisory_docs")
    updates, edges = supersedence.supersedence_edges(docs)
    e = [(r.u, r.v) for r in edges.collect()]
    reach = _reach(e)
    got = {r.update: (r.replaces, r.replaced_by, r.current) for r in supersedence.supersedence_chains(docs).collect()}
    targets = {v for _, v in e}
    for u in [r.update for r in updates.collect()]:
        replaces = len(reach[u] - {u})
        replaced_by = sum(1 for w, s in reach.items() if u in s and w != u)
        assert got[u] == (replaces, replaced_by, u not in targets), u


def test_reach_between_chains_matches_brute_force(spark):
    rng = random.Random(5)
    for size, extra in ((40, 12), (40, 60), (12, 0)):
        # long descending runs as updates have them, with random edges (cycles and self-references too)
        edges = {(f"K{i}", f"K{i - 1}") for i in range(11, 10 + size) if rng.random() < 0.9}
        edges |= {(f"K{rng.randrange(10, 10 + size)}", f"K{rng.randrange(10, 10 + size)}") for _ in range(extra)}
        nodes = spark.createDataFrame([(f"K{i}",) for i in range(10, 10 + size)], "node string")
        chains = supersedence.chained_reach(nodes, spark.createDataFrame(sorted(edges), "u string, v string"))
        reach = defaultdict(set, _reach(edges))
        expected = {n: (len(reach[n] - {n}), sum(n in s for m, s in list(reach.items()) if m != n)) for n in (f"K{i}" for i in range(10, 10 + size))}
        assert {r.node: (r.replaces, r.replaced_by) for r in supersedence.reach_counts(chains).collect()} == expected
        assert extra or chains.reach.isEmpty()  # a chain alone needs no rows


def test_approx_distinct_within_bounds(spark, sf001):
    docs = read_table(spark, sf001, "advisory_docs")
    est = {(r.feed, r.month): r.cves_estimate for r in analytics.approx_distinct_cves_per_feed(docs).collect()}
    rows = analytics.cve_rows(docs, doc_columns=("feed", "doc_key")).select(
        F.lower(F.trim("feed")).alias("feed"), analytics.month_label("doc_key").alias("month"), "cve")
    exact = {(r.feed, r.month): r.n for r in rows.groupBy("feed", "month").agg(F.count_distinct("cve").alias("n")).collect()}
    for key, n in exact.items():
        assert (est[key] == n) if n < 100 else abs(est[key] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bounds(spark, sf001):
    docs = read_table(spark, sf001, "advisory_docs")
    d = docs.dropDuplicates(["doc_id"]).select(F.lower(F.trim("feed")).alias("feed"),
                                                F.explode(F.flatten(F.filter("Vulnerability.CVSSScoreSets",
                                                                             lambda x: x.isNotNull()))).alias("s"))
    scores = defaultdict(list)
    for r in d.select("feed", "s.BaseScore").collect():
        if r.BaseScore is not None:
            scores[r.feed].append(r.BaseScore)
    for r in analytics.approx_score_quantiles(docs).collect():
        xs = sorted(scores[r.feed])
        assert r.score_sets == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not xs:
                assert v is None
                continue
            target, n = math.ceil(q * len(xs)), len(xs)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks)


def test_top_products_bounds(spark, sf001):
    docs = read_table(spark, sf001, "advisory_docs")
    ids = docs.dropDuplicates(["doc_id"]).select(F.explode(F.flatten(F.filter(
        F.flatten(F.filter("Vulnerability.CVSSScoreSets", lambda x: x.isNotNull())).getField("ProductID"),
        lambda x: x.isNotNull()))).alias("p"))
    exact = Counter(r.p for r in ids.collect())
    total = sum(exact.values())
    out = analytics.approx_top_products(docs).collect()
    assert [r.rank for r in out] == list(range(1, len(out) + 1))
    for r in out:
        assert exact[r.product_id] <= r.count_estimate <= exact[r.product_id] + 0.001 * total
    heavy = {p for p, c in exact.items() if c > 0.01 * total}
    listed = {r.product_id for r in out}
    assert heavy <= listed and len(listed) == max(len(heavy), min(20, len(exact)))
    assert min(exact[p] for p in listed) >= max((c for p, c in exact.items() if p not in listed), default=0)


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_classifier_held_out_auc(spark, sf01):
    out = learning.exploited_classifier(read_table(spark, sf01, "advisory_docs")).collect()
    assert all(0.0 <= r.probability <= 1.0 and r.doc_id % 5 == 0 for r in out)
    assert sum(r.label for r in out) >= 30
    assert _auc([(r.probability, r.label) for r in out]) >= 0.75


def test_note_topics_cover_every_note_once(spark, sf001):
    docs = read_table(spark, sf001, "advisory_docs")
    out = learning.note_topic_clusters(docs, topics=6)
    notes = docs.dropDuplicates(["doc_id"]).select("doc_id", F.posexplode("Vulnerability").alias("p", "v")).select(
        "doc_id", F.explode("v.Notes").alias("n")).where(F.col("n.Title").isin("Description", "FAQ"))
    rows = out.collect()
    assert len(rows) == notes.count()
    assert len({(r.doc_id, r.position, r.note_position) for r in rows}) == len(rows)
    sizes = Counter(r.topic for r in rows)
    assert set(sizes) <= set(range(6)) and len(sizes) >= 3 and max(sizes.values()) < 0.9 * len(rows)
    assert all(r.topic_terms for r in rows)
