"""CVE records, patch plans and report row counts against plain computations."""

from __future__ import annotations

from collections import defaultdict

import pytest
from vulnsheet.plans import cve_records, report, update_guide
from vulnsheet.sources.tables import read_table

WORST = ["critical", "important", "moderate", "low"]


def _documents(docs) -> list:
    return list({r.doc_id: r for r in docs.collect()}.values())


def _trim(text):
    return None if text is None else text.strip(" ")


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_cve_records(spark, request, folder):
    docs = read_table(spark, request.getfixturevalue(folder), "advisory_docs").where("doc_id % 3 = 0")
    current = {}
    for d in _documents(docs):
        if d.tracking_id not in current or (d.current_release, d.doc_id) > (current[d.tracking_id].current_release, current[d.tracking_id].doc_id):
            current[d.tracking_id] = d
    pooled = defaultdict(list)
    for d in sorted(current.values(), key=lambda d: (d.current_release, d.doc_id), reverse=True):
        for v in d.Vulnerability or []:
            if v and v.CVE is not None:
                pooled[_trim(v.CVE).upper()].append((d, v))
    expected = {}
    for cve, found in pooled.items():
        of = lambda field, kind: [r for _, v in found for r in v[field] or [] if r and r.Type == kind]
        text = lambda r: r.Description and r.Description.Value
        ids = lambda rows: {i for r in rows for i in r.ProductID or [] if i is not None}
        stated = [WORST.index(t) for r in of("Threats", 3) if (t := (_trim(text(r)) or "").lower()) in WORST]
        status = [[p.split(":", 1) for p in (text(r) or "").split(";") if ":" in p] for r in of("Threats", 1)]
        exploited = any(n.strip(" ").lower() == "exploited" and x.strip(" ").lower() == "yes" for s in status for n, x in s)
        affected, fixes = ids(of("ProductStatuses", 3)), of("Remediations", 2)
        scores = [s.BaseScore for _, v in found for s in v.CVSSScoreSets or [] if s and s.BaseScore is not None]
        titles = [v.Title.Value for _, v in found if v.Title and v.Title.Value is not None]
        expected[cve] = (
            titles[0] if titles else None, WORST[min(stated)] if stated else None, exploited, max(scores, default=None), sorted(affected),
            sorted(affected - ids(fixes)), sorted({_trim(text(r)) for r in fixes} - {None, ""}), len({_trim(d.feed).lower() for d, _ in found}))
    got = {r.cve: tuple(r)[1:] for r in cve_records.cve_master_records(docs).collect()}
    assert got == expected and got


def _guide_by_hand(docs) -> dict:
    current = {}
    for d in _documents(docs):
        if d.tracking_id not in current or (d.current_release, d.doc_id) > (current[d.tracking_id].current_release, current[d.tracking_id].doc_id):
            current[d.tracking_id] = d
    out = {}
    for d in current.values():
        names = defaultdict(list)
        for branch in (d.ProductTree and d.ProductTree.Branch) or []:
            for family in (branch and branch.Items) or []:
                for item in (family and family.Items) or []:
                    if item and item.Value is not None:
                        names[item.ProductID].append(item.Value)
        pooled = defaultdict(list)
        for v in d.Vulnerability or []:
            if v and v.CVE is not None:
                pooled[_trim(v.CVE).upper()].append(v)
        for cve, found in pooled.items():
            of = lambda field, kind=None: [r for v in found for r in v[field] or [] if r and (kind is None or r.Type == kind)]
            for p in {p for s in of("ProductStatuses", 3) for p in s.ProductID or [] if p is not None}:
                mine = lambda *which: [r for r in of(*which) if p in (r.ProductID or [])]
                texts = lambda values: sorted({_trim(t) for t in values if t is not None} - {""})
                says = lambda records: [r.Description and r.Description.Value for r in records]
                stated = {_trim(t).lower() for t in says(mine("Threats", 3)) if t}
                out[d.tracking_id, cve, p] = (
                    d.doc_key, min(names[p], default=None), texts(says(mine("Threats", 0))), next((s for s in WORST if s in stated), None),
                    max((s.BaseScore for s in mine("CVSSScoreSets") if s.BaseScore is not None), default=None),
                    texts(says(mine("Remediations", 2))), texts(r.FixedBuild for r in mine("Remediations", 2)))
    return out


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_update_guide(spark, request, folder):
    docs = read_table(spark, request.getfixturevalue(folder), "advisory_docs").where("doc_id % 3 = 0")
    guide = update_guide.update_guide(docs)
    rows = guide.select("tracking_id", "cve", "product_id", "doc_key", "product_name", "impacts", "severity", "max_score", "updates", "builds").collect()
    expected = _guide_by_hand(docs)
    assert len(rows) == len(expected) > 0
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == expected
    short = update_guide.update_guide(docs, omit=["builds", "Notes_CVE", "impacts"])
    assert short.columns == [c for c in guide.columns if c not in ("builds", "impacts")]


def _plan_by_hand(docs) -> dict:
    fixes, edges, scores = defaultdict(set), defaultdict(set), defaultdict(list)
    for d in _documents(docs):
        for v in d.Vulnerability or []:
            cve = v and v.CVE is not None and _trim(v.CVE).upper()
            for r in (v and v.Remediations) or []:
                name = r and r.Type == 2 and r.Description and _trim(r.Description.Value)
                if name:
                    edges[name] |= {s for s in map(_trim, (r.Supercedence or "").split(";")) if s}
                    for p in r.ProductID or []:
                        if p is not None and cve:
                            fixes[p, name].add(cve)
            for s in (v and v.CVSSScoreSets) or []:
                for p in (s and s.ProductID) or []:
                    if s.BaseScore is not None and cve:
                        scores[p, cve].append(s.BaseScore)
    reach = {}
    for start in list(edges):
        stack, seen = list(edges[start]), set()
        while stack:
            if (n := stack.pop()) not in seen:
                seen.add(n)
                stack.extend(edges.get(n, ()))
        reach[start] = seen - {start}
    of = defaultdict(set)
    for p, u in fixes:
        of[p].add(u)
    out = {}
    for p, u in fixes:
        if not any(u in reach[w] and w not in reach[u] for w in of[p]):
            closed = set().union(fixes[p, u], *(fixes[p, w] for w in of[p] & reach[u]))
            out[p, u] = (len(fixes[p, u]), len(closed), max((x for c in closed for x in scores[p, c]), default=None))
    return out
