"""Stored advisory tables, CVSS v3.0 scores and the comparison of report modes."""

from fractions import Fraction
from itertools import product
from math import ceil
from vulnsheet.functions import cvss
from vulnsheet.plans import analytics, load, report, tables


def exact_base_score(av, ac, pr, ui, s, c, i, a):
    """The base score in exact fractions, rounded up to one decimal."""
    exact = lambda table, value: Fraction(str(table[value]))
    privileges = cvss.PRIVILEGES_CHANGED if s == "C" else cvss.PRIVILEGES_UNCHANGED
    left = (1 - exact(cvss.CIA_IMPACT, c)) * (1 - exact(cvss.CIA_IMPACT, i)) * (1 - exact(cvss.CIA_IMPACT, a))
    iss = 1 - left
    ease = Fraction("8.22") * exact(cvss.ATTACK_VECTOR, av) * exact(cvss.ATTACK_COMPLEXITY, ac) * exact(privileges, pr) * exact(cvss.USER_INTERACTION, ui)
    if s == "C":
        impact = Fraction("7.52") * (iss - Fraction("0.029")) - Fraction("3.25") * (iss - Fraction("0.02")) ** 15
        total = Fraction("1.08") * (impact + ease)
    else:
        impact = Fraction("6.42") * iss
        total = impact + ease
    return ceil(min(total, 10) * 10) if impact > 0 else 0


def test_v30_scores_are_exact_for_every_vector(spark):
    names = ("AV", "AC", "PR", "UI", "S", "C", "I", "A")
    expected = {}
    for n, values in enumerate(product(*(cvss.METRIC_VALUES[name] for name in names))):
        base = exact_base_score(*values)
        e, rl, rc = "XUPFH"[n % 5], "XOTWU"[n // 5 % 5], "XURC"[n // 25 % 4]
        weight = Fraction(str(cvss.EXPLOIT_MATURITY[e])) * Fraction(str(cvss.REMEDIATION_LEVEL[rl])) * Fraction(str(cvss.REPORT_CONFIDENCE[rc]))
        parts = [f"{k}:{v}" for k, v in zip(names, values)] + [f"E:{e}", f"RL:{rl}", f"RC:{rc}", "MAV:X"]
        expected["/".join(["CVSS:3.0", *parts[n % 12:], *parts[:n % 12]])] = base / 10, ceil(base * weight) / 10
    scores = spark.createDataFrame([(v, b, None) for v, (b, _) in expected.items()], "vector string, base_score double, temporal_score double")
    rows = analytics.cvss_v30_recompute(scores).collect()
    assert {r.vector: (r.base_calc, r.temporal_calc) for r in rows} == expected
    assert all(r.base_ok and not r.temporal_ok for r in rows)


def test_v30_malformed_vectors_have_no_score(spark):
    good = "CVSS:3.0/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H"
    bad = [good + "/", good + "/AV:N", good + "/E:Z", good + "/XX:N", good + "\n", good.replace("AV:N", "av:N"), good[:-4], "CVSS:3.0/"]
    scores = spark.createDataFrame([(v, 9.8, 9.8) for v in [good, good, *bad, good.replace("3.0", "3.1"), None]], "vector string, base_score double, temporal_score double")
    rows = {r.vector: r for r in analytics.cvss_v30_recompute(scores).collect()}
    assert set(rows) == {good, *bad}
    assert (rows[good].base_calc, rows[good].temporal_calc, rows[good].score_sets) == (9.8, 9.8, 2)
    assert all(rows[v].base_calc is None and rows[v].temporal_calc is None and not rows[v].base_ok for v in bad)
