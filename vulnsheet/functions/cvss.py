"""CVSS vector parsing and CVSS v3.0 and v3.1 score computation as Spark column expressions.

The weights and formulas are those of the public CVSS v3.1 specification (FIRST), section 7. Version
3.0 differs from it only in how scores are rounded up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("AV", "AC", "PR", "UI", "S", "C", "I", "A", "E", "RL", "RC")

# CVSS v3.1 metric weights (specification section 7.4).
ATTACK_VECTOR = {"N": 0.85, "A": 0.62, "L": 0.55, "P": 0.2}
ATTACK_COMPLEXITY = {"L": 0.77, "H": 0.44}
PRIVILEGES_UNCHANGED = {"N": 0.85, "L": 0.62, "H": 0.27}
PRIVILEGES_CHANGED = {"N": 0.85, "L": 0.68, "H": 0.5}
USER_INTERACTION = {"N": 0.85, "R": 0.62}
CIA_IMPACT = {"H": 0.56, "L": 0.22, "N": 0.0}
EXPLOIT_MATURITY = {"X": 1.0, "H": 1.0, "F": 0.97, "P": 0.94, "U": 0.91}
REMEDIATION_LEVEL = {"X": 1.0, "U": 1.0, "W": 0.97, "T": 0.96, "O": 0.95}
REPORT_CONFIDENCE = {"X": 1.0, "C": 1.0, "R": 0.96, "U": 0.92}

# Every metric of CVSS v3.0 with its possible values: base, temporal, then environmental.
METRIC_VALUES = {
    "AV": "NALP", "AC": "LH", "PR": "NLH", "UI": "NR", "S": "UC", "C": "NLH", "I": "NLH", "A": "NLH",
    "E": "XUPFH", "RL": "XOTWU", "RC": "XURC",
    "CR": "XLMH", "IR": "XLMH", "AR": "XLMH", "MAV": "XNALP", "MAC": "XLH", "MPR": "XNLH", "MUI": "XNR",
    "MS": "XUC", "MC": "XNLH", "MI": "XNLH", "MA": "XNLH",
}


def vector_parts(vector: Column) -> Column:
    return F.split(vector, "/")


def vector_version(vector: Column) -> Column:
    """``x`` of a leading ``CVSS:x`` part, else null."""
    first = F.get(vector_parts(vector), 0)
    return F.when(first.startswith("CVSS:"), F.regexp_replace(first, "^CVSS:", ""))


def vector_metric(vector: Column, name: str) -> Column:
    """Value of metric ``name`` (first ``name:value`` part after the version part), else null."""
    parts = F.filter(
        vector_parts(vector),
        lambda p, i: ~((i == 0) & p.startswith("CVSS:")) & (F.substring_index(p, ":", 1) == F.lit(name)) & p.contains(":"),
    )
    part = F.get(parts, 0)
    return F.regexp_replace(part, "^[^:]*:", "")


def _weight(value: Column, table: dict[str, float]) -> Column:
    expr = None
    for key, weight in table.items():
        expr = F.when(value == key, F.lit(weight)) if expr is None else expr.when(value == key, F.lit(weight))
    return expr


def roundup(x: Column) -> Column:
    """CVSS v3.1 Roundup: smallest one-decimal number >= x, robust to floating error (Appendix A)."""
    i = F.round(x * 100000).cast("long")
    return F.when(i % 10000 == 0, i / 100000.0).otherwise((F.floor(i / 10000) + 1) / 10.0)


def roundup_exact(x: Column) -> Column:
    """CVSS v3.0 round-up: smallest one-decimal number >= x. Exact scores that lie close to such a
    number have at most ten decimals, so rounding to ten first removes only floating error."""
    return F.ceil(F.round(x * 10_000_000_000) / 1_000_000_000) / 10.0


def is_well_formed(vector: Column) -> Column:
    """True when every part after the version is a metric with one of its values, none twice."""
    parts = F.slice(vector_parts(vector), 2, F.size(vector_parts(vector)))
    known = "|".join(f"{name}:[{values}]" for name, values in METRIC_VALUES.items())
    names = F.transform(parts, lambda p: F.substring_index(p, ":", 1))
    return F.forall(parts, lambda p: p.rlike(rf"\A({known})\z")) & (F.size(F.array_distinct(names)) == F.size(parts))


def metrics(vector: Column) -> dict[str, Column]:
    """Every metric of a vector as a column expression, keyed by metric name."""
    return {name: vector_metric(vector, name) for name in METRICS}


def base_score_from(m: dict[str, Column], round_up: Callable[[Column], Column] = roundup) -> Column:
    """CVSS base score from metric values; null when a base metric is missing or invalid."""
    scope_changed = m["S"] == "C"
    av = _weight(m["AV"], ATTACK_VECTOR)
    ac = _weight(m["AC"], ATTACK_COMPLEXITY)
    pr = F.when(scope_changed, _weight(m["PR"], PRIVILEGES_CHANGED)).when(
        m["S"] == "U", _weight(m["PR"], PRIVILEGES_UNCHANGED))
    ui = _weight(m["UI"], USER_INTERACTION)
    c, i, a = (_weight(m[k], CIA_IMPACT) for k in ("C", "I", "A"))
    iss = 1 - (1 - c) * (1 - i) * (1 - a)
    impact = F.when(scope_changed, 7.52 * (iss - 0.029) - 3.25 * F.pow(iss - 0.02, 15)).otherwise(6.42 * iss)
    exploitability = 8.22 * av * ac * pr * ui
    score = F.when(impact <= 0, F.lit(0.0)).when(
        scope_changed, round_up(F.least(1.08 * (impact + exploitability), F.lit(10.0)))
    ).otherwise(round_up(F.least(impact + exploitability, F.lit(10.0))))
    complete = av.isNotNull() & ac.isNotNull() & pr.isNotNull() & ui.isNotNull() & c.isNotNull() & i.isNotNull() & a.isNotNull()
    return F.when(complete, score)


def temporal_score_from(base: Column, m: dict[str, Column], round_up: Callable[[Column], Column] = roundup) -> Column:
    """CVSS temporal score; absent temporal metrics count as Not Defined (X)."""
    e = _weight(F.coalesce(m["E"], F.lit("X")), EXPLOIT_MATURITY)
    rl = _weight(F.coalesce(m["RL"], F.lit("X")), REMEDIATION_LEVEL)
    rc = _weight(F.coalesce(m["RC"], F.lit("X")), REPORT_CONFIDENCE)
    return round_up(base * e * rl * rc)


def base_score(vector: Column) -> Column:
    return base_score_from(metrics(vector))


def temporal_score(vector: Column) -> Column:
    m = metrics(vector)
    return temporal_score_from(base_score_from(m), m)


def with_scores(df, vector: str = "vector", base: str = "base_calc", temporal: str = "temporal_calc",
                round_up: Callable[[Column], Column] = roundup):
    """Add recomputed scores to ``df``, parsing each vector's metrics once.

    The metrics are projected first and the scores computed from those columns, so the vector
    is not re-split for every term of the formulas.
    """
    parsed = df.select("*", *[vector_metric(F.col(vector), n).alias(f"_m_{n}") for n in METRICS])
    cols = {n: F.col(f"_m_{n}") for n in METRICS}
    scored = parsed.select("*", base_score_from(cols, round_up).alias(base))
    scored = scored.select("*", temporal_score_from(F.col(base), cols, round_up).alias(temporal))
    return scored.drop(*[f"_m_{n}" for n in METRICS])
