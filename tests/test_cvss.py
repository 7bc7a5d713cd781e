"""CVSS v3.1 scores computed from vectors, checked against published example scores."""

from pyspark.sql import functions as F

from vulnsheet.functions.cvss import base_score, temporal_score, vector_metric, vector_version

# Vectors with their CVSS v3.1 scores, worked out by hand from the specification formulas.
EXAMPLES = [
    ("CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H", 9.8, 9.8),
    ("CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:C/C:H/I:H/A:H", 10.0, 10.0),
    ("CVSS:3.1/AV:L/AC:L/PR:L/UI:N/S:U/C:H/I:H/A:H/E:P/RL:O/RC:C", 7.8, 7.0),
    ("CVSS:3.1/AV:N/AC:H/PR:N/UI:R/S:U/C:L/I:N/A:N", 3.1, 3.1),
    ("CVSS:3.1/AV:N/AC:L/PR:N/UI:R/S:C/C:L/I:L/A:N/E:U/RL:O/RC:C", 6.1, 5.3),
    ("CVSS:3.1/AV:P/AC:H/PR:H/UI:R/S:U/C:N/I:N/A:N", 0.0, 0.0),
]


def test_scores_match_published_examples(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in EXAMPLES], "v string")
    got = df.select(base_score(F.col("v")), temporal_score(F.col("v"))).collect()
    assert [(r[0], r[1]) for r in got] == [(b, t) for _, b, t in EXAMPLES]


def test_missing_base_metric_gives_null(spark):
    df = spark.createDataFrame([("CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H",)], "v string")
    assert df.select(base_score(F.col("v"))).first()[0] is None


def test_vector_parts(spark):
    df = spark.createDataFrame([("CVSS:3.0/AV:N/junk/AC:H",)], "v string")
    r = df.select(vector_version(F.col("v")), vector_metric(F.col("v"), "AV"), vector_metric(F.col("v"), "AC"),
                  vector_metric(F.col("v"), "PR")).first()
    assert tuple(r) == ("3.0", "N", "H", None)


def _roundup(x):
    i = round(x * 100000)
    return i / 100000.0 if i % 10000 == 0 else (i // 10000 + 1) / 10.0


def _python_scores(vector):
    """CVSS v3.1 written out in plain Python, one vector at a time."""
    parts = vector.split("/")
    m = {}
    for k, part in enumerate(parts):
        if k == 0 and part.startswith("CVSS:") or ":" not in part:
            continue
        name, value = part.split(":", 1)
        m.setdefault(name, value)
    w = {"AV": {"N": 0.85, "A": 0.62, "L": 0.55, "P": 0.2}, "AC": {"L": 0.77, "H": 0.44},
         "UI": {"N": 0.85, "R": 0.62}, "CIA": {"H": 0.56, "L": 0.22, "N": 0.0}}
    changed = m.get("S") == "C"
    pr_table = {"N": 0.85, "L": 0.68, "H": 0.5} if changed else {"N": 0.85, "L": 0.62, "H": 0.27}
    try:
        av, ac, ui = w["AV"][m["AV"]], w["AC"][m["AC"]], w["UI"][m["UI"]]
        pr = pr_table[m["PR"]] if m.get("S") in ("U", "C") else None
        c, i, a = (w["CIA"][m[k]] for k in ("C", "I", "A"))
    except KeyError:
        return None, None
    if pr is None:
        return None, None
    iss = 1 - (1 - c) * (1 - i) * (1 - a)
    impact = 7.52 * (iss - 0.029) - 3.25 * (iss - 0.02) ** 15 if changed else 6.42 * iss
    expl = 8.22 * av * ac * pr * ui
    if impact <= 0:
        base = 0.0
    else:
        base = _roundup(min(1.08 * (impact + expl), 10) if changed else min(impact + expl, 10))
    e = {"X": 1, "H": 1, "F": 0.97, "P": 0.94, "U": 0.91}.get(m.get("E", "X"))
    rl = {"X": 1, "U": 1, "W": 0.97, "T": 0.96, "O": 0.95}.get(m.get("RL", "X"))
    rc = {"X": 1, "C": 1, "R": 0.96, "U": 0.92}.get(m.get("RC", "X"))
    if None in (e, rl, rc):
        return base, None
    return base, _roundup(base * e * rl * rc)


def test_recompute_matches_plain_python_on_all_vectors(spark, sf001):
    from vulnsheet import jobs
    rows = jobs.cvss_recompute(spark, sf001).collect()
    assert rows
    for r in rows:
        assert (r.base_calc, r.temporal_calc) == _python_scores(r.vector), r.vector
        assert r.base_ok == (r.base_score is not None and r.base_score == r.base_calc)
