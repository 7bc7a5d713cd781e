"""Text quality scored by a sparse ensemble of readable rules.

Trees grown on text statistics supply the rules: every path from a root is a conjunction such as
"many symbols and few distinct words". A lasso logistic regression gives most of them weight zero.
The others become one Spark column expression.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from vulnsheet.llm.words import plain_words
from vulnsheet.session import shared_dir

STATISTICS = (
    "words", "word_length", "upper", "digits", "symbols", "marks", "non_ascii",
    "repeated_next", "distinct_words", "distinct_lines", "line_words",
)
SPLIT = re.compile(r"(If|Else) \(feature (\d+) (<=|>) (\S+)\)")

Rule = tuple[tuple[int, str, float], ...]


def statistics_of(text: bytes) -> list[float]:
    """Values of STATISTICS for a text: log of the number of words, their mean length in bytes,
    shares of all bytes, of words equal to the one before, of different words in a run of 100, of
    different lines, and words per line."""
    words = plain_words(text)
    if not words:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    small = text.lower().split()
    runs = [small[i:i + 100] for i in range(0, len(small), 100)]
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        float(np.log1p(len(words))), sum(map(len, words)) / len(words), counts[0x41:0x5B].sum(), counts[0x30:0x3A].sum(),
        counts[list(b"#$%&*+<=>@[\\]^_`{|}~")].sum(), counts[list(b"!\"'(),-./:;?")].sum(), counts[0x80:].sum(),
        sum(a == b for a, b in zip(small, small[1:])) / len(small), sum(len(set(r)) for r in runs) / len(small), len(set(lines)) / len(lines), len(words) / len(lines),
    ]


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    return pa.array([statistics_of(t.as_py()) for t in texts], pa.list_(pa.float64()))


def statistics(text: Column) -> Column:
    """STATISTICS of a text as an array; all 0 for null, empty or blank texts."""
    return text_statistics(F.coalesce(text.cast("binary"), F.lit(b"")))


def tree_rules(description: str) -> set[Rule]:
    """All paths of the trees in Spark's description of a forest, as sorted conditions."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := SPLIT.search(line):
            depth = len(line) - len(line.lstrip())
            path = [(d, c) for d, c in path if d < depth]
            path.append((depth, (int(found[2]), found[3], float(found[4]))))
            tightest = {}
            for _, (i, sign, limit) in path:
                tightest[i, sign] = (min if sign == "<=" else max)(limit, tightest.get((i, sign), limit))
            rules.add(tuple(sorted((*k, v) for k, v in tightest.items())))
        elif "Tree" in line:
            path = []
    return rules


def holds(rule: Rule, values: Column) -> Column:
    parts = [values[i] <= limit if sign == "<=" else values[i] > limit for i, sign, limit in rule]
    return reduce(and_, parts).cast("double")


def learn_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, trees: int = 20, depth: int = 3, penalty: float = 0.001) -> tuple[float, dict[Rule, float]]:
    """Intercept and weights of rules that predict ``labels.quality`` (0 or 1) from ``docs.text``.

    Learns from at most ``max_rows`` labelled documents, drawn by a hash of ``doc_id``. A document
    with several labels counts as good when half of them say so. Labels without a value or a
    document are ignored. Without any label every text scores 0.5; with labels of one kind only,
    that kind's share is the score.
    """
    shared_dir(docs.sparkSession)
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("double").alias("label"))
    drawn = labels.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("label", statistics(F.col("text")).alias("x")).checkpoint()
    good, n = rows.agg(F.sum("label"), F.count("*")).first()
    if not n:
        return 0.0, {}
    if good in (0, n):
        return float(np.log((good + 1) / (n - good + 1))), {}
    forest = RandomForestClassifier(featuresCol="v", numTrees=trees, maxDepth=depth, seed=7).fit(rows.withColumn("v", array_to_vector("x")))
    rules = sorted(tree_rules(forest.toDebugString))
    if not rules:
        return float(np.log(good / (n - good))), {}
    facts = rows.select("label", array_to_vector(F.array(*(holds(r, F.col("x")) for r in rules))).alias("v"))
    fitted = LogisticRegression(featuresCol="v", elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(facts)
    return fitted.intercept, {r: w for r, w in zip(rules, fitted.coefficients.toArray().tolist(), strict=True) if w}


def quality_score(values: Column, model: tuple[float, dict[Rule, float]]) -> Column:
    """The rules as one expression over an array of STATISTICS: chance of good quality, 0 to 1."""
    intercept, rules = model
    total = reduce(lambda s, r: s + holds(r[0], values) * r[1], rules.items(), F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def describe(model: tuple[float, dict[Rule, float]]) -> list[str]:
    """The rules in words, heaviest first."""
    order = sorted(model[1].items(), key=lambda r: -abs(r[1]))
    return [f"{w:+.3f} if " + " and ".join(f"{STATISTICS[i]} {sign} {limit:.4g}" for i, sign, limit in rule) for rule, w in order]
