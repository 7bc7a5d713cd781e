"""From raw documents to a training mixture: five stages, each written as Parquet and read by the next.

Every stage takes (spark, docs, data_dir) and decides on whole documents. All but the last return
the columns of ``docs`` unchanged. Low-quality documents go first, because that costs one pass and
no shuffle; then copies and near copies, documents with benchmark passages, and last the mixture.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsheet.llm import decontamination, exact_dedup, jaccard_join, mixing, quality
from vulnsheet.llm.queries import GOOD
from vulnsheet.session import shared_dir
from vulnsheet.sources.tables import read_table

PASSAGE_WORDS = 10
#: A run of ASCII letters, digits and non-ASCII characters, as in ``vulnsheet.llm.words``.
FOLDED_WORD = r"[0-9A-Za-z[^\x00-\x7F]]+"


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules, learned from ``labels``, accept.

    All documents stay when no rule was learned: without labels of these documents, or with labels
    that don't tell them apart, nothing speaks against any of them.
    """
    model = quality.learn_rules(docs, read_table(spark, data_dir, "labels"))
    if not model[1]:
        return docs
    return docs.where(quality.quality_score(quality.statistics(F.col("text")), model) >= GOOD)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest ``doc_id``.

    Where rows share a ``doc_id``, each row is a document of its own, told apart by its text.
    """
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        others = jaccard_join.near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
        return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")).alias("key")
    groups = jaccard_join.near_duplicates(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id").distinct()
    members = docs.select(key, "doc_id").join(groups, "key")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "key")).alias("first"))
    others = members.join(first, "component_id").where("key <> first.key").select("key")
    return docs.select(F.struct("*").alias("row"), key).join(others, "key", "left_anti").select("row.*")


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of PASSAGE_WORDS words of a benchmark item.

    An item with fewer words, such as a one-word answer, also stands in texts that have nothing to
    do with the benchmark, so it doesn't count by itself.
    """
    items = read_table(spark, data_dir, "benchmark").where(F.regexp_count("text", F.lit(FOLDED_WORD)) >= PASSAGE_WORDS)
    rows = docs.select(F.struct("*").alias("row"), "text")
    return decontamination.mark_passages(rows, items, PASSAGE_WORDS).where("passages.n_hit = 0").select("row.*")


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The weighted mixture of all sources; ``mixture_shard`` is the output shard of each copy."""
    return mixing.mix(docs)


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("benchmark passages", clean_documents),
    ("mixture", mixed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
