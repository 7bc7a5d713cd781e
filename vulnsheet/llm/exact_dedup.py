"""Exact duplicates: texts that are equal once runs of white space count as one space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _combined(rows: DataFrame, first: list[Column], merge: list[Column], salts: int) -> DataFrame:
    """Aggregate rows of (digest, norm, salt, ...) in three steps that all compare the whole text:
    within a task (partial aggregation), within a salted digest, and across the salts."""
    return rows.groupBy("digest", "salt", "norm").agg(*first).groupBy("digest", "norm").agg(*merge)


def _keyed(docs: DataFrame, digest: Callable[[Column], Column], salts: int, *more: Column) -> DataFrame:
    rows = docs.select(*more, F.col("doc_id"), normalised(F.col("text")).alias("norm"))
    return rows.withColumns({"digest": digest(F.col("norm")), "salt": F.pmod(F.xxhash64("doc_id"), F.lit(salts))})


def duplicate_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = SALTS) -> DataFrame:
    """For every document, the group of equal texts it belongs to.

    Copies are merged within tasks first, then by salted digest, then by digest, so a text that
    makes up a third of the corpus is never gathered in one task. Texts are compared in full each
    time. Only the answer, a row without text, travels back to the documents by digest; should two
    different texts share a digest, the job stops with an error instead of merging them.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text counts as empty.
    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest ``doc_id`` of the group; null
    only when no copy has one), ``group_size``, ``kept`` (true for the row with that id; repeated
    rows of one id share it) and ``digest``.
    """
    groups = _combined(
        _keyed(docs, digest, salts),
        [F.min("doc_id").alias("keep_id"), F.count("*").alias("size")],
        [F.min("keep_id").alias("keep_id"), F.sum("size").alias("group_size")],
        salts,
    )
    by_digest = groups.groupBy("digest").agg(F.count("*").alias("texts"), F.min("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
    checked = by_digest.withColumn("group_size", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(F.raise_error(F.concat(F.lit("two texts share the digest "), F.col("digest"))).cast("long")))
    members = _keyed(docs, digest, salts).select("doc_id", "digest")
    return members.join(checked, "digest").select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = SALTS) -> DataFrame:
    """One row of each group of equal texts, whole and unchanged: the one with the smallest
    ``doc_id``. Rows without a ``doc_id`` come last; of rows that repeat an id, one stays."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id")
    rows = _keyed(docs, digest, salts, F.struct("*").alias("row"), order.alias("place"))
    best = F.min_by("row", "place").alias("row")
    return _combined(rows, [best, F.min("place").alias("place")], [best], salts).select("row.*")
