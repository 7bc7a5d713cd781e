"""Idempotent merges into keyed tables stored as versioned parquet folders.

A table lives in ``<dir>/v=<n>/``. A merge reads the newest committed version, combines it with
the new rows and writes version ``n + 1``; readers take the newest version with a ``_SUCCESS``
marker, so a merge that stops half way leaves the previous version in force. Merged state is
kept at the grain that makes merging idempotent and order-free (one row per key and document
version), and the keyed table is derived from it. Replaying a batch, or merging batches in any
order, gives the same table.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsheet.functions.keys import feed_id
from vulnsheet.operators.documents import family_items
from vulnsheet.sources.fs import committed, list_names


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    versions = [int(n[2:]) for n in list_names(spark, table_dir) if n.startswith("v=") and n[2:].isdigit()]
    done = [v for v in versions if committed(spark, os.path.join(table_dir, f"v={v}"))]
    return max(done) if done else None


def read_versioned(spark: SparkSession, table_dir: str) -> DataFrame | None:
    v = latest_version(spark, table_dir)
    return None if v is None else spark.read.parquet(os.path.join(table_dir, f"v={v}"))


def write_version(table_dir: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as the table's next version and return it read back, which cuts lineage."""
    spark = rows.sparkSession
    path = os.path.join(table_dir, f"v={(latest_version(spark, table_dir) or 0) + 1}")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def merge_distinct(table_dir: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union ``rows`` into the table, one row per ``keys`` (rows sharing a key must be copies)."""
    current = read_versioned(rows.sparkSession, table_dir)
    merged = rows if current is None else current.unionByName(rows)
    return write_version(table_dir, merged.dropDuplicates(list(keys)))


def version_rows(docs: DataFrame) -> DataFrame:
    """Merge state for document versions: one row per (tracking_id, doc_id)."""
    g = docs.groupBy("tracking_id", "doc_id").agg(
        F.first("feed").alias("feed"), F.first("doc_key").alias("doc_key"), F.first("revision").alias("revision"),
        F.first("current_release").alias("current_release"), F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"))
    return g


def current_versions(state: DataFrame) -> DataFrame:
    """The table keyed by tracking_id derived from the version state (newest release, then doc_id)."""
    cur = F.max(F.struct("current_release", "doc_id", "feed", "doc_key", "revision"))
    g = state.groupBy("tracking_id").agg(cur.alias("c"), F.count("*").alias("versions"),
                                         F.min("first_landed").alias("first_landed"),
                                         F.max("last_landed").alias("last_landed"))
    return g.select("tracking_id", F.col("c.doc_id").alias("doc_id"), F.col("c.feed").alias("feed"),
                    F.col("c.doc_key").alias("doc_key"), F.col("c.revision").alias("revision"),
                    F.col("c.current_release").alias("current_release"), "versions", "first_landed", "last_landed")


def merge_versions_state(table_dir: str, docs: DataFrame) -> DataFrame:
    """Merge landed rows into the version state, combining landing times of a version's copies."""
    current = read_versioned(docs.sparkSession, table_dir)
    new = version_rows(docs)
    merged = new if current is None else current.unionByName(new)
    merged = merged.groupBy("tracking_id", "doc_id").agg(
        F.first("feed").alias("feed"), F.first("doc_key").alias("doc_key"), F.first("revision").alias("revision"),
        F.first("current_release").alias("current_release"), F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"))
    return write_version(table_dir, merged)


def upsert_latest_versions(docs: DataFrame, table_dir: str) -> DataFrame:
    """Merge landed documents into the table of current versions, keyed by tracking_id.

    The keyed table is stored in ``<dir>/current`` and returned, the versions it comes from in
    ``<dir>/state``. Rows merged before change nothing, and the order of merges doesn't matter.
    """
    state = merge_versions_state(os.path.join(table_dir, "state"), docs)
    return write_version(os.path.join(table_dir, "current"), current_versions(state))


def product_state_rows(docs: DataFrame) -> DataFrame:
    """Merge state for the product dimension: one row per (feed, product_id, doc_id)."""
    d = docs.select("doc_id", feed_id("feed").alias("feed"), "current_release",
                    F.explode(family_items()).alias("f"))
    i = d.select("doc_id", "feed", "current_release", F.col("f.Name").alias("family"),
                 F.explode("f.Items").alias("i")).select(
        "feed", F.col("i.ProductID").alias("product_id"), "doc_id", "current_release", "family",
        F.col("i.Value").alias("name")).where(F.col("product_id").isNotNull())
    # per name, the smallest family holding it; then the smallest non-null name with its family
    by_name = i.groupBy("feed", "product_id", "doc_id", "name").agg(
        F.first("current_release").alias("current_release"), F.min("family").alias("family"))
    best = F.min(F.when(F.col("name").isNotNull(), F.struct("name", "family")))
    return by_name.groupBy("feed", "product_id", "doc_id").agg(F.first("current_release").alias("current_release"),
                                                               best.alias("nf"))


def product_dimension_view(state: DataFrame) -> DataFrame:
    latest = F.max(F.struct("current_release", "doc_id", F.col("nf").alias("nf")))
    g = state.groupBy("feed", "product_id").agg(
        latest.alias("l"), F.min("current_release").alias("first_seen"), F.max("current_release").alias("last_seen"),
        F.count("*").alias("documents"))
    return g.select("feed", "product_id", F.col("l.nf.name").alias("name"), F.col("l.nf.family").alias("family"),
                    "first_seen", "last_seen", "documents")


def upsert_product_dimension(docs: DataFrame, table_dir: str) -> DataFrame:
    """Merge documents into the product dimension, keyed by feed and product_id.

    The keyed table is stored in ``<dir>/current`` and returned, the definitions it comes from in
    ``<dir>/state``. Rows merged before change nothing, and the order of merges doesn't matter.
    """
    state = merge_distinct(os.path.join(table_dir, "state"), product_state_rows(docs), ["feed", "product_id", "doc_id"])
    return write_version(os.path.join(table_dir, "current"), product_dimension_view(state))
