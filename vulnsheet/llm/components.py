"""Connected components of links between documents."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnsheet.session import shared_dir


def stored(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows to a new table below ``folder`` and read it back, which also cuts their lineage."""
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def components(links: DataFrame, folder: str | None = None) -> DataFrame:
    """``id`` and ``root`` (smallest id of its component) of every linked id but the roots.

    ``links`` has the columns ``a`` and ``b``. Stars are grown in turns: each id's larger neighbours
    move to its smallest neighbour, then its smaller ones do, until every component is one star.
    The number of turns grows with the logarithm of a component's size. Smallest neighbours are
    found by aggregation, so an id with very many links is no problem.
    """
    folder = folder or f"{shared_dir(links.sparkSession)}/components-{uuid.uuid4().hex}"
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).distinct()
    stars, seen = stored(stars, folder), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return stars
        seen = state
        both = stars.union(stars.select("root", "id")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        stars = both.join(least, "u").where("v > u").select(F.col("v").alias("id"), F.col("m").alias("root")).distinct()
        least = stars.groupBy("id").agg(F.min("root").alias("m"))
        moved = stars.join(least, "id").where("root <> m").select(F.col("root").alias("id"), F.col("m").alias("root"))
        stars = stored(least.toDF("id", "root").union(moved).distinct(), folder)
