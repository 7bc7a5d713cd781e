"""Document-level operators: de-duplicate landed copies and project the nested fields a job needs.

A re-delivered file repeats the whole row under the same ``doc_id``. De-duplicating on
``doc_id`` happens once per job, after the projection, so only the needed nested fields are read
and shuffled. The shuffle leaves the data hash-partitioned by ``doc_id``; every join inside a
document (on ``doc_id`` plus CVE or product id) then reuses that partitioning and adds no
exchange. The map-side partial aggregate collapses copies before the shuffle, so a document
landed many times does not flood one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vulnerability_fields(*fields: str, source: str = "Vulnerability") -> Column:
    """The Vulnerability array restricted to ``fields``.

    Written as ``arrays_zip`` of ``Vulnerability.<field>`` so nested-schema pruning reaches the
    parquet scan; a null array stays null.
    """
    return F.arrays_zip(*[F.col(f"{source}.{f}").alias(f) for f in fields])


def non_null(array: Column) -> Column:
    return F.filter(array, lambda x: x.isNotNull())


def flat(array: Column) -> Column:
    """Concatenate an array of arrays, skipping null inner arrays (``flatten`` alone returns null)."""
    return F.flatten(non_null(array))


def records(collection: str, source: str = "Vulnerability") -> Column:
    """All records of one child collection across a document's vulnerabilities."""
    return flat(F.col(f"{source}.{collection}"))


def family_items(tree: str = "ProductTree") -> Column:
    """All family items (``Branch[].Items[]``) of a product tree, null branches skipped."""
    return F.flatten(non_null(F.col(f"{tree}.Branch.Items")))


def distinct_documents(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """One row per ``doc_id`` with the given columns (copies of a doc_id are identical)."""
    return docs.where(F.col("doc_id").isNotNull()).select("doc_id", *columns).dropDuplicates(["doc_id"])


def elements(docs: DataFrame, *fields: str, doc_columns=("doc_key",), position: str = "position") -> DataFrame:
    """One row per Vulnerability element of each distinct document: doc columns, position, ``v``."""
    d = distinct_documents(docs, *doc_columns, vulnerability_fields(*fields).alias("V"))
    return d.select("doc_id", *doc_columns, F.posexplode("V").alias(position, "v"))
