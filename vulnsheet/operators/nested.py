"""Operators that turn nested records into flat rows.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst can prune nested columns down to the parquet scan and keep the work in
generated code. None of them collects data or calls Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _flat_columns(field: T.StructField, path: list[str], sep: str) -> list[tuple[str, Column]]:
    """(name, column) pairs for one field, descending into structs but not into arrays."""
    if isinstance(field.dataType, T.StructType):
        out: list[tuple[str, Column]] = []
        for child in field.dataType.fields:
            out.extend(_flat_columns(child, path + [child.name], sep))
        return out
    column = F.col(_quote(path[0]))
    for part in path[1:]:
        column = column.getField(part)
    return [(sep.join(path), column)]


def flatten_structs(df: DataFrame, sep: str = "_", keep: Sequence[str] = ()) -> DataFrame:
    """Turn nested struct fields into ``a_b_c`` columns at any depth; lists are left as they are.

    Columns named in ``keep`` stay as they are. Two flattened names that differ only in case
    raise ``ValueError`` (Spark resolves names case-insensitively).
    """
    pairs: list[tuple[str, Column]] = []
    for field in df.schema.fields:
        if field.name in keep:
            pairs.append((field.name, F.col(_quote(field.name))))
        else:
            pairs.extend(_flat_columns(field, [field.name], sep))
    seen: dict[str, str] = {}
    for name, _ in pairs:
        low = name.lower()
        if low in seen:
            raise ValueError(f"flattened column names collide: {seen[low]!r} and {name!r}")
        seen[low] = name
    return df.select(*[column.alias(name) for name, column in pairs])


def prefix_columns(df: DataFrame, prefix: str, spare: Iterable[str] = ("doc_id", "doc_key")) -> DataFrame:
    """Prefix every column name except those in ``spare`` (the document keys)."""
    spare = set(spare)
    return df.withColumnsRenamed({c: prefix + c for c in df.columns if c not in spare})


def unnest_records(
    df: DataFrame,
    path: str,
    meta: Sequence[str],
    prefix: str | None = None,
    sep: str = "_",
    keep: Sequence[str] = ("doc_id", "doc_key"),
    position: str | None = None,
) -> DataFrame:
    """One flattened row per record of the array column ``path``, with the ``meta`` columns.

    An empty or null array gives no row (``explode``). Record fields are flattened with ``sep``;
    when ``prefix`` is given, record fields and meta fields are prefixed (``keep`` columns are not).
    ``position`` names an optional column holding the record's index in the array.
    """
    generator = F.posexplode(path).alias(position, "__record") if position else F.explode(path).alias("__record")
    exploded = df.select(*keep, *meta, generator)
    record_type = exploded.schema["__record"].dataType
    record_cols = [F.col("__record").getField(f.name).alias(f.name) for f in record_type.fields]
    pos_cols = [position] if position else []
    flat = flatten_structs(exploded.select(*keep, *pos_cols, *meta, *record_cols), sep=sep, keep=list(keep) + pos_cols)
    if prefix:
        flat = prefix_columns(flat, prefix, spare=list(keep) + pos_cols)
    return flat


def explode_list(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """One row per list element; an empty or null list keeps one row holding null."""
    alias = alias or column
    others = [_quote(c) for c in df.columns if c != column]
    return df.select(*others, F.explode_outer(F.col(_quote(column))).alias(alias))


def unnest_path(df: DataFrame, path: Sequence[str], keep: Sequence[str] = ("doc_id", "doc_key")) -> DataFrame:
    """Descend a multi-level record path (e.g. ``["Branch", "Items"]``): one explode per level.

    The result has the ``keep`` columns and the fields of the last level's records.
    """
    current = df.select(*keep, F.explode(F.col(path[0])).alias("__level"))
    for step in path[1:]:
        current = current.select(*keep, F.explode(F.col("__level").getField(step)).alias("__level"))
    fields = current.schema["__level"].dataType.fields
    return current.select(*keep, *[F.col("__level").getField(f.name).alias(f.name) for f in fields])


def drop_strict(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns, failing when one is absent."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    return df.drop(*names)


def drop_tolerant(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns, ignoring names that are absent."""
    return df.drop(*names)


def filter_family(df: DataFrame, family: str = "Windows", column: str = "Name") -> DataFrame:
    """Keep rows whose family name equals ``family`` exactly (case and spaces count)."""
    return df.where(F.col(_quote(column)) == F.lit(family))


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all the given columns are non-null."""
    condition = None
    for c in columns:
        term = F.col(_quote(c)).isNotNull()
        condition = term if condition is None else condition & term
    return df.where(condition) if condition is not None else df


def slice_records(column: str | Column, start: int = 1, stop: int = 3) -> Column:
    """Array elements at positions ``start`` to ``stop - 1`` counting from 0, like ``list[start:stop]``.

    Never fails on short arrays: ``slice`` returns what exists.
    """
    col = F.col(column) if isinstance(column, str) else column
    return F.slice(col, start + 1, max(stop - start, 0))
