"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import os
from collections import Counter

import duckdb
from pyspark.sql import Row

TABLES = ("advisory_docs", "cvrf_files", "run_requests", "feeds", "orders", "lineitem", "part")


def norm(value):
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def multiset(rows) -> Counter:
    return Counter(norm(tuple(r)) for r in rows)


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    """Spark's rows and the SQL's rows are the same multiset.

    Spark's result is written as parquet and compared inside DuckDB with EXCEPT ALL both ways,
    so millions of rows never pass through Python.
    """
    import tempfile
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.sql(f"CREATE TEMP TABLE expected AS {sql}")
    columns = [r[0] for r in con.sql("DESCRIBE expected").fetchall()]
    out = tempfile.mkdtemp(prefix="spark-rows-")
    spark_df.select(*columns).write.mode("overwrite").parquet(os.path.join(out, "rows"))
    cols = ", ".join(f'"{c}"' for c in columns)
    con.sql(f"CREATE TEMP TABLE got AS SELECT {cols} FROM read_parquet('{out}/rows/*.parquet')")
    n_got = con.sql("SELECT count(*) FROM got").fetchall()[0][0]
    n_exp = con.sql("SELECT count(*) FROM expected").fetchall()[0][0]
    missing = con.sql(f"SELECT {cols} FROM expected EXCEPT ALL SELECT {cols} FROM got LIMIT 3").fetchall()
    extra = con.sql(f"SELECT {cols} FROM got EXCEPT ALL SELECT {cols} FROM expected LIMIT 3").fetchall()
    if missing or extra or n_got != n_exp:
        raise AssertionError(f"rows differ: {n_got} from Spark, {n_exp} expected; missing {missing}; "
                             f"unexpected {extra}")
