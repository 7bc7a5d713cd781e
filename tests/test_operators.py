"""Edge cases of the generic nested-data operators and column functions."""

import datetime

import pytest
from pyspark.sql import functions as F

from vulnsheet.functions.keys import fill_empty_list, list_to_key, month_label, release_key
from vulnsheet.operators import nested


def test_flatten_structs_keeps_lists(spark):
    df = spark.createDataFrame([({"b": 1}, [1])], "a struct<b:int>, l array<int>")
    out = nested.flatten_structs(df)
    assert out.columns == ["a_b", "l"]
    assert out.collect()[0] == (1, [1])


def test_flatten_structs_deep(spark):
    df = spark.createDataFrame([({"b": {"c": "x"}, "d": 2},)], "a struct<b:struct<c:string>, d:int>")
    assert nested.flatten_structs(df).columns == ["a_b_c", "a_d"]


def test_flatten_structs_collision(spark):
    df = spark.createDataFrame([({"b": 1}, 2)], "a struct<b:int>, a_b int")
    with pytest.raises(ValueError):
        nested.flatten_structs(df)


def test_unnest_records_skips_empty_and_null(spark):
    df = spark.createDataFrame([(1, "k", "c1", [{"x": 1}, {"x": 2}]), (2, "k", "c2", []), (3, "k", "c3", None)],
                               "doc_id long, doc_key string, CVE string, R array<struct<x:int>>")
    out = nested.unnest_records(df, "R", meta=["CVE"], prefix="R_")
    assert out.columns == ["doc_id", "doc_key", "R_CVE", "R_x"]
    assert sorted(out.collect()) == [(1, "k", "c1", 1), (1, "k", "c1", 2)]


def test_explode_list_keeps_one_null_row(spark):
    df = spark.createDataFrame([(1, ["x"]), (2, []), (3, None)], "id int, l array<string>")
    assert sorted(nested.explode_list(df, "l").collect()) == [(1, "x"), (2, None), (3, None)]


def test_unnest_path_two_levels(spark):
    df = spark.createDataFrame([(1, "k", [{"Items": [{"Name": "A"}, {"Name": "B"}]}, {"Items": None}])],
                               "doc_id long, doc_key string, Branch array<struct<Items:array<struct<Name:string>>>>")
    assert [r.Name for r in nested.unnest_path(df, ["Branch", "Items"]).collect()] == ["A", "B"]


def test_drop_strict_and_tolerant(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(KeyError):
        nested.drop_strict(df, "zz")
    assert nested.drop_tolerant(df, "zz").columns == ["a", "b"]
    assert nested.drop_strict(df, "a").columns == ["b"]


def test_drop_null_rows(spark):
    df = spark.createDataFrame([(1, "x"), (2, None)], "a int, b string")
    assert nested.drop_null_rows(df, "b").collect() == [(1, "x")]


def test_slice_records_lengths(spark):
    df = spark.createDataFrame([([1],), ([1, 2],), ([1, 2, 3, 4],), (None,)], "a array<int>")
    out = [r[0] for r in df.select(nested.slice_records("a")).collect()]
    assert out == [[], [2], [2, 3], None]


def test_release_key_examples(spark):
    dates = [datetime.datetime(2022, 5, 15, 9), datetime.datetime(2022, 5, 31, 23, 59),
             datetime.datetime(2022, 3, 1), datetime.datetime(2022, 1, 15)]
    df = spark.createDataFrame([(d,) for d in dates], "d timestamp_ntz")
    assert [r[0] for r in df.select(release_key("d")).collect()] == ["2022-Apr", "2022-May", "2022-Jan", "2021-Dec"]
    assert df.select(release_key("d", 0)).first()[0] == "2022-May"


def test_list_to_key(spark):
    df = spark.createDataFrame([(["b", "a"],), ([],), (None,)], "l array<string>")
    assert [r[0] for r in df.select(list_to_key("l")).collect()] == ["b; a", "", ""]
    assert [r[0] for r in df.select(fill_empty_list("l")).collect()] == [["b", "a"], [], []]


def test_month_label(spark):
    df = spark.createDataFrame([("2023-JUL",), (" 2023-jul ",), ("2023-Jul",), ("junk",)], "k string")
    assert [r[0] for r in df.select(month_label("k")).collect()] == ["2023-Jul", "2023-Jul", "2023-Jul", None]
