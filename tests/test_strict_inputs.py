"""Inputs that look almost right give nulls, and almost empty ones stay apart from null."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from brooklet.functions.parsing import parse_iso_timestamp, parse_json_object, parse_timestamp_pattern
from brooklet.plans.directory import first_person
from brooklet.plans.orders import ORDER_COLUMNS, export_summary_single_file, order_windows, profile_orders
from brooklet.sources.files import read_csv_inferred, read_csv_text


def test_only_one_json_object_is_read(spark):
    lines = ['{"a": "x"}', ' {"a": "y"} ', '{"a": "x"} junk', '{"a": "x"}{"a": "y"}', '{"a": "x"},{"a": "y"}',
             '[{"a": "x"}]', "{'a': 'x'}", "", "  ", '{"a": ', None]
    df = spark.createDataFrame([(k, x) for k, x in enumerate(lines)], "k int, value string")
    got = [r[1] for r in sorted(df.select("k", parse_json_object("value", "a string")["a"]).collect())]
    assert got == ["x", "y"] + [None] * 9


def test_times_match_whole_text(spark):
    df = spark.createDataFrame([("2024-01-01 10:00:00",), ("2024-01-01 10:00:00\n",), ("+12024-01-01 10:00:00",)], "t string")
    for parsed in (parse_iso_timestamp("t"), parse_timestamp_pattern("t", "yyyy-MM-dd HH:mm:ss")):
        assert [r[0] is not None for r in df.select(parsed).collect()] == [True, False, False]


def test_wrong_second_result_keeps_the_first(spark):
    body = '{"results": [{"gender": "f", "email": "a@b", "phone": "1"}, 5]}'
    got = first_person(spark.createDataFrame([("r", body)], "request_id string, body string")).first()
    assert tuple(got) == ("r", "f", "a@b", "1")


def test_profile_has_no_mean_of_text(spark):
    df = spark.createDataFrame([("1", 2), ("3", 4)], "digits string, n int")
    got = {r["summary"]: (r["digits"], r["n"]) for r in profile_orders(df).collect()}
    assert got["mean"] == (None, "3.0") and got["stddev"][0] is None and got["max"] == ("3", "4")


def test_csv_keeps_empty_text_apart_from_null(spark, tmp_path):
    df = spark.createDataFrame([(1, ""), (2, None), (3, "x")], "id int, t string")
    df.write.csv(str(tmp_path / "out"), header=True)
    assert sorted((r.id, r.t) for r in read_csv_text(spark, str(tmp_path / "out")).collect()) == [("1", ""), ("2", None), ("3", "x")]


def test_order_windows_survive_coalesce_and_union(spark):
    day = dt.date(2024, 1, 1)
    rows = [(k, c, d and day + dt.timedelta(days=d), "p", "n", 1, p)
            for k, (c, d, p) in enumerate([(1, 1, 2.0), (1, 1, None), (1, 3, 5.0), (None, None, 1.0), (1, None, None), (1, 3, 1.0)])]
    df = spark.createDataFrame(rows, "order_id long, customer_id long, order_date date, product_id string, product_name string, quantity int, price double")
    got = order_windows(df.select(*ORDER_COLUMNS))
    columns = ["order_id", "order_rank_in_customer", "order_rank", "order_dense_rank", "previous_order_date", "next_order_date", "cumulative_price"]
    d1, d3 = day + dt.timedelta(days=1), day + dt.timedelta(days=3)
    expected = [(0, 2, 2, 2, None, d1, 2.0), (1, 3, 2, 2, d1, d3, 2.0), (2, 4, 4, 3, d1, d3, 7.0),
                (3, 1, 1, 1, None, None, 1.0), (4, 1, 1, 1, None, d1, None), (5, 5, 4, 3, d3, None, 8.0)]
    assert sorted(map(tuple, got.coalesce(1).select(columns).collect())) == expected
    assert got.union(got).where(F.col("order_id") == 5).select(columns).collect()[1][1] == 5


def test_bodies_that_are_not_json_have_no_person(spark):
    person = '{"results": [{"gender": "f"}]}'
    bodies = [person, person + " junk", person.replace('"', "'"), "<html>", None]
    got = first_person(spark.createDataFrame([(b,) for b in bodies], "body string").selectExpr("'r' AS request_id", "body")).collect()
    assert [r.gender for r in got] == ["f", None, None, None, None]


def test_named_columns_stay_text(spark, tmp_path):
    df = spark.createDataFrame([("007", "1e3", 2), ("008", "", 3)], "id string, name string, n int").coalesce(1)
    df.write.csv(str(tmp_path / "out"), header=True)
    got = read_csv_inferred(spark, str(tmp_path / "out"), text=["id", "name"])
    assert sorted(map(tuple, got.collect())) == [("007", "1e3", 2), ("008", "", 3)]


def test_export_keeps_empty_names(spark, tmp_path):
    orders = spark.createDataFrame([("", 1, 2.0), (None, 2, 3.0), ("a,b", 3, 4.0)], "product_name string, quantity int, price double").withColumn("order_id", F.lit(1))
    got = export_summary_single_file(orders, str(tmp_path / "out"))
    assert {r.product_name for r in got.collect()} == {"", None, "a,b"}
    assert len(list((tmp_path / "out").glob("part-*"))) == 1
