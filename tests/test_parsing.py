"""Strict text-to-date and text-to-time parsing: bad text gives null, never an error."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from brooklet.functions.parsing import parse_date_strict, parse_iso_timestamp, parse_timestamp_pattern


def test_dates(spark):
    texts = ["2024-01-09", "2024-02-30", "2024-1-5", " 2024-01-09", "unknown", "", "03/15/2024", "2024-01-09T10:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date_strict("t")).collect()]
    assert got == [dt.date(2024, 1, 9)] + [None] * 8


def test_iso_and_pattern_times(spark):
    texts = [
        "2024-01-01T10:00:00Z",
        "2024-01-01 12:00:00+02:00",
        "2024-01-01T05:00:00-05:00",
        "2024-01-01 10:00:00",
        "2024-01-01T10:00:00.5Z",
        "2024-13-01T10:00:00Z",
        "yesterday",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    iso = [r[0] for r in df.select(parse_iso_timestamp("t")).collect()]
    ten = dt.datetime(2024, 1, 1, 10)
    assert iso == [ten, ten, ten, ten, dt.datetime(2024, 1, 1, 10, 0, 0, 500000), None, None, None]
    pattern = [r[0] for r in df.select(parse_timestamp_pattern(F.col("t"), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert pattern == [None, None, None, ten, None, None, None, None]
