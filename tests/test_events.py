"""Events job (batch refresh) against SQL run by DuckDB over ``landed_messages``."""

from __future__ import annotations

import datetime as dt

import pytest

from brooklet.plans import events as E
from tests.conftest import assert_same_rows, duckdb_rows

CASES = [
    (E.events_silver_decode, E.EVENTS_SILVER_SQL),
    (E.events_quality_counts, E.EVENTS_QUALITY_SQL),
    (E.events_hourly_counts_batch, E.EVENTS_HOURLY_SQL),
    (E.event_time_pattern_parse, E.EVENT_TIME_PATTERN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, query, sql):
    assert_same_rows(query(spark, sf).collect(), duckdb_rows(sql, sf, ["landed_messages"]))


def test_decode_messages_matches_sql(spark, sf):
    got = E.decode_messages(E.landed_lines(spark, sf)).collect()
    assert_same_rows(got, duckdb_rows(E.LANDED_DECODE_SQL, sf, ["landed_messages"]))


def test_iso_forms(spark):
    # Made-up message lines covering the accepted and rejected time forms.
    lines = [
        '{"event_id":"a","event_time":"2024-01-01T10:00:00Z"}',
        '{"event_id":"b","event_time":"2024-01-01T12:00:00+02:00"}',
        '{"event_id":"c","event_time":"2024-01-01 10:00:00"}',
        '{"event_id":"d","event_time":"2024-01-01T10:00:00.250000Z"}',
        '{"event_id":"e","event_time":"2024-01-01"}',
        '{"event_id":"f","event_time":"2024-02-30T10:00:00Z"}',
        '{"event_id":"g","event_time":"1706000000"}',
        '{"event_id":"h","event_ti',
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {r["event_id"]: r["event_time"] for r in E.decode_events(df).collect()}
    ten = dt.datetime(2024, 1, 1, 10, 0)
    assert got["a"] == ten and got["b"] == ten and got["c"] == ten
    assert got["d"] == dt.datetime(2024, 1, 1, 10, 0, 0, 250000)
    assert got["e"] is None and got["f"] is None and got["g"] is None
    assert got[None] is None
