"""Queries added for the retailer's data quality work, against SQL run by DuckDB."""

from __future__ import annotations

import pytest

from brooklet.plans import events, sales


def test_first_copy_is_earliest_file(spark):
    # Made-up landed lines: one event delivered twice, one line without an id.
    rows = [
        ('{"event_id":"e1","event_type":"view","event_time":"2024-01-01T10:00:00Z"}', "b.json", "2024-01-02 00:00:00"),
        ('{"event_id":"e1","event_type":"view","event_time":"2024-01-01T10:00:00Z"}', "a.json", "2024-01-01 00:00:00"),
        ('{"event_type":"view"}', "a.json", "2024-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "value string, source_file string, file_modified string").selectExpr(
        "value", "source_file", "CAST(file_modified AS TIMESTAMP) AS file_modified"
    )
    got = events.first_copies(df).collect()
    assert len(got) == 1 and got[0]["source_file"] == "a.json" and got[0]["copies"] == 2
