"""Typed schema inference on built lines and against SQL."""

from __future__ import annotations

import datetime as dt

from brooklet.plans.events import landed_typed_schema
from brooklet.session import scratch_path
from brooklet.sources import json_types
from brooklet.streaming.files import SchemaStore
from tests.conftest import assert_same_rows, duckdb_rows


def test_types_match_sql(spark, sf):
    got = landed_typed_schema(spark, sf)
    assert_same_rows(got.collect(), duckdb_rows(json_types.LANDED_TYPED_SCHEMA_SQL, sf, ["landed_messages"]))


def test_every_mixture_has_a_type(spark):
    lines = [
        '{"whole": 1, "point": 1.0, "large": 9223372036854775807, "larger": 9223372036854775808, "power": 1e3, "flag": true}',
        '{"whole": -2, "point": 1, "flag": null, "mixed": 1, "quoted": "5", "object": {"a": 1, "a": 2}, "array": [1], "": 1}',
        '{"mixed": "x", "array": [], "never": null, "twice": 1, "twice": "x", "a.b \\"c": false, "when": "2024-01-01T00:00:00Z"}',
        '{"whole": "text"} trailing', "[1]", '{"whole": ', "", None, "{'whole': 'x'}",
    ]
    days = [dt.datetime(2024, 1, 9 - k) for k in range(len(lines))]
    table = spark.createDataFrame(list(zip(lines, days)), "value string, file_modified timestamp").repartition(4)
    store = SchemaStore(scratch_path(spark, "schemas"))
    got = {r["field"]: r for r in json_types.infer_and_store_schema(table, store).collect()}
    expected = {"whole": "bigint", "point": "double", "large": "bigint", "larger": "double", "power": "double", "flag": "boolean",
                "mixed": "string", "quoted": "string", "object": "struct", "array": "array", "": "bigint", "never": "string",
                'a.b "c': "boolean", "when": "string"}
    assert {k: r["data_type"] for k, r in got.items() if k != "twice"} == expected
    assert got["twice"]["filled_lines"] == 1 and got["never"]["filled_lines"] == 0
    assert (got["flag"]["filled_lines"], got["flag"]["first_landed"]) == (1, days[1])
    stored = {f.name: f.dataType.simpleString() for f in store.load(spark)}
    assert stored["larger"] == "double" and stored["object"] == "string" and len(stored) == len(got)
    assert json_types.field_types(table.limit(0)).count() == 0
