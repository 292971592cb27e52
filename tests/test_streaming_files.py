"""File-stream ingestion on small files written by the tests (all content made up)."""

from __future__ import annotations

import json
import math
import os
import time

import pytest

from brooklet import session
from brooklet.streaming.files import (
    IngestSettings,
    SchemaChangedError,
    SchemaStore,
    adaptive_batches,
    batch_sizes,
    evolve_schema,
    file_stream,
    infer_json_schema,
    landed_lines,
    parse_json_lines,
    run_until_idle,
    skip_existing_files,
    stored_or_inferred_schema,
)

DAY = 86400


def put(root, rel, lines, mtime):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("".join(line + "\n" for line in lines))
    os.utime(path, (mtime, mtime))
    return path


def sink(df, out, checkpoint):
    return df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)


def values(spark, out):
    return sorted(r[0] for r in spark.read.parquet(out).collect())


@pytest.fixture
def dirs(tmp_path):
    return {name: str(tmp_path / name) for name in ("land", "out", "ck", "schema")}


def test_file_cap_makes_enough_batches(spark, dirs):
    for i in range(7):
        put(dirs["land"], f"d{i % 3}/f{i}.json", [f'{{"a":{i}}}'], 1_700_000_000 + i)
    query = run_until_idle(sink(landed_lines(spark, dirs["land"], IngestSettings(max_files_per_trigger=2)), dirs["out"], dirs["ck"]))
    sizes = [n for n in batch_sizes(query) if n]
    assert len(sizes) >= math.ceil(7 / 2) and max(sizes) <= 2
    assert len(values(spark, dirs["out"])) == 7


def test_byte_cap_takes_at_least_one_file(spark, dirs):
    big = ["x" * 500] * 4  # one file larger than the cap
    put(dirs["land"], "big.txt", big, 1_700_000_000)
    for i in range(4):
        put(dirs["land"], f"small{i}.txt", [f"s{i}"], 1_700_000_100 + i)
    query = run_until_idle(sink(landed_lines(spark, dirs["land"], IngestSettings(max_bytes_per_trigger=1000)), dirs["out"], dirs["ck"]))
    assert sum(batch_sizes(query)) == 8
    assert len([n for n in batch_sizes(query) if n]) >= 2


def test_both_caps_are_refused():
    with pytest.raises(ValueError):
        IngestSettings(max_files_per_trigger=1, max_bytes_per_trigger=10)


def test_nested_rewrites_and_old_files(spark, dirs):
    now = 1_700_000_000
    put(dirs["land"], "top.json", ['{"a":1}'], now)
    nested = put(dirs["land"], "x/y/z/n.json", ['{"a":2}'], now + 10)
    schema = "a int"
    run_until_idle(sink(file_stream(spark, dirs["land"], "json", schema), dirs["out"], dirs["ck"]))
    # The nested file is rewritten (not read again), a new file lands, and a file 400
    # days older than the newest one is still picked up.
    with open(nested, "w") as fh:
        fh.write('{"a":22}\n')
    os.utime(nested, (now + 20, now + 20))
    put(dirs["land"], "x/new.json", ['{"a":3}'], now + 30)
    put(dirs["land"], "old.json", ['{"a":5}'], now - 400 * DAY)
    run_until_idle(sink(file_stream(spark, dirs["land"], "json", schema), dirs["out"], dirs["ck"]))
    assert values(spark, dirs["out"]) == [1, 2, 3, 5]
    assert spark.read.parquet(dirs["out"]).columns == ["a"]


def test_skip_existing_survives_restart(spark, dirs):
    put(dirs["land"], "early.txt", ["early"], 1_700_000_000)
    skip_existing_files(spark, dirs["land"], lambda df: sink(df, dirs["out"], dirs["ck"]), dirs["ck"])
    put(dirs["land"], "late.txt", ["late"], 1_600_000_000)  # older time, but arrives later
    run_until_idle(sink(landed_lines(spark, dirs["land"]), dirs["out"], dirs["ck"]))
    skip_existing_files(spark, dirs["land"], lambda df: sink(df, dirs["out"], dirs["ck"]), dirs["ck"])
    run_until_idle(sink(landed_lines(spark, dirs["land"]), dirs["out"], dirs["ck"]))
    assert values(spark, dirs["out"]) == ["late"]


def test_schema_store_merge_and_fail(spark, dirs):
    put(dirs["land"], "one.json", [json.dumps({"b": 1, "a": "x"}), '{"broken'], 1_700_000_000)
    store = SchemaStore(dirs["schema"])
    first = stored_or_inferred_schema(spark, dirs["land"], store)
    assert first.fieldNames() == ["b", "a"]
    run_until_idle(sink(parse_json_lines(landed_lines(spark, dirs["land"]), first), dirs["out"], dirs["ck"]))
    put(dirs["land"], "two.json", [json.dumps({"b": 2, "a": "y", "c": True})], 1_700_000_100)
    with pytest.raises(SchemaChangedError, match="c"):
        evolve_schema(spark, dirs["land"], store, policy="fail")
    merged = evolve_schema(spark, dirs["land"], store, policy="merge")
    assert merged.fieldNames() == ["b", "a", "c"]
    assert SchemaStore(dirs["schema"]).load(spark) == merged
    run_until_idle(sink(parse_json_lines(landed_lines(spark, dirs["land"]), merged), dirs["out"], dirs["ck"]))
    rows = sorted(
        (tuple(r) for r in spark.read.option("mergeSchema", True).parquet(dirs["out"]).select("b", "a", "c").collect()),
        key=lambda r: (r[0] is None, r[0] or ""),
    )
    assert rows == [("1", "x", None), ("2", "y", "true"), (None, None, None)]


def test_file_landed_during_a_crashed_first_start_is_kept(spark, dirs):
    put(dirs["land"], "early one.txt", ["early"], 1_700_000_000)

    def crash(df):
        raise RuntimeError("crash before the first run")

    with pytest.raises(RuntimeError, match="crash"):
        skip_existing_files(spark, dirs["land"], crash, dirs["ck"])
    put(dirs["land"], "late one.txt", ["late"], 1_600_000_000)
    skip_existing_files(spark, dirs["land"], lambda df: sink(df, dirs["out"], dirs["ck"]), dirs["ck"])
    run_until_idle(sink(landed_lines(spark, dirs["land"]), dirs["out"], dirs["ck"]))
    assert values(spark, dirs["out"]) == ["late"]


def test_inference_types_fields(spark, dirs):
    put(dirs["land"], "a.json", ['{"n": 1, "s": "x", "t": 1.5}', "[1]", ""], 1_700_000_000)
    schema = infer_json_schema(spark, dirs["land"], typed=True)
    assert schema.simpleString() == "struct<n:bigint,s:string,t:double>"


def test_new_field_in_a_file_with_an_older_time(spark, dirs):
    put(dirs["land"], "a.json", ['{"x": 1}'], 1_700_000_000)
    store = SchemaStore(dirs["schema"])
    stored_or_inferred_schema(spark, dirs["land"], store)
    put(dirs["land"], "back/f[1] {b}.json", ['{"x": 2, "y": 3}'], 1_600_000_000)
    for _ in range(2):
        with pytest.raises(SchemaChangedError, match="y"):
            evolve_schema(spark, dirs["land"], store, policy="fail")
    assert evolve_schema(spark, dirs["land"], store).fieldNames() == ["x", "y"]
    assert store.new_files(spark, dirs["land"]) == []


def test_unchanged_files_add_no_schema_version(spark, dirs):
    put(dirs["land"], "a.json", ['{"x": 1}'], 1_700_000_000)
    store = SchemaStore(dirs["schema"])
    stored_or_inferred_schema(spark, dirs["land"], store)
    evolve_schema(spark, dirs["land"], store)
    evolve_schema(spark, dirs["land"], store)
    assert len(os.listdir(store.location)) == 1
    put(dirs["land"], "b.json", ['{"x": 2, "y": 3}'], 1_700_000_100)
    assert evolve_schema(spark, dirs["land"], store).fieldNames() == ["x", "y"]
    assert len(os.listdir(store.location)) == 2


def test_run_cut_short_is_a_failure(spark, dirs):
    from brooklet.streaming.files import run_for

    rates = spark.readStream.format("rate").load()
    query = rates.writeStream.format("noop").option("checkpointLocation", dirs["ck"]).start()
    with pytest.raises(TimeoutError):
        run_for([query], 0.5, must_finish=True)
    assert not query.isActive


def test_only_local_checkpoints_use_plain_renames(spark, tmp_path, monkeypatch):
    option = "spark.sql.streaming.checkpointFileManagerClass"
    for root, plain in (("hdfs://shared/checkpoints", False), (str(tmp_path), True)):
        monkeypatch.setattr(session, "checkpoint_root", lambda _: root)
        with session.session_settings(spark, {option: ""}):
            spark.conf.unset(option)
            session.configure(spark)
            assert ("FileSystemBased" in (spark.conf.get(option, None) or "")) == plain


def test_steps_within_a_micro_batch_take_few_tasks(spark, tmp_path):
    spark.range(100).selectExpr("CAST(id % 7 AS STRING) AS value").write.text(str(tmp_path / "in"))
    tasks = []

    def store(rows, batch_id):
        counts = rows.groupBy("value").count().persist()
        tasks.append((counts.count(), counts.rdd.getNumPartitions()))
        counts.unpersist()

    lines = landed_lines(spark, str(tmp_path / "in"))
    writer = lines.writeStream.option("checkpointLocation", str(tmp_path / "checkpoint"))
    run_until_idle(writer.foreachBatch(adaptive_batches(store)))
    assert tasks == [(7, 1)]
