"""Stored results that later runs extend: sale history, table copy, large files and customer totals."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from brooklet.plans import sale_history
from brooklet.sources.files import load_table
from brooklet.streaming import compaction
from tests.conftest import assert_same_rows, duckdb_rows

RECORDS = "sale_id string, product_id string, price double, quantity int, sale_date string, source_file string, file_modified timestamp"


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, n, hour)


def test_history_keeps_each_change_once(spark, tmp_path):
    # Made-up drops of one sale: unchanged, corrected, back to the old price, and two files at one time.
    drops = [(1.0, "a", 1), (1.0, "b", 2), (2.0, "c", 3), (1.0, "d", 4), (None, "e", 5), (None, "f", 6), (9.0, "e", 6)]
    records = spark.createDataFrame([("s", None, p, 1, "2024-01-01", f, day(n)) for p, f, n in drops], RECORDS)
    want = [(1.0, day(1), day(3)), (2.0, day(3), day(4)), (1.0, day(4), day(5)), (None, day(5), None)]
    root = str(tmp_path / "history")
    for last in (2, 3, 3, 6, 6):
        got = sale_history.refresh_sale_history(spark, records.where(F.col("file_modified") <= F.lit(day(last))), root)
    assert sorted((r.valid_from, r.price, r.valid_to) for r in got.collect()) == [(a, p, b) for p, a, b in want]
    assert len(os.listdir(tmp_path / "history" / "data")) == 3
    revenue = sale_history.restated_revenue(got).orderBy("known_on").collect()
    assert [(r.known_on.day, r.sales, r.revenue) for r in revenue] == [(1, 1, 1.0), (3, 1, 2.0), (4, 1, 1.0), (5, 1, None)]


def test_history_of_no_records(spark, tmp_path):
    got = sale_history.refresh_sale_history(spark, spark.createDataFrame([], RECORDS), str(tmp_path / "h"))
    assert got.columns == sale_history.HISTORY_COLUMNS and got.isEmpty()


def test_history_matches_sql(spark, sf, tmp_path):
    history = sale_history.refresh_sale_history(spark, load_table(spark, sf, "sale_records"), str(tmp_path / "h"))
    assert_same_rows(history.collect(), duckdb_rows(sale_history.SALE_HISTORY_SQL, sf, ["sale_records"]))
    restated = sale_history.restated_revenue(history).collect()
    assert_same_rows(restated, duckdb_rows(sale_history.SALES_REVENUE_RESTATED_SQL, sf, ["sale_records"]))


def test_large_files_hold_every_line_within_their_size(spark, tmp_path):
    landing, root = tmp_path / "landing", tmp_path / "large"
    limit, lines = 64_000, {}

    def land(name: str, n: int, content: list[str]) -> None:
        path = landing / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + "\n" for line in content).encode())
        os.utime(path, (dt.datetime(2024, 1, n, 12, tzinfo=dt.timezone.utc).timestamp(),) * 2)
        lines.setdefault(dt.date(2024, 1, n), []).extend(content)

    def check() -> dict:
        report = compaction.compact_landed_files(spark, str(landing), str(root), limit)
        stored = compaction.compacted_lines(compaction.RefreshLog(spark, str(root)))
        found: dict = {}
        for row in stored.select("landed_on", "value", F.col("_metadata.file_path").alias("f")).collect():
            found.setdefault(row.landed_on, {}).setdefault(row.f, []).append(row.value)
        assert {d: sorted(x for part in files.values() for x in part) for d, files in found.items()} == {d: sorted(x) for d, x in lines.items()}
        for files in found.values():
            sizes = sorted(sum(len(x.encode()) + 1 for x in part) for part in files.values())
            assert sizes[-1] <= limit and all(size >= limit / 2 for size in sizes[1:])
        return {r.landed_on.day: (r.lines, r.small_files, r.large_files) for r in report.collect()}

    for k in range(12):
        land(f"a/{k}[1].json", 1, [f'{{"id": {k}}}', "", "é\r", '{"cut'] * 1000)
    land("b.json", 2, ["same"] * 3)
    land("empty.json", 3, [])
    del lines[dt.date(2024, 1, 3)]
    first = check()
    assert first[1][:2] == (48_000, 12) and first[1][2] > 1 and first[2] == (3, 1, 1) and len(first) == 2
    land("late.json", 2, ["late"])
    assert check() == {1: first[1], 2: (4, 2, 1)}
    # The second run wrote the second day only, and a run without new files writes nothing.
    assert check() == {1: first[1], 2: (4, 2, 1)}
    written = [sorted(x for x in os.listdir(root / "data" / run) if "=" in x) for run in os.listdir(root / "data")]
    assert sorted(written) == [["landed_on=2024-01-01", "landed_on=2024-01-02"], ["landed_on=2024-01-02"]]
