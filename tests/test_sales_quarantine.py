"""The quarantine job on built files: one cleaning feeds both tables and the summary."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from brooklet.plans import sales
from brooklet.session import scratch_path


def _land(folder, name, records):
    keys = ["sale_id", "product_id", "price", "quantity", "sale_date"]
    (folder / name).write_text("".join(json.dumps({k: v for k, v in zip(keys, r) if v is not None}) + "\n" for r in records))


def test_quarantine_cleans_once_and_splits_every_row(spark, tmp_path, monkeypatch):
    landing = tmp_path / "landing"
    landing.mkdir()
    _land(landing, "a.json", [("1", "p", 2.0, 3, "2024-01-05"), ("2", None, 0.0, 1, "2024-01-05"), ("3", "p", None, 1, "2024-01-05")])
    _land(landing, "b.json", [("4", "p", 5.0, None, "2024-01-06"), ("5", "p", -1.0, 2, "bad"), ("5", "p", -1.0, 2, "bad")])
    cleaned = spark.sparkContext.accumulator(0)
    clean = sales.clean_sales

    @F.udf("string")
    def seen(sale_id):
        cleaned.add(1)
        return sale_id

    monkeypatch.setattr(sales, "clean_sales", lambda bronze: clean(bronze).withColumn("sale_id", seen("sale_id")))
    root = scratch_path(spark, "warehouse")
    for run in (1, 2):
        refresh = sales.refresh_quarantine(spark, str(landing), database_root=root)
        days = sorted((str(r.sale_date), *r[1:]) for r in refresh.days.collect())
        assert days == [("2024-01-05", 1, 2, 6.0), ("2024-01-06", 1, 0, None), ("None", 0, 2, None)]
        assert {r.sale_id for r in refresh.trusted.collect()} == {"1", "4"}
        assert sorted((r.sale_id, r.failed_rules) for r in refresh.quarantined.collect()) == [
            ("2", ["positive_price", "non_null_product"]), ("3", ["positive_price"]), ("5", ["positive_price"]), ("5", ["positive_price"]),
        ]
        assert cleaned.value == 6 * run


def test_category_revenue_joins_after_summing(spark):
    day = dt.date(2024, 1, 5)
    silver = spark.createDataFrame(
        [("1", "p", 2.0, 3, day), ("2", "q", 1.0, 1, day), ("3", "p", None, 1, None), ("4", None, 1.0, 1, day), ("5", "P", 1.0, 1, day), ("6", "n", -1.0, 1, day)],
        "sale_id string, product_id string, price double, quantity int, sale_date date",
    )
    catalog = spark.createDataFrame([("p", "tools"), ("q", "tools"), ("n", None)], "product_id string, category string")
    got = {(r.category, r.sale_date): r.revenue for r in sales.category_revenue_per_day(silver, catalog).collect()}
    assert got == {("tools", day): 7.0, ("tools", None): None, (None, day): -1.0}
