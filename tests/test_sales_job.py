"""The sales job on built landing files: rules, gold values, reruns and new drops."""

from __future__ import annotations

import datetime as dt
import json
import os

from brooklet.plans import sales


def drop(root, rel, records):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("".join(json.dumps(r) + "\n" for r in records))


# Made-up sales: a negative price, a missing product, a missing price, an impossible date.
FIRST = [
    {"sale_id": "1", "product_id": "P1", "price": 10.0, "quantity": 2, "sale_date": "2024-01-01"},
    {"sale_id": "2", "product_id": "P1", "price": -4.0, "quantity": 1, "sale_date": "2024-01-01"},
    {"sale_id": "3", "price": 3.0, "quantity": 1, "sale_date": "2024-01-01"},
    {"sale_id": "4", "product_id": "P2", "quantity": 5, "sale_date": "2024-01-02"},
    {"sale_id": "5", "product_id": "P2", "price": 2.5, "quantity": 2, "sale_date": "2024-02-30"},
]


def test_refresh_rules_gold_and_reruns(spark, tmp_path):
    landing = str(tmp_path / "landing")
    drop(landing, "sales/2024/01/01/a.json", FIRST)
    root = str(tmp_path / "warehouse")
    run = sales.refresh_sales_layers(spark, landing, database_root=root)
    assert run.silver.count() == 5
    counts = {r["rule"]: (r["passed"], r["failed"]) for r in run.rule_counts.collect()}
    assert counts == {"positive_price": (3, 2), "non_null_product": (4, 1)}
    gold = {(r[0], r[1]): (r[2], r[3]) for r in run.gold.collect()}
    day1, day2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert gold == {
        ("P1", day1): (16.0, 3),
        (None, day1): (3.0, 1),
        ("P2", day2): (None, 5),
        ("P2", None): (5.0, 2),
    }

    # A rerun on the same files replaces every table.
    again = sales.refresh_sales_layers(spark, landing, database_root=root)
    assert again.bronze.count() == 5 and again.gold.count() == 4

    # A file dropped between runs is included in the next run.
    drop(landing, "b.json", [{"sale_id": "6", "product_id": "P1", "price": 1.0, "quantity": 1, "sale_date": "2024-01-01"}])
    later = sales.refresh_sales_layers(spark, landing, database_root=root)
    assert later.bronze.count() == 6
    gold = {(r[0], r[1]): (r[2], r[3]) for r in later.gold.collect()}
    assert gold[("P1", day1)] == (17.0, 4)
