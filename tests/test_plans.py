"""Physical plans: what a row comparison cannot see."""

from __future__ import annotations

import contextlib
import io

from pyspark import StorageLevel
from pyspark.sql import functions as F
from brooklet.plans import orders as O
from brooklet.plans import sales as S


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_filter_reaches_the_scan(spark, sf):
    text = plan(O.multi_unit_orders(spark, sf))
    assert "PushedFilters: [IsNotNull(quantity), GreaterThan(quantity,1)]" in text


def test_only_needed_columns_are_read(spark, sf):
    text = plan(O.customer_spend(spark, sf))
    assert "ReadSchema: struct<customer_id:bigint,quantity:int,price:double>" in text
    assert "ReadSchema: struct<customer_id:bigint,customer_name:string>" in text


def test_orders_are_reduced_before_the_shuffle(spark, sf):
    text = plan(O.customer_spend(spark, sf))
    assert "partial_sum" in text
    assert "hashpartitioning(customer_id" in text


def test_top_k_is_taken_per_partition(spark, sf):
    assert "TakeOrderedAndProject" in plan(O.top_orders_by_total(spark, sf))


def test_daily_top_products_limits_before_shuffle(spark, sf):
    gold = S.sales_summary(S.clean_sales(S.bronze_rows_from_records(spark.read.parquet(f"{sf}/sale_records.parquet"))))
    assert "WindowGroupLimit" in plan(S.top_products_per_day(gold))


def test_right_join_has_no_outer_join_on_order_lines(spark, sf):
    text = plan(O.orders_customers_right(spark, sf))
    assert "RightOuter" not in text and "LeftAnti" in text


def test_cache_and_persist(spark, sf):
    orders = spark.read.parquet(f"{sf}/shop_orders.parquet")
    cached = orders.where(F.col("quantity") > 1).cache()
    try:
        cached.count()
        assert "InMemoryTableScan" in plan(cached.groupBy("product_id").count())
    finally:
        cached.unpersist()
    on_disk = orders.persist(StorageLevel.DISK_ONLY)
    try:
        assert on_disk.storageLevel == StorageLevel.DISK_ONLY
    finally:
        on_disk.unpersist()


def test_repartition_and_coalesce(spark, sf):
    orders = spark.read.parquet(f"{sf}/shop_orders.parquet")
    spread = orders.repartition(4)
    assert spread.select(F.spark_partition_id()).distinct().count() == 4
    assert spread.coalesce(1).rdd.getNumPartitions() == 1
    # Coalescing adds no shuffle of its own.
    assert plan(spread.coalesce(1)).count("Exchange") == plan(spread).count("Exchange")


def test_join_on_differently_named_keys_keeps_both(spark, sf):
    df = O.sales_with_catalog(spark, sf)
    assert "product_id" in df.columns and "catalog_product_id" in df.columns


def test_inline_lookup_table(spark, sf):
    # Made-up labels for the account statuses.
    labels = spark.createDataFrame(
        [("active", "open"), ("closed", "ended"), ("frozen", "held")], "status string, label string"
    )
    accounts = spark.read.parquet(f"{sf}/account_rows.parquet")
    joined = accounts.join(labels, "status", "left")
    assert joined.count() == accounts.count()
    assert joined.where("status = 'ACTIVE'").where(F.col("label").isNotNull()).count() == 0


def test_spend_join_reuses_the_aggregate_partitioning(spark, sf):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tree = plan(O.customer_spend(spark, sf)).split("\n\n")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    # Per-customer aggregate, customer list, per-name aggregate, final sort: the join
    # itself adds no shuffle of the aggregated order lines.
    assert tree.count("Exchange (") == 4
    assert "SortMergeJoin Inner" in tree


def test_csv_files_are_bounded(spark, tmp_path):
    from brooklet.sources.files import read_csv_inferred, write_csv, write_single_csv

    rows = spark.range(25).selectExpr("id", "concat('line\\n', id) AS note").coalesce(1)
    write_csv(rows, str(tmp_path / "many"), rows_per_file=10)
    assert len(list((tmp_path / "many").glob("*.csv"))) == 3
    assert sorted(map(tuple, read_csv_inferred(spark, str(tmp_path / "many")).collect())) == [(k, f"line\n{k}") for k in range(25)]
    write_single_csv(rows, str(tmp_path / "one"))
    assert len(list((tmp_path / "one").glob("*.csv"))) == 1
