"""Order reports against SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest
from brooklet.plans import orders as O
from tests.conftest import assert_same_rows, duckdb_rows

CASES = [
    (O.customer_spend, O.CUSTOMER_SPEND_SQL, ["shop_orders", "shoppers"]),
    (O.customer_spend_by_id_report, O.CUSTOMER_SPEND_BY_ID_SQL, ["shop_orders", "shoppers"]),
    (O.category_revenue, O.CATEGORY_REVENUE_SQL, ["shop_orders", "catalog_products"]),
    (O.sales_with_catalog, O.SALES_WITH_CATALOG_SQL, ["sale_records", "catalog_products"]),
    (O.order_row_count, O.ORDER_ROW_COUNT_SQL, ["shop_orders"]),
    (O.distinct_order_rows, O.DISTINCT_ORDER_ROWS_SQL, ["shop_orders"]),
    (O.orders_per_year, O.ORDERS_PER_YEAR_SQL, ["shop_orders"]),
    (O.orders_up_to_today, O.ORDERS_UP_TO_TODAY_SQL, ["shop_orders"]),
    (O.multi_unit_orders, O.MULTI_UNIT_ORDERS_SQL, ["shop_orders"]),
    (O.named_product_orders, O.NAMED_PRODUCT_ORDERS_SQL, ["shop_orders"]),
    (O.top_orders_by_total, O.TOP_ORDERS_BY_TOTAL_SQL, ["shop_orders"]),
    (O.product_name_compact, O.PRODUCT_NAME_COMPACT_SQL, ["shop_orders"]),
    (O.product_order_summary, O.PRODUCT_ORDER_SUMMARY_SQL, ["shop_orders"]),
    (O.customer_product_units, O.CUSTOMER_PRODUCT_UNITS_SQL, ["shop_orders"]),
    (O.orders_customers_inner, O.ORDERS_CUSTOMERS_INNER_SQL, ["shop_orders", "shoppers"]),
    (O.orders_customers_left, O.ORDERS_CUSTOMERS_LEFT_SQL, ["shop_orders", "shoppers"]),
    (O.orders_customers_right, O.ORDERS_CUSTOMERS_RIGHT_SQL, ["shop_orders", "shoppers"]),
    (O.customer_order_gaps, O.CUSTOMER_ORDER_GAPS_SQL, ["shop_orders"]),
    (O.customer_order_windows, O.CUSTOMER_ORDER_WINDOWS_SQL, ["shop_orders"]),
]


@pytest.mark.parametrize("query,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, query, sql, tables):
    got = query(spark, sf).collect()
    want = duckdb_rows(sql, sf, tables)
    assert_same_rows(got, want)


def test_spend_order_and_ties(spark):
    orders = spark.createDataFrame(
        [
            (1, 10, dt.date(2024, 1, 1), "A", "x", 2, 5.0),
            (2, 11, dt.date(2024, 1, 1), "A", "x", None, 5.0),
            (3, 12, dt.date(2024, 1, 1), "A", "x", 1, 7.0),
            (4, None, dt.date(2024, 1, 1), "A", "x", 1, 99.0),
            (5, 99, dt.date(2024, 1, 1), "A", "x", 1, 99.0),
        ],
        "order_id bigint, customer_id bigint, order_date date, product_id string, "
        "product_name string, quantity int, price double",
    )
    shoppers = spark.createDataFrame(
        [(10, "Ann"), (11, "Bob"), (12, "Ann"), (13, None)],
        "customer_id bigint, customer_name string",
    )
    got = O.customer_spend_by_name(orders, shoppers).collect()
    # Ann merges two customers; Bob's only line has no quantity, so his total is null.
    assert [tuple(r) for r in got] == [("Ann", 17.0), ("Bob", None)]


def test_right_join_keeps_customers_without_orders(spark):
    orders = spark.createDataFrame(
        [(1, 10, None, None, None, 1, 1.0), (1, 10, None, None, None, 1, 1.0), (2, None, None, None, None, 1, 1.0)],
        "order_id bigint, customer_id bigint, order_date date, product_id string, "
        "product_name string, quantity int, price double",
    )
    shoppers = spark.createDataFrame([(10, "Ann"), (11, "Bob")], "customer_id bigint, customer_name string")
    got = sorted(tuple(r) for r in O.orders_with_customers(orders, shoppers, "right").collect())
    assert got == [
        (10, 1, None, None, None, 1, 1.0, "Ann"),
        (10, 1, None, None, None, 1, 1.0, "Ann"),
        (11, None, None, None, None, None, None, "Bob"),
    ]


def test_top_orders_positions(spark, sf):
    rows = O.top_orders_by_total(spark, sf).collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    totals = [r["line_total"] for r in rows]
    assert totals == sorted(totals, reverse=True)


def test_profile_columns(spark, sf):
    df = O.order_profile(spark, sf)
    assert df.columns == [
        "summary", "order_id", "customer_id", "product_id", "product_name", "quantity", "price",
    ]
    rows = {r["summary"]: r for r in df.collect()}
    want = duckdb_rows(
        "SELECT COUNT(quantity), AVG(quantity), STDDEV_SAMP(quantity), MIN(product_name), MAX(price) "
        "FROM shop_orders",
        sf,
        ["shop_orders"],
    )[0]
    assert int(rows["count"]["quantity"]) == want[0]
    assert float(rows["mean"]["quantity"]) == pytest.approx(want[1])
    assert float(rows["stddev"]["quantity"]) == pytest.approx(want[2])
    assert rows["min"]["product_name"] == want[3]
    assert float(rows["max"]["price"]) == want[4]
    assert rows["mean"]["product_name"] is None


def test_compact_removes_ascii_whitespace_only(spark):
    df = spark.createDataFrame(
        [(" Quiet Mug ",), ("Quiet\t\nMug",), ("quiet mug",), ("no\u00a0break",), (None,)], "product_name string"
    )
    got = {r[0]: r[1] for r in O.compact_product_names(df).collect()}
    assert got[" Quiet Mug "] == "QuietMug"
    assert got["Quiet\t\nMug"] == "QuietMug"
    assert got["quiet mug"] == "quietmug"
    # A no-break space is not ASCII white space and stays.
    assert got["no\u00a0break"] == "no\u00a0break"
    assert got[None] is None


def test_named_product_is_exact(spark):
    df = spark.createDataFrame(
        [("USB Hub",), ("usb hub",), (" USB Hub ",), (None,), ("USB Hub",)], "product_name string"
    )
    assert O.lines_of_product(df, "USB Hub").count() == 2
    assert O.lines_of_product(df, "it's").count() == 0


def test_labels_accept_any_date_form(spark):
    import datetime as dt

    base = "order_id bigint, customer_id bigint, {d}, product_id string, product_name string, quantity int, price double"
    rows = {
        "order_date date": [(1, 1, dt.date(2024, 1, 5), "A", "x", 3, 40.0)],
        "order_date timestamp": [(1, 1, dt.datetime(2024, 1, 5), "A", "x", 3, 40.0)],
        "order_date string": [(1, 1, "2024-01-05", "A", "x", 3, 40.0), (2, 1, "5/1/2024", "A", "x", None, 40.0)],
    }
    for kind, data in rows.items():
        got = O.label_order_lines(spark.createDataFrame(data, base.format(d=kind))).collect()
        assert got[0]["order_date"] == dt.date(2024, 1, 5)
        assert (got[0]["total_price"], got[0]["order_type"], got[0]["source"]) == (120.0, "Large", "Online")
        if len(got) > 1:
            assert got[1]["order_date"] is None and got[1]["order_type"] == "Small"
