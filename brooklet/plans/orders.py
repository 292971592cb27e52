"""Order analytics over the orders export, the customer list and the product catalog.

Each report is a pure transform ``DataFrame(s) -> DataFrame`` plus a query function
``(spark, tables_dir)`` that binds it to the tables stored as ``<name>.parquet`` in one
folder.

Scale notes. ``shop_orders`` is the largest table and one customer can hold a large share
of its rows, so reports that end in a per-customer or per-product result aggregate the
order lines *before* joining: the partial (map-side) aggregation collapses a hot key to
one row per task, and the join then runs on one row per key. Lookups against the small
product catalog are broadcast only after their row count has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brooklet.functions.money import line_total
from brooklet.operators.joins import broadcast_if_bounded, join_lookup
from brooklet.sources.files import load_table, read_csv_with_schema, write_single_csv

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "product_id",
    "product_name",
    "quantity",
    "price",
]


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "shop_orders")


def _shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "shoppers")


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "catalog_products")


# --------------------------------------------------------------------------- spend


def spend_per_customer_id(orders: DataFrame) -> DataFrame:
    """Sum of line totals per non-null customer id (pre-aggregation before any join)."""
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum(line_total()).alias("total_spent"))
    )


def customer_spend_by_name(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Total spend per customer name, highest first.

    Orders are inner-joined to the customer list on ``customer_id``; customers sharing a
    name are merged, and names compare exactly.
    """
    per_id = spend_per_customer_id(orders)
    joined = per_id.join(shoppers.select("customer_id", "customer_name"), "customer_id")
    return (
        joined.groupBy("customer_name")
        .agg(F.sum("total_spent").alias("total_spent"))
        .orderBy(F.col("total_spent").desc_nulls_last(), F.col("customer_name").asc())
    )


def customer_spend_by_id(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Total spend per matched customer id with its name, highest first."""
    per_id = spend_per_customer_id(orders)
    return (
        per_id.join(shoppers.select("customer_id", "customer_name"), "customer_id")
        .select("customer_id", "customer_name", "total_spent")
        .orderBy(F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc())
    )


def customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_spend_by_name(_orders(spark, tables_dir), _shoppers(spark, tables_dir))


def customer_spend_by_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_spend_by_id(_orders(spark, tables_dir), _shoppers(spark, tables_dir))


CUSTOMER_SPEND_SQL = """
SELECT s.customer_name, SUM(o.quantity * o.price) AS total_spent
FROM shop_orders o JOIN shoppers s ON o.customer_id = s.customer_id
GROUP BY s.customer_name
ORDER BY total_spent DESC NULLS LAST, s.customer_name ASC NULLS FIRST
"""

CUSTOMER_SPEND_BY_ID_SQL = """
SELECT s.customer_id, s.customer_name, SUM(o.quantity * o.price) AS total_spent
FROM shop_orders o JOIN shoppers s ON o.customer_id = s.customer_id
GROUP BY s.customer_id, s.customer_name
ORDER BY total_spent DESC NULLS LAST, s.customer_id ASC
"""

# --------------------------------------------------------------------------- catalog


def revenue_per_category(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue and number of order lines per catalog category.

    Order lines are first reduced to one row per product id, so the join with the
    catalog (and any hot product) involves at most one row per product.
    """
    per_product = (
        orders.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum(line_total()).alias("revenue"), F.count(F.lit(1)).alias("order_lines"))
    )
    joined = join_lookup(per_product, catalog.select("product_id", "category"), "product_id")
    return joined.groupBy("category").agg(
        F.sum("revenue").alias("revenue"), F.sum("order_lines").alias("order_lines")
    )


def category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_per_category(_orders(spark, tables_dir), _catalog(spark, tables_dir))


CATEGORY_REVENUE_SQL = """
SELECT c.category, SUM(o.quantity * o.price) AS revenue, COUNT(*) AS order_lines
FROM shop_orders o JOIN catalog_products c ON o.product_id = c.product_id
GROUP BY c.category
"""


def attach_catalog(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every sales record with the catalog row of its product id (nulls when unknown).

    Both id columns are kept; the catalog one is renamed ``catalog_product_id``.
    """
    lookup = catalog.select(
        F.col("product_id").alias("catalog_product_id"),
        "product_name",
        "category",
        "list_price",
    )
    small = broadcast_if_bounded(lookup)
    return sales.join(small, sales["product_id"] == small["catalog_product_id"], "left").select(
        "sale_id",
        "product_id",
        "price",
        "quantity",
        "sale_date",
        "catalog_product_id",
        "product_name",
        "category",
        "list_price",
    )


def sales_with_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attach_catalog(
        load_table(spark, tables_dir, "sale_records"), _catalog(spark, tables_dir)
    )


SALES_WITH_CATALOG_SQL = """
SELECT s.sale_id, s.product_id, s.price, s.quantity, s.sale_date,
       c.product_id AS catalog_product_id, c.product_name, c.category, c.list_price
FROM sale_records s LEFT JOIN catalog_products c ON s.product_id = c.product_id
"""

# --------------------------------------------------------------------------- counts


def count_rows(df: DataFrame) -> DataFrame:
    """One row with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def order_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_rows(_orders(spark, tables_dir))


ORDER_ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM shop_orders"


def distinct_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders export without exactly repeated rows (nulls compare equal)."""
    return _orders(spark, tables_dir).distinct()


DISTINCT_ORDER_ROWS_SQL = "SELECT DISTINCT * FROM shop_orders"


def lines_per_year(orders: DataFrame) -> DataFrame:
    """Number of order lines per calendar year of the order date (null dates: null year)."""
    return orders.groupBy(F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("order_lines")
    )


def orders_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_per_year(_orders(spark, tables_dir))


ORDERS_PER_YEAR_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, COUNT(*) AS order_lines
FROM shop_orders GROUP BY 1
"""

# --------------------------------------------------------------------------- filters


def lines_up_to_today(orders: DataFrame) -> DataFrame:
    """Order id and date of the lines dated on or before the run's current date."""
    return orders.where(F.col("order_date") <= F.current_date()).select(
        "order_id", "order_date"
    )


def orders_up_to_today(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_up_to_today(_orders(spark, tables_dir))


ORDERS_UP_TO_TODAY_SQL = """
SELECT order_id, order_date FROM shop_orders WHERE order_date <= current_date
"""


def multi_unit_lines(orders: DataFrame) -> DataFrame:
    """Order lines that bought more than one unit (null quantities drop out)."""
    return orders.where(F.col("quantity") > 1)


def multi_unit_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multi_unit_lines(_orders(spark, tables_dir))


MULTI_UNIT_ORDERS_SQL = "SELECT * FROM shop_orders WHERE quantity > 1"


def lines_of_product(orders: DataFrame, product_name: str) -> DataFrame:
    """Order lines whose product name equals ``product_name`` exactly, as SQL text.

    The name is bound as a query parameter, never pasted into the SQL.
    """
    spark = orders.sparkSession
    return spark.sql(
        "SELECT * FROM {orders} WHERE product_name = :name",
        args={"name": product_name},
        orders=orders,
    )


def most_frequent_product_name(orders: DataFrame) -> str | None:
    """The most frequent non-null product name; ties go to the smallest name."""
    top = (
        orders.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("product_name").asc())
        .limit(1)
        .collect()
    )
    return top[0]["product_name"] if top else None


def named_product_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = _orders(spark, tables_dir)
    name = most_frequent_product_name(orders)
    return lines_of_product(orders, name)


NAMED_PRODUCT_ORDERS_SQL = """
WITH top AS (
  SELECT product_name FROM shop_orders WHERE product_name IS NOT NULL
  GROUP BY product_name ORDER BY COUNT(*) DESC, product_name ASC LIMIT 1
)
SELECT o.* FROM shop_orders o WHERE o.product_name = (SELECT product_name FROM top)
"""

# --------------------------------------------------------------------------- top-k


def top_lines_by_total(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` order lines with the largest line totals, numbered 1..k.

    Runs as a per-partition top-k followed by a merge of at most ``k`` rows per task.
    """
    order = [
        F.col("line_total").desc(),
        F.col("order_id").asc_nulls_first(),
        F.col("customer_id").asc_nulls_first(),
        F.col("product_id").asc_nulls_first(),
    ]
    top = (
        orders.select(
            "order_id", "customer_id", "product_id", line_total().alias("line_total")
        )
        .where(F.col("line_total").isNotNull())
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "order_id",
        "customer_id",
        "product_id",
        "line_total",
    )


def top_orders_by_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_lines_by_total(_orders(spark, tables_dir), 10)


TOP_ORDERS_BY_TOTAL_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY line_total DESC, order_id NULLS FIRST,
              customer_id NULLS FIRST, product_id NULLS FIRST) AS INTEGER) AS position,
       order_id, customer_id, product_id, line_total
FROM (SELECT order_id, customer_id, product_id, quantity * price AS line_total
      FROM shop_orders WHERE quantity * price IS NOT NULL)
ORDER BY line_total DESC, order_id NULLS FIRST, customer_id NULLS FIRST,
         product_id NULLS FIRST
LIMIT 10
"""

# --------------------------------------------------------------------------- text


def compact_product_names(orders: DataFrame) -> DataFrame:
    """Each distinct product name with every ASCII white-space character removed."""
    names = orders.select("product_name").distinct()
    return names.select(
        "product_name",
        F.regexp_replace("product_name", r"[ \t\n\r\f\x0B]", "").alias("compact_name"),
    )


def product_name_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compact_product_names(_orders(spark, tables_dir))


PRODUCT_NAME_COMPACT_SQL = """
SELECT product_name,
       regexp_replace(product_name, '[ \\t\\n\\r\\f\\x0B]', '', 'g') AS compact_name
FROM (SELECT DISTINCT product_name FROM shop_orders)
"""

# --------------------------------------------------------------------------- groupings


def product_summary(orders: DataFrame) -> DataFrame:
    """Per product name: units sold, unweighted mean unit price, number of order lines."""
    return orders.groupBy("product_name").agg(
        F.sum("quantity").alias("total_quantity_sold"),
        F.avg("price").alias("average_price"),
        F.count("order_id").alias("number_of_orders"),
    )


def product_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_summary(_orders(spark, tables_dir))


PRODUCT_ORDER_SUMMARY_SQL = """
SELECT product_name, CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold,
       AVG(price) AS average_price, COUNT(order_id) AS number_of_orders
FROM shop_orders GROUP BY product_name
"""


def units_per_customer_product(orders: DataFrame) -> DataFrame:
    """Units bought per (customer id, product name), sorted by customer id."""
    return (
        orders.groupBy("customer_id", "product_name")
        .agg(F.sum("quantity").alias("total_quantity"))
        .orderBy(F.col("customer_id").asc_nulls_first())
    )


def customer_product_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return units_per_customer_product(_orders(spark, tables_dir))


CUSTOMER_PRODUCT_UNITS_SQL = """
SELECT customer_id, product_name, CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM shop_orders GROUP BY customer_id, product_name
ORDER BY customer_id NULLS FIRST
"""


def profile_orders(orders: DataFrame) -> DataFrame:
    """count, mean, stddev, min and max of every numeric and text column, as text.

    Text columns have no mean and stddev, even where their values look like numbers.
    """
    averaged = F.col("summary").isin("mean", "stddev")
    text = [name for name, kind in orders.dtypes if kind == "string"]
    return orders.describe().withColumns({name: F.when(~averaged, F.col(name)) for name in text})


def order_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_orders(_orders(spark, tables_dir))


# --------------------------------------------------------------------------- joins

_JOINED_COLUMNS = [
    "customer_id",
    "order_id",
    "order_date",
    "product_id",
    "product_name",
    "quantity",
    "price",
    "customer_name",
]


def orders_with_customers(orders: DataFrame, shoppers: DataFrame, how: str) -> DataFrame:
    """Order lines joined to the customer list on ``customer_id``.

    ``how`` is ``inner``, ``left`` (every order line) or ``right`` (every customer).
    Inner and left joins keep the large order side as the streamed side, where adaptive
    execution can split a hot customer's partition. The right join is written as the
    inner join plus the customers that have no order line at all, found against the
    *distinct* customer ids of the orders, so no task ever holds every line of a hot
    customer together with its match.
    """
    people = shoppers.select("customer_id", "customer_name")
    if how in ("inner", "left"):
        return orders.join(people, "customer_id", how).select(*_JOINED_COLUMNS)
    if how != "right":
        raise ValueError(f"unsupported join type: {how}")
    matched = orders.join(people, "customer_id", "inner").select(*_JOINED_COLUMNS)
    ordering = (
        orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    )
    lonely = people.join(ordering, "customer_id", "left_anti")
    padded = lonely.select(
        "customer_id",
        F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("date").alias("order_date"),
        F.lit(None).cast("string").alias("product_id"),
        F.lit(None).cast("string").alias("product_name"),
        F.lit(None).cast("int").alias("quantity"),
        F.lit(None).cast("double").alias("price"),
        "customer_name",
    )
    return matched.unionByName(padded)


def orders_customers_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_with_customers(_orders(spark, tables_dir), _shoppers(spark, tables_dir), "inner")


def orders_customers_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_with_customers(_orders(spark, tables_dir), _shoppers(spark, tables_dir), "left")


def orders_customers_right(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_with_customers(_orders(spark, tables_dir), _shoppers(spark, tables_dir), "right")


_JOIN_SELECT = """
SELECT {key} AS customer_id, o.order_id, o.order_date, o.product_id, o.product_name,
       o.quantity, o.price, s.customer_name
FROM shop_orders o {kind} JOIN shoppers s ON o.customer_id = s.customer_id
"""
ORDERS_CUSTOMERS_INNER_SQL = _JOIN_SELECT.format(key="o.customer_id", kind="INNER")
ORDERS_CUSTOMERS_LEFT_SQL = _JOIN_SELECT.format(key="o.customer_id", kind="LEFT")
ORDERS_CUSTOMERS_RIGHT_SQL = _JOIN_SELECT.format(key="s.customer_id", kind="RIGHT")

# --------------------------------------------------------------------------- windows


def order_day_gaps(orders: DataFrame) -> DataFrame:
    """Per customer: days ordered on, and mean and longest gap between consecutive days.

    Order lines are first reduced to distinct (customer, day) pairs, so a customer's
    window holds at most one row per calendar day however many lines they bought.
    """
    days = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", "order_date")
        .distinct()
    )
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.avg("gap").alias("avg_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )


def customer_order_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_day_gaps(_orders(spark, tables_dir))


CUSTOMER_ORDER_GAPS_SQL = """
WITH days AS (
  SELECT DISTINCT customer_id, order_date FROM shop_orders
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), gaps AS (
  SELECT customer_id, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
  FROM days
)
SELECT customer_id, COUNT(*) AS order_days, AVG(gap) AS avg_gap_days,
       CAST(MAX(gap) AS INTEGER) AS max_gap_days
FROM gaps GROUP BY customer_id
"""


def order_windows(orders: DataFrame) -> DataFrame:
    """Per customer, each order line's number, rank and neighbour dates by order date,
    with a running sum of unit price.

    Lines are numbered and summed within each customer and day, and the days, one row each,
    within the customer. So no task has to order all lines of a customer.
    """
    keys = ["customer_id", "order_date"]
    lines = orders.select(*ORDER_COLUMNS)
    in_day = Window.partitionBy(*keys).orderBy("order_id", "price", "quantity", "product_id", "product_name")
    numbered = lines.withColumns(
        {
            "number": F.row_number().over(in_day),
            "sum_in_day": F.sum("price").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        }
    )
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = (
        lines.groupBy(*keys)
        .agg(F.count("*").alias("lines"), F.sum("price").alias("sum"))
        .select(
            F.col("customer_id").alias("day_customer"),
            F.col("order_date").alias("day"),
            "lines",
            F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("lines_before"),
            F.sum("sum").over(before).alias("sum_before"),
            F.row_number().over(by_day).alias("day_number"),
            F.lag("order_date").over(by_day).alias("day_before"),
            F.lead("order_date").over(by_day).alias("day_after"),
        )
    )
    same_day = F.col("customer_id").eqNullSafe(F.col("day_customer")) & F.col("order_date").eqNullSafe(F.col("day"))
    running = F.coalesce(F.col("sum_before") + F.col("sum_in_day"), "sum_before", "sum_in_day")
    return numbered.join(days, same_day).select(
        *ORDER_COLUMNS,
        (F.col("lines_before") + F.col("number")).cast("int").alias("order_rank_in_customer"),
        (F.col("lines_before") + 1).cast("int").alias("order_rank"),
        F.col("day_number").alias("order_dense_rank"),
        F.when(F.col("number") == 1, F.col("day_before")).otherwise(F.col("order_date")).alias("previous_order_date"),
        F.when(F.col("number") == F.col("lines"), F.col("day_after")).otherwise(F.col("order_date")).alias("next_order_date"),
        running.alias("cumulative_price"),
    )


def customer_order_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_windows(_orders(spark, tables_dir))


CUSTOMER_ORDER_WINDOWS_SQL = """
SELECT order_id, customer_id, order_date, product_id, product_name, quantity, price,
       CAST(ROW_NUMBER() OVER w AS INTEGER) AS order_rank_in_customer,
       CAST(RANK() OVER (PARTITION BY customer_id ORDER BY order_date NULLS FIRST) AS INTEGER) AS order_rank,
       CAST(DENSE_RANK() OVER (PARTITION BY customer_id ORDER BY order_date NULLS FIRST) AS INTEGER) AS order_dense_rank,
       lag(order_date) OVER w AS previous_order_date,
       lead(order_date) OVER w AS next_order_date,
       SUM(price) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_price
FROM shop_orders
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date NULLS FIRST, order_id NULLS FIRST,
             price NULLS FIRST, quantity NULLS FIRST, product_id NULLS FIRST,
             product_name NULLS FIRST)
"""


# --------------------------------------------------------------------------- exports


def label_order_lines(export: DataFrame) -> DataFrame:
    """Order lines of an orders export with line total, size label, source tag and date.

    ``price`` becomes ``unit_price``; ``total_price = quantity * unit_price``; a total
    strictly above 100 is ``Large``, anything else (null included) ``Small``; every row is
    tagged ``source = 'Online'``. ``order_date`` may arrive as a date, a timestamp or
    yyyy-MM-dd text (other text gives null).
    """
    from brooklet.functions.parsing import parse_date_strict

    date_type = export.schema["order_date"].dataType.simpleString()
    if date_type == "date":
        order_date = F.col("order_date")
    elif date_type.startswith("timestamp"):
        order_date = F.to_date("order_date")
    else:
        order_date = parse_date_strict(F.col("order_date").cast("string"))
    typed = export.select(
        F.col("order_id").try_cast("bigint").alias("order_id"),
        F.col("customer_id").try_cast("bigint").alias("customer_id"),
        order_date.alias("order_date"),
        F.col("product_id").cast("string").alias("product_id"),
        F.col("product_name").cast("string").alias("product_name"),
        F.col("quantity").try_cast("int").alias("quantity"),
        F.col("price").try_cast("double").alias("unit_price"),
    )
    total = F.col("quantity") * F.col("unit_price")
    return typed.select(
        "*",
        total.alias("total_price"),
        F.when(total > 100, "Large").otherwise("Small").alias("order_type"),
        F.lit("Online").alias("source"),
    )


ORDER_LINE_LABELS_SQL = """
SELECT order_id, customer_id, order_date, product_id, product_name, quantity,
       price AS unit_price, quantity * price AS total_price,
       CASE WHEN quantity * price > 100 THEN 'Large' ELSE 'Small' END AS order_type,
       'Online' AS source
FROM shop_orders
"""


def export_summary_single_file(orders: DataFrame, folder: str) -> DataFrame:
    """Write the per-product summary as exactly one CSV file with a header; read it back."""
    summary = product_summary(orders)
    write_single_csv(summary, folder)
    return read_csv_with_schema(orders.sparkSession, folder, summary.schema, header=True)


def single_file_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    from brooklet.session import scratch_path

    return export_summary_single_file(_orders(spark, tables_dir), scratch_path(spark, "export"))
