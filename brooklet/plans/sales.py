"""The on-demand sales job: dropped sales files to bronze, silver and gold tables.

* bronze ``bronze.raw_sales``     -- every record of the dropped files, unchanged
* silver ``silver.cleaned_sales`` -- ``sale_date`` typed; two quality rules counted
* gold   ``gold.sales_summary``   -- revenue and units per product and sale day

Each stage is written as a catalog table (replacing its content, so a rerun never
appends twice) and the next stage reads that table, which also cuts the lineage between
stages. Rule counts are gathered by an observation on the silver write, not by an extra
pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brooklet.functions.parsing import parse_date_strict
from brooklet.operators.joins import join_lookup
from brooklet.operators.quality import failed_rules, observe_rules, observed_counts, rule_counts
from brooklet.sources.catalog import ensure_database, write_table
from brooklet.sources.files import load_table, read_json_with_schema

# Record fields of a dropped sales file.
SALES_SCHEMA = "sale_id string, product_id string, price double, quantity int, sale_date string"

# Named quality rules of the silver stage.
SALES_RULES = {
    "positive_price": "price > 0",
    "non_null_product": "product_id IS NOT NULL",
}

BRONZE_TABLE = "bronze.raw_sales"
SILVER_TABLE = "silver.cleaned_sales"
GOLD_TABLE = "gold.sales_summary"
TRUSTED_TABLE = "silver.trusted_sales"
QUARANTINE_TABLE = "silver.quarantined_sales"

BRONZE_COMMENT = "Raw static sales files"
SILVER_COMMENT = "Cleaned static sales data"
GOLD_COMMENT = "Revenue and units sold per product and sale day"


def read_sales_files(spark: SparkSession, landing_dir: str, fmt: str = "json") -> DataFrame:
    """Every record of the sales files under ``landing_dir`` (any depth), unchanged.

    ``fmt`` is ``json`` (JSON lines, fields matched by name) or ``csv`` (a header line,
    columns matched by name, empty fields null).
    """
    if fmt == "json":
        return read_json_with_schema(spark, landing_dir, SALES_SCHEMA, recursive=True)
    if fmt == "csv":
        return (
            spark.read.schema(SALES_SCHEMA)
            .option("header", True)
            .option("enforceSchema", False)
            .option("multiLine", True)
            .option("escape", '"')
            .option("recursiveFileLookup", True)
            .csv(landing_dir)
        )
    raise ValueError(f"unsupported sales file format: {fmt}")


def clean_sales(bronze: DataFrame) -> DataFrame:
    """Type ``sale_date`` (strict yyyy-MM-dd, anything else null); keep every row."""
    return bronze.select(
        "sale_id",
        "product_id",
        "price",
        "quantity",
        parse_date_strict("sale_date").alias("sale_date"),
    )


def sales_rule_counts(silver: DataFrame) -> DataFrame:
    """Passed and failed counts of the sales rules over the silver rows."""
    return rule_counts(silver, SALES_RULES)


def sales_summary(silver: DataFrame) -> DataFrame:
    """Revenue and units per (product id, sale day); nulls are groups of their own."""
    return silver.groupBy("product_id", "sale_date").agg(
        F.sum(F.col("price") * F.col("quantity")).alias("total_revenue"),
        F.sum("quantity").alias("units_sold"),
    )


def top_products_per_day(gold: DataFrame, k: int = 3) -> DataFrame:
    """Products whose revenue rank within their sale day is at most ``k`` (ties kept).

    The rank filter lets Spark cut each day to its top rows before the shuffle.
    """
    w = Window.partitionBy("sale_date").orderBy(F.col("total_revenue").desc())
    ranked = gold.where(
        F.col("sale_date").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("total_revenue").isNotNull()
    ).select("sale_date", "product_id", "total_revenue", F.rank().over(w).alias("revenue_rank"))
    return ranked.where(F.col("revenue_rank") <= k)


def latest_record_per_sale(records: DataFrame) -> DataFrame:
    """One row per sale id, from the latest file that carried it.

    Latest means greatest ``file_modified``, then greatest ``source_file``; differing
    records of one sale id in the same file are decided by their greatest field values.
    Computed as a max over a struct, so a hot sale id is reduced map-side like any other
    aggregate.
    """
    best = F.max(
        F.struct(
            "file_modified", "source_file", "product_id", "price", "quantity", "sale_date"
        )
    ).alias("best")
    return records.groupBy("sale_id").agg(best).select(
        "sale_id",
        "best.product_id",
        "best.price",
        "best.quantity",
        "best.sale_date",
        "best.source_file",
        "best.file_modified",
    )


def sales_redrop_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_record_per_sale(load_table(spark, tables_dir, "sale_records"))


SALES_REDROP_DEDUPE_SQL = """
SELECT sale_id, product_id, price, quantity, sale_date, source_file, file_modified
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id
                               ORDER BY file_modified DESC, source_file DESC,
                                        product_id DESC NULLS LAST, price DESC NULLS LAST,
                                        quantity DESC NULLS LAST, sale_date DESC NULLS LAST) AS rn
  FROM sale_records
) WHERE rn = 1
"""


@dataclass
class SalesRefresh:
    """Tables and rule counts of one run of the sales job."""

    bronze: DataFrame
    silver: DataFrame
    gold: DataFrame
    rule_counts: DataFrame


def prepare_databases(spark: SparkSession, database_root: str | None = None) -> None:
    """Create the ``bronze``, ``silver`` and ``gold`` databases if they do not exist.

    ``database_root`` places their tables under a shared folder.
    """
    for db in ("bronze", "silver", "gold"):
        ensure_database(spark, db, f"{database_root}/{db}" if database_root else None)


def load_bronze(spark: SparkSession, landing_dir: str, fmt: str = "json") -> DataFrame:
    """Bronze: replace ``bronze.raw_sales`` with every record of the dropped files."""
    write_table(
        read_sales_files(spark, landing_dir, fmt),
        BRONZE_TABLE,
        BRONZE_COMMENT,
        {"quality": "bronze"},
    )
    return spark.table(BRONZE_TABLE)


def build_silver(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Silver: replace ``silver.cleaned_sales`` from bronze; returns (table, rule counts)."""
    silver, observation = observe_rules(
        clean_sales(spark.table(BRONZE_TABLE)), SALES_RULES, "sales_rules"
    )
    write_table(silver, SILVER_TABLE, SILVER_COMMENT, {"quality": "silver"})
    return spark.table(SILVER_TABLE), observed_counts(spark, observation, SALES_RULES)


def build_gold(spark: SparkSession) -> DataFrame:
    """Gold: replace ``gold.sales_summary`` from silver."""
    write_table(
        sales_summary(spark.table(SILVER_TABLE)), GOLD_TABLE, GOLD_COMMENT, {"quality": "gold"}
    )
    return spark.table(GOLD_TABLE)


def refresh_sales_layers(
    spark: SparkSession,
    landing_dir: str,
    fmt: str = "json",
    database_root: str | None = None,
) -> SalesRefresh:
    """Run bronze, silver and gold in order, replacing each table's content."""
    prepare_databases(spark, database_root)
    bronze = load_bronze(spark, landing_dir, fmt)
    silver, counts = build_silver(spark)
    gold = build_gold(spark)
    return SalesRefresh(bronze=bronze, silver=silver, gold=gold, rule_counts=counts)


@dataclass
class QuarantineRefresh:
    """Tables and day summary of one run of the quarantine job."""

    trusted: DataFrame
    quarantined: DataFrame
    days: DataFrame


def trusted_days(judged: DataFrame) -> DataFrame:
    """Trusted and quarantined sales and the trusted revenue per sale day (null is a day too).

    ``judged`` are silver rows with ``failed_rules``. The revenue of a day without a trusted
    sale of known price and quantity is null.
    """
    trusted = F.size("failed_rules") == 0
    return judged.groupBy("sale_date").agg(
        F.count_if(trusted).alias("trusted_sales"),
        F.count_if(~trusted).alias("quarantined_sales"),
        F.sum(F.when(trusted, F.col("price") * F.col("quantity"))).alias("trusted_revenue"),
    )


def refresh_quarantine(
    spark: SparkSession, landing_dir: str, fmt: str = "json", database_root: str | None = None
) -> QuarantineRefresh:
    """Split the cleaned sales into a trusted and a quarantine table and summarise both per day.

    The dropped files are read and cleaned once, into the silver table; both tables and the
    summary come from that stored result, which survives lost executors as a cache would not.
    Quarantined rows carry the names of the rules they fail. Each run replaces the tables.
    """
    prepare_databases(spark, database_root)
    load_bronze(spark, landing_dir, fmt)
    silver, _ = build_silver(spark)
    judged = silver.withColumn("failed_rules", failed_rules(SALES_RULES))
    trusted = judged.where(F.size("failed_rules") == 0).drop("failed_rules")
    write_table(trusted, TRUSTED_TABLE, "Sales that pass every rule", {"quality": "silver"})
    quarantined = judged.where(F.size("failed_rules") > 0)
    write_table(quarantined, QUARANTINE_TABLE, "Sales that fail a rule, with the failed rules", {"quality": "silver"})
    return QuarantineRefresh(spark.table(TRUSTED_TABLE), spark.table(QUARANTINE_TABLE), trusted_days(judged))


def category_revenue_per_day(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue per catalog category and sale day; sales of unknown products drop out.

    Sales are summed per product and day before the catalog is joined, so a product with a
    large share of the sales is one row per day there.
    """
    per_product = sales_summary(silver).where("product_id IS NOT NULL")
    with_category = join_lookup(per_product, catalog.select("product_id", "category"), "product_id")
    return with_category.groupBy("category", "sale_date").agg(F.sum("total_revenue").alias("revenue"))


def bronze_rows_from_records(records: DataFrame) -> DataFrame:
    """The records a landing folder holds: a rewritten path keeps only its latest version."""
    latest = records.groupBy("source_file").agg(F.max("file_modified").alias("file_modified"))
    return records.join(latest, ["source_file", "file_modified"], "left_semi").select(
        "sale_id", "product_id", "price", "quantity", "sale_date"
    )


# SQL restatements over the records table, with the same "latest version of each path"
# rule as the landing folder.
_CURRENT = """
current_files AS (
  SELECT sale_id, product_id, price, quantity, sale_date FROM sale_records r
  WHERE file_modified = (SELECT MAX(file_modified) FROM sale_records x
                         WHERE x.source_file = r.source_file)
)"""

SALES_BRONZE_SQL = f"WITH {_CURRENT} SELECT * FROM current_files"

SALES_SILVER_SQL = f"""WITH {_CURRENT}
SELECT sale_id, product_id, price, quantity,
       CASE WHEN regexp_matches(sale_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
            THEN TRY_CAST(sale_date AS DATE) END AS sale_date
FROM current_files
"""

SALES_QUALITY_SQL = f"""WITH silver AS ({SALES_SILVER_SQL})
SELECT 'positive_price' AS rule, COUNT(*) FILTER (WHERE price > 0) AS passed,
       COUNT(*) FILTER (WHERE NOT COALESCE(price > 0, FALSE)) AS failed FROM silver
UNION ALL
SELECT 'non_null_product', COUNT(*) FILTER (WHERE product_id IS NOT NULL),
       COUNT(*) FILTER (WHERE product_id IS NULL) FROM silver
"""

SALES_GOLD_SQL = f"""WITH silver AS ({SALES_SILVER_SQL})
SELECT product_id, sale_date, SUM(price * quantity) AS total_revenue,
       CAST(SUM(quantity) AS BIGINT) AS units_sold
FROM silver GROUP BY product_id, sale_date
"""

SALES_QUARANTINE_SQL = f"""WITH silver AS ({SALES_SILVER_SQL}),
judged AS (SELECT *, COALESCE(price > 0 AND product_id IS NOT NULL, FALSE) AS trusted FROM silver)
SELECT sale_date, COUNT(*) FILTER (WHERE trusted) AS trusted_sales,
       COUNT(*) FILTER (WHERE NOT trusted) AS quarantined_sales,
       SUM(price * quantity) FILTER (WHERE trusted) AS trusted_revenue
FROM judged GROUP BY sale_date
"""

CATEGORY_DAILY_REVENUE_SQL = f"""WITH silver AS ({SALES_SILVER_SQL})
SELECT category, sale_date, SUM(price * quantity) AS revenue
FROM silver JOIN catalog_products USING (product_id) GROUP BY category, sale_date
"""

DAILY_TOP_PRODUCTS_SQL = f"""WITH gold AS ({SALES_GOLD_SQL})
SELECT sale_date, product_id, total_revenue, revenue_rank FROM (
  SELECT sale_date, product_id, total_revenue,
         CAST(RANK() OVER (PARTITION BY sale_date ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank
  FROM gold
  WHERE sale_date IS NOT NULL AND product_id IS NOT NULL AND total_revenue IS NOT NULL
) WHERE revenue_rank <= 3
"""


def rule_failures_by_file(records: DataFrame) -> DataFrame:
    """Per dropped file (its current version): records and failed counts of each rule."""
    latest = records.groupBy("source_file").agg(F.max("file_modified").alias("file_modified"))
    current = records.join(latest, ["source_file", "file_modified"], "left_semi")
    failed = [
        F.count_if(~F.coalesce(F.expr(rule), F.lit(False))).alias(f"failed_{name}")
        for name, rule in SALES_RULES.items()
    ]
    return current.groupBy("source_file").agg(F.count(F.lit(1)).alias("records"), *failed)


def sales_rule_failures_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_failures_by_file(load_table(spark, tables_dir, "sale_records"))


SALES_RULE_FAILURES_BY_FILE_SQL = """
SELECT source_file, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE NOT COALESCE(price > 0, FALSE)) AS failed_positive_price,
       COUNT(*) FILTER (WHERE product_id IS NULL) AS failed_non_null_product
FROM sale_records r
WHERE file_modified = (SELECT MAX(file_modified) FROM sale_records x WHERE x.source_file = r.source_file)
GROUP BY source_file
"""
