"""Reports and cleanup steps over the accounts table of the operational database.

All of them are narrow (row-wise) transforms or one grouped aggregation, so they run in a
single scan with partial aggregation; no step needs the whole table in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brooklet.functions.guarded import guarded, text_after_first_word
from brooklet.sources.files import load_table

ACCOUNT_COLUMNS = ["account_id", "name", "age", "balance", "status", "updated_at"]


def _accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "account_rows")


def status_stats(accounts: DataFrame) -> DataFrame:
    """Per status (exact text): number of accounts and mean non-null balance."""
    return accounts.groupBy("status").agg(
        F.count(F.lit(1)).alias("total"), F.avg("balance").alias("avg_balance")
    )


def account_status_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_stats(_accounts(spark, tables_dir))


ACCOUNT_STATUS_STATS_SQL = """
SELECT status, COUNT(*) AS total, AVG(balance) AS avg_balance FROM account_rows GROUP BY status
"""


def status_balance_via_sql(accounts: DataFrame, view_name: str = "account_rows") -> DataFrame:
    """Sum of balances per status, written as SQL over a temporary view."""
    spark = accounts.sparkSession
    accounts.createOrReplaceTempView(view_name)
    return spark.sql(
        f"SELECT status, SUM(balance) AS total_balance FROM `{view_name}` GROUP BY status"
    )


def status_balance_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_balance_via_sql(_accounts(spark, tables_dir))


STATUS_BALANCE_SQL = """
SELECT status, SUM(balance) AS total_balance FROM account_rows GROUP BY status
"""


def adult_flag(accounts: DataFrame) -> DataFrame:
    """``is_adult = age > 18`` as a nullable boolean (null age gives null)."""
    return accounts.select("account_id", "age", (F.col("age") > 18).alias("is_adult"))


def account_adult_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adult_flag(_accounts(spark, tables_dir))


ACCOUNT_ADULT_FLAG_SQL = "SELECT account_id, age, age > 18 AS is_adult FROM account_rows"


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no null in any column and no NaN in any floating column."""
    return df.na.drop(how="any")


def account_drop_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_incomplete(_accounts(spark, tables_dir))


ACCOUNT_DROP_NULLS_SQL = """
SELECT * FROM account_rows
WHERE account_id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL
  AND balance IS NOT NULL AND NOT isnan(balance) AND status IS NOT NULL
  AND updated_at IS NOT NULL
"""


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace nulls (and NaN in floating columns) of the given columns by defaults."""
    return df.na.fill(defaults)


def account_fill_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_defaults(_accounts(spark, tables_dir), {"age": 0, "name": "N/A"})


ACCOUNT_FILL_NULLS_SQL = """
SELECT account_id, COALESCE(name, 'N/A') AS name, COALESCE(age, 0) AS age, balance, status,
       updated_at
FROM account_rows
"""


def replace_text(df: DataFrame, old: str, new: str) -> DataFrame:
    """In every text column, replace cells equal to ``old`` exactly by ``new``."""
    return df.na.replace(old, new)


def none_text_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replace_text(_accounts(spark, tables_dir), "None", "Desconocido")


NONE_TEXT_REPLACE_SQL = """
SELECT account_id,
       CASE WHEN name = 'None' THEN 'Desconocido' ELSE name END AS name,
       age, balance,
       CASE WHEN status = 'None' THEN 'Desconocido' ELSE status END AS status,
       updated_at
FROM account_rows
"""


def display_label(accounts: DataFrame) -> DataFrame:
    """``name-status``, leaving out null parts; both null gives the empty string."""
    return accounts.select(
        "account_id", F.concat_ws("-", "name", "status").alias("label")
    )


def account_label_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return display_label(_accounts(spark, tables_dir))


ACCOUNT_LABEL_CONCAT_SQL = "SELECT account_id, concat_ws('-', name, status) AS label FROM account_rows"


def surname_or_error(accounts: DataFrame) -> DataFrame:
    """Apply :func:`text_after_first_word` to every name, one result or error per row."""
    applied = guarded(text_after_first_word)(F.col("name"))
    return accounts.select("account_id", applied.alias("out")).select(
        "account_id", "out.result", "out.error"
    )


def guarded_row_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surname_or_error(_accounts(spark, tables_dir))
