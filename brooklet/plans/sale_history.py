"""Every version of each sale, as re-dropped and rewritten files correct the records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brooklet.functions.parsing import parse_date_strict
from brooklet.sources.refreshes import RefreshLog

VALUES = ["product_id", "price", "quantity", "sale_date"]
HISTORY_COLUMNS = ["sale_id", *VALUES, "valid_from", "valid_to"]
_STORED = (
    "sale_id string, product_id string, price double, quantity int, sale_date string, "
    "valid_from timestamp, valid_to timestamp, run string, is_current boolean"
)


def sale_versions(known: DataFrame) -> DataFrame:
    """Versions from ``known(sale_id, values, valid_from)``, at most one row per sale and time.

    A row whose values equal those before it starts no version; null equals null.
    """
    in_time = Window.partitionBy("sale_id").orderBy("valid_from")
    starts = known.withColumn("before", F.lag("values").over(in_time)).where(~F.col("before").eqNullSafe(F.col("values")))
    return starts.select("sale_id", "values.*", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))


def sale_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history: one row per version, ``valid_to`` null for the current one."""
    log = RefreshLog(spark, root)
    rows = log.read(_STORED, [log.folder(entry["run"]) for entry in log.entries])
    if log.last:
        rows = rows.where(~F.col("is_current") | (F.col("run") == log.last["run"]))
    return rows.select(HISTORY_COLUMNS)


def refresh_sale_history(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Take the records of files modified since the last refresh into the history under ``root``.

    Of a sale's records with one modification time the greatest counts, by file name and then by
    values. Versions that have ended are written once and never read again by a refresh; it
    compares new records with the current versions only. Without new files nothing is written.
    All files of one modification time must be there when a refresh takes the first of them.
    """
    log = RefreshLog(spark, root)
    modified = F.col("file_modified")
    if log.last:
        records = records.where(modified > F.timestamp_micros(F.lit(log.last["until"])))
    until = records.agg(F.max(F.unix_micros(modified))).first()[0]
    if until is None:
        return sale_history(spark, root)
    # Files that arrive from here on are left to the next refresh.
    records = records.where(modified <= F.timestamp_micros(F.lit(until)))
    greatest = F.max(F.struct("source_file", *VALUES)).alias("r")
    known = records.groupBy("sale_id", modified.alias("valid_from")).agg(greatest).select(
        "sale_id", F.struct(*[F.col(f"r.{name}").alias(name) for name in VALUES]).alias("values"), "valid_from"
    )
    if log.last:
        current = log.read(_STORED, [log.folder(log.last["run"])]).where("is_current")
        known = known.unionByName(current.select("sale_id", F.struct(*VALUES).alias("values"), "valid_from"))
    run = log.new_run()
    versions = sale_versions(known).withColumn("is_current", F.col("valid_to").isNull())
    versions.write.partitionBy("is_current").parquet(log.folder(run))
    log.finish(run, until=until)
    return sale_history(spark, root)


def restated_revenue(history: DataFrame) -> DataFrame:
    """Sales and revenue per sale day as known at the end of each day that changed them.

    Each version adds to the day it starts on and is taken off on the day it ends, so the figures
    are running sums over one row per sale day and day of change. Versions without a valid sale
    date are ignored; revenue is null while no sale has both price and quantity.
    """
    amount = F.col("price") * F.col("quantity")
    versions = history.select(
        parse_date_strict("sale_date").alias("sale_date"), amount.alias("amount"),
        F.to_date("valid_from").alias("first"), F.to_date("valid_to").alias("ended"),
    ).where("sale_date IS NOT NULL")
    # A version that ends on its first day marks that day as changed, but never counts.
    sign = F.when(F.col("first").eqNullSafe(F.col("ended")), 0)
    changes = versions.select("sale_date", "amount", F.explode(F.array(
        F.struct(F.col("first").alias("known_on"), sign.otherwise(1).alias("sign")),
        F.struct(F.col("ended").alias("known_on"), sign.otherwise(-1).alias("sign")),
    )).alias("c")).select("sale_date", "amount", "c.*").where("known_on IS NOT NULL")
    daily = changes.groupBy("sale_date", "known_on").agg(
        F.sum("sign").alias("sales"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("sign"))).alias("priced"),
        F.sum(F.when(F.col("sign") != 0, F.col("amount") * F.col("sign"))).alias("revenue"),
    )
    so_far = Window.partitionBy("sale_date").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "sale_date", "known_on", F.sum("sales").over(so_far).alias("sales"),
        F.when(F.sum("priced").over(so_far) > 0, F.sum("revenue").over(so_far)).alias("revenue"),
    )


SALE_HISTORY_SQL = """
WITH picked AS (
  SELECT * FROM sale_records
  QUALIFY ROW_NUMBER() OVER (PARTITION BY sale_id, file_modified
                             ORDER BY source_file DESC, product_id DESC NULLS LAST, price DESC NULLS LAST,
                                      quantity DESC NULLS LAST, sale_date DESC NULLS LAST) = 1
), compared AS (
  SELECT *, LAG(file_modified) OVER w IS NULL
         OR LAG(product_id) OVER w IS DISTINCT FROM product_id OR LAG(price) OVER w IS DISTINCT FROM price
         OR LAG(quantity) OVER w IS DISTINCT FROM quantity OR LAG(sale_date) OVER w IS DISTINCT FROM sale_date AS starts
  FROM picked WINDOW w AS (PARTITION BY sale_id ORDER BY file_modified)
)
SELECT sale_id, product_id, price, quantity, sale_date, file_modified AS valid_from,
       LEAD(file_modified) OVER (PARTITION BY sale_id ORDER BY file_modified) AS valid_to
FROM compared WHERE starts
"""

SALES_REVENUE_RESTATED_SQL = f"""
WITH versions AS (
  SELECT CASE WHEN regexp_full_match(sale_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(sale_date AS DATE) END AS sale_date,
         price * quantity AS amount, CAST(valid_from AS DATE) AS first, CAST(valid_to AS DATE) AS ended
  FROM ({SALE_HISTORY_SQL})
), days AS (
  SELECT sale_date, first AS known_on FROM versions WHERE sale_date IS NOT NULL
  UNION SELECT sale_date, ended FROM versions WHERE sale_date IS NOT NULL AND ended IS NOT NULL
)
SELECT d.sale_date, known_on, COUNT(v.first) AS sales, SUM(amount) AS revenue
FROM days d LEFT JOIN versions v
  ON v.sale_date = d.sale_date AND v.first <= known_on AND (v.ended IS NULL OR v.ended > known_on)
GROUP BY d.sale_date, known_on
"""
