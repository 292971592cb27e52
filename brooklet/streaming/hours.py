"""Hourly event counts over landed files, with lateness judged file by file.

Whether a row is late depends on the event times of the files before its own. Spark moves a
watermark between micro-batches only, so that rule would need a micro-batch per file. Here a
micro-batch takes many files: its rows are first counted per file, hour and event type, and the
files' latest times, in order of arrival, then tell which of these counts are late. So the result
does not depend on how files fall into micro-batches.

Each micro-batch stores the hours still open for the next one, beside the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from brooklet.streaming.files import adaptive_batches

COUNTS = ["hour", "event_type", "events_per_hour"]
FILE = ["modified", "file"]

# Open hours with their counts, and one row without hour for the times seen so far: the latest
# event time of all files, and that of all files but the last, in microseconds.
_OPEN = "hour timestamp, event_type string, events_per_hour long, latest long, earlier long, step long"


def times_seen(events: DataFrame, latest: int | None, earlier: int | None) -> tuple[DataFrame, int | None, int | None]:
    """By which event time the rows of each file in a micro-batch count as late.

    ``events`` has at least a row per file with its name, its time ``modified`` and ``latest``, the latest
    event time in microseconds; the arguments are the latest of all earlier files, and of all but the last.
    Returns ``place`` and ``seen``, the latest time of all files before the previous one, for every file in
    order of arrival, and the two times for the next micro-batch.
    """
    latest_before, earlier_before = (F.lit(t).cast("long") for t in (latest, earlier))
    # One row per file of the micro-batch, as in the list by which Spark plans to read them.
    in_order = Window.orderBy(*FILE)
    files = events.groupBy(*FILE).agg(F.max("latest").alias("latest")).select(
        *FILE, "latest", F.row_number().over(in_order).alias("place"),
        F.max("latest").over(in_order.rowsBetween(Window.unboundedPreceding, -2)).alias("earlier"),
    )
    seen = F.when(F.col("place") == 1, earlier_before).otherwise(F.greatest("earlier", latest_before))
    ends = files.agg(F.max("latest").alias("latest"), F.max("place").alias("n")).first()
    but_last = files.where(F.col("place") < ends["n"]).agg(F.max("latest")).first()[0]
    new_earlier = max((t for t in (latest, but_last) if t is not None), default=None)
    new_latest = max((t for t in (latest, ends["latest"]) if t is not None), default=None)
    return files.select(*FILE, "place", seen.alias("seen")), new_latest, new_earlier


class HourlyCounts:
    """Appends each hour's counts to ``table`` once the hour can get no more rows.

    A row of a file is late when its hour ended ``lateness`` or more before the latest event time of all
    files before the previous one. The open hours are kept under ``store``.
    """

    def __init__(self, spark: SparkSession, table: str, store: str, lateness: str):
        self.spark, self.table, self.store = spark, table, store
        self.lateness = F.expr(f"INTERVAL {lateness}")

    def _closed(self, seen: Column) -> Column:
        """Whether ``hour`` has ended by the watermark that follows from the latest time seen."""
        return F.coalesce(F.col("hour") + F.expr("INTERVAL 1 HOUR") <= F.timestamp_micros(seen) - self.lateness, F.lit(False))

    def _stored(self) -> DataFrame:
        self.spark.createDataFrame([], _OPEN).write.mode("append").partitionBy("step").parquet(self.store)
        return self.spark.read.schema(_OPEN).parquet(self.store)

    def _store(self, step: int, counts: DataFrame, latest, earlier, closing) -> None:
        """Append the closed hours to the table, then store those open after ``step``."""
        counts = counts.withColumn("closed", self._closed(F.lit(closing).cast("long"))).persist()
        try:
            # An interrupted step is repeated, and its hours may be in the table already.
            self.spark.catalog.refreshTable(self.table)
            there = self.spark.table(self.table).select(F.col("hour").alias("h"), F.col("event_type").alias("t"))
            same = (F.col("hour") == F.col("h")) & F.col("event_type").eqNullSafe(F.col("t"))
            closed = counts.where("closed").select(*COUNTS).join(there, same, "left_anti")
            closed.coalesce(1).write.insertInto(self.table)
            seen = self.spark.createDataFrame([(None, None, None, latest, earlier, step)], _OPEN)
            still_open = counts.where(~F.col("closed")).select(*COUNTS).unionByName(seen.drop("step"), allowMissingColumns=True)
            still_open.withColumn("step", F.lit(step).cast("long")).coalesce(1).write.mode("append").partitionBy("step").parquet(self.store)
        finally:
            counts.unpersist()

    def _before(self, step: int | None = None):
        """The last step before ``step``, its open hours, and the latest times seen by then."""
        stored = self._stored()
        if step is not None:
            stored = stored.where(F.col("step") < step)
        last = stored.agg(F.max("step")).first()[0]
        # An interrupted step may have stored the same rows twice.
        rows = stored.where(F.col("step") == F.lit(last)).distinct()
        seen = rows.where("hour IS NULL").first()
        return last, rows.where("hour IS NOT NULL").select(*COUNTS), seen and seen["latest"], seen and seen["earlier"]

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Count a micro-batch of ``events(file, modified, event_type, event_time)``."""
        _, open_hours, latest, earlier = self._before(2 * batch_id)
        counts = events.groupBy(*FILE, F.date_trunc("hour", "event_time").alias("hour"), "event_type").agg(
            F.count(F.lit(1)).alias("events_per_hour"), F.max(F.unix_micros("event_time")).alias("latest")
        ).persist()
        try:
            limits, new_latest, new_earlier = times_seen(counts, latest, earlier)
            in_time = counts.drop("latest").where("hour IS NOT NULL").join(F.broadcast(limits), FILE).where(~self._closed(F.col("seen")))
            merged = in_time.select(*COUNTS).union(open_hours).groupBy("hour", "event_type").agg(F.sum("events_per_hour").alias("events_per_hour"))
            self._store(2 * batch_id, merged, new_latest, new_earlier, new_earlier)
        finally:
            counts.unpersist()

    def close(self) -> None:
        """Append the hours that the last file has closed; rows for them are late from now on."""
        step, open_hours, latest, earlier = self._before()
        if step is not None and latest != earlier:
            self._store(step | 1, open_hours, latest, latest, latest)


def hourly_counts_writer(
    events: DataFrame, checkpoint: str, table: str, lateness: str, close_at_once: bool = False
) -> DataStreamWriter:
    """A stream writer that counts ``events(file, modified, event_type, event_time)`` into ``table``.

    With ``close_at_once`` each micro-batch also appends the hours that its last file has closed, as a
    job should that may wait long for the next file.
    """

    def add(rows: DataFrame, batch_id: int) -> None:
        counts = HourlyCounts(rows.sparkSession, table, open_hours_path(checkpoint), lateness)
        counts.add(rows, batch_id)
        if close_at_once:
            counts.close()
        # The session that started the stream has the table's earlier files in mind.
        events.sparkSession.catalog.refreshTable(table)

    return events.writeStream.foreachBatch(adaptive_batches(add)).option("checkpointLocation", checkpoint)


def open_hours_path(checkpoint: str) -> str:
    return checkpoint.rstrip("/") + "/_open_hours"
