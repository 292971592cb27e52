"""Landed events without redelivered copies, recognised file by file.

Whether a row is late, and how long an event id is remembered, depends on the event times of the files
before its own (see :mod:`brooklet.streaming.hours`). A micro-batch takes many files: one row per event
id and file is left first, and then each id's rows are judged in the order of their files. So the result
does not depend on how files fall into micro-batches.

Each micro-batch stores the ids that still count for the next one, beside the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from brooklet.streaming.files import adaptive_batches
from brooklet.streaming.hours import FILE, times_seen

EVENT = ["event_id", "event_type", "payload", "event_time"]

# Remembered ids with the time of their last kept row, and one row without id for the times seen so
# far: the latest event time of all files, and that of all files but the last, in microseconds.
_KNOWN = "event_id string, time long, latest long, earlier long, step long"


def _first_copies(rows: Column, lateness: int) -> Column:
    """Those of one event id's rows, in order of their files, that no earlier kept row makes copies."""

    def judge(kept: Column, row: Column) -> Column:
        last = F.element_at(kept, -1)["time"]
        copy = (F.size(kept) > 0) & (row["oldest"].isNull() | (last + lateness > row["oldest"]))
        return F.when(copy, kept).otherwise(F.concat(kept, F.array(row)))

    return F.aggregate(F.array_sort(rows), F.filter(rows, lambda _: F.lit(False)), judge)


def first_copies(events: DataFrame, known: DataFrame, limits: DataFrame, lateness: int) -> DataFrame:
    """One row per event id of a micro-batch or of ``known``, with its kept rows in ``kept``.

    A kept row of place 0 is the one remembered from earlier micro-batches. ``lateness`` is in microseconds.
    """
    time, oldest = F.unix_micros("event_time"), F.col("seen") - lateness
    in_time = events.join(F.broadcast(limits), FILE).where(F.col("seen").isNull() | (time > oldest))
    # Of the rows of one file, any may stay; the smallest is the same in a repeated micro-batch.
    per_file = in_time.groupBy("event_id", "place", oldest.alias("oldest")).agg(
        F.min(F.struct(time.alias("time"), "event_type", "payload")).alias("row")
    ).select("event_id", "place", "oldest", "row.*")
    remembered = known.select(
        "event_id", F.lit(0).alias("place"), F.lit(None).cast("long").alias("oldest"), "time",
        F.lit(None).cast("string").alias("event_type"), F.lit(None).cast("string").alias("payload"),
    )
    rows = F.collect_list(F.struct("place", "oldest", "time", "event_type", "payload"))
    return per_file.union(remembered).groupBy("event_id").agg(rows.alias("rows")).select(
        "event_id", _first_copies(F.col("rows"), lateness).alias("kept")
    )


class FirstCopies:
    """Appends events to ``table``, each with its micro-batch, and remembers their ids under ``store``."""

    def __init__(self, spark: SparkSession, table: str, store: str, lateness: int, partitions: int | None = None):
        self.spark, self.table, self.store, self.lateness, self.partitions = spark, table, store, lateness, partitions

    def _before(self, step: int):
        """The ids remembered before ``step``, and the latest times seen by then."""
        self.spark.createDataFrame([], _KNOWN).write.mode("append").partitionBy("step").parquet(self.store)
        stored = self.spark.read.schema(_KNOWN).parquet(self.store).where(F.col("step") < step)
        last = stored.agg(F.max("step")).first()[0]
        # An interrupted step may have stored the same rows twice.
        rows = stored.where(F.col("step") == F.lit(last)).distinct()
        seen = rows.where("event_id IS NULL").first()
        return rows.where("event_id IS NOT NULL").select("event_id", "time"), seen and seen["latest"], seen and seen["earlier"]

    def _append(self, rows: DataFrame, step: int) -> None:
        self.spark.catalog.refreshTable(self.table)
        there = self.spark.table(self.table).where(F.col("batch_id") == step).select(*EVENT)
        if not there.isEmpty():
            # An interrupted step is repeated, and its rows may be in the table already.
            rows = rows.exceptAll(there)
        rows.withColumn("batch_id", F.lit(step).cast("long")).write.insertInto(self.table)

    def add(self, events: DataFrame, step: int) -> None:
        """Judge a micro-batch of ``events(file, modified, event_id, event_type, payload, event_time)``."""
        known, latest, earlier = self._before(step)
        times = events.groupBy(*FILE).agg(F.max(F.unix_micros("event_time")).alias("latest"))
        limits, latest, earlier = times_seen(times.persist(), latest, earlier)
        matchable = F.col("event_id").isNotNull() & F.col("event_time").isNotNull()
        judged = first_copies(events.where(matchable), known, limits, self.lateness).persist()
        try:
            new = judged.select("event_id", F.explode("kept").alias("k")).where("k.place > 0").select(
                "event_id", "k.event_type", "k.payload", F.timestamp_micros("k.time").alias("event_time")
            )
            self._append(new.union(events.where(~matchable).select(*EVENT)), step)
            last = judged.select("event_id", F.element_at("kept", -1)["time"].alias("time"))
            if earlier is not None:
                # The next file is judged by this time less the lateness.
                last = last.where(F.col("time") + self.lateness > earlier - self.lateness)
            if self.partitions:
                last = last.coalesce(self.partitions)
            seen = self.spark.createDataFrame([(None, None, latest, earlier, step)], _KNOWN)
            last.unionByName(seen.drop("step"), allowMissingColumns=True).withColumn("step", F.lit(step).cast("long")).write.mode(
                "append"
            ).partitionBy("step").parquet(self.store)
        finally:
            judged.unpersist()
            times.unpersist()


def first_copies_writer(
    events: DataFrame, checkpoint: str, table: str, lateness: int, partitions: int | None = None
) -> DataStreamWriter:
    """A stream writer that appends ``events`` without redelivered copies to ``table``."""

    def add(rows: DataFrame, batch_id: int) -> None:
        store = checkpoint.rstrip("/") + "/_known_events"
        rows = rows.persist()
        try:
            FirstCopies(rows.sparkSession, table, store, lateness, partitions).add(rows, batch_id)
        finally:
            rows.unpersist()

    return events.writeStream.foreachBatch(adaptive_batches(add)).option("checkpointLocation", checkpoint)
