"""Rewriting each day's many small landed files as a few large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brooklet.session import session_settings
from brooklet.sources.refreshes import RefreshLog
from brooklet.streaming.files import literal_paths

# Most bytes of a new file, before compression.
FILE_BYTES = 134_217_728
_LINES = "value string, run string, landed_on date, piece long"
_FILES = "path string, modified timestamp, landed_on date"


def _place(lines: DataFrame, file_bytes: int) -> DataFrame:
    """Give every line the number of its new file within the day (``piece``).

    Lines move in blocks, the parts in which Spark reads files, of at most 3/16 of a new file
    and the rest of a line. A file takes the blocks that begin within its own stretch of 3/4 of
    the limit, so it ends up between a half and the whole of it. Only lines of more than
    1/16 of the limit can push it beyond.
    """
    block = ["landed_on", "file", "block"]
    sizes = lines.groupBy(*block).agg(F.sum(F.octet_length("value") + F.lit(1)).alias("bytes"))
    before = Window.partitionBy("landed_on").orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum("bytes").over(before), F.lit(0))
    pieces = sizes.select(*block, F.floor(begin / F.lit(file_bytes * 3 // 4)).alias("piece"))
    return lines.join(pieces, block).select("value", "landed_on", "piece")


def _days(log: RefreshLog) -> dict[str, str]:
    """The run that holds each day's present files."""
    return {day: entry["run"] for entry in log.entries for day in entry["days"]}


def _files_seen(log: RefreshLog) -> DataFrame:
    folders = [f"{log.root}/files/{entry['run']}" for entry in log.entries]
    return log.spark.read.schema(_FILES).parquet(*folders) if folders else log.spark.createDataFrame([], _FILES)


def compacted_lines(log: RefreshLog, days: set[str] | None = None) -> DataFrame:
    """The lines of the large files, of all days or some; ``landed_on`` is their day."""
    folders = [f"{log.folder(run)}/landed_on={day}" for day, run in _days(log).items() if days is None or day in days]
    return log.read(_LINES, folders, "text")


def compact_landed_files(spark: SparkSession, landing: str, root: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the lines of the files under ``landing`` to large text files under ``root``, by day.

    A line belongs to the UTC day its file was modified on and is kept exactly as landed, blank
    and repeated ones included. Landed files stay as they are. A later run takes in only files
    it has not seen, together with the large files of their days; other days are not touched.
    Returns per day its lines, the landed files they came from and the large files that hold them.
    """
    log = RefreshLog(spark, root)
    seen = _files_seen(log)
    present = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(landing).where("length > 0")
    new = present.select("path", F.col("modificationTime").alias("modified"), F.to_date("modificationTime").alias("landed_on"))
    run = log.new_run()
    listed = f"{log.root}/files/{run}"
    new.join(seen, ["path", "modified"], "left_anti").select("path", "modified", "landed_on").write.parquet(listed)
    new = spark.read.schema(_FILES).parquet(listed)
    days = {str(row[0]) for row in new.select("landed_on").distinct().collect()}
    if days:
        # As long as the listing that Spark keeps to plan the scan.
        paths = literal_paths([row[0] for row in new.select("path").collect()])
        where = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")]
        landed = spark.read.text(paths, lineSep="\n").select("value", F.to_date("_metadata.file_modification_time").alias("landed_on"), *where)
        kept = compacted_lines(log, days).select("value", "landed_on", *where) if days & _days(log).keys() else None
        # Sizing and writing must see the same blocks, however many executors there are.
        blocks = {"spark.sql.files.maxPartitionBytes": str(file_bytes * 3 // 16), "spark.sql.files.minPartitionNum": "1",
                  "spark.sql.files.openCostInBytes": str(min(4 << 20, file_bytes * 3 // 16))}
        with session_settings(spark, blocks):
            placed = _place(landed.unionByName(kept) if kept is not None else landed, file_bytes)
            placed.repartition("landed_on", "piece").write.partitionBy("landed_on", "piece").text(log.folder(run), lineSep="\n")
        log.finish(run, days=sorted(days))
    return compaction_report(log)


def compaction_report(log: RefreshLog) -> DataFrame:
    """Lines, landed files and large files per day."""
    spark = log.spark
    if not log.entries:
        return spark.createDataFrame([], "landed_on date, lines long, small_files long, large_files long")
    large = compacted_lines(log).groupBy("landed_on", F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("lines"))
    large = large.groupBy("landed_on").agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("large_files"))
    small = _files_seen(log).select("landed_on", "path").distinct().groupBy("landed_on").agg(F.count(F.lit(1)).alias("small_files"))
    return large.join(small, "landed_on").select("landed_on", "lines", "small_files", "large_files")


# For days that fit into one large file.
COMPACTED_DAYS_SQL = """
SELECT CAST(file_modified AS DATE) AS landed_on, COUNT(*) AS lines,
       COUNT(DISTINCT source_file) AS small_files, CAST(1 AS BIGINT) AS large_files
FROM landed_messages GROUP BY 1
"""
