"""Incremental ingestion of files that land in a folder, with Structured Streaming.

The file source lists the folder on every trigger and records each file it has read in
the query's checkpoint, so a file is ingested exactly once across restarts and a file
rewritten at the same path is not read again. The settings below cover the knobs an
ingestion job needs:

* ``max_files_per_trigger`` / ``max_bytes_per_trigger`` -- size micro-batches (one cap
  only; Spark refuses both together, and a byte *floor* does not exist, so bytes are a
  cap),
* ``recursive`` -- find files in nested folders at any depth (folder names add no
  columns),
* ``max_file_age`` -- files older than this, relative to the newest file, are skipped by
  the source; a long age lets a backfill pick up old files,
* ``include_existing`` -- whether files already present at the first start are read.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from brooklet.functions.parsing import parse_json_object
from brooklet.session import session_settings

# Age limit used when old files must never be skipped (about a hundred years).
NO_AGE_LIMIT = "36500d"


@dataclass(frozen=True)
class IngestSettings:
    max_files_per_trigger: int | None = None
    max_bytes_per_trigger: int | None = None
    recursive: bool = True
    max_file_age: str | None = NO_AGE_LIMIT
    include_existing: bool = True

    def __post_init__(self):
        if self.max_files_per_trigger and self.max_bytes_per_trigger:
            raise ValueError("cap micro-batches by files or by bytes, not both")


# Settings of a high-volume landing folder: existing files included, at most 1,000 files
# per micro-batch, nested folders searched, rewritten files not re-read (the file source
# tracks paths), and no age limit so that files missed earlier are still picked up.
HIGH_VOLUME_INGEST = IngestSettings(max_files_per_trigger=1000, recursive=True)


def file_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "text",
    schema: StructType | str | None = None,
    settings: IngestSettings = IngestSettings(),
) -> DataFrame:
    """A streaming DataFrame over the files landing under ``path``.

    ``fmt`` is any file format (``text``, ``json``, ``csv``, ``parquet``); every format
    except ``text`` needs a declared ``schema``.
    """
    reader = spark.readStream.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "text":
        reader = reader.option("lineSep", "\n")
    if settings.recursive:
        reader = reader.option("recursiveFileLookup", True)
    if settings.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", settings.max_files_per_trigger)
    if settings.max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", settings.max_bytes_per_trigger)
    if settings.max_file_age:
        reader = reader.option("maxFileAge", settings.max_file_age)
    return reader.load(path)


def landed_lines(spark: SparkSession, path: str, settings: IngestSettings = IngestSettings()) -> DataFrame:
    """Every line of the landed files as ``value``, exactly as written."""
    return file_stream(spark, path, "text", None, settings)


# ----------------------------------------------------------------------------- running


def run_until_idle(writer, timeout: float | None = None, table: str | None = None) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait until it has read every
    file present; the query is stopped in any case, and a failure is raised.

    With ``table`` the rows are appended to that catalog table, otherwise to the sink
    the writer names. A run that takes longer than ``timeout`` seconds, if given, fails.
    """
    writer = writer.trigger(availableNow=True)
    query = writer.toTable(table) if table else writer.start()
    try:
        finished = query.awaitTermination(timeout)
        if timeout is not None and not finished:
            raise TimeoutError(f"stream {query.name or query.id} still running after {timeout}s")
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")
    return query


def adaptive_batches(store: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``store(rows, batch_id)`` for ``foreachBatch``, with the number of tasks fitted to what it caches.

    Cached rows otherwise keep the session's number of shuffle partitions, and every step on those of a
    small micro-batch is dealt to hundreds of nearly empty tasks.
    """

    def run(rows: DataFrame, batch_id: int) -> None:
        with session_settings(rows.sparkSession, {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}):
            store(rows, batch_id)

    return run


def run_for(queries: list[StreamingQuery], seconds: float, *, must_finish: bool = False) -> None:
    """Wait until every query has ended or ``seconds`` have passed, then stop them all,
    also when one of them failed; a failure is raised after all are stopped.

    With ``must_finish``, a query that the time limit cut short is a failure, so that its
    partial output is not taken for all of it.
    """
    deadline = time.monotonic() + seconds
    try:
        for query in queries:
            remaining = max(0.0, deadline - time.monotonic())
            if remaining <= 0 or not query.awaitTermination(remaining):
                break
        cut_short = [str(query.name or query.id) for query in queries if query.isActive]
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        if query.exception() is not None:
            raise RuntimeError(f"stream failed: {query.exception()}")
    if must_finish and cut_short:
        raise TimeoutError(f"streams still running after {seconds}s: {', '.join(cut_short)}")


def batch_sizes(query: StreamingQuery) -> list[int]:
    """Input rows of each micro-batch the query reported (most recent runs only)."""
    return [p["numInputRows"] for p in query.recentProgress]


# ---------------------------------------------------------------------- files present


def _read_lines(spark: SparkSession, path: str, **options) -> DataFrame | None:
    """The text stored at ``path``, or None if nothing was ever stored there."""
    try:
        return spark.read.text(path, **options)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Add one text value to the file set at ``path``."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("append").text(path)


def files_present(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """One row per file under ``path``: its ``path``, and its ``uri`` as streams report it.

    Only the listing is read, not the content.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", recursive).load(path)
    return found.select("path", F.col("_metadata.file_path").alias("uri"))


def skip_existing_files(
    spark: SparkSession, path: str, writer_for, checkpoint: str, settings: IngestSettings = IngestSettings()
) -> None:
    """At the first start on ``checkpoint``, mark every text file already present as read.

    The files present are listed next to the checkpoint first. The query then runs until
    idle without the lines of the listed files, so the source records them as read. A file
    that lands during that run, or before a restart after a crash in it, is not on the list
    and is ingested. Later starts do nothing. ``writer_for(df)`` must build the same sink
    as the real query. The listed files are read once, to tell their lines from later ones.
    """
    root = checkpoint.rstrip("/")
    done, listed = f"{root}/_first_start", f"{root}/_files_at_first_start"
    finished = _read_lines(spark, done)
    if finished is not None and not finished.isEmpty():
        return
    early = _read_lines(spark, listed)
    if early is None or early.isEmpty():
        # The empty line tells a complete list of an empty folder from one never finished.
        complete = spark.createDataFrame([("",)], "value string")
        files_present(spark, path, settings.recursive).select("uri").union(complete).write.mode("append").text(listed)
        early = spark.read.text(listed)
    lines = landed_lines(spark, path, settings).select("value", F.col("_metadata.file_path").alias("uri"))
    later = lines.join(early.select(F.col("value").alias("uri")), "uri", "left_anti")
    run_until_idle(writer_for(later.select("value")))
    started = spark.sql("SELECT CAST(current_timestamp() AS STRING) AS t").first()["t"]
    _write_text(spark, done, json.dumps({"first_start": started}))


# ------------------------------------------------------------------------ schema store


class SchemaChangedError(RuntimeError):
    """Raised when new fields appear and the policy says to fail."""


class SchemaStore:
    """A schema kept as JSON at a caller-given location (any Hadoop file system).

    Every change is written as a new version next to the earlier ones, which stay in
    place; the latest version is the stored schema. Next to it lies the list of files that
    inference has read, so a later inference reads every other file, whatever its time.
    """

    def __init__(self, location: str):
        self.location = location.rstrip("/") + "/schema"
        self.files = location.rstrip("/") + "/files"

    def _versions(self, spark: SparkSession) -> list[dict]:
        stored = _read_lines(spark, self.location, wholetext=True, recursiveFileLookup=True)
        rows = stored.collect() if stored is not None else []
        return sorted((json.loads(r[0]) for r in rows), key=lambda e: e["version"])

    def load(self, spark: SparkSession) -> StructType | None:
        versions = self._versions(spark)
        return StructType.fromJson(versions[-1]["schema"]) if versions else None

    def save(self, spark: SparkSession, schema: StructType) -> None:
        versions = self._versions(spark)
        version = versions[-1]["version"] + 1 if versions else 1
        entry = {"version": version, "schema": json.loads(schema.json())}
        _write_text(spark, f"{self.location}/v{version:06d}", json.dumps(entry))

    def new_files(self, spark: SparkSession, path: str) -> list[str]:
        """Files under ``path`` that no inference has read yet.

        The list is as long as the listing Spark itself keeps to plan a scan of them.
        """
        present = files_present(spark, path).select("path")
        read = _read_lines(spark, self.files)
        if read is not None:
            present = present.join(read.toDF("path"), "path", "left_anti")
        return [row["path"] for row in present.collect()]

    def mark_read(self, spark: SparkSession, files: list[str]) -> None:
        if files:
            spark.createDataFrame([(f,) for f in files], "value string").write.mode("append").text(self.files)


def literal_paths(files: list[str]) -> list[str]:
    """File names as read paths, in which some characters would stand for any text."""
    return [re.sub(r"([\\{}\[\]*?])", r"\\\1", name) for name in files]


def infer_json_schema(spark: SparkSession, files: str | list[str], typed: bool = False) -> StructType:
    """Infer the landed JSON lines' schema from a folder (at any depth) or a list of files.

    Untyped (the default) makes every top-level field text; typed uses Spark's JSON type
    inference. Fields are ordered by their mean position within the lines, then by name;
    lines that are not JSON objects contribute nothing. One distributed aggregation.
    """
    lines = spark.read.text(files, recursiveFileLookup=True, lineSep="\n")
    keys = (
        lines.select(F.posexplode(F.json_object_keys("value")).alias("pos", "key"))
        .groupBy("key")
        .agg(F.avg("pos").alias("at"))
        .orderBy("at", "key")
        .collect()
    )
    order = [r["key"] for r in keys]
    if not typed:
        return StructType([StructField(n, StringType()) for n in order])
    typed_schema = spark.read.json(files, recursiveFileLookup=True).schema
    by_name = {f.name: f for f in typed_schema.fields if f.name != "_corrupt_record"}
    return StructType([by_name[n] for n in order if n in by_name])


def stored_or_inferred_schema(
    spark: SparkSession, path: str, store: SchemaStore, typed: bool = False
) -> StructType:
    """The stored schema; at the first start, infer it from ``path`` and store it."""
    stored = store.load(spark)
    if stored is not None:
        return stored
    files = store.new_files(spark, path)
    schema = infer_json_schema(spark, literal_paths(files), typed) if files else StructType([])
    store.save(spark, schema)
    store.mark_read(spark, files)
    return schema


def evolve_schema(
    spark: SparkSession, path: str, store: SchemaStore, policy: str = "merge", typed: bool = False
) -> StructType:
    """Compare the stored schema with the files that no inference has read and apply ``policy``.

    ``merge`` appends new fields after the stored ones and stores the result; ``fail``
    raises :class:`SchemaChangedError` naming the new fields. A field whose type changed
    always fails. Files that made it fail count as unread, so the next start fails as well.
    """
    if policy not in ("merge", "fail"):
        raise ValueError(f"unknown schema policy: {policy}")
    stored = stored_or_inferred_schema(spark, path, store, typed)
    files = store.new_files(spark, path)
    if not files:
        return stored
    current = infer_json_schema(spark, literal_paths(files), typed)
    known = {f.name: f for f in stored.fields}
    changed = [f.name for f in current.fields if f.name in known and known[f.name].dataType != f.dataType]
    if changed:
        raise SchemaChangedError(f"fields changed type: {', '.join(changed)}")
    new = [f for f in current.fields if f.name not in known]
    if new and policy == "fail":
        raise SchemaChangedError("new fields in landed files: " + ", ".join(f.name for f in new))
    merged = StructType(list(stored.fields) + new)
    if new:
        store.save(spark, merged)
    store.mark_read(spark, files)
    return merged


def schema_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """One row per top-level field: its name and type."""
    return spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in schema.fields], "field string, data_type string"
    )


def parse_json_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Flat columns from JSON-object ``value`` lines; untyped fields keep the JSON text."""
    return lines.select(parse_json_object("value", schema).alias("j")).select("j.*")
