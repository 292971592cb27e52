"""The events job: landed bus messages to bronze, silver and gold.

* bronze ``bronze.pubsub_raw``           -- every landed line, unparsed
* silver ``silver.cleaned_pubsub``       -- four decoded fields, ``event_time`` typed;
                                            two quality rules counted, never filtered
* gold   ``gold.hourly_event_counts``    -- events per UTC clock hour and event type

The transforms here work on batch and streaming DataFrames alike; the streaming job in
:mod:`brooklet.streaming.events` adds the watermark and sinks. The batch refresh below
recomputes silver and gold over all bronze rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brooklet.functions.parsing import parse_iso_timestamp, parse_json_object, parse_timestamp_pattern
from brooklet.operators.quality import observe_rules, observed_counts, rule_counts
from brooklet.session import scratch_path
from brooklet.sources.catalog import ensure_database, write_table
from brooklet.sources.files import load_table
from brooklet.sources.json_types import infer_and_store_schema
from brooklet.streaming.files import SchemaStore

# Fields of a landed message line; every field is read as text.
EVENT_SCHEMA = "event_id string, event_type string, payload string, event_time string"

# Fields of a landed message as decoded by the message relay.
MESSAGE_SCHEMA = "event_id string, event_type string, value int"

EVENT_RULES = {
    "valid_event_id": "event_id IS NOT NULL",
    "valid_event_time": "event_time IS NOT NULL",
}

BRONZE_TABLE = "bronze.pubsub_raw"
SILVER_TABLE = "silver.cleaned_pubsub"
GOLD_TABLE = "gold.hourly_event_counts"

BRONZE_COMMENT = "Raw landed bus messages, one row per line"
SILVER_COMMENT = "Decoded bus messages with typed event time"
GOLD_COMMENT = "Events per hour and event type"


def parse_event_fields(lines: DataFrame, schema: str = EVENT_SCHEMA) -> DataFrame:
    """Read each ``value`` line as a JSON object with the given fields.

    Missing fields are null; a field whose JSON value does not fit its type is null on
    its own; a line that is not valid JSON gives nulls in every field.
    """
    return lines.select(parse_json_object("value", schema).alias("m")).select("m.*")


def decode_events(bronze: DataFrame) -> DataFrame:
    """Silver rows: event id, type, payload and ISO event time typed as UTC timestamp."""
    fields = parse_event_fields(bronze)
    return fields.select(
        "event_id",
        "event_type",
        "payload",
        parse_iso_timestamp("event_time").alias("event_time"),
    )


def decode_messages(lines: DataFrame) -> DataFrame:
    """Event id, event type and integer value of each landed message line."""
    return parse_event_fields(lines, MESSAGE_SCHEMA)


def event_rule_counts(silver: DataFrame) -> DataFrame:
    return rule_counts(silver, EVENT_RULES)


def hourly_counts(silver: DataFrame) -> DataFrame:
    """Events per (UTC clock hour, event type); rows without event time are not counted."""
    return (
        silver.where(F.col("event_time").isNotNull())
        .groupBy(F.date_trunc("hour", "event_time").alias("hour"), "event_type")
        .agg(F.count(F.lit(1)).alias("events_per_hour"))
    )


def event_times_by_pattern(lines: DataFrame, pattern: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Event id, event time text and that text parsed with ``pattern`` (null otherwise)."""
    fields = parse_event_fields(lines)
    return fields.select(
        "event_id",
        "event_time",
        parse_timestamp_pattern("event_time", pattern).alias("event_ts"),
    )


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed message lines of the ``landed_messages`` table (the bronze rows)."""
    return load_table(spark, tables_dir, "landed_messages").select("value")


def prepare_databases(spark: SparkSession, database_root: str | None = None) -> None:
    for db in ("bronze", "silver", "gold"):
        ensure_database(spark, db, f"{database_root}/{db}" if database_root else None)


def refresh_events_batch(
    spark: SparkSession, bronze: DataFrame, database_root: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Batch refresh: replace silver and gold from all bronze rows.

    Returns (silver table, rule counts, gold table). Rule counts are observed during
    the silver write, so they cost no extra pass.
    """
    prepare_databases(spark, database_root)
    silver, observation = observe_rules(decode_events(bronze), EVENT_RULES, "event_rules")
    write_table(silver, SILVER_TABLE, SILVER_COMMENT, {"quality": "silver"})
    counts = observed_counts(spark, observation, EVENT_RULES)
    write_table(
        hourly_counts(spark.table(SILVER_TABLE)), GOLD_TABLE, GOLD_COMMENT, {"quality": "gold"}
    )
    return spark.table(SILVER_TABLE), counts, spark.table(GOLD_TABLE)


def event_time_pattern_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_times_by_pattern(landed_lines(spark, tables_dir))


def _batch_refresh(spark: SparkSession, tables_dir: str):
    return refresh_events_batch(
        spark, landed_lines(spark, tables_dir), scratch_path(spark, "warehouse")
    )


def events_silver_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _batch_refresh(spark, tables_dir)[0]


def events_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _batch_refresh(spark, tables_dir)[1]


def events_hourly_counts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _batch_refresh(spark, tables_dir)[2]


def landed_typed_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, fill and first landing of every message field; the schema is stored for later starts."""
    store = SchemaStore(scratch_path(spark, "schemas"))
    return infer_and_store_schema(load_table(spark, tables_dir, "landed_messages"), store)


# SQL restatements (DuckDB). Lines that are not JSON objects give nulls.
_FIELDS = """
fields AS (
  SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v
  FROM landed_messages
), decoded AS (
  SELECT json_extract_string(v, '$.event_id') AS event_id,
         json_extract_string(v, '$.event_type') AS event_type,
         json_extract_string(v, '$.payload') AS payload,
         json_extract_string(v, '$.event_time') AS event_time_text
  FROM fields
)"""

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?$"

EVENTS_SILVER_SQL = f"""WITH {_FIELDS}
SELECT event_id, event_type, payload,
       CASE WHEN regexp_matches(event_time_text, '{_ISO}')
            THEN CAST(TRY_CAST(event_time_text AS TIMESTAMPTZ) AS TIMESTAMP) END AS event_time
FROM decoded
"""

EVENTS_QUALITY_SQL = f"""WITH silver AS ({EVENTS_SILVER_SQL})
SELECT 'valid_event_id' AS rule, COUNT(event_id) AS passed, COUNT(*) - COUNT(event_id) AS failed
FROM silver
UNION ALL
SELECT 'valid_event_time', COUNT(event_time), COUNT(*) - COUNT(event_time) FROM silver
"""

EVENTS_HOURLY_SQL = f"""WITH silver AS ({EVENTS_SILVER_SQL})
SELECT date_trunc('hour', event_time) AS hour, event_type, COUNT(*) AS events_per_hour
FROM silver WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

EVENT_TIME_PATTERN_SQL = f"""WITH {_FIELDS}
SELECT event_id, event_time_text AS event_time,
       CASE WHEN regexp_matches(event_time_text, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
            THEN TRY_STRPTIME(event_time_text, '%Y-%m-%d %H:%M:%S') END AS event_ts
FROM decoded
"""

LANDED_DECODE_SQL = """
WITH fields AS (
  SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v
  FROM landed_messages
)
SELECT json_extract_string(v, '$.event_id') AS event_id,
       json_extract_string(v, '$.event_type') AS event_type,
       CASE WHEN json_type(v, '$.value') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract(v, '$.value') AS INTEGER) END AS value
FROM fields
"""


# ------------------------------------------------------------------- redelivered copies


def first_copies(landed: DataFrame) -> DataFrame:
    """One row per event id from its first landed copy, with the number of copies.

    The bus redelivers some messages verbatim in later files. The first copy is the one in
    the earliest file (then the smallest file path); lines without an event id are left
    out. A max/min over a struct keeps this a plain aggregation, reduced map-side even
    for an id that is delivered many times.
    """
    decoded = landed.select(
        "source_file", "file_modified", parse_json_object("value", EVENT_SCHEMA).alias("m")
    ).where(F.col("m.event_id").isNotNull())
    first = F.min(
        F.struct(
            "file_modified",
            "source_file",
            F.col("m.event_type").alias("event_type"),
            F.col("m.payload").alias("payload"),
            F.col("m.event_time").alias("event_time"),
        )
    ).alias("first")
    return decoded.groupBy(F.col("m.event_id").alias("event_id")).agg(
        first, F.count(F.lit(1)).alias("copies")
    ).select(
        "event_id",
        "first.event_type",
        parse_iso_timestamp(F.col("first.event_time")).alias("event_time"),
        "first.source_file",
        "first.file_modified",
        "copies",
    )


def events_redelivery_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_copies(load_table(spark, tables_dir, "landed_messages"))


EVENTS_REDELIVERY_DEDUPE_SQL = f"""
WITH fields AS (
  SELECT source_file, file_modified,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v
  FROM landed_messages
), decoded AS (
  SELECT source_file, file_modified,
         json_extract_string(v, '$.event_id') AS event_id,
         json_extract_string(v, '$.event_type') AS event_type,
         json_extract_string(v, '$.payload') AS payload,
         json_extract_string(v, '$.event_time') AS event_time_text
  FROM fields
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY file_modified, source_file,
           event_type NULLS FIRST, payload NULLS FIRST, event_time_text NULLS FIRST) AS rn,
         COUNT(*) OVER (PARTITION BY event_id) AS copies
  FROM decoded WHERE event_id IS NOT NULL
)
SELECT event_id, event_type,
       CASE WHEN regexp_matches(event_time_text, '{_ISO}')
            THEN CAST(TRY_CAST(event_time_text AS TIMESTAMPTZ) AS TIMESTAMP) END AS event_time,
       source_file, file_modified, copies
FROM ranked WHERE rn = 1
"""


# ------------------------------------------------------------------------ lateness report


def lateness_by_type(landed: DataFrame, allowed_minutes: int = 30) -> DataFrame:
    """How late events land, per event type: the check behind the watermark setting.

    Lateness is the landed file's modification time minus the event time, for lines
    whose event time parses. Per event type (exact text; null is a type of its own):
    ``events`` with a time, ``late_events`` landing more than ``allowed_minutes`` after
    their event time, and the largest lateness in minutes.
    """
    decoded = landed.select(
        "file_modified", parse_json_object("value", EVENT_SCHEMA).alias("m")
    ).select(
        "file_modified",
        F.col("m.event_type").alias("event_type"),
        parse_iso_timestamp(F.col("m.event_time")).alias("event_time"),
    ).where(F.col("event_time").isNotNull())
    minutes = (F.unix_micros("file_modified") - F.unix_micros("event_time")) / 60_000_000
    return decoded.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(minutes > allowed_minutes).alias("late_events"),
        F.max(minutes).alias("max_lateness_minutes"),
    )


def event_lateness_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness_by_type(load_table(spark, tables_dir, "landed_messages"))


EVENT_LATENESS_BY_TYPE_SQL = f"""
WITH fields AS (
  SELECT file_modified,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v
  FROM landed_messages
), decoded AS (
  SELECT file_modified, json_extract_string(v, '$.event_type') AS event_type,
         CASE WHEN regexp_matches(json_extract_string(v, '$.event_time'), '{_ISO}')
              THEN TRY_CAST(json_extract_string(v, '$.event_time') AS TIMESTAMPTZ) END AS event_time
  FROM fields
), timed AS (
  SELECT event_type,
         (epoch_us(file_modified) - epoch_us(event_time)) / 60000000.0 AS minutes
  FROM decoded WHERE event_time IS NOT NULL
)
SELECT event_type, COUNT(*) AS events, COUNT(*) FILTER (WHERE minutes > 30) AS late_events,
       MAX(minutes) AS max_lateness_minutes
FROM timed GROUP BY event_type
"""
