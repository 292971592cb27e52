"""File readers and writers: Parquet, CSV and JSON lines.

Readers take an explicit schema wherever the layout is known, so no inference pass runs
over the data; inference is offered only where a job asks for it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    if "://" in root:
        return f"{root.rstrip('/')}/{name}.parquet"
    return os.path.join(root, f"{name}.parquet")


def relative_path(file_path: Column, root: str) -> Column:
    """The part of a read file's path below ``root``, with escaped characters restored."""
    # A plus sign in a path is itself, not a space.
    plain = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    folder = urlsplit(root).path.rstrip("/") + "/"
    return F.split(plain, re.escape(folder), 2)[1]


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder of tables, with the schema its files carry."""
    return spark.read.parquet(table_path(root, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with the schema its footers carry."""
    return spark.read.parquet(path)


def read_csv_inferred(spark: SparkSession, path: str, text: Sequence[str] = ()) -> DataFrame:
    """Read CSV with a header line and let Spark infer column types.

    The columns named in ``text`` stay text whatever they look like: an id such as ``007`` would
    lose its zeros as a number. Inference makes an extra pass over the files; use a declared
    schema for large inputs. Quotes inside quoted fields are doubled, and quoted fields may
    span lines.
    """
    options = {"header": True, "multiLine": True, "escape": '"', "nullValue": NO_VALUE}
    inferred = spark.read.csv(path, inferSchema=True, **options).schema
    schema = StructType([StructField(f.name, StringType()) if f.name in text else f for f in inferred])
    return spark.read.csv(path, schema=schema, **options)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header line; every column stays text.

    Quoted fields may span lines, and surrounding spaces inside quotes are kept.
    """
    return spark.read.csv(path, header=True, inferSchema=False, multiLine=True, escape='"', nullValue=NO_VALUE)


def read_csv_with_schema(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    header: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV into a declared schema: by position without a header, by name with one.

    Empty unquoted fields are null; quoted empty fields stay empty text.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=header,
        escape='"',
        nullValue=NO_VALUE,
        multiLine=multiline,
        mode="PERMISSIVE",
        enforceSchema=not header,
        timestampFormat=TIMESTAMP_FORMAT,
    )


def read_json_with_schema(
    spark: SparkSession, path: str, schema: StructType | str, recursive: bool = True
) -> DataFrame:
    """Read a folder of JSON-lines files into a declared schema.

    Absent fields are null and malformed lines give a row of nulls. Folders are searched at
    any depth when ``recursive`` is set (folder names then add no partition columns).
    """
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", recursive)
        .option("mode", "PERMISSIVE")
        .json(path)
    )


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write Parquet; ``overwrite`` replaces every file of an earlier write."""
    df.write.mode(mode).parquet(path)


# Timestamps in CSV text: ISO-8601 with microseconds and the zone offset.
# What an unquoted empty field reads as before it becomes null. No text holds it, so a quoted
# empty field stays empty text.
NO_VALUE = "\x00"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Rows of one CSV file, some tens of megabytes for usual tables.
ROWS_PER_FILE = 500_000


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", header: bool = True, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write CSV files that each start with a header line.

    A file with quoted line breaks is read by a single task, so none gets more than
    ``rows_per_file`` rows (0: no limit).

    Text with commas, quotes, line breaks or edge spaces is quoted, so it reads back
    unchanged; nulls are written as empty unquoted fields.
    """
    df.write.option("maxRecordsPerFile", rows_per_file).csv(
        path,
        mode=mode,
        header=header,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat=TIMESTAMP_FORMAT,
    )


def write_single_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a small result as exactly one CSV file with a header.

    Only for results already reduced to a bounded size (a summary, a report): all rows
    pass through one task, though not the work that leads to them.
    """
    write_csv(df.repartition(1), path, mode, rows_per_file=0)


def write_table_format(
    df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite"
) -> None:
    """Write a table at a path in the given format (``parquet``, ``delta``, ...).

    A versioned format such as ``delta`` needs its connector on the classpath; without it
    the write fails with a clear message instead of falling back to another format.
    """
    try:
        df.write.format(fmt).mode(mode).save(path)
    except Exception as exc:
        _raise_if_missing_connector(exc, fmt)
        raise


def read_table_format(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the current snapshot of a table stored at a path in the given format."""
    try:
        return spark.read.format(fmt).load(path)
    except Exception as exc:
        _raise_if_missing_connector(exc, fmt)
        raise


def _raise_if_missing_connector(exc: Exception, fmt: str) -> None:
    condition = getattr(exc, "getCondition", lambda: None)() or ""
    if "DATA_SOURCE_NOT_FOUND" in condition or "DATA_SOURCE_NOT_FOUND" in str(exc):
        raise RuntimeError(
            f"table format '{fmt}' needs its connector on the classpath; "
            "nothing was written in another format instead"
        ) from exc
