"""Named catalog tables with a comment and a quality tier.

Overwriting a table with ``saveAsTable`` replaces its metadata, so the comment and
properties are applied again after every write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if missing, optionally placing its tables under ``location``."""
    where = f" LOCATION {_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")


def set_table_metadata(
    spark: SparkSession, table: str, comment: str | None, properties: dict[str, str] | None
) -> None:
    if comment is not None:
        spark.sql(f"COMMENT ON TABLE {_quote(table)} IS {_literal(comment)}")
    if properties:
        props = ", ".join(f"{_literal(k)} = {_literal(v)}" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {_quote(table)} SET TBLPROPERTIES ({props})")


def write_table(
    df: DataFrame,
    table: str,
    comment: str | None = None,
    properties: dict[str, str] | None = None,
    mode: str = "overwrite",
    fmt: str = "parquet",
) -> None:
    """Write ``df`` as the named table and (re)apply its comment and properties."""
    df.write.format(fmt).mode(mode).saveAsTable(table)
    set_table_metadata(df.sparkSession, table, comment, properties)


def table_metadata(spark: SparkSession, table: str) -> dict[str, str]:
    """The table's comment (key ``comment``) and properties."""
    out = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {_quote(table)}").collect()}
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").collect():
        if row[0] == "Comment":
            out["comment"] = row[1]
    return out
