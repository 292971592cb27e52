"""Inferring a typed schema from JSON lines with one aggregation.

Every value has a kind, and a field's type follows from the set of kinds it was seen with. Sets merge
in any order, so tasks reduce their lines to one row per field before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from brooklet.functions.parsing import is_json_object
from brooklet.session import session_settings

# One bit per kind of value; null adds none.
WHOLE, DECIMAL, BOOLEAN, OBJECT, ARRAY, TEXT = (1 << k for k in range(6))
TYPES = {WHOLE: "bigint", DECIMAL: "double", WHOLE | DECIMAL: "double", BOOLEAN: "boolean", OBJECT: "struct", ARRAY: "array"}

FIELD_TYPES = "field string, data_type string, filled_lines bigint, first_landed timestamp"


def _kind(value: Column) -> Column:
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    kinds = {"VOID": 0, "BIGINT": WHOLE, "DECIMAL": DECIMAL, "DOUBLE": DECIMAL, "BOOLEAN": BOOLEAN, "OBJECT": OBJECT, "ARRAY": ARRAY}
    kind = F.lit(TEXT)
    for known, bit in kinds.items():
        kind = F.when(name == known, F.lit(bit)).otherwise(kind)
    return kind


def field_types(lines: DataFrame, text: str = "value", landed: str = "file_modified") -> DataFrame:
    """Type, number of filled lines and first landing of every top-level field in JSON lines.

    Whole numbers that fit 64 bits are ``bigint``, other numbers ``double``; mixtures and fields that
    are always null are ``string``, as quoted numbers and times are. Lines that are not
    exactly one JSON object count for nothing; of a name repeated in a line, one value counts.
    The result has one row per field name and is computed at once.
    """
    spark = lines.sparkSession
    # Spark looks at this setting when the query is built.
    with session_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "true"}):
        rows = _summary(lines, text, landed).orderBy("field").collect()
    return spark.createDataFrame(rows, FIELD_TYPES)


def _summary(lines: DataFrame, text: str, landed: str) -> DataFrame:
    objects = lines.where(is_json_object(text)).select(F.try_parse_json(text).alias("__line"), F.col(landed).alias("__landed"))
    fields = objects.lateralJoin(lines.sparkSession.tvf.variant_explode(F.col("__line").outer()))
    kind = _kind(F.col("value"))
    found = fields.groupBy(F.col("key").alias("field")).agg(
        F.bit_or(kind).alias("kinds"), F.count_if(kind > 0).alias("filled_lines"), F.min("__landed").alias("first_landed")
    )
    data_type = F.lit("string")
    for kinds, name in TYPES.items():
        data_type = F.when(F.col("kinds") == kinds, F.lit(name)).otherwise(data_type)
    return found.select("field", data_type.alias("data_type"), "filled_lines", "first_landed")


def schema_of(types: DataFrame) -> StructType:
    """The schema to read lines with; objects and arrays stay JSON text, as their fields are not typed."""
    typed = {"bigint": LongType(), "double": DoubleType(), "boolean": BooleanType()}
    return StructType([StructField(r["field"], typed.get(r["data_type"], StringType())) for r in types.collect()])


def infer_and_store_schema(lines: DataFrame, store) -> DataFrame:
    """Infer the fields' types and save the schema in ``store`` for later starts; returns the types."""
    types = field_types(lines)
    store.save(lines.sparkSession, schema_of(types))
    return types


LANDED_TYPED_SCHEMA_SQL = """
WITH lines AS (
  SELECT value AS v, file_modified FROM landed_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), fields AS (
  SELECT unnest(json_keys(v)) AS field, v, file_modified FROM lines
), kinds AS (
  SELECT field, file_modified, json_type(v, '$."' || field || '"') AS kind FROM fields
)
SELECT field,
       CASE WHEN COUNT(*) FILTER (WHERE kind <> 'NULL') = 0 THEN 'string'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) FILTER (WHERE kind <> 'NULL') THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) FILTER (WHERE kind <> 'NULL') THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') FILTER (WHERE kind <> 'NULL') THEN 'boolean'
            WHEN bool_and(kind = 'OBJECT') FILTER (WHERE kind <> 'NULL') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') FILTER (WHERE kind <> 'NULL') THEN 'array'
            ELSE 'string' END AS data_type,
       COUNT(*) FILTER (WHERE kind <> 'NULL') AS filled_lines, MIN(file_modified) AS first_landed
FROM kinds GROUP BY field
"""
