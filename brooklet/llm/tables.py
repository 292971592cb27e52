"""Reading corpus tables and storing intermediate tables in the shared folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from brooklet.session import checkpoint_root, scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    A session without a checkpoint folder gets a temporary one, which serves local runs.
    """
    spark = df.sparkSession
    if checkpoint_root(spark) is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    path = scratch_path(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
