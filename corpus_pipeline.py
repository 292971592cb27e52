"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and place.

Each stage takes the documents that the one before kept and returns a DataFrame. run() writes
every stage's result to the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brooklet.llm.decontamination import find_leaks
from brooklet.llm.mixing import mix_sources
from brooklet.llm.near_duplicates import near_duplicates
from brooklet.llm.sharding import assign_shards, shard_names
from brooklet.llm.tables import read_table, stored
from brooklet.llm.toxicity import train, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a model trained on the labels table finds toxic."""
    return without_toxic(docs, train(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of exactly repeated rows.

    Rows without doc_id stay, since no other row can stand for them by name.
    """
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0")
    found = stored(leaks.select("text_id").distinct(), "leaks")
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_id"], "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard that each document is written to."""
    return assign_shards(docs, shard_names())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
