"""Placing documents on shards through a permutation-filled lookup table.

Each shard prefers the slots of a prime-sized table in its own order. The shards take turns,
each claiming the free slot it likes best, until the table is full: every shard gets the
same number of slots (give or take one), and adding or removing a shard moves few others.
A document's slot comes from a hash of its id, so placement is one lookup in a small table.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brooklet.llm.tables import read_table

SLOTS = 65_537
SHARDS = 256


def claimed_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the index of the shard that claimed it.

    ``slots`` must be a prime of at least the number of shards; a hundred slots per shard
    keep the shares within one percent. The table's size depends on these two alone.
    """
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"{slots} is not a prime")
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct, at least one and at most one per slot")
    steps = []
    for name in shards:
        digest = blake2b(name.encode(), digest_size=16).digest()
        start, skip = int.from_bytes(digest[:8], "big"), int.from_bytes(digest[8:], "big")
        steps.append([start % slots, skip % (slots - 1) + 1])
    owner = [-1] * slots
    free = slots
    while free:
        for shard, step in enumerate(steps):
            while owner[step[0]] >= 0:
                step[0] = (step[0] + step[1]) % slots
            owner[step[0]] = shard
            free -= 1
            if not free:
                break
    return owner


def assign_shards(
    docs: DataFrame, shards: Sequence[str], *, slots: int = SLOTS, key: str = "doc_id"
) -> DataFrame:
    """``docs`` with a column ``shard`` holding the name of each row's shard.

    The shard depends on ``key`` alone, so repeated rows stay together; rows without a key
    are spread by their text. A column that is already called shard is replaced. The order,
    number and other columns of rows do not matter, and no row moves between tasks.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(claimed_slots(shards, slots))],
        "__slot int, __shard string",
    )
    hashed = F.when(docs[key].isNull(), F.xxhash64(docs["text"])).otherwise(F.xxhash64(docs[key]))
    others = [docs[c] for c in docs.columns if c != "shard"]
    # The table has one row per slot whatever the input, so it can always be broadcast.
    return docs.join(F.broadcast(table), F.pmod(hashed, F.lit(slots)) == F.col("__slot")).select(
        *others, F.col("__shard").alias("shard")
    )


def shard_names(count: int = SHARDS) -> list[str]:
    return [f"shard-{k:05d}" for k in range(count)]


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, for 256 shards."""
    docs = read_table(spark, folder, "documents")
    return assign_shards(docs, shard_names()).select("doc_id", "shard")
