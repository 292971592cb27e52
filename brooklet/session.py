"""Session settings and shared scratch locations.

Jobs never pick a machine-local folder for intermediate data: anything written between
stages (stream checkpoints, staged copies, stored responses) goes under the shared folder
the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Runtime options every job in this package assumes.
RUNTIME_OPTIONS = {
    # All event and file times are UTC; offsets in text convert to it.
    "spark.sql.session.timeZone": "UTC",
    # Adaptive execution: coalesce small shuffle partitions, split skewed join
    # partitions (one customer can hold a tenth of all order lines).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Looking up the files of a micro-batch would otherwise start a task for each of them.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


# On a local or mounted folder, Spark's default way to put the files of a stream's checkpoint in
# place takes several times as long as a plain rename, and every micro-batch writes some of them.
# Other file systems keep the default, as only there is it the safer one.
LOCAL_CHECKPOINT_OPTIONS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime options the jobs rely on to an existing session."""
    options = dict(RUNTIME_OPTIONS)
    root = checkpoint_root(spark)
    if root and os.path.isdir(root):
        options |= LOCAL_CHECKPOINT_OPTIONS
    for key, value in options.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]):
    """Apply session settings while a query starts, then restore the previous values."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or the checkpoint folder set
    on the context), or None when neither is set."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root and root.startswith("file:"):
        # A local folder: keep it as a plain path, which every file API accepts.
        root = "/" + root[len("file:"):].lstrip("/")
    return root or None


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder path under the shared checkpoint folder.

    A new unique leaf is used on every call, so concurrent or repeated runs never
    share (or clean up) each other's files.
    """
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "intermediate data"
        )
    return _join(root, "brooklet", *parts, uuid.uuid4().hex)


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)
