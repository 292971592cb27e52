"""Compressing vectors to a few bytes: each part of a vector becomes the number of a codebook entry.

The codebooks are trained on all vectors with whole numbers only, so the result does not depend on
how the rows are spread over tasks. Tasks look entries up in metric trees and add their parts
up; the sums, whose number depends on the codebooks alone, give the next codebooks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brooklet.llm.metric_tree import MetricTree
from brooklet.llm.tables import read_table, stored

SCALE = 1024
# Larger scaled components count as this bound, so that squared distances fit 64 bits.
LARGEST = 1 << 25
PARTS, ENTRIES, ROUNDS = 4, 256, 4

Codebooks = list[np.ndarray]


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and has only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def compress_vectors(
    vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> tuple[DataFrame, Codebooks]:
    """``vectors`` with ``code`` and ``error`` in place of the vector column, and the codebooks.

    ``code`` is two hexadecimal digits per part, ``error`` the squared distance between the vector
    and its entries in units of 1/SCALE. Rows whose vector is null or empty, or holds null or
    non-finite components, are left out, as are vectors not as long as that of the smallest key. The codebooks start
    from the vectors of the smallest keys, nulls last; repeated rows count each time. With fewer
    vectors than ``entries`` the codebooks are smaller. Other columns are kept, but for those
    called code or error. An empty table gives no rows and no codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code digit pair can name 1 to 256 entries")
    others = [c for c in vectors.columns if c not in (vector, "code", "error")]
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(LARGEST)), F.lit(-LARGEST))))
    table = stored(vectors.where(usable(F.col(vector))).select(*others, scaled.alias("__whole")), "scaled_vectors")
    first = table.orderBy(F.col(key).asc_nulls_last(), "__whole").select("__whole").limit(entries).collect()
    schema = table.drop("__whole").schema.add("code", "string").add("error", "long")
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), []
    size = len(first[0][0])
    if size % parts:
        raise ValueError(f"vectors of {size} components have no {parts} equal parts")
    table = table.where(F.size("__whole") == size)
    codebooks = np.split(np.array([r[0] for r in first if len(r[0]) == size], dtype=np.int64), parts, axis=1)
    for _ in range(rounds):
        codebooks = _improved(table, codebooks)
    return table.mapInArrow(_encoder(codebooks), schema), codebooks


def _parts(batch: pa.RecordBatch, count: int) -> Iterator[np.ndarray]:
    column = batch.column(batch.schema.get_field_index("__whole"))
    flat = column.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    return iter(np.split(flat, count, axis=1))


def _improved(table: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Every entry replaced by the mean of the parts nearest to it, rounded down; unused ones stay."""
    width = codebooks[0].shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [MetricTree(entries) for entries in codebooks]
        totals = [np.zeros_like(entries) for entries in codebooks]
        counts = [np.zeros(len(entries), dtype=np.int64) for entries in codebooks]
        for batch in batches:
            if batch.num_rows:
                for tree, total, count, part in zip(trees, totals, counts, _parts(batch, len(codebooks))):
                    index, _ = tree.nearest(part)
                    np.add.at(total, index, part)
                    count += np.bincount(index, minlength=len(count))
        for k, (total, count) in enumerate(zip(totals, counts)):
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), k)), pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
                ["part", "entry", "n", "total"],
            )

    found = table.select("__whole").mapInArrow(sums, "part long, entry long, n long, total array<long>")
    totals = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[k]) for k in range(width)]).alias("total"))
    improved = [entries.copy() for entries in codebooks]
    for row in totals.collect():
        improved[row.part][row.entry] = np.array(row.total) // row.n
    return improved


def _encoder(codebooks: Codebooks) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [MetricTree(entries) for entries in codebooks]
        for batch in batches:
            if batch.num_rows:
                found = [tree.nearest(part) for tree, part in zip(trees, _parts(batch, len(codebooks)))]
                digits = np.stack([index for index, _ in found], 1).astype(np.uint8)
                codes = [row.tobytes().hex() for row in digits]
                whole = batch.schema.get_field_index("__whole")
                names = [n for k, n in enumerate(batch.schema.names) if k != whole]
                kept = [c for k, c in enumerate(batch.columns) if k != whole]
                error = np.sum([squared for _, squared in found], 0)
                yield pa.RecordBatch.from_arrays([*kept, pa.array(codes, pa.string()), pa.array(error)], [*names, "code", "error"])

    return encode


def codebooks_digest(codebooks: Codebooks) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position, joined by commas."""
    return sha256(",".join(str(x) for entries in codebooks for x in entries.ravel().tolist()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, its error, and the error of all embeddings with its label."""
    table = read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = compress_vectors(table)
    coded = stored(coded, "vector_codes")
    # A sum beyond 64 bits is null. Few rows per label cross the shuffle.
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"), "label"
    )
