"""Nearest vectors by cosine, found through a forest of sorted hash strings.

Each tree gives every vector a string of symbols: one symbol names the axis, of some random ones,
to which the vector is closest. The nearer two vectors are, the longer the prefix they tend to share.
A tree is the array of strings in sorted order, where all strings with a common prefix stand
together. A search descends in every tree to the longest prefix that enough vectors share,
then ascends in all trees at once, one symbol at a time.

The ascent ends when the chance that a vector nearer than those found shares no prefix of the
present length in any tree is below MISSED. So close copies are found in a few steps, and
where nothing is near, the search widens, in the end to all vectors.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brooklet.llm.tables import read_table
from brooklet.llm.vector_codes import usable

TREES = 48
SYMBOLS = 6
AXES = 64
MISSED = 0.05
BITS = AXES.bit_length()  # an axis and a direction
# Rows and queries that one task searches together.
BLOCK = 1 << 16
LEAST_BLOCK = 1 << 11
CHUNK = 1 << 10
FOUND = "query_id long, vec_id long, score double"


@cache
def _axes(size: int) -> np.ndarray:
    return np.random.default_rng(size).standard_normal((TREES, size, SYMBOLS * AXES), dtype=np.float32)


@cache
def _agreement() -> tuple[np.ndarray, np.ndarray]:
    """How often two vectors get the same symbol, for a row of cosines; drawn at random once."""
    draw = np.random.default_rng(0)
    one, other = draw.standard_normal((2, 20_000, AXES), dtype=np.float32)
    cosines = np.linspace(0, 1, 41)
    same = [np.mean(_symbols(one) == _symbols(c * one + np.sqrt(1 - c * c) * other)) for c in cosines]
    return cosines, np.array(same)


def _symbols(projected: np.ndarray) -> np.ndarray:
    """The closest axis (last dimension) and its direction as one number."""
    axis = np.abs(projected).argmax(-1)
    sign = np.take_along_axis(projected, axis[..., None], -1)[..., 0] > 0
    return (axis * 2 + sign).astype(np.uint64)


def hash_strings(units: np.ndarray) -> np.ndarray:
    """For each tree and vector, its string as one integer; the first symbol has the highest bits."""
    strings = np.zeros((TREES, len(units)), dtype=np.uint64)
    single = units.astype(np.float32)
    for tree, axes in enumerate(_axes(units.shape[1])):
        for first in range(0, len(units), CHUNK):
            rows = slice(first, first + CHUNK)
            symbols = _symbols((single[rows] @ axes).reshape(-1, SYMBOLS, AXES))
            for k in range(SYMBOLS):
                strings[tree, rows] = strings[tree, rows] << np.uint64(BITS) | symbols[:, k]
    return strings


class PrefixForest:
    """The trees over one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(1))
        self.units = vectors / self.norms[:, None]
        strings = hash_strings(self.units)
        self.order = strings.argsort(1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, 1)

    def search(self, ids: np.ndarray, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query index, vector id and cosine of the nearest vectors to each query, itself left out."""
        found = []
        norms = np.sqrt((vectors * vectors).sum(1))
        for first in range(0, len(ids), CHUNK):
            rows = slice(first, first + CHUNK)
            spans = self._spans(hash_strings(vectors[rows] / norms[rows, None]))
            for k, own in enumerate(ids[rows], first):
                near, scores = self._climb(own, vectors[k], norms[k], spans[:, :, :, k - first], count)
                found.append((np.full(len(near), k), near, scores))
        return tuple(np.concatenate(column) for column in zip(*found))

    def _spans(self, strings: np.ndarray) -> np.ndarray:
        """Where, by prefix length and tree, the vectors that share a query's prefix start and end."""
        spans = np.zeros((SYMBOLS + 1, TREES, 2, strings.shape[1]), dtype=np.int64)
        for length in range(SYMBOLS + 1):
            rest = np.uint64(BITS * (SYMBOLS - length))
            low = strings >> rest << rest
            for tree in range(TREES):
                spans[length, tree, 0] = self.sorted[tree].searchsorted(low[tree])
                spans[length, tree, 1] = self.sorted[tree].searchsorted(low[tree] | (np.uint64(1) << rest) - np.uint64(1), "right")
        return spans

    def _climb(self, own: int, vector: np.ndarray, norm: float, spans: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        sizes = (spans[:, :, 1] - spans[:, :, 0]).sum(1)
        near, scores = self.ids[:0], np.zeros(0)
        for length in range(SYMBOLS, -1, -1):
            # Each tree counts the query itself, and several may count one vector.
            if length and (sizes[length] <= count or length < SYMBOLS and sizes[length] == sizes[length + 1]):
                continue
            shared = np.full(len(self.ids), not length)
            if length:
                for order, (start, end) in zip(self.order, spans[length]):
                    shared[order[start:end]] = True
            near, scores = self._nearest(np.flatnonzero(shared & (self.ids != own)), vector, norm, count)
            if len(near) == count and length:
                same = np.interp(scores[-1], *_agreement())
                if (1 - same**length) ** TREES <= MISSED:
                    break
        return near, scores

    def _nearest(self, rows: np.ndarray, vector: np.ndarray, norm: float, count: int) -> tuple[np.ndarray, np.ndarray]:
        rough = self.units[rows] @ (vector / norm)
        places = count
        while True:
            if places < len(rows):
                # Sums in another order differ by less than this, so no candidate for a place is lost.
                close = rows[rough >= np.partition(rough, -places)[-places] - 1e-9]
            else:
                close = rows
            scores = (self.vectors[close] * vector).sum(1) / (self.norms[close] * norm)
            best = np.lexsort((self.ids[close], -scores))
            _, first = np.unique(self.ids[close][best], return_index=True)
            if len(first) >= count or places >= len(rows):
                best = best[np.sort(first)[:count]]
                return self.ids[close][best], scores[best]
            places *= 2  # repeated ids took the places of others


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 5, *, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``count`` nearest of ``vectors`` to each query by cosine.

    Both tables need an integer ``key`` and a ``vector``; other columns are ignored. Vectors with the
    query's own key are left out. Null keys, and vectors that are null, empty or zero or hold null or
    non-finite components, take no part, and only vectors of equal length are compared. Equal scores
    go by the smaller key; a repeated key counts once, with its best score. Fewer vectors give
    fewer rows, an empty table none.

    Rows and queries are dealt to blocks of bounded size, whatever their values, and every pair of
    blocks is searched by one task. Each row moves once per 65,536 queries.
    """
    rows, asked = _usable(vectors, key, vector), _usable(queries, key, vector)
    spark = vectors.sparkSession
    size = rows.count()
    row_blocks = max(-(-size // BLOCK), min(spark.sparkContext.defaultParallelism, -(-size // LEAST_BLOCK)), 1)
    query_blocks = max(-(-asked.count() // BLOCK), 1)
    block = lambda n: F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cell = ["size", "row_block", "query_block"]
    rows = rows.select("*", block(row_blocks).alias("row_block"), every(query_blocks).alias("query_block"))
    asked = asked.select("*", every(row_blocks).alias("row_block"), block(query_blocks).alias("query_block"))
    found = rows.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInArrow(_search_block(count), FOUND)
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.select("query_id", place.alias("rank"), "vec_id", "score").where(F.col("rank") <= count)


def _usable(table: DataFrame, key: str, vector: str) -> DataFrame:
    column = F.col(vector).cast("array<double>")
    kept = F.col(key).isNotNull() & usable(column) & F.exists(column, lambda x: x != 0)
    return table.where(kept).select(F.col(key).cast("long").alias("id"), column.alias("vector"), F.size(vector).alias("size"))


def _search_block(count: int):
    def read(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        vectors = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table.column("id").to_numpy(), vectors.reshape(table.num_rows, -1)

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not rows.num_rows or not queries.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        asked, vectors = read(queries)
        query, near, scores = PrefixForest(*read(rows)).search(asked, vectors, count)
        return pa.table([pa.array(asked[query]), pa.array(near), pa.array(scores)], names)

    return search


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings to every embedding whose id is divisible by 50."""
    table = read_table(spark, folder, "embeddings")
    return nearest_vectors(table, table.where("vec_id % 50 = 0"))
