"""Near-duplicate documents by SetSketch registers, verified on the full shingle sets.

A document is the set of its distinct word shingles. Its sketch keeps, per register, the
smallest of exponentially distributed hash values, rounded to a power of ``BASE``: one
byte each, mergeable by maximum, and equal between two sets about as often as the sets
overlap. Equal runs of registers (bands) propose candidates, the joint likelihood of two
sketches drops most false ones, and the rest are decided on the sets themselves.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brooklet.llm.graph import components
from brooklet.llm.tables import read_table, stored
from brooklet.llm.words import mix, text_slices, word_hashes

BAND_ROWS = 6
BANDS = 32
REGISTERS = BAND_ROWS * BANDS
# Registers hold floor(1 - log_BASE(value / RATE)), cut to 0..255. Both limits lie far
# outside what sets of one to nine million shingles reach.
BASE = 1.1
RATE = 20.0
_ODD = 0x9E3779B97F4A7C15
# A pair is verified unless its estimate lies this far (five standard errors) below the
# wanted similarity.
MARGIN = 0.15
# Buckets of up to so many documents compare all of them; larger ones start from their most
# central document.
SMALL_BUCKET = 16
# Documents whose sets are needed are marked by a hash of their id below this number.
MARKS = 1 << 26
# A shingle is rare in a family of near copies if no more documents than this hold it.
RARE = 100


def shingle_sets(
    hashes: np.ndarray, offsets: np.ndarray, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct runs of ``words`` words as sorted hashes, and their offsets.

    ``hashes`` and ``offsets`` are the words of the texts. A text of fewer words is one run;
    a text without words has none.
    """
    runs = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(min(words, len(hashes))):
        runs[: len(hashes) - k] = mix(runs[: len(hashes) - k] + hashes[k:]) * np.uint64(_ODD)
    complete = np.ones(len(hashes), dtype=bool)
    for k in range(len(offsets) - 1):
        low, high = offsets[k], offsets[k + 1]
        if low == high:
            continue
        if high - low < words:
            whole = hashes[low : low + 1] * np.uint64(0)
            for word in hashes[low:high]:
                whole = mix(whole + word) * np.uint64(_ODD)
            runs[low] = whole[0] + np.uint64(high - low)
        cut = max(low + 1, high - words + 1)
        complete[cut:high] = False
        runs[low:cut].sort()
        complete[low + 1 : cut] = runs[low + 1 : cut] != runs[low : cut - 1]
    kept = np.concatenate([[0], np.cumsum(complete)])
    return runs[complete], kept[offsets]


def sketches(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """SetSketch registers, one row per set of 64-bit hashes.

    Every element throws points at random registers at random times, in ascending order.
    Only points before a limit are made, which leaves a few per register whatever the size
    of the set; sets in which a register stays empty are done again with a later limit.
    """
    sizes = np.diff(offsets)
    least = np.full((len(sizes), REGISTERS), np.inf, dtype=np.float32)
    limits = ((math.log(REGISTERS) + 2) / np.maximum(sizes, 1)).astype(np.float32)
    todo = sizes > 0
    while todo.any():
        owner = np.repeat(np.arange(len(sizes)), np.where(todo, sizes, 0))
        left = elements[np.repeat(todo, sizes)]
        least[todo] = np.inf
        reached, step = np.zeros(len(left), dtype=np.float32), 0
        while len(left):
            width = max(1, 4096 // len(left))
            factors = mix(np.arange(step + 1, step + width + 1, dtype=np.uint64)) | np.uint64(1)
            drawn = left[:, None] * factors
            drawn ^= drawn >> np.uint64(32)
            gaps = np.log(((drawn >> np.uint64(24)) + np.uint64(1)).astype(np.float32) * np.float32(2.0**-40))
            gaps *= np.float32(-1 / REGISTERS)
            gaps[:, 0] += reached
            times = np.cumsum(gaps, axis=1) if width > 1 else gaps
            early = times < limits[owner][:, None]
            place = ((drawn & np.uint64(0xFFFFFF)) * np.uint64(REGISTERS)) >> np.uint64(24)
            place = place.astype(np.int64) + owner[:, None] * REGISTERS
            np.minimum.at(least.reshape(-1), place[early], times[early])
            on = early[:, -1]
            left, owner, reached, step = left[on], owner[on], times[on, -1], step + width
        todo &= ~np.isfinite(least).all(axis=1)
        limits *= 2
    levels = np.floor(1 - np.log(least / RATE) / math.log(BASE))
    return np.where(sizes[:, None] > 0, np.clip(levels, 0, 255), 0).astype(np.uint8)


def set_numbers(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A number for each set as a whole, which equal sets share."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(elements ^ np.uint64(_ODD)), dtype=np.uint64)])
    sizes = np.diff(offsets).astype(np.uint64)
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + sizes).astype(np.int64)


def estimate_similarity(
    a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
) -> np.ndarray:
    """Most likely Jaccard similarity of each pair of sketches with known set sizes.

    The numbers of registers that are larger, smaller and equal follow a multinomial
    distribution that depends on the similarity alone; its likelihood is maximised over a
    grid.
    """
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / math.log(BASE)

    more, fewer = chance(u - v * grid), chance(v - u * grid)
    equal = REGISTERS - above - below
    tiny = 1e-12
    fit = (
        above * np.log(more + tiny)
        + below * np.log(fewer + tiny)
        + equal * np.log(np.maximum(1 - more - fewer, tiny))
    )
    return grid[np.arange(len(grid)), fit.argmax(1)]


def _sketches(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for data, offsets in text_slices(batch.column(1)):
                elements, bounds = shingle_sets(*word_hashes(data, offsets), words)
                registers = sketches(elements, bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(registers)),
                     pa.array(np.diff(bounds), pa.int64()),
                     pa.array(set_numbers(elements, bounds), pa.int64()),
                     pa.array([x.tobytes() for x in registers], pa.binary())],
                    ["doc_id", "n_shingles", "node", "registers"],
                )
                done += len(registers)

    return run


def _marks(ids: DataFrame) -> np.ndarray:
    """A bit for every value that ``mark`` gives to one of the ``ids``; 8 MB whatever their number."""
    place = ids.select(_mark().alias("mark"))
    words = place.groupBy(F.shiftright("mark", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(mark & 63 as int))")).alias("bits")
    ).toArrow()
    marks = np.zeros(MARKS // 64, dtype=np.int64)
    marks[words["word"].to_numpy()] = words["bits"].to_numpy()
    return marks


def _mark() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))


def _sets(words: int, marks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sets of the texts whose mark is set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark = batch.column(1).to_numpy()
            batch = batch.filter(pa.array((marks[mark >> 6] >> (mark & 63) & 1).astype(bool)))
            for data, offsets in text_slices(batch.column(0)):
                elements, bounds = shingle_sets(*word_hashes(data, offsets), words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_numbers(elements, bounds), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(elements.astype(np.int64)))],
                    ["node", "shingles"],
                )

    return run


def _likely(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            regs = [
                np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, REGISTERS)
                for k in (2, 3)
            ]
            sizes = [batch.column(k).to_numpy().astype(float) for k in (4, 5)]
            keep = pa.array(estimate_similarity(*regs, *sizes) >= similarity - MARGIN)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(keep), batch.column(1).filter(keep)], ["a", "b"]
            )

    return run


def near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, similarity_percent: int = 80
) -> DataFrame:
    """Group the rows of ``docs(doc_id, text)`` into near-duplicates.

    Two texts are linked when 100 * |common shingles| >= similarity_percent * |all their
    shingles|. Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest doc_id reachable over links, its own included) and ``kept``
    (whether it is that document).

    Null, empty and blank texts have no shingles and link with nothing. Rows that repeat a
    doc_id are compared by their own texts. A row without doc_id gets no component unless
    its group has a document with one, and is kept if it has none. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(
        docs.mapInArrow(
            _sketches(shingle_words),
            f"doc_id {id_type}, n_shingles long, node long, registers binary",
        ),
        "sketches",
    )
    # Equal sets are one node from here on, so copies add no comparisons.
    nodes = rows.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("first_id"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("registers").alias("registers"),
    )
    nodes = stored(nodes, "nodes")
    groups = _linked(docs, nodes, shingle_words, similarity_percent)
    named = (
        nodes.select("node", "first_id")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(least, "component").select("node", "component_id")
    return (
        rows.select("doc_id", "n_shingles", "node")
        .join(named.withColumn("n", F.lit(True)), (rows.node == named.node) & (rows.n_shingles > 0), "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
    )


def _bands() -> Column:
    return F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda k: F.xxhash64(
            k, F.col("registers").substr(k * F.lit(BAND_ROWS) + F.lit(1), F.lit(BAND_ROWS))
        ),
    )


def _linked(docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """``(node, component)`` of all nodes that share a bucket with another.

    Small buckets compare all their documents. In a large one, the most central document is
    compared with the others first, which connects most of a group of near copies; what is
    then still apart is settled by ``_pairs_apart``.
    """
    banded = nodes.select("node", F.explode(_bands()).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(banded.join(stored(shared, "buckets"), "bucket"), "members")
    weight = members.groupBy("node").agg(F.sum("size").alias("weight"))
    sketches = stored(weight.join(nodes, "node"), "candidates")
    # The texts stay where they are. A mark may stand for several documents, and an id for
    # several rows, so a set can come twice, or without being wanted.
    marks = _marks(sketches.select(F.col("first_id").alias("doc_id")))
    sets = stored(docs.select("text", _mark()).mapInArrow(_sets(words, marks), "node long, shingles array<long>"), "sets")
    members = stored(members.join(sketches.select("node", "weight", "n_shingles"), "node"), "members")
    large = F.col("size") > SMALL_BUCKET
    hubs = (
        members.where(large)
        .groupBy("bucket")
        .agg(F.max(F.struct("weight", "node", "n_shingles")).alias("hub"))
        .select("bucket", "hub.node", "hub.n_shingles")
    )
    compared = members.where(~large).select("bucket", "node", "n_shingles").union(hubs)
    pairs = (
        members.alias("x").join(compared.alias("y"), "bucket")
        .where((F.col("x.node") > F.col("y.node")) | (large & (F.col("x.node") < F.col("y.node"))))
        .where(
            F.least("x.n_shingles", "y.n_shingles") * 100
            >= F.greatest("x.n_shingles", "y.n_shingles") * percent
        )
        .select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b"))
        .distinct()
    )
    linked = components(_verified(pairs, sketches, sets, percent))
    groups = stored(
        sketches.select("node").join(linked, "node", "left").select(
            "node", F.coalesce("component", "node").alias("component")
        ),
        "groups",
    )
    placed = members.where(large).select("bucket", "node").join(groups, "node")
    mains = (
        placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
        .groupBy("bucket")
        .agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("groups"))
        .where("groups > 1")
        .select("bucket", F.col("main.component").alias("family"))
    )
    families = stored(placed.join(mains, "bucket").select("family", "node", "component").distinct(), "families")
    found = _verified(_pairs_apart(families, sets, percent), sketches, sets, percent)
    # What is connected already counts as one node, so these links are few.
    merged = components(
        found.join(groups.select(F.col("node").alias("a"), F.col("component").alias("of_a")), "a")
        .join(groups.select(F.col("node").alias("b"), F.col("component").alias("of_b")), "b")
        .select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
    ).select(F.col("node").alias("component"), F.col("component").alias("root"))
    return stored(
        groups.join(merged, "component", "left").select("node", F.coalesce("root", "component").alias("component")),
        "groups",
    )


def _pairs_apart(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of one family but different components that may still be linked.

    ``families(family, node, component)`` gathers the buckets with the same largest component,
    ``family``. A family's shingles are frequent or rare. Two documents have at most as many
    frequent ones in common as the one with fewer of them holds, which depends on two numbers
    per document and is decided once per combination of these. Any other link needs common
    rare shingles, and those are found by joining on them. So no link is lost, and documents
    that fall just short of a large group are not compared with all of it.
    """
    sets = stored(families.select("node").distinct().join(sets, "node").dropDuplicates(["node"]), "family_sets")
    shingles = families.join(sets, "node").select("family", "node", F.explode("shingles").alias("shingle"))
    rare = shingles.groupBy("family", "shingle").agg(F.count("*").alias("holders")).where(F.col("holders") <= RARE)
    rare = stored(shingles.join(rare, ["family", "shingle"]), "rare_shingles")
    n_rare = rare.groupBy("family", "node").agg(F.count("*").alias("n_rare"))
    members = stored(
        families.join(sets.select("node", F.size("shingles").alias("n")), "node")
        .join(n_rare, ["family", "node"], "left")
        .select("family", "node", "component", "n", (F.col("n") - F.coalesce("n_rare", F.lit(0))).alias("frequent")),
        "families",
    )

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(
            *[F.col(c).alias(c if c in ("family", "shingle") else f"{c}_{name}") for c in rows.columns]
        )

    def possible(common: Column) -> Column:
        return common * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent

    frequent = F.least("frequent_a", "frequent_b")
    apart = F.col("component_a") != F.col("component_b")
    outside = members.where("component <> family")
    kind = ["family", "n", "frequent"]
    kinds = side(outside.select(kind).distinct(), "a").join(side(members.select(kind).distinct(), "b"), "family")
    by_kind = (
        side(outside, "a")
        .join(kinds.where(possible(frequent)), ["family", "n_a", "frequent_a"])
        .join(side(members, "b"), ["family", "n_b", "frequent_b"])
        .where(apart)
        .select("node_a", "node_b")
    )
    held = rare.where("holders > 1").select("family", "node", "shingle").join(members, ["family", "node"])
    by_shingle = (
        side(held.where("component <> family"), "a")
        .join(side(held, "b"), ["family", "shingle"])
        .where(apart)
        .groupBy("family", "node_a", "node_b", "n_a", "n_b", "frequent_a", "frequent_b")
        .agg(F.count("*").alias("common"))
        .where(possible(frequent + F.col("common")))
        .select("node_a", "node_b")
    )
    return by_kind.union(by_shingle).select(
        F.greatest("node_a", "node_b").alias("a"), F.least("node_a", "node_b").alias("b")
    ).distinct()


def _verified(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that are as similar as wanted, by likelihood first and by their sets then."""

    def side(name: str) -> DataFrame:
        return sketches.select(
            F.col("node").alias(name),
            F.col("registers").alias(f"registers_{name}"),
            F.col("n_shingles").alias(f"n_{name}"),
        )

    likely = (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .select("a", "b", "registers_a", "registers_b", "n_a", "n_b")
        .mapInArrow(_likely(percent / 100), "a long, b long")
    )
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return (
        likely.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
        .where(common * 100 >= union * percent)
        .select("a", "b")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table on runs of two words."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)
