"""Removing every long byte string that occurs more than once in a corpus.

Sorting all suffixes of a corpus would bring equal strings together, at many times its size.
Here each string of ``LENGTH`` bytes is filed under its anchor: the run of ``ANCHOR`` bytes
inside it with the smallest hash. Equal strings have equal anchors, and about one position in
seventy-five is one. Only around anchors that occur twice or more are the suffixes sorted, by the
deep-shallow method, and equal neighbours mark the repeated strings. An anchor with very many
surroundings would be too much for one task; its strings are counted by their hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brooklet.llm.suffixes import sort_suffixes
from brooklet.llm.tables import read_table, stored
from brooklet.llm.words import EXACT, mix, power_tables, text_slices

LENGTH = 200
ANCHOR = 50
# Longer texts are searched in overlapping blocks.
BLOCK = 1 << 19
# Suffixes are sorted for about this many bytes of text around anchors at a time.
SORTED_BYTES = 1 << 20
# Texts are written in pieces of about this many bytes.
WRITTEN_BYTES = 1 << 22
# Anchors with more distinct surroundings than this are not sorted in one task.
MANY_CONTEXTS = 1_000
_ANCHORS = "row_key long, anchor long, context long, place int, first int, last int"


class _Hashes:
    """Hashes of any part of a text in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        powers, self.inverses = power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(EXACT[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.inverses[start] + (stop - start).astype(np.uint64))


def anchors(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The anchors of all strings of LENGTH bytes within the texts.

    Returns per anchor: its text, its place in ``data``, the first and last start of the
    strings it stands for, its hash, and the hash of the bytes those strings cover.
    """
    span = LENGTH - ANCHOR + 1
    if len(data) < LENGTH:
        return [np.zeros(0, dtype=np.int64)] * 4 + [np.zeros(0, dtype=np.uint64)] * 2
    hashes = _Hashes(data)
    runs = np.arange(len(data) - ANCHOR + 1)
    least = (hashes.of(runs, runs + ANCHOR) & ~np.uint64(BLOCK * 4 - 1)) | runs.astype(np.uint64)
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    starts = np.arange(len(least))
    text = np.searchsorted(offsets, starts, "right") - 1
    whole = starts + LENGTH <= offsets[text + 1]
    starts, text = starts[whole], text[whole]
    place = (least[whole] & np.uint64(BLOCK * 4 - 1)).astype(np.int64)
    new = np.ones(len(place), dtype=bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(place))[: len(begin)] - 1
    first, last, place = starts[begin], starts[end], place[begin]
    return [text[begin], place, first, last, hashes.of(place, place + ANCHOR), hashes.of(first, last + LENGTH)]


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, done = batch.column(0).to_numpy(), 0
        for data, offsets in text_slices(batch.column(1)):
            blocks = range(0, len(data), BLOCK) if len(offsets) == 2 else [0]
            for at in blocks:
                part = data[at : at + BLOCK + LENGTH - 1]
                bounds = np.array([0, len(part)]) if len(offsets) == 2 else offsets
                text, place, first, last, anchor, context = anchors(part, bounds)
                base = bounds[text] - at
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[done + text]), pa.array(anchor.astype(np.int64)), pa.array(context.astype(np.int64)),
                     *[pa.array((x - base).astype(np.int32)) for x in (place, first, last)]],
                    ["row_key", "anchor", "context", "place", "first", "last"],
                )
            done += len(offsets) - 1


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k, data in enumerate(batch.column(0).cast(pa.binary())):
            raw, wanted = data.as_py() or b"", batch.column(1)[k].values
            first, last = wanted.field("first").to_numpy(), wanted.field("last").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [wanted.field("anchor"), wanted.field("context"),
                 pa.array((wanted.field("place").to_numpy() - first).astype(np.int32)),
                 pa.array([raw[a : b + LENGTH] for a, b in zip(first, last)], pa.binary())],
                ["anchor", "context", "place", "bytes"],
            )


def _hash_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each string of LENGTH bytes in the contexts."""
    for batch in batches:
        for k, data in enumerate(batch.column(0).cast(pa.binary())):
            raw, contexts = data.as_py() or b"", batch.column(1)[k].values
            for at in range(0, len(contexts), MANY_CONTEXTS):
                wanted = contexts.slice(at, MANY_CONTEXTS)
                first, last = (wanted.field(x).to_numpy().astype(np.int64) for x in ("first", "last"))
                joined = b"".join([raw[a : b + LENGTH] for a, b in zip(first, last)])
                strings = last - first + 1
                owner = np.repeat(np.arange(len(strings)), strings)
                offset = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
                start = np.arange(len(owner)) + owner * (LENGTH - 1)
                hashes = _Hashes(np.frombuffer(joined, dtype=np.uint8)).of(start, start + LENGTH)
                yield pa.RecordBatch.from_arrays(
                    [wanted.field("anchor").take(pa.array(owner)), wanted.field("context").take(pa.array(owner)),
                     pa.array(offset.astype(np.int32)), pa.array(hashes.view(np.int64))],
                    ["anchor", "context", "start", "string"],
                )


def _repeated_starts(table: pa.Table) -> pa.RecordBatch:
    """First and last start of a repeated string in each context, for whole groups of anchors."""
    contents = table["bytes"].to_pylist()
    data = np.frombuffer(b"".join(contents), dtype=np.uint8)
    sizes = np.array([len(x) for x in contents])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    strings = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(sizes)), strings)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    # Equal strings have their anchor at the same distance from their start.
    anchor = np.unique(table["anchor"].to_numpy(), return_inverse=True)[1]
    groups = anchor[owner] * LENGTH + table["place"].to_numpy()[owner] - offset
    order, same = sort_suffixes(data, bounds[owner] + offset, groups, LENGTH)
    same[:-1] |= same[1:]
    found = np.sort(order[same])
    begin = np.flatnonzero(np.diff(owner[found], prepend=-1))
    end = np.append(begin[1:], len(found))[: len(begin)] - 1
    chosen = table.take(pa.array(owner[found[begin]]))
    return pa.RecordBatch.from_arrays(
        [chosen["anchor"].combine_chunks(), chosen["context"].combine_chunks(),
         pa.array(offset[found[begin]].astype(np.int32)), pa.array(offset[found[end]].astype(np.int32))],
        ["anchor", "context", "low", "high"],
    )


def _sort_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in order of their anchor; a group is never cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            anchor = batch.column(0).to_numpy()
            begins = np.flatnonzero(np.diff(anchor)) + 1
            if held and sum(x.nbytes for x in held) >= SORTED_BYTES:
                # Full: up to the end of the group that is open, then sort.
                same = anchor[0] == held[-1].column(0)[-1].as_py()
                cut = (int(begins[0]) if len(begins) else len(anchor)) if same else 0
                held.append(batch.slice(0, cut))
                batch = batch.slice(cut)
                if not batch.num_rows:
                    break
                yield _repeated_starts(pa.Table.from_batches(held))
                held = []
                continue
            size = max(1, int(SORTED_BYTES * batch.num_rows / max(batch.nbytes, 1)))
            held.append(batch.slice(0, size))
            batch = batch.slice(size)
    held = [x for x in held if x.num_rows]
    if held:
        yield _repeated_starts(pa.Table.from_batches(held))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = 0
        for data, offsets in text_slices(batch.column(1), WRITTEN_BYTES):
            # A few texts at a time: their rest is as large again.
            part = batch.slice(first, len(offsets) - 1)
            first += part.num_rows
            removed, spans, kept = [], [], []
            for k, ranges in enumerate(part.column(2)):
                raw = data[offsets[k] : offsets[k + 1]]
                left, reached, count = [], 0, 0
                if ranges.is_valid:
                    starts = ranges.values.field("start").to_numpy()
                    stops = ranges.values.field("stop").to_numpy()
                    in_order = np.argsort(starts, kind="stable")
                    for start, stop in zip(starts[in_order].tolist(), stops[in_order].tolist()):
                        if start > reached or not count:
                            left.append(raw[reached:start])
                            count += 1
                        reached = max(reached, stop)
                left.append(raw[reached:])
                kept.append(b"".join(left))
                removed.append(len(raw) - len(kept[-1])), spans.append(count)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *[pa.array(x, pa.int64()) for x in (np.diff(offsets), removed, spans)], pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"],
            )


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def found_twice(strings: DataFrame) -> DataFrame:
    """The rows whose ``anchor`` and ``string`` are also those of another row; rows move only once."""
    copies = F.count("*").over(Window.partitionBy("anchor", "string"))
    return strings.withColumn("copies", copies).where("copies > 1").drop("copies")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every string of 200 bytes that also starts elsewhere out of ``docs(doc_id, text)``.

    All copies go, the first included, whether they lie in one text or in several; strings
    never reach over two texts. Returns per row ``doc_id``, ``n_bytes`` (of the UTF-8 text),
    ``n_removed``, ``n_spans`` (runs removed) and ``kept_bytes`` (the rest, joined, which may cut
    through a character). Null counts as empty; repeated rows are copies of one another; other
    columns are ignored.
    """
    texts = docs.select("doc_id", "text", _row_key().alias("row_key"))
    found = stored(texts.select("row_key", "text").mapInArrow(_find_anchors, _ANCHORS), "anchors")
    # Stored, so that the join can deal a very common anchor to several tasks.
    often = stored(found.groupBy("anchor").count().where("count > 1").select("anchor"), "often")
    repeated = stored(found.join(often, "anchor"), "repeated_anchors")
    contexts = repeated.groupBy("anchor", "context").agg(
        F.count("*").alias("copies"), F.min(F.struct("row_key", "place", "first", "last")).alias("sample")
    )
    contexts = stored(contexts, "contexts")
    # Where all contexts of an anchor are equal, all their strings are repeated as they stand.
    several = stored(contexts.groupBy("anchor").count().where("count > 1"), "several")

    def texts_around(chosen: DataFrame) -> DataFrame:
        wanted = (
            contexts.join(chosen.select("anchor"), "anchor")
            .select("anchor", "context", "sample.*")
            .groupBy("row_key")
            .agg(F.collect_list(F.struct("anchor", "context", "place", "first", "last")).alias("wanted"))
        )
        return texts.select("row_key", "text").join(wanted, "row_key").select("text", "wanted")

    strings = texts_around(several.where(F.col("count") > MANY_CONTEXTS)).mapInArrow(
        _hash_strings, "anchor long, context long, start int, string long"
    )
    counted = found_twice(strings).select("anchor", "context", F.col("start").alias("low"), F.col("start").alias("high"))
    cut = texts_around(several.where(F.col("count") <= MANY_CONTEXTS)).mapInArrow(
        _cut_contexts, "anchor long, context long, place int, bytes binary"
    )
    matched = stored(
        cut.repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_sort_contexts, "anchor long, context long, low int, high int")
        .union(counted)
        .groupBy("anchor", "context").agg(F.min("low").alias("low"), F.max("high").alias("high")),
        "matched",
    )
    copied = contexts.where("copies > 1").select("anchor", "context", F.lit(None).cast("int").alias("low"), F.lit(None).cast("int").alias("high"))
    single = matched.join(contexts.where("copies = 1").select("anchor", "context"), ["anchor", "context"])
    start = F.col("first") + F.coalesce("low", F.lit(0))
    stop = F.coalesce(F.col("first") + F.col("high"), F.col("last")) + LENGTH
    ranges = (
        repeated.join(copied.union(single), ["anchor", "context"])
        .groupBy("row_key")
        .agg(F.collect_set(F.struct(start.alias("start"), stop.alias("stop"))).alias("ranges"))
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(ranges, "row_key", "left").select("doc_id", "text", "ranges").mapInArrow(
        _remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_bytes binary"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256")
    )
