"""Log-likelihood of documents under a recurrent language model trained on the corpus.

The counts of all training words give a smoothed unigram baseline and the model's vocabulary.
The model predicts the most frequent words themselves and all others as one; which of those it
is then follows from their counts, so that every text gets a true probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brooklet.llm.recurrent import RecurrentModel
from brooklet.llm.tables import read_table, stored
from brooklet.llm.toxicity import fold
from brooklet.llm.words import text_slices, word_hashes

# Words the model tells apart; number 0 ends a text and number 1 is any other word.
VOCABULARY = 4_096
# Counts of this many frequent words go to every task; the rest are joined.
FREQUENT = 400_000
# The recurrent part reads all training texts so many times. Each time, tasks fit the same weights
# to about TASK_TOKENS words each, and the mean of their results goes into the next round.
ROUNDS = 1
TASK_TOKENS = 1 << 21
# The weights are averaged in this many slices.
SLICES = 64
END = np.uint64(0)


def _tokens(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed words of several texts, each text followed by END, and their offsets."""
    for data, offsets in text_slices(column, 1 << 22):
        hashes, bounds = word_hashes(data, offsets)
        yield np.insert(hashes, bounds[1:], END), bounds + np.arange(len(bounds))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tokens, _ in _tokens(batch.column(0)):
            words, counts = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.astype(np.int64)), pa.array(counts.astype(np.int64))], ["word", "count"]
            )


class _Lookup:
    """Finds 64-bit hashes in a sorted table."""

    def __init__(self, words: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(words)
        self.words, self.values = words[order], values[order]

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each word, and whether it is in the table."""
        if not len(self.words):
            return np.zeros(len(words), dtype=self.values.dtype), np.zeros(len(words), dtype=bool)
        distinct, place = np.unique(words, return_inverse=True)
        at = np.minimum(np.searchsorted(self.words, distinct), len(self.words) - 1)
        found = self.words[at] == distinct
        return np.where(found, self.values[at], 0)[place], found[place]


class LanguageModel:
    """The recurrent model with the corpus counts that scoring needs."""

    def __init__(self, frequent: pa.Table, total: int, distinct: int) -> None:
        """``frequent(word, count)`` in descending order of count, of ``distinct`` words."""
        words = frequent["word"].to_numpy().astype(np.int64).view(np.uint64)
        counts = frequent["count"].to_numpy().astype(np.int64)
        chosen = np.flatnonzero(words != END)[: VOCABULARY - 2]
        self.total, self.distinct = total, distinct
        ends = int(counts[words == END].sum())
        self.rare_total = total - ends - int(counts[chosen].sum())
        self.rare_distinct = distinct - int(ends > 0) - len(chosen)
        self.counts = _Lookup(words, counts)
        self.numbers = _Lookup(
            np.append(words[chosen], END), np.append(np.arange(len(chosen)) + 2, 0).astype(np.int64)
        )
        self.network = RecurrentModel(np.concatenate([[ends, self.rare_total], counts[chosen]]))

    def numbered(self, tokens: np.ndarray) -> np.ndarray:
        numbers, known = self.numbers.find(tokens)
        return np.where(known, numbers, 1)


def _score(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, numbers, columns = 0, [], []
            for tokens, bounds in _tokens(batch.column(1)):
                size = len(bounds) - 1
                text = np.repeat(np.arange(size), np.diff(bounds))
                number = model.numbered(tokens)
                counts, known = model.counts.find(tokens)
                logs = np.where(known, np.log10(counts + 1.0), 0)
                tail = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(np.bincount(text[~known], minlength=size))]), pa.int32()),
                    pa.array(tokens[~known].view(np.int64)),
                )
                columns.append(
                    [np.diff(bounds), np.bincount(text, known, size), np.bincount(text, logs, size),
                     np.bincount(text, number == 1, size), np.bincount(text, logs * (number == 1), size), tail]
                )
                numbers += np.split(number, bounds[1:-1])
            if not numbers:
                continue
            likely = model.network.score(numbers) / np.log(10)
            for n_tokens, n_known, logs, n_rare, rare_logs, tail in columns:
                size = len(n_tokens)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, size), pa.array(n_tokens, pa.int64()),
                     pa.array(n_known.astype(np.int64)), pa.array(logs), pa.array(n_rare.astype(np.int64)),
                     pa.array(rare_logs), pa.array(likely[done : done + size]), tail],
                    ["doc_id", "n_tokens", "n_known", "logs", "n_rare", "rare_logs", "likely", "tail"],
                )
                done += size

    return run


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, count)`` over all texts of ``docs``; words are hashes, and 0 counts the texts."""
    return (
        docs.select("text").mapInArrow(_count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))
    )


def _number(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for tokens, bounds in _tokens(batch.column(1)):
                size = len(bounds) - 1
                texts = np.split(model.numbered(tokens).astype(np.uint16), bounds[1:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, size), pa.array([x.tobytes() for x in texts], pa.binary())],
                    ["row_key", "numbers"],
                )
                done += size

    return run


def _fit(network: RecurrentModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, count, held, size = None, 0, [], 0
        for batch in batches:
            for numbers in batch.column(1):
                held.append(np.frombuffer(numbers.as_py(), dtype=np.uint16))
                size += len(held[-1])
                if size >= 4 * TASK_TOKENS:
                    network.fit(held, epochs=1)
                    held, size = [], 0
            if first is None and batch.num_rows:
                first = batch.column(0)[0].as_py()
            count += batch.num_rows
        if not count:
            return
        network.fit(held, epochs=1)
        slices = [x.tobytes() for x in np.array_split(network.weights(), SLICES)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(SLICES), pa.int32()), pa.array([first] * SLICES, pa.int64()),
             pa.array([count] * SLICES, pa.int64()), pa.array(slices, pa.binary())],
            ["slice", "row_key", "texts", "weights"],
        )

    return run


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of each slice, every result counting by its number of texts."""
    sums: dict[int, np.ndarray] = {}
    texts: dict[int, int] = {}
    for batch in batches:
        for k, _, count, weights in zip(*(column.to_pylist() for column in batch.columns)):
            sums[k] = sums.get(k, 0) + count * np.frombuffer(weights, dtype=np.float32).astype(float)
            texts[k] = texts.get(k, 0) + count
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()), pa.array([(sums[k] / texts[k]).tobytes() for k in sums], pa.binary())],
        ["slice", "weights"],
    )


def train(docs: DataFrame, counts: DataFrame) -> LanguageModel:
    """Build the vocabulary from ``counts`` and fit the recurrent part to all texts of ``docs``.

    Texts are dealt to tasks by a hash, so the result does not depend on how ``docs`` is stored.
    Without any text the model knows no word.
    """
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    frequent = counts.orderBy(F.desc("count"), "word").limit(FREQUENT).toArrow()
    model = LanguageModel(frequent.sort_by([("count", "descending"), ("word", "ascending")]), total, distinct)
    numbered = stored(
        docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "text")
        .mapInArrow(_number(model), "row_key long, numbers binary"),
        "numbered",
    )
    tasks = max(1, round(total / TASK_TOKENS))
    dealt = numbered.repartitionById(tasks, F.pmod("row_key", F.lit(tasks)).cast("int")).sortWithinPartitions("row_key")
    for _ in range(ROUNDS):
        fitted = dealt.mapInArrow(_fit(model.network), "slice int, row_key long, texts long, weights binary")
        means = (
            fitted.repartition("slice").sortWithinPartitions("slice", "row_key")
            .mapInArrow(_average, "slice int, weights binary").toArrow().sort_by("slice")
        )
        if means.num_rows:
            model.network.set_weights(np.frombuffer(b"".join(means["weights"].to_pylist())))
    return model


def score_documents(docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """Log10 probabilities of every whole text of ``docs(doc_id, text)``.

    Words are runs of other than white space, A to Z as a to z; each text has one more token,
    its end. Returns per row ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (unigrams with one added to every count) and ``score`` (the
    recurrent model). Null counts as empty, which is an end alone. Repeated rows score alike.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(
        docs.select("doc_id", "text").mapInArrow(
            _score(model),
            f"doc_id {kind}, n_tokens long, n_known long, logs double, n_rare long, rare_logs double, "
            "likely double, tail array<long>",
        ).withColumn("row", F.monotonically_increasing_id()),
        "scored",
    )
    # Words outside the table that every task has.
    tail = scored.select("row", F.explode("tail").alias("word")).join(counts, "word").groupBy("row").agg(
        F.count("*").alias("tail_known"), F.sum(F.log10(F.col("count") + 1)).alias("tail_logs")
    )
    nothing = F.lit(0.0)
    tail_logs = F.coalesce("tail_logs", nothing)
    base_total = float(np.log10(model.total + model.distinct + 1))
    rare_total = float(np.log10(model.rare_total + model.rare_distinct + 1))
    return scored.drop("tail").join(tail, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("tail_known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("logs") + tail_logs - F.col("n_tokens") * F.lit(base_total)).alias("base_score"),
        (F.col("likely") + F.col("rare_logs") + tail_logs - F.col("n_rare") * F.lit(rare_total)).alias("score"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document; one of seven folds of the ids is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out: Column = F.coalesce(fold(F.col("doc_id"), 7) == 2, F.lit(False))
    known = docs.where(~held_out)
    counts = stored(count_words(known), "word_counts")
    scored = score_documents(docs, train(known, counts), counts)
    return scored.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
