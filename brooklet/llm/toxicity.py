"""Toxicity of documents by multiple-instance learning.

Only whole documents are labelled, yet one sentence can make a document toxic. A linear model
scores every sentence from its words; the document's score is the noisy-or of its sentences,
the chance that at least one is toxic. Trained on document labels, the model so learns which
sentences are at fault, and can point them out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brooklet.llm.tables import read_table
from brooklet.llm.words import hashes_at, text_slices, word_bounds

THRESHOLD = 0.3
# At most this many documents of either label are used for training.
SAMPLE_PER_LABEL = 2_500
FEATURES = 1 << 18
PREFIXES = (3, 5)
# Features in fewer training texts tell texts apart but not toxic from clean ones.
MIN_TEXTS = 5
# Sentences less likely than this (as a logit) count as clean: however many a long text has,
# they do not add up to a toxic one.
HARMLESS = -3.0
_CODES = np.arange(256)
_NO_WORD = (_CODES < 128) & ~np.isin(_CODES, [ord(c) for c in "0123456789'"]) & ~(
    ((_CODES | 32) >= 97) & ((_CODES | 32) <= 122)
)
_STOP = np.isin(_CODES, [ord(c) for c in ".!?\n"])


def sentence_features(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of each word: the word and its first letters, which inflected forms share.

    Returns the features (one row per word), the sentence of each word, the text of each
    sentence, and the byte position where each sentence's first word starts.
    """
    starts, ends = word_bounds(data, offsets, _NO_WORD)
    columns = [hashes_at(data, starts, ends)] + [
        hashes_at(data, starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in PREFIXES
    ]
    features = np.stack(columns, axis=1) & np.uint64(FEATURES - 1)
    text = np.searchsorted(offsets, starts, "right") - 1
    stops = np.cumsum(_STOP[data])[starts] if len(starts) else starts
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (stops[1:] != stops[:-1])
    return features.astype(np.int64), np.cumsum(new) - 1, text[new], starts[new]


class SentenceModel:
    """Weights of the hashed features, and the score of a sentence without known ones."""

    def __init__(self) -> None:
        self.weights = np.zeros(FEATURES, dtype=np.float32)
        self.bias = -7.0

    def sentence_logits(self, features: np.ndarray, sentence: np.ndarray, count: int) -> np.ndarray:
        return np.bincount(sentence, self.weights[features].sum(axis=1), count) + self.bias

    def text_scores(
        self, features: np.ndarray, sentence: np.ndarray, text: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The chance that a text has a toxic sentence, and the logits of the sentences.

        Texts with harmless sentences alone have the chance of their worst one.
        """
        logits = self.sentence_logits(features, sentence, len(text))
        doubts = np.logaddexp(0, logits)
        worst = np.zeros(count)
        np.maximum.at(worst, text, doubts)
        return 1 - np.exp(-np.maximum(worst, np.bincount(text, doubts * (logits >= HARMLESS), count))), logits

    def fit(self, texts: pa.Array, labels: np.ndarray, epochs: int = 6, rate: float = 0.5) -> None:
        """Stochastic descent on the documents' log loss, with a step size per feature."""
        seen = np.full(FEATURES, 1e-2, dtype=np.float32)
        done, texts_with = [0], np.zeros(FEATURES)
        batches = []
        for data, offsets in text_slices(texts):
            size = len(offsets) - 1
            found = sentence_features(data, offsets)
            batches.append((found, labels[done[-1] : done[-1] + size]))
            done.append(done[-1] + size)
            pairs = found[2][found[1]][:, None] * FEATURES + found[0]
            texts_with += np.bincount(np.unique(pairs) % FEATURES, minlength=FEATURES)
        frequent = texts_with >= MIN_TEXTS
        for _ in range(epochs):
            for (features, sentence, text, _), label in batches:
                logits = self.sentence_logits(features, sentence, len(text))
                clean = np.exp(-np.bincount(text, np.logaddexp(0, logits), len(label)))
                # The loss grows with a sentence's chance in clean texts, and falls with it in
                # toxic ones, the more the less the text is explained yet.
                pull = np.where(label > 0, -clean / np.maximum(1 - clean, 1e-6), 1.0)
                slope = pull[text] * np.exp(-np.logaddexp(0, -logits))
                total = np.bincount(
                    features.ravel(), np.repeat(slope[sentence], features.shape[1]), FEATURES
                ).clip(-20, 20) * frequent
                seen += total * total
                self.weights -= (rate * total / np.sqrt(seen)).astype(np.float32)


def _scores(
    model: SentenceModel, threshold: float
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for data, offsets in text_slices(batch.column(1)):
                size = len(offsets) - 1
                features, sentence, text, starts = sentence_features(data, offsets)
                scores, logits = model.text_scores(features, sentence, text, size)
                found: list[list[str]] = [[] for _ in range(size)]
                for k in np.flatnonzero(logits >= np.log(threshold / (1 - threshold))):
                    last = k + 1 == len(text) or text[k + 1] != text[k]
                    end = offsets[text[k] + 1] if last else starts[k + 1]
                    found[text[k]].append(data[starts[k] : end].tobytes().decode().rstrip())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, size), pa.array(scores, pa.float64()),
                     pa.array(found, pa.list_(pa.string()))],
                    ["doc_id", "score", "toxic_sentences"],
                )
                done += size

    return run


def train(docs: DataFrame, labels: DataFrame, *, sample_per_label: int = SAMPLE_PER_LABEL) -> SentenceModel:
    """Fit the model to ``labels(doc_id, toxic)``.

    Uses up to ``sample_per_label`` documents of either label, chosen by a hash of their id.
    Rows with a null id or label are ignored; an id labelled both ways counts as toxic. With
    no label, or only one kind, the model finds nothing toxic.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 0").orderBy(order, "doc_id").limit(sample_per_label).union(
        known.where("toxic = 1").orderBy(order, "doc_id").limit(sample_per_label)
    )
    # The sample's size is fixed, so it can be broadcast and its texts fit the driver.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "toxic", "text"
    ).toArrow().sort_by("doc_id")
    model = SentenceModel()
    toxic = rows["toxic"].to_numpy()
    if len(set(toxic.tolist())) == 2:
        mixed = np.random.default_rng(0).permutation(len(toxic))
        texts = rows["text"].take(pa.array(mixed)).combine_chunks()
        model.fit(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts, toxic[mixed])
    return model


def score_documents(docs: DataFrame, model: SentenceModel, *, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``toxic_sentences`` of every row of ``docs(doc_id, text)``.

    toxic_sentences holds those whose own score reaches ``threshold``. Texts that are null,
    empty or without words score 0. Repeated rows are scored alike; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scores(model, threshold), f"doc_id {kind}, score double, toxic_sentences array<string>"
    )


def without_toxic(docs: DataFrame, model: SentenceModel, *, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for data, offsets in text_slices(batch.column(place)):
                features, sentence, text, _ = sentence_features(data, offsets)
                scores.append(model.text_scores(features, sentence, text, len(offsets) - 1)[0])
            yield batch.filter(pa.array(np.concatenate(scores) < threshold))

    return docs.mapInArrow(run, docs.schema)


def fold(doc_id: Column, folds: int) -> Column:
    return F.crc32(doc_id.cast("string")) % folds


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one of four folds of the ids is held out from training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train(docs, labels.where(fold(F.col("doc_id"), 4) != 2))
    return score_documents(docs, model).select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "toxic_sentences",
    )
