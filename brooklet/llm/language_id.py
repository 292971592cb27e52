"""Language of documents by compression.

A compressor primed with text of a language needs the fewest bytes for more text of that
language. Each language gets a zstandard raw-content dictionary of sample passages; a text
is encoded with all of them, and the smallest result names its language. Long texts are encoded
in blocks that each start from the dictionary, or they would soon serve as their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brooklet.llm.tables import read_table
from brooklet.llm.toxicity import fold

UNKNOWN = "und"
# Passages per language and their length in characters: dictionaries of about 100 KB.
PASSAGES = 200
PASSAGE_CHARS = 500
# Words share short syllables, so matches of four bytes have to count.
SETTINGS = {"strategy": 3, "min_match": 4, "window_log": 18, "hash_log": 16, "chain_log": 16, "search_log": 3}
# Bytes of text encoded at a time.
BLOCK = 1 << 16
# A result is called narrow when the second smallest is less than this share larger.
MIN_MARGIN = 0.01


def learn_dictionaries(
    docs: DataFrame, *, passages: int = PASSAGES, chars: int = PASSAGE_CHARS
) -> dict[str, bytes]:
    """A dictionary per language of ``docs(doc_id, text, lang)``, the most frequent one first.

    ``passages`` texts of each language, chosen by a hash of their id, give ``chars``
    characters from their middle. Rows without language or text are not used.
    """
    known = docs.where("lang is not null and length(text) > 0")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("lang", "doc_id").withColumn("n", F.row_number().over(order)).where(F.col("n") <= passages)
    middle = F.greatest((F.length("text") - chars) / 2, F.lit(0)).cast("int") + 1
    rows = (
        known.join(F.broadcast(chosen.select("lang", "doc_id")), ["lang", "doc_id"])
        .select("lang", "doc_id", F.col("text").substr(middle, F.lit(chars)).alias("passage"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_set("passage")).alias("passages"))
        .join(known.groupBy("lang").count(), "lang")
        .collect()
    )
    rows.sort(key=lambda row: (-row["count"], row["lang"]))
    return {row["lang"]: "\n".join(row["passages"]).lower().encode() for row in rows}


def _predict(
    dictionaries: dict[str, bytes], min_margin: float
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, coders = list(dictionaries), []
        settings = zstandard.ZstdCompressionParameters(write_content_size=0, **SETTINGS)
        for content in dictionaries.values():
            primed = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            primed.precompute_compress(compression_params=settings)
            coders.append(zstandard.ZstdCompressor(dict_data=primed, compression_params=settings))
        for batch in batches:
            found, scores, narrow = [], [], []
            for text in batch.column(1):
                text = text.as_py()
                if not text or not coders or not any(map(str.isalpha, text)):
                    found.append(UNKNOWN), scores.append(0.0), narrow.append(True)
                    continue
                raw = text.lower().encode()
                blocks = [raw[at : at + BLOCK] for at in range(0, len(raw), BLOCK)]
                sizes = np.array([sum(len(coder.compress(x)) for x in blocks) for coder in coders], dtype=float)
                best = int(sizes.argmin())
                others = np.delete(sizes, best)
                found.append(names[best])
                # Two bytes more make a language half as likely.
                scores.append(float(1 / np.exp2((sizes[best] - sizes) / 2).sum()))
                narrow.append(bool(len(others) and others.min() < sizes[best] * (1 + min_margin)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(narrow, pa.bool_())],
                ["doc_id", "lang_pred", "score", "narrow"],
            )

    return run


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], *, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``narrow`` of every row of ``docs(doc_id, text)``.

    Whole texts are encoded. ``narrow`` marks results to reject because another language came
    close; the nearest language is given all the same. Texts that are null or hold no letter,
    and all texts when there are no dictionaries, are ``und`` with score 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _predict(dictionaries, min_margin), f"doc_id {kind}, lang_pred string, score double, narrow boolean"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one of five folds of the ids is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    dictionaries = learn_dictionaries(docs.where(~held_out))
    return identify_languages(docs, dictionaries).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "narrow"
    )
