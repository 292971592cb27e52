"""Grouping spelling variants: frequent words and the rarer words one edit away from them.

Pairs one edit apart come from composing the vocabulary's acceptor with a transducer that makes one
edit, and with the acceptor again. The composition is cut into parts that tasks walk on
their own. If one edit turns a word of m letters into another, the two share either the first
half of the m letters or the last. So every word joins the words that start with its first half,
and those that end with its last half; a part that still holds too many words is halved again
in the same way. Each part starts its walk in the state behind the shared letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brooklet.llm.acceptors import Acceptor, one_edit_apart
from brooklet.llm.tables import read_table, stored

MIN_LETTERS, MIN_COUNT = 5, 3
# Whole runs: a shorter one matches nowhere, and a longer one from its start to its end.
LETTERS = re.compile("[a-zÀ-ÿ]{%d,}" % MIN_LETTERS)
# The words of longer texts are never all in memory.
LONG_TEXT = 1 << 22
# Every so many words, by a hash of document and word, one loses a letter.
DAMAGED = 97
PART_WORDS = 1_000
HELD_WORDS = 500_000
PART = ["letters", "head", "tail", "before", "after"]


def count_words(docs: DataFrame, damaged: int | None = None) -> DataFrame:
    """``(word, n)`` for every run of letters of at least MIN_LETTERS and MIN_COUNT occurrences.

    Letters are A to Z, taken as a to z, and the characters U+00C0 to U+00FF as they are. Null and
    empty texts have no words; repeated rows count each time. With ``damaged``, a word loses
    one letter in every document whose hash with the word is divisible by that number, which
    plants misspellings to measure the grouping by; a null doc_id counts as empty text there.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                # Only ASCII letters change case in bytes.
                text = (text or "").encode().lower().decode()
                found = Counter(LETTERS.findall(text) if len(text) < LONG_TEXT else (m.group() for m in LETTERS.finditer(text)))
                if damaged:
                    start = crc32(f"{key}:".encode())
                    for word in [w for w in found if crc32(w.encode(), start) % damaged == 0]:
                        place = crc32(word.encode(), start) % len(word)
                        if len(word) > MIN_LETTERS:
                            held[word[:place] + word[place + 1 :]] += found[word]
                        del found[word]
                held.update(found)
                if len(held) > HELD_WORDS:
                    yield _counts(held)
                    held.clear()
        yield _counts(held)

    texts = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text") if damaged else docs.select(F.lit(""), "text")
    counts = texts.mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _counts(held: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all pairs of ``words(word, n)`` that one edit sets apart, both ways round.

    An edit inserts, deletes or replaces one code point. Words must be distinct.
    """
    length = F.char_length("word")
    # A word meets those of its own length and one letter longer, and those one letter shorter.
    todo = words.where("word <> ''").select("word", "n", F.explode(F.array(length, length - 1)).alias("letters")).select(
        "*", F.lit(0).alias("head"), F.lit(0).alias("tail"), F.lit("").alias("before"), F.lit("").alias("after")
    )
    pairs = []
    while True:
        sizes = todo.groupBy(*PART).agg(F.count("*").alias("size"), F.min(length).alias("least")).where("size > 1 and least = letters")
        todo = stored(todo.join(sizes.drop("least"), PART), "word_parts")
        # With at most one letter left to differ, the alphabet bounds the part.
        large = (F.col("size") > PART_WORDS) & (F.col("letters") - F.col("head") - F.col("tail") > 1)
        parts = todo.where(~large).groupBy(*PART).agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("words"))
        pairs.append(parts.select("letters", "head", "tail", "words").mapInArrow(_pairs, "word string, near string, near_n long"))
        todo = todo.where(large).drop("size")
        if todo.isEmpty():
            return reduce(DataFrame.union, pairs).distinct()
        todo = _halved(todo)


def _halved(words: DataFrame) -> DataFrame:
    """Every word twice: with more shared letters at its head, and with more at its tail."""
    half = F.floor((F.col("letters") - F.col("head") - F.col("tail")) / 2).cast("int")
    rest = F.col("letters") - F.col("head") - F.col("tail") - half
    head = words.withColumn("head", F.col("head") + half)
    tail = words.withColumn("tail", F.col("tail") + rest)
    return (
        head.union(tail)
        .withColumn("before", F.expr("substring(word, 1, head)"))
        .withColumn("after", F.expr("substring(word, char_length(word) - tail + 1, tail)"))
    )


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple[str, str, int]] = []
        for letters, head, tail, words in zip(*(c.to_pylist() for c in batch.columns)):
            middles = {w["word"][head : len(w["word"]) - tail]: w for w in words}
            every = sorted(middles)
            short = [m for m in every if len(m) == letters - head - tail]
            for i, j in one_edit_apart(Acceptor(short), Acceptor(every)):
                one, other = middles[short[i]], middles[every[j]]
                rows += [(one["word"], other["word"], other["n"]), (other["word"], one["word"], one["n"])]
        columns = zip(*rows) if rows else ([], [], [])
        types = (pa.string(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["word", "near", "near_n"])


def group_spellings(words: DataFrame) -> DataFrame:
    """``words(word, n)`` with the usual form of each word and the root of its group.

    ``form`` is the word's most frequent near word if that is at least twice as frequent, else null;
    of equally frequent ones the first in code-point order. ``root`` is where following the forms ends,
    the word itself without a form. ``n_near`` counts near words. No words give no rows.
    """
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    usual = -F.col("best.col1") >= 2 * F.col("n")
    groups = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.col1")).alias("form_n"),
    )
    groups = stored(groups.withColumn("root", F.coalesce("form", "word")), "spellings")
    # Each step doubles how far the root lies ahead. Counts double along the forms, so few are needed.
    while True:
        ahead = groups.where("root <> word").select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = groups.join(ahead, "root", "left")
        if moved.where("further is not null").isEmpty():
            return groups
        groups = stored(moved.withColumn("root", F.coalesce("further", "root")).select(groups.columns), "spellings")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling groups of the words in all documents, with planted misspellings."""
    words = stored(count_words(read_table(spark, folder, "documents"), DAMAGED), "words")
    return group_spellings(words).select("word", "form", "root", "n", "n_near", "form_n")
