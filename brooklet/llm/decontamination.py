"""Finding benchmark passages in training documents with a positional inverted index.

The index holds, for terms of the benchmark, where they stand in the training documents. A
phrase is looked up from its rarest terms: their position lists, each moved back by the
term's offset in the phrase, must share a start. Each posting also carries the words around
it, which settles the remaining, frequent terms without reading their long lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brooklet.llm.tables import read_table, stored

PHRASE_WORDS = 10
RAREST = 2
# Test terms are joined to the training words by broadcast up to this many terms of at most
# TERM_CHARS characters on average; beyond it Spark chooses the join.
BROADCAST_TERMS = 200_000
TERM_CHARS = 40
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A to Z as a to z."""
    # lower() also changes other alphabets' capitals; texts that hold any take a slower way.
    others = text.rlike(r"[^\x00-\x7F&&[\p{Lu}\p{Lt}\p{N}\p{S}]]")
    folded = F.when(others, F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))
    return F.filter(F.split(F.coalesce(folded, F.lit("")), SEPARATORS), lambda word: word != "")


def phrases_of(items: DataFrame, words: int = PHRASE_WORDS) -> DataFrame:
    """``(item_id, phrase)``: every run of ``words`` words, or all words of a shorter item."""
    split = items.select("item_id", folded_words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - words + 1, F.lit(1)))
    return split.select(
        "item_id", F.explode(F.transform(starts, lambda k: F.slice("w", k, words))).alias("phrase")
    ).distinct()


def _for_terms(terms: DataFrame) -> DataFrame:
    """Broadcast the terms when their number and length allow it."""
    size = terms.agg(F.count("*"), F.coalesce(F.sum(F.length("term")), F.lit(0))).first()
    small = size[0] <= BROADCAST_TERMS and size[1] <= BROADCAST_TERMS * TERM_CHARS
    return F.broadcast(terms) if small else terms


def rarest_terms(words: DataFrame, phrases: DataFrame, rarest: int = RAREST) -> DataFrame:
    """``(phrase_id, phrase, rank, term, offset)`` of each phrase's rarest terms in ``words``.

    A phrase with a term that no document holds is left out: it occurs nowhere.
    """
    terms = stored(phrases.select(F.explode("phrase").alias("term")).distinct(), "terms")
    counts = (
        words.select(F.explode_outer("words").alias("term"))
        .join(_for_terms(terms), "term")
        .groupBy("term")
        .count()
    )
    placed = phrases.select("phrase_id", "phrase", F.posexplode("phrase").alias("offset", "term")).join(
        stored(counts, "term_counts"), "term", "left"
    )
    phrase = Window.partitionBy("phrase_id")
    return (
        placed.withColumn("known", F.min(F.col("count").isNotNull()).over(phrase))
        .where("known")
        .withColumn("rank", F.row_number().over(phrase.orderBy("count", "offset")))
        .where(F.col("rank") <= rarest)
        .select("phrase_id", "phrase", "rank", "term", "offset")
    )


def tokenized(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_id, words)`` of each row; text_id tells apart texts of a repeated doc_id."""
    return docs.select(
        "doc_id", F.xxhash64("text").alias("text_id"), folded_words(F.col("text")).alias("words")
    )


def positional_index(words: DataFrame, terms: DataFrame, around: int = PHRASE_WORDS) -> DataFrame:
    """``(term, doc_id, text_id, position, first, context)``: the postings of ``terms``.

    ``context`` is the words from position ``first`` on, up to ``around`` - 1 on either side
    of the term. ``words`` is what tokenized() gives; repeated rows repeat their postings.
    """
    first = F.greatest(F.col("position") - around + 1, F.lit(0))
    return (
        words.select("doc_id", "text_id", "words", F.posexplode_outer("words").alias("position", "term"))
        .join(_for_terms(terms), "term")
        .select(
            "term", "doc_id", "text_id", "position", first.alias("first"),
            F.slice("words", first + 1, F.col("position") - first + around).alias("context"),
        )
    )


def phrase_matches(index: DataFrame, rare: DataFrame) -> DataFrame:
    """``(doc_id, text_id, phrase_id, start, length)`` of every exact occurrence."""
    starts = index.join(rare, "term").withColumn("start", F.col("position") - F.col("offset"))
    key = ["doc_id", "text_id", "phrase_id", "start"]
    here = F.slice("context", F.col("start") - F.col("first") + 1, F.size("phrase"))
    exact = starts.where((F.col("rank") == 1) & (F.col("start") >= F.col("first")))
    exact = exact.where(here == F.col("phrase"))
    # The second rarest term's list, moved by its own offset, has to meet the first one's.
    second = starts.where("rank = 2").select(*[F.col(c).alias(f"{c}_2") for c in key])
    both = exact.join(
        second,
        F.col("doc_id").eqNullSafe(F.col("doc_id_2"))
        & (F.col("text_id") == F.col("text_id_2"))
        & (F.col("phrase_id") == F.col("phrase_id_2"))
        & (F.col("start") == F.col("start_2")),
        "left_semi",
    )
    return both.union(exact.where(F.size("phrase") == 1)).select(*key, F.size("phrase").alias("length"))


def proximity_matches(index: DataFrame, rare: DataFrame, slop: int) -> DataFrame:
    """``(doc_id, text_id, phrase_id, position)`` where all words of a phrase stand near.

    Near: among the words around its rarest term, in any order, at most ``slop`` positions
    further away than the phrase is long. The index must hold as many words around.
    """
    found = index.join(rare.where("rank = 1"), "term")
    reach = F.size("phrase") + slop
    low = F.greatest(F.col("position") - F.col("first") - reach + 2, F.lit(1))
    near = F.slice("context", low, F.col("position") - F.col("first") + reach - low + 1)
    return found.where(F.size(F.array_except("phrase", near)) == 0).select(
        "doc_id", "text_id", "phrase_id", "position"
    )


def find_leaks(docs: DataFrame, items: DataFrame, *, words: int = PHRASE_WORDS) -> DataFrame:
    """The benchmark passages in each row of ``docs(doc_id, text)``.

    A passage is ``words`` consecutive words of one of ``items(item_id, text)``, or a whole
    shorter item. Returns per row: ``doc_id``, ``text_id``, ``n_words``, ``n_hit`` (words inside a
    passage) and ``items`` (ids of the items found, sorted as text). Null and empty texts have
    no words, and items without words match nothing. Repeated rows each get their result.
    """
    phrases = phrases_of(items.select("item_id", "text"), words)
    phrases = stored(phrases.withColumn("phrase_id", F.xxhash64("phrase")), "phrases")
    distinct = phrases.select("phrase_id", "phrase").distinct()
    texts = stored(tokenized(docs).withColumn("n_words", F.size("words").cast("long")), "words")
    rare = stored(rarest_terms(texts, distinct), "rare_terms")
    index = stored(positional_index(texts, rare.select("term").distinct(), words), "postings")
    matches = stored(phrase_matches(index, rare), "matches")
    spans = matches.groupBy("doc_id", "text_id").agg(
        F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("stop")))).alias("spans")
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("reached")),
        lambda done, span: F.struct(
            (done.n + F.greatest(span.stop - F.greatest(span.start, done.reached), F.lit(0))).alias("n"),
            F.greatest(span.stop, done.reached).alias("reached"),
        ),
    )
    found = (
        matches.join(phrases.select("phrase_id", "item_id"), "phrase_id")
        .groupBy("doc_id", "text_id")
        .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    hits = spans.select(F.col("doc_id").alias("d"), F.col("text_id").alias("t"), covered["n"].cast("long").alias("n_hit")).join(
        found, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_id") == F.col("t"))
    )
    rows = texts.select("doc_id", "text_id", "n_words")
    hits = stored(hits.select("d", "t", "n_hit", "items"), "hits")
    return rows.join(
        hits, rows["doc_id"].eqNullSafe(hits["d"]) & (rows["text_id"] == hits["t"]), "left"
    ).select(
        "doc_id", "text_id", "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it is benchmark text and from which items."""
    found = find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
