"""Quality rules whose thresholds follow each language and source.

Shares such as repeated lines or symbols per character differ between languages and sources,
so fixed limits would drop good text of one and keep junk of another. Each group's quartiles
come from mergeable quantile sketches; a document fails when a share lies far above the
upper quartile of its own language and source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brooklet.llm.tables import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# How many distances between the lower and upper quartile a share may lie above the upper
# one, and the least distance that counts, since many groups have shares of mostly zero.
REACH = 6.0
LEAST_SPREAD = {"symbols": 0.01, "repeated_lines": 0.05, "repeated_words": 0.05, "word_length": 0.25}


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules use.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (signs such as # or |);
    ``n_lines`` (lines with a word); ``n_dup_lines`` (those equal to an earlier one);
    ``n_repeat_words`` (words in runs of three that occur twice or more in the text). Null
    counts as an empty text, which has zero of each. All work stays within a row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.withColumn("__words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    counted = words.withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.length(F.array_join("__words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "__lines": lines,
        }
    )
    run = F.transform(
        F.slice("__words", F.lit(1), F.greatest(F.size("__words") - 2, F.lit(0))),
        lambda word, k: F.struct(
            F.xxhash64(word, F.get("__words", k + 1), F.get("__words", k + 2)).alias("hash"), k.alias("place")
        ),
    )
    ordered = counted.withColumn("__runs", F.sort_array(run)).withColumns(
        {
            "n_lines": F.size("__lines").cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        }
    )
    repeated = F.filter(
        "__runs",
        lambda run, k: (run["hash"] == F.get("__runs", k + 1)["hash"])
        | ((k > 0) & (run["hash"] == F.get("__runs", k - 1)["hash"])),
    )
    placed = ordered.withColumn("__places", F.sort_array(F.transform(repeated, lambda run: run["place"])))
    covered = F.transform(
        "__places",
        lambda place, k: F.least(F.lit(3), F.coalesce(F.get("__places", k + 1) - place, F.lit(3))),
    )
    return placed.withColumn(
        "n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)
    ).drop("__words", "__lines", "__runs", "__places")


def _shares() -> dict[str, Column]:
    def per(count: str, whole: str) -> Column:
        return F.coalesce(F.col(count) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))

    return {
        "symbols": per("n_symbols", "word_chars"),
        "repeated_lines": per("n_dup_lines", "n_lines"),
        "repeated_words": per("n_repeat_words", "n_words"),
        "word_length": per("word_chars", "n_words"),
    }


def apply_rules(docs: DataFrame, *, reach: float = REACH) -> DataFrame:
    """``doc_id`` and the measures of every row, with ``base_failed`` and ``kept``.

    base_failed: fewer than 50 words, or over half of them in repeated runs. kept: not
    base_failed, and no share further above its group's upper quartile than ``reach`` times
    the distance between the quartiles. Groups are (lang, source) with null as a value of
    its own, over all rows that pass the base rules; repeated rows count each time.
    """
    measured = stored(
        text_measures(docs.select("doc_id", "lang", "source", "text")).drop("text").withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS)
            | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT),
        ),
        "measures",
    )
    shares = _shares()
    sketches = measured.where("not base_failed").groupBy("lang", "source").agg(
        *[F.kll_sketch_agg_double(share).alias(name) for name, share in shares.items()]
    )
    limits = []
    for name in shares:
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        limits.append((high + reach * F.greatest(high - low, F.lit(LEAST_SPREAD[name]))).alias(f"max_{name}"))
    limits = stored(sketches.select(F.col("lang").alias("l"), F.col("source").alias("s"), *limits), "limits")
    within = F.lit(True)
    for name, share in shares.items():
        within &= share <= F.col(f"max_{name}")
    return (
        measured.join(
            limits, measured["lang"].eqNullSafe(limits["l"]) & measured["source"].eqNullSafe(limits["s"]), "left"
        )
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True)))
        .drop("l", "s")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return apply_rules(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
