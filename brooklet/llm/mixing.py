"""Mixing sources to target weights by capped water-filling.

The wanted number of words is shared out by weight. A source that would be repeated more
than ``max_epochs`` times stops there, and what it leaves over goes to the others by weight,
until no share is above its cap. Each document is then taken a whole number of times: the
whole epochs of its source, and once more if it comes early in a seeded order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brooklet.llm.tables import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
# Steps of the seeded order in which a source's sizes are summed first; only the documents
# of one step are then put in order one by one.
STEPS = 65_536


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sources: DataFrame, total: Column, max_epochs: float) -> DataFrame:
    """``sources(source, source_size, weight)`` with the words to take from each, ``target``.

    In ascending order of cap per weight, the sources that reach their cap come first. The
    common level of words per weight is the highest one found when all before are capped.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (total - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    return (
        sources.withColumn("__level", level)
        .withColumn("__level", F.max("__level").over(everything))
        .withColumn("target", F.least(cap, F.col("weight") * F.col("__level")))
        .drop("__level")
    )


def plan_mix(
    docs: DataFrame,
    *,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """What to take of each source and of each row of ``docs(doc_id, text, source)``.

    Sizes count words. The sources in code point order, null last, weigh ``weights`` in turn;
    together they give ``share`` times the size of all documents, as far as ``max_epochs``
    allows. Returns two tables: per source ``source_size``, ``target``, whole ``epochs`` and
    the ``last`` place in the seeded order that is taken once more; and per row ``doc_id``,
    ``source``, ``size``, ``source_size``, ``target`` and ``repetitions``.

    The choice depends on the seed, doc_id and text only, so runs agree and repeated rows
    share their fate. Empty and null texts have size 0.
    """
    sized = stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _place(seed).alias("place")),
        "sizes",
    )
    step = F.floor(F.col("place") / F.lit(2.0**64 / STEPS)).alias("step")
    steps = stored(sized.groupBy("source", step).agg(F.sum("size").alias("size")), "steps")
    sources = steps.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (number - 1) % F.lit(len(weights)) + 1
    )
    everything = Window.partitionBy()
    plan = share_out(
        sources.withColumn("weight", weight).withColumn("__total", F.sum("source_size").over(everything) * share),
        F.col("__total"),
        max_epochs,
    ).select("source", "source_size", "target")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stored(
        plan.withColumn("epochs", epochs.cast("int")).withColumn(
            "rest", F.col("target") - F.col("epochs") * F.col("source_size")
        ),
        "plan",
    )
    plan = plan.join(_last_places(sized, steps, step, plan), plan["source"].eqNullSafe(F.col("__source")), "left")
    plan = stored(plan.drop("__source", "rest"), "plan")
    rows = _with_plan(sized, plan, F.col("place")).select(
        "doc_id", "source", "size",
        F.col("__source_size").alias("source_size"), F.col("__target").alias("target"),
        F.col("__repetitions").alias("repetitions"),
    )
    return plan, rows


def _place(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def _with_plan(rows: DataFrame, plan: DataFrame, place: Column) -> DataFrame:
    """``rows`` with their source's plan and ``__repetitions``; new names start with __."""
    plan = plan.select(*[F.col(c).alias(f"__{c}") for c in plan.columns])
    again = F.coalesce(place <= F.col("__last"), F.lit(False)).cast("int")
    return rows.join(plan, rows["source"].eqNullSafe(plan["__source"])).withColumn(
        "__repetitions", F.col("__epochs") + again
    )


def mix_sources(docs: DataFrame, *, seed: int = 0, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as plan_mix() takes it, same columns."""
    plan, _ = plan_mix(docs, seed=seed, **options)
    taken = _with_plan(docs, plan, _place(seed)).where("__repetitions > 0")
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__repetitions")))).select(
        *[docs[c] for c in docs.columns]
    )


def _last_places(sized: DataFrame, steps: DataFrame, step: Column, plan: DataFrame) -> DataFrame:
    """Per source, the last place in the seeded order that is taken once more.

    The place is where the running size comes nearest to what whole epochs leave over.
    """
    rest = plan.where("rest > 0").select(F.col("source").alias("__source"), "rest")
    in_order = Window.partitionBy("__source").orderBy("step")
    before = F.sum("size").over(in_order) - F.col("size")
    border = (
        steps.join(rest, steps["source"].eqNullSafe(rest["__source"]))
        .withColumn("before", before)
        .where("before < rest and before + size >= rest")
        .select("__source", F.col("step").alias("__step"), "before", "rest")
    )
    one_by_one = Window.partitionBy("__source").orderBy("place").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    near = (
        sized.withColumn("step", step)
        .join(border, F.col("source").eqNullSafe(F.col("__source")) & (F.col("step") == F.col("__step")))
        .withColumn("reached", F.col("before") + F.sum("size").over(one_by_one))
    )
    least_place = F.floor(F.col("__step") * F.lit(2.0**64 / STEPS)).cast("long") - 1
    return near.groupBy("__source").agg(
        F.min_by(
            F.struct(F.when(F.abs(F.col("reached") - F.col("rest")) <= F.abs(F.col("before") - F.col("rest")), F.col("place")).otherwise(least_place).alias("last")),
            F.struct(F.abs(F.col("reached") - F.col("rest")), "place"),
        ).alias("found")
    ).select("__source", F.col("found.last").alias("last"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    _, rows = plan_mix(read_table(spark, folder, "documents"))
    return rows.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repetitions")).alias("taken")
    )
