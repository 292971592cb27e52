"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brooklet.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; component is the smallest node.

    Alternates two steps that re-link neighbours to the smallest node they know, until
    every component is a star around its smallest node. Each step is an aggregation and a
    join, so a node of very high degree is reduced before the shuffle. Edges from a node
    to itself and nulls are ignored; no edges give an empty result.
    """
    links = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    links = stored(links, "links")
    while not _is_stars(links):
        links = stored(_to_smaller(_to_larger(links)), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _is_stars(links: DataFrame) -> bool:
    """Whether every node has one link to a smaller node, and that one has none."""
    ends = links.select("a", F.lit(1).alias("up"), F.lit(0).alias("root")).union(
        links.select("b", F.lit(0), F.lit(1))
    )
    both = ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("root").alias("root"))
    return both.where(F.col("up") + F.col("root") > 1).isEmpty()


def _to_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    around = links.union(links.select("b", "a"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return (
        around.where("b > a").join(least, "a")
        .select(F.col("b").alias("a"), F.col("root").alias("b"))
        .distinct()
    )


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.where("a <> b").union(least.select("a", "root")).distinct()
