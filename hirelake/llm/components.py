"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable id (``root``) of every ``node`` of ``links(a, b)``.

    Union-find in rounds of joins: every node hands its neighbours the smallest
    id it knows, first to the larger ones, then to the smaller ones, until each
    component is a star around its smallest node. The number of rounds grows
    with the logarithm of a component's width. Each round is written to the
    shared checkpoint folder, so lineage stays short. Loops and repeated links
    do no harm; an empty table gives an empty table.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges, "links")
    state = _state(edges)
    while True:
        edges = materialize(_to_smaller(_to_larger(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _to_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", "least")).distinct()
