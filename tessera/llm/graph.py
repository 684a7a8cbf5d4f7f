"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import store


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _point_larger_to_least(edges: DataFrame) -> DataFrame:
    """Every node passes its least neighbour on to its larger neighbours."""
    around = _both_ways(edges)
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _point_smaller_to_least(edges: DataFrame) -> DataFrame:
    """Every node links its smaller neighbours, and itself, to the least of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node but the smallest.

    ``edges`` has the node pairs as two columns ``a`` and ``b``; loops and nulls are ignored.
    The links stay in Spark throughout: each round writes its own, and the rounds end
    when none changes, after about the logarithm of the longest path.
    """
    current = store(edges.where("a <> b").select("a", "b").distinct(), "links")
    seen = None
    while True:
        state = current.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")).first()
        if state == seen or state["n"] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        current = store(_point_smaller_to_least(_point_larger_to_least(current)), "links")
