"""Connected components of a graph given as edges.

Alternating large-star and small-star steps: every node links its larger neighbours, then itself
and its smaller neighbours, to the smallest one.  Edges are never gathered; the number of steps
grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.storage import Workspace


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    linked = edges.join(least, "a")
    return linked.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``edges`` has two columns of numbers; the result has ``node`` and ``component`` (the smallest
    node reachable) for every node that has an edge to another one."""
    work = Workspace(edges.sparkSession)
    a, b = edges.columns
    current = work.keep(edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        step = work.keep(_small_star(_large_star(current)))
        work.drop(current)
        current, before = step, state
        state = step.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select("b", "b").distinct())
