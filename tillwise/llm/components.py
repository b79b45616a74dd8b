"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.storage import WorkFolder


def connected_components(edges: DataFrame, work: WorkFolder, name: str) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest node reachable) for edges ``a``, ``b``.

    Alternates large-star and small-star steps: each links a node's neighbours
    to the smallest of them, so hubs are handled by partial minima and the
    edge count never grows.  Stops when a full turn leaves the edges unchanged.
    """
    current = work.save(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a <> b").distinct(), f"{name}-0")
    seen, turn = None, 0
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, turn = state, turn + 1
        following = work.save(_small_star(_large_star(current)), f"{name}-{turn}")
        work.drop(f"{name}-{turn - 1}")
        current = following
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(current.select(F.col("b"), F.col("b")).distinct()))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    lower = edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return lower.union(smallest).distinct()
