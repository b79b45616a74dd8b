"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (one node of the component) for edges ``a``, ``b`` of any sortable type.

    In each turn every node joins the neighbour that a fresh hash ranks first,
    and the graph shrinks to the nodes that were joined.  Chains of any length
    therefore end after a number of turns that grows with the logarithm of the graph.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct().checkpoint()
    labels = links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    turn = 0
    while not links.isEmpty():
        turn += 1
        first = F.least(F.first(_ranked("a", turn)), F.min(_ranked("b", turn)))
        joined = links.groupBy("a").agg(first.getField("node").alias("to"))
        labels = (labels.join(joined.withColumnRenamed("a", "component"), "component", "left")
                  .select("node", F.coalesce("to", "component").alias("component")).checkpoint())
        links = (links.join(joined.withColumnRenamed("to", "to_a"), "a")
                 .join(joined.select(F.col("a").alias("b"), F.col("to").alias("to_b")), "b")
                 .where("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
                 .distinct().checkpoint())
    return labels


def _ranked(node: str, turn: int) -> Column:
    return F.struct(F.xxhash64(F.lit(turn), F.col(node)).alias("rank"), F.col(node).alias("node"))
