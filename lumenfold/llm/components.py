"""Connected components of a graph given as an edge table.

Alternating star operations: every round links each node's neighbours to the
smallest node it knows of. The number of rounds grows with the logarithm of
the longest chain, and each round is a grouped minimum and a join, so no
component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenfold.sources import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    linked = edges.select(F.col("high").alias("other"), F.col("low").alias("node")).join(least, "node")
    return linked.select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    linked = edges.join(least, "high")
    return (linked.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .filter("high <> low").unionByName(least.select("high", F.col("least").alias("low"))).distinct())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row ``node``, ``component`` per node that has an edge to another node.

    ``component`` is the smallest node that can be reached. Edges with a null
    end and loops are ignored; repeated edges do no harm.
    """
    edges = cut_lineage(
        edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low"))).distinct(), "edges")
    before = None
    while True:
        edges = cut_lineage(_small_star(_large_star(edges)), "edges")
        # unchanged sums over all edges: every node hangs on its component's smallest node
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = now
