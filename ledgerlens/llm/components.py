"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (a, b): columns node and component, its smallest node.

    Alternates two steps until nothing changes: every larger neighbour of a node is tied to the smallest
    neighbour, then the same among its smaller neighbours. Each step groups and joins on the node, so rows
    never exceed the links, and a node with very many links is split like any skewed join key. The number
    of rounds grows with the logarithm of the longest chain.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        wide = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = wide.groupBy("a").agg(F.min("b").alias("m"))
        edges = materialize(wide.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a > b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.sum(F.xxhash64("a", "b") % 1000003)).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
