"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veredas.llm.common import materialised


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Links every node's neighbours, and the node, to the smallest among them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = edges.join(smallest, "a")
    return joined.select("least", F.col("b").alias("node")).union(smallest.select("least", F.col("a").alias("node")))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for every node that a link
    between two different nodes names.

    Alternates between linking all neighbours of a node and linking only its smaller neighbours
    to the smallest of them, until every link leads straight to the smallest node. The number of
    rounds grows with the logarithm of the longest chain. Links with a null are left out."""
    edges = materialised(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours go to the smallest neighbour ...
        larger = _towards_smallest(both).where("least < node").select(F.col("node").alias("a"), F.col("least").alias("b"))
        # ... and then smaller neighbours do.
        stars = _towards_smallest(larger.distinct()).where("least < node")
        edges = materialised(stars.select(F.col("node").alias("a"), F.col("least").alias("b")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
