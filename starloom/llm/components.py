"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import store


def _lowest(pairs: DataFrame) -> DataFrame:
    """The lowest neighbour of each node, from both directions or one, as the caller gives them."""
    return pairs.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for all nodes of edges (a, b); a component is named by its lowest node.

    Alternates two steps until nothing changes: every node hands its higher
    neighbours, then its lower ones, to the lowest node it knows. The number of
    rounds grows with the logarithm of the longest path. Each round is stored in the
    checkpoint folder, and only its checksum comes back. Nodes without edges and
    edges with a null end do not appear.
    """
    higher, lower = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = store(edges.where("a is not null and b is not null and a != b").select(higher, lower).distinct(), "edges")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lows = _lowest(both).select("a", F.least("a", "low").alias("low"))
        links = both.where("b > a").join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = links.where("a != b").distinct()
        lows = _lowest(links)
        moved = links.join(lows, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = store(moved.unionByName(lows.withColumnRenamed("low", "b")).distinct(), "edges")
        sums = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if sums == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = sums
