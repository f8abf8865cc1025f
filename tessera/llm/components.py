"""Connected components of an undirected graph that lives in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import stored


def _state(edges: DataFrame) -> tuple:
    """Row count and hash sum: equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _towards_minimum(edges: DataFrame) -> DataFrame:
    """One round of star contraction: edges (a > b) with the same components."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    # Every larger neighbour is linked to the smallest one ...
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    # ... then every node and its smaller neighbours to the smallest of those.
    small = large.groupBy("a").agg(F.min("b").alias("m"))
    return (large.join(small, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(small.select("a", F.col("m").alias("b"))).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (columns a and b, long) with their component.

    Returns node and component, the smallest node that can be reached.  Only
    nodes with an edge to another node appear.  The number of rounds grows with
    the logarithm of the size; each round is written to the shared folder.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "edges")
    seen, state = None, _state(now)
    while state != seen and state[0]:
        now, seen = stored(_towards_minimum(now), "edges"), state
        state = _state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
