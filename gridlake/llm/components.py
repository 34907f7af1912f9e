"""Connected components of a graph given as an edge table, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridlake.llm.common import stored


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node of its neighbourhood."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _lowest_neighbour(both).select("a", F.least("a", "low").alias("low"))
    return (both.join(low, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    low = _lowest_neighbour(edges)
    moved = edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where(F.col("a") != F.col("b")).union(low.select("a", F.col("low").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of the edge table ``a, b``.

    ``component`` is the smallest node reachable.  Ids may be of any orderable
    type.  Edges with a null end, loops and repeated edges are allowed; a node
    that has only loops, and an empty table, give no rows.

    Large-star and small-star steps alternate until the edges no longer
    change, which takes a number of rounds that grows with the logarithm of
    the longest path.  Each node's smallest neighbour comes from an aggregation
    that combines before the shuffle, and no neighbourhood is ever gathered, so
    a node with very many edges stays spread over tasks.
    """
    current = stored(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        current = stored(_small_star(_large_star(current).distinct()).distinct(), "edges")
    roots = current.select(F.col("b").alias("node")).distinct()
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
