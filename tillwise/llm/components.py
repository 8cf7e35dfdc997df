"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node that has an edge to the smallest node it can reach.

    `edges` has columns a and b. The graph is rewired in alternating rounds until
    every node points at its component's smallest: first each node's larger
    neighbours are linked to its smallest neighbour, then its smaller ones. The
    number of rounds grows with the logarithm of the component size, and every
    round shuffles each edge a fixed number of times. Returns node and root;
    empty when there are no edges.
    """
    edges = saved(_ordered(edges), "links")
    state = _digest(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        linked = _ordered(larger)  # a < b: each node b knows its smaller neighbours a
        least = linked.groupBy("b").agg(F.min("a").alias("m"))
        smaller = linked.join(least, "b").select("a", F.col("m").alias("b"))
        edges = saved(_ordered(smaller.union(least.select("b", "m"))), "links")
        before, state = state, _digest(edges)
        if before == state:
            break
    return edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root")).union(edges.select("a", "a").distinct())


def _ordered(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
