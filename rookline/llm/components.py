"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookline.llm.tables import stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is linked with, over any number of links: columns node and component.

    edges has the integer columns a and b, without nulls; nodes without an edge to another node are left out.  Every
    round hangs the neighbours of each node under its smallest neighbour, first those larger than the node, then
    those smaller, until only stars are left.  The number of rounds grows with the logarithm of the longest path.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_least_neighbour(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = _least_neighbour(large)
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.unionAll(least.select("a", F.col("least").alias("b"))).distinct(), "edges")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionAll(edges.select("b", "b").distinct()))
        before = state
