"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiforge.llm.common import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (a, b): the smallest node it can reach.

    Alternates two steps until nothing changes. First every node's larger neighbours are linked
    to its smallest neighbour, then its smaller ones and itself. Chains halve and stars stay, so
    the number of rounds grows with the logarithm of the longest path. No neighbourhood is ever
    gathered in one place; each step is a minimum per node, joined back.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    edges, before = materialise(edges, "component-links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = materialise(both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "component-links")
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        edges = materialise(larger.join(lowest, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .union(lowest.select("a", "low")).distinct(), "component-links")
