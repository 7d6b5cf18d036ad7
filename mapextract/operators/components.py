"""Connected components of an undirected graph, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapextract.sources.storage import store_and_reread


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: node, root. A component's root has no row itself.

    ``links`` has the long columns a and b. In each step every node hangs its larger
    neighbours, then its smaller ones, under the smallest node that it sees (the large-star
    and small-star steps). That ends in one star for each component, after a number of
    steps that grows with the logarithm of its size. Steps are stored, so a lost executor
    costs no more than the step at hand.
    """
    low, high = F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")
    edges = store_and_reread(links.where("a != b").select(high, low).distinct())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("root"))
        joined = hung.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = store_and_reread(joined.union(least.select("a", "root")).distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(edges: DataFrame) -> tuple:
    """The number of edges and a sum over them that any change alters."""
    mark = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mark)).first())
