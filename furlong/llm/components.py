"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.session import materialize


def _toward_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node ``u`` to the smallest node next to it (or itself)."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = edges.join(smallest, "u")
    linked = linked.filter("v > u") if larger_only else linked
    out = linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
    return (out if larger_only else out.unionByName(smallest.select("u", F.col("m").alias("v")))).filter("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (u, v); a component is its smallest node.

    Alternates "large-star" and "small-star" steps: each is one aggregate and
    one join, keeps the components as they are, and ends with every node
    linked to the smallest one. The number of steps grows with the logarithm
    of the longest chain. Each round is written to the shared checkpoint
    folder. An empty graph gives no rows; loops and repeated edges are ignored.
    """
    now = materialize(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                      .filter("u <> v").distinct())
    seen = None
    while True:
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == seen or state[0] == 0:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()
        seen = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        now = materialize(_toward_smallest(_toward_smallest(both, True), False))
