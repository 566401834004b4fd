"""Connected components of an undirected graph held as an edge DataFrame.

Alternates the large-star and small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014): every round is a partially
aggregated group-by (minimum neighbour per node) and a join, and the graph
contracts towards stars around each component's least node in O(log n) rounds.
A node never emits more edges than it has neighbours, so a high-degree node costs
its degree, never all pairs of its neighbours. Each round is checkpointed to the
shared checkpoint folder, which cuts the lineage the loop would otherwise grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _normalized(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("u") != F.col("v"))
        .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        .distinct()
    )


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    d = _both_directions(edges)
    m = d.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return _normalized(d.join(m, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    d = _both_directions(edges)
    smaller = d.filter(F.col("v") < F.col("u"))
    m = smaller.groupBy("u").agg(F.min("v").alias("m"))
    moved = smaller.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return _normalized(moved.unionByName(own))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of ``edges``; component is the least node id."""
    e = _normalized(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))).checkpoint()
    while True:  # every round that changes something brings edges closer to the least node
        nxt = _small_star(_large_star(e)).checkpoint()
        if nxt.count() == e.count() and nxt.subtract(e).isEmpty():
            break
        e = nxt
    return (
        _both_directions(e)
        .groupBy("u")
        .agg(F.least(F.col("u"), F.min("v")).alias("component"))
        .withColumnRenamed("u", "node")
    )
