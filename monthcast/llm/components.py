"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.storage import stored


def _hang_on_lowest(edges: DataFrame, with_self: bool) -> DataFrame:
    """Each neighbour ``b`` of a node ``a`` linked to the lowest node known to ``a``.

    The lowest nodes are written first: the join then has two plain inputs, which
    adaptive execution splits where one node has very many neighbours.
    """
    low = stored(edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low")), "component-lows")
    moved = edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"), F.col("a").alias("_from"))
    if with_self:
        moved = moved.select("a", "b").union(low.select("a", F.col("low")))
    else:
        moved = moved.where("a > _from").select("a", "b")
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node with a link.

    ``edges`` has two columns of one orderable type; direction, repeats, nulls and
    links of a node to itself don't matter. Every pass links each node's larger
    neighbours to its smallest one, then each node and its smaller neighbours,
    until nothing moves: about the logarithm of the longest path in passes.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    links = stored(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "component-links")
    before = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = links.union(links.select("b", "a"))
        links = stored(_hang_on_lowest(both, with_self=False), "component-links")
        links = stored(_hang_on_lowest(links, with_self=True), "component-links")
    lowest = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(lowest)
