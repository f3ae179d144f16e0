"""Connected components of an undirected graph held in a DataFrame, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.llm.storage import stored


def _toward_smallest(links: DataFrame) -> DataFrame:
    """One round: hang every node's larger, then its smaller neighbours below its smallest neighbour."""
    both = links.unionByName(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    lowest = both.groupBy("node").agg(F.min("parent").alias("low"))
    lowest = lowest.select("node", F.least("node", "low").alias("low"))
    large = both.join(lowest, "node").where("parent > node").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
    lowest = large.groupBy("node").agg(F.min("parent").alias("low"))
    small = large.join(lowest, "node").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
    return small.where("node > parent").unionByName(lowest.select("node", F.col("low").alias("parent"))).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``node, component`` for every node that an edge joins to another one.

    ``component`` is the smallest node reachable, itself included.  Edges with a null end, loops and repeated edges
    change nothing; without edges the result is empty.  The links shrink to one star per component in a number of
    rounds that grows with the logarithm of the longest path.  Each round is stored, so a lost executor costs one
    round at most, and joins on a hub's many links stay splittable.
    """
    links = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).where(f"{a} <> {b}").distinct()
    mark = None
    while True:
        links = stored(links, "components")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent"))).first()
        if now[0] == 0 or now == mark:
            return links.select("node", F.col("parent").alias("component"))
        mark, links = now, _toward_smallest(links)
