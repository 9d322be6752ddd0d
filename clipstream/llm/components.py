"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstream.llm.shared import staged


#: A node is a hub if it has more than this share of all links, so there are at most 2 / HUB hubs.
HUB = 0.001


def _with_least(links: DataFrame, neighbours: DataFrame, total: int) -> DataFrame:
    """Links (a, b) with ``m``, the smallest neighbour of a.

    The links of hubs stay where they are and meet a broadcast table, whose size ``HUB``
    bounds; so no task gets all links of a large component's centre.
    """
    least = neighbours.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
    hubs = F.broadcast(least.filter(F.col("n") > HUB * total).select("a", F.col("m").alias("hub_m")))
    marked = links.join(hubs, "a", "left")
    others = marked.filter("hub_m is null").join(least.select("a", "m"), "a")
    return marked.filter("hub_m is not null").select("a", "b", F.col("hub_m").alias("m")).union(others.select("a", "b", "m"))


def _large_star(links: DataFrame, total: int) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour or itself."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_least(both.filter("b > a"), both, total).select(F.col("b").alias("a"), F.least("a", "m").alias("b"))


def _small_star(links: DataFrame, total: int) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    moved = _with_least(down, down, total).filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(down.groupBy("a").agg(F.min("b").alias("b")))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node with a smaller one in its component: (node, root), the root being the smallest.

    ``links`` holds two integer columns, one row per undirected link, repeated or
    not; loops and rows with a null are ignored.  Alternates two star operations,
    each of which only re-hangs links below smaller nodes, until nothing moves;
    the number of rounds grows with the logarithm of the longest chain.  Every
    round is staged, so no component ever sits in one task or on the driver.
    """
    a, b = links.columns
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b").distinct()
    pairs, before = staged(pairs, "links"), None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        # The first star keeps the number of links at most, so hubs are few in both.
        pairs = staged(_small_star(_large_star(pairs, state[0]), state[0]).filter("a <> b").distinct(), "links")
