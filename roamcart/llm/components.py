"""Connected components of a graph given as a table of links.

Each round lets every node see the smallest node among its neighbours and links
its larger neighbours (then its smaller ones) to that node. Links only ever move
to smaller nodes, and the rounds end when nothing changes: every node is then
linked to the smallest one of its component. The number of rounds grows with the
logarithm of the graph's size. Only joins and grouped minima are used, so a node
with very many links is reduced before the shuffle and split by skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamcart.llm.tables import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of each node to its smallest neighbour."""
    ends = links.select("a", "b")
    if larger:
        ends = ends.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = ends.join(least, "a")
    out = moved.where("b > a" if larger else "b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not larger:
        out = out.union(least.select("a", F.col("root").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For links (`a`, `b`) of any direction: `node` and `component`, its smallest node.

    Nodes without links do not occur. Repeated links and links of a node to
    itself change nothing.
    """
    now = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "links")
    mark = None
    while True:
        new = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.max("a")).first()
        if new == mark or not new[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        mark, now = new, stored(_star(_star(now, larger=True), larger=False), "links")
