"""Placing rows on shards by a hierarchical weighted hash tree.

The shards of a cluster form a tree of regions, racks and shards. At each level a
key draws an exponential number for every child, from a hash of the key and the
child's name, at a rate equal to the child's weight; the smallest draw wins. So a
child gets its share of the keys, and when weights change, keys only move into or
out of subtrees whose weights changed. Growth is a new region: it takes keys from
all others and moves none between them.

Placement needs the key alone, no state and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamcart.llm.tables import read_table

SHARDS = 8
ROWS_PER_BUCKET = 100_000


@dataclass(frozen=True)
class Node:
    """A region, rack or shard. A shard has a number and a weight; others weigh what their children do."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int = -1
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def cluster(shards: int, per_rack: int = 2, per_region: int = 4) -> Node:
    """A tree of equal shards, numbered from 0, in racks and regions of the given sizes."""
    regions = []
    for r in range(0, shards, per_region):
        own = range(r, min(r + per_region, shards))
        racks = [own[k:k + per_rack] for k in range(0, len(own), per_rack)]
        regions.append(Node(f"region {r // per_region}", tuple(
            Node(f"rack {rack[0] // per_rack}", tuple(Node(f"shard {s}", shard=s) for s in rack)) for rack in racks)))
    return Node("cluster", tuple(regions))


def with_new_region(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree with one more shard, in a region of its own."""
    leaf = Node(f"shard {shard}", shard=shard, own_weight=weight)
    region = Node(f"region of shard {shard}", (Node(f"rack of shard {shard}", (leaf,)),))
    return Node(tree.name, (*tree.children, region))


def shard_of(key: Column, tree: Node) -> Column:
    """The shard number of a key; a null key is a key of its own."""
    if not tree.children:
        return F.lit(tree.shard)
    live = [c for c in tree.children if c.weight > 0]
    if len(live) == 1:
        return shard_of(key, live[0])
    draws = []
    for k, child in enumerate(live):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(child.name)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        draws.append(F.struct((-F.ln(uniform) / F.lit(float(child.weight))).alias("draw"), F.lit(k).alias("child")))
    winner = F.array_min(F.array(*draws))["child"]
    choice = F.when(winner == 0, shard_of(key, live[0]))
    for k, child in enumerate(live[1:], 1):
        choice = choice.when(winner == k, shard_of(key, child))
    return choice


def number_within(rows: DataFrame, group: str, key: str, name: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in the column `name`.

    Rows are numbered in hash buckets of about `rows_per_bucket`, which start where
    the buckets before them end, so that no task holds a whole group.
    """
    buckets = max(1, -(-rows.count() // rows_per_bucket))
    split = rows.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = (split.groupBy(group, "_bucket").count()
              .select(group, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_begin")))
    within = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(key)) - 1
    return (split.withColumn("_within", within).join(begins, [group, "_bucket"])
            .select(*rows.columns, (F.col("_begin") + F.col("_within")).alias(name)))


def shard_documents(docs: DataFrame, tree: Node, grown: Node) -> DataFrame:
    """Each document's shard, its place there, and the shard it would have in the grown tree.

    `size` is the text's UTF-8 bytes plus 1. A null text counts as an empty one.
    """
    placed = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"), shard_of(F.col("doc_id"), grown).alias("grown_shard"))
    return number_within(placed, "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents on eight shards, and where one more shard would move them."""
    tree = cluster(SHARDS)
    return shard_documents(read_table(spark, source_dir, "documents"), tree, with_new_region(tree, SHARDS))
