"""A prefix trie of conversations: what they share, and what storing it once would save.

Every distinct sequence of first turns (role and text) is a node, from the root, which has
none. A node's members are the conversations that start with it.

1. Each conversation's prefixes get 128-bit digests, as running sums over its turns.
2. Equal digests are counted together; this is the only place where conversations meet.
   Counts are reduced before they move, so a first turn that most conversations share
   costs no more than any other.
3. Sums over subtrees are taken in shards of whole conversations. A shard lists the distinct
   prefixes of its conversations and gives each a slot by a minimal perfect hash, checked
   against both halves of the digest. Counts are scattered into flat arrays by slot and
   added to those of the parents' slots, from the deepest turn up. Each node's own count
   goes to one shard only, that of its smallest member, so the shards' sums add up.

Turns are ordered by `turn`, null first; turns with equal numbers by a hash of role and
text. A null role or text is an empty one. Repeated rows are turns of their own. Rows
without a conversation are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamcart.llm.perfect_hash import perfect_hash, slots_of
from roamcart.llm.tables import stored
from roamcart.llm.words import U64, mix

SHARD_ROWS = 500_000
NODE = ["key_a", "key_b"]
PARENT = ["parent_a", "parent_b"]


def prefixes(turns: DataFrame, turnless: DataFrame | None = None) -> DataFrame:
    """One row per conversation and number of first turns (`depth`, from 0).

    `key_a`, `key_b` name the node and `parent_a`, `parent_b` its parent, `text_bytes`
    is the size of the last text, and `ends` tells whether it is the whole conversation.
    """
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.octet_length(text).cast("bigint").alias("text_bytes"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("second half"), text, role).alias("b"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "a", "b")
    numbered = hashed.withColumn("depth", F.row_number().over(order).cast("bigint")).withColumn(
        "ends", F.lead(F.lit(False), 1, True).over(order))
    placed = numbered.withColumn("a", F.xxhash64("a", "depth")).withColumn("b", F.xxhash64("b", "depth"))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    keyed = placed.withColumn("key_a", F.bit_xor("a").over(so_far)).withColumn("key_b", F.bit_xor("b").over(so_far))
    columns = ["conv_id", "depth", *NODE, *PARENT, "text_bytes", "ends"]
    deep = (keyed.withColumn("parent_a", F.col("key_a").bitwiseXOR(F.col("a")))
            .withColumn("parent_b", F.col("key_b").bitwiseXOR(F.col("b"))).select(columns))
    zero = F.lit(0).cast("bigint")

    def roots(rows: DataFrame, ends: bool) -> DataFrame:
        return rows.select(F.col("conv_id").cast("bigint").alias("conv_id"), *(zero.alias(c) for c in columns[1:-1]),
                           F.lit(ends).alias("ends"))

    every = deep.union(roots(deep.where("depth = 1"), False))
    return every if turnless is None else every.union(roots(turnless.distinct(), True))


def subtree_sums(rows: pa.Table) -> pa.RecordBatch:
    """For each node among these rows: its children, and the leaves and saved bytes at or below it."""
    column = {name: rows.column(name).to_numpy() for name in rows.schema.names}
    both = np.stack([column["key_a"], column["key_b"]])
    order = np.lexsort(both)
    first = order[np.append(True, (both[:, order[1:]] != both[:, order[:-1]]).any(axis=0))]
    a, b = both[:, first]

    def joined(a: np.ndarray, b: np.ndarray, seed: int) -> np.ndarray:
        return mix(a.view(U64) + mix(b.view(U64) + U64(seed))).view(np.int64)

    seed = 0
    while len(np.unique(joined(a, b, seed))) < len(a):
        seed += 1  # two digests met in one key
    moves, slots = perfect_hash(joined(a, b, seed))
    table = np.zeros((3, len(a)), np.int64)  # key_a, key_b, depth by slot
    table[:, slots] = a, b, column["depth"][first]
    parent = np.zeros(len(a), np.int64)
    parent[slots] = slots_of(joined(column["parent_a"][first], column["parent_b"][first], seed), moves, len(a))
    own = slots_of(joined(*both, seed), moves, len(a))
    if (table[:2, own] != both).any():
        raise ValueError("a prefix is missing from its table")
    counts = np.zeros((3, len(a)), np.int64)  # children, leaves, saved
    for total, name in zip(counts, ("nodes", "leaves", "saved"), strict=True):
        np.add.at(total, own, column[name])
    nodes = counts[0].copy()
    counts[0] = 0
    deepest_first = np.argsort(-table[2], kind="stable")
    cuts = np.flatnonzero(np.diff(table[2, deepest_first])) + 1
    for level in np.split(deepest_first, cuts):
        if table[2, level[0]]:
            np.add.at(counts[0], parent[level], nodes[level])
            for total in counts[1:]:
                np.add.at(total, parent[level], total[level])
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (*table[:2], *counts)],
                                      [*NODE, "n_children", "n_leaves", "saved_tokens"])


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum in shards of whole conversations, whose rows follow each other."""
    waiting, count = [], 0
    for batch in batches:
        waiting.append(batch)
        count += batch.num_rows
        if count >= SHARD_ROWS:
            rows = pa.Table.from_batches(waiting)
            conversations = rows.column("conv_id").to_numpy()
            cut = int(np.searchsorted(conversations, conversations[-1]))  # the last one may go on
            if cut:
                yield subtree_sums(rows.slice(0, cut))
            waiting, count = rows.slice(cut).to_batches(), count - cut
    if count:
        yield subtree_sums(pa.Table.from_batches(waiting))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The nodes of the conversations whose `prefixes` these are.

    `key_a` and `key_b` name the node, `conv_id` is its smallest member, `depth` its number
    of turns, `parent_conv_id` its parent's smallest member, `n_convs` its members,
    `n_children` its children, `n_leaves` the childless nodes at or below it, and
    `saved_tokens` the text bytes saved at or below it if members share each turn.
    """
    found = stored(paths.groupBy(NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_a").alias("parent_a"),
        F.min("parent_b").alias("parent_b"), F.count(F.lit(1)).alias("n_convs"),
        F.max("text_bytes").alias("text_bytes"), F.every("ends").alias("leaf")), "prefixes")
    place = ["conv_id", "depth", *NODE, *PARENT]
    none = F.lit(0).cast("bigint")
    on_paths = paths.select(*place, none.alias("nodes"), none.alias("leaves"), none.alias("saved"))
    own = found.select(*place, F.lit(1).cast("bigint").alias("nodes"), F.col("leaf").cast("bigint").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("text_bytes")).alias("saved"))
    sums = (on_paths.union(own).repartition("conv_id").sortWithinPartitions("conv_id")
            .mapInArrow(_by_shard, "key_a bigint, key_b bigint, n_children bigint, n_leaves bigint, saved_tokens bigint")
            .groupBy(NODE).agg(*(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens"))))
    parents = found.select(F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (found.join(sums, NODE).join(parents, PARENT, "left")
            .select(*NODE, "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens"))
