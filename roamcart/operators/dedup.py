"""Keep one row per key: the greatest by a version ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamcart.session import checkpoint_root

# Keys found in several places are broadcast only up to this many.
BROADCAST_KEY_LIMIT = 1_000_000


def version_struct(columns: Sequence[str]):
    """A struct whose natural ordering is the version ordering.

    Spark compares structs field by field with NULL below every value, which is
    exactly "greatest first field, then the next, NULL lowest".
    """
    return F.struct(*[F.col(c) for c in columns])


def latest_by_version(df: DataFrame, key: str, version: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """One row per `key`: the row that is greatest by `version`, then by every other column.

    Remaining ties are broken by the other columns in their output order, so
    the survivor is fully determined even when two status rows share an
    instant; exact copies collapse to one row.

    Written as a `max` aggregate over a struct rather than a ranking window, so
    Spark reduces each key on the map side before the shuffle: a key with
    millions of rows ships one row per map task, not millions.

    With `within`, one row is kept per `key` and value of these columns.
    """
    keys = [*within, key]
    others = [c for c in df.columns if c not in keys and c not in version]
    ordered = list(version) + others
    packed = df.groupBy(*keys).agg(F.max(version_struct(ordered)).alias("_latest"))
    return packed.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in ordered]).select(*df.columns)


def latest_by_place(df: DataFrame, key: str, version: Sequence[str], place: Column,
                    max_broadcast_keys: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """`latest_by_version` with the result grouped by `place`, such as the day under which rows are stored.

    Nearly every key has all its rows in one place. Rows are then shuffled once, by
    place, and compared there. The few keys that are in several places are found by
    their hashes and reduced to one row before; a shared hash only adds a key to them.
    If they are too many to broadcast, all rows are shuffled by key first.
    """
    checkpoint_root(df.sparkSession)
    moved = df.groupBy(F.xxhash64(key).alias("_hash")).agg(
        F.min(place).alias("_low"), F.max(place).alias("_high")).where("_low < _high").select("_hash").checkpoint()
    if moved.count() > max_broadcast_keys:
        return latest_by_version(df, key, version).repartition(place)
    rows = df.withColumn("_hash", F.xxhash64(key))
    settled = rows.join(F.broadcast(moved), "_hash", "left_anti").select(*df.columns)
    reduced = latest_by_version(rows.join(F.broadcast(moved), "_hash", "left_semi").select(*df.columns), key, version)
    placed = settled.unionByName(reduced).withColumn("_place", place).repartition("_place")
    return latest_by_version(placed, key, version, within=["_place"]).drop("_place")
