"""Type-2 (versioned) history of a keyed table taken from repeated snapshots.

A version row carries the tracked values and `[valid_from, valid_to)`; the
open version has `valid_to` NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamcart.functions.time import instant_literal


class SnapshotError(ValueError):
    """A snapshot cannot be applied: not newer than the history, or ambiguous."""


def _assert_single_value(pulls: DataFrame, key: str, at: str, check_cols: Sequence[str]) -> None:
    conflicts = (pulls.groupBy(key, at)
                 .agg(*[F.count_distinct(F.col(c)).alias(f"_n_{c}") for c in check_cols])
                 .where(F.greatest(*[F.col(f"_n_{c}") for c in check_cols], F.lit(0)) > 1)
                 .limit(1).collect())
    if conflicts:
        raise SnapshotError(f"a snapshot names {conflicts[0][key]!r} twice with different values")


def history_from_snapshots(snapshots: DataFrame, key: str, check_cols: Sequence[str],
                           at: str, validate: bool = True) -> DataFrame:
    """Build the whole history from every snapshot at once, in `at` order.

    A version opens at a key's first snapshot and at every later snapshot whose
    checked values differ from that key's previous snapshot; a snapshot that
    lacks a key leaves its version open. Exact copies count once. The result
    equals applying `scd2_snapshot` snapshot by snapshot.
    """
    distinct = snapshots.select(key, at, *check_cols).dropDuplicates([key, at, *check_cols])
    if validate:
        _assert_single_value(distinct, key, at, check_cols)
    w = Window.partitionBy(key).orderBy(at)
    changed = F.lit(False)
    for c in check_cols:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = (distinct
              .withColumn("_first", F.row_number().over(w) == 1)
              .withColumn("_changed", changed)
              .where(F.col("_first") | F.col("_changed")))
    return starts.select(
        key, *check_cols,
        F.col(at).alias("valid_from"),
        F.lead(at).over(w).alias("valid_to"),
    )


def scd2_snapshot(history: DataFrame | None, current: DataFrame, key: str,
                  check_cols: Sequence[str], as_of, validate: bool = True, applied_until=None) -> DataFrame:
    """Apply one snapshot `current` taken at `as_of` to `history`; return the new history.

    Open versions whose checked values changed are closed at `as_of` and a new
    version opens; new keys open a version; keys missing from the snapshot stay
    open. An unchanged snapshot adds nothing. A snapshot that is not newer than
    every version already in the history is rejected, as is one that names a
    key twice with different values. `applied_until` is the time of the last
    snapshot, which leaves no trace in the history if it changed nothing.
    """
    ts = instant_literal(as_of)
    cur = current.select(key, *check_cols).dropDuplicates()
    if validate:
        dup = cur.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
        if dup:
            raise SnapshotError(f"snapshot names {dup[0][key]!r} twice with different values")
    if history is None:
        return cur.select(key, *check_cols, ts.alias("valid_from"),
                          F.lit(None).cast("timestamp").alias("valid_to"))
    if validate:
        latest = F.max(F.greatest("valid_from", "valid_to"))
        if applied_until is not None:
            latest = F.greatest(latest, instant_literal(applied_until))
        limit = history.agg(latest.cast("string").alias("at"), (latest >= ts).alias("late")).first()
        if limit["late"]:
            raise SnapshotError(f"snapshot at {as_of} is not newer than the last one ({limit['at']})")
    open_v = history.where(F.col("valid_to").isNull())
    closed_v = history.where(F.col("valid_to").isNotNull())
    o = open_v.alias("o")
    c = cur.alias("c")
    joined = o.join(c, F.col(f"o.{key}") == F.col(f"c.{key}"), "full_outer")
    same = F.lit(True)
    for col in check_cols:
        same = same & F.col(f"o.{col}").eqNullSafe(F.col(f"c.{col}"))
    has_open = F.col(f"o.{key}").isNotNull()
    has_cur = F.col(f"c.{key}").isNotNull()
    # Open versions: unchanged or absent from the snapshot stay open; changed ones close.
    still_open = joined.where(has_open & (~has_cur | same)).select(
        F.col(f"o.{key}").alias(key), *[F.col(f"o.{x}").alias(x) for x in check_cols],
        F.col("o.valid_from").alias("valid_from"), F.col("o.valid_to").alias("valid_to"))
    closing = joined.where(has_open & has_cur & ~same).select(
        F.col(f"o.{key}").alias(key), *[F.col(f"o.{x}").alias(x) for x in check_cols],
        F.col("o.valid_from").alias("valid_from"), ts.alias("valid_to"))
    opening = joined.where(has_cur & (~has_open | ~same)).select(
        F.col(f"c.{key}").alias(key), *[F.col(f"c.{x}").alias(x) for x in check_cols],
        ts.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    cols = [key, *check_cols, "valid_from", "valid_to"]
    return (closed_v.select(*cols).unionByName(still_open).unionByName(closing)
            .unionByName(opening))
