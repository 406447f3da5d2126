"""Keyed upserts: replace matched keys, insert new ones, never delete."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamcart.operators.dedup import latest_by_version


class DuplicateKeyError(ValueError):
    """A batch holds the same key more than once."""


def assert_unique_keys(batch: DataFrame, key: str | Sequence[str]) -> None:
    """Fail when a batch repeats a key; an upsert would otherwise keep an arbitrary row."""
    keys = [key] if isinstance(key, str) else list(key)
    dup = batch.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"batch repeats key {dup[0].asDict()}")


def changed_rows(before: DataFrame, after: DataFrame, key: Sequence[str]) -> tuple[int, int]:
    """How many keys are new in `after`, and how many of its rows differ from `before` in another column.

    NULL equals NULL, in keys and in other columns. Keys are unique on both sides.
    """
    others = [c for c in after.columns if c not in key and c in before.columns]
    old = before.select(F.struct(*key).alias("_key"), F.struct(*others).alias("_old"))
    new = after.select(F.struct(*key).alias("_new_key"), F.struct(*others).alias("_new"))
    joined = new.join(old, F.col("_new_key").eqNullSafe(F.col("_key")), "left")
    row = joined.agg(F.count_if(F.col("_key").isNull()),
                     F.count_if(F.col("_key").isNotNull() & ~F.col("_new").eqNullSafe(F.col("_old")))).first()
    return row[0], row[1]


def merge_upsert(target: DataFrame, batch: DataFrame, key: str,
                 version: Sequence[str] | None = None,
                 allow_new_columns: bool = False) -> DataFrame:
    """Rows of `target` with keys absent from `batch`, plus the batch rows.

    Keys match NULL-safely. With `version`, a batch row replaces the stored row
    only when it is not older by that ordering (ties go to the batch), so
    replaying an old window cannot move a row back in time. With
    `allow_new_columns`, columns only the batch has are added and the kept old
    rows get NULL there; columns only the target has are kept.
    """
    if version is None:
        incoming = batch.select(F.col(key).alias("_incoming_key"))
        kept = target.join(incoming, target[key].eqNullSafe(incoming["_incoming_key"]), "left_anti")
        return kept.unionByName(batch, allowMissingColumns=allow_new_columns)
    t = target.withColumn("_from_batch", F.lit(0))
    b = batch.withColumn("_from_batch", F.lit(1))
    both = t.unionByName(b, allowMissingColumns=allow_new_columns)
    merged = latest_by_version(both, key, [*version, "_from_batch"])
    return merged.drop("_from_batch")


def merge_append_new_columns(target: DataFrame, batch: DataFrame, key: str,
                             version: Sequence[str] | None = None) -> DataFrame:
    """`merge_upsert` that widens the schema by the batch's new columns."""
    return merge_upsert(target, batch, key, version=version, allow_new_columns=True)
