"""Small generic aggregation operators used by the models and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamcart.functions.time import instant_literal


def batch_window_filter(df: DataFrame, ts: str, start=None, end=None) -> DataFrame:
    """Rows with `start <= ts < end`: half-open, so consecutive windows never overlap.

    Either bound may be omitted. (`between` would include the end.)
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts) >= instant_literal(start))
    if end is not None:
        cond = cond & (F.col(ts) < instant_literal(end))
    return df.where(cond)


def changed_keys(df: DataFrame, key: str, ts: str, start, end) -> DataFrame:
    """Distinct `key` values of rows with `ts` in `[start, end)`; NULL is one value."""
    return batch_window_filter(df, ts, start, end).select(key).distinct()


def share_of_total(grouped: DataFrame, col: str, out: str = "share", places: int | None = None) -> DataFrame:
    """Each row's `col` as a percentage of the column total.

    Meant for already aggregated rows (one per group): the unpartitioned window
    then holds one row per group, never one per input row.
    """
    total = F.sum(col).over(Window.partitionBy())
    value = F.try_divide(F.col(col).cast("decimal(20,0)") * F.lit(100), total.cast("decimal(20,0)"))
    return grouped.withColumn(out, (F.round(value, places) if places is not None else value).cast("double"))


def approx_median(df: DataFrame, col: str, by: Sequence[str] = (), out: str = "median",
                  exact: bool = False, accuracy: int = 10000) -> DataFrame:
    """The median of `col` per group: a value of the column, not an interpolation.

    Approximate by default (`percentile_approx`, a mergeable sketch whose rank
    error is 1/accuracy); `exact=True` gives the lower median (`percentile_disc`),
    whose buffer holds one count per distinct value.
    """
    if exact:
        agg = F.expr(f"percentile_disc(0.5) within group (order by `{col}`)")
    else:
        agg = F.percentile_approx(col, 0.5, accuracy)
    return df.groupBy(*by).agg(agg.alias(out))


def repeat_flags(df: DataFrame, purchases: str = "total_purchases",
                 days_to_second: str = "days_to_second_purchase",
                 horizons: Sequence[int] = (90, 365)) -> list[Column]:
    """`is_repeat_purchaser` and one `has_repeat_within_<n>d` per horizon; never NULL.

    A customer repeats within n days when the second purchase came at most n
    calendar days after the first (day n counts, day n + 1 does not).
    """
    flags = [(F.col(purchases) > 1).alias("is_repeat_purchaser")]
    for n in horizons:
        flags.append(F.coalesce(F.col(days_to_second) <= n, F.lit(False)).alias(f"has_repeat_within_{n}d"))
    return flags
