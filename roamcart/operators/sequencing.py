"""Numbering each customer's orders without putting a customer into one task.

A customer may hold a large share of all orders, so no task gets a whole one:

1. Each of a customer's hours is summed up in one small row: its orders, its purchases,
   its status counts, its first and last purchase.
2. Running totals over the customer's earlier hours are put before the hour's orders, as
   one more row.
3. Orders are dealt by customer and hour, or by day, together with these rows, and
   numbered within the hour from the totals on.

Orders are shuffled once and joined with nothing. Every customer is treated alike,
whatever their number of orders.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_per_entity(
    df: DataFrame,
    entity: str,
    ts: str,
    tiebreak: str,
    qualifies: Column,
    prior_flags: Mapping[str, str],
    attempt_col: str = "attempt_number",
    number_col: str = "qualifying_number",
    previous_col: str = "previous_qualifying_at",
    first_col: str = "first_qualifying_at",
    narrow: DataFrame | None = None,
    by_day: bool = False,
) -> DataFrame:
    """Add sequence columns per `entity`, ordered by (`ts`, `tiebreak`).

    * `attempt_col`: position among all the entity's rows.
    * `number_col`: position among qualifying rows; NULL on other rows.
    * `previous_col`: `ts` of the preceding qualifying row; NULL on the first
      qualifying row and on other rows.
    * `first_col`: `ts` of the first qualifying row; NULL on other rows.
    * one count per `prior_flags` entry: earlier rows whose flag is true.

    NULL entities form one entity; `ts` must not be NULL and (`ts`, `tiebreak`)
    must be unique within an entity.

    `narrow` may hold the same rows before other columns were joined to them. The
    hours are then summed up from it, which saves joining those columns twice.

    With `by_day`, the result is grouped by the UTC day of `ts`, ready to be stored by
    day without another shuffle. Otherwise a busy day is spread over many tasks.
    """
    hour = F.floor(F.unix_micros(F.col(ts)) / F.lit(3_600_000_000)).cast("bigint").alias("_hour")
    ok = F.coalesce(qualifies, F.lit(False))

    hours = (df if narrow is None else narrow).select(
        entity, ts, *prior_flags.values(), hour, ok.alias("_ok")).groupBy(entity, "_hour").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_ok").alias("n_ok"),
        F.min(F.when(F.col("_ok"), F.col(ts))).alias("first"), F.max(F.when(F.col("_ok"), F.col(ts))).alias("last"),
        *[F.count_if(flag).alias(f"n_{name}") for name, flag in prior_flags.items()])
    earlier = Window.partitionBy(entity).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name)

    totals = hours.select(entity, "_hour", F.struct(
        total("n"), total("n_ok"), F.max("last").over(earlier).alias("last"),
        F.min("first").over(Window.partitionBy(entity)).alias("first"),
        *[total(f"n_{name}") for name in prior_flags]).alias("_totals"))

    rows = df.select("*", hour).unionByName(totals, allowMissingColumns=True).where(F.col("_hour").isNotNull())
    place = [entity, "_hour"]
    if by_day:
        day = F.floor(F.col("_hour") / F.lit(24))
        rows = rows.repartition(day).withColumn("_day", day)
        place = [*place, "_day"]  # follows from the hour; last, since few of its values differ where rows are sorted
    # The totals have no `ts` and so come first in their hour.
    own = Window.partitionBy(*place).orderBy(F.col(ts).asc_nulls_first(), tiebreak)
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = own.rowsBetween(Window.unboundedPreceding, -1)
    numbered = rows.withColumn("_ok", F.col("_totals").isNull() & ok).select(
        "*",
        F.first("_totals").over(so_far).alias("_before"),
        (F.row_number().over(own) - 1).alias("_nth"),
        F.count_if("_ok").over(so_far).alias("_nth_ok"),
        F.max(F.when(F.col("_ok"), F.col(ts))).over(before).alias("_last"),
        *[F.count_if(flag).over(before).alias(f"_{name}") for name, flag in prior_flags.items()],
    ).where(F.col("_totals").isNull())
    purchase = F.col("_ok")
    return numbered.select(
        *df.columns,
        (F.col("_before.n") + F.col("_nth")).alias(attempt_col),
        F.when(purchase, F.col("_before.n_ok") + F.col("_nth_ok")).alias(number_col),
        F.when(purchase, F.coalesce("_last", "_before.last")).alias(previous_col),
        F.when(purchase, F.col("_before.first")).alias(first_col),
        *[(F.col(f"_before.n_{name}") + F.col(f"_{name}")).alias(name) for name in prior_flags])
