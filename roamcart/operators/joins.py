"""Dimension joins: users, exchange rates, country names, rate history, key sets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamcart.functions.numeric import convert_to_usd

# A rate history is broadcast only up to this many versions; a longer one is
# joined by (currency, month) instead.
BROADCAST_ROW_LIMIT = 1_000_000


def join_user_attributes(orders: DataFrame, users: DataFrame, key: str = "user_id") -> DataFrame:
    """Left join users onto orders; orders of unknown users keep NULL user columns.

    `key` comes from the order side. Both sides are large, so this is a shuffle
    join; a very active account skews the order side, which adaptive execution
    splits at run time (skew join on the streamed side of a left join).
    """
    return orders.join(users, on=key, how="left")


def convert_current_rate(df: DataFrame, rates: DataFrame, amount: str, currency: str,
                         out: str = "amount_usd", rate_out: str = "usd_rate",
                         rate_currency: str = "currency", rate_value: str = "usd_rate") -> DataFrame:
    """Look up the current rate by exact currency text and convert to USD.

    A missing or zero rate gives NULL; the order is kept.
    """
    # No broadcast hint: the planner broadcasts the rates when their estimated
    # size is under spark.sql.autoBroadcastJoinThreshold (re-checked at run time
    # by adaptive execution) and falls back to a shuffle join above it.
    r = rates.select(F.col(rate_currency).alias("_rate_currency"),
                     F.col(rate_value).alias("_rate_value"))
    joined = df.join(r, df[currency] == r["_rate_currency"], "left")
    return (joined
            .withColumn(rate_out, F.col("_rate_value"))
            .withColumn(out, convert_to_usd(F.col(amount), F.col("_rate_value")))
            .drop("_rate_currency", "_rate_value"))


def lookup_country_names(df: DataFrame, countries: DataFrame, roles: Mapping[str, str],
                         code: str = "country_code", name: str = "country_name") -> DataFrame:
    """Add a name column per code column, by exact code; unknown codes give NULL.

    The lookup is small and fixed, so the planner's size check
    (spark.sql.autoBroadcastJoinThreshold, re-checked at run time) broadcasts
    it; a lookup too large for that becomes a shuffle join instead.
    """
    lookup = countries.select(F.col(code).alias("_code"), F.col(name).alias("_name"))
    out = df
    for code_col, name_col in roles.items():
        role = lookup.select(F.col("_code").alias(f"_code_{name_col}"),
                             F.col("_name").alias(name_col))
        out = (out.join(role, out[code_col] == role[f"_code_{name_col}"], "left")
               .drop(f"_code_{name_col}"))
    return out


def history_of_changed_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All rows of `df` whose `key` is in `keys`, NULL matching NULL (a semi join)."""
    k = keys.select(F.col(key).alias("_changed_key")).distinct()
    return df.join(k, df[key].eqNullSafe(k["_changed_key"]), "left_semi")


def versions_by_month(history: DataFrame, valid_from: str, valid_to: str, latest: str | None) -> DataFrame:
    """Each version once for each month it is valid in, up to the month of `latest` (`_h_month`)."""
    end = F.lit(latest).cast("timestamp")
    return history.where(F.col(valid_from) <= end).withColumn(
        "_h_month",
        F.explode(F.sequence(F.date_trunc("month", F.col(valid_from)).cast("date"),
                             F.date_trunc("month", F.least(valid_to, end)).cast("date"),
                             F.expr("INTERVAL 1 MONTH"))))


def convert_asof_rate(df: DataFrame, history: DataFrame, amount: str, currency: str, ts: str,
                      rate_out: str = "asof_usd_rate", out: str = "amount_usd_asof",
                      max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Convert at the rate version valid at `ts`: `valid_from <= ts < valid_to` (open-ended).

    `history` holds non-overlapping versions per currency (see
    `roamcart.operators.scd2`). Small histories are broadcast and joined on the
    currency with the range as a join condition (a broadcast hash join, never a
    nested loop). A large history is instead cut into calendar months: each
    version is repeated for each month it spans, up to the latest order, and the
    join key becomes (currency, month), so one popular currency does not land in
    one task.
    """
    h = history.select(F.col("currency").alias("_h_currency"), F.col("usd_rate").alias("_h_rate"),
                       F.col("valid_from").alias("_h_from"), F.col("valid_to").alias("_h_to"))
    # The size check reads at most max_broadcast_rows + 1 rows.
    n = h.limit(max_broadcast_rows + 1).count()
    in_range = (F.col("_h_from") <= F.col(ts)) & (F.col("_h_to").isNull() | (F.col(ts) < F.col("_h_to")))
    if n <= max_broadcast_rows:
        joined = df.join(F.broadcast(h), (df[currency] == F.col("_h_currency")) & in_range, "left")
    else:
        months = versions_by_month(h, "_h_from", "_h_to", df.agg(F.max(ts).cast("string")).first()[0])
        left = df.withColumn("_o_month", F.date_trunc("month", F.col(ts)).cast("date"))
        joined = left.join(
            months,
            (left[currency] == F.col("_h_currency")) & (left["_o_month"] == F.col("_h_month")) & in_range,
            "left").drop("_o_month", "_h_month")
    return (joined.withColumn(rate_out, F.col("_h_rate"))
            .withColumn(out, convert_to_usd(F.col(amount), F.col("_h_rate")))
            .drop("_h_currency", "_h_rate", "_h_from", "_h_to"))


def convert_open_snapshot_rate(df: DataFrame, history: DataFrame, amount: str, currency: str,
                               rate_out: str = "open_usd_rate",
                               out: str = "amount_usd_open") -> DataFrame:
    """Convert at each currency's open version (`valid_to` NULL) of the rate history."""
    open_rates = history.where(F.col("valid_to").isNull()).select("currency", "usd_rate")
    return convert_current_rate(df, open_rates, amount, currency, out=out, rate_out=rate_out)


def customer_spine_fill(users: DataFrame, rollup: DataFrame, key: str = "user_id",
                        zero_columns: tuple[str, ...] = ()) -> DataFrame:
    """Every user left-joined to the rollup; `zero_columns` default to 0, the rest stay NULL.

    Rollup rows whose key matches no user drop out.
    """
    joined = users.join(rollup, on=key, how="left")
    for c in zero_columns:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(rollup.schema[c].dataType)))
    return joined
