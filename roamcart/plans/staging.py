"""Staging: typed, cleaned copies of the raw tables. Every step is one `select`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamcart.functions.text import (
    is_unlimited_package,
    normalize_category,
    normalize_code,
    null_if_sentinel,
    package_data_gigabytes,
    package_validity_days,
    snake_case_label,
    surrogate_key,
    utrim,
)
from roamcart.functions.time import (
    parse_utc_timestamp,
    text_date_ceiling,
    text_date_floor,
)
from roamcart.operators.aggregates import batch_window_filter

STAGED_ORDER_COLUMNS = [
    "order_status_key", "order_id", "user_id", "currency", "card_country", "destination_country",
    "payment_method", "status", "esim_package", "package_data_gigabytes", "package_validity_days",
    "is_unlimited_package", "is_completed", "is_refunded", "is_failed", "amount", "created_at",
    "updated_at",
]


def status_flags(status: F.Column) -> list[F.Column]:
    """`is_completed`, `is_refunded`, `is_failed` from a cleaned status; NULL for NULL."""
    return [
        (status == F.lit("completed")).alias("is_completed"),
        (status == F.lit("refunded")).alias("is_refunded"),
        (status == F.lit("failed")).alias("is_failed"),
    ]


def stage_orders(raw: DataFrame) -> DataFrame:
    """Clean raw status rows into 18 typed columns; keeps every row, copies included."""
    status = normalize_category("status")
    label = F.col("esim_package")
    return raw.select(
        surrogate_key("order_id", "updated_at").alias("order_status_key"),
        F.col("order_id"),
        null_if_sentinel("user_id").alias("user_id"),
        normalize_code("currency").alias("currency"),
        normalize_code("card_country").alias("card_country"),
        normalize_code("destination_country").alias("destination_country"),
        snake_case_label("payment_method").alias("payment_method"),
        status.alias("status"),
        utrim(label).alias("esim_package"),
        package_data_gigabytes(label).alias("package_data_gigabytes"),
        package_validity_days(label).alias("package_validity_days"),
        is_unlimited_package(label).alias("is_unlimited_package"),
        *status_flags(status),
        F.col("amount").cast("decimal(38,9)").alias("amount"),
        parse_utc_timestamp("created_at").alias("created_at"),
        parse_utc_timestamp("updated_at").alias("updated_at"),
    )


def raw_rows_updated_between(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Raw status rows whose `updated_at` text could fall in `[start, end)`.

    Timestamp text starts with its `YYYY-MM-DD` date in both stored forms, so
    comparing the text against day bounds is a safe pre-filter that Parquet can
    use to skip row groups. The exact bound is applied after parsing.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("updated_at") >= F.lit(text_date_floor(start)))
    if end is not None:
        cond = cond & (F.col("updated_at") < F.lit(text_date_ceiling(end)))
    return raw.where(cond)


def landed_in_time(run_hour: int = 8) -> Column:
    """Whether a raw status row had landed when its day was run: before `run_hour` UTC on the day after its update.

    A row without a load time counts as late.
    """
    run = F.date_add(F.to_date(parse_utc_timestamp("updated_at")), 1).cast("timestamp") + F.expr(f"INTERVAL {int(run_hour)} HOURS")
    return F.coalesce(F.col("loaded_at") < run, F.lit(False))


def staged_updated_between(staged: DataFrame, start=None, end=None) -> DataFrame:
    """Staged rows with `start <= updated_at < end` (half-open; either bound optional)."""
    return batch_window_filter(staged, "updated_at", start, end)


def stage_orders_between(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Stage only the raw rows updated in `[start, end)`."""
    return staged_updated_between(stage_orders(raw_rows_updated_between(raw, start, end)), start, end)


def stage_users(raw: DataFrame) -> DataFrame:
    """One row per user id; repeated ids are exact copies and count once."""
    return raw.dropDuplicates(["user_id"]).select(
        F.col("user_id").cast("string").alias("user_id"),
        normalize_category("platform").alias("platform"),
        snake_case_label("acquisition_channel").alias("acquisition_channel"),
        normalize_code("ip_country").alias("ip_country"),
        parse_utc_timestamp("created_at").alias("created_at"),
    )


def stage_exchange_rates(raw: DataFrame) -> DataFrame:
    """Rates typed as decimal(38,9); the currency text is left exactly as stored."""
    return raw.select(F.col("currency"), F.col("usd_rate").cast("decimal(38,9)").alias("usd_rate"))
