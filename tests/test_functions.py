"""Cleaning, parsing and money expressions on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from roamcart.functions import (
    calendar_day_diff,
    convert_to_usd,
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


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0]["r"]


def test_trim_strips_unicode_whitespace(spark):
    assert _one(spark, utrim("v"), " \tUSD 　") == "USD"
    assert _one(spark, normalize_code("v"), " eur ") == "EUR"
    assert _one(spark, normalize_category("v"), "completed\t") == "completed"
    assert _one(spark, utrim("v"), None) is None


def test_snake_case_replaces_spaces_before_trimming(spark):
    assert _one(spark, snake_case_label("v"), " Apple Pay ") == "_apple_pay_"
    assert _one(spark, snake_case_label("v"), "Referral Link") == "referral_link"
    assert _one(spark, snake_case_label("v"), "Influencer ") == "influencer_"
    assert _one(spark, snake_case_label("v"), "") == ""


def test_user_sentinel_is_case_sensitive(spark):
    assert _one(spark, null_if_sentinel("v"), "None") is None
    assert _one(spark, null_if_sentinel("v"), "none") == "none"


def test_package_labels(spark):
    rows = spark.createDataFrame(
        [("Unlimited",), ("unlimited",), ("1.5GB - 1 Day",), ("3GB - 30 days",), ("500MB - 7 Days",),
         (" 10GB - 30 Days",), ("Unlimited ",), (None,), ("9" * 40 + "GB - 30 Days",)], "v string")
    out = rows.select(package_data_gigabytes("v").alias("g"), package_validity_days("v").alias("d"),
                      is_unlimited_package("v").alias("u")).collect()
    assert [tuple(r) for r in out] == [
        (None, None, True), (None, None, False), (5, None, False), (3, None, False), (None, 7, False),
        (10, 30, False), (None, None, True), (None, None, None), (None, 30, False)]


def test_surrogate_key_is_md5_of_parts(spark):
    import hashlib

    expected = hashlib.md5(b"order-1-2025-01-01 00:00:00").hexdigest()
    df = spark.createDataFrame([("order-1", "2025-01-01 00:00:00")], "a string, b string")
    assert df.select(surrogate_key("a", "b")).collect()[0][0] == expected


def test_usd_conversion_rounds_once_to_nine_places(spark):
    df = spark.createDataFrame(
        [(Decimal("100.00"), Decimal("0.920000")), (Decimal("50.00"), Decimal("1.000000")),
         (Decimal("10.00"), Decimal("0.000000")), (Decimal("10.00"), None), (None, Decimal("1.0")),
         (Decimal("-1.00"), Decimal("3.000000"))],
        "a decimal(18,2), r decimal(18,6)")
    out = df.select(convert_to_usd(F.col("a").cast("decimal(38,9)"), F.col("r").cast("decimal(38,9)"))
                    .alias("u"))
    assert out.schema["u"].dataType.simpleString() == "decimal(38,9)"
    assert [r["u"] for r in out.collect()] == [
        Decimal("108.695652174"), Decimal("50.000000000"), None, None, None, Decimal("-0.333333333")]


def test_day_gaps_are_calendar_days(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 2, 1), dt.datetime(2025, 1, 1, 23))],
                               "b timestamp, a timestamp")
    assert df.select(calendar_day_diff("b", "a")).collect()[0][0] == 1
