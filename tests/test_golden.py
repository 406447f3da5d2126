"""The four golden cases of the order models, plus skew-path equivalence."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from builders import countries, rates, status_rows, users
from roamcart.operators.sequencing import sequence_per_entity
from roamcart.plans import models, staging


def _models(spark, log, app_users, fx=None):
    staged = staging.stage_orders(log)
    latest = models.latest_status(staged)
    enriched = models.orders_enriched(latest, staging.stage_users(app_users),
                                      staging.stage_exchange_rates(fx if fx is not None else rates(spark)),
                                      countries(spark))
    return latest, enriched


def test_latest_status_keeps_newest_row(spark):
    log = status_rows(spark, [
        ("1", "100", "2025-01-01 00:00:00", "2025-01-01 00:00:00", 10, "USD", "completed"),
        ("1", "100", "2025-01-01 00:00:00", "2025-01-02 00:00:00", 10, "USD", "refunded"),
        ("2", "101", "2025-01-01 00:00:00", "2025-01-01 00:00:00", 10, "USD", "completed"),
        ("3", "102", "2025-01-01 00:00:00", "2025-01-01 00:00:00", 10, "USD", "completed"),
        ("3", "102", "2025-01-01 00:00:00", "2025-01-02T00:00:00.000000Z", 10, "USD", "completed"),
        ("3", "102", "2025-01-01 00:00:00", "2025-01-03 00:00:00", 10, "USD", "failed"),
        # same instant, different status: the greater status wins
        ("4", "103", "2025-01-01 00:00:00", "2025-01-05 00:00:00", 10, "USD", "completed"),
        ("4", "103", "2025-01-01 00:00:00", "2025-01-05 00:00:00", 10, "USD", "refunded"),
        ("4", "103", "2025-01-01 00:00:00", "2025-01-05 00:00:00", 10, "USD", "refunded"),
    ])
    latest = models.latest_status(staging.stage_orders(log))
    got = {r["order_id"]: (r["status"], r["updated_at"]) for r in latest.collect()}
    assert got == {
        "1": ("refunded", dt.datetime(2025, 1, 2)),
        "2": ("completed", dt.datetime(2025, 1, 1)),
        "3": ("failed", dt.datetime(2025, 1, 3)),
        "4": ("refunded", dt.datetime(2025, 1, 5)),
    }


def test_usd_conversion_golden(spark):
    log = status_rows(spark, [
        ("1", "100", "2025-01-01 00:00:00", "2025-01-01 00:00:00", 100, "EUR", "completed"),
        ("2", "100", "2025-01-01 00:00:00", "2025-01-01 00:00:00", 50, "usd ", "completed"),
        ("3", "100", "2025-01-01 00:00:00", "2025-01-01 00:00:00", 50, "XXX", "completed"),
    ])
    _, enriched = _models(spark, log, users(spark, [(100, "2024-12-01 00:00:00")]))
    got = {r["order_id"]: r["order_amount_usd"] for r in enriched.collect()}
    assert got == {"1": Decimal("108.695652174"), "2": Decimal("50.000000000"), "3": None}


def test_enriched_orders_worked_by_hand(spark):
    log = status_rows(spark, [
        ("a", "1", "2025-01-05 10:00:00", "2025-01-05 10:00:00", 9.2, " eur", " completed"),
        ("b", "7", "2025-01-06 10:00:00", "2025-01-07 10:00:00", 4, "USD", "FAILED"),  # 7 never signed up
        ("c", None, "2025-01-06 10:00:00", "2025-01-06 10:00:00", None, "USD", "refunded"),
    ]).withColumn("destination_country", F.when(F.col("order_id") == "b", " na").when(F.col("order_id") == "c", "QQ")
                  .otherwise(F.col("destination_country")))
    people = users(spark, [(1, "2024-12-01 08:00:00", "iOS", "Referral Link", "fr")])
    _, enriched = _models(spark, log, people)
    columns = ["order_id", "order_currency", "order_status", "order_is_failed", "order_card_country_name",
               "order_destination_country", "order_destination_country_name", "user_id", "user_signup_platform",
               "user_signup_acquisition_channel", "user_signup_ip_country_name", "user_signup_at", "order_amount_usd"]
    assert {tuple(r) for r in enriched.select(*columns).collect()} == {
        ("a", "EUR", "completed", False, "Albion", "FR", "Gallia", "1", "ios", "referral_link", "Gallia",
         dt.datetime(2024, 12, 1, 8), Decimal("10.000000000")),
        ("b", "USD", "failed", True, "Albion", "NA", "Namib", "7", None, None, None, None, Decimal("4.000000000")),
        ("c", "USD", "refunded", False, "Albion", "QQ", None, None, None, None, None, None, None)}


def _sequencing_log(spark):
    return status_rows(spark, [
        ("10", "200", "2025-01-01 00:00:00", "2025-01-01 00:00:00", 10, "USD", "completed"),
        ("11", "200", "2025-01-02 00:00:00", "2025-01-02 00:00:00", 10, "USD", "failed"),
        ("12", "200", "2025-01-05 00:00:00", "2025-01-05 00:00:00", 10, "USD", "completed"),
        ("13", "200", "2025-01-10 00:00:00", "2025-01-15 00:00:00", 10, "USD", "refunded"),
    ])


def test_sequencing_golden(spark):
    _, enriched = _models(spark, _sequencing_log(spark), users(spark, [(200, "2024-12-01 00:00:00")]))
    numbered = models.orders_numbered(enriched)
    got = {r["order_id"]: (r["customer_attempt_number"], r["customer_purchase_number"],
                           r["is_first_purchase"], r["days_since_previous_purchase"],
                           r["customer_prior_failures"])
           for r in numbered.collect()}
    assert got == {"10": (1, 1, True, None, 0), "11": (2, None, None, None, 0),
                   "12": (3, 2, False, 4, 1), "13": (4, 3, False, 5, 1)}


def test_customer_columns_golden(spark):
    log = status_rows(spark, [
        ("a1", "300", "2025-01-01 00:00:00", "2025-01-01 00:00:00", 10, "USD", "completed"),
        ("a2", "300", "2025-01-31 00:00:00", "2025-01-31 00:00:00", 10, "USD", "completed"),
        ("a3", "300", "2025-02-10 00:00:00", "2025-02-10 00:00:00", 10, "USD", "failed"),
        ("a4", "300", "2025-02-20 00:00:00", "2025-02-20 00:00:00", 10, "USD", "failed"),
        ("a5", "300", "2025-03-01 00:00:00", "2025-03-01 00:00:00", 10, "USD", "completed"),
        ("b1", "301", "2025-02-01 00:00:00", "2025-02-01 00:00:00", 10, "USD", "completed"),
        # an order of a user that is not registered
        ("c1", "999", "2025-02-01 00:00:00", "2025-02-01 00:00:00", 10, "USD", "completed"),
    ])
    app_users = users(spark, [(300, "2024-12-01 00:00:00"), (301, "2024-12-01 00:00:00"),
                              (302, "2024-12-01 00:00:00"), (302, "2024-12-01 00:00:00")])
    _, enriched = _models(spark, log, app_users)
    rollup = models.customer_rollup(models.orders_numbered(enriched))
    mart = models.customers_mart(staging.stage_users(app_users), rollup, countries(spark))
    got = {r["user_id"]: (r["total_orders"], r["total_purchases"], r["days_to_second_purchase"],
                          r["customer_lifetime_days"], r["is_repeat_purchaser"],
                          r["has_repeat_within_90d"], r["has_repeat_within_365d"],
                          r["ip_country_name"])
           for r in mart.collect()}
    assert got == {"300": (5, 3, 30, 59, True, True, True, "Albion"),
                   "301": (1, 1, None, 0, False, False, False, "Albion"),
                   "302": (0, 0, None, None, False, False, False, "Albion")}


def test_numbers_run_on_across_hours_and_days(spark):
    rows = []
    for i in range(60):
        status = "failed" if i % 7 == 3 else ("refunded" if i % 11 == 5 else "completed")
        at = f"2025-01-{1 + i // 12:02d} {i % 12 // 4:02d}:{i % 4:02d}:00"
        rows.append((f"h{i:03d}", "42", at, at, 10, "USD", status))
    rows += [("n1", None, "2025-01-01 05:00:00", "2025-01-01 05:00:00", 5, "USD", "completed"),
             ("n2", None, "2025-01-01 05:00:00", "2025-01-02 05:00:00", 5, "USD", "failed")]
    _, enriched = _models(spark, status_rows(spark, rows), users(spark, [(42, "2024-12-01 00:00:00")]))
    got = {r["order_id"]: r for r in models.orders_numbered(enriched).collect()}
    bought, failed, refunded, last = 0, 0, 0, None
    for i in range(60):
        row = got[f"h{i:03d}"]
        ok = i % 7 != 3
        assert row["customer_attempt_number"] == i + 1
        assert (row["customer_prior_failures"], row["customer_prior_refunds"]) == (failed, refunded)
        assert row["customer_purchase_number"] == (bought + 1 if ok else None)
        assert row["previous_purchase_at"] == (last if ok else None)
        if ok:
            bought, last = bought + 1, row["order_created_at"]
        failed += not ok
        refunded += ok and i % 11 == 5
    assert [got[k]["customer_attempt_number"] for k in ("n1", "n2")] == [1, 2]


def test_a_customer_with_very_many_orders_over_two_years(spark):
    orders = spark.range(250_000).select(
        F.lit("42").alias("user"), F.timestamp_seconds(F.lit(1_719_792_000) + F.col("id") * 252).alias("at"),
        F.format_string("%08d", "id").alias("order"), (F.col("id") % 5 == 0).alias("failed"), "id")
    got = sequence_per_entity(orders, "user", "at", "order", ~F.col("failed"), {"failures": "failed"})
    purchases = F.col("id") - F.floor((F.col("id") + 4) / 5) + 1
    wrong = got.where((F.col("attempt_number") != F.col("id") + 1)
                      | (F.col("failures") != F.floor((F.col("id") + 4) / 5))
                      | ~F.col("qualifying_number").eqNullSafe(F.when(~F.col("failed"), purchases)))
    assert got.count() == 250_000 and wrong.count() == 0
