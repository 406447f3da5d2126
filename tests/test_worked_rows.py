"""Reports and diagnostics on a few made-up orders, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import status_rows, users, write_source
from roamcart.jobs import diagnostics, modeling, planning, reports
from roamcart.operators.joins import convert_asof_rate, versions_by_month


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    log = status_rows(spark, [
        # user 1 fails, fails again two hours later, then buys after four more hours and once more in March
        ("a", "1", "2026-01-01 10:00:00", "2026-01-01 10:00:00", 10, "USD", "failed"),
        ("b", "1", "2026-01-01 12:00:00", "2026-01-01 12:00:00", 10, "USD", "failed"),
        ("c", "1", "2026-01-01 16:00:00", "2026-01-01 16:00:00", 10, "USD", "completed"),
        ("d", "1", "2026-03-01 00:00:00", "2026-03-01 00:00:00", 10, "USD", "completed"),
        # user 2 buys ten days after signup; the order is refunded a day later, with the refund row sent twice
        ("e", "2", "2026-05-30 00:00:00", "2026-05-30 00:00:00", 5, "USD", "completed"),
        ("e", "2", "2026-05-30 00:00:00", "2026-05-31 00:00:00", 5, "USD", "refunded"),
        ("e", "2", "2026-05-30 00:00:00", "2026-05-31 00:00:00", 5, "USD", "refunded"),
        # user 3 fails and never returns; an order without a buyer fails too
        ("f", "3", "2026-06-01 00:00:00", "2026-06-01 00:00:00", 5, "USD", "failed"),
        ("g", None, "2026-06-01 00:00:00", "2026-06-01 00:00:00", 5, "USD", "failed"),
    ])
    # The refund of e and the only row of f land after the runs for their days.
    late = ((F.col("order_id") == "e") & F.col("updated_at").startswith("2026-05-31")) | (F.col("order_id") == "f")
    log = log.withColumn("loaded_at", F.when(late, F.lit("2026-06-02 08:00:00").cast("timestamp")).otherwise(F.col("loaded_at")))
    people = users(spark, [(1, "2026-01-01 00:00:00"), (2, "2026-05-20 00:00:00", "iOS", "Referral Link", None),
                           (3, "2026-05-01 00:00:00", "Android", "Referral Link", "GB")])
    return write_source(spark, str(tmp_path_factory.mktemp("worked")), log, people)


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_coming_back(spark, source):
    assert _rows(reports.repeat_rate_by_signup_to_first_purchase_gap(spark, source)) == {
        ("same_day", 1, 1, 1.0, 1, 1.0), ("later", 1, 0, 0.0, 0, 0.0)}
    stages = reports.reengagement_list(spark, source).select("user_id", "days_since_last_purchase", "stage")
    assert _rows(stages) == {("1", 122, "churned"), ("2", 32, "nudge")}
    # Of three failures two are tried again, after 2 and 4 hours, and one of these works.
    assert _rows(reports.failed_attempt_recovery(spark, source)) == {("apple_pay", 3, 2, 1, 0, 1 / 3, 3.0)}


def test_status_history(spark, source):
    assert _rows(diagnostics.status_transitions(spark, source)) == {("completed", "refunded", 1, 1, 0, 24.0)}
    day = dt.datetime(2026, 5, 30)
    assert _rows(diagnostics.orders_missed_by_daily_runs(spark, source)) == {
        ("e", "2", "stale", "completed", day, "refunded", day + dt.timedelta(1), dt.date(2026, 5, 31)),
        ("f", "3", "missing", None, None, "failed", dt.datetime(2026, 6, 1), dt.date(2026, 6, 1))}


def test_month_ends_restate_earlier_months(spark, source):
    got = {(f"{r['order_month']:%m}", f"{r['as_of']:%m}"): tuple(r)[2:]
           for r in reports.revenue_restatement_by_month(spark, source).collect()}
    ten, five, none = Decimal(10), Decimal(5), Decimal(0)
    assert got == {
        **{("01", f"{a:02}"): (1, ten, none) for a in range(2, 8)},
        **{("03", f"{a:02}"): (1, ten, none) for a in range(4, 8)},
        # e is refunded within its own month, so no month end ever saw it completed
        ("05", "06"): (0, none, none), ("05", "07"): (0, none, none), ("06", "07"): (0, none, none)}
    log = status_rows(spark, [
        ("x", "1", "2026-01-05 00:00:00", "2026-01-05 00:00:00", 5, "USD", "completed"),
        ("x", "1", "2026-01-05 00:00:00", "2026-02-10 00:00:00", 5, "USD", "refunded")])
    folder = write_source(spark, f"{source}/refunded_later", log, users(spark, [(1, "2026-01-01 00:00:00")]))
    later = reports.revenue_restatement_by_month(spark, folder).select("completed_orders", "revenue_usd", "restated_usd")
    assert _rows(later) == {(1, five, none), (0, none, -five)}


def test_history_known_at_each_order(spark, tmp_path):
    log = status_rows(spark, [
        ("a", "1", "2026-01-01 00:00:00", "2026-01-01 00:00:00", 5, "USD", "completed"),
        ("a", "1", "2026-01-01 00:00:00", "2026-01-20 00:00:00", 5, "USD", "refunded"),
        ("b", "1", "2026-01-10 00:00:00", "2026-01-10 00:00:01", 5, "USD", "failed"),
        ("c", "1", "2026-01-10 00:00:00", "2026-01-10 00:00:00", 5, "USD", "pending"),
        ("d", "1", "2026-02-01 00:00:00", "2026-02-01 00:00:00", 5, "USD", "completed"),
        ("e", None, "2026-02-01 00:00:00", "2026-02-01 00:00:00", 5, "USD", "completed")])
    folder = write_source(spark, str(tmp_path), log, users(spark, [(1, "2026-01-01 00:00:00")]))
    got = modeling.customer_history_known_at_order(spark, folder).drop("user_id", "order_created_at")
    # At c, the outcome of b was not known yet.
    assert _rows(got) == {("a", 0, 0, 0, 0), ("b", 1, 0, 0, 0), ("c", 1, 0, 0, 1), ("d", 0, 1, 1, 1), ("e", 0, 0, 0, 0)}


def test_missing_countries(spark, source):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in diagnostics.missing_country_shares(spark, source).collect()}
    assert got["ip_country", "platform", "ios"] == (2, 1, 0.5, 1 / 3)
    assert got["ip_country", "month", "2026-05"] == (2, 1, 0.5, 1 / 3)
    assert got["card_country", "payment_method", "apple_pay"] == (7, 0, 0.0, 0.0)
    assert len(got) == 2 + 1 + 2 + 1 + 4


def test_long_rate_history_reaches_to_the_latest_order(spark):
    at = [dt.datetime(2026, m, 10) for m in (1, 2, 4, 9)]
    history = spark.createDataFrame(
        [("EUR", Decimal(2), at[0], at[1]), ("EUR", Decimal(4), at[1], None), ("USD", Decimal(1), at[3], None)],
        "currency string, usd_rate decimal(38,9), valid_from timestamp, valid_to timestamp")
    assert versions_by_month(history, "valid_from", "valid_to", str(at[2])).count() == 2 + 3
    orders = spark.createDataFrame([("EUR", Decimal(8), t) for t in at[:3]], "c string, a decimal(38,9), t timestamp")
    small, large = (_rows(convert_asof_rate(orders, history, "a", "c", "t", max_broadcast_rows=n)) for n in (10, 1))
    assert small == large and {r[-1] for r in large} == {Decimal(4), Decimal(2)}


def test_growth_and_plans(spark, tmp_path):
    day = "{} 12:00:00".format
    log = status_rows(spark, [
        # user 1 buys in January (twice, with overlapping plans) and May; user 2 in January and February
        *[(k, u, day(d), day(d), 10, "USD", "completed", p) for k, u, d, p in [
            ("a", "1", "2026-01-30", "3GB - 7 Days"), ("b", "1", "2026-01-31", "3GB - 1 Days"), ("c", "1", "2026-05-01", "1GB - 7 Days"),
            ("d", "2", "2026-01-30", "3GB - 1 Days"), ("e", "2", "2026-02-02", "Unlimited")]],
        ("f", None, day("2026-02-05"), day("2026-02-05"), 10, "USD", "completed", "3GB - 1 Days"),
        ("g", "3", day("2026-05-02"), day("2026-05-02"), 10, "USD", "failed", "3GB - 7 Days")])
    source = write_source(spark, str(tmp_path), log, users(spark, [(1, "2026-01-01 00:00:00")]))
    growth = {f"{r[0]:%m}": tuple(r)[1:] for r in planning.customer_growth_by_month(spark, source).collect()}
    assert growth == {"01": (2, 2, 0, 0, 0), "02": (1, 0, 1, 0, 1), "03": (0, 0, 0, 0, 1), "04": (0, 0, 0, 0, 0),
                      "05": (1, 0, 0, 1, 0)}
    plans = {f"{r[0]:%m-%d}": tuple(r)[2:] for r in planning.active_plans_by_day(spark, source).collect()}
    assert plans == {"01-30": (2, 2, 1), "01-31": (2, 1, 1), **{f"02-0{d}": (1, 1, 0) for d in range(1, 5)},
                     "02-05": (2, 1, 2), "05-01": (1, 1, 0), "05-02": (1, 1, 0)}


def test_destinations_of_the_same_customers(spark):
    orders = spark.createDataFrame(
        [("1", "FR", 1), ("1", "FR", 2), ("1", "ES", 3), ("2", "FR", 1), ("2", "ES", 2), ("3", "ES", 1), ("4", "IT", 1),
         ("4", None, 2), ("5", "FR", None), (None, "FR", 1), (None, "IT", 2)],
        "user_id string, order_destination_country string, customer_purchase_number bigint")
    assert _rows(planning.destinations_bought_together(spark, "", orders)) == {
        ("FR", "ES", 2, 1.0, 4 / 3), ("ES", "FR", 2, 2 / 3, 4 / 3)}
    assert planning.destinations_bought_together(spark, "", orders.limit(0)).count() == 0
