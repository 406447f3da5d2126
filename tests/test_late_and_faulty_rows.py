"""Late rows, faulty orders, daily totals from a stream and repurchase scores (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import status_rows, users, write_source
from roamcart.jobs import scoring
from roamcart.jobs.builds import build_without_faulty_orders
from roamcart.jobs.common import Models
from roamcart.jobs.incremental import full_refresh, reconcile
from roamcart.plans.models import latest_status
from roamcart.plans.staging import stage_orders
from roamcart.sources.raw import read_app_users, read_fx_rates
from roamcart.streaming import status_stream

PEOPLE = [(i, "2026-01-01 00:00:00") for i in range(1, 7)]


def _same(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_faulty_orders_are_set_aside(spark, tmp_path):
    day = "2026-01-{:02} 00:00:00".format
    rows = [("a", "1", day(1), day(1), 10, "USD", "completed"), ("b", "1", day(2), day(2), 10, "USD", "pending"),
            ("c", "1", day(3), day(3), 10, "USD", "completed"), ("d", None, day(1), day(1), -5, "USD", "completed"),
            # only the latest row of an order counts, and unknown buyers, amounts and statuses pass
            ("e", "2", day(1), day(1), -5, "USD", "completed"), ("e", "2", day(1), day(2), 5, "USD", "refunded"),
            ("f", "99", day(1), day(1), None, "USD", None)]
    source = write_source(spark, f"{tmp_path}/in", status_rows(spark, rows), users(spark, PEOPLE))
    tables = build_without_faulty_orders(spark, source, f"{tmp_path}/out")
    orders = {r["order_id"]: (r["customer_attempt_number"], r["customer_purchase_number"]) for r in tables.orders_mart().collect()}
    assert orders == {"a": (1, 1), "c": (2, 2), "e": (1, 1), "f": (1, None)}
    faults = spark.read.parquet(f"{tmp_path}/out/quarantine").select("order_id", "failed_check").collect()
    assert sorted(map(tuple, faults)) == [("b", "order_status: accepted_values"), ("d", "order_amount_usd: expression"),
                                          ("d", "user_id: not_null")]
    sums = tables.customers_mart().where("total_orders > 0").select("user_id", "total_orders", "total_revenue_usd").collect()
    assert set(map(tuple, sums)) == {("1", 2, Decimal(20)), ("2", 1, Decimal(0))}


SALES = [
    [("a", "1", "2026-01-01 00:00:00", "2026-01-01 00:00:00", 5, "USD", "completed"),
     ("b", "2", "2026-01-02 00:00:00", "2026-01-02 00:00:00", 5, "USD", "completed"),
     ("c", "2", "2026-01-02 00:00:00", "2026-01-02 00:00:00", 3, "???", "completed")],
    # a moves to another day, b is refunded
    [("a", "1", "2026-01-03 00:00:00", "2026-01-04 00:00:00", 5, "USD", "completed"),
     ("b", "2", "2026-01-02 00:00:00", "2026-01-05 00:00:00", 5, "USD", "refunded")],
    # rows sent again and an older one
    [("b", "2", "2026-01-02 00:00:00", "2026-01-02 00:00:00", 5, "USD", "completed"),
     ("d", "3", "2026-01-03 00:00:00", "2026-01-03 00:00:00", 4, "USD", "failed")],
]


def test_daily_sales_follow_the_stream(spark, tmp_path, monkeypatch):
    source = write_source(spark, f"{tmp_path}/in", status_rows(spark, []), users(spark, PEOPLE))
    sales = status_stream.DailySales(spark, f"{tmp_path}/out", Models(spark, source).rates)

    def land(i: int) -> None:
        status_rows(spark, SALES[i]).coalesce(1).write.parquet(f"{tmp_path}/landing/batch={i}")

    def run() -> None:
        status_stream.consume_landed(spark, f"{tmp_path}/landing/batch=*", f"{tmp_path}/checkpoint", sales.apply, 1)

    assert sales.read().count() == 0
    land(0)
    run()
    assert [tuple(r) for r in sales.read().orderBy("order_day").collect()] == [
        (dt.date(2026, 1, 1), 1, 1, 0, 0, Decimal(5)), (dt.date(2026, 1, 2), 2, 2, 0, 0, Decimal(5))]
    # The run stops after a has left its day, before the totals are counted.
    land(1)
    with monkeypatch.context() as stopped:
        stopped.setattr(sales, "_count", lambda days: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            run()
    land(2)
    run()
    assert [tuple(r) for r in sales.read().orderBy("order_day").collect()] == [
        (dt.date(2026, 1, 2), 2, 1, 1, 0, Decimal(0)), (dt.date(2026, 1, 3), 2, 1, 0, 1, Decimal(5))]


def test_daily_sales_equal_totals_of_the_whole_log(spark, data_dir):
    m = Models(spark, f"{data_dir}/sf0.001")
    expected = status_stream.daily_totals(latest_status(m.staged_orders), m.rates)
    assert _same(status_stream.stream_daily_sales(spark, f"{data_dir}/sf0.001"), expected)


def test_recent_buyers_score_higher(spark):
    """Half of the customers buy every 30 days; the others stop after one purchase."""
    as_of, draw = dt.datetime(2026, 1, 1), random.Random(5)
    rows = []
    for user in range(400):
        first = as_of - dt.timedelta(days=draw.uniform(1, 500))
        bought = [first + dt.timedelta(days=30 * i) for i in range(20 if user % 2 else 1)]
        rows += [(str(user), t) for t in bought]
    purchases = spark.createDataFrame(rows, "user_id string, created_at timestamp")
    scores = scoring.repurchase_chances(purchases, as_of).collect()
    assert len(scores) == 400 and all(0 < r["repurchase_probability"] < 1 for r in scores)
    known = {r["user_id"]: r["known_purchases"] for r in scores}
    assert known == {u: sum(t < as_of for v, t in rows if v == u) for u in known}
    regular = [r["repurchase_probability"] for r in scores if r["known_purchases"] > 1]
    gone = [r["repurchase_probability"] for r in scores if r["known_purchases"] == 1 and (as_of - r["last_purchase_at"]).days > 60]
    assert min(regular) > 0.8 and max(gone) < 0.2
    # Later purchases change nothing, and without a past everyone gets the same chance.
    assert _same(scoring.purchase_states(purchases.where(F.col("created_at") < F.lit(as_of)), [as_of]).drop("bought_again"),
                 scoring.purchase_states(purchases, [as_of]).drop("bought_again"))
    new = spark.createDataFrame([("1", as_of - dt.timedelta(1)), ("2", as_of - dt.timedelta(2))], purchases.schema)
    assert {r["repurchase_probability"] for r in scoring.repurchase_chances(new, as_of).collect()} == {0.5}
