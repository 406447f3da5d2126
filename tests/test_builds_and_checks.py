"""Full builds, scheduled runs and their checks on made-up rows with planted faults."""

from __future__ import annotations

import datetime as dt
import shutil
from decimal import Decimal

import pytest

from builders import rates, status_rows, users, write_source
from roamcart.jobs import builds, quality
from roamcart.sources.raw import FX_RATE_PULLS_SCHEMA
from roamcart.sources.tables import PARTITION_COLUMN, StoredTable, by_day, path_exists


@pytest.fixture(scope="module")
def faulty(spark, tmp_path_factory):
    log = status_rows(spark, [
        ("a", "1", "2026-03-01 10:00:00", "2026-03-01 10:00:00", 10, "USD", "completed"),
        ("a", "1", "2026-03-01 10:00:00", "2026-03-01 10:00:00", 10, "USD", "completed"),  # sent twice
        ("b", None, "2026-03-01 11:00:00", "2026-03-01 11:00:00", 10, "USD", "completed"),  # no buyer
        ("c", "9", "2026-03-02 10:00:00", "2026-03-02 10:00:00", 10, "USD", "pending"),  # unknown buyer and status
        ("d", "2", "2026-03-02 11:00:00", "2026-03-02 11:00:00", -4, "USD", "completed"),  # negative amount
        ("a", "1", "2026-03-01 10:00:00", "2026-03-10 09:00:00", 10, "USD", "refunded"),
        ("e", "1", "2026-03-10 10:00:00", "2026-03-10 10:00:00", 7, "EUR", "completed"),
    ])
    people = users(spark, [(1, "2026-02-01 00:00:00"), (2, "2026-02-02 00:00:00"), (3, "2026-02-03 00:00:00")])
    folder = write_source(spark, str(tmp_path_factory.mktemp("faulty")), log, people,
                          rates(spark, [("USD", "1"), ("EUR", "0.5")]))
    pulls = [("USD", 1, 9), ("EUR", 2, 9), ("USD", 1, 10), ("EUR", 2, 10), ("USD", 1, 11), ("EUR", 4, 11), ("VND", 9, 11)]
    spark.createDataFrame([(c, Decimal(v), dt.datetime(2026, 3, d, 6)) for c, v, d in pulls],
                          FX_RATE_PULLS_SCHEMA).write.parquet(f"{folder}/fx_rate_pulls.parquet")
    return folder


def _failures(report):
    return {(r["table_name"], r["check_name"], r["column_name"]): (r["failures"], r["outcome"])
            for r in report.collect() if r["failures"]}


def test_check_suites_count_planted_faults(spark, faulty):
    assert _failures(quality.quality_checks_sources(spark, faulty)) == {
        ("order_status_log", "not_null", "user_id"): (1, "error")}
    assert _failures(quality.quality_checks_staging(spark, faulty)) == {
        ("stage_orders", "unique", "order_status_key"): (1, "error"), ("stage_orders", "not_null", "user_id"): (1, "warn"),
        ("stage_orders", "relationships", "user_id"): (1, "warn"), ("stage_orders", "accepted_values", "status"): (1, "error")}
    of_orders = {("not_null", "user_id"): (1, "error"), ("relationships", "user_id"): (1, "warn")}
    assert _failures(quality.quality_checks_models(spark, faulty)) == {
        **{(t, *k): v for t in ("latest_status", "orders_enriched", "orders_numbered", "customer_rollup")
           for k, v in of_orders.items()},
        ("orders_enriched", "expression", "order_amount_usd"): (1, "error"),
        ("customer_rollup", "expression", "total_revenue_usd"): (1, "error")}
    assert _failures(quality.quality_checks_marts(spark, faulty)) == {
        **{("orders", *k): v for k, v in of_orders.items()}, ("orders", "accepted_values", "order_status"): (1, "error")}


def test_builds_publish_both_marts(spark, faulty):
    orders = {r["order_id"]: r for r in builds.build_orders_mart(spark, faulty).collect()}
    assert {o: (r["order_status"], r["customer_attempt_number"], r["order_amount_usd"]) for o, r in orders.items()} == {
        "a": ("refunded", 1, 10), "b": ("completed", 1, 10), "c": ("pending", 1, 10), "d": ("completed", 1, -4),
        "e": ("completed", 2, 14)}
    assert spark.table("orders").count() == 5
    customers = {r["user_id"]: r for r in builds.build_customers_mart(spark, faulty).collect()}
    assert {u: (r["total_orders"], r["total_purchases"], r["total_revenue_usd"], r["days_to_second_purchase"],
                r["is_repeat_purchaser"]) for u, r in customers.items()} == {
        "1": (2, 2, 14, 9, True), "2": (1, 1, -4, None, False), "3": (0, 0, 0, None, False)}


def test_an_error_stops_the_layers_above(spark, faulty, tmp_path):
    with pytest.raises(builds.CheckFailed, match="stage_orders"):
        builds.build_all(spark, faulty, str(tmp_path), block_on_error=True)
    assert path_exists(spark, f"{tmp_path}/tables/stage_orders")
    assert not path_exists(spark, f"{tmp_path}/tables/latest_status")


def test_an_error_in_one_table_stops_the_next(spark, tmp_path):
    log = status_rows(spark, [("a", None, "2026-03-01 10:00:00", "2026-03-01 10:00:00", 10, "USD", "completed")])
    folder = write_source(spark, f"{tmp_path}/raw", log, users(spark, [(1, "2026-02-01 00:00:00")]))
    with pytest.raises(builds.CheckFailed, match="latest_status.user_id"):  # staging only warns of a missing buyer
        builds.build_all(spark, folder, str(tmp_path), block_on_error=True)
    assert path_exists(spark, f"{tmp_path}/tables/latest_status")
    assert not path_exists(spark, f"{tmp_path}/tables/orders_enriched")


def test_an_interrupted_overwrite_is_completed(spark, tmp_path, monkeypatch):
    root = f"{tmp_path}/t"
    schema = "k string, ts timestamp, v int"
    first, second = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    table = StoredTable(spark, root, by_day("ts"))
    table.replace(spark.createDataFrame([("a", first, 1), ("b", second, 1)], schema))
    write = StoredTable._write

    def stop(self, df, path, dynamic):
        if path == root:  # the old files of a day are gone, the new ones not there yet
            shutil.rmtree(f"{root}/{PARTITION_COLUMN}=2026-01-01")
            raise OSError("stopped")
        write(self, df, path, dynamic)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(StoredTable, "_write", stop)
        table.upsert(spark.createDataFrame([("a", first, 2)], schema), "k")
    again = StoredTable(spark, root, by_day("ts"), count_changes=True)
    rows = again.upsert(spark.createDataFrame([("b", second, 3), ("c", second, 3)], schema), "k").collect()
    assert sorted(tuple(r) for r in rows) == [("a", first, 2), ("b", second, 3), ("c", second, 3)]
    assert again.changes == (1, 1)
