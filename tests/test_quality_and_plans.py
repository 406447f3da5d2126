"""Data checks report planted violations; plans stay JVM-side and avoid nested loops."""

from __future__ import annotations

import datetime as dt

from builders import status_rows, users, write_source

from roamcart.jobs import quality
from roamcart.jobs.common import Models
from roamcart.jobs.incremental import full_refresh
from roamcart.operators.quality import Check, run_checks
from roamcart.sources.tables import StoredTable


def test_checks_count_planted_violations(spark):
    # Made-up rows: a repeated id, a NULL id, an unknown status, a negative amount, an orphan.
    child = spark.createDataFrame(
        [("1", "completed", 5), ("1", "completed", -1), (None, "weird", 3), ("7", None, None)],
        "user_id string, status string, amount int")
    parent = spark.createDataFrame([("1",)], "user_id string")
    checks = [Check("t", "unique", "user_id"), Check("t", "not_null", "user_id"),
              Check("t", "accepted_values", "status", values=("completed",)),
              Check("t", "relationships", "user_id", severity="warn", parent="p", parent_field="user_id"),
              Check("t", "expression", "amount", expression="amount >= 0"),
              Check("t", "expression", "amount", expression="amount >= 0", where="status = 'weird'")]
    rows = [tuple(r) for r in run_checks({"t": child, "p": parent}, checks).collect()]
    assert [(r[1], r[3], r[5]) for r in rows] == [
        ("unique", 1, "error"), ("not_null", 1, "error"), ("accepted_values", 1, "error"),
        ("relationships", 1, "warn"), ("expression", 1, "error"), ("expression", 0, "pass")]


def test_model_checks_keep_only_the_numbered_columns_they_read(spark, tmp_path, monkeypatch):
    log = status_rows(spark, [("o1", "1", "2025-01-01 10:00:00", "2025-01-01 10:00:00", 5, "USD", "completed"),
                              ("o2", "1", "2025-01-03 10:00:00", "2025-01-03 10:00:00", -2, "USD", "completed")])
    source = write_source(spark, str(tmp_path), log, users(spark, [(1, "2024-12-01 00:00:00")]))
    checked = {}
    monkeypatch.setattr(quality, "run_checks", lambda tables, checks: checked.update(tables) or run_checks(tables, checks))
    failed = [(r["table_name"], r["column_name"]) for r in quality.quality_checks_models(spark, source).collect() if r["failures"]]
    assert failed == [("orders_enriched", "order_amount_usd")]
    assert set(checked["orders_numbered"].columns) == {
        "order_id", "user_id", "customer_attempt_number", "customer_purchase_number", "order_is_completed",
        "order_is_refunded", "order_is_failed", "order_created_at", "order_updated_at", "order_amount_usd"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_models_plan_without_python_or_nested_loops(spark, data_dir):
    m = Models(spark, f"{data_dir}/sf0.001")
    for df in (m.numbered, m.customers):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_numbered_orders_are_shuffled_once_before_they_are_stored(spark, tmp_path, monkeypatch):
    # Made-up orders of one customer, in one hour, over an hour's end and over midnight.
    times = ["2025-01-01 10:10:00", "2025-01-01 10:50:00", "2025-01-01 11:00:00", "2025-01-01 23:59:59", "2025-01-02 00:00:00"]
    log = status_rows(spark, [(f"o{i}", "1", at, at, 5, "USD", "failed" if i == 2 else "completed")
                              for i, at in enumerate(times, 1)])
    source = write_source(spark, str(tmp_path), log, users(spark, [(1, "2024-12-01 00:00:00")]))
    plans, write = {}, StoredTable._write

    def noted(table, df, path, dynamic):
        plans[path.rsplit("/", 1)[1]] = _plan(df)
        write(table, df, path, dynamic)

    monkeypatch.setattr(StoredTable, "_write", noted)
    tables = full_refresh(spark, source, f"{tmp_path}/tables")
    # The sums of the hours are shuffled twice, the orders once.
    assert plans["orders_numbered"].count("Exchange hashpartitioning") == 3 and "Join" not in plans["orders_numbered"]
    assert "Sort [_day" not in plans["orders_numbered"], "sorted by customer first: most rows differ in it"
    rows = {r["order_id"]: r for r in tables.numbered.read().collect()}
    assert [rows[f"o{i}"]["customer_attempt_number"] for i in range(1, 6)] == [1, 2, 3, 4, 5]
    assert [rows[f"o{i}"]["customer_purchase_number"] for i in range(1, 6)] == [1, None, 2, 3, 4]
    assert [rows[f"o{i}"]["customer_prior_failures"] for i in range(1, 6)] == [0, 0, 1, 1, 1]
    assert [str(rows[f"o{i}"]["previous_purchase_at"]) for i in (1, 3, 4, 5)] == ["None", times[0], times[2], times[3]]


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    m = Models(spark, f"{data_dir}/sf0.001", before=dt.datetime(2025, 1, 1))
    text = m.staged_orders.select("order_id")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(updated_at), LessThan(updated_at,2025-01-02)]" in text


def test_latest_status_reduces_before_the_shuffle(spark, data_dir):
    text = Models(spark, f"{data_dir}/sf0.001").latest._jdf.queryExecution().executedPlan().toString()
    exchange = text.index("Exchange hashpartitioning(order_id")
    assert "partial_max" in text[exchange:], "map-side partial aggregate must sit below the shuffle"


def test_upsert_rewrites_only_touched_partitions(spark):
    import os
    import tempfile

    from roamcart.sources.tables import PARTITION_COLUMN, by_day

    root = tempfile.mkdtemp(prefix="roamcart-touch-") + "/t"
    table = StoredTable(spark, root, by_day("ts"), cluster_by=("k",))
    d = dt.datetime
    table.replace(spark.createDataFrame([(f"k{i}", d(2025, 1, 1 + i), i) for i in range(5)],
                                        "k string, ts timestamp, v int"))

    def files(day):
        folder = f"{root}/{PARTITION_COLUMN}={day}"
        return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))

    before = {day: files(day) for day in ("2025-01-01", "2025-01-03", "2025-01-05")}
    table.upsert(spark.createDataFrame([("k2", d(2025, 1, 3), 20), ("new", d(2025, 1, 3), 7)],
                                       "k string, ts timestamp, v int"), "k")
    assert files("2025-01-01") == before["2025-01-01"]
    assert files("2025-01-05") == before["2025-01-05"]
    assert files("2025-01-03") != before["2025-01-03"]
    assert sorted((r.k, r.v) for r in table.read().collect()) == [
        ("k0", 0), ("k1", 1), ("k2", 20), ("k3", 3), ("k4", 4), ("new", 7)]
