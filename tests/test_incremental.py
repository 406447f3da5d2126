"""Upserts, daily windows, replay, backfill with resume, on small built tables."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from builders import status_rows, users, write_source
from roamcart.jobs import incremental
from roamcart.jobs.common import Models
from roamcart.operators.dedup import latest_by_place, latest_by_version
from roamcart.operators.merge import merge_upsert
from roamcart.plans import models


def _source(spark):
    log = status_rows(spark, [
        ("o1", "1", "2025-03-01 10:00:00", "2025-03-01 10:00:00", 10, "USD", "completed"),
        ("o2", "1", "2025-03-02 09:00:00", "2025-03-02 09:00:00", 12, "EUR", "completed"),
        ("o3", "2", "2025-03-02 11:00:00", "2025-03-02 11:00:00", 8, "USD", "failed"),
        ("o1", "1", "2025-03-01 10:00:00", "2025-03-03 08:00:00", 10, "USD", "refunded"),
        ("o4", "2", "2025-03-03 12:00:00", "2025-03-03T12:00:00.000000Z", 9, "USD", "completed"),
        ("o5", None, "2025-03-03 13:00:00", "2025-03-03 13:00:00", 7, "USD", "completed"),
        ("o6", "3", "2025-03-02 07:00:00", "2025-03-02 07:00:00", 7, "USD", "completed"),
        ("o6", "3", "2025-03-02 07:00:00", "2025-03-02 07:00:00", 7, "USD", "completed"),
        ("o7", "9", "2025-03-04 08:00:00", "2025-03-04 08:00:00", 7, "USD", "completed"),
    ])
    app_users = users(spark, [(1, "2025-02-01 00:00:00"), (2, "2025-02-02 00:00:00"),
                              (3, "2025-02-03 00:00:00"), (4, "2025-02-04 00:00:00")])
    return write_source(spark, tempfile.mkdtemp(prefix="roamcart-src-"), log, app_users)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_upsert_version_guard(spark):
    target = spark.createDataFrame([("a", 2, "new"), ("b", 1, "old")], "k string, v int, s string")
    batch = spark.createDataFrame([("a", 1, "older"), ("b", 1, "same"), ("c", 1, "fresh")],
                                  "k string, v int, s string")
    out = {r["k"]: r["s"] for r in merge_upsert(target, batch, "k", version=["v"]).collect()}
    assert out == {"a": "new", "b": "same", "c": "fresh"}
    plain = {r["k"]: r["s"] for r in merge_upsert(target, batch, "k").collect()}
    assert plain == {"a": "older", "b": "same", "c": "fresh"}


def test_daily_window_equals_full_refresh_for_affected_users(spark):
    src = _source(spark)
    start, end = dt.datetime(2025, 3, 3), dt.datetime(2025, 3, 4)
    root = tempfile.mkdtemp(prefix="roamcart-inc-")
    tables = incremental.full_refresh(spark, src, f"{root}/tables", before=start)
    before_rows = {tuple(r) for r in tables.orders_mart().collect()}
    affected = {r["user_id"] for r in
                incremental.run_window(spark, src, tables, start, end, f"{root}/w").collect()}
    assert affected == {"1", "2", None}
    after = tables.orders_mart()
    expected = models.orders_mart(Models(spark, src, before=end).numbered)
    is_affected = F.col("user_id").isin("1", "2") | F.col("user_id").isNull()
    assert _same(after.where(is_affected), expected.where(is_affected))
    untouched = {tuple(r) for r in after.where(~is_affected).collect()}
    assert untouched and untouched == {r for r in before_rows if r[28] not in ("1", "2", None)}
    customers = tables.customers_mart()
    full = Models(spark, src, before=end).customers
    assert _same(customers.where(F.col("user_id").isin("1", "2")),
                 full.where(F.col("user_id").isin("1", "2")))


def test_daily_run_reads_and_writes_the_buckets_of_its_customers(spark, monkeypatch):
    monkeypatch.setattr(incremental, "CUSTOMERS_PER_BUCKET", 2)
    day = "2025-03-{:02d} 10:00:00"
    log = status_rows(spark, [(f"o{u}-{d}", str(u), day.format(d), day.format(d), 5, "USD", "completed")
                              for u in range(60) for d in (1, 2)] + [
        ("o1-1", "2", day.format(1), day.format(9), 5, "USD", "completed"),  # changes its buyer
        ("o3-1", "3", day.format(5), day.format(9), 5, "USD", "completed")])  # changes its day
    src = write_source(spark, tempfile.mkdtemp(prefix="roamcart-src-"), log,
                       users(spark, [(u, "2025-02-01 00:00:00") for u in range(60)]))
    root = tempfile.mkdtemp(prefix="roamcart-inc-")
    tables = incremental.full_refresh(spark, src, f"{root}/tables", before=dt.datetime(2025, 3, 8))
    assert tables.buckets == 31
    tables.histories.replace(tables.numbered.read())
    reads = []
    read = type(tables.histories).read_partitions
    monkeypatch.setattr(type(tables.histories), "read_partitions",
                        lambda self, values: reads.append((self.root.split("/")[-1], values)) or read(self, values))
    incremental.run_window(spark, src, tables, dt.datetime(2025, 3, 9), dt.datetime(2025, 3, 10), f"{root}/w")
    assert len(dict(reads)["customer_histories"]) <= 2 and len(dict(reads)["customer_rollup"]) <= 2
    assert len(dict(reads)["latest_status"]) == 2
    want = Models(spark, src).numbered.where("user_id in ('2', '3')")
    for stored in (tables.numbered, tables.histories):
        rows = stored.read()
        assert rows.count() == 120 and rows.select("order_id").distinct().count() == 120
        assert _same(rows.where("user_id in ('2', '3')").select(want.columns), want)
    plan = read(tables.histories, [3])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part_date" in plan or "PartitionFilters: [(part_date" in plan


def test_copy_by_customer_is_made_only_if_few_buckets_are_read(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(incremental, "CUSTOMERS_PER_BUCKET", 2)
    day = "2025-03-{:02d} 10:00:00".format
    first = [(f"o{u}", str(u), day(1), day(1), 5, "USD", "completed") for u in range(40)]
    for name, buyers in (("few", range(2)), ("most", range(40))):
        log = status_rows(spark, first + [(f"p{u}", str(u), day(1), day(9), 5, "USD", "completed") for u in buyers])
        src = write_source(spark, f"{tmp_path}/{name}", log, users(spark, [(u, "2025-02-01 00:00:00") for u in range(40)]))
        tables = incremental.full_refresh(spark, src, f"{tmp_path}/{name}/tables", before=dt.datetime(2025, 3, 8))
        incremental.run_window(spark, src, tables, dt.datetime(2025, 3, 9), dt.datetime(2025, 3, 10), f"{tmp_path}/{name}/w")
        want = Models(spark, src).numbered
        assert _same(tables.numbered.read().select(want.columns), want)
        assert tables.histories.exists() == (name == "few")
        if name == "few":
            assert _same(tables.histories.read().select(want.columns), want)


def test_columns_of_small_tables_are_added_after_rows_are_dealt_out(spark, tmp_path):
    from roamcart.sources.tables import StoredTable, by_day

    table = StoredTable(spark, f"{tmp_path}/t", by_day("ts"), cluster_by=("k",))
    rows = spark.createDataFrame([("a", dt.datetime(2025, 1, 1)), ("b", dt.datetime(2025, 1, 2))], "k string, ts timestamp")

    def finish(df):
        return df.withColumn("name", F.upper("k"))

    plan = table._layout(rows, finish)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("AS name") < plan.index("RebalancePartitions")  # the upper steps of a plan come first
    assert {(r["k"], r["name"]) for r in table.replace(rows, finish).collect()} == {("a", "A"), ("b", "B")}


def test_replayed_window_does_not_go_back_in_time(spark):
    src = _source(spark)
    latest = incremental.replay_old_window(spark, src, loaded_until="2025-03-05T00:00:00Z",
                                           start="2025-03-01T00:00:00Z", end="2025-03-02T00:00:00Z")
    assert {r["order_id"]: r["status"] for r in latest.collect()}["o1"] == "refunded"
    assert _same(latest, Models(spark, src).latest)


def test_backfill_resumes_and_equals_full_refresh(spark):
    src = _source(spark)
    root = tempfile.mkdtemp(prefix="roamcart-backfill-")
    incremental.backfill(spark, src, root, max_windows=2)
    tables = incremental.backfill(spark, src, root)
    got = tables.customers_mart()
    full = Models(spark, src).customers
    with_orders = full.where(F.col("total_orders") > 0)
    assert _same(got, with_orders.select(*got.columns))
    assert incremental.reconcile(got, full.select(*got.columns)).collect() == [
        ("4", "missing_in_incremental")]


def test_upsert_moves_a_row_whose_partition_changed(spark):
    import tempfile as _t

    from roamcart.sources.tables import StoredTable, by_day

    root = _t.mkdtemp(prefix="roamcart-move-") + "/t"
    table = StoredTable(spark, root, by_day("ts"), cluster_by=("k",))
    d = dt.datetime
    table.replace(spark.createDataFrame([("a", d(2025, 1, 1), 1), ("b", d(2025, 1, 1), 1),
                                         ("c", d(2025, 1, 2), 1)], "k string, ts timestamp, v int"))
    # "b" moves within existing days; then "c" moves and leaves its day empty.
    table.upsert(spark.createDataFrame([("b", d(2025, 1, 2), 2)], "k string, ts timestamp, v int"), "k")
    out = table.upsert(spark.createDataFrame([("c", d(2025, 1, 3), 3)], "k string, ts timestamp, v int"), "k")
    assert sorted(tuple(r) for r in out.collect()) == [
        ("a", d(2025, 1, 1), 1), ("b", d(2025, 1, 2), 2), ("c", d(2025, 1, 3), 3)]


def test_daily_incremental_marts_on_sample_tables(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    start, end = incremental.DEFAULT_WINDOW_START, incremental.DEFAULT_WINDOW_END
    changed = incremental.changed_users_in_window(spark, source).collect()
    ids = [r[0] for r in changed if r[0] is not None]
    is_affected = F.col("user_id").isin(ids)
    if any(r[0] is None for r in changed):
        is_affected = is_affected | F.col("user_id").isNull()
    got = incremental.daily_incremental_orders(spark, source)
    expected = (models.orders_mart(Models(spark, source, before=end).numbered).where(is_affected)
                .unionByName(models.orders_mart(Models(spark, source, before=start).numbered)
                             .where(~F.coalesce(is_affected, F.lit(False)))))
    assert _same(got, expected)


def test_latest_rows_are_grouped_by_day_whatever_day_an_order_moves_to(spark):
    # Made-up orders: a third of them change their day of creation, some rows are copies or share an instant.
    at = "timestamp'2026-01-01' + make_dt_interval({})"
    rows = spark.range(600).selectExpr(
        "concat('o', id % 200) AS order_id", "if(id % 3 = 0, 'completed', 'failed') AS status",
        at.format("id % 200 % 7 + if(id % 200 % 3 = 0, id div 200, 0)") + " AS created_at",
        at.format("id div 200 % 2") + " AS updated_at")
    rows = rows.unionByName(rows.where("order_id < 'o3'"))
    version = ["updated_at", "status"]
    expected = sorted(latest_by_version(rows, "order_id", version).collect())
    for limit in (1_000, 0):  # few moved orders are broadcast, too many are not
        latest = latest_by_place(rows, "order_id", version, F.to_date("created_at"), max_broadcast_keys=limit)
        assert sorted(latest.collect()) == expected
        tasks = latest.select(F.to_date("created_at").alias("day"), F.spark_partition_id().alias("task")).distinct()
        assert tasks.count() == tasks.select("day").distinct().count() > 1
