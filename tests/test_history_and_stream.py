"""Rate history (type-2) and the status stream, on small built inputs."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from builders import status_rows
from roamcart.jobs.rates import RateHistoryTable, rate_history
from roamcart.operators.joins import convert_asof_rate
from roamcart.operators.scd2 import SnapshotError
from roamcart.plans import models, staging
from roamcart.sources.raw import FX_RATE_PULLS_SCHEMA
from roamcart.streaming.status_stream import run_status_stream


def _pulls(spark):
    d = dt.datetime
    rows = [("EUR", "0.92", d(2025, 1, 1, 6)), ("USD", "1", d(2025, 1, 1, 6)),
            ("EUR", "0.92", d(2025, 1, 2, 6)), ("USD", "1", d(2025, 1, 2, 6)),
            ("EUR", "0.92", d(2025, 1, 2, 6)),                        # exact copy
            ("EUR", "0.88", d(2025, 1, 3, 6)),                        # USD missing this day
            ("EUR", "0.88", d(2025, 1, 4, 6)), ("USD", "1", d(2025, 1, 4, 6)),
            ("VND", "25000", d(2025, 1, 4, 6))]
    return spark.createDataFrame([(c, Decimal(v), t) for c, v, t in rows], FX_RATE_PULLS_SCHEMA)


def test_history_from_all_pulls_equals_applying_them_in_order(spark):
    pulls = _pulls(spark)
    batch = rate_history(pulls)
    table = RateHistoryTable(spark, tempfile.mkdtemp(prefix="roamcart-rates-") + "/h")
    for (at,) in sorted(pulls.select("pulled_at").distinct().collect()):
        table.apply_pull(pulls.where(pulls.pulled_at == at), at)
    stepwise = table.read()
    assert batch.exceptAll(stepwise).count() == 0 and stepwise.exceptAll(batch).count() == 0
    eur = [(r.usd_rate, r.valid_from, r.valid_to) for r in batch.where("currency = 'EUR'").orderBy("valid_from").collect()]
    assert eur == [(Decimal("0.920000000"), dt.datetime(2025, 1, 1, 6), dt.datetime(2025, 1, 3, 6)),
                   (Decimal("0.880000000"), dt.datetime(2025, 1, 3, 6), None)]
    assert batch.where("currency = 'USD'").count() == 1
    with pytest.raises(SnapshotError):
        table.apply_pull(pulls.where(pulls.pulled_at == dt.datetime(2025, 1, 2, 6)),
                         dt.datetime(2025, 1, 2, 6))


def test_conflicting_pull_is_rejected(spark):
    bad = spark.createDataFrame([("EUR", Decimal("0.9"), dt.datetime(2025, 1, 1)),
                                 ("EUR", Decimal("0.8"), dt.datetime(2025, 1, 1))], FX_RATE_PULLS_SCHEMA)
    with pytest.raises(SnapshotError):
        rate_history(bad).collect()


def test_asof_conversion_boundaries(spark):
    history = rate_history(_pulls(spark))
    orders = spark.createDataFrame(
        [("a", "EUR", dt.datetime(2025, 1, 3, 6), Decimal("88")),     # exactly at a change
         ("b", "EUR", dt.datetime(2024, 12, 31), Decimal("1")),       # before the first version
         ("c", "EUR", dt.datetime(2025, 1, 2, 12), Decimal("92"))],
        "order_id string, cur string, ts timestamp, amount decimal(38,9)")
    got = {r.order_id: r.amount_usd_asof for r in convert_asof_rate(orders, history, "amount", "cur", "ts").collect()}
    assert got == {"a": Decimal("100.000000000"), "b": None, "c": Decimal("100.000000000")}
    small = convert_asof_rate(orders, history, "amount", "cur", "ts", max_broadcast_rows=1)
    assert {r.order_id: r.amount_usd_asof for r in small.collect()} == got


def test_stream_survives_restart_and_equals_batch(spark):
    landing = tempfile.mkdtemp(prefix="roamcart-landing-")
    work = tempfile.mkdtemp(prefix="roamcart-stream-")
    parts = [
        [("o1", "1", "2025-01-01 00:00:00", "2025-01-01 00:00:00", 5, "USD", "completed"),
         ("o2", "2", "2025-01-01 00:00:00", "2025-01-01 00:00:00", 5, "USD", "completed")],
        [("o1", "1", "2025-01-01 00:00:00", "2025-01-09 00:00:00", 5, "USD", "refunded"),
         ("o2", "2", "2025-01-01 00:00:00", "2025-01-01 00:00:00", 5, "USD", "completed")],
        # lands late: older than what is stored for o1
        [("o1", "1", "2025-01-01 00:00:00", "2025-01-02 00:00:00", 5, "USD", "completed"),
         ("o3", "3", "2025-01-03 00:00:00", "2025-01-03 00:00:00", 5, "USD", "failed")],
    ]
    frames = [status_rows(spark, p) for p in parts]
    for i, f in enumerate(frames[:2]):
        f.coalesce(1).write.parquet(f"{landing}/batch={i}")
    run_status_stream(spark, f"{landing}/batch=*", f"{work}/latest", f"{work}/ckpt", max_files_per_trigger=1)
    frames[2].coalesce(1).write.parquet(f"{landing}/batch=2")
    out = run_status_stream(spark, f"{landing}/batch=*", f"{work}/latest", f"{work}/ckpt",
                            max_files_per_trigger=1)
    everything = frames[0].unionByName(frames[1]).unionByName(frames[2])
    expected = models.latest_status(staging.stage_orders(everything))
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
    assert {r.order_id: r.status for r in out.collect()} == {"o1": "refunded", "o2": "completed", "o3": "failed"}
