"""Window bounds, repeat flags, shares and medians on small built rows."""

from __future__ import annotations

import datetime as dt

from roamcart.operators.aggregates import (
    approx_median,
    batch_window_filter,
    changed_keys,
    repeat_flags,
    share_of_total,
)


def test_window_is_half_open(spark):
    d = dt.datetime
    df = spark.createDataFrame([("a", d(2025, 1, 1)), ("b", d(2025, 1, 1, 12)), ("c", d(2025, 1, 2)),
                                ("d", d(2024, 12, 31, 23, 59, 59))], "k string, ts timestamp")
    kept = {r.k for r in batch_window_filter(df, "ts", "2025-01-01T00:00:00Z", "2025-01-02T00:00:00Z").collect()}
    assert kept == {"a", "b"}
    users = spark.createDataFrame([(None, d(2025, 1, 1)), (None, d(2025, 1, 1, 1)), ("7", d(2025, 1, 1))],
                                  "k string, ts timestamp")
    assert sorted(r.k or "" for r in changed_keys(users, "k", "ts", d(2025, 1, 1), d(2025, 1, 2)).collect()) == ["", "7"]


def test_repeat_flags_day_90_counts_and_day_91_does_not(spark):
    df = spark.createDataFrame([(2, 90), (2, 91), (1, None), (3, 365)],
                               "total_purchases bigint, days_to_second_purchase bigint")
    rows = [tuple(r) for r in df.select(*repeat_flags(df)).collect()]
    assert rows == [(True, True, True), (True, False, True), (False, False, False), (True, False, True)]


def test_share_of_total_and_medians(spark):
    grouped = spark.createDataFrame([("x", 1), ("y", 2), ("z", 5)], "g string, n bigint")
    shares = {r.g: r.share for r in share_of_total(grouped, "n", places=1).collect()}
    assert shares == {"x": 12.5, "y": 25.0, "z": 62.5}
    values = spark.createDataFrame([(1,), (2,), (3,), (10,)], "v bigint")
    assert approx_median(values, "v", exact=True).collect()[0][0] == 2
    assert approx_median(values, "v").collect()[0][0] in (2, 3)
