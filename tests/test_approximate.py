"""Approximate medians and distinct counts stay within their stated tolerance."""

from __future__ import annotations

import math

from roamcart.jobs import equivalent_sql, reports
from rowcompare import duck_rows


def _sorted_values(sql: str, source: str, extra: dict[str, str]) -> dict:
    _, rows = duck_rows(sql, source, extra)
    groups: dict = {}
    for key, value in rows:
        groups.setdefault(key, []).append(value)
    return {k: sorted(v) for k, v in groups.items()}


def _median_ok(values: list, median) -> bool:
    n = len(values)
    middle = math.ceil(n / 2)
    slack = max(1, math.ceil(0.01 * n))
    positions = [i + 1 for i, v in enumerate(values) if v == median]
    return any(abs(p - middle) <= slack for p in positions)


def test_median_gap_by_destination(spark, data_dir, enriched_orders):
    source, extra = f"{data_dir}/sf0.01", {"orders_enriched": enriched_orders("sf0.01")}
    exact = _sorted_values(equivalent_sql.with_models(
        "select order_destination_country, days_since_previous_purchase from orders "
        "where days_since_previous_purchase is not null"), source, extra)
    got = reports.approx_median_gap_by_destination(spark, source).collect()
    assert len(got) == len(exact)
    for row in got:
        values = exact[row["order_destination_country"]]
        assert row["gaps"] == len(values) and _median_ok(values, row["median_days"])


def test_purchase_gap_medians(spark, data_dir, enriched_orders):
    source, extra = f"{data_dir}/sf0.01", {"orders_enriched": enriched_orders("sf0.01")}
    exact = _sorted_values(equivalent_sql.with_models(
        "select customer_purchase_number, days_since_previous_purchase from orders "
        "where customer_purchase_number between 2 and 8 and days_since_previous_purchase is not null"),
        source, extra)
    for row in reports.report_purchase_gaps(spark, source).collect():
        values = exact[row["purchase_num"]]
        assert row["orders"] == len(values) and _median_ok(values, row["median_days"])


def test_second_purchase_summary_median(spark, data_dir, enriched_orders):
    source, extra = f"{data_dir}/sf0.01", {"orders_enriched": enriched_orders("sf0.01")}
    exact = _sorted_values(equivalent_sql.with_models(
        "select 1, r.days_to_second_purchase from customer_rollup r join stage_users u"
        " on r.user_id = u.user_id where r.total_purchases > 1"), source, extra)[1]
    row = reports.report_second_purchase_summary(spark, source).collect()[0]
    assert row["repeat_customers"] == len(exact) and _median_ok(exact, row["median_days"])
    assert row["avg_days"] == round(sum(exact) / len(exact) + 1e-12, 1)


def test_unique_customers_by_day_within_tolerance(spark, data_dir, enriched_orders):
    source, extra = f"{data_dir}/sf0.01", {"orders_enriched": enriched_orders("sf0.01")}
    _, rows = duck_rows(equivalent_sql.with_models(
        "select cast(order_created_at as date), count(*), count(distinct user_id) from orders group by 1"),
        source, extra)
    exact = {r[0]: (r[1], r[2]) for r in rows}
    got = reports.approx_unique_customers_by_day(spark, source).collect()
    assert len(got) == len(exact)
    for row in got:
        orders, distinct = exact[row["order_day"]]
        assert row["orders"] == orders
        allowed = 1 if distinct < 20 else 0.05 * distinct
        assert abs(row["approx_customers"] - distinct) <= allowed
