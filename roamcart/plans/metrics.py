"""Named business metrics over the marts, evaluated by any grouping.

A metric is an aggregate `Column` over mart rows. Ratios are computed after
grouping from other metrics and are NULL when their divisor is 0. Evaluating a
set of metrics is one `groupBy(...).agg(...)`: partial aggregation runs before
the shuffle, so a huge group costs no more than a small one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamcart.functions.numeric import ratio
from roamcart.functions.time import trailing_window_value


def _order_aggregates(as_of=None) -> dict[str, Callable[[], Column]]:
    def trailing(days: int) -> Column:
        if as_of is None:
            raise ValueError("trailing metrics need as_of")
        return F.avg(trailing_window_value("customer_purchase_number", "order_created_at", as_of, days))

    return {
        # order_id is the mart's key, so counting it counts distinct orders.
        "total_orders": lambda: F.count("order_id").cast("bigint"),
        "unique_customers": lambda: F.count_distinct("user_id").cast("bigint"),
        "completed_orders": lambda: F.count_if(F.col("order_is_completed")).cast("bigint"),
        "refunded_orders": lambda: F.count_if(F.col("order_is_refunded")).cast("bigint"),
        "failed_orders": lambda: F.count_if(F.col("order_is_failed")).cast("bigint"),
        "first_purchases": lambda: F.count_if(F.col("is_first_purchase")).cast("bigint"),
        "avg_package_data_gigabytes": lambda: F.avg("order_package_data_gigabytes"),
        "avg_package_validity_days": lambda: F.avg("order_package_validity_days"),
        "avg_customer_purchase_number": lambda: F.avg("customer_purchase_number"),
        "avg_purchase_number_last_90d": lambda: trailing(90),
        "avg_purchase_number_last_365d": lambda: trailing(365),
        "avg_days_between_purchases": lambda: F.avg("days_since_previous_purchase"),
        "total_revenue_usd": lambda: F.sum(F.when(F.col("order_is_completed"), F.col("order_amount_usd"))).cast("decimal(38,9)"),
        "average_order_value_usd": lambda: F.avg(F.when(F.col("order_is_completed"), F.col("order_amount_usd"))).cast("double"),
        "new_customer_revenue_usd": lambda: F.sum(F.when(F.col("order_is_completed") & F.col("is_first_purchase"), F.col("order_amount_usd"))).cast("decimal(38,9)"),
        "repeat_customer_revenue_usd": lambda: F.sum(F.when(F.col("order_is_completed") & ~F.col("is_first_purchase"), F.col("order_amount_usd"))).cast("decimal(38,9)"),
    }


# Metrics computed from other metrics after grouping.
_ORDER_DERIVED: dict[str, tuple[Sequence[str], Callable[[], Column]]] = {
    "completion_rate": (("completed_orders", "total_orders"),
                        lambda: ratio("completed_orders", "total_orders")),
    "refund_rate": (("refunded_orders", "total_orders"),
                    lambda: ratio("refunded_orders", "total_orders")),
    "failure_rate": (("failed_orders", "total_orders"),
                     lambda: ratio("failed_orders", "total_orders")),
    "revenue_per_customer": (("total_revenue_usd", "unique_customers"),
                             lambda: ratio("total_revenue_usd", "unique_customers")),
    "repeat_purchases": (("completed_orders", "refunded_orders", "first_purchases"),
                         lambda: (F.col("completed_orders") + F.col("refunded_orders")
                                  - F.col("first_purchases")).cast("bigint")),
    "new_customer_rate": (("first_purchases", "completed_orders", "refunded_orders"),
                          lambda: ratio("first_purchases",
                                        F.col("completed_orders") + F.col("refunded_orders"))),
}

_CUSTOMER_AGGREGATES: dict[str, Callable[[], Column]] = {
    "total_customers": lambda: F.count("user_id").cast("bigint"),
    "sum_total_orders": lambda: F.sum("total_orders").cast("bigint"),
    "avg_orders_per_customer": lambda: F.avg("total_orders"),
    "avg_purchases_per_customer": lambda: F.avg("total_purchases"),
    "sum_revenue_usd": lambda: F.sum("total_revenue_usd").cast("decimal(38,9)"),
    "avg_customer_lifetime_days": lambda: F.avg("customer_lifetime_days"),
    "repeat_purchasers": lambda: F.count_if(F.col("is_repeat_purchaser")).cast("bigint"),
    "avg_days_to_second_purchase": lambda: F.avg("days_to_second_purchase"),
    "repeat_within_90d": lambda: F.count_if(F.col("has_repeat_within_90d")).cast("bigint"),
    "repeat_within_365d": lambda: F.count_if(F.col("has_repeat_within_365d")).cast("bigint"),
}

_CUSTOMER_DERIVED: dict[str, tuple[Sequence[str], Callable[[], Column]]] = {
    "repeat_purchaser_rate": (("repeat_purchasers", "total_customers"),
                              lambda: ratio("repeat_purchasers", "total_customers")),
    "avg_revenue_per_customer": (("sum_revenue_usd", "total_customers"),
                                 lambda: ratio("sum_revenue_usd", "total_customers")),
    "repeat_rate_90d": (("repeat_within_90d", "total_customers"),
                        lambda: ratio("repeat_within_90d", "total_customers")),
    "repeat_rate_365d": (("repeat_within_365d", "total_customers"),
                         lambda: ratio("repeat_within_365d", "total_customers")),
}

ORDER_METRICS = tuple(list(_order_aggregates()) + list(_ORDER_DERIVED))
CUSTOMER_METRICS = tuple(list(_CUSTOMER_AGGREGATES) + list(_CUSTOMER_DERIVED))


def _evaluate(mart: DataFrame, metrics: Sequence[str], by: Sequence[str | Column],
              where: str | Column | None, aggregates: dict[str, Callable[[], Column]],
              derived: dict[str, tuple[Sequence[str], Callable[[], Column]]]) -> DataFrame:
    rows = mart.where(F.expr(where) if isinstance(where, str) else where) if where is not None else mart
    needed: list[str] = []
    for m in metrics:
        if m in aggregates:
            needed.append(m)
        elif m in derived:
            needed.extend(derived[m][0])
        else:
            raise KeyError(f"unknown metric {m!r}")
    needed = list(dict.fromkeys(needed))
    by_cols = [F.col(b) if isinstance(b, str) else b for b in by]
    grouped = rows.groupBy(*by_cols).agg(*[aggregates[m]().alias(m) for m in needed])
    key_names = [c for c in grouped.columns if c not in needed]
    return grouped.select(*key_names, *[
        (F.col(m) if m in aggregates else derived[m][1]()).alias(m) for m in metrics])


def orders_metrics(orders: DataFrame, metrics: Sequence[str] = ORDER_METRICS,
                   by: Sequence[str | Column] = (), where: str | Column | None = None,
                   as_of=None) -> DataFrame:
    """Evaluate order metrics over the orders mart, grouped by `by`, optionally filtered.

    `as_of` anchors the trailing-window metrics (last 90 and 365 days).
    """
    if as_of is None:
        metrics = [m for m in metrics if m not in ("avg_purchase_number_last_90d",
                                                   "avg_purchase_number_last_365d")] \
            if metrics is ORDER_METRICS else metrics
    return _evaluate(orders, metrics, by, where, _order_aggregates(as_of), _ORDER_DERIVED)


def customers_metrics(customers: DataFrame, metrics: Sequence[str] = CUSTOMER_METRICS,
                      by: Sequence[str | Column] = (), where: str | Column | None = None) -> DataFrame:
    """Evaluate customer metrics over the customers mart, grouped by `by`, optionally filtered."""
    return _evaluate(customers, metrics, by, where, _CUSTOMER_AGGREGATES, _CUSTOMER_DERIVED)


# Columns listed when drilling into the rows behind a metric value.
DRILLDOWN_COLUMNS = {
    "total_orders": ["order_id", "order_status", "order_amount_usd", "order_created_at",
                     "order_destination_country_name"],
    "total_revenue_usd": ["order_id", "order_amount_usd", "order_status", "order_created_at",
                          "order_destination_country_name"],
    "unique_customers": ["user_id", "user_signup_platform", "user_signup_acquisition_channel",
                         "user_signup_ip_country_name"],
}


def metric_drilldown(orders: DataFrame, metric: str, where: str | Column | None = None) -> DataFrame:
    """The mart rows behind one value of `total_orders`, `total_revenue_usd` or `unique_customers`.

    Revenue drills into completed orders (with or without a USD amount);
    customers drill into distinct non-NULL buyers.
    """
    rows = orders.where(F.expr(where) if isinstance(where, str) else where) if where is not None else orders
    cols = DRILLDOWN_COLUMNS[metric]
    if metric == "total_revenue_usd":
        return rows.where(F.col("order_is_completed")).select(*cols)
    if metric == "unique_customers":
        return rows.where(F.col("user_id").isNotNull()).select(*cols).dropDuplicates(["user_id"])
    return rows.select(*cols)
