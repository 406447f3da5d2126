"""Metric jobs over the orders and customers marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamcart.functions.time import instant_literal, month_start
from roamcart.jobs.common import customers_mart_of, orders_mart_of
from roamcart.plans.metrics import customers_metrics, metric_drilldown, orders_metrics


def order_metrics_by_month(spark: SparkSession, source_dir: str,
                           orders: DataFrame | None = None) -> DataFrame:
    """Monthly order counts, customers, status rates and new-customer rate."""
    orders = orders_mart_of(spark, source_dir, orders)
    return orders_metrics(
        orders,
        ["total_orders", "unique_customers", "completed_orders", "refunded_orders", "failed_orders",
         "first_purchases", "repeat_purchases", "completion_rate", "refund_rate", "failure_rate",
         "new_customer_rate"],
        by=[month_start("order_created_at").alias("order_month")],
    )


def revenue_metrics_by_destination(spark: SparkSession, source_dir: str,
                                   orders: DataFrame | None = None) -> DataFrame:
    """Revenue, order value and new versus repeat revenue per travel destination."""
    orders = orders_mart_of(spark, source_dir, orders)
    return orders_metrics(
        orders,
        ["unique_customers", "total_revenue_usd", "average_order_value_usd",
         "new_customer_revenue_usd", "repeat_customer_revenue_usd", "revenue_per_customer"],
        by=["order_destination_country", "order_destination_country_name"],
    )


def purchase_metrics_by_channel(spark: SparkSession, source_dir: str,
                                as_of="2026-07-01T00:00:00Z",
                                orders: DataFrame | None = None) -> DataFrame:
    """Purchase-sequence and package averages per acquisition channel, with trailing views."""
    orders = orders_mart_of(spark, source_dir, orders)
    return orders_metrics(
        orders,
        ["avg_customer_purchase_number", "avg_purchase_number_last_90d",
         "avg_purchase_number_last_365d", "avg_days_between_purchases",
         "avg_package_data_gigabytes", "avg_package_validity_days"],
        by=["user_signup_acquisition_channel"], as_of=as_of,
    )


def orders_metrics_by_payment_method(spark: SparkSession, source_dir: str,
                                     orders: DataFrame | None = None) -> DataFrame:
    """Order volume, completion and failure rates and revenue per cleaned payment method."""
    orders = orders_mart_of(spark, source_dir, orders)
    return orders_metrics(
        orders,
        ["total_orders", "completed_orders", "failed_orders", "completion_rate", "failure_rate",
         "total_revenue_usd"],
        by=["order_payment_method"],
    )


def customers_metrics_overall(spark: SparkSession, source_dir: str,
                              customers: DataFrame | None = None) -> DataFrame:
    """Every customer metric over the whole customers mart, in one row."""
    return customers_metrics(
        customers_mart_of(spark, source_dir, customers),
        ["total_customers", "sum_total_orders", "avg_orders_per_customer",
         "avg_purchases_per_customer", "sum_revenue_usd", "avg_customer_lifetime_days",
         "repeat_purchasers", "avg_days_to_second_purchase", "repeat_within_90d",
         "repeat_within_365d", "repeat_purchaser_rate", "avg_revenue_per_customer",
         "repeat_rate_90d", "repeat_rate_365d"],
    )


def customers_metrics_by_cohort(spark: SparkSession, source_dir: str,
                                customers: DataFrame | None = None) -> DataFrame:
    """Customer metrics per acquisition cohort (month of first purchase)."""
    return customers_metrics(
        customers_mart_of(spark, source_dir, customers),
        ["total_customers", "avg_purchases_per_customer", "sum_revenue_usd", "repeat_purchasers",
         "repeat_purchaser_rate", "avg_days_to_second_purchase", "repeat_rate_90d"],
        by=["acquisition_cohort_month"],
    )


def customers_metrics_by_channel_platform(spark: SparkSession, source_dir: str,
                                          customers: DataFrame | None = None) -> DataFrame:
    """Customer value and retention per acquisition channel and signup platform."""
    return customers_metrics(
        customers_mart_of(spark, source_dir, customers),
        ["total_customers", "avg_orders_per_customer", "avg_customer_lifetime_days",
         "sum_revenue_usd", "avg_revenue_per_customer", "repeat_rate_365d"],
        by=["acquisition_channel", "platform"],
    )


def customers_metrics_by_ip_country(spark: SparkSession, source_dir: str,
                                    customers: DataFrame | None = None) -> DataFrame:
    """Repeat-purchase counts and 90-day repeat rate per signup country."""
    return customers_metrics(
        customers_mart_of(spark, source_dir, customers),
        ["total_customers", "repeat_purchasers", "repeat_within_90d", "repeat_rate_90d"],
        by=["ip_country", "ip_country_name"],
    )


def _month_filter(destination: str, month_from, month_to):
    return ((F.col("order_destination_country") == F.lit(destination))
            & (F.col("order_created_at") >= instant_literal(month_from))
            & (F.col("order_created_at") < instant_literal(month_to)))


def metric_drilldown_revenue(spark: SparkSession, source_dir: str, destination: str = "OV",
                             month_from="2026-03-01T00:00:00Z",
                             month_to="2026-04-01T00:00:00Z",
                             orders: DataFrame | None = None) -> DataFrame:
    """The completed orders behind one total-revenue value: one destination, one month."""
    return metric_drilldown(orders_mart_of(spark, source_dir, orders), "total_revenue_usd",
                            _month_filter(destination, month_from, month_to))


def metric_drilldown_orders(spark: SparkSession, source_dir: str, destination: str = "ZD",
                            month_from="2026-02-01T00:00:00Z",
                            month_to="2026-03-01T00:00:00Z",
                            orders: DataFrame | None = None) -> DataFrame:
    """All orders behind one total-orders value: one destination, one month, any status."""
    return metric_drilldown(orders_mart_of(spark, source_dir, orders), "total_orders",
                            _month_filter(destination, month_from, month_to))


def metric_drilldown_customers(spark: SparkSession, source_dir: str,
                               destination: str = "OV",
                               orders: DataFrame | None = None) -> DataFrame:
    """The buyers behind one unique-customers value: customers of orders to one destination."""
    return metric_drilldown(orders_mart_of(spark, source_dir, orders), "unique_customers",
                            F.col("order_destination_country") == F.lit(destination))
