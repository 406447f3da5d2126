"""Customer purchase-behaviour reports and trend analyses over the marts.

Percentages are on a 0-100 scale. Rounded figures round half away from zero:
counts are divided as exact decimals before rounding, so a value of exactly
x.x5 always rounds up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamcart.functions.numeric import ratio
from roamcart.functions.time import calendar_day_diff, instant_literal, month_start
from roamcart.jobs.common import Models, customers_mart_of, orders_mart_of
from roamcart.operators.aggregates import share_of_total
from roamcart.operators.joins import convert_current_rate
from roamcart.plans.models import LATEST_ORDER


def _count_percent(part: str | Column, whole: str | Column, places: int | None = 1) -> Column:
    """`part * 100 / whole` for counts, exact until the final rounding; NULL on 0."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    value = F.try_divide(p.cast("decimal(20,0)") * F.lit(100), w.cast("decimal(20,0)"))
    return (F.round(value, places) if places is not None else value).cast("double")


def _money_percent(part: str | Column, whole: str | Column, places: int | None = 1) -> Column:
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    value = F.try_divide(p * F.lit(100), F.nullif(w, F.lit(0)))
    return (F.round(value, places) if places is not None else value).cast("double")


def _money(c: Column) -> Column:
    return F.round(c, 2).cast("decimal(38,2)")


# --------------------------------------------------------------------------- reports

def report_revenue_split(spark: SparkSession, source_dir: str,
                         orders: DataFrame | None = None) -> DataFrame:
    """One row: first versus repeat purchases, and new versus returning-customer revenue."""
    orders = orders_mart_of(spark, source_dir, orders)
    agg = orders.agg(
        F.count_if(F.col("is_first_purchase")).cast("bigint").alias("first_purchases"),
        F.count_if(~F.col("is_first_purchase")).cast("bigint").alias("repeat_purchases"),
        F.count("customer_purchase_number").alias("_purchases"),
        F.sum(F.when(F.col("order_is_completed") & F.col("is_first_purchase"), F.col("order_amount_usd")).otherwise(F.lit(0))).alias("_new"),
        F.sum(F.when(F.col("order_is_completed") & ~F.col("is_first_purchase"), F.col("order_amount_usd")).otherwise(F.lit(0))).alias("_repeat"),
        F.sum(F.when(F.col("order_is_completed"), F.col("order_amount_usd")).otherwise(F.lit(0))).alias("_all"),
    )
    return agg.select(
        "first_purchases", "repeat_purchases",
        _count_percent("first_purchases", "_purchases").alias("new_customer_rate_pct"),
        _money(F.col("_new")).alias("new_customer_revenue_usd"),
        _money(F.col("_repeat")).alias("repeat_customer_revenue_usd"),
        _money_percent("_repeat", "_all").alias("repeat_revenue_share_pct"),
    )


def _channel_breakdown(orders: DataFrame) -> DataFrame:
    grouped = (orders.where(F.col("user_signup_acquisition_channel").isNotNull())
               .groupBy(F.col("user_signup_acquisition_channel").alias("channel"))
               .agg(F.count_distinct("user_id").cast("bigint").alias("customers"),
                    F.count_if(F.col("is_first_purchase")).cast("bigint").alias("first_purchases"),
                    F.count_if(~F.col("is_first_purchase")).cast("bigint").alias("repeat_purchases"),
                    F.sum(F.when(F.col("order_is_completed"), F.col("order_amount_usd")).otherwise(F.lit(0))).alias("_revenue")))
    return grouped.select(
        "channel", "customers", "first_purchases", "repeat_purchases",
        _count_percent("repeat_purchases", F.col("first_purchases") + F.col("repeat_purchases"))
        .alias("repeat_purchase_pct"),
        _money(F.col("_revenue")).alias("total_revenue_usd"),
    )


def report_channel_breakdown(spark: SparkSession, source_dir: str,
                             orders: DataFrame | None = None) -> DataFrame:
    """Per acquisition channel: customers, first and repeat purchases, repeat %, revenue."""
    return _channel_breakdown(orders_mart_of(spark, source_dir, orders)).orderBy(
        F.col("total_revenue_usd").desc_nulls_last(), "channel")


def report_channel_vs_overall(spark: SparkSession, source_dir: str,
                              orders: DataFrame | None = None) -> DataFrame:
    """Each channel's repeat % against the pooled repeat % over all channels.

    The pooled figure is a sum over the already aggregated channel rows (one
    row per channel), so the unpartitioned window stays small.
    """
    rows = _channel_breakdown(orders_mart_of(spark, source_dir, orders))
    everything = Window.partitionBy()
    pooled = F.try_divide(F.sum("repeat_purchases").over(everything).cast("double") * 100.0,
                          (F.sum("first_purchases").over(everything)
                           + F.sum("repeat_purchases").over(everything)).cast("double"))
    return rows.select("channel", "repeat_purchase_pct", pooled.alias("overall_repeat_pct")).select(
        "channel", "repeat_purchase_pct", "overall_repeat_pct",
        (F.col("repeat_purchase_pct") >= F.col("overall_repeat_pct")).alias("at_or_above_overall"))


def purchase_bucket(total_purchases: str | Column) -> Column:
    """`1 (one-time)`, `2`, `3`, `4-5`, `6-10` or `11+`; NULL below 1."""
    n = F.col(total_purchases) if isinstance(total_purchases, str) else total_purchases
    return (F.when(n == 1, "1 (one-time)").when(n == 2, "2").when(n == 3, "3")
            .when(n.between(4, 5), "4-5").when(n.between(6, 10), "6-10").when(n >= 11, "11+"))


def purchase_buckets(spark: SparkSession, source_dir: str,
                     customers: DataFrame | None = None) -> DataFrame:
    """Every buying customer labelled with a purchase-frequency bucket."""
    customers = customers_mart_of(spark, source_dir, customers)
    return customers.where(F.col("total_purchases") >= 1).select(
        "user_id", "total_purchases", purchase_bucket("total_purchases").alias("purchase_bucket"))


def _purchase_frequency(customers: DataFrame) -> DataFrame:
    grouped = (customers.where(F.col("total_purchases") >= 1)
               .groupBy(purchase_bucket("total_purchases").alias("purchase_bucket"))
               .agg(F.count(F.lit(1)).cast("bigint").alias("customers"),
                    F.min("total_purchases").cast("bigint").alias("sort_key")))
    return share_of_total(grouped, "customers", "pct_of_total", places=1).select(
        "purchase_bucket", "customers", "pct_of_total", "sort_key")


def report_purchase_frequency(spark: SparkSession, source_dir: str,
                              customers: DataFrame | None = None) -> DataFrame:
    """Buyers per purchase-count bucket with the share of all buyers, in bucket order."""
    return _purchase_frequency(customers_mart_of(spark, source_dir, customers)).orderBy("sort_key")


def report_buyer_segments(spark: SparkSession, source_dir: str,
                          customers: DataFrame | None = None) -> DataFrame:
    """Share of buyers who buy more than once, and buyers with six or more purchases."""
    rows = _purchase_frequency(customers_mart_of(spark, source_dir, customers))
    agg = rows.agg(
        F.coalesce(F.sum("customers"), F.lit(0)).cast("bigint").alias("buyers"),
        F.coalesce(F.sum(F.when(F.col("sort_key") > 1, F.col("customers"))), F.lit(0))
        .cast("bigint").alias("repeat_buyers"),
        F.coalesce(F.sum(F.when(F.col("sort_key") >= 6, F.col("customers"))), F.lit(0))
        .cast("bigint").alias("power_buyers"))
    return agg.select("buyers", "repeat_buyers",
                      _count_percent("repeat_buyers", "buyers", None).alias("repeat_buyer_pct"),
                      "power_buyers")


def _second_purchase_days(customers: DataFrame) -> DataFrame:
    return (customers.where(F.col("days_to_second_purchase").isNotNull())
            .select(F.col("days_to_second_purchase").cast("bigint").alias("days")))


def report_second_purchase_days(spark: SparkSession, source_dir: str,
                                customers: DataFrame | None = None) -> DataFrame:
    """One row per repeat buyer: days from first to second purchase."""
    return _second_purchase_days(customers_mart_of(spark, source_dir, customers))


def report_second_purchase_summary(spark: SparkSession, source_dir: str,
                                   customers: DataFrame | None = None) -> DataFrame:
    """Repeat buyers: count, mean and approximate median days to purchase 2, shares within 90/365 days."""
    repeaters = customers_mart_of(spark, source_dir, customers).where(F.col("is_repeat_purchaser"))
    agg = repeaters.agg(
        F.count(F.lit(1)).cast("bigint").alias("repeat_customers"),
        F.avg("days_to_second_purchase").alias("_avg"),
        F.percentile_approx("days_to_second_purchase", 0.5, 10000).alias("_median"),
        F.count_if(F.col("has_repeat_within_90d")).cast("bigint").alias("within_90d"),
        F.count_if(F.col("has_repeat_within_365d")).alias("_within_365d"),
    )
    return agg.select(
        "repeat_customers",
        F.round("_avg", 1).alias("avg_days"),
        F.round("_median").cast("bigint").alias("median_days"),
        "within_90d",
        _count_percent("within_90d", "repeat_customers").alias("pct_within_90d"),
        _count_percent("_within_365d", "repeat_customers").alias("pct_within_365d"),
    )


def report_purchase_gaps(spark: SparkSession, source_dir: str,
                         orders: DataFrame | None = None) -> DataFrame:
    """Purchase numbers 2 to 8: orders, mean and approximate median days since the previous purchase."""
    orders = orders_mart_of(spark, source_dir, orders)
    rows = orders.where(F.col("customer_purchase_number").between(2, 8)
                        & F.col("days_since_previous_purchase").isNotNull())
    return (rows.groupBy(F.col("customer_purchase_number").cast("bigint").alias("purchase_num"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                 F.round(F.avg("days_since_previous_purchase"), 1).alias("avg_days"),
                 F.round(F.percentile_approx("days_since_previous_purchase", 0.5, 10000))
                 .cast("bigint").alias("median_days"))
            .orderBy("purchase_num"))


def report_second_purchase_histogram(spark: SparkSession, source_dir: str,
                                     width: int = 7, customers: DataFrame | None = None) -> DataFrame:
    """Days to second purchase in `width`-day bins from 0, with the exact interpolated median.

    Works from the distinct day values with their counts (bounded by the span of
    days, not by the number of customers): the number of bins K, the median and
    the capped bin of each value are window aggregates over that small frame.
    The last bin also holds its right edge.
    """
    values = _second_purchase_days(customers_mart_of(spark, source_dir, customers))
    dist = values.groupBy("days").agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    upto = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("n").over(everything)
    stats = dist.select(
        "days", "n",
        F.sum("n").over(upto).alias("_cum"),
        total.alias("_total"),
        F.greatest(F.lit(1), F.ceil(F.max("days").over(everything) / F.lit(width))).cast("bigint").alias("_k"),
    )
    lo_pos = F.floor((F.col("_total") + 1) / 2)
    hi_pos = F.floor(F.col("_total") / 2) + 1
    stats = stats.select(
        "*",
        F.min(F.when(F.col("_cum") >= lo_pos, F.col("days"))).over(everything).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi_pos, F.col("days"))).over(everything).alias("_hi"),
    )
    counts = (stats.withColumn("k", F.least(F.floor(F.col("days") / F.lit(width)), F.col("_k") - 1)
                               .cast("bigint"))
              .groupBy("k").agg(F.sum("n").cast("bigint").alias("customers")))
    header = stats.agg(F.max("_k").alias("_k"),
                       ((F.max("_lo") + F.max("_hi")) / F.lit(2.0)).alias("median_days"))
    bins = header.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_k") - 1)).alias("k"),
                         "median_days")
    return (bins.join(counts, "k", "left")
            .select((F.col("k") * width).cast("bigint").alias("bin_start"),
                    (F.col("k") * width + width).cast("bigint").alias("bin_end"),
                    F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
                    F.col("median_days").cast("double").alias("median_days"))
            .orderBy("bin_start"))


# --------------------------------------------------------------------------- trends

def cohort_retention_matrix(spark: SparkSession, source_dir: str,
                            orders: DataFrame | None = None) -> DataFrame:
    """How many customers of each first-purchase cohort purchase again in each later month."""
    orders = orders_mart_of(spark, source_dir, orders)
    purchases = (orders.where(F.col("customer_purchase_number").isNotNull() & F.col("user_id").isNotNull())
                 .select("user_id",
                         month_start("customer_first_purchase_at").alias("cohort_month"),
                         month_start("order_created_at").alias("_month")))
    purchases = purchases.withColumn(
        "months_since",
        ((F.year("_month") - F.year("cohort_month")) * 12
         + F.month("_month") - F.month("cohort_month")).cast("bigint"))
    active = purchases.groupBy("cohort_month", "months_since").agg(
        F.count_distinct("user_id").cast("bigint").alias("active_customers"))
    cohorts = purchases.groupBy("cohort_month").agg(
        F.count_distinct("user_id").cast("bigint").alias("cohort_customers"))
    return (active.join(cohorts, "cohort_month", "inner")
            .select("cohort_month", "months_since", "active_customers", "cohort_customers",
                    ratio("active_customers", "cohort_customers").alias("retention")))


def new_vs_repeat_revenue_by_month(spark: SparkSession, source_dir: str,
                                   orders: DataFrame | None = None) -> DataFrame:
    """Monthly first versus repeat purchases and new versus returning-customer revenue."""
    orders = orders_mart_of(spark, source_dir, orders)
    zero = F.lit(0).cast("decimal(38,9)")
    agg = orders.groupBy(month_start("order_created_at").alias("order_month")).agg(
        F.count_if(F.col("is_first_purchase")).cast("bigint").alias("first_purchases"),
        F.count_if(~F.col("is_first_purchase")).cast("bigint").alias("repeat_purchases"),
        F.coalesce(F.sum(F.when(F.col("order_is_completed") & F.col("is_first_purchase"), F.col("order_amount_usd")).otherwise(F.lit(0))), zero)
        .cast("decimal(38,9)").alias("new_customer_revenue_usd"),
        F.coalesce(F.sum(F.when(F.col("order_is_completed") & ~F.col("is_first_purchase"), F.col("order_amount_usd")).otherwise(F.lit(0))), zero)
        .cast("decimal(38,9)").alias("repeat_customer_revenue_usd"),
        F.coalesce(F.sum(F.when(F.col("order_is_completed"), F.col("order_amount_usd")).otherwise(F.lit(0))), zero).alias("_all"),
    )
    return agg.select("order_month", "first_purchases", "repeat_purchases",
                      "new_customer_revenue_usd", "repeat_customer_revenue_usd",
                      ratio("repeat_customer_revenue_usd", F.nullif(F.col("_all"), zero))
                      .alias("repeat_revenue_share"))


def repurchase_gap_by_channel(spark: SparkSession, source_dir: str,
                              orders: DataFrame | None = None) -> DataFrame:
    """Mean and exact lower-median days between consecutive purchases per acquisition channel.

    The exact median keeps a count per distinct day value, not every row, so a
    large channel costs memory in proportion to its distinct gaps only.
    """
    orders = orders_mart_of(spark, source_dir, orders)
    rows = orders.where(F.col("days_since_previous_purchase").isNotNull())
    return (rows.groupBy(F.col("user_signup_acquisition_channel").alias("channel"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("gaps"),
                 F.avg("days_since_previous_purchase").alias("avg_days"),
                 F.expr("percentile_disc(0.5) within group (order by days_since_previous_purchase)")
                 .cast("bigint").alias("median_days")))


def approx_median_gap_by_destination(spark: SparkSession, source_dir: str,
                                     orders: DataFrame | None = None) -> DataFrame:
    """Approximate median days between purchases per destination (a mergeable sketch)."""
    orders = orders_mart_of(spark, source_dir, orders)
    rows = orders.where(F.col("days_since_previous_purchase").isNotNull())
    return (rows.groupBy("order_destination_country")
            .agg(F.count(F.lit(1)).cast("bigint").alias("gaps"),
                 F.percentile_approx("days_since_previous_purchase", 0.5, 10000)
                 .cast("bigint").alias("median_days")))


def approx_unique_customers_by_day(spark: SparkSession, source_dir: str,
                                   orders: DataFrame | None = None) -> DataFrame:
    """Exact orders and approximate distinct buyers per UTC day (HyperLogLog++, 1% error)."""
    orders = orders_mart_of(spark, source_dir, orders)
    return (orders.groupBy(F.to_date("order_created_at").alias("order_day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                 F.approx_count_distinct("user_id", 0.01).cast("bigint").alias("approx_customers")))


def repeat_rate_by_first_package(spark: SparkSession, source_dir: str,
                                 orders: DataFrame | None = None, customers: DataFrame | None = None) -> DataFrame:
    """Repeat share per package label of the customer's first purchase."""
    m = Models(spark, source_dir)
    first = (orders_mart_of(spark, source_dir, orders, m).where(F.col("is_first_purchase"))
             .select("user_id", F.col("order_esim_package").alias("first_package")))
    customers = customers_mart_of(spark, source_dir, customers, m).select("user_id", "is_repeat_purchaser", "total_purchases")
    joined = first.join(customers, "user_id", "inner")
    return (joined.groupBy("first_package")
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers"),
                 F.count_if(F.col("is_repeat_purchaser")).cast("bigint").alias("repeat_purchasers"),
                 F.avg("total_purchases").alias("avg_total_purchases"))
            .select("first_package", "customers", "repeat_purchasers",
                    ratio("repeat_purchasers", "customers").alias("repeat_share"),
                    "avg_total_purchases"))


def destination_revenue_by_month(spark: SparkSession, source_dir: str,
                                 orders: DataFrame | None = None) -> DataFrame:
    """Destinations ranked by completed USD revenue within each month.

    The ranking window is partitioned by month over already aggregated rows
    (one per destination and month), so no partition grows with the orders.
    """
    orders = orders_mart_of(spark, source_dir, orders)
    agg = (orders.where(F.col("order_is_completed"))
           .groupBy(month_start("order_created_at").alias("order_month"),
                    "order_destination_country", "order_destination_country_name")
           .agg(F.count(F.lit(1)).cast("bigint").alias("completed_orders"),
                F.sum(F.col("order_amount_usd")).cast("decimal(38,9)").alias("revenue_usd")))
    w = Window.partitionBy("order_month").orderBy(F.col("revenue_usd").desc_nulls_last())
    return agg.withColumn("revenue_rank", F.rank().over(w).cast("bigint"))


def signup_to_first_purchase_by_channel(spark: SparkSession, source_dir: str,
                                        customers: DataFrame | None = None) -> DataFrame:
    """Days from signup to first purchase per acquisition channel, and the share within a week."""
    customers = customers_mart_of(spark, source_dir, customers)
    rows = (customers.where(F.col("first_purchase_at").isNotNull())
            .select("acquisition_channel",
                    calendar_day_diff("first_purchase_at", "signup_at").alias("_days")))
    return (rows.groupBy("acquisition_channel")
            .agg(F.count(F.lit(1)).cast("bigint").alias("buyers"),
                 F.avg("_days").alias("avg_days_to_first_purchase"),
                 F.count_if(F.col("_days").between(0, 7)).cast("bigint").alias("first_purchase_within_7d"))
            .select("acquisition_channel", "buyers", "avg_days_to_first_purchase",
                    "first_purchase_within_7d",
                    ratio("first_purchase_within_7d", "buyers").alias("share_within_7d")))


def _repeat_by_first_purchase(spark: SparkSession, source_dir: str, keys: dict[str, str],
                              orders: DataFrame | None, customers: DataFrame | None) -> DataFrame:
    """Repeat behaviour grouped by attributes of each customer's first purchase.

    `keys` maps orders-mart columns to output names. Customers need a
    customers-mart row; NULL attribute values form their own group.
    """
    m = Models(spark, source_dir)
    first = (orders_mart_of(spark, source_dir, orders, m).where(F.col("is_first_purchase"))
             .select("user_id", *[F.col(c).alias(a) for c, a in keys.items()]))
    buyers = customers_mart_of(spark, source_dir, customers, m).select(
        "user_id", "is_repeat_purchaser", "has_repeat_within_90d", "total_purchases")
    out = list(keys.values())
    return (first.join(buyers, "user_id", "inner")
            .groupBy(*out)
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers"),
                 F.count_if(F.col("is_repeat_purchaser")).cast("bigint").alias("repeat_purchasers"),
                 F.count_if(F.col("has_repeat_within_90d")).cast("bigint").alias("repeat_within_90d"),
                 F.avg("total_purchases").alias("avg_total_purchases"))
            .select(*out, "customers", "repeat_purchasers",
                    ratio("repeat_purchasers", "customers").alias("repeat_share"),
                    "repeat_within_90d",
                    ratio("repeat_within_90d", "customers").alias("repeat_rate_90d"),
                    "avg_total_purchases"))


def repeat_rate_by_first_destination(spark: SparkSession, source_dir: str,
                                     orders: DataFrame | None = None,
                                     customers: DataFrame | None = None) -> DataFrame:
    """Repeat behaviour per travel destination of the customer's first purchase.

    One row per (first destination code, name): customers, how many buy again,
    how many within 90 days, the two shares, and their mean purchases. It shows
    which first trips bring travellers back.
    """
    return _repeat_by_first_purchase(
        spark, source_dir, {"order_destination_country": "first_destination",
                            "order_destination_country_name": "first_destination_name"},
        orders, customers)


def repeat_rate_by_first_payment_method(spark: SparkSession, source_dir: str,
                                        orders: DataFrame | None = None,
                                        customers: DataFrame | None = None) -> DataFrame:
    """Repeat behaviour per cleaned payment method of the customer's first purchase.

    Whether customers who first paid with a wallet come back more often than
    those who first paid by card.
    """
    return _repeat_by_first_purchase(
        spark, source_dir, {"order_payment_method": "first_payment_method"}, orders, customers)


# --------------------------------------------------------------------------- coming back

def repeat_rate_by_signup_to_first_purchase_gap(spark: SparkSession, source_dir: str,
                                                customers: DataFrame | None = None) -> DataFrame:
    """Repeat shares by how many calendar days after signup the first purchase came."""
    days = calendar_day_diff("first_purchase_at", "signup_at")
    gap = (F.when(days < 0, "before_signup").when(days == 0, "same_day")
           .when(days <= 7, "within_week").otherwise("later"))
    buyers = customers_mart_of(spark, source_dir, customers).where(F.col("first_purchase_at").isNotNull())
    return (buyers.groupBy(gap.alias("gap"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("is_repeat_purchaser")).alias("repeat_purchasers"),
                 F.count_if(F.col("has_repeat_within_90d")).alias("repeat_within_90d"))
            .select("gap", "customers", "repeat_purchasers",
                    ratio("repeat_purchasers", "customers").alias("repeat_share"),
                    "repeat_within_90d",
                    ratio("repeat_within_90d", "customers").alias("repeat_share_90d")))


def reengagement_list(spark: SparkSession, source_dir: str, as_of="2026-07-01",
                      customers: DataFrame | None = None) -> DataFrame:
    """Every buyer with the days since their last purchase and a campaign stage.

    Buyers are worth a nudge 30 to 35 days after a purchase, when a 30-day plan has
    just run out; after 90 days they count as churned.
    """
    days = calendar_day_diff(instant_literal(as_of), "last_purchase_at")
    stage = (F.when(days < 30, "recent").when(days <= 35, "nudge")
             .when(days <= 90, "overdue").otherwise("churned"))
    buyers = customers_mart_of(spark, source_dir, customers).where(F.col("total_purchases") >= 1)
    return buyers.select("user_id", "acquisition_channel", "total_purchases", "total_revenue_usd",
                         "last_purchase_at", days.alias("days_since_last_purchase"), stage.alias("stage"))


def failed_attempt_recovery(spark: SparkSession, source_dir: str,
                            orders: DataFrame | None = None) -> DataFrame:
    """Per payment method: failed attempts, and how many customers try again and succeed.

    Each order appears under its own attempt number and under the one before, so an
    attempt meets the next one in a group of two rows and no customer, however
    active, fills a task. The exact median is sought in the hours that hold the middle
    gaps of a payment method, after counting its gaps by hour.
    """
    attempts = orders_mart_of(spark, source_dir, orders).where(F.col("user_id").isNotNull()).select(
        "user_id", F.explode(F.array(F.lit(0), F.lit(1))).alias("_ahead"),
        "customer_attempt_number", "order_is_failed",
        F.struct("order_created_at", "order_payment_method",
                 F.col("customer_purchase_number").isNotNull().alias("bought")).alias("_order"))
    pairs = (attempts.groupBy("user_id", (F.col("customer_attempt_number") - F.col("_ahead")).alias("_attempt"))
             .agg(F.max(F.when((F.col("_ahead") == 0) & F.col("order_is_failed"), F.col("_order"))).alias("failed"),
                  F.max(F.when(F.col("_ahead") == 1, F.col("_order"))).alias("next"))
             .where(F.col("failed").isNotNull()))
    recovered = F.col("next.bought")
    other = ~F.col("next.order_payment_method").eqNullSafe(F.col("failed.order_payment_method"))
    gap = F.unix_micros("next.order_created_at") - F.unix_micros("failed.order_created_at")
    gaps = (pairs.groupBy(F.col("failed.order_payment_method").alias("order_payment_method"), gap.alias("_gap"))
            .agg(F.count(F.lit(1)).alias("failed_attempts"), F.count("next").alias("retried"),
                 F.count_if(recovered).alias("recovered"), F.count_if(recovered & other).alias("recovered_other_method"))
            .withColumn("_hour", F.floor(F.col("_gap") / F.lit(_HOUR_MICROS))))
    counts = ("failed_attempts", "retried", "recovered", "recovered_other_method")
    by_hour = gaps.groupBy("order_payment_method", "_hour").agg(*[F.sum(c).alias(c) for c in counts])
    return (by_hour.groupBy(F.col("order_payment_method").alias("_method")).agg(*[F.sum(c).alias(c) for c in counts])
            .join(_median_gaps(gaps, by_hour), F.col("_method").eqNullSafe(F.col("order_payment_method")), "left")
            .select(F.col("_method").alias("order_payment_method"), *counts,
                    ratio("recovered", "failed_attempts").alias("recovery_share"), "median_hours_to_retry"))


_HOUR_MICROS = 3_600_000_000


def _median_gaps(gaps: DataFrame, by_hour: DataFrame) -> DataFrame:
    """The exact median gap by payment method in hours, from counts (`retried`) by gap and by whole hour."""
    method = Window.partitionBy("order_payment_method")
    ranked = by_hour.where(F.col("retried") > 0).select(
        F.col("order_payment_method").alias("_of"), F.col("_hour").alias("_in"), "retried",
        F.sum("retried").over(method.orderBy("_hour")).alias("_upto"), F.sum("retried").over(method).alias("_all"))
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor((F.col("_all") + 2) / 2)
    before = F.col("_upto") - F.col("retried")
    middle = ranked.where((before < high) & (F.col("_upto") >= low)).select("_of", "_in", "_all", before.alias("_before"))
    inside = gaps.join(middle, F.col("order_payment_method").eqNullSafe(F.col("_of")) & (F.col("_hour") == F.col("_in")))
    rank = F.col("_before") + F.sum("retried").over(Window.partitionBy("order_payment_method", "_hour").orderBy("_gap"))
    return (inside.select("order_payment_method", "_gap", "_all", rank.alias("_rank")).groupBy("order_payment_method")
            .agg(((F.min(F.when(F.col("_rank") >= low, F.col("_gap"))) + F.min(F.when(F.col("_rank") >= high, F.col("_gap"))))
                  / F.lit(2.0 * _HOUR_MICROS)).alias("median_hours_to_retry")))


# --------------------------------------------------------------------------- restatements

def revenue_restatement_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month's completed revenue looks at every later month end, at current rates.

    An order's state holds from the end of the month it was updated in until the end
    of the month of its next update. Each state adds to its order month at the start
    of that span and is taken off at its end, so the status log is read once however
    many month ends there are; running sums over the few (month, month end) pairs
    give the figures. `restated_usd` is the change since the month's first figure.
    """
    m = Models(spark, source_dir)
    updated = month_start("updated_at").alias("_updated")
    states = m.staged_orders.groupBy("order_id", updated).agg(F.max(F.struct(*LATEST_ORDER)).alias("_state"))
    states = convert_current_rate(states.select("order_id", "_updated", "_state.*"), m.rates, "amount", "currency",
                                  out="_usd").select("order_id", "_updated", month_start("created_at").alias("order_month"),
                                                     F.coalesce("is_completed", F.lit(False)).alias("_done"), "_usd")
    following = F.lead("_updated").over(Window.partitionBy("order_id").orderBy("_updated"))
    month = F.expr("INTERVAL 1 MONTH")
    completed = F.when(F.col("_done"), 1).otherwise(0)
    usd = F.coalesce(F.when(F.col("_done"), F.col("_usd")), F.lit(0)).cast("decimal(38,9)")

    def change(at: Column, sign: int) -> Column:
        return F.struct((F.greatest(at, "order_month") + month).alias("as_of"), F.lit(sign).alias("n"),
                        (completed * sign).alias("done"), (usd if sign > 0 else -usd).alias("usd"))

    changes = (states.withColumn("_next", following)
               .select("order_month", "_updated", F.inline(F.array(
                   change(F.col("_updated"), 1), F.when(F.col("_next").isNotNull(), change(F.col("_next"), -1)))))
               .where(F.col("as_of").isNotNull())
               .groupBy("order_month", "as_of")
               .agg(F.sum("n").alias("n"), F.sum("done").alias("done"), F.sum("usd").alias("usd"),
                    F.max("_updated").alias("_updated")))
    # From here on there is one row for each order month and month end.
    so_far = Window.partitionBy("order_month").orderBy("as_of")
    figures = changes.select(
        "order_month", "as_of", F.sum("n").over(so_far).alias("n"), F.sum("done").over(so_far).alias("completed_orders"),
        F.sum("usd").over(so_far).cast("decimal(38,9)").alias("revenue_usd"),
        (F.lead("as_of").over(so_far) - month).alias("_until"),
        (F.max("_updated").over(Window.partitionBy()) + month).alias("_last"))
    figures = figures.where((F.col("n") > 0) & (F.col("as_of") <= F.col("_last")))
    return figures.select(
        "order_month", F.explode(F.sequence("as_of", F.least("_until", "_last"), month)).alias("as_of"),
        "completed_orders", "revenue_usd",
        (F.col("revenue_usd") - F.first("revenue_usd").over(so_far)).cast("decimal(38,9)").alias("restated_usd"))
