"""The order and customer models, each a `DataFrame -> DataFrame` function.

Flow: staged orders -> latest status per order -> enriched with user, rate and
country attributes -> numbered per customer -> rolled up per customer ->
orders and customers marts.

Shuffles: latest status groups by `order_id` (map-side reduced), or by day where
it is stored; enrichment
joins users on `user_id` (the only big-big join) and broadcasts the small rate
and country lookups after checking their size; sequencing and the rollup both
work per `user_id`, and the rollup aggregates the numbered orders so the
purchase numbers are computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamcart.functions.time import calendar_day_diff, month_start
from roamcart.operators.aggregates import repeat_flags
from roamcart.operators.dedup import latest_by_place, latest_by_version
from roamcart.operators.joins import (
    convert_current_rate,
    customer_spine_fill,
    join_user_attributes,
    lookup_country_names,
)
from roamcart.operators.sequencing import sequence_per_entity

LATEST_STATUS_COLUMNS = [
    "order_id", "user_id", "currency", "card_country", "destination_country", "payment_method",
    "status", "esim_package", "package_data_gigabytes", "package_validity_days",
    "is_unlimited_package", "is_completed", "is_refunded", "is_failed", "amount", "created_at",
    "updated_at",
]

# The latest-status ordering: newest update, then greatest status, then the
# remaining columns in output order (NULL lowest at every step).
LATEST_ORDER = ["updated_at", "status"] + [
    c for c in LATEST_STATUS_COLUMNS if c not in ("order_id", "updated_at", "status")
]

ENRICHED_COLUMNS = [
    "order_id", "order_currency", "order_card_country", "order_card_country_name",
    "order_destination_country", "order_destination_country_name", "order_payment_method",
    "order_status", "order_esim_package", "order_package_data_gigabytes",
    "order_package_validity_days", "order_is_unlimited_package", "order_is_completed",
    "order_is_refunded", "order_is_failed", "order_created_at", "order_updated_at", "user_id",
    "user_signup_platform", "user_signup_acquisition_channel", "user_signup_ip_country",
    "user_signup_ip_country_name", "user_signup_at", "usd_rate", "order_amount_local",
    "order_amount_usd",
]

SEQUENCE_COLUMNS = [
    "customer_attempt_number", "customer_purchase_number", "is_first_attempt", "is_first_purchase",
    "previous_purchase_at", "days_since_previous_purchase", "customer_first_purchase_at",
    "days_since_first_purchase", "customer_prior_completions", "customer_prior_refunds",
    "customer_prior_failures",
]

NUMBERED_COLUMNS = [c for c in ENRICHED_COLUMNS if c != "usd_rate"] + SEQUENCE_COLUMNS

ORDERS_MART_COLUMNS = [
    "order_id", "order_status", "order_currency", "order_card_country", "order_card_country_name",
    "order_destination_country", "order_destination_country_name", "order_payment_method",
    "order_esim_package", "order_package_data_gigabytes", "order_package_validity_days",
    "order_is_unlimited_package", "order_is_completed", "order_is_refunded", "order_is_failed",
    "order_created_at", "order_updated_at", "customer_attempt_number", "is_first_attempt",
    "customer_purchase_number", "is_first_purchase", "previous_purchase_at",
    "days_since_previous_purchase", "customer_first_purchase_at", "days_since_first_purchase",
    "customer_prior_completions", "customer_prior_refunds", "customer_prior_failures", "user_id",
    "user_signup_platform", "user_signup_acquisition_channel", "user_signup_ip_country",
    "user_signup_ip_country_name", "user_signup_at", "order_amount_local", "order_amount_usd",
]

# What the rollup reads of the numbered orders.
ROLLUP_INPUT_COLUMNS = [
    "user_id", "order_is_completed", "order_is_refunded", "order_is_failed", "order_created_at",
    "order_updated_at", "order_amount_usd", "customer_purchase_number",
]

ROLLUP_COLUMNS = [
    "user_id", "total_orders", "completed_orders", "refunded_orders", "failed_orders",
    "total_purchases", "total_revenue_usd", "total_refunded_usd", "first_order_at", "last_order_at",
    "first_purchase_at", "last_purchase_at", "last_order_updated_at", "days_to_second_purchase",
]

CUSTOMERS_MART_COLUMNS = [
    "user_id", "platform", "acquisition_channel", "ip_country", "ip_country_name", "signup_at",
    "total_orders", "completed_orders", "refunded_orders", "failed_orders", "total_purchases",
    "total_revenue_usd", "total_refunded_usd", "first_order_at", "last_order_at",
    "first_purchase_at", "last_purchase_at", "customer_lifetime_days", "is_repeat_purchaser",
    "acquisition_cohort_month", "days_to_second_purchase", "has_repeat_within_90d",
    "has_repeat_within_365d",
]

ROLLUP_COUNT_COLUMNS = ("total_orders", "completed_orders", "refunded_orders", "failed_orders",
                        "total_purchases")
ROLLUP_SUM_COLUMNS = ("total_revenue_usd", "total_refunded_usd")


def latest_status(staged: DataFrame, by_day: bool = False) -> DataFrame:
    """Each order's most recent status row (see `LATEST_ORDER` for ties).

    With `by_day`, the result is grouped by the day of creation, as it is stored.
    """
    rows, version = staged.select(*LATEST_STATUS_COLUMNS), ["updated_at", "status"]
    if by_day:
        return latest_by_place(rows, "order_id", version, F.to_date("created_at"))
    return latest_by_version(rows, "order_id", version)


def orders_enriched(latest: DataFrame, users: DataFrame, rates: DataFrame,
                    countries: DataFrame) -> DataFrame:
    """Add user signup attributes, the current USD amount and country names."""
    return with_lookups(orders_with_signup(latest, users), rates, countries)


def orders_with_signup(latest: DataFrame, users: DataFrame) -> DataFrame:
    """Latest statuses under their order names, with the buyer's signup attributes."""
    orders = latest.select(
        "order_id", "user_id",
        F.col("currency").alias("order_currency"),
        F.col("card_country").alias("order_card_country"),
        F.col("destination_country").alias("order_destination_country"),
        F.col("payment_method").alias("order_payment_method"),
        F.col("status").alias("order_status"),
        F.col("esim_package").alias("order_esim_package"),
        F.col("package_data_gigabytes").alias("order_package_data_gigabytes"),
        F.col("package_validity_days").alias("order_package_validity_days"),
        F.col("is_unlimited_package").alias("order_is_unlimited_package"),
        F.col("is_completed").alias("order_is_completed"),
        F.col("is_refunded").alias("order_is_refunded"),
        F.col("is_failed").alias("order_is_failed"),
        F.col("created_at").alias("order_created_at"),
        F.col("updated_at").alias("order_updated_at"),
        F.col("amount").alias("order_amount_local"),
    )
    signup = users.select(
        "user_id",
        F.col("platform").alias("user_signup_platform"),
        F.col("acquisition_channel").alias("user_signup_acquisition_channel"),
        F.col("ip_country").alias("user_signup_ip_country"),
        F.col("created_at").alias("user_signup_at"),
    )
    return join_user_attributes(orders, signup, "user_id")


def with_lookups(orders: DataFrame, rates: DataFrame, countries: DataFrame) -> DataFrame:
    """Add what the small tables tell: the current USD amount and country names."""
    out = convert_current_rate(orders, rates, "order_amount_local", "order_currency",
                               out="order_amount_usd", rate_out="usd_rate")
    out = lookup_country_names(out, countries, {
        "order_card_country": "order_card_country_name",
        "order_destination_country": "order_destination_country_name",
        "user_signup_ip_country": "user_signup_ip_country_name",
    })
    return out.select(*ENRICHED_COLUMNS)


def orders_numbered(enriched: DataFrame, latest: DataFrame | None = None, by_day: bool = False) -> DataFrame:
    """Sequence every customer's orders and purchases.

    Orders are ordered by creation time, then `order_id` text; NULL user ids
    form one customer. A purchase is an order that is not failed (an unknown
    status counts, a NULL status does not).

    `latest` may give the latest statuses that `enriched` was made from; where
    `enriched` is not stored, that saves joining its attributes twice. With `by_day`,
    the result is grouped by the day of creation, as it is stored.
    """
    base = enriched.select(*[c for c in ENRICHED_COLUMNS if c != "usd_rate"])
    narrow = None if latest is None else latest.select(
        "user_id", F.col("created_at").alias("order_created_at"), F.col("is_completed").alias("order_is_completed"),
        F.col("is_refunded").alias("order_is_refunded"), F.col("is_failed").alias("order_is_failed"))
    seq = sequence_per_entity(
        base, entity="user_id", ts="order_created_at", tiebreak="order_id",
        qualifies=F.col("order_is_failed") == F.lit(False),
        prior_flags={
            "customer_prior_completions": "order_is_completed",
            "customer_prior_refunds": "order_is_refunded",
            "customer_prior_failures": "order_is_failed",
        },
        attempt_col="customer_attempt_number", number_col="customer_purchase_number",
        previous_col="previous_purchase_at", first_col="customer_first_purchase_at", narrow=narrow,
        by_day=by_day,
    )
    return seq.select(
        *base.columns,
        "customer_attempt_number", "customer_purchase_number",
        (F.col("customer_attempt_number") == 1).alias("is_first_attempt"),
        (F.col("customer_purchase_number") == 1).alias("is_first_purchase"),
        "previous_purchase_at",
        calendar_day_diff("order_created_at", "previous_purchase_at").alias("days_since_previous_purchase"),
        "customer_first_purchase_at",
        calendar_day_diff("order_created_at", "customer_first_purchase_at").alias("days_since_first_purchase"),
        "customer_prior_completions", "customer_prior_refunds", "customer_prior_failures",
    ).select(*NUMBERED_COLUMNS)


def orders_mart(numbered: DataFrame) -> DataFrame:
    """The published 36-column orders layout; every status is kept."""
    return numbered.select(*ORDERS_MART_COLUMNS)


def customer_rollup(numbered: DataFrame) -> DataFrame:
    """One row per user id seen in orders (NULL ids form one row).

    Aggregates the numbered orders, so purchase numbers come from the same
    sequencing as the orders mart. Every measure is a partial aggregate:
    a huge customer is reduced on the map side before the shuffle.
    """
    ok = F.col("order_is_failed") == F.lit(False)
    ts = F.col("order_created_at")
    usd = F.col("order_amount_usd")
    agg = numbered.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        F.count_if(F.col("order_is_completed")).cast("bigint").alias("completed_orders"),
        F.count_if(F.col("order_is_refunded")).cast("bigint").alias("refunded_orders"),
        F.count_if(F.col("order_is_failed")).cast("bigint").alias("failed_orders"),
        F.count_if(ok).cast("bigint").alias("total_purchases"),
        F.sum(F.when(F.col("order_is_completed"), usd).otherwise(F.lit(0))).cast("decimal(38,9)")
        .alias("total_revenue_usd"),
        F.sum(F.when(F.col("order_is_refunded"), usd).otherwise(F.lit(0))).cast("decimal(38,9)")
        .alias("total_refunded_usd"),
        F.min(ts).alias("first_order_at"),
        F.max(ts).alias("last_order_at"),
        F.min(F.when(ok, ts)).alias("first_purchase_at"),
        F.max(F.when(ok, ts)).alias("last_purchase_at"),
        F.max("order_updated_at").alias("last_order_updated_at"),
        F.min(F.when(F.col("customer_purchase_number") == 1, ts)).alias("_p1"),
        F.min(F.when(F.col("customer_purchase_number") == 2, ts)).alias("_p2"),
    )
    return agg.withColumn("days_to_second_purchase", calendar_day_diff("_p2", "_p1")).select(*ROLLUP_COLUMNS)


def customers_mart(users: DataFrame, rollup: DataFrame, countries: DataFrame) -> DataFrame:
    """Every registered user with counts, revenue, lifecycle, cohort and repeat flags.

    Users without orders get zero counts and sums, NULL dates and false flags;
    ids that appear only on orders are left out.
    """
    spine = customer_spine_fill(
        users.select("user_id", "platform", "acquisition_channel", "ip_country",
                     F.col("created_at").alias("signup_at")),
        rollup.drop("last_order_updated_at"), "user_id",
        zero_columns=ROLLUP_COUNT_COLUMNS + ROLLUP_SUM_COLUMNS)
    named = lookup_country_names(spine, countries, {"ip_country": "ip_country_name"})
    is_repeat, within_90d, within_365d = repeat_flags(named)
    return named.select(
        "user_id", "platform", "acquisition_channel", "ip_country", "ip_country_name", "signup_at",
        *ROLLUP_COUNT_COLUMNS, *ROLLUP_SUM_COLUMNS,
        "first_order_at", "last_order_at", "first_purchase_at", "last_purchase_at",
        calendar_day_diff("last_order_at", "first_order_at").alias("customer_lifetime_days"),
        is_repeat,
        month_start("first_purchase_at").alias("acquisition_cohort_month"),
        "days_to_second_purchase",
        within_90d,
        within_365d,
    )
