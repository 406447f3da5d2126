"""Data diagnostics for the source team: orphans, copies, odd statuses, late rows, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamcart.functions.numeric import convert_to_usd, ratio
from roamcart.functions.time import calendar_day_diff, instant_literal, parse_utc_timestamp
from roamcart.jobs.common import Models
from roamcart.plans import models
from roamcart.plans.staging import landed_in_time, stage_exchange_rates, stage_orders
from roamcart.sources import raw

ACCEPTED_STATUSES = ("completed", "refunded", "failed")


def orphan_order_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest orders whose non-NULL buyer id matches no registered user."""
    m = Models(spark, source_dir)
    known = m.users.select(F.col("user_id").alias("_known"))
    return (m.latest.where(F.col("user_id").isNotNull())
            .join(known, F.col("user_id") == F.col("_known"), "left_anti")
            .select("order_id", "user_id", "status", "created_at"))


def duplicate_status_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status-row keys that occur on more than one staged row, with how often."""
    staged = Models(spark, source_dir).staged_orders
    return (staged.groupBy("order_status_key")
            .agg(F.min("order_id").alias("order_id"), F.min("updated_at").alias("updated_at"),
                 F.count(F.lit(1)).cast("bigint").alias("occurrences"))
            .where(F.col("occurrences") > 1))


def unknown_status_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned statuses outside the accepted list, with their row and order counts."""
    staged = Models(spark, source_dir).staged_orders
    return (staged.where(F.col("status").isNotNull() & ~F.col("status").isin(*ACCEPTED_STATUSES))
            .groupBy("status")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.count_distinct("order_id").cast("bigint").alias("orders")))


def conflicting_status_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose newest status rows disagree at the same instant, and the status kept.

    Two aggregations, both reduced on the map side: the distinct statuses per
    (order, instant), then the newest instant per order. The kept status is the
    greatest of them, as in the latest-status rule.
    """
    staged = Models(spark, source_dir).staged_orders
    per_instant = staged.groupBy("order_id", "updated_at").agg(
        F.array_sort(F.collect_set("status")).alias("statuses"))
    newest = per_instant.groupBy("order_id").agg(
        F.max(F.struct("updated_at", "statuses")).alias("_top"))
    return (newest.select("order_id", F.col("_top.updated_at").alias("updated_at"),
                          F.col("_top.statuses").alias("statuses"))
            .where(F.size("statuses") >= 2)
            .withColumn("kept_status", F.array_max("statuses")))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day of update: status rows that landed after that day's window had closed."""
    Models(spark, source_dir)
    log = raw.read_status_log(spark, source_dir).dropDuplicates()
    rows = log.select("order_id", "loaded_at", parse_utc_timestamp("updated_at").alias("_updated"))
    rows = rows.withColumn("update_day", F.to_date("_updated"))
    late = F.col("loaded_at") >= F.date_add("update_day", 1).cast("timestamp")
    delay_hours = (F.unix_micros("loaded_at") - F.unix_micros("_updated")) / F.lit(3_600_000_000.0)
    return (rows.groupBy("update_day")
            .agg(F.count(F.lit(1)).cast("bigint").alias("status_rows"),
                 F.count_if(late).cast("bigint").alias("late_rows"),
                 F.count_distinct(F.when(late, F.col("order_id"))).cast("bigint").alias("late_orders"),
                 F.max(delay_hours).alias("max_delay_hours")))


def unparsed_package_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels of limited plans whose allowance or validity did not parse."""
    latest = Models(spark, source_dir).latest
    bad = latest.where(F.col("esim_package").isNotNull() & ~F.col("is_unlimited_package")
                       & (F.col("package_data_gigabytes").isNull()
                          | F.col("package_validity_days").isNull()))
    return (bad.groupBy("esim_package", "package_data_gigabytes", "package_validity_days")
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders")))


def package_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct package label with its parsed attributes and how many orders use it."""
    latest = Models(spark, source_dir).latest
    return (latest.groupBy("esim_package", "package_data_gigabytes", "package_validity_days",
                           "is_unlimited_package")
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders")))


def unconverted_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders left without a USD amount, by currency and reason (no amount, currency or rate, zero rate)."""
    m = Models(spark, source_dir)
    rates = stage_exchange_rates(raw.read_fx_rates(spark, source_dir)).select(
        F.col("currency").alias("_rate_currency"), F.col("usd_rate").alias("_rate"))
    orders = m.latest.select(F.col("currency").alias("order_currency"), "amount")
    joined = orders.join(rates, F.col("order_currency") == F.col("_rate_currency"), "left")
    usd = convert_to_usd(F.col("amount"), F.col("_rate"))
    reason = (F.when(F.col("amount").isNull(), "no_amount")
              .when(F.col("order_currency").isNull(), "no_currency")
              .when(F.col("_rate_currency").isNull(), "no_rate")
              .when(F.col("_rate") == 0, "zero_rate"))
    return (joined.where(usd.isNull()).select("order_currency", reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .groupBy("order_currency", "reason")
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders")))


def check_source_freshness(spark: SparkSession, source_dir: str, as_of="2026-07-03T00:00:00Z",
                           warn_after_hours: float = 36, error_after_hours: float = 72) -> DataFrame:
    """How stale each raw source is by its newest creation time: pass, warn or error.

    The rates table has no creation time and opts out.
    """
    Models(spark, source_dir)
    now = instant_literal(as_of)
    parts = []
    for name in ("order_status_log", "app_users"):
        t = raw.source_scan(spark, source_dir, name, ["created_at"])
        parts.append(t.agg(F.max(parse_utc_timestamp("created_at")).alias("max_loaded_at"))
                     .select(F.lit(name).alias("source"), "max_loaded_at"))
    out = parts[0].unionByName(parts[1])
    age = (F.unix_micros(now) - F.unix_micros("max_loaded_at")) / F.lit(3_600_000_000.0)
    return out.select(
        "source", "max_loaded_at", age.alias("age_hours"),
        F.when(age > error_after_hours, "error").when(age > warn_after_hours, "warn")
        .otherwise("pass").alias("status"))


def refund_lag_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many calendar days after the order its first refund row is updated.

    One row per lag in days: refunded orders with that lag, their share of all
    refunded orders, and the cumulative share up to that lag. The tail says how
    far back in creation days a daily run must reach to pick up refunds, which
    is how many old partitions each run rewrites.
    """
    staged = Models(spark, source_dir).staged_orders
    refunds = (staged.where(F.col("status") == "refunded")
               .groupBy("order_id")
               .agg(F.min("created_at").alias("_created"), F.min("updated_at").alias("_refunded")))
    per_lag = (refunds.groupBy(calendar_day_diff("_refunded", "_created").alias("lag_days"))
               .agg(F.count(F.lit(1)).cast("bigint").alias("refunded_orders")))
    everything = Window.partitionBy()
    upto = Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("refunded_orders").over(everything)
    return per_lag.select(
        "lag_days", "refunded_orders",
        (F.col("refunded_orders") / total).alias("share"),
        (F.sum("refunded_orders").over(upto) / total).alias("cumulative_share"))


def status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often orders move from one status to the next, and how long that takes.

    Transitions out of a final status, or between rows of the same instant, show
    where the newest status may not be the current one. Copies of a row count once.
    """
    steps = Models(spark, source_dir).staged_orders.select("order_id", "updated_at", "status").distinct()
    in_order = Window.partitionBy("order_id").orderBy("updated_at", F.col("status").asc_nulls_first())
    moves = steps.select(
        "order_id", F.col("status").alias("from_status"), "updated_at",
        F.lead(F.struct("updated_at", "status")).over(in_order).alias("_next")).where(F.col("_next").isNotNull())
    hours = (F.unix_micros("_next.updated_at") - F.unix_micros("updated_at")) / F.lit(3_600_000_000.0)
    per_order = moves.groupBy("order_id", "from_status", F.col("_next.status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("_moves"), F.sum(hours).alias("_hours"),
        F.count_if(F.col("_next.updated_at") == F.col("updated_at")).alias("_same"))
    return per_order.groupBy("from_status", "to_status").agg(
        F.sum("_moves").alias("transitions"), F.count(F.lit(1)).alias("orders"),
        F.sum("_same").alias("same_instant"), (F.sum("_hours") / F.sum("_moves")).alias("avg_hours"))


def _missing_shares(rows: DataFrame, field: str, segments: list[str]) -> DataFrame:
    """Missing values of `field` by each of the segment columns and by month of creation."""
    kinds = {**{s: F.col(s) for s in segments}, "month": F.date_format("created_at", "yyyy-MM")}
    pairs = F.array(*[F.struct(F.lit(k).alias("segment_kind"), c.alias("segment")) for k, c in kinds.items()])
    return (rows.select(F.col(field).isNull().alias("_missing"), F.inline(pairs))
            .groupBy("segment_kind", "segment")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("_missing")).alias("missing"))
            .select(F.lit(field).alias("field"), "*"))


def missing_country_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where signup and card countries are missing, by segment and month, beside the overall share."""
    m = Models(spark, source_dir)
    rows = _missing_shares(m.users, "ip_country", ["platform", "acquisition_channel"]).unionByName(
        _missing_shares(m.latest, "card_country", ["payment_method"]))
    # Every kind of segment covers all rows of its field once, so sums over all kinds give the overall share.
    field = Window.partitionBy("field")
    return rows.select("field", "segment_kind", "segment", "records", "missing",
                       ratio("missing", "records").alias("missing_share"),
                       ratio(F.sum("missing").over(field), F.sum("records").over(field)).alias("overall_share"))


def orders_missed_by_daily_runs(spark: SparkSession, source_dir: str, run_hour: int = 8) -> DataFrame:
    """Orders that daily runs leave absent or outdated, and the day to run again for each.

    The run for a UTC day starts at `run_hour` on the next day and reads the status
    rows updated on its day that have landed by then; later ones are never read.
    """
    m = Models(spark, source_dir)
    read = models.latest_status(stage_orders(m.raw_status_log.where(landed_in_time(run_hour))))
    row = F.struct(*models.LATEST_STATUS_COLUMNS)
    actual = m.latest.select("order_id", row.alias("actual"))
    stored = read.select("order_id", row.alias("stored"))
    return (actual.join(stored, "order_id", "left").where(~F.col("actual").eqNullSafe(F.col("stored")))
            .select("order_id", "actual.user_id",
                    F.when(F.col("stored").isNull(), "missing").otherwise("stale").alias("issue"),
                    F.col("stored.status").alias("stored_status"), F.col("stored.updated_at").alias("stored_updated_at"),
                    F.col("actual.status").alias("actual_status"), F.col("actual.updated_at").alias("actual_updated_at"),
                    F.to_date("actual.updated_at").alias("replay_day")))
