"""Jobs that return one model over a source folder, computed from all history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamcart.jobs.common import Models
from roamcart.jobs.incremental import WarehouseTables
from roamcart.operators.sequencing import sequence_per_entity
from roamcart.session import new_workspace


def stage_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw status row cleaned into typed, normalized order-status records."""
    return Models(spark, source_dir).staged_orders


def stage_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered users, one row per user id, with normalized attributes."""
    return Models(spark, source_dir).users


def stage_exchange_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current exchange rates typed as decimals; currency text untouched."""
    return Models(spark, source_dir).rates


def latest_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's most recent cleaned status row, from a new table stored by UTC day of creation."""
    tables = WarehouseTables(spark, f"{new_workspace(spark, 'latest')}/tables")
    return tables.latest.replace(Models(spark, source_dir).latest)


def orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest orders with user signup attributes, current-rate USD amounts and country names."""
    return Models(spark, source_dir).enriched


def orders_numbered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer's orders and purchases sequenced, with gaps and prior counts."""
    return Models(spark, source_dir).numbered


def customer_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer counts, USD revenue, lifecycle dates and days to second purchase."""
    return Models(spark, source_dir).rollup


def customer_history_known_at_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order with the customer's earlier orders, counted by the status they had at that moment.

    Orders and later status changes are put on one timeline per customer. An order
    gains the status it had when it was placed; a later change gains the new status
    and loses the old one. What an order knew is what was gained before it, less what
    was lost. Earlier orders without one of the three statuses are unknown outcomes.
    """
    m = Models(spark, source_dir)
    in_order = Window.partitionBy("order_id").orderBy("updated_at")
    steps = (m.staged_orders.groupBy("order_id", "updated_at").agg(F.max("status").alias("status"))
             .withColumn("_lost", F.lag("status").over(in_order)))
    steps = m.latest.select("order_id", "user_id", "created_at").join(steps, "order_id")
    at_once = F.col("updated_at") <= F.col("created_at")
    placed = (steps.groupBy("order_id", "user_id", "created_at")
              .agg(F.max(F.when(at_once, F.struct("updated_at", "status"))).alias("_first"))
              .select("order_id", "user_id", F.col("created_at").alias("order_created_at"), F.lit(True).alias("_order"),
                      F.col("_first.status").alias("_gained"), F.lit(None).cast("string").alias("_lost")))
    later = steps.where(~at_once).select(
        "order_id", "user_id", F.col("updated_at").alias("order_created_at"), F.lit(False).alias("_order"),
        F.col("status").alias("_gained"), "_lost")
    # At one instant, changes come before orders: an order knows what happened up to its own time.
    timeline = placed.unionByName(later).withColumn("_place", F.concat(F.col("_order").cast("int"), F.col("order_id")))
    statuses = ("completed", "refunded", "failed")
    flags = {f"{kind}_{status}": F.coalesce(F.col(f"_{kind}") == status, F.lit(False))
             for kind in ("gained", "lost") for status in statuses}
    counted = sequence_per_entity(
        timeline.select("*", *[flag.alias(f"is_{name}") for name, flag in flags.items()]),
        entity="user_id", ts="order_created_at", tiebreak="_place", qualifies=F.col("_order"),
        prior_flags={name: f"is_{name}" for name in flags}).where("_order")
    known = [F.col(f"gained_{status}") - F.col(f"lost_{status}") for status in statuses]
    return counted.select(
        "order_id", "user_id", "order_created_at", known[0].alias("known_completions"),
        known[1].alias("known_refunds"), known[2].alias("known_failures"),
        (F.col("qualifying_number") - 1 - known[0] - known[1] - known[2]).alias("unknown_outcomes"))


__all__ = [
    "customer_history_known_at_order",
    "customer_rollup",
    "latest_status",
    "orders_enriched",
    "orders_numbered",
    "stage_exchange_rates",
    "stage_orders",
    "stage_users",
]
