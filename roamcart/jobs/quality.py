"""The declared data checks for each layer, run as report jobs.

Failure counts: not_null counts NULL rows; unique counts distinct non-NULL
values that occur more than once; relationships counts rows whose non-NULL
`user_id` matches no staged user; accepted_values counts distinct non-NULL
values outside completed/refunded/failed; expression counts rows where the
predicate is false (NULL passes).
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from roamcart.jobs.common import Models
from roamcart.operators.quality import Check, run_checks
from roamcart.plans import models
from roamcart.session import checkpoint_root
from roamcart.sources import raw

STATUSES = ("completed", "refunded", "failed")

SOURCE_CHECKS = (
    Check("fx_rates", "unique", "currency"),
    Check("fx_rates", "not_null", "currency"),
    Check("fx_rates", "not_null", "usd_rate"),
    Check("order_status_log", "not_null", "order_id"),
    Check("order_status_log", "not_null", "user_id"),
    Check("app_users", "unique", "user_id"),
    Check("app_users", "not_null", "user_id"),
    Check("app_users", "not_null", "created_at"),
)

STAGING_CHECKS = (
    Check("stage_exchange_rates", "unique", "currency"),
    Check("stage_exchange_rates", "not_null", "currency"),
    Check("stage_users", "unique", "user_id"),
    Check("stage_users", "not_null", "user_id"),
    Check("stage_orders", "unique", "order_status_key"),
    Check("stage_orders", "not_null", "order_status_key"),
    Check("stage_orders", "not_null", "order_id"),
    Check("stage_orders", "not_null", "user_id", severity="warn"),
    Check("stage_orders", "relationships", "user_id", severity="warn",
          parent="stage_users", parent_field="user_id"),
    Check("stage_orders", "accepted_values", "status", values=STATUSES),
)


def _order_model_checks(table: str) -> tuple[Check, ...]:
    return (
        Check(table, "unique", "order_id"),
        Check(table, "not_null", "order_id"),
        Check(table, "not_null", "user_id"),
        Check(table, "relationships", "user_id", severity="warn", parent="stage_users",
              parent_field="user_id"),
    )


MODEL_CHECKS = (
    *_order_model_checks("latest_status"),
    *_order_model_checks("orders_enriched"),
    Check("orders_enriched", "expression", "order_amount_usd", expression="order_amount_usd >= 0"),
    *_order_model_checks("orders_numbered"),
    Check("orders_numbered", "expression", "customer_attempt_number",
          expression="customer_attempt_number >= 1"),
    Check("customer_rollup", "unique", "user_id"),
    Check("customer_rollup", "not_null", "user_id"),
    Check("customer_rollup", "relationships", "user_id", severity="warn", parent="stage_users",
          parent_field="user_id"),
    Check("customer_rollup", "expression", "total_revenue_usd", expression="total_revenue_usd >= 0"),
    Check("customer_rollup", "expression", "days_to_second_purchase",
          expression="days_to_second_purchase >= 0"),
)

MART_CHECKS = (
    Check("orders", "unique", "order_id"),
    Check("orders", "not_null", "order_id"),
    Check("orders", "not_null", "user_id"),
    Check("orders", "relationships", "user_id", severity="warn", parent="stage_users",
          parent_field="user_id"),
    Check("orders", "accepted_values", "order_status", values=STATUSES),
    Check("customers", "unique", "user_id"),
    Check("customers", "not_null", "user_id"),
    Check("customers", "not_null", "is_repeat_purchaser"),
    Check("customers", "not_null", "has_repeat_within_90d"),
    Check("customers", "not_null", "has_repeat_within_365d"),
    Check("customers", "expression", "total_orders", expression="total_orders >= 0"),
    Check("customers", "expression", "customer_lifetime_days",
          expression="customer_lifetime_days >= 0"),
)


def quality_checks_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared checks on the raw rates, status log and users."""
    Models(spark, source_dir)
    tables = {name: raw.source_scan(spark, source_dir, name)
              for name in ("fx_rates", "order_status_log", "app_users")}
    return run_checks(tables, SOURCE_CHECKS)


def quality_checks_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared checks on the staged rates, users and orders."""
    m = Models(spark, source_dir)
    tables = {"stage_exchange_rates": m.rates, "stage_users": m.users, "stage_orders": m.staged_orders}
    return run_checks(tables, STAGING_CHECKS)


def _checked_models(m: Models, numbered_columns: Collection[str] = models.NUMBERED_COLUMNS) -> dict[str, DataFrame]:
    """The intermediate models, each computed once and checkpointed for the checks.

    Of the numbered orders only `numbered_columns` are kept, so that the other columns
    are not shuffled to number them.

    Every check reads a different projection of a model, so without the
    checkpoints each check would recompute the model's whole lineage. The
    checkpoints go to the shared checkpoint folder and survive a lost executor.
    """
    checkpoint_root(m.spark)
    latest = m.latest.checkpoint(eager=True)
    enriched = models.orders_enriched(latest, m.users, m.rates, m.countries).checkpoint(eager=True)
    numbered = models.orders_numbered(enriched).select(*numbered_columns).checkpoint(eager=True)
    return {"latest_status": latest, "orders_enriched": enriched, "orders_numbered": numbered,
            "customer_rollup": models.customer_rollup(numbered), "stage_users": m.users}


def quality_checks_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared checks on the intermediate order and customer tables."""
    read = {c.column for c in MODEL_CHECKS if c.table == "orders_numbered"} | set(models.ROLLUP_INPUT_COLUMNS)
    return run_checks(_checked_models(Models(spark, source_dir), sorted(read)), MODEL_CHECKS)


def quality_checks_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared checks on the orders and customers marts."""
    m = Models(spark, source_dir)
    checked = _checked_models(m)
    customers = models.customers_mart(m.users, checked["customer_rollup"], m.countries)
    return run_checks({"orders": models.orders_mart(checked["orders_numbered"]),
                       "customers": customers, "stage_users": m.users}, MART_CHECKS)
