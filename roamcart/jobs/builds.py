"""Full-refresh builds of the published marts, with their data checks.

A build writes every model to stored tables in a fresh workspace, publishes the
marts as views (`orders`, `customers`), and runs the declared checks of each
stored table as soon as it is written. Check results are stored beside the tables. With
`block_on_error`, a failing error-severity check stops the build before the
models that depend on the checked one; by default the outcomes are reported and
the caller decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamcart.jobs.common import Models
from roamcart.jobs.incremental import WarehouseTables, full_refresh
from roamcart.jobs.quality import MART_CHECKS, MODEL_CHECKS, STAGING_CHECKS
from roamcart.operators.quality import failed_rules, run_checks
from roamcart.plans import models
from roamcart.session import new_workspace


class CheckFailed(RuntimeError):
    """An error-severity data check failed and the build was asked to stop."""


def check_tables(tables: dict[str, DataFrame], checks, block_on_error: bool) -> DataFrame:
    """Run checks on some tables; raise `CheckFailed` for an error if the caller wants to stop there."""
    report = run_checks(tables, checks)
    if block_on_error:
        errors = report.where("outcome = 'error'").limit(1).collect()
        if errors:
            raise CheckFailed(f"{errors[0]['table_name']}.{errors[0]['column_name']} "
                              f"{errors[0]['check_name']}: {errors[0]['failures']} failures")
    return report


def build_all(spark: SparkSession, source_dir: str, root: str | None = None,
              block_on_error: bool = False) -> WarehouseTables:
    """Rebuild every stored model, publish both marts, run and store all data checks."""
    root = root or f"{new_workspace(spark, 'build')}"
    m = Models(spark, source_dir)
    reports = []

    def check(name: str, t: WarehouseTables) -> None:
        tables, checks = {name: t.written[name], "stage_users": m.users}, STAGING_CHECKS
        if name == "stage_orders":
            tables["stage_exchange_rates"] = m.rates
        else:
            if name == "orders_numbered":
                tables["orders"] = models.orders_mart(t.written[name])
            checks = [c for c in (*MODEL_CHECKS, *MART_CHECKS) if c.table in tables]
        reports.append(check_tables(tables, checks, block_on_error))

    tables = full_refresh(spark, source_dir, f"{root}/tables", after_table=check)
    reduce(DataFrame.unionByName, reports).write.mode("overwrite").parquet(f"{root}/check_results")
    return tables


def build_orders_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh from the raw tables; the published orders mart, one row per order."""
    return build_all(spark, source_dir).orders_mart(publish=True)


def build_customers_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh from the raw tables; the customers mart, one row per registered user."""
    return build_all(spark, source_dir).customers_mart(publish=True)


ORDER_ERRORS = tuple(c for c in (*MODEL_CHECKS, *MART_CHECKS)
                     if c.severity == "error" and (c.table == "orders_enriched" or
                                                   (c.table == "orders" and c.rule == "accepted_values")))


def build_without_faulty_orders(spark: SparkSession, source_dir: str, root: str) -> WarehouseTables:
    """Rebuild every stored model, with faulty orders set aside instead of stopping the build.

    An order whose enriched row fails an error-severity check goes to the table
    `quarantine`, once for each check it fails. Customers' orders are numbered and
    summed up as if it did not exist; the latest statuses and enriched orders keep
    it. The published marts are then checked, and an error there stops the build.
    """
    def admit(enriched: DataFrame) -> DataFrame:
        faults = failed_rules(ORDER_ERRORS)
        enriched.select("order_id", "user_id", "order_status", "order_amount_usd", F.explode(faults).alias("failed_check")
                        ).write.mode("overwrite").parquet(f"{root}/quarantine")
        return enriched.where(F.size(faults) == 0)

    tables = full_refresh(spark, source_dir, f"{root}/tables", admit=admit)
    marts = {"orders": tables.orders_mart(), "customers": tables.customers_mart(), "stage_users": Models(spark, source_dir).users}
    check_tables(marts, MART_CHECKS, block_on_error=True).write.mode("overwrite").parquet(f"{root}/check_results")
    return tables


def build_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh without the orders that fail an error-severity check; the published orders mart."""
    tables = build_without_faulty_orders(spark, source_dir, new_workspace(spark, "quarantine-build"))
    tables.customers_mart(publish=True)
    return tables.orders_mart(publish=True)
