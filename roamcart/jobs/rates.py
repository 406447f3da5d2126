"""Exchange-rate history: type-2 snapshot of the daily pulls, coverage, point-in-time conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamcart.functions.time import instant_literal, month_start
from roamcart.jobs.common import Models
from roamcart.operators.joins import convert_asof_rate as asof_join
from roamcart.operators.joins import convert_open_snapshot_rate as open_join
from roamcart.operators.scd2 import history_from_snapshots, scd2_snapshot
from roamcart.session import new_workspace
from roamcart.sources.tables import StoredTable

HISTORY_COLUMNS = ["currency", "usd_rate", "valid_from", "valid_to"]


def rate_history(pulls: DataFrame, validate: bool = True) -> DataFrame:
    """The type-2 history of rates per currency text, from every pull at once."""
    typed = pulls.select("currency", F.col("usd_rate").cast("decimal(38,9)").alias("usd_rate"),
                         "pulled_at")
    return history_from_snapshots(typed, "currency", ["usd_rate"], "pulled_at",
                                  validate=validate).select(*HISTORY_COLUMNS)


class RateHistoryTable:
    """The stored rate history, extended by one pull per daily run."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = StoredTable(spark, root, cluster_by=("currency", "valid_from"))
        self.applied = StoredTable(spark, f"{root}.applied")  # one row: the time of the last pull

    def read(self) -> DataFrame | None:
        return self.table.read() if self.table.exists() else None

    def apply_pull(self, pull: DataFrame, pulled_at) -> DataFrame:
        """Apply one pull taken at `pulled_at`; rejects a pull that is not newer than the last one."""
        self.table.recover()
        self.applied.recover()
        last = self.applied.read().first()[0] if self.applied.exists() else None
        current = pull.select("currency", F.col("usd_rate").cast("decimal(38,9)").alias("usd_rate"))
        history = scd2_snapshot(self.read(), current, "currency", ["usd_rate"], pulled_at,
                                applied_until=last)
        table = self.table.rewrite(history.select(*HISTORY_COLUMNS))
        self._note(pull.sparkSession.range(1).select(instant_literal(pulled_at).alias("at")))
        return table

    def _note(self, last: DataFrame) -> None:
        self.applied.rewrite(last.select(F.col("at").cast("string")))

    def rebuild(self, pulls: DataFrame) -> DataFrame:
        """Rebuild the history from every pull (equal to applying them one by one)."""
        table = self.table.replace(rate_history(pulls))
        self._note(pulls.agg(F.max("pulled_at").alias("at")))
        return table


def snapshot_exchange_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of exchange rates: the stored history of earlier pulls, extended by the latest one."""
    m = Models(spark, source_dir)
    table = RateHistoryTable(spark, f"{new_workspace(spark, 'rates')}/rate_history")
    pulls = m.rate_pulls
    last = pulls.agg(F.max("pulled_at").cast("string")).first()[0]
    if last is None:
        return table.rebuild(pulls)
    table.rebuild(pulls.where(F.col("pulled_at") < instant_literal(last)))
    return table.apply_pull(pulls.where(F.col("pulled_at") == instant_literal(last)), last)


def rate_pull_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per currency text: pulls, first and last pull, days without a pull, rate changes."""
    pulls = Models(spark, source_dir).rate_pulls.dropDuplicates(["currency", "pulled_at", "usd_rate"])
    w = Window.partitionBy("currency").orderBy("pulled_at")
    flagged = pulls.withColumn(
        "_changed", F.lag("usd_rate").over(w).isNotNull() & (F.lag("usd_rate").over(w) != F.col("usd_rate")))
    agg = flagged.groupBy("currency").agg(
        F.count_distinct("pulled_at").cast("bigint").alias("pulls"),
        F.min("pulled_at").alias("first_pulled_at"),
        F.max("pulled_at").alias("last_pulled_at"),
        F.count_distinct(F.to_date("pulled_at")).alias("_days_with_pull"),
        F.count_if("_changed").cast("bigint").alias("rate_changes"),
    )
    span = F.datediff(F.to_date("last_pulled_at"), F.to_date("first_pulled_at")) + 1
    return agg.select("currency", "pulls", "first_pulled_at", "last_pulled_at",
                      (span - F.col("_days_with_pull")).cast("bigint").alias("days_without_pull"),
                      "rate_changes")


def convert_asof_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order converted at the rate version valid when it was created."""
    m = Models(spark, source_dir)
    orders = m.latest.select("order_id", F.col("currency").alias("order_currency"),
                             F.col("created_at").alias("order_created_at"),
                             F.col("amount").alias("order_amount_local"))
    return asof_join(orders, rate_history(m.rate_pulls), "order_amount_local", "order_currency",
                     "order_created_at", rate_out="asof_usd_rate", out="order_amount_usd_asof")


def convert_open_snapshot_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order converted at the open version of the rate history."""
    m = Models(spark, source_dir)
    orders = m.latest.select("order_id", F.col("currency").alias("order_currency"),
                             F.col("amount").alias("order_amount_local"))
    return open_join(orders, rate_history(m.rate_pulls), "order_amount_local", "order_currency",
                     rate_out="open_usd_rate", out="order_amount_usd_open")


def revenue_asof_vs_current_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly completed revenue at current rates against point-in-time rates."""
    m = Models(spark, source_dir)
    completed = m.enriched.where(F.col("order_is_completed")).select(
        "order_id", "order_created_at", "order_currency", "order_amount_local", "order_amount_usd")
    converted = asof_join(completed, rate_history(m.rate_pulls), "order_amount_local",
                          "order_currency", "order_created_at", rate_out="_asof_rate",
                          out="order_amount_usd_asof")
    return (converted.groupBy(month_start("order_created_at").alias("order_month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("completed_orders"),
                 F.count("order_amount_usd").cast("bigint").alias("converted_current"),
                 F.count("order_amount_usd_asof").cast("bigint").alias("converted_asof"),
                 F.sum("order_amount_usd").cast("decimal(38,9)").alias("revenue_current_usd"),
                 F.sum("order_amount_usd_asof").cast("decimal(38,9)").alias("revenue_asof_usd")))
