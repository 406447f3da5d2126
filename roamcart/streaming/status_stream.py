"""Keep the latest-status table current from a stream of landed status rows.

Newly landed Parquet files of the status log are read as a Structured
Streaming file source. Each micro-batch is staged, reduced to the newest row
per order, and merged into the stored latest-status table with the version
guard: a row replaces the stored one only if it is not older in the
latest-status ordering. That merge is a maximum, so the result does not depend
on batch boundaries, duplicates or rows landing weeks late, and re-applying a
batch after a crash changes nothing: the checkpoint gives at-least-once
delivery and the idempotent merge makes it exactly-once in effect.

Daily totals can be kept beside that table. Before a batch is merged, the days it
touches are noted; the totals of these days are then counted again from their orders.
A run that stops in between counts the noted days when it resumes.

With `trigger(availableNow=True)` a run processes everything that has landed
and stops, which is how a daily scheduled run uses it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamcart.jobs.common import Models
from roamcart.operators.joins import convert_current_rate
from roamcart.plans.models import LATEST_ORDER, LATEST_STATUS_COLUMNS, latest_status
from roamcart.plans.staging import stage_orders
from roamcart.session import configure, new_workspace
from roamcart.sources.raw import STATUS_LOG_SCHEMA
from roamcart.sources.tables import StoredTable, by_day, read_marker, write_marker


def latest_status_table(spark: SparkSession, root: str) -> StoredTable:
    """The stored latest-status table: partitioned by creation day, clustered by order and user."""
    return StoredTable(spark, root, by_day("created_at"), cluster_by=("order_id", "user_id"))


def merge_status_batch(table: StoredTable, batch: DataFrame) -> None:
    """Stage one batch of raw status rows and merge it into `table` with the version guard."""
    batch = batch.persist()
    try:
        table.upsert(latest_status(stage_orders(batch)), "order_id", version=LATEST_ORDER)
    finally:
        batch.unpersist()


def consume_landed(spark: SparkSession, landing_dir: str, checkpoint: str, apply: Callable[[DataFrame], None],
                   max_files_per_trigger: int | None = None, file_glob: str | None = None) -> None:
    """Apply every file landed in `landing_dir` in micro-batches and stop.

    A restarted run with the same `checkpoint` resumes after the last committed
    micro-batch. `max_files_per_trigger` bounds the files per micro-batch;
    `file_glob` restricts the folder to matching file names.
    """
    configure(spark)
    reader = spark.readStream.schema(STATUS_LOG_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    query = (reader.parquet(landing_dir).writeStream.foreachBatch(lambda batch, batch_id: apply(batch))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def run_status_stream(spark: SparkSession, landing_dir: str, table_root: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      file_glob: str | None = None) -> DataFrame:
    """Consume every file landed in `landing_dir` and stop; return the latest-status table (see `consume_landed`)."""
    table = latest_status_table(spark, table_root)
    consume_landed(spark, landing_dir, checkpoint, lambda batch: merge_status_batch(table, batch),
                   max_files_per_trigger, file_glob)
    if not table.exists():
        return spark.createDataFrame([], stage_orders(spark.createDataFrame([], STATUS_LOG_SCHEMA))
                                     .select(*LATEST_STATUS_COLUMNS).schema)
    return table.read().select(*LATEST_STATUS_COLUMNS)


def stream_status_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the status log of `source_dir` into a fresh latest-status table; the table after the run."""
    ws = new_workspace(spark, "status-stream")
    return run_status_stream(spark, source_dir, f"{ws}/latest_status", f"{ws}/checkpoint",
                             file_glob="order_status_log*.parquet")


# --------------------------------------------------------------------------- daily totals

def daily_totals(latest: DataFrame, rates: DataFrame) -> DataFrame:
    """Orders by status and completed revenue at current rates, by the UTC day the order was created."""
    orders = convert_current_rate(latest, rates, "amount", "currency", out="_usd")
    revenue = F.sum(F.when(F.col("is_completed"), F.col("_usd")))
    return orders.groupBy(F.to_date("created_at").alias("order_day")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("is_completed").alias("completed_orders"),
        F.count_if("is_refunded").alias("refunded_orders"), F.count_if("is_failed").alias("failed_orders"),
        F.coalesce(revenue, F.lit(0)).cast("decimal(38,9)").alias("revenue_usd"))


class DailySales:
    """The latest statuses, and daily totals over them that are current after every batch."""

    def __init__(self, spark: SparkSession, root: str, rates: DataFrame):
        self.spark, self.rates = spark, rates
        self.latest = latest_status_table(spark, f"{root}/latest_status")
        self.totals = StoredTable(spark, f"{root}/daily_sales")
        self._open_days = f"{root}/days_to_count"

    def apply(self, batch: DataFrame) -> None:
        """Merge raw status rows and count the days again that they touch.

        An order's old day is known only until its row has moved, so the days are
        noted first. They are cleared once their totals are stored.
        """
        self.latest.recover()
        self.totals.recover()
        batch = batch.persist()
        try:
            rows = latest_status(stage_orders(batch))
            days = rows.select(by_day("created_at").alias("day"))
            if self.latest.exists():
                days = days.unionByName(self.latest.read().select("order_id", "created_at").join(
                    rows.select("order_id"), "order_id", "left_semi").select(by_day("created_at").alias("day")))
            touched = {r["day"] for r in days.distinct().collect()}  # days, not orders
            noted = (read_marker(self.spark, self._open_days) or "").split()
            open_days = sorted(touched | {dt.date.fromisoformat(d) for d in noted})
            write_marker(self.spark, self._open_days, " ".join(d.isoformat() for d in open_days))
            if touched:
                self.latest.upsert(rows, "order_id", version=LATEST_ORDER, stored_in=touched)
        finally:
            batch.unpersist()
        self._count(open_days)
        write_marker(self.spark, self._open_days)

    def _count(self, days: list[dt.date]) -> None:
        if not days:
            return
        counted = daily_totals(self.latest.read_partitions(days), self.rates)
        if self.totals.exists():
            counted = self.totals.read().where(~F.col("order_day").isin(days)).unionByName(counted)
        self.totals.rewrite(counted.coalesce(1))  # one row a day

    def read(self) -> DataFrame:
        """One row for each day that has an order."""
        if self.totals.exists():
            return self.totals.read()
        no_orders = stage_orders(self.spark.createDataFrame([], STATUS_LOG_SCHEMA))
        return daily_totals(no_orders, self.rates)


def stream_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the status log of `source_dir` into fresh daily totals; the totals after the run."""
    ws = new_workspace(spark, "daily-sales")
    sales = DailySales(spark, ws, Models(spark, source_dir).rates)
    consume_landed(spark, source_dir, f"{ws}/checkpoint", sales.apply, file_glob="order_status_log*.parquet")
    return sales.read()
