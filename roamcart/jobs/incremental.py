"""Stored-table builds: full refresh, daily incremental windows, replay and backfill.

Every model is a `StoredTable` in one workspace folder. Order tables are
partitioned by the UTC day the order was created and clustered by order and
user; the customers table by signup day; the rollup by a hash bucket of the
user id. A daily run reads only the window's status rows, upserts them into
the latest-status table with a version guard, re-enriches the orders whose
stored row changed, and renumbers the full history of each affected customer, writing
only the rows that differ and rewriting only the partitions it touches.

The numbered orders may also be kept in a copy that is laid out by customer, of which a
run reads only the buckets of its customers. The number of buckets follows the number
of customers. A run that changes customers in most buckets would write that copy anew
for nothing, so it is made by the first run that needs few of them; until then histories
are read from the numbered orders. An order may change its day or buyer, so where the
batch's orders are stored is looked up once, in three columns of the latest statuses,
for all tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamcart.jobs.common import Models
from roamcart.operators.aggregates import changed_keys
from roamcart.operators.joins import history_of_changed_keys
from roamcart.plans import models
from roamcart.plans.models import LATEST_ORDER
from roamcart.plans.staging import raw_rows_updated_between, stage_orders_between, staged_updated_between
from roamcart.session import new_workspace
from roamcart.sources.tables import (
    StoredTable,
    by_day,
    by_key_bucket,
    path_exists,
    publish_view,
    read_marker,
    write_marker,
)

CUSTOMERS_PER_BUCKET = 1_000
FIRST_BUCKETS, MOST_BUCKETS = 16, 4096
# The copy by customer is made by a run whose customers are in at most this share of its buckets.
FEW_BUCKETS = 0.25


class WarehouseTables:
    """The stored models of one workspace folder.

    `customers` are the registered users that new tables will have; the number of
    customer buckets is chosen for them and kept in a marker beside the tables.
    """

    def __init__(self, spark: SparkSession, root: str, count_changes: bool = False, customers: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        marker = f"{self.root}/customer_buckets"
        if customers is not None:
            write_marker(spark, marker, str(min(MOST_BUCKETS, 1 + customers.count() // CUSTOMERS_PER_BUCKET)))
        self.buckets = int(read_marker(spark, marker) or FIRST_BUCKETS)
        # Frames read back by the last full refresh, keyed by model name.
        self.written: dict[str, DataFrame] = {}
        order_layout = dict(cluster_by=("order_id", "user_id"), count_changes=count_changes)
        self.staged = StoredTable(spark, f"{self.root}/stage_orders", by_day("created_at"), **order_layout)
        self.latest = StoredTable(spark, f"{self.root}/latest_status", by_day("created_at"), **order_layout)
        self.enriched = StoredTable(spark, f"{self.root}/orders_enriched", by_day("order_created_at"),
                                    **order_layout)
        self.numbered = StoredTable(spark, f"{self.root}/orders_numbered", by_day("order_created_at"),
                                    **order_layout)
        self.rollup = StoredTable(spark, f"{self.root}/customer_rollup",
                                  by_key_bucket("user_id", self.buckets), cluster_by=("user_id",),
                                  partition_fixed_per_key=True, count_changes=count_changes)
        # The numbered orders once more, by customer; made by the first run that reads few buckets.
        self.histories = StoredTable(spark, f"{self.root}/customer_histories", by_key_bucket("user_id", self.buckets),
                                     cluster_by=("user_id",))
        # A user's signup time comes from the registered-users table, one row per id.
        self.customers = StoredTable(spark, f"{self.root}/customers", by_day("signup_at"),
                                     cluster_by=("user_id",), partition_fixed_per_key=True,
                                     count_changes=count_changes)

    def updated_daily(self) -> dict[str, StoredTable]:
        """The tables that a daily run updates, in the order in which they depend on each other."""
        return {"latest_status": self.latest, "orders_enriched": self.enriched, "orders_numbered": self.numbered,
                "customer_rollup": self.rollup, "customers": self.customers}

    def places(self, batch: DataFrame) -> tuple[list, list]:
        """The days and the customer buckets in which the orders of a batch are stored now."""
        if not self.latest.exists():
            return [], []
        stored = self.latest.read().select("order_id", "user_id", "created_at").join(
            batch.select("order_id"), "order_id", "left_semi")
        return tuple(stored.agg(F.collect_set(by_day("created_at")),
                                F.collect_set(by_key_bucket("user_id", self.buckets))).first())

    def orders_mart(self, publish: bool = False) -> DataFrame:
        mart = models.orders_mart(self.numbered.read())
        return publish_view(mart, "orders") if publish else mart

    def customers_mart(self, publish: bool = False) -> DataFrame:
        mart = self.customers.read().select(*models.CUSTOMERS_MART_COLUMNS)
        return publish_view(mart, "customers") if publish else mart


def full_refresh(spark: SparkSession, source_dir: str, root: str, before=None,
                 after_table: Callable[[str, WarehouseTables], None] | None = None,
                 admit: Callable[[DataFrame], DataFrame] | None = None, landed: Column | None = None) -> WarehouseTables:
    """Rebuild every stored model from all history (or from status rows updated before `before`).

    Each model is written and read back before the next one is built, so every
    step starts from committed files and a lost executor only repeats one step.
    `after_table` gets the name of each table once it is written; if it raises,
    the tables that depend on that one are not written. `admit` picks the enriched
    orders that are numbered and published; `landed` the raw status rows to read.
    """
    def done(name: str, written: DataFrame) -> DataFrame:
        t.written[name] = written
        if after_table is not None:
            after_table(name, t)
        return written

    m = Models(spark, source_dir, before, landed)
    t = WarehouseTables(spark, root, customers=m.users)
    # Raw rows are narrower than staged ones, so they are dealt out by day first.
    staged = done("stage_orders", t.staged.replace(
        raw_rows_updated_between(m.raw_status_log, None, before), finish=lambda df: stage_orders_between(df, None, before)))
    latest = done("latest_status", t.latest.replace(models.latest_status(staged, by_day=True), grouped=True))
    enriched = done("orders_enriched", t.enriched.replace(
        models.orders_with_signup(latest, m.users), finish=lambda df: models.with_lookups(df, m.rates, m.countries)))
    admitted = enriched if admit is None else admit(enriched)
    numbered = done("orders_numbered", t.numbered.replace(
        models.orders_numbered(admitted, by_day=True), grouped=True))
    rollup = done("customer_rollup", t.rollup.replace(models.customer_rollup(numbered)))
    done("customers", t.customers.replace(models.customers_mart(m.users, rollup, m.countries)))
    return t


def latest_status_upsert(tables: WarehouseTables, raw_log: DataFrame, start, end) -> DataFrame:
    """Upsert the window's newest status per order; a stored row is kept when it is newer."""
    batch = models.latest_status(stage_orders_between(raw_log, start, end))
    return tables.latest.upsert(batch, "order_id", version=LATEST_ORDER)


def run_window(spark: SparkSession, source_dir: str, tables: WarehouseTables, start, end,
               scratch: str, after_table: Callable[[str, DataFrame], None] | None = None) -> DataFrame:
    """One daily incremental run over `[start, end)` against stored `tables`; the affected users (see `apply_rows`)."""
    rows = stage_orders_between(Models(spark, source_dir).raw_status_log, start, end)
    return apply_rows(spark, source_dir, tables, rows, scratch, after_table)


def apply_rows(spark: SparkSession, source_dir: str, tables: WarehouseTables, rows: DataFrame, scratch: str,
               after_table: Callable[[str, DataFrame], None] | None = None, former_buyers: bool = False) -> DataFrame:
    """Take staged status rows into the stored `tables`; the affected users.

    Affected are the buyers of the orders whose stored row now comes from `rows`; with
    `former_buyers`, also those who had such an order before.

    `after_table` gets the name and rows of each table once it is updated; if it
    raises, the tables that depend on that one stay as they were.
    """
    m = Models(spark, source_dir)
    done = after_table or (lambda name, rows: None)
    for table in (*tables.updated_daily().values(), tables.histories):
        table.recover()

    def kept(df: DataFrame, name: str) -> DataFrame:
        """Computed once and stored, so every later step reads the same rows."""
        df.write.mode("overwrite").parquet(f"{scratch}/{name}")
        return spark.read.schema(df.schema).parquet(f"{scratch}/{name}")

    batch = kept(models.latest_status(rows), "batch")
    days, buckets = tables.places(batch)
    if former_buyers:
        former = kept(tables.latest.read_partitions(days).join(batch.select("order_id"), "order_id", "left_semi")
                      .select("order_id", "user_id"), "former_buyers")
    done("latest_status", tables.latest.upsert(batch, "order_id", version=LATEST_ORDER, stored_in=days))
    # Orders whose stored row now comes from this batch.
    changed = tables.latest.read_partitions(tables.latest.touched).join(
        batch.select("order_id", "updated_at"), ["order_id", "updated_at"], "left_semi")
    buyers = changed.select("user_id")
    if former_buyers:
        buyers = buyers.unionByName(former.join(changed.select("order_id"), "order_id", "left_semi").select("user_id"))
    affected = kept(buyers.distinct(), "affected_users")

    enriched_batch = kept(models.orders_enriched(changed, m.users, m.rates, m.countries), "enriched")
    done("orders_enriched", tables.enriched.upsert(enriched_batch, "order_id", stored_in=days))

    # An order may leave a customer or change anywhere in their history, so all of it
    # is numbered again; only rows that come out different are written.
    history = enriched_batch.drop("usd_rate")
    own = [r[0] for r in affected.select(by_key_bucket("user_id", tables.buckets)).distinct().collect()]
    by_customer, old = tables.histories.exists(), None
    if by_customer or tables.numbered.exists():
        stored = tables.histories.read_partitions(own) if by_customer else tables.numbered.read()
        old = kept(history_of_changed_keys(stored, affected, "user_id"), "histories")
        history = history.unionByName(old.select(history.columns).join(
            enriched_batch.select("order_id"), "order_id", "left_anti"))
    numbered = renumbered = kept(models.orders_numbered(history.withColumn("usd_rate", F.lit(None))), "numbered")
    if old is not None:
        columns = numbered.columns
        before = old.select(F.col("order_id").alias("_id"), F.struct(*columns).alias("_old"))
        renumbered = numbered.join(before, F.col("order_id") == F.col("_id"), "left").where(
            ~F.struct(*columns).eqNullSafe(F.col("_old"))).select(*columns)
    renumbered = kept(renumbered, "renumbered")
    done("orders_numbered", tables.numbered.upsert(renumbered, "order_id", stored_in=days))
    if by_customer or old is None:
        tables.histories.upsert(renumbered, "order_id", stored_in=buckets)
    elif len(own) <= FEW_BUCKETS * tables.buckets:
        tables.histories.replace(tables.numbered.read())
    # A former buyer may have no order left.
    done("customer_rollup", tables.rollup.upsert(models.customer_rollup(numbered), "user_id",
                                                 replaced=affected if former_buyers else None))
    users_affected = history_of_changed_keys(m.users, affected, "user_id")
    rollup_affected = history_of_changed_keys(
        tables.rollup.read_partitions(tables.rollup.touched), affected, "user_id")
    done("customers", tables.customers.upsert(
        models.customers_mart(users_affected, rollup_affected, m.countries), "user_id"))
    return affected


def _start_tables(spark: SparkSession, source_dir: str, start, label: str) -> tuple[WarehouseTables, str]:
    ws = new_workspace(spark, label)
    return full_refresh(spark, source_dir, f"{ws}/tables", before=start), ws


DEFAULT_WINDOW_START = "2026-03-10T00:00:00Z"
DEFAULT_WINDOW_END = "2026-03-11T00:00:00Z"


def daily_incremental_orders(spark: SparkSession, source_dir: str, start=DEFAULT_WINDOW_START,
                             end=DEFAULT_WINDOW_END) -> DataFrame:
    """Tables built from rows updated before `start`, then one incremental run; the orders mart after it."""
    tables, ws = _start_tables(spark, source_dir, start, "daily-orders")
    run_window(spark, source_dir, tables, start, end, f"{ws}/window")
    return tables.orders_mart()


def daily_incremental_customers(spark: SparkSession, source_dir: str, start=DEFAULT_WINDOW_START,
                                end=DEFAULT_WINDOW_END) -> DataFrame:
    """Tables built from rows updated before `start`, then one incremental run; the customers mart after it."""
    tables, ws = _start_tables(spark, source_dir, start, "daily-customers")
    run_window(spark, source_dir, tables, start, end, f"{ws}/window")
    return tables.customers_mart()


def replay_old_window(spark: SparkSession, source_dir: str, loaded_until="2026-03-11T00:00:00Z",
                      start="2026-01-05T00:00:00Z", end="2026-01-06T00:00:00Z") -> DataFrame:
    """Re-run an old window after newer data is stored; the version guard keeps newer statuses."""
    m = Models(spark, source_dir, before=loaded_until)
    ws = new_workspace(spark, "replay")
    tables = WarehouseTables(spark, f"{ws}/tables")
    tables.latest.replace(m.latest)
    latest_now = latest_status_upsert(tables, m.raw_status_log, start, end)
    return latest_now.select(*models.LATEST_STATUS_COLUMNS)


def merge_append_new_columns(spark: SparkSession, source_dir: str, start=DEFAULT_WINDOW_START,
                             end=DEFAULT_WINDOW_END) -> DataFrame:
    """Upsert a window batch that carries a new column (`window_status_rows`) into the stored table."""
    m = Models(spark, source_dir)
    ws = new_workspace(spark, "widen")
    tables = WarehouseTables(spark, f"{ws}/tables")
    tables.latest.replace(models.latest_status(staged_updated_between(m.staged_orders, None, start)))
    window_rows = stage_orders_between(m.raw_status_log, start, end)
    counts = (window_rows.dropDuplicates().groupBy("order_id")
              .agg(F.count(F.lit(1)).cast("bigint").alias("window_status_rows")))
    batch = models.latest_status(window_rows).join(counts, "order_id", "left")
    merged = tables.latest.upsert(batch, "order_id", version=["updated_at"], allow_new_columns=True,
                                  merge_schema=True)
    return merged.select(*models.LATEST_STATUS_COLUMNS, "window_status_rows")


def changed_users(m: Models, start, end) -> DataFrame:
    """Users with a latest-status row (as of `end`) updated in `[start, end)`; NULL is one value."""
    latest = models.latest_status(staged_updated_between(m.staged_orders, None, end))
    return changed_keys(latest, "user_id", "updated_at", start, end)


def changed_users_in_window(spark: SparkSession, source_dir: str, start=DEFAULT_WINDOW_START,
                            end=DEFAULT_WINDOW_END) -> DataFrame:
    """Customers whose orders changed in the window, so only their history is recomputed."""
    return changed_users(Models(spark, source_dir), start, end)


def history_of_changed_users(spark: SparkSession, source_dir: str, start=DEFAULT_WINDOW_START,
                             end=DEFAULT_WINDOW_END) -> DataFrame:
    """The full enriched order history of the window's changed customers, orders outside it included."""
    m = Models(spark, source_dir, before=end)
    return history_of_changed_keys(m.enriched, changed_users(Models(spark, source_dir), start, end),
                                   "user_id")


def _utc_days(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    day = dt.datetime(first.year, first.month, first.day)
    out = []
    while day <= last:
        out.append(day)
        day += dt.timedelta(days=1)
    return out


def backfill(spark: SparkSession, source_dir: str, root: str,
             max_windows: int | None = None) -> WarehouseTables:
    """Run the daily incremental jobs for every UTC day in order, from empty tables.

    A window is committed by a marker file once all its tables are written; a
    restarted backfill skips committed windows and resumes at the first
    uncommitted one. Days without status rows are skipped. `max_windows` stops
    after that many windows, so a long backfill can run in scheduled chunks.
    """
    m = Models(spark, source_dir)
    fresh = not path_exists(spark, f"{root}/tables/customer_buckets")
    tables = WarehouseTables(spark, f"{root}/tables", customers=m.users if fresh else None)
    days_with_rows = {
        r[0] for r in m.staged_orders.select(F.to_date("updated_at").alias("d")).distinct().collect()
    }
    if not days_with_rows:
        return tables
    first, last = min(days_with_rows), max(days_with_rows)
    for day in _utc_days(dt.datetime(first.year, first.month, first.day),
                         dt.datetime(last.year, last.month, last.day)):
        marker = f"{root}/_windows/{day:%Y-%m-%d}"
        if path_exists(spark, marker) or day.date() not in days_with_rows:
            continue
        if max_windows is not None and max_windows <= 0:
            break
        run_window(spark, source_dir, tables, day, day + dt.timedelta(days=1),
                   f"{root}/scratch/{day:%Y-%m-%d}")
        write_marker(spark, marker, "committed")
        if max_windows is not None:
            max_windows -= 1
    return tables


def daily_windows_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill day by day from empty tables; the resulting customers mart."""
    ws = new_workspace(spark, "backfill")
    return backfill(spark, source_dir, ws).customers_mart()


def reconcile(incremental: DataFrame, full: DataFrame, key: str = "user_id") -> DataFrame:
    """Keys whose rows differ between two builds: missing on either side or any value different."""
    cols = [c for c in full.columns if c != key]
    a = incremental.select(key, F.struct(*cols).alias("_b"), F.lit(True).alias("_in_b"))
    b = full.select(key, F.struct(*cols).alias("_f"), F.lit(True).alias("_in_f"))
    joined = a.join(b, key, "full_outer")
    issue = (F.when(F.col("_in_b").isNull(), "missing_in_incremental")
             .when(F.col("_in_f").isNull(), "missing_in_full")
             .when(~F.col("_b").eqNullSafe(F.col("_f")), "values_differ"))
    return joined.select(key, issue.alias("issue")).where(F.col("issue").isNotNull())


def reconcile_incremental_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users whose customers-mart row differs between a day-by-day backfill and a full refresh."""
    ws = new_workspace(spark, "reconcile")
    incremental = backfill(spark, source_dir, ws).customers_mart()
    full = Models(spark, source_dir).customers
    return reconcile(incremental, full.select(*incremental.columns))


__all__ = [
    "WarehouseTables",
    "backfill",
    "changed_users_in_window",
    "daily_incremental_customers",
    "daily_incremental_orders",
    "daily_windows_backfill",
    "full_refresh",
    "history_of_changed_users",
    "merge_append_new_columns",
    "reconcile",
    "reconcile_incremental_customers",
    "replay_old_window",
    "run_window",
]
