"""Stored tables: full-refresh writes, day-partitioned and clustered layout, views.

Keyed tables (`StoredTable`) are Parquet folders partitioned by a value that is
fixed per key, so an upsert rewrites only the partitions its batch touches.

Files are reached through Hadoop's FileSystem API, so the same code works on a
local disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION_COLUMN = "part_date"
_GRAINS = {"day", "month", "year"}


# --------------------------------------------------------------------------- files

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created itself (staging copies)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


# --------------------------------------------------------------------------- writes

def partition_value(ts: str | Column, grain: str = "day") -> Column:
    """The UTC date that names a row's partition: its day, month start or year start."""
    if grain not in _GRAINS:
        raise ValueError(f"grain must be one of {sorted(_GRAINS)}, not {grain!r}")
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc(grain, c).cast("date")


def write_table(df: DataFrame, path: str, partition_ts: str | None = None,
                grain: str = "day", cluster_by: tuple[str, ...] | list[str] = ()) -> str:
    """Write `df` to `path`, replacing what is there; return `path`.

    With `partition_ts`, rows are laid out in one folder per UTC `grain` of that
    timestamp, so readers filtering on the partition column skip whole folders.
    Rows are rebalanced by partition value (adaptive execution splits a day too
    large for one task) and sorted by (partition, cluster keys), so Parquet
    min/max statistics on the cluster keys stay tight for lookups by key.
    """
    cluster = list(cluster_by)
    writer_df = df
    if partition_ts is not None:
        writer_df = df.withColumn(PARTITION_COLUMN, partition_value(partition_ts, grain))
        order = [PARTITION_COLUMN, *cluster]
        writer_df = writer_df.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(*order)
        writer_df.write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(path)
    else:
        if cluster:
            writer_df = writer_df.hint("rebalance", *cluster).sortWithinPartitions(*cluster)
        writer_df.write.mode("overwrite").parquet(path)
    return path


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table back without its partition column."""
    df = spark.read.parquet(path)
    if PARTITION_COLUMN in df.columns:
        df = df.drop(PARTITION_COLUMN)
    return df


def full_refresh_write(df: DataFrame, path: str) -> str:
    """Rebuild a table from all history, replacing its contents."""
    return write_table(df, path)


def partitioned_clustered_write(df: DataFrame, path: str, ts: str, grain: str = "day",
                                cluster_by: tuple[str, ...] | list[str] = ()) -> str:
    """Write partitioned by the UTC `grain` of `ts` and clustered by `cluster_by`."""
    return write_table(df, path, partition_ts=ts, grain=grain, cluster_by=cluster_by)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model under a name without storing it."""
    df.createOrReplaceTempView(name)
    return df


# --------------------------------------------------------------------------- keyed tables

def by_day(ts: str, grain: str = "day") -> Column:
    """Partition value: the UTC day (or month/year start) of timestamp column `ts`."""
    return partition_value(ts, grain)


def by_key_bucket(key: str, buckets: int) -> Column:
    """Partition value for tables without a natural time: a stable hash bucket of `key`."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


class StoredTable:
    """A keyed table stored as Parquet, partitioned by a value that never changes for a key.

    `replace` rebuilds it from all history. `upsert` rewrites only the partitions
    that a batch touches: the stored rows of those partitions are merged with
    the batch (see `roamcart.operators.merge.merge_upsert`), written to a
    staging folder first (a plan cannot overwrite the files it reads), and then
    swapped in with dynamic partition overwrite, so untouched partitions are
    never read or rewritten. Re-running an upsert is idempotent.

    The partition value of a key must not change (an order's creation day, a
    user's signup day, a hash of the key); otherwise a replaced row would be
    left behind in its old partition.

    While a staging folder is copied into the table, a marker beside the table names
    it. If that copy is interrupted, the next upsert (or `recover`) completes it.

    With `count_changes`, an upsert also counts the keys it inserts and those whose
    rows it changes, as `changes`.
    """

    def __init__(self, spark: SparkSession, root: str, partition: Column | None = None,
                 cluster_by: tuple[str, ...] = (), partition_fixed_per_key: bool = False,
                 count_changes: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition = partition
        self.cluster_by = tuple(cluster_by)
        # True when a key's partition value can never change (a hash of the key,
        # a signup day): upserts then skip looking up where the keys are stored.
        self.partition_fixed_per_key = partition_fixed_per_key
        self.count_changes = count_changes
        self.changes = (0, 0)
        self.touched: list | None = None  # the partitions that the last upsert rewrote; None: all
        self._pending = f"{self.root}.pending"

    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.root}/_SUCCESS")

    def read(self, merge_schema: bool = False) -> DataFrame:
        reader = self.spark.read
        if merge_schema:
            reader = reader.option("mergeSchema", "true")
        df = reader.parquet(self.root)
        return df.drop(PARTITION_COLUMN) if PARTITION_COLUMN in df.columns else df

    def read_partitions(self, values: Collection | None) -> DataFrame:
        """The rows of some partitions, of which alone the files are read; None: all rows."""
        df = self.spark.read.parquet(self.root)
        if values is not None and self.partition is not None:
            df = df.where(F.col(PARTITION_COLUMN).isin(list(values)))
        return df.drop(PARTITION_COLUMN)

    def _layout(self, df: DataFrame, finish: Callable[[DataFrame], DataFrame] | None = None,
                grouped: bool = False) -> DataFrame:
        """Rows grouped by partition value and sorted by (partition, cluster keys).

        The `rebalance` hint hash-partitions by the partition value without a
        sampling pass; adaptive execution then splits a partition value that is
        too large for one task (a very busy day) and merges small ones, so files
        stay near the advisory size and no task holds a whole hot day.

        `finish` adds columns that need not be shuffled, after the rows are grouped.
        Rows that are `grouped` by partition value already are not shuffled again.
        """
        order = [*([PARTITION_COLUMN] if self.partition is not None else []), *self.cluster_by]
        if self.partition is not None:
            df = df.withColumn(PARTITION_COLUMN, self.partition)
            df = df if grouped else df.hint("rebalance", PARTITION_COLUMN)
        elif self.cluster_by and not grouped:
            df = df.hint("rebalance", *self.cluster_by)
        if finish is not None:
            df = finish(df.drop(PARTITION_COLUMN))
            if self.partition is not None:
                df = df.withColumn(PARTITION_COLUMN, self.partition)
        if order:
            df = df.sortWithinPartitions(*order)
        return df

    def _write(self, df: DataFrame, path: str, dynamic: bool) -> None:
        # Ids are long texts of digits, which zstd stores in about half the space.
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if self.partition is not None:
            writer = writer.partitionBy(PARTITION_COLUMN)
            if dynamic:
                writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(path)

    def replace(self, df: DataFrame, finish: Callable[[DataFrame], DataFrame] | None = None,
                grouped: bool = False) -> DataFrame:
        """Rebuild the table from `df` (see `_layout` for `finish` and `grouped`); return it read back from storage."""
        self._write(self._layout(df, finish, grouped), self.root, dynamic=False)
        if read_marker(self.spark, self._pending):
            write_marker(self.spark, self._pending)
        return self.read()

    def recover(self) -> None:
        """Complete an earlier copy into the table that was interrupted; call before reading to update.

        Only one job may write to a table at a time. The staging folder of the
        interrupted run is left in place.
        """
        pending = read_marker(self.spark, self._pending)
        if pending:
            kind, staging = pending.split(" ", 1)
            self._copy(staging, dynamic=kind == "partitions")

    def rewrite(self, df: DataFrame) -> DataFrame:
        """Replace the table by rows made from it; they are written elsewhere before its files go."""
        return self._overwrite_from(self._stage(df), dynamic=False, merge_schema=False)

    def upsert(self, batch: DataFrame, key: str, version=None, allow_new_columns: bool = False,
               merge_schema: bool = False, stored_in: Collection | None = None,
               replaced: DataFrame | None = None) -> DataFrame:
        """Merge `batch` into the table by `key` (see `merge_upsert`); return the table read back.

        The partitions rewritten are those of the batch rows and those where the
        batch keys are stored now, so a row whose partition value changed moves
        instead of leaving a stale copy behind. If that move would leave a
        partition empty, the whole table is rewritten instead (dynamic overwrite
        never removes a partition).

        Where the batch keys are stored is looked up in the table's key column, unless
        `stored_in` names those partitions.

        `replaced` may give keys whose stored rows go even if the batch has none for
        them. The partition value must follow from the key alone.
        """
        from roamcart.operators.merge import assert_unique_keys

        self.recover()
        self.changes, self.touched = (0, 0), None
        # The batch is read several times below; it is computed once.
        kept = f"{self.root}.batch-{uuid.uuid4().hex[:12]}"
        batch.write.parquet(kept)
        batch = self.spark.read.schema(batch.schema).parquet(kept)
        assert_unique_keys(batch, key)
        table = self._merge(batch, key, version, allow_new_columns, merge_schema, stored_in, replaced)
        delete_path(self.spark, kept)
        return table

    def _merge(self, batch: DataFrame, key: str, version, allow_new_columns: bool, merge_schema: bool,
               stored_in: Collection | None, replaced: DataFrame | None) -> DataFrame:
        from roamcart.operators.merge import changed_rows, merge_upsert

        if not self.exists():
            self._write(self._layout(batch), self.root, dynamic=False)
            if self.count_changes:
                self.changes = (batch.count(), 0)
            return self.read(merge_schema)
        stored = self.spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(self.root)
        if self.partition is None:
            merged = merge_upsert(stored, batch, key, version=version,
                                  allow_new_columns=allow_new_columns)
            staging = self._stage(merged)
            if self.count_changes:
                self.changes = changed_rows(stored, self.spark.read.parquet(staging), [key])
            return self._overwrite_from(staging, dynamic=False, merge_schema=merge_schema)
        # Touched partition values: at most one per calendar day (or bucket), so
        # these lists stay small whatever the data volume.
        places = batch.select(self.partition.alias("_p"))
        if replaced is not None:
            places = places.unionByName(replaced.select(self.partition.alias("_p")))
        incoming = {r[0] for r in places.distinct().collect()}
        if not incoming:
            self.touched = []
            return self.read(merge_schema)
        if self.partition_fixed_per_key:
            current = set()
        elif stored_in is not None:
            current = set(stored_in)
        else:
            keys = batch.select(F.col(key).alias("_k")).distinct()
            current = {r[0] for r in stored.select(key, PARTITION_COLUMN)
                       .join(keys, F.col(key).eqNullSafe(F.col("_k")), "left_semi")
                       .select(PARTITION_COLUMN).distinct().collect()}
        self.touched = touched = sorted(incoming | current)
        target = stored.where(F.col(PARTITION_COLUMN).isin(touched)).drop(PARTITION_COLUMN)
        kept = target
        if replaced is not None:
            kept = target.join(replaced.select(F.col(key).alias("_k")), F.col(key).eqNullSafe(F.col("_k")), "left_anti")
        merged = merge_upsert(kept, batch, key, version=version, allow_new_columns=allow_new_columns)
        staging = self._stage(merged)
        if self.count_changes:  # rows of other partitions stay as they are
            self.changes = changed_rows(target, self.spark.read.parquet(staging).drop(PARTITION_COLUMN), [key])
        written = {n.split("=", 1)[1] for n in list_children(self.spark, staging) if "=" in n}
        if all(str(t) in written for t in touched):
            return self._overwrite_from(staging, dynamic=True, merge_schema=merge_schema)
        # A moved row left its old partition empty, and dynamic overwrite never
        # removes a partition: rebuild the table from the untouched partitions
        # plus the merged ones.
        rest = stored.where(~F.col(PARTITION_COLUMN).isin(touched)).drop(PARTITION_COLUMN)
        staged = self.spark.read.option("mergeSchema", "true").parquet(staging).drop(PARTITION_COLUMN)
        full = self._stage(rest.unionByName(staged, allowMissingColumns=True))
        delete_path(self.spark, staging)
        return self._overwrite_from(full, dynamic=False, merge_schema=merge_schema)

    def _stage(self, df: DataFrame) -> str:
        """Write `df` in the table's layout to a new sibling folder and return its path.

        A sibling, not a child: a full overwrite of the table must not delete
        the files it is reading.
        """
        staging = f"{self.root}.staging-{uuid.uuid4().hex[:12]}"
        self._write(self._layout(df), staging, dynamic=False)
        return staging

    def _overwrite_from(self, staging: str, dynamic: bool, merge_schema: bool) -> DataFrame:
        """Overwrite the table (or only the partitions present) from a staging folder, then drop it."""
        write_marker(self.spark, self._pending, f"{'partitions' if dynamic else 'table'} {staging}")
        self._copy(staging, dynamic)
        delete_path(self.spark, staging)
        return self.read(merge_schema)

    def _copy(self, staging: str, dynamic: bool) -> None:
        staged = self.spark.read.option("mergeSchema", "true").parquet(staging)
        self._write(staged, self.root, dynamic=dynamic and self.partition is not None)
        write_marker(self.spark, self._pending)
