"""Small raw tables built by the tests (all values are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamcart.sources.raw import APP_USERS_SCHEMA, COUNTRIES_SCHEMA, FX_RATES_SCHEMA, STATUS_LOG_SCHEMA


def status_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (order_id, user_id, created_at, updated_at, amount, currency, status[, package]).

    Other columns get fixed values; loaded_at equals updated_at.
    """
    import datetime as dt
    from decimal import Decimal

    out = []
    for r in rows:
        order_id, user_id, created, updated, amount, currency, status = r[:7]
        package = r[7] if len(r) > 7 else "3GB - 30 Days"
        out.append((order_id, user_id, created, updated,
                    None if amount is None else Decimal(str(amount)), currency, package,
                    "Apple Pay", "GB", "FR", status,
                    dt.datetime.fromisoformat(updated.replace("T", " ").replace("Z", ""))))
    return spark.createDataFrame(out, STATUS_LOG_SCHEMA)


def users(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (user_id, created_at[, platform, channel, ip_country])."""
    full = [(r + ("iOS", "Referral Link", "GB"))[:5] for r in rows]
    return spark.createDataFrame(full, APP_USERS_SCHEMA)


def rates(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    from decimal import Decimal

    rows = rows or [("USD", "1.0"), ("EUR", "0.92")]
    return spark.createDataFrame([(c, Decimal(v)) for c, v in rows], FX_RATES_SCHEMA)


def countries(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("GB", "Albion"), ("FR", "Gallia"), ("NA", "Namib")], COUNTRIES_SCHEMA)


def write_source(spark: SparkSession, folder: str, log: DataFrame, app_users: DataFrame,
                 fx: DataFrame | None = None) -> str:
    """Write a complete source folder (one Parquet file set per table) and return it."""
    log.coalesce(1).write.mode("overwrite").parquet(f"{folder}/order_status_log.parquet")
    app_users.coalesce(1).write.mode("overwrite").parquet(f"{folder}/app_users.parquet")
    (fx if fx is not None else rates(spark)).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/fx_rates.parquet")
    countries(spark).coalesce(1).write.mode("overwrite").parquet(f"{folder}/countries.parquet")
    return folder
