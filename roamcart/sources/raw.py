"""Readers for the raw inputs, each with a declared schema.

Declaring the schema keeps a changed upstream file from silently changing
types, and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# One row per status change of an order, as it lands.
STATUS_LOG_SCHEMA = (
    "order_id string, user_id string, created_at string, updated_at string, "
    "amount decimal(18,2), currency string, esim_package string, payment_method string, "
    "card_country string, destination_country string, status string, loaded_at timestamp"
)

# Registered users; repeated rows are exact copies.
APP_USERS_SCHEMA = (
    "user_id bigint, created_at string, platform string, acquisition_channel string, "
    "ip_country string"
)

# Current exchange rates: units of the currency per 1 USD.
FX_RATES_SCHEMA = "currency string, usd_rate decimal(18,6)"

# The rates table as captured by each daily pull.
FX_RATE_PULLS_SCHEMA = "currency string, usd_rate decimal(18,6), pulled_at timestamp"

# Country lookup, one row per two-letter code (`NA` is a code, not a missing value).
COUNTRIES_SCHEMA = "country_code string, country_name string"

RAW_SCHEMAS = {
    "order_status_log": STATUS_LOG_SCHEMA,
    "app_users": APP_USERS_SCHEMA,
    "fx_rates": FX_RATES_SCHEMA,
    "fx_rate_pulls": FX_RATE_PULLS_SCHEMA,
    "countries": COUNTRIES_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def source_scan(spark: SparkSession, source_dir: str, name: str,
                columns: list[str] | None = None) -> DataFrame:
    """Read one raw table with its declared schema, optionally only some columns."""
    df = spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(source_dir, name))
    return df.select(*columns) if columns else df


def read_status_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_scan(spark, source_dir, "order_status_log")


def read_app_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_scan(spark, source_dir, "app_users")


def read_fx_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_scan(spark, source_dir, "fx_rates")


def read_fx_rate_pulls(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_scan(spark, source_dir, "fx_rate_pulls")


def read_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_scan(spark, source_dir, "countries")


def seed_csv_load(spark: SparkSession, path: str, schema: str = COUNTRIES_SCHEMA) -> DataFrame:
    """Load a lookup CSV: header row, CRLF or LF line ends, quoted commas, UTF-8.

    Only an empty field is read as NULL (Spark's default), so the country code
    `NA` stays a code. Malformed rows fail the load.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
