"""Loading the raw inputs and composing the models lazily for one job."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from roamcart.plans import models, staging
from roamcart.session import configure
from roamcart.sources import raw


@dataclass
class Models:
    """Lazily composed models over one source folder.

    `before` restricts the status log to rows updated before that instant, which
    is how the starting tables of an incremental run are built. `landed` restricts
    it to the raw rows that meet a condition. Nothing runs
    until a caller acts on a frame; frames used twice in one plan share their
    shuffles through Spark's exchange reuse.
    """

    spark: SparkSession
    source_dir: str
    before: object = None
    landed: Column | None = None

    def __post_init__(self):
        configure(self.spark)

    @cached_property
    def raw_status_log(self) -> DataFrame:
        log = raw.read_status_log(self.spark, self.source_dir)
        return log if self.landed is None else log.where(self.landed)

    @cached_property
    def staged_orders(self) -> DataFrame:
        if self.before is None:
            return staging.stage_orders(self.raw_status_log)
        return staging.stage_orders_between(self.raw_status_log, None, self.before)

    @cached_property
    def users(self) -> DataFrame:
        return staging.stage_users(raw.read_app_users(self.spark, self.source_dir))

    @cached_property
    def rates(self) -> DataFrame:
        return staging.stage_exchange_rates(raw.read_fx_rates(self.spark, self.source_dir))

    @cached_property
    def countries(self) -> DataFrame:
        return raw.read_countries(self.spark, self.source_dir)

    @cached_property
    def rate_pulls(self) -> DataFrame:
        return raw.read_fx_rate_pulls(self.spark, self.source_dir)

    @cached_property
    def latest(self) -> DataFrame:
        return models.latest_status(self.staged_orders)

    @cached_property
    def enriched(self) -> DataFrame:
        return models.orders_enriched(self.latest, self.users, self.rates, self.countries)

    @cached_property
    def numbered(self) -> DataFrame:
        return models.orders_numbered(self.enriched, latest=self.latest)

    @cached_property
    def orders(self) -> DataFrame:
        return models.orders_mart(self.numbered)

    @cached_property
    def rollup(self) -> DataFrame:
        return models.customer_rollup(self.numbered)

    @cached_property
    def customers(self) -> DataFrame:
        return models.customers_mart(self.users, self.rollup, self.countries)


def orders_mart_of(spark: SparkSession, source_dir: str, orders: DataFrame | None = None,
                   m: Models | None = None) -> DataFrame:
    """The orders mart to report on: `orders` if given (a stored mart), else built lazily."""
    return orders if orders is not None else (m or Models(spark, source_dir)).orders


def customers_mart_of(spark: SparkSession, source_dir: str, customers: DataFrame | None = None,
                      m: Models | None = None) -> DataFrame:
    """The customers mart to report on: `customers` if given (a stored mart), else built lazily."""
    return customers if customers is not None else (m or Models(spark, source_dir)).customers
