"""How likely each customer is to buy again, learned from how earlier customers went on."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamcart.functions.time import instant_literal, to_instant
from roamcart.jobs.common import Models
from roamcart.session import checkpoint_root

HORIZON_DAYS = 90
TRAINING_PERIODS = 4  # how many past horizons are learned from
RECENCY_KNOTS = (0, 10, 20, 30, 45, 60, 90, 120, 180)  # days since the last purchase at which the trend may bend
LEAST_CHANCE = 1e-4


def _days(end: Column, start: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(86_400_000_000.0)


def purchase_states(purchases: DataFrame, times: list[dt.datetime], horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Each customer's purchases up to each of some times, and whether they bought within the horizon after it.

    One row per `user_id` and time `at` with a purchase before it. `purchases` has
    `user_id` and `created_at`.
    """
    at, bought = F.col("at"), F.col("created_at")
    known = bought < at
    seen = purchases.select("user_id", "created_at", F.explode(F.array(*[instant_literal(t) for t in times])).alias("at"))
    return (seen.where(bought < at + F.expr(f"INTERVAL {int(horizon_days)} DAYS")).groupBy("user_id", "at")
            .agg(F.count_if(known).alias("known_purchases"), F.min(F.when(known, bought)).alias("first_purchase_at"),
                 F.max(F.when(known, bought)).alias("last_purchase_at"), F.max((~known).cast("int")).alias("bought_again"))
            .where(F.col("known_purchases") > 0))


def with_features(states: DataFrame) -> DataFrame:
    """Features of a state: days since the last purchase, apart for repeat buyers, and their usual gap."""
    since = _days(F.col("at"), F.col("last_purchase_at"))
    repeat = (F.col("known_purchases") > 1).cast("double")
    gap = _days(F.col("last_purchase_at"), F.col("first_purchase_at")) / F.greatest(F.col("known_purchases") - 1, F.lit(1))
    bends = [F.greatest(since - k, F.lit(0.0)) / 30 for k in RECENCY_KNOTS]
    values = [*bends, repeat, *[b * repeat for b in bends], F.log("known_purchases"),
              repeat * F.log1p(gap), repeat * F.least(since / (gap + 1), F.lit(10.0))]
    named = {f"_f{i}": v.cast("double") for i, v in enumerate(values)}
    return VectorAssembler(inputCols=list(named), outputCol="features").transform(states.withColumns(named)).drop(*named)


def repurchase_chances(purchases: DataFrame, as_of, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """The chance that each customer buys within the horizon from `as_of`.

    A logistic regression learns from the same customers at earlier times, whose
    horizon had passed by `as_of`. Where the past shows only buyers or only others,
    or nothing, everyone gets the smoothed share of buyers.
    """
    now = to_instant(as_of)
    past = [now - dt.timedelta(days=horizon_days * i) for i in range(1, TRAINING_PERIODS + 1)]
    known = purchases.where(F.col("created_at") < instant_literal(now))
    training = purchase_states(known, past, horizon_days)
    rows, ones = training.agg(F.count(F.lit(1)), F.coalesce(F.sum("bought_again"), F.lit(0))).first()
    current = purchase_states(known, [now], horizon_days)
    if 0 < ones < rows:
        model = LogisticRegression(labelCol="bought_again", regParam=1e-5, maxIter=100).fit(with_features(training))
        scored = model.transform(with_features(current))
        chance = vector_to_array("probability")[1]
    else:
        scored, chance = current, F.lit((ones + 1) / (rows + 2))
    return scored.select("user_id", "known_purchases", "last_purchase_at",
                         F.greatest(F.least(chance, F.lit(1 - LEAST_CHANCE)), F.lit(LEAST_CHANCE)).alias("repurchase_probability"))


def score_repurchase_90d(spark: SparkSession, source_dir: str, as_of="2026-04-01T00:00:00Z") -> DataFrame:
    """Registered customers with a purchase, and their chance of another one in the 90 days from `as_of`.

    Only status rows updated before `as_of` are read.
    """
    checkpoint_root(spark)
    m = Models(spark, source_dir, before=as_of)
    purchases = m.latest.where(~F.col("is_failed") & F.col("user_id").isNotNull()).join(
        m.users.select("user_id"), "user_id", "left_semi").select("user_id", "created_at")
    return repurchase_chances(purchases.checkpoint(), as_of)
