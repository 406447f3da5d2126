"""Growth, capacity and recommendation figures over the orders mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamcart.functions.time import month_start
from roamcart.jobs.common import orders_mart_of

LONGEST_PLAN_DAYS = 1_000_000  # later ends are beyond any order log, and might be no valid dates


def customer_growth_by_month(spark: SparkSession, source_dir: str, orders: DataFrame | None = None) -> DataFrame:
    """Each month's buyers as new, retained and reactivated, and how many of the month before lapsed.

    Every buyer of a month also appears in the month after it, marked as active
    before, so two months are compared by grouping and no customer's history is sorted.
    """
    month = F.expr("INTERVAL 1 MONTH")
    this = month_start("order_created_at")
    new = this == month_start("customer_first_purchase_at")
    purchases = orders_mart_of(spark, source_dir, orders).where(
        F.col("customer_purchase_number").isNotNull() & F.col("user_id").isNotNull())
    seen = purchases.select("user_id", F.inline(F.array(
        F.struct(this.alias("month"), F.lit(True).alias("active"), new.alias("new"), F.lit(False).alias("before")),
        F.struct((this + month).alias("month"), F.lit(False).alias("active"), F.lit(False).alias("new"),
                 F.lit(True).alias("before")))))
    users = seen.groupBy("user_id", "month").agg(*[F.max(c).alias(c) for c in ("active", "new", "before")])
    active, new, before = F.col("active"), F.col("new"), F.col("before")
    counts = users.groupBy("month").agg(
        F.count_if(active).alias("active_customers"), F.count_if(active & new).alias("new_customers"),
        F.count_if(active & before & ~new).alias("retained_customers"),
        F.count_if(active & ~before & ~new).alias("reactivated_customers"),
        F.count_if(before & ~active).alias("lapsed_customers"))
    # One row a month from here on. Months in which nothing happened are filled in.
    last = F.max(F.when(F.col("active_customers") > 0, F.col("month"))).over(Window.partitionBy())
    following = F.lead("month").over(Window.orderBy("month")) - month
    names = counts.columns[1:]
    filled = (counts.select("*", last.alias("_last"), following.alias("_until")).where(F.col("month") <= F.col("_last"))
              .select("month", *names, F.explode(F.sequence("month", F.least("_until", "_last"), month)).alias("_month")))
    return filled.select(F.col("_month").alias("month"),
                         *[F.when(F.col("_month") == F.col("month"), F.col(c)).otherwise(0).alias(c) for c in names])


def _change(day: Column, plans: Column, customers: Column, ending: Column) -> Column:
    return F.struct(day.alias("day"), plans.cast("bigint").alias("plans"), customers.cast("bigint").alias("customers"),
                    ending.cast("bigint").alias("ending"))


def active_plans_by_day(spark: SparkSession, source_dir: str, orders: DataFrame | None = None) -> DataFrame:
    """eSIM plans in force, their distinct customers and the plans that end, by day and destination.

    A plan adds one on its first day and takes it off after its last one; running
    sums over the days give the counts, so a plan costs the same however long it is
    valid. A customer is counted on the days that none of their earlier plans covers.
    Plans of a customer that start and end on the same days are counted together
    first, so even a reseller has few rows to sort.
    """
    nothing = F.lit(0)
    valid = F.when(F.col("order_is_completed") & (F.col("order_package_validity_days") >= 1),
                   F.least("order_package_validity_days", F.lit(LONGEST_PLAN_DAYS)).cast("int"))
    start = F.to_date("order_created_at")
    plans = (orders_mart_of(spark, source_dir, orders)
             .groupBy("user_id", "order_destination_country", start.alias("start"), F.date_add(start, valid - 1).alias("end"))
             .agg(F.count(F.lit(1)).alias("n")))
    earlier = (Window.partitionBy("user_id", "order_destination_country").orderBy("start", F.col("end").asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, -1))
    # The first day that no earlier plan of the customer covers.
    plans = plans.withColumn("fresh", F.greatest("start", F.date_add(F.max("end").over(earlier), 1)))
    counted = F.when(F.col("user_id").isNotNull() & (F.col("fresh") <= F.col("end")), 1).otherwise(0)
    n, after = F.col("n"), F.date_add("end", 1)
    changes = F.when(F.col("end").isNull(), F.array(_change(F.col("start"), nothing, nothing, nothing))).otherwise(F.array(
        _change(F.col("start"), n, nothing, nothing), _change(F.col("fresh"), nothing, counted, nothing),
        _change(F.col("end"), nothing, nothing, n), _change(after, -n, -counted, nothing)))
    by_day = (plans.select("order_destination_country", "start", F.inline(changes))
              .groupBy("order_destination_country", "day")
              .agg(*[F.sum(c).alias(c) for c in ("plans", "customers", "ending")], F.max("start").alias("_latest")))
    # One row for each destination and day from here on.
    so_far = Window.partitionBy("order_destination_country").orderBy("day")
    totals = by_day.select(
        "order_destination_country", "day", F.sum("plans").over(so_far).alias("active_plans"),
        F.sum("customers").over(so_far).alias("active_customers"), "ending",
        F.date_sub(F.lead("day").over(so_far), 1).alias("_until"), F.max("_latest").over(Window.partitionBy()).alias("_last"))
    days = F.explode(F.sequence("day", F.least("_until", "_last"))).alias("_day")
    return (totals.where((F.col("active_plans") > 0) & (F.col("day") <= F.col("_last"))).select("*", days)
            .select(F.col("_day").alias("day"), "order_destination_country", "active_plans", "active_customers",
                    F.when(F.col("_day") == F.col("day"), F.col("ending")).otherwise(0).alias("ending_plans")))


def destinations_bought_together(spark: SparkSession, source_dir: str, orders: DataFrame | None = None) -> DataFrame:
    """Pairs of destinations with common customers, and how much more often than by chance they share them.

    Customers with the same set of destinations are counted first, so pairs are made
    once for each set. A set holds each destination once, however much its customer
    buys. NULL stands for any destination: it is added to every set, and its pairs
    give the customers of one destination and of all.
    """
    purchases = orders_mart_of(spark, source_dir, orders).where(
        F.col("customer_purchase_number").isNotNull() & F.col("user_id").isNotNull()
        & F.col("order_destination_country").isNotNull())
    sets = (purchases.groupBy("user_id").agg(F.array_sort(F.collect_set("order_destination_country")).alias("places"))
            .groupBy("places").agg(F.count(F.lit(1)).alias("n"))
            .select(F.array_append("places", F.lit(None).cast("string")).alias("places"), "n"))
    pairs = (sets.select(F.explode("places").alias("destination"), "places", "n")
             .select("destination", F.explode("places").alias("other_destination"), "n")
             .groupBy("destination", "other_destination").agg(F.sum("n").alias("customers_both")))
    # One row for each pair of destinations from here on.
    here, there, both = F.col("destination"), F.col("other_destination"), F.col("customers_both")
    own = F.max(F.when(there.isNull(), both)).over(Window.partitionBy("destination"))
    other = F.max(F.when(here.isNull(), both)).over(Window.partitionBy("other_destination"))
    everyone = F.max(F.when(here.isNull() & there.isNull(), both)).over(Window.partitionBy())
    counted = pairs.select("*", own.alias("_own"), other.alias("_other"), everyone.alias("_all"))
    return counted.where(here != there).select(
        "destination", "other_destination", "customers_both", (both / F.col("_own")).alias("share"),
        (both.cast("double") * F.col("_all") / (F.col("_own").cast("double") * F.col("_other"))).alias("lift"))
