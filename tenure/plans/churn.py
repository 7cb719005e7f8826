"""Churn over time: who came, left and stayed in every month, and how sales fell before customers left."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenure.operators.decline import weeks_before
from tenure.operators.features import DEFAULT_AS_OF, as_of_literal, exclude_ids
from tenure.plans import inputs


def churn_by_month(restaurants: DataFrame, excluded: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per calendar month from the first sign-up to the last whole month before ``as_of``.

    Restaurants without a sign-up time, or cancelled before it, are left out. A cancellation in
    the month of the sign-up counts in both columns. Months without a change have a row too.
    """
    kept = exclude_ids(restaurants.withColumnRenamed("id", "restaurant_id"), excluded)
    kept = kept.where("created_at IS NOT NULL AND (deleted_at IS NULL OR deleted_at >= created_at)")
    month = F.trunc("at", "month").alias("month")
    # Sign-ups and cancellations as signed changes, summed once per month.
    changes = kept.select(
        F.explode(F.array(
            F.struct(F.col("created_at").alias("at"), F.lit(False).alias("left")),
            F.struct(F.col("deleted_at").alias("at"), F.lit(True).alias("left")),
        )).alias("change"),
        "mrr",
    ).select("change.*", "mrr").where(F.col("at") < as_of_literal(as_of))
    months = changes.groupBy(month).agg(
        F.count_if(~F.col("left")).alias("signups"),
        F.count_if("left").alias("cancellations"),
        F.sum(F.when(F.col("left"), F.col("mrr"))).alias("lost_mrr"),
    )
    last = F.add_months(F.trunc(as_of_literal(as_of), "month"), -1)
    calendar = months.agg(F.min("month").alias("first")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", F.greatest("first", last), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    # The window holds one row per calendar month.
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    filled = calendar.join(months, "month", "left").na.fill(0, ["signups", "cancellations"])
    opening = F.coalesce(F.sum(F.col("signups") - F.col("cancellations")).over(before), F.lit(0))
    return filled.withColumn("opening_customers", opening).select(
        "month",
        "opening_customers",
        "signups",
        "cancellations",
        (F.col("opening_customers") + F.col("signups") - F.col("cancellations")).alias("closing_customers"),
        F.when(F.col("opening_customers") > 0, F.col("cancellations") / F.col("opening_customers")).alias("churn_rate"),
        F.coalesce("lost_mrr", F.lit(0)).cast("decimal(28,2)").alias("lost_mrr"),
    )


def monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, sign-ups, cancellations, churn rate and lost subscription revenue per month."""
    src = inputs.load(spark, data_dir)
    return churn_by_month(src.restaurants, src.excluded)


#: Weeks before a cancellation that are looked at: 210 days.
WEEKS_BEFORE = 30


def activity_before_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales in the last 30 weeks before restaurants cancelled, beside present customers' last 30 weeks.

    One row per outcome and week, also where no restaurant counts.
    """
    src = inputs.load(spark, data_dir)
    kept = exclude_ids(src.restaurants.withColumnRenamed("id", "restaurant_id"), src.excluded)
    anchored = kept.where("created_at IS NOT NULL AND (deleted_at IS NULL OR deleted_at >= created_at)").select(
        "restaurant_id",
        "created_at",
        F.when(F.col("deleted_at").isNull(), "customer").otherwise("cancelled").alias("outcome"),
        F.coalesce("deleted_at", as_of_literal(DEFAULT_AS_OF)).alias("anchor"),
    )
    outcomes = F.explode(F.array(F.lit("cancelled"), F.lit("customer"))).alias("outcome")
    grid = spark.range(1, WEEKS_BEFORE + 1).select(outcomes, F.col("id").cast("int").alias("week"))
    found = grid.join(weeks_before(anchored, src.sessions, WEEKS_BEFORE), ["outcome", "week"], "left")
    zero = F.lit(0).cast("decimal(28,2)")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["restaurants", "trading", "sessions"]]
    return found.select("outcome", "week", *counts, F.coalesce("revenue", zero).alias("revenue"))
