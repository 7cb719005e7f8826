"""Weekly activity of customers on the way to an instant, such as their cancellation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenure.operators.skew import DEFAULT_ROWS_PER_TASK, hot_key_join, hot_keys

WEEK_MICROS = 7 * 24 * 3600 * 1_000_000


def weeks_before(anchored: DataFrame, sessions: DataFrame, weeks: int, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Activity per outcome in each of the last ``weeks`` weeks before the restaurants' anchors.

    ``anchored`` has restaurant_id, created_at, outcome and anchor, one row per restaurant.
    Week k runs from k weeks before the anchor up to, not including, k - 1 weeks before it. A
    restaurant counts in the weeks that it had signed up before. Only sessions with a positive
    amount count. Restaurants with many sessions are salted. Weeks in which an outcome has no
    restaurant are missing.
    """
    whole_weeks = F.floor(F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("anchor")) / WEEK_MICROS)
    counted = anchored.select("restaurant_id", "outcome", "anchor", F.least(whole_weeks, F.lit(weeks)).cast("int").alias("known_weeks")).where("known_weeks > 0")
    members = counted.groupBy("outcome", "known_weeks").agg(F.count(F.lit(1)).alias("n"))
    members = members.select("outcome", F.explode(F.sequence(F.lit(1), "known_weeks")).alias("week"), "n")
    members = members.groupBy("outcome", "week").agg(F.sum("n").alias("restaurants"))

    paid = sessions.where("total_service_price > 0").select("id", "restaurant_id", F.col("created_at").alias("opened_at"), "total_service_price")
    hot = hot_keys(paid.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("n")), "restaurant_id", "n", rows_per_task)
    met = hot_key_join(paid, counted, "restaurant_id", hot, salt_source="id")
    week = F.ceil(F.timestamp_diff("MICROSECOND", F.col("opened_at"), F.col("anchor")) / WEEK_MICROS).cast("int")
    placed = met.withColumn("week", week).where("week BETWEEN 1 AND known_weeks")
    sums = placed.groupBy("outcome", "week", "restaurant_id").agg(F.count(F.lit(1)).alias("sessions"), F.sum("total_service_price").alias("revenue"))
    sums = sums.groupBy("outcome", "week").agg(
        F.count(F.lit(1)).alias("trading"), F.sum("sessions").alias("sessions"), F.sum("revenue").cast("decimal(28,2)").alias("revenue")
    )
    return members.join(sums, ["outcome", "week"], "left")
