"""Per-restaurant churn features: profile, users, trailing activity and average ticket.

All operators are aggregations keyed by restaurant id with partial (map-side)
aggregation, so the restaurant that owns a tenth of all sessions is pre-summed in
every task before the shuffle. The one place session rows meet a per-restaurant
value (the anchor) goes through ``hot_key_join``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenure.functions.columns import calendar_years_back, flag01, fractional_days, population_dispersion
from tenure.operators.skew import DEFAULT_ROWS_PER_TASK, broadcast_if_small, hot_key_join, hot_keys, rows_with_keys

DEFAULT_AS_OF = dt.datetime(2024, 7, 1)

# The 19 model features, in model order.
MODEL_FEATURES = [
    "has_club",
    "has_ifood",
    "is_multistore_related",
    "has_fiscal",
    "only_delivery",
    "sessions_count",
    "mrr",
    "total_users",
    "revenue_w0",
    "revenue_w1",
    "revenue_w2",
    "revenue_var",
    "revenue_std",
    "sessions_w0",
    "sessions_w1",
    "sessions_w2",
    "sessions_var",
    "sessions_std",
    "average_table_session",
]

# Binary flags of the profile, screened one by one in cohort tests.
PROFILE_FLAGS = ["has_club", "has_ifood", "is_multistore_related", "has_fiscal", "only_delivery", "has_stone"]

FEATURE_TABLE_COLUMNS = [
    "restaurant_id",
    "fantasy_name",
    "has_club",
    "has_ifood",
    "is_multistore_related",
    "has_fiscal",
    "only_delivery",
    "has_stone",
    "sessions_count",
    "mrr",
    "created_at",
    "deleted_at",
    "survival_days",
    "is_deleted",
    "total_users",
    "revenue_w0",
    "revenue_w1",
    "revenue_w2",
    "revenue_var",
    "revenue_std",
    "sessions_w0",
    "sessions_w1",
    "sessions_w2",
    "sessions_var",
    "sessions_std",
    "average_table_session",
]


def as_of_literal(as_of: dt.datetime | Column) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


def entity_profile(restaurants: DataFrame, as_of: dt.datetime | Column = DEFAULT_AS_OF, keep: Sequence[str] = ()) -> DataFrame:
    """One row per restaurant: 0/1 flags, subscription values, lifetime in days and cancellation flag.

    ``as_of`` may be a column; ``keep`` names further columns that stay.
    """
    end = F.coalesce(F.col("deleted_at"), as_of_literal(as_of))
    return restaurants.select(
        F.col("id").alias("restaurant_id"),
        "fantasy_name",
        flag01(F.col("has_clube")).alias("has_club"),
        flag01(F.col("has_ifood")).alias("has_ifood"),
        flag01(F.col("is_multistore"), F.col("is_multistore_child")).alias("is_multistore_related"),
        flag01(F.col("has_nfce")).alias("has_fiscal"),
        flag01(F.col("only_delivery")).alias("only_delivery"),
        flag01(F.col("has_stone_pos")).alias("has_stone"),
        "sessions_count",
        "mrr",
        "created_at",
        "deleted_at",
        fractional_days(F.col("created_at"), end).alias("survival_days"),
        F.col("deleted_at").isNotNull().cast("int").alias("is_deleted"),
        *keep,
    )


def users_per_entity(users: DataFrame) -> DataFrame:
    """Staff logins per restaurant id as found in ``users``; NULL ids form one group."""
    return users.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("total_users"))


def last_activity(sessions: DataFrame) -> DataFrame:
    """Latest session time and session count per restaurant id, whatever the amount."""
    return sessions.groupBy("restaurant_id").agg(
        F.max("created_at").alias("last_session_at"),
        F.count(F.lit(1)).alias("session_rows"),
    )


def at_known_restaurants(per_restaurant: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Rows of a per-restaurant table whose restaurant exists.

    A restaurant's features depend on its own sessions only, so this check comes after
    the aggregation, where every restaurant has one row.
    """
    return per_restaurant.join(restaurants.select(F.col("id").alias("restaurant_id")), "restaurant_id", "left_semi")


def with_anchor(sessions: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Attach each restaurant's latest session time (``anchor``), and the time up to it (``ahead``), to its sessions.

    The anchor table has one row per restaurant; restaurants with more sessions
    than ``rows_per_task`` are salted so their rows spread over several tasks.
    """
    anchors = last_activity(sessions)
    hot = hot_keys(anchors, "restaurant_id", "session_rows", rows_per_task)
    anchored = hot_key_join(
        sessions,
        anchors.select("restaurant_id", F.col("last_session_at").alias("anchor")),
        "restaurant_id",
        hot,
        salt_source="id",
        hash_dims=True,
    )
    return anchored.withColumn("ahead", F.col("anchor") - F.col("created_at"))


def weekly_sums(weeks: int, width_days: int, offset_hours: int) -> list[Column]:
    """Aggregates over anchored sessions: whether any is paid, and revenue and paid sessions of each week."""
    paid = F.col("total_service_price") > 0
    sums = [F.max(paid.cast("int")).alias("_any_paid")]
    for k in range(weeks):
        nearest = F.make_dt_interval(F.lit(width_days * k), F.lit(offset_hours))
        farthest = F.make_dt_interval(F.lit(width_days * (k + 1)), F.lit(offset_hours))
        in_week = paid & (F.col("ahead") >= nearest) & (F.col("ahead") <= farthest)
        sums.append(F.coalesce(F.sum(F.when(in_week, F.col("total_service_price"))), F.lit(0)).alias(f"_rev{k}"))
        sums.append(F.count_if(in_week).alias(f"_ses{k}"))
    return sums


def weekly_features(weeks: int) -> list[Column]:
    """The trailing-activity columns, from the result of ``weekly_sums``."""
    revenue = [F.col(f"_rev{k}").cast("double") for k in range(weeks)]
    counts = [F.col(f"_ses{k}") for k in range(weeks)]
    rev_var, rev_std = population_dispersion(revenue)
    ses_var, ses_std = population_dispersion(counts)
    return [
        *[revenue[k].alias(f"revenue_w{k}") for k in range(weeks)],
        rev_var.alias("revenue_var"),
        rev_std.alias("revenue_std"),
        *[counts[k].cast("long").alias(f"sessions_w{k}") for k in range(weeks)],
        ses_var.alias("sessions_var"),
        ses_std.alias("sessions_std"),
    ]


def mean_amount(years: int) -> Column:
    """Mean amount (>= 0) of anchored sessions in the closed calendar years up to the anchor."""
    ahead = F.col("ahead")
    # Only a time of leap year length needs the calendar.
    surely = ahead <= F.make_dt_interval(F.lit(365 * years))
    perhaps = (ahead <= F.make_dt_interval(F.lit(366 * years))) & (F.col("created_at") >= calendar_years_back(F.col("anchor"), years))
    counted = (F.col("total_service_price") >= 0) & (ahead >= F.make_dt_interval(F.lit(0))) & (surely | perhaps)
    return F.avg(F.when(counted, F.col("total_service_price").cast("double"))).alias("average_table_session")


def trailing_activity(
    sessions: DataFrame,
    weeks: int = 3,
    width_days: int = 7,
    offset_hours: int = 3,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Revenue and paid-session counts in closed weekly windows before each anchor.

    Week k is ``[a - offset - width*(k+1), a - offset - width*k]`` with ``a`` the
    restaurant's latest session over all its sessions; both ends are closed, so a
    boundary session counts in two weeks. Only amounts > 0 count. Restaurants with
    no paid session at all get no row; the others get 0 for empty weeks. Population
    variance and deviation of the weekly values close the row. Revenue and counts
    come from one aggregation over one join.
    """
    weekly = with_anchor(sessions, rows_per_task).groupBy("restaurant_id").agg(*weekly_sums(weeks, width_days, offset_hours))
    return weekly.where(F.col("_any_paid") == 1).select("restaurant_id", *weekly_features(weeks))


def trailing_revenue(sessions: DataFrame) -> DataFrame:
    t = trailing_activity(sessions)
    return t.select("restaurant_id", "revenue_w0", "revenue_w1", "revenue_w2", "revenue_var", "revenue_std")


def trailing_sessions(sessions: DataFrame) -> DataFrame:
    t = trailing_activity(sessions)
    return t.select("restaurant_id", "sessions_w0", "sessions_w1", "sessions_w2", "sessions_var", "sessions_std")


def average_ticket(sessions: DataFrame, years: int = 1, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Mean amount (>= 0, NULL skipped) in the closed calendar year up to each restaurant's anchor."""
    tickets = with_anchor(sessions, rows_per_task).groupBy("restaurant_id").agg(mean_amount(years))
    return tickets.where(F.col("average_table_session").isNotNull())


def session_features(sessions: DataFrame, restaurants: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Trailing activity beside the average ticket, from one aggregation over one anchor join.

    Trailing activity is NULL for ids without a paid session and for ids that are not in
    ``restaurants``; an id with neither feature gets no row.
    """
    sums = with_anchor(sessions, rows_per_task).groupBy("restaurant_id").agg(*weekly_sums(3, 7, 3), mean_amount(1))
    known = restaurants.select(F.col("id").alias("restaurant_id"), F.lit(True).alias("_known")).distinct()
    active = F.col("_known") & (F.col("_any_paid") == 1)
    weekly = F.when(active, F.struct(*weekly_features(3))).alias("_weekly")
    return (
        sums.join(known, "restaurant_id", "left")
        .where(active | F.col("average_table_session").isNotNull())
        .select("restaurant_id", "average_table_session", weekly)
        .select("restaurant_id", "average_table_session", "_weekly.*")
    )


def excluded_keys(excluded: DataFrame, key: str = "restaurant_id") -> DataFrame:
    """The exclusion list as distinct keys, broadcast only after its size is checked.

    The list is a short, fixed set of internal and test accounts.
    """
    return broadcast_if_small(excluded.select(F.col("restaurant_id").alias(key)).distinct(), 100_000)


def exclude_ids(df: DataFrame, excluded: DataFrame, key: str = "restaurant_id", prepared: bool = False) -> DataFrame:
    """Drop rows whose key is on the exclusion list; a NULL key is kept."""
    ids = excluded if prepared else excluded_keys(excluded, key)
    return df.join(ids, key, "left_anti")


def feature_table(
    restaurants: DataFrame,
    users: DataFrame,
    sessions: DataFrame,
    excluded: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """The 26-column churn feature table, one row per restaurant id.

    Profile inner-joined to user counts, then full-outer-joined to trailing activity
    and average ticket of the sessions, so ids seen only in sessions appear with NULL profile. The
    exclusion list is applied to every input first, where the filters can run before
    the joins; a NULL column means the source has no row for that id.
    """
    ids = excluded_keys(excluded)
    profile = exclude_ids(entity_profile(restaurants, as_of), ids, prepared=True)
    counts = exclude_ids(users_per_entity(users).where(F.col("restaurant_id").isNotNull()), ids, prepared=True)
    kept_sessions = exclude_ids(sessions, ids, prepared=True)
    base = profile.join(counts, "restaurant_id", "inner")
    out = base.join(session_features(kept_sessions, restaurants), "restaurant_id", "full")
    return out.select(*FEATURE_TABLE_COLUMNS)


def active_revenue(
    bills: DataFrame,
    sessions: DataFrame,
    restaurants: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days: int = 30,
) -> DataFrame:
    """Bill revenue of the last ``days`` days per restaurant that is still a customer.

    Filters run before the joins: sessions by date and by a salted join to restaurants
    with ``deleted_at IS NULL``, so only the recent, active sessions meet the bills
    (on the session id, which has no hot key). The sum per restaurant is partially
    aggregated in every task before its shuffle.
    """
    end = as_of_literal(as_of)
    start = end - F.make_dt_interval(F.lit(days))
    active = restaurants.where(F.col("deleted_at").isNull()).select(F.col("id").alias("restaurant_id"))
    recent = sessions.where(F.col("created_at").between(start, end)).select(
        F.col("id").alias("session_id"), "restaurant_id"
    )
    recent = rows_with_keys(recent, active, "restaurant_id", salt_source="session_id")
    kept = bills.select("session_id", "total_service_price").join(recent, "session_id", "inner")
    return kept.groupBy("restaurant_id").agg(
        F.sum("total_service_price").cast("decimal(28,2)").alias("bill_revenue"),
        F.count(F.lit(1)).alias("bill_count"),
    )


def total_active_revenue(active: DataFrame) -> DataFrame:
    """All active bill revenue as one figure, 0.00 when there is none."""
    return active.agg(F.coalesce(F.sum("bill_revenue"), F.lit(0)).cast("decimal(28,2)").alias("total_revenue"))


def bill_lineage(bills: DataFrame, sessions: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Every bill beside its session and restaurant; bills without both are left out."""
    s = sessions.select(
        F.col("id").alias("session_id"),
        "restaurant_id",
        F.col("created_at").alias("session_created_at"),
        F.col("total_service_price").alias("session_amount"),
    )
    s = rows_with_keys(s, restaurants.select(F.col("id").alias("restaurant_id")), "restaurant_id", salt_source="session_id")
    b = bills.select(F.col("id").alias("bill_id"), "session_id", F.col("total_service_price").alias("bill_amount"))
    return b.join(s, "session_id", "inner").select(
        "bill_id", "session_id", "restaurant_id", "session_created_at", "bill_amount", "session_amount"
    )
