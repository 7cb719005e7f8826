"""Jobs over the source tables: loading, current sessions, features and their checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.operators import features as feat
from tenure.operators.integrity import dangling_rows, reference_counts
from tenure.operators.prepare import survival_target as split_target
from tenure.operators.profile import lifetime_rank as rank_lifetimes
from tenure.operators.profile import null_profile as profile_nulls
from tenure.operators.sessions import SESSION_COLUMNS, current_sessions
from tenure.plans import inputs
from tenure.session import shared_dir
from tenure.sources.store import (
    BLOCK_KEYS,
    overwrite_partition,
    read_blocks,
    read_latest,
    touched_blocks,
    write_blocks,
    write_version,
)
from tenure.sources.tables import row_counts


def load_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered per source table, after a typed, checked read of each."""
    return row_counts(spark, data_dir)


def upsert_sessions(spark: SparkSession, table: str, deliveries: DataFrame, block_keys: int = BLOCK_KEYS) -> DataFrame:
    """Merge delivered session rows into the current-sessions table at ``table``.

    The stored versions and the new deliveries are reduced to the latest version of
    each id; only the blocks of delivered ids are read and written. Re-applying any
    deliveries, in any order or batching, gives the same table.
    """
    merged = deliveries.select(*SESSION_COLUMNS)
    blocks = touched_blocks(merged, "id", block_keys)
    stored = read_blocks(spark, table, "id", blocks)
    if stored is not None:
        merged = stored.unionByName(merged)
    write_blocks(merged, table, "id", blocks, block_keys, latest_by="synced_at")
    current = read_blocks(spark, table, "id")
    return current if current is not None else current_sessions(deliveries)


def merge_session_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-sessions table built by upserting every delivered row into an empty table."""
    src = inputs.load(spark, data_dir)
    return upsert_sessions(spark, shared_dir(spark, "current_sessions"), src.deliveries)


def entity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.entity_profile(inputs.load(spark, data_dir).restaurants)


def users_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.users_per_entity(inputs.load(spark, data_dir).users)


def last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.last_activity(inputs.load(spark, data_dir).sessions)


def trailing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    src = inputs.load(spark, data_dir)
    return feat.at_known_restaurants(feat.trailing_revenue(src.sessions), src.restaurants)


def trailing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    src = inputs.load(spark, data_dir)
    return feat.at_known_restaurants(feat.trailing_sessions(src.sessions), src.restaurants)


def average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.average_ticket(inputs.load(spark, data_dir).sessions)


def active_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    src = inputs.load(spark, data_dir)
    return feat.active_revenue(src.bills, src.sessions, src.restaurants)


def total_active_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.total_active_revenue(active_revenue(spark, data_dir))


def bill_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    src = inputs.load(spark, data_dir)
    return feat.bill_lineage(src.bills, src.sessions, src.restaurants)


def write_feature_table(spark: SparkSession, data_dir: str, table: str, as_of=feat.DEFAULT_AS_OF) -> DataFrame:
    """Build the feature table and commit it as a new version of ``table``."""
    src = inputs.load(spark, data_dir)
    built = feat.feature_table(src.restaurants, src.users, src.sessions, src.excluded, as_of)
    write_version(built, table)
    return read_latest(spark, table)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 26-column churn feature table, written and read back from its committed version."""
    return write_feature_table(spark, data_dir, shared_dir(spark, "feature_table"))


def snapshot_label(as_of: dt.datetime) -> str:
    """day-month-yearAThour:minute without zero padding, e.g. '1-7-2024AT0:0'."""
    return f"{as_of.day}-{as_of.month}-{as_of.year}AT{as_of.hour}:{as_of.minute}"


def write_feature_snapshot(spark: SparkSession, data_dir: str, path: str, as_of=feat.DEFAULT_AS_OF) -> DataFrame:
    """Write the feature table as the snapshot partition of ``as_of``; other snapshots stay untouched."""
    label = snapshot_label(as_of)
    src = inputs.load(spark, data_dir)
    built = feat.feature_table(src.restaurants, src.users, src.sessions, src.excluded, as_of)
    overwrite_partition(built.withColumn("snapshot", F.lit(label)), path, "snapshot")
    return spark.read.parquet(path).where(F.col("snapshot") == label)


def feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    written = write_feature_snapshot(spark, data_dir, shared_dir(spark, "feature_snapshots"))
    return written.select(
        "snapshot",
        "restaurant_id",
        "survival_days",
        "is_deleted",
        "total_users",
        "revenue_w0",
        "sessions_w0",
        "average_table_session",
    )


def reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of checked, dangling and NULL references; dangling rows go to a quarantine table."""
    src = inputs.load(spark, data_dir)
    refs = [
        ("users.restaurant_id", src.users, "restaurant_id", src.restaurants, "id"),
        ("table_sessions.restaurant_id", src.deliveries, "restaurant_id", src.restaurants, "id"),
        ("individual_bills.session_id", src.bills, "session_id", src.deliveries, "id"),
        ("excluded_restaurants.restaurant_id", src.excluded, "restaurant_id", src.restaurants, "id"),
    ]
    quarantine = None
    counts = None
    for name, facts, ref, keys, key in refs:
        c = reference_counts(name, facts, ref, keys, key)
        q = dangling_rows(name, facts, ref, keys, key)
        counts = c if counts is None else counts.unionByName(c)
        quarantine = q if quarantine is None else quarantine.unionByName(q)
    write_version(quarantine, shared_dir(spark, "reference_quarantine"))
    return counts


def lifetime_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_lifetimes(feat.entity_profile(inputs.load(spark, data_dir).restaurants))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_nulls(inputs.features(spark, data_dir), feat.MODEL_FEATURES)


def survival_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid right-censored targets; invalid rows are written to a quarantine table with a reason."""
    valid, quarantine = split_target(inputs.features(spark, data_dir))
    write_version(quarantine, shared_dir(spark, "target_quarantine"))
    return valid


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union by name of the profile-and-users frame and the activity frame, missing columns NULL."""
    src = inputs.load(spark, data_dir)
    profile = feat.entity_profile(src.restaurants).join(feat.users_per_entity(src.users), "restaurant_id", "inner")
    activity = feat.at_known_restaurants(feat.trailing_activity(src.sessions), src.restaurants)
    return profile.unionByName(activity, allowMissingColumns=True)
