"""Source tables of one data folder, read once per job with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tenure.operators.features import DEFAULT_AS_OF, feature_table
from tenure.operators.sessions import current_sessions
from tenure.session import ensure_checkpoint_dir, shared_dir
from tenure.sources.store import write_version
from tenure.sources.tables import read_source


@dataclass
class Sources:
    restaurants: DataFrame
    users: DataFrame
    deliveries: DataFrame
    sessions: DataFrame
    bills: DataFrame
    excluded: DataFrame


def load(spark: SparkSession, data_dir: str) -> Sources:
    ensure_checkpoint_dir(spark)
    deliveries = read_source(spark, data_dir, "table_sessions")
    return Sources(
        restaurants=read_source(spark, data_dir, "restaurants"),
        users=read_source(spark, data_dir, "users"),
        deliveries=deliveries,
        sessions=current_sessions(deliveries),
        bills=read_source(spark, data_dir, "individual_bills"),
        excluded=read_source(spark, data_dir, "excluded_restaurants"),
    )


def features(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The feature table, materialised once in the checkpoint folder.

    Many jobs read it several times (statistics, folds, fits); the checkpoint cuts
    the lineage so the session deduplication and joins run once per job. Current
    sessions are written first, as the features read them three times.
    """
    src = load(spark, data_dir)
    sessions = spark.read.parquet(write_version(src.sessions, shared_dir(spark, "current_sessions")))
    table = feature_table(src.restaurants, src.users, sessions, src.excluded, as_of)
    return table.checkpoint(eager=True)
