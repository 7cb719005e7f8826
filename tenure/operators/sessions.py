"""Current table sessions: the latest delivered version of each session.

Terminals deliver a session more than once: exact repeats, and corrections with a
later ``synced_at``. Every activity feature reads the current version only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tenure.functions.columns import is_latest

SESSION_COLUMNS = ["id", "restaurant_id", "created_at", "total_service_price", "synced_at"]


def current_sessions(deliveries: DataFrame) -> DataFrame:
    """One row per session id: the delivered row with the greatest ``synced_at``.

    One shuffle on the session id; a session has only a handful of versions, so the
    window partitions stay tiny whatever the size of a restaurant. Rows equal in id
    and ``synced_at`` are identical, so which of them survives does not matter.
    """
    versions = deliveries.select(*SESSION_COLUMNS).withColumn("_latest", is_latest(["id"], "synced_at"))
    return versions.where("_latest").drop("_latest")
