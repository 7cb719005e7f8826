"""Per-restaurant activity tables kept current while session deliveries stream in.

Each micro-batch (``foreachBatch``) does two idempotent upserts:

1. the delivered rows are merged into the current-sessions table (latest
   ``synced_at`` per session id), so repeats and corrections never double count;
2. the restaurants the batch touched are recomputed from the current sessions with
   the same batch operators, and their rows replace the old ones in the result table
   keyed by ``restaurant_id``.

Because both steps are upserts by key, a batch that Spark replays after a stop,
from its checkpoint, leaves the same tables; late rows simply arrive in a later
batch and are merged like any other. There is no watermark: the state is the
current-sessions table itself, not a window that could be closed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.operators import features as feat
from tenure.operators.skew import DEFAULT_BROADCAST_ROWS, rows_with_keys
from tenure.plans.tables import upsert_sessions
from tenure.session import shared_dir
from tenure.sources.schemas import TABLE_SESSIONS
from tenure.sources.store import BLOCK_KEYS, has_version, read_blocks, touched_blocks, write_blocks
from tenure.sources.tables import read_source, table_path


#: Delivery files that one micro-batch takes, in bytes. Each batch reads the current sessions again for the
#: restaurants it touched, so batches of single files would make the work grow with the square of their number.
BATCH_BYTES = 1 << 30


def upsert_by_key(
    spark: SparkSession, table: str, fresh: DataFrame, touched: DataFrame, key: str, block_keys: int = BLOCK_KEYS
) -> None:
    """Replace the rows of ``touched`` keys in ``table`` by ``fresh``; blocks without such keys stay as they are."""
    blocks = touched_blocks(touched, key, block_keys)
    stored = read_blocks(spark, table, key, blocks)
    merged = fresh if stored is None else stored.join(touched, key, "left_anti").unionByName(fresh)
    write_blocks(merged, table, key, blocks, block_keys)


def sessions_of(current: DataFrame, touched: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``current`` whose restaurant is in ``touched``; up to ``broadcast_rows`` restaurants are broadcast."""
    if touched.count() <= broadcast_rows:
        return current.join(F.broadcast(touched), "restaurant_id", "left_semi")
    return rows_with_keys(current, touched, "restaurant_id", salt_source="id")


def maintain(
    spark: SparkSession,
    source_path: str,
    compute: Callable[[DataFrame], DataFrame],
    work_dir: str,
    batch_bytes: int = BATCH_BYTES,
    block_keys: int = BLOCK_KEYS,
) -> DataFrame:
    """Run the delivery stream to the end of the available input and return the result table.

    ``compute`` maps current sessions (already limited to the touched restaurants) to
    result rows keyed by ``restaurant_id``.
    """
    sessions_table = f"{work_dir}/current_sessions"
    result_table = f"{work_dir}/result"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        begun = has_version(spark, sessions_table)
        current = upsert_sessions(spark, sessions_table, batch, block_keys)
        touched = batch.select("restaurant_id").distinct().checkpoint(eager=True)
        # The first batch touches every restaurant that has sessions.
        fresh = compute(sessions_of(current, touched) if begun else current.where("restaurant_id IS NOT NULL"))
        upsert_by_key(spark, result_table, fresh, touched, "restaurant_id", block_keys)

    import os

    # A delivery folder, or one delivery file read through a glob over its folder.
    pattern = source_path if not source_path.endswith(".parquet") else os.path.join(
        os.path.dirname(source_path), os.path.basename(source_path)[:-len(".parquet")] + "*.parquet"
    )
    stream = (
        spark.readStream.schema(TABLE_SESSIONS)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{work_dir}/stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    result = read_blocks(spark, result_table, "restaurant_id")
    if result is None:
        raise RuntimeError("the delivery stream produced no batch")
    return result


def _source_dir(data_dir: str) -> str:
    return table_path(data_dir, "table_sessions")


def last_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest session time and distinct session count per restaurant, maintained from the stream."""
    return maintain(spark, _source_dir(data_dir), feat.last_activity, shared_dir(spark, "last_activity_stream"))


def trailing_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing three-week revenue and paid-session counts, maintained from the stream."""
    restaurants = read_source(spark, data_dir, "restaurants")

    def compute(sessions: DataFrame) -> DataFrame:
        return feat.at_known_restaurants(feat.trailing_activity(sessions), restaurants)

    return maintain(spark, _source_dir(data_dir), compute, shared_dir(spark, "trailing_features_stream"))


def average_ticket_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average ticket of the year before each restaurant's last session, maintained from the stream."""
    return maintain(spark, _source_dir(data_dir), feat.average_ticket, shared_dir(spark, "average_ticket_stream"))
