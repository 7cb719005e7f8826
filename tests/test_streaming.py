"""Streamed deliveries: stops, corrections and late files end in the same tables as one batch."""

from pyspark.sql import functions as F

from tenure.operators import features as feat
from tenure.operators.sessions import current_sessions
from tenure.plans.tables import upsert_sessions
from tenure.sources.schemas import TABLE_SESSIONS
from tenure.streaming.activity import maintain, sessions_of, upsert_by_key


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_file_that_arrives_after_a_stop_is_merged(spark, small_dir, tmp_path):
    deliveries = spark.read.schema(TABLE_SESSIONS).parquet(f"{small_dir}/table_sessions.parquet")
    part = F.pmod(F.xxhash64("id", "synced_at"), F.lit(3))
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    for k in (0, 1):
        deliveries.where(part == k).coalesce(1).write.mode("append").parquet(source)
    maintain(spark, source, feat.trailing_activity, work, block_keys=1000)
    deliveries.where(part == 2).coalesce(1).write.mode("append").parquet(source)
    streamed = maintain(spark, source, feat.trailing_activity, work, block_keys=1000)
    expected = feat.trailing_activity(current_sessions(deliveries))
    assert rows(streamed.select(expected.columns)) == rows(expected)


def test_upsert_writes_only_touched_blocks(spark, tmp_path):
    table = str(tmp_path / "sessions")
    first = spark.sql("""
        SELECT id, id % 3 AS restaurant_id, TIMESTAMP_NTZ '2024-01-01 10:00:00' AS created_at,
               CAST(5 AS DECIMAL(18,2)) AS total_service_price, TIMESTAMP_NTZ '2024-01-01 11:00:00' AS synced_at
        FROM range(30)""")
    before = set(upsert_sessions(spark, table, first, block_keys=10).inputFiles())
    fix = first.where("id = 25").withColumn("total_service_price", F.lit(7).cast("decimal(18,2)")).withColumn(
        "synced_at", F.expr("synced_at + INTERVAL 1 DAY")
    )
    after = upsert_sessions(spark, table, fix, block_keys=10)
    kept = {f for f in before if "/block=0/" in f or "/block=1/" in f}
    assert kept and kept == before & set(after.inputFiles())
    assert {r["id"]: float(r["total_service_price"]) for r in after.collect()} == {i: 7.0 if i == 25 else 5.0 for i in range(30)}
    assert rows(upsert_sessions(spark, table, first, block_keys=10)) == rows(after)


def test_block_that_loses_its_last_row_is_empty(spark, tmp_path):
    from tenure.sources.store import read_blocks

    table = str(tmp_path / "result")
    result = spark.createDataFrame([(1, 2.0), (11, 3.0)], "restaurant_id long, revenue double")
    upsert_by_key(spark, table, result, result.select("restaurant_id"), "restaurant_id", block_keys=10)
    gone = result.where("restaurant_id = 1").select("restaurant_id")
    upsert_by_key(spark, table, result.limit(0), gone, "restaurant_id", block_keys=10)
    assert rows(read_blocks(spark, table, "restaurant_id")) == [(11, 3.0)]


def test_blocks_keep_the_latest_row_of_a_key(spark, tmp_path):
    from tenure.sources.store import read_blocks, write_blocks

    table = str(tmp_path / "sessions")
    versions = spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (12, 5, "d"), (12, 5, "d")], "id long, synced int, value string")
    write_blocks(versions, table, "id", [0, 1], 10, latest_by="synced")
    assert rows(read_blocks(spark, table, "id").select("id", "value")) == [(1, "c"), (12, "d")]


def test_current_sessions_sort_after_the_shuffle_only(spark, small_dir):
    deliveries = spark.read.schema(TABLE_SESSIONS).parquet(f"{small_dir}/table_sessions.parquet")
    plan = current_sessions(deliveries)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


def test_sessions_of_touched_restaurants_by_broadcast_and_by_join(spark):
    sessions = spark.sql("SELECT id, IF(id = 7, NULL, id % 3) AS restaurant_id FROM range(9)")
    touched = spark.createDataFrame([(0,), (2,), (None,)], "restaurant_id long")
    expected = [(0, 0), (2, 2), (3, 0), (5, 2), (6, 0), (8, 2)]
    for broadcast_rows in (0, 10):
        assert rows(sessions_of(sessions, touched, broadcast_rows).select("id", "restaurant_id")) == expected


def test_year_before_the_last_session_follows_the_calendar(spark):
    times = [(1, "2024-03-01 10:00:00", 1), (1, "2023-03-01 10:00:00", 3), (1, "2023-03-01 09:59:59", 90),
             (2, "2023-03-01 10:00:00", 1), (2, "2022-03-01 10:00:00", 5), (2, "2022-02-28 10:00:00", 90)]
    sessions = spark.createDataFrame([(i, *t) for i, t in enumerate(times)], "id long, restaurant_id long, at string, price int").selectExpr(
        "id", "restaurant_id", "CAST(at AS TIMESTAMP_NTZ) AS created_at", "CAST(price AS DECIMAL(18,2)) AS total_service_price")
    assert rows(feat.average_ticket(sessions)) == [(1, 2.0), (2, 3.0)]


def test_small_files_share_a_batch(spark, tmp_path):
    source, work = str(tmp_path / "in"), tmp_path / "work"
    rows_of = """
        SELECT id, id % 3 AS restaurant_id, TIMESTAMP_NTZ '2024-01-01 10:00:00' AS created_at,
               CAST(5 AS DECIMAL(18,2)) AS total_service_price, TIMESTAMP_NTZ '2024-01-01 11:00:00' AS synced_at
        FROM range({0}, {0} + 10)"""
    for k in range(3):
        spark.sql(rows_of.format(10 * k)).coalesce(1).write.mode("append").parquet(source)
    result = maintain(spark, source, feat.last_activity, str(work))
    assert sorted(r["session_rows"] for r in result.collect()) == [10, 10, 10]
    assert len(list((work / "current_sessions").glob("version=*"))) == 1
