"""Declared schemas of the five source tables of the point-of-sale platform."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

RESTAURANTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("fantasy_name", T.StringType()),
    T.StructField("has_clube", T.BooleanType()),
    T.StructField("has_ifood", T.BooleanType()),
    T.StructField("is_multistore", T.BooleanType()),
    T.StructField("is_multistore_child", T.BooleanType()),
    T.StructField("has_nfce", T.BooleanType()),
    T.StructField("only_delivery", T.BooleanType()),
    T.StructField("has_stone_pos", T.BooleanType()),
    T.StructField("sessions_count", T.LongType()),
    T.StructField("mrr", MONEY),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("deleted_at", T.TimestampNTZType()),
])

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

TABLE_SESSIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("total_service_price", MONEY),
    T.StructField("synced_at", T.TimestampNTZType()),
])

INDIVIDUAL_BILLS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("total_service_price", MONEY),
])

EXCLUDED_RESTAURANTS = T.StructType([
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("added_at", T.TimestampNTZType()),
])

SOURCE_SCHEMAS = {
    "restaurants": RESTAURANTS,
    "users": USERS,
    "table_sessions": TABLE_SESSIONS,
    "individual_bills": INDIVIDUAL_BILLS,
    "excluded_restaurants": EXCLUDED_RESTAURANTS,
}
