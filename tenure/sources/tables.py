"""Typed reads of the source tables.

Each table is read with its declared schema, so Spark never infers types, and the
Parquet footer is checked first: a missing column or a column stored with another
type fails the job instead of silently turning into NULLs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenure.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _compatible(declared: T.DataType, stored: T.DataType) -> bool:
    if declared == stored:
        return True
    # Zone-free timestamps written by other engines may carry the session zone flag.
    timestamps = (T.TimestampNTZType, T.TimestampType)
    return isinstance(declared, timestamps) and isinstance(stored, timestamps)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating NaN becomes NULL on entry, so every later operator sees one kind of missing value."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(F.isnan(field.name), None).otherwise(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_typed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``schema`` after checking the stored column names and types."""
    stored = {f.name: f.dataType for f in spark.read.format(fmt).load(path).schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not _compatible(field.dataType, stored[field.name]):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    df = spark.read.format(fmt).load(path).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
    return nan_to_null(df)


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the five source tables, by name, from a folder of Parquet files."""
    return read_typed(spark, table_path(data_dir, name), SOURCE_SCHEMAS[name])


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows each source table delivered, repeats and NULL-laden rows included."""
    parts = [
        read_source(spark, data_dir, name).select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name in SOURCE_SCHEMAS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A database query as a DataFrame through Spark's JDBC source.

    With ``partition_column`` and bounds, Spark splits the read into ``num_partitions``
    range queries that run in parallel tasks instead of one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) AS q")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))
        )
    return nan_to_null(reader.load())


def scalar_or_zero(df: DataFrame, aggregate) -> DataFrame:
    """One aggregate value as a one-row DataFrame, 0 when the input is empty or the value is NULL."""
    return df.agg(F.coalesce(aggregate, F.lit(0)).alias("value"))
