"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenure.session import shared_dir

#: Bits that mark a set of ids; a multiple of 64.
ID_BITS = 1 << 24


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back: later steps neither repeat the work nor depend on an executor."""
    spark = df.sparkSession
    path = shared_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def marked(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> tuple[DataFrame, Column]:
    """``rows`` with a column that is false only where ``key`` is surely not among ``ids``, and a test of it.

    Ids set bits by their hash. These take at most 2 MB, whatever the number of ids, and go to
    every task, so that rows which a join would drop or leave alone need not be shuffled for it.
    """
    bit = F.pmod(F.xxhash64(F.col(key)), F.lit(ID_BITS))
    word, place = F.floor(bit / 64).alias("_word"), (bit % 64).cast("int")
    words = ids.select(word, place.alias("_place")).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _place))").alias("_bits"))
    placed = rows.select("*", word, place.alias("_place")).join(F.broadcast(words), "_word", "left")
    return placed.withColumn("_marked", F.expr("coalesce(getbit(_bits, _place), 0) = 1")).drop("_word", "_place", "_bits"), F.col("_marked")
