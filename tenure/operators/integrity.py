"""Reference checks between source tables, counted without shuffling raw hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenure.operators.skew import rows_with_keys


def reference_counts(name: str, facts: DataFrame, ref_col: str, keys: DataFrame, key_col: str) -> DataFrame:
    """checked / missing / NULL counts of one reference column against a key table.

    Facts are first counted per reference value (partial aggregation collapses a hot
    value inside every task); only distinct values meet the key table.
    """
    per_value = facts.groupBy(F.col(ref_col).alias("_ref")).agg(F.count(F.lit(1)).alias("_rows"))
    known = keys.select(F.col(key_col).alias("_ref")).distinct().withColumn("_found", F.lit(True))
    joined = per_value.join(known, "_ref", "left")
    return joined.agg(
        F.lit(name).alias("reference"),
        F.coalesce(F.sum(F.when(F.col("_ref").isNotNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("checked"),
        F.coalesce(
            F.sum(F.when(F.col("_ref").isNotNull() & F.col("_found").isNull(), F.col("_rows"))), F.lit(0)
        ).cast("long").alias("missing"),
        F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("null_refs"),
    )


def dangling_rows(name: str, facts: DataFrame, ref_col: str, keys: DataFrame, key_col: str) -> DataFrame:
    """Rows whose non-NULL reference finds no key, as JSON text tagged with the reference name.

    The absent values are found first, on distinct values; only then are their rows fetched.
    """
    known = keys.select(F.col(key_col).alias(ref_col)).distinct()
    absent = facts.where(F.col(ref_col).isNotNull()).select(ref_col).distinct().join(known, ref_col, "left_anti")
    missing = rows_with_keys(facts, absent, ref_col)
    return missing.select(
        F.lit(name).alias("reference"),
        F.col(ref_col).cast("long").alias("ref_value"),
        F.to_json(F.struct(*[F.col(c) for c in facts.columns])).alias("row_json"),
    )
