"""Seeded, partition-independent sampling: exact-size holdout and shuffled k folds.

Randomness comes from a 64-bit hash of (seed, key), so the same seed and input give
the same choice however the data is partitioned or ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenure.functions.columns import unit_hash
from tenure.operators.profile import global_position


def holdout_flags(df: DataFrame, key: str, n: int = 25, seed: int = 185) -> DataFrame:
    """``(key, is_holdout)``: exactly ``n`` distinct keys are held out (all when fewer).

    The ``n`` smallest hashes are a distributed top-k (each task keeps its own n),
    and the n chosen keys, a bound fixed by the caller, are broadcast back.
    """
    keys = df.select(key).distinct().withColumn("_u", unit_hash(seed, F.col(key)))
    chosen = keys.orderBy("_u", key).limit(n).select(key, F.lit(True).alias("is_holdout"))
    return keys.join(F.broadcast(chosen), key, "left").select(
        key, F.coalesce(F.col("is_holdout"), F.lit(False)).alias("is_holdout")
    )


def fold_of_position(position, n, k: int):
    """Fold of a 0-based position when folds 0..(n mod k)-1 hold one extra row."""
    q = F.floor(n / F.lit(k))
    r = n - q * F.lit(k)
    big = r * (q + 1)
    return F.when(position < big, F.floor(position / (q + 1))).otherwise(r + F.floor((position - big) / q)).cast("int")


def kfold_assign(df: DataFrame, key: str, k: int = 5, seed: int = 42) -> DataFrame:
    """``(key, fold)`` with shuffled folds of sizes differing by at most one.

    Rows are ranked by a seeded hash with a distributed prefix count, then cut into
    contiguous runs of the rank, as a shuffled k-fold split does.
    """
    hashed = df.select(key).withColumn("_u", unit_hash(seed, F.col(key)))
    n = hashed.count()
    ranked = global_position(hashed, ["_u", key], "_pos")
    return ranked.select(key, fold_of_position(F.col("_pos") - 1, F.lit(n), k).alias("fold"))
