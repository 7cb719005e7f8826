"""Joins that stay safe when one key holds a large share of the rows.

Two tools, both explicit in the plan:

* ``broadcast_if_small`` broadcasts a side only after counting it against a bound,
  and otherwise leaves the choice to the optimizer.
* ``hot_key_join`` joins a large, skewed fact side to a table with one row per key.
  Keys with more fact rows than ``rows_per_task`` are split over several salt values
  and their dimension row is copied once per salt, so no single task receives a hot
  key's rows. The hot-key list holds at most ``total_rows / rows_per_task`` keys, a
  bound that makes broadcasting it safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_ROWS_PER_TASK = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The count runs one small job; it is only worth it for sides expected to be small,
    such as a fixed exclusion list or a per-cohort summary.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def hot_keys(key_counts: DataFrame, key: str, count_col: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Keys whose row count exceeds ``rows_per_task``, with the number of salts each needs."""
    return key_counts.where(F.col(count_col) > rows_per_task).select(
        F.col(key),
        F.ceil(F.col(count_col) / F.lit(rows_per_task)).cast("int").alias("_salts"),
    )


def hot_key_join(
    facts: DataFrame,
    dims: DataFrame,
    key: str,
    hot: DataFrame,
    how: str = "inner",
    salt_source: str | None = None,
    hash_dims: bool = False,
) -> DataFrame:
    """Join ``facts`` to ``dims`` (one row per ``key``) with hot keys spread over salts.

    ``hot`` lists hot keys and their salt counts (see ``hot_keys``). ``salt_source`` is a
    fact column that spreads a hot key's rows (a row id); without it a hash of all
    fact columns is used. ``how`` is ``inner`` or ``left``. With ``hash_dims``, for short
    dimension rows, each task keeps its share of them in memory and does not sort the facts.
    """
    hot_b = F.broadcast(hot)
    spread = F.col(salt_source) if salt_source else F.xxhash64(*[F.col(c) for c in facts.columns])
    salted_facts = (
        facts.join(hot_b, key, "left")
        .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(spread), F.col("_salts"))))
        .drop("_salts")
    )
    salted_dims = (
        dims.join(hot_b, key, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
        .drop("_salts")
    )
    if hash_dims:
        salted_dims = salted_dims.hint("shuffle_hash")
    return salted_facts.join(salted_dims, [key, "_salt"], how).drop("_salt")


def rows_with_keys(
    facts: DataFrame,
    keys: DataFrame,
    key: str,
    salt_source: str | None = None,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Rows of ``facts`` whose ``key`` is in ``keys``, with hot keys spread over salts.

    ``keys`` has the one column ``key`` and may repeat values. Rows with a NULL key go.
    """
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    hot = hot_keys(counts, key, "_rows", rows_per_task)
    return hot_key_join(facts, keys.distinct(), key, hot, salt_source=salt_source).select(facts.columns)
