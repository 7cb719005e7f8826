"""Exact log-rank search for the best threshold of many features, without a task per feature.

For the rows L on the low side of a threshold, the log-rank numbers are sums over rows:

* observed minus expected events is the sum of ``event - H(T)`` over L, with H the
  cumulative hazard of all rows;
* the variance is the sum of ``A(T)`` over L minus the sum of ``B(min(T_i, T_j))`` over all
  pairs of L, where with n at risk and d events at an event time and
  ``w = d (n - d) / (n - 1)``, A sums ``w / n`` and B sums ``w / n^2`` up to a time.

The pair sum needs no pairs. Two different time ranks share their leading bits up to one
bit, where the earlier rank has 0 and the later has 1, so each pair meets in exactly one
node (bit, shared prefix), and there the sum is a product of two running sums in value
order. Ranks that share their high bits make up a block of bounded size, whose pairs one
task sums up; rows are copied only for the bits above.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenure.operators.scan import grouped_scan
from tenure.operators.survival import risk_table

#: A variance below this share of its first term is rounding left over from an exact 0.
ZERO_VARIANCE = 1e-11
#: Rows of a feature whose pairs one task sums up.
BLOCK_ROWS = 250_000


def _time_weights(rows: DataFrame) -> DataFrame:
    """Per distinct time: rank among event times and the running sums H, A and B."""
    n, d = F.col("at_risk").cast("double"), F.col("events").cast("double")
    weight = F.when(n > 1, d * (n - d) / (n - 1)).otherwise(F.lit(0.0))
    steps = risk_table(rows, []).select(
        "time",
        (F.col("events") > 0).cast("long").alias("_step"),
        (d / n).alias("_h"),
        (weight / n).alias("_a"),
        (weight / (n * n)).alias("_b"),
    )
    sums = {"rank": "_step", "hazard": "_h", "first": "_a", "second": "_b"}
    return grouped_scan(steps, [], ["time"], sums=sums).select("time", *sums)


def _pair_sums(cells: DataFrame, bits: int) -> DataFrame:
    """Per feature and value: what its rows add to the sum of B over all pairs so far."""
    shared = bits
    while shared and cells.groupBy("feature", F.shiftright("rank", shared)).count().agg(F.max("count")).first()[0] > BLOCK_ROWS:
        shared -= 1
    if not shared:
        return _pairs_across(cells, 0, bits)
    spark, block = cells.sparkSession, ["feature", "block"]
    # Few bytes but much work: a fixed number of partitions keeps all cores busy.
    tasks = 4 * max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks = cells.select("feature", "value", "rank", "n", "second", F.shiftright("rank", shared).alias("block")).repartition(tasks, *block)
    pairs = blocks.groupBy(*block).applyInPandas(_pairs_within, "feature string, value double, pairs double")
    if shared < bits:
        pairs = pairs.unionByName(_pairs_across(cells, shared, bits))
    return pairs.groupBy("feature", "value").agg(F.sum("pairs").alias("pairs"))


def _pairs_within(rows: pd.DataFrame) -> pd.DataFrame:
    """What each value adds to the sum over pairs of one block."""
    rank, n, total = rows["rank"].to_numpy(), rows["n"].to_numpy(), (rows["n"] * rows["second"]).to_numpy()
    values, place = np.unique(rows["value"], return_inverse=True)
    pairs = np.zeros(len(values))
    for bit in range(-1, int(rank.max() ^ rank.min()).bit_length()):
        # Rows of one rank meet each other; of two ranks, the earlier counts.
        is_later = (rank >> max(bit, 0)) & 1 == 1
        later, earlier = (n, total) if bit < 0 else (np.where(is_later, n, 0), np.where(is_later, 0.0, total))
        sums = pd.DataFrame({"node": rank >> (bit + 1), "place": place, "later": later, "earlier": earlier}).groupby(["node", "place"]).sum()
        so_far = sums.groupby(level="node").cumsum()
        added = sums["earlier"] * so_far["later"] + sums["later"] * so_far["earlier"] - sums["earlier"] * sums["later"]
        pairs += np.bincount(sums.index.get_level_values("place"), added if bit < 0 else 2 * added, len(values))
    return pd.DataFrame({"feature": rows["feature"].iloc[0], "value": values, "pairs": pairs})


def _pairs_across(cells: DataFrame, shared: int, bits: int) -> DataFrame:
    """The same for pairs whose ranks differ in bit ``shared`` or above; for 0, also pairs of one rank."""
    same_time = cells.select(
        "feature", "value", F.lit(-1).alias("bit"), F.col("rank").alias("prefix"),
        F.col("n").alias("later"), (F.col("n") * F.col("second")).alias("earlier"),
    )
    is_later = F.expr("shiftright(rank, bit) & 1") == 1
    other_times = cells.withColumn("bit", F.explode(F.sequence(F.lit(shared), F.lit(bits - 1)))).select(
        "feature", "value", "bit", F.expr("shiftright(rank, bit + 1)").alias("prefix"),
        F.when(is_later, F.col("n")).otherwise(0).alias("later"),
        F.when(is_later, 0.0).otherwise(F.col("n") * F.col("second")).alias("earlier"),
    )
    node = ["feature", "bit", "prefix"]
    summed = (other_times if shared else same_time.unionByName(other_times)).groupBy(*node, "value").agg(
        F.sum("later").alias("later"), F.sum("earlier").alias("earlier")
    )
    scanned = grouped_scan(summed, node, ["value"], sums={"laters": "later", "earliers": "earlier"})
    added = (
        F.col("earlier") * F.col("laters") + F.col("later") * F.col("earliers") - F.col("earlier") * F.col("later")
    )
    both_orders = F.when(F.col("bit") < 0, added).otherwise(2 * added)
    return scanned.groupBy("feature", "value").agg(F.sum(both_orders).alias("pairs"))


def best_splits(rows: DataFrame, features: list[str], min_leaf: int = 3) -> DataFrame:
    """Per feature, the threshold whose two sides differ most by the log-rank statistic.

    ``rows`` has ``time``, ``event`` and the numeric ``features``, none of them NULL. The
    low side holds values up to the threshold, which is one of the feature's values; both
    sides need ``min_leaf`` rows. Ties go to the smallest threshold. A feature without a
    split that has a positive variance gets NULLs.
    """
    spark = rows.sparkSession
    weights = _time_weights(rows).checkpoint(eager=True)
    bits = max(1, int(weights.agg(F.max("rank")).first()[0] or 0).bit_length())
    stack = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in features)
    cells = (
        rows.join(weights, "time")
        .selectExpr(f"stack({len(features)}, {stack}) AS (feature, value)", "rank", "hazard", "first", "second", "event")
        .groupBy("feature", "value", "rank", "hazard", "first", "second")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("event").cast("boolean")).alias("events"))
        .checkpoint(eager=True)
    )
    per_value = cells.groupBy("feature", "value").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("events") - F.col("n") * F.col("hazard")).alias("excess"),
        F.sum(F.col("n") * F.col("first")).alias("first"),
    )
    sums = {"left_rows": "n", "left_excess": "excess", "left_first": "first", "left_pairs": "pairs"}
    scanned = grouped_scan(per_value.join(_pair_sums(cells, bits), ["feature", "value"]), ["feature"], ["value"], sums=sums)
    variance = F.col("left_first") - F.col("left_pairs")
    right_rows = F.lit(rows.count()) - F.col("left_rows")
    allowed = (
        (F.col("left_rows") >= min_leaf) & (right_rows >= min_leaf) & (variance > ZERO_VARIANCE * F.col("left_first"))
    )
    split = F.struct(
        F.col("value").alias("threshold"),
        (F.abs("left_excess") / F.sqrt(variance)).alias("statistic"),
        "left_rows",
        right_rows.alias("right_rows"),
    )
    # Statistics that agree to nine decimals are ties.
    order = F.struct(F.round(split["statistic"], 9), -F.col("value"))
    best = scanned.where(allowed).groupBy("feature").agg(F.max_by(split, order).alias("best"))
    names = spark.createDataFrame([(c,) for c in features], "feature string")
    return names.join(best, "feature", "left").select("feature", "best.*")
