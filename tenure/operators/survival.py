"""Survival statistics: risk tables, Kaplan-Meier, Nelson-Aalen, log-rank and censoring weights.

All take grouping columns, so many cohorts, folds or tree leaves are computed in one
job. Ties are aggregated first (one row per group and distinct time), and the
running quantities come from ``grouped_scan``, never from a window that would hold
a whole cohort in one task. Products are multiplied directly, never through
``exp(sum(log))``, so a curve reaches exactly 0 when the last rows all fail.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql import functions as F

from tenure.operators.scan import grouped_scan


def risk_table(rows: DataFrame, group_cols: list[str], time_col: str = "time", event_col: str = "event",
               weight_col: str | None = None) -> DataFrame:
    """Per group and distinct time: rows at risk (time >= t), events and censorings at t.

    With ``weight_col`` every row counts with its weight (bootstrap multiplicity).
    """
    w = F.col(weight_col) if weight_col else F.lit(1)
    ev = F.col(event_col).cast("boolean")
    agg = rows.groupBy(*group_cols, F.col(time_col).alias("time")).agg(
        F.sum(F.when(ev, w).otherwise(0)).cast("long").alias("events"),
        F.sum(F.when(ev, 0).otherwise(w)).cast("long").alias("censored"),
        F.sum(w).cast("long").alias("_rows"),
    )
    scanned = grouped_scan(agg, group_cols, ["time"], sums={"at_risk": "_rows"}, descending=True)
    return scanned.select(*group_cols, "time", "at_risk", "events", "censored")


def kaplan_meier(risk: DataFrame, group_cols: list[str]) -> DataFrame:
    """Adds ``survival``: the product of (1 - events/at_risk) over times up to t."""
    factor = F.lit(1.0) - F.col("events").cast("double") / F.col("at_risk").cast("double")
    return grouped_scan(risk.withColumn("_factor", factor), group_cols, ["time"], products={"survival": "_factor"}).drop(
        "_factor"
    )


def nelson_aalen(risk: DataFrame, group_cols: list[str]) -> DataFrame:
    """Adds ``hazard``: the sum of events/at_risk over times up to t."""
    step = F.col("events").cast("double") / F.col("at_risk").cast("double")
    return grouped_scan(risk.withColumn("_step", step), group_cols, ["time"], sums={"hazard": "_step"}).drop("_step")


def survival_and_hazard(risk: DataFrame, group_cols: list[str]) -> DataFrame:
    """Adds ``survival`` and ``hazard``, as ``kaplan_meier`` and ``nelson_aalen`` do, in one scan."""
    step = F.col("events").cast("double") / F.col("at_risk").cast("double")
    steps = risk.withColumn("_step", step).withColumn("_factor", F.lit(1.0) - F.col("_step"))
    return grouped_scan(steps, group_cols, ["time"], sums={"hazard": "_step"}, products={"survival": "_factor"}).drop("_step", "_factor")


def censoring_survival(risk: DataFrame, group_cols: list[str]) -> DataFrame:
    """Adds ``g``: reverse Kaplan-Meier of censoring, product of (1 - c/(n - d)); events leave first."""
    free = F.col("at_risk") - F.col("events")
    factor = F.when(free > 0, F.lit(1.0) - F.col("censored").cast("double") / free.cast("double")).otherwise(F.lit(1.0))
    return grouped_scan(risk.withColumn("_factor", factor), group_cols, ["time"], products={"g": "_factor"}).drop("_factor")


def _erfc_p_values(chi: pd.Series) -> pd.Series:
    return chi.map(lambda x: None if x is None or pd.isna(x) else math.erfc(math.sqrt(max(x, 0.0) / 2.0)))


chi_square_p_value = F.pandas_udf(_erfc_p_values, T.DoubleType())
chi_square_p_value.__doc__ = "Upper tail of the chi-square distribution with one degree of freedom."


def logrank(tagged: DataFrame, group_cols: list[str], side_col: str = "side", time_col: str = "time",
            event_col: str = "event") -> DataFrame:
    """Two-sample log-rank test per group; ``side_col`` is 'A' or 'B'.

    Over each distinct pooled time with events: observed and expected A events and
    the hypergeometric variance, summed; chi-square with one degree of freedom. The
    p-value is computed on the few result rows only.
    """
    is_a = F.col(side_col) == "A"
    ev = F.col(event_col).cast("boolean")
    agg = tagged.groupBy(*group_cols, F.col(time_col).alias("time")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(is_a).alias("_rows_a"),
        F.count_if(ev).alias("d"),
        F.count_if(ev & is_a).alias("d_a"),
    )
    scanned = grouped_scan(agg, group_cols, ["time"], sums={"n": "_rows", "n_a": "_rows_a"}, descending=True)
    n, n_a, d = (F.col(c).cast("double") for c in ("n", "n_a", "d"))
    share = n_a / n
    var_term = F.when(n > 1, d * share * (F.lit(1.0) - share) * (n - d) / (n - F.lit(1.0))).otherwise(F.lit(0.0))
    sums = scanned.where(F.col("d") > 0).groupBy(*group_cols).agg(
        F.sum("d_a").cast("double").alias("observed_a"),
        F.sum(d * share).alias("expected_a"),
        F.sum(var_term).alias("variance"),
    )
    sizes = tagged.groupBy(*group_cols).agg(
        F.count_if(is_a).alias("rows_a"), F.count_if(~is_a).alias("rows_b")
    )
    joined = sizes.join(sums, group_cols, "left").select(
        *group_cols,
        "rows_a",
        "rows_b",
        F.coalesce("observed_a", F.lit(0.0)).alias("observed_a"),
        F.coalesce("expected_a", F.lit(0.0)).alias("expected_a"),
        F.coalesce("variance", F.lit(0.0)).alias("variance"),
    )
    chi = F.when(
        F.col("variance") > 0,
        (F.col("observed_a") - F.col("expected_a")) * (F.col("observed_a") - F.col("expected_a")) / F.col("variance"),
    )
    with_chi = joined.withColumn("chi_square", chi)
    return with_chi.withColumn("p_value", chi_square_p_value(F.col("chi_square")))


def value_at_points(curve: DataFrame, points: DataFrame, group_cols: list[str], factor_col: str,
                    out_col: str) -> DataFrame:
    """Read a product-built step curve at arbitrary points, per group.

    ``curve`` rows carry the curve's factor at each of its times; ``points`` rows carry
    a ``time`` and any other columns. Points join the scan with factor 1, ordered
    after curve rows at the same time, so each point receives the curve's value at
    the largest curve time <= its own (1 before the first). One distributed scan,
    however many points.
    """
    other = [c for c in points.columns if c not in group_cols + ["time"]]
    c = curve.select(*group_cols, "time", F.lit(0).alias("_is_point"), F.col(factor_col).cast("double").alias("_f"),
                     *[F.lit(None).cast(points.schema[o].dataType).alias(o) for o in other])
    p = points.select(*group_cols, "time", F.lit(1).alias("_is_point"), F.lit(1.0).alias("_f"), *other)
    scanned = grouped_scan(c.unionByName(p), group_cols, ["time", "_is_point"], products={out_col: "_f"})
    return scanned.where(F.col("_is_point") == 1).drop("_is_point", "_f")
