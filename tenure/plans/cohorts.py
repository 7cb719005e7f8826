"""Jobs comparing cohorts of restaurants: sizes, curves, hazards, log-rank tests and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.operators import cohorts as coh
from tenure.operators.features import PROFILE_FLAGS
from tenure.operators.survival import kaplan_meier as km
from tenure.operators.survival import logrank, nelson_aalen, risk_table as risk
from tenure.plans import inputs

HORIZON_DAYS = [30.0, 90.0, 180.0, 365.0, 730.0, 1095.0, 1825.0]
ALPHA = 0.05
KEY = ["comparison", "side"]


def _cohort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return coh.cohort_rows(inputs.features(spark, data_dir)).checkpoint(eager=True)


def cohort_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and events of the eight cohorts, zero for an empty cohort."""
    rows = _cohort_rows(spark, data_dir)
    counts = rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"), F.count_if("event").alias("events"))
    return coh.all_cohorts(spark).join(counts, KEY, "left").select(
        *KEY, F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), F.coalesce("events", F.lit(0)).cast("long").alias("events")
    )


def risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk(_cohort_rows(spark, data_dir), KEY)


def kaplan_meier(spark: SparkSession, data_dir: str) -> DataFrame:
    curve = km(risk(_cohort_rows(spark, data_dir), KEY), KEY)
    return curve.select(*KEY, "time", "at_risk", "events", "survival")


def cumulative_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    return nelson_aalen(risk(_cohort_rows(spark, data_dir), KEY), KEY).select(*KEY, "time", "hazard")


def logrank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-rank test of side A against side B in each of the four comparisons."""
    rows = _cohort_rows(spark, data_dir)
    comparisons = spark.createDataFrame([(c,) for c in dict.fromkeys(c for c, _ in coh.cohort_labels())], "comparison string")
    stats = logrank(rows, ["comparison"])
    return comparisons.join(stats, "comparison", "left").select(
        "comparison",
        F.coalesce("rows_a", F.lit(0)).cast("long").alias("rows_a"),
        F.coalesce("rows_b", F.lit(0)).cast("long").alias("rows_b"),
        "observed_a", "expected_a", "variance", "chi_square", "p_value",
    )


def cohort_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    tests = logrank_test(spark, data_dir)
    return tests.select(
        "comparison", "p_value", F.coalesce(F.col("p_value") < F.lit(ALPHA), F.lit(False)).alias("significant")
    )


def logrank_all_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-rank screen of every binary restaurant flag, flag on against flag off."""
    rows = coh.cohort_rows(inputs.features(spark, data_dir), coh.flag_conditions(PROFILE_FLAGS))
    stats = logrank(rows, ["comparison"]).withColumnRenamed("comparison", "flag")
    flags = spark.createDataFrame([(f,) for f in PROFILE_FLAGS], "flag string")
    return flags.join(stats, "flag", "left").select(
        "flag",
        F.coalesce("rows_a", F.lit(0)).cast("long").alias("rows_a"),
        F.coalesce("rows_b", F.lit(0)).cast("long").alias("rows_b"),
        "observed_a", "expected_a", "variance", "chi_square", "p_value",
    )


def survival_at_horizons(curve: DataFrame, group_cols: list[str], horizons: list[float]) -> DataFrame:
    """Each group's step curve at fixed horizons: the value at the largest time <= h, else 1.

    Kaplan-Meier curves never rise, so that value is the minimum over times <= h;
    a short, fixed horizon list is exploded onto the curve rows and aggregated.
    """
    h = F.array(*[F.lit(float(x)) for x in horizons])
    exploded = curve.select(*group_cols, "time", "survival", F.explode(h).alias("horizon")).where(
        F.col("time") <= F.col("horizon")
    )
    reached = exploded.groupBy(*group_cols, "horizon").agg(F.min("survival").alias("survival"))
    groups = curve.select(*group_cols).distinct().withColumn("horizon", F.explode(h))
    return groups.join(reached, group_cols + ["horizon"], "left").select(
        *group_cols, "horizon", F.coalesce("survival", F.lit(1.0)).alias("survival")
    )


def cohort_survival_at(spark: SparkSession, data_dir: str) -> DataFrame:
    curve = km(risk(_cohort_rows(spark, data_dir), KEY), KEY)
    return survival_at_horizons(curve, KEY, HORIZON_DAYS)


def curves_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort curves at the fixed horizons, one ``Day_<h>`` column per horizon (seven decimals)."""
    at = cohort_survival_at(spark, data_dir).withColumn("label", F.format_string("Day_%.7f", F.col("horizon")))
    labels = [f"Day_{h:.7f}" for h in HORIZON_DAYS]
    return at.groupBy(*KEY).pivot("label", labels).agg(F.first("survival"))


def wide_to_long(wide: DataFrame, prefix: str = "Day_") -> DataFrame:
    """Every ``<prefix><number>`` column becomes a ``(time, survival)`` row; other columns are carried."""
    day_cols = [c for c in wide.columns if c.startswith(prefix)]
    keep = [c for c in wide.columns if not c.startswith(prefix)]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c[len(prefix):]).alias("t"), F.col(f"`{c}`").alias("s")) for c in day_cols])
    )
    return wide.select(*keep, stacked.alias("_p")).select(
        *keep, F.col("_p.t").cast("double").alias("time"), F.col("_p.s").cast("double").alias("survival")
    )


def curves_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_to_long(curves_wide(spark, data_dir))


def median_survival_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest event time at which a cohort's Kaplan-Meier curve is at or below one half."""
    rows = _cohort_rows(spark, data_dir)
    curve = km(risk(rows, KEY), KEY)
    med = curve.where((F.col("events") > 0) & (F.col("survival") <= 0.5)).groupBy(*KEY).agg(
        F.min("time").alias("median_days")
    )
    sizes = rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"), F.count_if("event").alias("events"))
    return sizes.join(med, KEY, "left").select(*KEY, "rows", "events", "median_days")


def survival_by_signup_year(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = coh.target_with_features(inputs.features(spark, data_dir)).select(
        F.year("created_at").alias("signup_year"), "time", "event"
    )
    curve = km(risk(rows, ["signup_year"]), ["signup_year"])
    return curve.select("signup_year", "time", "at_risk", "events", "survival")


def lifetime_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of lifetime per cohort from Spark's quantile sketch (rank error 1/accuracy)."""
    rows = _cohort_rows(spark, data_dir)
    q = rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx("time", [0.25, 0.5, 0.75], accuracy).alias("_q")
    )
    return q.select(*KEY, "rows", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
