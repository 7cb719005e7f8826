"""Jobs that prepare and evaluate: splits, holdout, folds, imputation, scaling, baselines and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.functions.columns import decimal_text, yes_no
from tenure.operators import brier as br
from tenure.operators import profile as prof
from tenure.operators.concordance import concordance
from tenure.operators.features import FEATURE_TABLE_COLUMNS, MODEL_FEATURES
from tenure.operators.prepare import MeanImputer, PopulationScaler, survival_target
from tenure.operators.sampling import holdout_flags, kfold_assign as assign_folds
from tenure.operators.survival import censoring_survival, kaplan_meier, risk_table
from tenure.plans import inputs
from tenure.session import shared_dir
from tenure.sources.store import write_csv, write_version

HOLDOUT_ROWS = 25
HOLDOUT_SEED = 185
FOLDS = 5
FOLD_SEED = 42


def _split(spark: SparkSession, data_dir: str):
    valid, _ = survival_target(inputs.features(spark, data_dir))
    valid = valid.checkpoint(eager=True)
    return br.evaluation_split(valid)


def censoring_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _split(spark, data_dir)
    return censoring_survival(risk_table(train, []), []).select("time", "at_risk", "events", "censored", "g")


def pooled_kaplan_meier(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _split(spark, data_dir)
    return kaplan_meier(risk_table(train, []), []).select("time", "at_risk", "events", "survival")


def followup_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _split(spark, data_dir)
    return br.followup_overlap(train, test)


def _grid(spark, train, test):
    span = br.followup_overlap(train, test).first()
    return br.horizon_grid(spark, span["start_time"], span["end_time"]), span["start_time"]


def horizon_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _split(spark, data_dir)
    grid, _ = _grid(spark, train, test)
    return grid


def km_baseline_brier(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _split(spark, data_dir)
    grid, start = _grid(spark, train, test)
    if start is None:
        return spark.createDataFrame([], "horizon double, brier double")
    return br.cohort_baseline_brier(train, test, grid, start).select("horizon", "brier")


def km_baseline_mean_brier(spark: SparkSession, data_dir: str) -> DataFrame:
    return br.mean_over_horizons(km_baseline_brier(spark, data_dir))


def cohort_km_brier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier score when each test row is predicted by its club cohort's training curve."""
    features = inputs.features(spark, data_dir)
    valid, _ = survival_target(features)
    valid = valid.join(features.select("restaurant_id", "has_club"), "restaurant_id").checkpoint(eager=True)
    train, test = br.evaluation_split(valid)
    grid, start = _grid(spark, train, test)
    if start is None:
        return spark.createDataFrame([], "horizon double, brier double, mean_brier double")
    scores = br.cohort_baseline_brier(train, test, grid, start, cohort_col="has_club").select("horizon", "brier")
    mean = scores.agg(F.avg("brier")).first()[0]
    return scores.withColumn("mean_brier", F.lit(mean).cast("double"))


def _box(spark, data_dir, approximate):
    features = inputs.features(spark, data_dir)
    return features, prof.box_stats(prof.lifetimes_for_box(features), "survival_days", approximate)


def iqr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, stats = _box(spark, data_dir, False)
    return spark.createDataFrame([stats], prof.BOX_SCHEMA)


def iqr_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    _, stats = _box(spark, data_dir, True)
    return spark.createDataFrame([stats], prof.BOX_SCHEMA)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    features, stats = _box(spark, data_dir, False)
    return prof.iqr_outliers(features, stats["lower_fence"], stats["upper_fence"])


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.outlier_summary(iqr_outliers(spark, data_dir))


def cohort_member_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable listing of club members that belong to a chain."""
    features = inputs.features(spark, data_dir)
    rows = features.where((F.col("has_club") == 1) & (F.col("is_multistore_related") == 1))
    return rows.select(
        "restaurant_id",
        "fantasy_name",
        "survival_days",
        decimal_text(F.col("survival_days"), 2).alias("days_text"),
        yes_no(F.col("is_deleted")).alias("deleted_label"),
        yes_no(F.col("is_multistore_related")).alias("multistore_label"),
        yes_no(F.col("has_club")).alias("club_label"),
    )


def split_holdout(features: DataFrame, n: int = HOLDOUT_ROWS, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Feature rows with an ``is_holdout`` flag for exactly ``n`` seeded restaurant ids."""
    flags = holdout_flags(features, "restaurant_id", n, seed)
    return features.join(flags, "restaurant_id", "inner")


def write_holdout(flagged: DataFrame, folder: str) -> tuple[str, str]:
    """Holdout rows as CSV with a header; training rows as a separate committed table."""
    csv_path = f"{folder}/holdout_csv"
    train_table = f"{folder}/training_rows"
    write_csv(flagged.where("is_holdout").select(*FEATURE_TABLE_COLUMNS), csv_path)
    write_version(flagged.where(~F.col("is_holdout")).select(*FEATURE_TABLE_COLUMNS), train_table)
    return csv_path, train_table


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = split_holdout(inputs.features(spark, data_dir)).checkpoint(eager=True)
    write_holdout(flagged, shared_dir(spark, "holdout"))
    return flagged.select("restaurant_id", "is_holdout")


def _holdout_rows(spark, data_dir):
    return split_holdout(inputs.features(spark, data_dir)).where("is_holdout")


def outcome_labels(rows: DataFrame) -> DataFrame:
    """Observed lifetime (0 when unknown) and 'Sim'/'Não'/'' cancellation label."""
    label = F.when(F.col("is_deleted") == 1, "Sim").when(F.col("is_deleted") == 0, "Não").otherwise("")
    return rows.select(
        "restaurant_id",
        F.coalesce(F.col("survival_days"), F.lit(0.0)).alias("observed_days"),
        label.alias("deleted_label"),
    )


def holdout_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcome_labels(_holdout_rows(spark, data_dir))


def money_text(value, prefix: str):
    return F.when(value.isNull(), None).otherwise(F.concat(F.lit(prefix), decimal_text(value, 2)))


def profile_report(rows: DataFrame) -> DataFrame:
    """Readable profile rows: yes/no labels and money written as text."""
    return rows.select(
        "restaurant_id",
        "fantasy_name",
        yes_no(F.col("has_club")).alias("club_label"),
        yes_no(F.col("has_ifood")).alias("ifood_label"),
        yes_no(F.col("is_multistore_related")).alias("multistore_label"),
        yes_no(F.col("only_delivery")).alias("delivery_label"),
        yes_no(F.col("has_fiscal")).alias("fiscal_label"),
        yes_no(F.col("is_deleted")).alias("deleted_label"),
        "sessions_count",
        money_text(F.col("mrr"), "R$").alias("mrr_text"),
        "survival_days",
        "total_users",
        money_text(F.col("average_table_session"), "R$ ").alias("average_text"),
    )


def holdout_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_report(_holdout_rows(spark, data_dir))


def _targets_with_features(spark, data_dir):
    features = inputs.features(spark, data_dir)
    valid, _ = survival_target(features)
    return valid.join(features.select("restaurant_id", *MODEL_FEATURES), "restaurant_id").checkpoint(eager=True)


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, _ = survival_target(inputs.features(spark, data_dir))
    return assign_folds(valid, "restaurant_id", FOLDS, FOLD_SEED)


def mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows with missing features replaced by learned means; the fitted imputer is saved."""
    rows = _targets_with_features(spark, data_dir).select("restaurant_id", *MODEL_FEATURES)
    model = MeanImputer(inputCols=MODEL_FEATURES).fit(rows)
    model.write().overwrite().save(shared_dir(spark, "mean_imputer"))
    return model.transform(rows)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed rows centred and divided by population deviation; the fitted scaler is saved."""
    rows = _targets_with_features(spark, data_dir).select("restaurant_id", *MODEL_FEATURES)
    imputed = MeanImputer(inputCols=MODEL_FEATURES).fit(rows).transform(rows).checkpoint(eager=True)
    model = PopulationScaler(inputCols=MODEL_FEATURES).fit(imputed)
    model.write().overwrite().save(shared_dir(spark, "population_scaler"))
    return model.transform(imputed)


def feature_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concordance of every raw model feature used as a risk score, all features in one job."""
    rows = _targets_with_features(spark, data_dir)
    stack = ", ".join(f"'{c}', CAST({c} AS DOUBLE)" for c in MODEL_FEATURES)
    long = rows.selectExpr("time", "event", f"stack({len(MODEL_FEATURES)}, {stack}) AS (feature, risk)")
    scores = concordance(long, ["feature"])
    names = spark.createDataFrame([(f,) for f in MODEL_FEATURES], "feature string")
    return names.join(scores, "feature", "left").select(
        "feature",
        F.coalesce("comparable", F.lit(0)).cast("long").alias("comparable"),
        F.coalesce("concordant", F.lit(0)).cast("long").alias("concordant"),
        F.coalesce("discordant", F.lit(0)).cast("long").alias("discordant"),
        F.coalesce("tied", F.lit(0)).cast("long").alias("tied"),
        "c_index",
    )
