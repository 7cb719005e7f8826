"""Model jobs: fold preparation, forest training, validation, importance, scoring and reports."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenure.operators import brier as br
from tenure.operators.concordance import concordance
from tenure.operators.features import FEATURE_TABLE_COLUMNS, MODEL_FEATURES
from tenure.operators.forest import (
    ForestParams,
    fit_forest,
    load_forest,
    map_curves,
    node_table,
    predict_curves,
    predict_risk,
    save_forest,
    survival_at,
    survival_curves,
)
from tenure.operators.prepare import MeanImputer, PopulationScaler, survival_target
from tenure.operators.profile import global_position
from tenure.operators.sampling import kfold_assign
from tenure.operators.split import best_splits
from tenure.operators.survival import risk_table, value_at_points
from tenure.plans import inputs
from tenure.plans.evaluation import FOLD_SEED, FOLDS, outcome_labels, split_holdout, write_holdout
from tenure.session import shared_dir
from tenure.sources.schemas import MONEY
from tenure.sources.store import CSV_OPTIONS, read_csv, write_version

FOREST = ForestParams()
IMPORTANCE_REPEATS = 10
IMPORTANCE_SEED = 42
#: Times that one wide table of curves has columns for.
MAX_TIME_COLUMNS = 10_000


def valid_rows(features: DataFrame) -> DataFrame:
    valid, _ = survival_target(features)
    return valid.join(features.select("restaurant_id", *MODEL_FEATURES), "restaurant_id")


def learned_scales(train: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Mean and population deviation of every feature per ``model``, from one aggregation of its training rows.

    A mean-imputed column keeps its mean, and its deviation shrinks by sqrt(non-null share).
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in features:
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"m_{c}"), F.var_pop(v).alias(f"v_{c}"), F.count(v).alias(f"c_{c}")]
    stats = train.groupBy("model").agg(*aggs).collect()
    empty = sorted({c for r in stats for c in features if r[f"c_{c}"] == 0})
    if empty:
        raise ValueError(f"cannot impute columns that are NULL on every row: {', '.join(empty)}")
    recs = []
    for r in stats:
        for c in features:
            sd = float(np.sqrt(r[f"v_{c}"] * r[f"c_{c}"] / r["_n"])) if r[f"v_{c}"] else 0.0
            recs.append((int(r["model"]), c, float(r[f"m_{c}"]), sd if sd > 0 else 1.0))
    # One row per (model, feature): bounded by models x features.
    stat_df = train.sparkSession.createDataFrame(recs, "model int, feature string, mean double, scale double")
    wide = stat_df.groupBy("model").pivot("feature", features).agg(F.first(F.struct("mean", "scale")))
    return wide.withColumnsRenamed({c: f"s_{c}" for c in features})


def prepared(df: DataFrame, scales: DataFrame, features: list[str] = MODEL_FEATURES, carry: tuple[str, ...] = ()) -> DataFrame:
    """model, restaurant_id, x (imputed and scaled features), time, event and the carried columns."""
    x = F.array(
        *[
            (F.coalesce(F.col(c).cast("double"), F.col(f"s_{c}.mean")) - F.col(f"s_{c}.mean")) / F.col(f"s_{c}.scale")
            for c in features
        ]
    )
    return df.join(F.broadcast(scales), "model").select("model", "restaurant_id", x.alias("x"), "time", "event", *carry)


def fold_frames(rows: DataFrame, k: int = FOLDS, seed: int = FOLD_SEED, global_scales: bool = False,
                features: list[str] = MODEL_FEATURES):
    """Training and test frames of every fold; all rows of a restaurant are in the same one.

    Each row is training data for the k-1 folds it is not in. Every fold is prepared with the
    statistics of its own training rows, or with ``global_scales`` with those of all rows.
    Returns (train, test) with model, restaurant_id, x, time, event, fold.
    """
    folds = kfold_assign(rows.select("restaurant_id").distinct(), "restaurant_id", k, seed)
    tagged = rows.join(folds, "restaurant_id").checkpoint(eager=True)
    every = tagged.withColumn("model", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    train = every.where("model != fold")
    scales = learned_scales(every if global_scales else train, features)
    test = tagged.withColumn("model", F.col("fold"))
    return prepared(train, scales, features, ("fold",)), prepared(test, scales, features, ("fold",))


def fit_rows(spark, train: DataFrame, params: ForestParams = FOREST, features: list[str] = MODEL_FEATURES):
    return fit_forest(spark, train.withColumnRenamed("x", "_x").select(
        "model", "restaurant_id", "time", "event",
        *[F.col("_x")[i].alias(c) for i, c in enumerate(features)],
    ), features, params)


def _validated(spark, data_dir, params=FOREST):
    rows = valid_rows(inputs.features(spark, data_dir))
    train, test = fold_frames(rows)
    train, test = train.checkpoint(eager=True), test.checkpoint(eager=True)
    forest = fit_rows(spark, train, params)
    return forest, train, test


def fold_scores(spark, forest, test: DataFrame) -> DataFrame:
    scored = predict_risk(spark, forest, test, carry=["time", "event"])
    c = concordance(scored, ["model"], risk_col="risk")
    sizes = test.groupBy("model").agg(F.count(F.lit(1)).alias("test_rows"))
    return sizes.join(c, "model", "left").select(F.col("model").cast("int").alias("fold"), "test_rows", "c_index")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold concordance of the forest; folds trained together, one row per fold plus the mean."""
    forest, _, test = _validated(spark, data_dir)
    per_fold = fold_scores(spark, forest, test).checkpoint(eager=True)
    mean = per_fold.agg(
        F.lit(None).cast("int").alias("fold"), F.sum("test_rows").cast("long").alias("test_rows"), F.avg("c_index").alias("c_index")
    )
    return per_fold.select("fold", F.col("test_rows").cast("long"), "c_index").unionByName(mean)


def _split_model(spark, data_dir, params=FOREST):
    """Forest trained on the evaluation split's training rows (ids not divisible by 5), with its test rows."""
    rows = valid_rows(inputs.features(spark, data_dir))
    is_test = F.pmod("restaurant_id", F.lit(5)) == 0
    tagged = rows.withColumn("fold", F.when(is_test, 0).otherwise(1))
    imputer = MeanImputer(inputCols=MODEL_FEATURES).fit(tagged.where(~is_test))
    imputed = imputer.transform(tagged)
    scaler = PopulationScaler(inputCols=MODEL_FEATURES).fit(imputed.where(~is_test))
    scaled = scaler.transform(imputed).withColumn("model", F.lit(0)).withColumn(
        "x", F.array(*[F.col(c) for c in MODEL_FEATURES])
    ).checkpoint(eager=True)
    train, test = scaled.where(F.col("fold") == 1), scaled.where(F.col("fold") == 0)
    forest = fit_forest(spark, train, MODEL_FEATURES, params)
    return forest, train, test


def rsf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of a 100-tree forest fitted on the evaluation split's training rows."""
    forest, _, _ = _split_model(spark, data_dir)
    return node_table(spark, forest).drop("model")


def rsf_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    forest, _, test = _split_model(spark, data_dir)
    return predict_risk(spark, forest, test).select(F.col("key").alias("restaurant_id"), "risk")


def _horizons(train: DataFrame, test: DataFrame):
    span = br.followup_overlap(train, test).first()
    if span["start_time"] is None or span["end_time"] is None or span["end_time"] <= span["start_time"]:
        return [], None
    n = int(np.ceil(span["end_time"] - span["start_time"]))
    grid = [span["start_time"] + i for i in range(n + 1) if span["start_time"] + i < span["end_time"]]
    return grid, span["start_time"]


def rsf_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows' forest curves at the whole-day horizons of common follow-up."""
    forest, train, test = _split_model(spark, data_dir)
    grid, _ = _horizons(train, test)
    curves = predict_curves(spark, forest, test, grid)
    return curves.select(F.col("key").alias("restaurant_id"), "time", "survival")


def forest_brier_scores(spark, forest, train: DataFrame, test: DataFrame, model: int) -> DataFrame:
    """Censoring-weighted Brier score per horizon of the forest's curves on ``test``."""
    grid, start = _horizons(train, test)
    if not grid:
        return spark.createDataFrame([], "horizon double, brier double")
    free = F.col("at_risk") - F.col("events")
    g_factors = risk_table(train, []).select(
        "time", F.when(free > 0, F.lit(1.0) - F.col("censored") / free).otherwise(1.0).alias("_f")
    ).checkpoint(eager=True)
    h_points = spark.createDataFrame([(float(h),) for h in grid], "time double")
    # One value per whole-day horizon.
    g_h = {r["time"]: r["g_h"] for r in value_at_points(g_factors, h_points, [], "_f", "g_h").collect()}
    rows = test.select("model", "restaurant_id", "x", "time", F.col("event").cast("boolean").alias("event"))
    rows = value_at_points(g_factors, rows, [], "_f", "g_t").checkpoint(eager=True)

    def terms(pdf: pd.DataFrame, times: np.ndarray, s: np.ndarray) -> pd.DataFrame:
        """Sum of the score's terms over a batch of rows, per horizon."""
        t, g_t = pdf["time"].to_numpy()[:, None], pdf["g_t"].to_numpy()[:, None]
        g = np.array([g_h[h] for h in times])[None, :]
        failed = pdf["event"].to_numpy(dtype=bool)[:, None] & (t <= times) & (g_t > 0)
        alive = (t > times) & (g > 0)
        total = np.where(failed, s * s / np.where(g_t > 0, g_t, 1.0), 0.0)
        total += np.where(alive, (1 - s) ** 2 / np.where(g > 0, g, 1.0), 0.0)
        return pd.DataFrame({"horizon": times, "total": total.sum(axis=0), "n": len(pdf)})

    sums = map_curves(spark, forest.only(model), rows, grid, "horizon double, total double, n long", terms,
                      carry=["time", "event", "g_t"])
    return sums.groupBy("horizon").agg((F.sum("total") / F.sum("n")).alias("brier"))


def forest_brier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier score per horizon of the forest on the last validation fold."""
    forest, train, test = _validated(spark, data_dir)
    last = FOLDS - 1
    return forest_brier_scores(spark, forest, train.where(F.col("model") == last), test.where(F.col("model") == last), last)


def permuted_copies(test: DataFrame, n_features: int, repeats: int, seed: int) -> DataFrame:
    """Copies of the test rows with one feature shuffled per (feature, repeat).

    The row at key rank i receives feature f from the row at rank i of a seeded
    hash order, a permutation built from two distributed ranks and one equi-join.
    """
    base = global_position(test.select("restaurant_id", "x", "time", "event"), ["restaurant_id"], "_pos_a")
    pairs = base.withColumn("feature", F.explode(F.sequence(F.lit(0), F.lit(n_features - 1)))).withColumn(
        "repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))
    )
    donors = pairs.withColumn("_u", F.xxhash64(F.lit(seed), "feature", "repeat", "restaurant_id"))
    donors = grouped_scan_positions(donors)
    donor_vals = donors.select("feature", "repeat", F.col("_pos_b").alias("_pos_a"), F.element_at("x", F.col("feature") + 1).alias("_donor"))
    out = pairs.join(donor_vals, ["feature", "repeat", "_pos_a"], "inner")
    x = F.transform("x", lambda v, i: F.when(i == F.col("feature"), F.col("_donor")).otherwise(v))
    return out.select(
        "feature", "repeat", "restaurant_id", "time", "event", x.alias("x"),
    )


def grouped_scan_positions(df: DataFrame) -> DataFrame:
    from tenure.operators.scan import grouped_scan

    return grouped_scan(df.withColumn("_one", F.lit(1).cast("long")), ["feature", "repeat"], ["_u", "restaurant_id"],
                        sums={"_pos_b": "_one"}).drop("_one")


def importance_table(spark, forest, test: DataFrame, model: int, repeats=IMPORTANCE_REPEATS, seed=IMPORTANCE_SEED):
    """Mean and deviation over repeats of the concordance drop when each feature is shuffled."""
    forest = forest.only(model)
    scored = predict_risk(spark, forest, test.withColumn("model", F.lit(model)), carry=["time", "event"])
    base_c = concordance(scored.withColumn("g", F.lit(0)), ["g"], risk_col="risk").first()["c_index"]
    perm = permuted_copies(test, len(MODEL_FEATURES), repeats, seed).withColumn("model", F.lit(model))
    scored_p = predict_risk(spark, forest, perm, carry=["feature", "repeat", "time", "event"])
    c = concordance(scored_p, ["feature", "repeat"], risk_col="risk")
    drops = c.select("feature", "repeat", (F.lit(base_c) - F.col("c_index")).alias("drop"))
    names = spark.createDataFrame(list(enumerate(MODEL_FEATURES)), "feature int, name string")
    return drops.groupBy("feature").agg(F.avg("drop").alias("importance_mean"), F.stddev_pop("drop").alias("importance_std")).join(
        names, "feature"
    ).select(F.col("name").alias("feature"), "importance_mean", "importance_std")


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concordance drop per shuffled feature on the last validation fold, ten repeats each."""
    forest, _, test = _validated(spark, data_dir)
    last = FOLDS - 1
    return importance_table(spark, forest, test.where(F.col("model") == last), last)


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ordered by mean permutation importance, most important first (a 19-row table)."""
    imp = permutation_importance(spark, data_dir).checkpoint(eager=True)
    ranked = global_position(imp.withColumn("_neg", -F.col("importance_mean")), ["_neg", "feature"], "rank")
    return ranked.select(F.col("rank").cast("int"), "feature", "importance_mean", "importance_std")


def best_logrank_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, the exact threshold maximising the log-rank statistic over all rows (no bootstrap)."""
    rows = valid_rows(inputs.features(spark, data_dir))
    imputed = MeanImputer(inputCols=MODEL_FEATURES).fit(rows).transform(rows)
    return best_splits(imputed, MODEL_FEATURES)


# ---------- training and scoring jobs ----------

HOLDOUT_SCHEMA = T.StructType([
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("fantasy_name", T.StringType()),
    *[T.StructField(c, T.IntegerType()) for c in ["has_club", "has_ifood", "is_multistore_related", "has_fiscal", "only_delivery", "has_stone"]],
    T.StructField("sessions_count", T.LongType()),
    T.StructField("mrr", MONEY),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("deleted_at", T.TimestampNTZType()),
    T.StructField("survival_days", T.DoubleType()),
    T.StructField("is_deleted", T.IntegerType()),
    T.StructField("total_users", T.LongType()),
    *[T.StructField(f"revenue_{s}", T.DoubleType()) for s in ["w0", "w1", "w2", "var", "std"]],
    *[T.StructField(f"sessions_w{k}", T.LongType()) for k in range(3)],
    T.StructField("sessions_var", T.DoubleType()),
    T.StructField("sessions_std", T.DoubleType()),
    T.StructField("average_table_session", T.DoubleType()),
])


def save_model(folder: str, imputer, scaler, forest, model_id: int) -> None:
    """Imputer and scaler as a Spark ML pipeline, the feature list, and the forest, side by side."""
    PipelineModel(stages=[imputer, scaler]).write().save(f"{folder}/preparation")
    forest.extra["scoring_model"] = model_id
    forest.extra["features"] = MODEL_FEATURES
    save_forest(forest.only(model_id), f"{folder}/forest")


def load_model(spark, folder: str):
    return PipelineModel.load(f"{folder}/preparation"), load_forest(spark, f"{folder}/forest")


def with_model_inputs(prepared: DataFrame, model_id: int, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Prepared rows with the model id and the feature array that forests read."""
    return prepared.withColumn("model", F.lit(model_id)).withColumn("x", F.array(*features))


def train_final_model(spark: SparkSession, data_dir: str, folder: str, params: ForestParams = FOREST, validate: bool = False,
                      features: DataFrame | None = None):
    """Holdout, preparation and forest fit on every non-holdout row; artefacts written under ``folder``.

    The final forest (model id ``FOLDS``) learns from values that the saved imputer and scaler
    made, as scoring does. With ``validate`` the five fold forests grow in the same passes.
    ``features`` is the feature table of ``data_dir`` where the caller has it already.
    Returns (forest, train frame of all models, fold test frame, training target rows).
    """
    features = inputs.features(spark, data_dir) if features is None else features
    flagged = split_holdout(features).checkpoint(eager=True)
    write_holdout(flagged, folder)
    training = flagged.where(~F.col("is_holdout")).select(*FEATURE_TABLE_COLUMNS)
    rows = valid_rows(training).checkpoint(eager=True)
    imputer = MeanImputer(inputCols=MODEL_FEATURES).fit(rows)
    imputed = imputer.transform(rows)
    scaler = PopulationScaler(inputCols=MODEL_FEATURES).fit(imputed)
    train = with_model_inputs(scaler.transform(imputed), FOLDS).select("model", "restaurant_id", "x", "time", "event")
    test = None
    if validate:
        folds, test = fold_frames(rows)
        train, test = train.unionByName(folds.drop("fold")), test.checkpoint(eager=True)
    train = train.checkpoint(eager=True)
    forest = fit_rows(spark, train, params)
    save_model(f"{folder}/model", imputer, scaler, forest, FOLDS)
    return forest, train, test, rows


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job: holdout, five-fold validation, saved model and last-fold Brier score."""
    folder = shared_dir(spark, "churn_model")
    forest, train, test, rows = train_final_model(spark, data_dir, folder, validate=True)
    per_fold = fold_scores(spark, forest, test).collect()
    last = FOLDS - 1
    scores = forest_brier_scores(spark, forest, train.where(F.col("model") == last), test.where(F.col("model") == last), last)
    scores = scores.checkpoint(eager=True)
    write_version(scores, f"{folder}/brier_by_horizon")
    mean_brier = scores.agg(F.avg("brier")).first()[0]
    metrics = [(f"c_index_fold_{int(r['fold']) + 1}", r["c_index"]) for r in sorted(per_fold, key=lambda r: r["fold"])]
    c_values = [v for _, v in metrics if v is not None]
    metrics.append(("c_index_mean", float(np.mean(c_values)) if c_values else None))
    metrics.append(("mean_brier", mean_brier))
    metrics.append(("train_rows", float(rows.count())))
    metrics.append(("holdout_rows", float(read_csv(spark, f"{folder}/holdout_csv", HOLDOUT_SCHEMA).count())))
    return spark.createDataFrame(metrics, "metric string, value double")


def event_times(forest) -> DataFrame:
    """Distinct event times of the training rows that the forest's trees drew."""
    return forest.leaves.where("events > 0").select("time").distinct()


def score_holdout(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the holdout CSV and the saved model, predict curves at the training event times.

    Returns (long curves, prepared inputs); missing features take the saved means.
    """
    holdout = read_csv(spark, f"{folder}/holdout_csv", HOLDOUT_SCHEMA)
    preparation, forest = load_model(spark, f"{folder}/model")
    model_id = int(forest.extra["scoring_model"])
    rows = with_model_inputs(preparation.transform(holdout.select("restaurant_id", *MODEL_FEATURES)), model_id)
    curves = survival_curves(spark, forest, rows, event_times(forest))
    named = curves.join(holdout.select(F.col("restaurant_id").alias("key"), "fantasy_name"), "key").select(
        F.col("key").alias("restaurant_id"), "fantasy_name", "time", "survival"
    )
    return named, rows


def write_wide_blocks(points: DataFrame, path: str) -> None:
    """Curves as CSV tables of up to MAX_TIME_COLUMNS times each, in folders ``block=0``, ``block=1`` and so on.

    A table has a header and one line per restaurant. No task holds more than one table.
    """
    labels = global_position(points.groupBy("label").agg(F.min("time").alias("time")), ["time"], "_place")
    labels = labels.select("label", "_place", F.floor((F.col("_place") - 1) / MAX_TIME_COLUMNS).alias("block")).checkpoint(eager=True)

    def line(cells: str) -> Column:
        return F.array_join(F.array_sort(F.collect_list(F.struct("_place", F.col(cells).alias("cell"))))["cell"], ",")

    header = labels.groupBy("block").agg(F.concat(F.lit("restaurant_id,fantasy_name,"), line("label")).alias("value"))
    names = F.to_csv(F.struct("restaurant_id", "fantasy_name"), {k: str(v) for k, v in CSV_OPTIONS.items()} | {"emptyValue": '""'})
    cells = points.drop("time").join(labels, "label").withColumn("_cell", F.col("survival").cast("string"))
    curves = cells.groupBy("block", "restaurant_id", "fantasy_name").agg(line("_cell").alias("_line"))
    curves = curves.select("block", F.concat_ws(",", names, "_line").alias("value"), F.lit(1).alias("_after"))
    lines = header.withColumn("_after", F.lit(0)).unionByName(curves)
    lines.repartition("block").sortWithinPartitions("block", "_after").select("block", "value").write.partitionBy("block").text(path)


def write_scores(curves: DataFrame, scored: DataFrame, folder: str) -> None:
    """Wide predictions, one ``Day_<time>`` column per time with seven decimals, and the scored inputs.

    Times that agree in seven decimals share a column, which holds the curve after the last of
    them. All curves have the same times. With more than MAX_TIME_COLUMNS times, the columns
    are dealt to several tables in order of time.
    """
    label = F.format_string("Day_%.7f", F.col("time")).alias("label")
    times = curves.groupBy(label).agg(F.min("time").alias("time")).orderBy("time").limit(MAX_TIME_COLUMNS + 1).collect()
    points = curves.groupBy("restaurant_id", "fantasy_name", label).agg(F.min("time").alias("time"), F.min("survival").alias("survival"))
    if len(times) > MAX_TIME_COLUMNS:
        write_wide_blocks(points, f"{folder}/predictions_wide")
    else:
        curve = F.array_sort(F.collect_list(F.struct("time", "survival")))["survival"].alias("curve")
        wide = points.groupBy("restaurant_id", "fantasy_name").agg(curve)
        wide = wide.select("restaurant_id", "fantasy_name", *[F.get("curve", F.lit(k)).alias(t["label"]) for k, t in enumerate(times)])
        wide.write.mode("errorifexists").parquet(f"{folder}/predictions_wide")
    scored.drop("x").write.mode("errorifexists").parquet(f"{folder}/scored_inputs")


def score_cohort(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Curves of the holdout saved beside the model in ``folder``, from these files only; without a folder, a model is trained first.

    Wide predictions and the scored inputs are written to a new folder.
    """
    if folder is None:
        folder = shared_dir(spark, "churn_model")
        train_final_model(spark, data_dir, folder)
    curves, scored = score_holdout(spark, folder)
    curves = curves.checkpoint(eager=True)
    write_scores(curves, scored, shared_dir(spark, "churn_scoring"))
    return curves


def curve_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored restaurant's curve beside its observed lifetime and cancellation label."""
    folder = shared_dir(spark, "churn_report")
    train_final_model(spark, data_dir, folder)
    curves, _ = score_holdout(spark, folder)
    observed = outcome_labels(read_csv(spark, f"{folder}/holdout_csv", HOLDOUT_SCHEMA))
    return curves.join(observed, "restaurant_id", "left").select(
        "restaurant_id", "time", "survival", "observed_days", "deleted_label"
    )


def save_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of each holdout row from the fitted forest in memory and from the reloaded model."""
    folder = shared_dir(spark, "churn_roundtrip")
    forest, _, _, _ = train_final_model(spark, data_dir, folder)
    holdout = read_csv(spark, f"{folder}/holdout_csv", HOLDOUT_SCHEMA)
    preparation, loaded = load_model(spark, f"{folder}/model")
    prepared = with_model_inputs(preparation.transform(holdout.select("restaurant_id", *MODEL_FEATURES)), FOLDS)
    before = predict_risk(spark, forest, prepared).select("key", F.col("risk").alias("risk_fitted"))
    after = predict_risk(spark, loaded, prepared).select("key", F.col("risk").alias("risk_loaded"))
    return before.join(after, "key").select(F.col("key").alias("restaurant_id"), "risk_fitted", "risk_loaded")


def risk_within(spark: SparkSession, forest, rows: DataFrame, age: str, days: float = 210.0, carry: tuple[str, ...] = ()) -> DataFrame:
    """model, restaurant_id, survival_now and cancel_risk of rows with model, restaurant_id, x and an age in days.

    Columns in ``carry`` tell several rows of a restaurant apart and are returned, too.

    ``survival_now`` is the predicted curve at the row's age; ``cancel_risk`` is the share of it
    that is lost ``days`` later, NULL where the curve has already reached 0.
    """
    # Two points on each curve: today and the horizon.
    points = rows.select("model", "restaurant_id", *carry, "x", F.col(age).alias("_age"), F.explode(F.array(F.lit(0.0), F.lit(float(days)))).alias("ahead"))
    points = points.withColumn("age", F.col("_age") + F.col("ahead")).checkpoint(eager=True)
    pairs = survival_at(spark, forest, points, "age", carry=["ahead", *carry]).groupBy("model", F.col("key").alias("restaurant_id"), *carry).agg(
        F.max(F.when(F.col("ahead") == 0, F.col("survival"))).alias("survival_now"),
        F.max(F.when(F.col("ahead") > 0, F.col("survival"))).alias("_later"),
    )
    # Rounded, so that a curve that does not fall gives exactly 0.
    risk = F.when(F.col("survival_now") > 0, F.greatest(F.lit(0.0), F.round(F.lit(1.0) - F.col("_later") / F.col("survival_now"), 12)))
    return pairs.select("model", "restaurant_id", *carry, "survival_now", risk.alias("cancel_risk"))


def present_rows(features: DataFrame) -> DataFrame:
    """Feature rows of present customers with a usable lifetime."""
    valid, _ = survival_target(features.where("is_deleted = 0"))
    return features.join(valid.select("restaurant_id"), "restaurant_id", "left_semi")


def customers_at_risk(spark: SparkSession, features: DataFrame, folder: str, days: float = 210.0) -> DataFrame:
    """Chance that each present customer cancels within ``days``, by the model saved under ``folder``."""
    preparation, forest = load_model(spark, f"{folder}/model")
    rows = present_rows(features)
    inputs_ = preparation.transform(rows.select("restaurant_id", "survival_days", *MODEL_FEATURES))
    scored = risk_within(spark, forest, with_model_inputs(inputs_, int(forest.extra["scoring_model"])), "survival_days", days)
    return rows.join(scored, "restaurant_id").select("restaurant_id", "fantasy_name", "mrr", "survival_days", "survival_now", "cancel_risk")


def score_active_restaurants(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Who is likely to cancel within 210 days, by the model in ``folder``; without one, a model is trained first."""
    features = inputs.features(spark, data_dir)
    if folder is None:
        folder = shared_dir(spark, "churn_model")
        train_final_model(spark, data_dir, folder, features=features)
    scores = customers_at_risk(spark, features, folder)
    return spark.read.parquet(write_version(scores, f"{shared_dir(spark, 'customer_scores')}/scores"))
