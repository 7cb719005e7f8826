"""Forest quality on a planted signal, exact root splits, curve properties and a save/load round trip."""

import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tenure.operators.forest import (
    ForestParams,
    fit_forest,
    predict_curves,
    predict_risk,
    survival_at,
    survival_curves,
)
from tenure.operators import forest as growth
from tenure.operators import split
from tenure.plans import inputs, model
from tenure.operators.split import best_splits

FEATURES = [f"x{i}" for i in range(6)]


def planted(n, seed):
    """Synthetic rows: exponential lifetimes with hazard exp(3 x0 + 1.5 x1) and random censoring."""
    rng = np.random.default_rng(seed)
    x = rng.random((n, len(FEATURES)))
    hazard = np.exp(3 * x[:, 0] + 1.5 * x[:, 1])
    life = rng.exponential(1 / hazard)
    cens = rng.exponential(1.5, n)
    pdf = pd.DataFrame(x, columns=FEATURES)
    pdf["restaurant_id"] = np.arange(n, dtype=np.int64)
    pdf["time"] = np.minimum(life, cens)
    pdf["event"] = life <= cens
    pdf["true_risk"] = hazard
    return pdf


def test_exact_root_split_on_trial_data(spark):
    a = "6 6 6 6+ 7 9+ 10 10+ 11+ 13 16 17+ 19+ 20+ 22 23 25+ 32+ 32+ 34+ 35+".split()
    b = "1 1 2 2 3 4 4 5 5 8 8 8 8 11 11 12 12 15 17 22 23".split()
    recs = [(0.0, float(v.rstrip("+")), not v.endswith("+")) for v in a] + [
        (1.0, float(v.rstrip("+")), not v.endswith("+")) for v in b
    ]
    (out,) = best_splits(spark.createDataFrame(recs, "`group` double, time double, event boolean"), ["group"]).collect()
    assert out["threshold"] == 0.0
    assert out["statistic"] == pytest.approx(4.097919, abs=1e-5)
    assert (out["left_rows"], out["right_rows"]) == (21, 21)


def brute_force_split(pdf, feature, min_leaf=3):
    """Every threshold in turn, with the log-rank sums written out over the event times."""
    best = (None, None, None, None)
    for c in sorted(pdf[feature].unique())[:-1]:
        left = pdf[feature] <= c
        if min(left.sum(), (~left).sum()) < min_leaf:
            continue
        excess = variance = 0.0
        for t in pdf.time[pdf.event].unique():
            n, d = (pdf.time >= t).sum(), (pdf.event & (pdf.time == t)).sum()
            share = (left & (pdf.time >= t)).sum() / n
            excess += (left & pdf.event & (pdf.time == t)).sum() - d * share
            variance += d * share * (1 - share) * (n - d) / (n - 1) if n > 1 else 0.0
        if variance > 0 and (best[1] is None or abs(excess) / variance**0.5 > best[1] + 1e-9):
            best = (c, abs(excess) / variance**0.5, left.sum(), (~left).sum())
    return best


@pytest.mark.parametrize("block_rows", [1, 30, 1000])
def test_best_splits_equal_brute_force_with_ties(spark, monkeypatch, block_rows):
    monkeypatch.setattr(split, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(11)
    n = 150
    pdf = pd.DataFrame({
        "many": rng.random(n), "few": rng.integers(0, 5, n).astype(float), "flag": (rng.random(n) < 0.3) * 1.0,
        "same": 1.0, "lone": (np.arange(n) == 0) * 1.0, "time": rng.integers(1, 40, n).astype(float), "event": rng.random(n) < 0.6,
    })
    pdf.loc[pdf.flag == 1, "time"] += 5
    names = ["many", "few", "flag", "same", "lone"]
    out = {r["feature"]: r for r in best_splits(spark.createDataFrame(pdf), names).collect()}
    assert set(out) == set(names)
    for name in names:
        threshold, statistic, left, right = brute_force_split(pdf, name)
        assert (out[name]["threshold"], out[name]["left_rows"], out[name]["right_rows"]) == (threshold, left, right)
        assert out[name]["statistic"] == (None if statistic is None else pytest.approx(statistic, rel=1e-9))
    assert out["same"]["threshold"] is None and out["lone"]["threshold"] is None


@pytest.mark.parametrize("rare", [0.0, 1.0])
def test_a_rare_flag_that_decides_survival_is_split_first(spark, rare):
    n = 2000
    few = np.arange(n) % 100 == 0
    pdf = pd.DataFrame({
        "restaurant_id": np.arange(n), "model": 0, "noise": np.random.default_rng(3).random(n),
        "flag": np.where(few, rare, 1 - rare), "time": np.where(few, 1.0, 100.0) + np.arange(n) / n, "event": True,
    })
    params = ForestParams(n_trees=5, max_depth=1, max_features=2)
    forest = fit_forest(spark, spark.createDataFrame(pdf), ["noise", "flag"], params)
    assert (forest.split_feature[0, :, 0] == 1).all()
    assert (forest.split_value[0, :, 0] == 0.5).all()


def test_curves_are_means_of_leaf_curves(spark, monkeypatch):
    """Against leaf curves read by hand, with times before the first step, on steps and after the last."""
    pdf = planted(300, 5).assign(model=0)
    pdf["time"] = pdf["time"].round(2)
    rows = spark.createDataFrame(pdf).withColumn("x", F.array(*FEATURES)).checkpoint()
    forest = fit_forest(spark, rows, FEATURES, ForestParams(n_trees=3, max_depth=3))
    leaves = forest.leaves.toPandas()
    steps = sorted(leaves[leaves.events > 0].time.unique())
    grid = [-1.0, steps[0], steps[5], (steps[5] + steps[6]) / 2, steps[-1] + 9]
    got = predict_curves(spark, forest, rows.where("restaurant_id < 20"), grid).toPandas()
    assert len(got) == 20 * len(grid)

    def by_hand(x, at):
        values = []
        for tree in range(3):
            node = 0
            while forest.split_feature[0, tree, node] >= 0:
                right = x[forest.split_feature[0, tree, node]] > forest.split_value[0, tree, node]
                node = 2 * node + 1 + int(right)
            curve = leaves[(leaves.tree == tree) & (leaves.leaf == node) & (leaves.time <= at)]
            values.append(curve.sort_values("time").survival.iloc[-1] if len(curve) else 1.0)
        return np.mean(values)

    for r in got.itertuples():
        assert r.survival == pytest.approx(by_hand(pdf.loc[r.key, FEATURES].to_numpy(float), r.time), abs=1e-12)
    asked = spark.createDataFrame([(float(t),) for t in grid], "time double")
    whole = survival_curves(spark, forest, rows.where("restaurant_id < 20"), asked).toPandas()
    assert len(whole) == 20 * len(grid)
    for r in whole.itertuples():
        assert r.survival == pytest.approx(by_hand(pdf.loc[r.key, FEATURES].to_numpy(float), r.time), abs=1e-12)
    own = survival_at(spark, forest, rows.where("restaurant_id < 20"), "time").toPandas()
    assert len(own) == 20
    for r in own.itertuples():
        assert r.survival == pytest.approx(by_hand(pdf.loc[r.key, FEATURES].to_numpy(float), r.time), abs=1e-12)
    # Many slices of time, and one time that so many rows have that they are spread.
    monkeypatch.setattr(growth, "SLICE_ROWS", 7)
    asked = rows.withColumn("time", F.when(F.col("restaurant_id") < 30, steps[5]).otherwise(F.col("time"))).where("restaurant_id < 90")
    own = survival_at(spark, forest, asked, "time").toPandas()
    assert sorted(own.key) == list(range(90))
    for r in own.itertuples():
        assert r.survival == pytest.approx(by_hand(pdf.loc[r.key, FEATURES].to_numpy(float), r.time), abs=1e-12)


def test_trees_are_the_same_however_rows_are_spread(spark, monkeypatch):
    rows = spark.createDataFrame(planted(600, 9)).withColumn("model", F.explode(F.array(F.lit(2), F.lit(5)))).where("model = 5 or restaurant_id > 100")
    params = ForestParams(n_trees=4, max_depth=4)
    whole = fit_forest(spark, rows, FEATURES, params)
    # Splits from histograms of several tasks, and leaf curves from a distributed scan.
    for name, value in [("TASK_ROWS", 150), ("NODE_ROWS", 100), ("LEAF_ROWS", 20)]:
        monkeypatch.setattr(growth, name, value)
    spread = fit_forest(spark, rows, FEATURES, params)
    assert (whole.split_feature == spread.split_feature).all() and (whole.split_value == spread.split_value).all()
    assert (whole.split_feature >= 0).sum() > 40
    for table, key in [("leaf_risk", ["model", "tree", "leaf"]), ("leaves", ["model", "tree", "leaf", "time"])]:
        a, b = (getattr(f, table).toPandas().sort_values(key).reset_index(drop=True) for f in (whole, spread))
        pd.testing.assert_frame_equal(a, b, check_dtype=False, rtol=1e-9)


def test_training_rows_are_stored_once(spark, monkeypatch):
    stored, finish = [], growth._finish
    monkeypatch.setattr(growth, "_finish", lambda *args: (stored.append(args[2].count()), finish(*args)))
    fit_forest(spark, spark.createDataFrame(planted(200, 4)).withColumn("model", F.lit(0)), FEATURES, ForestParams(n_trees=9, max_depth=3))
    assert stored == [200]


def test_curves_at_many_times_take_one_pass(spark, monkeypatch):
    rows = spark.createDataFrame(planted(300, 6)).withColumn("model", F.lit(0)).withColumn("x", F.array(*FEATURES))
    forest = fit_forest(spark, rows, FEATURES, ForestParams(n_trees=5, max_depth=4))
    grid = [k / 300 for k in range(900)]
    assert len(list(growth.curve_blocks(spark, forest, grid))) == 1
    order = ["key", "time"]
    whole = predict_curves(spark, forest, rows, grid).toPandas().sort_values(order, ignore_index=True)
    assert len(whole) == 300 * 900
    monkeypatch.setattr(growth, "CURVE_CELLS", 50)
    few = [k / 30 for k in range(90)]
    assert len(list(growth.curve_blocks(spark, forest, few))) > 3
    parts = predict_curves(spark, forest, rows, few).toPandas().sort_values(order, ignore_index=True)
    assert len(parts) == 300 * 90
    same = whole[whole.time.isin(few)].reset_index(drop=True)
    pd.testing.assert_frame_equal(same, parts[parts.time.isin(grid)].reset_index(drop=True), rtol=0, atol=1e-12)


def test_saved_model_scores_like_the_trained_one(spark, small_dir, tmp_path):
    params = ForestParams(n_trees=5, max_depth=4)
    forest, train, test, rows = model.train_final_model(spark, small_dir, str(tmp_path), params, validate=True)
    assert {r["fold"] for r in model.fold_scores(spark, forest, test).collect()} == set(range(model.FOLDS))
    preparation, loaded = model.load_model(spark, f"{tmp_path}/model")
    assert loaded.models == [model.FOLDS]
    again = predict_risk(spark, loaded, model.with_model_inputs(preparation.transform(rows), model.FOLDS))
    trained = predict_risk(spark, forest, train.where(F.col("model") == model.FOLDS))
    risks = {r["key"]: r["risk"] for r in trained.collect()}
    assert len(set(risks.values())) > 3
    assert risks == {r["key"]: r["risk"] for r in again.collect()}

    features = inputs.features(spark, small_dir)
    scores = model.customers_at_risk(spark, features, str(tmp_path)).toPandas()
    present = features.where("is_deleted = 0 and survival_days >= 0")
    assert sorted(scores.restaurant_id) == sorted(r[0] for r in present.select("restaurant_id").collect())
    assert scores.survival_now.between(0, 1).all() and scores.cancel_risk.dropna().between(0, 1).all()
    last = model.event_times(loaded).agg(F.max("time")).first()[0]
    assert (scores[scores.survival_days >= last].cancel_risk.dropna() == 0).all()
    assert (scores.cancel_risk > 0).any()


def test_wide_scores_equal_long_curves(spark, tmp_path, monkeypatch):
    # Two times that agree in seven decimals share a column with the later value.
    curves = spark.createDataFrame(
        [(k, f"name {k}", t, s / (k + 1)) for k in range(3) for t, s in [(12.0, 0.8), (3.5, 1.0), (12.00000001, 0.6)]],
        "restaurant_id long, fantasy_name string, time double, survival double",
    )
    scored = spark.createDataFrame([(0, [1.0])], "restaurant_id long, x array<double>")
    model.write_scores(curves, scored, str(tmp_path / "scores"))
    wide = spark.read.parquet(str(tmp_path / "scores" / "predictions_wide"))
    assert wide.columns == ["restaurant_id", "fantasy_name", "Day_3.5000000", "Day_12.0000000"]
    assert sorted(map(tuple, wide.collect())) == [(k, f"name {k}", 1 / (k + 1), 0.6 / (k + 1)) for k in range(3)]
    monkeypatch.setattr(model, "MAX_TIME_COLUMNS", 1)
    named = curves.withColumn("fantasy_name", F.expr("""if(restaurant_id = 1, 'a "b", c', fantasy_name)"""))
    model.write_scores(named, scored, str(tmp_path / "wider"))
    names = ["name 0", 'a "b", c', "name 2"]
    for block, (label, survival) in enumerate([("Day_3.5000000", 1.0), ("Day_12.0000000", 0.6)]):
        table = spark.read.csv(str(tmp_path / "wider" / "predictions_wide" / f"block={block}"), header=True, escape='"', inferSchema=True)
        assert table.columns == ["restaurant_id", "fantasy_name", label]
        assert sorted(map(tuple, table.collect())) == [(k, names[k], survival / (k + 1)) for k in range(3)]


def test_saved_holdout_is_scored_from_its_folder(spark, small_dir, tmp_path):
    _, _, _, rows = model.train_final_model(spark, small_dir, str(tmp_path), ForestParams(n_trees=5, max_depth=4))
    first, again = (model.score_cohort(spark, small_dir, str(tmp_path)).toPandas() for _ in range(2))
    assert first.restaurant_id.nunique() == 25 and not set(first.restaurant_id) & {r[0] for r in rows.select("restaurant_id").collect()}
    assert first.groupby("restaurant_id").time.nunique().nunique() == 1 and first.survival.between(0, 1).all()
    for _, curve in first.sort_values("time").groupby("restaurant_id"):
        assert (np.diff(curve.survival) <= 1e-12).all()
    merged = first.merge(again, on=["restaurant_id", "time"])
    assert len(merged) == len(first) and np.allclose(merged.survival_x, merged.survival_y, atol=1e-12)
