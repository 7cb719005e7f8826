"""Feature edge cases, imputation, scaling, folds, holdout and box-plot statistics on small inputs."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tenure.operators import features as feat
from tenure.operators.prepare import MeanImputer, PopulationScaler
from tenure.operators.profile import box_stats, iqr_outliers
from tenure.operators.sampling import holdout_flags, kfold_assign
from tenure.sources.schemas import EXCLUDED_RESTAURANTS, RESTAURANTS, TABLE_SESSIONS, USERS


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M")


def _f1_tables(spark):
    """Made-up restaurants, logins and sessions placed on the week and year boundaries."""
    from decimal import Decimal

    rest = [(101, "2023-01-01 00:00", None), (102, "2024-01-01 00:00", "2024-01-31 12:00"), (103, "2024-02-01 00:00", None),
            (104, "2024-01-01 00:00", "2024-03-02 00:00"), (105, "2024-01-01 00:00", None), (106, "2024-01-01 00:00", None)]
    restaurants = spark.createDataFrame(
        [(i, f"r{i}", None, None, None, None, None, None, None, 1, Decimal("10.00"), ts(c), ts(d) if d else None) for i, c, d in rest],
        RESTAURANTS,
    )
    users = spark.createDataFrame(
        [(n, r, None) for n, r in enumerate([101, 101, 102, 104, 106])], USERS
    )
    sessions = [(1, 101, "2024-03-01 12:00", 10), (2, 101, "2024-03-01 09:00", 20), (3, 101, "2024-02-23 09:00", 30),
                (4, 101, "2024-02-16 09:00", 40), (5, 101, "2024-02-09 09:00", 50), (6, 101, "2024-02-09 08:59", 60),
                (7, 101, "2024-02-28 00:00", 0), (8, 101, "2024-02-27 00:00", -5), (9, 101, "2024-02-26 00:00", None),
                (10, 101, "2023-03-01 12:00", 70), (11, 101, "2023-03-01 11:59", 80), (12, 103, "2024-02-20 12:00", 0),
                (13, 103, "2024-02-19 12:00", 25), (14, 104, "2024-02-10 12:00", 15), (15, 999, "2024-02-15 12:00", 8)]
    table_sessions = spark.createDataFrame(
        [(i, r, ts(c), None if a is None else Decimal(a), ts(c)) for i, r, c, a in sessions], TABLE_SESSIONS
    )
    excluded = spark.createDataFrame([(106, "test account", ts("2024-01-01 00:00"))], EXCLUDED_RESTAURANTS)
    return restaurants, users, table_sessions, excluded


def test_feature_table_edge_cases(spark):
    restaurants, users, sessions, excluded = _f1_tables(spark)
    table = feat.feature_table(restaurants, users, sessions, excluded, dt.datetime(2024, 3, 2))
    got = {r["restaurant_id"]: r for r in table.collect()}
    assert set(got) == {101, 102, 103, 104, 999}
    r = got[101]
    assert (r["survival_days"], r["is_deleted"], r["total_users"]) == (426.0, 0, 2)
    assert (r["revenue_w0"], r["revenue_w1"], r["revenue_w2"]) == (50.0, 70.0, 90.0)
    assert r["revenue_var"] == pytest.approx(266.666667, abs=1e-6)
    assert r["revenue_std"] == pytest.approx(16.329932, abs=1e-6)
    assert (r["sessions_w0"], r["sessions_w1"], r["sessions_w2"], r["sessions_var"]) == (2, 2, 2, 0.0)
    assert r["average_table_session"] == pytest.approx(35.0)
    assert got[102]["survival_days"] == 30.5 and got[102]["revenue_w0"] is None and got[102]["average_table_session"] is None
    r = got[103]
    assert r["survival_days"] is None and r["total_users"] is None
    assert (r["revenue_w0"], r["revenue_w1"], r["revenue_w2"]) == (25.0, 0.0, 0.0)
    assert r["revenue_var"] == pytest.approx(138.888889, abs=1e-6)
    assert r["sessions_var"] == pytest.approx(0.222222, abs=1e-6)
    assert r["average_table_session"] == pytest.approx(12.5)
    r = got[104]
    assert (r["survival_days"], r["is_deleted"], r["revenue_w0"], r["sessions_w0"], r["average_table_session"]) == (61.0, 1, 0.0, 0, 15.0)
    assert got[999]["average_table_session"] == pytest.approx(8.0) and got[999]["survival_days"] is None
    for r in got.values():
        if r["survival_days"] is not None:
            assert (r["has_club"], r["has_ifood"], r["is_multistore_related"], r["has_fiscal"], r["only_delivery"]) == (0, 0, 0, 0, 0)


def test_active_revenue_edge_cases(spark):
    from decimal import Decimal

    restaurants, _, sessions, _ = _f1_tables(spark)
    bills = spark.createDataFrame(
        [(i, s, Decimal(a)) for i, (s, a) in enumerate([(1, 4), (1, 6), (5, 50), (10, 70), (13, 25), (14, 15)])],
        "id bigint, session_id bigint, total_service_price decimal(18,2)",
    )
    got = {r["restaurant_id"]: float(r["bill_revenue"]) for r in feat.active_revenue(bills, sessions, restaurants, dt.datetime(2024, 3, 2)).collect()}
    assert got == {101: 60.0, 103: 25.0}


def test_imputer_and_population_scaler(spark):
    df = spark.createDataFrame([(1, 1, 5), (2, 2, 5), (3, None, 5), (4, 4, 5)], "k int, a int, c int")
    imp = MeanImputer(inputCols=["a", "c"]).fit(df)
    out = imp.transform(df)
    assert [r["a"] for r in out.orderBy("k").collect()][2] == pytest.approx(2.333333, abs=1e-6)
    scaled = PopulationScaler(inputCols=["a", "c"]).fit(out).transform(out).orderBy("k").collect()
    assert [r["a"] for r in scaled] == pytest.approx([-1.234427, -0.308607, 0.0, 1.543033], abs=1e-6)
    assert [r["c"] for r in scaled] == [0.0, 0.0, 0.0, 0.0]
    with pytest.raises(ValueError, match="b"):
        MeanImputer(inputCols=["b"]).fit(spark.createDataFrame([(1, None)], "k int, b double"))


def test_imputer_round_trip(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None)], "k int, a double")
    model = MeanImputer(inputCols=["a"]).fit(df)
    path = os.path.join(tempfile.mkdtemp(prefix="tenure-test-"), "imputer")
    model.save(path)
    from tenure.operators.prepare import MeanImputerModel

    assert MeanImputerModel.load(path).getMeans() == [1.0]


def test_folds_and_holdout(spark):
    df = spark.range(12).withColumnRenamed("id", "restaurant_id")
    folds = kfold_assign(df, "restaurant_id", 5, 42)
    sizes = sorted((r["fold"], r["count"]) for r in folds.groupBy("fold").count().collect())
    assert sizes == [(0, 3), (1, 3), (2, 2), (3, 2), (4, 2)]
    again = kfold_assign(df.repartition(5), "restaurant_id", 5, 42)
    assert sorted(map(tuple, folds.collect())) == sorted(map(tuple, again.collect()))
    big = spark.range(1000).withColumnRenamed("id", "restaurant_id")
    flags = holdout_flags(big, "restaurant_id", 25, 185)
    assert flags.where("is_holdout").count() == 25
    assert sorted(r[0] for r in flags.where("is_holdout").collect()) == sorted(
        r[0] for r in holdout_flags(big.repartition(7), "restaurant_id", 25, 185).where("is_holdout").collect()
    )


def test_box_statistics_and_outliers(spark):
    values = [0.0, 100.0, 110.0, 120.0, 130.0, 140.0, 150.0, 1000.0]
    df = spark.createDataFrame([(i, "n", v, 0) for i, v in enumerate(values)], "restaurant_id int, fantasy_name string, survival_days double, is_deleted int")
    s = box_stats(df, "survival_days")
    assert (s["q1"], s["median"], s["q3"], s["mean"]) == (107.5, 125.0, 142.5, 218.75)
    assert (s["lower_fence"], s["upper_fence"]) == (55.0, 195.0)
    out = sorted(r["survival_days"] for r in iqr_outliers(df, s["lower_fence"], s["upper_fence"]).collect())
    assert out == [0.0, 1000.0]
    nulled = df.withColumn("survival_days", F.when(F.col("survival_days") == 0, None).otherwise(F.col("survival_days")))
    out = sorted(r["survival_days"] for r in iqr_outliers(nulled, 55.0, 195.0).collect())
    assert out == [1000.0]
