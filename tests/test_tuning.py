"""The forest as a Spark ML stage, its evaluator, and the choice of depth."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tenure.operators.forest import ForestParams, cut_to_depth, fit_forest, predict_risk
from tenure.plans import model

from tests.test_forest import FEATURES, planted


def test_upper_levels_equal_a_shallow_forest(spark):
    rows = spark.createDataFrame(planted(300, 3)).withColumn("model", F.lit(0)).withColumn("x", F.array(*FEATURES)).checkpoint()
    deep = fit_forest(spark, rows, FEATURES, ForestParams(n_trees=6, max_depth=6))
    shallow = fit_forest(spark, rows, FEATURES, ForestParams(n_trees=6, max_depth=2))
    cut = cut_to_depth(spark, deep, rows, 2)
    assert (cut.split_feature == shallow.split_feature).all() and (cut.split_value == shallow.split_value).all()
    risks = [{r.key: r.risk for r in predict_risk(spark, f, rows).collect()} for f in (cut, shallow)]
    assert risks[0] == pytest.approx(risks[1]) and len(set(risks[0].values())) > 5
