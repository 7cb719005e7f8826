"""The distributed running scan equals a single-machine cumulative sum, product and lag."""

import numpy as np
import pandas as pd

from tenure.operators.scan import _key_changes, grouped_scan


def test_scan_matches_pandas(spark):
    rng = np.random.default_rng(3)
    n = 3000
    pdf = pd.DataFrame({"g": rng.integers(0, 4, n), "t": rng.random(n), "v": rng.integers(0, 5, n), "f": 0.9 + 0.1 * rng.random(n)})
    df = spark.createDataFrame(pdf)
    out = grouped_scan(df, ["g"], ["t"], sums={"cv": "v"}, products={"cp": "f"}, lags={"lv": "v"}, partitions=6).toPandas()
    exp = pdf.sort_values(["g", "t"]).copy()
    exp["cv"] = exp.groupby("g")["v"].cumsum()
    exp["cp"] = exp.groupby("g")["f"].cumprod()
    exp["lv"] = exp.groupby("g")["v"].shift(1)
    m = out.merge(exp, on=["g", "t"])
    assert len(m) == n
    assert (m.cv_x == m.cv_y).all()
    assert np.allclose(m.cp_x, m.cp_y, rtol=1e-9, atol=0)
    assert ((m.lv_x == m.lv_y) | (m.lv_x.isna() & m.lv_y.isna())).all()


def test_scan_descending_without_groups(spark):
    pdf = pd.DataFrame({"t": np.arange(100.0), "v": np.ones(100, dtype=np.int64)})
    out = grouped_scan(spark.createDataFrame(pdf), [], ["t"], sums={"c": "v"}, descending=True, partitions=4).toPandas()
    assert dict(zip(out.t, out.c)) == {float(t): 100 - int(t) for t in range(100)}


def test_numeric_keys_with_nulls_change_where_values_do():
    null = float("nan")
    rows = pd.DataFrame({"g": [1.0, 1.0, null, null, 2.0]})
    assert _key_changes(rows, ["g"], None).tolist() == [True, False, True, False, True]
    firsts = [(1.0, (1,)), (1.0, (None,)), (null, (None,)), (null, (1.0,)), (2.0, (1.0,))]
    assert [bool(_key_changes(pd.DataFrame({"g": [v]}), ["g"], before)[0]) for v, before in firsts] == [False, True, False, True, True]
