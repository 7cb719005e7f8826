"""Exact running sums and products within groups, without a window over a whole group.

A window partitioned by a cohort sends the whole cohort to one task, and lifetimes in
fractional days barely shrink when grouped by time. This operator is a distributed
prefix scan instead:

1. range-partition the rows by (group, order) into balanced partitions, sort each
   partition, and checkpoint the result so every later pass sees the same partitions;
2. summarise each partition in one row (first and last group, the last group's sum
   and product) and bring those at most ``partitions`` rows to the driver;
3. derive, per partition, what its first group carried in from earlier partitions;
4. scan each partition in Arrow batches, adding or multiplying that carry.

Work is linear in the rows, every task holds one balanced partition, and only one
summary row per partition crosses to the driver, whatever the size of a group.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _sort_columns(group_cols, order_cols, descending) -> list[Column]:
    cols = [F.col(c).asc_nulls_first() for c in group_cols]
    for c in order_cols:
        cols.append(F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first())
    return cols


def _key_changes(pdf: pd.DataFrame, group_cols, previous_key) -> np.ndarray:
    """True where a row starts a new group, comparing with the row before (or the previous batch)."""
    n = len(pdf)
    change = np.zeros(n, dtype=bool)
    if not group_cols:
        if previous_key is None and n:
            change[0] = True
        return change
    for i, c in enumerate(group_cols):
        if n and pdf[c].dtype.kind in "biuf":
            v = pdf[c].to_numpy()
            change[1:] |= (v[1:] != v[:-1]) & ~((v[1:] != v[1:]) & (v[:-1] != v[:-1]))
            if previous_key is not None:
                before = previous_key[i]
                change[0] |= v[0] == v[0] if before is None else v[0] != before
            continue
        a = pdf[c].to_numpy(dtype=object)
        prev = np.empty(n, dtype=object)
        if n:
            prev[1:] = a[:-1]
            prev[0] = previous_key[i] if previous_key is not None else object()
        a_na = pd.isna(a)
        p_na = pd.isna(prev)
        same = (a_na & p_na) | ((~a_na) & (~p_na) & (a == prev))
        change |= ~same
    if previous_key is None and n:
        change[0] = True
    return change


def _key_of(pdf: pd.DataFrame, group_cols, i: int):
    return tuple(None if pd.isna(v) else (v.item() if hasattr(v, "item") else v) for v in (pdf[c].iloc[i] for c in group_cols))


def _dump(key) -> str:
    return json.dumps(list(key), default=str)


def grouped_scan(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    sums: dict[str, str] | None = None,
    products: dict[str, str] | None = None,
    descending: bool = False,
    partitions: int | None = None,
    lags: dict[str, str] | None = None,
) -> DataFrame:
    """Add inclusive running sums and products within each group, in ``order_cols`` order.

    ``sums`` and ``products`` map output column names to input columns; ``lags`` maps
    output names to numeric columns whose previous value in the group (NULL on a
    group's first row) is wanted. Rows with equal
    order keys within a group are scanned in an arbitrary but fixed order, so callers
    aggregate ties first when they need tie-independent results.
    """
    sums = dict(sums or {})
    products = dict(products or {})
    lags = dict(lags or {})
    lag_names = list(lags)
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = _sort_columns(group_cols, order_cols, descending)
    ranged = df.repartitionByRange(partitions, *sort_cols).sortWithinPartitions(*sort_cols).checkpoint(eager=True)

    in_types = {f.name: f.dataType for f in ranged.schema.fields}
    sum_names = list(sums)
    prod_names = list(products)

    def integral(col: str) -> bool:
        return isinstance(in_types[col], (T.LongType, T.IntegerType, T.ShortType, T.ByteType))

    summary_schema = T.StructType(
        [
            T.StructField("pid", T.IntegerType()),
            T.StructField("rows", T.LongType()),
            T.StructField("first_key", T.StringType()),
            T.StructField("last_key", T.StringType()),
        ]
        + [T.StructField(f"s_{i}", T.DoubleType()) for i in range(len(sum_names))]
        + [T.StructField(f"p_{i}", T.DoubleType()) for i in range(len(prod_names))]
        + [T.StructField(f"l_{i}", T.DoubleType()) for i in range(len(lag_names))]
    )

    def summarise(batches):
        pid = TaskContext.get().partitionId()
        rows = 0
        first = last = None
        s = np.zeros(len(sum_names))
        p = np.ones(len(prod_names))
        for pdf in batches:
            if pdf.empty:
                continue
            change = _key_changes(pdf, group_cols, last)
            starts = np.flatnonzero(change)
            tail = starts[-1] if len(starts) else 0
            if first is None:
                first = _key_of(pdf, group_cols, 0)
            if len(starts):
                s[:] = 0.0
                p[:] = 1.0
            for j, name in enumerate(sum_names):
                s[j] += float(pdf[sums[name]].iloc[tail:].astype("float64").fillna(0.0).sum())
            for j, name in enumerate(prod_names):
                p[j] *= float(np.prod(pdf[products[name]].iloc[tail:].astype("float64").fillna(1.0).to_numpy()))
            last = _key_of(pdf, group_cols, len(pdf) - 1)
            last_lag = [pdf[lags[name]].astype("float64").iloc[-1] for name in lag_names]
            rows += len(pdf)
        if rows:
            out = {"pid": [pid], "rows": [rows], "first_key": [_dump(first)], "last_key": [_dump(last)]}
            for j in range(len(sum_names)):
                out[f"s_{j}"] = [s[j]]
            for j in range(len(prod_names)):
                out[f"p_{j}"] = [p[j]]
            for j in range(len(lag_names)):
                out[f"l_{j}"] = [None if pd.isna(last_lag[j]) else float(last_lag[j])]
            yield pd.DataFrame(out)

    summary = sorted(ranged.mapInPandas(summarise, summary_schema).collect(), key=lambda r: r["pid"])

    carry: dict[int, tuple[list[float], list[float]]] = {}
    lag_carry: dict[int, list] = {}
    prev_lag = None
    run_key = None
    run_s = [0.0] * len(sum_names)
    run_p = [1.0] * len(prod_names)
    for r in summary:
        if r["first_key"] == run_key:
            cin_s, cin_p = list(run_s), list(run_p)
        else:
            cin_s, cin_p = [0.0] * len(sum_names), [1.0] * len(prod_names)
        carry[r["pid"]] = (cin_s, cin_p)
        lag_carry[r["pid"]] = prev_lag if r["first_key"] == run_key else None
        prev_lag = [r[f"l_{j}"] for j in range(len(lag_names))]
        last_s = [r[f"s_{j}"] for j in range(len(sum_names))]
        last_p = [r[f"p_{j}"] for j in range(len(prod_names))]
        if r["first_key"] == r["last_key"]:
            run_s = [a + b for a, b in zip(cin_s, last_s)]
            run_p = [a * b for a, b in zip(cin_p, last_p)]
        else:
            run_s, run_p = last_s, last_p
        run_key = r["last_key"]

    out_fields = list(ranged.schema.fields)
    for name in sum_names:
        out_fields.append(T.StructField(name, T.LongType() if integral(sums[name]) else T.DoubleType()))
    for name in prod_names:
        out_fields.append(T.StructField(name, T.DoubleType()))
    for name in lag_names:
        out_fields.append(T.StructField(name, T.DoubleType()))
    out_schema = T.StructType(out_fields)

    def scan(batches):
        pid = TaskContext.get().partitionId()
        cin_s, cin_p = carry.get(pid, ([0.0] * len(sum_names), [1.0] * len(prod_names)))
        state_s = np.array(cin_s, dtype="float64")
        state_p = np.array(cin_p, dtype="float64")
        carried = lag_carry.get(pid)
        state_l = [np.nan if carried is None or carried[j] is None else carried[j] for j in range(len(lag_names))]
        prev_key = None
        started = False
        for pdf in batches:
            if pdf.empty:
                continue
            change = _key_changes(pdf, group_cols, prev_key)
            if not started:
                # The first row continues the carried group; its carry is already in the state.
                change[0] = False
                started = True
            seg = np.cumsum(change)
            out = pdf.copy()
            for j, name in enumerate(sum_names):
                v = pdf[sums[name]].astype("float64").fillna(0.0).to_numpy()
                cs = pd.Series(v).groupby(seg).cumsum().to_numpy()
                cs = cs + np.where(seg == 0, state_s[j], 0.0)
                state_s[j] = cs[-1]
                out[name] = np.rint(cs).astype("int64") if integral(sums[name]) else cs
            for j, name in enumerate(prod_names):
                v = pdf[products[name]].astype("float64").fillna(1.0).to_numpy()
                cp = pd.Series(v).groupby(seg).cumprod().to_numpy()
                cp = cp * np.where(seg == 0, state_p[j], 1.0)
                state_p[j] = cp[-1]
                out[name] = cp
            for j, name in enumerate(lag_names):
                v = pdf[lags[name]].astype("float64").to_numpy()
                shifted = np.empty(len(v))
                shifted[1:] = v[:-1]
                shifted[0] = state_l[j]
                starts = change.copy()
                shifted[starts] = np.nan
                state_l[j] = v[-1]
                out[name] = shifted
            prev_key = _key_of(pdf, group_cols, len(pdf) - 1) if group_cols else ()
            yield out

    return ranged.mapInPandas(scan, out_schema)
