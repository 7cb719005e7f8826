"""Compare a Spark result with the DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

SOURCE_TABLES = ["restaurants", "users", "table_sessions", "individual_bills", "excluded_restaurants"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if type(v) is dt.date:
        return dt.datetime.combine(v, dt.time())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def assert_same(spark_df, con, sql: str, key: list[str] | None = None, rel=1e-6, abs_=1e-6):
    """Same columns, same row count and equal rows (numbers within tolerance) after sorting by key."""
    expected = con.execute(sql).fetch_df()
    columns = list(expected.columns)
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in columns], (got_cols, columns)
    got = rows_of([r.asDict() for r in spark_df.collect()], got_cols)
    exp = rows_of(expected.to_dict("records"), columns)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    idx = [columns.index(k) for k in key] if key else list(range(len(columns)))

    def sort_key(row):
        return tuple((v is not None, str(type(v)), v if v is not None else 0) for v in (row[i] for i in idx))

    got.sort(key=sort_key)
    exp.sort(key=sort_key)
    for g, e in zip(got, exp):
        for c, a, b in zip(columns, g, e):
            assert _close(a, b, rel, abs_), f"column {c}: {a!r} != {b!r} in {g} vs {e}"
