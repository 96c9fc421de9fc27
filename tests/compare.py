"""Comparison of a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "transfers",
    "alerts",
    "predict_accounts",
    "account_scores",
    "fx_rates",
    "feature_spec",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"  # a value of its own, equal to itself and not to null
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((2, str(v)))
    return out


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return df.columns, rows


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    return cols, rows


def close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, con, sql: str, key: list[str] | None = None) -> None:
    """The Spark result and the SQL result hold the same rows, doubles within tolerance."""
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_duck(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    idx = [s_cols.index(k) for k in key] if key else list(range(len(s_cols)))

    def order(r):
        return _key([r[i] for i in idx]) + _key(r)

    s_sorted = sorted(s_rows, key=order)
    d_sorted = sorted(d_rows, key=order)
    bad = []
    for s, d in zip(s_sorted, d_sorted):
        if not all(close(a, b) for a, b in zip(s, d)):
            bad.append((s, d))
    assert not bad, f"{len(bad)} rows differ, e.g. spark={bad[0][0]} sql={bad[0][1]}"


def frame(rows, cols) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=cols)
