"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

RAW_VIEWS = ("shop_orders", "order_items", "order_payments", "customers", "sellers",
             "products", "geolocation", "order_reviews")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("string")
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
    return out


def assert_same_rows(spark_df, con, sql: str, float_rtol: float = 1e-9, float_atol: float = 1e-9):
    """Both sides hold the same multiset of rows (floats within tolerance)."""
    left = spark_df.toPandas()
    right = con.execute(sql).df()
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    left, right = _normalise(left), _normalise(right)
    floats = [c for c in left.columns if pd.api.types.is_float_dtype(left[c]) or pd.api.types.is_float_dtype(right[c])]
    keys = [c for c in left.columns if c not in floats]
    if keys:
        left = left.sort_values(keys + floats, na_position="first", kind="mergesort").reset_index(drop=True)
        right = right.sort_values(keys + floats, na_position="first", kind="mergesort").reset_index(drop=True)
    else:
        left = left.sort_values(floats, na_position="first").reset_index(drop=True)
        right = right.sort_values(floats, na_position="first").reset_index(drop=True)
    for c in keys:
        lv = left[c].astype("string").fillna("<NULL>").tolist()
        rv = right[c].astype("string").fillna("<NULL>").tolist()
        bad = [i for i, (a, b) in enumerate(zip(lv, rv)) if a != b]
        assert not bad, f"column {c} differs at {len(bad)} rows, e.g. {lv[bad[0]]!r} vs {rv[bad[0]]!r}"
    for c in floats:
        lv = pd.to_numeric(left[c], errors="coerce").to_numpy(dtype="float64")
        rv = pd.to_numeric(right[c], errors="coerce").to_numpy(dtype="float64")
        ok = np.isclose(lv, rv, rtol=float_rtol, atol=float_atol, equal_nan=True)
        assert ok.all(), f"column {c} differs at {int((~ok).sum())} rows, e.g. {lv[~ok][:3]} vs {rv[~ok][:3]}"
