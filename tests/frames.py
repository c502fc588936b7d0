"""The test tables, and comparison of result frames as multisets of rows, floats within tolerance."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

TABLES = ("player_week_stats", "archived_player_stats", "game_schedule", "league_directory")


def data_root() -> str:
    """The folder holding the test tables; tests that need it are skipped without one."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duckdb_frame(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
        elif pd.api.types.is_integer_dtype(s) or (pd.api.types.is_float_dtype(s) and c in _INT_HINT):
            out[c] = s.astype("float64")
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64")
        else:
            out[c] = s.astype(object).where(s.notna(), None)
    return out


_INT_HINT: set[str] = set()


def _sort_key(df: pd.DataFrame) -> pd.DataFrame:
    keyed = df.copy()
    for c in keyed.columns:
        s = keyed[c]
        if pd.api.types.is_float_dtype(s):
            keyed[c] = s.round(6).fillna(-1e300)
        else:
            keyed[c] = s.astype(str)
    order = keyed.sort_values(list(keyed.columns), kind="mergesort").index
    return df.loc[order].reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9,
                     ordered: bool = False) -> None:
    """Equal column names and equal rows (as multisets unless ``ordered``)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} expected"
    a, e = _normalise(actual), _normalise(expected)
    if not ordered:
        a, e = _sort_key(a), _sort_key(e)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) and pd.api.types.is_float_dtype(y):
            same = np.isclose(x.to_numpy(), y.to_numpy(), rtol=rtol, atol=1e-9, equal_nan=True)
        else:
            same = np.array([(pd.isna(p) and pd.isna(q)) or p == q for p, q in zip(x, y)])
        if not same.all():
            bad = np.flatnonzero(~same)[:5]
            raise AssertionError(f"column {c} differs at rows {bad.tolist()}: "
                                 f"{x.iloc[bad].tolist()} != {y.iloc[bad].tolist()}")
