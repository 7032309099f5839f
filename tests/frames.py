"""Helpers shared by the tests: the table folders and frame comparison."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

LANDED = ["stock_master", "security_listings", "price_bars", "income_statements",
          "fetch_log", "index_pages"]


def tables_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def run_statement(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    try:
        for name in LANDED:
            path = os.path.join(tables_dir, f"{name}.parquet")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        return con.execute(sql).df()
    finally:
        con.close()


def is_temporal(col: pd.Series) -> bool:
    if pd.api.types.is_datetime64_any_dtype(col):
        return True
    values = col.dropna()
    return len(values) > 0 and isinstance(values.iloc[0], (dt.date, dt.datetime))


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6) -> None:
    """Same columns and the same multiset of rows, numbers within ``rel``."""
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    cols = list(got.columns)
    got, want = got.copy(), want.copy()
    for c in cols:
        if is_temporal(got[c]) or is_temporal(want[c]):
            got[c] = pd.to_datetime(got[c])
            want[c] = pd.to_datetime(want[c])
    got = got.sort_values(cols, na_position="first").reset_index(drop=True)
    want = want.sort_values(cols, na_position="first").reset_index(drop=True)
    for c in cols:
        a, b = got[c].astype(object), want[c].astype(object)
        both_null = a.isna() & b.isna()
        try:
            fa = a.where(a.notna(), np.nan).astype(float)
            fb = b.where(b.notna(), np.nan).astype(float)
            same = (fa - fb).abs() <= rel * np.maximum(1.0, fb.abs())
        except (TypeError, ValueError):
            same = a.astype(str) == b.astype(str)
        bad = ~(same | both_null)
        assert not bad.any(), f"column {c}: {int(bad.sum())} rows differ\n" \
                              f"{pd.DataFrame({'got': a[bad], 'want': b[bad]}).head()}"
