"""Runs DuckDB SQL over a folder of tables and compares it with a Spark result."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def same(a, b, rtol: float, atol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= atol + rtol * abs(float(b))
    return a == b


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys: list[str] | None = None,
                        rtol: float = 1e-9, atol: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(want.columns)
    order = keys or cols
    g = got.astype(object).where(got.notna(), None).sort_values(order, na_position="last", key=_sort_key)
    w = want.astype(object).where(want.notna(), None).sort_values(order, na_position="last", key=_sort_key)
    bad = []
    for (_, x), (_, y) in zip(g.iterrows(), w.iterrows()):
        for c in cols:
            if not same(x[c], y[c], rtol, atol):
                bad.append((c, x[c], y[c], {k: y[k] for k in order if k in y}))
                break
        if len(bad) > 5:
            break
    assert not bad, bad


def _sort_key(s: pd.Series) -> pd.Series:
    return s.map(lambda v: (0, v) if isinstance(v, (int, float)) and not isinstance(v, bool) else (1, str(v)))
