"""Frame comparison used by the tests: same rows, floats within a tolerance."""

from __future__ import annotations

import numpy as np
import pandas as pd

TABLES = ["fuel_prices", "fuel_markets", "market_quotes", "macro_indicators", "price_shocks", "model_specs"]


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if s.dtype == object and len(s) and any(hasattr(v, "year") for v in s.dropna().head(5)):
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s).astype("datetime64[us]")
        if pd.api.types.is_bool_dtype(s) or (s.dtype == object and set(s.dropna().unique()) <= {True, False}):
            s = s.astype("object")
        if pd.api.types.is_integer_dtype(s) or (pd.api.types.is_float_dtype(s) and False):
            s = s.astype("float64")
        out[c] = s
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-7, atol: float = 1e-9):
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = _normalise(actual[list(expected.columns)])
    e = _normalise(expected)
    exact = [c for c in e.columns if not pd.api.types.is_float_dtype(e[c]) and not pd.api.types.is_float_dtype(a[c])]
    floats = [c for c in e.columns if c not in exact]
    order = exact + floats
    a = a.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in exact:
        av = a[c].astype(str).where(a[c].notna(), "<null>")
        ev = e[c].astype(str).where(e[c].notna(), "<null>")
        bad = av != ev
        assert not bad.any(), f"column {c}: {list(zip(av[bad][:5], ev[bad][:5]))}"
    for c in floats:
        av = pd.to_numeric(a[c], errors="coerce").to_numpy(dtype=float)
        ev = pd.to_numeric(e[c], errors="coerce").to_numpy(dtype=float)
        assert np.array_equal(np.isnan(av), np.isnan(ev)), f"column {c}: null pattern differs"
        m = ~np.isnan(ev)
        assert np.allclose(av[m], ev[m], rtol=rtol, atol=atol), (
            f"column {c}: max diff {np.max(np.abs(av[m] - ev[m])) if m.any() else 0}"
        )
