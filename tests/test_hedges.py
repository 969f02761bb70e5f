"""Hedges equal a direct search through all pairs, and no pair becomes a row; returns are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from monthcast.operators import hedges
from tests.test_projections import month, panel


def best_pair(y: np.ndarray, quotes: dict):
    """Rounded fit, symbol and shared months of the closest symbol, one pair after the other."""
    found = []
    for name, x in quotes.items():
        shared = ~np.isnan(x[: len(y) - 12])
        a, b = y[:-12][shared], x[: len(y) - 12][shared]
        if len(a) >= 24 and shared[-1] and np.ptp(a) > 0 and np.ptp(b) > 0:
            found.append((-round(np.corrcoef(a, b)[0, 1] ** 2, 9), name, len(a)))
    return min(found, default=(None, None, 0))


def test_hedges_equal_a_search_through_all_pairs(spark):
    draw = np.random.default_rng(8)
    quotes = {f"s{i:02}": np.where(draw.random(70) < 0.2, np.nan, draw.normal(size=70)) for i in range(30)}
    quotes["copy"] = quotes["s07"]
    quotes["late"] = np.r_[np.full(30, np.nan), 5 + 1e-6 * draw.normal(size=40)]
    quotes["jump"] = np.r_[np.full(40, 0.25), draw.normal(size=30)]  # moves only after some series have ended
    series = {c: draw.normal(size=n) for c, n in zip("ABCDEFGH", (70, 66, 60, 52, 50, 40, 36, 30))}
    series["A"] = series["A"] + np.nan_to_num(quotes["s07"])
    returns = panel(spark, series).withColumnRenamed("y", "dy")
    rows = [(s, month(i), float(v)) for s, x in quotes.items() for i, v in enumerate(x) if not np.isnan(v)]
    found = hedges.choose_hedges(returns, spark.createDataFrame(rows, "symbol string, ds date, ret double"), most=600)
    for row in found.collect():
        order, symbol, shared = best_pair(series[row["country"]], quotes)
        assert (row["symbol"], row["n_shared"]) == (symbol, shared)
        assert row["fit"] == (None if order is None else pytest.approx(-order, abs=2e-9))
    assert "LeftOuter" not in found._jdf.queryExecution().toString()  # months of all pairs are never joined
