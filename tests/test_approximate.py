"""Approximate quantiles and distinct counts stay within their stated error bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from monthcast.plans import expected_sql as sql
from monthcast.plans import prepare
from tests.compare import duckdb_frame


def test_quantiles_are_within_rank_tolerance(spark, data_root):
    root = f"{data_root}/sf0.01"
    approx = prepare.approx_price_quantiles(spark, root).toPandas()
    panel = duckdb_frame(root, sql.PRICE_PANEL_SQL)
    panel = panel[panel["y"].notna()].assign(ds=lambda d: pd.to_datetime(d["ds"]))
    approx["ds"] = pd.to_datetime(approx["ds"])
    groups = {k: np.sort(g["y"].to_numpy()) for k, g in panel.groupby(["country", "product", "unit", "ds"])}
    assert len(groups) == len(approx)
    for row in approx.itertuples():
        values = groups[(row.country, row.product, row.unit, row.ds)]
        n = len(values)
        assert row.n == n
        assert row.p10 <= row.p50 <= row.p90
        for q, got in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            # The two engines sum each month's mean in a different order, so match to rounding.
            ranks = np.nonzero(np.isclose(values, got, rtol=1e-9, atol=0.0))[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= math.floor(0.01 * n)


def test_distinct_markets_within_tolerance(spark, data_root):
    root = f"{data_root}/sf0.01"
    approx = prepare.approx_distinct_markets(spark, root).toPandas()
    exact = duckdb_frame(root, """
        SELECT trim(country) AS country, CAST(year(timezone('UTC', time)) AS INTEGER) AS year,
               count(DISTINCT market) AS c
        FROM fuel_prices WHERE time IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) GROUP BY ALL""")
    merged = approx.merge(exact, on=["country", "year"], how="outer")
    assert merged["markets"].notna().all() and merged["c"].notna().all()
    assert (np.abs(merged["markets"] - merged["c"]) <= 0.1 * merged["c"] + 1).all()
