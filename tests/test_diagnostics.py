"""Residuals of fitted models and their density, on made-up series."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from monthcast import SERIES_KEYS as K
from monthcast.functions import sarima as S
from monthcast.operators import diagnostics, sarima_models as M

KEY_TYPES = "country string, market string, product string, unit string"
SPEC_ROW = {"spec_id": 1, "p": 1, "d": 1, "q": 0, "sp": 0, "sd": 1, "sq": 1, "s": 12, "trend": None}


def _rows(values: dict) -> list:
    return [("A", name, "x", "USD", month.date(), float(v)) for name, y in values.items() for month, v in zip(pd.date_range("2015-01-01", periods=len(y), freq="MS"), y)]


def test_residuals_of_each_series_come_from_its_own_model(spark):
    draw = np.random.default_rng(1)
    series = {"m1": draw.normal(size=50).cumsum(), "m2": draw.normal(size=40).cumsum(), "none": draw.normal(size=40)}
    params = {"m1": [0.3, -0.5, 0.8], "m2": [-0.2, 0.4, 1.5]}
    logs = spark.createDataFrame(_rows(series), f"{KEY_TYPES}, ds date, y double")
    models = spark.createDataFrame(
        [("A", name, "x", "USD", params.get(name), "ok" if name in params else "failed") for name in series], f"{KEY_TYPES}, params array<double>, status string"
    )
    found = M.standardized_residuals(logs, models, SPEC_ROW)
    batches = next(line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "MapInPandas" in line)
    assert "params" not in batches  # a month carries plain numbers, not an array
    rows = found.toPandas().sort_values("ds")
    assert set(rows["market"]) == set(params)
    for name, part in rows.groupby("market"):
        known, = S.standardized_residuals([series[name]], M.to_spec(SPEC_ROW), np.array([params[name]]))
        assert np.allclose(part["resid"].to_numpy(), known)


def test_density_reads_each_residual_once(spark):
    values = {"m1": np.random.default_rng(2).normal(size=60), "flat": np.ones(5)}
    found = diagnostics.residual_density(spark.createDataFrame(_rows(values), f"{KEY_TYPES}, ds date, resid double"), bins=6)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")  # bins become rows after the sums, not before
    rows = found.orderBy(*K, "bin").toPandas()
    r, part = values["m1"], rows[rows["market"] == "m1"]
    counts, edges = np.histogram(r, 6)
    centres, width = (edges[1:] + edges[:-1]) / 2, 1.06 * r.std(ddof=1) * len(r) ** -0.2
    assert part["count"].tolist() == counts.tolist() and np.allclose(part["lo"], edges[:-1]) and np.allclose(part["hi"], edges[1:])
    assert np.allclose(part["density"], counts / 60 / np.diff(edges))
    assert np.allclose(part["kde"], np.exp(-0.5 * ((centres[:, None] - r) / width) ** 2).sum(axis=1) / (60 * width * np.sqrt(2 * np.pi)))
    flat, = rows[rows["market"] == "flat"].to_dict("records")
    assert (flat["bin"], flat["count"], flat["lo"]) == (1, 5, 1.0) and pd.isna(flat["density"]) and flat["normal"] == pytest.approx(0.2419707)
