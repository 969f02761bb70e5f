"""Laws of the projection and volatility jobs, on prices made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthcast.functions import sarima as S
from monthcast.operators import sarima_models
from monthcast.operators.sarima_models import compare_models, compared_predictions

KEY = ("A", "m", "p", "USD")
LOGS = "country string, market string, product string, unit string, ds date, y double"
START = dt.date(2015, 1, 1)


def month(i: int) -> dt.date:
    return dt.date(2015 + i // 12, i % 12 + 1, 1)


def walk(n: int, seed: int = 0) -> np.ndarray:
    return 1 + np.cumsum(np.random.default_rng(seed).normal(scale=0.03, size=n))


def panel(spark, series: dict) -> object:
    return spark.createDataFrame([(c, *KEY[1:], month(i), float(v)) for c, y in series.items() for i, v in enumerate(y)], LOGS)


def indicator_table(spark, values: dict) -> object:
    rows = [(name, month(i), float(v)) for name, x in values.items() for i, v in enumerate(x) if v is not None]
    return spark.createDataFrame(rows, "indicator string, ds date, value double")


def test_compared_models_keep_short_series(spark):
    row = {"spec_id": None, "p": 0, "d": 1, "q": 1, "sp": 0, "sd": 1, "sq": 0, "s": 12, "trend": None}
    models = {"m0": {**row, "spec_id": 7}, "m1": {**row, "p": 1}}
    logs = panel(spark, {"A": walk(60), "B": walk(11), "C": walk(14)})
    scores, side = compare_models(compared_predictions(logs, models), models)
    rows = {(r["country"], r["model"]): r for r in scores.collect()}
    assert len(rows) == 6 and rows["A", "m0"]["n_scored"] == 11 and sum(r["best"] for r in rows.values()) == 1
    assert all(rows[c, m]["mae"] is None and rows[c, m]["n_scored"] == 0 for c in "BC" for m in models)
    assert rows["A", "m0"]["spec_id"] == 7 and side.where("country = 'A'").count() == 11


def test_many_series_are_continued_as_their_covariances_imply():
    spec, h = S.Spec(1, 0, 1, 0, 0, 1, 12, True), 5
    params = np.array([[0.2, 0.6, 0.3, -0.4, 0.5], [0.1, -0.5, 0.2, 0.3, 2.0], [0.0, 0.9, -0.2, 0.1, 1.0]])
    series = [walk(30), walk(40), walk(30, 2)]
    means, covariances = S.predict_all(series, spec, params, h)
    for y, row, mean, covariance in zip(series, params, means, covariances):
        a, b, level = S.expand(spec, row[None, :-1])
        lags = np.abs(np.subtract.outer(np.arange(len(y) + h), np.arange(len(y) + h)))
        every = row[-1] * S.arma_acov(a, b, len(y) + h)[0][lags]
        n = len(y)
        weights = np.linalg.solve(every[:n, :n], every[:n, n:]).T
        assert np.allclose(mean, level + weights @ (y - level)) and np.allclose(covariance, every[n:, n:] - weights @ every[:n, n:])


def test_regressions_of_many_series_equal_each_alone(spark):
    y = {"A": walk(60), "B": walk(60, 4), "C": walk(50, 5), "D": walk(10), "E": walk(60, 6)}
    draw = np.random.default_rng(7).normal(size=60)
    x = F.element_at(F.array(*map(F.lit, draw.tolist())), F.months_between("ds", F.lit(month(0))).cast("int") + 1)
    joined = panel(spark, y).withColumn("x", F.when((F.col("country") != "E") | (F.col("ds") != month(30)), x))
    row = {"spec_id": 1, "p": 1, "d": 1, "q": 0, "sp": 0, "sd": 0, "sq": 0, "s": 12, "trend": None}
    found = {r["country"]: r for r in sarima_models.exogenous_regression(joined.withColumn("more", F.col("x") ** 2), row, ["x", "more"]).where("regressor = 'x'").collect()}
    assert {c: r["status"] for c, r in found.items()} == {"A": "ok", "B": "ok", "C": "ok", "D": "ok", "E": "gaps"}
    spec = sarima_models.to_spec(row)
    for c in "ABC":
        X = np.column_stack([draw, draw**2])[: len(y[c])]
        alone = S.fit(y[c], spec, X=X)
        assert found[c]["beta"] == pytest.approx(alone.params[1], rel=1e-6)
        assert found[c]["std_err"] == pytest.approx(S.opg_std_errors(y[c], spec, alone.params, X)[1], rel=1e-3)
