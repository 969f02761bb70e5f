"""Laws of the jobs that help buyers plan ahead, on prices made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthcast.functions import sarima as S
from monthcast.operators import hedges, national, pooled
from tests.test_projections import KEY, LOGS, month, panel, walk


def test_joint_prediction_of_a_random_walk():
    mean, covariance = S.predict_jointly(walk(40), S.Spec(0, 1, 0, 0, 0, 0, 12), np.array([0.04]), 5)
    steps = np.arange(1, 6)
    assert np.allclose(mean, walk(40)[-1]) and np.allclose(covariance, 0.04 * np.minimum.outer(steps, steps))


def markets(spark, series: dict):
    """Log prices of several markets of one country; each starts at a month of its own."""
    rows = [("A", name, *KEY[2:], month(start + i), float(v)) for name, (start, y) in series.items() for i, v in enumerate(y)]
    return spark.createDataFrame(rows, LOGS)


def test_markets_that_join_or_leave_move_no_index(spark):
    y = walk(60)
    alone = {r["ds"]: r for r in national.matched_index(markets(spark, {"m": (0, y)})).collect()}
    joined = {r["ds"]: r for r in national.matched_index(markets(spark, {"m": (0, y), "dear": (20, y[20:40] + 3)})).collect()}
    assert len(joined) == 60 and all(joined[ds]["y"] == pytest.approx(alone[ds]["y"]) for ds in alone)
    assert joined[month(0)]["n_matched"] == 0 and joined[month(20)]["n_matched"] == 1 and joined[month(21)]["n_matched"] == 2
    broken = national.matched_index(markets(spark, {"old": (0, y[:10]), "new": (10, y[:5])})).orderBy("ds").collect()
    assert [r["ds"] for r in broken] == [month(i) for i in range(10, 15)]


def test_groups_without_a_fit_keep_their_months(spark):
    logs = markets(spark, {"m": (0, walk(60))}).union(panel(spark, {"B": walk(3)}))
    rows = national.national_price_projection(logs).toPandas()
    assert rows[rows["ds"].isna()].set_index("country")["status"].to_dict() == {"A": "ok", "B": "too_short"}
    assert rows[rows["ds"].notna()].groupby(["country", "projected"]).size().to_dict() == {("A", False): 60, ("A", True): 12, ("B", False): 3}


def test_the_closest_symbol_hedges(spark):
    draw = np.random.default_rng(3)
    quotes = {name: draw.normal(size=60) for name in ("a", "b", "c")}
    dy = 0.5 * quotes["b"] + 0.01 * draw.normal(size=60)
    returns = panel(spark, {"A": dy, "B": dy[:30], "C": np.zeros(60)}).withColumnRenamed("y", "dy")
    ret = spark.createDataFrame([(s, month(i), float(v)) for s, x in quotes.items() for i, v in enumerate(x)], "symbol string, ds date, ret double")
    found = {r["country"]: r for r in hedges.choose_hedges(returns, ret).collect()}
    assert found["A"]["symbol"] == "b" and found["A"]["ratio"] == pytest.approx(0.5, abs=0.01) and found["A"]["reduction"] > 0.99
    assert (found["A"]["n_shared"], found["A"]["n_test"]) == (48, 12)
    assert all(found[c]["symbol"] is None and found[c]["n_shared"] == 0 for c in "BC")
    blocks = {r["country"]: r for r in hedges.choose_hedges(returns, ret, most=50).collect()}
    assert blocks == found


def pooled_prices(prices):
    rows = pooled.split_test_months(pooled.with_history(prices), prices)
    return pooled.score(rows.where("test"), pooled.train(rows.where("not test"))).orderBy(*KEY_NAMES, "ds").toPandas()


KEY_NAMES = ["country", "market", "product", "unit"]


def test_one_model_learns_yearly_patterns(spark):
    draw = np.random.default_rng(5)
    prices = panel(spark, {c: np.exp(np.tile(draw.normal(scale=0.1, size=12), 5)) for c in "ABCDEFGH"})
    found = pooled_prices(prices)
    error = lambda column: np.abs(np.log(found[column] / found["actual"])).mean()
    assert len(found) == 96 and error("predicted") <= 0.5 * error("last_price")


def test_pooled_predictions_use_earlier_months_only(spark):
    y = {c: np.exp(walk(40, i)) for i, c in enumerate("ABC")}
    y["D"] = y["A"][:1]
    found = pooled_prices(panel(spark, y))
    changed = F.when((F.col("country") == "A") & (F.col("ds") >= month(35)), 9.0).when(F.col("country") == "B", F.col("y") * 50).otherwise(F.col("y"))
    other = pooled_prices(panel(spark, y).withColumn("y", changed))
    earlier = (found["country"] != "A") | (found["ds"] <= month(35))
    factor = np.where(found["country"] == "B", 50, 1)
    assert len(found) == 36 and np.allclose((found["predicted"] * factor)[earlier], other["predicted"][earlier])
    gap = pooled_prices(panel(spark, {"A": [1.0, 2.0, -1.0, 4.0]}))
    assert gap["last_price"].tolist() == [1.0, 2.0] and gap["n_known"].tolist() == [1, 2] and gap["predicted"].tolist() == [1.0, 2.0]
