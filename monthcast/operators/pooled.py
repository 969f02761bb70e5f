"""One model of next month's price, trained on all series together."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast import SERIES_KEYS

K = SERIES_KEYS
#: Months back whose log return the model sees: the latest three, and the predicted month one and two years ago.
LAGS = (1, 2, 3, 12, 24)
NAMES = [f"return_{lag}" for lag in LAGS]


def with_history(panel: DataFrame) -> DataFrame:
    """Months with a price and an earlier one, with what was known before each.

    A month without a price repeats the last known one, so nothing later is used.  All
    inputs are log returns, which a constant factor on the prices of a series leaves as they
    are; a return that lies before the start of a series counts as 0.
    """
    months = Window.partitionBy(*K).orderBy("ds")
    before = months.rowsBetween(Window.unboundedPreceding, -1)
    known = F.when((F.col("y") > 0) & ~F.isnan("y"), F.col("y"))
    carried = panel.select(*K, "ds", known.alias("y")).select(
        "*", F.last("y", ignorenulls=True).over(before).alias("last_price"), F.count("y").over(before).cast("int").alias("n_known")
    )
    # last_price of a month is the price carried to the month before it
    change = F.ln("last_price") - F.lag(F.ln("last_price")).over(months)
    moved = carried.select("*", change.alias("_change"))
    inputs = [F.coalesce(F.lag("_change", lag - 1).over(months) if lag > 1 else F.col("_change"), F.lit(0.0)).alias(n) for lag, n in zip(LAGS, NAMES)]
    return moved.select(*K, "ds", "y", "last_price", "n_known", *inputs).where("y is not null and n_known > 0")


def split_test_months(history: DataFrame, panel: DataFrame, months: int = 12) -> DataFrame:
    """``history`` with ``test``: whether the month is one of the last before and with the latest known month."""
    last = panel.where((F.col("y") > 0) & ~F.isnan("y")).agg(F.max("ds").alias("_last"))  # one row
    return history.crossJoin(F.broadcast(last)).withColumn("test", F.col("ds") > F.add_months("_last", -months)).drop("_last")


def train(history: DataFrame) -> DataFrame:
    """``name, weight``: a linear regression of the next log return; all weights are 0 without any rows."""
    rows = history.select(F.ln(F.col("y") / F.col("last_price")).alias("label"), *NAMES)
    weights = [0.0] * len(NAMES)
    if not rows.isEmpty():
        table = VectorAssembler(inputCols=NAMES, outputCol="features").transform(rows)
        model = LinearRegression(solver="normal", regParam=1e-6, standardization=False, fitIntercept=False).fit(table)
        weights = model.coefficients.toArray().tolist()
    return history.sparkSession.createDataFrame(list(zip(NAMES, weights)), "name string, weight double")


def score(history: DataFrame, model: DataFrame) -> DataFrame:
    """Prices predicted by a trained model, each from the months before it."""
    weights = {row["name"]: row["weight"] for row in model.collect()}  # a row for each input
    change = sum((F.lit(weights[name]) * F.col(name) for name in NAMES), F.lit(0.0))
    return history.select(*K, "ds", F.col("y").alias("actual"), (F.col("last_price") * F.exp(change)).alias("predicted"), "last_price", "n_known")
