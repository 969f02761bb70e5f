"""Preparation and statistics operators on small panels built by the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthcast.operators import panel, splits
from monthcast.plans import prepare
from monthcast.sources import tables
from monthcast.sources.tables import PRICE_SCHEMA

KEY = ("Testland", "TST-000000001", "Gasoline (unit/Litre)", "USD")


def months(n, start=dt.date(2015, 1, 1)):
    out, y, m = [], start.year, start.month
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def series_frame(spark, values, key=KEY, start=dt.date(2015, 1, 1), value="y"):
    rows = [(*key, d, None if v is None else float(v)) for d, v in zip(months(len(values), start), values)]
    return spark.createDataFrame(rows, f"country string, market string, product string, unit string, ds date, {value} double")


def ordered(df, col):
    return [r[col] for r in df.orderBy("ds").collect()]


def ts(y, m, d=1, h=0):
    return dt.datetime(y, m, d, h, tzinfo=dt.timezone.utc)


def test_panel_averages_month_starts_and_fills_gaps(spark):
    # Made-up readings: two on 1 Jan, a mid-month one, a month-start one in April, a null in May.
    pub = ts(2016, 1, 1)
    rows = [
        (" Testland\t", "TST-1", "  Gasoline (unit/Litre)\n", "USD", ts(2015, 1, 1), 1.0, pub, "s", None),
        ("Testland", "TST-1", "Gasoline (unit/Litre)", "USD", ts(2015, 1, 1), 3.0, pub, "s", None),
        ("Testland", "TST-1", "Gasoline (unit/Litre)", "USD", ts(2015, 2, 15), 7.0, pub, "s", None),
        ("Testland", "TST-1", "Gasoline (unit/Litre)", "USD", ts(2015, 4, 1), 4.0, pub, "s", None),
        ("Testland", "TST-1", "Gasoline (unit/Litre)", "USD", ts(2015, 5, 1), None, pub, "s", None),
        ("Testland", "TST-2", "Gasoline (unit/Litre)", "USD", ts(2015, 5, 1), float("nan"), pub, "s", None),
    ]
    prices = spark.createDataFrame(rows, PRICE_SCHEMA)
    got = panel.build_price_panel(prices).orderBy("ds").collect()
    assert [(r["market"], r["ds"], r["y"]) for r in got] == [
        ("TST-1", dt.date(2015, 1, 1), 2.0),
        ("TST-1", dt.date(2015, 2, 1), None),
        ("TST-1", dt.date(2015, 3, 1), None),
        ("TST-1", dt.date(2015, 4, 1), 4.0),
    ]
    assert {r["country"] for r in got} == {"Testland"}


def test_more_tasks_share_the_series_of_a_larger_table(spark, tmp_path, monkeypatch):
    rows = [("Testland", f"TST-{i}", *KEY[2:], ts(2015, m), float(i + m), ts(2016, 1), "s", None) for i in range(200) for m in (1, 3)]
    spark.createDataFrame(rows, PRICE_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/fuel_prices.parquet")
    usual = prepare.acf(spark, str(tmp_path))
    monkeypatch.setattr(tables, "TASK_BYTES", 400)
    n = tables.tasks_for(spark, str(tmp_path), "fuel_prices")
    shared = prepare.acf(spark, str(tmp_path))
    assert n > spark.sparkContext.defaultParallelism and shared.rdd.getNumPartitions() == n
    assert sorted(shared.collect()) == sorted(usual.collect())


def test_interpolation_by_position(spark):
    df = series_frame(spark, [None, 1, None, None, 4, None])
    out = panel.interpolate_gaps(df)
    assert ordered(out, "y") == [None, 1.0, 2.0, 3.0, 4.0, 4.0]
    assert ordered(out, "filled") == [True, False, True, True, False, True]


@pytest.mark.parametrize("n,f,k", [(117, 0.9, 105), (117, 0.7, 81), (90, 0.7, 62)])
def test_split_fraction_uses_binary_doubles(spark, n, f, k):
    out = splits.split_fraction(series_frame(spark, range(1, n + 1)), f)
    assert out.where(F.col("split") == "train").count() == k


def test_split_dates_keep_cut_dates_in_both_splits(spark):
    out = splits.split_dates(series_frame(spark, range(1, 118)), dt.date(2022, 2, 1), dt.date(2023, 10, 1))
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 86, "validation": 21, "test": 12}


def test_minmax_scale_and_round_trip(spark):
    a = series_frame(spark, [2, 4, 6])
    b = series_frame(spark, [3, 3], key=("Testland", "TST-2", "Gasoline (unit/Litre)", "USD"))
    scaled = splits.minmax_scale(a.unionByName(b))
    xs = {(r["market"], r["ds"]): r["x"] for r in scaled.collect()}
    assert sorted(v for (m, _), v in xs.items() if m == KEY[1]) == [0.0, 0.5, 1.0]
    assert [v for (m, _), v in xs.items() if m == "TST-2"] == [0.0, 0.0]
    back = splits.minmax_inverse(scaled, splits.scaler_table(scaled))
    assert sorted(r["y"] for r in back.collect()) == [2.0, 3.0, 3.0, 4.0, 6.0]


def test_lag_windows_drop_the_last_sample(spark):
    df = series_frame(spark, range(10)).withColumnRenamed("y", "x").withColumn("split", F.lit("train"))
    rows = splits.lag_windows(df, 7).orderBy("label_ds").collect()
    assert [r["label"] for r in rows] == [7.0, 8.0]
    assert rows[0]["features"] == [0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0]


def test_backtest_fold_sizes(spark):
    for n, n0, steps, sizes in [(106, 105, 12, [1]), (117, 106, 12, [11]), (117, 86, 12, [12, 12, 7])]:
        out = splits.backtest_folds(series_frame(spark, range(n)), n0, steps)
        assert [r["n_test"] for r in out.orderBy("fold").collect()] == sizes


def test_seasonal_difference_and_difference(spark):
    df = series_frame(spark, [float(v) for v in range(30)])
    z = panel.seasonal_difference(df, 12, 1)
    assert z.count() == 18 and {r["z"] for r in z.collect()} == {12.0}
    d = panel.difference(df)
    assert d.count() == 29 and {r["dy"] for r in d.collect()} == {1.0}


def test_log_transform_drops_non_positive_series(spark):
    ok = series_frame(spark, [1.0, np.e])
    bad = series_frame(spark, [1.0, -1.0], key=("Testland", "TST-9", "Gasoline (unit/Litre)", "USD"))
    out = panel.log_transform(ok.unionByName(bad).withColumn("filled", F.lit(False)))
    assert sorted(r["y"] for r in out.collect()) == pytest.approx([0.0, 1.0])


def test_orders_come_from_one_correlogram(spark, small):
    orders = prepare.suggest_orders(spark, small)
    assert orders.inputFiles() and all("correlograms-" in name for name in orders.inputFiles())
