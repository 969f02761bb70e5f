"""Preparation and reporting jobs over the stored tables.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; parameters default to the project's usual choices and can be
overridden by keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from monthcast.operators import exogenous, panel, splits, stats, summaries
from monthcast.sources import prices as price_source
from monthcast.sources import quotes as quote_source
from monthcast.sources import tables
from monthcast.session import shared_dir

DEFAULT_COUNTRY = "Varesia"
DEFAULT_UNIT = "USD"
DEFAULT_SYMBOL = "BRN00001.F"
END_TRAIN = dt.date(2022, 2, 1)
END_VAL = dt.date(2023, 10, 1)


def price_panel(spark: SparkSession, root: str) -> DataFrame:
    """P: the gap-free monthly panel built from the raw workbook rows."""
    return panel.build_price_panel(tables.read_prices(spark, root), tables.tasks_for(spark, root, "fuel_prices"))


def filled_panel(spark: SparkSession, root: str) -> DataFrame:
    """F: the monthly panel with gaps linearly interpolated."""
    return panel.interpolate_gaps(price_panel(spark, root))


def log_panel(spark: SparkSession, root: str) -> DataFrame:
    """L: log prices of the positive filled series."""
    return panel.log_transform(filled_panel(spark, root))


def return_panel(spark: SparkSession, root: str) -> DataFrame:
    """Month-on-month log returns."""
    return panel.difference(log_panel(spark, root))


def ingest_price_workbooks(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw rows, write the quarantine and the clean table, return the clean table."""
    validated = price_source.validate_prices(tables.read_prices(spark, root))
    out_dir = out_dir or shared_dir(spark, "ingest")
    clean_path, _ = price_source.write_ingest(validated, out_dir)
    return spark.read.parquet(clean_path)


def build_price_panel(spark: SparkSession, root: str) -> DataFrame:
    return price_panel(spark, root)


def interpolate_gaps(spark: SparkSession, root: str) -> DataFrame:
    return filled_panel(spark, root)


def filter_series(spark: SparkSession, root: str, country: str = DEFAULT_COUNTRY, unit: str = DEFAULT_UNIT) -> DataFrame:
    return panel.filter_series(price_panel(spark, root), country, unit)


def missing_rows(spark: SparkSession, root: str) -> DataFrame:
    return panel.missing_rows(price_panel(spark, root))


def slice_dates(spark: SparkSession, root: str, start=dt.date(2017, 1, 1), end=dt.date(2023, 6, 1)) -> DataFrame:
    return panel.slice_dates(price_panel(spark, root), start, end)


def convert_units(spark: SparkSession, root: str) -> DataFrame:
    return panel.convert_units(price_panel(spark, root))


def log_transform(spark: SparkSession, root: str) -> DataFrame:
    return log_panel(spark, root)


def difference(spark: SparkSession, root: str) -> DataFrame:
    return return_panel(spark, root)


def seasonal_difference(spark: SparkSession, root: str, s: int = 12, D: int = 1) -> DataFrame:
    return panel.seasonal_difference(log_panel(spark, root), s, D)


def box_cox(spark: SparkSession, root: str, lam: float = 0.5) -> DataFrame:
    return panel.box_cox(filled_panel(spark, root), lam)


def year_over_year_change(spark: SparkSession, root: str) -> DataFrame:
    return panel.year_over_year_change(filled_panel(spark, root))


def calendar_months(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Month calendar; absent bounds come from the earliest and latest price time."""
    bounds = panel.price_time_bounds(tables.read_prices(spark, root))
    from pyspark.sql import functions as F

    if start is not None:
        bounds = bounds.withColumn("start", F.lit(start).cast("timestamp"))
    if end is not None:
        bounds = bounds.withColumn("end", F.lit(end).cast("timestamp"))
    return panel.calendar_months(bounds)


def split_fraction(spark: SparkSession, root: str, f: float = 0.9) -> DataFrame:
    return splits.split_fraction(log_panel(spark, root), f)


def split_dates(spark: SparkSession, root: str, end_train=END_TRAIN, end_val=END_VAL) -> DataFrame:
    return splits.split_dates(log_panel(spark, root), end_train, end_val)


def split_extent(spark: SparkSession, root: str, end_train=END_TRAIN, end_val=END_VAL) -> DataFrame:
    return splits.split_extent(split_dates(spark, root, end_train, end_val))


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    return splits.minmax_scale(filled_panel(spark, root).drop("filled"))


def minmax_inverse(spark: SparkSession, root: str) -> DataFrame:
    scaled = minmax_scale(spark, root)
    return splits.minmax_inverse(scaled, splits.scaler_table(scaled))


def scaled_windows(spark: SparkSession, root: str, L: int = 7, f: float = 0.7) -> DataFrame:
    """Lag windows of the scaled series, split 70/30 per series."""
    scaled = splits.split_fraction(minmax_scale(spark, root), f)
    return splits.lag_windows(scaled, L)


def lag_windows(spark: SparkSession, root: str) -> DataFrame:
    return scaled_windows(spark, root)


def backtest_folds(spark: SparkSession, root: str, n0: int = 86, steps: int = 12, fixed_train: bool = False) -> DataFrame:
    return splits.backtest_folds(log_panel(spark, root), n0, steps, fixed_train)


def decompose(spark: SparkSession, root: str) -> DataFrame:
    return stats.decompose(filled_panel(spark, root))


def decompose_returns(spark: SparkSession, root: str) -> DataFrame:
    """Trend, seasonal effect and residual of each series' monthly log returns."""
    return stats.decompose(return_panel(spark, root), value="dy")


def trend(spark: SparkSession, root: str) -> DataFrame:
    return stats.trend(filled_panel(spark, root))


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    return stats.seasonal_profile(filled_panel(spark, root))


def _correlogram_input(spark, root, on):
    if on == "diff":
        return return_panel(spark, root), "dy"
    return filled_panel(spark, root), "y"


def acf(spark: SparkSession, root: str, on: str = "level", max_lag: int = 50) -> DataFrame:
    df, value = _correlogram_input(spark, root, on)
    return stats.acf(df, max_lag, value=value)


def pacf(spark: SparkSession, root: str, on: str = "level", max_lag: int = 50) -> DataFrame:
    df, value = _correlogram_input(spark, root, on)
    return stats.pacf(df, max_lag, value=value)


def suggest_orders(spark: SparkSession, root: str, max_lag: int = 50) -> DataFrame:
    df, value = _correlogram_input(spark, root, "diff")
    path = shared_dir(spark, "correlograms")  # read for the autocorrelations and again for the partial ones
    stats.acf_with_length(df, max_lag, value=value).write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    return stats.suggest_orders(stored, stats.pacf_from_acf(stored, max_lag))


def adf_test(spark: SparkSession, root: str) -> DataFrame:
    from monthcast.operators.stationarity import adf_test as run

    return run(log_panel(spark, root))


def kpss_test(spark: SparkSession, root: str) -> DataFrame:
    from monthcast.operators.stationarity import kpss_test as run

    return run(log_panel(spark, root))


def stationarity_report(spark: SparkSession, root: str) -> DataFrame:
    from monthcast.operators.stationarity import stationarity_report as run

    return run(log_panel(spark, root))


def series_health_report(spark: SparkSession, root: str) -> DataFrame:
    return summaries.series_health_report(tables.read_prices(spark, root))


def revision_audit(spark: SparkSession, root: str) -> DataFrame:
    return summaries.revision_audit(tables.read_prices(spark, root))


def reconcile_markets(spark: SparkSession, root: str) -> DataFrame:
    """Price rows per market checked against the market register, and listed markets without prices."""
    return summaries.reconcile_markets(tables.read_prices(spark, root), tables.read_markets(spark, root))


def country_price_index(spark: SparkSession, root: str) -> DataFrame:
    return summaries.country_price_index(price_panel(spark, root))


def regional_price_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.regional_price_summary(price_panel(spark, root), tables.read_markets(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return summaries.approx_price_quantiles(price_panel(spark, root))


def approx_distinct_markets(spark: SparkSession, root: str) -> DataFrame:
    return summaries.approx_distinct_markets(tables.read_prices(spark, root))


def export_wide_prices(
    spark: SparkSession, root: str, country: str = DEFAULT_COUNTRY, unit: str = DEFAULT_UNIT, out_dir: str | None = None
) -> DataFrame:
    """Write the wide table of one country and currency and return it as written."""
    wide = summaries.export_wide_prices(tables.read_prices(spark, root), country, unit)
    path = out_dir or shared_dir(spark, "wide_prices")
    wide.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def scan_quotes(spark: SparkSession, root: str, symbols=None, start=None, end=None) -> DataFrame:
    return quote_source.scan_quotes(tables.read_quotes(spark, root), symbols, start, end)


def monthly_close(spark: SparkSession, root: str, symbols=None, start=None, end=None) -> DataFrame:
    return quote_source.monthly_close(scan_quotes(spark, root, symbols, start, end))


def fill_quote_months(spark: SparkSession, root: str, symbols=None, start=None, end=None) -> DataFrame:
    return quote_source.fill_quote_months(monthly_close(spark, root, symbols, start, end))


def quote_health_report(spark: SparkSession, root: str) -> DataFrame:
    return summaries.quote_health_report(tables.read_quotes(spark, root))


def join_exogenous(spark: SparkSession, root: str, names=exogenous.DEFAULT_INDICATORS) -> DataFrame:
    return exogenous.join_exogenous(filled_panel(spark, root), tables.read_indicators(spark, root), names)


def price_spreads(spark: SparkSession, root: str) -> DataFrame:
    return exogenous.price_spreads(panel.convert_units(price_panel(spark, root)))


def shock_impact(spark: SparkSession, root: str) -> DataFrame:
    return exogenous.shock_impact(return_panel(spark, root), tables.read_shocks(spark, root))


def lead_lag_correlation(spark: SparkSession, root: str, symbol: str = DEFAULT_SYMBOL, max_lag: int = 6) -> DataFrame:
    closes = fill_quote_months(spark, root, symbols=[symbol])
    return exogenous.lead_lag_correlation(return_panel(spark, root), exogenous.monthly_log_returns(closes), max_lag)
