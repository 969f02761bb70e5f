"""Data-quality reports and cross-sectional price summaries.

These are grouped aggregates.  Distinct counts are computed by Spark's
two-level distinct aggregation, which partially aggregates on the map side,
so a sheet or series holding a large share of all rows does not gather its raw
rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast import SERIES_KEYS
from monthcast.operators.panel import counting_readings, has_value, is_month_start, trim_names, trimmed

K = SERIES_KEYS


def _months_between(lo, hi):
    return (F.year(hi) - F.year(lo)) * 12 + F.month(hi) - F.month(lo)


def series_health_report(prices: DataFrame) -> DataFrame:
    """Extent, missing months, completeness and raw-row defects per price series."""
    rows = trim_names(prices.select(*K, "time", "value"))
    observed = is_month_start(F.col("time")) & has_value(F.col("value"))
    obs_ds = F.when(observed, F.to_date("time"))
    agg = rows.groupBy(*K).agg(
        F.min(obs_ds).alias("first_ds"),
        F.max(obs_ds).alias("last_ds"),
        F.count_distinct(obs_ds).alias("n_obs"),
        F.sum(F.when(F.col("time").isNotNull() & ~is_month_start(F.col("time")), 1).otherwise(0)).alias("n_offgrid"),
        F.sum(F.when(~has_value(F.col("value")), 1).otherwise(0)).alias("n_bad_value"),
        F.sum(F.when(F.col("value") <= 0, 1).otherwise(0)).alias("n_nonpositive"),
    )
    n_expected = F.when(F.col("first_ds").isNull(), F.lit(0)).otherwise(
        _months_between(F.col("first_ds"), F.col("last_ds")) + 1
    ).cast("bigint")
    staged = agg.withColumn("n_expected", n_expected).withColumn(
        "n_missing", F.col("n_expected") - F.col("n_obs")
    )
    return staged.select(
        *K,
        "first_ds",
        "last_ds",
        F.col("n_obs").cast("bigint").alias("n_obs"),
        "n_expected",
        F.col("n_missing").cast("bigint").alias("n_missing"),
        F.when(F.col("n_expected") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("n_missing") / F.col("n_expected"))
        .alias("missing_share"),
        ((F.col("n_missing") == 0) & (F.col("n_obs") > 0)).alias("complete"),
        F.col("n_offgrid").cast("bigint").alias("n_offgrid"),
        F.col("n_bad_value").cast("bigint").alias("n_bad_value"),
        F.col("n_nonpositive").cast("bigint").alias("n_nonpositive"),
    )


def revision_audit(prices: DataFrame) -> DataFrame:
    """Per source workbook: repeated rows, revised readings, late and unusable rows."""
    all_cols = F.struct(*[F.col(c) for c in prices.columns])
    base = prices.groupBy("sheet").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(all_cols).alias("_distinct"),
        F.sum(
            F.when(
                F.col("time").isNotNull() & (F.col("published_at") > F.col("time") + F.expr("INTERVAL 90 DAYS")), 1
            ).otherwise(0)
        ).alias("n_late"),
        F.sum(F.when(F.col("time").isNull() | ~has_value(F.col("value")), 1).otherwise(0)).alias("n_unusable"),
    )
    versions = (
        trim_names(prices.select("sheet", *K, "time", "published_at"))
        .where(F.col("time").isNotNull())
        .groupBy("sheet", *K, "time")
        .agg(F.count_distinct("published_at").alias("_v"))
        .groupBy("sheet")
        .agg(F.sum(F.when(F.col("_v") >= 2, 1).otherwise(0)).alias("n_revised"))
    )
    joined = base.join(versions, "sheet", "left")
    return joined.select(
        "sheet",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        (F.col("n_rows") - F.col("_distinct")).cast("bigint").alias("n_repeats"),
        F.coalesce(F.col("n_revised"), F.lit(0)).cast("bigint").alias("n_revised"),
        F.col("n_late").cast("bigint").alias("n_late"),
        F.col("n_unusable").cast("bigint").alias("n_unusable"),
    )


def country_price_index(panel: DataFrame) -> DataFrame:
    """Monthly mean, min and max price per country, product and currency across markets.

    The panel has one row per market, so the row count is the market count.
    """
    return (
        panel.where(F.col("y").isNotNull())
        .groupBy("country", "product", "unit", "ds")
        .agg(
            F.count(F.lit(1)).alias("n_markets"),
            F.avg("y").alias("mean_y"),
            F.min("y").alias("min_y"),
            F.max("y").alias("max_y"),
        )
    )


def regional_price_summary(panel: DataFrame, markets: DataFrame) -> DataFrame:
    """Monthly mean price per country, region, product and currency.

    The market register is joined by market code.  Spark broadcasts it only
    when its measured size is under the broadcast threshold, and otherwise
    shuffles both sides on ``market``.
    """
    register = markets.select("market", F.coalesce(F.col("region"), F.lit("unknown")).alias("_region"))
    joined = panel.where(F.col("y").isNotNull()).join(register, "market", "left")
    region = F.coalesce(F.col("_region"), F.lit("unlisted"))
    return joined.groupBy("country", region.alias("region"), "product", "unit", "ds").agg(
        F.count(F.lit(1)).alias("n_markets"), F.avg("y").alias("mean_y")
    )


def approx_price_quantiles(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per country, product, currency and month.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregate is partial on the map side; its rank error is at most n/accuracy.
    """
    q = F.percentile_approx("y", [0.1, 0.5, 0.9], accuracy)
    return (
        panel.where(F.col("y").isNotNull())
        .groupBy("country", "product", "unit", "ds")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "country",
            "product",
            "unit",
            "ds",
            "n",
            F.col("_q")[0].alias("p10"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p90"),
        )
    )


def approx_distinct_markets(prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct reporting markets per country and year (HyperLogLog++)."""
    rows = prices.select(trimmed("country").alias("country"), "market", "time", "value").where(
        F.col("time").isNotNull() & has_value(F.col("value"))
    )
    return rows.groupBy("country", F.year("time").cast("int").alias("year")).agg(
        F.approx_count_distinct("market", rsd).cast("bigint").alias("markets")
    )


WIDE_PRODUCTS = {
    # Output column name and the trimmed product name it holds.
    "gasoline": "Gasoline (unit/Litre)",
    "diesel": "Automotive diesel (unit/Litre)",
    "light_fuel_oil": "Light fuel oil (unit/1000 litres)",
    "heavy_fuel_oil": "Heavy fuel oil (unit/tonne)",
    "lpg": "Autogas LPG (unit/Litre)",
}


def export_wide_prices(prices: DataFrame, country: str, unit: str, products=None) -> DataFrame:
    """Wide monthly table of one country and currency: a row per market and month.

    Equivalent to a pivot with the product values given up front, written as
    conditional means so it is a single aggregate with no value discovery pass.
    """
    products = products or WIDE_PRODUCTS
    rows = counting_readings(prices).where(
        (F.col("country") == F.lit(country))
        & (F.col("unit") == F.lit(unit))
        & F.col("product").isin(list(products.values()))
    )
    aggs = [F.avg(F.when(F.col("product") == F.lit(p), F.col("value"))).alias(name) for name, p in products.items()]
    return rows.groupBy("market", "ds").agg(*aggs)


def quote_health_report(quotes: DataFrame) -> DataFrame:
    """Per futures symbol: date range, repeats, corrections, null prices and missing months."""
    all_cols = F.struct(*[F.col(c) for c in quotes.columns])
    base = quotes.groupBy("symbol").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ts").alias("n_days"),
        F.count_distinct(all_cols).alias("_distinct"),
        F.sum(F.when(~has_value(F.col("adj_close")), 1).otherwise(0)).alias("n_null_adj"),
        F.sum(F.when(F.col("close") < 0, 1).otherwise(0)).alias("n_negative"),
        F.count_distinct(F.trunc(F.to_date("ts"), "MM")).alias("_months"),
    )
    corrected = (
        quotes.where(has_value(F.col("adj_close")))
        .groupBy("symbol", "ts")
        .agg(F.count_distinct("adj_close").alias("_v"))
        .groupBy("symbol")
        .agg(F.sum(F.when(F.col("_v") >= 2, 1).otherwise(0)).alias("n_corrected"))
    )
    joined = base.join(corrected, "symbol", "left")
    span = _months_between(F.to_date("first_ts"), F.to_date("last_ts")) + 1
    return joined.select(
        "symbol",
        "first_ts",
        "last_ts",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_days").cast("bigint").alias("n_days"),
        (F.col("n_rows") - F.col("_distinct")).cast("bigint").alias("n_repeats"),
        F.coalesce(F.col("n_corrected"), F.lit(0)).cast("bigint").alias("n_corrected"),
        F.col("n_null_adj").cast("bigint").alias("n_null_adj"),
        F.col("n_negative").cast("bigint").alias("n_negative"),
        (span - F.col("_months")).cast("bigint").alias("n_missing_months"),
    )


def reconcile_markets(prices: DataFrame, markets: DataFrame) -> DataFrame:
    """One row per market of either table, with its price rows and how many contradict the register.

    Price rows are counted by market, country and month before the join, so a market
    with very many rows is a few hundred rows there. Markets without an entry in the
    register have null counts of contradictions, those without prices have zeros.
    """
    blank = r"^\s+|\s+$"
    month = F.trunc(F.col("time").cast("date"), "MM").alias("month")
    country = F.regexp_replace("country", blank, "").alias("found_in")
    counted = prices.groupBy("market", country, month).agg(F.count(F.lit(1)).alias("n"))
    register = markets.select(
        "market", F.lit(True).alias("listed"), F.regexp_replace("country", blank, "").alias("country"),
        F.trunc("opened_on", "MM").alias("opened"), F.trunc("closed_on", "MM").alias("closed"),
    )
    return counted.join(register, "market", "full").groupBy("market", F.coalesce("listed", F.lit(False)).alias("listed")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.sum(F.when(F.col("found_in") != F.col("country"), F.col("n")).otherwise(0)).alias("wrong"),
        F.sum(F.when(F.col("month") < F.col("opened"), F.col("n")).otherwise(0)).alias("early"),
        F.sum(F.when(F.col("month") > F.col("closed"), F.col("n")).otherwise(0)).alias("late"),
    ).select(
        "market", "listed", "n_rows", F.when(F.col("listed"), F.col("wrong")).alias("n_wrong_country"),
        F.when(F.col("listed"), F.col("early")).alias("n_before_opening"), F.when(F.col("listed"), F.col("late")).alias("n_after_closing"),
    )
