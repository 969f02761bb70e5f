"""The monthly price panel and the preparation steps applied to it.

A panel has one row per series key ``K`` and month start ``ds`` and a nullable
double ``y``.  Every step here is a column expression or a window partitioned
by ``K``; once the panel is built, hash-partitioned on ``K``, the later windows
reuse that partitioning and add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast import SERIES_KEYS

K = SERIES_KEYS


def one_month() -> Column:
    return F.expr("INTERVAL 1 MONTH")


def series_window(keys=K, time: str = "ds"):
    return Window.partitionBy(*keys).orderBy(time)


def trimmed(name: str) -> Column:
    """A text column without white space around it, tabs and line ends included."""
    return F.trim(F.col(name), F.lit(" \t\n\x0b\f\r"))


def trim_names(df: DataFrame) -> DataFrame:
    """Country and product names carry stray white space in some workbooks."""
    return df.withColumn("country", trimmed("country")).withColumn("product", trimmed("product"))


def is_month_start(ts: Column) -> Column:
    """True when a timestamp is exactly a month start at 00:00 (session clock, UTC)."""
    return ts.isNotNull() & (ts == F.date_trunc("MONTH", ts))


def has_value(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v)


def counting_readings(prices: DataFrame) -> DataFrame:
    """Price rows that count towards a month: on a month start with a real value."""
    return trim_names(
        prices.select(*K, "time", "value").where(is_month_start(F.col("time")) & has_value(F.col("value")))
    ).select(*K, F.to_date("time").alias("ds"), "value")


def fill_calendar(monthly: DataFrame, keys=K, value: str = "y") -> DataFrame:
    """Give each series one row per month from its first to its last row.

    Each observed month emits itself plus the empty months up to the next
    observed month, so the gap rows are generated next to the row that precedes
    them and nothing per series is ever collected into one value.
    """
    w = Window.partitionBy(*keys).orderBy("ds")
    staged = monthly.select(*keys, "ds", F.col(value).alias("_v"), F.lead("ds").over(w).alias("_next"))
    last_gap = F.coalesce(F.add_months("_next", -1), F.col("ds"))
    exploded = staged.select(
        *keys,
        "_v",
        F.posexplode(F.sequence(F.col("ds"), last_gap, one_month())).alias("_pos", "_ds"),
    )
    return exploded.select(
        *keys,
        F.col("_ds").alias("ds"),
        F.when(F.col("_pos") == 0, F.col("_v")).alias(value),
    )


def build_price_panel(prices: DataFrame, tasks: int = 0) -> DataFrame:
    """Raw price rows to the gap-free monthly panel ``K, ds, y``.

    y is the mean of all counting readings of the month (repeats and revisions
    included).  The mean is partially aggregated before the shuffle, so a series
    with very many raw rows sends at most one row per month and map task.

    ``tasks`` is how many tasks should share the series of a large table.  Each later
    window sorts what its task holds, so their number has to grow with the table.  Up
    to the number of cores the session's own partitioning stays.
    """
    monthly = counting_readings(prices).groupBy(*K, "ds").agg(F.avg("value").alias("y"))
    if tasks > prices.sparkSession.sparkContext.defaultParallelism:
        monthly = monthly.repartition(tasks, *K)
    return fill_calendar(monthly)


def calendar_months(bounds: DataFrame) -> DataFrame:
    """Every month start m with start <= m <= end, numbered t = 0, 1, ...

    ``bounds`` is a one-row frame with timestamp or date columns ``start`` and
    ``end``.  A start that is not exactly a month start rolls forward to the
    next one; no rows when the rolled start is after the end.
    """
    lo = F.col("start").cast("timestamp")
    hi = F.col("end").cast("timestamp")
    first = F.when(lo == F.date_trunc("MONTH", lo), lo).otherwise(
        F.add_months(F.date_trunc("MONTH", lo), 1).cast("timestamp")
    )
    first_d, hi_d = F.to_date(first), F.to_date(hi)
    seq = F.when(first <= hi, F.sequence(first_d, hi_d, one_month())).otherwise(F.array().cast("array<date>"))
    return bounds.select(F.posexplode(seq).alias("t", "ds")).select("ds", F.col("t").cast("int").alias("t"))


def price_time_bounds(prices: DataFrame) -> DataFrame:
    """One row with the earliest and latest non-null ``time`` of the price rows."""
    return prices.agg(F.min("time").alias("start"), F.max("time").alias("end"))


def interpolate_gaps(panel: DataFrame, keys=K, value: str = "y", flag: str = "filled") -> DataFrame:
    """Linear interpolation by position within each series.

    The previous and next known points come from running ``last`` windows in
    both directions; leading nulls stay null and trailing nulls repeat the last
    known value.  One output row per input row.
    """
    w = Window.partitionBy(*keys).orderBy("ds")
    ahead = Window.partitionBy(*keys).orderBy("ds").rowsBetween(Window.unboundedPreceding, 0)
    behind = Window.partitionBy(*keys).orderBy(F.col("ds").desc()).rowsBetween(Window.unboundedPreceding, 0)
    known = F.when(F.col(value).isNotNull(), F.struct(F.col("_t").alias("t"), F.col(value).alias("v")))
    staged = (
        panel.withColumn("_t", F.row_number().over(w) - 1)
        .withColumn("_prev", F.last(known, ignorenulls=True).over(ahead))
        .withColumn("_next", F.last(known, ignorenulls=True).over(behind))
    )
    prev_t, prev_v = F.col("_prev.t"), F.col("_prev.v")
    next_t, next_v = F.col("_next.t"), F.col("_next.v")
    between = prev_v + (next_v - prev_v) * (F.col("_t") - prev_t) / (next_t - prev_t)
    filled_value = (
        F.when(F.col(value).isNotNull(), F.col(value))
        .when(F.col("_prev").isNull(), F.lit(None).cast("double"))
        .when(F.col("_next").isNull(), prev_v)
        .otherwise(between)
    )
    cols = [c for c in panel.columns if c != value]
    return staged.select(
        *cols,
        filled_value.alias(value),
        F.col(value).isNull().alias(flag),
    )


def filter_series(panel: DataFrame, country: str, unit: str) -> DataFrame:
    """Rows of one country and currency, compared exactly."""
    return panel.where((F.col("country") == F.lit(country)) & (F.col("unit") == F.lit(unit)))


def missing_rows(panel: DataFrame) -> DataFrame:
    """Months that have no value after reindexing to the monthly calendar."""
    return panel.where(F.col("y").isNull()).select(*K, "ds")


def slice_dates(panel: DataFrame, start=None, end=None, time: str = "ds") -> DataFrame:
    """Rows with start <= ds <= end; an absent end is unbounded."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(time) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(time) <= F.lit(end))
    return panel.where(cond)


LITRE_SOURCE = "Light fuel oil (unit/1000 litres)"
LITRE_TARGET = "Light fuel oil (unit/Litre)"


def convert_units(
    panel: DataFrame, source: str = LITRE_SOURCE, target: str = LITRE_TARGET, divisor: float = 1000.0
) -> DataFrame:
    """Keep every row and add a per-litre copy of each per-1000-litre series."""
    derived = panel.where(trimmed("product") == F.lit(source)).select(
        "country", "market", F.lit(target).alias("product"), "unit", "ds", (F.col("y") / F.lit(divisor)).alias("y")
    )
    return panel.select(*K, "ds", "y").unionByName(derived)


def positive_series(df: DataFrame, keys=K, value: str = "y") -> DataFrame:
    """Drop whole series that contain any value <= 0."""
    bad = F.max(F.when(F.col(value) <= 0, 1).otherwise(0)).over(Window.partitionBy(*keys))
    return df.withColumn("_bad", bad).where(F.col("_bad") == 0).drop("_bad")


def log_transform(filled: DataFrame) -> DataFrame:
    """Natural log of each positive series; series with a value <= 0 are left out."""
    return positive_series(filled).select(*K, "ds", F.ln("y").alias("y"))


def box_cox(filled: DataFrame, lam: float) -> DataFrame:
    """Box-Cox power transform of each positive series; ln(y) at lam = 0."""
    z = F.ln("y") if lam == 0 else (F.pow(F.col("y"), F.lit(float(lam))) - 1.0) / F.lit(float(lam))
    return positive_series(filled).select(*K, "ds", z.alias("z"))


def difference(logs: DataFrame, value: str = "y", out: str = "dy") -> DataFrame:
    """y[t] - y[t-1] within each series; the first row is dropped."""
    w = series_window()
    return (
        logs.select(*K, "ds", F.col(value), F.row_number().over(w).alias("_rn"), F.lag(value).over(w).alias("_prev"))
        .where(F.col("_rn") > 1)
        .select(*K, "ds", (F.col(value) - F.col("_prev")).alias(out))
    )


def seasonal_difference(logs: DataFrame, s: int = 12, D: int = 1) -> DataFrame:
    """Apply y[t] - y[t-s] D times; each series loses its first D*s rows.

    Expanded as a binomial sum of lags, so all D passes are one window step.
    """
    from math import comb

    w = series_window()
    z = None
    for j in range(D + 1):
        term = F.lit(float((-1) ** j * comb(D, j))) * (F.col("y") if j == 0 else F.lag("y", j * s).over(w))
        z = term if z is None else z + term
    return (
        logs.select(*K, "ds", z.alias("z"), F.row_number().over(w).alias("_rn"))
        .where(F.col("_rn") > D * s)
        .drop("_rn")
    )


def year_over_year_change(filled: DataFrame) -> DataFrame:
    """Change of each month against the same month a year earlier."""
    w = series_window()
    staged = filled.select(
        *K, "ds", "y", F.lag("y", 12).over(w).alias("y_12"), F.lag("ds", 12).over(w).alias("_ds12")
    )
    return staged.where(
        (F.col("_ds12") == F.add_months("ds", -12)) & F.col("y_12").isNotNull() & (F.col("y_12") != 0)
    ).select(*K, "ds", "y", "y_12", (F.col("y") / F.col("y_12") - 1.0).alias("yoy"))
