"""Train/test splits, backtest folds, scaling and supervised windows.

All of these are windows over the series key; positions come from
``row_number`` so no series is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast import SERIES_KEYS

K = SERIES_KEYS


def position(keys=K, time: str = "ds"):
    return F.row_number().over(Window.partitionBy(*keys).orderBy(time)) - 1


def split_fraction(df: DataFrame, f: float, keys=K) -> DataFrame:
    """The first floor(n * f) rows of each series are 'train', the rest 'test'.

    ``f`` is a double literal, so n * f is binary floating point:
    (117, 0.7) gives 81 and (90, 0.7) gives 62.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    k = F.floor(n.cast("double") * F.lit(float(f)).cast("double"))
    return df.withColumn(
        "split", F.when(position(keys) < k, F.lit("train")).otherwise(F.lit("test"))
    )


def split_dates(df: DataFrame, end_train, end_val, keys=K) -> DataFrame:
    """Label rows 'train', 'validation', 'test' by two cut dates.

    A row on a cut date belongs to both neighbouring splits and appears once in
    each.
    """
    ds = F.col("ds")
    labels = F.filter(
        F.array(
            F.when(ds <= F.lit(end_train), F.lit("train")),
            F.when((ds >= F.lit(end_train)) & (ds <= F.lit(end_val)), F.lit("validation")),
            F.when(ds >= F.lit(end_val), F.lit("test")),
        ),
        lambda x: x.isNotNull(),
    )
    others = [c for c in df.columns if c not in keys and c != "ds"]
    return df.select(*keys, F.explode(labels).alias("split"), "ds", *others)


def split_extent(split: DataFrame, keys=K) -> DataFrame:
    """First date, last date and row count of each series within each split."""
    return split.groupBy(*keys, "split").agg(
        F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"), F.count(F.lit(1)).alias("n")
    )


def backtest_folds(df: DataFrame, n0: int, steps: int, fixed_train: bool = False, keys=K) -> DataFrame:
    """Rolling-origin folds per series with an expanding or fixed training window.

    Fold i has origin o = n0 + i*steps while o < n and tests rows
    o .. min(o + steps, n) - 1; a short last fold is kept.  The fold dates are
    read off the series rows by position in one grouped aggregate.
    """
    t = position(keys)
    indexed = df.select(*keys, "ds", t.alias("t"))
    per_series = indexed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ds").alias("first_ds"),
    )
    folds = per_series.where(F.col("n") > F.lit(n0)).select(
        *keys,
        "n",
        "first_ds",
        F.posexplode(F.sequence(F.lit(n0), F.col("n") - 1, F.lit(steps))).alias("fold", "origin"),
    )
    train_start = F.lit(0) if not fixed_train else F.col("origin") - F.lit(n0)
    test_last = F.least(F.col("origin") + F.lit(steps), F.col("n")) - 1
    # The panel is gap-free, so a row position maps to first_ds + t months.
    return folds.select(
        *keys,
        F.col("fold").cast("int").alias("fold"),
        F.add_months("first_ds", train_start).alias("train_start"),
        F.add_months("first_ds", F.col("origin") - 1).alias("train_end"),
        F.add_months("first_ds", F.col("origin")).alias("test_start"),
        F.add_months("first_ds", test_last).alias("test_end"),
        (test_last - F.col("origin") + 1).cast("int").alias("n_test"),
    )


def minmax_scale(df: DataFrame, keys=K, value: str = "y", out: str = "x") -> DataFrame:
    """Scale each series to [0, 1] over all its rows; a constant series gives 0."""
    g = Window.partitionBy(*keys)
    lo = F.min(value).over(g)
    hi = F.max(value).over(g)
    staged = df.withColumn("y_min", lo).withColumn("y_max", hi)
    rng = F.col("y_max") - F.col("y_min")
    x = F.when(rng == 0, F.lit(0.0)).otherwise((F.col(value) - F.col("y_min")) / rng)
    others = [c for c in df.columns if c not in keys and c not in ("ds", value)]
    return staged.select(*keys, "ds", x.alias(out), "y_min", "y_max", *others)


def scaler_table(scaled: DataFrame, keys=K) -> DataFrame:
    """One row per series with the stored minimum and maximum."""
    return scaled.groupBy(*keys).agg(F.first("y_min").alias("y_min"), F.first("y_max").alias("y_max"))


def minmax_inverse(scaled: DataFrame, scalers: DataFrame, keys=K, value: str = "x", out: str = "y") -> DataFrame:
    """Map scaled values back to price units with each series' minimum and range."""
    joined = scaled.select(*keys, "ds", value).join(scalers, list(keys), "inner")
    return joined.select(
        *keys, "ds", (F.col(value) * (F.col("y_max") - F.col("y_min")) + F.col("y_min")).alias(out)
    )


def lag_windows(scaled_split: DataFrame, L: int = 7, keys=K, value: str = "x", drop_last: bool = True) -> DataFrame:
    """Supervised samples: the previous L values, oldest first, and the next value.

    Windows never cross splits.  The last usable sample of each split is
    dropped by default, so a split of m rows gives max(0, m - L - 1) rows.
    """
    w = Window.partitionBy(*keys, "split").orderBy("ds")
    m = F.count(F.lit(1)).over(Window.partitionBy(*keys, "split"))
    t = F.row_number().over(w) - 1
    feats = F.array(*[F.lag(value, j).over(w) for j in range(L, 0, -1)])
    staged = scaled_split.select(
        *keys, "split", "ds", F.col(value).alias("label"), feats.alias("features"), t.alias("_t"), m.alias("_m")
    )
    upper = F.col("_m") - 1 if drop_last else F.col("_m")
    return staged.where((F.col("_t") >= L) & (F.col("_t") < upper)).select(
        *keys, "split", F.col("ds").alias("label_ds"), "features", "label"
    )
