"""Residual diagnostics of fitted models, as grouped aggregates on the JVM.

Moments, bins, kernel densities and normal quantiles are Spark expressions
over the residual table (one row per series and month).  Only the chi-square
and F tail probabilities, which Spark has no function for, are evaluated in an
Arrow-batched pandas UDF over the one-row-per-series result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthcast import SERIES_KEYS
from monthcast.functions.distributions import chi2_sf_1, f_cdf, norm_ppf_col

K = SERIES_KEYS


@F.pandas_udf(T.DoubleType())
def _chi2_1_sf(x: pd.Series) -> pd.Series:
    return pd.Series(chi2_sf_1(x.fillna(np.nan).to_numpy(dtype=float)))


@F.pandas_udf(T.DoubleType())
def _het_p(stat: pd.Series, h: pd.Series) -> pd.Series:
    out = []
    for s, k in zip(stat, h):
        if s is None or k is None or not np.isfinite(s) or k <= 0:
            out.append(None)
        else:
            c = f_cdf(float(s), float(k), float(k))
            out.append(2.0 * min(c, 1.0 - c))
    return pd.Series(out, dtype="float64")


def residual_tests(resid: DataFrame, value: str = "resid") -> DataFrame:
    """Ljung-Box (lag 1), Jarque-Bera and the variance-ratio test per series."""
    w = Window.partitionBy(*K).orderBy("ds")
    g = Window.partitionBy(*K)
    staged = resid.select(
        *K,
        F.col(value).alias("r"),
        F.avg(value).over(g).alias("_m"),
        F.count(F.lit(1)).over(g).alias("_n"),
        (F.row_number().over(w) - 1).alias("_t"),
        F.lag(value).over(w).alias("_prev"),
    )
    h = F.round(F.col("_n") / 3.0).cast("int")
    dev = F.col("r") - F.col("_m")
    agg = staged.withColumn("_h", h).groupBy(*K).agg(
        F.first("_n").cast("int").alias("n"),
        F.first("_h").alias("_h"),
        F.sum(dev * dev).alias("_s2"),
        F.sum(dev * dev * dev).alias("_s3"),
        F.sum(dev * dev * dev * dev).alias("_s4"),
        F.sum((F.col("r") - F.col("_m")) * (F.col("_prev") - F.col("_m"))).alias("_lag1"),
        F.sum(F.when(F.col("_t") >= F.col("_n") - F.col("_h"), F.col("r") * F.col("r"))).alias("_tail"),
        F.sum(F.when(F.col("_t") < F.col("_h"), F.col("r") * F.col("r"))).alias("_headss"),
    )
    n = F.col("n").cast("double")
    m2 = F.col("_s2") / n
    skew = F.when(m2 > 0, (F.col("_s3") / n) / F.pow(m2, 1.5))
    kurt = F.when(m2 > 0, (F.col("_s4") / n) / (m2 * m2))
    r1 = F.when(F.col("_s2") > 0, F.col("_lag1") / F.col("_s2"))
    lb = F.when(n > 1, n * (n + 2.0) * r1 * r1 / (n - 1.0))
    staged = agg.select(
        *K, "n", skew.alias("skew"), kurt.alias("kurtosis"), lb.alias("lb_stat"), "_h",
        F.when(F.col("_headss") > 0, F.col("_tail") / F.col("_headss")).alias("het_stat"),
    )
    jb = n / 6.0 * (F.col("skew") * F.col("skew") + F.pow(F.col("kurtosis") - 3.0, 2) / 4.0)
    staged = staged.withColumn("jb_stat", jb)
    return staged.select(
        *K,
        "n",
        "lb_stat",
        _chi2_1_sf("lb_stat").alias("lb_p"),
        "jb_stat",
        F.exp(-F.col("jb_stat") / 2.0).alias("jb_p"),
        "skew",
        "kurtosis",
        "het_stat",
        _het_p("het_stat", "_h").alias("het_p"),
    )


def residual_density(resid: DataFrame, bins: int = 20, value: str = "resid") -> DataFrame:
    """Histogram, Gaussian kernel density and standard normal density per bin.

    One aggregation per series holds a count and a kernel sum for every bin, so
    a residual is read once however many bins there are.
    """
    g = Window.partitionBy(*K)
    staged = resid.select(
        *K,
        F.col(value).alias("r"),
        F.min(value).over(g).alias("_lo"),
        F.max(value).over(g).alias("_hi"),
        F.count(F.lit(1)).over(g).alias("_n"),
        F.stddev_samp(value).over(g).alias("_sd"),
    )
    constant = F.col("_hi") == F.col("_lo")
    staged = staged.withColumn("_nb", F.when(constant, F.lit(1)).otherwise(F.lit(bins)))
    width = (F.col("_hi") - F.col("_lo")) / F.col("_nb")
    own = F.when(constant, F.lit(1)).otherwise(
        F.least(F.floor((F.col("r") - F.col("_lo")) / width).cast("int") + 1, F.col("_nb"))
    )
    bw = 1.06 * F.col("_sd") * F.pow(F.col("_n").cast("double"), -0.2)
    staged = staged.withColumn("_own", own).withColumn("_bw", bw)

    def edge(i):
        return F.col("_lo") + i * (F.col("_hi") - F.col("_lo")) / F.col("_nb")

    def in_bin(i: int):
        u = F.when(F.col("_bw") > 0, ((edge(F.lit(i - 1)) + edge(F.lit(i))) / 2.0 - F.col("r")) / F.col("_bw"))
        return F.struct(
            F.lit(i).alias("bin"),
            F.count(F.when(F.col("_own") == i, 1)).alias("count"),
            F.sum(F.exp(-0.5 * u * u) / math.sqrt(2.0 * math.pi)).alias("_kern"),
        )

    shape = ("_lo", "_hi", "_n", "_nb", "_bw")
    agg = staged.groupBy(*K).agg(*[F.first(c).alias(c) for c in shape], F.array(*[in_bin(i) for i in range(1, bins + 1)]).alias("_bins"))
    agg = agg.select(*K, *shape, F.inline("_bins")).where(F.col("bin") <= F.col("_nb")).withColumns(
        {"lo": edge(F.col("bin") - 1), "hi": edge(F.col("bin"))}
    )
    c = (F.col("lo") + F.col("hi")) / 2.0
    return agg.select(
        *K,
        "bin",
        "lo",
        "hi",
        "count",
        F.when(F.col("hi") > F.col("lo"), F.col("count") / (F.col("_n") * (F.col("hi") - F.col("lo")))).alias("density"),
        F.when(F.col("_bw") > 0, F.col("_kern") / (F.col("_n") * F.col("_bw"))).alias("kde"),
        (F.exp(-0.5 * c * c) / math.sqrt(2.0 * math.pi)).alias("normal"),
    )


def residual_qq(resid: DataFrame, value: str = "resid") -> DataFrame:
    """Sorted residuals against standard normal quantiles of i / (n + 1)."""
    w = Window.partitionBy(*K).orderBy(value)
    g = Window.partitionBy(*K)
    staged = resid.select(
        *K, F.col(value).alias("sample"), F.row_number().over(w).alias("i"), F.count(F.lit(1)).over(g).alias("_n")
    )
    p = F.col("i") / (F.col("_n") + 1.0)
    return staged.select(*K, F.col("i").cast("int").alias("i"), "sample", norm_ppf_col(p).alias("theoretical"))
