"""Distribution functions used by the tests and diagnostics.

Plain NumPy/``math`` so they run inside grouped pandas tasks, plus a
Spark column expression for the normal quantile so rank-based plots stay on
the JVM.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Z95 = 1.959963984540054

_erfc = np.frompyfunc(math.erfc, 1, 1)


def norm_cdf(x):
    x = np.asarray(x, dtype=float)
    return np.asarray(0.5 * _erfc(-x / math.sqrt(2.0)), dtype=float)


def norm_sf(x):
    x = np.asarray(x, dtype=float)
    return np.asarray(0.5 * _erfc(x / math.sqrt(2.0)), dtype=float)


def norm_pdf(x):
    x = np.asarray(x, dtype=float)
    return np.exp(-0.5 * x * x) / math.sqrt(2.0 * math.pi)


# Rational approximation of the normal quantile (Acklam), coefficients in order.
_A = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02, 1.383577518672690e02,
      -3.066479806614716e01, 2.506628277459239e00]
_B = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02, 6.680131188771972e01,
      -1.328068155288572e01]
_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00, -2.549732539343734e00,
      4.374664141464968e00, 2.938163982698783e00]
_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00]
_P_LOW = 0.02425


def _poly(coefs, x):
    out = 0.0 * x + coefs[0]
    for c in coefs[1:]:
        out = out * x + c
    return out


def norm_ppf(p):
    """Normal quantile: Acklam's approximation refined by one Halley step."""
    p = np.asarray(p, dtype=float)
    q = np.where(p < 0.5, p, 1.0 - p)
    with np.errstate(divide="ignore", invalid="ignore"):
        r = np.sqrt(-2.0 * np.log(np.clip(q, 1e-300, None)))
        tail = _poly(_C, r) / (_poly(_D, r) * r + 1.0)
        u = q - 0.5
        s = u * u
        centre = u * _poly(_A, s) / (_poly(_B, s) * s + 1.0)
    x = np.where(q < _P_LOW, tail, centre)
    x = np.where(p < 0.5, x, -x)
    e = norm_cdf(x) - p
    u = e * math.sqrt(2 * math.pi) * np.exp(x * x / 2.0)
    x = x - u / (1.0 + x * u / 2.0)
    return np.where((p <= 0) | (p >= 1), np.nan, x)


def norm_ppf_col(p: Column) -> Column:
    """Normal quantile as a Spark column expression (Acklam; relative error about 1e-9)."""
    def poly(coefs, x):
        out = F.lit(coefs[0])
        for c in coefs[1:]:
            out = out * x + F.lit(c)
        return out

    q = F.least(p, 1.0 - p)
    r = F.sqrt(-2.0 * F.ln(q))
    tail = poly(_C, r) / (poly(_D, r) * r + 1.0)
    u = q - 0.5
    s = u * u
    centre = u * poly(_A, s) / (poly(_B, s) * s + 1.0)
    lower = F.when(q < _P_LOW, tail).otherwise(centre)
    return F.when(p < 0.5, lower).otherwise(-lower)


def chi2_sf_1(x):
    """Upper tail of the chi-square distribution with one degree of freedom."""
    x = np.asarray(x, dtype=float)
    return np.asarray(_erfc(np.sqrt(np.clip(x, 0, None) / 2.0)), dtype=float)


def _betacf(a, b, x, iters=300, eps=3e-16):
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, iters + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    bt = math.exp(lbt)
    if x < (a + 1.0) / (a + b + 2.0):
        return bt * _betacf(a, b, x) / a
    return 1.0 - bt * _betacf(b, a, 1.0 - x) / b


def f_cdf(x: float, d1: float, d2: float) -> float:
    if x <= 0:
        return 0.0
    return betainc(d1 / 2.0, d2 / 2.0, d1 * x / (d1 * x + d2))
