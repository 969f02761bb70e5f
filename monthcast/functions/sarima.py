"""Seasonal ARIMA by exact Gaussian maximum likelihood, for one short series.

Model: phi(B) PHI(B^s) (1-B)^d (1-B^s)^D y[t] = c + theta(B) THETA(B^s) e[t].

The differenced series w (the first d + D*s rows are left out) is an ARMA
process with mean c / ar(1).  Its exact likelihood follows from the one-step
errors that the autocovariances of the process give; for the
series lengths of a monthly panel (a few hundred points at most) this is fast,
as the parameter vectors of many series and specifications are evaluated in one
batched call.

AR and MA parts are kept stationary and invertible by mapping unconstrained
numbers to partial autocorrelations in (-1, 1) and running the Levinson
recursion (Monahan 1984; Jones 1980).  sigma^2, the constant and the coefficients
of regressors are concentrated out of the likelihood: the search is over AR and
MA parts alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from monthcast.functions.search import minimise

LOG2PI = math.log(2.0 * math.pi)
#: Points among which searches start, how far they spread, and how far starts of one problem lie apart.
DRAWN, SPREAD, APART = 60, 1.3, 0.9
#: Free first parameters of the AR and MA parts in the corners.
CORNERS = ((2.0, 2.0), (-2.0, -2.0), (2.0, -2.0), (-2.0, 2.0))
#: Searches of a likelihood that can have several maxima, and the most steps of each.
STARTS, MAXITER = 12, 200
#: Parameter rows that are scored together; their series then fit into a core's cache.
BLOCK = 1024


@dataclass(frozen=True)
class Spec:
    p: int = 1
    d: int = 1
    q: int = 0
    P: int = 0
    D: int = 1
    Q: int = 1
    s: int = 12
    trend: bool = False

    @property
    def k_arma(self) -> int:
        return self.p + self.q + self.P + self.Q

    @property
    def k_params(self) -> int:
        return int(self.trend) + self.k_arma + 1

    @property
    def mixed(self) -> bool:
        """Whether AR and MA terms of the same kind can stand in for each other."""
        return (self.p > 0 and self.q > 0) or (self.P > 0 and self.Q > 0)

    @property
    def burn(self) -> int:
        return self.d + self.D * self.s

    def names(self) -> list[str]:
        out = ["intercept"] if self.trend else []
        out += [f"ar.L{i}" for i in range(1, self.p + 1)]
        out += [f"ma.L{i}" for i in range(1, self.q + 1)]
        out += [f"ar.S.L{self.s * i}" for i in range(1, self.P + 1)]
        out += [f"ma.S.L{self.s * i}" for i in range(1, self.Q + 1)]
        return out + ["sigma2"]


def spec_from_row(p, d, q, sp, sd, sq, s, trend) -> Spec:
    return Spec(int(p), int(d), int(q), int(sp), int(sd), int(sq), int(s), trend == "c")


# ---------------------------------------------------------------- transforms


def constrain_ar(u: np.ndarray) -> np.ndarray:
    """Unconstrained (B, m) -> stationary AR coefficients (B, m)."""
    r = u / np.sqrt(1.0 + u * u)
    m = u.shape[1]
    y = np.zeros_like(r)
    for k in range(m):
        prev = y[:, :k].copy()
        y[:, k] = r[:, k]
        if k:
            y[:, :k] = prev - r[:, k : k + 1] * prev[:, ::-1]
    return y


def unconstrain_ar(phi: np.ndarray) -> np.ndarray:
    """Inverse of :func:`constrain_ar` (step-down Levinson recursion)."""
    phi = np.array(phi, dtype=float, copy=True)
    m = phi.shape[1]
    r = np.zeros_like(phi)
    y = phi
    for k in range(m - 1, -1, -1):
        rk = np.clip(y[:, k], -0.999999, 0.999999)
        r[:, k] = rk
        if k:
            prev = (y[:, :k] + rk[:, None] * y[:, :k][:, ::-1]) / (1.0 - rk[:, None] ** 2)
            y = prev
    return r / np.sqrt(1.0 - r * r)


def split_params(spec: Spec, theta: np.ndarray):
    """Constrained parameter rows (B, k) -> (c, phi, theta_ma, PHI, THETA)."""
    i = 0
    c = theta[:, 0] if spec.trend else np.zeros(theta.shape[0])
    i += int(spec.trend)
    phi = theta[:, i : i + spec.p]
    i += spec.p
    ma = theta[:, i : i + spec.q]
    i += spec.q
    sphi = theta[:, i : i + spec.P]
    i += spec.P
    sma = theta[:, i : i + spec.Q]
    return c, phi, ma, sphi, sma


def constrain(spec: Spec, x: np.ndarray) -> np.ndarray:
    """Unconstrained search vectors (B, k-1) -> constrained parameters without sigma2."""
    out = np.array(x, dtype=float, copy=True)
    i = int(spec.trend)
    for m, sign in ((spec.p, 1.0), (spec.q, -1.0), (spec.P, 1.0), (spec.Q, -1.0)):
        if m:
            out[:, i : i + m] = sign * constrain_ar(x[:, i : i + m])
        i += m
    return out


def unconstrain(spec: Spec, theta: np.ndarray) -> np.ndarray:
    out = np.array(theta, dtype=float, copy=True)
    i = int(spec.trend)
    for m, sign in ((spec.p, 1.0), (spec.q, -1.0), (spec.P, 1.0), (spec.Q, -1.0)):
        if m:
            out[:, i : i + m] = unconstrain_ar(sign * theta[:, i : i + m])
        i += m
    return out


def expand(spec: Spec, theta: np.ndarray):
    """Full AR coefficients a (X[t] = sum a_i X[t-i] + ...) and MA coefficients b, and the mean."""
    c, phi, ma, sphi, sma = split_params(spec, theta)
    B = theta.shape[0]
    s = spec.s
    ar_poly = np.zeros((B, spec.p + spec.P * s + 1))
    ar_poly[:, 0] = 1.0
    ar_poly[:, 1 : spec.p + 1] = -phi
    if spec.P:
        seas = np.zeros((B, spec.P * s + 1))
        seas[:, 0] = 1.0
        for j in range(spec.P):
            seas[:, (j + 1) * s] = -sphi[:, j]
        ar_poly = _polymul(ar_poly[:, : spec.p + 1], seas)
    ma_poly = np.zeros((B, spec.q + 1))
    ma_poly[:, 0] = 1.0
    ma_poly[:, 1:] = ma
    if spec.Q:
        seas = np.zeros((B, spec.Q * s + 1))
        seas[:, 0] = 1.0
        for j in range(spec.Q):
            seas[:, (j + 1) * s] = sma[:, j]
        ma_poly = _polymul(ma_poly, seas)
    a = -ar_poly[:, 1:]
    b = ma_poly[:, 1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        # A unit root in the AR polynomial has no finite mean; its likelihood is then not finite.
        mean = c / ar_poly.sum(axis=1) if spec.trend else np.zeros(B)
    return a, b, mean


def _polymul(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    out = np.zeros((x.shape[0], x.shape[1] + y.shape[1] - 1))
    for i in range(x.shape[1]):
        out[:, i : i + y.shape[1]] += x[:, i : i + 1] * y
    return out


# ----------------------------------------------------------- autocovariances


def arma_acov(a: np.ndarray, b: np.ndarray, nlags: int) -> np.ndarray:
    """Autocovariances gamma[0..nlags-1] of ARMA(a, b) with unit innovation variance (batched)."""
    B, p = a.shape
    q = b.shape[1]
    lags = [i for i in range(1, p + 1) if a[:, i - 1].any()]  # few, in a seasonal model
    bb = np.concatenate([np.ones((B, 1)), b], axis=1)
    psi = np.zeros((B, q + 1))
    psi[:, 0] = 1.0
    for j in range(1, q + 1):
        acc = bb[:, j].copy()
        for i in lags:
            if i <= j:
                acc += a[:, i - 1] * psi[:, j - i]
        psi[:, j] = acc
    rhs = np.zeros((B, max(p, q) + 1))
    for k in range(q + 1):
        rhs[:, k] = np.einsum("bj,bj->b", bb[:, k:], psi[:, : q + 1 - k])
    gamma = np.zeros((B, max(nlags, p + 1)))
    if p == 0:
        m = min(q + 1, gamma.shape[1])
        gamma[:, :m] = rhs[:, :m]
        return gamma[:, :nlags]
    A = np.zeros((B, p + 1, p + 1))
    idx = np.arange(p + 1)
    A[:, idx, idx] = 1.0
    for k in range(p + 1):
        for i in lags:
            A[:, k, abs(k - i)] -= a[:, i - 1]
    gamma[:, : p + 1] = np.linalg.solve(A, rhs[:, : p + 1, None])[..., 0]
    for k in range(p + 1, gamma.shape[1]):
        if k <= q:
            gamma[:, k] = rhs[:, k]
        for i in lags:
            gamma[:, k] += a[:, i - 1] * gamma[:, k - i]
    return gamma[:, :nlags]


def innovations(gamma: np.ndarray, z: np.ndarray):
    """Durbin-Levinson recursion on autocovariances: one-step errors e and variances v.

    gamma is (B, n); z is (B, n), or (B, r, n) for r series with the same
    autocovariances.  Returns e, shaped like z, and v (B, n), the variance of
    z[t] given z[0..t-1] (unit innovation scale).  The exact Gaussian likelihood
    is sum of log v + e^2 / v; this is the O(n^2) equivalent of a Cholesky
    factorisation of the Toeplitz covariance.
    """
    e = np.empty_like(z)
    v = np.empty_like(gamma)
    e[..., 0] = z[..., 0]
    v[:, 0] = gamma[:, 0]
    phi = np.zeros((len(gamma), 0))
    for t in range(1, z.shape[-1]):
        a = (gamma[:, t] - np.einsum("bj,bj->b", phi, gamma[:, t - 1 : 0 : -1])) / v[:, t - 1]
        phi = np.concatenate([phi - a[:, None] * phi[:, ::-1], a[:, None]], axis=1)
        v[:, t] = v[:, t - 1] * (1.0 - a * a)
        e[..., t] = z[..., t] - np.einsum("bj,b...j->b...", phi, z[..., t - 1 :: -1])
    return e, v


def error_products(spec: Spec, theta: np.ndarray, z: np.ndarray, lengths: np.ndarray):
    """Sums of products of exact one-step errors, each divided by its variance, and the sum of log variances.

    ``theta`` (B, k) holds AR and MA parameters and ``z`` (r, n, B) r series for each of
    its rows, zero after ``lengths``.  Returns (B, r, r) and (B,).  Errors that take
    everything before the first month as 0 come from one short filter; what the unknown
    earlier months add to the first m errors, m being the highest lag, has a known
    covariance and is integrated out.  That takes O(n m) where :func:`innovations`,
    which also gives the single errors, takes O(n^2).
    """
    _, phi, ma, sphi, sma = (part.T for part in split_params(spec, theta))
    a, b, _ = expand(spec, theta)
    r, n, B = z.shape
    m = max(a.shape[1], b.shape[1])
    e = np.zeros((r + 1, n, B))
    e[:r], e[r, 0] = z, 1.0  # the last row becomes the answer of later errors to an earlier one
    for parts, lag in ((phi, 1), (sphi, spec.s)):
        if len(parts):
            whole = e[:r].copy()
            for i, part in enumerate(parts, 1):
                e[:r, i * lag :] -= part * whole[:, : max(0, n - i * lag)]
    for parts, lag in ((ma, 1), (sma, spec.s)):
        if len(parts):
            for t in range(lag, n, lag):
                now = e[:, t : t + lag]
                for i, part in enumerate(parts[: t // lag], 1):
                    now -= part * e[:, t - i * lag : t - i * lag + now.shape[1]]
    inside = np.arange(n)[:, None] < lengths
    answer, e = e[r], e[:r] * inside
    products = np.einsum("itb,jtb->bij", e, e)
    if not m:
        return products, np.zeros(B)
    # Products of the answers to each of the first m months, with each other and with the errors.
    answer = np.concatenate([answer, np.zeros((max(0, m - n), B))])
    masked = answer[:n] * inside
    last = lengths - 1 - np.arange(m)[:, None]
    last = np.where(last >= 0, np.take_along_axis(answer, np.maximum(last, 0), axis=0), 0.0)
    G, P = np.zeros((m, m, B)), np.zeros((m, r, B))
    for j in range(min(m, n)):
        G[0, j] = G[j, 0] = np.einsum("tb,tb->b", masked[j:], answer[: n - j])
        P[j] = np.einsum("itb,tb->ib", e[:, j:], answer[: n - j])
    for i in range(1, m):
        G[i, 1:] = G[i - 1, :-1] - last[i - 1] * last[:-1]
    G, P = (np.ascontiguousarray(x.transpose(2, 0, 1)) for x in (G, P))
    O = start_covariance(a, b)
    M = np.eye(m) + O @ G
    sign, logdet = np.linalg.slogdet(M)
    good = (sign > 0) & np.isfinite(logdet)
    M[~good] = np.eye(m)
    return products - P.transpose(0, 2, 1) @ np.linalg.solve(M, O @ P), np.where(good, logdet, np.inf)


def start_covariance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Covariance (B, m, m) of what the months before a series add to its first m months, for unit errors."""
    B, m = len(a), max(a.shape[1], b.shape[1])
    a, b = (np.concatenate([x, np.zeros((B, m - x.shape[1]))], axis=1).T for x in (a, b))
    psi = np.zeros((m + 1, B))
    psi[0] = 1.0
    ar, ma = ([i for i in range(m) if x[i].any()] for x in (a, b))
    for j in range(1, m + 1):
        psi[j] = b[j - 1] + sum(a[i] * psi[j - 1 - i] for i in ar if i < j)
    p = max(ar, default=-1) + 1
    gamma = arma_acov(a[:p].T, b[: max(ma, default=-1) + 1].T, m + 1).T
    first = np.zeros((m, B))
    for i in ar:
        first[: i + 1] += a[i] * gamma[i + 1 : 0 : -1]
    for i in ma:
        first[: i + 1] += b[i] * psi[i + 1 : 0 : -1]
    # A month later the same covariance holds: row by row from the last, it follows from the first row.
    O = np.zeros((m + 1, m + 1, B))
    after = np.concatenate([first[1:], np.zeros((1, B))])
    g = a + b
    both = after + a * first[0]
    for t in range(m - 1, -1, -1):
        O[t, :m] = O[t + 1, 1:]
        if t in ar:
            O[t, :m] += a[t] * both
        if t in ar or t in ma:
            O[t, :m] += g[t] * g
        for i in ar:
            O[t, i] += a[i] * after[t]
    return np.ascontiguousarray(O[:m, :m].transpose(2, 0, 1))


def difference(y: np.ndarray, d: int, D: int, s: int) -> np.ndarray:
    w = np.asarray(y, dtype=float)
    for _ in range(D):
        w = w[s:] - w[:-s]
    for _ in range(d):
        w = np.diff(w)
    return w


def diff_weights(d: int, D: int, s: int) -> np.ndarray:
    """delta with (1-B)^d (1-B^s)^D = 1 - sum_i delta[i] B^i (delta[0] unused)."""
    poly = np.array([1.0])
    for _ in range(d):
        poly = np.convolve(poly, [1.0, -1.0])
    for _ in range(D):
        seas = np.zeros(s + 1)
        seas[0], seas[s] = 1.0, -1.0
        poly = np.convolve(poly, seas)
    return -poly


# ---------------------------------------------------------------- likelihood


def obs_loglik(spec: Spec, w: np.ndarray, theta_full: np.ndarray, X: np.ndarray | None = None):
    """Log-likelihood (B, n) of each observation of ``w`` (B, n) for constrained rows including sigma2 last.

    ``X`` (B, n, r) holds regressors, whose coefficients stand before sigma2.
    """
    nx = 0 if X is None else X.shape[2]
    sig2 = theta_full[:, -1]
    theta = theta_full[:, :-1]
    a, b, mean = expand(spec, theta[:, : theta.shape[1] - nx])
    z = w - mean[:, None]
    if nx:
        z = z - np.einsum("br,bnr->bn", theta[:, -nx:], X)
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        e, v = innovations(arma_acov(a, b, w.shape[1]), z)
        s2 = sig2[:, None] * v
        return -0.5 * (LOG2PI + np.log(s2) + e * e / s2)


# ---------------------------------------------------------------- fits


@dataclass
class Fit:
    spec: Spec
    params: np.ndarray | None
    loglik: float | None
    nobs: int
    status: str
    converged: bool = False

    def aic(self):
        return None if self.loglik is None else 2 * self.spec.k_params - 2 * self.loglik

    def bic(self):
        return None if self.loglik is None else self.spec.k_params * math.log(self.nobs) - 2 * self.loglik

    def hqic(self):
        return None if self.loglik is None else 2 * self.spec.k_params * math.log(math.log(self.nobs)) - 2 * self.loglik


def _differenced(series: list, spec: Spec) -> tuple[np.ndarray, list]:
    """Differenced series as rows, zero after their end, and their lengths."""
    rows = [difference(y, spec.d, spec.D, spec.s) for y in series]
    out = np.zeros((len(rows), max(map(len, rows))))
    for row, w in zip(out, rows):
        row[: len(w)] = w
    return out, [len(w) for w in rows]


def opg_std_errors(y: np.ndarray, spec: Spec, params: np.ndarray, X: np.ndarray | None = None):
    """Standard errors of one model; see :func:`standard_errors`."""
    return standard_errors([y], spec, params[None], None if X is None else X[None])[0]


def standard_errors(series: list, spec: Spec, params: np.ndarray, X: np.ndarray | None = None, h: float = 1e-6) -> np.ndarray:
    """Standard errors of many models from the outer product of per-observation score vectors.

    ``params`` has a row for each series, and ``X`` (series, months, regressors) if there are any.
    """
    w, lengths = _differenced(series, spec)
    n, k = params.shape
    Xw = None if X is None else np.array([np.column_stack([difference(x, spec.d, spec.D, spec.s) for x in each.T]) for each in X])
    steps = h * np.maximum(1.0, np.abs(params))
    steps[:, -1] = h * np.abs(params[:, -1])  # the variance has the scale of the series
    shifts = steps[:, None] * np.eye(k)
    points = params[:, None] + np.concatenate([shifts, -shifts], axis=1)
    every = np.repeat(np.arange(n), 2 * k)
    ll = obs_loglik(spec, w[every], points.reshape(n * 2 * k, k), None if Xw is None else Xw[every]).reshape(n, 2 * k, -1)
    scores = (ll[:, :k] - ll[:, k:]) / (2 * steps[:, :, None])
    errors = np.full((n, k), np.nan)
    for i, length in enumerate(lengths):
        try:
            d = np.diag(np.linalg.inv(scores[i, :, :length] @ scores[i, :, :length].T))
        except np.linalg.LinAlgError:
            continue
        errors[i] = np.where(d > 0, np.sqrt(np.abs(d)), np.nan)
    return errors


def standardized_residuals(series: list, spec: Spec, params: np.ndarray) -> list[np.ndarray]:
    """One-step-ahead prediction errors of many differenced series divided by their predicted standard deviation."""
    w, lengths = _differenced(series, spec)
    a, b, mean = expand(spec, params[:, :-1])
    e, v = innovations(arma_acov(a, b, w.shape[1]), w - mean[:, None])
    return [row[:n] for row, n in zip(e / np.sqrt(v * params[:, -1:]), lengths)]


def predict(y: np.ndarray, spec: Spec, params: np.ndarray, h: int):
    """Conditional mean and standard error of y[n..n+h-1] given all of y."""
    mean, V = predict_jointly(y, spec, params, h)
    return mean, np.sqrt(np.clip(np.diag(V), 0.0, None))


def predict_jointly(y: np.ndarray, spec: Spec, params: np.ndarray, h: int):
    """Conditional mean and covariance matrix of y[n..n+h-1] given all of y."""
    mean, covariance = predict_all([y], spec, np.asarray(params)[None], h)
    if not np.all(np.isfinite(covariance)):
        raise np.linalg.LinAlgError("the model gives no positive variances")
    return mean[0], covariance[0]


def predict_all(series: list, spec: Spec, params: np.ndarray, h: int) -> tuple[np.ndarray, np.ndarray]:
    """Conditional means (B, h) and covariance matrices (B, h, h) of the next h values of many series.

    ``params`` has a row for each series.  A model without positive variances gives NaN.
    """
    means, covariances = np.empty((len(series), h)), np.empty((len(series), h, h))
    equal: dict[int, list] = {}
    for i, y in enumerate(series):
        equal.setdefault(len(y), []).append(i)
    delta = diff_weights(spec.d, spec.D, spec.s)
    back = [j for j in range(1, len(delta)) if delta[j]]
    sums = np.eye(h)  # undoes the differencing of the months to come
    for i in range(h):
        for j in back:
            if j <= i:
                sums[i] += delta[j] * sums[i - j]
    for n, same in equal.items():
        y = np.array([series[i] for i in same], dtype=float).reshape(len(same), n)
        with np.errstate(all="ignore"):
            wf, weights, v = _continued(np.array([difference(row, spec.d, spec.D, spec.s) for row in y]), spec, params[same, :-1], h)
            errors = (sums @ weights) * np.sqrt(params[same, -1:] * v)[:, None]
        for i in range(h):
            y = np.column_stack([y, wf[:, i] + sum(delta[j] * y[:, -j] for j in back)])
        means[same], covariances[same] = y[:, n:], errors @ errors.transpose(0, 2, 1)
    return means, covariances


def _continued(w: np.ndarray, spec: Spec, theta: np.ndarray, h: int):
    """Means of the next h values of differenced series (B, m), and how they depend on the errors to come.

    The recursion of :func:`innovations` goes on past the end, with means in place of values.
    Returns means (B, h), weights (B, h, h) of the errors, and the errors' variances (B, h) for sigma2 = 1;
    these are NaN from the first on that isn't positive.
    """
    B, m = w.shape
    a, b, mean = expand(spec, theta)
    gamma = arma_acov(a, b, m + h)
    z = np.concatenate([w - mean[:, None], np.zeros((B, h))], axis=1)
    weights = np.tile(np.eye(h), (B, 1, 1))
    v = np.empty_like(gamma)
    v[:, 0] = gamma[:, 0]
    phi = np.zeros((B, 0))
    for t in range(1, m + h):
        r = (gamma[:, t] - np.einsum("bj,bj->b", phi, gamma[:, t - 1 : 0 : -1])) / v[:, t - 1]
        phi = np.concatenate([phi - r[:, None] * phi[:, ::-1], r[:, None]], axis=1)
        v[:, t] = v[:, t - 1] * (1.0 - r * r)
        if t >= m:
            i = t - m
            z[:, t] = np.einsum("bj,bj->b", phi, z[:, t - 1 :: -1])
            weights[:, i] += np.einsum("bj,bjk->bk", phi[:, :i], weights[:, :i][:, ::-1])
    v[~np.all(v > 0, axis=1)] = np.nan
    return z[:, m:] + mean[:, None], weights, v[:, m:]


# ------------------------------------------------------- many models at once


@dataclass
class _Problem:
    """A series to fit, scaled to unit size, with the columns whose coefficients follow from the rest."""

    spec: Spec
    rows: np.ndarray  # the differenced series, then its regressors and a constant if there is a trend
    sizes: np.ndarray  # what each of these was divided by

    @property
    def k(self) -> int:
        return self.spec.k_arma


def _problem(y, spec: Spec, X=None) -> _Problem | Fit:
    """The problem to solve, or the result for a series that can't be fitted."""
    w = difference(y, spec.d, spec.D, spec.s)
    columns = [] if X is None else [difference(x, spec.d, spec.D, spec.s) for x in np.asarray(X, dtype=float).T]
    if len(w) <= spec.k_params + len(columns):
        return Fit(spec, None, None, len(w), "too_short")
    rows = np.array([w, *columns, *([np.ones(len(w))] if spec.trend else [])])
    if not np.all(np.isfinite(rows)):
        return Fit(spec, None, None, len(w), "failed")
    sizes = np.sqrt(np.mean(rows**2, axis=1))
    sizes[0] = np.std(w)
    sizes[~(sizes > 0)] = 1.0
    return _Problem(replace(spec, trend=False), rows / sizes[:, None], sizes)


def _score(groups: list) -> list:
    """Log-likelihood, variance and coefficients for many parameter rows of many problems in one pass.

    ``groups`` is a list of (problem, parameter rows of its ARMA part); the orders of
    all problems are the same.  Given the rows, the best coefficients of regressors and
    constant are those of least squares between one-step errors, so the search never
    sees them.  Series are zero-padded after their end; each is scored on its own length.
    """
    spec, counts = groups[0][0].spec, [len(x) for _, x in groups]
    Z = np.zeros((max(len(p.rows) for p, _ in groups), max(p.rows.shape[1] for p, _ in groups), len(groups)))
    for i, (p, _) in enumerate(groups):
        Z[: len(p.rows), : p.rows.shape[1], i] = p.rows
    owners = np.repeat(np.arange(len(groups)), counts)
    lengths = np.array([p.rows.shape[1] for p, _ in groups])[owners]
    theta = constrain(spec, np.concatenate([x for _, x in groups]))
    with np.errstate(all="ignore"):
        # Far-out trial points give variances that are no longer positive; they score minus infinity.
        blocks = [slice(i, i + BLOCK) for i in range(0, len(theta), BLOCK)]
        products, logdet = map(np.concatenate, zip(*(error_products(spec, theta[i], Z[:, :, owners[i]], lengths[i]) for i in blocks)))
        beta = np.zeros((len(theta), len(Z) - 1))
        s2 = products[:, 0, 0]
        if len(Z) > 1:
            sound = np.all(np.isfinite(products), axis=(1, 2))
            others = np.where(sound[:, None, None], products[:, 1:, 1:], 0.0)
            beta = np.einsum("bij,bj->bi", np.linalg.pinv(others, rcond=1e-10, hermitian=True), products[:, 1:, 0])
            s2 = s2 - np.einsum("bi,bi->b", beta, products[:, 1:, 0])
        s2 = s2 / lengths
        ll = -0.5 * lengths * (LOG2PI + np.log(s2) + 1.0) - 0.5 * logdet
    ll = np.where(np.isfinite(ll), ll, -np.inf)
    stops = np.cumsum(counts)
    return [(ll[j - c : j], s2[j - c : j], beta[j - c : j]) for j, c in zip(stops, counts)]


def _starts(problems: list[_Problem], number: int) -> list:
    """(problem number, starting point) for every search.

    Half of a mixed problem's starts are corners, where AR and MA parts are both
    strong: maxima at the edge of the region lie there, among poor surroundings.  The
    others are the best of many drawn points that lie apart.
    """
    drawn = np.random.default_rng(5).normal(scale=SPREAD, size=(DRAWN, max(p.k for p in problems)))
    grids = [np.concatenate([np.zeros((1, p.k)), drawn[: DRAWN if p.spec.mixed else DRAWN // 4, : p.k]]) for p in problems]
    chosen = []
    for i, (grid, (ll, _, _)) in enumerate(zip(grids, _score(list(zip(problems, grids))))):
        spec, places, taken = problems[i].spec, np.tanh(grid), []
        if spec.mixed and number > 1:
            for ar, ma in CORNERS[: number // 2]:
                x = np.zeros(spec.k_arma)
                x[[at for at, m in ((0, spec.p), (spec.p + spec.q, spec.P)) if m]] = ar
                x[[at for at, m in ((spec.p, spec.q), (spec.p + spec.q + spec.P, spec.Q)) if m]] = ma
                chosen.append((i, x))
        for j in np.argsort(-ll, kind="stable"):
            if all(np.max(np.abs(places[j] - places[t])) > APART for t in taken):
                taken.append(j)
                if len(taken) == (number - number // 2 if spec.mixed else 1):
                    break
        chosen += [(i, grid[j]) for j in taken]
    return chosen


def _result(p: _Problem, spec: Spec, x: np.ndarray, ll: float, s2: float, beta: np.ndarray, converged: bool) -> Fit:
    """The fit in the units of the series; regressors' coefficients stand before the variance."""
    nobs, scale = p.rows.shape[1], p.sizes[0]
    arma = constrain(p.spec, x[None])[0]
    beta = beta[: len(p.rows) - 1] * scale / p.sizes[1:]
    intercept = []
    if spec.trend:
        a, _, _ = expand(p.spec, arma[None])
        intercept, beta = [beta[-1] * (1.0 - a.sum())], beta[:-1]
    params = np.concatenate([intercept, arma, beta, [s2 * scale * scale]])
    loglik = float(ll) - nobs * math.log(scale)
    if not converged or not np.all(np.isfinite(params)) or not math.isfinite(loglik):
        return Fit(spec, None, None, nobs, "failed")
    return Fit(spec, params, loglik, nobs, "ok", True)


def fit_problems(problems: list, maxiter: int = MAXITER, starts: int = STARTS) -> list[Fit]:
    """Maximum-likelihood fits of many (series, specification[, regressors]) problems of equal orders, in order.

    A likelihood with AR and MA terms of one kind can have several maxima; such a
    problem is searched from the best ``starts`` of many points, and the highest
    maximum counts.  Others start at the best point alone.  A search that reaches no
    maximum in ``maxiter`` steps has failed.
    """
    made = [_problem(*problem) for problem in problems]
    results = [p if isinstance(p, Fit) else Fit(problem[1], None, None, p.rows.shape[1], "failed") for p, problem in zip(made, problems)]
    live = [i for i, p in enumerate(made) if isinstance(p, _Problem)]
    if not live:
        return results
    at = _starts([made[i] for i in live], starts)

    def evaluate(points: list) -> list:
        groups = [(made[live[at[k][0]]], x) for k, x in points]
        return [-ll / p.rows.shape[1] for (p, _), (ll, _, _) in zip(groups, _score(groups))]

    best: dict = {}
    for (i, _), found in zip(at, minimise(evaluate, [start for _, start in at], maxiter, [i for i, _ in at])):
        if np.isfinite(found.value) and (i not in best or found.value < best[i].value):
            best[i] = found
    scored = _score([(made[live[i]], found.x[None]) for i, found in best.items()]) if best else []
    for (i, found), (ll, s2, beta) in zip(best.items(), scored):
        number = live[i]
        results[number] = _result(made[number], problems[number][1], found.x, ll[0], s2[0], beta[0], found.converged)
    return results


def fit(y: np.ndarray, spec: Spec, maxiter: int = MAXITER, X: np.ndarray | None = None) -> Fit:
    """Maximum-likelihood fit of one series, with regressors in the columns of ``X`` if given."""
    return fit_problems([(y, spec, X)], maxiter)[0]


def fit_all(problems: list, maxiter: int = MAXITER, starts: int = STARTS, chunk: int = 128) -> list[Fit]:
    """Fit (series, specification[, regressors]) problems in lock-step chunks of equal orders.

    Where one problem breaks a chunk, its problems are fitted alone and that one fails.
    """

    def fit(part: list) -> list:
        try:
            return fit_problems(part, maxiter, starts)
        except (np.linalg.LinAlgError, FloatingPointError, ValueError, ZeroDivisionError):
            if len(part) == 1:
                return [Fit(part[0][1], None, None, len(part[0][0]), "failed")]
            return [found for problem in part for found in fit([problem])]

    equal: dict[tuple, list] = {}
    for i, (_, spec, *_) in enumerate(problems):
        equal.setdefault((spec.P, spec.Q, spec.p, spec.q, spec.s), []).append(i)
    found: dict[int, Fit] = {}
    for same in equal.values():
        same.sort(key=lambda i: len(problems[i][0]))
        for i in range(0, len(same), chunk):
            part = same[i : i + chunk]
            found.update(zip(part, fit([problems[j] for j in part])))
    return [found[i] for i in range(len(problems))]
