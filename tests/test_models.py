"""Model solvers against closed forms, independent calculations and seeded series."""

from __future__ import annotations

import math

import numpy as np
import pytest
from monthcast.functions import sarima as S
from monthcast.functions.search import minimise
from monthcast.functions.distributions import norm_ppf


def simulate_sarima(n, phi=0.4, Theta=-0.6, sd=0.05, seed=0):
    rng = np.random.default_rng(seed)
    e = rng.standard_normal(n + 100) * sd
    w = np.zeros(n + 100)
    for t in range(13, n + 100):
        w[t] = phi * w[t - 1] + e[t] + Theta * e[t - 12]
    y = np.zeros(n + 100)
    for t in range(n + 100):
        y[t] = w[t] + (y[t - 1] if t >= 1 else 0) + (y[t - 12] if t >= 12 else 0) - (y[t - 13] if t >= 13 else 0)
    return y[100:] + 4.0


def test_random_walk_prediction_closed_form():
    y = np.array([1, 3, 2, 5, 4.0])
    spec = S.Spec(0, 1, 0, 0, 0, 0, 12, False)
    f = S.fit(y, spec)
    assert f.status == "ok" and f.params[-1] == pytest.approx(3.75)
    mean, se = S.predict(y, spec, f.params, 4)
    assert np.allclose(mean, 4.0)
    assert np.allclose(se**2, 3.75 * np.arange(1, 5))


def test_arma_autocovariance_matches_closed_form():
    phi, theta = 0.6, 0.3
    g = S.arma_acov(np.array([[phi]]), np.array([[theta]]), 6)[0]
    g0 = (1 + 2 * phi * theta + theta**2) / (1 - phi**2)
    g1 = (1 + phi * theta) * (phi + theta) / (1 - phi**2)
    assert g[0] == pytest.approx(g0) and g[1] == pytest.approx(g1)
    assert np.allclose(g[2:], g1 * phi ** np.arange(1, 5))


def test_likelihood_equals_dense_gaussian():
    rng = np.random.default_rng(3)
    w = rng.standard_normal(40)
    f = S.fit(w, S.Spec(1, 0, 1, 0, 0, 0, 12, False))
    phi, theta, s2 = f.params
    gam = S.arma_acov(np.array([[phi]]), np.array([[theta]]), 40)[0]
    G = gam[np.abs(np.arange(40)[:, None] - np.arange(40)[None, :])] * s2
    sign, logdet = np.linalg.slogdet(G)
    direct = -0.5 * (40 * math.log(2 * math.pi) + logdet + w @ np.linalg.solve(G, w))
    assert f.loglik == pytest.approx(direct, rel=1e-8)


def highest_of_many_searches(y: np.ndarray, spec: S.Spec, searches: int = 30) -> float:
    """The best likelihood from starts drawn over the whole range of parameters."""
    draw = np.random.default_rng(8)
    problem = S._problem(y, spec)
    evaluate = lambda points: [-ll / problem.rows.shape[1] for ll, _, _ in S._score([(problem, x) for _, x in points])]
    ends = minimise(evaluate, list(draw.normal(scale=1.5, size=(searches, problem.k))), 80)
    n = problem.rows.shape[1]
    return max(-end.value * n for end in ends) - n * math.log(problem.sizes[0])


@pytest.mark.parametrize("spec", [S.Spec(1, 1, 1, 1, 1, 0), S.Spec(2, 1, 1, 0, 1, 0), S.Spec(0, 1, 1, 0, 1, 0)])
def test_no_search_finds_a_higher_likelihood(spec):
    """On made-up prices whose AR and MA parts nearly cancel, as on real ones."""
    for seed in range(5):
        y = simulate_sarima(117, seed=seed)
        assert S.fit(y, spec).loglik >= highest_of_many_searches(y, spec) - 0.01


def test_regressors_are_recovered_whatever_their_scale():
    draw = np.random.default_rng(2)
    x = np.cumsum(draw.normal(size=(150, 2)), axis=0)
    y = simulate_sarima(150, seed=4) + x @ [3.0, -0.5]
    spec = S.Spec(1, 1, 0, 0, 1, 1, 12)
    one, other = S.fit(y, spec, X=x), S.fit(y, spec, X=x * [1e-6, 1e5])
    assert np.allclose(one.params[2:4], [3.0, -0.5], atol=0.4)
    assert np.allclose(one.params[2:4], other.params[2:4] * [1e-6, 1e5], rtol=1e-4)
    assert one.loglik == pytest.approx(other.loglik, abs=1e-6)


def test_seasonal_model_parameters_are_recovered():
    y = simulate_sarima(600)
    f = S.fit(y, S.Spec(1, 1, 0, 0, 1, 1, 12, False), maxiter=200)
    assert f.status == "ok"
    assert abs(f.params[0] - 0.4) < 0.1 and abs(f.params[1] + 0.6) < 0.1


def test_prediction_ignores_values_after_the_origin():
    y = simulate_sarima(117, seed=5)
    spec = S.Spec(1, 1, 0, 0, 1, 1, 12, False)
    f = S.fit(y[:100], spec)
    changed = y.copy()
    changed[100:] += 5.0
    g = S.fit(changed[:100], spec)
    assert np.allclose(S.predict(y[:100], spec, f.params, 12)[0], S.predict(changed[:100], spec, g.params, 12)[0])


def test_short_and_constant_series_get_a_status():
    spec = S.Spec(1, 1, 0, 0, 1, 1, 12, False)
    assert S.fit(np.arange(10.0), spec).status == "too_short"
    assert S.fit(np.full(60, 2.0), spec).status in ("ok", "failed")


def test_normal_quantile_is_accurate():
    assert norm_ppf(0.975) == pytest.approx(1.959963984540054, abs=1e-9)
    assert norm_ppf(0.01) == pytest.approx(-2.3263478740408408, abs=1e-9)
