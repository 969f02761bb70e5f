"""The likelihood that model searches use, against the one-step errors of the full recursion."""

import time

import numpy as np
import pytest

from monthcast.functions import sarima as S


@pytest.mark.parametrize("spec", [S.Spec(1, 1, 0, 0, 1, 1), S.Spec(2, 1, 1, 1, 1, 0), S.Spec(0, 0, 2, 0, 0, 1), S.Spec(0, 1, 0, 0, 0, 0)])
def test_products_of_errors_equal_those_of_the_recursion(spec):
    draw = np.random.default_rng(0)
    lengths = np.array([60, 41, 13, 6])
    theta = S.constrain(spec, draw.normal(size=(len(lengths), spec.k_arma)))
    z = draw.normal(size=(2, 60, len(lengths))) * (np.arange(60)[:, None] < lengths)
    products, logdet = S.error_products(spec, theta, z, lengths)
    a, b, _ = S.expand(spec, theta)
    for i, n in enumerate(lengths):
        e, v = S.innovations(S.arma_acov(a[i : i + 1], b[i : i + 1], n), z[None, :, :n, i])
        e = e[0] / np.sqrt(v[0])
        assert np.allclose(products[i], e @ e.T) and np.isclose(logdet[i], np.log(v).sum())


def test_scoring_a_model_takes_much_less_than_the_recursion():
    draw = np.random.default_rng(1)
    spec = S.Spec(2, 1, 1, 0, 1, 0)
    problem = S._problem(np.cumsum(draw.normal(size=130)), spec)
    x = draw.normal(size=(1000, spec.k_arma))
    a, b, _ = S.expand(spec, S.constrain(spec, x))
    w = np.tile(problem.rows[0], (len(x), 1))

    def seconds(work) -> float:
        taken = []
        for _ in range(5):
            start = time.process_time()
            work()
            taken.append(time.process_time() - start)
        return min(taken)

    assert 2 * seconds(lambda: S._score([(problem, x)])) < seconds(lambda: S.innovations(S.arma_acov(a, b, w.shape[1]), w))


def test_many_models_are_judged_as_each_alone():
    """On made-up series of different lengths."""
    draw = np.random.default_rng(2)
    spec = S.Spec(1, 1, 0, 0, 1, 1)
    series = [np.cumsum(draw.normal(size=n)) for n in (80, 117, 40)]
    params = np.array([[0.3, -0.5, 1.0], [-0.2, 0.1, 2.0], [0.6, -0.8, 0.5]])
    errors, residuals = S.standard_errors(series, spec, params), S.standardized_residuals(series, spec, params)
    for i, y in enumerate(series):
        assert np.allclose(errors[i], S.opg_std_errors(y, spec, params[i]), rtol=1e-4)
        w = S.difference(y, 1, 1, 12)
        a, b, _ = S.expand(spec, params[i : i + 1, :-1])
        covariance = S.arma_acov(a, b, len(w))[0][np.abs(np.subtract.outer(np.arange(len(w)), np.arange(len(w))))]
        assert np.allclose(residuals[i], np.linalg.solve(np.linalg.cholesky(covariance * params[i, -1]), w))


def test_searches_read_the_likelihood_few_times(monkeypatch):
    """On made-up series; several searches of one likelihood that meet go on as one."""
    draw = np.random.default_rng(4)
    series = [np.cumsum(draw.normal(size=117)) for _ in range(10)]
    score, read = S._score, []
    monkeypatch.setattr(S, "_score", lambda groups: read.append(sum(len(x) for _, x in groups)) or score(groups))
    for spec, most in ((S.Spec(1, 1, 0, 0, 1, 1), 150), (S.Spec(1, 1, 1, 1, 1, 0), 1700)):
        read.clear()
        assert all(fit.status == "ok" for fit in S.fit_all([(y, spec) for y in series]))
        assert sum(read) < most * len(series)
