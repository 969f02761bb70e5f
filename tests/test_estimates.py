"""Standard errors and suggested orders on small made-up series."""

import numpy as np

from monthcast.functions import sarima


def test_standard_errors_do_not_depend_on_the_scale():
    noise = np.random.default_rng(3).normal(size=121)
    y = np.cumsum(noise[1:] + 0.5 * noise[:-1])
    spec = sarima.Spec(1, 1, 1, 0, 0, 0, 12)
    params = np.array([0.1, 0.4, 1.0])
    small = np.array([0.1, 0.4, 1e-8])
    errors = sarima.opg_std_errors(y, spec, params)
    assert np.allclose(errors[:2], sarima.opg_std_errors(y * 1e-4, spec, small)[:2], rtol=1e-3)
