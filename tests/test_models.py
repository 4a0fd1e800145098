"""Elastic net from moments: optimality conditions and agreement with a direct solve."""

import numpy as np
import pandas as pd

from lendscope.operators import elasticnet


def make_data(n=400, p=4, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p)) * np.array([1.0, 20.0, 0.1, 1.0])[:p]
    y = (x[:, 0] * 0.3 - x[:, 2] * 2 + rng.normal(size=n) > 0).astype(float)
    return x, y


def cells_from_rows(x, y, inner):
    rows = []
    for j in np.unique(inner):
        m = inner == j
        xs, ys = x[m], y[m]
        r = {"cohort": 0, "fold": 0, "inner": int(j), "n": int(m.sum()), "sy": ys.sum(),
             "syy": (ys * ys).sum()}
        for i in range(x.shape[1]):
            r[f"sx_{i}"] = xs[:, i].sum()
            r[f"sxy_{i}"] = (xs[:, i] * ys).sum()
            for k in range(i, x.shape[1]):
                r[f"sxx_{i}_{k}"] = (xs[:, i] * xs[:, k]).sum()
        rows.append(r)
    return pd.DataFrame(rows)


def direct_objective(x, y, w, b0, alpha, rho=0.5):
    r = y - b0 - x @ w
    return (r @ r) / (2 * len(y)) + alpha * rho * np.abs(w).sum() + alpha * (1 - rho) * (w @ w) / 2


def test_fit_satisfies_optimality_conditions():
    x, y = make_data()
    inner = np.arange(len(y)) % 5
    cells = cells_from_rows(x, y, inner)
    w, b0, alpha = elasticnet.fit_cv(cells, x.shape[1])
    total = elasticnet.Moments(cells, x.shape[1])
    assert elasticnet.kkt_violation(total, w, alpha) < 1e-6
    # The solution minimises the objective: small perturbations never lower it.
    base = direct_objective(x, y, w, b0, alpha)
    rng = np.random.default_rng(1)
    for _ in range(50):
        dw = rng.normal(size=w.shape) * 1e-4
        assert direct_objective(x, y, w + dw, b0, alpha) >= base - 1e-12


def test_moments_give_the_direct_validation_error():
    x, y = make_data(n=120)
    cells = cells_from_rows(x, y, np.zeros(len(y), dtype=int))
    m = elasticnet.Moments(cells, x.shape[1])
    w = np.array([0.1, -0.01, 0.5, 0.0])
    direct = ((y - 0.2 - x @ w) ** 2).sum()
    assert abs(m.sse(w, 0.2) - direct) < 1e-8 * (1 + direct)


def test_small_cohorts_get_an_intercept_only_model():
    x, y = make_data(n=4)
    cells = cells_from_rows(x, y, np.arange(4) % 5)
    w, b0, alpha = elasticnet.fit_cv(cells, x.shape[1])
    assert np.all(w == 0) and abs(b0 - y.mean()) < 1e-12 and alpha is None


def test_alpha_max_zeroes_all_weights():
    x, y = make_data()
    cells = cells_from_rows(x, y, np.zeros(len(y), dtype=int))
    gram, cov, _, _ = elasticnet.Moments(cells, x.shape[1]).centred()
    grid = elasticnet.alpha_grid(cov)
    assert len(grid) == 100 and abs(grid[-1] / grid[0] - 1e-3) < 1e-12
    assert np.all(elasticnet.coordinate_descent(gram, cov, grid[0]) == 0)
    assert np.any(elasticnet.coordinate_descent(gram, cov, grid[1]) != 0)
