"""Per-cohort elastic-net linear models with inner cross-validation.

The objective, with rho = 0.5, a free intercept and no standardisation, is

    RSS / (2n) + alpha * rho * |w|_1 + alpha * (1 - rho) * |w|^2 / 2.

Everything the fit needs is a set of sufficient statistics: n, sums of x and
y, X'X, X'y and y'y.  One distributed aggregation computes them for every
(cohort, outer fold, inner fold) cell; any training or validation set is a
sum of cells.  The per-cohort solver therefore receives a few dozen rows of
moments, never borrower rows, however large the table, and a hot cohort costs
the aggregation nothing extra.  Coordinate descent runs on the centred Gram
matrix; validation MSE is evaluated from the held-out cell's moments.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.snapshot import seeded_hash
from lendscope.session import ship_package

L1_RATIO = 0.5
N_ALPHAS = 100
ALPHA_RANGE = 1e-3
INNER_FOLDS = 5
MIN_ROWS = 5
CD_TOL = 1e-13       # final refit: tight enough for the optimality conditions
PATH_TOL = 1e-9      # penalty path of the inner folds: only their errors are compared
CD_MAX_ITER = 100_000
ALL_FOLDS = -1  # "fold" of the model fitted on all rows


def inner_fold(seed: int, k: int = INNER_FOLDS, key: str = "entity_id"):
    """Hashed inner-fold number in 0..k-1, independent of the outer folds."""
    h = seeded_hash(seed, key)
    return (F.conv(F.substring(h, 1, 8), 16, 10).cast("long") % k).cast("int")


def moments(df: DataFrame, features: list[str], label: str = "target",
            group: tuple[str, ...] = ("cohort", "fold", "inner")) -> DataFrame:
    """Sufficient statistics per ``group`` cell, in one partial aggregation."""
    p = len(features)
    x = [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    aggs += [F.sum(x[i]).alias(f"sx_{i}") for i in range(p)]
    aggs += [F.sum(x[i] * y).alias(f"sxy_{i}") for i in range(p)]
    aggs += [F.sum(x[i] * x[j]).alias(f"sxx_{i}_{j}") for i in range(p) for j in range(i, p)]
    return df.groupBy(*group).agg(*aggs)


class Moments:
    """Sums of a set of cells, as NumPy arrays."""

    def __init__(self, rows: pd.DataFrame, p: int):
        self.n = float(rows["n"].sum())
        self.sy = float(rows["sy"].sum())
        self.syy = float(rows["syy"].sum())
        self.sx = np.array([rows[f"sx_{i}"].sum() for i in range(p)], dtype=float)
        self.sxy = np.array([rows[f"sxy_{i}"].sum() for i in range(p)], dtype=float)
        sxx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                sxx[i, j] = sxx[j, i] = rows[f"sxx_{i}_{j}"].sum()
        self.sxx = sxx

    def centred(self):
        mx, my = self.sx / self.n, self.sy / self.n
        gram = self.sxx / self.n - np.outer(mx, mx)
        cov = self.sxy / self.n - mx * my
        return gram, cov, mx, my

    def sse(self, w: np.ndarray, b0: float) -> float:
        """Sum of squared errors of ``b0 + x'w`` over these cells."""
        return float(self.syy - 2 * b0 * self.sy - 2 * w @ self.sxy + self.n * b0 * b0
                     + 2 * b0 * w @ self.sx + w @ self.sxx @ w)


def coordinate_descent(gram: np.ndarray, cov: np.ndarray, alpha: float, rho: float = L1_RATIO,
                       w0: np.ndarray | None = None, tol: float = CD_TOL,
                       max_iter: int = CD_MAX_ITER) -> np.ndarray:
    """Minimise ``w'Gw/2 - c'w + alpha*rho*|w|_1 + alpha*(1-rho)*|w|^2/2``.

    Cyclic coordinate descent with soft thresholding.  The problem has one
    coordinate per model term (a handful), so plain Python floats are faster
    than NumPy calls per coordinate.
    """
    p = len(cov)
    g = [list(map(float, row)) for row in np.asarray(gram)]
    c = [float(v) for v in cov]
    w = [0.0] * p if w0 is None else [float(v) for v in w0]
    l1, l2 = alpha * rho, alpha * (1 - rho)
    denom = [g[j][j] + l2 for j in range(p)]
    limit = tol * max(1.0, max((abs(v) for v in c), default=1.0))
    for _ in range(max_iter):
        biggest = 0.0
        for j in range(p):
            if denom[j] <= 0:
                continue
            row = g[j]
            r = c[j] - sum(row[k] * w[k] for k in range(p)) + row[j] * w[j]
            new = (r - l1 if r > l1 else r + l1 if r < -l1 else 0.0) / denom[j]
            change = abs(new - w[j])
            if change > biggest:
                biggest = change
            w[j] = new
        if biggest <= limit:
            break
    return np.array(w)


def alpha_grid(cov: np.ndarray, rho: float = L1_RATIO, n_alphas: int = N_ALPHAS,
               ratio: float = ALPHA_RANGE) -> np.ndarray:
    """Log-spaced penalties from the smallest all-zero one down to ``ratio`` of it."""
    alpha_max = float(np.max(np.abs(cov))) / rho if len(cov) else 0.0
    if alpha_max <= 0:
        return np.array([])
    return np.logspace(np.log10(alpha_max), np.log10(alpha_max * ratio), n_alphas)


def fit_path(train: Moments, alphas: np.ndarray) -> list[tuple[np.ndarray, float]]:
    gram, cov, mx, my = train.centred()
    w = np.zeros(len(cov))
    out = []
    for a in alphas:
        w = coordinate_descent(gram, cov, a, w0=w, tol=PATH_TOL)
        out.append((w.copy(), my - mx @ w))
    return out


def fit_cv(cells: pd.DataFrame, p: int, inner_folds: int = INNER_FOLDS
           ) -> tuple[np.ndarray, float, float | None] | None:
    """Penalty by inner CV on ``cells``, refit on all of them.

    Returns ``(w, intercept, alpha)``; intercept-only below ``MIN_ROWS`` rows
    (alpha NULL); None with no rows at all.
    """
    total = Moments(cells, p)
    if total.n == 0:
        return None
    if total.n < MIN_ROWS:
        return np.zeros(p), total.sy / total.n, None
    gram, cov, mx, my = total.centred()
    alphas = alpha_grid(cov)
    if len(alphas) == 0:
        return np.zeros(p), my, 0.0
    errors = np.zeros(len(alphas))
    used = 0
    for j in range(inner_folds):
        val_cells = cells[cells["inner"] == j]
        train_cells = cells[cells["inner"] != j]
        val, train = Moments(val_cells, p), Moments(train_cells, p)
        if val.n == 0 or train.n == 0:
            continue
        used += 1
        for idx, (w, b0) in enumerate(fit_path(train, alphas)):
            errors[idx] += val.sse(w, b0) / val.n
    best = float(alphas[int(np.argmin(errors))]) if used else float(alphas[-1])
    w = coordinate_descent(gram, cov, best)
    return w, my - mx @ w, best


def model_schema() -> str:
    return "cohort int, fold int, term string, coef double, alpha double"


def fit_models(cells: DataFrame, features: list[str], outer_folds: list[int]) -> DataFrame:
    """Per cohort: the model on all rows (fold -1) and one per held-out fold.

    ``cells`` are the moments by (cohort, fold, inner).  Each group passed to
    ``applyInPandas`` is one cohort's cells: at most folds x inner folds rows.
    """
    p = len(features)
    terms = ["intercept", *features]

    def per_cohort(pdf: pd.DataFrame) -> pd.DataFrame:
        cohort = int(pdf["cohort"].iloc[0])
        rows = []
        for held in [ALL_FOLDS, *outer_folds]:
            train = pdf if held == ALL_FOLDS else pdf[pdf["fold"] != held]
            fit = fit_cv(train, p)
            if fit is None:
                continue
            w, b0, alpha = fit
            for term, coef in zip(terms, [b0, *w]):
                rows.append((cohort, held, term, float(coef), alpha))
        return pd.DataFrame(rows, columns=["cohort", "fold", "term", "coef", "alpha"])

    ship_package(cells.sparkSession)
    return cells.groupBy("cohort").applyInPandas(per_cohort, model_schema())


def kkt_violation(train: Moments, w: np.ndarray, alpha: float, rho: float = L1_RATIO) -> float:
    """Largest violation of the elastic-net optimality conditions."""
    gram, cov, _, _ = train.centred()
    grad = cov - gram @ w - alpha * (1 - rho) * w
    worst = 0.0
    for j, wj in enumerate(w):
        if wj != 0:
            worst = max(worst, abs(grad[j] - alpha * rho * np.sign(wj)))
        else:
            worst = max(worst, max(abs(grad[j]) - alpha * rho, 0.0))
    return worst
