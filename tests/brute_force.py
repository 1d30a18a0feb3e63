"""Naive reference implementations used to validate the optimised numerical methods."""

import math

import numpy as np
import pandas as pd


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def standardise(df: pd.DataFrame, reference_df: pd.DataFrame) -> np.ndarray:
    """Standardise ``df`` by the mean and population standard deviation of ``reference_df``; fill NaNs with 0."""
    scales = reference_df.std(ddof=0).where(
        reference_df.max() - reference_df.min() >= 1e-9, 1.0
    )
    return ((df - reference_df.mean()) / scales).fillna(0.0).to_numpy()


def elastic_net(
    x: np.ndarray, y, penalty: float, l1_ratio: float
) -> tuple[np.ndarray, float]:
    """Fit an elastic net by coordinate descent and return the weights and intercept."""
    y = np.asarray(y)
    centred = x - x.mean(axis=0)
    gram = centred.T @ centred / len(x)
    xy_cov = centred.T @ (y - y.mean()) / len(x)
    weights = np.zeros(x.shape[1])
    for _ in range(100_000):
        previous_weights = weights.copy()
        for j in np.flatnonzero(np.diag(gram) > 1e-18):
            residual_cov = xy_cov[j] - gram[j] @ weights + gram[j, j] * weights[j]
            soft_thresholded = math.copysign(
                max(abs(residual_cov) - penalty * l1_ratio, 0.0), residual_cov
            )
            weights[j] = soft_thresholded / (gram[j, j] + penalty * (1 - l1_ratio))
        if np.abs(weights - previous_weights).max() < 1e-10:
            return weights, y.mean() - x.mean(axis=0) @ weights
    raise AssertionError("Coordinate descent did not converge.")


def ridge(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Fit a ridge regression and return the unpenalised intercept followed by the weights."""
    design = np.column_stack([np.ones(len(x)), x])
    return np.linalg.solve(
        design.T @ design + np.diag([0.0] + [penalty] * x.shape[1]), design.T @ y
    )


def ridge_leave_one_out_mse(x: np.ndarray, y: np.ndarray, penalty: float) -> float:
    """Compute the leave-one-out mean squared error by refitting once per held-out sample."""
    fits = (
        ridge(np.delete(x, i, axis=0), np.delete(y, i), penalty) for i in range(len(x))
    )
    return float(
        np.mean(
            [
                (fit[0] + row @ fit[1:] - label) ** 2
                for fit, row, label in zip(fits, x, y)
            ]
        )
    )


def dickey_fuller(y: np.ndarray) -> tuple[int, float] | None:
    """Return the augmented Dickey-Fuller lag order and statistic, using one OLS fit per candidate order."""

    def fit_ols(lags: int, start: int):
        diffs = np.diff(y)
        rows = [[y[t], 1.0, *diffs[t - lags : t]] for t in range(start, len(diffs))]
        x, target = np.array(rows), diffs[start:]
        x = x / np.where(x.any(axis=0), np.linalg.norm(x, axis=0), 1.0)
        x_pinv = np.linalg.pinv(x)
        return x, target, x_pinv, np.sum((target - x @ x_pinv @ target) ** 2)

    if len(y) < 24:
        return None
    max_lags = min(math.ceil(12 * (len(y) / 100) ** 0.25), len(y) // 2 - 2)
    x, target, _, rss = fit_ols(max_lags, max_lags)
    if np.linalg.matrix_rank(x, tol=1e-9) < x.shape[1] or rss <= 1e-18 * (
        target @ target
    ):
        return None
    lags = min(
        range(max_lags + 1),
        key=lambda p: len(target) * math.log(fit_ols(p, max_lags)[3]) + 2 * p,
    )
    x, target, x_pinv, rss = fit_ols(lags, lags)
    return lags, x_pinv[0] @ target / math.sqrt(
        rss / (len(x) - x.shape[1]) * (x_pinv[0] @ x_pinv[0])
    )


def yule_walker_last_coefficient(acf: np.ndarray, order: int) -> float:
    """Solve the Yule-Walker equations of the given order and return the last coefficient."""
    lags = np.arange(order)
    return (
        np.linalg.solve(acf[np.abs(lags[:, None] - lags)], acf[1 : order + 1])[-1]
        if order
        else 1.0
    )


def gaussian_kernel_density(values: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """Evaluate a Gaussian kernel density estimate on ``grid``, using Scott's rule for the bandwidth."""
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
    return kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
