"""Linear models fitted from row aggregates whose size depends only on the number of dimensions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

LASSO_TOLERANCE, MAX_LASSO_STEPS = 1e-3, 20_000
SVR_EPSILON = 0.1
# SVR stops early when no objective's relative improvement over SVR_PATIENCE passes exceeds SVR_TOLERANCE.
SVR_PATIENCE = 3
SVR_TOLERANCE = 1e-3
MAX_SVR_PASSES = 200


def product_sums(inputs: np.ndarray, targets: np.ndarray | None = None) -> np.ndarray:
    """Return the Gram matrix of [1, inputs, targets]. Results can be summed across blocks of rows."""
    columns = np.column_stack(
        [np.ones(len(inputs)), inputs] + ([] if targets is None else [targets])
    )
    return columns.T @ columns


@dataclass
class Moments:
    """Means and covariances from `product_sums`. Covariances cover the non-constant inputs, indexed by `live`."""

    count: int
    live: np.ndarray
    input_mean: np.ndarray
    target_mean: np.ndarray
    target_variance: np.ndarray
    covariance: np.ndarray
    cross: np.ndarray

    @classmethod
    def of(cls, sums: np.ndarray, targets: int = 0) -> Moments:
        count = sums[0, 0]
        num_inputs = len(sums) - 1 - targets
        mean = sums[0, 1:] / count
        covariance = sums[1:, 1:] / count - np.outer(mean, mean)
        variance = covariance.diagonal()
        varying_features = np.flatnonzero(
            variance[:num_inputs] > 1e-13 * mean[:num_inputs] ** 2
        )
        return cls(
            int(count),
            varying_features,
            mean[:num_inputs],
            mean[num_inputs:],
            variance[num_inputs:].clip(0),
            covariance[np.ix_(varying_features, varying_features)],
            covariance[varying_features, num_inputs:],
        )

    def affine(self, varying_weights: np.ndarray, output_mean: np.ndarray) -> Affine:
        """Build a model from the non-constant inputs' weights that maps the mean input to `output_mean`."""
        weights = np.zeros((len(self.input_mean), varying_weights.shape[1]))
        weights[self.live] = varying_weights
        return Affine(weights, output_mean - self.input_mean @ weights)


@dataclass
class Affine:
    """A linear map with an intercept; each column of `weights` gives one output."""

    weights: np.ndarray
    intercept: np.ndarray

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights + self.intercept


class FitResult(NamedTuple):
    """A fitted model with its objective per output, iteration count and convergence status."""

    model: Affine
    objectives: np.ndarray
    steps: int
    converged: bool


def fit_pca(moments: Moments, count: int = 2) -> Affine:
    """Fit a projection onto the top principal components, each signed so its largest loading is positive."""
    components = np.zeros((len(moments.live), count))
    if len(moments.live):
        leading = np.linalg.eigh(moments.covariance)[1][:, ::-1][:, :count]
        max_indices = np.abs(leading).round(12).argmax(axis=0)
        components[:, : leading.shape[1]] = leading * np.sign(
            leading[max_indices, np.arange(len(max_indices))]
        )
    return moments.affine(components, np.zeros(count))


def _inverse(matrix: np.ndarray) -> np.ndarray:
    # Starting Spark forks the process, which stops OpenBLAS's threads. OpenBLAS 0.3.30 hangs if an
    # inversion restarts them, so run a matrix multiplication first.
    np.matmul(np.eye(256), np.eye(256))
    return np.linalg.inv(matrix)


def _lasso_bounds(
    moments: Moments, weights: np.ndarray, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the primal objective at `weights` and a dual lower bound on its minimum, per target."""
    neg_gradient = moments.cross - moments.covariance @ weights
    explained = (weights * moments.cross).sum(axis=0)
    mse = moments.target_variance - explained - (weights * neg_gradient).sum(axis=0)
    dual_scale = alpha / np.maximum(np.abs(neg_gradient).max(axis=0), alpha)
    lower_bound = (
        dual_scale * (moments.target_variance - explained) - dual_scale**2 * mse / 2
    )
    return mse / 2 + alpha * np.abs(weights).sum(axis=0), lower_bound


def fit_lasso(
    moments: Moments, alpha: float = 1.0, max_steps: int = MAX_LASSO_STEPS
) -> FitResult:
    """Minimise half the mean squared error plus `alpha` times the L1 norm of the weights.

    Runs ADMM on standardised inputs, with each feature's `rho` proportional to its L1 penalty,
    until the relative duality gap is within `LASSO_TOLERANCE` or `max_steps` is reached.
    """
    if alpha <= 0 or max_steps <= 0:
        raise ValueError(
            f"alpha and max_steps must be positive, not {alpha} and {max_steps}"
        )
    if not len(moments.live) or not moments.target_variance.any():
        constant_model = moments.affine(
            np.zeros_like(moments.cross), moments.target_mean
        )
        return FitResult(constant_model, moments.target_variance / 2, 0, True)
    scale = np.sqrt(moments.covariance.diagonal())[:, None]
    threshold = np.sqrt(moments.target_variance.mean()) / 20
    rho = (alpha / scale / threshold).ravel()
    inverse = _inverse(moments.covariance / scale / scale.T + np.diag(rho))
    ridge_weights = inverse @ (moments.cross / scale)
    update_matrix = inverse * rho
    sparse, dual = np.zeros_like(ridge_weights), np.zeros_like(ridge_weights)
    for step in range(1, max_steps + 1):
        dense = ridge_weights + np.column_stack(
            [update_matrix @ column for column in (sparse - dual).T]
        )
        relaxed = 1.7 * dense - 0.7 * sparse + dual
        dual = relaxed.clip(-threshold, threshold)
        sparse = relaxed - dual
        if step % 10 == 0 or step == max_steps:
            objective, _ = _lasso_bounds(moments, sparse / scale, alpha)
            _, lower_bound = _lasso_bounds(moments, dense / scale, alpha)
            if converged := bool(
                (objective <= lower_bound * (1 + LASSO_TOLERANCE)).all()
            ):
                break
    return FitResult(
        moments.affine(sparse / scale, moments.target_mean), objective, step, converged
    )


def svr_sums(
    inputs: np.ndarray, targets: np.ndarray, model: Affine, smoothing: np.ndarray
) -> np.ndarray:
    """Aggregate a block for one pass of `fit_linear_svr`: per output, sum the loss, the smoothed
    loss's derivatives, and their products with the inputs. Results can be summed across blocks.
    """
    residuals = np.tile(targets, len(model.intercept) // targets.shape[1]) - model(
        inputs
    )
    losses = (np.abs(residuals) - SVR_EPSILON).clip(0)
    derivatives = np.sign(residuals) * (losses / smoothing).clip(max=1)
    return np.vstack(
        [losses.sum(axis=0), derivatives.sum(axis=0), inputs.T @ derivatives]
    )


def fit_linear_svr(
    moments: Moments,
    c_values: Sequence[float],
    compute_sums: Callable[[Affine, np.ndarray], np.ndarray],
    max_passes: int = MAX_SVR_PASSES,
) -> FitResult:
    """Fit a support vector regression per C value and target, until convergence or `max_passes`.

    The objective is half the squared L2 norm of the weights plus C times the epsilon-insensitive
    loss. Each pass reduces the loss smoothing and takes a step sized by the curvature bound, so
    all models share one eigendecomposition and a single `compute_sums` call per pass. Outputs
    are ordered by C value, then target.
    """
    penalty = np.repeat(c_values, len(moments.target_mean)).astype(float)
    eigenvalues, eigenvectors = np.linalg.eigh(moments.count * moments.covariance)
    output_mean = np.tile(moments.target_mean, len(c_values))
    smoothing = np.tile(np.sqrt(moments.target_variance), len(c_values)) + SVR_EPSILON
    weights = np.zeros((len(moments.live), len(penalty)))
    best, best_weights, best_output_mean = (
        np.full(len(penalty), np.inf),
        weights,
        output_mean,
    )
    history, converged = [], False
    while not converged and len(history) < max_passes:
        sums = compute_sums(moments.affine(weights, output_mean), smoothing)
        objective = (weights**2).sum(axis=0) / 2 + penalty * sums[0]
        improved = objective < best
        best, best_weights, best_output_mean = (
            np.where(improved, new, old)
            for new, old in (
                (objective, best),
                (weights, best_weights),
                (output_mean, best_output_mean),
            )
        )
        centred_sums = (sums[2:] - np.outer(moments.input_mean, sums[1]))[moments.live]
        curvature = 1 + eigenvalues.clip(0)[:, None] * penalty / smoothing
        weights = weights + eigenvectors @ (
            eigenvectors.T @ (penalty * centred_sums - weights) / curvature
        )
        output_mean = output_mean + smoothing * sums[1] / moments.count
        smoothing = 0.75 * smoothing
        converged = len(history) >= SVR_PATIENCE and bool(
            (best >= history[-SVR_PATIENCE] * (1 - SVR_TOLERANCE)).all()
        )
        history.append(best)
    return FitResult(
        moments.affine(best_weights, best_output_mean), best, len(history), converged
    )
