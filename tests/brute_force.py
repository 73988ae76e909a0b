"""Brute-force reference implementations used to verify the numeric and text jobs."""

from __future__ import annotations

import math
import re
from functools import cache, reduce

import numpy as np

from skerry.functions.tokens import PUNCTUATION
from tests.support import read_input_rows


def valid_images(source: str) -> list[dict]:
    images = sorted(
        read_input_rows(source, "digit_images"), key=lambda image: image["image_id"]
    )
    return [
        image
        for image in images
        if len(image["pixels"] or ()) == 784 and None not in image["pixels"]
    ]


def images_with_coordinates(source: str) -> list[dict]:
    return [
        image
        for image in valid_images(source)
        if None not in (image["map_x"], image["map_y"])
    ]


def squared_distances(points: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances, with infinity on the diagonal."""
    squared_norms = (points**2).sum(axis=1)
    sq_distances = (
        squared_norms[:, None] + squared_norms - 2 * points @ points.T
    ).clip(0)
    np.fill_diagonal(sq_distances, np.inf)
    return sq_distances


def manhattan_distances(points: np.ndarray) -> np.ndarray:
    distances = np.array([np.abs(points - point).sum(axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances


def bisect(is_below, low: float, high: float) -> float:
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if is_below(middle) else (low, middle)
    return middle


def affinities(
    pixels: np.ndarray, perplexity: int = 20
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symmetric affinity matrix and the adjacency mask of the symmetrised k-NN graph."""
    conditional_p = np.zeros((len(pixels),) * 2)
    adjacency = np.zeros((len(pixels),) * 2, dtype=bool)
    for i, sq_distances in enumerate(squared_distances(pixels)):
        nearest = sq_distances.argsort(kind="stable")[
            : min(3 * perplexity + 1, len(pixels) - 1)
        ]

        def gaussian(log_precision: float) -> np.ndarray:
            weights = np.exp(
                -math.exp(log_precision) * (sq_distances[nearest] - sq_distances.min())
            )
            return weights / weights.sum()

        def exceeds_perplexity(log_precision: float) -> bool:
            p = gaussian(log_precision)
            return -(p[p > 0] * np.log(p[p > 0])).sum() > math.log(perplexity)

        conditional_p[i, nearest], adjacency[i, nearest] = (
            gaussian(bisect(exceeds_perplexity, -60, 20)),
            True,
        )
    return (conditional_p + conditional_p.T) / (
        2 * len(pixels)
    ), adjacency | adjacency.T


def kl_divergence(pixels: np.ndarray, embedding: np.ndarray) -> float:
    p = affinities(pixels)[0]
    kernel = 1 / (1 + squared_distances(embedding))
    return (p[p > 0] * np.log(p[p > 0] / (kernel[p > 0] / kernel.sum()))).sum()


def tsne(
    pixels: np.ndarray,
    init: np.ndarray,
    exaggeration: float = 4,
    learning_rate: float = 400,
) -> np.ndarray:
    """Run 1,000 iterations of standard t-SNE with exact all-pairs gradients."""
    p = affinities(pixels)[0]
    embedding = init
    velocity = np.zeros_like(init)
    gains = np.ones_like(init)
    for iteration in range(1_000):
        kernel = 1 / (1 + squared_distances(embedding))
        is_early_phase = iteration < 250
        forces = (
            p * (exaggeration if is_early_phase else 1) - kernel / kernel.sum()
        ) * kernel
        gradient = 4 * (
            forces.sum(axis=1, keepdims=True) * embedding - forces @ embedding
        )
        gains = np.where(gradient * velocity < 0, gains + 0.2, gains * 0.8).clip(0.01)
        velocity = (
            0.5 if is_early_phase else 0.8
        ) * velocity - learning_rate * gains * gradient
        embedding = embedding + velocity
    return embedding


def trustworthiness(
    pixels: np.ndarray, embedding: np.ndarray, k: int = 10, distances=squared_distances
) -> float:
    """Return the trustworthiness score: 1 if each point's k nearest neighbours match in embedding and pixel space."""
    n = len(pixels)
    ranks = distances(pixels).argsort(axis=1).argsort(axis=1) + 1
    neighbour_ranks = np.take_along_axis(
        ranks, squared_distances(embedding).argsort(axis=1)[:, :k], 1
    )
    return 1 - 2 * (neighbour_ranks - k).clip(0).sum() / (n * k * (2 * n - 3 * k - 1))


def knn_place(
    pixels: np.ndarray, landmarks: np.ndarray, embedding: np.ndarray, k: int = 5
) -> np.ndarray:
    distances = np.linalg.norm(landmarks - pixels, axis=1)
    nearest = distances.argsort(kind="stable")[:k]
    weights = (
        distances[nearest] == 0 if distances.min() == 0 else 1 / distances[nearest]
    )
    return np.average(embedding[nearest], axis=0, weights=weights)


def distance_r2(predicted: np.ndarray, actual: np.ndarray) -> float:
    return (
        1
        - np.hypot(*(predicted - actual).T).sum()
        / np.hypot(*(actual - actual.mean(axis=0)).T).sum()
    )


def lasso(inputs: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit lasso (alpha=1) with FISTA and return weights and intercepts, for one problem or a batch."""
    nonzero_mask = inputs.reshape(-1, inputs.shape[-1]).any(axis=0)
    input_mean = inputs.mean(axis=-2, keepdims=True)
    target_mean = targets.mean(axis=-2, keepdims=True)
    centred = np.ascontiguousarray((inputs - input_mean)[..., nonzero_mask])
    num_samples = inputs.shape[-2]
    step_size = (
        num_samples
        / np.linalg.norm(centred, 2, axis=(-2, -1), keepdims=True).clip(1) ** 2
    )
    current = lookahead = 0 * centred.mT @ targets
    for iteration in range(5_000):
        updated = (
            lookahead
            - step_size * (centred.mT @ (centred @ lookahead - targets)) / num_samples
        )
        previous = current
        current = updated - updated.clip(-step_size, step_size)
        lookahead = current + iteration / (iteration + 3) * (current - previous)
    weights = np.eye(len(nonzero_mask))[:, nonzero_mask] @ current
    return weights, target_mean - input_mean @ weights


def beta_cdf(p: float, correct: int, n: int) -> float:
    """Return the Beta posterior CDF at p, computed as P(X > `correct`) for X ~ Binomial(n + 1, p)."""
    if not 0 < p < 1:
        return float(p >= 1)
    successes = np.arange(1, n + 2)
    log_choose = np.log((n + 2 - successes) / successes).cumsum()
    return np.exp(
        log_choose + successes * math.log(p) + (n + 1 - successes) * math.log1p(-p)
    )[correct:].sum()


def chain_diagnostics(chains: list[list[float]]) -> tuple[float | None, float | None]:
    """Return split R-hat and effective sample size, computing the autocovariance directly at each lag."""

    def compute_variances(draws: np.ndarray) -> tuple[float, float]:
        within = np.where(
            np.ptp(draws, axis=1) > 0, draws.var(axis=1, ddof=1), 0
        ).mean()
        between = draws.mean(axis=1).var(ddof=1) if len(draws) > 1 else 0
        return within, within * (draws.shape[1] - 1) / draws.shape[1] + between

    n = min(map(len, chains))
    if n < 4:
        return None, None
    values = np.array([chain[:n] for chain in chains])
    within, pooled = compute_variances(
        np.vstack([values[:, : n // 2], values[:, n - n // 2 :]])
    )
    r_hat = math.sqrt(pooled / within) if within > 0 else None
    within, pooled = compute_variances(values)
    if within == 0:
        return r_hat, None
    centred = values - values.mean(axis=1, keepdims=True)
    rho = [1] + [
        1 - (within - (centred[:, lag:] * centred[:, :-lag]).mean()) / pooled
        for lag in range(1, n)
    ]
    pair_sums = np.reshape(rho[: n // 2 * 2], (-1, 2)).sum(axis=1)
    autocorr_time = (
        2 * (pair_sums[0] + np.minimum.accumulate(pair_sums[1:].clip(0)).sum()) - 1
    )
    return r_hat, values.size / autocorr_time if autocorr_time > 0 else None


def script_tokens(text: str) -> list[str]:
    padded = reduce(
        lambda acc, mark: re.sub("  ", " ", f" {mark} ".join(acc.split(mark))),
        PUNCTUATION,
        text,
    )
    return re.sub("\n \n", "\n\n", padded).split(" ")


def prompt_tokens(text: str) -> list[str]:
    units = re.findall("\n\n|.", text, re.DOTALL)
    for mark in [*PUNCTUATION, "\n\n"]:
        padded, units = [
            part for unit in units for part in ([" ", unit] if unit == mark else [unit])
        ], []
        while padded:
            units.append(padded[0])
            del padded[: 2 if padded[:2] == [" ", " "] else 1]
    return "".join(units).split(" ")


def edit_distance(left: str, right: str) -> int:
    dp = [[max(i, j) for j in range(len(right) + 1)] for i in range(len(left) + 1)]
    for i, j in np.ndindex(len(left), len(right)):
        dp[i + 1][j + 1] = min(
            dp[i][j] + (left[i] != right[j]), dp[i][j + 1] + 1, dp[i + 1][j] + 1
        )
    return dp[-1][-1]


@cache
def _letter_multiset(word: str) -> frozenset:
    return frozenset(
        (letter, word.count(letter, 0, i)) for i, letter in enumerate(word)
    )


def nearest_word(word: str, vocabulary: set[str]) -> tuple[int, str]:
    """Return the edit distance to the closest vocabulary word, and that word.

    Unmatched letters give a lower bound on the edit distance, which prunes most candidates.
    """
    best = (math.inf, "")
    letters = _letter_multiset(word)
    candidates = (
        (max(len(word), len(token)) - len(letters & _letter_multiset(token)), token)
        for token in vocabulary
    )
    for lower_bound, token in sorted(candidates):
        if (lower_bound, token) > best:
            break
        best = min(best, (edit_distance(word, token), token))
    return best
