"""Solve the cutting-stock linear programme (LP) for a few sizes by column generation (Gilmore and Gomory, 1961).

A *configuration* specifies how many items of each size go in one bin. The LP has one constraint
per size, so its running time does not depend on the number of items.
"""

from __future__ import annotations

import numpy as np

# Stop once the solution is proven to be within this relative optimality gap.
GAP = 1e-4
EPSILON = 1e-9
MAX_PRICINGS = 2000
SMOOTHING_FACTOR = 0.9


def _best_configurations(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack for the highest-value configuration containing each size, one row per size."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    min_size = int(sizes.min())
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(remaining >= 0, best_value[remaining] + prices, 0)
        best_value[capacities] = candidate_values.max(axis=1).clip(0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(active_rows := np.flatnonzero(best_item[free_space] >= 0)):
        item_indices = best_item[free_space[active_rows]]
        configurations[active_rows, item_indices] += 1
        free_space[active_rows] -= sizes[item_indices]
    return configurations


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (one per row) and their fractional bin counts, which together meet `demands` exactly.

    Uses the revised simplex method. The dual prices oscillate, so pricing is smoothed towards
    `best_prices`, which have given the best lower bound so far (Wentges, 1997). Every iterate is
    feasible, so stopping at `MAX_PRICINGS` may use extra bins but never drops items.
    """
    items_per_bin = (capacity // sizes).astype(float)
    basis = np.diag(items_per_bin)
    inverse = np.diag(1 / items_per_bin)
    # Equal demands tie in the ratio test; perturb them slightly to avoid stalling on degenerate pivots.
    bins = inverse @ (demands * (1 + 1e-7 * np.sqrt(np.arange(1, len(sizes) + 1))))
    best_prices = sizes / capacity
    for _ in range(MAX_PRICINGS):
        prices = SMOOTHING_FACTOR * best_prices + (1 - SMOOTHING_FACTOR) * inverse.sum(
            axis=0
        )
        candidates = _best_configurations(sizes, prices, capacity)
        best_prices = max(
            best_prices, prices / (candidates @ prices).max(), key=demands.dot
        )
        if bins.sum() <= (1 + GAP) * demands @ best_prices:
            break
        for _ in candidates:
            candidate_values = candidates @ inverse.sum(axis=0)
            if candidate_values.max() <= 1 + EPSILON:
                break
            entering = candidates[candidate_values.argmax()]
            direction = inverse @ entering
            leaving = np.divide(
                bins,
                direction,
                out=np.full(len(bins), np.inf),
                where=direction > EPSILON,
            ).argmin()
            pivot_row = inverse[leaving] / direction[leaving]
            step_size = bins[leaving] / direction[leaving]
            inverse -= np.outer(direction, pivot_row)
            bins = (bins - step_size * direction).clip(0)
            basis[leaving], inverse[leaving], bins[leaving] = (
                entering,
                pivot_row,
                step_size,
            )
    return basis.astype(np.int64), (inverse @ demands).clip(0)
