"""Histogram-based split selection for decision trees, on a bounded batch of nodes at a time.

Each feature value is replaced by its bin index, the number of thresholds below it. `totals` are
label statistics: per-class counts for classification, or count, sum and sum of squares for regression.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from skerry.numerics.arrays import batch_slices
from skerry.numerics.tree import MAX_DEPTH, Tree

ENTRIES_PER_BATCH = 200_000
NODES_PER_BATCH = 8


def compute_bin_thresholds(sample: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between distinct values: all if they fit, else those giving roughly equal-frequency bins."""
    values, counts = np.unique(sample.astype(float), return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    selected = []
    cumulative_counts = counts.cumsum().tolist()
    target_count = stride = len(sample) / max_bins
    for index, (current_count, next_count) in enumerate(
        zip(cumulative_counts, cumulative_counts[1:])
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            selected.append(index)
            target_count += stride
    return midpoints[selected]


class Split(NamedTuple):
    """A split on `feature`. Bins up to and including `last_bin` go left; `sides` holds both children's totals."""

    feature: int
    last_bin: int
    sides: np.ndarray


@dataclass(frozen=True)
class TreeParams:
    """Tree hyperparameters. The split criterion is Gini impurity, or squared error if `classes` is 0."""

    classes: int
    bins: int
    max_depth: int
    min_leaf: int

    def __post_init__(self):
        if not 0 <= self.max_depth <= MAX_DEPTH or self.bins < 2 or self.min_leaf < 1:
            raise ValueError(
                f"need a depth from 0 to {MAX_DEPTH}, 2 or more bins and 1 or more rows per leaf: {self}"
            )

    def size(self, totals: np.ndarray) -> np.ndarray:
        return totals.sum(axis=0) if self.classes else totals[0]

    def impurity(self, totals: np.ndarray, size: np.ndarray) -> np.ndarray:
        if not self.classes:
            return (totals[2] - totals[1] * totals[1] / size) / size
        return sum((-((count / size) ** 2) for count in totals), 1.0)

    def may_split(self, totals: np.ndarray, depth: int) -> bool:
        size = self.size(totals)
        is_impure = abs(self.impurity(totals, size)) >= np.finfo(float).eps
        return bool(is_impure and size >= 2 * self.min_leaf and depth < self.max_depth)

    def histograms(
        self, binned: np.ndarray, labels: np.ndarray, node: np.ndarray, num_nodes: int
    ) -> np.ndarray:
        """Compute label totals, indexed by statistic, bin, node and feature."""
        result = np.empty((self.classes or 3, self.bins, num_nodes, binned.shape[1]))
        for cols in batch_slices(binned.shape[1], ENTRIES_PER_BATCH // len(binned) + 1):
            out = result[..., cols]
            cells = (
                binned[:, cols].astype(np.intp) * num_nodes + node[:, None]
            ) * out.shape[3] + np.arange(out.shape[3])
            if self.classes:
                cells += labels.astype(np.intp)[:, None] * out[0].size
                out[:] = np.bincount(cells.ravel(), minlength=out.size).reshape(
                    out.shape
                )
            else:
                values = labels.repeat(out.shape[3])
                for total, weights in zip(out, (None, values, values * values)):
                    total[:] = np.bincount(cells.ravel(), weights, total.size).reshape(
                        total.shape
                    )
        return result

    def histogram(self, binned: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute `histograms` for the rows of a single node."""
        return self.histograms(binned, labels, np.zeros(len(labels), int), 1)

    def best_splits(
        self, histograms: np.ndarray, totals: np.ndarray
    ) -> list[Split | None]:
        """Return each node's highest-gain split (the first on ties), or None if no split reduces impurity."""
        cumulative = histograms.copy()
        for bin_index in range(1, self.bins):
            cumulative[:, bin_index] += cumulative[:, bin_index - 1]
        sides = cumulative[:, :-1], cumulative[:, -1:] - cumulative[:, :-1]
        parent_size = self.size(totals)[:, None]
        child_sizes = [self.size(side) for side in sides]
        gain = self.impurity(totals[..., None], parent_size)
        with np.errstate(divide="ignore", invalid="ignore"):
            for side, size in zip(sides, child_sizes):
                gain = gain - size / parent_size * self.impurity(side, size)
        gain[np.minimum(*child_sizes) < self.min_leaf] = 0
        splits = []
        for node, feature in enumerate(gain.max(axis=0).argmax(axis=1).tolist()):
            last_bin = int(gain[:, node, feature].argmax())
            split = Split(
                feature,
                last_bin,
                np.array([side[:, last_bin, node, feature] for side in sides]),
            )
            splits.append(split if gain[last_bin, node, feature] > 0 else None)
        return splits


class TreeBuilder:
    """Builds a tree on binned features incrementally, from a root with the given `totals` and `depth`."""

    def __init__(self, totals: np.ndarray, depth: int):
        self.totals = [totals]
        self.depths = [depth]
        self._nodes = [(0, np.inf, 0)]

    def split(self, node: int, split: Split) -> range:
        """Split a leaf and return the indices of its two children."""
        children = range(len(self._nodes), len(self._nodes) + 2)
        self._nodes[node] = split.feature, float(split.last_bin), children[0]
        self._nodes += [(0, np.inf, child) for child in children]
        self.totals += list(split.sides)
        self.depths += [self.depths[node] + 1] * 2
        return children

    def tree(self) -> Tree:
        """Return the current tree, with each node's totals stored in `mean`."""
        return Tree(*map(np.array, zip(*self._nodes)), np.array(self.totals))


def grow_subtree(
    binned: np.ndarray, labels: np.ndarray, params: TreeParams, builder: TreeBuilder
) -> Tree:
    """Grow a subtree from all of its rows until no node can be split further."""
    queue = deque([(0, np.arange(len(labels)))])
    while queue:
        nodes, rows_by_node = zip(
            *(queue.popleft() for _ in range(min(NODES_PER_BATCH, len(queue))))
        )
        rows = np.concatenate(rows_by_node)
        node_index = np.arange(len(nodes)).repeat(list(map(len, rows_by_node)))
        values = binned[rows]
        varying_features = np.flatnonzero(
            (values[1:] != values[:-1])[node_index[1:] == node_index[:-1]].any(axis=0)
        )
        if not len(varying_features):
            continue
        histograms = params.histograms(
            values.take(varying_features, axis=1), labels[rows], node_index, len(nodes)
        )
        splits = params.best_splits(
            histograms, np.column_stack([builder.totals[node] for node in nodes])
        )
        for node, node_rows, split in zip(nodes, rows_by_node, splits):
            if split:
                split = split._replace(feature=varying_features[split.feature])
                is_right = binned[node_rows, split.feature] > split.last_bin
                for child, child_rows in zip(
                    builder.split(node, split),
                    (node_rows[~is_right], node_rows[is_right]),
                ):
                    if params.may_split(builder.totals[child], builder.depths[child]):
                        queue.append((child, child_rows))
    return builder.tree()


def attach_subtrees(base_tree: Tree, subtrees: Sequence[tuple[int, Tree]]) -> Tree:
    """Return a copy of `base_tree` with each given leaf replaced by its subtree."""
    parts = [[column.copy() for column in vars(base_tree).values()]]
    num_nodes = len(base_tree.left)
    for leaf, subtree in subtrees:
        columns = (
            subtree.feature,
            subtree.threshold,
            subtree.left + num_nodes - 1,
            subtree.mean,
        )
        if len(subtree.left) > 1:
            for base_column, column in zip(parts[0], columns):
                base_column[leaf] = column[0]
            parts.append([column[1:] for column in columns])
            num_nodes += len(subtree.left) - 1
    return Tree(*map(np.concatenate, zip(*parts)))
