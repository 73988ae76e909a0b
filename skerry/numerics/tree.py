"""An in-memory decision tree, for fitting one model to each of thousands of bounded groups.

It minimises squared error, which is equivalent to Gini impurity for 0/1 targets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_DEPTH = 30
NO_DEPTH_LIMIT = -1


def depth_of(limit: int) -> int:
    """Resolve a depth limit, mapping `NO_DEPTH_LIMIT` to Spark ML's maximum of 30."""
    return MAX_DEPTH if limit == NO_DEPTH_LIMIT else limit


@dataclass
class Tree:
    """Tree nodes stored in level order. Rows above `threshold` go to the right child, `left + 1`.
    A leaf's `left` points to itself and its threshold is infinite."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    mean: np.ndarray

    def predict(self, inputs: np.ndarray, depth: int = MAX_DEPTH) -> np.ndarray:
        """Return the mean target of each row's leaf, with the tree truncated at `depth`."""
        node = np.zeros(len(inputs), dtype=int)
        rows = np.arange(len(inputs))
        for _ in range(depth):
            node = self.left[node] + (
                inputs[rows, self.feature[node]] > self.threshold[node]
            )
        return self.mean[node]


def _run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys."""
    return np.flatnonzero(
        np.append(True, np.any([key[1:] != key[:-1] for key in keys], axis=0))
    )


def grow_tree(
    inputs: np.ndarray,
    targets: np.ndarray,
    max_depth: int = MAX_DEPTH,
    min_leaf: int = 1,
) -> Tree:
    """Grow a tree greedily using exact thresholds, scoring all candidate splits of a level at once.

    Only entries above their column's minimum are processed, which skips empty pixels.
    """
    feature_min = inputs.min(axis=0)
    descending_order = np.ascontiguousarray(inputs.T).argsort(axis=1, kind="stable")[
        :, ::-1
    ]
    feature, rank = np.nonzero(
        np.arange(len(inputs)) < (inputs > feature_min).sum(axis=0)[:, None]
    )
    row = descending_order[feature, rank]
    value = inputs[row, feature].astype(float)
    rows, node = np.arange(len(inputs)), np.zeros(len(inputs), dtype=np.int32)
    levels, num_nodes, level_offset = [], 1, 0
    while num_nodes:
        size = np.bincount(node[rows], minlength=num_nodes)
        sums = [
            np.bincount(node[rows], column[rows], num_nodes) for column in targets.T
        ]
        mean = np.column_stack(sums) / size[:, None]
        residuals = np.zeros(targets.shape)
        residuals[rows] = targets[rows] - mean[node[rows]]
        is_impure = (
            np.bincount(node[rows], np.abs(residuals[rows]).sum(axis=1), num_nodes)
            > 1e-9
        )
        split_feature = np.zeros(num_nodes, dtype=int)
        threshold = np.full(num_nodes, np.inf)

        can_split = np.zeros(len(inputs), dtype=bool)
        can_split[rows] = (
            is_impure & (size >= 2 * min_leaf) & (len(levels) < max_depth)
        )[node[rows]]
        active = np.flatnonzero(can_split[row])
        active = active[
            node[row[active]]
            .astype(np.min_scalar_type(num_nodes))
            .argsort(kind="stable")
        ]
        feature = feature[active]
        row = row[active]
        value = value[active]
        if len(row):
            entry_node = node[row]
            run_starts = _run_starts(entry_node, feature)
            next_value = np.append(value[1:], 0.0)
            run_ends = np.append(run_starts[1:], len(row)) - 1
            next_value[run_ends] = feature_min[feature[run_ends]]
            candidates = np.flatnonzero(value > next_value)
            starts = np.repeat(run_starts, run_ends - run_starts + 1)[candidates]
            num_right = candidates - starts + 1
            num_left = size[entry_node[candidates]] - num_right
            squared_sum = 0
            for column in residuals.T:
                prefix_sums = np.append(0, column[row].cumsum())
                squared_sum = (
                    squared_sum
                    + (prefix_sums[candidates + 1] - prefix_sums[starts]) ** 2
                )
            gain = np.where(
                np.minimum(num_right, num_left) >= min_leaf,
                squared_sum / (num_right * num_left.clip(1)),
                -1,
            )
            if len(candidates):
                offsets = _run_starts(entry_node[candidates])
                max_gain = np.repeat(
                    np.maximum.reduceat(gain, offsets),
                    np.diff(offsets, append=len(candidates)),
                )
                best_splits = candidates[(gain == max_gain) & (gain >= 0)][::-1]
                split_feature[entry_node[best_splits]] = feature[best_splits]
                threshold[entry_node[best_splits]] = (
                    value[best_splits] + next_value[best_splits]
                ) / 2

        has_split = np.isfinite(threshold)
        child_offset = 2 * (has_split.cumsum() - 1)
        left = level_offset + np.where(
            has_split, num_nodes + child_offset, np.arange(num_nodes)
        )
        levels.append((split_feature, threshold, left, mean))
        rows = rows[has_split[node[rows]]]
        node[rows] = child_offset[node[rows]] + (
            inputs[rows, split_feature[node[rows]]] > threshold[node[rows]]
        )
        level_offset, num_nodes = level_offset + num_nodes, 2 * int(has_split.sum())
    return Tree(*map(np.concatenate, zip(*levels)))
