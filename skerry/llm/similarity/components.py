"""Connected components for bounded in-memory graphs and distributed edge tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.operators.joins import broadcast_if_small
from skerry.runtime import ScratchSpace, compact


def local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's component, for nodes 0 to `num_nodes - 1`."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each `node` in `edges` (`node`, `other`) to its `root`, the smallest node ID in its component.

    Root nodes have no row of their own. In each iteration, every node picks its smallest neighbour
    as its parent, moves its other edges to that parent and shortcuts to its grandparent (Liu and
    Tarjan, 2019), so even long chains converge quickly. Edges of high-degree nodes are only
    aggregated with `min` or joined to a materialized table, where AQE splits skewed partitions.
    """
    node = F.col("node")
    other = F.col("other")
    parent = F.col("parent")

    def normalize_edges(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(
            F.greatest(node, other).alias("node"), F.least(node, other).alias("other")
        )
        return ordered.filter(node != other).distinct()

    num_edges = edges.count()
    edges = scratch.table(compact(normalize_edges(edges), num_edges))
    while True:
        parents = edges.groupBy("node").agg(F.min(other).alias("parent"))
        parents = broadcast_if_small(scratch.table(compact(parents, num_edges)))
        joined = edges.join(parents, "node").join(
            parents.toDF("other", "above"), "other", "left"
        )
        if joined.filter((other != parent) | F.col("above").isNotNull()).isEmpty():
            return edges.toDF("node", "root")
        next_edges = joined.select(
            F.when(other == parent, node).otherwise(parent), F.coalesce("above", other)
        )
        edges = scratch.table(
            compact(normalize_edges(next_edges.toDF("node", "other")), num_edges)
        )
