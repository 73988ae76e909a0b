"""Distributed training of a single deep decision tree (Panda et al., PLANET, 2009).

A deep tree has about as many nodes as rows. If every task sent a histogram for every node,
shuffle volume would be quadratic in the table size. So only large nodes are split using histograms
aggregated by Spark. The rows of each small node are shuffled once, to a task that grows its subtree.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.functions.chance import uniform
from skerry.numerics import arrays
from skerry.numerics.splits import (
    TreeParams,
    TreeBuilder,
    Split,
    attach_subtrees,
    grow_subtree,
    compute_bin_thresholds,
)
from skerry.numerics.tree import Tree
from skerry.operators.joins import group_by_tile
from skerry.operators.sums import sum_batches
from skerry.operators.vectors import compact
from skerry.runtime import core_count, materialize

ROWS_PER_BRANCH = 8_192
HISTOGRAM_BYTES = 64 << 20
THRESHOLD_SAMPLE_SIZE = 10_000
RESULT_SCHEMA = "tile INT, answer BINARY"


def _build_routing_tree(builder: TreeBuilder, nodes: Sequence[int]) -> Tree:
    """Build a tree that maps each row to the index of its leaf in `nodes`, or -1 for any other leaf."""
    tiles = np.full(len(builder.depths), -1, np.int32)
    tiles[nodes] = np.arange(len(nodes))
    return replace(builder.tree(), mean=tiles)


def _serialize_result(rows: pa.Table, fields: dict | None) -> pa.Table:
    return pa.table({"tile": rows["tile"][:1], "answer": [pickle.dumps(fields)]})


def _collect_results(results_df: DataFrame, kind: type) -> list:
    results = map(
        pickle.loads, results_df.toArrow().sort_by("tile")["answer"].to_pylist()
    )
    return [fields and kind(**fields) for fields in results]


def _find_best_splits(
    rows: DataFrame, params: TreeParams, builder: TreeBuilder, nodes: Sequence[int]
) -> list[Split | None]:
    """Find the best split for each node in a small batch, in a single pass over the rows."""
    router = _build_routing_tree(builder, nodes)
    totals = [builder.totals[node] for node in nodes]

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = {}
        for batch in batches:
            binned = arrays.elements(batch["vector"])
            labels = batch["label"].to_numpy()
            tiles = router.predict(binned)
            for tile in np.unique(tiles[tiles >= 0]):
                histograms[tile] = histograms.get(tile, 0) + params.histogram(
                    binned[tiles == tile], labels[tiles == tile]
                )
        for tile, histogram in histograms.items():
            yield pa.record_batch(
                {"tile": [tile], "histogram": [pickle.dumps(histogram)]}
            )

    def select_split(partials: pa.Table) -> pa.Table:
        histogram = sum(
            pickle.loads(partials["histogram"][i].as_py())
            for i in partials["part"].to_numpy().argsort()
        )
        (split,) = params.best_splits(
            histogram, totals[partials["tile"][0].as_py()][:, None]
        )
        return _serialize_result(partials, split and split._asdict())

    histograms_df = rows.select("vector", "label").mapInArrow(
        build_histograms, "tile INT, histogram BINARY"
    )
    grouped = group_by_tile(
        histograms_df.withColumn("part", F.spark_partition_id()), len(nodes)
    )
    return _collect_results(grouped.applyInArrow(select_split, RESULT_SCHEMA), Split)


def _grow_subtrees(
    rows: DataFrame,
    keys: Sequence[str],
    params: TreeParams,
    builder: TreeBuilder,
    nodes: Sequence[int],
) -> list[Tree]:
    """Grow the full subtree under each small node."""
    router = _build_routing_tree(builder, nodes)
    roots = [(builder.totals[node], builder.depths[node]) for node in nodes]

    @F.arrow_udf("int")
    def assign_tile(vectors: pa.Array) -> pa.Array:
        return pa.array(router.predict(arrays.elements(vectors)))

    def fit_subtree(group: pa.Table) -> pa.Table:
        group, root = group.sort_by([(key, "ascending") for key in keys]), TreeBuilder(
            *roots[group["tile"][0].as_py()]
        )
        return _serialize_result(
            group,
            vars(
                grow_subtree(
                    arrays.elements(group["vector"]),
                    group["label"].to_numpy(),
                    params,
                    root,
                )
            ),
        )

    routed = rows.withColumn("tile", assign_tile.asNondeterministic()("vector")).filter(
        "tile >= 0"
    )
    return _collect_results(
        group_by_tile(routed, len(nodes)).applyInArrow(fit_subtree, RESULT_SCHEMA), Tree
    )


class BinnedTrainingSet:
    """Training rows with `keys`, a `vector` and labels, with each feature stored as its bin index.

    Bin thresholds are computed from a bounded sample. The sample and the row order depend only
    on the keys, so results are reproducible.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], bins: int):
        packed = materialize(compact(rows))
        sample_fraction = max(bins**2, THRESHOLD_SAMPLE_SIZE) / packed.count()
        sample = (
            packed.filter(uniform(1, "thresholds", *keys) < sample_fraction)
            .select("vector")
            .toArrow()
        )
        thresholds = [
            compute_bin_thresholds(feature, bins)
            for feature in arrays.elements(sample["vector"]).T
        ]

        @F.arrow_udf("binary")
        def bin_features(vectors: pa.Array) -> pa.Array:
            features = arrays.elements(vectors).T.copy()
            dtype = np.min_scalar_type(bins)
            bin_indices = [
                edges.searchsorted(values).astype(dtype)
                for edges, values in zip(thresholds, features)
            ]
            return arrays.pack_rows(np.array(bin_indices).T.copy())

        ordered = packed.repartition(
            core_count(rows.sparkSession), *keys
        ).sortWithinPartitions(*keys)
        self._rows = materialize(ordered.withColumn("vector", bin_features("vector")))
        self._keys = list(keys)
        self._thresholds = thresholds

    def grow(self, label: str, params: TreeParams) -> Tree:
        """Fit a tree for one label column. The tree's `mean` field holds each node's totals."""
        rows = self._rows.select(
            *self._keys, "vector", F.col(label).cast("double").alias("label")
        )
        params = replace(params, bins=max(1, *map(len, self._thresholds)) + 1)

        def compute_totals(batch: pa.RecordBatch) -> np.ndarray:
            return params.histogram(
                np.zeros((len(batch), 1)), batch["label"].to_numpy()
            )[:, 0, 0, 0]

        totals = sum_batches(rows.select("label"), compute_totals)
        if not np.isfinite(totals).all():
            raise ValueError(f"{label} must be finite")
        nodes_per_pass = max(
            HISTOGRAM_BYTES // (totals.nbytes * params.bins * len(self._thresholds)), 1
        )
        builder = TreeBuilder(totals, 0)
        new_nodes = [0]
        large_nodes = []
        small_nodes = []
        while new_nodes or large_nodes:
            for node in new_nodes:
                if params.may_split(builder.totals[node], builder.depths[node]):
                    (
                        large_nodes
                        if params.size(builder.totals[node]) > ROWS_PER_BRANCH
                        else small_nodes
                    ).append(node)
            nodes, large_nodes = (
                large_nodes[:nodes_per_pass],
                large_nodes[nodes_per_pass:],
            )
            splits = _find_best_splits(rows, params, builder, nodes) if nodes else []
            new_nodes = [
                child
                for node, split in zip(nodes, splits)
                if split
                for child in builder.split(node, split)
            ]
        subtrees = (
            _grow_subtrees(rows, self._keys, params, builder, small_nodes)
            if small_nodes
            else []
        )
        tree = attach_subtrees(
            builder.tree(), list(zip(small_nodes, subtrees, strict=True))
        )
        is_internal = np.isfinite(tree.threshold)
        offsets = np.cumsum([0, *map(len, self._thresholds)])
        threshold_indices = offsets[tree.feature[is_internal]] + tree.threshold[
            is_internal
        ].astype(int)
        tree.threshold[is_internal] = np.concatenate(self._thresholds)[
            threshold_indices
        ]
        return tree
