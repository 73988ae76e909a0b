"""Decision trees, trained either across the cluster on all rows or per series in grouped tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.numerics import arrays
from skerry.numerics.splits import TreeParams
from skerry.numerics.tree import MAX_DEPTH, Tree, depth_of, grow_tree
from skerry.operators.tree_growth import BinnedTrainingSet
from skerry.runtime import run_concurrently, task_count

# Each feature has up to BINS - 1 candidate split thresholds.
BINS = 32


def _prune_tree(tree: Tree) -> Tree:
    """Remove the splits of a classification tree whose leaves all predict the same class."""
    left = tree.left.copy()
    threshold = tree.threshold.copy()
    majority = tree.mean.argmax(axis=1)
    for node in np.flatnonzero(np.isfinite(threshold))[::-1]:
        left_child = left[node]
        right_child = left[node] + 1
        if (
            left[left_child] == left_child
            and left[right_child] == right_child
            and majority[left_child] == majority[right_child]
        ):
            left[node], threshold[node] = node, np.inf
    return replace(tree, left=left, threshold=threshold)


def classify(
    train_df: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    features: Column,
    label: str,
    max_depth: int = MAX_DEPTH,
    bins: int = BINS,
) -> DataFrame:
    """Fit a tree with at least two rows per leaf on `train_df` and apply it to `df`.

    Labels must be non-negative integers. Adds `prediction`, and the leaf's `class_counts` and
    `class_shares`; all are null if there is no training data.
    """
    min_label, max_label = train_df.agg(F.min(label), F.max(label)).first()
    if max_label is None:
        null_array = F.lit(None).cast("array<double>")
        return df.withColumns(
            {
                "prediction": F.lit(None).cast("double"),
                "class_counts": null_array,
                "class_shares": null_array,
            }
        )
    if min_label < 0:
        raise ValueError(f"labels must be whole numbers from 0, not {min_label}")
    params = TreeParams(max(int(max_label) + 1, 2), bins, max_depth, min_leaf=2)
    tree = BinnedTrainingSet(
        train_df.select(*keys, features.alias("vector"), label), keys, bins
    ).grow(label, params)
    counts = F.col("class_counts")
    leaf_size = F.aggregate(counts, F.lit(0.0), lambda total, count: total + count)
    return df.withColumn(
        "class_counts", _predict_at_depths(df.sparkSession, _prune_tree(tree), features)
    ).select(
        *df.columns,
        (F.array_position(counts, F.array_max(counts)) - 1.0).alias("prediction"),
        counts,
        F.transform(counts, lambda count: count / leaf_size).alias("class_shares"),
    )


def classify_each_series(
    examples: DataFrame, series_col: str, order_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Fit a deep tree on the 'train' rows of each series and add its `prediction`.

    Each series is processed in a single task, so its size must be bounded, as with daily series.
    The prediction is null for a series with fewer than two training rows.
    """
    feature_cols = list(feature_cols)

    def fit_and_predict(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order_col)
        train_pdf = pdf[pdf["split"] == "train"]
        if len(train_pdf) < 2:
            return pdf.assign(prediction=None)
        tree = grow_tree(
            train_pdf[feature_cols].to_numpy(),
            train_pdf[["target"]].to_numpy(),
            min_leaf=2,
        )
        return pdf.assign(
            prediction=(tree.predict(pdf[feature_cols].to_numpy())[:, 0] > 0.5).astype(
                float
            )
        )

    return (
        examples.repartition(task_count(examples.sparkSession), series_col)
        .groupBy(series_col)
        .applyInPandas(fit_and_predict, f"{examples.schema.toDDL()}, prediction DOUBLE")
    )


def _predict_at_depths(
    spark: SparkSession,
    tree: Tree,
    features: Column | str,
    depths: Sequence[int] = (MAX_DEPTH,),
) -> Column:
    """Return an array column of each row's node values, concatenated in the order of `depths`."""
    broadcast_tree = spark.sparkContext.broadcast(vars(tree))

    @F.arrow_udf("array<double>")
    def node_values(vectors: pa.Array) -> pa.Array:
        inputs = arrays.elements(vectors)
        local_tree = Tree(**broadcast_tree.value)
        return arrays.matrix_to_list_array(
            np.column_stack([local_tree.predict(inputs, depth) for depth in depths])
        )

    return node_values(features)


class CoordinateTrees:
    """One regression tree per axis, predicting a row's coordinates from its `vector`."""

    def __init__(self, models: Mapping[str, Tree]):
        self.models = models

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        max_depth: int = MAX_DEPTH,
        min_leaf: int = 1,
        bins: int = BINS,
        axes: Sequence[str] = "xy",
    ) -> CoordinateTrees:
        params = TreeParams(0, bins, max_depth, min_leaf)
        training_set = BinnedTrainingSet(
            train_df.select("id", "vector", *axes), ["id"], bins
        )

        def fit_axis(axis: str) -> Tree:
            tree = training_set.grow(axis, params)
            return replace(tree, mean=tree.mean[:, 1] / tree.mean[:, 0])

        return cls(
            dict(
                zip(
                    axes,
                    run_concurrently(
                        train_df.sparkSession,
                        [partial(fit_axis, axis) for axis in axes],
                    ),
                )
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        for axis, tree in self.models.items():
            nodes = pa.table({"node": np.arange(len(tree.left)), **vars(tree)})
            spark.createDataFrame(nodes).write.parquet(f"{path}/{axis}")

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, axes: Sequence[str]
    ) -> CoordinateTrees:
        def load_tree(axis: str) -> Tree:
            nodes = (
                spark.read.parquet(f"{path}/{axis}")
                .toArrow()
                .sort_by("node")
                .drop_columns("node")
            )
            return Tree(**{name: nodes[name].to_numpy() for name in nodes.column_names})

        return cls({axis: load_tree(axis) for axis in axes})

    def predict(self, vectors: DataFrame) -> DataFrame:
        """Add `predicted_x` and `predicted_y`, and drop `vector`."""
        return self.predict_at_depths(vectors, [MAX_DEPTH]).drop("setting")

    def predict_at_depths(
        self, vectors: DataFrame, depth_limits: Sequence[int]
    ) -> DataFrame:
        """Predict with the trees truncated at each depth limit, recording the limit in `setting`.

        Trees grow greedily, so truncating a deep tree is equivalent to training with that
        limit, and a single fit covers all depths.
        """
        spark = vectors.sparkSession
        depths = list(map(depth_of, depth_limits))
        predictions = {
            f"predicted_{axis}": _predict_at_depths(spark, tree, "vector", depths)
            for axis, tree in self.models.items()
        }
        predictions_by_depth = F.arrays_zip(
            F.lit(list(depth_limits)).alias("setting"), *predictions
        )
        return vectors.withColumns(predictions).select(
            *vectors.drop("vector").columns, F.inline(predictions_by_depth)
        )
