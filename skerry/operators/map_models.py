"""Distributed fitting and scoring of regression models that predict map coordinates from vectors.

A model family is fitted for several hyperparameter values at once. Predictions are the input rows,
without `vector`, repeated for each `setting` with `predicted_x` and `predicted_y` added.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.functions.places import neighbour_weights
from skerry.numerics import arrays, linear
from skerry.numerics.linear import MAX_SVR_PASSES, Affine, FitResult
from skerry.numerics.tree import NO_DEPTH_LIMIT, depth_of
from skerry.operators.landmarks import Landmarks
from skerry.operators.sums import sum_batches
from skerry.operators.trees import BINS, CoordinateTrees
from skerry.operators.vectors import (
    apply_linear_map,
    compute_moments,
    to_coordinate_matrix,
)

# Hyperparameter values compared within each family: k, the maximum depth, and the exponent of C.
STUDY_PARAM_GRID = {
    "LASSO": (0,),
    "KNN": tuple(range(1, 10)),
    "Tree": (1, 4, 7, 10, 13, 16, 19, NO_DEPTH_LIMIT),
    "SVR": tuple(range(-5, 6)),
}


def fit_svr(
    train: DataFrame, exponents: Sequence[int], max_passes: int = MAX_SVR_PASSES
) -> FitResult:
    """Fit a linear SVR model for each C = 10**exponent, sharing the passes over the data."""

    def compute_sums(model: Affine, smoothing: np.ndarray) -> np.ndarray:
        def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
            return linear.svr_sums(
                arrays.to_matrix(batch["vector"]),
                to_coordinate_matrix(batch),
                model,
                smoothing,
            )

        return sum_batches(train.select("vector", "x", "y"), compute_batch_sums)

    c_values = [10.0**exponent for exponent in exponents]
    return linear.fit_linear_svr(
        compute_moments(train, with_places=True), c_values, compute_sums, max_passes
    )


def linear_predictions(
    df: DataFrame, model: Affine, settings: Sequence[int]
) -> DataFrame:
    """Predict with a linear model whose outputs are consecutive (x, y) pairs, one per setting."""
    x_index = 2 * F.col("number")
    return (
        df.withColumn("outputs", apply_linear_map(model))
        .select("*", F.posexplode(F.lit(list(settings))).alias("number", "setting"))
        .withColumns(
            {
                "predicted_x": F.get("outputs", x_index),
                "predicted_y": F.get("outputs", x_index + 1),
            }
        )
        .drop("vector", "outputs", "number")
    )


def neighbour_predictions(
    df: DataFrame, k_values: Sequence[int], weights: str = "distance"
) -> DataFrame:
    """Predict from each row's first k `neighbours`, reusing one neighbour search for every k."""

    # Unroll the sums so they use codegen; higher-order array functions would be interpreted.
    def sum_top_k(term: str) -> Column:
        return F.expr(
            " + ".join(
                f"if({i} < used, {term.format(at=i)}, 0)" for i in range(max(k_values))
            )
        )

    weighted_sums = {
        f"predicted_{axis}": sum_top_k(f"shares[{{at}}] * neighbours[{{at}}].{axis}")
        for axis in "xy"
    }
    return (
        df.withColumn("shares", neighbour_weights(F.col("neighbours"), weights))
        .withColumn("setting", F.explode(F.lit(list(k_values))))
        .withColumn("used", F.least("setting", F.size("shares")))
        .withColumns(
            {
                name: F.try_divide(total, sum_top_k("shares[{at}]"))
                for name, total in weighted_sums.items()
            }
        )
        .drop("neighbours", "shares", "used")
    )


def fit_and_predict(
    family: str,
    settings: Sequence[int],
    train: DataFrame,
    test: DataFrame,
    bins: int = BINS,
) -> DataFrame:
    """Fit 'LASSO', 'KNN', 'Tree' or 'SVR' models on the vectors and coordinates in `train` and predict on `test`."""
    if family == "LASSO":
        return linear_predictions(
            test,
            linear.fit_lasso(compute_moments(train, with_places=True)).model,
            settings,
        )
    if family == "KNN":
        return neighbour_predictions(
            Landmarks(train).nearest(test, max(settings)), settings
        )
    if family == "Tree":
        return CoordinateTrees.fit(
            train, max(map(depth_of, settings)), bins=bins
        ).predict_at_depths(test, settings)
    if family == "SVR":
        return linear_predictions(test, fit_svr(train, settings).model, settings)
    raise ValueError(f"family must be 'LASSO', 'KNN', 'Tree' or 'SVR', not {family!r}")


def mean_error() -> Column:
    """Return an aggregate for the mean Euclidean distance between predicted and true coordinates."""
    return F.avg(
        F.hypot(F.col("predicted_x") - F.col("x"), F.col("predicted_y") - F.col("y"))
    )


def distance_scores(
    predictions: DataFrame, group_columns: Sequence[str], ground_truth: DataFrame
) -> DataFrame:
    """Compute the `images` count, `mean_error` and `distance_r2`, grouped by `group_columns`.

    Distance R-squared is 1 - mean error / mean distance of the true coordinates from their centroid,
    so always predicting the centroid scores 0. `ground_truth` holds the true coordinates `x`, `y`,
    with every point appearing equally often.
    """
    x, y = F.col("x"), F.col("y")
    varies = (F.min(x) < F.max(x)) | (F.min(y) < F.max(y))
    centroid_x, centroid_y, has_variance = ground_truth.agg(
        F.avg(x), F.avg(y), varies
    ).first()
    baseline = (
        F.avg(F.hypot(x - centroid_x, y - centroid_y))
        if has_variance
        else F.lit(None).cast("double")
    )
    error = mean_error()
    return predictions.groupBy(*group_columns).agg(
        F.count("*").alias("images"),
        error.alias("mean_error"),
        (1 - error / baseline).alias("distance_r2"),
    )
