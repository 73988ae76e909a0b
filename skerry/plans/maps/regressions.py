"""Regression models that predict an image's map coordinates from its pixels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.numerics.linear import MAX_LASSO_STEPS, MAX_SVR_PASSES, fit_lasso
from skerry.operators.map_models import (
    STUDY_PARAM_GRID,
    distance_scores,
    fit_and_predict,
    fit_svr,
    linear_predictions,
)
from skerry.operators.sampling import IS_TEST, IS_TRAIN, TEST_FRACTION, with_split
from skerry.operators.trees import BINS
from skerry.operators.vectors import (
    compact,
    image_vectors,
    compute_moments,
    vectors_with_coordinates,
)
from skerry.runtime import materialize, create_small_df
from skerry.sources.outputs import Outputs
from skerry.sources.tables import read_table

WEIGHT_SCHEMA = "axis STRING, pixel INT, weight DOUBLE"


def lasso_map(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    alpha: float = 1.0,
    max_steps: int = MAX_LASSO_STEPS,
) -> DataFrame:
    """Fit a LASSO regression from pixels to map coordinates, as the baseline for the other map models.

    Solves for the weights from covariances computed in one pass and returns them, with the intercept
    as pixel -1. Writes them to `weights`, every valid image's predicted coordinates to `places`,
    and the training distance R-squared and convergence status to `score`.
    """
    outputs = Outputs(spark, output)
    images = read_table(spark, source, "digit_images")
    moments = compute_moments(vectors_with_coordinates(images), with_places=True)
    if moments is None:
        return create_small_df(spark, [], WEIGHT_SCHEMA)
    model, _, steps, converged = fit_lasso(moments, alpha, max_steps)
    predictions = linear_predictions(
        image_vectors(images, "map_x", "map_y"), model, [0]
    )
    weight_rows = [
        (axis, pixel, weight)
        for axis, intercept, weights in zip("xy", model.intercept, model.weights.T)
        for pixel, weight in enumerate([intercept, *weights], -1)
    ]
    published = outputs.publish_all(
        {
            "places": predictions.drop("setting").withColumnRenamed("id", "image_id"),
            "weights": create_small_df(spark, weight_rows, WEIGHT_SCHEMA),
        }
    )
    train_predictions = (
        published["places"].dropna().withColumnsRenamed({"map_x": "x", "map_y": "y"})
    )
    score = distance_scores(train_predictions, [], train_predictions).first().asDict()
    outputs.report("score", **score, steps=steps, converged=converged)
    return published["weights"]


def lasso_holdout(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    test_share: float = 0.33,
    seed: int = 1,
    alpha: float = 1.0,
    max_steps: int = MAX_LASSO_STEPS,
) -> DataFrame:
    """Evaluate LASSO with a holdout set: fit on the training split and score both splits.

    Writes each image's predicted coordinates and its split's distance R-squared to `places`, and the
    convergence status to `fit`. The coordinates are null if there are no training images.
    """
    outputs = Outputs(spark, output)
    images = read_table(spark, source, "digit_images")
    dataset = with_split(
        materialize(compact(vectors_with_coordinates(images))),
        "id",
        seed,
        share=test_share,
    )
    moments = compute_moments(dataset.filter(IS_TRAIN), with_places=True)
    null_double = F.lit(None).cast("double")
    predictions = dataset.withColumns(
        {"predicted_x": null_double, "predicted_y": null_double}
    )
    score = null_double
    if moments:
        model, _, steps, converged = fit_lasso(moments, alpha, max_steps)
        outputs.report("fit", steps=steps, converged=converged)
        predictions = materialize(linear_predictions(dataset, model, [0]))
        for in_split in map(F.expr, (IS_TRAIN, IS_TEST)):
            split_df = predictions.filter(in_split)
            score = F.when(
                in_split, distance_scores(split_df, [], split_df).first()["distance_r2"]
            ).otherwise(score)
    coords = predictions.select("id", "split", "predicted_x", "predicted_y", score)
    return outputs.publish(
        "places", coords.toDF("image_id", "split", "x", "y", "distance_r2")
    )


def _empty_sweep(spark: SparkSession, param: str) -> DataFrame:
    return create_small_df(
        spark, [], f"{param} INT, image_id BIGINT, split STRING, x DOUBLE, y DOUBLE"
    )


def _store_and_score_sweep(
    outputs: Outputs, predictions: DataFrame, param: str
) -> tuple[DataFrame, DataFrame]:
    """Write a sweep's predictions and return their coordinates and the test score per hyperparameter value."""
    predictions = outputs.publish(
        "predictions",
        predictions.withColumnsRenamed({"setting": param, "id": "image_id"}),
    )
    coords = predictions.selectExpr(
        param, "image_id", "split", "predicted_x AS x", "predicted_y AS y"
    )
    test_predictions = predictions.filter(IS_TEST)
    return coords, distance_scores(test_predictions, [param], test_predictions)


def tree_map_sweep(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    depths: Sequence[int] = STUDY_PARAM_GRID["Tree"],
    bins: int = BINS,
    test_share: float = TEST_FRACTION,
    seed: int = 1,
) -> DataFrame:
    """Predict map coordinates with regression trees of several maximum depths (-1 means unlimited).

    All trees use the same training split of the images with known coordinates. Writes `predictions`,
    and each depth's test distance R-squared to `scores`.
    """
    images = read_table(spark, source, "digit_images")
    dataset = with_split(
        materialize(compact(vectors_with_coordinates(images))),
        "id",
        seed,
        share=test_share,
    )
    train = dataset.filter(IS_TRAIN)
    if train.isEmpty():
        return _empty_sweep(spark, "max_depth")
    outputs = Outputs(spark, output)
    coords, scores = _store_and_score_sweep(
        outputs, fit_and_predict("Tree", depths, train, dataset, bins), "max_depth"
    )
    outputs.publish("scores", scores)
    return coords


def svr_map_sweep(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    exponents: Sequence[int] = STUDY_PARAM_GRID["SVR"],
    max_passes: int = MAX_SVR_PASSES,
    test_share: float = TEST_FRACTION,
    seed: int = 1,
) -> DataFrame:
    """Predict map coordinates with linear support vector regression for each C = 10**exponent.

    All models are fitted together on the same training split of the images with known coordinates.
    Writes `predictions`, each model's test distance R-squared and per-coordinate training objective
    to `scores`, and whether the objectives converged within `max_passes` to `fit`.
    """
    images = read_table(spark, source, "digit_images")
    dataset = with_split(
        materialize(compact(vectors_with_coordinates(images))),
        "id",
        seed,
        share=test_share,
    )
    train = dataset.filter(IS_TRAIN)
    if train.isEmpty():
        return _empty_sweep(spark, "c_exp")
    model, objectives, passes, converged = fit_svr(train, exponents, max_passes)
    outputs = Outputs(spark, output)
    outputs.report("fit", passes=passes, converged=converged)
    coords, scores = _store_and_score_sweep(
        outputs, linear_predictions(dataset, model, exponents), "c_exp"
    )
    objectives_df = create_small_df(
        spark,
        zip(exponents, objectives[::2], objectives[1::2]),
        "c_exp INT, objective_x DOUBLE, objective_y DOUBLE",
    )
    outputs.publish("scores", scores.join(objectives_df, "c_exp"))
    return coords
