"""Aggregate predictions into `n` and `correct` counts and compute posterior distributions of accuracy."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skerry.functions import beta
from skerry.functions.chance import random_key
from skerry.runtime import materialize, task_count

# Quantile levels for the 95% credible interval and the median.
QUANTILES = {"lo": 0.025, "median": 0.5, "hi": 0.975}
QUANTILE_CELLS, QUANTILE_REACH = 1_024, 14
CURVE_CELLS, CURVE_REACH = 100, 5
GROUPS_PER_BATCH = 256
GRIDS_PER_TASK = 128
# Larger log-odds round to a probability of 1. A log density this far below its peak is negligible.
LOG_ODDS_REACH, EMPTY_BELOW = 36.0, 25.0
GRID_REFINEMENTS = 4


class BayesianModel(NamedTuple):
    """A model of a success rate `p`: its log prior density and the log-likelihood of `(p, correct, n)`.

    Both may omit constant terms, and may be null or -inf where the density is 0.
    """

    log_prior: Callable[[Column], Column] = lambda p: F.lit(0.0)
    log_likelihood: Callable[[Column, Column, Column], Column] = beta.log_likelihood


def beta_prior(a: float, b: float) -> BayesianModel:
    """Return a model with a Beta(a, b) prior, equivalent to `a - 1` prior successes and `b - 1` failures."""
    return BayesianModel(log_prior=lambda p: (a - 1) * F.log(p) + (b - 1) * F.log1p(-p))


def noisy_labels(error_rate: float) -> BayesianModel:
    """Return a model with a uniform prior in which each outcome is flipped with probability `error_rate`."""

    def log_likelihood(p: Column, correct: Column, n: Column) -> Column:
        return beta.log_likelihood(error_rate + (1 - 2 * error_rate) * p, correct, n)

    return BayesianModel(log_likelihood=log_likelihood)


def known_labels(images: DataFrame) -> DataFrame:
    """Return the `image_id` and `label` of each labelled image."""
    return images.select("image_id", "label").dropna()


def is_correct() -> Column:
    """Return whether `predicted` equals `label`; a null prediction counts as incorrect."""
    return F.coalesce(F.col("predicted") == F.col("label"), F.lit(False))


def count_predictions_by_model(predictions: DataFrame, images: DataFrame) -> DataFrame:
    """Count each model's predictions: `n` on labelled images, `correct` among those, and `unmatched` for the rest.

    Identical predictions are pre-aggregated before the join to avoid skew from frequently scored images.
    """
    prediction_counts = (
        predictions.select("prediction_id", "model_name", "image_id", "predicted")
        .distinct()
        .groupBy("model_name", "image_id", "predicted")
        .count()
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        prediction_counts.join(known_labels(images), "image_id", "left")
        .groupBy("model_name")
        .agg(
            count_where(F.col("label").isNotNull()).alias("n"),
            count_where(is_correct()).alias("correct"),
            count_where(F.col("label").isNull()).alias("unmatched"),
        )
    )


def with_moments(counts: DataFrame) -> DataFrame:
    """Add the posterior's `mean` and `std`."""
    correct, n = F.col("correct"), F.col("n")
    return counts.withColumns(
        {"mean": beta.posterior_mean(correct, n), "std": beta.posterior_std(correct, n)}
    )


def _build_grid(moments: DataFrame, num_cells: int, num_stds: int) -> DataFrame:
    """Build cells of equal `width` with midpoints `p`, covering `num_stds` standard deviations around each mean."""
    lower = F.greatest(F.lit(0.0), F.col("mean") - num_stds * F.col("std"))
    upper = F.least(F.lit(1.0), F.col("mean") + num_stds * F.col("std"))
    return (
        moments.withColumn("width", (upper - lower) / num_cells)
        .withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(num_cells - 1))))
        .withColumn("p", lower + (F.col("cell") + 0.5) * F.col("width"))
    )


def _with_cumulative_weight(grid: DataFrame, key: str) -> DataFrame:
    """Add `below`, the cumulative `weight` of the preceding cells, and `mass`, the group's total weight."""
    weight = F.col("weight")
    window = Window.partitionBy(key).orderBy("cell")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return grid.withColumns(
        {
            "below": F.sum(weight).over(window) - weight,
            "mass": F.sum(weight).over(full_window),
        }
    )


def _quantiles() -> list[Column]:
    """Return aggregates that interpolate the `QUANTILES` from cumulative cell weights, midpoints `p` and `width`."""

    def quantile(level: float) -> Column:
        remaining_mass = level * F.col("mass") - F.col("below")
        interpolated = F.col("p") + (
            F.try_divide(remaining_mass, F.col("weight")) - 0.5
        ) * F.col("width")
        return F.max_by(interpolated, F.when(remaining_mass >= 0, F.col("cell")))

    return [quantile(level).alias(name) for name, level in QUANTILES.items()]


def _dealt_out(counts: DataFrame, key: str) -> DataFrame:
    """Repartition to bound the groups per task. The input is so small that Spark would sort all grids in one task."""
    materialized = materialize(counts)
    return materialized.repartition(
        max(math.ceil(materialized.count() / GRIDS_PER_TASK), 1), key
    )


def with_interval(counts: DataFrame, key: str) -> DataFrame:
    """Add the `mean`, `std` and the quantiles `lo`, `median` and `hi` of the posterior under a uniform prior.

    The density is integrated on a grid that narrows with the posterior, so the error stays well
    below 1% of `std` for any `n`.
    """
    moments = with_moments(counts)
    correct = F.col("correct")
    n = F.col("n")
    log_ratio = beta.log_likelihood(F.col("p"), correct, n) - beta.log_likelihood(
        F.col("mean"), correct, n
    )
    grid = _build_grid(
        _dealt_out(moments, key), QUANTILE_CELLS, QUANTILE_REACH
    ).withColumn("weight", F.exp(log_ratio))
    return (
        _with_cumulative_weight(grid, key).groupBy(*moments.columns).agg(*_quantiles())
    )


def with_posterior(counts: DataFrame, key: str, model: BayesianModel) -> DataFrame:
    """Add the same columns as `with_interval` for an arbitrary Bayesian `model`.

    The location of the posterior mass is unknown, so the grid starts on the full log-odds range and
    is iteratively narrowed to the cells with non-negligible mass. The moments are also computed
    from the final grid. Groups are shuffled once.
    """
    p = F.col("p")
    weight = F.col("weight")
    log_odds = F.col("log_odds")
    step = F.col("step")
    log_density = model.log_prior(p) + model.log_likelihood(
        p, F.col("correct"), F.col("n")
    )

    def build_pruned_grid(bounds: DataFrame) -> DataFrame:
        return (
            bounds.withColumn("step", (F.col("right") - F.col("left")) / QUANTILE_CELLS)
            .withColumn(
                "cell", F.explode(F.sequence(F.lit(0), F.lit(QUANTILE_CELLS - 1)))
            )
            .withColumn("log_odds", F.col("left") + (F.col("cell") + 0.5) * step)
            .withColumns(
                {
                    "p": 1 / (1 + F.exp(-log_odds)),
                    "width": step / (2 + 2 * F.cosh(log_odds)),
                }
            )
            .withColumn("level", log_density + F.log("width"))
            .withColumn(
                "level", F.col("level") - F.max("level").over(Window.partitionBy(key))
            )
            .where(F.col("level") > -EMPTY_BELOW)
        )

    bounds = _dealt_out(counts, key).withColumns(
        {"left": F.lit(-LOG_ODDS_REACH), "right": F.lit(LOG_ODDS_REACH)}
    )
    for _ in range(GRID_REFINEMENTS):
        edges = F.min(log_odds - step).alias("left"), F.max(log_odds + step).alias(
            "right"
        )
        bounds = build_pruned_grid(bounds).groupBy(*counts.columns).agg(*edges)
    grid = _with_cumulative_weight(
        build_pruned_grid(bounds).withColumn("weight", F.exp("level")), key
    )
    grid = grid.withColumn(
        "mean", F.sum(weight * p).over(Window.partitionBy(key)) / F.col("mass")
    )
    std = F.sqrt(F.sum(weight * (p - F.col("mean")) ** 2) / F.sum(weight))
    return grid.groupBy(*counts.columns).agg(
        F.first("mean").alias("mean"), std.alias("std"), *_quantiles()
    )


def density_curves(counts: DataFrame, key: str) -> DataFrame:
    """Evaluate the posterior `density` at the midpoints `p` of 100 cells around each group's peak."""
    correct, n = F.col("correct"), F.col("n")
    moments = with_moments(counts).withColumn("scale", beta.log_normaliser(correct, n))
    density = F.exp(F.col("scale") + beta.log_likelihood(F.col("p"), correct, n))
    return _build_grid(moments, CURVE_CELLS, CURVE_REACH).select(
        key, "cell", "p", density.alias("density")
    )


def posterior_samples(
    counts: DataFrame, key: str, num_draws: int, seed: int
) -> DataFrame:
    """Draw independent samples from each group's posterior, using a generator seeded by the group's key."""

    def sample_partition(batches):
        for batch in batches:
            for start in range(0, len(batch), GROUPS_PER_BATCH):
                groups = batch.iloc[start : start + GROUPS_PER_BATCH]
                samples = [
                    np.random.default_rng(group_seed % 2**64).beta(
                        1 + correct, 1 + n - correct, num_draws
                    )
                    for group_seed, correct, n in groups[["state", "correct", "n"]]
                    .to_numpy()
                    .tolist()
                ]
                clipped = np.clip(samples, np.nextafter(0, 1), np.nextafter(1, 0))
                yield pd.DataFrame({key: groups[key], "values": list(clipped)})

    seeded = counts.select(
        key, "n", "correct", random_key(seed, "posterior", key).alias("state")
    )
    schema = f"{key} {counts.schema[key].dataType.simpleString()}, values ARRAY<DOUBLE>"
    return (
        seeded.repartition(task_count(counts.sparkSession), key)
        .mapInPandas(sample_partition, schema)
        .select(key, F.posexplode("values").alias("draw_no", "value"))
    )
