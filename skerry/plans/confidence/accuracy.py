"""Accuracy of the logged models, with Bayesian uncertainty estimates."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skerry.functions.arithmetic import percent_text
from skerry.operators.joins import attach
from skerry.operators.ordering import with_position
from skerry.operators.posteriors import (
    BayesianModel,
    beta_prior,
    density_curves,
    is_correct,
    known_labels,
    noisy_labels,
    posterior_samples,
    count_predictions_by_model,
    with_interval,
    with_moments,
    with_posterior,
)
from skerry.runtime import materialize
from skerry.sources.tables import read_table

MIN_TEST_SIZE = 100
ASSUMPTIONS = {"beta_prior": beta_prior(50, 50), "noisy_labels": noisy_labels(0.05)}


def _tallies(spark: SparkSession, source: str) -> DataFrame:
    return count_predictions_by_model(
        read_table(spark, source, "model_predictions"),
        read_table(spark, source, "digit_images"),
    )


def model_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Join logged predictions to the true labels and compute each model's accuracy."""
    return _tallies(spark, source).withColumns(
        {
            "accuracy": F.try_divide("correct", "n"),
            "accuracy_text": percent_text(F.col("correct"), F.col("n")),
        }
    )


def accuracy_posterior(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's posterior accuracy with a 95% credible interval."""
    return with_interval(_tallies(spark, source).drop("unmatched"), "model_name")


def posterior_by_assumption(
    spark: SparkSession,
    source: str,
    assumptions: Mapping[str, BayesianModel] = ASSUMPTIONS,
) -> DataFrame:
    """Compute each model's posterior accuracy under alternative priors or likelihoods, as a sensitivity analysis.

    The defaults are a strong prior centred on 50% accuracy and a likelihood with 5% label noise.
    Python callers can supply their own through `assumptions`.
    """
    counts = materialize(_tallies(spark, source))

    def compute_posterior(name: str) -> DataFrame:
        tagged_counts = counts.select(
            "model_name", F.lit(name).alias("assumption"), "n", "correct"
        )
        return with_posterior(tagged_counts, "model_name", assumptions[name])

    return reduce(DataFrame.unionByName, map(compute_posterior, assumptions))


def posterior_curve(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate each model's posterior density on a grid around its mode, for plotting."""
    return density_curves(_tallies(spark, source), "model_name")


def posterior_draws(
    spark: SparkSession, source: str, *, draws: int = 5_000, seed: int = 0
) -> DataFrame:
    """Draw independent samples from each model's posterior accuracy."""
    return posterior_samples(_tallies(spark, source), "model_name", draws, seed)


def posterior_by_test_size(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's posterior on its first 100, 1,000, ... and all examples, to show how it narrows."""
    observations = attach(
        read_table(spark, source, "model_predictions").distinct(),
        known_labels(read_table(spark, source, "digit_images")),
        ["image_id"],
    ).select(
        "model_name", "scored_at", "prediction_id", is_correct().alias("is_correct")
    )
    numbered = with_position(
        observations, ["scored_at", "prediction_id"], ["model_name"]
    )
    next_power_of_ten = F.pow(10, F.length(F.col("position").cast("string"))).cast(
        "long"
    )
    size_bucket = F.least(
        F.greatest(next_power_of_ten, F.lit(MIN_TEST_SIZE)), "group_size"
    )
    bucket_counts = numbered.groupBy(
        "model_name", "group_size", size_bucket.alias("n")
    ).agg(F.count_if("is_correct").alias("gained"))
    return with_moments(
        bucket_counts.select(
            "model_name",
            "n",
            (F.col("n") == F.col("group_size")).alias("is_all"),
            F.sum("gained")
            .over(Window.partitionBy("model_name").orderBy("n"))
            .alias("correct"),
        )
    )
