"""Score and run time comparisons of the map models over repeated random splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.functions.places import weighted_centroid
from skerry.numerics.tree import NO_DEPTH_LIMIT
from skerry.operators.distributions import histograms
from skerry.operators.landmarks import Landmarks
from skerry.operators.map_models import STUDY_PARAM_GRID
from skerry.operators.timing import benchmark_fits
from skerry.operators.trials import trial_scores
from skerry.operators.vectors import image_vectors, landmark_vectors
from skerry.plans.maps.embeddings import digit_settings
from skerry.runtime import materialize_as_parquet
from skerry.sources.outputs import Outputs
from skerry.sources.tables import read_table

# The hyperparameter value benchmarked for each model family.
BENCHMARK_MODELS = {"LASSO": 0, "KNN": 5, "Tree": NO_DEPTH_LIMIT, "SVR": 0}


def _with_model_type(scores: DataFrame, param: str) -> DataFrame:
    """Label each score with a `model_type` such as 'KNN(3)'."""
    family = F.col("family")
    model_type = F.when(family == "LASSO", family).otherwise(
        F.format_string("%s(%d)", family, "setting")
    )
    return scores.select(
        model_type.alias("model_type"), F.col("setting").alias(param), "trial", "score"
    )


def _summarize_scores(scores: DataFrame, param: str) -> DataFrame:
    # Sum in trial order so floating-point results are identical across runs.
    sorted_scores = scores.repartition("model_type").sortWithinPartitions("trial")
    return sorted_scores.groupBy("model_type", param).agg(
        F.count("*").cast("int").alias("trials"),
        F.avg("score").alias("mean_r2"),
        F.stddev_pop("score").alias("std_r2"),
    )


def map_model_trials(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    trials: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Compare k-NN models with the LASSO baseline over random splits of the landmarks.

    Returns `summary`, the mean and standard deviation of each model's distance R-squared. Writes
    every trial's score to `scores` and their distribution to `histograms`.
    """
    outputs = Outputs(spark, output)
    landmarks = landmark_vectors(read_table(spark, source, "map_landmarks"))
    param_grid = {family: STUDY_PARAM_GRID[family] for family in ("LASSO", "KNN")}
    scores = outputs.publish(
        "scores",
        _with_model_type(trial_scores(landmarks, param_grid, trials, seed), "k"),
    )
    values = scores.select("model_type", F.col("score").alias("value")).dropna()
    tables = {
        "histograms": histograms(values, "model_type"),
        "summary": _summarize_scores(scores, "k"),
    }
    return outputs.publish_all(tables)["summary"]


def map_model_study(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    trials: int = 1_000,
    embed_every: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Score LASSO, k-NN, tree and SVR models over random splits and recomputed embeddings.

    t-SNE is also stochastic, so the landmarks are re-embedded every `embed_every` trials. Returns `scores`
    in long format, one row per model and trial, and writes means and standard deviations to `summary`.
    Each trial's tree and SVR fits run as Spark jobs, so the default 1,000 trials take hours on one machine.
    """
    outputs = Outputs(spark, output)
    landmarks = landmark_vectors(read_table(spark, source, "map_landmarks"))
    results = trial_scores(
        landmarks,
        STUDY_PARAM_GRID,
        trials,
        seed,
        digit_settings(1_000, seed, "random"),
        embed_every,
    )
    scores = outputs.publish("scores", _with_model_type(results, "setting"))
    outputs.publish("summary", _summarize_scores(scores, "setting"))
    return scores


def regressor_run_times(
    spark: SparkSession,
    source: str,
    *,
    percents: Sequence[int] = tuple(range(10, 101, 10)),
    trials: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Benchmark each model family's fit and predict time on increasing percentages of the valid images.

    The targets are the images' coordinates on the landmark map. Each fit is a Spark job that runs
    in isolation, so the default 4,000 fits take hours on one machine.
    """
    landmarks = Landmarks(landmark_vectors(read_table(spark, source, "map_landmarks")))
    knn_df = landmarks.nearest(
        image_vectors(read_table(spark, source, "digit_images"), "pixels"),
        BENCHMARK_MODELS["KNN"],
    )
    dataset = knn_df.withColumn("place", weighted_centroid(F.col("neighbours")))
    dataset = materialize_as_parquet(
        dataset.select("id", F.col("pixels").alias("vector"), "place.*")
    )
    return (
        benchmark_fits(dataset, BENCHMARK_MODELS, percents, trials, seed)
        .groupBy(F.col("family").alias("model_type"), "percent")
        .agg(
            F.max("rows").alias("images"),
            F.count("*").cast("int").alias("trials"),
            F.avg("seconds").alias("mean_seconds"),
            F.stddev_pop("seconds").alias("std_seconds"),
        )
    )
