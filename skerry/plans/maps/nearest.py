"""Nearest-neighbour search over landmarks and images, and k-NN prediction of map coordinates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.functions.places import WEIGHT_RULES, WeightRule, weighted_centroid
from skerry.numerics.distances import METRICS, Metric
from skerry.operators.landmarks import Landmarks
from skerry.operators.map_models import distance_scores, neighbour_predictions
from skerry.operators.neighbours import neighbour_graph
from skerry.operators.vectors import (
    compact,
    image_vectors,
    landmark_vectors,
    vectors_with_coordinates,
)
from skerry.runtime import materialize
from skerry.sources.tables import read_table


def _read_landmarks(spark: SparkSession, source: str) -> Landmarks:
    return Landmarks(landmark_vectors(read_table(spark, source, "map_landmarks")))


def _read_image_vectors(
    spark: SparkSession, source: str, *extra_cols: str
) -> DataFrame:
    return image_vectors(read_table(spark, source, "digit_images"), *extra_cols)


def _ranked(knn_df: DataFrame, id_alias: str, distance: Column) -> DataFrame:
    return knn_df.select(
        "id", F.posexplode("neighbours").alias("place", "neighbour")
    ).select(
        F.col("id").alias("image_id"),
        (F.col("place") + 1).alias("rank"),
        F.col("neighbour.id").alias(id_alias),
        distance.alias("distance"),
    )


def nearest_landmarks(spark: SparkSession, source: str, *, k: int = 5) -> DataFrame:
    """Find each image's `k` nearest landmarks by exact search."""
    knn_df = _read_landmarks(spark, source).nearest(
        _read_image_vectors(spark, source), k
    )
    return _ranked(knn_df, "landmark_id", F.col("neighbour.distance"))


def nearest_landmark_by_metric(
    spark: SparkSession,
    source: str,
    *,
    metrics: Sequence[str | Metric] = tuple(METRICS),
) -> DataFrame:
    """Find each image's nearest landmark under each distance metric.

    A metric is a name or a function that returns the pairwise distances between two matrices of vectors.
    """
    return (
        _read_landmarks(spark, source)
        .nearest_by_each(_read_image_vectors(spark, source), 1, metrics)
        .select(F.col("id").alias("image_id"), "metric", F.inline("neighbours"))
        .select("image_id", "metric", F.col("id").alias("landmark_id"), "distance")
    )


def knn_map_transform(
    spark: SparkSession,
    source: str,
    *,
    k: int = 5,
    weights: str | WeightRule = "distance",
) -> DataFrame:
    """Predict each image's map coordinates as the weighted centroid of its nearest landmarks.

    `weights` is 'distance', 'uniform' or a function from a distance column to a weight column.
    """
    neighbours = F.col("neighbours")
    centroids = {
        "weighted": weighted_centroid(neighbours, weights),
        "plain": weighted_centroid(neighbours, "uniform"),
    }
    return (
        _read_landmarks(spark, source)
        .nearest(_read_image_vectors(spark, source, "label"), k)
        .withColumns(centroids)
        .select(
            F.col("id").alias("image_id"),
            "label",
            "weighted.*",
            F.col("plain.x").alias("uniform_x"),
            F.col("plain.y").alias("uniform_y"),
        )
    )


def knn_sweep(spark: SparkSession, source: str, *, largest_k: int = 9) -> DataFrame:
    """Score k-NN predictions against known coordinates for every k and both weightings, reusing one search."""
    vectors = vectors_with_coordinates(read_table(spark, source, "digit_images"))
    knn_df = materialize(_read_landmarks(spark, source).nearest(vectors, largest_k))
    predictions = [
        neighbour_predictions(knn_df, range(1, largest_k + 1), name).withColumn(
            "weights", F.lit(name)
        )
        for name in WEIGHT_RULES
    ]
    scores = distance_scores(
        reduce(DataFrame.unionByName, predictions), ["setting", "weights"], knn_df
    )
    param_grid = spark.range(1, largest_k + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("setting"),
        F.explode(F.lit(list(WEIGHT_RULES))).alias("weights"),
    )
    grid_scores = param_grid.join(scores, ["setting", "weights"], "left").fillna(
        0, subset=["images"]
    )
    return grid_scores.withColumnRenamed("setting", "k")


def image_neighbours_approx(
    spark: SparkSession, source: str, *, k: int = 5, recall: float = 0.95, seed: int = 0
) -> DataFrame:
    """Find each image's approximate nearest neighbours without comparing all pairs.

    Each image probes only the clusters with the nearest centres. The search is widened until recall,
    measured against an exact search on a sample, reaches `recall`. A value of 1 gives exact results.
    """
    graph = neighbour_graph(
        materialize(compact(_read_image_vectors(spark, source))), k, recall, seed
    )
    return _ranked(graph, "neighbour_id", F.sqrt("neighbour.distance"))
