"""Test nearest-neighbour searches and affinities against brute-force pairwise comparison."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from skerry.operators.vectors import compact
from skerry.plans.maps import nearest
from skerry.runtime import materialize
from skerry.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_rows,
    column_values,
    read_input_rows,
    to_matrix,
    collect_rows,
)


def test_nearest_landmark_under_each_metric(spark, source):
    landmarks = sorted(
        read_input_rows(source, "map_landmarks"),
        key=lambda landmark: landmark["landmark_id"],
    )
    vectors = to_matrix(landmarks, "pixels")
    expected = []
    norms = np.linalg.norm(vectors, axis=1)
    for image in brute_force.valid_images(source):
        pixels = np.array(image["pixels"])
        abs_diffs = np.abs(vectors - pixels)
        sq_distances = np.einsum("ij,ij->i", abs_diffs, abs_diffs)
        metrics = {
            "sqeuclidean": sq_distances,
            "euclidean": np.sqrt(sq_distances),
            "manhattan": abs_diffs.sum(axis=1),
        }
        if pixels.any():
            cosine = 1 - vectors @ pixels / norms / np.linalg.norm(pixels)
            metrics["cosine"] = np.where(cosine < 1e-12, 0, cosine)
        for metric, distances in metrics.items():
            nearest_idx = np.nanargmin(distances)
            expected.append(
                (
                    image["image_id"],
                    metric,
                    landmarks[nearest_idx]["landmark_id"],
                    distances[nearest_idx],
                )
            )
    assert_rows(nearest.nearest_landmark_by_metric(spark, source), expected)


def test_supports_custom_metric(spark, odd):
    def chebyshev(queries, candidates):
        return np.abs(queries[:, None] - candidates).max(axis=2)

    rows = collect_rows(
        nearest.nearest_landmark_by_metric(spark, odd, metrics=[chebyshev]), "image_id"
    )
    pixels = to_matrix(brute_force.valid_images(odd), "pixels"), to_matrix(
        read_input_rows(odd, "map_landmarks"), "pixels"
    )
    assert column_values(rows, "distance") == chebyshev(*pixels).min(axis=1).tolist()
    assert set(column_values(rows, "metric")) == {"chebyshev"}


def test_supports_custom_weights(spark, odd):
    rows = collect_rows(
        nearest.knn_map_transform(spark, odd, k=3, weights=lambda distance: F.lit(7.0))
    )
    assert to_matrix(rows, "x", "y") == pytest.approx(
        to_matrix(rows, "uniform_x", "uniform_y")
    )


def test_unknown_metric_and_weight_names_are_rejected(spark, odd):
    with pytest.raises(ValueError, match="metric"):
        nearest.nearest_landmark_by_metric(spark, odd, metrics=["taxi"])
    with pytest.raises(ValueError, match="weights"):
        nearest.knn_map_transform(spark, odd, weights="heavy")


def clustered_vectors(count: int) -> np.ndarray:
    """Generate synthetic vectors in 40 tight clusters, with many duplicates and tied distances."""
    rng = np.random.default_rng(0)
    vectors = rng.integers(250, size=(40, 100))[rng.integers(40, size=count)]
    vectors[:, :6] += rng.integers(3, size=(count, 6))
    return vectors
