"""Tests for regressions from pixels to map coordinates: optimality, holdout accuracy and repeated trials."""

from __future__ import annotations

import math

import numpy as np
import pytest

from skerry.operators import trials
from skerry.operators.vectors import landmark_vectors
from skerry.plans.maps import regressions, studies
from skerry.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    column_values,
    read_input_rows,
    to_matrix,
    collect_rows,
    stored,
)


def run_sweep(job, spark, source: str, output: str, param_column: str):
    """Run and check a sweep; return predictions per hyperparameter value, true coordinates and the test mask."""
    rows = collect_rows(job(spark, source, output), param_column, "image_id")
    images = brute_force.images_with_coordinates(source)
    param_values = sorted(set(column_values(rows, param_column)))
    assert column_values(rows, "image_id") == column_values(images, "image_id") * len(
        param_values
    )
    is_test = (
        np.reshape(column_values(rows, "split"), (len(param_values), -1)) == "test"
    )
    assert (is_test == is_test[0]).all() and is_test[0].sum() == math.ceil(
        len(images) / 5
    )
    predicted = dict(
        zip(param_values, to_matrix(rows, "x", "y").reshape(len(param_values), -1, 2))
    )
    true_coords = to_matrix(images, "map_x", "map_y")
    scores = [
        brute_force.distance_r2(coords[is_test[0]], true_coords[is_test[0]])
        for coords in predicted.values()
    ]
    assert column_values(
        stored(spark, output, "scores", param_column), "distance_r2"
    ) == pytest.approx(scores)
    return predicted, true_coords, is_test[0]


def test_lasso_minimizes_objective(spark, source, output):
    rows = collect_rows(regressions.lasso_map(spark, source, output), "axis", "pixel")
    images = brute_force.images_with_coordinates(source)
    pixels = to_matrix(images, "pixels")
    coords = to_matrix(images, "map_x", "map_y")
    coefficients = to_matrix(rows, "weight").reshape(2, 785)

    def compute_objectives(weights: np.ndarray, intercepts: np.ndarray) -> np.ndarray:
        return ((pixels @ weights + intercepts - coords) ** 2).mean(
            axis=0
        ) / 2 + np.abs(weights).sum(axis=0)

    assert (
        compute_objectives(coefficients[:, 1:].T, coefficients[:, 0])
        <= 1.01 * compute_objectives(*brute_force.lasso(pixels, coords))
    ).all()
    assert not coefficients[:, 1:][:, pixels.var(axis=0) == 0].any()
    score = brute_force.distance_r2(
        pixels @ coefficients[:, 1:].T + coefficients[:, 0], coords
    )
    assert stored(spark, output, "score")[0]["distance_r2"] == pytest.approx(score)
    assert len(stored(spark, output, "places")) == len(brute_force.valid_images(source))


@pytest.mark.parametrize("tables", ["odd", "large_sample"])
def test_trees_predict_leaf_means_and_improve_with_depth(
    spark, request, output, tables
):
    source = request.getfixturevalue(tables)
    predicted, true_coords, is_test = run_sweep(
        regressions.tree_map_sweep, spark, source, output, "max_depth"
    )
    errors = [
        ((predicted[depth] - true_coords)[~is_test] ** 2).sum()
        for depth in (1, 4, 7, 10, 13, 16, 19, -1)
    ]
    assert (np.diff(errors) <= 1e-6).all()
    for depth, coords in predicted.items():
        for axis_predictions, targets in zip(
            coords[~is_test].T, true_coords[~is_test].T
        ):
            leaf_values, leaf_indices = np.unique(axis_predictions, return_inverse=True)
            assert depth < 0 or len(leaf_values) <= 2**depth
            assert np.bincount(leaf_indices, targets) / np.bincount(
                leaf_indices
            ) == pytest.approx(leaf_values)
    assert max(column_values(stored(spark, output, "scores"), "distance_r2")) >= 0.55


@pytest.mark.parametrize("tables", ["odd", "large_sample"])
def test_svr_maps_are_affine_and_accurate(spark, request, output, tables):
    source = request.getfixturevalue(tables)
    predicted, _, _ = run_sweep(
        regressions.svr_map_sweep, spark, source, output, "c_exp"
    )
    assert list(predicted) == list(range(-5, 6))
    pixels = to_matrix(brute_force.images_with_coordinates(source), "pixels")
    coords = np.hstack(list(predicted.values()))
    design_matrix = np.column_stack([pixels, np.ones(len(pixels))])
    assert (
        np.abs(design_matrix @ np.linalg.lstsq(design_matrix, coords)[0] - coords).max()
        < 1e-6
    )
    assert max(column_values(stored(spark, output, "scores"), "distance_r2")) >= 0.45


def test_trial_scores_match_reference_on_independent_splits(spark, odd, output):
    landmarks = read_input_rows(odd, "map_landmarks")
    rng = np.random.default_rng(5)
    pixels = to_matrix(landmarks, "pixels")
    coords = to_matrix(landmarks, "map_x", "map_y")
    permutations = np.array([rng.permutation(len(pixels)) for _ in range(300)])
    test_splits, train_splits = map(
        np.sort, np.hsplit(permutations, [math.ceil(len(pixels) / 5)])
    )
    weights, intercepts = brute_force.lasso(pixels[train_splits], coords[train_splits])
    scores = {"LASSO": [], "KNN(3)": []}
    for test_idx, train_idx, lasso_predictions in zip(
        test_splits, train_splits, pixels[test_splits] @ weights + intercepts
    ):
        knn_predictions = np.array(
            [
                brute_force.knn_place(image, pixels[train_idx], coords[train_idx], 3)
                for image in pixels[test_idx]
            ]
        )
        scores["LASSO"].append(
            brute_force.distance_r2(lasso_predictions, coords[test_idx])
        )
        scores["KNN(3)"].append(
            brute_force.distance_r2(knn_predictions, coords[test_idx])
        )

    rows = {
        row["model_type"]: row
        for row in collect_rows(studies.map_model_trials(spark, odd, output))
    }
    assert len(rows) == 10 and len(stored(spark, output, "scores")) == 10_000
    assert sum(column_values(stored(spark, output, "histograms"), "draws")) == 10_000
    for model_type, reference_scores in scores.items():
        assert rows[model_type]["mean_r2"] == pytest.approx(
            np.mean(reference_scores), abs=0.01
        )
        assert rows[model_type]["std_r2"] == pytest.approx(
            np.std(reference_scores), rel=0.2
        )


def test_study_ranks_knn_above_linear_models(spark, sample, output):
    scores = studies.map_model_study(
        spark, sample, output, trials=2, embed_every=1
    ).toPandas()
    means = scores.groupby("model_type")["score"].mean()
    assert (
        len(means) == 29
        and len(scores) == 29 * 2
        and len(stored(spark, output, "summary")) == 29
    )
    assert means["KNN(3)"] > 0.8 > means["LASSO"] > 0.3
    assert (
        means["Tree(-1)"] > means["Tree(4)"] > means["Tree(1)"]
        and means["SVR(-3)"] > 0.3
    )


def test_scores_are_independent_of_fit_placement_and_neighbour_list_size(
    spark, odd, monkeypatch
):
    landmarks = landmark_vectors(read_table(spark, odd, "map_landmarks"))
    param_grid = {"LASSO": [0], "KNN": [1, 4], "Tree": [2], "SVR": [0]}
    baseline = trials.trial_scores(landmarks, param_grid, count=2, seed=2).toArrow()
    monkeypatch.setattr(trials, "ROWS_PER_FIT", 10)
    monkeypatch.setattr(trials, "NEIGHBOURS_PER_NEEDED", 1)
    assert_same_rows(
        trials.trial_scores(landmarks, param_grid, count=2, seed=2).toArrow(), baseline
    )


def test_run_times_cover_every_model_and_sample_percentage(spark, odd):
    rows = collect_rows(
        studies.regressor_run_times(spark, odd, percents=[30, 100], trials=1)
    )
    assert len({(row["model_type"], row["percent"]) for row in rows}) == len(rows) == 8
    for row in rows:
        assert (
            row["images"] == len(brute_force.valid_images(odd)) * row["percent"] // 100
        )
        assert (
            row["trials"] == 1 and row["mean_seconds"] > 0 and row["std_seconds"] == 0
        )


def test_lasso_holdout_matches_reference_fit_on_training_set(spark, large_sample):
    rows = collect_rows(regressions.lasso_holdout(spark, large_sample), "image_id")
    images = brute_force.images_with_coordinates(large_sample)
    pixels = to_matrix(images, "pixels")
    coords = to_matrix(images, "map_x", "map_y")
    is_test = np.array(column_values(rows, "split")) == "test"
    assert column_values(rows, "image_id") == column_values(
        images, "image_id"
    ) and is_test.sum() == -(-len(images) * 33 // 100)
    weights, intercept = brute_force.lasso(pixels[~is_test], coords[~is_test])
    for split_mask in (is_test, ~is_test):
        scores = to_matrix(rows, "distance_r2")[split_mask]
        reference_predictions = pixels[split_mask] @ weights + intercept
        assert scores == pytest.approx(
            brute_force.distance_r2(
                to_matrix(rows, "x", "y")[split_mask], coords[split_mask]
            )
        )
        assert scores == pytest.approx(
            brute_force.distance_r2(reference_predictions, coords[split_mask]), abs=0.01
        )


def test_empty_training_set_yields_null_predictions(spark, odd):
    result_df = (
        regressions.lasso_holdout(spark, odd, test_share=1.0)
        .drop("image_id")
        .distinct()
    )
    assert result_df.collect() == [("test", None, None, None)]
