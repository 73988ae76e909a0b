"""Test posteriors and chain diagnostics against exact reference calculations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skerry.operators import convergence
from skerry.operators.posteriors import (
    QUANTILES,
    BayesianModel,
    beta_prior,
    density_curves,
    with_interval,
    with_posterior,
)
from skerry.plans.confidence import accuracy, digits, traces
from tests import brute_force
from tests.support import (
    assert_rows,
    column_values,
    read_input_rows,
    collect_rows,
    run_sql,
    stages_run,
    stored,
)


def assert_exact_interval(row: dict) -> None:
    mean = (row["correct"] + 1) / (row["n"] + 2)
    std = math.sqrt(mean * (1 - mean) / (row["n"] + 3))
    assert (row["mean"], row["std"]) == pytest.approx((mean, std))
    assert 0 < row["lo"] < row["median"] < row["hi"] < 1
    tolerance = std / 100
    for name, level in QUANTILES.items():
        lower_cdf, upper_cdf = (
            brute_force.beta_cdf(row[name] + offset, row["correct"], row["n"])
            for offset in (-tolerance, tolerance)
        )
        assert lower_cdf < level < upper_cdf


def test_computes_credible_interval_for_every_model(spark, source):
    rows = collect_rows(accuracy.accuracy_posterior(spark, source))
    expected_counts = run_sql("_tallies", source).drop_columns("unmatched").to_pylist()
    assert sorted(tuple(row.values())[:3] for row in rows) == sorted(
        tuple(row.values()) for row in expected_counts
    )
    for row in rows:
        assert_exact_interval(row)


def test_intervals_and_density_curves_handle_extreme_counts(spark):
    cases = [
        (0, 0),
        (1, 1),
        (100, 86),
        (14_000, 12_188),
        (300_000, 0),
        (300_000, 300_000),
        (300_000, 2),
    ]
    counts = spark.createDataFrame(
        [(str(case), *case) for case in cases], "name STRING, n BIGINT, correct BIGINT"
    )
    for row in collect_rows(with_interval(counts, "name")):
        assert_exact_interval(row)
    assert all(
        0 < row.density < math.inf for row in density_curves(counts, "name").collect()
    )


def test_alternative_posteriors_match_closed_form_or_grid_approximation(spark, source):
    p = (np.arange(400_000) + 0.5) / 400_000
    for row in collect_rows(accuracy.posterior_by_assumption(spark, source)):
        if row["assumption"] == "beta_prior":
            assert_exact_interval(
                row | {"correct": row["correct"] + 49, "n": row["n"] + 98}
            )
        else:
            log_likelihood = row["correct"] * np.log(0.05 + 0.9 * p) + (
                row["n"] - row["correct"]
            ) * np.log(0.95 - 0.9 * p)
            weights = np.exp(log_likelihood - np.logaddexp.reduce(log_likelihood))
            std = math.sqrt(weights @ (p - weights @ p) ** 2)
            expected = [
                weights @ p,
                std,
                *p[weights.cumsum().searchsorted(list(QUANTILES.values()))],
            ]
            assert [row[name] for name in ("mean", "std", *QUANTILES)] == pytest.approx(
                expected, abs=std / 100
            )


@pytest.mark.parametrize("a, b", [(0.5, 0.5), (1e6, 1.0)])
def test_posterior_moments_are_accurate_for_extreme_priors(spark, a, b):
    cases = [(0, 0), (50, 0), (10**10, 0), (10**10, 10**10), (10**12, 7 * 10**11)]
    counts = spark.createDataFrame(
        [(str(case), *case) for case in cases], "name STRING, n BIGINT, correct BIGINT"
    )
    rows = collect_rows(with_posterior(counts, "name", beta_prior(a, b)))
    assert len(rows) == len(cases)
    for row in rows:
        mean = (a + row["correct"]) / (a + b + row["n"])
        std = math.sqrt(mean * (1 - mean) / (a + b + row["n"] + 1))
        assert (row["mean"], row["std"]) == pytest.approx((mean, std), abs=std / 100)


def test_prior_can_restrict_support(spark):
    counts = spark.createDataFrame(
        [("none", 0, 0)], "name STRING, n BIGINT, correct BIGINT"
    )
    posterior_df = with_posterior(
        counts,
        "name",
        BayesianModel(log_prior=lambda p: F.when(p.between(0.2, 0.6), 0.0)),
    )
    assert_rows(
        posterior_df, [("none", 0, 0, 0.4, 0.4 / math.sqrt(12), 0.21, 0.4, 0.59)], 2e-3
    )


def test_draws_follow_posterior_and_are_reproducible(spark, odd):
    draws, rerun_draws = (
        pd.DataFrame(
            collect_rows(accuracy.posterior_draws(spark, odd), "model_name", "draw_no")
        )
        for _ in "12"
    )
    assert draws.equals(rerun_draws)
    for counts in run_sql("_tallies", odd).to_pylist():
        model_draws = draws[draws["model_name"] == counts["model_name"]]
        cdf_values = [
            brute_force.beta_cdf(value, counts["correct"], counts["n"])
            for value in sorted(model_draws["value"])
        ]
        assert model_draws["draw_no"].tolist() == list(range(5_000))
        assert np.abs(cdf_values - np.linspace(0, 1, 5_000)).max() < 0.04
        assert abs(model_draws["value"].autocorr()) < 0.1


@pytest.mark.parametrize("block_length", [convergence.BLOCK_LENGTH, 8])
def test_chain_diagnostics_match_brute_force(spark, source, monkeypatch, block_length):
    monkeypatch.setattr(convergence, "BLOCK_LENGTH", block_length)
    expected = []
    for run_id, draws in (
        run_sql("_draws", source).to_pandas().sort_values("draw_no").groupby("run_id")
    ):
        chains = draws.groupby("chain_no")["value"].agg(list).tolist()
        expected.append(
            (
                run_id,
                len(chains),
                min(map(len, chains)),
                *brute_force.chain_diagnostics(chains),
            )
        )
    assert_rows(traces.draw_diagnostics(spark, source), expected, 1e-7)


def test_digit_accuracy_on_full_and_small_test_sets(spark, source, output):
    full, small = collect_rows(
        digits.digit_accuracy_confidence(spark, source, output), "test_set"
    )
    labels = {
        image["image_id"]: image["label"] for image in brute_force.valid_images(source)
    }
    labelled_count = sum(label is not None for label in labels.values())
    predictions = stored(spark, output, "test_predictions")
    assert full["n"] == len(predictions) == math.ceil(labelled_count / 5)
    assert (
        small["n"]
        == sum(column_values(predictions, "small_test"))
        == min(100, len(predictions))
    )
    assert full["correct"] == sum(
        row["predicted"] == labels[row["image_id"]] for row in predictions
    )
    assert full["accuracy"] >= 0.6
    assert (
        len(stored(spark, output, "quarantine"))
        == len(read_input_rows(source, "digit_images")) - labelled_count
    )
    assert len(stored(spark, output, "posterior_curves")) == 200
    assert_exact_interval(full)
    assert_exact_interval(small)


def test_posterior_grids_are_distributed_across_tasks(spark):
    counts = spark.range(600, numPartitions=1).selectExpr(
        "id", "1000 AS n", "id AS correct"
    )
    with stages_run(spark) as stages:
        rows = collect_rows(with_posterior(counts, "id", beta_prior(50, 50)), "id")
    assert column_values(rows, "mean") == pytest.approx(
        (50 + np.arange(600)) / 1_100, abs=1e-5
    )
    assert max(stage.numCompleteTasks() for stage in stages) >= 4
