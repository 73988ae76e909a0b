"""Evaluation of the map models on repeated random train/test splits of the same landmarks.

Each split is a threshold on a hash, so holdout membership can be computed independently per row. The
KNN models of all trials share one neighbour search. The other models need one fit per trial, each
a Spark job. The exception is LASSO, which is always solved from sufficient statistics: if the
landmarks fit in one task, its trials run in parallel across the cluster, with the same scores.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.functions.chance import random_key
from skerry.numerics import arrays, linear
from skerry.numerics.tsne import TsneSettings
from skerry.operators.embedding import embed
from skerry.operators.joins import attach, group_by_tile
from skerry.operators.map_models import (
    fit_and_predict,
    mean_error,
    neighbour_predictions,
)
from skerry.operators.neighbours import neighbour_graph
from skerry.operators.ordering import with_position
from skerry.operators.sampling import holdout_size
from skerry.operators.vectors import compact, to_coordinate_matrix
from skerry.runtime import (
    run_concurrently,
    core_count,
    materialize,
    create_small_df,
    spread,
    task_count,
)

ROWS_PER_FIT = 2_500
NEIGHBOURS_PER_NEEDED = 3
MODEL_KEY = ("family", "setting", "trial")
MODEL_FIELDS = "family STRING, setting INT, trial INT"

ParamGrid = Mapping[str, Sequence[int]]


@dataclasses.dataclass
class _TrialData:
    """Shared inputs: the landmarks, their row count, coordinates and `trials` per `map`, and the holdout predicate."""

    landmarks: DataFrame
    rows: int
    places: DataFrame
    count: int
    per_map: int
    is_held_out: Callable[[Column, Column], Column]

    def held_out(self, places: DataFrame) -> DataFrame:
        """Explode each row of `places` into one row per `trial` that holds it out."""
        repartitioned = places.repartition(task_count(places.sparkSession), "id")
        trial_rows = repartitioned.withColumn("trial", F.explode("trials")).drop(
            "trials"
        )
        return trial_rows.filter(self.is_held_out(F.col("trial"), F.col("id")))


def _build_holdout_predicate(
    landmarks: DataFrame, rows: int, trials: int, seed: int
) -> Callable[[Column, Column], Column]:
    """Build a (trial, id) holdout predicate. Each trial holds out exactly a fifth of the rows, rounded up."""
    hash_key = partial(random_key, seed, "trial")
    trial_rows = spread(landmarks.select("id")).withColumn(
        "trial", F.explode(F.sequence(F.lit(0), F.lit(trials - 1)))
    )
    ranked = with_position(
        trial_rows.select("trial", hash_key("trial", "id").alias("key")),
        ["key"],
        ["trial"],
    )
    last_held_out = (
        ranked.filter(F.col("position") == holdout_size(rows) - 1)
        .toArrow()
        .sort_by("trial")
    )
    thresholds = F.lit(last_held_out["key"].to_numpy())
    return lambda trial, row_id: hash_key(trial, row_id) <= F.get(thresholds, trial)


def _neighbour_errors(
    trials: _TrialData, counts: Sequence[int], listed: int
) -> DataFrame:
    """Compute KNN errors from each row's `listed` nearest neighbours, filtered to the trial's training set.

    Retries with `listed` doubled if any row has too few training neighbours in any trial.
    """
    graph = neighbour_graph(materialize(compact(trials.landmarks)), listed)
    edges = graph.select(F.col("id").alias("query"), F.inline("neighbours"))
    neighbour = F.struct(F.sqrt("distance").alias("distance"), "id", "x", "y")
    neighbour_lists = (
        edges.join(trials.places, "id")
        .groupBy("map", F.col("query").alias("id"))
        .agg(F.sort_array(F.collect_list(neighbour)).alias("neighbours"))
    )
    train_neighbours = F.filter(
        "neighbours",
        lambda candidate: ~trials.is_held_out(F.col("trial"), candidate["id"]),
    )
    test_df = trials.held_out(trials.places.join(neighbour_lists, ["map", "id"]))
    test_df = test_df.withColumn(
        "neighbours", F.slice(train_neighbours, 1, max(counts))
    )
    errors = materialize(
        neighbour_predictions(test_df.withColumn("known", F.size("neighbours")), counts)
        .groupBy(F.lit("KNN").alias("family"), "setting", "trial")
        .agg(mean_error().alias("error"), F.min("known").alias("known"))
    )
    if errors.filter(
        F.col("known") < min(max(counts), trials.rows - holdout_size(trials.rows))
    ).isEmpty():
        return errors.drop("known")
    return _neighbour_errors(trials, counts, 2 * listed)


def _parallel_lasso_errors(trials: _TrialData) -> DataFrame:
    """Compute LASSO errors with each fit running in a single task, sharding each map's trials across tasks."""

    def fit_shard(rows: pa.Table) -> pa.Table:
        rows, results = rows.sort_by("id"), []
        inputs = arrays.elements(rows["vector"])
        coordinates = to_coordinate_matrix(rows)
        inputs = inputs.compress((inputs != inputs[:1]).any(axis=0), axis=1)
        all_sums = linear.product_sums(inputs, coordinates)
        for trial, is_test in zip(
            rows["trials"][0].as_py(), arrays.elements(rows["held_out"]).T == 1
        ):
            training_sums = all_sums - linear.product_sums(
                inputs[is_test], coordinates[is_test]
            )
            predictions = linear.fit_lasso(
                linear.Moments.of(training_sums, targets=2)
            ).model(inputs[is_test])
            results.append(
                (
                    "LASSO",
                    np.int32(0),
                    np.int32(trial),
                    *coordinates[is_test].T,
                    *predictions.T,
                )
            )
        return pa.table(list(map(list, zip(*results))), [*MODEL_KEY, *array_cols])

    array_cols = ("x", "y", "predicted_x", "predicted_y")
    num_maps = math.ceil(trials.count / trials.per_map)
    shards_per_map = min(
        math.lcm(num_maps, core_count(trials.places.sparkSession)) // num_maps,
        trials.per_map,
    )
    tiles = (
        trials.places.join(compact(trials.landmarks.select("id", "vector")), "id")
        .withColumn(
            "crew",
            F.explode(
                F.sequence(
                    F.lit(0), F.least(F.size("trials"), F.lit(shards_per_map)) - 1
                )
            ),
        )
        .withColumn(
            "trials",
            F.sequence(
                F.get("trials", "crew"),
                F.element_at("trials", -1),
                F.lit(shards_per_map),
            ),
        )
        .withColumn(
            "held_out",
            F.transform(
                "trials",
                lambda trial: trials.is_held_out(trial, F.col("id")).cast("int"),
            ),
        )
        .withColumn("tile", F.col("map") * shards_per_map + F.col("crew"))
    )
    return (
        group_by_tile(tiles, num_maps * shards_per_map)
        .applyInArrow(
            fit_shard,
            ", ".join(
                [MODEL_FIELDS, *(f"{name} ARRAY<DOUBLE>" for name in array_cols)]
            ),
        )
        .select(*MODEL_KEY, F.inline(F.arrays_zip(*array_cols)))
        .groupBy(*MODEL_KEY)
        .agg(mean_error().alias("error"))
    )


def _distributed_fit_errors(trials: _TrialData, grid: ParamGrid) -> DataFrame:
    """Compute holdout errors with each model fit distributed across the cluster."""
    spark = trials.places.sparkSession

    def evaluate_trial(labelled_df: DataFrame, family: str, trial: int) -> list[tuple]:
        is_test = trials.is_held_out(F.lit(trial), F.col("id"))
        predictions = fit_and_predict(
            family,
            grid[family],
            labelled_df.filter(~is_test),
            labelled_df.filter(is_test),
        )
        errors_by_setting = predictions.groupBy("setting").agg(mean_error())
        return [
            (family, setting, trial, error)
            for setting, error in errors_by_setting.collect()
        ]

    results = []
    for map_index, trial_slice in enumerate(
        arrays.batch_slices(trials.count, trials.per_map)
    ):
        coordinates = trials.places.filter(F.col("map") == map_index).select(
            "id", "x", "y"
        )
        labelled_df = materialize(
            trials.landmarks.select("id", "vector").join(coordinates, "id")
        )
        fits = [
            partial(evaluate_trial, labelled_df, family, trial)
            for trial in range(trials.count)[trial_slice]
            for family in grid
        ]
        results += [row for rows in run_concurrently(spark, fits) for row in rows]
    return create_small_df(spark, results, f"{MODEL_FIELDS}, error DOUBLE")


def _baseline_errors(trials: _TrialData) -> DataFrame:
    """Compute the mean distance of each trial's held-out points from their centroid."""
    held_out = trials.held_out(trials.places)
    centroids = held_out.groupBy("trial").agg(
        F.avg("x").alias("predicted_x"), F.avg("y").alias("predicted_y")
    )
    return (
        attach(held_out, centroids, ["trial"])
        .groupBy("trial")
        .agg(mean_error().alias("baseline"))
    )


def _fit_embeddings(
    landmarks: DataFrame, settings: TsneSettings, num_maps: int
) -> DataFrame:
    """Embed the landmarks `num_maps` times with different seeds and return their coordinates per `map`."""
    seeded_settings = (
        dataclasses.replace(settings, seed=settings.seed * num_maps + i)
        for i in range(num_maps)
    )
    embeddings = (
        embed(landmarks, config).places.withColumn("map", F.lit(i))
        for i, config in enumerate(seeded_settings)
    )
    return reduce(DataFrame.unionByName, embeddings)


def trial_scores(
    landmarks: DataFrame,
    grid: ParamGrid,
    count: int,
    seed: int,
    embedding: TsneSettings | None = None,
    trials_per_map: int = 50,
) -> DataFrame:
    """Return the held-out distance-based R-squared as `score`, per grid `family`, `setting` and `trial`.

    If `embedding` is set, the input coordinates are replaced by a new t-SNE map every `trials_per_map` trials.
    """
    spark = landmarks.sparkSession
    num_rows = landmarks.count()
    if num_rows < 2:
        return create_small_df(spark, [], f"{MODEL_FIELDS}, score DOUBLE")
    if embedding:
        coordinates = _fit_embeddings(
            landmarks, embedding, math.ceil(count / trials_per_map)
        )
    else:
        coordinates = landmarks.select(F.lit(0).alias("map"), "id", "x", "y")
        trials_per_map = count
    first_trial = F.col("map") * trials_per_map
    coordinates = materialize(coordinates).withColumn(
        "trials",
        F.sequence(
            first_trial, F.least(first_trial + trials_per_map, F.lit(count)) - 1
        ),
    )
    trials = _TrialData(
        landmarks,
        num_rows,
        coordinates,
        count,
        trials_per_map,
        _build_holdout_predicate(landmarks, num_rows, count, seed),
    )

    steps = [partial(_baseline_errors, trials)]
    fit_grid = {family: grid[family] for family in grid if family != "KNN"}
    if "KNN" in grid:
        steps.append(
            partial(
                _neighbour_errors,
                trials,
                grid["KNN"],
                NEIGHBOURS_PER_NEEDED * max(grid["KNN"]),
            )
        )
    if num_rows <= ROWS_PER_FIT and fit_grid.pop("LASSO", None):
        steps.append(partial(_parallel_lasso_errors, trials))
    if fit_grid:
        steps.append(partial(_distributed_fit_errors, trials, fit_grid))
    baselines, *errors = run_concurrently(spark, steps)
    scored = reduce(DataFrame.unionByName, errors).join(baselines, "trial")
    return scored.select(
        *MODEL_KEY, (1 - F.try_divide("error", "baseline")).alias("score")
    )
