"""Benchmark the fit and prediction time of the map models on the cluster."""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.operators.map_models import fit_and_predict
from skerry.operators.sampling import bootstrap, holdout_size
from skerry.runtime import ScratchSpace, create_small_df

TIMING_SCHEMA = "family STRING, percent INT, trial INT, rows BIGINT, seconds DOUBLE"


def benchmark_fits(
    df: DataFrame,
    models: Mapping[str, int],
    percents: Sequence[int],
    num_trials: int,
    seed: int,
) -> DataFrame:
    """Return the sample size (`rows`) and the `seconds` to fit and predict, per `family`, `percent` and `trial`.

    `df` holds materialized vectors and their coordinates. Each sample is drawn from it with
    replacement and materialized before timing starts. Models then run one at a time on the cluster,
    fitting on 80% of the sample and predicting the rest. `seconds` is null if the sample is too
    small to train on.
    """
    spark = df.sparkSession
    num_rows = df.count()
    timings = []

    def time_model(family: str, train: DataFrame, test: DataFrame) -> float:
        start_time = time.perf_counter()
        fit_and_predict(family, [models[family]], train, test).write.format(
            "noop"
        ).mode("append").save()
        return time.perf_counter() - start_time

    for trial in range(num_trials if num_rows else 0):
        with ScratchSpace(spark) as scratch:
            draws = scratch.table(
                bootstrap(df.select("id"), "id", percents, seed * num_trials + trial)
            )
            for percent in percents:
                size = num_rows * percent // 100
                sample = draws.filter(F.col("percent") == percent).join(df, "id")
                sample = scratch.table(
                    sample.select(F.col("draw_no").alias("id"), "vector", "x", "y")
                )
                is_test = F.col("id") < holdout_size(size)
                for family in models:
                    elapsed = (
                        time_model(
                            family, sample.filter(~is_test), sample.filter(is_test)
                        )
                        if size > 1
                        else None
                    )
                    timings.append((family, percent, trial, size, elapsed))
    return create_small_df(spark, timings, TIMING_SCHEMA)
