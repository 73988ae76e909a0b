"""Classifiers that use five daily change features to predict whether the next day closes above its open."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.functions.chance import uniform
from skerry.operators.bars import DAILY_KEY
from skerry.operators.changes import FEATURES, build_daily_examples
from skerry.operators.posteriors import with_moments
from skerry.operators.sampling import (
    IS_TEST,
    IS_TRAIN,
    replicate_rows,
    with_series_split,
)
from skerry.operators.trees import classify, classify_each_series
from skerry.runtime import materialize, create_small_df
from skerry.sources.feature_files import EXAMPLE_SCHEMA, read_feature_files
from skerry.sources.outputs import Outputs
from skerry.sources.tables import read_table

TRAIN_FRACTION = 0.8
THRESHOLDS_PER_FEATURE = 256

# The initial trading rule compares the change in close with the mean change in the other prices.
INITIAL_RULE_WEIGHTS = {
    "close_pct": 1.0,
    "open_pct": -0.33,
    "high_pct": -0.33,
    "low_pct": -0.34,
}
MUTATION_SCALE = 0.5


def _examples(spark: SparkSession, source: str) -> DataFrame:
    return build_daily_examples(read_table(spark, source, "daily_bars"))


def _classify_with_global_tree(
    train_df: DataFrame, scoring_df: DataFrame, max_depth: int
) -> DataFrame:
    return classify(
        train_df,
        scoring_df,
        DAILY_KEY,
        F.array(*FEATURES),
        "target",
        max_depth,
        THRESHOLDS_PER_FEATURE,
    )


def direction_tree(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    features: str | None = None,
    max_depth: int = 5,
    doublings: int = 0,
    seed: int = 1,
) -> DataFrame:
    """Train a single decision tree on all symbols' daily examples and predict next-day direction.

    Reads the CSV files at `features`, or first writes them to `examples` if no path is given. A
    nonexistent path is logged and yields no rows. `doublings` replicates the training rows for
    load testing, after the train/test split to avoid leakage. Writes `predictions`, and reports
    the row counts and training time to `fit`.
    """
    outputs = Outputs(spark, output)
    features_path = features or outputs.table("examples").write(
        _examples(spark, source), file_format="csv"
    )
    split = F.when(
        uniform(seed, "split", *DAILY_KEY) < TRAIN_FRACTION, "train"
    ).otherwise("test")
    examples = materialize(
        read_feature_files(spark, features_path, EXAMPLE_SCHEMA).withColumn(
            "split", split
        )
    )
    split_counts = dict(examples.groupBy("split").count().collect())
    start_time = time.perf_counter()
    predictions = _classify_with_global_tree(
        replicate_rows(examples.filter(IS_TRAIN), doublings), examples, max_depth
    )
    outputs.report(
        "fit",
        features=features_path,
        train_rows=split_counts.get("train", 0) * 2**doublings,
        test_rows=split_counts.get("test", 0),
        seconds=time.perf_counter() - start_time,
    )
    probability = F.get("class_shares", 1).alias("probability")
    return outputs.publish(
        "predictions",
        predictions.select(*DAILY_KEY, "target", "split", probability, "prediction"),
    )


def direction_tree_per_symbol(
    spark: SparkSession, source: str, output: str | None = None, *, seed: int = 1
) -> DataFrame:
    """Train a separate deep decision tree for each symbol and predict its next-day direction.

    Writes `predictions`, and lists symbols with fewer than two training examples in `too_few_examples`.
    """
    outputs = Outputs(spark, output)
    examples = with_series_split(_examples(spark, source), "symbol", "trade_date", seed)
    scored_examples = classify_each_series(examples, "symbol", "trade_date", FEATURES)
    predictions = outputs.publish("predictions", scored_examples.drop(*FEATURES))
    symbols = read_table(spark, source, "daily_bars").select("symbol").distinct()
    train_counts = (
        predictions.filter(IS_TRAIN)
        .groupBy("symbol")
        .agg(F.count("*").alias("train_rows"))
    )
    untrained_symbols = (
        symbols.join(train_counts, "symbol", "left")
        .fillna(0)
        .filter(F.col("train_rows") < 2)
    )
    outputs.publish("too_few_examples", untrained_symbols)
    return predictions


def direction_confidence(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    max_depth: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Estimate the uncertainty of the global tree's held-out accuracy for each symbol.

    Holds out 20% of each symbol's examples. Writes their predictions to `held_out` and the
    result to `confidence`.
    """
    outputs = Outputs(spark, output)
    examples = materialize(
        with_series_split(_examples(spark, source), "symbol", "trade_date", seed)
    )
    predictions = _classify_with_global_tree(
        examples.filter(IS_TRAIN), examples.filter(IS_TEST), max_depth
    )
    held_out = outputs.publish(
        "held_out", predictions.select(*DAILY_KEY, "target", "prediction")
    )
    scores = held_out.groupBy("symbol").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("prediction") == F.col("target")).alias("correct"),
    )
    example_counts = examples.groupBy("symbol").agg(F.count("*").alias("examples"))
    return outputs.publish(
        "confidence", with_moments(example_counts.join(scores, "symbol"))
    )


def direction_rule_search(
    spark: SparkSession,
    source: str,
    *,
    generations: int = 5,
    mutants: int = 32,
    seed: int = 0,
) -> DataFrame:
    """Tune a linear trading rule by random mutation, scoring each generation in one pass.

    The rule predicts a rise if the weighted sum of the four price changes is positive. Each
    mutant scales up every weight by at most 50%. The best mutant replaces its parent
    (candidate 0) only if it is more accurate.
    """
    examples = materialize(_examples(spark, source))
    rng = np.random.default_rng(seed)
    weights = np.array(list(INITIAL_RULE_WEIGHTS.values()))
    rows = []
    for generation in range(generations):
        scale_factors = 1 + MUTATION_SCALE * rng.random((mutants, len(weights)))
        candidates = np.vstack([weights, weights * scale_factors])
        signal = sum(
            F.col("weights")[i] * F.col(name)
            for i, name in enumerate(INITIAL_RULE_WEIGHTS)
        )
        candidate_scores = (
            examples.select(
                "*",
                F.posexplode(F.lit(candidates.tolist())).alias("candidate", "weights"),
            )
            .groupBy("candidate")
            .agg(F.count_if((signal > 0) == (F.col("target") == 1)) / F.count("*"))
        )
        accuracies = [accuracy for _, accuracy in sorted(candidate_scores.collect())]
        best_index = int(np.argmax(accuracies)) if accuracies else 0
        rows += [
            (
                generation,
                index,
                *candidates[index].tolist(),
                accuracy,
                index == best_index,
            )
            for index, accuracy in enumerate(accuracies)
        ]
        weights = candidates[best_index]
    weights_ddl = ", ".join(f"{name}_weight DOUBLE" for name in INITIAL_RULE_WEIGHTS)
    return create_small_df(
        spark,
        rows,
        f"generation INT, candidate INT, {weights_ddl}, accuracy DOUBLE, kept BOOLEAN",
    )
