"""Test deep decision trees for parity with Spark ML and bounded shuffle size."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor

from skerry.operators import tree_growth, trees
from skerry.runtime import create_small_df
from tests.support import assert_same_rows, shuffled_bytes, stages_run

ROWS, FEATURES = 600, 100


@pytest.fixture
def examples(spark):
    vectors = np.random.default_rng(0).integers(256, size=(ROWS, FEATURES)).tolist()
    rows = [
        (i, row, float(row[0] + row[1] * (row[2] > 99)), sum(row[:3]) // 100)
        for i, row in enumerate(vectors)
    ]
    return create_small_df(
        spark, rows, "id BIGINT, vector ARRAY<INT>, x DOUBLE, label INT"
    )


@pytest.mark.parametrize("branch", [tree_growth.ROWS_PER_BRANCH, 100])
def test_regression_tree_matches_spark_ml(examples, monkeypatch, branch):
    monkeypatch.setattr(tree_growth, "ROWS_PER_BRANCH", branch)
    monkeypatch.setattr(tree_growth, "HISTOGRAM_BYTES", 200_000)
    features_df = examples.withColumn("features", array_to_vector("vector"))
    regressor = DecisionTreeRegressor(
        labelCol="x", predictionCol="predicted_x", maxDepth=30, minInstancesPerNode=3
    )
    expected_df = (
        regressor.fit(features_df).transform(features_df).drop("vector", "features")
    )
    model = trees.CoordinateTrees.fit(examples, min_leaf=3, axes="x")
    assert_same_rows(model.predict(examples).toArrow(), expected_df.toArrow())


def test_deep_regression_tree_does_not_shuffle_small_node_histograms(spark, examples):
    with stages_run(spark) as stages:
        trees.CoordinateTrees.fit(examples, axes="x")
    assert shuffled_bytes(stages) < 5 * ROWS * FEATURES


@pytest.mark.parametrize("branch", [tree_growth.ROWS_PER_BRANCH, 100])
def test_classification_tree_matches_spark_ml(examples, monkeypatch, branch):
    monkeypatch.setattr(tree_growth, "ROWS_PER_BRANCH", branch)
    features_df = examples.withColumn("features", array_to_vector("vector"))
    reference_model = DecisionTreeClassifier(maxDepth=30, minInstancesPerNode=2).fit(
        features_df.filter("id < 500")
    )
    array_cols = {
        "class_counts": vector_to_array("rawPrediction"),
        "class_shares": vector_to_array("probability"),
    }
    expected_df = (
        reference_model.transform(features_df)
        .withColumns(array_cols)
        .select("id", "prediction", *array_cols)
    )
    actual_df = trees.classify(
        examples.filter("id < 500"), examples, ["id"], examples["vector"], "label"
    )
    assert_same_rows(
        actual_df.select(expected_df.columns).toArrow(), expected_df.toArrow()
    )


def test_deep_classification_tree_does_not_shuffle_small_node_histograms(
    spark, examples
):
    with stages_run(spark) as stages:
        trees.classify(examples, examples, ["id"], examples["vector"], "label")
    assert shuffled_bytes(stages) < 3 * ROWS * FEATURES
