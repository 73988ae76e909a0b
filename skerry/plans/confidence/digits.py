"""A digit classifier, with credible intervals for its test accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.operators.posteriors import density_curves, with_interval
from skerry.operators.sampling import with_split
from skerry.operators.trees import BINS, classify
from skerry.operators.vectors import compact, invalid_image_reason, image_vectors
from skerry.runtime import materialize
from skerry.sources.outputs import Outputs
from skerry.sources.tables import read_table


def digit_accuracy_confidence(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    seed: int = 1,
    small_test: int = 100,
    bins: int = BINS,
) -> DataFrame:
    """Train a decision tree on the digits and compute its posterior accuracy on a full and a small test set.

    The two accuracies are similar, but the interval is much wider with only 100 examples. Writes
    `confidence`, `test_predictions`, `posterior_curves`, and invalid or unlabelled images to `quarantine`.
    """
    outputs = Outputs(spark, output)
    images = read_table(spark, source, "digit_images")
    valid_df = materialize(
        compact(image_vectors(images.filter(F.col("label").isNotNull()), "label"))
    )
    split_df = with_split(valid_df, "id", seed, small_test)
    train, test = (
        split_df.filter(F.col("split") == name) for name in ("train", "test")
    )
    predictions = classify(
        train, test, ["id"], F.col("vector"), "label", bins=bins
    ).select(
        F.col("id").alias("image_id"),
        "label",
        F.col("prediction").cast("int").alias("predicted"),
        F.col("label").eqNullSafe(F.col("prediction")).alias("is_correct"),
        "small_test",
    )
    quarantine_reason = F.coalesce(
        invalid_image_reason(), F.when(F.col("label").isNull(), "no_label")
    )
    tables = {
        "test_predictions": predictions,
        "quarantine": images.select(
            "image_id", quarantine_reason.alias("reason")
        ).dropna(),
    }
    test_set_aggs = [
        F.struct(
            F.lit(name).alias("test_set"),
            F.count_if(is_member).alias("n"),
            F.count_if(is_member & F.col("is_correct")).alias("correct"),
        )
        for name, is_member in (("full", F.lit(True)), ("small", F.col("small_test")))
    ]
    counts = (
        outputs.publish_all(tables)["test_predictions"]
        .agg(F.array(*test_set_aggs).alias("test_sets"))
        .select(F.inline("test_sets"))
    )
    results = {
        "confidence": with_interval(
            counts.withColumn("accuracy", F.try_divide("correct", "n")), "test_set"
        ),
        "posterior_curves": density_curves(counts, "test_set"),
    }
    return outputs.publish_all(results)["confidence"]
