"""Streaming model inference and evaluation.

Rows are deduplicated against the output tables rather than the streaming state store. Each row is
therefore counted once, even if it is redelivered by another feed or with different batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.functions.places import weighted_centroid
from skerry.operators.joins import Lookup
from skerry.operators.landmarks import Landmarks
from skerry.operators.posteriors import is_correct, known_labels, with_moments
from skerry.operators.upsert import MergeOnReadTable, unseen
from skerry.operators.vectors import image_vectors, invalid_images, landmark_vectors
from skerry.runtime import run_concurrently
from skerry.sources.outputs import Commit, Outputs
from skerry.sources.tables import SCHEMAS, read_table
from skerry.streaming.feeds import open_feed

POSTERIOR_SCHEMA = "model_name STRING, n BIGINT, correct BIGINT, last_scored_at TIMESTAMP, mean DOUBLE, std DOUBLE"
COORDINATE_SCHEMA = "image_id BIGINT, x DOUBLE, y DOUBLE, nearest_distance DOUBLE"


def posteriors_table(outputs: Outputs) -> MergeOnReadTable:
    """Return the table maintained by `stream_accuracy_posterior`."""
    return MergeOnReadTable(
        outputs.table("posteriors"), POSTERIOR_SCHEMA, ["model_name"]
    )


def _updated_posteriors(
    posteriors: MergeOnReadTable, predictions: DataFrame, labels: Lookup
) -> DataFrame:
    """Compute updated posteriors from labelled `predictions`, for only the models in the batch."""
    counts_df = predictions.groupBy("model_name", "image_id", "predicted").agg(
        F.count("*").alias("n"), F.max("scored_at").alias("last_scored_at")
    )
    increments_df = labels.attach(counts_df).withColumn(
        "correct", F.when(is_correct(), F.col("n")).otherwise(0)
    )
    previous_df = posteriors.current(
        posteriors.versions().join(predictions, "model_name", "left_semi")
    )
    by_model = increments_df.unionByName(previous_df, allowMissingColumns=True).groupBy(
        "model_name"
    )
    sums = [F.sum(name).alias(name) for name in ("n", "correct")]
    return with_moments(
        by_model.agg(*sums, F.max("last_scored_at").alias("last_scored_at"))
    )


def stream_accuracy_posterior(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    landing: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Update each model's accuracy posterior in `posteriors` from a stream of predictions.

    The `predictions` table retains every prediction, so duplicates are dropped however late they
    arrive. Each micro-batch upserts only the models it contains.
    """
    outputs = Outputs(spark, output)
    schema = SCHEMAS["model_predictions"]
    prediction_log = outputs.table("predictions")
    posteriors = posteriors_table(outputs)
    labels = Lookup(
        known_labels(read_table(spark, source, "digit_images")), ["image_id"]
    )

    def apply_commit(commit: Commit) -> None:
        predictions = prediction_log.read_paths([commit.path], schema)
        posteriors.merge(
            _updated_posteriors(posteriors, predictions, labels),
            f"predictions.{commit.number}",
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        apply_commit(
            Commit.at(
                prediction_log.write(
                    unseen(batch_df, prediction_log, "prediction_id").distinct(), label
                )
            )
        )
        prediction_log.compact(schema)

    # A previous run may have stopped after logging its last batch but before updating the posteriors.
    for commit in prediction_log.live()[-1:]:
        if commit.tier == 0:
            apply_commit(commit)
    open_feed(
        outputs, source, "model_predictions", "scored_at", batches, landing
    ).catch_up(process_batch)
    return posteriors.read()


def stream_map_transform(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    landing: str | None = None,
    batches: int = 3,
    k: int = 5,
) -> DataFrame:
    """Project incoming images into the landmark embedding and append their coordinates to `places`.

    Images already in `places` are skipped. Invalid images are deduplicated and written to `quarantine`.
    """
    outputs = Outputs(spark, output)
    landmarks = Landmarks(landmark_vectors(read_table(spark, source, "map_landmarks")))
    coordinates = outputs.table("places")
    quarantine = outputs.table("quarantine")

    def embed_images(batch_df: DataFrame, label: str) -> None:
        neighbours_df = landmarks.nearest(
            image_vectors(unseen(batch_df, coordinates, "image_id")), k
        )
        embedded_df = neighbours_df.withColumn(
            "place", weighted_centroid(F.col("neighbours"))
        ).select(
            F.col("id").alias("image_id"),
            "place.*",
            F.get("neighbours", 0)["distance"].alias("nearest_distance"),
        )
        coordinates.append_once(embedded_df.dropDuplicates(["image_id"]), label)

    def quarantine_invalid(batch_df: DataFrame, label: str) -> None:
        quarantine.append_once(
            unseen(invalid_images(batch_df), quarantine, "image_id").distinct(), label
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        run_concurrently(
            spark,
            [
                lambda: embed_images(batch_df, label),
                lambda: quarantine_invalid(batch_df, label),
            ],
        )

    open_feed(outputs, source, "digit_images", "image_id", batches, landing).catch_up(
        process_batch
    )
    return coordinates.read_all(COORDINATE_SCHEMA)
