"""Vector tables: an `id`, a fixed-length `vector` and, optionally, known coordinates `x` and `y`."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from skerry.numerics import arrays, linear
from skerry.numerics.linear import Affine, Moments
from skerry.operators.sums import sum_batches
from skerry.runtime import spread

PIXELS = 28 * 28
NULL_PIXEL_SENTINEL = -(2**31)


def invalid_image_reason() -> Column:
    """Return why an image is invalid ('no_pixels', 'wrong_size' or 'null_pixel'), or null if it is valid."""
    pixels = F.col("pixels")
    # For an absent value, array_contains returns null if and only if the array has a null element.
    has_null = F.array_contains(pixels, NULL_PIXEL_SENTINEL).isNull()
    return (
        F.when(pixels.isNull(), "no_pixels")
        .when(F.size(pixels) != PIXELS, "wrong_size")
        .when(has_null, "null_pixel")
    )


def invalid_images(images: DataFrame) -> DataFrame:
    """Return the ID and `reason` of each invalid image, for a quarantine table."""
    return images.select("image_id", invalid_image_reason().alias("reason")).dropna()


def image_vectors(images: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert the valid images to a vector table, including any `extra_cols`."""
    valid_df = images.filter(invalid_image_reason().isNull())
    return spread(
        valid_df.select(
            F.col("image_id").alias("id"), F.col("pixels").alias("vector"), *extra_cols
        )
    )


def vectors_with_coordinates(images: DataFrame) -> DataFrame:
    """Return vectors for the valid images with known map coordinates."""
    with_coordinates = images.dropna(subset=["map_x", "map_y"])
    return image_vectors(
        with_coordinates, F.col("map_x").alias("x"), F.col("map_y").alias("y")
    )


def landmark_vectors(landmarks: DataFrame) -> DataFrame:
    """Convert landmarks to a vector table with coordinates."""
    return landmarks.select("landmark_id", "pixels", "map_x", "map_y").toDF(
        "id", "vector", "x", "y"
    )


@F.arrow_udf(BinaryType())
def _pack_vectors(vectors: pa.Array) -> pa.Array:
    return arrays.pack_rows(arrays.elements(vectors))


def compact(vectors: DataFrame) -> DataFrame:
    """Pack the `vector` column as binary, which is cheaper to store, shuffle and compare."""
    is_packed = isinstance(vectors.schema["vector"].dataType, BinaryType)
    return (
        vectors if is_packed else vectors.withColumn("vector", _pack_vectors("vector"))
    )


def to_coordinate_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack the `x` and `y` columns into a matrix."""
    return np.column_stack([batch["x"].to_numpy(), batch["y"].to_numpy()])


def compute_moments(vectors: DataFrame, with_places: bool = False) -> Moments | None:
    """Return means and covariances of the vectors and optionally their coordinates, or None for empty input."""

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        return linear.product_sums(
            arrays.to_matrix(batch["vector"]),
            to_coordinate_matrix(batch) if with_places else None,
        )

    targets = ["x", "y"] if with_places else []
    sums = sum_batches(vectors.select("vector", *targets), compute_batch_sums)
    return None if sums is None else Moments.of(sums, len(targets))


def apply_linear_map(model: Affine) -> Column:
    """Apply a linear map to each row's `vector` and return the outputs as an array column."""

    @F.arrow_udf("array<double>")
    def outputs(vectors: pa.Array) -> pa.Array:
        return arrays.matrix_to_list_array(model(arrays.to_matrix(vectors)))

    return outputs("vector")
