"""Train/test splits, bootstrap samples and per-class statistics for the image table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.operators.sampling import bootstrap, with_split
from skerry.operators.vectors import invalid_image_reason
from skerry.runtime import spread
from skerry.sources.tables import read_table


def train_test_split(
    spark: SparkSession, source: str, *, seed: int = 1, small_test: int = 100
) -> DataFrame:
    """Randomly split the images 80/20 with exact sizes, and flag a small subset of the test set."""
    images = read_table(spark, source, "digit_images").select("image_id", "label")
    return with_split(images, "image_id", seed, small_test)


def bootstrap_samples(
    spark: SparkSession,
    source: str,
    *,
    percents: Sequence[int] = (2, 10, 20, 30, 40, 50, 60, 70, 80, 90, 100),
    seed: int = 0,
) -> DataFrame:
    """Sample the images with replacement, sizing each sample as an exact percentage of the row count."""
    images = read_table(spark, source, "digit_images").select("image_id", "label")
    return bootstrap(images, "image_id", percents, seed)


def digit_class_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each label: total and valid image counts, mean pixel values and map coordinate statistics."""
    images = spread(
        read_table(spark, source, "digit_images").drop("image_id")
    ).withColumn("is_valid", invalid_image_reason().isNull())
    is_valid_with_coords = (
        F.col("is_valid") & F.col("map_x").isNotNull() & F.col("map_y").isNotNull()
    )
    x, y = (F.when(is_valid_with_coords, F.col(axis)) for axis in ("map_x", "map_y"))
    label_stats = images.groupBy("label").agg(
        F.count("*").alias("images"),
        F.count_if("is_valid").alias("valid"),
        F.count_if(is_valid_with_coords).alias("placed"),
        F.avg(x).alias("centre_x"),
        F.avg(y).alias("centre_y"),
        F.stddev_pop(x).alias("std_x"),
        F.stddev_pop(y).alias("std_y"),
    )
    sorted_by_pixel = F.sort_array(F.collect_list(F.struct("pixel", "mean")))
    pixel_means = (
        images.filter("is_valid")
        .select(
            F.col("label").alias("of_label"),
            F.posexplode("pixels").alias("pixel", "value"),
        )
        .groupBy("of_label", "pixel")
        .agg(F.avg("value").alias("mean"))
        .groupBy("of_label")
        .agg(sorted_by_pixel["mean"].alias("mean_pixels"))
    )
    return label_stats.join(
        pixel_means, F.col("label").eqNullSafe(F.col("of_label")), "left"
    ).select(*label_stats.columns[:3], "mean_pixels", *label_stats.columns[3:])
