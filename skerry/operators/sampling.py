"""Reproducible samples and train/test splits of exact size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skerry.functions.chance import random_bucket, random_key
from skerry.operators.ordering import with_shuffled_position

BITS_PER_PASS = 12
TEST_FRACTION = 0.2
IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def holdout_size(num_rows: int, share: float = TEST_FRACTION) -> int:
    """Return the test set size, `num_rows * share` rounded up, treating `share` as an exact decimal."""
    if not 0 <= share <= 1:
        raise ValueError(f"the test share must be from 0 to 1, not {share}")
    return math.ceil(num_rows * Fraction(str(share)))


def smallest_keys_filter(df: DataFrame, key: Column, count: int) -> Column:
    """Return a predicate that selects the `count` rows with the smallest 64-bit `key`.

    The threshold is found by radix selection on histograms of the key, so the rows themselves are
    neither sorted nor shuffled. Keys must be distinct, as the hashes of a single BIGINT column are.
    """
    if count <= 0:
        return F.lit(False)
    candidates = df.select(key.alias("key"))
    shift = 64
    while True:
        shift = max(shift - BITS_PER_PASS, 0)
        prefix = F.shiftright("key", shift)
        histogram = candidates.groupBy(prefix.alias("prefix")).agg(
            F.count("*"), F.max("key")
        )
        for bucket, bucket_size, max_key in sorted(histogram.collect()):
            if count == bucket_size or (count < bucket_size and shift == 0):
                return key <= max_key
            if count < bucket_size:
                candidates = candidates.filter(prefix == bucket)
                break
            count -= bucket_size
        else:
            return F.lit(True)


def with_split(
    df: DataFrame,
    id_column: str,
    seed: int,
    small_test_size: int = 0,
    share: float = TEST_FRACTION,
) -> DataFrame:
    """Add `split`: 'test' for exactly the fraction `share` of the rows, rounded up, and 'train' for the rest.

    If `small_test_size` is set, also add a `small_test` column that flags that many of the test rows.
    """
    key = random_key(seed, "split", id_column)
    test_size = holdout_size(df.count(), share)
    is_test = smallest_keys_filter(df, key, test_size)
    split_df = df.withColumn("split", F.when(is_test, "test").otherwise("train"))
    if small_test_size:
        is_small_test = smallest_keys_filter(df, key, min(small_test_size, test_size))
        split_df = split_df.withColumn("small_test", is_small_test)
    return split_df


def with_series_split(
    df: DataFrame, series_key: str, date_column: str, seed: int
) -> DataFrame:
    """Add `split`, holding out 20% of each daily series. One row per day bounds the size of each window."""
    window = Window.partitionBy(series_key).orderBy(
        random_key(seed, "split", series_key, date_column), date_column
    )
    series_length = F.count("*").over(Window.partitionBy(series_key))
    is_test = (F.row_number().over(window) - 1) * 5 < series_length
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def in_sample(ids: DataFrame, id_column: str, count: int, seed: int) -> Column:
    """Return a predicate that samples `count` IDs uniformly without replacement, or all if there are fewer."""
    return smallest_keys_filter(ids, random_key(seed, "sample", id_column), count)


def bootstrap(
    df: DataFrame, id_column: str, percents: Sequence[int], seed: int
) -> DataFrame:
    """Draw one sample with replacement for each given percentage of the row count.

    Adds `percent` and `draw_no`. Each draw is hashed to a row number, which is used as the join key.
    """
    num_rows = df.count()
    numbered = with_shuffled_position(
        df, random_key(0, "number", id_column), [id_column], num_rows
    )
    max_sample_size = num_rows * max(percents) // 100
    sample_sizes = [
        F.struct(
            F.lit(percent).alias("percent"),
            F.lit(num_rows * percent // 100).cast("long").alias("n"),
        )
        for percent in percents
    ]
    sampled_position = random_bucket(
        max(num_rows, 1), seed, "bootstrap", "percent", "draw_no"
    )
    draws = (
        df.sparkSession.range(max_sample_size)
        .select(F.col("id").alias("draw_no"), F.inline(F.array(*sample_sizes)))
        .filter(F.col("draw_no") < F.col("n"))
        .select("percent", "draw_no", sampled_position.alias("position"))
    )
    return draws.join(numbered, "position").select("percent", "draw_no", *df.columns)


def replicate_rows(df: DataFrame, doublings: int) -> DataFrame:
    """Replicate each row `2**doublings` times in one step, adding a zero-based `copy_no`."""
    return df.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(0), F.lit(2**doublings - 1)))
    )
