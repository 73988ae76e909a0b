"""Exact summary statistics, histograms and density curves of a `value` column, for groups of any size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.functions.arithmetic import integer_divide
from skerry.operators.joins import Lookup, attach
from skerry.operators.ordering import with_position
from skerry.operators.posteriors import QUANTILES
from skerry.runtime import materialize, task_count

MIN_DENSITY = 1e-12


def sample_variance(values: Column) -> Column:
    """Return a sample variance aggregate that is exactly 0 for constant values.

    Merging partial aggregates could otherwise leave a small floating-point error.
    """
    variance = F.var_samp(values)
    return F.when(F.min(values) == F.max(values), variance * 0).otherwise(variance)


def _quantile(probability: float) -> Column:
    """Return an aggregate for the linearly interpolated quantile of ranked values."""
    rank = probability * (F.col("group_size") - 1)
    lower, upper = (
        F.max(F.when(F.col("position") == index, F.col("value")))
        for index in (F.floor(rank), F.ceil(rank))
    )
    return lower + (upper - lower) * F.max(rank - F.floor(rank))


def _highest_density_intervals(ranked: DataFrame, key: str) -> DataFrame:
    """Find the narrowest interval that spans 95% of each group. Only rows in the two tails are joined."""
    position = F.col("position")
    size = F.col("group_size")
    span = integer_divide(19 * size, 20)
    lower_bounds = ranked.filter(position < size - span).select(
        key, "position", F.col("value").alias("hdi_lo")
    )
    upper_bounds = ranked.filter(position >= span).select(
        key, (position - span).alias("position"), F.col("value").alias("hdi_hi")
    )
    narrowest = F.min(F.struct(F.col("hdi_hi") - F.col("hdi_lo"), "hdi_lo", "hdi_hi"))
    return (
        lower_bounds.join(upper_bounds, [key, "position"])
        .groupBy(key)
        .agg(narrowest["hdi_lo"].alias("hdi_lo"), narrowest["hdi_hi"].alias("hdi_hi"))
    )


def summarise_distributions(df: DataFrame, key: str) -> DataFrame:
    """Compute each group's count, mean, standard deviation, exact quantiles and highest-density interval."""
    ranked = with_position(df.select(key, "value"), ["value"], [key])
    return (
        ranked.groupBy(key)
        .agg(
            F.count("*").alias("draws"),
            F.avg("value").alias("mean"),
            F.sqrt(sample_variance(F.col("value"))).alias("std"),
            *[
                _quantile(probability).alias(name)
                for name, probability in QUANTILES.items()
            ],
        )
        .join(_highest_density_intervals(ranked, key), key)
    )


def histograms(df: DataFrame, key: str, num_bins: int = 100) -> DataFrame:
    """Count `draws` in equal-width bins between each group's minimum and maximum, including empty bins."""
    min_value = F.min("value")
    max_value = F.max("value")
    margin = F.when(min_value == max_value, 0.5).otherwise(0.0)
    ranges = Lookup(
        df.groupBy(key).agg(
            (min_value - margin).alias("left"), (max_value + margin).alias("right")
        ),
        [key],
    )
    left = F.col("left")
    width = F.col("right") - F.col("left")
    bin_index = F.col("bin")
    assigned_bin = F.least(
        F.floor(F.try_divide(num_bins * (F.col("value") - left), width)),
        F.lit(num_bins - 1),
    )
    counts = (
        ranges.attach(df).groupBy(key, assigned_bin.cast("int").alias("bin")).count()
    )
    return (
        ranges.facts.withColumn(
            "bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
        )
        .join(counts, [key, "bin"], "left")
        .select(
            key,
            "bin",
            (left + bin_index * width / num_bins).alias("bin_lo"),
            (left + (bin_index + 1) * width / num_bins).alias("bin_hi"),
            F.coalesce("count", F.lit(0)).alias("draws"),
        )
    )


def estimate_densities(df: DataFrame, key: str, num_points: int = 100) -> DataFrame:
    """Estimate a Gaussian kernel `density` (Scott's bandwidth) per group with at least two distinct values."""
    df = materialize(df.select(key, "value"))
    bandwidth = F.stddev_samp("value") * F.pow(F.count("*"), -0.2)
    group_stats = (
        df.groupBy(key)
        .agg(
            F.count("*").alias("n"),
            bandwidth.alias("bandwidth"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        .filter(F.col("least") < F.col("greatest"))
    )
    h = F.col("bandwidth")
    left = F.col("least") - 3 * h
    right = F.col("greatest") + 3 * h
    # Samplers repeat a value on every rejected proposal, so evaluate each value once and weight it by its count.
    value_counts = (
        df.groupBy(key, "value").count().repartition(task_count(df.sparkSession))
    )
    z = (F.col("x") - F.col("value")) / h
    contribution = (
        F.col("count") * F.exp(-z * z / 2) / (F.col("n") * h * math.sqrt(2 * math.pi))
    )
    density = F.sum(contribution)
    return (
        attach(value_counts, group_stats, [key])
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))))
        .withColumn("x", left + F.col("point") * (right - left) / (num_points - 1))
        .groupBy(key, "point", "x")
        .agg(F.when(density < MIN_DENSITY, 0.0).otherwise(density).alias("density"))
    )
