"""Summary statistics and convergence diagnostics for MCMC traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry.operators.convergence import diagnose_convergence
from skerry.operators.distributions import (
    estimate_densities,
    histograms,
    summarise_distributions,
)
from skerry.sources.tables import read_table


def _draws(spark: SparkSession, source: str) -> DataFrame:
    """Read the sampler draws, dropping null values and duplicate rows."""
    return (
        read_table(spark, source, "sampler_draws")
        .filter("value IS NOT NULL")
        .distinct()
    )


def draw_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each run: mean, dispersion, median, and 95% equal-tailed and highest-density intervals."""
    return summarise_distributions(_draws(spark, source), "run_id")


def draw_diagnostics(spark: SparkSession, source: str) -> DataFrame:
    """Assess each run's convergence using split R-hat and effective sample size."""
    return diagnose_convergence(_draws(spark, source))


def draw_histogram(spark: SparkSession, source: str, *, bins: int = 100) -> DataFrame:
    """Compute an equal-width histogram of each run's draws."""
    return histograms(_draws(spark, source), "run_id", bins)


def draw_density(spark: SparkSession, source: str, *, points: int = 100) -> DataFrame:
    """Estimate the density of each run's draws, for use in a violin plot."""
    return estimate_densities(_draws(spark, source), "run_id", points)
