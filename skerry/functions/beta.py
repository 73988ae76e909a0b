"""Beta posterior of a success rate.

With a uniform prior, `correct` successes in `n` trials give exactly Beta(1 + correct,
1 + n - correct), so no sampler is needed and only two counts per group are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

STIRLING_SHIFT = 8


def posterior_mean(correct: Column, n: Column) -> Column:
    return (correct + 1) / (n + 2)


def posterior_std(correct: Column, n: Column) -> Column:
    mean = posterior_mean(correct, n)
    return F.sqrt(mean * (1 - mean) / (n + 3))


def log_factorial(count: Column) -> Column:
    """Approximate ln(count!) to about 1e-12: apply Stirling's series to a shifted argument, then correct for the shift."""
    count = count.cast("double")
    x = count + STIRLING_SHIFT + 1
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    shift_product = math.prod(
        (count + step for step in range(1, STIRLING_SHIFT + 1)), start=F.lit(1.0)
    )
    return (
        (x - 0.5) * F.log(x)
        - x
        + math.log(2 * math.pi) / 2
        + series
        - F.log(shift_product)
    )


def log_likelihood(p: Column, correct: Column, n: Column) -> Column:
    """Return the Bernoulli log-likelihood of a specific sequence of outcomes with success rate `p`."""
    return correct * F.log(p) + (n - correct) * F.log1p(-p)


def log_normaliser(correct: Column, n: Column) -> Column:
    """Return the normalising term to add to `log_likelihood` to get the log posterior density."""
    return log_factorial(n + 1) - log_factorial(correct) - log_factorial(n - correct)
