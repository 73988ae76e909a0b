"""Deterministic, hash-based random values.

A row's value depends only on the seed and the row's key. It is stable across partitionings
and task retries, which `rand()` does not guarantee after a shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_key(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Return a uniform 64-bit integer per key. Different `purpose` values give independent draws."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), *keys)


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Return a uniform value in the open interval (0, 1) per key."""
    return (F.shiftrightunsigned(random_key(seed, purpose, *keys), 12) + 0.5) / float(
        2**52
    )


def standard_normal(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Return a standard normal value per key, using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(uniform(seed, f"{purpose} radius", *keys)))
    return radius * F.cos(2 * math.pi * uniform(seed, f"{purpose} angle", *keys))


def random_bucket(
    num_buckets: int | Column, seed: int, purpose: str, *keys: Column | str
) -> Column:
    """Return a uniform integer from 0 to `num_buckets - 1` per key."""
    return F.pmod(random_key(seed, purpose, *keys), F.lit(num_buckets).cast("long"))
