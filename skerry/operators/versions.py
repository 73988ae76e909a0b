"""Deduplication of redelivered and revised rows to their latest version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by `version_cols`. The whole row is kept, including nulls.

    Partial aggregation runs before the shuffle, so even a hot key sends at most one row per
    task. Pass `keys` from coarse to fine; they are reversed as Spark sorts fastest with the finest first.
    """
    payload = F.struct(*[name for name in df.columns if name not in keys])
    latest = F.max_by(payload, F.struct(*version_cols)).alias("newest")
    return df.groupBy(*reversed(keys)).agg(latest).select(*keys, "newest.*")
