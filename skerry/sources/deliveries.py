"""Split a table into batches by arrival order for replay."""

from __future__ import annotations

import itertools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType


class Deliveries(NamedTuple):
    """A table split into batches (`parts`), oldest first. `name` identifies the input and batch count."""

    name: str
    parts: list[DataFrame]


def split_by_arrival(
    df: DataFrame, id_column: str, arrival_column: str, num_batches: int
) -> Deliveries:
    """Split `df` into `num_batches` equal-width ranges of the timestamp or integer `arrival_column`.

    The split and its name are deterministic for a given input, so a restart produces the same batches.
    Each batch is a plain range filter, so predicate pushdown can skip the other batches' files.
    """
    is_timestamp = isinstance(df.schema[arrival_column].dataType, TimestampType)

    def to_literal(value: int) -> Column:
        return F.timestamp_micros(F.lit(value)) if is_timestamp else F.lit(value)

    arrival_value = (
        F.unix_micros(arrival_column) if is_timestamp else F.col(arrival_column)
    )
    checksum_expr = F.sum(F.xxhash64(id_column, arrival_column).cast("decimal(38,0)"))
    low, high, checksum = (
        int(x or 0)
        for x in df.agg(
            F.min(arrival_value), F.max(arrival_value), checksum_expr
        ).first()
    )
    bounds = [low + (high + 1 - low) * i // num_batches for i in range(num_batches + 1)]
    filters = [
        F.col(arrival_column).between(to_literal(start), to_literal(end - 1))
        for start, end in itertools.pairwise(bounds)
    ]
    return Deliveries(
        f"{checksum % 2**64:016x}.{num_batches}",
        [df.filter(condition) for condition in filters],
    )
