"""Row numbers and running totals over groups of any size.

A window function sorts each group in a single task. These operators instead range-partition the
rows, number each partition independently, and combine only the per-partition totals.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skerry.functions.arithmetic import integer_divide
from skerry.runtime import core_count, materialize, create_small_df

ROWS_PER_RANGE = 1_000_000
MAX_RANGES = 1 << 16
# The low bits of `monotonically_increasing_id` hold the row number within a partition.
ROW_IDS_PER_PARTITION = 1 << 33


def _range_partition(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition, sort and materialize the rows, since recomputing might sample different range bounds."""
    partitioned = df.repartitionByRange(*columns).sortWithinPartitions(*columns)
    id_columns = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(id_columns))


def _range_offsets(
    partitioned: DataFrame, group_by: Sequence[str], amount: Column
) -> DataFrame:
    """Return the first row ID, the sum over preceding ranges and the group total for each group and range."""
    group_window = (
        Window.partitionBy(*group_by)
        if group_by
        else Window.partitionBy(F.col("_range") < 0)
    )
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = partitioned.groupBy(*group_by, "_range").agg(
        F.min("_serial").alias("_first"), F.sum(amount).alias("_amount")
    )
    return totals.select(
        *group_by,
        "_range",
        "_first",
        F.coalesce(F.sum("_amount").over(preceding_window), F.lit(0)).alias("_offset"),
        F.sum("_amount").over(group_window).alias("_total"),
    )


def with_position(
    df: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a zero-based row number within each group, sorted by `order_by`, and the `group_size`.

    The `group_by` columns must not be null, and `order_by` should be unique within a group.
    """
    partitioned = _range_partition(df, [*group_by, *order_by])
    offsets = _range_offsets(partitioned, group_by, F.lit(1))
    position = F.col("_offset") + F.col("_serial") - F.col("_first")
    return partitioned.join(offsets, [*group_by, "_range"]).select(
        *df.columns, position.alias(name), F.col("_total").alias("group_size")
    )


def with_running_total(
    df: DataFrame, amount_column: str, order_by: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Add `running_total`, the sum of `amount_column` up to and including each row, and `group_total`."""
    partitioned = _range_partition(df, [*group_by, *order_by])
    offsets = _range_offsets(partitioned, group_by, F.col(amount_column))
    running_window = (
        Window.partitionBy(*group_by, "_range")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.join(offsets, [*group_by, "_range"]).select(
        *df.columns,
        (F.col("_offset") + F.sum(amount_column).over(running_window)).alias(
            "running_total"
        ),
        F.col("_total").alias("group_total"),
    )


def with_shuffled_position(
    df: DataFrame,
    key: Column,
    tie_breakers: Sequence[str],
    num_rows: int,
    deck: Column | None = None,
    decks: int = 1,
) -> DataFrame:
    """Add a zero-based `position` to roughly `num_rows` rows, ordered by a uniform 64-bit `key`.

    Uniform keys spread evenly over fixed ranges, one per task, so no sampling or materialization
    is needed. To number several groups of that size at once, pass the group index as `deck` and
    the number of groups as `decks`.
    """
    spark = df.sparkSession
    num_ranges = min(max(core_count(spark), num_rows // ROWS_PER_RANGE), MAX_RANGES)
    sort_key = F.shiftrightunsigned(key, 2)
    range_id = integer_divide(sort_key, (1 << 62) // num_ranges + 1).cast("int")
    partition_id = range_id if deck is None else deck * num_ranges + range_id
    row_counts = dict(df.groupBy(partition_id).count().collect())
    offsets = []
    for partition_ids in (
        range(start, start + num_ranges)
        for start in range(0, decks * num_ranges, num_ranges)
    ):
        offsets += zip(
            partition_ids,
            itertools.accumulate(
                (row_counts.get(i, 0) for i in partition_ids), initial=0
            ),
        )
    return (
        df.repartitionById(decks * num_ranges, partition_id)
        .sortWithinPartitions(sort_key, *tie_breakers)
        .withColumns(
            {
                "_task": partition_id,
                "_rank": F.monotonically_increasing_id() % ROW_IDS_PER_PARTITION,
            }
        )
        .join(
            F.broadcast(create_small_df(spark, offsets, "_task INT, _offset BIGINT")),
            "_task",
        )
        .select(*df.columns, (F.col("_offset") + F.col("_rank")).alias("position"))
    )
