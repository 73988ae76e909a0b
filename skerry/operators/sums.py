"""Sum fixed-size arrays over a DataFrame, the aggregation used to fit every model in this package."""

from __future__ import annotations

import operator
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

DIRECT_SUM_MAX_PARTITIONS = 32


def _total(df: DataFrame, num_partitions: int) -> np.ndarray | None:
    """Combine pickled partial sums: on the driver for a few partitions, otherwise by tree aggregation."""
    if num_partitions <= DIRECT_SUM_MAX_PARTITIONS:
        total = sum(map(pickle.loads, df.toArrow()["part"].to_pylist()))
    else:
        total = df.rdd.map(lambda row: pickle.loads(row.part)).treeAggregate(
            0, operator.add, operator.add, depth=4
        )
    return total if isinstance(total, np.ndarray) else None


def sum_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray | None:
    """Return the sum of `batch_fn` over all Arrow batches, or None if there are no rows."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"part": [pickle.dumps(sum(map(batch_fn, batches)))]})

    return _total(
        df.mapInArrow(sum_partition, "part BINARY"), df.rdd.getNumPartitions()
    )
