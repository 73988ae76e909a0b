"""Merge-on-read tables with one current row per key. Upsert cost scales with the batch, not the table."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.operators.versions import latest_per_key
from skerry.sources.outputs import Table, list_paths

# ISO timestamp prefix length (as in 2024-03-10T07) -> maximum hours in a year, month, day or hour partition.
PERIOD_HOURS = {4: 8_784, 7: 744, 10: 24, 13: 1}
ROWS_PER_PERIOD = 5_000_000


class TableExtent(NamedTuple):
    """A row count (`rows`) and time range (`first` to `last`)."""

    rows: int
    first: datetime.datetime
    last: datetime.datetime

    def period_length(self) -> int | None:
        """Return the prefix length of the coarsest partitioning within `ROWS_PER_PERIOD`, or None if all rows fit."""
        if self.rows <= ROWS_PER_PERIOD:
            return None
        rows_per_hour = self.rows / (
            (self.last - self.first).total_seconds() / 3_600 + 1
        )
        candidates = (
            length
            for length, hours in PERIOD_HOURS.items()
            if rows_per_hour * hours <= ROWS_PER_PERIOD
        )
        return next(candidates, max(PERIOD_HOURS))


@dataclass
class MergeOnReadTable:
    """A table whose commits store only changed rows; reads select the highest `version` of each key.

    Without a `version`, the latest merge wins. `time` is a row's date or wall-clock time and must
    be determined by its `keys`. Large commits are partitioned by it, at a granularity based on
    their row density, so that time-range reads can prune partitions.
    """

    table: Table
    schema: str
    keys: Sequence[str]
    version: Sequence[str] = ()
    time: Column | None = None

    def versions(
        self,
        start: datetime.datetime = datetime.datetime.min,
        end: datetime.datetime = datetime.datetime.max,
    ) -> DataFrame:
        """Read all stored versions for at least the hours from `start` to `end`. Filter by key, then call `current`."""
        paths = []
        for commit in self.table.live():
            partition_paths = list_paths(self.table.spark, f"{commit.path}/period=*")
            path_by_period = {path.rsplit("=", 1)[1]: path for path in partition_paths}
            matching_periods = (
                period
                for period in path_by_period
                if start.isoformat()[: len(period)] <= period <= end.isoformat()
            )
            paths += (
                map(path_by_period.get, matching_periods)
                if path_by_period
                else [commit.path]
            )
        return self.table.read_paths(paths, self._stored_schema)

    def current(self, versions: DataFrame) -> DataFrame:
        """Deduplicate `versions` to the latest row per key."""
        return self._reduced(versions).drop("revision")

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        return self.current(self.versions())

    def extent_of(self, df: DataFrame) -> TableExtent:
        timestamp = self.time.cast("timestamp_ntz")
        return TableExtent(
            *df.agg(F.count("*"), F.min(timestamp), F.max(timestamp)).first()
        )

    def merge(
        self, df: DataFrame, label: str, extent: TableExtent | None = None
    ) -> None:
        """Upsert rows, at most once per label. With a `version`, batches may arrive out of order or be redelivered.

        Passing an approximate `extent` avoids computing it from `df`.
        """
        if not self.table.has(label):
            with_revision = df.withColumn(
                "revision", F.lit(self.table.next_number).cast("long")
            )
            self._write(
                with_revision.select(
                    self.table.read_paths([], self._stored_schema).columns
                ),
                label,
                extent,
            )
            self.table.compact(self._stored_schema, self._write)

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, revision BIGINT"

    def _reduced(self, versions: DataFrame) -> DataFrame:
        return latest_per_key(versions, self.keys, self.version or ["revision"])

    def _write(
        self, versions: DataFrame, label: str, extent: TableExtent | None = None
    ) -> None:
        prefix_length = (
            None
            if self.time is None
            else (extent or self.extent_of(versions)).period_length()
        )
        latest_df = self._reduced(versions)
        if prefix_length is None:
            self.table.write(latest_df, label)
        else:
            period = F.translate(
                F.left(
                    self.time.cast("timestamp_ntz").cast("string"), F.lit(prefix_length)
                ),
                " ",
                "T",
            )
            # Without the rebalance hint, every task would write a small file to every partition.
            self.table.write(
                latest_df.withColumn("period", period).hint("rebalance", "period"),
                label,
                ["period"],
            )


def unseen(df: DataFrame, table: Table, key: str) -> DataFrame:
    """Return rows whose BIGINT `key` is not in an append-only table. Only files in their key range are read."""
    if not table.live():
        return df
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    return df.join(
        table.read_all(f"{key} BIGINT").filter(F.col(key).between(min_key, max_key)),
        key,
        "left_anti",
    )
