"""Output tables with atomic writes, so jobs are safe to rerun or interrupt.

Overwriting a Parquet directory deletes the old table before the new one exists. Instead, each write
goes to a new numbered directory, a *commit*, which becomes visible once Spark writes its `_SUCCESS`
marker. Readers never see partial writes, and nothing is ever deleted.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skerry.runtime import run_concurrently, new_scratch_path, hadoop_path

COMPACT_EVERY = 8

log = logging.getLogger("skerry")


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob on any Hadoop file system."""
    fs, path = hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


class Commit(NamedTuple):
    """A completed write. `label` identifies the batch that produced it.

    A compaction supersedes the preceding commits starting at number `first`, and its `tier` is one above theirs.
    """

    number: int
    label: str
    path: str
    tier: int
    first: int

    @classmethod
    def at(cls, path: str) -> Commit:
        number, _attempt_id, label = path.rsplit("/", 1)[1].split("-", 2)
        tier, first = (
            label.split(".")[1:] if label.startswith("compacted.") else (0, number)
        )
        return cls(int(number), label, path, int(tier), int(first))


class Table:
    """A single-writer table stored as a directory of commits.

    Use `read` for the latest commit or `read_all` for the union of all commits. The writer lists
    commit metadata once and caches it, so a long-running stream does not slow down.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def commits(self) -> list[Commit]:
        """List the completed commits, oldest first."""
        markers = list_paths(self.spark, f"{self.path}/*/_SUCCESS")
        return [Commit.at(marker.removesuffix("/_SUCCESS")) for marker in markers]

    @cached_property
    def _known(self) -> list[Commit]:
        return self.commits()

    @cached_property
    def next_number(self) -> int:
        """The next commit number, higher than that of any previous attempt, including incomplete ones."""
        return 1 + max(
            (
                Commit.at(path).number
                for path in list_paths(self.spark, f"{self.path}/*-*-*")
            ),
            default=0,
        )

    def live(self) -> list[Commit]:
        """Return commits not superseded by compaction, oldest first. Other commits' data files may be expired."""
        live_commits: list[Commit] = []
        for commit in reversed(self._known):
            if not live_commits or commit.number < live_commits[-1].first:
                live_commits.append(commit)
        return live_commits[::-1]

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(commit.label == label for commit in self._known)

    def write(
        self,
        rows: DataFrame,
        label: str = "run",
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> str:
        """Write a new commit and return its path."""
        path = f"{self.path}/{self.next_number:09d}-{uuid.uuid4().hex[:8]}-{label}"
        cached_commits, self.next_number = self._known, self.next_number + 1
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
            "header": "true",
        }
        rows.write.save(
            path, file_format, partitionBy=list(partition_by) or None, **options
        )
        cached_commits.append(Commit.at(path))
        return path

    def append_once(self, rows: DataFrame, label: str) -> None:
        """Append idempotently, skipping the write if this label has already been committed."""
        if not self.has(label):
            self.write(rows, label)
            self.compact(rows.schema)

    def compact(
        self,
        schema: StructType | str,
        write_fn: Callable[[DataFrame, str], object] | None = None,
    ) -> None:
        """Compact the last `COMPACT_EVERY` commits into one, repeating while they share a tier.

        Each row is rewritten once per tier, and readers open only a few commits per tier.
        """
        while (
            len(recent := self.live()[-COMPACT_EVERY:]) == COMPACT_EVERY
            and recent[0].tier == recent[-1].tier
        ):
            df = self.read_paths([commit.path for commit in recent], schema)
            (write_fn or self.write)(
                df, f"compacted.{recent[0].tier + 1}.{recent[0].first}"
            )

    def newest(self) -> str:
        """Return the path of the latest commit."""
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(f"{self.path} holds no finished write")
        return commits[-1].path

    def read(self) -> DataFrame:
        """Read the latest commit of a Parquet table that is fully replaced on each run."""
        return self.spark.read.parquet(self.newest())

    def read_all(self, schema: StructType | str | None = None) -> DataFrame:
        """Read all live commits of an append-only Parquet table."""
        return self.read_paths([commit.path for commit in self.live()], schema)

    def read_paths(
        self, paths: Iterable[str], schema: StructType | str | None
    ) -> DataFrame:
        """Read the Parquet files under `paths`. With a `schema`, empty `paths` yields an empty DataFrame."""
        return self.spark.read.load(
            list(paths), "parquet", schema, recursiveFileLookup=True
        )


class Outputs:
    """A job's output tables, stored under `folder` (by default, a new shared scratch directory)."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else new_scratch_path(spark)

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table and return a DataFrame that reads the written files.

        Sorted input produces files with narrow key ranges. This enables data skipping on the
        leading sort key, while a hot key is still spread across many files.
        """
        return self.spark.read.schema(rows.schema).parquet(self.table(name).write(rows))

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several tables concurrently."""
        writes = [partial(self.publish, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def report(self, name: str, **metrics: float | int | str | None) -> None:
        """Log metrics and write them as a single-row table."""
        log.info(
            "%s: %s",
            name,
            ", ".join(f"{key}={value}" for key, value in metrics.items()),
        )
        columns = [
            (
                F.lit(None).cast("double").alias(key)
                if value is None
                else F.lit(value).alias(key)
            )
            for key, value in metrics.items()
        ]
        self.table(name).write(self.spark.range(1, numPartitions=1).select(columns))
