"""Runtime utilities for shared storage, checkpointing and parallelism."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
CONCURRENT_ACTIONS = 8
NARROW_ROWS_PER_TASK = 250_000

Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that is accessible to all executors and survives executor loss.

    On a cluster, set it with `spark.checkpoint.dir`. Only local mode, where all tasks share a
    disk, falls back to a temporary directory, which is deleted on process exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors"
            )
        shared_dir = tempfile.mkdtemp(prefix="skerry-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def _read_materialized(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet, so the optimizer can see its actual size and columns.

    Use this instead of `materialize` in loops that self-join their state: a checkpoint retains
    its plan's size estimate, which would be squared on every iteration.
    """
    return _read_materialized(df, new_scratch_path(df.sparkSession))


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop FileSystem and the fully qualified Path for `path`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(jvm_path)


class ScratchSpace:
    """Context manager that stores intermediate tables in a new shared directory and deletes it on exit.

    Results needed after the block must be saved elsewhere first, e.g. with `materialize_as_parquet`.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *error) -> None:
        fs, path = hadoop_path(self._spark, self._folder)
        fs.delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Write `df` to the scratch directory as Parquet and read it back."""
        return _read_materialized(df, f"{self._folder}/{uuid.uuid4().hex}")


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as model weights. `rows` may be empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently (the default parallelism)."""
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle followed by expensive per-row work.

    Adaptive query execution coalesces partitions by byte size, which leaves cores idle when rows
    are small but expensive to process. An explicit partition count prevents that coalescing.
    """
    return max(core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def compact(df: DataFrame, estimated_rows: int) -> DataFrame:
    """Coalesce a final stage to a partition count suited to about `estimated_rows` narrow rows.

    Loop state shrinks with each iteration and would otherwise be written as increasingly small files.
    """
    return df.coalesce(
        max(core_count(df.sparkSession), estimated_rows // NARROW_ROWS_PER_TASK)
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions; otherwise skip the shuffle."""
    num_cores = core_count(df.sparkSession)
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
