"""Open a table as a streaming source and process all available data."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skerry.sources.deliveries import split_by_arrival
from skerry.sources.outputs import Outputs, list_paths
from skerry.sources.tables import SCHEMAS, read_table

LANDED_FILES_PER_BATCH = 1_000


@dataclass
class Feed:
    """A streaming source. `name` namespaces its checkpoint location and batch labels."""

    name: str
    rows: DataFrame
    outputs: Outputs

    def catch_up(self, process_batch: Callable[[DataFrame, str], None]) -> None:
        """Call `process_batch` with each available micro-batch and its commit label.

        After a restart, the in-flight batch is replayed with the same label. Tables commit each
        label only once, so the retry is idempotent.
        """
        query = (
            self.rows.writeStream.foreachBatch(
                lambda batch_df, batch_id: process_batch(
                    batch_df, f"{self.name}.{batch_id}"
                )
            )
            .option("checkpointLocation", f"{self.outputs.folder}/progress/{self.name}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def _file_stream(
    outputs: Outputs, table: str, path: str, files_per_batch: int
) -> DataFrame:
    reader = outputs.spark.readStream.schema(SCHEMAS[table])
    return reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    ).parquet(path)


def open_feed(
    outputs: Outputs,
    source: str,
    table: str,
    arrival_column: str,
    batches: int,
    landing: str | None,
) -> Feed:
    """Stream files from the `landing` directory if given; otherwise replay the input table.

    A replay writes the table in chunks ordered by `arrival_column`, then streams those files in
    approximately `batches` micro-batches.
    """
    if landing:
        return Feed(
            "landing",
            _file_stream(outputs, table, landing, LANDED_FILES_PER_BATCH),
            outputs,
        )
    df = read_table(outputs.spark, source, table)
    split = split_by_arrival(df, df.columns[0], arrival_column, batches)
    replay_table = outputs.table(f"replay/{split.name}")
    for batch_id, batch_df in enumerate(split.parts):
        replay_table.append_once(batch_df, str(batch_id))
    commit_dirs = ",".join(
        commit.path.rsplit("/", 1)[1] for commit in replay_table.commits()
    )
    commit_glob = f"{replay_table.path}/{{{commit_dirs}}}"
    num_files = len(list_paths(outputs.spark, f"{commit_glob}/*.parquet"))
    return Feed(
        split.name,
        _file_stream(outputs, table, commit_glob, math.ceil(num_files / batches)),
        outputs,
    )
