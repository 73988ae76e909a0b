"""Read and write feature tables as CSV files with headers, the format downstream tools consume."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from skerry.operators.changes import FEATURES
from skerry.runtime import create_small_df, task_count
from skerry.sources.outputs import Table, log

FEATURE_COLUMNS = ", ".join(f"{name} DOUBLE" for name in (*FEATURES, "target"))
SYMBOL_FILE_SCHEMA = f"{FEATURE_COLUMNS}, symbol STRING"
EXAMPLE_SCHEMA = f"symbol STRING, trade_date DATE, {FEATURE_COLUMNS}"


def write_symbol_files(table: Table, features: DataFrame, sort_column: str) -> str:
    """Commit one CSV file per `symbol=...` partition, with rows sorted by `sort_column`."""
    partitioned_df = features.repartition(task_count(table.spark), "symbol")
    sorted_df = partitioned_df.sortWithinPartitions("symbol", sort_column).select(
        "symbol", *FEATURES, "target"
    )
    return table.write(sorted_df, partition_by=["symbol"], file_format="csv")


def read_feature_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read feature files with an explicit schema. Warn and return an empty DataFrame if the path is missing."""
    options = {
        "positiveInf": "Infinity",
        "negativeInf": "-Infinity",
        "mode": "FAILFAST",
    }
    try:
        return spark.read.csv(path, schema, header=True, enforceSchema=False, **options)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log.warning("no feature files at %s", path)
        return create_small_df(spark, [], schema)
