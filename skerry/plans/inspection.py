"""Basic data profiling of the input tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.sources.tables import SCHEMAS, read_table


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    counts = df.agg(
        F.count("*").alias("n_rows"),
        *[F.count(column).alias(column) for column in df.columns],
    )
    return counts.unpivot("n_rows", df.columns, "column_name", "filled").select(
        F.lit(name).alias("table_name"),
        "column_name",
        "n_rows",
        F.expr("n_rows - filled").alias("n_missing"),
    )


def table_shapes(
    spark: SparkSession, source: str, *, tables: Sequence[str] = tuple(SCHEMAS)
) -> DataFrame:
    """Count rows per input table and nulls per column, as a sanity check on incoming data."""
    return reduce(
        DataFrame.unionByName,
        [_profile_table(name, read_table(spark, source, name)) for name in tables],
    )
