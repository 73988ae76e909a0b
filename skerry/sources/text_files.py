"""Read a corpus stored as plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_scripts(spark: SparkSession, path: str) -> DataFrame:
    """Read each UTF-8 file at a path or glob as one `play_scripts` row, with a hash of its path as the ID."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select(
        F.xxhash64("_metadata.file_path").alias("script_id"),
        F.col("value").alias("text"),
    )
