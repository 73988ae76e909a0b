"""Corpus tables and their explicit schemas. Each table is stored at `<folder>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from a Parquet file or directory without schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
