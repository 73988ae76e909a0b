"""Shared helpers for document operators: text sanitization, row keys and deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.operators.joins import broadcast_if_small
from skerry.runtime import materialize_as_parquet

# ASCII whitespace used as the word delimiter, written for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def to_valid_utf8(text: Column | str) -> Column:
    """Make text safe to decode in Python: null becomes empty, and invalid UTF-8 becomes replacement characters."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def row_key() -> Column:
    """Build a composite key that identifies documents and sorts by `doc_id`, even with null or duplicate ids.

    Null ids sort last. Rows share a key only if both `doc_id` and `text` match.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def keep_one_per_group(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate `docs` to one row per group, preserving all columns.

    `members` maps each row's `row_key` (`key`) to that of its group's representative (`keeper`).
    Rows not in `members` are retained. Texts are shuffled only if the set of dropped keys is too
    large to broadcast.
    """
    key_counts_df = members.groupBy(
        "key", (F.col("key") == F.col("keeper")).alias("stays")
    ).count()
    duplicate_keys_df = materialize_as_parquet(
        key_counts_df.filter(~F.col("stays") | (F.col("count") > 1))
    )
    keyed_df = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    unaffected_df = keyed_df.join(
        broadcast_if_small(duplicate_keys_df.select("key")), "key", "left_anti"
    )
    tied_df = keyed_df.join(
        broadcast_if_small(duplicate_keys_df.filter("stays").select("key")),
        "key",
        "left_semi",
    )
    deduplicated_df = tied_df.groupBy("key").agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
    return unaffected_df.unionByName(deduplicated_df).select("row.*")
