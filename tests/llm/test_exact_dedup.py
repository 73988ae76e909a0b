"""Test block-based exact deduplication against grouping by the full text."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from skerry.llm import exact_dedup
from skerry.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from skerry.llm.jobs import exact_copies
from skerry.llm.statements import EXACT_COPIES_SQL
from tests.llm.corpus import documents, run_statement, with_conflicting_columns
from tests.support import assert_rows, assert_same_rows, collect_rows

EDGE_CASE_ROWS = [
    (1, "a b"),
    (1, "a b"),
    (1, "other"),
    (None, "a \n b"),
    *[(None, "alone")] * 2,
    (4, None),
    (3, ""),
]


def test_job_matches_reference_sql(spark, corpus):
    assert_same_rows(
        exact_copies(spark, corpus).toArrow(), run_statement(EXACT_COPIES_SQL, corpus)
    )


@pytest.mark.parametrize("one_bucket", [False, True])
def test_distinguishes_texts_with_shared_blocks_despite_hash_collisions(
    spark, monkeypatch, one_bucket
):
    monkeypatch.setattr(exact_dedup, "SHARD_PARTS", 20)
    if one_bucket:
        monkeypatch.setattr(F, "hash", lambda content: F.lit(-7))
    texts = [
        "".join(letters)
        for length in range(8)
        for letters in itertools.product("ab", repeat=length)
    ]
    actual_df = find_exact_duplicates(
        documents(spark, enumerate(texts * 2)), block_bytes=2
    ).drop("kept", "text_sha256")
    assert_rows(
        actual_df,
        [(doc_id, doc_id % len(texts), 2) for doc_id in range(2 * len(texts))],
    )


def test_handles_null_and_duplicate_ids(spark):
    assert_rows(
        find_exact_duplicates(
            with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
        ).drop("text_sha256"),
        [
            (1, 1, 3, True),
            (1, 1, 3, False),
            (None, 1, 3, False),
            (1, 1, 1, True),
            (None, None, 2, True),
            (None, None, 2, False),
            (3, 3, 2, True),
            (4, 3, 2, False),
        ],
    )


def test_handles_more_identical_rows_than_repeat_batch_size(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "REPEATS_AT_ONCE", 3)
    grouped = find_exact_duplicates(
        documents(spark, [(None, None)] * 7 + [(1, "a")] * 6)
    ).groupBy("group_size", "kept")
    assert_rows(
        grouped.count(), [(7, True, 1), (7, False, 6), (6, True, 1), (6, False, 5)]
    )


@pytest.mark.parametrize("large", [False, True])
def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, request, large
):
    if large:
        request.getfixturevalue("nothing_fits_broadcast")
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(1, "a b"), (1, "other"), (None, "alone"), (3, "")]
    assert_rows(
        deduplicated_df.select("doc_id", "text", "key", "row"),
        [(*row, "my key", "my row") for row in expected],
    )


def test_large_duplicate_group_is_sorted_across_multiple_shards(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SHARD_PARTS", 100)
    shard_sizes = []
    original_ranked = exact_dedup._ranked

    def record_shard_sizes(parts_df, scratch):
        ranked_df = original_ranked(parts_df, scratch)
        shard_sizes.extend(
            row["count"]
            for row in collect_rows(ranked_df.groupBy("bucket", "shard").count())
        )
        return ranked_df

    monkeypatch.setattr(exact_dedup, "_ranked", record_shard_sizes)
    duplicates_df = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit("the same").alias("text")
    )
    assert_rows(
        find_exact_duplicates(duplicates_df)
        .groupBy("keep_id", "group_size")
        .agg(F.count_if("kept")),
        [(0, 3000, 1)],
    )
    assert max(shard_sizes) < 600
