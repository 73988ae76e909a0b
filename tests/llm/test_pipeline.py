"""Test each pipeline stage, and all corpus jobs on empty tables."""

from __future__ import annotations

import re
from collections import Counter

import pytest

import corpus_pipeline
from skerry.catalog import discover_jobs
from skerry.llm.jobs import quality_scores
from skerry.llm.tables import read_table
from skerry.runtime import materialize_as_parquet
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    column_values,
    read_input_rows,
    collect_rows,
    stop_at_write,
    stored,
)

CORPUS_JOBS = discover_jobs(["skerry.llm"]) | {"pipeline": corpus_pipeline.run}


def test_each_stage_consumes_previous_output_after_resume(spark, sample, output):
    with stop_at_write("exact_dedup", 1):
        corpus_pipeline.run(spark, sample, output)
    chunks = collect_rows(corpus_pipeline.run(spark, sample, output, resume=True))
    docs_by_id = {doc["doc_id"]: doc for doc in read_input_rows(sample, "documents")}
    filtered, exact_deduped, near_deduped, mixed = (
        stored(spark, output, name, "doc_id") for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        row == docs_by_id[row["doc_id"]]
        for row in filtered + exact_deduped + near_deduped + mixed
    )
    assert len(docs_by_id) > len(filtered) > len(exact_deduped) > len(near_deduped)

    accepted = collect_rows(
        quality_scores(spark, sample).filter("predicted = 1"), "doc_id"
    )
    assert column_values(filtered, "doc_id") == column_values(accepted, "doc_id")
    first_id_by_text = {
        re.sub(r"[ \t-\r]+", " ", doc["text"]): doc["doc_id"]
        for doc in reversed(filtered)
    }
    assert column_values(exact_deduped, "doc_id") == sorted(first_id_by_text.values())
    clusters = brute_force.jaccard_clusters(
        {doc["doc_id"]: doc["text"] for doc in exact_deduped}
    )
    assert column_values(near_deduped, "doc_id") == sorted(
        {root for root, _ in clusters.values()}
    )

    sizes_before, sizes_after = Counter(), Counter()
    for sizes, rows in ((sizes_before, near_deduped), (sizes_after, mixed)):
        for doc in rows:
            sizes[doc["source"]] += len(brute_force.words(doc["text"]))
    assert dict(sizes_after) == pytest.approx(
        brute_force.source_targets(sizes_before), rel=0.05
    )
    assert sorted(
        chunk["doc_id"] for chunk in chunks if chunk["piece"] == 0
    ) == column_values(mixed, "doc_id")


def test_stages_handle_duplicate_edge_case_rows_with_conflicting_columns(
    spark, odd_corpus
):
    base_df = with_conflicting_columns(read_table(spark, odd_corpus, "documents"))
    docs_df = base_df.union(base_df).union(base_df.replace(-13, None, "doc_id"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_as_parquet(stage(spark, docs_df, odd_corpus))
        assert docs_df.dtypes == base_df.dtypes and docs_df.count() > 0
        assert (
            "dedup" not in name
            or docs_df.count() == docs_df.select("doc_id").distinct().count()
        )
    assert (
        corpus_pipeline.pack_sequences(spark, docs_df, odd_corpus)
        .filter("piece = 0")
        .count()
        == docs_df.count()
    )


@pytest.mark.parametrize("name", CORPUS_JOBS)
def test_job_returns_no_rows_for_empty_tables(spark, empty_corpus, name):
    assert CORPUS_JOBS[name](spark, empty_corpus).collect() == []
