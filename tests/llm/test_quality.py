"""Test the compression-based quality classifier on held-out labels."""

from __future__ import annotations

import numpy as np
import pytest

from skerry.llm import quality
from skerry.llm.jobs import quality_scores
from skerry.llm.quality import CompressionClassifier
from skerry.llm.tables import read_table
from tests.llm.corpus import (
    documents,
    edge_case_tables,
    generate_text,
    generate_junk_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, column_values, read_input_rows, collect_rows

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def test_held_out_documents_are_classified_with_calibrated_scores(spark, large_sample):
    labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(large_sample, "labels")
    }
    rows = [
        row
        for row in collect_rows(quality_scores(spark, large_sample))
        if row["held_out"] and row["doc_id"] in labels
    ]
    is_positive = np.array([labels[row["doc_id"]] == 1 for row in rows])
    scores = np.array(column_values(rows, "score"))
    predicted = np.array(column_values(rows, "predicted"))
    assert (predicted == (scores >= 0.3)).all()
    assert predicted[is_positive].mean() > 0.99 and predicted[~is_positive].mean() < 0.1
    assert (
        scores.mean() == pytest.approx(is_positive.mean(), abs=0.015)
        and np.mean((scores - is_positive) ** 2) < 0.015
    )


def test_held_out_labels_do_not_leak(spark, odd_corpus, tmp_path):
    baseline = collect_rows(quality_scores(spark, odd_corpus), "doc_id")
    held_out_ids = {row["doc_id"] for row in baseline if row["held_out"]}
    tables = edge_case_tables()
    tables["labels"] = [
        row | {"quality": 0} if row["doc_id"] in held_out_ids else row
        for row in tables["labels"]
    ]
    assert (
        held_out_ids
        and collect_rows(
            quality_scores(spark, write_corpus(tmp_path, **tables)), "doc_id"
        )
        == baseline
    )

    score_by_text = {}
    for row, doc in zip(baseline, tables["documents"], strict=True):
        assert (
            0
            <= row["score"]
            == score_by_text.setdefault(doc["text"] or "", row["score"])
            <= 1
        )


def test_filter_scores_full_text_and_preserves_columns(spark, odd_corpus):
    tables = (
        with_conflicting_columns(read_table(spark, odd_corpus, name))
        for name in ("documents", "labels")
    )
    classifier = CompressionClassifier.fit(*tables)
    rows = [
        *[(1, generate_text(900, 80))] * 2,
        (None, generate_text(901, 80)),
        (3, generate_text(902, 400) + generate_junk_text(903, 20_000)),
    ]
    filtered_df = classifier.keep_good(with_conflicting_columns(documents(spark, rows)))
    assert_rows(
        filtered_df.select("doc_id", "score"),
        [(1, "my score"), (1, "my score"), (None, "my score")],
    )


def test_sample_respects_document_and_byte_limits(spark, sample):
    docs_df = read_table(spark, sample, "documents")
    labels_df = read_table(spark, sample, "labels")
    assert (
        40
        <= sum(
            map(
                len,
                quality._sample_texts_by_label(docs_df, labels_df, 50, 1 << 30, seed=0),
            )
        )
        <= 50
    )
    negative_texts, positive_texts = quality._sample_texts_by_label(
        docs_df, labels_df, 1000, 20_000, seed=0
    )
    assert 19_000 < sum(map(len, negative_texts + positive_texts)) <= 20_000


@pytest.mark.parametrize(
    "labels",
    [[], [(1, None), (None, 1)], [(1, 1)], [(doc_id, 1) for doc_id in range(4)]],
)
def test_keeps_all_documents_without_negative_examples(spark, labels):
    docs_df = documents(
        spark,
        enumerate(
            [
                generate_text(0, 50),
                generate_text(1, 50),
                generate_text(2, 50),
                generate_text(3, 50),
                "x",
                None,
            ]
        ),
    )
    assert (
        CompressionClassifier.fit(docs_df, documents(spark, labels, LABEL_SCHEMA))
        .keep_good(docs_df)
        .count()
        == 6
    )
