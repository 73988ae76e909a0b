"""Test source mixing by entropy balancing against independently computed targets."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from skerry.llm.jobs import source_mix
from skerry.llm.mixing import mix_documents, mix_rates
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import column_values, read_input_rows, collect_rows

DOCS = "doc_id BIGINT, source STRING, text STRING"
WEIGHTS = "source STRING, weight DOUBLE"


def test_exponentially_tilted_rates_and_rounded_copies_match_targets(spark, corpus):
    docs = read_input_rows(corpus, "documents")
    rows = collect_rows(source_mix(spark, corpus), "doc_id")
    assert column_values(rows, "size") == [
        len(brute_force.words(doc["text"])) for doc in docs
    ]
    rows_by_source = defaultdict(list)
    for row, doc in zip(rows, docs):
        rows_by_source[doc["source"]].append(row)
    sizes = {
        source: sum(column_values(source_rows, "size"))
        for source, source_rows in rows_by_source.items()
    }

    for source, target in brute_force.source_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            target, abs=0.6
        )
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in source_rows
            if 0 < row["rate"] < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert all(
            abs(row["copies"] - row["rate"]) < 1
            and row["taken"] == row["copies"] * row["size"]
            for row in source_rows
        )
        assert max(column_values(source_rows, "copies")) <= 3
        assert (
            abs(sum(column_values(source_rows, "taken")) - target)
            <= max(column_values(source_rows, "size")) / 2 + 1
        )


def test_small_sources_are_within_tolerance_and_mix_is_deterministic(
    spark, sample, request
):
    rows = collect_rows(source_mix(spark, sample), "doc_id")
    sampled_sizes = Counter()
    for row in rows:
        sampled_sizes[row["source"]] += row["taken"]
    assert all(
        sampled_sizes[row["source"]] == pytest.approx(row["target"], rel=0.05)
        for row in rows
    )
    request.getfixturevalue("nothing_fits_broadcast")
    assert collect_rows(source_mix(spark, sample), "doc_id") == rows


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        *((i, "big", generate_text(i, 10 + i)) for i in range(20)),
        *[(100, None, "a b c d e")] * 2,
        (None, None, "f g"),
        (101, None, None),
        (102, "wordless", " "),
        (103, "unlisted", "h i"),
        (104, "negative", "j k"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows, DOCS))
    weight_by_source = {
        "big": 1.0,
        None: 9.0,
        "wordless": 5.0,
        "negative": -1.0,
        "absent": 2.0,
    }
    weights_df = documents(spark, weight_by_source.items(), WEIGHTS)
    rates = collect_rows(mix_rates(docs_df, weights_df, share=0.5))
    targets = {"big": 203 - 36, None: 36, "wordless": 0, "unlisted": 0, "negative": 0}
    assert {row["source"]: row["target"] for row in rates} == pytest.approx(targets)

    mixed_df = mix_documents(docs_df, weights_df, share=0.5)
    copies = Counter(
        column_values(
            collect_rows(mixed_df.filter("size = 'my size'").select("doc_id")), "doc_id"
        )
    )
    assert mixed_df.dtypes == docs_df.dtypes and (
        copies[100],
        copies[None],
        copies[101],
        copies[103],
    ) == (6, 3, 0, 0)
    assert all(
        copies[row["doc_id"]] == row["copies"]
        for row in rates
        if row["source"] == "big"
    )


def test_reaches_target_just_below_upsampling_cap(spark):
    docs_df = documents(
        spark, [(size, "only", "w " * size) for size in (1, 2, 50, 3000, 100_000)], DOCS
    )
    rows = collect_rows(
        mix_rates(docs_df, documents(spark, [("only", 1.0)], WEIGHTS), share=2.9999)
    )
    assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
        2.9999 * 103_053, abs=0.6
    )
