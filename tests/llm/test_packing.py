"""Test sequence packing against the reference tokenizer, with round-trip checks and bounds on the sequence count."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skerry.llm.jobs import packed_pieces, resolve_tokenizer_path, training_sequences
from skerry.llm.packing import tokens
from skerry.llm.packing.configurations import solve_configuration_lp
from skerry.llm.packing.layout import best_fit, linear_groups, plan_bins
from skerry.llm.packing.sequences import pack
from skerry.llm.tables import read_table
from tests.llm import brute_force
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_rows, column_values, read_input_rows, collect_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\x1c\xa0.,'!1aJÉİßΣ\u030c\u0338",
    "The",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def reference_chunks(
    corpus_dir: str, tokenizer_path: str, capacity: int = 2048
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = []
    for doc in read_input_rows(corpus_dir, "documents"):
        token_ids = np.array(
            [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk_tokens = token_ids[start : start + capacity]
            chunks.append(
                (
                    doc["doc_id"],
                    chunk_index,
                    start,
                    len(chunk_tokens),
                    chunk_tokens.tobytes(),
                )
            )
    return chunks


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Assert that every sequence is contiguous and within `capacity`, and return the sequence count."""
    end_offsets = Counter()
    for row in collect_rows(
        packed_df.select("sequence_id", "offset", "length"), "offset"
    ):
        assert row["offset"] == end_offsets[row["sequence_id"]]
        end_offsets[row["sequence_id"]] += row["length"]
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def test_job_packs_reference_chunks_into_near_optimal_sequence_count(spark, corpus):
    expected = reference_chunks(corpus, resolve_tokenizer_path())
    packed_df = packed_pieces(spark, corpus)
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected],
    )
    assert (
        validate_and_count_sequences(packed_df, 2048)
        <= 1.01 * math.ceil(sum(chunk[3] for chunk in expected) / 2048) + 1
    )


def test_sequences_contain_every_chunk(spark, odd_corpus):
    actual = []
    for row in collect_rows(training_sequences(spark, odd_corpus, capacity=300)):
        chunks = np.split(
            np.frombuffer(row["token_ids"], "<u4"), np.cumsum(row["lengths"])[:-1]
        )
        actual += [
            (doc_id, chunk.tobytes())
            for doc_id, chunk in zip(row["doc_ids"], chunks, strict=True)
        ]
    assert sorted(actual) == sorted(
        (chunk[0], chunk[4])
        for chunk in reference_chunks(odd_corpus, resolve_tokenizer_path(), 300)
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_with_small_or_no_word_cache(
    spark, odd_corpus, monkeypatch, name
):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 5000)
    monkeypatch.setattr(tokens, "CACHE_SLOTS", 64)
    monkeypatch.setattr(tokens, "SLICE_BYTES", 2000)
    docs_df = with_conflicting_columns(read_table(spark, odd_corpus, "documents"))
    tokenizer_path = resolve_tokenizer_path(name)
    assert_rows(
        tokens.tokenize_into_pieces(docs_df, tokenizer_path, 100),
        reference_chunks(odd_corpus, tokenizer_path, 100),
    )


@pytest.fixture(scope="module")
def encoders() -> tuple[tokens.TextEncoder, ...]:
    tokenizer_json = Path(resolve_tokenizer_path()).read_text(encoding="utf-8")
    assert tokens.encodes_word_by_word(tokenizer_json)
    return tokens.WordEncoder(tokenizer_json), tokens.TextEncoder(tokenizer_json)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        min_size=1,
        max_size=3,
    )
)
def test_cached_word_encoder_matches_full_text_encoder(encoders, texts):
    cached_ids, uncached_ids = (
        encoder.encode(pa.array(texts)).to_pylist() for encoder in encoders
    )
    assert cached_ids == uncached_ids


@settings(deadline=None, max_examples=200)
@given(st.dictionaries(st.integers(1, 100), st.integers(1, 40)), st.integers(1, 20))
def test_plan_assigns_each_chunk_once_and_best_fit_matches_reference(
    counts, num_groups
):
    runs = plan_bins(counts, 100, num_groups)
    packed_counts = Counter()
    for run in runs:
        assert run.bins > 0 and 0 <= run.room == 100 - sum(run.lengths) < 100
        packed_counts.update(run.lengths * run.bins)
    assert packed_counts == counts
    expected_bins = brute_force.best_fit_decreasing(list(packed_counts.elements()), 100)
    assert sum(run.bins for run in best_fit([], counts, 100)) == expected_bins


def test_groups_have_equal_cardinality():
    groups = linear_groups({9: 1, 7: 4, 5: 1, 3: 3}, 3)
    assert [dict(group.counts) for group in groups] == [
        {9: 1, 7: 2},
        {7: 2, 5: 1},
        {3: 3},
    ]


def test_configuration_lp_finds_known_cutting_stock_optimum():
    configurations, bins = solve_configuration_lp(
        np.array([45, 36, 31, 14]), np.array([97.0, 610, 395, 211]), 100
    )
    assert bins.sum() == pytest.approx(
        452.25
    ) and bins @ configurations == pytest.approx([97, 610, 395, 211])


def test_linear_grouping_improves_on_best_fit_worst_case():
    counts = {1030: 6000, 524: 6000, 518: 6000, 500: 12_000}
    assert sum(run.bins for run in best_fit([], counts, 2048)) == 11_000
    assert sum(run.bins for run in plan_bins(counts, 2048)) <= 1.01 * 9000


def test_plan_for_a_trillion_chunks_is_compact_and_near_optimal():
    counts = {
        length: int(1e12 * math.exp(-math.log(length / 600) ** 2) / length) + 1
        for length in range(1, 2049)
    }
    runs = plan_bins(counts, 2048)
    assert len(runs) < 10_000 and sum(
        run.bins * len(run.lengths) for run in runs
    ) == sum(counts.values())
    assert (
        sum(run.bins for run in runs)
        <= 1.01 * sum(length * count for length, count in counts.items()) / 2048
    )


def test_pack_assigns_every_duplicate_row_and_preserves_columns(spark):
    rows = [(None, 3)] * 50 + [(1, 7)] * 50 + [(2, 10)]
    chunks_df = with_conflicting_columns(
        documents(spark, rows, "doc_id INT, length INT")
    )
    packed_df = pack(chunks_df, capacity=10)
    assert (
        packed_df.columns == [*chunks_df.columns, "sequence_id"]
        and validate_and_count_sequences(packed_df, 10) == 51
    )
    assert (
        column_values(collect_rows(packed_df.select("shard")), "shard")
        == ["my shard"] * 101
    )
    with pytest.raises(ValueError, match="no length from 1 to 9"):
        pack(chunks_df.withColumn("length", F.nullif("length", F.lit(3))), capacity=9)
