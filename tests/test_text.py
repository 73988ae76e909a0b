"""Test spelling correction, batching, sketches, word vectors and text generation against Python references."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from skerry.plans.text import preparation, statistics
from skerry.runtime import materialize_as_parquet
from tests import brute_force
from tests.support import (
    assert_rows,
    assert_same_rows,
    column_values,
    read_input_rows,
    to_matrix,
    collect_rows,
    run_sql,
    shuffled_rows,
    stages_run,
    write_tables,
)


def read_texts(source: str, table: str) -> dict[int, str]:
    return {
        text_id: text
        for text_id, text in map(dict.values, read_input_rows(source, table))
        if text is not None
    }


@cache
def tokenized(source: str) -> list[list[str]]:
    return [
        brute_force.script_tokens(text)
        for text in read_texts(source, "play_scripts").values()
    ]


def sliding_windows(sequences, length: int) -> list[tuple]:
    return [
        tuple(sequence[i : i + length])
        for sequence in sequences
        for i in range(len(sequence) - length + 1)
    ]


@cache
def unknown_words(source: str) -> list[tuple]:
    vocab = set().union(*tokenized(source))
    counts = Counter(
        word
        for text in read_texts(source, "prompts").values()
        for word in brute_force.prompt_tokens(text)
    )
    return [
        (word, counts[word], *brute_force.nearest_word(word, vocab)[::-1])
        for word in counts.keys() - vocab
    ]


def expected_prompt_repairs(source: str) -> list[tuple]:
    repairs = {word: nearest for word, _, nearest, _ in unknown_words(source)}
    rows = []
    for prompt_id, text in read_texts(source, "prompts").items():
        words = (["\n"] * 10 + brute_force.prompt_tokens(text))[-10:]
        rows.append(
            (
                prompt_id,
                [repairs.get(word, word) for word in words],
                sum(word in repairs for word in words),
            )
        )
    return rows


def test_unknown_words_map_to_nearest_vocabulary_word(spark, source):
    assert_rows(preparation.unknown_words_nearest(spark, source), unknown_words(source))


def test_prompts_are_repaired(spark, source):
    assert_rows(
        preparation.prompt_repair(spark, source), expected_prompt_repairs(source)
    )


def test_empty_corpus_maps_every_word_to_newline(spark, tmp_path):
    source = write_tables(tmp_path, prompts=[{"prompt_id": 1, "text": "lo"}])
    assert_rows(
        preparation.unknown_words_nearest(spark, source), [("lo", 1, "\n", None)]
    )
    assert_rows(preparation.prompt_repair(spark, source), [(1, ["\n"] * 10, 10)])


def test_each_epoch_is_independent_permutation_of_all_windows(spark, source):
    batches = preparation.epoch_batches(spark, source).toPandas()
    permutations = []
    scripts = sorted(read_texts(source, "play_scripts").items())
    windows = [
        [script_id, pos, text[pos]]
        for script_id, text in scripts
        for pos in range(99, len(text))
    ]
    for _, epoch in batches.sort_values(["script_id", "pos"]).groupby("epoch"):
        permutations.append((epoch["batch_no"] * 480 + epoch["slot"]).to_numpy())
        assert epoch[["script_id", "pos", "target"]].to_numpy().tolist() == windows
        assert (
            epoch["slot"].max() == 479
            and (np.sort(permutations[-1]) == np.arange(len(windows))).all()
        )
    assert np.corrcoef([*permutations, np.arange(len(windows))]) == pytest.approx(
        np.eye(6), abs=0.05
    )


def test_cardinality_estimates_are_within_five_percent(spark, source):
    rows = statistics.corpus_size_approx(spark, source).collect()
    assert sorted(row.sequence_length for row in rows) == [1, 2, 3, 10]
    for length, total, estimate in rows:
        ngrams = sliding_windows(tokenized(source), length)
        assert total == len(ngrams) and estimate == pytest.approx(
            len(set(ngrams)), rel=0.05, abs=2
        )


def test_every_token_has_finite_vector(spark, odd):
    rows = collect_rows(statistics.word_vectors(spark, odd))
    assert {row["token"]: row["occurrences"] for row in rows} == Counter(
        itertools.chain(*tokenized(odd))
    )
    assert (
        to_matrix(rows, "vector").shape[1] == 300
        and np.isfinite(to_matrix(rows, "vector")).all()
    )


def test_tokens_with_same_most_frequent_successor_have_similar_vectors(
    spark, large_sample
):
    rows = collect_rows(
        statistics.word_vectors(spark, large_sample).where("occurrences >= 20")
    )
    successors = defaultdict(list)
    for (token, successor), count in Counter(
        sliding_windows(tokenized(large_sample), 2)
    ).items():
        successors[token].append((-count, successor))
    top_successors = np.array(
        [min(successors[token])[1] for token in column_values(rows, "token")],
        dtype=object,
    )
    vectors = to_matrix(rows, "vector")
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-5)
    pairs = np.triu_indices(len(rows), 1)
    similarity = (vectors @ vectors.T)[pairs]
    same_successor = (top_successors[:, None] == top_successors)[pairs]
    assert (
        similarity[same_successor].mean() >= similarity[~same_successor].mean() + 0.02
    )


def random_scripts() -> list[dict]:
    """Generate synthetic scripts totalling 40,000 words, with a skewed word frequency distribution."""
    word_ids = np.random.default_rng(0).geometric(0.2, (20, 2_000))
    return [
        {"script_id": i, "text": " ".join(f"w{word_id}" for word_id in row)}
        for i, row in enumerate(word_ids)
    ]


def test_losses_for_all_context_lengths_shuffle_windows_once(spark, tmp_path):
    repetitive_scripts = [
        {"script_id": 100 + i, "text": "w1 " * 500} for i in range(20)
    ]
    source = write_tables(tmp_path, play_scripts=random_scripts() + repetitive_scripts)
    with stages_run(spark) as stages:
        assert_same_rows(
            statistics.next_word_loss(spark, source).toArrow(),
            run_sql("next_word_loss", source),
        )
    assert shuffled_rows(stages) < 2 * 50_000
