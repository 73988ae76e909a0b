"""Test Kneser-Ney models against a reference implementation, and language identification on held-out documents."""

from __future__ import annotations

import numpy as np
import pytest

from skerry.llm.jobs import document_languages
from skerry.llm.kneser_ney import (
    _hash_ngrams,
    count_ngrams,
    cross_entropies,
    estimate_models,
)
from skerry.llm.language_id import LanguageIdentifier
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    edge_case_tables,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import column_values, read_input_rows, collect_rows

TRAINING_TEXTS = [generate_text(seed, 30).title() + ", 42!" for seed in range(5)] + [
    "",
    "...",
]


def count_training_ngrams(spark, order: int):
    rows = [("aa", i % 2 == 0, text) for i, text in enumerate(TRAINING_TEXTS)]
    return count_ngrams(
        documents(spark, rows, "language STRING, held_back BOOLEAN, text STRING"), order
    )


def identify_languages(
    spark, identifier: LanguageIdentifier, texts: list[str | None]
) -> list[dict]:
    docs_df = documents(spark, enumerate(texts))
    return column_values(
        collect_rows(
            docs_df.select("doc_id", identifier.identify("text").alias("verdict")),
            "doc_id",
        ),
        "verdict",
    )


@pytest.mark.parametrize("order", [2, 5])
def test_cross_entropy_matches_reference(spark, order):
    model = estimate_models(
        count_training_ngrams(spark, order), order, max_ngrams=10_000
    )["aa"]
    texts = [generate_text(77, 12), "Ta-ri  MO", "unseen żółw", "k"]
    entropies, lengths = cross_entropies([model], ["", *texts, "12"], order)
    expected = [
        brute_force.kneser_ney_bits(TRAINING_TEXTS, text, order) for text in texts
    ]
    assert entropies[1:-1, 0] == pytest.approx(expected, 1e-5)
    assert lengths.tolist() == [
        0,
        *(len(brute_force.character_ngrams(text, order)) for text in texts),
        0,
    ]


def test_pruned_model_respects_size_limit_and_probabilities_sum_to_one(spark):
    model = estimate_models(count_training_ngrams(spark, 3), 3, max_ngrams=30)["aa"]
    assert 30 < len(model.shares.hashes) <= 90
    for context in ("", "a", " t", "ri"):
        ngrams = np.array(
            [list(map(ord, context + letter)) for letter in " aeiklmnorstu"], np.uint32
        )
        backoff = model.backoffs.get(_hash_ngrams(ngrams[:1, :-1]), 1)
        assert model.shares.get(_hash_ngrams(ngrams), 0).sum() + backoff[
            0
        ] == pytest.approx(1)


def test_identifies_language_of_held_out_documents(spark, sample):
    true_languages = {
        doc["doc_id"]: doc["lang"] for doc in read_input_rows(sample, "documents")
    }
    rows = [
        row
        for row in collect_rows(document_languages(spark, sample))
        if row["held_out"]
    ]
    accuracy = np.mean(
        [row["lang_pred"] == true_languages[row["doc_id"]] for row in rows]
    )
    assert accuracy > 0.98 and np.mean(column_values(rows, "score")) == pytest.approx(
        accuracy, abs=0.02
    )
    assert np.mean(column_values(rows, "rejected")) < 0.03


def test_held_out_labels_do_not_leak_and_edge_cases_get_predictions(
    spark, odd_corpus, tmp_path
):
    baseline = collect_rows(document_languages(spark, odd_corpus), "doc_id")
    tables = edge_case_tables()
    for row, doc in zip(baseline, tables["documents"], strict=True):
        assert row["lang_pred"] in (
            ("aa", "bb") if any(map(str.isalpha, doc["text"] or "")) else ("und",)
        )
        assert 0 <= row["score"] <= 1
        doc["lang"] = "leaked" if row["held_out"] else doc["lang"]
    assert (
        collect_rows(
            document_languages(spark, write_corpus(tmp_path, **tables)), "doc_id"
        )
        == baseline
    )


def test_unknown_languages_are_rejected(spark):
    rows = [
        (language, generate_text(seed, 5 + seed % 60, language))
        for seed in range(300)
        for language in ("aa", "bb")
    ]
    docs_df = documents(
        spark,
        [*rows, ("mute", "123"), ("aa", None), (None, "what")],
        "lang STRING, text STRING",
    )
    identifier = LanguageIdentifier.fit(with_conflicting_columns(docs_df))
    texts = [
        generate_text(999, 30),
        generate_text(999, 30, "bb").upper(),
        "the quick brown fox jumps over it",
        "привет мир",
    ]
    predictions = identify_languages(spark, identifier, [*texts, None, "4 + 2"])
    assert (
        list(identifier.models)
        == column_values(predictions, "language")[:2]
        == ["aa", "bb"]
    )
    assert column_values(predictions, "rejected") == [
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    assert (
        predictions[-2:]
        == [
            {
                "language": "und",
                "confidence": 0,
                "cross_entropy": None,
                "rejected": True,
            }
        ]
        * 2
    )


@pytest.mark.parametrize(
    "rows, language, confidence",
    [([], "und", 0), ([("y", "tari"), ("x", "tari")], "x", 0.5)],
)
def test_handles_empty_training_set_and_ties(spark, rows, language, confidence):
    (prediction,) = identify_languages(
        spark,
        LanguageIdentifier.fit(documents(spark, rows, "lang STRING, text STRING")),
        ["tari"],
    )
    assert (prediction["language"], prediction["confidence"]) == (language, confidence)
