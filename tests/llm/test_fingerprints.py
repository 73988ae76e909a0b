"""Test Lempel-Ziv fingerprints against the phrase sets they approximate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skerry.llm.fingerprints import fingerprint, likeness, lz78_phrases
from skerry.llm.jobs import document_fingerprints
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import column_values, read_input_rows, collect_rows


def compute_similarities(spark, pairs: list[tuple]) -> list[float]:
    pairs_df = documents(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "id INT, a STRING, b STRING",
    )
    scored_df = with_conflicting_columns(pairs_df).select(
        "id", likeness(fingerprint("a"), fingerprint("b")).alias("likeness")
    )
    return column_values(collect_rows(scored_df, "id"), "likeness")


def test_phrases_match_standard_lz78_parse():
    assert lz78_phrases("abababaabb") == {"a", "b", "ab", "aba", "abb"}
    assert lz78_phrases("aaaa") == {"a", "aa"}
    assert lz78_phrases("") == set()


def test_similarity_of_short_texts_is_exact(spark):
    pairs = [
        ("abababaabb", "abab"),
        ("abc", "xyz"),
        ("same", "same"),
        (None, ""),
        ("", "a"),
    ]
    assert compute_similarities(spark, pairs) == [3 / 5, 0, 1, 1, 0]


def test_similarity_of_long_texts_approximates_jaccard(spark):
    text = generate_text(1, 3000)
    variants = [
        text[:split_at] + generate_text(2, 3000, "bb")[split_at:]
        for split_at in (0, 4000, 10_000, 16_000)
    ]
    expected = [
        len(lz78_phrases(text) & lz78_phrases(variant))
        / len(lz78_phrases(text) | lz78_phrases(variant))
        for variant in variants
    ]
    assert compute_similarities(
        spark, [(text, variant) for variant in variants]
    ) == pytest.approx(expected, abs=0.12)


def test_fingerprint_does_not_truncate_long_text(spark):
    prefix = "a" * 500_000
    assert (
        compute_similarities(spark, [(prefix, prefix + generate_text(3, 5000))])[0]
        < 0.5
    )


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    invalid_utf8 = F.lit(b"ab\xff").cast("string")
    assert (
        spark.range(1)
        .select(fingerprint(invalid_utf8) == fingerprint(F.lit("ab�")))
        .first()[0]
    )


def test_job_fingerprints_every_document_and_identical_texts_match(spark, corpus):
    fingerprint_by_id = {
        row["doc_id"]: row["fingerprint"]
        for row in collect_rows(document_fingerprints(spark, corpus))
    }
    fingerprint_by_text = {}
    for doc in read_input_rows(corpus, "documents"):
        signature = fingerprint_by_id.pop(doc["doc_id"])
        assert signature == fingerprint_by_text.setdefault(
            doc["text"] or "", sorted(signature)
        )
        assert len(signature) == min(128, len(lz78_phrases(doc["text"] or "")))
    assert not fingerprint_by_id
