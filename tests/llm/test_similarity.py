"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from skerry.llm.jobs import near_copies
from skerry.llm.similarity import chosen_path, verification
from skerry.llm.similarity.chosen_path import RecallModel
from skerry.llm.similarity.components import connected_components, local_roots
from skerry.llm.similarity.join import drop_near_duplicates, jaccard_classes
from skerry.runtime import ScratchSpace
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, read_input_rows


def assert_equals_brute_force(
    actual_df, texts: dict[int, str | None], **kwargs
) -> None:
    expected = brute_force.jaccard_clusters(texts, **kwargs)
    assert_rows(
        actual_df.select("doc_id", "class_id", "n_links"),
        [(doc_id, *cluster_info) for doc_id, cluster_info in expected.items()],
    )


def make_numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}.{i}" for i in range(count))


def test_job_matches_brute_force(spark, corpus):
    texts = {doc["doc_id"]: doc["text"] for doc in read_input_rows(corpus, "documents")}
    assert_equals_brute_force(near_copies(spark, corpus), texts)


def test_clusters_chains_and_shared_passages_spanning_multiple_buckets_and_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(chosen_path, "SMALL_BUCKET", 16)
    monkeypatch.setattr(verification, "BLOCK_SETS", 25)
    monkeypatch.setattr(verification, "MATRIX_CELLS", 2000)
    rng = random.Random(0)
    base_text = generate_text(0, 150)
    passage = generate_text(1, 60)
    chain_words = generate_text(2, 600).split()
    texts = [
        *(
            replace_words(
                base_text, *rng.sample(range(150), rng.randint(1, 3)), tag=f"t{i}"
            )
            for i in range(120)
        ),
        *[base_text] * 30,
        *(f"{generate_text(100 + i, 60)} {passage}" for i in range(100)),
        *(" ".join(chain_words[start : start + 200]) for start in range(0, 400, 15)),
    ]
    rng.shuffle(texts)
    docs_df = documents(spark, enumerate(texts))
    clusters_df = jaccard_classes(docs_df)
    assert_equals_brute_force(clusters_df, dict(enumerate(texts)))
    assert_rows(
        drop_near_duplicates(docs_df).select("doc_id"),
        clusters_df.select("class_id").distinct().collect(),
    )


def test_dense_cluster_is_linked_without_pairwise_verification(spark, monkeypatch):
    def assert_no_tiles(batches, *args):
        assert not any(map(len, batches))
        return iter(())

    monkeypatch.setattr(verification, "_verify", assert_no_tiles)
    docs_df = documents(
        spark, [(doc_id, f"{generate_text(0, 100)} {doc_id}") for doc_id in range(3000)]
    )
    assert_rows(
        jaccard_classes(docs_df).groupBy("class_id", "n_links").count(),
        [(0, 2999, 3000)],
    )


@pytest.fixture
def texts_shipped(spark, monkeypatch):
    """Return an accumulator that counts the rows sent to verification tiles."""
    row_count = spark.sparkContext.accumulator(0)
    original_verify = verification._verify

    def count_rows(batch):
        row_count.add(len(batch))
        return batch

    monkeypatch.setattr(
        verification,
        "_verify",
        lambda batches, *args: original_verify(map(count_rows, batches), *args),
    )
    return row_count


def assert_verification_matches_brute_force(
    spark, texts: list[str], threshold: float = 0.8
) -> None:
    """Verify the texts as unigram sets in a single neighbourhood and compare link counts with brute force."""
    rows = [
        (0, node, len(set(text.split())), 1, text.encode())
        for node, text in enumerate(texts)
    ]
    members_df = documents(
        spark,
        rows,
        "neighbourhood BIGINT, node BIGINT, size INT, copies BIGINT, text BINARY",
    )
    expected = brute_force.jaccard_clusters(dict(enumerate(texts)), 1, threshold)
    with ScratchSpace(spark) as scratch:
        actual_df = verification.verify_links(
            members_df, 1, threshold, (1 + threshold) / 2, scratch
        ).filter("links > 0")
        assert_rows(
            actual_df.groupBy("node").sum("links"),
            [(node, n) for node, (_, n) in expected.items() if n],
        )


def test_templated_texts_are_compared_only_within_their_blocks_and_with_pivot(
    spark, monkeypatch, texts_shipped
):
    monkeypatch.setattr(verification, "BLOCK_SETS", 10)
    assert_verification_matches_brute_force(
        spark,
        [
            f"{make_numbered_words('form', 100)} {make_numbered_words(f'own{n}', 16)}"
            for n in range(500)
        ],
    )
    # Each of the 499 non-pivot sets is sent to two tiles, and the pivot is replicated to their 50 blocks.
    assert texts_shipped.value == 2 * 499 + 50


def test_long_chain_is_compared_only_with_neighbouring_blocks(
    spark, monkeypatch, texts_shipped
):
    monkeypatch.setattr(verification, "BLOCK_SETS", 4)
    words = make_numbered_words("chain", 1010).split()
    assert_verification_matches_brute_force(
        spark, [" ".join(words[start : start + 10]) for start in range(1000)]
    )
    assert 1000 < texts_shipped.value < 19 * 1000


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_prefix_filter_preserves_all_links_across_set_sizes(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(verification, "BLOCK_SETS", 1)
    rng = random.Random(2)
    topics = [make_numbered_words(f"topic{topic}", 15).split() for topic in range(30)]
    texts = {
        " ".join(sorted(rng.sample(words, rng.randint(9, 15))))
        for words in topics * 20 + topics[:1] * 100
    }
    assert_verification_matches_brute_force(
        spark, sorted(texts, key=lambda text: ("topic0." in text, len(text))), threshold
    )


def test_recall_at_threshold_meets_target_without_false_positives(spark):
    # 44 words yield 40 shingles. Truncating to 36 words gives a similarity of exactly 0.8; 35 words is just below.
    texts = [
        make_numbered_words(f"p{pair_id}", num_words)
        for pair_id in range(1200)
        for num_words in (44, 36 if pair_id < 1000 else 35)
    ]
    linked_df = jaccard_classes(documents(spark, enumerate(texts)), recall=0.97).filter(
        "n_links > 0"
    )
    assert (
        linked_df.count()
        == linked_df.filter("doc_id < 2000 AND n_links = 1").count()
        >= 0.97 * 2000
    )


def test_required_runs_increase_with_depth_and_target_recall():
    model = RecallModel(0.8, 0.99)
    initial_runs = model.runs_needed([])
    assert model.missed([1]) == pytest.approx(0.75 * 0.2 + 0.25 * 0.2**2, abs=0.002)
    assert (
        model.runs_needed([3] * initial_runs)
        == 0
        < model.runs_needed([40] * initial_runs)
    )
    assert (
        RecallModel(0.8, 0.9999).runs_needed([])
        > initial_runs
        > RecallModel(1.0, 0.99).runs_needed([])
        == 1
    )


def test_unreachable_target_recall_raises():
    with pytest.raises(ValueError, match="cannot reach"):
        RecallModel(0.02, 0.995)


def test_custom_settings_with_second_batch_of_runs_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(chosen_path, "USUAL_DEPTH", 0)
    texts = {
        doc_id: replace_words(generate_text(doc_id % 5, 40), *range(doc_id // 5 * 4))
        for doc_id in range(30)
    }
    clusters_df = jaccard_classes(
        documents(spark, texts.items()), words=2, threshold=0.45, recall=0.9999
    )
    assert_equals_brute_force(clusters_df, texts, width=2, threshold=0.45)


def test_deduplication_handles_edge_case_rows_without_broadcast(
    spark, nothing_fits_broadcast
):
    text = generate_text(0, 100)
    rows = [
        (5, text),
        (5, text),
        (7, replace_words(text, 0)),
        (None, replace_words(text, 99)),
        (5, "two words"),
    ]
    rows += [(None, "x"), (2, None), (1, "")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(5, text), (5, "two words"), (None, "x"), (1, "")],
    )


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *((150, leaf) for leaf in range(100, 150)),
        (151, 151),
    ]
    expected_roots = [0] * 100 + [100] * 51 + [151]
    assert local_roots(152, *np.array(edges).T).tolist() == expected_roots
    with ScratchSpace(spark) as scratch:
        components_df = connected_components(
            documents(spark, edges, "node BIGINT, other BIGINT"), scratch
        )
        assert_rows(
            components_df,
            [(node, root) for node, root in enumerate(expected_roots) if node != root],
        )
