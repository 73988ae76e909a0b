"""Test that splits and samples have exact sizes and depend only on the seed and row IDs."""

from __future__ import annotations

import math

import pytest

from skerry.operators.sampling import bootstrap, with_split
from skerry.plans.maps import samples
from tests.support import column_values, read_input_rows, collect_rows


def image_label_pairs(rows: list[dict]) -> set[tuple]:
    return {(row["image_id"], row["label"]) for row in rows}


def test_split_sizes_are_exact(spark, source):
    rows = collect_rows(samples.train_test_split(spark, source))
    images = read_input_rows(source, "digit_images")
    test = [row for row in rows if row["split"] == "test"]
    assert len(rows) == len(images) and image_label_pairs(rows) == image_label_pairs(
        images
    )
    assert len(test) == math.ceil(len(images) / 5)
    assert (
        sum(column_values(test, "small_test"))
        == sum(column_values(rows, "small_test"))
        == min(100, len(test))
    )


@pytest.mark.parametrize("size", [1, 6, 200_001])
def test_split_depends_on_seed_but_not_partitioning(spark, size):
    def get_test_rows(partitions: int, seed: int) -> list[dict]:
        return collect_rows(
            with_split(spark.range(size).repartition(partitions), "id", seed).filter(
                "split = 'test'"
            ),
            "id",
        )

    baseline = get_test_rows(1, seed=1)
    assert len(baseline) == math.ceil(size / 5) and baseline == get_test_rows(5, seed=1)
    assert size < 100 or baseline != get_test_rows(1, seed=2)


def test_bootstrap_samples_have_exact_sizes(spark, source):
    rows = collect_rows(samples.bootstrap_samples(spark, source), "draw_no")
    images = read_input_rows(source, "digit_images")
    assert image_label_pairs(rows) <= image_label_pairs(images)
    for percent in (2, *range(10, 101, 10)):
        draws = [row["draw_no"] for row in rows if row["percent"] == percent]
        assert draws == list(range(len(images) * percent // 100))


def test_bootstrap_samples_with_replacement_regardless_of_partitioning(spark):
    baseline, repartitioned = (
        collect_rows(
            bootstrap(spark.range(9_000).repartition(n), "id", [100], 0), "draw_no"
        )
        for n in (1, 5)
    )
    assert baseline == repartitioned
    assert len(set(column_values(baseline, "id"))) / 9_000 == pytest.approx(
        1 - 1 / math.e, abs=0.02
    )
