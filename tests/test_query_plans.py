"""Test that physical query plans retain the properties they need to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from skerry.catalog import discover_jobs
from skerry.operators import joins
from skerry.runtime import materialize
from tests.support import assert_rows


@pytest.fixture
def plan_of(spark, odd, capsys):
    def explain(name: str) -> str:
        discover_jobs()[name](spark, odd).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, pushed, unread",
    [
        ("chart_quotes", "EqualTo(endpoint,chart)", "status"),
        ("isin_lookup", "EqualTo(endpoint,lookup)", "status"),
        ("panel_wide", "In(symbol", "price_hint"),
        ("model_accuracy", "IsNotNull(image_id)", "pixels"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of, name, pushed, unread):
    plan = plan_of(name)
    assert pushed in "".join(re.findall("PushedFilters: .*", plan))
    assert unread not in "".join(re.findall("ReadSchema: .*", plan))


@pytest.mark.parametrize(
    "name", ["chart_quotes", "chart_actions", "option_expiries", "option_request_check"]
)
def test_response_body_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


def test_revisions_are_partially_aggregated_before_single_shuffle(plan_of):
    plan = plan_of("bars_back_adjusted")
    assert "partial_max_by" in plan and plan.count("hashpartitioning") == 1


@pytest.mark.parametrize(
    "name",
    [
        "bootstrap_samples",
        "epoch_batches",
        "minute_features",
        "nearest_landmarks",
        "unknown_words_nearest",
    ],
)
def test_plan_has_no_cross_join_or_single_partition_exchange(plan_of, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition", plan_of(name)
    )


@pytest.fixture
def only_shuffle_joins(spark, nothing_fits_broadcast):
    """Disable Spark's automatic broadcast joins in addition to explicit broadcasts."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_large_lookup_join_evaluates_input_once(spark, only_shuffle_joins):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    df = spark.range(20, numPartitions=2).mapInArrow(count_rows, "id BIGINT")
    lookup_df = spark.range(10).withColumn("twice", 2 * F.col("id"))
    assert_rows(
        joins.attach(df, lookup_df, ["id"], "left"),
        [(i, 2 * i if i < 10 else None) for i in range(20)],
    )
    assert row_counter.value == 20


def test_large_vocabulary_search_uses_equi_joins_without_python_udfs(
    plan_of, only_shuffle_joins
):
    plan = plan_of("unknown_words_nearest")
    assert "levenshtein" in plan and not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|Python|Pandas", plan
    )
