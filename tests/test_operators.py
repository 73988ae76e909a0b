"""Tests for the general-purpose operators on skewed data, where one hot key holds most rows."""

from __future__ import annotations

import itertools
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from skerry import runtime
from skerry.operators import joins
from skerry.operators.joins import attach
from skerry.operators.ordering import with_position, with_running_total
from skerry.sources.outputs import Outputs
from skerry.sources.text_files import read_scripts
from tests.support import assert_same_rows, column_values, collect_rows, stop_at_write


@pytest.fixture
def skewed(spark):
    return spark.range(3_000).select(
        F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 50).alias("key"), "id"
    )


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_positions_and_running_totals_span_range_partitions(skewed, many_ranges):
    numbered_df = with_running_total(
        with_position(skewed, ["id"], ["key"]), "id", ["id"], ["key"]
    )
    for _, group in itertools.groupby(
        collect_rows(numbered_df, "key", "id"), lambda row: row["key"]
    ):
        rows = list(group)
        assert column_values(rows, "position") == list(range(rows[0]["group_size"]))
        assert column_values(rows, "running_total") == list(
            itertools.accumulate(column_values(rows, "id"))
        )
        assert set(column_values(rows, "group_total")) == {rows[-1]["running_total"]}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join(spark, skewed, nothing_fits_broadcast, how):
    df = skewed.withColumn("key", F.nullif("key", F.lit(7)))
    lookup_df = spark.range(40).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("fact")
    )
    assert_same_rows(
        attach(df, lookup_df, ["key"], how).toArrow(),
        df.join(lookup_df, "key", how).toArrow(),
    )


def test_interrupted_write_leaves_previous_version_readable(spark, output):
    outputs = Outputs(spark, output)
    outputs.publish("numbers", spark.range(3))
    with stop_at_write("numbers", 1):
        outputs.publish("numbers", spark.range(9))
    assert outputs.table("numbers").read().count() == 3


def test_appended_tables_are_compacted_and_readable_without_explicit_schema(
    spark, output, monkeypatch
):
    monkeypatch.setattr("skerry.sources.outputs.COMPACT_EVERY", 2)
    for batch_id in [0, 1, 2, 1, 3, 4]:
        Outputs(spark, output).table("numbers").append_once(
            spark.range(batch_id, batch_id + 1), str(batch_id)
        )
    table = Outputs(spark, output).table("numbers")
    assert column_values(collect_rows(table.read_all(), "id"), "id") == [0, 1, 2, 3, 4]
    assert [commit.tier for commit in table.live()] == [2, 0]


def test_cleanup_deletes_only_scratch_tables(spark):
    with runtime.ScratchSpace(spark) as scratch:
        scratch_df = scratch.table(spark.range(3))
        (scratch_file, *_), materialized_df = (
            scratch_df.inputFiles(),
            runtime.materialize_as_parquet(scratch_df),
        )
    assert (
        not Path(scratch_file.removeprefix("file:")).exists()
        and materialized_df.count() == 3
    )


def test_materialize_checkpoints_to_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get(runtime.CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = runtime.materialize(spark.range(5))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 5
    )


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_dir(mock_spark)


def test_text_files_are_read_whole(spark, tmp_path):
    texts = ["ANA:\r\nLo, thé.\n\n", "BO:\nso"]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.txt").write_bytes(text.encode())
    rows = collect_rows(read_scripts(spark, str(tmp_path)), "text")
    assert (
        column_values(rows, "text") == texts
        and len(set(column_values(rows, "script_id"))) == 2
    )


def test_map_entries_count_towards_broadcast_limit(spark, monkeypatch):
    def make_monthly_bars(num_days: int):
        entries_sql = f"transform(sequence(1, {num_days}), day -> struct(day, struct(1D AS open, 2D AS close)))"
        return spark.range(100).selectExpr(
            "id", f"if(id > 0, map_from_entries({entries_sql}), null) AS bars"
        )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 20_000)
    assert joins.fits_broadcast(make_monthly_bars(1)) and not joins.fits_broadcast(
        make_monthly_bars(31)
    )
