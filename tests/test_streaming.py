"""Test that streaming output is independent of micro-batch boundaries, arrival order and restarts."""

from __future__ import annotations

import datetime
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from skerry.catalog import discover_jobs
from skerry.sources.outputs import Outputs
from skerry.streaming import quotes
from tests.support import read_input_rows, parse_utc, write_tables

# Stream name -> (input table, last table written in each micro-batch).
STREAMS = {
    "stream_bars_30m": ("minute_bars", "bars_30m"),
    "stream_minute_features": ("minute_bars", "features"),
    "stream_chart_ingest": ("api_responses", "quotes"),
    "stream_accuracy_posterior": ("model_predictions", "posteriors"),
    "stream_map_transform": ("digit_images", "places"),
}


@pytest.mark.parametrize(
    "name, tables",
    [
        ("stream_bars_30m", ["bars_30m"]),
        ("stream_minute_features", ["features", "last_values"]),
    ],
)
def test_single_row_batch_writes_one_row(spark, output, tmp_path, name, tables):
    def make_bar(bar_id: int) -> dict:
        timestamp = parse_utc("2024-03-01T10:00") + datetime.timedelta(
            minutes=bar_id // 3
        )
        ohlcv = dict.fromkeys(["open", "high", "low", "close", "volume"], bar_id + 1)
        return {
            "bar_id": bar_id,
            "symbol": "ABC"[bar_id % 3],
            "ts": timestamp,
            "received_at": timestamp,
            **ohlcv,
        }

    for batch_id, bar_ids in enumerate([range(300), [300]]):
        source = write_tables(
            tmp_path / str(batch_id), minute_bars=list(map(make_bar, bar_ids))
        )
        discover_jobs()[name](spark, source, output, batches=1)
    assert {
        Outputs(spark, output).table(table).read().count()
        for table in ["minutes", *tables]
    } == {1}


def test_late_bars_are_quarantined(spark, odd, output):
    discover_jobs()["stream_bars_30m"](spark, odd, output)
    bars = read_input_rows(odd, "minute_bars")
    late_bar_ids = {
        bar["bar_id"]
        for bar in bars
        if (bar["received_at"] - bar["ts"]).total_seconds() > 3_600
    }
    quarantined = (
        Outputs(spark, output).table("quarantine").read_all("bar_id BIGINT").collect()
    )
    assert sorted(row.bar_id for row in quarantined) == sorted(late_bar_ids)


def test_invalid_images_are_quarantined(spark, odd, output):
    discover_jobs()["stream_map_transform"](spark, odd, output)
    quarantined = (
        Outputs(spark, output).table("quarantine").read_all("reason STRING").collect()
    )
    assert sorted(row.reason for row in quarantined) == [
        "no_pixels",
        "null_pixel",
        "wrong_size",
    ]
