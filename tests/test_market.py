"""Tests for market job options, side outputs, idempotent reruns and restart recovery."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import pytest

from skerry.plans.market import downloads, histories, options, stored_bars
from skerry.sources.outputs import Outputs
from tests import odd_rows
from tests.support import (
    assert_same_rows,
    column_values,
    day,
    parse_utc,
    collect_rows,
    run_sql,
    shuffled_rows,
    stages_run,
    stop_at_write,
    stored,
    write_tables,
)


@pytest.mark.parametrize(
    "adjustment, rounding, prices",
    [
        ("auto", True, (5, 6, 4, 5.5)),
        ("back", True, (5, 6, 4, 11)),
        ("none", True, (10, 12, 8, 11)),
        ("none", False, (10.004, 12, 8, 11)),
    ],
)
def test_history_adjustment_and_rounding(spark, tmp_path, adjustment, rounding, prices):
    body = odd_rows.chart(
        [odd_rows.NOON_EPOCH_SECONDS], [11], [5.5], open=[10.004], high=[12], low=[8]
    )
    responses = odd_rows.with_sequential_ids(
        "response_id", [odd_rows.response("AAA", "chart", "1d", 0, body)]
    )
    source = write_tables(tmp_path, api_responses=responses)
    history_df = histories.price_history_daily(
        spark, source, adjustment=adjustment, rounding=rounding
    )
    assert history_df.select("open", "high", "low", "close").collect() == [prices]


def test_history_quarantines_invalid_responses_and_is_idempotent(spark, odd, output):
    first_run = collect_rows(
        histories.price_history_daily(spark, odd, output), "symbol", "ts"
    )
    histories.price_history_daily(spark, odd, output)
    assert stored(spark, output, "daily_history", "symbol", "ts") == first_run
    reasons = column_values(
        stored(spark, output, "quarantine", "response_id"), "reason"
    )
    assert reasons == [
        "no_data",
        "no_body",
        "outage",
        *["malformed"] * 3,
        "error",
        "no_data",
        "no_data",
    ]


def test_failure_report_counts_symbols_still_failing(spark, odd, output):
    histories.download_failures(spark, odd, output)
    assert stored(spark, output, "summary") == [{"symbols_still_failing": 2}]


def test_rejected_csv_and_option_responses_are_reported(spark, odd, output):
    histories.csv_quotes(spark, odd, output)
    options.option_chain_load(spark, odd, output)
    assert column_values(
        stored(spark, output, "refused_responses", "symbol"), "reason"
    ) == ["bad_status", "bad_header"]
    assert [
        (row["symbol"], row["reason"]) for row in stored(spark, output, "quarantine")
    ] == [("CCC", "malformed")]


def test_panels_report_invalid_requests_and_symbols_without_data(spark, odd, output):
    downloads.download_panel(spark, odd, output)
    invalid = [
        tuple(row.values())
        for row in stored(spark, output, "invalid_requests", "request_id")
    ]
    missing = [
        tuple(row.values())
        for row in stored(spark, output, "symbols_without_data", "request_id")
    ]
    assert invalid == [(5, "invalid_period"), (7, "no_symbol"), (8, "no_symbol")]
    assert missing == [(0, "NONE"), (4, "ZQST"), (6, "NULLS")]


def test_panel_accepts_request_arguments(spark, odd):
    panel_df = downloads.download_panel(
        spark, odd, symbols="two, none", start="2024-01-01", end="2024-02-29"
    )
    rows = panel_df.select("symbol", "trade_date", "close").collect()
    assert sorted(rows) == [
        ("NONE", day("2024-02-28"), None),
        ("TWO", day("2024-02-28"), 11),
    ]


def test_history_accepts_request_arguments_and_can_omit_actions(spark, odd):
    history_df = downloads.requested_histories(
        spark, odd, symbols="two", start="2024-02-29", actions=False
    )
    assert history_df.collect() == [(0, "TWO", day("2024-02-29"), 5, 6, 4, 5.5, 1)]


def test_wide_panel_column_layouts(spark, odd):
    panel_df = downloads.panel_wide(
        spark, odd, symbols=["two", "^ix"], group_by="symbol"
    )
    assert (
        panel_df.columns[:3] == ["trade_date", "ix_open", "ix_high"]
        and panel_df.columns[-1] == "two_volume"
    )
    single_symbol_df = downloads.panel_wide(spark, odd, symbols=["TWO"])
    assert single_symbol_df.columns == [
        "trade_date",
        "open",
        "high",
        "low",
        "close",
        "adj_close",
        "volume",
    ]


def test_five_day_bars_preserve_total_volume(spark, odd):
    bars_df = stored_bars.bars_calendar_rollup(spark, odd, bar_sizes=["1d", "5d"])
    volumes = dict(bars_df.groupBy("bar_size").sum("volume").collect())
    assert volumes["1d"] == volumes["5d"] > 0


@pytest.mark.parametrize(
    "job, option",
    [
        (stored_bars.history_with_actions, {"adjustment": "forward"}),
        (stored_bars.bars_intraday_intervals, {"bar_sizes": ["7m"]}),
        (stored_bars.bars_calendar_rollup, {"bar_sizes": ["2wk"]}),
        (downloads.intraday_requests, {"interval": "7m"}),
        (downloads.panel_wide, {"group_by": "date"}),
        (downloads.panel_wide, {"symbols": ["A-B", "A.B"]}),
    ],
)
def test_invalid_options_are_rejected(spark, odd, job, option):
    with pytest.raises(ValueError):
        job(spark, odd, **option)


def test_upsert_resumes_from_first_uncommitted_batch(spark, odd, output):
    table = Outputs(spark, output).table("daily_bars")
    with stop_at_write("daily_bars", 2):
        stored_bars.daily_bars_upsert(spark, odd, output)
    (first_commit,) = table.commits()
    assert len(list(Path(table.path).iterdir())) == 2

    result_df = stored_bars.daily_bars_upsert(spark, odd, output)
    assert table.commits()[0] == first_commit and len(table.commits()) == 3
    assert_same_rows(result_df.toArrow(), run_sql("daily_bars_upsert", odd))


def test_upsert_is_independent_of_batch_order(spark, odd, output, tmp_path):
    bars = sorted(odd_rows.tables()["daily_bars"], key=lambda bar: bar["fetched_at"])
    for name, batch in {"new": bars[150:], "old": bars[:200]}.items():
        source = write_tables(tmp_path / name, daily_bars=batch)
        result_df = stored_bars.daily_bars_upsert(spark, source, output, deliveries=1)
    assert_same_rows(result_df.toArrow(), run_sql("daily_bars_upsert", odd))


def test_hot_symbol_is_not_shuffled_per_request_and_window(spark, tmp_path):
    start = parse_utc("2024-03-01T00:00")
    now = parse_utc("2024-04-01T00:00")
    bars = [
        {
            "bar_id": i,
            "symbol": "ONE" if i % 7 else "TWO",
            "ts": start + datetime.timedelta(minutes=17 * i),
        }
        | dict.fromkeys(["open", "high", "low", "close"], math.sqrt(i))
        | {"volume": i, "exchange_tz": "Asia/Tokyo", "received_at": now}
        for i in range(250)
    ]
    raw_tickers = ["one", "one two"] * 50
    requests = [
        {"request_id": i, "tickers": tickers, "requested_at": now}
        for i, tickers in enumerate(raw_tickers)
    ]
    source = write_tables(tmp_path, minute_bars=bars, download_requests=requests)
    with stages_run(spark) as stages:
        panels = downloads.intraday_requests(spark, source).toArrow()
    assert_same_rows(panels, run_sql("intraday_requests", source))
    assert shuffled_rows(stages) < len(panels) / 10
