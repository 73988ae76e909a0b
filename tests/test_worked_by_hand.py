"""Small cases whose expected rows were computed by hand, independently of the SQL statements."""

from __future__ import annotations

import datetime
import json
import math

import pytest

from skerry.catalog import discover_jobs
from tests.support import assert_rows, day, parse_utc, write_tables

parse_naive_datetime = datetime.datetime.fromisoformat


def epoch(text: str) -> int:
    return int(parse_utc(text).timestamp())


def make_responses(endpoint: str, *responses: tuple) -> list[dict]:
    """Build API response rows from (symbol, param, body) tuples, fetched on consecutive days."""
    return [
        dict(
            response_id=response_id,
            symbol=symbol,
            endpoint=endpoint,
            param=param,
            fetched_at=parse_utc(f"2024-06-{response_id:02d}"),
            status=200,
            body=json.dumps(body) if isinstance(body, dict) else body,
        )
        for response_id, (symbol, param, body) in enumerate(responses, 1)
    ]


def minutes(exchange_tz: str, *bars: tuple) -> list[dict]:
    """Build minute bars from (symbol, time, open, high, low, close, volume); later duplicates are revisions."""
    return [
        dict(zip(("open", "high", "low", "close", "volume"), ohlcv))
        | dict(
            bar_id=bar_id,
            symbol=symbol,
            ts=parse_utc(time),
            exchange_tz=exchange_tz,
            received_at=parse_utc("2024-06-01"),
        )
        for bar_id, (symbol, time, *ohlcv) in enumerate(bars)
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, options=None, **tables: discover_jobs()[job_name](
        spark, write_tables(tmp_path, **tables), **options or {}
    )


def test_session_bars_use_exchange_timezone_across_midnight_and_dst(run):
    bars = minutes(
        "America/New_York",
        ("A", "2024-03-09T23:59", None, 5, 2, 3, 10),
        ("A", "2024-03-10T04:59", 9, 9, 9, 9, 99),
        ("A", "2024-03-10T04:59", 4, 6, 0, None, None),
        ("A", "2024-03-10T07:00", 7, 8, 6, 7, None),
    )
    assert_rows(
        run("session_bars", minute_bars=bars),
        [
            (
                "A",
                day("2024-03-09"),
                4,
                6,
                0,
                3,
                10,
                2,
                parse_naive_datetime("2024-03-09T18:59"),
                parse_naive_datetime("2024-03-09T23:59"),
            ),
            (
                "A",
                day("2024-03-10"),
                7,
                8,
                6,
                7,
                0,
                1,
                parse_naive_datetime("2024-03-10T03:00"),
                parse_naive_datetime("2024-03-10T03:00"),
            ),
        ],
    )


def test_intraday_request_aligns_symbols_on_complete_windows(run):
    bars = minutes(
        "Asia/Tokyo",
        ("A", "2024-03-03T23:59", 1, 1, 1, 1, 1),
        ("A", "2024-03-04T00:00", 2, 4, 1, 3, 5),
        ("A", "2024-03-04T00:59", 3, 6, 2, 5, None),
        ("B", "2024-03-04T02:10", 1, 1, 1, None, 1),
        ("B", "2024-03-04T23:30", 7, 8, 6, 7, None),
        ("B", "2024-03-05T00:00", 1, 1, 1, 1, 1),
    )
    request = {
        "symbols": "b, a",
        "start": "2024-03-04",
        "end": "2024-03-05",
        "interval": "1H",
    }
    first_window = parse_utc("2024-03-04T00:00")
    last_window = parse_utc("2024-03-04T23:00")
    null_bar = [None] * 6
    assert_rows(
        run("intraday_requests", request, minute_bars=bars),
        [
            (
                0,
                "A",
                first_window,
                parse_naive_datetime("2024-03-04T09:00"),
                2,
                6,
                1,
                5,
                5,
            ),
            (0, "B", first_window, *null_bar),
            (0, "A", last_window, *null_bar),
            (
                0,
                "B",
                last_window,
                parse_naive_datetime("2024-03-05T08:00"),
                7,
                8,
                6,
                7,
                0,
            ),
        ],
    )


def test_30m_bars_are_rounded_revised_and_joined_with_corporate_actions(run):
    def make_chart_body(times: list[str], bars: list[tuple], events: dict) -> dict:
        quote = dict(zip(("open", "high", "low", "close", "volume"), zip(*bars)))
        meta = {"exchangeTimezoneName": "Europe/Berlin", "priceHint": 1}
        timestamps = [epoch(f"2024-01-08T{time}") for time in times]
        result = {
            "meta": meta,
            "timestamp": timestamps,
            "indicators": {"quote": [quote]},
            "events": events,
        }
        return {"chart": {"result": [result]}}

    events = {
        "dividends": {"a": {"date": epoch("2024-01-08T09:00"), "amount": 0.5}},
        "splits": {
            "b": {"date": epoch("2024-01-08T09:10"), "numerator": 3, "denominator": 2}
        },
    }
    bars_15m = [
        (None, 2.25, 1.0, 2.0, 3),
        (1.75, 2.0, 0.5, None, 4),
        (5, 5, 5, 5, 5),
        (6, None, 6, 6, 6),
    ]
    initial_body = make_chart_body(
        ["09:00", "09:15", "09:30", "10:00"], bars_15m, events
    )
    revised_body = make_chart_body(["09:45"], [(8, 9, 7, 8, None)], {})
    assert_rows(
        run(
            "price_history_30m",
            api_responses=make_responses(
                "chart", ("A", "15m", initial_body), ("A", "15m", revised_body)
            ),
        ),
        [
            (
                "A",
                parse_utc("2024-01-08T09:00"),
                parse_naive_datetime("2024-01-08T10:00"),
                1.8,
                2.2,
                0.5,
                2.0,
                7,
                0.5,
                0,
            ),
            (
                "A",
                parse_utc("2024-01-08T09:10"),
                parse_naive_datetime("2024-01-08T10:10"),
                None,
                None,
                None,
                None,
                None,
                0,
                1.5,
            ),
            (
                "A",
                parse_utc("2024-01-08T09:30"),
                parse_naive_datetime("2024-01-08T10:30"),
                8,
                9,
                7,
                8,
                0,
                0,
                0,
            ),
        ],
    )


def test_option_requests_are_validated_against_available_expirations(run):
    expiration_epochs = [
        epoch("2024-08-16"),
        epoch("2024-07-19T20:00"),
        epoch("2024-07-19"),
        None,
    ]
    result = {
        "expirationDates": expiration_epochs,
        "options": [{"calls": [{"strike": 1}, {"strike": 2}]}],
    }
    body = {"optionChain": {"result": [result]}}
    empty_body = {"optionChain": {"result": []}}
    responses = [
        ("A", None, body),
        ("A", "2024-08-16", body),
        ("A", "2024-8-16", body),
        ("A", None, empty_body),
    ]
    expiration_dates = [day("2024-07-19"), day("2024-08-16")]
    assert_rows(
        run(
            "option_request_check", api_responses=make_responses("options", *responses)
        ),
        [
            (1, "A", None, "nearest", expiration_dates[0], expiration_dates, 2, 0),
            (
                2,
                "A",
                "2024-08-16",
                "found",
                expiration_dates[1],
                expiration_dates,
                2,
                0,
            ),
            (3, "A", "2024-8-16", "unknown", None, expiration_dates, None, None),
        ],
    )


def test_isin_lookup_uses_latest_response(run):
    responses = [
        ("A.L", None, '"A.L|OLD"'),
        ("A.L", None, '"AXL|WRONG" "A.L|GB01|x" "A.L|LATER"'),
        ("A.L", None, None),
        ("B", "Bee Corp", 'BEE CORP: "|US02"'),
        ("C", "Sea", '"|US03"'),
        ("D-USD", None, '"D-USD|XX04"'),
        ("E", None, '"E||'),
    ]
    result_df = run("isin_lookup", api_responses=make_responses("lookup", *responses))
    assert_rows(
        result_df,
        [("A.L", "GB01"), ("B", "US02"), ("C", "-"), ("D-USD", "-"), ("E", "")],
    )


def test_draws_are_summarised_over_all_chains(run):
    draws = [
        *[(1, 0, 0, 1.0)] * 2,
        (1, 0, 1, 2.0),
        (1, 0, 2, None),
        (1, 1, 0, 2.0),
        (1, 1, 1, 7.0),
        (2, 0, 0, 4.0),
    ]
    rows = [
        dict(zip(("run_id", "chain_no", "draw_no", "value"), draw))
        for draw in [*draws, (3, 0, 0, None)]
    ]
    expected = [
        (1, 4, 3, math.sqrt(22 / 3), 1.075, 2, 6.625, 1, 7),
        (2, 1, 4, None, 4, 4, 4, 4, 4),
    ]
    assert_rows(run("draw_summary", sampler_draws=rows), expected)


def test_posterior_narrows_from_first_100_observations_to_full_test_set(run):
    predictions = [
        dict(
            prediction_id=prediction_id,
            model_name="m",
            image_id=int(prediction_id < 150),
            predicted=7 if prediction_id < 80 else None,
        )
        | {"scored_at": parse_utc("2024-01-02" if prediction_id < 60 else "2024-01-01")}
        for prediction_id in [*range(160), 0]
    ]
    result_df = run(
        "posterior_by_test_size",
        model_predictions=predictions,
        digit_images=[{"image_id": 1, "label": 7}],
    )
    assert_rows(
        result_df,
        [
            ("m", 100, False, 30, 31 / 102, math.sqrt(31 * 71 / 103) / 102),
            ("m", 150, True, 80, 81 / 152, math.sqrt(81 * 71 / 153) / 152),
        ],
    )
