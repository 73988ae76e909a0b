"""Small input tables of edge-case rows.

All data here is synthetic, including the deliberately malformed responses and pages
and the session crumbs in them.
"""

from __future__ import annotations

import datetime
import json

import numpy as np

from tests.support import day, parse_utc

NOON_EPOCH_SECONDS = 1_710_072_000
SECONDS_PER_DAY = 86_400
CSV_HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"


def at_hour(hour: float) -> datetime.datetime:
    return parse_utc("2024-03-10T00:00") + datetime.timedelta(hours=hour)


def with_sequential_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows)]


def chart(
    timestamps,
    closes,
    adj_closes=None,
    events=None,
    zone="America/New_York",
    **quote_overrides,
) -> str:
    quote = {
        "open": closes,
        "high": closes,
        "low": closes,
        "close": closes,
        "volume": [7] * len(closes),
        **quote_overrides,
    }
    indicators = {"quote": [quote]} | (
        {} if adj_closes is None else {"adjclose": [{"adjclose": adj_closes}]}
    )
    result = {
        "meta": {"exchangeTimezoneName": zone, "priceHint": 2},
        "timestamp": timestamps,
        "indicators": indicators,
    }
    if events:
        result["events"] = {
            kind: {str(event["date"]): event for event in entries}
            for kind, entries in events.items()
        }
    return json.dumps({"chart": {"error": None, "result": [result]}})


def option_chain(expiration_dates, *chains) -> str:
    return json.dumps(
        {
            "optionChain": {
                "result": [
                    {"expirationDates": expiration_dates, "options": list(chains)}
                ]
            }
        }
    )


def response(symbol, endpoint, param, hour, body, status=200) -> dict:
    return dict(
        symbol=symbol,
        endpoint=endpoint,
        param=param,
        fetched_at=at_hour(hour),
        status=status,
        body=body,
    )


def chart_responses() -> list[dict]:
    daily_timestamps = [
        NOON_EPOCH_SECONDS + SECONDS_PER_DAY,
        NOON_EPOCH_SECONDS,
        NOON_EPOCH_SECONDS + SECONDS_PER_DAY,
        NOON_EPOCH_SECONDS + 2 * SECONDS_PER_DAY,
        NOON_EPOCH_SECONDS + 3 * SECONDS_PER_DAY,
    ]
    events = {
        "dividends": [
            {"date": NOON_EPOCH_SECONDS, "amount": 0.5},
            {"date": NOON_EPOCH_SECONDS + 77, "amount": 0},
        ],
        "splits": [
            {"date": NOON_EPOCH_SECONDS, "numerator": 3, "denominator": 2},
            {"date": 5, "numerator": 1, "denominator": 0},
        ],
    }
    revised_events = {"dividends": [{"date": NOON_EPOCH_SECONDS, "amount": 0.75}]}
    intraday_timestamps = [
        NOON_EPOCH_SECONDS + 900,
        NOON_EPOCH_SECONDS,
        NOON_EPOCH_SECONDS + 900,
        NOON_EPOCH_SECONDS + 1_800,
        NOON_EPOCH_SECONDS + 3_601,
    ]
    not_found_body = json.dumps(
        {
            "chart": {
                "result": None,
                "error": {"code": "Not Found", "description": "gone"},
            }
        }
    )
    return [
        response(
            "AAA",
            "chart",
            "1d",
            1,
            chart(
                daily_timestamps, [9, 10.126, 11, 0, None], [9, 5.063, 11, 1, 2], events
            ),
        ),
        response(
            "AAA",
            "chart",
            "1d",
            1,
            chart(
                [NOON_EPOCH_SECONDS + SECONDS_PER_DAY],
                [12.5],
                zone="Pacific/Auckland",
                volume=[None],
            ),
        ),
        response(
            "AAA",
            "chart",
            "1d",
            9,
            chart(
                [NOON_EPOCH_SECONDS, NOON_EPOCH_SECONDS + SECONDS_PER_DAY],
                [1],
                events=revised_events,
            ),
        ),
        response(
            "AAA",
            "chart",
            "15m",
            2,
            chart(intraday_timestamps, [2, None, 3, None, 4.567], events=events),
        ),
        response(
            "AAA",
            "chart",
            "15m",
            8,
            chart([NOON_EPOCH_SECONDS + 3_601, NOON_EPOCH_SECONDS + 5_400], [4.5, 6]),
        ),
        response("BBB", "chart", "1d", 1, None, None),
        response("BBB", "chart", "1d", 2, "<html>Will be right back</html>", 503),
        response("BBB", "chart", "15m", 3, chart([NOON_EPOCH_SECONDS], [1])[:-9]),
        response(
            "BBB", "chart", "1d", 4, chart([NOON_EPOCH_SECONDS], [1]) + " trailing"
        ),
        response("BBB", "chart", "1d", 4, chart([NOON_EPOCH_SECONDS], [1]) + "}"),
        response("BBB", "chart", "1d", 5, "[]"),
        response("BBB", "chart", "1d", 6, not_found_body, 404),
        response("CCC", "chart", "1d", 1, '{"chart":{"error":null,"result":[]}}'),
        response("CCC", "chart", "1d", 2, "{}"),
        response("CCC", "chart", "1d", 3, chart([], [])),
    ]


def other_responses() -> list[dict]:
    lines = [
        "2024-01-02,1,2,1,2,2,0",
        "",
        "2024-01-03,null,2,0,1e3,2,0",
        "2024-02-30,1,1,1,1,1,1",
        "2024-01-04,0,3,1,2,2,5",
        "2024-01-04,2,3,1,-2.5,2,7.5",
        "2024-01-05,1,2",
        "2024-01-08,1,2,1,4,2,9,9",
        "2024-01-09, 1,2,1,4,2,9",
    ]
    contract = {
        "contractSymbol": "AAA1",
        "strike": 5,
        "volume": 3,
        "inTheMoney": True,
        "lastTradeDate": NOON_EPOCH_SECONDS,
        "more": {},
    }
    first_chain = {
        "expirationDate": NOON_EPOCH_SECONDS,
        "calls": [contract, contract, {}],
    }
    second_chain = {
        "expirationDate": NOON_EPOCH_SECONDS + SECONDS_PER_DAY,
        "puts": [contract],
    }
    return [
        response("AAA", "csv", None, 1, "\r\n".join([CSV_HEADER, *lines, ""])),
        response("AAA", "csv", None, 2, "\n".join([CSV_HEADER, *lines]), 500),
        response("^IX", "csv", None, 1, "\n".join([CSV_HEADER, *lines])),
        response("BBB", "csv", None, 1, CSV_HEADER),
        response("CCC", "csv", None, 1, f"{CSV_HEADER},More\n{lines[0]}"),
        response(
            "AAA",
            "options",
            None,
            1,
            option_chain(
                [
                    NOON_EPOCH_SECONDS + SECONDS_PER_DAY,
                    None,
                    NOON_EPOCH_SECONDS,
                    NOON_EPOCH_SECONDS + 5,
                ],
                first_chain,
            ),
        ),
        response(
            "AAA",
            "options",
            "2024-03-11",
            2,
            option_chain([NOON_EPOCH_SECONDS + SECONDS_PER_DAY], second_chain),
        ),
        response(
            "AAA",
            "options",
            "2024-3-11",
            3,
            option_chain(
                [NOON_EPOCH_SECONDS + SECONDS_PER_DAY],
                {"expirationDate": NOON_EPOCH_SECONDS + SECONDS_PER_DAY},
            ),
        ),
        response(
            "BBB", "options", None, 1, option_chain([NOON_EPOCH_SECONDS], first_chain)
        ),
        response("BBB", "options", None, 2, option_chain([])),
        response("CCC", "options", None, 1, '{"optionChain":'),
        response("AAA", "lookup", "Aaa Inc", 1, 'x("AAAB|ZZ01|", "AAA|ZZ02|more")'),
        response("AAA", "lookup", None, 2, None),
        response("B.B", "lookup", "Bee Ltd", 1, 'BEE LTD "BxB|ZZ03" "|ZZ04'),
        response("CCC", "lookup", None, 1, '"|ZZ05"'),
        response("^IX", "lookup", None, 1, '"^IX|ZZ06"'),
    ]


def page(symbol: str, kind: str, hour: float, html: str | None) -> dict:
    return dict(symbol=symbol, kind=kind, fetched_at=at_hour(hour), html=html)


def store_html(store) -> str:
    app_json = json.dumps(
        {"context": {"dispatcher": {"stores": {"QuoteSummaryStore": store}}}}
    )
    return f"<html><script>(function () {{\nroot.App.main = {app_json};\n}}());</script></html>"


def pages() -> list[dict]:
    def wrap_raw(value):
        return {"raw": value, "fmt": "{x}"}

    grades = [
        {"firm": "Undated"},
        {"epochGradeDate": 9, "firm": "Zed & Co", "toGrade": ""},
        {},
        {"epochGradeDate": 9, "firm": "Abe", "action": "up"},
        {"epochGradeDate": wrap_raw(1), "fromGrade": "Hold"},
    ]
    summary = {
        "summaryProfile": {
            "sector": "Tin",
            "website": "https://www.Aa.www.example:80/x",
            "city": 'Zürich "{}"',
        },
        "quoteType": {
            "shortName": "12",
            "quoteType": "EQUITY",
            "flag": False,
            "Sector": "other",
        },
        "defaultKeyStatistics": [1],
        "assetProfile": {
            "sector": {},
            "fullTimeEmployees": 12,
            "officers": [{"pay": wrap_raw(3), "age": {}}],
        },
        "summaryDetail": {
            "regularMarketOpen": wrap_raw(1.5e-7),
            "regularMarketPrice": 9,
            "marketCap": wrap_raw(2**53 + 1),
        },
        "esgScores": {
            "maxAge": 1,
            "ratingYear": 2024,
            "ratingMonth": 3,
            "a": wrap_raw(2),
            "b": {},
            "c": [],
            "d": True,
        },
        "calendarEvents": {
            "earnings": {
                "earningsDate": [wrap_raw(NOON_EPOCH_SECONDS), {}, NOON_EPOCH_SECONDS],
                "revenueLow": wrap_raw(5),
            }
        },
        "upgradeDowngradeHistory": {"history": grades},
    }
    balance_sheets = [
        {
            "maxAge": 1,
            "endDate": wrap_raw(NOON_EPOCH_SECONDS),
            "netPPE": wrap_raw(1),
            "onlyFirst": 4,
        },
        {"maxAge": 1, "endDate": "2023-12-31", "netPPE": "-", "tier1capital": {}},
        {"maxAge": 1, "endDate": "2024-03-10", "netPPE": wrap_raw(-2.5)},
    ]
    financials = {
        "balanceSheetHistoryQuarterly": {"balanceSheetStatements": balance_sheets},
        "cashflowStatementHistory": {"cashflowStatements": []},
        "earnings": {
            "financialsChart": {
                "yearly": [{"date": 2023, "revenue": wrap_raw(8)}],
                "quarterly": [{"date": "3Q"}],
            }
        },
    }
    holders_html = (
        "<html><table><tr><td> <b>1.5%</b> </td><td>Held &amp; kept&nbsp;</td></tr><tr><td>N/A</td></tr></table>"
        '<table class="x"><thead><tr><th>% Out</th><th><i>Holder</i></th><th>Date Reported</th><th>Shares</th></tr>'
        "</thead><tr><td>12.5%</td><td>&lt;Caf&#233;&gt;</td><td>Sep 9, 2024</td><td>1,200</td></tr>"
        "<tr><td></td><td>N/A</td><td>Feb 30, 2024</td><td>many</td></tr></table>"
        "<table><tr><td>third</td></tr></table></html>"
    )
    return [
        page("AAA", "summary", 1, store_html({"quoteType": {"shortName": "old"}})),
        page("AAA", "summary", 1, store_html(summary)),
        page("AAA", "summary", 3, store_html(summary)[:200]),
        page("BBB", "summary", 1, store_html(summary)),
        page(
            "BBB",
            "summary",
            2,
            store_html({"esgScores": {}, "price": {"currency": "EUR"}}),
        ),
        page("DDD", "summary", 1, None),
        page("DDD", "summary", 2, store_html(None)),
        page("AAA", "financials", 1, store_html(financials)),
        page("AAA", "holders", 1, holders_html),
        page("AAA", "holders", 2, holders_html[:150]),
        page("BBB", "holders", 1, holders_html),
        page(
            "BBB",
            "holders",
            2,
            "<html><table><tr><td>1</td><td>only</td></tr></table></html>",
        ),
        page(
            "AAA",
            "history",
            1,
            '"CrumbStore":{"crumb":"a/b"} "CrumbStore":{"crumb":"é_1"}',
        ),
        page("BBB", "history", 1, None),
    ]


def _random_prices(
    rng: np.random.Generator, price_columns: tuple[str, ...], corruption_rate: float
) -> dict:
    """Generate random prices and a volume, each set to null or zero with probability `corruption_rate`."""
    values = {name: round(rng.uniform(5, 15), 4) for name in price_columns} | {
        "volume": int(rng.integers(1, 99))
    }
    return {
        name: [None, 0][rng.integers(2)] if rng.random() < corruption_rate else value
        for name, value in values.items()
    }


def minute_bars(rng: np.random.Generator) -> list[dict]:
    """Generate bars around a DST transition and day and month boundaries, many revised or late-arriving."""
    timezones = {"AAA": "America/New_York", "B-USD": "UTC", "C.NZ": "Pacific/Auckland"}
    rows = []
    for _ in range(400):
        symbol = str(rng.choice(list(timezones), p=[0.2, 0.7, 0.1]))
        session_start = at_hour(rng.choice([-216.2, 6.8, 23.8, 527.8]))
        ts = session_start + datetime.timedelta(seconds=30 * int(rng.integers(50)))
        received_at = ts + datetime.timedelta(
            seconds=int(rng.choice([5, 5, 900, 3_600, 3_601, 9 * SECONDS_PER_DAY]))
        )
        prices = _random_prices(rng, ("open", "high", "low", "close"), 0.3)
        rows.append(
            dict(
                symbol=symbol,
                ts=ts,
                exchange_tz=timezones[symbol],
                received_at=received_at,
                **prices,
            )
        )
    return [
        *rows,
        dict(
            symbol="B-USD", ts=at_hour(99), exchange_tz="UTC", received_at=at_hour(99)
        ),
    ]


def daily_bars(rng: np.random.Generator) -> list[dict]:
    rows = [
        dict(
            symbol=str(rng.choice(["ZQST", "ZQC-USD", "^IX"], p=[0.6, 0.3, 0.1])),
            trade_date=day(rng.choice(["2019-03-20", "2024-02-29"]))
            - datetime.timedelta(int(rng.integers(70))),
            price_hint=[None, 0, 2][rng.integers(3)],
            fetched_at=at_hour(int(rng.integers(6))),
            **_random_prices(rng, ("open", "high", "low", "close", "adj_close"), 0.06),
        )
        for _ in range(300)
    ]
    complete_bar = dict(
        open=10,
        high=12,
        low=8,
        close=11,
        adj_close=5.5,
        volume=1,
        fetched_at=at_hour(0),
    )
    return [
        *rows,
        dict(symbol="NULLS", trade_date=day("2024-02-29"), fetched_at=at_hour(0)),
        dict(symbol="TWO", trade_date=day("2024-02-28"), **complete_bar),
        dict(symbol="TWO", trade_date=day("2024-02-29"), **complete_bar),
    ]


def corporate_actions() -> list[dict]:
    def make_action(symbol: str, ex_date: str, hour: int, **fields) -> dict:
        kind = "dividend" if "amount" in fields else "split"
        return dict(
            symbol=symbol,
            ex_date=day(ex_date),
            kind=kind,
            fetched_at=at_hour(hour),
            **fields,
        )

    return [
        make_action("TWO", "2024-02-28", 2, amount=None),
        make_action("TWO", "2024-02-28", 1, amount=9.0),
        make_action("TWO", "2024-02-28", 1, numerator=2.0, denominator=1.0),
        make_action("TWO", "2024-02-29", 1, numerator=2.0, denominator=0.0),
        make_action("TWO", "2024-03-02", 1, amount=0.25),
        make_action("NOBARS", "2024-01-01", 1, amount=0.0),
    ]


def download_requests() -> list[dict]:
    rows = [
        dict(tickers=" zqst,ZQST\t^ix\nNONE,, two", period="1MO"),
        dict(tickers="ZQC-USD zqst", period="ytd"),
        dict(tickers="zqc-usd", period="5y"),
        dict(
            tickers="TWO ^IX",
            period="bogus",
            start_date=day("2024-02-01"),
            end_date=day("2024-02-29"),
        ),
        dict(tickers="ZQST", start_date=day("2024-02-01"), end_date=day("2024-01-01")),
        dict(tickers="ZQST", period="7d"),
        dict(tickers="two nulls", period="max"),
        dict(tickers=None),
        dict(tickers=" , "),
    ]
    return [
        {**row, "requested_at": at_hour(-index // 2)} for index, row in enumerate(rows)
    ]


def images_and_landmarks(rng: np.random.Generator) -> tuple[list[dict], list[dict]]:
    """Generate noisy patches whose position encodes the label, plus duplicate, blank and malformed images."""

    def make_image(label: int) -> dict:
        pixels = np.zeros(784, dtype=int)
        pixels[8 * label : 8 * label + 12] = rng.integers(100, 256, 12)
        x = 20 * label + pixels[8 * label] / 50
        y = 20 * (label % 2) + rng.normal()
        return dict(pixels=pixels.tolist(), label=label, map_x=x, map_y=y)

    landmarks = [make_image(index % 3) for index in range(40)]
    landmarks.append({**landmarks[0], "map_x": 3.0})
    images = [make_image(index % 3) for index in range(90)]
    images += [images[0]] * 70 + landmarks[:2]
    images += [
        dict(pixels=[0] * 784, label=None),
        dict(pixels=[255] * 784, label=2, map_x=1.0),
        dict(pixels=None, label=7, map_x=1.0, map_y=1.0),
        dict(pixels=[1] * 783, label=1),
        dict(pixels=[1] * 783 + [None], label=None),
    ]
    return images, landmarks


def model_predictions(rng: np.random.Generator) -> list[dict]:
    predictions = [
        ("champion", int(rng.integers(175)), [None, 0, 0, 1][rng.integers(4)])
        for _ in range(250)
    ]
    predictions += [("Champion", 0, 0)] * 100 + [("wrong", 1, 5), ("unmatched", 999, 1)]
    return [
        dict(
            model_name=model_name,
            image_id=image_id,
            predicted=predicted,
            scored_at=at_hour(int(rng.integers(9))),
        )
        for model_name, image_id, predicted in predictions
    ]


def sampler_draws(rng: np.random.Generator) -> list[dict]:
    runs = [
        [rng.normal(size=length).cumsum().round(1).tolist() for length in (41, 37, 60)],
        [[0.1] * 7, [0.1] * 9],
        [[0.1] * 6, [0.3] * 6],
        [[0.5, None]],
        [[None]],
        [[0.2, 0.4, None, 0.3]],
        [[1.0, -1.0] * 8],
    ]
    return [
        dict(run_id=run_id, chain_no=chain_no, draw_no=3 * index, value=value)
        for run_id, chains in enumerate(runs)
        for chain_no, values in enumerate(chains)
        for index, value in enumerate(values)
    ]


def make_scripts_and_prompts(
    rng: np.random.Generator,
) -> tuple[list[str | None], list[str | None]]:
    words = ["lo", "Lo", "thé", "the\u0301", "\U0001d504ll", "\uff5e", "a-b", "it's,"]
    words += ["so.\n\n", "ANA:\n", "  ", "x\r\n"]
    play = " ".join(rng.choice(words, 2_500))
    scripts = [
        play,
        play[:100],
        play[:100],
        play[:99],
        None,
        "",
        "A:\nb, c.\n\nD",
        "?!  \n\n\n;\t\u00a0& $",
    ]
    prompts = [
        None,
        "",
        "ANA:",
        "a-b.\n\nC",
        "\n\n\nlo  the Ana ",
        ": x",
        "q" * 90,
        "lo \U0001d504l",
        "ANA:",
    ]
    return scripts, [*prompts, play[:700]]


def tables() -> dict[str, list[dict]]:
    """Build all input tables, duplicating every third row in tables that allow redelivery."""
    rng = np.random.default_rng(0)
    images, landmarks = images_and_landmarks(rng)
    scripts, prompts = make_scripts_and_prompts(rng)
    redeliverable = {
        "api_responses": with_sequential_ids(
            "response_id", chart_responses() + other_responses()
        ),
        "quote_pages": with_sequential_ids("page_id", pages()),
        "minute_bars": with_sequential_ids("bar_id", minute_bars(rng)),
        "daily_bars": with_sequential_ids("bar_id", daily_bars(rng)),
        "corporate_actions": with_sequential_ids("action_id", corporate_actions()),
        "model_predictions": with_sequential_ids(
            "prediction_id", model_predictions(rng)
        ),
        "sampler_draws": sampler_draws(rng),
    }
    return {
        **{name: rows + rows[::3] for name, rows in redeliverable.items()},
        "download_requests": with_sequential_ids("request_id", download_requests()),
        "digit_images": with_sequential_ids("image_id", images),
        "map_landmarks": with_sequential_ids("landmark_id", landmarks),
        "play_scripts": with_sequential_ids(
            "script_id", [{"text": text} for text in scripts]
        ),
        "prompts": with_sequential_ids(
            "prompt_id", [{"text": text} for text in prompts]
        ),
    }
