"""Download request processing: symbol lists, date ranges and multi-symbol price panels."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.functions.clock import INTRADAY_MINUTES, to_local_ntz, window_start
from skerry.operators.bars import (
    DAILY_KEY,
    DAILY_VALUES,
    OHLC,
    adjusted_daily_bars,
    bar_aggregates,
    clean_daily_bars,
    filter_complete_bars,
    latest_actions,
    latest_minute_bars,
    with_actions,
)
from skerry.operators.ordering import with_position
from skerry.operators.panels import (
    aligned_bars,
    aligned_windows,
    realign,
    requested_months,
    resolve_requests,
    parse_symbol_list,
    pivot_panel,
)
from skerry.runtime import run_concurrently, materialize, create_small_df, spread
from skerry.sources.outputs import Outputs
from skerry.sources.tables import SCHEMAS, read_table


class _Requests:
    """The stored requests, or one ad hoc request for `symbols`, resolved to symbol lists and date ranges."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        symbols: str | None,
        period: str | None,
        start: str | None,
        end: str | None,
    ):
        self._read = partial(read_table, spark, source)
        self._only = None
        if symbols is None:
            self.resolved = resolve_requests(spread(self._read("download_requests")))
        else:
            dates = [
                datetime.date.fromisoformat(text) if text else None
                for text in (start, end)
            ]
            request_rows = [
                (0, symbols, period, *dates, datetime.datetime.now(datetime.UTC))
            ]
            self.resolved = resolve_requests(
                create_small_df(spark, request_rows, SCHEMAS["download_requests"])
            )
            self._only = self.resolved.first()

    def needed(self, table: str, time_col: str) -> DataFrame:
        """Read an input table, filtering the scan by symbol and date range for an ad hoc request."""
        df = self._read(table)
        if self._only is None:
            return df
        lower_bound = self._only.first_day
        upper_bound = self._only.last_day
        if lower_bound is not None and dict(df.dtypes)[time_col] == "timestamp":
            lower_bound = datetime.datetime.combine(
                lower_bound, datetime.time.min, datetime.UTC
            )
            upper_bound = datetime.datetime.combine(
                upper_bound, datetime.time.max, datetime.UTC
            )
        return df.filter(
            F.col("symbol").isin(self._only.symbols)
            & F.col(time_col).between(lower_bound, upper_bound)
        )

    def daily_bars(
        self,
        adjustment: str | None = None,
        rounding: bool = True,
        actions: bool = False,
    ) -> DataFrame:
        """Return daily bars for the requests, optionally price-adjusted and joined with corporate actions."""
        raw_bars = self.needed("daily_bars", "trade_date")
        bars = (
            clean_daily_bars(raw_bars)
            if adjustment is None
            else adjusted_daily_bars(raw_bars, adjustment, rounding)
        )
        if not actions:
            return bars
        return with_actions(
            bars, latest_actions(self.needed("corporate_actions", "ex_date")), DAILY_KEY
        )


def _publish_panels(
    outputs: Outputs, requests: DataFrame, panels: DataFrame
) -> DataFrame:
    """Write the panels, and report invalid requests and requested symbols that have no data."""
    reason = F.when(F.col("first_day").isNull(), "invalid_period").when(
        F.size("symbols") == 0, "no_symbol"
    )

    def publish_results() -> DataFrame:
        published = outputs.publish("panels", panels)
        served = (
            published.filter(F.col("close").isNotNull())
            .select("request_id", "symbol")
            .distinct()
        )
        requested = requests.filter(reason.isNull()).select(
            "request_id", F.explode("symbols").alias("symbol")
        )
        outputs.publish(
            "symbols_without_data",
            requested.join(served, ["request_id", "symbol"], "left_anti"),
        )
        return published

    invalid = requests.select("request_id", reason.alias("reason")).dropna()
    return run_concurrently(
        outputs.spark,
        [publish_results, lambda: outputs.publish("invalid_requests", invalid)],
    )[0]


def download_panel(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    symbols: str | None = None,
    period: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Build a panel per download request, aligning its symbols on the union of their trading days.

    Serves the stored requests or, given a raw `symbols` string, one ad hoc request for a
    `period` or from `start` to `end` (exclusive). Writes `panels` (each file sorted by request),
    `invalid_requests` and `symbols_without_data`.
    """
    requests = _Requests(spark, source, symbols, period, start, end)
    panels = aligned_bars(requested_months(requests.resolved, requests.daily_bars()))
    return _publish_panels(Outputs(spark, output), requests.resolved, panels)


def intraday_bars(minute_bars: DataFrame, interval: str) -> DataFrame:
    """Return complete bars resampled to an interval such as '15m', aligned to UTC midnight, with `local_start`."""
    if interval.lower() not in INTRADAY_MINUTES:
        raise ValueError(
            f"interval must be one of {list(INTRADAY_MINUTES)}, not {interval!r}"
        )
    bar_start = window_start("ts", INTRADAY_MINUTES[interval.lower()])
    latest_df = latest_minute_bars(minute_bars, "exchange_tz").withColumn(
        "bar_start", bar_start
    )
    local_start = to_local_ntz("bar_start", F.min_by("exchange_tz", "ts")).alias(
        "local_start"
    )
    return filter_complete_bars(
        latest_df.groupBy("symbol", "bar_start").agg(
            local_start, *bar_aggregates("ts")
        ),
        OHLC,
    )


def intraday_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    symbols: str | None = None,
    period: str | None = None,
    start: str | None = None,
    end: str | None = None,
    interval: str = "15m",
) -> DataFrame:
    """Serve requests as `download_panel` does, with bars of an `interval` from 1m to 90m or 1h.

    The bars are resampled from one-minute bars and are unadjusted. Each window is assigned to its UTC
    date. Writes `panels`, `invalid_requests` and `symbols_without_data`.
    """
    requests = _Requests(spark, source, symbols, period, start, end)
    bars = intraday_bars(requests.needed("minute_bars", "ts"), interval)
    panels = aligned_windows(
        requests.resolved, bars, INTRADAY_MINUTES[interval.lower()]
    )
    return _publish_panels(Outputs(spark, output), requests.resolved, panels)


def requested_histories(
    spark: SparkSession,
    source: str,
    *,
    symbols: str | None = None,
    period: str | None = None,
    start: str | None = None,
    end: str | None = None,
    adjustment: str = "auto",
    rounding: bool = True,
    actions: bool = True,
) -> DataFrame:
    """Serve requests as `download_panel` does, but with adjusted prices, dividends and splits.

    This makes returns comparable across symbols. `adjustment` is 'auto', 'back' or 'none'.
    With `actions`, dates that have a corporate action but no bar are also included.
    """
    requests = _Requests(spark, source, symbols, period, start, end)
    return aligned_bars(
        requested_months(
            requests.resolved, requests.daily_bars(adjustment, rounding, actions)
        )
    )


def request_symbols(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate all requested symbols into one fetch list, with request counts and first-seen order."""
    symbol_requests = read_table(spark, source, "download_requests").select(
        "request_id",
        "requested_at",
        F.posexplode(parse_symbol_list("tickers")).alias("place", "symbol"),
    )
    request_stats = symbol_requests.groupBy("symbol").agg(
        F.count("*").alias("requests"),
        F.min(F.struct("requested_at", "request_id", "place")).alias("first"),
    )
    stored_symbols = read_table(spark, source, "daily_bars").select(
        "symbol", F.lit(True).alias("stored")
    )
    return (
        with_position(request_stats, ["first"], name="first_seen")
        .join(stored_symbols.distinct(), "symbol", "left")
        .select(
            "symbol",
            "requests",
            F.col("first.requested_at").alias("first_requested_at"),
            "first_seen",
            F.col("stored").isNotNull().alias("has_bars"),
        )
    )


def panel_wide(
    spark: SparkSession,
    source: str,
    *,
    symbols: Sequence[str] = ("ZQC-USD", "ZQET", "ZQST"),
    group_by: str = "field",
    period: str | None = None,
    start: str | None = None,
    end: str | None = None,
    adjustment: str | None = None,
    actions: bool = False,
) -> DataFrame:
    """Pivot the given symbols' daily bars to one row per date, with columns grouped by field or symbol.

    As in a request, the date range is a `period`, `start` to `end` (exclusive), or all dates up to today.
    Prices are as stored unless `adjustment` is 'auto', 'back' or 'none'. `actions` adds dividends
    and splits.
    """
    bars = _Requests(spark, source, " ".join(symbols), period, start, end).daily_bars(
        adjustment, actions=actions
    )
    return pivot_panel(bars, [symbol.upper() for symbol in symbols], group_by)


def panel_realigned(spark: SparkSession, source: str) -> DataFrame:
    """Reindex every symbol's daily bars to the trading calendar of the symbol with the longest history."""
    daily_bars = read_table(spark, source, "daily_bars")
    bars = materialize(clean_daily_bars(daily_bars))
    return realign(bars, daily_bars.select("symbol").distinct()).select(
        *DAILY_KEY, *DAILY_VALUES
    )
