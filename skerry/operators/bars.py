"""Price bar deduplication, resampling, adjustment, rounding and corporate actions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.functions.arithmetic import round_half_even
from skerry.operators.versions import latest_per_key

OHLC = ("open", "high", "low", "close")
OHLCV = (*OHLC, "volume")
PRICES = (*OHLC, "adj_close")
DAILY_VALUES = (*PRICES, "volume")
ADJUSTMENTS = ("auto", "back", "none")

DAILY_KEY = ("symbol", "trade_date")
DAILY_VERSION = ("fetched_at", "bar_id")
MINUTE_KEY = ("symbol", "ts")
MINUTE_VERSION = ("received_at", "bar_id")


def latest_minute_bars(minute_bars: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the most recently received version of each minute bar, including any `extra_cols`."""
    projected = minute_bars.select(*MINUTE_KEY, *OHLCV, *extra_cols, *MINUTE_VERSION)
    return latest_per_key(projected, MINUTE_KEY, MINUTE_VERSION).drop(*MINUTE_VERSION)


def latest_daily_bars(daily_bars: DataFrame) -> DataFrame:
    """Return the most recently fetched version of each daily bar, bounding each symbol to one row per date."""
    return latest_per_key(daily_bars, DAILY_KEY, DAILY_VERSION).drop(*DAILY_VERSION)


def filter_complete_bars(
    bars: DataFrame, price_cols: Sequence[str] = PRICES
) -> DataFrame:
    """Drop bars with any missing price and fill missing volume with 0."""
    return bars.dropna(subset=list(price_cols)).fillna(0, subset=["volume"])


def clean_daily_bars(daily_bars: DataFrame) -> DataFrame:
    """Keep the latest daily bars, dropping incomplete ones without falling back to an older version."""
    return filter_complete_bars(latest_daily_bars(daily_bars.drop("price_hint")))


def first_non_null(name: str, order_by: Column | str) -> Column:
    """Return an aggregate for a column's first non-null value, ordered by `order_by`."""
    return F.min_by(name, F.when(F.col(name).isNotNull(), _to_column(order_by))).alias(
        name
    )


def last_non_null(name: str, order_by: Column | str) -> Column:
    """Return an aggregate for a column's last non-null value, ordered by `order_by`."""
    return F.max_by(name, F.when(F.col(name).isNotNull(), _to_column(order_by))).alias(
        name
    )


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def bar_aggregates(order_by: Column | str) -> list[Column]:
    """Return the OHLCV aggregates for resampling bars to a longer interval, ignoring nulls."""
    return [
        first_non_null("open", order_by),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_non_null("close", order_by),
        F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"),
    ]


def adjust_prices(bars: DataFrame, adjustment: str) -> DataFrame:
    """Adjust complete bars for dividends, dropping bars whose adjustment ratio is undefined.

    'auto' scales all four prices so that close becomes adj_close. 'back' scales open, high and
    low but leaves close as traded. 'none' changes nothing.
    """
    close = F.col("close")
    adj_close = F.col("adj_close")
    if adjustment == "auto":
        scaled = {
            name: F.col(name) / (close / adj_close) for name in ("open", "high", "low")
        }
        return bars.filter((close != 0) & (adj_close != 0)).withColumns(
            {**scaled, "close": adj_close}
        )
    if adjustment == "back":
        scaled = {
            name: F.col(name) * (adj_close / close) for name in ("open", "high", "low")
        }
        return bars.filter(close != 0).withColumns(scaled)
    if adjustment == "none":
        return bars
    raise ValueError(f"adjustment must be one of {ADJUSTMENTS}, not {adjustment!r}")


def round_prices(bars: DataFrame) -> DataFrame:
    """Round the prices to each bar's `price_hint` decimal places."""
    price_cols = [name for name in PRICES if name in bars.columns]
    return bars.withColumns(
        {name: round_half_even(F.col(name), F.col("price_hint")) for name in price_cols}
    )


def adjusted_daily_bars(
    daily_bars: DataFrame, adjustment: str, rounding: bool = True
) -> DataFrame:
    """Return deduplicated, complete daily bars, adjusted and optionally rounded, without `adj_close`."""
    bars = adjust_prices(
        filter_complete_bars(latest_daily_bars(daily_bars)), adjustment
    )
    return (round_prices(bars) if rounding else bars).select(*DAILY_KEY, *OHLCV)


def latest_actions(corporate_actions: DataFrame) -> DataFrame:
    """Pivot the latest actions to one row per symbol and `trade_date`, with nullable `dividend` and `split`."""
    latest = latest_per_key(
        corporate_actions, ["symbol", "ex_date", "kind"], ["fetched_at", "action_id"]
    )
    kind = F.col("kind")
    return latest.groupBy("symbol", F.col("ex_date").alias("trade_date")).agg(
        F.max(F.when(kind == "dividend", F.col("amount"))).alias("dividend"),
        F.max(F.when(kind == "split", F.try_divide("numerator", "denominator"))).alias(
            "split"
        ),
    )


def with_actions(
    bars: DataFrame, actions: DataFrame, join_keys: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join bars to corporate actions. Missing actions default to 0; unmatched actions have null prices."""
    return bars.join(actions, list(join_keys), how).fillna(
        0.0, subset=["dividend", "split"]
    )
