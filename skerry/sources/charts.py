"""Parsing of chart responses, which contain parallel quote arrays and maps of dividends and splits."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.operators.bars import OHLCV, PRICES
from skerry.sources.responses import parse_response_body

CHART_FIELDS = """
    chart: STRUCT<
        error: STRING,
        result: ARRAY<STRUCT<
            meta: STRUCT<exchangeTimezoneName: STRING, priceHint: INT>,
            timestamp: ARRAY<BIGINT>,
            indicators: STRUCT<
                quote: ARRAY<STRUCT<
                    open: ARRAY<DOUBLE>, high: ARRAY<DOUBLE>, low: ARRAY<DOUBLE>,
                    close: ARRAY<DOUBLE>, volume: ARRAY<DOUBLE>>>,
                adjclose: ARRAY<STRUCT<adjclose: ARRAY<DOUBLE>>>>,
            events: STRUCT<
                dividends: MAP<STRING, STRUCT<date: BIGINT, amount: DOUBLE>>,
                splits: MAP<STRING, STRUCT<date: BIGINT, numerator: DOUBLE, denominator: DOUBLE>>>>>>
"""

# Response-level columns propagated to every bar and event.
METADATA_COLUMNS = (
    "response_id",
    "symbol",
    "bar_size",
    "fetched_at",
    "zone",
    "price_hint",
)


def parse_charts(responses: DataFrame) -> DataFrame:
    """Parse each chart response into one row with its quote arrays, events and `failure` reason.

    `failure` is null if the quotes are usable. Otherwise it is 'no_body', 'outage', 'malformed',
    'error' (with the service's `message`) or 'no_data' (arrays are missing or differ in length).
    """
    error = F.col("document.chart.error")
    result = F.get("document.chart.result", 0)
    quote = F.get(result["indicators"]["quote"], 0)
    quote_arrays = {name: quote[name] for name in OHLCV}
    quote_arrays["adj_close"] = F.coalesce(
        F.get(result["indicators"]["adjclose"], 0)["adjclose"], quote_arrays["close"]
    )
    num_timestamps = F.array_size(result["timestamp"])
    lengths_match = reduce(
        and_,
        (F.array_size(values) == num_timestamps for values in quote_arrays.values()),
    )
    failure = F.coalesce(
        "unreadable",
        F.when(error.isNotNull(), "error").when(
            ~F.coalesce(lengths_match, F.lit(False)), "no_data"
        ),
    )
    return parse_response_body(responses, CHART_FIELDS).select(
        "response_id",
        "symbol",
        F.col("param").alias("bar_size"),
        "fetched_at",
        result["meta"]["exchangeTimezoneName"].alias("zone"),
        result["meta"]["priceHint"].alias("price_hint"),
        failure.alias("failure"),
        F.get_json_object(error, "$.description").alias("message"),
        "mentions_outage",
        result["timestamp"].alias("timestamp"),
        *[values.alias(name) for name, values in quote_arrays.items()],
        F.map_values(result["events"]["dividends"]).alias("dividends"),
        F.map_values(result["events"]["splits"]).alias("splits"),
    )


def filter_usable_charts(charts: DataFrame) -> DataFrame:
    """Return the parsed charts that have no `failure`."""
    return charts.filter(F.col("failure").isNull())


def rejected(charts: DataFrame) -> DataFrame:
    """Return the failed charts with their rejection `reason`, for a quarantine table."""
    return charts.filter(F.col("failure").isNotNull()).select(
        "response_id",
        "symbol",
        "bar_size",
        "fetched_at",
        F.col("failure").alias("reason"),
        "message",
    )


def _select_bar_columns(exploded: DataFrame) -> DataFrame:
    return exploded.select(
        *METADATA_COLUMNS,
        "position",
        F.timestamp_seconds("bar.timestamp").alias("ts"),
        *[f"bar.{name}" for name in PRICES],
        F.col("bar.volume").try_cast("long").alias("volume"),
    )


def chart_bars(charts: DataFrame) -> DataFrame:
    """Explode usable charts into one row per array `position`, unsorted and keeping duplicates and nulls."""
    bars = F.arrays_zip("timestamp", *PRICES, "volume")
    return _select_bar_columns(
        filter_usable_charts(charts).select(
            *METADATA_COLUMNS, F.posexplode(bars).alias("position", "bar")
        )
    )


def deduplicated_chart_bars(charts: DataFrame) -> DataFrame:
    """Like `chart_bars`, but deduplicate each chart before exploding, keeping the last bar per timestamp."""
    positions = F.transform("timestamp", lambda _, position: position).alias("position")
    sorted_bars = F.sort_array(F.arrays_zip("timestamp", positions, *PRICES, "volume"))
    deduped = F.filter(
        "by_time",
        lambda bar, i: ~F.get("by_time", i + 1)["timestamp"].eqNullSafe(
            bar["timestamp"]
        ),
    )
    exploded = (
        filter_usable_charts(charts)
        .withColumn("by_time", sorted_bars)
        .select(*METADATA_COLUMNS, F.explode(deduped).alias("bar"))
    )
    return _select_bar_columns(exploded.withColumn("position", F.col("bar.position")))


def chart_events(charts: DataFrame) -> DataFrame:
    """Return one row per dividend or split, with its `kind`, `ts` and `value` (0 if undefined)."""

    def build_events(kind: str, value_fn) -> Column:
        def to_event_struct(event: Column, position: Column) -> Column:
            return F.struct(
                F.lit(kind).alias("kind"),
                position.alias("position"),
                F.timestamp_seconds(event["date"]).alias("ts"),
                F.coalesce(value_fn(event), F.lit(0.0)).alias("value"),
            )

        return F.transform(F.coalesce(f"{kind}s", F.array()), to_event_struct)

    dividends = build_events("dividend", lambda event: event["amount"])
    splits = build_events(
        "split", lambda event: F.try_divide(event["numerator"], event["denominator"])
    )
    events = charts.select(*METADATA_COLUMNS, F.inline(F.concat(dividends, splits)))
    return events.filter(F.col("ts").isNotNull())
