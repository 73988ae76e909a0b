"""Update bars, features and quotes from streams containing duplicates, revisions and late data.

A watermark would make results depend on micro-batch boundaries. Instead, lateness is determined by
each row's own event and arrival times, and bar versions are stored in a `MergeOnReadTable`. Only
the results affected by a batch's bars are recomputed and written.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.functions.clock import (
    MICROS_PER_MINUTE,
    MINUTES_PER_DAY,
    to_utc_ntz,
    window_start,
)
from skerry.operators.bars import (
    DAILY_VALUES,
    MINUTE_KEY,
    MINUTE_VERSION,
    OHLCV,
    bar_aggregates,
)
from skerry.operators.changes import FEATURES, closing_values, long_series_features
from skerry.operators.joins import Lookup
from skerry.operators.upsert import TableExtent, MergeOnReadTable, unseen
from skerry.runtime import run_concurrently, materialize, spread
from skerry.sources.charts import chart_bars, parse_charts, rejected
from skerry.sources.outputs import Outputs
from skerry.sources.responses import RESPONSE_VERSION, filter_responses
from skerry.sources.tables import SCHEMAS
from skerry.streaming.feeds import Feed, open_feed

LATE_AFTER_MINUTES = 60

BAR_FIELDS = "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT"
HALF_HOUR_SCHEMA = f"symbol STRING, bar_start TIMESTAMP, {BAR_FIELDS}, bars BIGINT"
LAST_VALUE_SCHEMA = f"symbol STRING, ts TIMESTAMP, {BAR_FIELDS}"
FEATURE_SCHEMA = ", ".join(
    ["symbol STRING", "ts TIMESTAMP", *(f"{name} DOUBLE" for name in FEATURES)]
)
RESPONSE_FIELDS = (
    "response_id BIGINT, symbol STRING, bar_size STRING, fetched_at TIMESTAMP"
)
QUOTE_SCHEMA = (
    f"{RESPONSE_FIELDS}, position INT, ts TIMESTAMP, {BAR_FIELDS}, adj_close DOUBLE"
)


def half_hour_bars_table(outputs: Outputs) -> MergeOnReadTable:
    """Return the table maintained by `stream_bars_30m`."""
    return MergeOnReadTable(
        outputs.table("bars_30m"),
        HALF_HOUR_SCHEMA,
        ["symbol", "bar_start"],
        time=to_utc_ntz("bar_start"),
    )


def minute_features_table(outputs: Outputs) -> MergeOnReadTable:
    """Return the table maintained by `stream_minute_features`, including rows with undefined changes."""
    return MergeOnReadTable(
        outputs.table("features"), FEATURE_SCHEMA, MINUTE_KEY, time=to_utc_ntz("ts")
    )


def quotes_table(outputs: Outputs) -> MergeOnReadTable:
    """Return the table maintained by `stream_chart_ingest`."""
    keys = ["symbol", "bar_size", "ts"]
    version_columns = [*RESPONSE_VERSION, "position"]
    return MergeOnReadTable(
        outputs.table("quotes"), QUOTE_SCHEMA, keys, version_columns, to_utc_ntz("ts")
    )


def _is_late() -> Column:
    return (
        F.unix_micros("received_at") - F.unix_micros("ts")
        > LATE_AFTER_MINUTES * MICROS_PER_MINUTE
    )


class _MinuteBarIngestor:
    """Ingestion for both minute-bar streams: quarantine each late row once and upsert the rest."""

    def __init__(self, outputs: Outputs):
        table = outputs.table("minutes")
        self.minutes = MergeOnReadTable(
            table, SCHEMAS["minute_bars"], MINUTE_KEY, MINUTE_VERSION, to_utc_ntz("ts")
        )
        self.late_rows = outputs.table("quarantine")

    def take(self, batch_df: DataFrame, label: str) -> tuple[DataFrame, TableExtent]:
        """Ingest a micro-batch and return its on-time rows and their extent."""
        on_time_df = batch_df.filter(~_is_late())

        def upsert_on_time() -> TableExtent:
            extent = self.minutes.extent_of(on_time_df)
            self.minutes.merge(on_time_df, label, extent)
            return extent

        def quarantine_late() -> None:
            self.late_rows.append_once(
                unseen(
                    batch_df.filter(_is_late()), self.late_rows, "bar_id"
                ).distinct(),
                label,
            )

        return (
            on_time_df,
            run_concurrently(self.late_rows.spark, [upsert_on_time, quarantine_late])[
                0
            ],
        )


def _open_minute_feed(
    outputs: Outputs, source: str, batches: int, landing: str | None
) -> Feed:
    return open_feed(outputs, source, "minute_bars", "received_at", batches, landing)


def stream_bars_30m(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    landing: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Incrementally update the `bars_30m` table from a stream of one-minute bars.

    A revision replaces the previous version of its minute bar. Rows received more than an hour
    after their event time are written to `quarantine` and do not affect the result.
    """
    outputs = Outputs(spark, output)
    ingestor = _MinuteBarIngestor(outputs)
    bars = half_hour_bars_table(outputs)
    bar_start = window_start("ts", 30).alias("bar_start")
    aggregates = [*bar_aggregates("ts"), F.count("*").alias("bars")]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        on_time_df, extent = ingestor.take(batch_df, label)
        if extent.rows:
            candidates_df = ingestor.minutes.versions(extent.first, extent.last).select(
                "*", bar_start
            )
            affected_df = candidates_df.join(
                on_time_df.select("symbol", bar_start).distinct(),
                bars.keys,
                "left_semi",
            )
            bars.merge(
                ingestor.minutes.current(affected_df)
                .groupBy(bars.keys)
                .agg(*aggregates),
                label,
                extent,
            )

    _open_minute_feed(outputs, source, batches, landing).catch_up(process_batch)
    return bars.read()


def stream_minute_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    landing: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Incrementally update the five percentage changes in `features` from a stream of minute bars.

    `last_values` stores one row per symbol and day with bars, so older bars are never reread.
    An out-of-order bar affects later rows, so a symbol's features are recomputed from its earliest
    bar in the batch onward; on a live feed, that covers only the batch's own rows. Late rows are
    written to `quarantine`.
    """
    outputs = Outputs(spark, output)
    ingestor = _MinuteBarIngestor(outputs)
    features = minute_features_table(outputs)
    last_values = MergeOnReadTable(
        outputs.table("last_values"), LAST_VALUE_SCHEMA, MINUTE_KEY
    )
    is_recent = F.col("ts") >= window_start("since", MINUTES_PER_DAY)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        on_time_df, extent = ingestor.take(batch_df, label)
        if not extent.rows:
            return
        affected_symbols = Lookup(
            on_time_df.groupBy("symbol").agg(F.min("ts").alias("since")), ["symbol"]
        )
        day_start = datetime.datetime.combine(extent.first, datetime.time.min)
        recent_df = affected_symbols.attach(
            ingestor.minutes.versions(day_start), reread=True
        ).filter(is_recent)
        recent_df = materialize(
            ingestor.minutes.current(recent_df).select(*MINUTE_KEY, *OHLCV)
        )
        history_df = last_values.current(
            affected_symbols.attach(last_values.versions(), reread=True).filter(
                ~is_recent
            )
        )
        seed_df = closing_values(
            history_df,
            window_start("since", MINUTES_PER_DAY) - datetime.timedelta(minutes=1),
        )
        changes_df = affected_symbols.attach(
            long_series_features(seed_df.unionByName(recent_df))
        ).filter("ts >= since")
        daily_df = closing_values(recent_df, window_start("ts", MINUTES_PER_DAY))
        run_concurrently(
            spark,
            [
                lambda: features.merge(changes_df, label, extent),
                lambda: last_values.merge(daily_df, label),
            ],
        )

    _open_minute_feed(outputs, source, batches, landing).catch_up(process_batch)
    # Rows with undefined changes are stored as tombstones, so a revision can retract an earlier row.
    return features.read().dropna()


def stream_chart_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    landing: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Upsert bars from incoming chart responses into the `quotes` table.

    For each bar, the latest response takes precedence regardless of arrival order. Invalid
    responses are deduplicated and written to `quarantine`.
    """
    outputs = Outputs(spark, output)
    quotes = quotes_table(outputs)
    quarantine = outputs.table("quarantine")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        charts = materialize(
            parse_charts(spread(filter_responses(batch_df, "chart", "1d", "15m")))
        )
        run_concurrently(
            spark,
            [
                lambda: quotes.merge(chart_bars(charts), label),
                lambda: quarantine.append_once(
                    unseen(rejected(charts), quarantine, "response_id").distinct(),
                    label,
                ),
            ],
        )

    open_feed(
        outputs, source, "api_responses", "fetched_at", batches, landing
    ).catch_up(process_batch)
    return quotes.read().select(*quotes.keys, *DAILY_VALUES, "response_id")
