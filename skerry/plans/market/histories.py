"""Price histories and failure reports from raw chart and CSV responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skerry.functions.clock import local_date, to_local_ntz
from skerry.operators.bars import (
    DAILY_VALUES,
    OHLCV,
    adjust_prices,
    filter_complete_bars,
    round_prices,
)
from skerry.operators.history import latest_history, resample_responses
from skerry.runtime import materialize, spread
from skerry.sources.charts import (
    chart_bars,
    chart_events,
    deduplicated_chart_bars,
    parse_charts,
    rejected,
    filter_usable_charts,
)
from skerry.sources.csv_bodies import csv_lines, rejection_reason
from skerry.sources.outputs import Outputs
from skerry.sources.responses import (
    RESPONSE_VERSION,
    deduplicate_responses,
    filter_responses,
)
from skerry.sources.tables import read_table


def _read_chart_responses(
    spark: SparkSession, source: str, *bar_sizes: str
) -> DataFrame:
    return filter_responses(
        read_table(spark, source, "api_responses"), "chart", *bar_sizes
    )


def _publish_history(
    outputs: Outputs, name: str, charts: DataFrame, bars: DataFrame, local_time: Column
) -> DataFrame:
    history = latest_history(bars, chart_events(filter_usable_charts(charts)))
    history = history.select("symbol", "ts", local_time, *OHLCV, "dividend", "split")
    tables = {
        name: history.orderBy("symbol", "ts"),
        "quarantine": deduplicate_responses(rejected(charts)),
    }
    return outputs.publish_all(tables)[name]


def price_history_daily(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    adjustment: str = "auto",
    rounding: bool = True,
) -> DataFrame:
    """Build one price history per symbol from daily chart responses, with dividends and splits.

    Responses overlap and revise earlier data, so all values for a timestamp come from the latest response
    that contains it. `adjustment` is 'auto', 'back' or 'none'. Writes `daily_history`, sorted by
    symbol, and the rejected responses to `quarantine`.
    """
    charts = materialize(
        parse_charts(spread(_read_chart_responses(spark, source, "1d")))
    )
    bars = adjust_prices(
        filter_complete_bars(deduplicated_chart_bars(charts)), adjustment
    )
    return _publish_history(
        Outputs(spark, output),
        "daily_history",
        charts,
        round_prices(bars) if rounding else bars,
        local_date("ts", "zone").alias("trade_date"),
    )


def price_history_30m(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build 30-minute price histories in exchange local time from 15-minute chart responses.

    Each response is resampled separately, so a bar never mixes data from two downloads. Writes
    `intraday_history`, sorted by symbol, and the rejected responses to `quarantine`.
    """
    charts = materialize(
        parse_charts(deduplicate_responses(_read_chart_responses(spark, source, "15m")))
    )
    return _publish_history(
        Outputs(spark, output),
        "intraday_history",
        charts,
        round_prices(resample_responses(chart_bars(charts), 30)),
        to_local_ntz("ts", "zone").alias("local_ts"),
    )


def chart_quotes(spark: SparkSession, source: str) -> DataFrame:
    """Explode every usable chart response into one row per bar, without cleaning or adjustment."""
    return chart_bars(
        parse_charts(deduplicate_responses(_read_chart_responses(spark, source)))
    ).select(
        "response_id",
        "position",
        "symbol",
        "bar_size",
        "ts",
        to_local_ntz("ts", "zone").alias("local_ts"),
        *DAILY_VALUES,
    )


def dividends_and_splits(responses: DataFrame) -> DataFrame:
    """Extract non-zero dividends and splits from chart responses, one row per symbol and timestamp.

    Events are included even if the response's quote arrays are malformed.
    """
    parsed = parse_charts(spread(filter_responses(responses, "chart")))
    charts = parsed.filter("failure IS NULL OR failure = 'no_data'")
    version = F.struct(*RESPONSE_VERSION, "position")
    aggs = [
        F.max_by("value", F.when(F.col("kind") == kind, version)).alias(kind)
        for kind in ("dividend", "split")
    ]
    return (
        chart_events(charts)
        .groupBy("symbol", "ts")
        .agg(F.max_by("zone", version).alias("zone"), *aggs)
        .fillna(0.0, subset=["dividend", "split"])
        .filter((F.col("dividend") != 0) | (F.col("split") != 0))
        .select(
            "symbol",
            "ts",
            local_date("ts", "zone").alias("ex_date"),
            "dividend",
            "split",
        )
    )


def chart_actions(spark: SparkSession, source: str) -> DataFrame:
    """List each symbol's non-zero dividends and splits, using the latest response for each event."""
    return dividends_and_splits(read_table(spark, source, "api_responses"))


def download_failures(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count chart download failures per symbol and reason, and flag those still failing in the latest response.

    Writes `failures`, and the number of symbols that still fail to `summary`.
    """
    reason = F.when(F.col("mentions_outage"), "outage").otherwise(F.col("failure"))
    version = F.struct(*RESPONSE_VERSION)
    charts = parse_charts(spread(_read_chart_responses(spark, source)))
    outcomes = (
        deduplicate_responses(
            charts.select(
                "symbol", *RESPONSE_VERSION, reason.alias("reason"), "message"
            )
        )
        .groupBy("symbol", "reason")
        .agg(
            F.count("*").alias("failures"),
            F.max(version).alias("newest"),
            F.max_by("message", version).alias("message"),
        )
    )
    is_latest = F.col("newest") == F.max("newest").over(Window.partitionBy("symbol"))
    report = outcomes.select(
        "symbol",
        "reason",
        "failures",
        F.col("newest.fetched_at").alias("last_failed_at"),
        F.when(F.col("reason") == "error", F.col("message")).alias("message"),
        is_latest.alias("still_failing"),
    ).filter(F.col("reason").isNotNull())
    outputs = Outputs(spark, output)
    failures = outputs.publish("failures", report)
    outputs.report(
        "summary", symbols_still_failing=failures.filter("still_failing").count()
    )
    return failures


def csv_quotes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse every downloaded CSV body into typed daily bars, flagging malformed lines.

    Writes the bars to `csv_quotes`, and responses with an unexpected status or header to `refused_responses`.
    """
    responses = filter_responses(read_table(spark, source, "api_responses"), "csv")
    checked_df = responses.withColumn("reason", rejection_reason())
    rejected_df = checked_df.filter(F.col("reason").isNotNull()).drop(
        "endpoint", "param", "body"
    )
    quotes = csv_lines(
        deduplicate_responses(checked_df.filter(F.col("reason").isNull()))
    )
    tables = {
        "csv_quotes": quotes,
        "refused_responses": deduplicate_responses(rejected_df),
    }
    return Outputs(spark, output).publish_all(tables)["csv_quotes"]
