"""Resampling, price adjustment and upsert jobs for the stored minute and daily bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.functions.clock import (
    INTRADAY_MINUTES,
    calendar_start,
    utc_date,
    to_local_ntz,
    window_start,
)
from skerry.operators.bars import (
    DAILY_KEY,
    DAILY_VALUES,
    DAILY_VERSION,
    adjusted_daily_bars,
    bar_aggregates,
    latest_actions,
    latest_daily_bars,
    latest_minute_bars,
    last_non_null,
    with_actions,
)
from skerry.operators.upsert import MergeOnReadTable
from skerry.runtime import task_count
from skerry.sources.deliveries import split_by_arrival
from skerry.sources.outputs import Outputs, log
from skerry.sources.tables import SCHEMAS, read_table


def _explode_bar_sizes(
    df: DataFrame, starts_by_size: dict[str, Column], start_col: str
) -> DataFrame:
    """Explode each row into one row per `bar_size`, with the bar's start in `start_col`."""
    structs = [
        F.struct(F.lit(size).alias("bar_size"), start.alias(start_col))
        for size, start in starts_by_size.items()
    ]
    return df.select("*", F.inline(F.array(*structs)))


def bars_intraday_intervals(
    spark: SparkSession,
    source: str,
    *,
    bar_sizes: Sequence[str] = ("2m", "5m", "15m", "30m", "60m", "90m"),
) -> DataFrame:
    """Resample one-minute bars to coarser intraday sizes, aligned to UTC midnight."""
    unsupported_sizes = set(bar_sizes) - set(INTRADAY_MINUTES)
    if unsupported_sizes:
        raise ValueError(
            f"bar sizes must be among {list(INTRADAY_MINUTES)}, not {sorted(unsupported_sizes)}"
        )
    # No window crosses midnight, so a single shuffle by symbol and day covers all bar sizes.
    minute_bars = (
        latest_minute_bars(read_table(spark, source, "minute_bars"))
        .withColumn("day", utc_date("ts"))
        .repartition(task_count(spark), "symbol", "day")
    )
    starts_by_size = {
        size: window_start("ts", INTRADAY_MINUTES[size]) for size in bar_sizes
    }
    return (
        _explode_bar_sizes(minute_bars, starts_by_size, "bar_start")
        .groupBy("symbol", "day", "bar_size", "bar_start")
        .agg(*bar_aggregates("ts"), F.count("*").alias("bars"))
        .drop("day")
    )


def session_bars(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate one-minute bars into daily bars by each exchange's local date."""
    minute_bars = latest_minute_bars(
        read_table(spark, source, "minute_bars"), "exchange_tz"
    )
    return (
        minute_bars.withColumn("local_ts", to_local_ntz("ts", "exchange_tz"))
        .groupBy("symbol", F.col("local_ts").cast("date").alias("trade_date"))
        .agg(
            *bar_aggregates("ts"),
            F.count("*").alias("bars"),
            F.min_by("local_ts", "ts").alias("first_local"),
            F.max_by("local_ts", "ts").alias("last_local"),
        )
    )


def bars_calendar_rollup(
    spark: SparkSession,
    source: str,
    *,
    bar_sizes: Sequence[str] = ("1wk", "1mo", "3mo"),
) -> DataFrame:
    """Resample daily bars to weeks, months and quarters, with the maximum dividend and split per period."""
    keys = ["symbol", "bar_size", "period_start"]
    starts_by_size = {size: calendar_start("trade_date", size) for size in bar_sizes}
    daily_bars = latest_daily_bars(read_table(spark, source, "daily_bars"))
    period_bars = (
        _explode_bar_sizes(daily_bars, starts_by_size, "period_start")
        .groupBy(keys)
        .agg(*bar_aggregates("trade_date"), last_non_null("adj_close", "trade_date"))
    )
    daily_actions = latest_actions(read_table(spark, source, "corporate_actions"))
    period_actions = (
        _explode_bar_sizes(daily_actions, starts_by_size, "period_start")
        .groupBy(keys)
        .agg(F.max("dividend").alias("dividend"), F.max("split").alias("split"))
    )
    return with_actions(period_bars, period_actions, keys, "left").select(
        *keys, *DAILY_VALUES, "dividend", "split"
    )


def history_with_actions(
    spark: SparkSession, source: str, *, adjustment: str = "auto"
) -> DataFrame:
    """Join adjusted daily bars with dividends and splits, keeping dates that have an action but no bar."""
    actions = latest_actions(read_table(spark, source, "corporate_actions"))
    return with_actions(
        adjusted_daily_bars(read_table(spark, source, "daily_bars"), adjustment),
        actions,
        DAILY_KEY,
    )


def bars_back_adjusted(spark: SparkSession, source: str) -> DataFrame:
    """Scale the daily open, high and low by adj_close/close, leaving close unadjusted."""
    return adjusted_daily_bars(read_table(spark, source, "daily_bars"), "back")


def daily_bars_table(outputs: Outputs) -> MergeOnReadTable:
    """Return the merge-on-read table maintained by `daily_bars_upsert`."""
    table = outputs.table("daily_bars")
    return MergeOnReadTable(
        table, SCHEMAS["daily_bars"], DAILY_KEY, DAILY_VERSION, F.col("trade_date")
    )


def daily_bars_upsert(
    spark: SparkSession, source: str, output: str | None = None, *, deliveries: int = 3
) -> DataFrame:
    """Upsert daily bars into the `daily_bars` table in `deliveries` batches.

    The most recently fetched version of each bar is kept. Each batch is committed atomically
    with its completion marker, so a restart resumes at the first uncommitted batch. A later run
    with different input merges into the same table and writes only that input's rows.
    """
    bars = read_table(spark, source, "daily_bars")
    target = daily_bars_table(Outputs(spark, output))
    batches = split_by_arrival(bars, "bar_id", "fetched_at", deliveries)
    for batch_index, batch in enumerate(batches.parts):
        commit_label = f"{batches.name}.{batch_index}"
        if target.table.has(commit_label):
            log.info("delivery %s is already merged", commit_label)
        else:
            target.merge(batch, commit_label)
    return target.read().select(
        *DAILY_KEY, *[name for name in bars.columns if name not in DAILY_KEY]
    )
