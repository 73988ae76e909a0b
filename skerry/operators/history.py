"""Build price histories from parsed chart responses that overlap and revise each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.functions.clock import window_start
from skerry.operators.bars import OHLC, OHLCV, bar_aggregates, filter_complete_bars
from skerry.sources.charts import METADATA_COLUMNS
from skerry.sources.responses import RESPONSE_VERSION


def resample_responses(bars: DataFrame, minutes: int) -> DataFrame:
    """Resample each response's bars separately to a longer interval, keeping only complete bars."""
    resampled = (
        bars.withColumnRenamed("ts", "listed_ts")
        .groupBy(window_start("listed_ts", minutes).alias("ts"), *METADATA_COLUMNS)
        .agg(*bar_aggregates(F.struct("listed_ts", "position")))
    )
    return filter_complete_bars(resampled, OHLC)


def latest_history(bars: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per symbol and `ts`, taken entirely from the latest response with a bar or event for it.

    A single aggregation aligns bars with events and deduplicates across responses: the latest
    record of each kind is kept only if it comes from the latest response across all kinds.
    """
    version = F.struct(*RESPONSE_VERSION).alias("version")

    def latest_record(kind: str, value_column: str) -> Column:
        record = F.struct(version, "position", F.col(value_column).alias("value"))
        return F.max(F.when(F.col("kind") == kind, record)).alias(kind)

    def value_if_latest(kind: str) -> Column:
        return F.when(
            F.col(f"{kind}.version") == F.col("response.version"),
            F.col(f"{kind}.value"),
        )

    kinds = {"bar": "prices", "dividend": "value", "split": "value"}
    return (
        bars.select(
            *METADATA_COLUMNS,
            "ts",
            F.lit("bar").alias("kind"),
            F.struct(*OHLCV).alias("prices"),
        )
        .unionByName(events, allowMissingColumns=True)
        .groupBy("ts", "symbol")
        .agg(
            F.max(F.struct(version, "zone")).alias("response"),
            *[latest_record(*item) for item in kinds.items()],
        )
        .withColumns({kind: value_if_latest(kind) for kind in kinds})
        .select("symbol", "ts", "response.zone", "bar.*", "dividend", "split")
        .fillna(0.0, subset=["dividend", "split"])
    )
