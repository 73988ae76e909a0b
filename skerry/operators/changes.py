"""Percentage-change features and next-bar labels for price series."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skerry.functions.arithmetic import is_finite, ratio
from skerry.functions.clock import utc_date
from skerry.operators.bars import clean_daily_bars, last_non_null

CHANGE_COLUMNS = ("open", "close", "high", "low", "volume")
FEATURES = tuple(f"{name}_pct" for name in CHANGE_COLUMNS)


def bar_return() -> Column:
    """Compute a bar's open-to-close return."""
    return ratio(F.col("close") - F.col("open"), F.col("open"))


def _label(condition: Column) -> Column:
    return F.when(condition, 1.0).otherwise(0.0)


def _previous_non_null(name: str, window: WindowSpec) -> Column:
    """Return the last non-null value before the current row in the window."""
    return F.last(name, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _pct_change(name: str, previous: Column) -> Column:
    """Compute the relative change from the previous non-null value, forward-filling nulls."""
    return ratio(F.coalesce(name, previous).cast("double"), previous.cast("double")) - 1


def _with_pct_changes(df: DataFrame, previous: dict[str, Column]) -> DataFrame:
    temp_cols = {f"_previous_{name}": value for name, value in previous.items()}
    changes = {
        f"{name}_pct": _pct_change(name, F.col(f"_previous_{name}"))
        for name in previous
    }
    return df.withColumns(temp_cols).withColumns(changes).drop(*temp_cols)


def short_series_features(
    bars: DataFrame,
    partition_by: Sequence[str],
    order_by: str,
    label_condition: Column | None = None,
) -> DataFrame:
    """Add the five percentage-change features and `target`, dropping rows with a missing feature.

    `target` is 1.0 if the next bar meets `label_condition` (by default, a positive return). Each series
    is sorted in one task, so use this only for bounded series, such as daily bars or one file's rows.
    """
    window = Window.partitionBy(*partition_by).orderBy(order_by)
    label_condition = bar_return() > 0 if label_condition is None else label_condition
    labelled = bars.withColumn("target", _label(F.lead(label_condition).over(window)))
    previous = {name: _previous_non_null(name, window) for name in CHANGE_COLUMNS}
    return _with_pct_changes(labelled, previous).dropna(subset=list(FEATURES))


def build_daily_examples(daily_bars: DataFrame) -> DataFrame:
    """Build daily training examples with five finite features, labelled by whether the next bar rose."""
    features = short_series_features(
        clean_daily_bars(daily_bars),
        ["symbol"],
        "trade_date",
        F.col("close") > F.col("open"),
    )
    all_finite = reduce(and_, map(is_finite, FEATURES))
    return features.filter(all_finite).select(
        "symbol", "trade_date", *FEATURES, "target"
    )


def _day_boundary_values(minute_bars: DataFrame) -> DataFrame:
    """Return prior days' last non-null values and the next day's first return, per symbol and `day`."""
    daily = minute_bars.groupBy("day", "symbol").agg(
        *[last_non_null(name, "ts") for name in CHANGE_COLUMNS],
        F.min_by("bar_return", "ts").alias("first_return"),
    )
    window = Window.partitionBy("symbol").orderBy("day")
    return daily.select(
        "day",
        "symbol",
        *[
            _previous_non_null(name, window).alias(f"carried_{name}")
            for name in CHANGE_COLUMNS
        ],
        F.lead("first_return").over(window).alias("next_day_return"),
    )


def long_series_features(bars: DataFrame) -> DataFrame:
    """Compute the five features, `bar_return` and `target` for stored, deduplicated minute bars, keeping all rows.

    The data can be heavily skewed by symbol, so windows are partitioned by day and symbol, and
    one summary row per day carries values across day boundaries.
    """
    bars = bars.withColumns({"day": utc_date("ts"), "bar_return": bar_return()})
    day_window = Window.partitionBy("day", "symbol").orderBy("ts")
    intraday = bars.select(
        "*",
        *[
            _previous_non_null(name, day_window).alias(f"earlier_{name}")
            for name in CHANGE_COLUMNS
        ],
        *[
            F.lead(name).over(day_window).alias(f"next_{name}")
            for name in ("ts", "bar_return")
        ],
    )
    next_return = F.when(F.col("next_ts").isNull(), F.col("next_day_return")).otherwise(
        F.col("next_bar_return")
    )
    labelled = intraday.join(_day_boundary_values(bars), ["day", "symbol"]).withColumn(
        "target", _label(next_return > 0)
    )
    previous = {
        name: F.coalesce(f"earlier_{name}", f"carried_{name}")
        for name in CHANGE_COLUMNS
    }
    return _with_pct_changes(labelled, previous).select(
        "symbol", "ts", *FEATURES, "bar_return", "target"
    )


def closing_values(bars: DataFrame, timestamp: Column) -> DataFrame:
    """Aggregate minute bars to their last non-null values per symbol and `timestamp`, which is aliased to `ts`."""
    return bars.groupBy("symbol", timestamp.alias("ts")).agg(
        *[last_non_null(name, "ts") for name in CHANGE_COLUMNS]
    )
