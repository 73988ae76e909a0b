"""Resolve download requests and build panels of multiple symbols aligned by date."""

from __future__ import annotations

import datetime
import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skerry.functions.chance import random_bucket
from skerry.functions.clock import period_first_day, utc_date
from skerry.operators.bars import DAILY_KEY
from skerry.operators.joins import Lookup, attach
from skerry.runtime import materialize, task_count

EARLIEST_DAY = datetime.date(1900, 1, 1)
GROUPINGS = ("field", "symbol")
MINUTES_PER_DAY = 24 * 60
REQUESTS_PER_LIST = 100_000


def parse_symbol_list(tickers: Column | str) -> Column:
    """Parse a comma- or whitespace-separated list into distinct upper-case symbols, preserving order."""
    symbols = F.regexp_extract_all(F.upper(tickers), F.lit(r"[^,\s]+"), 0)
    return F.array_distinct(F.coalesce(symbols, F.array()))


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Resolve each request to its `symbols` and an inclusive date range from `first_day` to `last_day`.

    Requests with a start date, no period or the period 'max' use their explicit dates, with an
    exclusive end date. Other periods end on the request date. `first_day` is null for an unknown period.
    """
    period = F.lower("period")
    request_date = utc_date("requested_at")
    uses_date_range = (
        F.col("start_date").isNotNull() | period.isNull() | (period == "max")
    )
    first_day = F.when(
        uses_date_range, F.coalesce("start_date", F.lit(EARLIEST_DAY))
    ).otherwise(period_first_day(period, request_date))
    last_day = F.coalesce(
        F.when(uses_date_range, F.date_sub("end_date", 1)), request_date
    )
    return requests.select(
        "request_id",
        parse_symbol_list("tickers").alias("symbols"),
        first_day.alias("first_day"),
        last_day.alias("last_day"),
    )


def requested_months(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Return one row per resolved request, symbol and `month` in the requested range.

    The `bars` column maps the month's dates to the symbol's values. `days` is a bitmask in which
    bit d is set if the symbol has a requested bar at day offset d. Bucketing by month turns the
    range join into an equi-join, so a request is never joined to the rest of its symbols' history.
    """
    values = F.struct(*bars.drop(*DAILY_KEY).columns)
    monthly_lookup = Lookup(
        bars.groupBy(F.trunc("trade_date", "month").alias("month"), "symbol").agg(
            F.map_from_entries(F.collect_list(F.struct("trade_date", values))).alias(
                "bars"
            ),
            F.expr("bit_or(1L << (day(trade_date) - 1))").alias("days"),
        ),
        ["symbol", "month"],
    )
    first_month, last_month = monthly_lookup.facts.agg(
        F.min("month"), F.max("month")
    ).first()
    start = F.greatest(
        F.trunc("first_day", "month"), F.lit(first_month or EARLIEST_DAY)
    )
    stop = F.least(F.trunc("last_day", "month"), F.lit(last_month or EARLIEST_DAY))
    request_months = (
        requests.filter("first_day <= last_day")
        .withColumn(
            "month",
            F.explode(
                F.when(
                    start <= stop, F.sequence(start, stop, F.expr("INTERVAL 1 MONTH"))
                )
            ),
        )
        .withColumn("symbol", F.explode("symbols"))
    )
    range_mask = "(2L << least(datediff(last_day, month), 30)) - (1L << greatest(datediff(first_day, month), 0))"
    day_mask = F.expr(f"coalesce(days & ({range_mask}), 0)").alias("days")
    return monthly_lookup.attach(request_months, "left").select(
        "request_id", "symbol", "month", day_mask, "bars"
    )


def aligned_bars(months: DataFrame) -> DataFrame:
    """Expand `requested_months` to one row per symbol for every day on which any symbol in its request traded.

    Rows are shuffled at monthly grain before being exploded, and each partition is ordered by request.
    """
    traded_mask = F.bit_or("days").over(Window.partitionBy("request_id", "month"))
    return (
        months.repartition(task_count(months.sparkSession), "request_id", "month")
        .withColumn("traded", traded_mask)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(30))))
        .filter("getbit(traded, offset) = 1")
        .withColumn("trade_date", F.date_add("month", F.col("offset")))
        .withColumn("bar", F.try_element_at("bars", "trade_date"))
        .select("request_id", "symbol", "trade_date", "bar.*")
    )


def aligned_windows(requests: DataFrame, bars: DataFrame, minutes: int) -> DataFrame:
    """Align each resolved request's symbols on every `bar_start` in its date range at which any has a bar.

    Alignment uses a bitmask with one bit per window of length `minutes`, and covers only days on
    which the request's symbols have data. Requests that need the same windows for a symbol and day
    are grouped before joining to the bars. This avoids shuffling a bar once per request and keeps
    its copies adjacent, so they compress well on disk.
    """
    num_partitions = task_count(requests.sparkSession)
    window = F.col("window")
    day = F.col("day")
    windows_per_day = math.ceil(MINUTES_PER_DAY / minutes)
    masks = [f"windows_{i}" for i in range(math.ceil(windows_per_day / 64))]
    midnight = F.unix_date(day).cast("long") * MINUTES_PER_DAY * 60
    values = F.struct(*bars.drop("symbol", "bar_start").columns)
    mask_exprs = [
        f"bit_or(if(window div 64 = {i}, 1L << (window % 64), 0)) AS {name}"
        for i, name in enumerate(masks)
    ]
    bars_by_day = materialize(
        bars.withColumn("day", utc_date("bar_start"))
        .withColumn(
            "window",
            ((F.unix_seconds("bar_start") - midnight) / (60 * minutes)).cast("int"),
        )
        .groupBy("symbol", "day")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(window, values))).alias("bars"),
            *map(F.expr, mask_exprs),
        )
    )
    calendars = bars_by_day.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct(day, *masks))).alias("calendar")
    )
    request_symbols = requests.withColumn("symbol", F.explode("symbols")).drop(
        "symbols"
    )
    days_in_range = F.filter(
        "calendar",
        lambda entry: entry["day"].between(F.col("first_day"), F.col("last_day")),
    )
    traded_windows = (
        attach(request_symbols, calendars, ["symbol"], reread=True)
        .select("request_id", days_in_range.alias("calendar"))
        .repartition(num_partitions, "request_id")
        .select("request_id", F.inline("calendar"))
        .groupBy("request_id", "day")
        .agg(*[F.bit_or(name).alias(name) for name in masks])
    )
    salt = random_bucket(
        requests.count() // REQUESTS_PER_LIST + 1, 0, "list", "request_id"
    )
    return (
        traded_windows.join(
            requests.select("request_id", F.explode("symbols").alias("symbol")),
            "request_id",
        )
        .repartition(num_partitions, "symbol", "day")
        .groupBy("symbol", "day", *masks, salt.alias("share"))
        .agg(F.sort_array(F.collect_list("request_id")).alias("request_ids"))
        .join(bars_by_day.drop(*masks), ["symbol", "day"], "left")
        .withColumn(
            "window", F.explode(F.sequence(F.lit(0), F.lit(windows_per_day - 1)))
        )
        .filter(
            F.getbit(F.get(F.array(masks), F.shiftright(window, 6)), window % 64) == 1
        )
        .withColumn("bar", F.try_element_at("bars", window))
        .withColumn("bar_start", F.timestamp_seconds(midnight + window * 60 * minutes))
        .select(
            F.explode("request_ids").alias("request_id"), "symbol", "bar_start", "bar.*"
        )
    )


def _normalize_symbol(symbol: str) -> str:
    return re.sub(r"\W+", "_", symbol.lower()).strip("_")


def pivot_panel(
    bars: DataFrame, symbols: Sequence[str], group_by: str = "field"
) -> DataFrame:
    """Pivot bars to one row per date and one column per field and symbol.

    Columns are named like `close_zqst` when grouped by 'field' and `zqst_close` when grouped by
    'symbol'. A single symbol uses plain field names.
    """
    if group_by not in GROUPINGS:
        raise ValueError(f"group_by must be one of {GROUPINGS}, not {group_by!r}")
    aliases = {
        symbol: _normalize_symbol(symbol)
        for symbol in sorted(symbols, key=_normalize_symbol)
    }
    if not aliases or len(set(aliases.values())) < len(aliases):
        raise ValueError(
            f"need symbols that give distinct column names, not {list(symbols)}"
        )
    fields = bars.drop(*DAILY_KEY).columns
    if len(aliases) == 1:
        column_specs = [
            (field, symbol, field) for symbol in aliases for field in fields
        ]
    elif group_by == "field":
        column_specs = [
            (field, symbol, f"{field}_{aliases[symbol]}")
            for field in sorted(fields)
            for symbol in aliases
        ]
    else:
        column_specs = [
            (field, symbol, f"{aliases[symbol]}_{field}")
            for symbol in aliases
            for field in fields
        ]
    columns = [
        F.max(F.when(F.col("symbol") == symbol, F.col(field))).alias(name)
        for field, symbol, name in column_specs
    ]
    return (
        bars.filter(F.col("symbol").isin(*aliases)).groupBy("trade_date").agg(*columns)
    )


def realign(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Reindex all `symbols` to the dates of the symbol with the most current bars, breaking ties by name.

    A symbol has at most one bar per date, which bounds the size of its date list and of the calendar.
    """
    reference_symbol = (
        bars.groupBy("symbol").count().orderBy(F.desc("count"), "symbol").limit(1)
    )
    calendar = materialize(
        bars.join(F.broadcast(reference_symbol), "symbol").select("trade_date")
    )
    matched_bars = bars.join(F.broadcast(calendar), "trade_date", "left_semi")
    all_dates = calendar.agg(F.collect_list("trade_date")).scalar()
    missing_dates = (
        matched_bars.select("symbol", "trade_date")
        .unionByName(symbols, allowMissingColumns=True)
        .repartition(task_count(bars.sparkSession), "symbol")
        .groupBy("symbol")
        .agg(F.collect_list("trade_date").alias("dates"))
        .withColumn("all_dates", all_dates)
        .select(
            "symbol",
            F.explode(F.array_except("all_dates", "dates")).alias("trade_date"),
        )
    )
    return matched_bars.unionByName(missing_dates, allowMissingColumns=True)
