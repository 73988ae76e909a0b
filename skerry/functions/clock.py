"""Timestamp, local time and calendar period helpers. All results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MINUTES_PER_DAY = 1_440

# The named look-back periods of a download request.
PERIOD_DAYS = {"1d": 1, "5d": 5}
PERIOD_MONTHS = {"1mo": 1, "3mo": 3, "6mo": 6, "1y": 12, "2y": 24, "5y": 60, "10y": 120}

# The named bar sizes: minutes for intraday bars, calendar units for the rest.
INTRADAY_MINUTES = {
    "1m": 1,
    "2m": 2,
    "5m": 5,
    "15m": 15,
    "30m": 30,
    "60m": 60,
    "90m": 90,
    "1h": 60,
}
CALENDAR_UNITS = {"1wk": "week", "1mo": "month", "3mo": "quarter"}
DAY_COUNTS = {"1d": 1, "5d": 5}


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert a timestamp to UTC wall-clock time, as TIMESTAMP_NTZ."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(instant),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )


def to_local_ntz(instant: Column | str, time_zone: Column | str) -> Column:
    """Convert a timestamp to wall-clock time in an IANA time zone, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), time_zone, to_utc_ntz(instant))


def local_date(instant: Column | str, time_zone: Column | str) -> Column:
    """Return the date of a timestamp in an IANA time zone."""
    return to_local_ntz(instant, time_zone).cast("date")


def window_start(instant: Column | str, minutes: int | Column) -> Column:
    """Floor a timestamp to the start of its tumbling window of `minutes`, aligned to the Unix epoch (UTC midnight)."""
    micros = F.unix_micros(instant)
    window_micros = F.lit(minutes).cast("long") * MICROS_PER_MINUTE
    return F.timestamp_micros(micros - F.pmod(micros, window_micros))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    midnight = F.unix_seconds(window_start(instant, MINUTES_PER_DAY))
    return F.date_from_unix_date((midnight / (60 * MINUTES_PER_DAY)).cast("int"))


def epoch_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return utc_date(F.timestamp_seconds(seconds))


def iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date; return null for any other format or an invalid date."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def years_back(day: Column, years: int) -> Column:
    """Subtract calendar years from a date; 29 February becomes the 28th in a non-leap year."""
    return F.add_months(day, -12 * years)


def period_first_day(period: Column, last_day: Column) -> Column:
    """Return the start date of a named period that ends on `last_day`, or null for an unknown period."""
    start_date = F.when(period == "ytd", F.trunc(last_day, "year"))
    for name, days in PERIOD_DAYS.items():
        start_date = start_date.when(period == name, F.date_sub(last_day, days - 1))
    for name, months in PERIOD_MONTHS.items():
        start_date = start_date.when(
            period == name, F.date_add(F.add_months(last_day, -months), 1)
        )
    return start_date


def calendar_start(day: Column | str, bar_size: str) -> Column:
    """Return the start date of a daily or longer bar. Five-day bars are aligned to 1970-01-01."""
    if bar_size in CALENDAR_UNITS:
        return F.trunc(day, CALENDAR_UNITS[bar_size])
    if bar_size in DAY_COUNTS:
        return F.date_sub(day, F.pmod(F.unix_date(day), F.lit(DAY_COUNTS[bar_size])))
    raise ValueError(
        f"bar size must be one of {[*DAY_COUNTS, *CALENDAR_UNITS]}, not {bar_size!r}"
    )
