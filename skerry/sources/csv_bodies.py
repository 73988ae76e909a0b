"""Line-by-line parsing of downloaded CSV price histories, so a malformed line does not affect the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.functions.arithmetic import plain_decimal, whole_number
from skerry.functions.clock import iso_date
from skerry.operators.bars import PRICES

HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"
FIELD_COUNT = 7


def rejection_reason() -> Column:
    """Return a CSV response's rejection reason ('bad_status' or 'bad_header'), or null if it is valid."""
    body = F.col("body")
    has_header = (
        (body == HEADER)
        | body.startswith(f"{HEADER}\n")
        | body.startswith(f"{HEADER}\r\n")
    )
    return F.when(~F.col("status").eqNullSafe(200), "bad_status").when(
        ~F.coalesce(has_header, F.lit(False)), "bad_header"
    )


def csv_lines(responses: DataFrame, whole_volume: bool = True) -> DataFrame:
    """Parse accepted responses into one row per non-empty line after the header.

    A line is `ok` if it has seven fields and a valid date; otherwise its raw text is kept in `bad_line`.
    Numeric fields that are not plain numbers become null. `line_no` starts at 0 for the header.
    """
    lines = responses.select(
        "response_id",
        "symbol",
        F.posexplode(F.split("body", r"\r?\n")).alias("line_no", "line"),
    ).filter((F.col("line_no") > 0) & (F.col("line") != ""))
    fields = F.col("fields")
    parsed_lines = lines.withColumn("fields", F.split("line", ",")).withColumn(
        "trade_date", F.when(F.size(fields) == FIELD_COUNT, iso_date(fields[0]))
    )
    is_valid = F.col("trade_date").isNotNull()
    parse_volume = whole_number if whole_volume else plain_decimal
    return parsed_lines.select(
        "response_id",
        "line_no",
        "symbol",
        is_valid.alias("ok"),
        "trade_date",
        *[
            F.when(is_valid, plain_decimal(fields[i])).alias(name)
            for i, name in enumerate(PRICES, 1)
        ],
        F.when(is_valid, parse_volume(fields[FIELD_COUNT - 1])).alias("volume"),
        F.when(~is_valid, F.col("line")).alias("bad_line"),
    )
