"""Division, rounding and numeric parsing that do not raise on invalid values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide in floating point, returning signed infinity for x/0 and null for 0/0."""
    return F.when(denominator != 0, numerator / denominator).when(
        (denominator == 0) & (numerator != 0), F.signum(numerator) * math.inf
    )


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number, false for infinity or NaN, and null for null."""
    return F.abs(value) < math.inf


def round_half_even(value: Column, decimals: Column) -> Column:
    """Round half to even at a per-row scale, which `bround` does not support. Null `decimals` skips rounding."""
    scale = F.pow(10.0, decimals)
    return F.coalesce(F.rint(value * scale) / scale, value)


def plain_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and decimal point as a double; return null for any other format."""
    pattern = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"
    return F.when(text.rlike(pattern), text.try_cast("double"))


def whole_number(text: Column) -> Column:
    """Parse digits with an optional sign as a long; return null for any other format."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))


def integer_divide(numerator: Column | str, denominator: Column | int) -> Column:
    """Perform exact integer division; converting to double would lose precision above 2**53."""
    numerator_col = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.call_function(
        "div", numerator_col.cast("long"), F.lit(denominator).cast("long")
    )


def percent_text(part: Column, whole: Column) -> Column:
    """Format `part / whole` as a percentage such as '87.06%', rounding half to even; null if `whole` is 0."""
    scaled = part * 10_000
    quotient = integer_divide(scaled, whole)
    twice_remainder = 2 * (scaled % whole)
    rounds_up = (twice_remainder > whole) | (
        (twice_remainder == whole) & (quotient % 2 == 1)
    )
    basis_points = quotient + rounds_up.cast("long")
    return F.when(
        whole > 0,
        F.format_string(
            "%d.%02d%%", integer_divide(basis_points, 100), basis_points % 100
        ),
    )
