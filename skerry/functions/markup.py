"""Helpers for parsing flat HTML tables, extracting domains and formatting display names."""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

MISSING_CELLS = ("", "N/A")


def table_rows(page: Column, table_index: int) -> Column:
    """Extract the HTML of each row of the flat table at zero-based `table_index`; null if there is no such table."""
    table = F.get(F.split(page, r"(?i)<table\b", table_index + 3), table_index + 1)
    body = F.get(F.split(table, r"(?i)</table\s*>", 2), 0)
    return F.regexp_extract_all(
        body, F.lit(r"(?is)<tr\b[^>]*>(.*?)(?=</tr\s*>|<tr\b|\z)"), 1
    )


def is_header_row(row: Column) -> Column:
    """Check whether a row contains only header cells."""
    return row.rlike(r"(?i)<th\b") & ~row.rlike(r"(?i)<td\b")


@F.pandas_udf(ArrayType(StringType()))
def _decode_entities(rows: pd.Series) -> pd.Series:
    return rows.map(lambda cells: list(map(html.unescape, cells)), na_action="ignore")


def cell_texts(row: Column) -> Column:
    """Extract each cell's text with tags stripped, entities decoded and whitespace trimmed. Missing values become null."""
    pattern = r"(?is)<t[dh]\b[^>]*>(.*?)(?=</t[dh]\s*>|<t[dh]\b|\z)"
    raw_cells = F.regexp_extract_all(row, F.lit(pattern), 1)
    cells = F.transform(raw_cells, lambda cell: F.regexp_replace(cell, "<[^>]*>", ""))
    decoded = F.coalesce(_decode_entities(F.when(row.contains("&"), cells)), cells)
    trimmed = F.transform(
        decoded, lambda text: F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")
    )
    return F.transform(trimmed, lambda text: F.when(~text.isin(*MISSING_CELLS), text))


def site_domain(address: Column) -> Column:
    """Extract the host of a URL without 'www.'; empty if the URL has no scheme."""
    host = F.regexp_extract(address, "://([^/]*)", 1)
    return F.coalesce(F.replace(host, F.lit("www."), F.lit("")), F.lit(""))


def readable_name(camel_case: Column) -> Column:
    """Convert a field name to title case: 'netPPE' gives 'Net Ppe', 'tier1capital' gives 'Tier1Capital'."""
    spaced = F.regexp_replace(camel_case, "(?<=[a-z])(?=[A-Z])", " ")
    segments = F.regexp_extract_all(spaced, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(segments, lambda segment: F.initcap(segment)), "")
