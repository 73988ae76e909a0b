"""Line deduplication by per-host frequency: a line repeated on many pages of a host is boilerplate.

The same line is kept on hosts where it is rare. Only 64-bit line hashes are shuffled, and they
are pre-aggregated in each task, so counting tolerates arbitrary skew across hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.operators.joins import attach

# Sites rotate their menus and advertisements, so a boilerplate line may appear on only a few percent of pages.
MAX_RATIO = 0.01
MIN_PAGES = 3

_WHITESPACE = " \t\r\x0b\x0c"
_HIDDEN_HTML_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|title)\b.*?(?:</\1\s*>|\z))"
)
# HTML elements that start a new line.
_BLOCK_TAGS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|"
    "pre|section|table|td|th|tr|ul"
)


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host of a URL, without user info, port or trailing dot; null if there is none."""
    host = F.regexp_extract(
        url,
        r"\A\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
        1,
    )
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def extract_visible_text(html: Column | str) -> Column:
    """Extract a page's visible text, with one line per block element. HTML entities are not decoded."""
    visible_html = F.regexp_replace(html, _HIDDEN_HTML_PATTERN, "")
    with_newlines = F.regexp_replace(
        visible_html, rf"(?i)</?(?:{_BLOCK_TAGS})\b[^<>]*+>", "\n"
    )
    plain_text = F.regexp_replace(with_newlines, r"<[/!?A-Za-z][^<>]*+>", "")
    return F.btrim(
        F.regexp_replace(plain_text, r"\n\s+", "\n"), F.lit(f"{_WHITESPACE}\n")
    )


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_WHITESPACE)))


def find_boilerplate_lines(
    pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Find lines on more than `max_ratio` of a host's pages. Returns `host`, `line_hash`, `pages`, `host_pages`.

    A line must also appear on at least `min_pages` pages, or a single-page host would lose all its text.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    pages_with_host = pages.filter(F.col("host").isNotNull())
    distinct_hashes = F.array_distinct(F.transform(F.split("text", "\n"), _line_hash))
    lines = pages_with_host.select(
        "host", F.explode(distinct_hashes).alias("line_hash")
    )
    lines = lines.filter(F.col("line_hash") != _line_hash(F.lit("")))
    line_counts = (
        lines.groupBy("host", "line_hash")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    host_counts = (
        pages_with_host.groupBy("host")
        .agg(F.count("*").alias("host_pages"))
        .filter(F.col("host_pages") >= min_pages)
    )
    return attach(line_counts, host_counts, ["host"]).filter(
        F.col("pages") / F.col("host_pages") > max_ratio
    )


def remove_boilerplate(
    pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Remove the lines found by `find_boilerplate_lines` from `pages` (`host`, `text`), which is scanned three times.

    Returns every row and column, with `text` cleaned and with `lines` and `dropped_lines` added,
    or replaced if they exist. Lines are trimmed for comparison, and their order is preserved.

    Blank lines are always kept. A line counts once per page, and every row counts as a page, including
    duplicates. Null text stays null; null and empty texts have zero lines. Pages without a host
    are left unchanged. Texts are never truncated, and empty input produces empty output.
    """
    # The collected list is bounded regardless of page count: at most the host's mean lines per page / `max_ratio`.
    templates = find_boilerplate_lines(pages, max_ratio, min_pages).groupBy("host")
    templates = templates.agg(F.collect_list("line_hash").alias("template"))
    joined = attach(
        pages.select("host", F.struct("*").alias("page")),
        templates,
        ["host"],
        "left",
        reread=True,
    )

    # Explode a one-element array so the intersection is evaluated once per page, not once per line.
    page_boilerplate = F.coalesce(
        F.array_intersect("template", F.transform("before", _line_hash)), F.array()
    )
    filtered = (
        joined.withColumn("before", F.split("page.text", "\n"))
        .withColumn("own", F.explode(F.array(page_boilerplate)))
        .withColumn(
            "after",
            F.filter("before", lambda line: ~F.array_contains("own", _line_hash(line))),
        )
    )
    cleaned_page = (
        F.col("page")
        .withField(
            "lines",
            F.when(F.col("page.text") != "", F.array_size("before")).otherwise(0),
        )
        .withField(
            "dropped_lines",
            F.coalesce(F.array_size("before") - F.array_size("after"), F.lit(0)),
        )
        .withField("text", F.array_join("after", "\n"))
    )
    return filtered.select(cleaned_page.alias("page")).select("page.*")
