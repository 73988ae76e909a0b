"""Identifiers, session crumbs and a health check for every fetched symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.operators.bars import OHLC
from skerry.operators.facts import has_info
from skerry.operators.versions import latest_per_key
from skerry.runtime import spread
from skerry.sources.charts import chart_bars, parse_charts
from skerry.sources.outputs import Outputs
from skerry.sources.pages import screen_pages
from skerry.sources.responses import RESPONSE_VERSION, filter_responses
from skerry.sources.tables import read_table

NO_IDENTIFIER = "-"
CRUMB_PATTERN = r'"CrumbStore":\{"crumb":"([\p{L}\p{N}_]+)"'


def extract_identifiers(responses: DataFrame) -> DataFrame:
    """Extract each symbol's `isin` from its latest search response.

    Entries have the format "SYMBOL|IDENTIFIER|...". If none matches the symbol, falls back to an entry
    with an empty symbol, provided the response contains the search text. Pairs and indices have no identifier.
    """
    lookups = filter_responses(responses, "lookup")
    with_body = lookups.filter(F.col("body").isNotNull()).drop("endpoint", "status")
    body = F.col("body")
    symbol = F.col("symbol")
    marker = F.col("marker")
    symbol_prefix = F.concat(F.lit('"'), symbol, F.lit("|"))
    contains_query = F.lower(body).contains(F.lower(F.coalesce("param", symbol)))
    entry_prefix = F.when(
        ~body.contains(symbol_prefix) & contains_query, '"|'
    ).otherwise(symbol_prefix)
    after_marker = F.substr(body, F.position(marker, body) + F.length(marker))
    identifier = F.when(
        body.contains(marker) & ~symbol.rlike("[-^]"),
        F.regexp_extract(after_marker, '^[^"|]*', 0),
    )
    return (
        latest_per_key(with_body, ["symbol"], RESPONSE_VERSION)
        .withColumn("marker", entry_prefix)
        .select("symbol", F.coalesce(identifier, F.lit(NO_IDENTIFIER)).alias("isin"))
    )


def isin_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Return each symbol's ISIN from its latest search response, or '-' if it has none."""
    return extract_identifiers(read_table(spark, source, "api_responses"))


def page_crumbs(spark: SparkSession, source: str) -> DataFrame:
    """Extract the session crumb from every history page; null where a page has none."""
    crumb = F.nullif(F.regexp_extract("html", CRUMB_PATTERN, 1), F.lit(""))
    return (
        read_table(spark, source, "quote_pages")
        .filter(F.col("kind") == "history")
        .select("page_id", "symbol", crumb.alias("crumb"))
        .distinct()
    )


def symbol_health_check(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Check that every fetched symbol has company info and a non-empty daily history.

    Writes the result to `health` and the symbols that fail to `unhealthy_symbols`.
    """
    responses = read_table(spark, source, "api_responses")
    pages = read_table(spark, source, "quote_pages")
    bar_times = (
        chart_bars(parse_charts(spread(filter_responses(responses, "chart", "1d"))))
        .dropna(subset=list(OHLC))
        .select("symbol", "ts")
    )
    info = screen_pages(pages, "summary").select(
        "symbol", has_info(F.col("store")).alias("info")
    )
    fetched_symbols = responses.select("symbol").union(pages.select("symbol"))
    combined = bar_times.unionByName(info, allowMissingColumns=True).unionByName(
        fetched_symbols, allowMissingColumns=True
    )
    symbol_stats = combined.groupBy("symbol").agg(
        F.coalesce(F.bool_or("info"), F.lit(False)).alias("has_info"),
        F.count_distinct("ts").alias("history_bars"),
    )
    outputs = Outputs(spark, output)
    health = outputs.publish(
        "health",
        symbol_stats.withColumn(
            "healthy", F.col("has_info") & (F.col("history_bars") > 0)
        ),
    )
    outputs.publish("unhealthy_symbols", health.filter(~F.col("healthy")))
    return health
