"""Option chains and expiry dates from raw option responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skerry.functions.clock import epoch_date, iso_date
from skerry.operators.versions import latest_per_key
from skerry.runtime import materialize, spread
from skerry.sources.options import option_contracts, parse_options
from skerry.sources.outputs import Outputs
from skerry.sources.responses import (
    RESPONSE_VERSION,
    deduplicate_responses,
    filter_responses,
)
from skerry.sources.tables import read_table


def parse_option_responses(responses: DataFrame) -> DataFrame:
    """Parse the option responses. Duplicates are kept because they are cheaper to drop after parsing."""
    return parse_options(spread(filter_responses(responses, "options")))


def _options(spark: SparkSession, source: str) -> DataFrame:
    return parse_option_responses(read_table(spark, source, "api_responses"))


def current_chains(options: DataFrame) -> DataFrame:
    """Return the contracts from the latest parsed response per symbol and expiry."""
    chains = options.filter(F.col("expiry").isNotNull()).select(
        "symbol", "expiry", "calls", "puts", *RESPONSE_VERSION
    )
    return option_contracts(
        latest_per_key(chains, ["symbol", "expiry"], RESPONSE_VERSION)
    )


def option_chain_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the current option chain for every symbol and expiry into a fixed contract schema.

    The latest response replaces the whole chain, even if its contract arrays are empty. Writes `option_chains`,
    sorted by symbol and expiry, and responses with invalid JSON bodies to `quarantine`.
    """
    options = materialize(_options(spark, source))
    malformed_df = options.filter(F.col("unreadable").isNotNull()).select(
        "response_id", "symbol", "fetched_at", F.col("unreadable").alias("reason")
    )
    tables = {
        "option_chains": current_chains(options).orderBy(
            "symbol", "expiry", "side", "position"
        ),
        "quarantine": deduplicate_responses(malformed_df),
    }
    return Outputs(spark, output).publish_all(tables)["option_chains"]


def offered_expiries(options: DataFrame) -> DataFrame:
    """Return every `expiry` listed per symbol in the parsed responses, with a `still_offered` flag."""
    # A response with no expiries can still be the latest, so explode_outer keeps it with a null date.
    expiries = (
        options.filter("answered")
        .withColumn("epoch", F.explode_outer("offered"))
        .groupBy("symbol", epoch_date("epoch").alias("expiry"))
        .agg(
            F.max("epoch").alias("expiry_epoch"),
            F.max(F.struct(*RESPONSE_VERSION)).alias("newest"),
        )
    )
    is_latest = F.col("newest") == F.max("newest").over(Window.partitionBy("symbol"))
    return expiries.select(
        "symbol", "expiry", "expiry_epoch", is_latest.alias("still_offered")
    ).filter(F.col("expiry").isNotNull())


def option_expiries(spark: SparkSession, source: str) -> DataFrame:
    """List all expiry dates seen per symbol, and whether the latest response still includes them."""
    return offered_expiries(_options(spark, source))


def option_request_check(spark: SparkSession, source: str) -> DataFrame:
    """Validate each option request's expiry against the available expiry dates.

    The outcome is 'nearest' if no expiry was requested, otherwise 'found' or 'unknown'.
    """
    available_expiries = F.sort_array(
        F.array_distinct(F.transform("offered", epoch_date))
    )
    requested_expiry = iso_date(F.col("param"))
    outcome = (
        F.when(F.col("param").isNull(), "nearest")
        .when(F.array_contains("available", requested_expiry), "found")
        .otherwise("unknown")
    )
    expiry = F.when(F.col("outcome") == "nearest", F.get("available", 0)).otherwise(
        requested_expiry
    )
    is_valid = F.col("outcome") != "unknown"
    checked_df = (
        _options(spark, source)
        .filter("answered")
        .withColumn("available", available_expiries)
        .withColumn("outcome", outcome)
        .select(
            "response_id",
            "symbol",
            F.col("param").alias("requested"),
            "outcome",
            F.when(is_valid, expiry).alias("expiry"),
            "available",
            F.when(is_valid, F.size("calls")).alias("calls"),
            F.when(is_valid, F.size("puts")).alias("puts"),
        )
    )
    return deduplicate_responses(checked_df)
