"""Parse option chain responses: the available expiration dates and the calls and puts for one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.functions.clock import epoch_date
from skerry.sources.responses import parse_response_body

_CONTRACTS = """
    ARRAY<STRUCT<
        contractSymbol: STRING, lastTradeDate: BIGINT, strike: DOUBLE, lastPrice: DOUBLE,
        bid: DOUBLE, ask: DOUBLE, change: DOUBLE, percentChange: DOUBLE, volume: DOUBLE,
        openInterest: DOUBLE, impliedVolatility: DOUBLE, inTheMoney: BOOLEAN,
        contractSize: STRING, currency: STRING>>
"""
OPTION_FIELDS = f"""
    optionChain: STRUCT<result: ARRAY<STRUCT<
        expirationDates: ARRAY<BIGINT>,
        options: ARRAY<STRUCT<expirationDate: BIGINT, calls: {_CONTRACTS}, puts: {_CONTRACTS}>>>>>
"""


def parse_options(responses: DataFrame) -> DataFrame:
    """Parse option chain responses into one row each.

    `answered` is true if the response contains a result. `offered` lists the available expiration
    dates in epoch seconds. `calls` and `puts` hold the contracts that expire on `expiry`.
    """
    results = F.when(F.col("unreadable").isNull(), F.col("document.optionChain.result"))
    result = F.get(results, 0)
    chain = F.get(result["options"], 0)
    return parse_response_body(responses, OPTION_FIELDS).select(
        "response_id",
        "symbol",
        "param",
        "fetched_at",
        "unreadable",
        F.coalesce(F.array_size(results) > 0, F.lit(False)).alias("answered"),
        F.array_compact(F.coalesce(result["expirationDates"], F.array())).alias(
            "offered"
        ),
        epoch_date(chain["expirationDate"]).alias("expiry"),
        F.coalesce(chain["calls"], F.array()).alias("calls"),
        F.coalesce(chain["puts"], F.array()).alias("puts"),
    )


def option_contracts(chains: DataFrame) -> DataFrame:
    """Flatten option chains to one row per call or put, with 14 fixed contract columns. Missing fields are null."""
    contracts_by_side = F.create_map(F.lit("call"), "calls", F.lit("put"), "puts")
    contract = F.col("contract")
    return (
        chains.select(
            "symbol", "expiry", F.explode(contracts_by_side).alias("side", "contracts")
        )
        .select(
            "symbol",
            "expiry",
            "side",
            F.posexplode("contracts").alias("position", "contract"),
        )
        .select(
            "symbol",
            "expiry",
            "side",
            "position",
            contract["contractSymbol"].alias("contract_symbol"),
            F.timestamp_seconds(contract["lastTradeDate"]).alias("last_trade_date"),
            contract["strike"].alias("strike"),
            contract["lastPrice"].alias("last_price"),
            contract["bid"].alias("bid"),
            contract["ask"].alias("ask"),
            contract["change"].alias("change"),
            contract["percentChange"].alias("percent_change"),
            contract["volume"].try_cast("long").alias("volume"),
            contract["openInterest"].try_cast("long").alias("open_interest"),
            contract["impliedVolatility"].alias("implied_volatility"),
            contract["inTheMoney"].alias("in_the_money"),
            contract["contractSize"].alias("contract_size"),
            contract["currency"].alias("currency"),
        )
    )
