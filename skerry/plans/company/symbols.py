"""Lookup of all available data for selected symbols, parsing only their responses and pages."""

from __future__ import annotations

import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.operators import facts
from skerry.operators.joins import broadcast_if_small
from skerry.operators.panels import parse_symbol_list
from skerry.plans.company.fundamentals import FACT_TABLES
from skerry.plans.company.lookups import extract_identifiers
from skerry.plans.market.histories import dividends_and_splits
from skerry.plans.market.options import (
    current_chains,
    offered_expiries,
    parse_option_responses,
)
from skerry.runtime import materialize
from skerry.sources.pages import current_pages, screen_pages
from skerry.sources.tables import read_table


def _collect_ordered(
    order_col: str, value_col: str, condition: Column | bool = True
) -> Column:
    """Collect `value_col` from rows matching `condition` into an array sorted by `order_col`, keeping nulls."""
    return F.sort_array(
        F.collect_list(F.when(F.lit(condition), F.struct(order_col, value_col)))
    )[value_col]


class SymbolLookup:
    """Tables for the given `symbols` (case-insensitive), or by default for all symbols users have requested.

    `expiry` (YYYY-MM-DD) selects the option chains and defaults to each symbol's nearest available expiry.
    Malformed response bodies and pages are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        symbols: str | None = None,
        expiry: str | None = None,
    ):
        raw_tables = [
            read_table(spark, source, name) for name in ("api_responses", "quote_pages")
        ]
        if symbols is None:
            requested = read_table(spark, source, "download_requests").select(
                F.explode(parse_symbol_list("tickers"))
            )
            self._symbols = materialize(requested.toDF("symbol").distinct())
            symbols_df = broadcast_if_small(self._symbols)
            self._responses, self._pages = (
                df.join(symbols_df, "symbol", "left_semi") for df in raw_tables
            )
        else:
            self._symbols = spark.range(1).select(
                F.explode(parse_symbol_list(F.lit(symbols))).alias("symbol")
            )
            is_requested = F.col("symbol").isin(
                [symbol for (symbol,) in self._symbols.collect()]
            )
            self._responses, self._pages = (
                df.filter(is_requested) for df in raw_tables
            )
        self._expiry = None if expiry is None else datetime.date.fromisoformat(expiry)

    @cached_property
    def _options(self) -> DataFrame:
        return materialize(parse_option_responses(self._responses))

    @cached_property
    def _expiries(self) -> DataFrame:
        """Each symbol's available `expiries` and selected `expiry`. Raises if the requested expiry is unavailable."""
        offered = (
            offered_expiries(self._options)
            .filter("still_offered")
            .select("symbol", "expiry")
        )
        expiries_by_symbol = offered.unionByName(
            self._symbols, allowMissingColumns=True
        ).groupBy("symbol")
        expiries_by_symbol = materialize(
            expiries_by_symbol.agg(
                F.sort_array(F.collect_list("expiry")).alias("expiries")
            )
        )
        if self._expiry is None:
            return expiries_by_symbol.withColumn("expiry", F.get("expiries", 0))
        if (
            unmatched := expiries_by_symbol.filter(
                ~F.array_contains("expiries", self._expiry)
            )
            .orderBy("symbol")
            .first()
        ):
            available = ", ".join(map(str, unmatched.expiries)) or "none"
            raise ValueError(
                f"{unmatched.symbol} has no expiry {self._expiry}; on offer are: {available}"
            )
        return expiries_by_symbol.withColumn("expiry", F.lit(self._expiry))

    def _current_pages(self, kind: str) -> DataFrame:
        return current_pages(screen_pages(self._pages, kind))

    def chains(self) -> DataFrame:
        """Return the option contracts for each symbol's selected expiry, with all columns."""
        return current_chains(
            self._options.join(self._expiries, ["symbol", "expiry"], "left_semi")
        )

    def fact_tables(self) -> dict[str, DataFrame]:
        """Return the eight company fact tables, keyed by name."""
        return {
            name: extract(self._current_pages(kind))
            for name, (kind, extract) in FACT_TABLES.items()
        }

    def summary(self) -> DataFrame:
        """Return one row per symbol. Array sizes are bounded by the calendar (actions, expiries) or one response (chain)."""
        profiles = facts.profiles(self._current_pages("summary")).select(
            "symbol", "short_name", "sector", "price"
        )
        actions = (
            dividends_and_splits(self._responses)
            .groupBy("symbol")
            .agg(
                _collect_ordered("ts", "ex_date").alias("action_dates"),
                _collect_ordered("ts", "dividend").alias("dividends"),
                _collect_ordered("ts", "split").alias("splits"),
            )
        )
        side_aggs = [
            _collect_ordered("position", "contract_symbol", F.col("side") == side)
            for side in ("call", "put")
        ]
        contracts = (
            self.chains()
            .groupBy("symbol")
            .agg(*side_aggs)
            .toDF("symbol", "calls", "puts")
        )
        joined = self._symbols
        for df in (
            profiles,
            extract_identifiers(self._responses),
            actions,
            self._expiries,
            contracts,
        ):
            joined = joined.join(df, "symbol", "left")
        array_cols = [*actions.columns[1:], *contracts.columns[1:]]
        return joined.withColumns(
            {name: F.coalesce(name, F.array()) for name in array_cols}
        )


def symbol_lookups(
    spark: SparkSession,
    source: str,
    *,
    symbols: str | None = None,
    expiry: str | None = None,
) -> DataFrame:
    """Look up each symbol's company facts, identifier, dividends, splits, expiries and one option chain.

    Covers every symbol users have requested unless `symbols` is given. Raises ValueError if `expiry` is
    unavailable for any of them. Use `SymbolLookup` for the full chains and fact tables.
    """
    return SymbolLookup(spark, source, symbols, expiry).summary()
