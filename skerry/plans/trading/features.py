"""Feature tables for predicting a bar's direction from the preceding changes."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.functions.arithmetic import is_finite
from skerry.functions.chance import random_bucket, standard_normal
from skerry.functions.clock import years_back
from skerry.operators.bars import clean_daily_bars, latest_minute_bars
from skerry.operators.changes import (
    FEATURES,
    bar_return,
    build_daily_examples,
    long_series_features,
    short_series_features,
)
from skerry.operators.ordering import with_position
from skerry.operators.sampling import replicate_rows
from skerry.operators.versions import latest_per_key
from skerry.runtime import materialize, task_count
from skerry.sources.csv_bodies import csv_lines, rejection_reason
from skerry.sources.feature_files import (
    SYMBOL_FILE_SCHEMA,
    read_feature_files,
    write_symbol_files,
)
from skerry.sources.outputs import Outputs
from skerry.sources.responses import RESPONSE_VERSION, filter_responses
from skerry.sources.tables import read_table

FINISHED_SCHEMA = "symbol STRING, response_id BIGINT, folder STRING"


def _line_features(responses: DataFrame) -> DataFrame:
    partitioned = responses.repartition(task_count(responses.sparkSession), "symbol")
    valid_lines = csv_lines(partitioned, whole_volume=False).filter("ok")
    return short_series_features(valid_lines, ["symbol"], "line_no").select(
        "symbol", "line_no", "trade_date", *FEATURES, "target"
    )


def _export_pending(
    outputs: Outputs, responses: DataFrame, symbols_per_commit: int
) -> None:
    """Write feature files in batches for responses not yet in the `finished_symbols` manifest.

    Each batch overwrites the entire manifest, so it always references one file per symbol.
    """
    manifest_table = outputs.table("finished_symbols")
    manifest = manifest_table.read_paths(
        [commit.path for commit in manifest_table.commits()[-1:]], FINISHED_SCHEMA
    )
    pending = responses.join(manifest, ["symbol", "response_id"], "left_anti")
    num_batches = math.ceil(pending.count() / symbols_per_commit)
    for batch_index in range(num_batches):
        batch = pending.filter(
            random_bucket(num_batches, 0, "export", "symbol") == batch_index
        )
        folder = write_symbol_files(
            outputs.table("features"), _line_features(batch), "line_no"
        )
        updates = batch.select("symbol", "response_id", F.lit(folder).alias("folder"))
        manifest = outputs.publish(
            "finished_symbols",
            manifest.join(updates, "symbol", "left_anti").unionByName(updates),
        )
    if num_batches:
        outputs.publish(
            "retired_files", manifest_table.read_all(FINISHED_SCHEMA).subtract(manifest)
        )


def current_feature_rows(outputs: Outputs) -> DataFrame:
    """Read each symbol's current feature file, as written by `trade_features_from_csv`."""
    manifest = outputs.table("finished_symbols").read()

    def read_current_rows(folder: str) -> DataFrame:
        df = read_feature_files(outputs.spark, folder, SYMBOL_FILE_SCHEMA)
        return df.join(
            manifest.filter(F.col("folder") == folder), "symbol", "left_semi"
        )

    folders = [folder for (folder,) in manifest.select("folder").distinct().collect()]
    return reduce(DataFrame.unionByName, map(read_current_rows, folders))


def trade_features_from_csv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    symbols: Sequence[str] = (),
    symbols_per_commit: int = 50_000,
) -> DataFrame:
    """Convert each symbol's latest CSV download to a file with five change features and a next-day label.

    Processes all symbols unless `symbols` is given, and writes the files to `features`. The
    `finished_symbols` manifest records the location and source download of each symbol's current
    file, so a restart skips completed symbols. `retired_files` lists superseded files that can be
    expired. Also writes `skipped_lines` and `symbols_without_download`.
    """
    outputs = Outputs(spark, output)
    responses = filter_responses(read_table(spark, source, "api_responses"), "csv")
    requested_symbols = responses.select("symbol").distinct()
    if symbols:
        normalized_symbols = sorted({symbol.upper() for symbol in symbols})
        responses = responses.filter(F.col("symbol").isin(normalized_symbols))
        requested_symbols = spark.range(1).select(
            F.explode(F.lit(normalized_symbols)).alias("symbol")
        )
    valid_responses = responses.filter(rejection_reason().isNull()).select(
        "symbol", "body", *RESPONSE_VERSION
    )
    latest_responses = materialize(
        latest_per_key(valid_responses, ["symbol"], RESPONSE_VERSION)
    )
    invalid_lines = csv_lines(latest_responses).filter(~F.col("ok"))
    outputs.publish_all(
        {
            "skipped_lines": invalid_lines.select(
                "symbol", "response_id", "line_no", "bad_line"
            ),
            "symbols_without_download": requested_symbols.join(
                latest_responses, "symbol", "left_anti"
            ),
        }
    )
    _export_pending(outputs, latest_responses, symbols_per_commit)
    return _line_features(latest_responses)


def trade_features_from_bars(
    spark: SparkSession, source: str, output: str | None = None, *, years: int = 5
) -> DataFrame:
    """Build each symbol's feature file from the last `years` years of daily bars.

    Writes the files to `features`, replacing those from earlier runs. Then reads them back and
    reports the total row count and the number of rows with an infinite feature to `read_back`.
    """
    outputs = Outputs(spark, output)
    daily_bars = read_table(spark, source, "daily_bars")
    # Collect the cutoff to the driver so the filter below can be pushed down to the scan.
    (cutoff,) = daily_bars.agg(years_back(F.max("trade_date"), years)).first()
    recent_bars = clean_daily_bars(
        daily_bars.filter(F.col("trade_date") > F.lit(cutoff).cast("date"))
    )
    features = materialize(
        short_series_features(recent_bars, ["symbol"], "trade_date").select(
            "symbol", "trade_date", *FEATURES, "target"
        )
    )
    folder = write_symbol_files(outputs.table("features"), features, "trade_date")
    has_non_finite = ~reduce(and_, map(is_finite, FEATURES))
    read_back_stats = read_feature_files(spark, folder, SYMBOL_FILE_SCHEMA).agg(
        F.count("*").alias("rows"),
        F.count_if(has_non_finite).alias("rows_with_infinity"),
    )
    outputs.report("read_back", **read_back_stats.first().asDict())
    return features


def minute_features(spark: SparkSession, source: str) -> DataFrame:
    """Compute change features, bar returns and next-bar labels over each full minute series.

    Missing values are forward-filled, including across gaps and day boundaries.
    """
    minute_bars = materialize(
        latest_minute_bars(read_table(spark, source, "minute_bars"))
    )
    return long_series_features(minute_bars).dropna(subset=list(FEATURES))


def feature_rows_doubled(
    spark: SparkSession, source: str, *, doublings: int = 5
) -> DataFrame:
    """Return `2**doublings` copies of each daily example, for load testing a classifier."""
    examples = build_daily_examples(read_table(spark, source, "daily_bars"))
    return replicate_rows(examples, doublings).select(
        "symbol", "trade_date", "copy_no", *FEATURES, "target"
    )


def return_quantile_plot(
    spark: SparkSession, source: str, *, seed: int = 0
) -> DataFrame:
    """Build Q-Q plot data by pairing sorted daily returns with a sorted standard normal sample of equal size.

    The points fall on a straight line if returns are normally distributed, and deviate from it
    where the tails are heavier.
    """
    returns = materialize(
        clean_daily_bars(read_table(spark, source, "daily_bars"))
        .select("symbol", "trade_date", bar_return().alias("bar_return"))
        .filter(is_finite("bar_return"))
    )
    normal_sample = returns.select(
        standard_normal(seed, "quantile plot", "symbol", "trade_date").alias("normal")
    )
    observed = with_position(returns, ["bar_return", "symbol", "trade_date"])
    expected = with_position(normal_sample, ["normal"]).drop("group_size")
    return observed.join(expected, "position").select(
        "position", "symbol", "trade_date", "bar_return", "normal"
    )
