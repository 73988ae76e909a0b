"""Split R-hat and effective sample size of Markov chains, using every draw and every lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skerry.functions.arithmetic import integer_divide
from skerry.operators.autocorrelation import lagged_products
from skerry.operators.distributions import sample_variance
from skerry.operators.ordering import with_position
from skerry.runtime import materialize

BLOCK_LENGTH = 65_536
MIN_CHAIN_LENGTH = 4
CHAIN_KEYS = ["run_id", "chain_no"]


def _truncated_chain_blocks(draws: DataFrame) -> DataFrame:
    """Split chains into blocks of `values`, truncating each chain to `n`, its run's shortest chain length."""
    sorted_draws = F.sort_array(F.collect_list(F.struct("position", "value")))
    indexed = with_position(draws, ["draw_no"], CHAIN_KEYS)
    min_lengths = indexed.groupBy("run_id").agg(F.min("group_size").alias("n"))
    remaining = F.col("n") - F.col("block") * BLOCK_LENGTH
    return (
        indexed.groupBy(
            *CHAIN_KEYS, integer_divide("position", BLOCK_LENGTH).alias("block")
        )
        .agg(sorted_draws["value"].alias("values"))
        .join(min_lengths, "run_id")
        .filter(remaining > 0)
        .withColumn(
            "values",
            F.slice("values", 1, F.least(remaining, F.lit(BLOCK_LENGTH)).cast("int")),
        )
    )


def _chain_moments(blocks: DataFrame) -> DataFrame:
    """Compute the mean and variance of each chain and of its `first` and `last` halves."""
    position = F.col("block") * BLOCK_LENGTH + F.col("at")
    half_length = integer_divide("n", 2)
    segments = {
        "whole": F.col("value"),
        "first": F.when(position < half_length, F.col("value")),
        "last": F.when(position >= F.col("n") - half_length, F.col("value")),
    }
    moments = [
        F.struct(
            F.avg(values).alias("mean"), sample_variance(values).alias("variance")
        ).alias(name)
        for name, values in segments.items()
    ]
    values = blocks.select(
        *CHAIN_KEYS, "n", "block", F.posexplode("values").alias("at", "value")
    )
    return values.groupBy(*CHAIN_KEYS, "n").agg(*moments)


def _variances(chain_stats: DataFrame, length: Column, *segments: str) -> DataFrame:
    """Compute each run's mean `within` variance and `pooled` variance over the given chain segments."""
    between = F.coalesce(sample_variance(F.col("mean")), F.lit(0.0))
    return (
        chain_stats.select("run_id", "n", F.inline(F.array(*segments)))
        .groupBy("run_id", "n")
        .agg(
            F.count("*").alias("parts"),
            F.avg("variance").alias("within"),
            between.alias("between"),
        )
        .withColumn(
            "pooled",
            F.col("within") * F.try_divide(length - 1, length) + F.col("between"),
        )
        .drop("between")
    )


def _paired_autocorrelations(
    blocks: DataFrame, chain_stats: DataFrame, run_stats: DataFrame
) -> DataFrame:
    """Compute `pair`, the sum of the autocorrelations at lags 2k and 2k + 1, per run and `k`."""
    n = F.col("n")
    lag = F.col("first_lag") + F.col("at")
    centred = blocks.join(
        chain_stats.select(*CHAIN_KEYS, "whole.mean"), CHAIN_KEYS
    ).select(
        *CHAIN_KEYS,
        "block",
        F.least(n, F.lit(BLOCK_LENGTH)).alias("span"),
        F.ceil(n / BLOCK_LENGTH).alias("blocks"),
        F.transform("values", lambda value: value - F.col("mean")).alias("deviations"),
    )
    valid_runs = run_stats.filter((n >= MIN_CHAIN_LENGTH) & (F.col("within") > 0))
    covariances = (
        lagged_products(centred)
        .join(valid_runs, "run_id")
        .select(
            *run_stats.columns,
            "first_lag",
            F.posexplode("products").alias("at", "product"),
        )
        .filter((lag >= 1) & (lag < 2 * integer_divide(n, 2)))
        .groupBy("run_id", "within", "pooled", integer_divide(lag, 2).alias("k"))
        .agg(F.sum(F.col("product") / F.col("parts") / (n - lag)).alias("covariance"))
    )
    # The autocorrelation at lag 0 is 1 by definition, so the first pair has only one estimated lag.
    num_estimated = F.when(F.col("k") == 0, 1).otherwise(2)
    pair_sum = 2 - (num_estimated * F.col("within") - F.col("covariance")) / F.col(
        "pooled"
    )
    return covariances.select("run_id", "k", pair_sum.alias("pair"))


def _autocorrelation_times(pairs: DataFrame) -> DataFrame:
    """Compute each run's integrated autocorrelation `time`, 2 * sum(pair) - 1.

    Pairs after the first are clipped at zero and made non-increasing. The running minimum is
    computed within each chunk of pairs and then propagated across chunks.
    """
    chunk_keys = ["run_id", "stretch"]
    clipped = F.when(F.col("k") > 0, F.greatest("pair", F.lit(0.0)))
    running_minima = pairs.withColumn(
        "stretch", integer_divide("k", BLOCK_LENGTH)
    ).withColumn(
        "lowest", F.min(clipped).over(Window.partitionBy(chunk_keys).orderBy("k"))
    )
    chunks = materialize(
        running_minima.groupBy(chunk_keys).agg(
            F.sum(F.when(F.col("k") == 0, F.col("pair"))).alias("first"),
            F.min("lowest").alias("floor"),
            F.collect_list(F.when(F.col("lowest") > 0, F.col("lowest"))).alias("lows"),
        )
    )
    preceding_chunks = (
        Window.partitionBy("run_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    upper_bounds = chunks.select(
        *chunk_keys, F.min("floor").over(preceding_chunks).alias("ceiling")
    )
    capped_sum = F.aggregate(
        "lows",
        F.coalesce("first", F.lit(0.0)),
        lambda acc, x: acc + F.least(x, "ceiling"),
    )
    return (
        chunks.join(upper_bounds, chunk_keys)
        .groupBy("run_id")
        .agg((2 * F.sum(capped_sum) - 1).alias("time"))
    )


def diagnose_convergence(draws: DataFrame) -> DataFrame:
    """Compute `chains`, `chain_length`, `r_hat` and `n_eff` per run from deduplicated, non-null draws.

    `r_hat` and `n_eff` are null when the chains are too short or have zero variance.
    """
    n = F.col("n")
    blocks = materialize(_truncated_chain_blocks(draws))
    chain_stats = materialize(_chain_moments(blocks))
    run_stats = _variances(chain_stats, n, "whole")
    is_valid = (n >= MIN_CHAIN_LENGTH) & (F.col("within") > 0)
    r_hats = _variances(chain_stats, integer_divide(n, 2), "first", "last").select(
        "run_id",
        F.when(is_valid, F.sqrt(F.col("pooled") / F.col("within"))).alias("r_hat"),
    )
    autocorr_times = _autocorrelation_times(
        _paired_autocorrelations(blocks, chain_stats, run_stats)
    )
    return (
        run_stats.join(r_hats, "run_id")
        .join(autocorr_times, "run_id", "left")
        .select(
            "run_id",
            F.col("parts").cast("int").alias("chains"),
            n.alias("chain_length"),
            "r_hat",
            F.when(F.col("time") > 0, F.col("parts") * n / F.col("time")).alias(
                "n_eff"
            ),
        )
    )
