"""Count-based corpus statistics: next-word probabilities, losses, n-gram counts and word vectors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.functions.tokens import WORD_WINDOW
from skerry.numerics import arrays
from skerry.operators.context_runs import Run, backwards, over_runs
from skerry.operators.corpus import each_token, preceding, token_counts, word_pieces
from skerry.operators.joins import attach
from skerry.operators.word_vectors import CONTEXT_RADIUS, token_vectors
from skerry.runtime import materialize
from skerry.sources.tables import read_table

# HyperLogLog sketches with 2**15 buckets have a standard error of about 0.6%.
SKETCH_BITS = 15
LOSS_SCHEMA = (
    "context_length INT, windows BIGINT, contexts BIGINT, loss DOUBLE, "
    "unfinished ARRAY<STRUCT<context STRING, token STRING, occurrences BIGINT>>"
)


def _next_word_counts(tokens: DataFrame, max_context_length: Column) -> DataFrame:
    """Count `each_token` rows by context and token, for context lengths 0 to `max_context_length`."""
    context = F.concat_ws(" ", preceding(F.col("context_length")))
    return (
        tokens.withColumn(
            "context_length", F.explode(F.sequence(F.lit(0), max_context_length))
        )
        .groupBy("context_length", context.alias("context"), "token")
        .agg(F.count("*").alias("occurrences"))
    )


def _fill_missing_counts(
    spark: SparkSession, key_col: str, key_values: Sequence[int], df: DataFrame
) -> DataFrame:
    """Return one row of `df` per value in `key_values`, with zero counts for missing keys."""
    expected_keys = spark.range(1).select(
        F.explode(F.lit(list(key_values))).alias(key_col)
    )
    count_cols = [column for column, dtype in df.dtypes if dtype == "bigint"]
    return expected_keys.join(df, key_col, "left").fillna(0, subset=count_cols)


def next_word_table(spark: SparkSession, source: str, *, longest: int = 2) -> DataFrame:
    """Estimate next-token probabilities for every context of up to `longest` tokens."""
    tokens = each_token(word_pieces(read_table(spark, source, "play_scripts"), longest))
    counts = materialize(_next_word_counts(tokens, F.least("at", F.lit(longest))))
    keys = ["context_length", "context"]
    totals = counts.groupBy(keys).agg(F.sum("occurrences").alias("events"))
    return attach(counts, totals, keys).select(
        *counts.columns, (F.col("occurrences") / F.col("events")).alias("probability")
    )


def _compute_partial_losses(run: Run) -> Iterator[pa.RecordBatch]:
    """Yield per-length totals for contexts contained in a run, with boundary context counts in `unfinished`."""
    for level in run.levels():
        is_boundary = level.at_edge[level.context]
        counts = level.occurrences[~is_boundary]
        context_totals = np.bincount(level.context, level.occurrences)
        boundary_counts = pa.record_batch(
            run.spelled(level, is_boundary)
            | {"occurrences": level.occurrences[is_boundary]}
        )
        yield pa.record_batch(
            {
                "context_length": pa.array([level.length], pa.int32()),
                "windows": [int(counts.sum())],
                "contexts": [int((~level.at_edge).sum())],
                "loss": [
                    float(
                        counts
                        @ np.log(context_totals[level.context[~is_boundary]] / counts)
                    )
                ],
                "unfinished": arrays.to_list_array(
                    boundary_counts.to_struct_array(), [len(boundary_counts)]
                ),
            }
        )


def next_word_loss(
    spark: SparkSession, source: str, *, window: int = WORD_WINDOW
) -> DataFrame:
    """Compute the training loss of count-based next-word models for each context length.

    A context that occurs n times, with next-token counts c, contributes n ln n - sum(c ln c) to
    the total loss, so the windows never need to be joined back to their probabilities. They are
    shuffled once for all context lengths.
    """

    def x_log_x(count: Column) -> Column:
        return count * F.log(count)

    tokens = each_token(
        word_pieces(read_table(spark, source, "play_scripts"), window), window
    )
    windows = tokens.select(
        backwards(window, " "), "token", "script_id", F.lit(1).alias("count")
    )
    partial_losses = over_runs(windows, " ", _compute_partial_losses, LOSS_SCHEMA)
    total_count = F.sum("occurrences")
    losses = (
        partial_losses.select("context_length", F.inline("unfinished"))
        .groupBy("context_length", "context", "token")
        .agg(total_count.alias("occurrences"))
        .groupBy("context_length", "context")
        .agg(
            total_count.alias("windows"),
            (x_log_x(total_count) - F.sum(x_log_x(F.col("occurrences")))).alias("loss"),
        )
        .select("context_length", "windows", F.lit(1).alias("contexts"), "loss")
        .unionByName(partial_losses.drop("unfinished"))
        .groupBy("context_length")
        .agg(
            F.sum("windows").alias("windows"),
            F.sum("contexts").alias("contexts"),
            (F.sum("loss") / F.sum("windows")).alias("loss"),
        )
    )
    losses_by_length = _fill_missing_counts(
        spark, "context_length", range(window + 1), losses
    )
    return losses_by_length.withColumn("perplexity", F.exp("loss"))


def corpus_size_approx(
    spark: SparkSession, source: str, *, lengths: Sequence[int] = (1, 2, 3, 10)
) -> DataFrame:
    """Estimate the number of distinct n-grams of each length in the corpus.

    Only fixed-size HyperLogLog sketches are shuffled, never the n-grams themselves.
    """
    chunks = word_pieces(read_table(spark, source, "play_scripts"), max(lengths) - 1)
    context_length = F.col("sequence_length") - 1
    ngram_hash = F.xxhash64(preceding(context_length), "token")
    # The single-element explode stops the hash from being inlined into the aggregate, which would copy a chunk per row.
    ngram_counts = (
        each_token(chunks)
        .withColumn("sequence_length", F.explode(F.lit(list(lengths))))
        .filter(F.col("at") >= context_length)
        .select("sequence_length", F.explode(F.array(ngram_hash)).alias("sequence"))
        .groupBy("sequence_length")
        .agg(
            F.count("*").alias("total"),
            F.hll_sketch_estimate(F.hll_sketch_agg("sequence", SKETCH_BITS)).alias(
                "distinct_estimate"
            ),
        )
    )
    return _fill_missing_counts(spark, "sequence_length", lengths, ngram_counts)


def word_vectors(
    spark: SparkSession, source: str, *, dimensions: int = 300, seed: int = 0
) -> DataFrame:
    """Learn an embedding for each token, so that tokens with similar contexts have similar vectors."""
    scripts = read_table(spark, source, "play_scripts")
    counts = token_counts(word_pieces(scripts))
    return token_vectors(word_pieces(scripts, CONTEXT_RADIUS), counts, dimensions, seed)
