"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), one per language.

    P(c | context) = (count(context + c) - discount) / count(context) + backoff(context) * P(c | shorter context)

Lower orders use continuation counts: the number of distinct characters that precede an n-gram.
All counts and totals are Spark aggregates over the whole corpus. The fitted models are sorted
hash arrays of bounded size: if a language has too many n-grams, the rarest are pruned and
their probability mass is added to the backoff weight.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skerry.llm.batches import text_slices, translate_code_points
from skerry.runtime import ScratchSpace

SPACE = ord(" ")
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# Character probability under the order-0 model, which is uniform over all Unicode code points.
UNIFORM_PROBABILITY = 1 / 0x110000
COUNTS_SCHEMA = "language STRING, held_back BOOLEAN, gram STRING, count BIGINT"
MAX_BUFFERED_NGRAMS = 500_000


def _normalise_character(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each row of code points. Rows of different lengths hash differently."""
    hashes = np.ones(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes *= HASH_BASE
        hashes += column
    return hashes


class Ngrams(NamedTuple):
    """Dictionary-encoded n-grams ending at each character in a batch of texts."""

    distinct: np.ndarray
    occurrences: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], order: int) -> Ngrams:
        """Extract n-grams after normalising the texts to lowercase words, each followed by one space.

        Any character other than a letter or mark separates words, and texts are left-padded with spaces.
        `distinct` has one row of code points per n-gram, `occurrences` indexes into those rows, and
        `lengths` holds the number of occurrences in each text.
        """
        code_points, lengths = translate_code_points(
            [f"{' ' * order}{text} " for text in texts], _normalise_character
        )
        offsets = np.cumsum(lengths) - lengths
        is_letter = code_points != SPACE
        is_predicted = is_letter | np.roll(is_letter, 1)
        keep_mask = is_predicted.copy()
        keep_mask[(offsets[:, None] + np.arange(order)).ravel()] = True
        windows = np.lib.stride_tricks.sliding_window_view(
            code_points[keep_mask], order
        )
        window_indices = np.flatnonzero(is_predicted[keep_mask][order - 1 :])
        encoded = pa.array(_hash_ngrams(windows)[window_indices]).dictionary_encode()
        occurrences = encoded.indices.to_numpy()
        distinct_indices = np.empty(len(encoded.dictionary), np.int64)
        distinct_indices[occurrences] = window_indices
        return cls(
            windows[distinct_indices],
            occurrences,
            np.add.reduceat(is_predicted, offsets, dtype=np.int64),
        )


class HashArray(NamedTuple):
    """A hash-to-value lookup table backed by arrays sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, values: np.ndarray) -> HashArray:
        unique_hashes, first_indices = np.unique(hashes, return_index=True)
        return cls(unique_hashes, values[first_indices].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class CharacterModel(NamedTuple):
    """The discounted probability of each n-gram given its context, and the backoff weight of each context."""

    shares: HashArray
    backoffs: HashArray


def cross_entropies(
    models: Sequence[CharacterModel], texts: Sequence[str], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per character for each text (rows) and model (columns), and each text's character count."""
    ngrams = Ngrams.of(texts, order)
    probs = np.full((len(models), len(ngrams.distinct)), UNIFORM_PROBABILITY)
    for start in reversed(range(order)):
        suffixes, suffix_indices = np.unique(
            _hash_ngrams(ngrams.distinct[:, start:]), return_inverse=True
        )
        contexts, context_indices = np.unique(
            _hash_ngrams(ngrams.distinct[:, start:-1]), return_inverse=True
        )
        for model_probs, model in zip(probs, models):
            model_probs *= model.backoffs.get(contexts, 1)[context_indices]
            model_probs += model.shares.get(suffixes, 0)[suffix_indices]
    is_nonempty = ngrams.lengths > 0
    offsets = (np.cumsum(ngrams.lengths) - ngrams.lengths)[is_nonempty]
    bits = np.zeros((len(texts), len(models)))
    for model_index, model_probs in enumerate(probs):
        bits[is_nonempty, model_index] = -np.add.reduceat(
            np.log2(model_probs).take(ngrams.occurrences), offsets
        )
    return bits / ngrams.lengths.clip(1)[:, None], ngrams.lengths


class _NgramCounter:
    """N-gram counts stored in arrays sorted by hash."""

    def __init__(self, order: int):
        self.hashes = np.zeros(0, np.uint64)
        self.counts = np.zeros(0, np.int64)
        self.spellings = np.zeros(0, f"U{order}")

    def add(self, ngrams: Ngrams) -> None:
        hashes = np.append(self.hashes, _hash_ngrams(ngrams.distinct))
        self.hashes, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        self.counts = np.bincount(
            inverse, np.append(self.counts, np.bincount(ngrams.occurrences))
        ).astype(np.int64)
        self.spellings = np.append(
            self.spellings, ngrams.distinct.view(self.spellings.dtype)
        )[first_indices]


def _flush_counters(
    counters: dict[tuple[str, bool], _NgramCounter],
) -> Iterator[pa.RecordBatch]:
    while counters:
        key, counter = counters.popitem()
        columns = [
            *(pa.repeat(value, len(counter.counts)) for value in key),
            counter.spellings,
            counter.counts,
        ]
        yield from pa.table(
            columns, ["language", "held_back", "gram", "count"]
        ).to_batches(10_000)


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count the highest-order n-grams in `texts` (`language`, `held_back`, `text`; all non-null).

    The result has the columns of `COUNTS_SCHEMA`. Each task pre-aggregates its partition and
    flushes its counts whenever it holds more than `MAX_BUFFERED_NGRAMS` n-grams.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = defaultdict(lambda: _NgramCounter(order))
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            texts_by_key = defaultdict(list)
            for row in chunk.to_pylist():
                texts_by_key[row["language"], row["held_back"]].append(row["text"])
            for key, group_texts in texts_by_key.items():
                counters[key].add(Ngrams.of(group_texts, order))
            if (
                sum(len(counter.counts) for counter in counters.values())
                > MAX_BUFFERED_NGRAMS
            ):
                yield from _flush_counters(counters)
        yield from _flush_counters(counters)

    partial_counts = texts.select("language", "held_back", "text").mapInArrow(
        count_partition, COUNTS_SCHEMA
    )
    return partial_counts.groupBy("language", "held_back", "gram").agg(
        F.sum("count").alias("count")
    )


def _count_all_orders(counts: DataFrame, order: int) -> DataFrame:
    highest_order = counts.groupBy("language", "gram").agg(
        F.sum("count").alias("count")
    )
    suffixes = F.array(
        [F.right("gram", F.lit(length)) for length in range(2, order + 1)]
    )
    distinct_suffixes = highest_order.select(
        "language", F.explode(suffixes).alias("gram")
    ).distinct()
    continuations = distinct_suffixes.groupBy(
        "language", F.substring("gram", 2, order).alias("gram")
    ).count()
    return highest_order.unionByName(continuations).withColumns(
        {"order": F.length("gram"), "band": F.ceil(F.log2("count"))}
    )


def _order_settings(ngrams: DataFrame, max_ngrams: int) -> DataFrame:
    """Compute the discount and the lowest count band that fits within `max_ngrams`, per language and order."""
    bands = ngrams.groupBy("language", "order", "band").agg(F.count("*").alias("grams"))
    running_total = F.sum("grams").over(
        Window.partitionBy("language", "order").orderBy(F.desc("band"))
    )
    singletons, doubletons = (
        F.sum(F.when(F.col("band") == band, F.col("grams")).otherwise(0)) + 1
        for band in (0, 1)
    )
    lowest_band = F.min(F.when(F.col("from_top") <= max_ngrams, F.col("band")))
    grouped = bands.withColumn("from_top", running_total).groupBy("language", "order")
    return grouped.agg(
        (singletons / (singletons + 2 * doubletons)).alias("discount"),
        lowest_band.alias("lowest_band"),
    )


def _build_model(table: pa.Table) -> CharacterModel:
    table = table.sort_by("order")
    ngram_hashes = []
    context_hashes = []
    for length in pc.unique(table["order"]).to_pylist():
        ngram_strings = (
            table["gram"].filter(pc.equal(table["order"], length)).to_pylist()
        )
        ngrams = (
            np.array(ngram_strings, f"U{length}").view(np.uint32).reshape(-1, length)
        )
        ngram_hashes.append(_hash_ngrams(ngrams))
        context_hashes.append(_hash_ngrams(ngrams[:, :-1]))
    return CharacterModel(
        HashArray.of(np.concatenate(ngram_hashes), table["share"].to_numpy()),
        HashArray.of(np.concatenate(context_hashes), table["backoff"].to_numpy()),
    )


def estimate_models(
    counts: DataFrame, order: int, max_ngrams: int
) -> Mapping[str, CharacterModel]:
    """Estimate one model per language in `counts`, with at most `max_ngrams` n-grams of each order.

    The models are collected to the driver, so the number of languages should be small.
    """
    context_window = Window.partitionBy("language", "order", "context")
    discounted = F.when(
        F.col("band") >= F.col("lowest_band"), F.col("count") - F.col("discount")
    )
    total = F.sum("count").over(context_window)
    with ScratchSpace(counts.sparkSession) as scratch:
        ngrams = scratch.table(_count_all_orders(counts, order))
        weighted = (
            ngrams.join(
                F.broadcast(_order_settings(ngrams, max_ngrams)), ["language", "order"]
            )
            .withColumn("context", F.left("gram", F.col("order") - 1))
            .withColumns(
                {
                    "share": discounted / total,
                    "backoff": 1 - F.sum(discounted).over(context_window) / total,
                }
            )
        )
        table = (
            weighted.select("language", "order", "gram", "share", "backoff")
            .dropna()
            .toArrow()
        )
    languages = sorted(pc.unique(table["language"]).to_pylist())
    return {
        language: _build_model(table.filter(pc.equal(table["language"], language)))
        for language in languages
    }
