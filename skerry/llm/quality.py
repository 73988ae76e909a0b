"""A text quality classifier based on dictionary compression.

One Zstandard dictionary is trained on text labelled good and another on text labelled bad. The main
feature is the normalised difference between the two compressed sizes, which logistic regression maps
to the probability that a text is good. The regression is fitted on held-out examples and accounts for
the two cases where a dictionary is less effective: very short text and repetitive text.

Training uses a bounded sample. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.functions.chance import random_key
from skerry.llm.rows import to_valid_utf8
from skerry.runtime import ScratchSpace

MAX_EXAMPLES = 10_000
MAX_SAMPLE_BYTES = 32 << 20
DICTIONARY_BYTES = 110 << 10
# Compress in short windows; in a long one, back-references to the text itself would outweigh the dictionary.
WINDOW_BYTES = 1024
FRAME_BYTES = 9
COMPRESSION_LEVEL = 3
RIDGE = 0.1
THRESHOLD = 0.3


def _split_windows(data: bytes) -> list[bytes]:
    return [
        data[start : start + WINDOW_BYTES]
        for start in range(0, len(data), WINDOW_BYTES)
    ]


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    """Train a dictionary of at most `size` bytes, falling back to the raw text if there is too little to train on."""
    windows = [window for text in texts for window in _split_windows(text)]
    try:
        return zstandard.train_dictionary(size, windows, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(windows)[:DICTIONARY_BYTES]


def _compression_features(
    texts: Iterable[bytes], dictionaries: Sequence[bytes]
) -> np.ndarray:
    """Compute each text's normalised size difference (positive favours good), compression ratio and length factor."""
    bad_codec, good_codec = (
        zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        )
        for dictionary in dictionaries
    )

    def measure_sizes(text: bytes) -> tuple[int, ...]:
        windows = _split_windows(text)
        return len(text), *(
            sum(len(codec.compress(window)) - FRAME_BYTES for window in windows)
            for codec in (bad_codec, good_codec)
        )

    raw_size, bad_size, good_size = (
        np.array([measure_sizes(text) for text in texts], float).reshape(-1, 3).T
    )
    size_diff = (bad_size - good_size) / (bad_size + good_size + 1)
    return np.column_stack(
        [
            size_diff,
            (np.minimum(bad_size, good_size) + 1) / (raw_size + 1),
            (raw_size + 16) ** -0.5,
        ]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Calibration(NamedTuple):
    """Logistic regression on degree-2 polynomial features, with inputs clipped to the fitted range."""

    bounds: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None = None

    @classmethod
    def fit(cls, features: np.ndarray, targets: np.ndarray) -> Calibration:
        """Maximise the likelihood with Newton's method. An L2 penalty keeps the weights finite on separable data."""
        samples = features if len(features) else np.zeros((1, features.shape[1]))
        bounds = np.quantile(samples, [0.005, 0.995], axis=0)
        clipped = np.clip(samples, *bounds)
        model = cls(bounds, clipped.mean(axis=0), clipped.std(axis=0) + 1e-9)
        terms = model.terms(features)
        weights = np.zeros(terms.shape[1])
        for _ in range(100):
            probs = _logistic(terms @ weights)
            hessian = (terms.T * (probs * (1 - probs))) @ terms + RIDGE * np.eye(
                len(weights)
            )
            step = np.linalg.solve(
                hessian, terms.T @ (probs - targets) + RIDGE * weights
            )
            weights -= step / max(1.0, np.abs(step).max())
            if np.abs(step).max() < 1e-9:
                break
        return model._replace(weights=weights)

    def terms(self, features: np.ndarray) -> np.ndarray:
        scaled = (np.clip(features, *self.bounds) - self.centre) / self.spread
        factors = [np.ones(len(scaled)), *scaled.T]
        return np.column_stack(
            [a * b for a, b in itertools.combinations_with_replacement(factors, 2)]
        )

    def chance(self, features: np.ndarray) -> np.ndarray:
        return _logistic((self.terms(features) * self.weights).sum(axis=1))


def _sample_texts_by_label(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int, seed: int
) -> list[list[bytes]]:
    """Return the distinct bad and good texts from a uniform sample, in random order."""
    valid_df = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    matched_df = valid_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_df = matched_df.orderBy(
        random_key(seed, "quality examples", "doc_id"), "quality"
    ).limit(max_examples)
    texts_df = docs.select("doc_id", "text").join(F.broadcast(sampled_df), "doc_id")
    size = F.octet_length("text")
    sample_key = random_key(seed, "quality order", "text")
    with ScratchSpace(docs.sparkSession) as scratch:
        examples_df = scratch.table(
            texts_df.filter(size.between(1, max_bytes))
            .select("quality", "text")
            .distinct()
        )
        selected_keys, remaining_bytes = [], max_bytes
        for key, num_bytes in sorted(
            examples_df.groupBy(sample_key).agg(F.sum(size)).collect()
        ):
            if num_bytes <= remaining_bytes:
                selected_keys.append(key)
                remaining_bytes -= num_bytes
        is_selected = F.array_contains(
            F.from_json(F.lit(str(selected_keys)), "ARRAY<BIGINT>"), sample_key
        )
        rows = sorted(
            examples_df.filter(is_selected)
            .select(sample_key, "quality", to_valid_utf8("text").cast("binary"))
            .collect()
        )
    return [
        [bytes(text) for _, quality, text in rows if quality == label]
        for label in (0, 1)
    ]


class CompressionClassifier(NamedTuple):
    """A classifier holding the bad and good dictionaries and the calibration that maps features to probabilities."""

    dictionaries: tuple[bytes, ...]
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = MAX_EXAMPLES,
        max_bytes: int = MAX_SAMPLE_BYTES,
        seed: int = 0,
    ) -> CompressionClassifier:
        """Train on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `quality`: 1 good, 0 bad).

        The sample is capped at `max_examples` whole texts and `max_bytes` bytes. Half of each class
        trains its dictionary and the other half is held out for calibration. Texts are deduplicated
        to prevent leakage between the halves. Null labels and labels with missing or empty text
        are ignored. With no training examples, every score is 0.5.
        """
        texts_by_label = _sample_texts_by_label(
            docs, labels, max_examples, max_bytes, seed
        )
        # Use the same size for both dictionaries to avoid a bias towards the majority class.
        dictionary_size = min(
            DICTIONARY_BYTES,
            *(sum(map(len, texts[::2])) // 2 for texts in texts_by_label),
        )
        dictionaries = tuple(
            _train_dictionary(texts[::2], dictionary_size) for texts in texts_by_label
        )
        bad_holdout, good_holdout = (texts[1::2] for texts in texts_by_label)
        targets = np.repeat([0.0, 1.0], [len(bad_holdout), len(good_holdout)])
        return cls(
            dictionaries,
            Calibration.fit(
                _compression_features(bad_holdout + good_holdout, dictionaries), targets
            ),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability, from 0 to 1, that each full text is good.

        The score depends only on the text, so identical texts score the same. Null is treated as empty
        text, which favours neither dictionary and scores like the shortest neutral texts.
        """

        @F.arrow_udf("DOUBLE")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.calibration.chance(
                    _compression_features(
                        (value.as_py() for value in texts), self.dictionaries
                    )
                )
            )

        return predict_quality(to_valid_utf8(text).cast("binary"))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter `docs` to rows whose `text` scores at least `threshold`, preserving all columns."""
        return docs.filter(self.score("text") >= threshold)
