"""Language identification by selecting the character model with the lowest per-character cross-entropy.

Two components are calibrated on held-out labelled texts. The first converts the differences
between the models' cross-entropies into the probability that the prediction is correct. The
second is the expected cross-entropy for each language and text length; a text far above it is
rejected as belonging to none of the trained languages.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.functions.chance import uniform
from skerry.llm.batches import text_slices
from skerry.llm.kneser_ney import (
    CharacterModel,
    count_ngrams,
    cross_entropies,
    estimate_models,
)
from skerry.llm.rows import to_valid_utf8
from skerry.runtime import ScratchSpace

UNDETERMINED = "und"
ORDER = 5
MAX_NGRAMS = 2_000_000
MAX_LANGUAGES = 1000
MAX_CALIBRATION = 5000
CALIBRATION_SHARE = 0.1
REJECTION_RATE = 0.002
# Lower bounds that prevent a small calibration sample from making the rejection rule too strict.
MIN_SPREAD_BITS, MIN_DEVIATIONS = 0.05, 4.0
PREDICTION_SCHEMA = (
    "language STRING, confidence DOUBLE, cross_entropy DOUBLE, rejected BOOLEAN"
)


def _score_texts(
    models: Sequence[CharacterModel], texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    chunk_scores = [
        cross_entropies(models, texts[row_slice].to_pylist(), order)
        for row_slice in text_slices(texts)
    ]
    return tuple(map(np.concatenate, zip(*chunk_scores)))


def _posterior(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float, length_exponent: float
) -> np.ndarray:
    """Compute each language's posterior probability.

    Characters are not independent, so evidence can grow sublinearly with text length.
    """
    odds = np.exp2(
        -sharpness
        * lengths[:, None] ** length_exponent
        * (entropies - entropies.min(axis=1, keepdims=True))
    )
    return odds / odds.sum(axis=1, keepdims=True)


class Calibration(NamedTuple):
    """Parameters for confidence scores and the cross-entropy rejection threshold. The defaults reject nothing."""

    usual: np.ndarray
    sharpness: float = 0.5
    growth: float = 1.0
    variances: tuple[float, float] = (1.0, 0.0)
    max_deviations: float = np.inf

    @classmethod
    def fit(
        cls,
        entropies: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        rejection_rate: float,
    ) -> Calibration:
        """Fit the calibration. `labels` holds the column index in `entropies` of each text's true language."""
        row_indices = np.arange(len(labels))
        num_languages = entropies.shape[1]

        def log_loss(params: tuple[float, float]) -> float:
            return -np.log(
                _posterior(entropies, lengths, *params)[row_indices, labels] + 1e-4
            ).sum()

        sharpness, length_exponent = min(
            itertools.product(0.5 ** np.arange(0, 8, 0.5), (1.0, 0.75, 0.5)),
            key=log_loss,
        )
        label_entropies = entropies[row_indices, labels]
        medians = np.array(
            [
                np.median(label_entropies[labels == i]) if i in labels else np.inf
                for i in range(num_languages)
            ]
        )
        # Model the variance of a text's mean as a constant topic term plus sampling noise proportional to 1 / length.
        design_matrix = np.column_stack([np.ones(len(label_entropies)), 1 / lengths])
        topic_var, sampling_var = np.linalg.lstsq(
            design_matrix, (label_entropies - medians[labels]) ** 2
        )[0]
        fitted = cls(
            medians,
            sharpness,
            length_exponent,
            (max(topic_var, MIN_SPREAD_BITS**2), max(sampling_var, 1.0)),
        )
        threshold = np.quantile(
            fitted.deviations(label_entropies, lengths, labels),
            1 - rejection_rate,
            method="higher",
        )
        return fitted._replace(max_deviations=max(threshold, MIN_DEVIATIONS))

    def deviations(
        self, entropy: np.ndarray, lengths: np.ndarray, language_indices: np.ndarray
    ) -> np.ndarray:
        topic_var, sampling_var = self.variances
        return (entropy - self.usual[language_indices]) / np.sqrt(
            topic_var + sampling_var / lengths.clip(1)
        )


def _calibrate(
    models: dict[str, CharacterModel],
    languages: list[str],
    texts: DataFrame,
    order: int,
    rejection_rate: float,
) -> Calibration:
    """Calibrate for `languages` on a bounded sample of held-out `texts`. `models` covers a subset of `languages`."""
    language_indices = np.array([languages.index(language) for language in models], int)
    default = Calibration(np.full(len(languages), np.inf))
    if not models:
        return default

    @F.arrow_udf("ARRAY<DOUBLE>")
    def score_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            list(np.column_stack(_score_texts(list(models.values()), batch, order)))
        )

    rows = sorted(
        texts.filter(F.col("language").isin(list(models)))
        .select("language", score_batch("text"))
        .collect()
    )
    rows = [
        (list(models).index(language), *values)
        for language, values in rows
        if values[-1]
    ]
    if not rows:
        return default
    samples = np.array(rows)
    fitted = Calibration.fit(
        samples[:, 1:-1], samples[:, -1], samples[:, 0].astype(int), rejection_rate
    )
    default.usual[language_indices] = fitted.usual
    return fitted._replace(usual=default.usual)


class LanguageIdentifier(NamedTuple):
    """A calibrated language classifier with one Kneser-Ney character model per language."""

    models: dict[str, CharacterModel]
    order: int
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        order: int = ORDER,
        max_ngrams: int = MAX_NGRAMS,
        max_calibration: int = MAX_CALIBRATION,
        rejection_rate: float = REJECTION_RATE,
        seed: int = 0,
    ) -> LanguageIdentifier:
        """Train on the full `text` of each row in `docs` with a non-null `lang`, without deduplicating rows.

        The models keep the most frequent n-grams, at most `max_ngrams` in total. Calibration uses
        at most `max_calibration` texts and targets a false rejection rate of about `rejection_rate`.
        Calibration texts are scored by models trained without those texts or their duplicates.
        """
        if order < 2:
            raise ValueError("order must be 2 or more")
        labelled = docs.select(
            F.col("lang").alias("language"), to_valid_utf8("text").alias("text")
        ).dropna()
        language_counts = (
            labelled.groupBy("language").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(language_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
        ngrams_per_order = max_ngrams // (order * max(len(language_counts), 1))
        holdout_fraction = min(
            CALIBRATION_SHARE,
            max_calibration / max(sum(count for _, count in language_counts), 1),
        )
        split_docs = labelled.withColumn(
            "held_back", uniform(seed, "calibration", "text") < holdout_fraction
        )
        with ScratchSpace(docs.sparkSession) as scratch:
            counts = scratch.table(count_ngrams(split_docs, order))
            models = estimate_models(counts, order, ngrams_per_order)
            calibration_models = estimate_models(
                counts.filter(~F.col("held_back")), order, ngrams_per_order
            )
            holdout = scratch.table(
                split_docs.filter("held_back").select("language", "text").distinct()
            )
            draw = uniform(seed, "calibration order", "language", "text").alias("draw")
            cutoff = (
                holdout.select(draw)
                .orderBy("draw")
                .limit(max_calibration)
                .agg(F.max("draw"))
                .first()[0]
            )
            calibration = _calibrate(
                calibration_models,
                list(models),
                holdout.filter(draw <= cutoff),
                order,
                rejection_rate,
            )
        return cls(models, order, calibration)

    def identify(self, text: Column | str) -> Column:
        """Predict the language of each full text, returning a `PREDICTION_SCHEMA` struct.

        The fields are the most likely `language`, its `confidence` (0 to 1) among the trained
        languages, its `cross_entropy` in bits per character, and whether the prediction is `rejected`.

        The prediction depends only on the text. Ties resolve to the first language in code point order.
        Null texts and texts with no letters are labelled 'und' and rejected, with confidence 0 and
        null cross-entropy. The same applies to every text if no models were trained.
        """
        defaults = {
            "language": UNDETERMINED,
            "confidence": 0.0,
            "cross_entropy": None,
            "rejected": True,
        }
        if not self.models:
            return F.struct(
                [F.lit(value).alias(name) for name, value in defaults.items()]
            ).cast(f"STRUCT<{PREDICTION_SCHEMA}>")
        languages = np.array(list(self.models), object)
        calibration = self.calibration

        @F.arrow_udf(PREDICTION_SCHEMA)
        def predict(texts: pa.Array) -> pa.Array:
            entropies, lengths = _score_texts(
                list(self.models.values()), texts, self.order
            )
            best_indices = entropies.argmin(axis=1)
            min_entropies = entropies.min(axis=1)
            confidence = _posterior(
                entropies, lengths, calibration.sharpness, calibration.growth
            ).max(axis=1)
            rejected = (
                calibration.deviations(min_entropies, lengths, best_indices)
                > calibration.max_deviations
            )
            has_letter = pc.match_substring_regex(texts, r"\pL")
            results = languages[best_indices], confidence, min_entropies, rejected
            columns = [
                pc.if_else(has_letter, pa.array(values), default)
                for values, default in zip(results, defaults.values())
            ]
            return pa.StructArray.from_arrays(columns, list(defaults))

        return predict(to_valid_utf8(text))
