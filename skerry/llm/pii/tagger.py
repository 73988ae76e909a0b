"""Detect PII by combining validated regex matches with predictions from a CRF over word-shape features.

The CRF is trained on a small labelled dataset and sent to the executors. Tagging is a single pass
with no shuffle, and decodes whole texts in batches of about one megabyte.
"""

from __future__ import annotations

import ipaddress
import itertools
import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from skerry.functions.chance import random_key
from skerry.llm.batches import key_slices, text_slices
from skerry.llm.pii.crf import LinearChainCrf, LabelledSequences
from skerry.llm.pii.patterns import Span, extract_digits, is_card, find_pattern_spans
from skerry.llm.pii.shapes import FEATURE_BITS, tokenize
from skerry.llm.rows import to_valid_utf8

PATTERN_KINDS = ("email", "ip", "card", "phone")
MAX_EXAMPLES, MAX_EXAMPLE_CHARS = 10_000, 5000
MAX_KINDS = 32
EXAMPLES_PER_BATCH, EPOCHS = 100, 6
SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
    )
)


def _is_plausible(kind: str, value: str) -> bool:
    """Validate a predicted value's structure and checksum, since the CRF only sees local context."""
    if kind == "email":
        return all(
            re.search(pattern, value, re.IGNORECASE)
            for pattern in (r"@|\bat\b", r"\.|\bdot\b")
        )
    if kind == "ip":
        try:
            return bool(ipaddress.ip_address(value))
        except ValueError:
            return False
    if kind == "phone":
        return 7 <= len(extract_digits(value)) <= 15
    return kind != "card" or is_card(value)


def _encode_examples(
    examples: Sequence[Row], kinds: Sequence[str]
) -> LabelledSequences:
    """Encode examples with BIO labels: O = 0, B = 2k + 1, I = 2k + 2 for kind k. If spans overlap, keep the first."""
    tokens = tokenize([example.text for example in examples])
    labels = np.zeros(len(tokens.text), int)
    is_line_start = np.isin(np.arange(len(labels)), np.cumsum(tokens.chain_lengths))
    for text_slice in key_slices(tokens.text):
        for kind, start, end in examples[tokens.text[text_slice.start]].spans:
            indices = text_slice.start + np.flatnonzero(
                (tokens.end[text_slice] > start) & (tokens.start[text_slice] < end)
            )
            if len(indices) and not labels[indices].any():
                labels[indices] = (
                    2 * kinds.index(kind)
                    + 2
                    - (is_line_start[indices] | (indices == indices[0]))
                )
    return LabelledSequences(tokens.features, tokens.chain_lengths, labels)


class PiiTagger(NamedTuple):
    """A PII tagger holding the supported kinds, in output order, and the CRF that predicts them."""

    kinds: tuple[str, ...]
    model: LinearChainCrf

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        *,
        max_examples: int = MAX_EXAMPLES,
        max_chars: int = MAX_EXAMPLE_CHARS,
        seed: int = 0,
    ) -> PiiTagger:
        """Train on `labelled_df` (`text`, `spans`), where each span has a `kind` and code point `start` and `end`.

        Samples up to `max_examples` texts of 1 to `max_chars` characters. A null `spans` array is
        treated as empty, and incomplete spans are skipped. With no training examples, the tagger
        returns only regex matches.
        """
        span_structs = F.transform(
            "spans", lambda span: F.struct(span.kind, span.start, span.end)
        )
        valid_spans = F.filter(
            span_structs, lambda span: span.kind.isNotNull() & (span.start < span.end)
        )
        valid_df = labelled_df.where(F.length("text").between(1, max_chars))
        valid_df = valid_df.select(
            to_valid_utf8("text").alias("text"),
            F.coalesce(valid_spans, F.array()).alias("spans"),
        )
        examples = (
            valid_df.orderBy(random_key(seed, "examples", "text", "spans"))
            .limit(max_examples)
            .collect()
        )
        observed_kinds = {span.kind for example in examples for span in example.spans}
        kinds = (*PATTERN_KINDS, *sorted(observed_kinds.difference(PATTERN_KINDS)))
        if len(kinds) > MAX_KINDS:
            raise ValueError(f"the spans have more than {MAX_KINDS} kinds")

        label = np.arange(2 * len(kinds) + 1)
        is_continuation = (label > 0) & (label % 2 == 0)
        allowed = ~is_continuation | ((label[:, None] + 1) // 2 == label // 2)
        batches = [
            _encode_examples(batch, kinds)
            for batch in itertools.batched(examples, EXAMPLES_PER_BATCH)
        ]
        batches = [batch for batch in batches if len(batch.labels)]
        return cls(
            kinds, LinearChainCrf.fit(batches, 1 << FEATURE_BITS, allowed, EPOCHS)
        )

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans from each text's most likely label sequence."""
        tokens = tokenize(texts)
        labels = self.model.decode(tokens.features, tokens.chain_lengths)
        is_continuation = (labels > 0) & (labels % 2 == 0)
        starts = np.flatnonzero(labels % 2)
        ends = np.flatnonzero((labels > 0) & ~np.roll(is_continuation, -1))
        spans: list[list[Span]] = [[] for _ in texts]
        for first, last in zip(starts, ends, strict=True):
            span = Span(
                self.kinds[labels[first] // 2],
                int(tokens.start[first]),
                int(tokens.end[last]),
            )
            spans[tokens.text[first]].append(span)
        return spans

    def _combined(self, text: str, crf_spans: list[Span]) -> list[tuple]:
        pattern_spans = find_pattern_spans(text)
        covered = np.zeros(len(text) if crf_spans else 0, bool)
        for span in pattern_spans:
            covered[span.start : span.end] = True
        extra_spans = [
            (kind, start, end, False)
            for kind, start, end in crf_spans
            if not covered[start:end].any() and _is_plausible(kind, text[start:end])
        ]
        return sorted(
            [(*span, True) for span in pattern_spans] + extra_spans,
            key=lambda span: (self.kinds.index(span[0]), span[1]),
        )

    def _find(self, texts: pa.Array) -> list[list[tuple]]:
        batches = (texts[row_slice].to_pylist() for row_slice in text_slices(texts))
        return [
            self._combined(*pair)
            for batch in batches
            for pair in zip(batch, self.tag(batch))
        ]

    def spans(self, text: Column | str) -> Column:
        """Return the PII spans (`kind`, `start`, `end`, `by_pattern`) in each full text, ordered by kind, then start.

        Includes every span from `find_pattern_spans`, plus the CRF spans that do not overlap them.
        Offsets are in code points. The result depends only on the text, so duplicate rows get the
        same spans. Null or empty text has no spans.
        """

        @F.arrow_udf(from_arrow_type(SPANS_TYPE))
        def detect_pii(texts: pa.Array) -> pa.Array:
            return pa.array(self._find(texts), SPANS_TYPE)

        return detect_pii(to_valid_utf8(text))


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with its kind, such as `<email>`. Overlapping spans are merged, and null text stays null."""
    sorted_spans = F.array_sort(
        F.transform(spans, lambda span: F.struct(span.start, span.end, span.kind))
    )

    def redact_span(acc: Column, span: Column) -> Column:
        gap_text = F.substring(text, acc.end + 1, span.start - acc.end)
        segment = F.when(
            span.start >= acc.end, F.concat(gap_text, F.lit("<"), span.kind, F.lit(">"))
        ).otherwise("")
        return F.struct(
            F.concat(acc.text, segment).alias("text"),
            F.greatest(acc.end, span.end).alias("end"),
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return F.aggregate(
        sorted_spans,
        initial,
        redact_span,
        lambda acc: F.concat(acc.text, F.substr(text, acc.end + 1)),
    )
