"""Lempel-Ziv phrase fingerprints for estimating compression-based similarity without compressing text pairs.

A text is parsed into the phrases of its LZ78 dictionary. The Jaccard
similarity of two phrase sets behaves like a compression distance (Raff and Nicholas, 2017), and
can be estimated from the smallest phrase hashes (bottom-k MinHash). No shuffle is required.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from skerry.llm.rows import to_valid_utf8

SIGNATURE_SIZE = 128


def lz78_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary of a text: each phrase is the shortest unseen prefix of the remaining input."""
    phrases: set[str] = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def _signature(text: str, size: int) -> np.ndarray:
    phrases = lz78_phrases(text)
    hashes = np.sort(
        np.fromiter(map(xxhash.xxh32_intdigest, phrases), np.uint32, len(phrases)).view(
            np.int32
        )
    )
    return np.unique(hashes[:size])


def fingerprint(text: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return the `size` smallest phrase hashes of each full text, as an ascending `ARRAY<INT>`.

    The result depends only on the text, so equal texts and duplicate rows get equal
    fingerprints, and no other column is read. Null or empty text gives an empty array. Time
    and memory are linear in the text length.
    """

    @F.arrow_udf("ARRAY<INT>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_signature(value.as_py(), size) for value in texts], pa.list_(pa.int32())
        )

    return compute_signatures(to_valid_utf8(text))


def likeness(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two phrase sets from their fingerprints of the given `size`.

    The smallest hashes of the union are a uniform sample of it, and the fingerprints show which
    sampled hashes are in each set. Two empty texts have similarity 1; a null fingerprint gives null.
    """
    sample = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
    intersection = F.array_intersect(sample, F.array_intersect(left, right))
    both_empty = F.array_size(left) + F.array_size(right) == 0
    return F.when(both_empty, 1.0).otherwise(
        F.array_size(intersection) / F.array_size(sample)
    )
