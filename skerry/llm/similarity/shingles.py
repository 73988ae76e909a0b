"""Convert texts to sets of hashed word n-grams (shingles) and fixed-size MinHash sketches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLES = 128
SKETCH_SCHEMA = "digest BINARY, size INT, tokens ARRAY<INT>, marks BINARY"
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_SIZE = 2048


def shingle_set(text: bytes, ngram_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the word n-grams in `text`, split on whitespace.

    A text with fewer than `ngram_size` words, including an empty one, produces a single shingle of all its words.
    """
    words = text.split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = np.ones(max(len(words) - ngram_size + 1, 1), np.uint64)
    for offset in range(min(ngram_size, len(words))):
        shingles *= _HASH_BASE
        shingles += hashes[offset : offset + len(shingles)]
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def _minhash_samples(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the shingle with the minimum hash for each random multiplier.

    The probability that two sets agree on a sample equals their Jaccard similarity.
    """
    rows = np.arange(len(multipliers))
    min_hashes = np.full(len(multipliers), np.inf)
    samples = np.zeros(len(multipliers), np.uint64)
    for start in range(0, len(shingles), _BLOCK_SIZE):
        block = shingles[start : start + _BLOCK_SIZE]
        hashes = multipliers * (block >> 32).astype(np.uint32)
        min_idx = hashes.argmin(axis=1)
        samples = np.where(hashes[rows, min_idx] < min_hashes, block[min_idx], samples)
        min_hashes = np.minimum(min_hashes, hashes[rows, min_idx])
    return samples


def as_bytes(text: Column | str) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def minhash_sketch(text: Column | str, ngram_size: int, seed: int) -> Column:
    """Compute the MinHash sketch of each text's shingle set as a `SKETCH_SCHEMA` struct.

    `digest` is a 128-bit fingerprint of the set, `tokens` holds `SAMPLES` independent MinHash samples,
    and `marks` holds the low byte of each token, which is enough to estimate similarity (b-bit MinHash).
    """
    multipliers = (
        np.random.default_rng(seed).integers(
            1 << 32, size=(SAMPLES, 1), dtype=np.uint32
        )
        | 1
    )

    @F.arrow_udf(SKETCH_SCHEMA)
    def shingle_sketch(texts: pa.Array) -> pa.Array:
        digests, sizes, tokens = [], [], []
        for value in texts:
            shingles = shingle_set(value.as_py(), ngram_size)
            digests.append(xxhash.xxh3_128_digest(shingles))
            sizes.append(len(shingles))
            tokens.append(
                (_minhash_samples(shingles, multipliers) * _HASH_BASE >> 32).astype(
                    np.int32
                )
            )
        low_bytes = [signature.astype(np.uint8).tobytes() for signature in tokens]
        columns = [
            pa.array(digests),
            pa.array(sizes, pa.int32()),
            pa.array(tokens),
            pa.array(low_bytes),
        ]
        return pa.StructArray.from_arrays(
            columns, ["digest", "size", "tokens", "marks"]
        )

    return shingle_sketch(as_bytes(text))
