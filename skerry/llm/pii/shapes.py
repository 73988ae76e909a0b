"""Vectorized tokenization and word-shape feature extraction.

A token is a run of alphanumeric characters or of a single symbol. Its shape encodes its letter case
or mix of digits, its approximate length, and whether it is adjacent to the previous token. Only a
few cue words are matched by spelling, so the model generalizes across vocabularies.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from skerry.llm.batches import translate_code_points

FEATURE_BITS = 16
# Each template combines the shapes at these relative token offsets into one feature.
TEMPLATES = ((0,), (-1, 0), (0, 1), (-2, -1), (1, 2), (-1, 0, 1), (-3,), (-2,), (3,))
CONTEXT_RADIUS = 3
# Words of up to eight letters that signal either PII or a non-PII number.
CUE_WORDS = (
    "mr mrs ms dr prof herr frau madame dear name is regards at dot com org net tel phone fax call ssn card "
    "token key secret password bearer order isbn version commit"
).split()

LOWER, UPPER, DIGIT, NOT_HEX = 1, 2, 4, 8
_WORD = ord("a")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _ascii_table(*entries: tuple[str, int], otherwise: np.ndarray) -> np.ndarray:
    table = otherwise.astype(np.uint8)
    for characters, value in entries:
        table[list(characters.encode())] = value
    return table


_RUN_KIND = _ascii_table(
    (string.ascii_letters + string.digits, _WORD), otherwise=np.arange(128)
)
_FLAGS = _ascii_table(
    (string.ascii_lowercase, LOWER | NOT_HEX),
    (string.ascii_uppercase, UPPER | NOT_HEX),
    ("abcdef", LOWER),
    ("ABCDEF", UPPER),
    (string.digits, DIGIT),
    otherwise=np.zeros(128),
)
_CUE_CODES = np.sort(np.array(CUE_WORDS, "S8").view("<u8"))
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)] + [0], np.uint64)
_LOWERCASE_MASK = np.uint64(0x2020202020202020)


class Tokens(NamedTuple):
    """Tokens in reading order, with their source `text` index, offsets, and one row of `features` per template.

    Each line is a separate CRF sequence, and `chain_lengths` holds the token count of each.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    chain_lengths: np.ndarray


def _as_ascii(character: str) -> str:
    """Map a character to an ASCII character of the same shape class."""
    if character.isspace():
        return "\n" if character == "\n" else " "
    if character.isascii():
        return character
    category = unicodedata.category(character)
    return (
        "X"
        if category in ("Lu", "Lt")
        else "x" if category[0] in "LM" else "0" if category == "Nd" else "~"
    )


def _encode_shapes(
    characters: np.ndarray, start: np.ndarray, length: np.ndarray, flags: np.ndarray
) -> np.ndarray:
    """Encode each token's shape as an integer: a symbol's code, a cue word's index, or a word's class and length."""
    first_char = characters[start]
    size = length.clip(max=31).astype(np.uint32)
    letter_case = (flags & (LOWER | UPPER)) | (_FLAGS[first_char] & UPPER) << 3
    shapes = np.where(
        flags == 0, first_char, letter_case.astype(np.uint32) << 8 | (size > 1)
    )
    numeric = np.flatnonzero(flags & DIGIT)
    size_bucket = np.where(
        flags[numeric] == DIGIT,
        size[numeric],
        np.digitize(size[numeric], (5, 10, 20, 31)),
    )
    shapes[numeric] = flags[numeric].astype(np.uint32) << 8 | size_bucket

    padded = np.append(characters, np.zeros(8, np.uint8))
    byte_windows = np.ndarray(len(characters), "<u8", padded, strides=(1,))
    word_codes = (byte_windows[start] | _LOWERCASE_MASK) & _PREFIX_MASKS[
        size.clip(max=9)
    ]
    cue_indices = np.flatnonzero(np.isin(word_codes, _CUE_CODES))
    shapes[cue_indices] = 128 + np.searchsorted(_CUE_CODES, word_codes[cue_indices])
    return shapes


def _hash_features(shapes: np.ndarray, sequence_ids: np.ndarray) -> np.ndarray:
    """Hash each template's shapes. Sequences are zero-padded so that context never crosses a line boundary."""
    positions = np.arange(len(shapes)) + CONTEXT_RADIUS * sequence_ids
    padded = np.zeros(positions.max(initial=0) + 2 * CONTEXT_RADIUS + 1, np.uint32)
    padded[positions + CONTEXT_RADIUS] = shapes + 1
    features = np.empty((len(TEMPLATES), len(shapes)), np.uint16)
    for template_index, offsets in enumerate(TEMPLATES):
        hashes = np.full(
            len(padded) - 2 * CONTEXT_RADIUS, (template_index + 1) << 24, np.uint32
        )
        for offset in offsets:
            hashes = (
                (hashes ^ hashes >> 15)
                + padded[CONTEXT_RADIUS + offset :][: len(hashes)]
            ) * _HASH_MULTIPLIER
        features[template_index] = hashes[positions] >> (32 - FEATURE_BITS)
    return features


def tokenize(texts: Sequence[str]) -> Tokens:
    """Tokenize texts and compute the features of each token."""
    code_points, sizes = translate_code_points(
        [f"\n{text}" for text in texts], _as_ascii
    )
    characters = code_points.astype(np.uint8)
    kinds = _RUN_KIND.take(characters)
    run_start = np.flatnonzero(np.diff(kinds, prepend=np.uint8(0)))
    run_kind = kinds[run_start]
    run_end = np.append(run_start[1:], len(kinds))
    token_runs = np.flatnonzero((run_kind != ord(" ")) & (run_kind != ord("\n")))
    start = run_start[token_runs]
    end = run_end[token_runs]

    line_ids = np.cumsum(run_kind == ord("\n"))[token_runs]
    sequence_ids = np.cumsum(np.diff(line_ids, prepend=0) > 0) - 1
    flags = np.bitwise_or.reduceat(_FLAGS.take(characters), start)
    is_adjacent = start == np.roll(end, 1)
    features = _hash_features(
        _encode_shapes(characters, start, end - start, flags) << 1 | is_adjacent,
        sequence_ids,
    )

    text_start = np.cumsum(sizes) - sizes + 1
    text = np.repeat(
        np.arange(len(texts)),
        np.diff(np.searchsorted(start, text_start), append=len(start)),
    )
    return Tokens(
        text,
        start - text_start[text],
        end - text_start[text],
        features,
        np.bincount(sequence_ids),
    )
