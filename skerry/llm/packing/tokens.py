"""Tokenize documents and split the token ids into pieces that each fit in one sequence."""

from __future__ import annotations

import json
import string
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skerry.llm.batches import text_slices
from skerry.llm.rows import to_valid_utf8

TOKEN_DTYPE = np.dtype("<u4")
PIECES_SCHEMA = (
    "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, token_ids BINARY"
)
SLICE_BYTES = 4 << 20
CACHE_BYTES, CACHE_SLOTS = 40 << 20, 1 << 23
WORDS_PER_CALL = 500
# Latin letters, excluding İ, whose lowercase form ends in a combining mark.
LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-įı-ɏ]+$"


def encodes_word_by_word(definition: str) -> bool:
    """Return whether the tokenizer marks word ends and ignores case and whitespace, as `WordEncoder` requires."""
    if not json.loads(definition)["model"].get("end_of_word_suffix"):
        return False
    punctuation_cases = (f"Word{char} end{char}." for char in string.punctuation)
    probe = pa.array([" It's  a\tPROBE\r\n\n\x0b\x0cof 12 Été ", *punctuation_cases])
    return (
        WordEncoder(definition)
        .encode(probe)
        .equals(TextEncoder(definition).encode(probe))
    )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word in two: (lowercased letters, trailing punctuation) if Latin, otherwise (word, empty string)."""
    stems = pc.ascii_rtrim(words, string.punctuation)
    is_latin = pc.match_substring_regex(stems, LATIN_WORD)
    stem_sizes, sizes = (
        pc.binary_length(array).to_numpy()
        for array in (pc.if_else(is_latin, stems, words), words)
    )
    offsets = np.append(
        0, np.column_stack([stem_sizes, sizes - stem_sizes]).cumsum()
    ).astype(np.int32)
    data_buffer = pc.if_else(is_latin, pc.ascii_lower(words), words).buffers()[2]
    return pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), data_buffer
    )


def _concat_lists(
    lists: pa.ListArray, boundaries: pa.Array | np.ndarray
) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive `boundaries`."""
    return pa.ListArray.from_arrays(lists.offsets.take(boundaries), lists.values)


class TextEncoder:
    """Encodes texts as lists of token ids."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [np.array(self._ids(text), TOKEN_DTYPE) for text in texts.to_pylist()],
            pa.list_(pa.uint32()),
        )


class WordEncoder(TextEncoder):
    """A `TextEncoder` with a bounded per-word cache. Produces identical ids when `encodes_word_by_word` is true.

    Each hash slot points to the last word stored there. Lookups compare the words to guard against collisions.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        suffix = self._tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(self._tokenizer.get_vocab().values()) + 1, bool)
        self._ends_word[
            [
                idx
                for token, idx in self._tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
        ] = True
        self._forget()

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([""]), pa.array(
            [[]], pa.list_(pa.uint32())
        )
        self._places = np.zeros(CACHE_SLOTS, np.int32)

    def _encode_latin(self, words: pa.Array) -> pa.ListArray:
        """Encode a batch of words in one tokenizer call and split the result on end-of-word tokens."""
        ids = np.array(self._ids(" ".join(words.to_pylist())), TOKEN_DTYPE)
        offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1).astype(
            np.int32
        )
        return (
            pa.ListArray.from_arrays(offsets, ids)
            if len(offsets) == len(words) + 1
            else super().encode(words)
        )

    def _cached(self, unique_words: pa.Array) -> pa.ListArray:
        slots = (
            np.fromiter(
                map(hash, unique_words.to_numpy(zero_copy_only=False)), np.int64
            )
            % CACHE_SLOTS
        )
        cache_indices = self._places[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(cache_indices), unique_words)
        )
        is_latin = np.asarray(
            pc.match_substring_regex(unique_words.take(misses), LATIN_WORD)
        )
        latin = unique_words.take(misses[is_latin])
        non_latin = unique_words.take(misses[~is_latin])
        misses = np.append(misses[is_latin], misses[~is_latin])
        self._places[slots[misses]] = cache_indices[misses] = len(
            self._words
        ) + np.arange(len(misses))
        batches = (
            latin[start : start + WORDS_PER_CALL]
            for start in range(0, len(latin), WORDS_PER_CALL)
        )
        self._word_ids = pa.concat_arrays(
            [
                self._word_ids,
                *map(self._encode_latin, batches),
                super().encode(non_latin),
            ]
        )
        self._words = pa.concat_arrays([self._words, latin, non_latin])
        return self._word_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._word_ids.nbytes > CACHE_BYTES:
            self._forget()
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        parts = _split_trailing_punctuation(words.dictionary).dictionary_encode()
        word_ids = _concat_lists(
            self._cached(parts.dictionary).take(parts.indices),
            np.arange(0, len(parts) + 1, 2),
        )
        return _concat_lists(word_ids.take(words.indices), word_lists.offsets)


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    offsets = ids.offsets.to_numpy().astype(np.int64)
    tokens = np.insert(ids.values.to_numpy(), offsets[1:], end_id).astype(
        TOKEN_DTYPE, copy=False
    )
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece = (
        np.arange(len(doc_index)) - (np.cumsum(piece_counts) - piece_counts)[doc_index]
    )
    length = np.minimum(doc_lengths[doc_index] - piece * capacity, capacity)
    byte_offsets = (np.append(0, np.cumsum(length)) * TOKEN_DTYPE.itemsize).astype(
        np.int32
    )
    token_ids = pa.Array.from_buffers(
        pa.binary(),
        len(piece),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(tokens)],
    )
    columns = [
        doc_ids.take(doc_index),
        piece.astype(np.int32),
        piece * capacity,
        length,
        token_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "token_ids"])


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0
) -> DataFrame:
    """Tokenize each row of `docs` (`doc_id`, `text`), append `end_id`, and split every `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `token_ids` as little-endian 32-bit integers. Only a document's last piece can be shorter than
    `capacity`. The `tokenizers` JSON file is read on the driver and broadcast to the executors.

    Null or empty text produces one piece containing only `end_id`. A null `doc_id` stays null, and
    duplicate rows are encoded separately. Other columns are ignored, and empty input produces no pieces.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_cls = WordEncoder if encodes_word_by_word(definition) else TextEncoder
    # Workers reuse broadcast values across tasks, so an encoder stored here keeps its cache between tasks.
    state = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"], SLICE_BYTES)
        ):
            if "encoder" not in state.value:
                state.value["encoder"] = encoder_cls(state.value["definition"])
            yield _split_into_pieces(
                rows["doc_id"],
                state.value["encoder"].encode(rows["text"]),
                capacity,
                end_id,
            )

    return docs.select(
        F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
    ).mapInArrow(tokenize_partition, PIECES_SCHEMA)
