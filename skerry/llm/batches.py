"""Helpers for sizing Arrow batches to bound task memory and for converting text to NumPy arrays."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skerry.runtime import spread

SLICE_BYTES = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def prepare_for_python(docs: DataFrame) -> DataFrame:
    """Prepare a text scan for Python workers by distributing it across all cores and limiting the Arrow batch size.

    An executor and its workers hold several copies of each batch, which is costly at Spark's default size.
    This lowers the session's batch size limit unless it has been set explicitly.
    """
    conf = docs.sparkSession.conf
    conf.set(BATCH_SETTING, conf.get(BATCH_SETTING, str(BATCH_BYTES)))
    return spread(docs)


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each no larger than `target_bytes` plus one text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    return key_slices(end_offsets // target_bytes)


def key_slices(keys: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal `keys`."""
    split_points = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    boundaries = [0, *split_points.tolist(), len(keys)] if len(keys) else []
    return itertools.starmap(slice, itertools.pairwise(boundaries))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer column `key` so that no group is split across batches."""
    pending = None
    for batch in filter(len, batches):
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined[:last_group_start]
        pending = combined[last_group_start:]
    if pending is not None:
        yield pending


def translate_code_points(
    texts: Sequence[str], translate: Callable[[str], str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, translated code points of `texts` and the length of each text.

    `translate` maps a character to its replacement. It is called once per distinct character.
    """
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(distinct_code_points.max(initial=0) + 1, np.uint32)
    lookup[distinct_code_points] = [
        ord(translate(chr(code_point))) for code_point in distinct_code_points
    ]
    return lookup.take(code_points), np.fromiter(map(len, texts), np.int64, len(texts))
