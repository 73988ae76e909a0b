"""Conversions between Arrow vector columns and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# A packed vector is a one-byte type tag (an index into this tuple) followed by the elements.
PACKED_TYPES = (np.uint8, np.float64)


def elements(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists or packed vectors to a matrix of the stored dtype."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_list(column.type) or pa.types.is_large_list(column.type):
        return column.flatten().to_numpy().reshape(len(column), -1)
    offsets = np.frombuffer(
        column.buffers()[1],
        np.int64 if pa.types.is_large_binary(column.type) else np.int32,
    )
    offsets = offsets[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(column.buffers()[2], np.uint8)
    if not values[offsets[:-1]].any():
        return values[offsets[0] : offsets[-1]].reshape(len(column), -1)[:, 1:].copy()
    return np.array(
        [
            np.frombuffer(row, PACKED_TYPES[row[0]], offset=1)
            for row in column.to_pylist()
        ]
    )


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a vector column to a float64 matrix. See `elements` for the accepted inputs."""
    return elements(column).astype(np.float64)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Encode each row as a binary value, using one byte per element when lossless (e.g. for pixels)."""
    uint8_matrix = matrix.clip(0, 255).astype(np.uint8)
    values = [
        (
            b"\0" + uint8_row.tobytes()
            if is_lossless
            else b"\1" + row.astype(np.float64).tobytes()
        )
        for row, uint8_row, is_lossless in zip(
            matrix, uint8_matrix, (uint8_matrix == matrix).all(axis=1)
        )
    ]
    return pa.array(values, pa.binary())


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into a column of lists with the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a column with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def batch_slices(num_rows: int, batch_size: int) -> list[slice]:
    """Return slices that split `num_rows` rows into batches of at most `batch_size`."""
    return [
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    ]


def serialise_table(table: pa.Table) -> bytes:
    """Serialise a table of bounded size to Arrow IPC bytes, which Spark moves as one opaque value."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def deserialise_table(value: pa.Scalar) -> pa.Table:
    """Read a table from a binary value produced by `serialise_table`."""
    return pa.ipc.open_stream(value.as_buffer()).read_all()
