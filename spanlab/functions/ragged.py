"""Conversions between Arrow columns and NumPy arrays for vectorized UDFs.

Variable-length rows are stored as a flat array of values plus ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``. This allows processing whole batches without a Python loop.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Chunk size that bounds memory use: processing text or packed ids takes about 20x the input size.
PIECE_BYTES = 2**20


class RaggedArray(NamedTuple):
    values: np.ndarray
    offsets: np.ndarray


def pieces(column: pa.Array, n_bytes: int | None = None) -> list[pa.Array]:
    """Split a string or binary column into one or more chunks of up to ``n_bytes`` plus one row."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // (n_bytes or PIECE_BYTES)
    boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
    return [
        column[start:stop]
        for start, stop in pairwise([0, *boundaries.tolist(), len(column)])
    ]


def read_lists(column: pa.ListArray) -> RaggedArray:
    """Convert an Arrow list column to a ragged array."""
    offsets = column.offsets.to_numpy()
    return RaggedArray(
        column.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]
    )


def read_packed(column: pa.Array, dtype: np.dtype) -> RaggedArray:
    """View a binary column as a ragged array of ``dtype`` without copying the values."""
    _, offset_buffer, data = column.buffers()
    offset_type = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    byte_offsets = np.frombuffer(
        offset_buffer, offset_type, column.offset + len(column) + 1
    )
    byte_offsets = byte_offsets[column.offset :]
    values = np.frombuffer(data[byte_offsets[0] : byte_offsets[-1]], dtype)
    return RaggedArray(values, (byte_offsets - byte_offsets[0]) // dtype.itemsize)


def read_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert a column of vectors to a matrix with one row per vector."""
    values, offsets = read_lists(vectors)
    if np.any(np.diff(offsets) != width):
        raise ValueError(f"expected vectors of {width} values")
    return values.reshape(len(vectors), width)


def read_packed_matrix(column: pa.Array, dtype: np.dtype, width: int) -> np.ndarray:
    """Convert a binary column of packed vectors to a matrix with one row per vector."""
    return read_packed(column, dtype).values.reshape(len(column), width)


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from values and offsets; the inverse of :func:`read_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_packed_column(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary column from values and offsets; the inverse of :func:`read_packed`."""
    _, offset_buffer = pa.array(
        offsets.astype(np.int64) * values.itemsize, pa.int32()
    ).buffers()
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data]
    )


def to_packed_matrix_column(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack matrix rows into a binary column; the inverse of :func:`read_packed_matrix`."""
    return to_packed_column(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def to_tensor_column(tensor: np.ndarray) -> pa.Array:
    """Convert a tensor to a column with one (nested) list per entry along the first axis."""
    column = pa.array(tensor.ravel())
    for axis in range(tensor.ndim - 1, 0, -1):
        n_lists = int(np.prod(tensor.shape[:axis]))
        column = to_list_column(column, np.arange(n_lists + 1) * tensor.shape[axis])
    return column


def get_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def take_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> RaggedArray:
    """Gather the slices given by ``starts`` and ``lengths`` into a ragged array, one per row."""
    offsets = np.append(0, np.cumsum(lengths))
    indices = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
    return RaggedArray(values[indices], offsets)


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each row's values in double precision, returning zeros for empty rows."""
    result = np.zeros((len(offsets) - 1, *values.shape[1:]))
    non_empty = np.diff(offsets) > 0
    result[non_empty] = ufunc.reduceat(
        values, offsets[:-1][non_empty], axis=0, dtype=np.float64
    )
    return result
