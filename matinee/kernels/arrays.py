"""Conversions between Arrow columns and NumPy matrices, and deterministic random numbers keyed by id."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def matrix(list_column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return as_numpy(pc.list_flatten(list_column)).reshape(len(list_column), -1)


def list_parent_indices(list_column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the parent row index of each element in a flattened list column."""
    return np.repeat(
        np.arange(len(list_column)),
        as_numpy(pc.list_value_length(list_column).fill_null(0)),
    )


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list column from flat values and per-row list lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def matrix_to_list_array(rows: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    return to_list_array(np.full(len(rows), rows.shape[1]), rows.ravel())


def pack_rows(rows: np.ndarray) -> pa.Array:
    """Pack each matrix row into a binary value of float32s, which Spark shuffles much faster than a list."""
    data = np.ascontiguousarray(rows, np.float32)
    offsets = np.arange(len(data) + 1, dtype=np.int32) * np.int32(
        data.shape[1] * data.itemsize
    )
    return pa.Array.from_buffers(
        pa.binary(), len(data), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def unpack_rows(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Unpack the output of :func:`pack_rows` into a read-only matrix."""
    fixed_size = pc.cast(column, pa.binary(4 * width))
    if isinstance(fixed_size, pa.ChunkedArray):
        fixed_size = fixed_size.combine_chunks()
    flat = np.frombuffer(
        fixed_size.buffers()[1],
        np.float32,
        len(fixed_size) * width,
        fixed_size.offset * 4 * width,
    )
    return flat.reshape(-1, width)


def scatter_add_rows(
    target: np.ndarray, row_indices: np.ndarray, updates: np.ndarray
) -> None:
    """Add ``updates`` to ``target[row_indices]``, accumulating duplicates. Flattened, as NumPy is only fast in 1-D."""
    width = target.shape[1]
    flat_indices = row_indices.astype(np.intp)[:, None] * width + np.arange(width)
    np.add.at(target.reshape(-1), flat_indices.ravel(), updates.ravel())


def _splitmix64(state: np.ndarray) -> np.ndarray:
    state = state + np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> np.uint64(31))


def hashed_normal(row_keys: np.ndarray, column_keys: np.ndarray) -> np.ndarray:
    """Return standard normal samples hashed from row and column keys, so they are stable across tasks and retries."""
    bits = _splitmix64(
        _splitmix64(row_keys.astype(np.uint64))[:, None] + column_keys.astype(np.uint64)
    )
    radius = np.sqrt(-2 * np.log(((bits >> np.uint64(32)) + 0.5) / 2**32))
    angle = (bits & np.uint64(2**32 - 1)).astype(np.float32) * np.float32(
        2 * np.pi / 2**32
    )
    return radius * np.cos(angle)
