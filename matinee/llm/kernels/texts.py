"""Represent text columns as flat NumPy arrays to avoid creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.kernels.arrays import as_numpy

SPACE = 0x20
SLICE_BYTES = 2 << 20

_ROW_OVERHEAD_BYTES = 256


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with about ``size`` bytes in ``column``. Larger values are never split."""
    for batch in filter(len, batches):
        lengths = as_numpy(pc.binary_length(batch[column]).fill_null(0)).astype(
            np.int64
        )
        offsets = lengths_to_offsets(lengths + _ROW_OVERHEAD_BYTES)
        n_slices = max(1, round(offsets[-1] / size))
        for start, end in pairwise(run_bounds(offsets[:-1] * n_slices // offsets[-1])):
            yield batch.slice(start, end - start)
        # Workers are reused, and Arrow's memory pool would otherwise retain its peak allocation across tasks.
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``0, 1, ..., length - 1`` for each length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column. Nulls are treated as empty."""
    values = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of an array as a binary column without copying the data."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def dictionary_encode(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return each value's dictionary code, and the dictionary of distinct values in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return as_numpy(encoded.indices).astype(np.int64), encoded.dictionary


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted, distinct ``keys``, or -1 if it is not found."""
    if not len(keys):
        return np.full(len(queries), -1)
    indices = np.searchsorted(keys, queries, "right") - 1
    return np.where(keys[indices] == queries, indices, -1)


def take_or_default(
    values: np.ndarray, indices: np.ndarray, missing: float = 0
) -> np.ndarray:
    """Return ``values[indices]``, using ``missing`` where the index is -1."""
    return np.append(values, missing)[indices]


class Words:
    """A text column split into words on ASCII whitespace.

    ``data`` holds the bytes of all words, each followed by one space. ``bounds`` holds the byte offset of each word in
    ``data``, and ``offsets`` holds the index of each text's first word.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = flatten_bytes(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        is_word_byte = (data != SPACE) & ((data < 0x09) | (data > 0x0D))
        is_terminator = ~is_word_byte
        is_terminator[:1] = False
        is_terminator[1:] &= is_word_byte[:-1]
        keep_mask = is_word_byte | is_terminator
        self.data = data[keep_mask]
        self.bounds = np.concatenate(
            [[0], np.flatnonzero(is_terminator[keep_mask]) + 1]
        )
        self.data[self.bounds[1:] - 1] = SPACE
        self.offsets = np.searchsorted(np.flatnonzero(is_terminator), text_offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def column(self) -> pa.Array:
        """Return one value per word, including its trailing space."""
        return to_binary_column(self.data, self.bounds)

    def texts(self) -> pa.Array:
        """Return one value per text, with each word followed by a single space."""
        return to_binary_column(self.data, self.bounds[self.offsets])
