"""Co-locate identical byte windows of a corpus without emitting one record per window.

A window's *key* is the hash of its minimizer (Schleimer et al., 2003), the fixed-length substring with the lowest
score. Identical windows have the same key, and adjacent windows usually do too. Keys are only used for partitioning,
so a hash collision adds a little work but never changes the result.

Each text's windows are split into chunks called *stretches*. A key's *family* is the lowest id among the stretches
that contain it. A duplicated passage therefore maps to one family across many keys and is shuffled as a single unit.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import as_numpy
from matinee.llm.kernels.texts import (
    to_binary_column,
    flatten_bytes,
    segment_positions,
    run_bounds,
)

KEY_REQUEST_SCHEMA = "bucket int, block long, entries binary"
KEY_RESPONSE_SCHEMA = "block long, entries binary"
KEY_RESPONSE_DTYPE = np.dtype([("key", "<u8"), ("family", "<i8")])
MEMBER_BITS = 22
"""Number of low bits in a row or stretch id that hold its index within the block. The high bits hold the block id."""

_KEY_REQUEST_DTYPE = np.dtype([("key", "<u8"), ("stretch", "<i4")])
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_CHUNK = 1 << 15
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class WindowRuns(NamedTuple):
    """Runs of consecutive windows with the same key and stretch. Windows are identified by byte offset in the block.

    ``n_minimizers`` is the number of occurrences of the minimizer, which can be large in periodic text. It is recorded
    only on the minimizer's first run.
    """

    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    stretches: np.ndarray
    n_minimizers: np.ndarray


def _hash_substrings(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes ^= words[starts + offset] << np.uint64(8 * max(0, offset + 8 - length))
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


def _iter_key_changes(
    data: np.ndarray, length: int, n_choices: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the window offsets where the key changes, with the keys and minimizer counts. Ignores text boundaries."""
    minimizer_length = length - n_choices + 1
    positions = np.arange(_WINDOWS_PER_CHUNK + n_choices, dtype=np.uint64)
    words = np.ndarray(
        len(data) + length, "<u8", np.pad(data, (0, length + 8)), strides=(1,)
    )
    for first in range(0, len(data) + 1, _WINDOWS_PER_CHUNK):
        last = min(first + _WINDOWS_PER_CHUNK - 1, len(data))
        scores = words[first : last + n_choices] << np.uint64(
            8 * max(0, 8 - minimizer_length)
        )
        scores *= _HASH_MULTIPLIER
        scores &= ~_LOW_32_BITS_MASK
        scores |= positions[: len(scores)]
        for power in range(n_choices.bit_length() - 1):
            scores = np.minimum(scores[: -(2**power)], scores[2**power :])
        run_starts = run_bounds(scores)[:-1]
        hashes = _hash_substrings(
            words,
            first + (scores[run_starts] & _LOW_32_BITS_MASK).astype(np.int64),
            minimizer_length,
        )
        bounds = run_bounds(hashes)
        yield first + run_starts[bounds[:-1]], hashes[bounds[:-1]], np.diff(bounds)


def keyed_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    length: int,
    n_choices: int,
    stretch_windows: int,
) -> WindowRuns:
    """Group all ``length``-byte windows into runs by key. Each has ``n_choices`` minimizer candidates, a power of two."""
    n_windows = np.maximum(np.diff(offsets) - length + 1, 0)
    n_stretches = -(-n_windows // stretch_windows)
    stretch_starts = (
        np.repeat(offsets[:-1], n_stretches)
        + segment_positions(n_stretches) * stretch_windows
    )
    stretch_ends = np.minimum(
        stretch_starts + stretch_windows,
        np.repeat(offsets[:-1] + n_windows, n_stretches),
    )
    change_offsets, keys, counts = map(
        np.concatenate, zip(*_iter_key_changes(data, length, n_choices))
    )
    boundaries = np.sort(np.concatenate([change_offsets, stretch_starts, stretch_ends]))
    starts, ends = boundaries[:-1], boundaries[1:]
    stretches = np.searchsorted(stretch_starts, starts, "right") - 1
    valid = np.flatnonzero(
        (starts < ends) & (starts < np.append(stretch_ends, 0)[stretches])
    )
    change_indices = np.searchsorted(change_offsets, starts[valid], "right") - 1
    n_minimizers = np.where(
        np.diff(change_indices, prepend=-1) > 0, counts[change_indices], 0
    )
    return WindowRuns(
        starts[valid], ends[valid], keys[change_indices], stretches[valid], n_minimizers
    )


def build_key_requests(
    block_id: int, runs: WindowRuns, n_buckets: int
) -> pa.RecordBatch:
    """Partition a block's keys, each with its first stretch, into buckets. Keys that repeat are emitted twice."""
    _, first_indices, key_codes = np.unique(
        runs.keys, return_index=True, return_inverse=True
    )
    run_indices = np.sort(
        np.concatenate(
            [
                first_indices,
                first_indices[np.bincount(key_codes, runs.n_minimizers) > 1],
            ]
        )
    )
    buckets = (runs.keys[run_indices] % np.uint64(n_buckets)).astype(np.int32)
    order = np.argsort(buckets, kind="stable")
    entries = np.empty(len(run_indices), _KEY_REQUEST_DTYPE)
    bounds = run_bounds(buckets[order])
    entries["key"], entries["stretch"] = (
        runs.keys[run_indices[order]],
        runs.stretches[run_indices[order]],
    )
    block_ids = np.full(len(bounds) - 1, block_id)
    return pa.record_batch(
        {
            "bucket": buckets[order[bounds[:-1]]],
            "block": block_ids,
            "entries": to_binary_column(entries, bounds),
        }
    )


def elect_families(bucket: pa.Table) -> pa.Table:
    """Return, for each block, its keys that occur more than once in the corpus and their family ids."""
    data, offsets = flatten_bytes(bucket["entries"].combine_chunks())
    entries = data.view(_KEY_REQUEST_DTYPE)
    block_ids = np.repeat(
        as_numpy(bucket["block"]), np.diff(offsets) // _KEY_REQUEST_DTYPE.itemsize
    )
    order = np.argsort(entries["key"])
    bounds = run_bounds(entries["key"][order])
    min_stretch_ids = np.minimum.reduceat(
        ((block_ids << MEMBER_BITS) + entries["stretch"])[order], bounds[:-1]
    )
    counts = np.diff(bounds)
    families = np.empty(len(entries), np.int64)
    families[order] = np.repeat(np.where(counts > 1, min_stretch_ids, -1), counts)

    repeated = np.flatnonzero(families >= 0)
    responses = np.empty(len(repeated), KEY_RESPONSE_DTYPE)
    bounds = run_bounds(block_ids[repeated])
    responses["key"], responses["family"] = entries["key"][repeated], families[repeated]
    return pa.table(
        {
            "block": block_ids[repeated[bounds[:-1]]],
            "entries": to_binary_column(responses, bounds),
        }
    )
