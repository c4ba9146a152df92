"""SimHash fingerprints and a bit-sliced search for pairs within a given Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from matinee.kernels.arrays import as_numpy
from matinee.llm.kernels.texts import (
    Words,
    lengths_to_offsets,
    segment_positions,
    run_bounds,
    segment_ids,
    slice_batches,
)

FINGERPRINT_BITS = 64

_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_ALL_LANES_MASK = np.uint64(2**FINGERPRINT_BITS - 1)
_SHINGLES_PER_BATCH = 1 << 18
_BLOCKS_PER_BATCH = 1 << 16


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    text_ids = segment_ids(lengths_to_offsets(n_shingles))
    first_words = words.offsets[text_ids] + segment_positions(n_shingles)
    data = words.data.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    bit_counts = np.zeros((len(texts), 8, 8))
    for start in range(0, len(text_ids), _SHINGLES_PER_BATCH):
        rows = text_ids[start : start + _SHINGLES_PER_BATCH]
        first = first_words[start : start + _SHINGLES_PER_BATCH]
        spans = zip(
            words.bounds[first].tolist(),
            (words.bounds[first + widths[rows]] - 1).tolist(),
        )
        hashes = np.array(
            [hash_fn(data[begin:end], _SEED) for begin, end in spans], "<u8"
        )
        for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histograms = np.bincount(
                rows * 256 + values, minlength=256 * len(texts)
            ).reshape(-1, 256)
            bit_counts[:, byte_index] += histograms @ _BYTE_TO_BITS
    is_set = 2 * bit_counts.reshape(-1, FINGERPRINT_BITS) > n_shingles[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def replace_text_by_fingerprint(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        hashes = _compute_simhashes(batch["text"], shingle_words)
        yield batch.drop_columns("text").append_column("fingerprint", pa.array(hashes))


def _to_bit_matrix(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _to_bit_planes(hashes: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: lane ``i`` of ``planes[bit, block]`` is that bit of ``hashes[64 * block + i]``."""
    transposed = _to_bit_matrix(np.pad(hashes, (0, -len(hashes) % FINGERPRINT_BITS))).T
    return np.ascontiguousarray(
        np.packbits(transposed, axis=1, bitorder="little")
    ).view("<u8")


def find_hamming_pairs(
    hashes: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < ends[i]`` whose fingerprints differ in at most ``radius`` bits.

    Each fingerprint is compared with a block of 64 others at once. The 64 distances are held in bit-sliced counters,
    one word per binary digit, to which a carry-save adder adds two bit planes at a time. The counters are biased to
    overflow exactly when a distance exceeds the radius, and a block is pruned once all of its lanes have overflowed.
    """
    hashes = hashes.astype(np.int64)
    planes = _to_bit_planes(hashes)
    starts = np.arange(len(hashes)) + 1
    n_blocks = np.where(
        ends > starts,
        (ends - 1) // FINGERPRINT_BITS - starts // FINGERPRINT_BITS + 1,
        0,
    )
    n_digits = max(radius.bit_length(), 1)
    bias = 2**n_digits - 1 - radius
    initial_digits = np.array(
        [_ALL_LANES_MASK * (bias >> digit & 1) for digit in range(n_digits)], np.uint64
    )
    for start, stop in pairwise(
        run_bounds(lengths_to_offsets(n_blocks)[:-1] // _BLOCKS_PER_BATCH)
    ):
        rows = np.repeat(np.arange(start, stop), n_blocks[start:stop])
        blocks = starts[rows] // FINGERPRINT_BITS + segment_positions(
            n_blocks[start:stop]
        )
        lanes_before = np.maximum(starts[rows] - FINGERPRINT_BITS * blocks, 0).astype(
            np.uint64
        )
        lanes_after = np.maximum(
            FINGERPRINT_BITS * (blocks + 1) - ends[rows], 0
        ).astype(np.uint64)
        lane_mask = (_ALL_LANES_MASK << lanes_before) & (_ALL_LANES_MASK >> lanes_after)
        digits = np.repeat(initial_digits[:, None], len(rows), axis=1)
        for byte_start in range(0, FINGERPRINT_BITS, 8):
            query = hashes[rows]
            for pair in range(byte_start, byte_start + 8, 2):
                diff_a, diff_b = (
                    planes[bit, blocks] ^ (-(query >> bit & 1)).view(np.uint64)
                    for bit in (pair, pair + 1)
                )
                half_sum = digits[0] ^ diff_a
                carry = (digits[0] & diff_a) | (half_sum & diff_b)
                digits[0] = half_sum ^ diff_b
                for digit in range(1, n_digits):
                    digits[digit], carry = digits[digit] ^ carry, digits[digit] & carry
                lane_mask &= ~carry
            active = np.flatnonzero(lane_mask)
            rows, blocks, lane_mask, digits = (
                rows[active],
                blocks[active],
                lane_mask[active],
                digits[:, active],
            )
        matches, lanes = np.nonzero(_to_bit_matrix(lane_mask))
        yield rows[matches], FINGERPRINT_BITS * blocks[matches] + lanes


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each ``(left, right)`` pair in place, in a union-find forest that is kept fully path-compressed."""
    while len(left):
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
        is_disjoint = roots[left] != roots[right]
        left = left[is_disjoint]
        right = right[is_disjoint]


def _find_spanning_edges(
    cells: np.ndarray, hashes: np.ndarray, radius: int
) -> pa.RecordBatch:
    bounds = run_bounds(cells)
    roots = np.arange(len(hashes))
    for left, right in find_hamming_pairs(
        hashes, np.repeat(bounds[1:], np.diff(bounds)), radius
    ):
        _union_roots(roots, left, right)
    non_roots = np.flatnonzero(hashes[roots] != hashes)
    return pa.record_batch({"a": hashes[non_roots], "b": hashes[roots[non_roots]]})


def link_cells(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges ``(a, b)`` of each cell's near duplicates from cell-sorted ``(cell, fingerprint)``."""
    cells = hashes = np.empty(0, np.int64)
    for batch in batches:
        cells = np.concatenate([cells, as_numpy(batch["cell"])])
        hashes = np.concatenate([hashes, as_numpy(batch["fingerprint"])])
        last_cell_start = np.searchsorted(cells, cells[-1]) if len(cells) else 0
        yield _find_spanning_edges(
            cells[:last_cell_start], hashes[:last_cell_start], radius
        )
        cells = cells[last_cell_start:]
        hashes = hashes[last_cell_start:]
    yield _find_spanning_edges(cells, hashes, radius)
