"""Burrows-Wheeler transforms (BWTs) of string collections, and BWT merging by interleave refinement.

The *rows* of a BWT are the sorted suffixes of its strings. Each string ends with a unique sentinel that sorts before
all bytes, so no common prefix extends past the end of a string. An *interleave* lists the rows of several BWTs in
merged order. Holt and McMillan (2014) refine it by one symbol per pass, and Egidi and Manzini (2017) derive the longest
common prefix (LCP) array from those passes. Here each pass multiplies the depth, so 100 bytes take four passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from matinee.llm.kernels.texts import lengths_to_offsets, run_bounds

MAX_ROWS = 2**21 - 256
"""Largest BWT for which two ranks and a position pack into one integer, which sorts several times faster."""


class BurrowsWheelerTransform(NamedTuple):
    """The byte preceding each row, and the row holding each full string, which is preceded by a sentinel instead."""

    preceding: np.ndarray
    whole_rows: np.ndarray


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array, re-sorting tied suffixes on as many ranks as fit in a key alongside their position."""
    ranks = symbols.astype(np.int64)
    rank_bits = max(1, int(symbols.max()).bit_length())
    depth = 1
    tied = slots = np.arange(len(symbols))
    position_bits = len(symbols).bit_length()
    order = np.empty_like(slots)
    while len(tied):
        n_ranks = (63 - position_bits) // rank_bits
        keys = ranks.take(tied)
        for offset in range(depth, n_ranks * depth, depth):
            keys <<= rank_bits
            keys |= ranks.take(tied + offset, mode="clip")
        keys <<= position_bits
        keys |= tied
        keys.sort()
        tied = keys & (2**position_bits - 1)
        bounds = run_bounds(keys >> position_bits)
        sizes = np.diff(bounds)
        order[slots], ranks[tied] = tied, np.repeat(slots.take(bounds[:-1]), sizes)
        is_tied = np.ones(len(tied), bool)
        is_tied[bounds[:-1]] = sizes > 1
        remaining = np.flatnonzero(is_tied)
        tied = tied.take(remaining)
        slots = slots.take(remaining)
        rank_bits = position_bits
        depth = depth * n_ranks
    return order


def transform(data: np.ndarray, offsets: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of one or more strings concatenated in ``data``."""
    n_strings = len(offsets) - 1
    symbols = np.insert(
        data.astype(np.int32) + n_strings, offsets[1:], np.arange(n_strings)
    )
    if len(symbols) > MAX_ROWS:
        raise ValueError(
            f"A transform has at most {MAX_ROWS} rows; merge several instead"
        )
    bwt = symbols[_build_suffix_array(symbols) - 1] - n_strings
    sentinel_rows = np.flatnonzero(bwt < 0)
    return BurrowsWheelerTransform(
        bwt.astype(np.uint8), np.roll(sentinel_rows[np.argsort(bwt[sentinel_rows])], 1)
    )


class TransformRows:
    """The rows of several BWTs, numbered consecutively across them.

    ``heads`` holds each row's first symbol: the string index for a sentinel, otherwise ``n_strings`` plus the byte.
    ``following`` maps each row to the row of its next suffix, one symbol shorter; a sentinel row maps to itself.
    """

    def __init__(self, transforms: Sequence[BurrowsWheelerTransform]):
        row_offsets, string_offsets = (
            lengths_to_offsets(list(map(len, arrays))) for arrays in zip(*transforms)
        )
        self.n_strings = int(string_offsets[-1])
        heads, following, whole_rows = [], [], []
        for (preceding, string_rows), row_offset, string_offset in zip(
            transforms, row_offsets, string_offsets
        ):
            symbols = preceding.astype(np.int16)
            sentinels = np.arange(len(string_rows))
            symbols[string_rows] = -1
            # Inverse LF mapping: the n-th row starting with a byte maps to the n-th row preceded by that byte.
            next_rows = np.argsort(symbols, kind="stable")[len(string_rows) :]
            heads += [
                sentinels + string_offset,
                symbols[next_rows].astype(np.int32) + self.n_strings,
            ]
            following += [sentinels + row_offset, next_rows + row_offset]
            whole_rows.append(string_rows + row_offset)
        self.heads = np.concatenate(heads, dtype=np.int32)
        self.following = np.concatenate(following)
        self.whole_rows = np.concatenate(whole_rows)

    def positions(self, lengths: np.ndarray) -> np.ndarray:
        """Return each row's offset in the concatenated strings, including sentinels, given the string lengths."""
        longest_first = np.argsort(-lengths)
        rows = self.whole_rows[longest_first]
        starts = lengths_to_offsets(lengths + 1)[longest_first]
        n_active = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max() + 1), "right"
        )
        positions = np.empty(len(self.heads), np.int64)
        for step, count in enumerate(n_active.tolist()):
            positions[rows[:count]] = starts[:count] + step
            rows = self.following[rows[:count]]
        return positions


class Interleave(NamedTuple):
    """The merged row ``order`` and its LCP array ``common``: the prefix length each row shares with the previous."""

    order: np.ndarray
    common: np.ndarray

    def intervals(self, length: int) -> np.ndarray:
        """Return the start of each run of rows sharing a ``length``-byte prefix, then the end of the last run."""
        return np.append(np.flatnonzero(self.common < length), len(self.order))


class _RefinementPass:
    """One refinement pass over blocks of rows that share a prefix of ``length`` symbols.

    A row's sort key packs its own block id and the ids of the blocks it reaches in steps of ``length``: as many as fit
    in one integer, or as are needed to reach ``depth``.
    """

    def __init__(
        self, block_ids: np.ndarray, next_rows: np.ndarray, length: int, depth: int
    ):
        self.onward = next_rows
        self.length = length
        self.bits = max(1, int(block_ids.max()).bit_length())
        self.n_blocks = min(63 // self.bits, -(-depth // length))
        self.keys = block_ids.astype(np.int64)
        for _ in range(1, self.n_blocks):
            block_ids = block_ids.take(next_rows)
            self.keys <<= self.bits
            self.keys |= block_ids

    def beyond(self) -> np.ndarray:
        """Return, for each row, the row reached by skipping all the symbols that its key covers."""
        next_rows = self.onward
        for _ in range(1, self.n_blocks):
            next_rows = next_rows.take(self.onward)
        return next_rows

    def skip_shared(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> None:
        """Advance row pairs with different keys past their common blocks in place, adding that length to ``lcp``."""
        differences = self.keys.take(left) ^ self.keys.take(right)
        tied = np.arange(len(left))
        for n_trailing_blocks in reversed(range(1, self.n_blocks)):
            remaining = np.flatnonzero(differences < 1 << self.bits * n_trailing_blocks)
            differences = differences.take(remaining)
            tied = tied.take(remaining)
            lcp[tied] += self.length
            left[tied], right[tied] = self.onward.take(
                left.take(tied)
            ), self.onward.take(right.take(tied))


def merge_transforms(rows: TransformRows, depth: int) -> Interleave:
    """Merge the BWTs on the first ``depth`` symbols of each row, capping LCP values at ``depth``.

    Rows that are still tied form a block. Each pass splits a block by the blocks that its rows' successors belong to.
    Those keys are already sorted within each BWT, so the stable sort only merges one run per BWT and never re-sorts
    the suffixes.
    """
    passes = [_RefinementPass(rows.heads, rows.following, 1, depth)]
    while True:
        last_pass = passes[-1]
        order = np.argsort(last_pass.keys, kind="stable")
        bounds = run_bounds(last_pass.keys.take(order))
        sorted_depth = last_pass.length * last_pass.n_blocks
        if sorted_depth >= depth:
            break
        block_ids = np.empty(len(order), np.int32)
        block_ids[order] = np.repeat(
            np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds)
        )
        passes.append(
            _RefinementPass(block_ids, last_pass.beyond(), sorted_depth, depth)
        )

    splits = bounds[1:-1]
    left = order.take(splits - 1)
    right = order.take(splits)
    split_lcp = np.zeros(len(splits), np.int32)
    for refinement in reversed(passes):
        refinement.skip_shared(left, right, split_lcp)
    lcp = np.full(len(order), depth, np.int32)
    lcp[0], lcp[splits] = 0, np.minimum(split_lcp, depth)
    return Interleave(order, lcp)
