"""Prediction by partial matching (method C, with exclusion) from a pretrained trie of byte contexts.

A *gram* is a byte and its ``order`` preceding bytes, packed into one integer with the last byte least significant.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import as_numpy
from matinee.llm.kernels.texts import (
    find_sorted,
    run_bounds,
    segment_sums,
    take_or_default,
)

N_SYMBOLS = 256
TRUNK_ORDER = 1
"""Maximum context length in the trunk, the top levels of the trie that are shared by all branches."""


def gram_mask(order: int) -> int:
    return N_SYMBOLS ** (order + 1) - 1


class TrieLevel:
    """All contexts of a given order, each with its next-byte counts."""

    def __init__(
        self,
        order: int,
        grams: np.ndarray,
        counts: np.ndarray,
        parent: TrieLevel | None,
    ):
        self.order, self.above = order, parent
        self._grams, inverse = np.unique(
            grams[counts > 0] & gram_mask(order), return_inverse=True
        )
        self._counts = np.bincount(inverse, counts[counts > 0], len(self._grams))
        bounds = run_bounds(self._grams >> 8)
        self._contexts = self._grams[bounds[:-1]] >> 8
        self._totals = segment_sums(self._counts, bounds)
        self._n_followers = np.diff(bounds)
        # A context's successors also follow its suffix, so an escape excludes exactly their counts at the parent level.
        self._excluded_above = segment_sums(
            parent.count(self._grams) if parent else self._counts, bounds
        )

    def count(self, grams: np.ndarray) -> np.ndarray:
        return take_or_default(
            self._counts, find_sorted(self._grams, grams & gram_mask(self.order))
        )

    def context(self, grams: np.ndarray) -> list[np.ndarray]:
        """Look up each gram's context: its total count, number of distinct successors and their parent-level count."""
        nodes = find_sorted(self._contexts, (grams & gram_mask(self.order)) >> 8)
        return [
            take_or_default(values, nodes)
            for values in (self._totals, self._n_followers, self._excluded_above)
        ]


def extend_trie(
    level: TrieLevel | None, order: int, grams: np.ndarray, counts: np.ndarray
) -> TrieLevel:
    """Extend a trie to contexts of length ``order`` and return its deepest level."""
    for context_length in range(level.order + 1 if level else 0, order + 1):
        level = TrieLevel(context_length, grams, counts, level)
    return level


def log10_probabilities(level: TrieLevel | None, grams: np.ndarray) -> np.ndarray:
    """Return the log10 probability of each gram's last byte given its context.

    Starts at the deepest level and escapes to shorter contexts until one has seen the byte. The escape count is the
    number of distinct successors not yet excluded; a context with none is skipped at no cost. Escaping from the root
    falls back to a uniform distribution over unseen bytes.
    """
    probabilities = np.ones(len(grams))
    is_unresolved = np.ones(len(grams), bool)
    excluded_count = n_excluded = np.zeros(len(grams))
    while level:
        total, n_successors, parent_excluded_count = level.context(grams)
        count = level.count(grams)
        escape_count = n_successors - n_excluded
        mask = is_unresolved & (escape_count > 0)
        probabilities[mask] *= (
            np.where(count > 0, count, escape_count)[mask]
            / (total - excluded_count + escape_count)[mask]
        )
        is_unresolved &= count == 0
        level = level.above
        excluded_count = parent_excluded_count
        n_excluded = n_successors
    probabilities[is_unresolved] /= N_SYMBOLS - n_excluded[is_unresolved]
    return np.log10(probabilities)


def compute_branch_weights(branch: pa.Table, trunk: TrieLevel, order: int) -> pa.Table:
    """Map one trie branch's ``(gram, count)`` rows to ``(gram, weight)``, where the weight is the log10 probability."""
    grams = as_numpy(branch["gram"])
    deepest_level = extend_trie(trunk, order, grams, as_numpy(branch["count"]))
    return pa.table(
        {"gram": grams, "weight": log10_probabilities(deepest_level, grams)}
    )
