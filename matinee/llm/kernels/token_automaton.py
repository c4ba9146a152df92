"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by a list of BPE merges.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). It starts
from an automaton that accepts any sequence of single symbols. Each merge ``(left, right)`` then adds a transition on
the merged token wherever ``left`` has one, with the same target as ``right``, and removes the transition on ``right``
from the state after ``left``. A given token always leads to the same state, so token ids double as state ids.

A word has exactly one accepted path, as does each of its prefixes. Encoding takes a single pass over the word: a trie
yields the candidate tokens ending at each byte, longest first, and the automaton has a transition for exactly one.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np

from matinee.llm.kernels.texts import find_sorted, segment_sums

WORD_END = 256
"""Offset added to the last byte of a word to form its symbol, if the vocabulary uses end-of-word markers."""

_N_SYMBOLS = 2 * WORD_END
_LOCKSTEP_BYTES = 128

Spelling = tuple[int, ...]
Merge = tuple[int, int, int]


def _assign_transition_columns(
    base_tokens: Sequence[int], merges: Sequence[Merge]
) -> dict[int, int]:
    """Assign columns in preorder: each token is followed by all of its right extensions, latest merge first.

    A transition is copied whenever its token is the left side of a merge. With this ordering, the transition that a
    merge removes and all copies that would later have been made of it form one contiguous range of columns.
    """
    children = defaultdict(list)
    for left, _, merged in merges:
        children[left].append(merged)
    columns, stack = {}, list(base_tokens)
    while stack:
        token = stack.pop()
        columns[token] = len(columns)
        stack += children[token]
    return columns


def _build_transition_gaps(
    base_tokens: Sequence[int], merges: Sequence[Merge], columns: Mapping[int, int]
) -> dict[int, list[int]]:
    """Map each reachable state to the sorted bounds of the column ranges in which it has no transition."""
    subtree_size = dict.fromkeys(columns, 1)
    for left, _, merged in reversed(merges):
        subtree_size[left] += subtree_size[merged]
    gaps: dict[int, list[int]] = {token: [] for token in base_tokens}
    for left, right, merged in merges:
        start = columns[right]
        end = columns[right] + subtree_size[right]
        subtree_size[left] -= subtree_size[merged]
        if left in gaps and right in gaps and bisect_right(gaps[left], start) % 2 == 0:
            gaps[merged] = gaps[right]
            before = gaps[left][: bisect_left(gaps[left], start)]
            after = gaps[left][bisect_right(gaps[left], end) :]
            gaps[left] = (
                before
                + [start] * (len(before) % 2 == 0)
                + [end] * (len(after) % 2 == 0)
                + after
            )
    return gaps


def compile_merges(
    spellings: Mapping[int, Spelling], merges: Sequence[Merge]
) -> dict[str, np.ndarray]:
    """Build the :class:`TokenAutomaton` tables from each token's symbols and the ``(left, right, merged)`` merges."""
    base_tokens = [token for token, symbols in spellings.items() if len(symbols) == 1]
    defined_tokens = set(base_tokens)
    for left, right, merged in merges:
        if (
            left not in defined_tokens
            or right not in defined_tokens
            or merged in defined_tokens
        ):
            raise ValueError(
                "Every merge must make a new token from tokens that earlier merges made"
            )
        defined_tokens.add(merged)
    alphabet = sorted(spellings[token][0] for token in base_tokens)
    if alphabet not in (list(range(WORD_END)), list(range(_N_SYMBOLS))):
        raise ValueError(
            "The vocabulary must have a token for every byte, and for all or none at the end of a word"
        )

    columns = _assign_transition_columns(base_tokens, merges)
    gaps = _build_transition_gaps(base_tokens, merges, columns)
    token_by_spelling = {spellings[token]: token for token in gaps}
    prefixes = sorted(
        {
            symbols[:end]
            for symbols in token_by_spelling
            for end in range(len(symbols) + 1)
        }
    )
    prefixes.sort(key=len)
    node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}

    def find_longest_suffix(symbols: Spelling, lookup: Mapping[Spelling, int]) -> int:
        return next(
            (
                lookup[symbols[start:]]
                for start in range(len(symbols))
                if symbols[start:] in lookup
            ),
            0,
        )

    tokens = range(max(spellings) + 1)
    return {
        "word_end": np.array(len(alphabet) - WORD_END, np.int16),
        "columns": np.array([columns.get(token, 0) for token in tokens]),
        "gaps": np.array(
            [
                state * len(tokens) + state + bound
                for state in sorted(gaps)
                for bound in gaps[state]
            ],
            int,
        ),
        "lengths": np.array([len(spellings.get(token, ())) for token in tokens]),
        "shorter": np.array(
            [
                find_longest_suffix(spellings.get(token, ())[1:], token_by_spelling)
                for token in tokens
            ]
        ),
        "steps": np.array(
            [-1]
            + [
                node_by_prefix[prefix[:-1]] * _N_SYMBOLS + prefix[-1]
                for prefix in prefixes[1:]
            ]
        ),
        "fallbacks": np.array(
            [find_longest_suffix(prefix[1:], node_by_prefix) for prefix in prefixes]
        ),
        "longest": np.array(
            [find_longest_suffix(prefix, token_by_spelling) for prefix in prefixes]
        ),
    }


class TokenAutomaton:
    """Table-driven BPE encoder for words.

    ``gaps`` stores the transition table in row-major order as the bounds of its empty ranges; ``columns`` maps each
    token to its column. The token spellings form an Aho-Corasick trie with failure links in ``fallbacks``: the edge
    into node ``n`` is ``steps[n]``, encoded as ``parent * 512 + symbol``. ``longest`` maps a node to the longest token
    ending there, and ``shorter`` maps a token to the longest token that is a proper suffix of it.
    """

    def __init__(self, tables: Mapping[str, np.ndarray]):
        self._tables = tables
        self._row_width = len(tables["columns"]) + 1

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        cells = states * self._row_width + self._tables["columns"][tokens]
        return np.searchsorted(self._tables["gaps"], cells, "right") % 2 == 0

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty words delimited by ``offsets`` in ``data``; return the tokens and the count per word."""
        starts, ends = offsets[:-1], offsets[1:]
        symbols = data.astype(np.int16)
        symbols[ends - 1] += self._tables["word_end"]
        last_tokens = np.zeros(len(data), np.int64)
        is_token_end = np.zeros(len(data), bool)
        is_short = ends - starts <= _LOCKSTEP_BYTES
        # Sort by prefix for cache locality: words with a common prefix look up the same table entries.
        prefixes = np.ndarray(
            len(data), ">u8", np.pad(data.astype(np.uint8), (0, 8)), strides=(1,)
        )[starts[is_short]]
        short_indices = np.flatnonzero(is_short)[np.argsort(prefixes.astype(np.uint64))]
        self._walk_together(
            symbols,
            starts[short_indices],
            ends[short_indices],
            last_tokens,
            is_token_end,
        )
        for start, end in zip(starts[~is_short], ends[~is_short]):
            self._walk_alone(
                *(
                    memoryview(array[start:end])
                    for array in (symbols, last_tokens, is_token_end)
                )
            )
        return last_tokens[is_token_end], segment_sums(is_token_end, offsets)

    def _walk_together(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        last_tokens: np.ndarray,
        is_token_end: np.ndarray,
    ) -> None:
        """Scan many words in lockstep, recording each prefix's last token, then backtrack to mark token boundaries."""
        lengths, shorter, steps, fallbacks, longest = (
            self._tables[name]
            for name in ("lengths", "shorter", "steps", "fallbacks", "longest")
        )
        cursors = starts
        limits = ends
        nodes = np.zeros(len(starts), np.int64)
        n_read = 1
        while len(cursors):
            pending = np.arange(len(cursors))
            while len(pending):
                next_nodes = find_sorted(
                    steps, nodes[pending] * _N_SYMBOLS + symbols[cursors[pending]]
                )
                nodes[pending] = np.where(
                    next_nodes < 0, fallbacks[nodes[pending]], next_nodes
                )
                pending = pending[next_nodes < 0]
            positions, tokens = cursors, longest[nodes]
            while len(positions):
                last_tokens[positions] = tokens
                has_previous = lengths[tokens] < n_read
                positions = positions[has_previous]
                tokens = tokens[has_previous]
                is_rejected = ~self.has_arc(
                    last_tokens[positions - lengths[tokens]], tokens
                )
                positions = positions[is_rejected]
                tokens = shorter[tokens[is_rejected]]
            has_next = cursors + 1 < limits
            cursors = cursors[has_next] + 1
            limits = limits[has_next]
            nodes = nodes[has_next]
            n_read = n_read + 1
        while len(ends):
            is_token_end[ends - 1] = True
            ends = ends - lengths[last_tokens[ends - 1]]
            starts, ends = starts[ends > starts], ends[ends > starts]

    def _walk_alone(
        self, symbols: memoryview, last_tokens: memoryview, is_token_end: memoryview
    ) -> None:
        """Scalar version of :meth:`_walk_together` for a single long word, where vectorization would not help."""
        columns, gaps, lengths, shorter, steps, fallbacks, longest = (
            memoryview(self._tables[name])
            for name in (
                "columns",
                "gaps",
                "lengths",
                "shorter",
                "steps",
                "fallbacks",
                "longest",
            )
        )
        node = 0
        for pos, symbol in enumerate(symbols):
            while (
                steps[next_node := bisect_right(steps, node * _N_SYMBOLS + symbol) - 1]
                != node * _N_SYMBOLS + symbol
            ):
                node = fallbacks[node]
            node, token = next_node, longest[next_node]
            while lengths[token] <= pos:
                if (
                    bisect_right(
                        gaps,
                        last_tokens[pos - lengths[token]] * self._row_width
                        + columns[token],
                    )
                    % 2
                    == 0
                ):
                    break
                token = shorter[token]
            last_tokens[pos] = token
        end = len(symbols)
        while end:
            is_token_end[end - 1] = True
            end -= lengths[last_tokens[end - 1]]
