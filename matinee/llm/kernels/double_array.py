"""Double-array tries (Aoe, 1989) of conversations, built per shard of a table sorted by path.

A *path* encodes each turn of a conversation in ``TURN_BYTES`` bytes: a digest of its role and text, then its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from matinee.kernels.arrays import as_numpy
from matinee.llm.kernels.texts import (
    to_binary_column,
    dictionary_encode,
    flatten_bytes,
    segment_positions,
    run_bounds,
    slice_batches,
)

DIGEST_BYTES, LENGTH_BYTES = 16, 4
TURN_BYTES = DIGEST_BYTES + LENGTH_BYTES
NODE_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, n_ends long, n_chars long, shard long, node string, parent string, ends string"
)
ENDS_SCHEMA = "node string, ends_sha256 string"
ROOT, FREE = 0, -1

_MAX_SLOT_PROBES = 32


class DoubleArrayTrie:
    """A trie in two arrays: state ``s`` transitions on turn ``t`` to ``base[s] + t`` if ``check`` there is ``s``."""

    def __init__(self):
        self.base = np.zeros(1, np.int64)
        self.check = np.full(1, ROOT)
        self._first_hole = self._last_fit = self._end = 1

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            padding = (0, max(size, 2 * len(self.check)) - len(self.check))
            self.base, self.check = np.pad(self.base, padding), np.pad(
                self.check, padding, constant_values=FREE
            )

    def _free_slots(self, start: int, count: int) -> np.ndarray:
        span = 2 * count
        while True:
            self._reserve(start + span)
            free = np.flatnonzero(self.check[start : start + span] == FREE)
            if len(free) >= count:
                return start + free[:count]
            span *= 2

    def _occupy(
        self, slots: np.ndarray, parents: np.ndarray, turns: np.ndarray
    ) -> None:
        self.base[parents], self.check[slots] = slots - turns, parents
        self._end = max(self._end, slots.max() + 1)

    def _add_siblings(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Insert sibling arcs. To bound the search, probe a few free slots after the last fit, then append instead."""
        offsets = turns - turns.min()
        slots = np.append(self._free_slots(self._last_fit, _MAX_SLOT_PROBES), self._end)
        self._reserve(slots.max() + offsets.max() + 1)
        self._last_fit = slots[
            (self.check[slots[:, None] + offsets] == FREE).all(axis=1).argmax()
        ]
        self._occupy(self._last_fit + offsets, parents, turns)

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Insert all outgoing arcs of the given states, which must be grouped by parent. Single arcs fill the gaps."""
        bounds = run_bounds(parents)
        is_only_child = np.diff(bounds) == 1
        for start, end in zip(bounds[:-1][~is_only_child], bounds[1:][~is_only_child]):
            self._add_siblings(parents[start:end], turns[start:end])
        if len(single_arcs := bounds[:-1][is_only_child]):
            slots = self._free_slots(self._first_hole, len(single_arcs))
            self._occupy(slots, parents[single_arcs], turns[single_arcs])
            self._first_hole = slots[-1] + 1

    def follow(self, states: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Return the next state for each state and turn, or ``FREE`` if there is no such arc."""
        slots = self.base[states] + turns
        in_bounds = (slots > ROOT) & (slots < len(self.check))
        return np.where(
            in_bounds & (self.check[slots * in_bounds] == states), slots, FREE
        )

    def turns_into(self, states: np.ndarray) -> np.ndarray:
        return states - self.base[self.check[states]]


def _encode_turns(
    data: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each turn's id and each id's text length. Ids are assigned by level, so new siblings are contiguous."""
    level_order = np.argsort(segment_positions(lengths), kind="stable")
    turns = np.empty(len(level_order), np.int64)
    turns[level_order], distinct = dictionary_encode(
        to_binary_column(data, TURN_BYTES * np.arange(len(turns) + 1)).take(level_order)
    )
    length_bytes = flatten_bytes(distinct)[0].reshape(-1, TURN_BYTES)[:, DIGEST_BYTES:]
    return turns, np.ascontiguousarray(length_bytes).view(">u4").ravel()


def _insert_paths(
    trie: DoubleArrayTrie, turns: np.ndarray, offsets: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Insert sorted paths level by level. Return the states at each level and the final state of each path."""
    lengths = np.diff(offsets)
    levels = [np.array([ROOT])]
    states = np.full(len(lengths), ROOT)
    active = np.arange(len(lengths))
    for depth in range(lengths.max()):
        active = active[lengths[active] > depth]
        parents = states[active]
        labels = turns[offsets[active] + depth]
        is_new = np.append(
            True, (parents[1:] != parents[:-1]) | (labels[1:] != labels[:-1])
        )
        trie.add(parents[is_new], labels[is_new])
        states[active] = trie.follow(parents, labels)
        levels.append(states[active[is_new]])
    return levels, states


def _aggregate_node_stats(
    trie: DoubleArrayTrie,
    levels: list[np.ndarray],
    last_states: np.ndarray,
    ids: np.ndarray,
    turn_lengths: np.ndarray,
) -> dict[str, np.ndarray]:
    """Compute node statistics, indexed by slot, by aggregating bottom-up along the parent pointers in ``check``."""
    size = len(trie.check)
    states = np.concatenate(levels)
    n_ends, n_children = (
        np.bincount(slots, minlength=size)
        for slots in (last_states, trie.check[states[1:]])
    )
    n_convs = n_ends.copy()
    n_leaves = (n_children == 0).astype(np.int64)
    min_ids, (depths, n_chars, saved_tokens) = np.full(size, ids.max()), np.zeros(
        (3, size), np.int64
    )
    depths[states] = np.repeat(np.arange(len(levels)), list(map(len, levels)))
    n_chars[states[1:]] = turn_lengths[trie.turns_into(states[1:])]
    np.minimum.at(min_ids, last_states, ids)
    for level in reversed(levels[1:]):
        parents = trie.check[level]
        saved_tokens[level] += (n_convs[level] - 1) * n_chars[level]
        np.minimum.at(min_ids, parents, min_ids[level])
        for total in (n_convs, n_leaves, saved_tokens):
            np.add.at(total, parents, total[level])
    return {
        "conv_id": min_ids,
        "depth": depths,
        "parent_conv_id": min_ids[trie.check],
        "n_convs": n_convs,
        "n_children": n_children,
        "n_leaves": n_leaves,
        "saved_tokens": saved_tokens,
        "ends_sha256": np.full(size, hashlib.sha256().hexdigest(), object),
        "n_ends": n_ends,
        "n_chars": n_chars,
    }


def _hash_prefixes(
    node_keys: np.ndarray, trie: DoubleArrayTrie, path: bytes, last_state: int
) -> None:
    """Set the key of each state along a path to the digest of its prefix, which is stable across shards."""
    states, digest = [last_state], hashlib.sha256()
    while states[-1] != ROOT:
        states.append(trie.check[states[-1]])
    for depth, state in enumerate(reversed(states)):
        node_keys[state] = digest.hexdigest()
        digest.update(path[depth * TURN_BYTES : (depth + 1) * TURN_BYTES])


def _build_shard_nodes(shard: int, conversations: pa.RecordBatch) -> pa.RecordBatch:
    ids, (data, offsets) = as_numpy(conversations["conv_id"]), flatten_bytes(
        conversations["path"]
    )
    trie, (turns, turn_lengths) = DoubleArrayTrie(), _encode_turns(
        data, np.diff(offsets) // TURN_BYTES
    )
    levels, last_states = _insert_paths(trie, turns, offsets // TURN_BYTES)
    stats = _aggregate_node_stats(trie, levels, last_states, ids, turn_lengths)

    node_keys, ends = np.full((2, len(trie.check)), None)
    for boundary in (0, -1):
        _hash_prefixes(
            node_keys,
            trie,
            conversations["path"][boundary].as_py(),
            last_states[boundary],
        )
    id_strings = list(map(str, ids.tolist()))
    for start, end in pairwise(run_bounds(last_states).tolist()):
        state = last_states[start]
        ids_csv = ",".join(id_strings[start:end])
        stats["ends_sha256"][state] = hashlib.sha256(ids_csv.encode()).hexdigest()
        ends[state] = ids_csv if node_keys[state] else None

    states = np.concatenate(levels)
    return pa.record_batch(
        {name: values[states] for name, values in stats.items()}
        | {
            "shard": np.full(len(states), shard),
            "node": pa.array(node_keys[states], pa.string()),
            "parent": pa.array(
                node_keys[trie.check[states]], pa.string(), mask=states == ROOT
            ),
            "ends": pa.array(ends[states], pa.string()),
        }
    )


def trie_nodes(
    batches: Iterator[pa.RecordBatch], shard_turns: int
) -> Iterator[pa.RecordBatch]:
    """Split ``(conv_id, path)`` rows, sorted by path and id, into shards and yield the nodes of each shard's trie.

    Only nodes on a shard's first or last path can also occur in another shard. These boundary nodes have a key in
    ``node``, which their children reference in ``parent``, and list the conversations that end at them in ``ends``.
    """
    first_shard = TaskContext.get().partitionId() << 32
    for shard, conversations in enumerate(
        slice_batches(batches, "path", shard_turns * TURN_BYTES), first_shard
    ):
        yield _build_shard_nodes(shard, conversations)


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's ``ends`` incrementally, shard by shard, without holding the full list in memory."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["ends"])
    )
    for node, node_rows in groupby(rows, itemgetter(0)):
        digest = hashlib.sha256()
        for index, (_, ids_csv) in enumerate(node_rows):
            digest.update(b"," if index else b"")
            digest.update(ids_csv.as_buffer())
        yield pa.record_batch({"node": [node], "ends_sha256": [digest.hexdigest()]})
