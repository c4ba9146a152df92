"""Executor-side steps of sharded training: pack a shard, train it, and merge the replicas of each vector."""

from __future__ import annotations

import time
from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import (
    scatter_add_rows,
    hashed_normal,
    matrix,
    as_numpy,
    matrix_to_list_array,
)
from matinee.kernels.blocks import (
    Block,
    Message,
    iter_chunks,
    serialize_table,
    group_indices_by_value,
)

PACKED_SCHEMA = (
    "shard int, slot int, entity_type string, entity_id string, examples binary"
)
REPLICA_DTYPE = np.dtype(
    [("shard", "i4"), ("slot", "i4"), ("key", "i8"), ("leads", "?"), ("is_shared", "?")]
)

_EXAMPLES_PER_CHUNK = 1 << 14


class Learner(Protocol):
    """A model whose parameters are fixed-width vectors: one per user, one per movie, and a few shared globally.

    The shared vectors are the last rows of ``vectors``. An example has the row indices ``user`` and ``movie``, a
    ``rating``, and ``n_inputs`` additional features in ``inputs``.
    """

    width: int
    n_inputs: int
    n_shared: int

    def initialise(self, noise: np.ndarray) -> np.ndarray:
        """Scale standard normal samples to initial parameter values."""

    def predict(self, vectors: np.ndarray, examples: np.ndarray) -> np.ndarray:
        """Predict the rating of each example."""

    def train(self, vectors: np.ndarray, examples: np.ndarray) -> float:
        """Update the vectors in place for one epoch and return the sum of squared training errors."""

    def effort(self, vectors: np.ndarray, examples: np.ndarray) -> np.ndarray:
        """Return learning rate times curvature over one epoch, for each vector's first element and for the rest."""


def example_dtype(learner: Learner) -> np.dtype:
    """Return the structured dtype that defines the binary layout of one example."""
    return np.dtype(
        [
            ("user", "i4"),
            ("movie", "i4"),
            ("fits", "i4"),
            ("rating", "f4"),
            ("inputs", "f4", (learner.n_inputs,)),
        ]
    )


def pack_shard(learner: Learner, rows: pa.Table) -> pa.Table:
    """Assign each of a shard's vectors a ``slot`` index, and serialise its rows as binary chunks that use the slots."""
    rows = rows.sort_by(
        [("row_key", "ascending"), ("rating", "ascending")]
    ).combine_chunks()
    users, movies = (
        rows[name].chunk(0).dictionary_encode() for name in ("user_id", "movie_id")
    )
    examples = np.empty(len(rows), example_dtype(learner))
    examples["user"] = as_numpy(users.indices)
    examples["movie"] = as_numpy(movies.indices) + len(users.dictionary)
    examples["fits"], examples["rating"] = as_numpy(rows["fits"]), as_numpy(
        rows["rating"]
    )
    examples["inputs"] = matrix(rows["inputs"])

    ids_by_type = {
        "user": users.dictionary,
        "movie": movies.dictionary,
        "shared": pa.array(np.arange(learner.n_shared)).cast(users.dictionary.type),
    }
    sizes = [len(ids) for ids in ids_by_type.values()]
    replicas = pa.table(
        {
            "slot": np.arange(sum(sizes), dtype=np.int32),
            "entity_type": pa.array(list(ids_by_type)).take(
                np.repeat(range(len(ids_by_type)), sizes)
            ),
            "entity_id": pa.concat_arrays(ids_by_type.values()),
        }
    )
    offsets = np.arange(0, len(examples), _EXAMPLES_PER_CHUNK, dtype=np.int32)
    chunks = pa.table(
        {
            "slot": offsets,
            "examples": [chunk.tobytes() for chunk in np.split(examples, offsets[1:])],
        }
    )
    packed = pa.concat_tables([replicas, chunks], promote_options="default")
    return packed.add_column(0, "shard", pa.repeat(rows["shard"][0], len(packed)))


def assemble_shard(learner: Learner, delivered: tuple[Block, list[Message]]) -> Block:
    """Build a shard's static data: ``replicas`` sorted by slot, and training (``fitting``) and ``held_out`` sets."""
    block, chunks = delivered
    examples = np.frombuffer(
        b"".join(chunk for _, chunk in sorted(chunks)), example_dtype(learner)
    )
    replicas = block["rows"][np.argsort(block["rows"]["slot"])]
    is_train = examples["fits"] == 1
    return {
        "replicas": replicas,
        "fitting": examples[is_train],
        "held_out": examples[~is_train],
    }


def _get_current_vectors(
    learner: Learner, seed: int, shard: Block, updates: list[Message]
) -> np.ndarray:
    """Return the initial vectors or, after an epoch, the shard's vectors with merged updates applied to shared ones."""
    if "vectors" not in shard:
        noise = hashed_normal(
            shard["replicas"]["key"], np.arange(learner.width) + seed * learner.width
        )
        return learner.initialise(noise).astype(np.float32)
    vectors = shard["vectors"].copy()
    for slots, update in updates:
        vectors[slots] += update
    return vectors


def _holdout_squared_error(
    learner: Learner, shard: Block, vectors: np.ndarray
) -> float:
    chunks = iter_chunks(shard["held_out"], _EXAMPLES_PER_CHUNK)
    return float(
        sum(
            np.square(
                learner.predict(vectors, chunk) - chunk["rating"], dtype=float
            ).sum()
            for chunk in chunks
        )
    )


def validate_shard(
    learner: Learner, seed: int, delivered: tuple[Block, list[Message]]
) -> float:
    """Return the sum of squared errors of the current vectors on the shard's held-out examples."""
    return _holdout_squared_error(
        learner, delivered[0], _get_current_vectors(learner, seed, *delivered)
    )


def train_shard(
    learner: Learner, seed: int, epoch: int, delivered: tuple[Block, list[Message]]
) -> Block:
    """Validate the current vectors, then train for one epoch. Updates to shared vectors are deferred as ``changes``.

    Losses are stored in the state as ``reports`` because accumulators could count them twice if a task is retried.
    """
    shard = delivered[0]
    vectors = _get_current_vectors(learner, seed, *delivered)
    replicas = shard["replicas"]
    train_examples = shard["fitting"]
    holdout_error = _holdout_squared_error(learner, shard, vectors)
    is_shared = replicas["is_shared"]

    start_time = time.perf_counter()
    snapshot = vectors[is_shared]
    effort = learner.effort(vectors, train_examples)[is_shared].astype(np.float32)
    order = np.random.default_rng([seed, int(replicas["shard"][0]), epoch]).permutation(
        len(train_examples)
    )
    train_error = learner.train(vectors, train_examples.take(order))
    reports = shard.get("reports", {}) | {
        epoch: (holdout_error, train_error, time.perf_counter() - start_time)
    }
    deltas, vectors[is_shared] = vectors[is_shared] - snapshot, snapshot
    return {
        "vectors": vectors,
        "shared": replicas[is_shared],
        "changes": deltas,
        "effort": effort,
        "reports": reports,
    }


def add_reports(one: dict[int, tuple], other: dict[int, tuple]) -> dict[int, tuple]:
    """Merge two shards' per-epoch metrics by summing the errors and taking the maximum duration."""
    return {
        epoch: (
            holdout_error + other[epoch][0],
            train_error + other[epoch][1],
            max(seconds, other[epoch][2]),
        )
        for epoch, (holdout_error, train_error, seconds) in one.items()
    }


def send_changes(n_homes: int, trained: Block) -> Iterator[tuple[int, Message]]:
    """Partition the shared vectors' deltas by ``key``, so that all replicas of a vector reach the same partition."""
    for partition, indices in group_indices_by_value(
        trained["shared"]["key"] % n_homes
    ):
        yield partition, tuple(
            trained[name][indices] for name in ("shared", "changes", "effort")
        )


def merge_replicas(
    delivered: tuple[Block, list[Message]],
) -> Iterator[tuple[int, Message]]:
    """Send all replicas of a ``key`` the same update to their pre-epoch value: the summed deltas times the gain."""
    sorted_messages = sorted(delivered[1], key=lambda message: message[0]["shard"][0])
    replicas, deltas, effort = map(np.concatenate, zip(*sorted_messages))
    keys, key_indices = np.unique(replicas["key"], return_inverse=True)

    def sum_by_key(values: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(keys), values.shape[1]), np.float32)
        scatter_add_rows(sums, key_indices, values)
        return sums

    effort += np.finfo(np.float32).tiny
    gain = np.expm1(-sum_by_key(effort)) / sum_by_key(np.expm1(-effort))
    updates = np.repeat(gain, [1, deltas.shape[1] - 1], axis=1) * sum_by_key(deltas)
    for shard, indices in group_indices_by_value(replicas["shard"]):
        yield shard, (replicas["slot"][indices], updates[key_indices[indices]])


def final_vectors(
    learner: Learner, seed: int, delivered: tuple[Block, list[Message]]
) -> Iterator[tuple[bytes]]:
    """Return serialised chunks of a table with the ``key`` and ``vector`` of each primary replica."""
    replicas = delivered[0]["replicas"]
    vectors = _get_current_vectors(learner, seed, *delivered)
    is_primary = replicas["leads"]
    return zip(
        serialize_table(
            pa.table(
                {
                    "key": replicas["key"][is_primary],
                    "vector": matrix_to_list_array(vectors[is_primary]),
                }
            )
        )
    )
