"""Initial bias estimates around a global ``level``. Ratings stay in user blocks; only per-movie sums are shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from matinee.kernels.blocks import Block, Message, group_indices_by_value

# The L2 weight per rating, and the prior count: pseudo-ratings at the mean that are added to every user and movie.
ShrinkageParams = tuple[float, float]


def _shrunk_mean(
    shrinking: ShrinkageParams, sums: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    regularization, prior_count = shrinking
    return sums / (counts * (1 + regularization) + prior_count)


def begin(users: Block) -> Block:
    """Initialize the block with zero biases, so that ``target`` equals the current ``residual``."""
    biases = {
        "bias": np.zeros(len(users["ids"])),
        "met_bias": np.zeros(len(users["met"])),
    }
    return users | biases | {"target": users["residual"]}


def target_sum(users: Block) -> tuple[float, int]:
    return float(users["target"].sum()), len(users["target"])


def movie_sums(
    level: float, n_movie_blocks: int, numbered: tuple[int, Block]
) -> Iterator[tuple[int, Message]]:
    """Emit each rated movie's residual sum and count, after subtracting the global level and the user biases."""
    block_id, users = numbered
    residuals = users["target"] - level - np.repeat(users["bias"], users["counts"])
    sums = np.bincount(users["partners"], residuals)
    counts = np.bincount(users["partners"])
    for dest_block, indices in group_indices_by_value(users["met"] % n_movie_blocks):
        yield dest_block, (
            block_id,
            users["met"][indices],
            sums[indices],
            counts[indices],
        )


def of_movies(
    shrinking: ShrinkageParams, delivered: tuple[Block, list[Message]]
) -> Iterator[tuple[int, Message]]:
    """Compute movie biases and send each user block those it needs. Partial sums are added in block id order."""
    senders, requested_ids, *partial_aggs = zip(*sorted(delivered[1]))
    movie_ids, inverse_indices = np.unique(
        np.concatenate(requested_ids), return_inverse=True
    )
    biases = _shrunk_mean(
        shrinking,
        *(np.bincount(inverse_indices, np.concatenate(agg)) for agg in partial_aggs),
    )
    return (
        (sender, (ids, biases[np.searchsorted(movie_ids, ids)]))
        for sender, ids in zip(senders, requested_ids)
    )


def of_users(
    level: float, shrinking: ShrinkageParams, delivered: tuple[Block, list[Message]]
) -> Block:
    """Return the block with the received movie biases and with user biases refitted to the remaining residuals."""
    users, messages = delivered
    movie_biases = np.empty(len(users["met"]))
    counts = users["counts"]
    for ids, biases in messages:
        movie_biases[np.searchsorted(users["met"], ids)] = biases
    sums = np.add.reduceat(
        users["target"] - level - movie_biases[users["partners"]],
        np.cumsum(counts) - counts,
    )
    return users | {
        "bias": _shrunk_mean(shrinking, sums, counts),
        "met_bias": movie_biases,
    }


def end(level: float, users: Block) -> Block:
    """Compute the ``residual`` after the global level and both biases, and add half the level to each ``bias``."""
    user_biases = np.repeat(users["bias"], users["counts"])
    movie_biases = users["met_bias"][users["partners"]]
    residual = users["target"] - level - user_biases - movie_biases
    return users | {
        "residual": residual.astype(np.float32),
        "bias": users["bias"] + level / 2,
    }
