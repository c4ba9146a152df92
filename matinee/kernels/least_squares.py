"""One half-iteration of alternating least squares (ALS) for a single user or movie block."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import matrix, as_numpy, matrix_to_list_array
from matinee.kernels.blocks import (
    ROWS_PER_CHUNK,
    Block,
    Message,
    iter_chunks,
    serialize_table,
    group_indices_by_value,
)

_RATINGS_PER_CHUNK = 1 << 10
_EXCHANGED_RATING_DTYPE = np.dtype(
    [("user", "i4"), ("movie", "i4"), ("residual", "f4")]
)


def arrange(
    side: str,
    other: str,
    n_other_blocks: int,
    block: Block,
    least_pooled: float = np.inf,
) -> Block:
    """Sort a block's ratings by its own ``ids``, index the other side's ids (``met``) and build the routing table.

    Other-side ids with at least ``least_pooled`` ratings in this block are marked ``pooled``: they receive
    pre-aggregated partial sums from this block instead of factors.
    """
    rows = block["rows"]
    rows = rows.take(
        np.lexsort((rows["residual"], rows[side].astype(np.int64) << 32 | rows[other]))
    )
    ids, counts = np.unique(rows[side], return_counts=True)
    other_ids, other_indices, other_counts = np.unique(
        rows[other], return_inverse=True, return_counts=True
    )
    block = {
        "ids": ids,
        "counts": counts,
        "met": other_ids,
        "partners": other_indices.astype(np.int32),
    }
    is_pooled = other_counts >= least_pooled
    owner_indices, dest_ids = (
        values[~is_pooled[other_indices]]
        for values in (_get_owner_indices(block), rows[other])
    )
    routes = {
        dest_block: np.unique(owner_indices[indices])
        for dest_block, indices in group_indices_by_value(dest_ids % n_other_blocks)
    }
    return block | {
        "pooled": is_pooled,
        "routes": routes,
        "residual": rows["residual"].copy(),
    }


def _get_owner_indices(block: Block) -> np.ndarray:
    """Return, for each rating, the index into the block's ``ids`` of the user or movie it belongs to."""
    return np.repeat(np.arange(len(block["ids"]), dtype=np.int32), block["counts"])


def with_pools(n_movie_blocks: int, users: Block) -> Block:
    """Add ``pools`` to a user block: the destination block, id, user indices and residuals of each pooled movie."""
    is_pooled = users["pooled"][users["partners"]]
    user_indices = _get_owner_indices(users)[is_pooled]
    residuals = users["residual"][is_pooled]
    by_movie = group_indices_by_value(users["met"][users["partners"][is_pooled]])
    return users | {
        "pools": [
            (
                movie_id % n_movie_blocks,
                movie_id,
                user_indices[indices],
                residuals[indices],
            )
            for movie_id, indices in by_movie
        ]
    }


def hand_over(
    n_movie_blocks: int, numbered: tuple[int, Block]
) -> Iterator[tuple[int, Message]]:
    """Send each movie block the ids of its movies that this user block pools, and the ratings of the rest."""
    block_id, users = numbered
    is_unpooled = ~users["pooled"][users["partners"]]
    pooled_ids = users["met"][users["pooled"]]
    rows = np.empty(np.count_nonzero(is_unpooled), _EXCHANGED_RATING_DTYPE)
    rows["user"], rows["movie"] = (
        users["ids"][_get_owner_indices(users)[is_unpooled]],
        users["met"][users["partners"][is_unpooled]],
    )
    rows["residual"] = users["residual"][is_unpooled]
    indices_by_block = dict(group_indices_by_value(rows["movie"] % n_movie_blocks))
    for dest_block in np.unique(users["met"] % n_movie_blocks).tolist():
        yield dest_block, (
            block_id,
            pooled_ids[pooled_ids % n_movie_blocks == dest_block],
            rows[indices_by_block.get(dest_block, [])],
        )


def take_over(n_user_blocks: int, delivered: tuple[Block, list[Message]]) -> Block:
    """Build a movie block from :func:`hand_over` messages. Its ``counts`` cover only locally stored ratings."""
    senders, pooled_ids, rows = zip(*delivered[1])
    block = arrange("movie", "user", n_user_blocks, {"rows": np.concatenate(rows)})
    ids = np.unique(np.concatenate([block["ids"], *pooled_ids]))
    counts = np.zeros(len(ids), np.int64)
    indices = np.searchsorted(ids, block["ids"])
    counts[indices] = block["counts"]
    routes = {
        sender: np.union1d(
            indices[block["routes"].get(sender, [])], np.searchsorted(ids, movie_ids)
        )
        for sender, movie_ids in zip(senders, pooled_ids)
    }
    return block | {"ids": ids, "counts": counts, "routes": routes, "pools": []}


def cut_factors(
    n_blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each batch's ``(id, features)`` rows by ``block`` and serialize them as binary ``ids`` and ``factors``."""
    for batch in filter(len, batches):
        ids, factors = as_numpy(batch["id"]), matrix(batch["features"])
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "block": block_id,
                    "ids": ids[indices].tobytes(),
                    "factors": factors[indices].tobytes(),
                }
                for block_id, indices in group_indices_by_value(ids % n_blocks)
            ]
        )


def _consume_factor_messages(
    required_ids: np.ndarray, n_factors: int, messages: list[Message]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the received factors and each required id's row index. Drains ``messages`` to avoid holding two copies."""
    factors = np.empty((len(required_ids), n_factors), np.float32)
    row_indices = np.empty(len(required_ids), np.int32)
    offset = 0
    while messages:
        ids, flat_factors = map(np.frombuffer, messages.pop(), (np.int32, np.float32))
        factors[offset : offset + len(ids)] = flat_factors.reshape(-1, n_factors)
        row_indices[np.searchsorted(required_ids, ids)] = np.arange(
            offset, offset + len(ids)
        )
        offset += len(ids)
    return factors, row_indices


def _build_normal_equations(
    fixed_factors: np.ndarray, fixed_rows: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unregularized Gram matrix and right-hand side for the ratings along the last axis."""
    gram = rhs = 0
    for start in range(0, fixed_rows.shape[-1], _RATINGS_PER_CHUNK):
        chunk = slice(start, start + _RATINGS_PER_CHUNK)
        design_matrix = fixed_factors.take(fixed_rows[..., chunk], axis=0).astype(
            np.float64
        )
        gram += design_matrix.mT @ design_matrix
        rhs += design_matrix.mT @ targets[..., chunk, None].astype(np.float64)
    return gram, rhs


def _solve_regularized(gram: np.ndarray, rhs: np.ndarray, penalty: float) -> np.ndarray:
    np.einsum("...ii->...i", gram)[:] += penalty
    return np.linalg.solve(gram, rhs)


def _solve_ridge(
    fixed_factors: np.ndarray,
    fixed_rows: np.ndarray,
    targets: np.ndarray,
    regularization: float,
) -> np.ndarray:
    """Solve the ridge regression exactly for a batch of ids with the same rating count.

    With fewer ratings than factors, use the dual form: the solution is a linear combination of the fixed factors,
    which needs only one equation per rating.
    """
    n_ratings = fixed_rows.shape[1]
    n_factors = fixed_factors.shape[1]
    penalty = regularization * n_ratings
    if n_ratings < n_factors:
        design_matrix = fixed_factors.take(fixed_rows, axis=0).astype(np.float64)
        return (
            design_matrix.mT
            @ _solve_regularized(
                design_matrix @ design_matrix.mT,
                targets.astype(np.float64)[..., None],
                penalty,
            )
        )[..., 0]
    return _solve_regularized(
        *_build_normal_equations(fixed_factors, fixed_rows, targets), penalty
    )[..., 0]


def _pop_partial_sums(messages: list[Message]) -> dict[int, list[Message]]:
    """Remove the partial sums from ``messages`` and return them by movie, leaving only ``(ids, factors)`` messages."""
    by_movie = defaultdict(list)
    for movie_id, *sums in (message for message in messages if len(message) > 2):
        by_movie[movie_id].append(sums)
    messages[:] = [message for message in messages if len(message) == 2]
    return by_movie


def _solve_ridge_with_partial_sums(
    fixed_factors: np.ndarray,
    fixed_rows: np.ndarray,
    targets: np.ndarray,
    regularization: float,
    partial_sums: list[Message],
) -> np.ndarray:
    """Solve exactly for one movie's factors from local ratings and partial sums, added in a deterministic order."""
    _, counts, gram_buffers, rhs_buffers = zip(*sorted(partial_sums))
    gram = np.empty((fixed_factors.shape[1],) * 2)
    tril_mask = np.tri(fixed_factors.shape[1], dtype=bool)
    gram[tril_mask] = gram.T[tril_mask] = sum(map(np.frombuffer, gram_buffers))
    rhs = sum(map(np.frombuffer, rhs_buffers))[:, None]
    local_gram, local_rhs = _build_normal_equations(fixed_factors, fixed_rows, targets)
    return _solve_regularized(
        gram + local_gram,
        rhs + local_rhs,
        regularization * (len(fixed_rows) + sum(counts)),
    )[:, 0]


def begin(n_factors: int, delivered: tuple[Block, list[Message]]) -> Block:
    """Initialize the block's ``factors`` from the received messages."""
    block, messages = delivered
    factors, row_indices = _consume_factor_messages(block["ids"], n_factors, messages)
    return block | {"factors": factors[row_indices]}


def solve(
    n_factors: int, regularization: float, delivered: tuple[Block, list[Message]]
) -> Block:
    """Return the block with ``factors`` fitted to its ``residual`` values, given the other side's ``fixed`` factors."""
    block, messages = delivered
    partial_sums = _pop_partial_sums(messages)
    fixed_factors, row_indices = _consume_factor_messages(
        block["met"], n_factors, messages
    )
    fixed_rows = row_indices[block["partners"]]
    counts = block["counts"]
    starts = np.cumsum(counts) - counts
    factors = np.empty((len(counts), n_factors), np.float32)
    pooled_indices = np.searchsorted(block["ids"], list(partial_sums))
    for index, sums in zip(pooled_indices, partial_sums.values()):
        rating_rows = slice(starts[index], starts[index] + counts[index])
        factors[index] = _solve_ridge_with_partial_sums(
            fixed_factors,
            fixed_rows[rating_rows],
            block["residual"][rating_rows],
            regularization,
            sums,
        )
    unpooled_indices = np.delete(np.arange(len(counts)), pooled_indices)
    for count, group_indices in group_indices_by_value(counts[unpooled_indices]):
        for chunk in iter_chunks(
            unpooled_indices[group_indices], max(1, _RATINGS_PER_CHUNK // count)
        ):
            rating_rows = starts[chunk, None] + np.arange(count)
            factors[chunk] = _solve_ridge(
                fixed_factors,
                fixed_rows[rating_rows],
                block["residual"][rating_rows],
                regularization,
            )
    return block | {
        "factors": factors,
        "fixed": fixed_factors,
        "fixed_rows": fixed_rows,
    }


def send(block: Block) -> Iterator[tuple[int, Message]]:
    """Emit each id's factors once per other-side block that needs them, and the partial sums of each pooled movie."""
    for dest_block, indices in block["routes"].items():
        for chunk in iter_chunks(indices, ROWS_PER_CHUNK):
            yield dest_block, (
                block["ids"][chunk].tobytes(),
                block["factors"][chunk].tobytes(),
            )
    first_id = int(block["ids"][0])
    tril_mask = np.tri(block["factors"].shape[1], dtype=bool)
    for dest_block, movie_id, user_indices, residuals in block["pools"]:
        gram, rhs = _build_normal_equations(block["factors"], user_indices, residuals)
        yield dest_block, (
            movie_id,
            first_id,
            len(user_indices),
            gram[tril_mask].tobytes(),
            rhs.tobytes(),
        )


def _compute_residuals(users: Block) -> pa.Table:
    user_indices = _get_owner_indices(users)
    dot_products = [
        (
            users["factors"].take(user_rows, axis=0)
            * users["fixed"].take(movie_rows, axis=0)
        ).sum(axis=1, dtype=np.float64)
        for user_rows, movie_rows in zip(
            iter_chunks(user_indices, _RATINGS_PER_CHUNK),
            iter_chunks(users["fixed_rows"], _RATINGS_PER_CHUNK),
        )
    ]
    pairs = {
        "movie": users["met"][users["partners"]],
        "user": users["ids"][user_indices],
    }
    return pa.table(
        pairs
        | {
            "user_bias": users["bias"][user_indices],
            "target": users["target"] - np.concatenate(dot_products),
        }
    )


def results(side: str, block: Block) -> Iterator[tuple[str, bytes]]:
    """Serialize the block's factors and, for user blocks, a 'ratings' table with the factor residual as ``target``."""
    tables = {
        side: pa.table(
            {"id": block["ids"], "features": matrix_to_list_array(block["factors"])}
        )
    }
    if side == "user":
        tables["ratings"] = _compute_residuals(block)
    return (
        (name, payload)
        for name, table in tables.items()
        for payload in serialize_table(table)
    )
