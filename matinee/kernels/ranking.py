"""Score a batch of users against a block of movies and emit only each user's top N, not the full cross product."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from matinee.kernels.arrays import (
    hashed_normal,
    matrix,
    as_numpy,
    list_parent_indices,
    to_list_array,
)

# The weights of the three terms of the content score.
GENRE_WEIGHT = 2.0
QUALITY_WEIGHT = 0.5
POPULARITY_WEIGHT = 0.3
# The distance in quality or log popularity at which a movie's similarity to a user's preference drops to zero.
SIMILARITY_RANGE = 5.0
# Fallback values for users whose preference is null.
DEFAULT_QUALITY_PREF = 5.0
DEFAULT_POPULARITY_PREF = 1.0

EXCLUDED_SCORE = -np.inf
_MIN_SCORE = np.finfo(np.float64).min
_SCORES_PER_CHUNK = 1 << 17
_USER_BATCH_SIZE = 256

Shortlist = tuple[np.ndarray, np.ndarray, np.ndarray]
RankerFactory = Callable[[pa.Table], "FactorRanker"]


def shortlist(scores: np.ndarray, n: int) -> Shortlist:
    """Return the row indices, column indices and values of each row's top ``n`` scores, including ties."""
    n = min(n, scores.shape[1])
    threshold = np.maximum(np.partition(scores, -n, axis=1)[:, -n], _MIN_SCORE)
    rows, columns = np.divmod(
        np.flatnonzero(scores >= threshold[:, None]), scores.shape[1]
    )
    return rows, columns, scores[rows, columns]


def build_user_vectors(
    users: pa.RecordBatch | pa.Table, global_mean: float
) -> np.ndarray:
    """Augment user factors so that a dot product with :func:`build_movie_vectors` includes the mean and both biases."""
    return np.column_stack(
        [
            matrix(users["factors"]),
            np.ones(len(users)),
            as_numpy(users["bias"]) + global_mean,
        ]
    )


def build_movie_vectors(movies: pa.Table) -> np.ndarray:
    """Augment movie factors with the bias and a constant 1 to match :func:`build_user_vectors`."""
    return np.column_stack(
        [matrix(movies["factors"]), as_numpy(movies["bias"]), np.ones(len(movies))]
    )


class FactorRanker:
    """Ranks by global mean + user bias + movie bias + factor dot product. NaN scores fall back to the mean.

    User batches must have ``user_id``, ``n``, ``bias`` and ``factors`` columns. Ties are broken by ascending movie id.
    """

    def __init__(self, movies: pa.Table, global_mean: float):
        movies = movies.sort_by("movie_id")
        self.global_mean = global_mean
        self.movie_ids = movies["movie_id"].combine_chunks()
        self.movies = build_movie_vectors(movies)
        self.users_per_step = max(32, _SCORES_PER_CHUNK // len(movies))
        self.prepare(movies)
        self.columns = np.ascontiguousarray(self.movies.T)

    def prepare(self, movies: pa.Table) -> None:
        """Hook for subclasses to precompute additional state from the sorted movies."""

    def without_nan(self, scores: np.ndarray) -> np.ndarray:
        if not scores.min(initial=0) > EXCLUDED_SCORE:
            np.nan_to_num(
                scores,
                copy=False,
                nan=self.global_mean,
                posinf=np.inf,
                neginf=_MIN_SCORE,
            )
        return scores

    def scores(self, users: pa.RecordBatch) -> np.ndarray:
        return self.without_nan(
            build_user_vectors(users, self.global_mean) @ self.columns
        )

    def shortlist(self, users: pa.RecordBatch, n: int) -> Shortlist:
        return shortlist(self.scores(users), n)

    def _rank_step(self, users: pa.RecordBatch) -> Shortlist:
        limits = as_numpy(users["n"])
        rows, movie_indices, scores = self.shortlist(users, limits.max())
        order = np.lexsort((movie_indices, -scores, rows))
        n_candidates = np.bincount(rows, minlength=len(users))
        ranks = np.arange(len(rows)) - (np.cumsum(n_candidates) - n_candidates)[rows]
        top_indices = order[ranks < limits[rows]]
        return (
            np.minimum(n_candidates, limits),
            movie_indices[top_indices],
            scores[top_indices],
        )

    def rank(self, users: pa.RecordBatch) -> pa.RecordBatch:
        step = self.users_per_step
        with np.errstate(invalid="ignore", over="ignore"):
            results = [
                self._rank_step(users.slice(start, step))
                for start in range(0, len(users), step)
            ]
        lengths, movie_indices, scores = map(np.concatenate, zip(*results))
        return pa.record_batch(
            {
                "user_id": users["user_id"],
                "movies": to_list_array(lengths, self.movie_ids.take(movie_indices)),
                "scores": to_list_array(lengths, scores),
            }
        )

    def rank_timed(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rank users in small batches, timing only the ranking itself with the task's monotonic clock.

        Each output row gets its batch's latency as ``response_seconds``, and that latency divided by the batch size as
        ``list_seconds``.
        """
        size = max(self.users_per_step, _USER_BATCH_SIZE)
        for users in (
            batch.slice(start, size)
            for batch in batches
            for start in range(0, len(batch), size)
        ):
            start_time = time.perf_counter()
            ranked = self.rank(users)
            elapsed = np.full(len(users), time.perf_counter() - start_time)
            ranked = ranked.append_column("response_seconds", pa.array(elapsed))
            yield ranked.append_column("list_seconds", pa.array(elapsed / len(users)))


class HybridRanker(FactorRanker):
    """Adds the content score, penalises popularity, optionally adds noise, and excludes the ``seen`` movies."""

    def __init__(
        self,
        movies: pa.Table,
        global_mean: float,
        content_weight: float,
        popularity_penalty: float,
        noise: float,
    ):
        self.content_weight = content_weight
        self.popularity_penalty = popularity_penalty
        self.noise = noise
        super().__init__(movies, global_mean)

    def prepare(self, movies: pa.Table) -> None:
        encoded = pc.list_flatten(movies["genres"].combine_chunks()).dictionary_encode()
        self.genres = encoded.dictionary
        features = np.zeros((len(movies), len(self.genres)))
        features[list_parent_indices(movies["genres"]), as_numpy(encoded.indices)] = (
            self.content_weight * GENRE_WEIGHT
        )
        self.movies = np.hstack([self.movies, features])
        self.noise_keys = as_numpy(movies["noise_key"])
        quality = as_numpy(movies["vote_average"])
        log_popularity = np.log1p(np.maximum(as_numpy(movies["popularity"]), 0))
        self.penalties = self.popularity_penalty * log_popularity
        # Treat missing values as infinitely far from every preference, so that their similarity term is 0.
        self.quality = np.where(quality > 0, quality, np.inf)
        self.log_popularity = np.where(log_popularity > 0, log_popularity, np.inf)

    def _add_closeness(
        self,
        scores: np.ndarray,
        weight: float,
        preferences: np.ndarray,
        values: np.ndarray,
    ) -> None:
        term = preferences[:, None] - values
        np.abs(term, out=term)
        term.clip(0, SIMILARITY_RANGE, out=term)
        term -= SIMILARITY_RANGE
        term *= self.content_weight * weight / SIMILARITY_RANGE
        scores -= term

    def scores(self, users: pa.RecordBatch) -> np.ndarray:
        favourites = pc.list_flatten(users["favourites"])
        genre_weights = np.zeros((len(users), len(self.genres)))
        rows, columns, is_matched = _lookup_list_elements(
            users["favourites"], favourites.field("genre"), self.genres
        )
        genre_weights[rows, columns] = as_numpy(favourites.field("weight"))[is_matched]
        scores = (
            np.hstack([build_user_vectors(users, self.global_mean), genre_weights])
            @ self.columns
        )

        quality_pref = as_numpy(users["quality_pref"].fill_null(DEFAULT_QUALITY_PREF))
        popularity_pref = as_numpy(
            users["popularity_pref"].fill_null(DEFAULT_POPULARITY_PREF)
        )
        self._add_closeness(scores, QUALITY_WEIGHT, quality_pref, self.quality)
        self._add_closeness(
            scores, POPULARITY_WEIGHT, np.log1p(popularity_pref), self.log_popularity
        )
        self.without_nan(scores)
        scores -= self.penalties
        if self.noise:
            scores += self.noise * hashed_normal(
                as_numpy(users["noise_key"]), self.noise_keys
            )
        rows, columns, _ = _lookup_list_elements(
            users["seen"], pc.list_flatten(users["seen"]), self.movie_ids
        )
        scores[rows, columns] = EXCLUDED_SCORE
        return scores


def _lookup_list_elements(
    lists: pa.Array, elements: pa.Array, value_set: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Look up list elements in ``value_set``; return each match's parent row and index, and the mask of matches."""
    indices = as_numpy(pc.index_in(elements, value_set).fill_null(-1))
    is_matched = indices >= 0
    return list_parent_indices(lists)[is_matched], indices[is_matched], is_matched


def rank_batches(
    make_ranker: RankerFactory, movies: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rank a partition's users against a broadcast catalogue."""
    return make_ranker(movies.value).rank_timed(batches)


def rank_tile(
    make_ranker: RankerFactory, users: pa.Table, movies: pa.Table
) -> pa.Table:
    """Rank one group of users against one block of movies."""
    if not len(users) or not len(movies):
        return pa.table({})
    return pa.Table.from_batches(
        list(make_ranker(movies).rank_timed(users.to_batches()))
    )
