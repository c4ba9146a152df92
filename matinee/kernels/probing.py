"""Approximate ranking with an inverted file (IVF) index: cluster movies into cells and probe each user's top cells."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import scatter_add_rows, as_numpy
from matinee.kernels.ranking import (
    EXCLUDED_SCORE,
    FactorRanker,
    Shortlist,
    build_movie_vectors,
    shortlist,
    build_user_vectors,
)

# Movies with non-finite parameters cannot be clustered. They share a cell that is always scored.
_OUTLIER_CELL = -1
_KMEANS_ITERATIONS = 12
_MAX_SCORES_PER_BATCH = 1 << 24


def _compute_centroids(vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
    sizes = np.bincount(cells)
    sums = np.zeros((len(sizes), vectors.shape[1]))
    scatter_add_rows(sums, cells, vectors)
    return sums / sizes[:, None]


def _run_kmeans(points: np.ndarray) -> np.ndarray:
    """Assign the points to about sqrt(n) consecutively numbered cells using Lloyd's k-means."""
    centroids = np.random.default_rng(0).choice(
        points, math.isqrt(len(points)), replace=False
    )
    for _ in range(_KMEANS_ITERATIONS):
        nearest = np.argmax(
            points @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1
        )
        cells = np.unique(nearest, return_inverse=True)[1]
        centroids = _compute_centroids(points, cells)
    return cells


def build_ivf_index(
    user_sample: pa.Table, global_mean: float, n: int, recall: float, movies: pa.Table
) -> pa.Table:
    """Add ``cell`` and ``probes`` to a block of movies: how many cells the sampled users need to reach ``recall``."""
    movies = movies.sort_by("movie_id")
    movie_vectors = build_movie_vectors(movies)
    user_vectors = build_user_vectors(user_sample, global_mean)
    is_finite = np.isfinite(movie_vectors).all(axis=1)
    movie_vectors = movie_vectors[is_finite]
    user_vectors = user_vectors[np.isfinite(user_vectors).all(axis=1)]
    cells = np.full(len(movies), _OUTLIER_CELL, np.int32)
    n_probes = 0
    if len(movie_vectors) and len(user_vectors):
        # After this projection, two movies are close if and only if the sampled users score them similarly.
        cells[is_finite] = labels = _run_kmeans(
            movie_vectors @ np.linalg.qr(user_vectors, mode="r").T
        )
        cell_ranks = np.argsort(
            np.argsort(
                -user_vectors @ _compute_centroids(movie_vectors, labels).T, axis=1
            ),
            axis=1,
        )
        rows, top_movies, _ = shortlist(user_vectors @ movie_vectors.T, n)
        n_probes = 1 + np.quantile(
            cell_ranks[rows, labels[top_movies]], recall, method="higher"
        )
    indexed = movies.append_column("cell", pa.array(cells))
    return indexed.append_column(
        "probes", pa.array(np.full(len(movies), n_probes, np.int32))
    )


class IvfRanker(FactorRanker):
    """Probes only the cells whose centroids score highest for a user. Scores within the probed cells are exact."""

    def prepare(self, movies: pa.Table) -> None:
        labels, cells = np.unique(as_numpy(movies["cell"]), return_inverse=True)
        self.stray = labels == _OUTLIER_CELL
        self.probes = min(movies["probes"][0].as_py() + self.stray.sum(), len(labels))
        self.sizes = np.bincount(cells)
        self.members = np.split(
            np.argsort(cells, kind="stable"), np.cumsum(self.sizes)[:-1]
        )
        self.centres = _compute_centroids(
            np.nan_to_num(self.movies, posinf=0, neginf=0), cells
        )
        self.cell_columns = [
            np.ascontiguousarray(self.movies[members].T) for members in self.members
        ]
        self.users_per_step = max(1, _MAX_SCORES_PER_BATCH // len(movies))

    def shortlist(self, users: pa.RecordBatch, n: int) -> Shortlist:
        user_vectors = build_user_vectors(users, self.global_mean)
        cell_scores = np.where(self.stray, np.inf, user_vectors @ self.centres.T)
        is_probed = (
            cell_scores
            >= np.partition(cell_scores, -self.probes, axis=1)[:, [-self.probes]]
        )
        is_probed[
            (is_probed @ self.sizes < n) | ~np.isfinite(user_vectors).all(axis=1)
        ] = True

        end_offsets = np.cumsum(is_probed * self.sizes, axis=1)
        scores = np.full((len(users), end_offsets.max()), EXCLUDED_SCORE)
        movie_indices = np.empty(scores.shape, np.int32)
        for cell in np.flatnonzero(is_probed.any(axis=0)):
            rows = np.flatnonzero(is_probed[:, cell])
            members = self.members[cell]
            positions = (rows * scores.shape[1] + end_offsets[rows, cell])[
                :, None
            ] + np.arange(-len(members), 0)
            scores.reshape(-1)[positions] = self.without_nan(
                user_vectors[rows] @ self.cell_columns[cell]
            )
            movie_indices.reshape(-1)[positions] = members
        rows, positions, top_scores = shortlist(scores, n)
        return rows, movie_indices[rows, positions], top_scores
