"""Fit the SVD recommender: a truncated singular value decomposition of the rating matrix with biases removed.

The matrix and the eigensolver's basis both stay distributed, in blocks of bounded size. The basis spans the smaller
dimension, usually movies, and the larger dimension's factors are computed with one more matrix multiplication.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from matinee.models.lanczos import (
    BLOCK_VECTORS_PER_EIGENPAIR,
    STORED_VECTORS_PER_EIGENPAIR,
    compute_top_eigenpairs,
)
from matinee.models.recommenders import ModelCard, SvdModel
from matinee.models.tiled import BlockVectors, TiledMatrix, plan_layout
from matinee.operators import features
from matinee.operators.ordering import with_row_index
from matinee.runtime.concurrency import run_concurrently

SPECTRUM_SCHEMA = "component int, singular_value double, energy_share double, n_users bigint, n_movies bigint"

# Singular values below this fraction of the largest are floating-point noise and are set to zero.
_ZERO_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SvdSettings:
    """SVD training settings.

    ``regularization`` is only recorded on the model card; the decomposition is exact. ``block_bytes`` is the target
    size of the matrix and basis blocks that a task processes.
    """

    n_factors: int = 100
    regularization: float = 0.01
    n_popular: int = features.POPULAR_POOL_SIZE
    block_bytes: int = 8 << 20


class SvdFit(NamedTuple):
    """A fitted model and its ``spectrum``, which has one ``SPECTRUM_SCHEMA`` record per factor."""

    model: SvdModel
    spectrum: list[dict[str, Any]]

    def diagnostics(self) -> dict[str, Any]:
        return {
            "singular_values": [
                component["singular_value"] for component in self.spectrum
            ],
            "energy_explained": sum(
                component["energy_share"] for component in self.spectrum
            ),
        }


class _Decomposition(NamedTuple):
    """Singular values, squared Frobenius norm (``energy``), and user and movie ``factors`` keyed by ``index``."""

    values: np.ndarray
    energy: float
    factors: dict[str, DataFrame]


def _decompose(
    residuals: DataFrame,
    sizes: dict[str, int],
    n_entries: int,
    k: int,
    block_bytes: int,
) -> _Decomposition:
    col_entity, row_entity = (
        ("movie", "user") if sizes["movie"] <= sizes["user"] else ("user", "movie")
    )
    block_width, n_stored = (
        min(per_factor * k, sizes[col_entity])
        for per_factor in (BLOCK_VECTORS_PER_EIGENPAIR, STORED_VECTORS_PER_EIGENPAIR)
    )
    layout = plan_layout(
        (sizes[row_entity], sizes[col_entity]),
        n_entries,
        n_stored,
        block_width,
        block_bytes,
    )
    entries = residuals.select(
        f"{row_entity}_index", f"{col_entity}_index", "residual"
    ).toDF("row", "column", "value")
    matrix = TiledMatrix.of(entries, layout)
    eigenvalues, basis, coeffs = compute_top_eigenpairs(
        BlockVectors.random(matrix, block_width), k
    )
    singular_values = np.sqrt(np.maximum(eigenvalues, 0))
    singular_values[singular_values < _ZERO_TOLERANCE * singular_values[0]] = 0

    # Projection scales the row factors by the singular values. That scaling belongs on the user factors, so move it
    # when users are the columns.
    col_coeffs = row_coeffs = coeffs
    if col_entity == "user":
        col_coeffs, row_coeffs = coeffs * singular_values, coeffs / np.where(
            singular_values > 0, singular_values, np.inf
        )
    jobs = (
        matrix.energy,
        lambda: basis.column_factors(col_coeffs),
        lambda: basis.row_factors(row_coeffs),
    )
    energy, col_factors, row_factors = run_concurrently(residuals.sparkSession, *jobs)
    return _Decomposition(
        singular_values, energy, {col_entity: col_factors, row_entity: row_factors}
    )


def fit_svd(ratings: DataFrame, settings: SvdSettings = SvdSettings()) -> SvdFit:
    """Subtract the global mean and the user and movie biases, then factorize the residuals.

    Missing entries are treated as zeros. Movie factors are the right singular vectors; user factors are the left
    singular vectors scaled by the singular values.
    """
    biases = features.compute_entity_biases(ratings)
    n_users, n_movies, n_ratings, global_mean = biases.selectExpr(
        "count_if(entity_type = 'user')",
        "count_if(entity_type = 'movie')",
        "sum(n_ratings) DIV 2",
        "max(global_mean)",
    ).first()
    indexed_biases = with_row_index(
        biases.select("entity_type", "entity_id", "bias"),
        ["entity_id"],
        "index",
        ["entity_type"],
    )
    sizes = {"user": n_users, "movie": n_movies}
    k = min(settings.n_factors, min(n_users, n_movies) - 1)
    if k > 0:
        residuals = features.attach(
            features.compute_bias_residuals(
                features.aggregate_pair_ratings(ratings), biases
            ),
            indexed_biases,
            "index",
        )
        singular_values, energy, factors = _decompose(
            residuals, sizes, n_ratings, k, settings.block_bytes
        )
    else:
        empty_factors = indexed_biases.withColumn(
            "factors", array().cast("array<double>")
        )
        singular_values, energy, factors = (
            np.zeros(0),
            0.0,
            {
                entity_type: features.filter_by_entity_type(empty_factors, entity_type)
                for entity_type in sizes
            },
        )

    def build_parameters(entity_type: str) -> DataFrame:
        return (
            features.filter_by_entity_type(indexed_biases, entity_type)
            .join(factors[entity_type].select("index", "factors"), "index")
            .drop("index")
        )

    model = SvdModel(
        card=ModelCard(
            "svd",
            global_mean,
            {
                "n_factors": len(singular_values),
                "regularization": settings.regularization,
            },
        ),
        users=build_parameters("user"),
        movies=build_parameters("movie"),
        popular=features.popular_movies(ratings, settings.n_popular).select(
            "rank", "movie_id", "score"
        ),
    )
    components = [
        {
            "component": component_no,
            "singular_value": value,
            "energy_share": value**2 / energy if energy else 0.0,
            "n_users": n_users,
            "n_movies": n_movies,
        }
        for component_no, value in enumerate(singular_values.tolist(), 1)
    ]
    return SvdFit(model, components)
