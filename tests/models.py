"""Builders for small synthetic models used in tests."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from matinee.models.recommenders import (
    ContentFeatures,
    HybridModel,
    ModelCard,
    SvdModel,
)
from matinee.models.store import PART_SCHEMAS
from matinee.operators.interactions import normalize_interactions
from tests.builders import RATINGS_SCHEMA, make_df

GLOBAL_MEAN = 3.0


def random_parameters(prefix: str, size: int, seed: int) -> list[tuple]:
    """Generate biases and factors in multiples of 0.25 so scores tie exactly. The second entity's factors are NaN."""
    values = np.rint(np.random.default_rng(seed).normal(0, 2, (size, 5))) / 4
    values[1, 1:] = np.nan
    return [
        (f"{prefix}{i}", bias, factors)
        for i, (bias, *factors) in enumerate(values.tolist(), 1)
    ]


def _tables(spark, users, movies, popular):
    rows_by_part = {
        "users": users,
        "movies": movies,
        "popular": list(enumerate(popular, 1)),
    }
    return {
        part: make_df(spark, PART_SCHEMAS[part], rows)
        for part, rows in rows_by_part.items()
    }


def make_svd_model(
    spark, users: list[tuple], movies: list[tuple], popular: Sequence[str] = ()
) -> SvdModel:
    return SvdModel(
        card=ModelCard("svd", GLOBAL_MEAN), **_tables(spark, users, movies, popular)
    )


def make_hybrid_model(
    spark, users: list[tuple], movies: list[tuple], popular: Sequence[str] = ()
) -> HybridModel:
    """Build a hybrid model, assigning all but the last movie to users round-robin. Some metadata is zero or negative."""
    genres = ["A", "A, B, B", None, "['C', 'A']", "c"]
    rows = [
        (i, users[i % len(users)][0], movie[0], 1 + i % 5, genres[i % 5], i % 7, i - 2)
        for i, movie in enumerate(movies[:-1])
    ]
    history = make_df(
        spark,
        f"{RATINGS_SCHEMA}, genres string, vote_average double, popularity double",
        rows,
    )
    card = ModelCard(
        "hybrid", GLOBAL_MEAN, model_version="v1", training_commit="abc1234"
    )
    return HybridModel(
        card=card,
        content=ContentFeatures.of(normalize_interactions(history)),
        **_tables(spark, users, movies, popular),
    )
