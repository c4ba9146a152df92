"""Collaborative filtering features: rating biases, the sparse rating matrix and the most popular movies."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, rint

from matinee.functions.numbers import divide_half_even
from matinee.operators.interactions import PAIR_KEYS
from matinee.operators.joins import HotKeys, salted_lookup_join, union_by_name
from matinee.operators.ordering import rank_top_n, with_row_index
from matinee.runtime.scratch import materialize

POPULAR_POOL_SIZE = 50

# Sum ratings as fixed-point integers (millionths of a star) so that means are exact regardless of row order.
_RATING_UNITS_PER_STAR = 1_000_000


def explode_by_entity(df: DataFrame) -> DataFrame:
    """Explode each row into a user row and a movie row, so that one aggregation covers both entity types."""
    stack_expr = expr(
        "stack(2, 'user', user_id, 'movie', movie_id) AS (entity_type, entity_id)"
    )
    return df.select(
        stack_expr, *(name for name in df.columns if name not in PAIR_KEYS)
    )


def filter_by_entity_type(entities_df: DataFrame, entity_type: str) -> DataFrame:
    """Return the user or movie rows of a per-entity table, keyed by ``user_id`` or ``movie_id``."""
    filtered_df = entities_df.filter(col("entity_type") == entity_type).drop(
        "entity_type"
    )
    return filtered_df.withColumnRenamed("entity_id", f"{entity_type}_id")


def attach(
    df: DataFrame,
    entities_df: DataFrame,
    *columns: str,
    hot_users: HotKeys | None = None,
) -> DataFrame:
    """Left-join the given columns of a per-entity table onto each row, as ``user_*`` and ``movie_*``."""
    for entity_type, hot_keys in (("user", hot_users), ("movie", None)):
        join_key = f"{entity_type}_id"
        prefixed_columns = (
            col(name).alias(f"{entity_type}_{name}") for name in columns
        )
        df = salted_lookup_join(
            df,
            filter_by_entity_type(entities_df, entity_type).select(
                join_key, *prefixed_columns
            ),
            join_key,
            hot=hot_keys,
        )
    return df


def _totals() -> list[Column]:
    return [F.count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")]


def aggregate_pair_ratings(ratings_df: DataFrame) -> DataFrame:
    """Return the count and sum of ratings per user-movie pair."""
    return ratings_df.groupBy(*PAIR_KEYS).agg(*_totals())


def _compute_global_stats(entities_df: DataFrame) -> DataFrame:
    return filter_by_entity_type(entities_df, "movie").selectExpr(
        "sum(n_ratings) AS n_ratings", "sum(rating_sum) / sum(n_ratings) AS mean_rating"
    )


def compute_entity_biases(ratings_df: DataFrame) -> DataFrame:
    """Compute each user's and movie's mean rating, ``bias`` from the ``global_mean`` and, if known, ``first_row``."""
    first_row = F.min("row_no") if "row_no" in ratings_df.columns else lit(0)
    totals_df = materialize(
        explode_by_entity(ratings_df)
        .groupBy("entity_type", "entity_id")
        .agg(*_totals(), first_row.alias("first_row"))
    )
    mean = expr("rating_sum / n_ratings")
    global_mean = lit(_compute_global_stats(totals_df).first()["mean_rating"]).cast(
        "double"
    )
    return totals_df.withColumns(
        {"mean_rating": mean, "global_mean": global_mean, "bias": mean - global_mean}
    )


def compute_rating_biases(ratings_df: DataFrame) -> DataFrame:
    """Compute user and movie biases without shrinkage, plus one 'global' row holding the global mean."""
    biases_df = compute_entity_biases(ratings_df)
    global_df = (
        _compute_global_stats(biases_df)
        .dropna()
        .selectExpr("*", "'global' AS entity_type", "'' AS entity_id", "0D AS bias")
    )
    return union_by_name([biases_df, global_df]).select(
        "entity_type", "entity_id", "n_ratings", "mean_rating", "bias"
    )


def compute_bias_residuals(cells_df: DataFrame, biases_df: DataFrame) -> DataFrame:
    """Compute each cell's residual after removing the global, user and movie effects, summed over repeated ratings."""
    baseline_estimate = col("user_mean_rating") + col("movie_bias")
    return attach(cells_df, biases_df, "mean_rating", "bias").select(
        *PAIR_KEYS,
        "n_ratings",
        "rating_sum",
        (col("rating_sum") - col("n_ratings") * baseline_estimate).alias("residual"),
    )


def popular_movies(ratings_df: DataFrame, n: int = POPULAR_POOL_SIZE) -> DataFrame:
    """Return the top ``n`` movies by rating count times mean rating, with the mean first rounded to two decimals."""
    count = F.count("*")
    scaled_sum = F.sum(rint(col("rating") * _RATING_UNITS_PER_STAR).cast("long"))
    movie_stats_df = ratings_df.groupBy("movie_id").agg(
        count.alias("rating_count"),
        divide_half_even(scaled_sum, count * (_RATING_UNITS_PER_STAR // 100)).alias(
            "hundredths"
        ),
    )
    scaled_score = col("rating_count") * col("hundredths")
    return rank_top_n(movie_stats_df, [-scaled_score, "movie_id"], n).select(
        "rank",
        "movie_id",
        "rating_count",
        (col("hundredths") / 100).alias("avg_rating"),
        (scaled_score / 100).alias("score"),
    )


class RatingMatrix(NamedTuple):
    """``cells`` is the sparse matrix; ``index`` maps each user and movie to its matrix index ``idx`` and its bias."""

    cells: DataFrame
    index: DataFrame


def build_rating_matrix(ratings_df: DataFrame) -> RatingMatrix:
    """Index users and movies in order of first appearance, and sum the ratings of each pair."""
    index_df = with_row_index(
        compute_entity_biases(ratings_df),
        ["first_row", "entity_id"],
        "idx",
        within=["entity_type"],
    )
    matrix_df = attach(
        aggregate_pair_ratings(ratings_df), index_df, "idx", "bias", "global_mean"
    ).select(
        *PAIR_KEYS,
        "user_idx",
        "movie_idx",
        col("rating_sum").alias("cell_value"),
        col("movie_global_mean").alias("global_mean"),
        "user_bias",
        "movie_bias",
    )
    return RatingMatrix(
        matrix_df,
        index_df.select(
            "entity_type", "entity_id", "idx", "n_ratings", "global_mean", "bias"
        ),
    )
