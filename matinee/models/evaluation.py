"""Offline evaluation of a recommender on held-out ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    sqrt,
    struct,
    when,
)

from matinee.functions.numbers import zero_if_null
from matinee.models.recommenders import Recommender
from matinee.operators.interactions import PAIR_KEYS
from matinee.operators.joins import find_hot_keys, salted_lookup_join, combine_summaries
from matinee.runtime.concurrency import run_concurrently

CUTOFFS = (5, 10, 20)
MIN_RELEVANT_RATING = 3.5


def select_relevant_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs with any rating of at least ``MIN_RELEVANT_RATING``."""
    return (
        ratings.filter(col("rating") >= MIN_RELEVANT_RATING)
        .select(*PAIR_KEYS)
        .distinct()
    )


def count_hits_at_k(
    relevant_df: DataFrame,
    recommendations_df: DataFrame,
    cutoffs: Sequence[int] = CUTOFFS,
) -> DataFrame:
    """For each user with recommendations, count relevant movies overall (``n_relevant``) and in the top k (``hits_at_<k>``)."""
    rank = array_position("movies", col("movie_id"))
    return (
        salted_lookup_join(
            relevant_df, recommendations_df.drop("scores"), "user_id", "inner"
        )
        .groupBy(
            *(
                name
                for name in recommendations_df.columns
                if name not in ("movies", "scores")
            )
        )
        .agg(
            count("*").alias("n_relevant"),
            *(count_if(rank.between(1, k)).alias(f"hits_at_{k}") for k in cutoffs),
        )
    )


def compute_rating_errors(model: Recommender, ratings: DataFrame) -> DataFrame:
    """Return one row with the model's RMSE, including unknown ids, and the RMSE of a global-mean baseline."""

    def rmse(predicted: Column) -> Column:
        return sqrt(avg((predicted - col("rating")) ** 2))

    return (
        model.for_many_pairs()
        .predict(
            ratings.select(*PAIR_KEYS, "rating"),
            hot_users=find_hot_keys(ratings, "user_id"),
        )
        .agg(
            count("*").alias("n_test"),
            rmse(col("predicted")).alias("rmse"),
            rmse(lit(model.card.global_mean)).alias("baseline_rmse"),
        )
    )


def evaluate(
    model: Recommender, test_df: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Return one row per cutoff ``k`` with rating errors, and precision and recall for all users and for known users.

    Ranking metrics only include users with at least one relevant movie. Their recommendations are computed once, at the
    largest cutoff.
    """
    ratings = test_df.filter(isnotnull("rating"))
    relevant_df = select_relevant_pairs(ratings)
    users_df = (
        relevant_df.select("user_id").distinct().withColumn("n", lit(max(cutoffs)))
    )
    recommendations_df, errors_df = run_concurrently(
        test_df.sparkSession,
        lambda: model.recommend(users_df, max(cutoffs)),
        lambda: compute_rating_errors(model, ratings),
    )
    hits_df = count_hits_at_k(relevant_df, recommendations_df, cutoffs)

    def compute_metrics_at_k(k: int) -> Column:
        n_hits = col(f"hits_at_{k}")
        metrics = {"precision": n_hits / k, "recall": n_hits / col("n_relevant")}
        return struct(
            lit(k).alias("k"),
            *(
                zero_if_null(avg(when(col("known"), metric))).alias(f"{name}_known")
                for name, metric in metrics.items()
            ),
            *(
                zero_if_null(avg(metric)).alias(f"{name}_at_k")
                for name, metric in metrics.items()
            ),
        )

    ranking_metrics_df = hits_df.agg(
        count("*").alias("users"),
        count_if("known").alias("known_users"),
        array(*map(compute_metrics_at_k, cutoffs)).alias("by_k"),
    )
    return (
        combine_summaries(errors_df, ranking_metrics_df)
        .select("*", inline("by_k"))
        .drop("by_k")
    )
