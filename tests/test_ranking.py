"""Test recommendations against a brute-force reference on small models with ties, NaN and missing data."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from matinee.kernels.ranking import FactorRanker
from matinee.models import evaluation, ranking, recommenders
from matinee.models.ranking import explode_ranked_lists
from matinee.plans import scoring
from tests.builders import make_df, ratings, rows_of
from tests.comparison import assert_same_rows
from tests.models import (
    GLOBAL_MEAN,
    make_hybrid_model,
    random_parameters,
    make_svd_model,
)

USERS = random_parameters("", 12, seed=1)
MOVIES = random_parameters("m", 30, seed=2)


def reference_top_n(users, movies, n):
    for user_id, user_bias, user_factors in sorted(users):
        scores = {
            movie_id: GLOBAL_MEAN + user_bias + bias + np.dot(user_factors, factors)
            for movie_id, bias, factors in movies
        }
        ranked = sorted(
            (-GLOBAL_MEAN if math.isnan(score) else -score, movie_id)
            for movie_id, score in scores.items()
        )
        yield from (
            (user_id, rank, movie_id, -score)
            for rank, (score, movie_id) in enumerate(ranked[:n], 1)
        )


@pytest.mark.parametrize("movies_per_block", [1000, 7])
@pytest.mark.parametrize("n", [5, 100])
def test_broadcast_and_tiled_top_n_match_brute_force(
    spark, monkeypatch, movies_per_block, n
):
    monkeypatch.setattr(ranking, "USERS_PER_TILE", 5)
    model = replace(
        make_svd_model(spark, USERS, MOVIES), movies_per_block=movies_per_block
    )
    assert rows_of(explode_ranked_lists(model.top_movies(n))) == list(
        reference_top_n(USERS, MOVIES, n)
    )


def test_prunes_blocks_that_cannot_reach_top_n(spark, monkeypatch):
    tiles_scored = spark.sparkContext.accumulator(0)
    users_scored = spark.sparkContext.accumulator(0)

    class CountingRanker(FactorRanker):
        def prepare(self, movies):
            tiles_scored.add(1)

        def rank(self, users):
            users_scored.add(len(users))
            return super().rank(users)

    monkeypatch.setattr(recommenders, "FactorRanker", CountingRanker)
    monkeypatch.setattr(ranking, "USERS_PER_TILE", 10)
    users = random_parameters("", 60, seed=3)
    unscaled_movies = random_parameters("m", 400, seed=4)
    scales = (
        2.0 ** np.rint(np.random.default_rng(5).normal(0, 2, len(unscaled_movies)))
    ).tolist()
    movies = [
        (movie_id, bias, [scale * x for x in factors])
        for (movie_id, bias, factors), scale in zip(unscaled_movies, scales)
    ]
    model = replace(make_svd_model(spark, users, movies), movies_per_block=40)
    assert rows_of(explode_ranked_lists(model.top_movies(5))) == list(
        reference_top_n(users, movies, 5)
    )
    assert tiles_scored.value < 6 * 10 / 2 and users_scored.value < 60 * 10 / 3


def test_handles_tiles_without_users_or_movies(spark, monkeypatch):
    monkeypatch.setattr(ranking, "USERS_PER_TILE", 1)
    model = replace(make_svd_model(spark, USERS[:4], MOVIES[:5]), movies_per_block=1)
    assert rows_of(explode_ranked_lists(model.top_movies(3))) == list(
        reference_top_n(USERS[:4], MOVIES[:5], 3)
    )


def test_model_without_movies_returns_empty_lists(spark):
    assert rows_of(make_svd_model(spark, USERS[:1], []).top_movies()) == [("1", [], [])]


def test_hybrid_top_n_matches_pair_scores_minus_popularity_penalty(spark):
    model = make_hybrid_model(spark, USERS, MOVIES)
    pairs_df = make_df(
        spark,
        "user_id string, movie_id string",
        [(user[0], movie[0]) for user in USERS for movie in MOVIES],
    )
    content_scores = {
        row[:2]: row[-1] for row in rows_of(model.content.score(pairs_df))
    }
    popularity = dict(rows_of(model.content.features, "movie_id", "popularity"))
    seen = rows_of(model.content.seen)
    expected = {}
    for (user_id, user_bias, user_factors), (movie_id, bias, factors) in (
        (user, movie) for user in USERS for movie in MOVIES
    ):
        if movie_id in popularity and (user_id, movie_id) not in seen:
            base_score = (
                GLOBAL_MEAN
                + user_bias
                + bias
                + np.dot(user_factors, factors)
                + 0.25 * content_scores[user_id, movie_id]
            )
            penalty = 0.2 * math.log1p(max(popularity[movie_id], 0))
            expected[user_id, movie_id] = (
                GLOBAL_MEAN if math.isnan(base_score) else base_score
            ) - penalty
    ranked_df = explode_ranked_lists(model.top_movies(100))
    assert {
        (user, movie): score for user, _, movie, score in rows_of(ranked_df)
    } == pytest.approx(expected)
    tiled_model = replace(model, movies_per_block=8)
    for n in (100, 2):
        assert_same_rows(
            explode_ranked_lists(tiled_model.top_movies(n)),
            ranked_df.filter(col("rank") <= n),
        )


def test_hybrid_exclude_seen_and_noise_seed_options(spark):
    model = replace(
        make_hybrid_model(spark, USERS, MOVIES),
        exclude_seen=False,
        popularity_penalty=0,
    )

    def collect_scores(**overrides):
        rows = rows_of(
            explode_ranked_lists(replace(model, **overrides).top_movies(100)),
            "user_id",
            "movie_id",
            "score",
        )
        return np.array([score for *_, score in rows])

    base_scores = collect_scores()
    noisy_scores = collect_scores(noise_seed=1)
    assert len(base_scores) == len(USERS) * model.content.features.count()
    assert np.std(noisy_scores - base_scores) == pytest.approx(0.01, rel=0.2)
    np.testing.assert_allclose(
        collect_scores(noise_seed=1, movies_per_block=8), noisy_scores
    )


def test_predictions_are_clipped_and_fall_back_to_global_mean(spark):
    model = make_svd_model(
        spark,
        [("u", 0.5, [2.0])],
        [("high", 0, [2.0]), ("low", 0, [-2.0]), ("nan", 0, [math.nan])],
    )
    pairs = [("u", "high"), ("u", "low"), ("u", "nan"), ("u", "new"), ("v", "high")]
    actual = rows_of(
        model.predict(make_df(spark, "user_id string, movie_id string", pairs))
    )
    assert [row[2:] for row in actual] == [
        (True, 5),
        (True, 1),
        (True, GLOBAL_MEAN),
        (False, GLOBAL_MEAN),
        (False, GLOBAL_MEAN),
    ]


@pytest.mark.parametrize("movies_per_block", [1000, 250])
def test_approximate_top_n_returns_full_lists_with_exact_scores_and_high_recall(
    spark, movies_per_block
):
    users = random_parameters("", 700, seed=3)
    movies = random_parameters("m", 600, seed=4)
    model = replace(
        make_svd_model(spark, users, movies), movies_per_block=movies_per_block
    )
    actual = rows_of(explode_ranked_lists(model.approximate_top_movies(10)))
    expected = {
        (user, movie): (rank, score)
        for user, rank, movie, score in reference_top_n(users, movies, len(movies))
    }
    assert len({(user, movie) for user, _, movie, _ in actual}) == 10 * len(users)
    assert all(score == expected[user, movie][1] for user, _, movie, score in actual)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert 0.9 < np.mean(
        [expected[user, movie][0] <= 10 for user, _, movie, _ in actual]
    )


def test_accepts_factor_arrays_with_non_nullable_elements(spark):
    model = make_svd_model(spark, [("u", 0.0, [1.0])], [])
    movies_df = spark.range(9).selectExpr(
        "string(id) AS movie_id", "0D AS bias", "array(double(id)) AS factors"
    )
    assert rows_of(
        replace(model, movies=movies_df).approximate_top_movies(2), "movies"
    ) == [(["8", "7"],)]


def test_approximate_top_n_of_released_model_is_deterministic_and_meets_recall_target(
    spark, data_dir
):
    exact = set(
        rows_of(scoring.recommend_svd(spark, data_dir), "user_id", "movie_id", "score")
    )
    runs = [
        rows_of(
            scoring.approx_recommend_svd(spark, data_dir),
            "user_id",
            "movie_id",
            "score",
        )
        for _ in range(2)
    ]
    assert runs[0] == runs[1]
    assert 0.95 < len(exact.intersection(runs[0])) / len(exact) < 1


def test_cold_start_sampling_is_uniform_and_deterministic_per_user(spark):
    popular_movies = [f"p{rank}" for rank in range(50, 0, -1)]
    model = make_svd_model(spark, [], [], popular=popular_movies)

    def sample_recommendations(n_users, n):
        users_df = spark.range(n_users).select(
            col("id").cast("string").alias("user_id"), lit(n).alias("n")
        )
        return dict(rows_of(model.cold_start(users_df, n)))

    recommendations = sample_recommendations(500, 20)
    assert all(len(set(movies)) == 20 for movies in recommendations.values())
    counts = Counter(movie for movies in recommendations.values() for movie in movies)
    assert all(150 < counts[movie] < 250 for movie in popular_movies)
    assert sample_recommendations(1, 5) == {"0": recommendations["0"][:5]}
    assert sample_recommendations(1, 50) == {"0": popular_movies}


def test_evaluation_includes_cold_start_users_and_divides_precision_by_k(spark):
    movies = [(f"m{i}", 1 - i / 1e9, [0.0]) for i in range(1, 6)]
    model = make_svd_model(
        spark,
        [(user, 0.0, [0.0]) for user in ("u1", "u2", "u3")],
        movies,
        popular=["m9"],
    )
    test_rows = [
        ("u1", "m1", 5),
        ("u1", "m2", 4),
        ("u2", "m2", 2),
        ("u2", "m3", 5),
        ("u3", "m4", 3),
        ("u3", "m5", 1),
    ]
    report_df = evaluation.evaluate(
        model,
        ratings(spark, [*test_rows, ("cold", "m1", 5), ("cold", "m2", None)]),
        [3],
    )
    (actual,) = rows_of(
        report_df,
        "n_test",
        "rmse",
        "users",
        "precision_known",
        "recall_known",
        "precision_at_k",
    )
    assert actual == pytest.approx((7, math.sqrt(20 / 7), 3, 0.5, 1, 1 / 3))


def test_svd_evaluation_matches_hit_counts(spark, data_dir):
    hits = np.array(
        rows_of(scoring.relevant_hits(spark, data_dir), "n_relevant", "hits_at_10")
    )
    report_df = scoring.evaluate_svd_model(spark, data_dir).filter("k = 10")
    (actual,) = rows_of(report_df, "known_users", "precision_known", "recall_known")
    assert actual == pytest.approx(
        (len(hits), hits[:, 1].mean() / 10, (hits[:, 1] / hits[:, 0]).mean())
    )
