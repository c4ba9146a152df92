from __future__ import annotations

import json
import math

import pytest
from matinee.models.recommenders import ContentFeatures
from matinee.operators import cleaning, encoding, features, profiles, splits
from matinee.operators.interactions import normalize_interactions, time_order
from tests.builders import (
    RATINGS_SCHEMA,
    time_at,
    make_df,
    single_row,
    ratings,
    rows_of,
)

TINY_RATINGS = [
    ("u1", "m1", 5),
    ("u1", "m2", 3),
    ("u2", "m1", 4),
    ("u2", "m3", 5),
    ("u3", "m2", 2),
]
WATCH_INTERACTIONS_SCHEMA = "row_no bigint, user_id string, movie_id string, ts timestamp, rating double, watch_minutes double"
RATINGS_WITH_METADATA_SCHEMA = (
    f"{RATINGS_SCHEMA}, genres string, vote_average double, popularity double"
)


def test_cleaning_repairs_values_and_is_idempotent(spark):
    rows = [
        *[
            (9, "u", "undated", time_at(days=9), 2, 5),
            (1, "u", "undated", None, 4.5, -2.7),
        ],
        *[
            (2, "u", "tied", time_at(), 3, 1),
            (3, "u", "tied", time_at(), math.nan, math.inf),
        ],
        *[(4, "u", "high", time_at(), 10, 7.9), (5, None, "high", time_at(), 3, 1)],
    ]
    cleaned_df = cleaning.clean_interactions(
        normalize_interactions(make_df(spark, WATCH_INTERACTIONS_SCHEMA, rows))
    )
    actual = rows_of(cleaned_df, "movie_id", "row_no", "watch_minutes", "rating")
    assert actual == [("high", 4, 7, 5), ("tied", 3, 0, 1), ("undated", 1, -2, 4)]
    assert rows_of(
        cleaning.clean_interactions(normalize_interactions(cleaned_df))
    ) == rows_of(cleaned_df)


def test_out_of_range_rating_is_dropped_without_fallback(spark):
    rows = [
        (1, "u", "m", time_at(), None, 45),
        (2, "u", "m", time_at(), 9, 5),
        (3, "u", "m", time_at(), math.nan, 0),
    ]
    derived = cleaning.derive_ratings(
        normalize_interactions(make_df(spark, WATCH_INTERACTIONS_SCHEMA, rows)),
        cleaning.STRATEGIES,
        min_pairs=1,
    )
    actual = rows_of(derived.ratings, "strategy", "rating", "rule")
    assert actual == [("hybrid", 4, "minutes"), ("implicit_only", 2, "minutes")]
    assert rows_of(derived.conversions) == [("hybrid", 0, 1), ("implicit_only", 0, 2)]


def test_temporal_split_breaks_ties_and_sorts_null_timestamps_last(spark):
    timestamps = [None, time_at(days=1), time_at(), time_at(days=1), time_at(days=1)]
    df = normalize_interactions(
        make_df(
            spark,
            WATCH_INTERACTIONS_SCHEMA,
            [(row_no, "u", "m", ts) for row_no, ts in enumerate(timestamps)],
        )
    )

    def get_split_labels(split_df):
        return [split for _, split in rows_of(split_df, "row_no", "split")]

    assert get_split_labels(splits.split_rows(df, 0.4)) == [
        "test",
        "train",
        "train",
        "train",
        "test",
    ]
    assert get_split_labels(splits.split_with_validation(df)) == [
        "test",
        "fit",
        "fit",
        "fit",
        "validation",
    ]


@pytest.mark.parametrize("size", [0, 1])
def test_training_split_is_empty_with_too_few_rows(spark, size):
    assert (
        rows_of(
            splits.split_with_validation(ratings(spark, TINY_RATINGS[:size])), "split"
        )
        == [("test",)] * size
    )


def test_random_split_is_exact_uniform_and_independent_of_partitioning(spark):
    df = spark.range(30_001).toDF("row_no")

    def get_holdout_ids(input_df, seed=42):
        split_df = splits.split_rows(
            input_df, order=splits.random_order(input_df, seed)
        )
        return {row_no for row_no, split in rows_of(split_df) if split == "test"}

    holdout_ids = get_holdout_ids(df)
    assert len(holdout_ids) == 6001
    assert all(
        abs(sum(row_no // 7500 == quartile for row_no in holdout_ids) - 1500) < 140
        for quartile in range(4)
    )
    assert (
        holdout_ids == get_holdout_ids(df.repartition(7)) != get_holdout_ids(df, seed=1)
    )


def test_biases_residuals_and_popularity(spark):
    ratings_df = ratings(spark, TINY_RATINGS)
    biases = dict(
        rows_of(features.compute_rating_biases(ratings_df), "entity_id", "bias")
    )
    assert biases == pytest.approx(
        {"": 0, "u1": 0.2, "u2": 0.7, "u3": -1.8, "m1": 0.7, "m2": -1.3, "m3": 1.2}
    )
    residuals = features.compute_bias_residuals(
        features.aggregate_pair_ratings(ratings_df),
        features.compute_entity_biases(ratings_df),
    )
    assert [row[-1] for row in rows_of(residuals)] == pytest.approx(
        [0.3, 0.3, -1.2, -0.7, 1.3]
    )
    assert rows_of(
        features.popular_movies(ratings_df), "rank", "movie_id", "score"
    ) == [(1, "m1", 9), (2, "m2", 5), (3, "m3", 5)]


def test_popularity_rounds_mean_half_to_even_before_scoring(spark):
    ratings_df = ratings(spark, [("u", "m", 4)] + [("u", "m", 3)] * 39)
    assert rows_of(features.popular_movies(ratings_df), "avg_rating", "score") == [
        (3.02, 120.8)
    ]


def test_empty_ratings_produce_no_biases_or_popular_movies(spark):
    assert features.compute_rating_biases(ratings(spark, [])).isEmpty()
    assert features.popular_movies(ratings(spark, [])).isEmpty()


def test_user_history_keeps_latest_valid_rating(spark):
    history = single_row(
        profiles.build_user_history(
            ratings(
                spark, [("u", "b", 2), ("u", "b", 4), ("u", "b", 9), ("u", "a", None)]
            )
        )
    )
    assert (history["seen_movies"], history["ratings"], history["mean_rating"]) == (
        ["a", "b"],
        [("b", 4)],
        4,
    )


def test_genre_weights_are_normalized_before_top_k_cutoff(spark):
    df = normalize_interactions(
        make_df(
            spark,
            RATINGS_WITH_METADATA_SCHEMA,
            [(1, "u", "m1", 10, "C, C"), (2, "u", "m2", math.nan, "B, A")],
        )
    )
    assert rows_of(profiles.build_genre_profiles(df, 2), "rank", "genre", "weight") == [
        (1, "C", 20 / 26),
        (2, "A", 3 / 26),
    ]


def test_profile_averages_count_each_row_once_regardless_of_genre_count(spark):
    many_genres = ", ".join(f"g{i:02}" for i in range(12))
    rows = [
        *[
            (1, "u", "m1", 4, many_genres, 9, 0),
            (2, "u", "m2", 5, None, 3, 8),
            (3, "u", "m3", 1, "g11, g11", None, 2),
        ],
        *[(4, "blank", "m2", 5, "", 0, None), (5, None, "m1", 5, "A", 1, 1)],
    ]
    blank_profile, (*user_stats, top_genres) = rows_of(
        profiles.build_user_profiles(
            normalize_interactions(make_df(spark, RATINGS_WITH_METADATA_SCHEMA, rows))
        )
    )
    assert (blank_profile, user_stats) == (("blank", None, None, None), ["u", 6, 5])
    expected = [*((f"g{i:02}", 4 / 54) for i in range(9)), ("g11", 10 / 54)]
    assert [(entry["genre"], entry["weight"]) for entry in top_genres] == expected


def test_content_score_terms_default_to_zero_for_missing_features(spark):
    rows = [
        (1, "u", "m1", 5, "A, A, B", 8, math.e - 1),
        (2, "u", "m2", 5, "B", 0, -3),
        (3, "blank", "m2", 5, None, 0, None),
    ]
    pairs = make_df(
        spark,
        "user_id string, movie_id string",
        [("u", "m1"), ("u", "m2"), ("u", "new"), ("blank", "m1")],
    )
    scored_df = ContentFeatures.of(
        normalize_interactions(make_df(spark, RATINGS_WITH_METADATA_SCHEMA, rows))
    ).score(pairs)
    assert [row[-1] for row in rows_of(scored_df)] == pytest.approx([0, 2.8, 1, 0])


def test_encoders_apply_training_statistics_to_new_rows(spark):
    train_df = normalize_interactions(
        make_df(
            spark,
            RATINGS_WITH_METADATA_SCHEMA,
            [(1, "9", "m", 3, "B", 0.1, 4), (2, "10", "m", 3, "A", 0.1, None)],
        )
    )
    new_df = normalize_interactions(
        make_df(
            spark, RATINGS_WITH_METADATA_SCHEMA, [(3, "9", "new", 3, "B, unseen", 7, 8)]
        )
    )
    encoded_df = encoding.fit_encoders(train_df).encode(new_df)
    actual = rows_of(
        encoded_df,
        "user_idx",
        "movie_idx",
        "genre_flags",
        "scaled_vote_average",
        "scaled_popularity",
    )
    assert actual == [(1, None, [0, 1], 0, 3)]


@pytest.mark.parametrize("order", [splits.random_order, time_order])
def test_split_sizes_are_exact_with_duplicate_pairs_and_no_row_numbers(spark, order):
    duplicate_rows = [("u", "ab"[i % 2], 1 + i % 3) for i in range(100)]
    df = normalize_interactions(
        make_df(spark, "user_id string, movie_id string, rating double", duplicate_rows)
    )
    split_df = splits.split_with_validation(df, order=order(df))
    assert rows_of(split_df.groupBy("split").count()) == [
        ("fit", 64),
        ("test", 20),
        ("validation", 16),
    ]
    assert rows_of(split_df) == rows_of(
        splits.split_with_validation(df.repartition(3), order=order(df))
    )


def test_movie_and_user_genre_vectors_use_first_row_per_movie(spark):
    rows = [
        (1, "u", "m", 5, "B, A, B", 0, 0),
        (2, "v", "m", 1, "A, Z", 0, 0),
        (3, "v", "n", None, "C", 0, 0),
    ]
    assert rows_of(
        profiles.build_genre_vectors(
            normalize_interactions(make_df(spark, RATINGS_WITH_METADATA_SCHEMA, rows))
        )
    ) == [
        ("movie", "m", 0, "A", 1, 3),
        ("movie", "m", 1, "B", 1, 3),
        ("movie", "n", 2, "C", 1, 3),
        ("user", "u", 0, "A", 5 / 15, 3),
        ("user", "u", 1, "B", 10 / 15, 3),
        ("user", "v", 0, "A", 3 / 9, 3),
        ("user", "v", 2, "C", 3 / 9, 3),
    ]
