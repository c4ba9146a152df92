"""Feature engineering on the training data: cleaning, splits, biases, profiles and encodings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from matinee.functions.ratings import is_valid_rating
from matinee.jobs import layers
from matinee.models.recommenders import ContentFeatures
from matinee.operators import cleaning, encoding, features, profiles, sparsity, splits
from matinee.operators.interactions import NUMERIC_METADATA_COLUMNS, PAIR_KEYS
from matinee.operators.joins import find_hot_keys
from matinee.plans import inputs
from matinee.runtime import storage
from matinee.runtime.frames import collect_records
from matinee.runtime.scratch import create_scratch_dir
from matinee.sources.bronze import Bronze
from matinee.sources.tables import table_path

log = logging.getLogger(__name__)

_RATING_COLUMNS = ("row_no", *PAIR_KEYS, "rating")


def clean_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest row per user-movie pair and clean its watch minutes and rating."""
    return cleaning.clean_interactions(inputs.interactions(spark, data_dir))


def derive_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive training ratings from explicit ratings, watch fraction and both combined, excluding sparse users and movies."""
    derived = cleaning.derive_ratings(
        inputs.interactions(spark, data_dir), cleaning.STRATEGIES
    )
    log.info(
        "Watch times converted to ratings: %s", collect_records(derived.conversions)
    )
    return derived.ratings


def filter_sparse_sequential(
    spark: SparkSession, data_dir: str, min_user_rows: int = 5, min_movie_rows: int = 3
) -> DataFrame:
    """Drop users with too few ratings, then movies with too few remaining ratings."""
    return sparsity.drop_sparse_in_turn(
        inputs.read_rated_rows(spark, data_dir).select(*_RATING_COLUMNS),
        min_user_rows,
        min_movie_rows,
    )


def filter_sparse_joint(
    spark: SparkSession, data_dir: str, min_rows: int = 3
) -> DataFrame:
    """Keep rated rows whose user and movie both have at least `min_rows` ratings before filtering."""
    return sparsity.drop_sparse_jointly(
        inputs.read_rated_rows(spark, data_dir).select(*_RATING_COLUMNS), min_rows
    )


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous zero-based indices to the users and to the movies in the rated rows, ordered by ID."""
    return encoding.index_ids(inputs.read_rated_rows(spark, data_dir))


def split_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rows into train and test sets by time, flagging test rows that a model fit on the train set can score."""
    split_df = splits.split_rows(inputs.interactions(spark, data_dir))
    train_df = splits.rows_of(split_df, "train")
    is_scorable = (col("known") & is_valid_rating(col("rating"))).eqNullSafe(True)
    test_df = splits.rows_of(split_df, "test")
    test_df = splits.flag_known_rows(
        test_df, train_df, find_hot_keys(test_df, "user_id")
    ).withColumn("scorable", is_scorable)
    return train_df.selectExpr("row_no", "'train' AS split", "false AS scorable").union(
        test_df.selectExpr("row_no", "'test' AS split", "scorable")
    )


def split_random(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Assign rows to a reproducible random train/test split with exact sizes."""
    interactions_df = inputs.interactions(spark, data_dir)
    return splits.split_rows(
        interactions_df, order=splits.random_order(interactions_df, seed)
    ).select("row_no", "split")


def rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global mean rating and the offset of each user's and movie's mean from it."""
    return features.compute_rating_biases(inputs.read_rated_rows(spark, data_dir))


def bias_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse rating matrix with the global mean and the user and movie biases subtracted."""
    ratings_df = inputs.read_rated_rows(spark, data_dir)
    return features.compute_bias_residuals(
        features.aggregate_pair_ratings(ratings_df),
        features.compute_entity_biases(ratings_df),
    )


def popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most popular movies, used as cold-start and fallback candidates."""
    return features.popular_movies(inputs.read_rated_rows(spark, data_dir))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the feature set, and read back its indexed rating matrix."""
    output_dir = create_scratch_dir(spark, "features")
    layers.build_features(spark, table_path(data_dir, "interactions"), output_dir)
    return spark.read.parquet(storage.join(output_dir, "matrix"))


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's watched movies, rating count and rating summary."""
    history_df = profiles.build_user_history(inputs.interactions(spark, data_dir))
    return inputs.flatten_list_columns(history_df.drop("ratings"), ",", "seen_movies")


def item_content_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's genres, popularity and votes for content-based scoring."""
    return inputs.flatten_list_columns(
        profiles.build_movie_features(inputs.interactions(spark, data_dir)),
        "|",
        "genres",
    )


def user_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 genres, weighted by their ratings."""
    return profiles.build_genre_profiles(inputs.interactions(spark, data_dir))


def user_taste_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical quality and popularity of the movies each user watches."""
    return profiles.build_taste_profiles(inputs.interactions(spark, data_dir))


def encode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode movies and users as sparse vectors over a shared, sorted genre vocabulary."""
    return profiles.build_genre_vectors(inputs.interactions(spark, data_dir))


def neural_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode rated rows as neural model inputs: ID indices, multi-hot genres and standardised numeric features.

    The fitted encoders are saved so that new rows can be encoded consistently.
    """
    ratings_df = inputs.read_rated_rows(spark, data_dir)
    genre_flags_col = array_join(col("genre_flags").cast("array<string>"), "").alias(
        "genre_flags"
    )
    scaled_columns = (f"scaled_{name}" for name in NUMERIC_METADATA_COLUMNS)
    encoders = encoding.fit_encoders(ratings_df)
    encoders.save(create_scratch_dir(spark, "encoders"))
    return encoders.encode(ratings_df).select(
        "row_no", "user_idx", "movie_idx", "rating", genre_flags_col, *scaled_columns
    )


def content_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each recently rated user-movie pair on genre, quality and popularity similarity."""
    pairs_df = Bronze(spark, data_dir).read("rating").select(*PAIR_KEYS).distinct()
    return (
        ContentFeatures.of(inputs.interactions(spark, data_dir))
        .score(pairs_df)
        .drop("matching_genres")
    )
