"""Content-based features: user profiles, movie features and the similarity score between them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    log1p,
    map_from_entries,
    max_by,
    posexplode_outer,
    positive,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from matinee.functions.numbers import finite, zero_if_null
from matinee.functions.ratings import is_valid_rating
from matinee.kernels.ranking import (
    SIMILARITY_RANGE,
    GENRE_WEIGHT,
    POPULARITY_WEIGHT,
    QUALITY_WEIGHT,
)
from matinee.operators.interactions import (
    PAIR_KEYS,
    get_file_order_columns,
    genre_list,
    drop_null_ids,
)
from matinee.operators.joins import (
    broadcast_if_small,
    salted_lookup_join,
    union_by_name,
)
from matinee.operators.ordering import keep_first, with_row_index
from matinee.runtime.scratch import materialize

FAVOURITE_GENRES = 10
# Watching a movie is implicit positive feedback, so each interaction counts as at least this rating.
MIN_GENRE_VOTE = 3.0

_PREFERENCE_SOURCE_COLUMNS = {
    "quality_pref": "vote_average",
    "popularity_pref": "popularity",
}


def build_movie_features(interactions: DataFrame) -> DataFrame:
    """Extract each movie's genres, popularity and votes from its first row; missing numbers default to 0."""
    order = get_file_order_columns(interactions)
    movie_rows_df = drop_null_ids(interactions).select(
        *dict.fromkeys(["movie_id", *order]),
        "genres",
        "popularity",
        "vote_average",
        "vote_count",
    )
    return keep_first(movie_rows_df, ["movie_id"], order).select(
        "movie_id",
        genre_list(movie_rows_df).alias("genres"),
        zero_if_null("popularity").alias("popularity"),
        zero_if_null("vote_average").alias("vote_average"),
        zero_if_null(col("vote_count").try_cast("long")).alias("vote_count"),
    )


def keep_earliest_movie_rows(interactions: DataFrame) -> DataFrame:
    """Drop rows after each movie's lowest ``row_no``, so that :func:`build_movie_features` need not sort them."""
    valid_df = drop_null_ids(interactions)
    if "row_no" not in valid_df.columns:
        return valid_df
    min_row_no_df = broadcast_if_small(
        materialize(valid_df.groupBy("movie_id").agg(F.min("row_no").alias("_first")))
    )
    return (
        salted_lookup_join(valid_df, min_row_no_df, "movie_id")
        .filter("row_no IS NULL OR row_no = _first")
        .drop("_first")
    )


def _positive_or_null(name: str) -> Column:
    return when(col(name) > 0, col(name))


def _rank_user_genres(interactions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``rank``, ``weight`` and ``extra_aggs`` per user and genre. Rows without a genre form an unranked null group.

    Each row is exploded by genre, and ``is_first`` flags the first of the resulting rows.
    """
    exploded_genres = posexplode_outer(genre_list(interactions)).alias("place", "genre")
    exploded_df = (
        drop_null_ids(interactions)
        .select("*", exploded_genres)
        .withColumn("is_first", zeroifnull("place") == 0)
    )
    vote = when(isnotnull("genre"), greatest(finite("rating"), lit(MIN_GENRE_VOTE)))
    scores_df = exploded_df.groupBy("user_id", "genre").agg(
        F.sum(vote).alias("score"), *extra_aggs
    )
    # Window partitions stay small: after aggregation each user has one row per genre, however active they are.
    user_window = Window.partitionBy("user_id")
    rank = when(
        isnotnull("genre"),
        row_number().over(user_window.orderBy(desc("score"), "genre")),
    )
    return scores_df.withColumns(
        {"rank": rank, "weight": col("score") / F.sum("score").over(user_window)}
    )


def build_genre_profiles(
    interactions: DataFrame, n_genres: int = FAVOURITE_GENRES
) -> DataFrame:
    """Return each user's top genres, ranked and weighted by their share of the user's total score across all genres."""
    return (
        _rank_user_genres(interactions)
        .filter(col("rank") <= n_genres)
        .select("user_id", "genre", "rank", "weight")
    )


def build_taste_profiles(interactions: DataFrame) -> DataFrame:
    """Compute the mean quality and popularity of each user's watched movies, using only known (positive) values."""
    mean_exprs = (
        avg(_positive_or_null(source_col)).alias(name)
        for name, source_col in _PREFERENCE_SOURCE_COLUMNS.items()
    )
    return (
        drop_null_ids(interactions)
        .groupBy("user_id")
        .agg(count("*").alias("n_rows"), *mean_exprs)
    )


def build_user_profiles(interactions: DataFrame) -> DataFrame:
    """Build one row per user: quality and popularity preferences, and ``favourites``, the weighted top genres (null if none).

    The preference sums are aggregated together with the genre scores, so the interactions are read and shuffled once.
    """
    partial_aggs, mean_exprs = [], []
    for name, source_col in _PREFERENCE_SOURCE_COLUMNS.items():
        value = when(col("is_first"), _positive_or_null(source_col))
        partial_aggs += [
            F.sum(value).alias(f"{name}_sum"),
            count(value).alias(f"{name}_count"),
        ]
        mean_exprs.append(
            try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
        )
    favourite = when(col("rank") <= FAVOURITE_GENRES, struct("genre", "weight"))
    favourites = when(count("genre") > 0, sort_array(collect_list(favourite)))
    return (
        _rank_user_genres(interactions, *partial_aggs)
        .groupBy("user_id")
        .agg(*mean_exprs, favourites.alias("favourites"))
    )


def build_user_history(interactions: DataFrame) -> DataFrame:
    """Build each user's sorted ``seen_movies``, and ``ratings``, a map from each movie to its latest valid rating.

    Rows are deduplicated by user-movie pair first, so a history is bounded by the catalogue size.
    """
    order = (
        col("row_no") if "row_no" in interactions.columns else struct("ts", "rating")
    )
    last_rating = max_by("rating", when(is_valid_rating(col("rating")), order))
    history_df = (
        drop_null_ids(interactions)
        .groupBy(*PAIR_KEYS)
        .agg(last_rating.alias("rating"))
        .groupBy("user_id")
        .agg(
            count("*").alias("n_seen"),
            sort_array(collect_list("movie_id")).alias("seen_movies"),
            count("rating").alias("n_rated"),
            avg("rating").alias("mean_rating"),
            collect_list(when(isnotnull("rating"), struct("movie_id", "rating"))).alias(
                "ratings"
            ),
        )
    )
    return history_df.withColumn("ratings", map_from_entries("ratings"))


def build_genre_vectors(interactions: DataFrame) -> DataFrame:
    """Return the non-zero entries of multi-hot movie vectors and user weight vectors over the sorted genre vocabulary."""
    exploded_df = build_movie_features(interactions).select(
        "movie_id", explode(array_distinct("genres")).alias("genre")
    )
    movie_genres_df = materialize(exploded_df)
    vocabulary_df = with_row_index(
        movie_genres_df.select("genre").distinct(), ["genre"], "genre_idx"
    )
    entries_df = union_by_name(
        [
            movie_genres_df.selectExpr(
                "'movie' AS entity_type",
                "movie_id AS entity_id",
                "genre",
                "1D AS value",
            ),
            build_genre_profiles(interactions).selectExpr(
                "'user' AS entity_type",
                "user_id AS entity_id",
                "genre",
                "weight AS value",
            ),
        ]
    )
    n_genres = vocabulary_df.count()
    return salted_lookup_join(
        entries_df, broadcast_if_small(vocabulary_df, n_genres), "genre", "inner"
    ).select(
        "entity_type",
        "entity_id",
        col("genre_idx").cast("int"),
        "genre",
        "value",
        lit(n_genres).alias("n_genres"),
    )


def pack_user_profiles(profiles: DataFrame) -> DataFrame:
    """Pack each user's profile into the struct column that :func:`with_content_score` reads."""
    return profiles.select(
        "user_id",
        struct("favourites", "quality_pref", "popularity_pref").alias("_taste"),
    )


def pack_movie_features(features: DataFrame) -> DataFrame:
    """Pack each movie's features into the struct column that :func:`with_content_score` reads."""
    return features.select(
        "movie_id", struct("genres", "vote_average", "popularity").alias("_traits")
    )


def with_content_score(pairs: DataFrame) -> DataFrame:
    """Replace ``_taste`` and ``_traits`` with three similarity terms, their sum ``content_score``, and ``matching_genres``.

    A term is 0 where the user's preference or the movie's value is unknown.
    """
    user, movie = col("_taste"), col("_traits")

    def similarity(
        user_field: str, movie_field: str, scale: Callable[[Column], Column] = positive
    ) -> Column:
        distance = F.abs(scale(user[user_field]) - scale(movie[movie_field]))
        return greatest(
            when(movie[movie_field] > 0, 1 - distance / SIMILARITY_RANGE), lit(0.0)
        )

    def is_matching_genre(favourite: Column) -> Column:
        return array_contains(movie["genres"], favourite["genre"])

    matching_favourites = F.filter(user["favourites"], is_matching_genre)
    # Spark codegen supports an unrolled sum but not higher-order functions, so use F.aggregate only for oversized profiles.
    top_favourites = (
        get(user["favourites"], index) for index in range(FAVOURITE_GENRES)
    )
    unrolled_sum = sum(
        when(is_matching_genre(favourite), favourite["weight"]).otherwise(0.0)
        for favourite in top_favourites
    )
    fallback_sum = aggregate(
        matching_favourites["weight"], lit(0.0), lambda acc, weight: acc + weight
    )
    matching_weight = zero_if_null(
        when(size(user["favourites"]) > FAVOURITE_GENRES, fallback_sum).otherwise(
            unrolled_sum
        )
    )
    terms = {
        "matching_genres": coalesce(matching_favourites["genre"], array()),
        "genre_term": GENRE_WEIGHT * matching_weight,
        "quality_term": QUALITY_WEIGHT * similarity("quality_pref", "vote_average"),
        "popularity_term": POPULARITY_WEIGHT
        * similarity("popularity_pref", "popularity", log1p),
    }
    scored_df = pairs.withColumns(terms).drop("_taste", "_traits")
    return scored_df.withColumn(
        "content_score", expr("genre_term + quality_term + popularity_term")
    )
