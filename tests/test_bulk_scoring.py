"""Check that profiles, features and scores optimized for bulk scoring exactly match the general implementations."""

from __future__ import annotations

import math

from pyspark.sql.functions import col

from matinee.functions.numbers import unrolled_dot, dot
from matinee.models.recommenders import ContentFeatures, ModelCard, SvdModel
from matinee.operators import profiles
from matinee.operators.interactions import normalize_interactions
from tests.builders import make_df, rows_of

RATINGS_WITH_METADATA_SCHEMA = "row_no bigint, user_id string, movie_id string, rating double, genres string, popularity double"
ROWS = [
    (1, None, "a", 4.0, "Western", 9.0),
    (2, "u", "a", 5.0, "['Drama', 'Drama', ' War']", 1.0),
    (2, "u", "a", 5.0, "['Drama', 'Drama', ' War']", 1.0),
    (3, "v", "a", None, None, 2.0),
    (4, "u", "b", 1.0, ",".join("ABCDEFGHIJKL"), 3.0),
    (None, "w", "b", 3.5, "A ,\tWar,", 4.0),
    (5, "w", "c", 2.0, "", None),
]


def test_unrolled_dot_matches_dot_for_any_length(spark):
    vectors = [[math.sin(step * i) for i in range(100)] for step in (1, 2)]
    rows = [
        vectors,
        ([1.0], [2.0]),
        ([], []),
        (None, vectors[0]),
        (vectors[0], [1.0]),
        (vectors[0], [None, *vectors[1][1:]]),
    ]
    pairs = make_df(spark, "a array<double>, b array<double>", rows).repartition(2)
    actual, expected = zip(
        *pairs.select(unrolled_dot("a", "b", 100), dot("a", "b")).collect()
    )
    assert actual == expected


def test_stored_content_features_match_derived_features(spark):
    df = normalize_interactions(make_df(spark, RATINGS_WITH_METADATA_SCHEMA, ROWS))
    derived = ContentFeatures.of(df)
    stored = derived.stored()
    assert rows_of(stored.profiles) == rows_of(derived.profiles)
    assert rows_of(stored.features) == rows_of(derived.features)
    assert rows_of(
        profiles.keep_earliest_movie_rows(df).filter("movie_id = 'a'"), "row_no"
    ) == [(2,), (2,)]


def test_scoring_does_not_truncate_profiles_longer_than_genre_limit(spark, monkeypatch):
    content = ContentFeatures.of(
        normalize_interactions(make_df(spark, RATINGS_WITH_METADATA_SCHEMA, ROWS))
    )
    pairs = make_df(
        spark,
        "user_id string, movie_id string",
        [(user, movie) for user in "uvwx" for movie in "abcd"],
    )
    expected = rows_of(content.score(pairs))
    monkeypatch.setattr(profiles, "FAVOURITE_GENRES", 1)
    assert rows_of(content.score(pairs)) == expected


def test_bulk_scoring_broadcasts_movies_only_if_they_fit_in_one_block(
    spark, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    users = spark.range(5).selectExpr(
        "string(id) AS user_id", "id / 10 AS bias", "array(id / 7, 0.5D) AS factors"
    )
    movies = users.withColumnRenamed("user_id", "movie_id")
    pairs = spark.range(7).select(
        *(col("id").cast("string").alias(key) for key in ("user_id", "movie_id"))
    )
    for block_size, is_broadcast in ((5, True), (4, False)):
        card = ModelCard("svd", 3.0, {"n_factors": 2})
        model = SvdModel(
            card=card,
            users=users,
            movies=movies,
            popular=movies,
            movies_per_block=block_size,
        )
        predictions = model.for_many_pairs().predict(pairs)
        predictions.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
        assert rows_of(predictions) == rows_of(model.predict(pairs))
