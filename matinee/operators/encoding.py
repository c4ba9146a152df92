"""Encode interactions as neural model input: dense id indices, multi-hot genres and standardised metadata."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_repeat,
    avg,
    explode,
    from_json,
    lit,
    sqrt,
    transform,
)

from matinee.functions.numbers import zero_if_null, population_variance
from matinee.functions.once import let
from matinee.operators.features import attach, explode_by_entity
from matinee.operators.interactions import (
    NUMERIC_METADATA_COLUMNS,
    PAIR_KEYS,
    genre_list,
)
from matinee.operators.joins import find_hot_keys
from matinee.operators.ordering import with_row_index
from matinee.runtime import storage
from matinee.runtime.concurrency import run_concurrently


@dataclass(frozen=True)
class Encoders:
    """Encoder state fitted on the training data, used to encode new data consistently."""

    index: DataFrame
    genres: list[str]
    means: dict[str, float]
    deviations: dict[str, float]

    def scaled(self, name: str) -> Column:
        """Return the z-score of a numeric metadata column. Nulls are imputed as 0, and a constant column yields 0."""
        if not self.deviations[name]:
            return lit(0.0)
        return (zero_if_null(name) - self.means[name]) / self.deviations[name]

    def scaled_numbers(self) -> Column:
        return array(*map(self.scaled, NUMERIC_METADATA_COLUMNS))

    def genre_indices(self, df: DataFrame) -> Column:
        """Return the distinct zero-based vocabulary indices of a row's genres, ignoring out-of-vocabulary genres."""
        vocabulary = from_json(lit(json.dumps(self.genres)), "array<string>")
        indices = transform(
            genre_list(df), lambda genre: array_position(vocabulary, genre) - 1
        )
        return array_except(indices, array(lit(-1)))

    def genre_flags(self, df: DataFrame) -> Column:
        """Return a multi-hot vector over the genre vocabulary."""

        def to_multi_hot(indices: Column) -> Column:
            zeros = array_repeat(lit(0), len(self.genres))
            return transform(zeros, lambda _, i: array_contains(indices, i).cast("int"))

        return let(self.genre_indices(df), to_multi_hot)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``user_idx`` and ``movie_idx`` (null for unseen ids), ``genre_flags`` and the ``scaled_*`` columns."""
        scaled_columns = {
            f"scaled_{name}": self.scaled(name) for name in NUMERIC_METADATA_COLUMNS
        }
        indexed_df = attach(
            df, self.index, "idx", hot_users=find_hot_keys(df, "user_id")
        )
        return indexed_df.withColumns(
            {"genre_flags": self.genre_flags(df), **scaled_columns}
        )

    def save(self, path: str) -> None:
        self.index.write.mode("overwrite").parquet(storage.join(path, "index"))
        params = {
            "genres": self.genres,
            "means": self.means,
            "deviations": self.deviations,
        }
        storage.write_json(
            self.index.sparkSession, storage.join(path, "encoders.json"), params
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Encoders:
        params = storage.read_json(spark, storage.join(path, "encoders.json"))
        return cls(spark.read.parquet(storage.join(path, "index")), **params)


def index_ids(df: DataFrame) -> DataFrame:
    """Assign separate zero-based indices to users and movies, in code-point order of their ids."""
    entities_df = explode_by_entity(df.select(*PAIR_KEYS)).distinct()
    return with_row_index(entities_df, ["entity_id"], "idx", within=["entity_type"])


def _vocabulary(ratings_df: DataFrame) -> list[str]:
    """Collect the sorted genre names. The result grows at most with the movie catalogue, not with users or traffic."""
    raw_genres_df = ratings_df.select("genres").distinct()
    genres_df = raw_genres_df.select(
        explode(genre_list(ratings_df)).alias("genre")
    ).distinct()
    return genres_df.toArrow()["genre"].sort().to_pylist()


def fit_encoders(ratings_df: DataFrame) -> Encoders:
    """Fit the id index, the genre vocabulary and each numeric column's mean and population standard deviation."""

    def compute_moments(value: Column) -> Column:
        return array(zero_if_null(avg(value)), sqrt(population_variance(value)))

    stats_df = ratings_df.agg(
        *(
            compute_moments(zero_if_null(name)).alias(name)
            for name in NUMERIC_METADATA_COLUMNS
        )
    )
    index_df, genres, stats = run_concurrently(
        ratings_df.sparkSession,
        lambda: index_ids(ratings_df),
        lambda: _vocabulary(ratings_df),
        lambda: stats_df.first().asDict(),
    )
    means = {name: mean for name, (mean, _) in stats.items()}
    return Encoders(
        index_df,
        genres,
        means,
        deviations={name: stddev for name, (_, stddev) in stats.items()},
    )
