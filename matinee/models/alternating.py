"""Fit biases and latent factors to observed ratings using alternating least squares (ALS).

Each step solves exactly for one set of parameters while holding the others fixed: biases by grouped means, and factors
by ridge regression with the penalty weighted by rating count (Zhou et al., 2008).

Ratings are partitioned once into user and movie blocks; after that, only factors are shuffled. The random
initialization and the equations are the same as in Spark's ALS. However, Spark always factorizes an
``n_factors x n_factors`` matrix, whereas most users have so few ratings that a ratings-by-ratings matrix is far smaller.

A user block with many ratings of one movie *pools* them: it keeps them locally and sends their partial sums for the
movie's normal equations. This spreads the work for popular movies across all user blocks.

To handle skew, a user or movie with very many ratings is split into *replicas*, each with a random subset of them.
Replicas are fitted as separate entities and averaged at the end, so no group, join key or least-squares problem has
more rows than a replica. Each has enough ratings that the average is as accurate as a single fit (Zhang et al., 2013).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    var_pop,
    xxhash64,
)

from matinee.kernels import biases, least_squares
from matinee.kernels.blocks import unpack_tables
from matinee.operators.features import filter_by_entity_type, explode_by_entity
from matinee.operators.interactions import PAIR_KEYS
from matinee.operators.joins import broadcast_if_small, union_by_name
from matinee.operators.ordering import with_row_index
from matinee.runtime.blocks import partition_into_blocks, join_messages_to_blocks
from matinee.runtime.scratch import held_blocks, materialize

_SIDES = ("movie", "user")
_MIN_BLOCKS = 8
_RATINGS_PER_BLOCK = 5_000_000
_BIAS_INIT_ROUNDS = 2
_ROUNDS_PER_CHECKPOINT = 5
_RATINGS_WORTH_A_TASK = 5_000
_RATINGS_PER_USER_BLOCK = 1_000_000
# A user's factors are sent to nearly every movie block, so use few movie blocks unless the data size requires more.
_DEFAULT_MOVIE_BLOCKS = 4
# A pool's partial sums take as much space as the factor vectors of ``n_factors`` users.
_POOLED_RATINGS_PER_FACTOR = 4
_RATINGS_WORTH_A_POOL = 256

_RATING_DTYPE = np.dtype([("user", "i4"), ("movie", "i4"), ("residual", "f8")])


@dataclass(frozen=True)
class AlsSettings:
    """ALS training settings. Each of the ``n_rounds`` iterations solves for both the movie and the user factors.

    Factors are fitted to the residuals of initial bias estimates, which are smoothed by giving every user and movie
    ``prior_ratings`` pseudo-ratings at the mean. This avoids overfitting the bias of a movie with few ratings.
    """

    n_rounds: int = 10
    prior_ratings: float = 2.0
    ratings_per_replica: int = 200_000


class BiasInitSettings(NamedTuple):
    """Settings for the initial bias estimates: the number of rounds of grouped means, and their shrinkage."""

    n_rounds: int = 0
    regularization: float = 0
    prior_ratings: float = 0


class AlsSolution(NamedTuple):
    """The result of an ALS fit. ``parameters`` has columns ``entity_type``, ``entity_id``, ``bias`` and ``factors``."""

    parameters: DataFrame
    n_ratings: int
    mean_squared_error: float


class Replicas(NamedTuple):
    """User and movie replicas with a zero-based ``index`` per side (``numbered``), and initial user factors (``start``)."""

    numbered: DataFrame
    n_ratings: int
    start: DataFrame

    def of(self, side: str) -> DataFrame:
        """Return one row per user or movie, with the replica column that :func:`solve` requires on its ratings."""
        first_replicas_df = filter_by_entity_type(self.numbered, side).filter(
            "replica = 0"
        )
        return first_replicas_df.select(
            f"{side}_id", struct("index", "n_replicas").alias(f"{side}_replicas")
        )


def prepare_replicas(
    rows: DataFrame, n_factors: int, settings: AlsSettings, seed: int
) -> Replicas | None:
    """Index the user and movie replicas and initialize the user factors. Return ``None`` if there are no ratings."""
    counts_df = materialize(
        explode_by_entity(rows.select(*PAIR_KEYS))
        .groupBy("entity_type", "entity_id")
        .count()
    )
    (n_ratings,) = filter_by_entity_type(counts_df, "movie").agg(F.sum("count")).first()
    if not n_ratings:
        return None
    entities_df = counts_df.withColumn(
        "n_replicas", ceil(col("count") / settings.ratings_per_replica)
    ).drop("count")
    replicas_df = entities_df.withColumn(
        "replica", expr("explode(sequence(0, n_replicas - 1))")
    )
    indexed_df = with_row_index(
        replicas_df, ["entity_id", "replica"], "index", ["entity_type"]
    )
    return Replicas(
        indexed_df,
        n_ratings,
        _init_user_factors(
            filter_by_entity_type(indexed_df, "user"), n_ratings, n_factors, seed
        ),
    )


def _replica_index(side: str) -> Column:
    """Return the index of the user or movie replica that a row hashes to. One id's replicas have consecutive indices."""
    replica_info = col(f"{side}_replicas")
    return (
        (
            replica_info["index"]
            + pmod(xxhash64("row_key", lit(side)), replica_info["n_replicas"])
        )
        .cast("int")
        .alias(side)
    )


def _fit_final_biases(residuals_df: DataFrame, regularization: float) -> DataFrame:
    """Fit the ``bias`` of each movie, and then of each user, to the residual ``target``.

    User rows also include the remaining ``squared_error``. Each task pre-aggregates its rows before the shuffle.
    """

    def estimate_bias(error: Column) -> Column:
        return F.sum(error) / (count("*") * (1 + regularization))

    movie_biases_df = materialize(
        residuals_df.groupBy("movie").agg(
            estimate_bias(expr("target - user_bias")).alias("bias")
        )
    )
    errors_df = residuals_df.join(broadcast_if_small(movie_biases_df), "movie").select(
        "user", expr("target - bias AS error")
    )
    user_bias = estimate_bias(col("error"))
    squared_error = count("*") * (var_pop("error") + (avg("error") - user_bias) ** 2)
    user_biases_df = materialize(
        errors_df.groupBy("user").agg(
            user_bias.alias("bias"), squared_error.alias("squared_error")
        )
    )
    biases_by_side = zip(_SIDES, (movie_biases_df, user_biases_df))
    return union_by_name(
        [
            df.withColumnRenamed(side, "id").withColumn("entity_type", lit(side))
            for side, df in biases_by_side
        ]
    )


def _average_replicas(fitted_df: DataFrame) -> DataFrame:
    """Average ``bias`` and ``factors`` across replicas, returning one row per user or movie."""
    entity_keys = ["entity_type", "entity_id"]
    exploded_df = fitted_df.filter("n_replicas > 1").select(
        *entity_keys, "bias", posexplode("factors").alias("place", "factor")
    )
    means_df = exploded_df.groupBy(*entity_keys, "place").agg(
        avg("bias").alias("bias"), avg("factor").alias("factor")
    )
    factors = sort_array(collect_list(struct("place", "factor")))["factor"]
    averaged_df = means_df.groupBy(entity_keys).agg(avg("bias"), factors)
    return (
        fitted_df.filter("n_replicas = 1")
        .select(*entity_keys, "bias", "factors")
        .union(averaged_df)
    )


def _init_user_factors(
    users: DataFrame, n_ratings: int, n_factors: int, seed: int
) -> DataFrame:
    """Return random unit-norm ``features`` per user ``id``, using Spark's ALS initialization, which ignores ratings."""
    # The block count depends only on the data, so the model does not change with the cluster size.
    n_blocks = max(_MIN_BLOCKS, math.ceil(n_ratings / _RATINGS_PER_BLOCK))
    dummy_ratings_df = users.selectExpr(
        "int(index) AS `user`", "int(index DIV 1000) AS item", "0F AS rating"
    )
    return (
        ALS(rank=n_factors, maxIter=0, seed=seed)
        .setNumBlocks(n_blocks)
        .fit(dummy_ratings_df)
        .userFactors
    )


def _compute_block_counts(n_ratings: int, cores: int) -> dict[str, int]:
    """Return the number of blocks per side. This affects the factors only through floating-point rounding."""
    n_waves = math.ceil(n_ratings / _RATINGS_PER_USER_BLOCK / cores)
    n_user_blocks = min(n_waves * cores, math.ceil(n_ratings / _RATINGS_WORTH_A_TASK))
    return {
        "user": n_user_blocks,
        "movie": max(
            min(n_user_blocks, _DEFAULT_MOVIE_BLOCKS),
            math.ceil(n_ratings / _RATINGS_PER_BLOCK),
        ),
    }


def _init_biases(
    users: RDD, n_blocks: dict[str, int], bias_init: BiasInitSettings
) -> RDD:
    """Add initial bias estimates and the resulting residuals to the persisted user blocks."""
    if not bias_init.n_rounds:
        return users.mapValues(partial(biases.end, 0))
    # Initial biases shrink towards the target mean, which both sides then share. Only one (sum, count) pair per block
    # is collected to the driver.
    totals, counts = zip(*users.values().map(biases.target_sum).collect())
    target_mean = math.fsum(totals) / sum(counts)
    shrinkage = (bias_init.regularization, bias_init.prior_ratings)
    user_blocks = users
    for _ in range(bias_init.n_rounds):
        movie_sums = join_messages_to_blocks(
            user_blocks.flatMap(
                partial(biases.movie_sums, target_mean, n_blocks["movie"])
            ),
            n_blocks["movie"],
        )
        with_movie_biases = join_messages_to_blocks(
            movie_sums.values().flatMap(partial(biases.of_movies, shrinkage)),
            n_blocks["user"],
            [users],
        )
        user_blocks = with_movie_biases.mapValues(
            partial(biases.of_users, target_mean, shrinkage)
        )
    return user_blocks.mapValues(partial(biases.end, target_mean))


def run_als(
    indexed_df: DataFrame,
    start: DataFrame,
    n_ratings: int,
    n_factors: int,
    regularization: float,
    n_rounds: int,
    bias_init: BiasInitSettings = BiasInitSettings(),
) -> tuple[DataFrame, DataFrame]:
    """Fit factors to the ``target`` of rows indexed by ``user`` and ``movie``, from the initial user factors ``start``.

    Initial biases, estimated according to ``bias_init``, are subtracted first. Returns the ``features`` for each
    ``entity_type`` and ``id``, and the ratings with their ``user_bias`` and with the factors' prediction subtracted
    from ``target``.
    """
    if n_rounds < 1:
        raise ValueError(
            f"Alternating least squares needs at least one round, not {n_rounds}"
        )
    spark = indexed_df.sparkSession
    n_blocks = _compute_block_counts(n_ratings, spark.sparkContext.defaultParallelism)
    min_pool_size = max(_RATINGS_WORTH_A_POOL, _POOLED_RATINGS_PER_FACTOR * n_factors)
    with held_blocks() as persist:
        ratings_df = indexed_df.withColumn("residual", col("target"))
        rating_blocks = partition_into_blocks(
            ratings_df, col("user") % n_blocks["user"], n_blocks["user"], _RATING_DTYPE
        )
        build_user_block = partial(
            least_squares.arrange,
            "user",
            "movie",
            n_blocks["movie"],
            least_pooled=min_pool_size,
        )
        residual_blocks = _init_biases(
            persist(rating_blocks.mapValues(build_user_block).mapValues(biases.begin)),
            n_blocks,
            bias_init,
        )
        blocks = {
            "user": persist(
                residual_blocks.mapValues(
                    partial(least_squares.with_pools, n_blocks["movie"])
                )
            )
        }
        movie_ratings = join_messages_to_blocks(
            blocks["user"].flatMap(partial(least_squares.hand_over, n_blocks["movie"])),
            n_blocks["movie"],
        )
        blocks["movie"] = persist(
            movie_ratings.mapValues(partial(least_squares.take_over, n_blocks["user"]))
        )

        def join_to_blocks(side: str, messages: RDD) -> RDD:
            return join_messages_to_blocks(messages, n_blocks[side], [blocks[side]])

        split_factors = partial(least_squares.cut_factors, n_blocks["user"])
        initial_factors = start.mapInArrow(
            split_factors, "block long, ids binary, factors binary"
        ).rdd.map(lambda r: (r[0], r[1:]))
        solutions = {
            "user": join_to_blocks("user", initial_factors).mapValues(
                partial(least_squares.begin, n_factors)
            )
        }
        for iteration in range(1, n_rounds + 1):
            for side, fixed_side in (_SIDES, _SIDES[::-1]):
                factor_messages = (
                    solutions[fixed_side]
                    .values()
                    .flatMap(least_squares.send)
                    .partitionBy(n_blocks[side])
                )
                if (
                    side == "user"
                    and iteration % _ROUNDS_PER_CHECKPOINT == 0
                    and iteration < n_rounds
                ):
                    factor_messages.checkpoint()
                    factor_messages.count()
                solutions[side] = join_to_blocks(side, factor_messages).mapValues(
                    partial(least_squares.solve, n_factors, regularization)
                )
        movie_results, user_results = (
            solutions[side].values().flatMap(partial(least_squares.results, side))
            for side in _SIDES
        )
        serialized_df = materialize(
            spark.createDataFrame(
                movie_results.union(user_results), "name string, piece binary"
            )
        )

    def deserialize_table(name: str, schema: str) -> DataFrame:
        return serialized_df.filter(col("name") == name).mapInArrow(
            unpack_tables, schema
        )

    factor_dfs = [
        deserialize_table(side, "id int, features array<float>").withColumn(
            "entity_type", lit(side)
        )
        for side in _SIDES
    ]
    return union_by_name(factor_dfs), deserialize_table(
        "ratings", "movie int, user int, user_bias double, target double"
    )


def solve(
    rows: DataFrame,
    replicas: Replicas,
    n_factors: int,
    regularization: float,
    settings: AlsSettings,
) -> AlsSolution:
    """Fit ``target`` as user bias + movie bias + dot product of factors, with L2 regularization weighted per row.

    ``rows`` is read once. It must also have the user and movie columns from :meth:`Replicas.of`, and a ``row_key`` that
    distinguishes duplicate user-movie pairs.
    """
    replicas_df, n_ratings, initial_factors_df = replicas
    indexed_df = rows.select("target", *map(_replica_index, _SIDES))
    bias_init = BiasInitSettings(
        _BIAS_INIT_ROUNDS, regularization, settings.prior_ratings
    )
    factors_df, residuals_df = run_als(
        indexed_df,
        initial_factors_df,
        n_ratings,
        n_factors,
        regularization,
        settings.n_rounds,
        bias_init,
    )
    biases_df = _fit_final_biases(residuals_df, regularization)
    fitted_df = replicas_df.withColumnRenamed("index", "id").join(
        biases_df, ["entity_type", "id"]
    )
    fitted_df = fitted_df.join(factors_df, ["entity_type", "id"]).withColumn(
        "factors", col("features").cast("array<double>")
    )
    (squared_error,) = biases_df.agg(F.sum("squared_error")).first()
    return AlsSolution(
        materialize(_average_replicas(fitted_df)), n_ratings, squared_error / n_ratings
    )
