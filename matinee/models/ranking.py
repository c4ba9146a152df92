"""Each user's best movies from a whole catalogue, without ever materialising the user-by-movie pairs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    nanvl,
    pmod,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from matinee.functions.numbers import dot, finite
from matinee.kernels.probing import IvfRanker, build_ivf_index
from matinee.kernels.ranking import FactorRanker, RankerFactory, rank_batches, rank_tile
from matinee.operators.ordering import with_row_index
from matinee.runtime.frames import create_local_df
from matinee.runtime.scratch import materialize

TIMING_COLUMNS = ("response_seconds", "list_seconds")
LIST_SCHEMA = "user_id string, movies array<string>, scores array<double>, response_seconds double, list_seconds double"

# At 100 factors, a block of movies takes about 45 MB, and the users of a tile about 90 MB.
MOVIES_PER_BLOCK = 50_000
USERS_PER_TILE = 100_000
RECALL_SAMPLE_USERS = 512

# Bounds are widened by this share, which is far more than rounding can add to a score.
_BOUND_TOLERANCE = 1e-9


class ScoreBound(NamedTuple):
    """No score of the ``users`` exceeds ``user_part + movie_part`` plus the product of both factors' lengths."""

    users: DataFrame
    user_part: Column
    movie_part: Column


def _hash_bucket(key: str, buckets: int | Column) -> Column:
    return pmod(xxhash64(key), lit(buckets)).cast("int")


def _count_buckets(frame: DataFrame, rows_per_bucket: int) -> int:
    return max(1, math.ceil(frame.count() / rows_per_bucket))


def _factor_norm() -> Column:
    return sqrt(dot("factors", "factors"))


def _add_tolerance(term: Column) -> Column:
    return term + _BOUND_TOLERANCE * F.abs(term)


def _merge_top_n_lists(lists: DataFrame, users: DataFrame) -> DataFrame:
    """The best ``n`` of each user's several stored lists, with their summed times; an empty list if there is none."""
    entries = lists.select(
        "user_id", inline(arrays_zip("movies", "scores")).alias("movie_id", "score")
    )
    rank = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("score"), "movie_id")
    )
    wanted = when(col("rank") <= col("n"), struct("rank", "movie_id", "score"))
    return (
        users.join(entries.withColumn("rank", rank), "user_id", "left")
        .groupBy("user_id")
        .agg(sort_array(collect_list(wanted)).alias("best"))
        .selectExpr("user_id", "best.movie_id AS movies", "best.score AS scores")
        .join(
            lists.groupBy("user_id").agg(
                *(F.sum(name).alias(name) for name in TIMING_COLUMNS)
            ),
            "user_id",
        )
    )


class Catalogue:
    """Movies made ready for ranking.

    A catalogue that is found to fit into one block is broadcast once, and users stream past it. A larger one is
    cut into blocks that meet groups of users in tiles, and each user's best of every block are merged.

    With a ``bound``, the blocks go from the most promising movies to the least. Everyone is scored against the first,
    and after that only against those blocks whose bound reaches their n-th best so far. The lists stay exact.
    """

    def __init__(
        self,
        movies: DataFrame,
        make_ranker: RankerFactory,
        movies_per_block: int = MOVIES_PER_BLOCK,
        bound: ScoreBound | None = None,
    ):
        self._make_ranker = make_ranker
        self._bound = bound
        first_block = movies.limit(movies_per_block + 1).toArrow()
        self.size = (
            len(first_block) if len(first_block) <= movies_per_block else movies.count()
        )
        self._blocks = math.ceil(self.size / movies_per_block)
        if self._blocks == 1:
            self._only_block = movies.sparkSession.sparkContext.broadcast(
                first_block.combine_chunks()
            )
        elif self._blocks and bound:
            self._movies = self._by_promise(movies, movies_per_block)
        elif self._blocks:
            self._movies = movies.withColumn(
                "block", _hash_bucket("movie_id", self._blocks)
            )

    def _by_promise(self, movies: DataFrame, movies_per_block: int) -> DataFrame:
        """Blocks by the bound for a user of average length. Movies without a bound count as NaN and come first."""
        (usual_length,) = self._bound.users.agg(avg(finite(_factor_norm()))).first()
        measured = movies.withColumns(
            {
                "part": _add_tolerance(self._bound.movie_part),
                "length": _add_tolerance(_factor_norm()),
            }
        )
        promise = nanvl(
            col("part") + (usual_length or 0) * col("length"), lit(math.inf)
        )
        placed = with_row_index(
            measured.withColumn("order", -promise), ["order", "movie_id"], "place"
        )
        return placed.withColumn(
            "block", expr(f"int(place DIV {movies_per_block})")
        ).drop("order", "place")

    def rank(self, users: DataFrame) -> DataFrame:
        """For each user, up to ``n`` ``movies``, best first, their ``scores``, and the ``TIMES`` that they took."""
        if not self._blocks:
            empty = {
                "movies": array().cast("array<string>"),
                "scores": array().cast("array<double>"),
            }
            return users.select("user_id").withColumns(
                empty | dict.fromkeys(TIMING_COLUMNS, lit(0.0))
            )
        if self._blocks == 1:
            # Scoring a user costs far more than moving one, so evening out the tasks is worth a shuffle.
            spread = users.repartition("user_id")
            return spread.mapInArrow(
                partial(rank_batches, self._make_ranker, self._only_block), LIST_SCHEMA
            )
        users = materialize(users)
        if self._bound:
            lists = self._rank_in_tiles(users.withColumn("block", lit(0)))
            lists = lists.union(self._rank_in_tiles(self._hopeful_visits(users, lists)))
        else:
            lists = self._rank_in_tiles(
                users.withColumn(
                    "block", expr(f"explode(sequence(0, {self._blocks - 1}))")
                )
            )
        return _merge_top_n_lists(lists, users.select("user_id", "n"))

    def _hopeful_visits(self, users: DataFrame, first_lists: DataFrame) -> DataFrame:
        """Each user once for every further ``block`` that could beat or tie their list. NaN is above any floor."""
        limits = (
            self._movies.filter("block > 0")
            .groupBy("block")
            .agg(F.max("part"), F.max("length"))
        )
        listed = (
            limits.toDF("block", "part", "length")
            .agg(collect_list(struct("*")))
            .scalar()
        )
        floor = coalesce(get("scores", col("n") - 1), lit(-math.inf))
        hopes = users.join(
            first_lists.select("user_id", "scores"), "user_id"
        ).withColumns(
            {
                "limits": listed,
                "floor": floor,
                "part": _add_tolerance(self._bound.user_part),
                "length": _factor_norm(),
            }
        )
        hopeful = "filter(limits, most -> part + most.part + length * most.length >= floor).block"
        return hopes.select(*users.columns, explode(expr(hopeful)).alias("block"))

    def _rank_in_tiles(self, visits: DataFrame) -> DataFrame:
        """One stored list for each visit of a user to a ``block``. A block gets as many tiles as its visitors need."""
        demand = visits.groupBy("block").agg(ceil(count("*") / USERS_PER_TILE))
        make_ranker = self._make_ranker
        n_tiles = dict(demand.collect())
        firsts = accumulate(n_tiles.values(), initial=0)
        places = [
            {"block": block, "first": first, "n_tiles": n_tiles[block]}
            for block, first in zip(n_tiles, firsts)
        ]
        # One row per block.
        layout = broadcast(
            create_local_df(
                visits.sparkSession, places, "block int, first int, n_tiles int"
            )
        )

        def tiled(frame: DataFrame, group: Column) -> GroupedData:
            placed = frame.join(layout, "block").withColumn("group", group)
            numbered = placed.withColumn("tile", col("first") + col("group")).drop(
                "first", "n_tiles", "group"
            )
            return numbered.repartitionById(
                max(1, sum(n_tiles.values())), "tile"
            ).groupBy("tile")

        return materialize(
            tiled(visits, _hash_bucket("user_id", col("n_tiles")))
            .cogroup(tiled(self._movies, expr("explode(sequence(0, n_tiles - 1))")))
            .applyInArrow(
                lambda group, block: rank_tile(make_ranker, group, block), LIST_SCHEMA
            )
        )


def build_approximate_catalogue(
    movies: DataFrame,
    users: DataFrame,
    global_mean: float,
    n: int,
    recall: float,
    movies_per_block: int = MOVIES_PER_BLOCK,
) -> Catalogue:
    """A catalogue in which each user scores only the most promising clusters of movies.

    How many clusters that takes is measured, not assumed: a repeatable panel of users is ranked exactly, and enough
    clusters are probed to find ``recall`` of the panel's true top ``n``. Unclusterable data ends up scored in full.
    """
    panel = (
        users.select("user_id", "bias", "factors")
        .orderBy(xxhash64("user_id"))
        .limit(RECALL_SAMPLE_USERS)
        .toArrow()
    )
    if not len(panel):
        return Catalogue(
            movies, partial(FactorRanker, global_mean=global_mean), movies_per_block
        )
    n_blocks = _count_buckets(movies, movies_per_block)
    # Blocks are random parts of the catalogue, so only each one's few best movies make a user's list.
    per_block = min(n, math.ceil(n / n_blocks) + 1)
    blocks = movies.groupBy(_hash_bucket("movie_id", n_blocks))
    schema = movies.selectExpr("*", "int(NULL) AS cell", "int(NULL) AS probes").schema
    indexed = blocks.applyInArrow(
        lambda block: build_ivf_index(panel, global_mean, per_block, recall, block),
        schema,
    )
    return Catalogue(
        materialize(indexed),
        partial(IvfRanker, global_mean=global_mean),
        movies_per_block,
    )


def explode_ranked_lists(
    lists: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """One row per list and ``rank`` from 1, with ``movie_id`` and, if the lists have scores, ``score``."""
    parallel = {"movie_id": "movies"} | (
        {"score": "scores"} if "scores" in lists.columns else {}
    )
    entries = arrays_zip(
        *(col(source).alias(name) for name, source in parallel.items())
    )
    return lists.select(*keys, posexplode(entries)).selectExpr(
        *keys, "pos + 1 AS rank", "col.*"
    )
