"""SVD and hybrid latent factor recommenders. Both support batch rating prediction and batch top-N recommendation."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    isnan,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from matinee.functions.numbers import unrolled_dot
from matinee.functions.ratings import clip_rating
from matinee.kernels.ranking import (
    GENRE_WEIGHT,
    POPULARITY_WEIGHT,
    QUALITY_WEIGHT,
    FactorRanker,
    HybridRanker,
)
from matinee.models.ranking import (
    MOVIES_PER_BLOCK,
    TIMING_COLUMNS,
    Catalogue,
    ScoreBound,
    build_approximate_catalogue,
)
from matinee.operators.interactions import PAIR_KEYS, drop_null_ids, with_genre_list
from matinee.operators.joins import (
    HotKeys,
    broadcast_if_small,
    salted_lookup_join,
    combine_summaries,
    union_by_name,
)
from matinee.operators.ordering import rank_top_n
from matinee.operators.profiles import (
    pack_user_profiles,
    pack_movie_features,
    keep_earliest_movie_rows,
    build_movie_features,
    build_user_profiles,
    with_content_score,
)
from matinee.operators.requests import DEFAULT_LIST_LENGTH
from matinee.runtime.concurrency import run_concurrently
from matinee.runtime.frames import collect_records
from matinee.runtime.scratch import materialize

CONTENT_WEIGHT = 0.25
SCORE_NOISE = 0.01

# Noise is generated from 32 random bits, which bounds it to this many standard deviations.
_MAX_NOISE_STDDEVS = 7


@dataclass(frozen=True)
class ModelCard:
    """Model metadata and provenance. ``global_mean`` is the mean rating of the training rows."""

    model_type: str
    global_mean: float
    hyperparams: dict[str, Any] = field(default_factory=dict)
    model_version: str | None = None
    training_commit: str | None = None


def _ranking_as_array(ranked: DataFrame, column: str) -> Column:
    """Collect a column of a small ranked DataFrame into a rank-ordered array, as a scalar subquery."""
    return ranked.agg(sort_array(collect_list(struct("rank", column)))[column]).scalar()


@dataclass(frozen=True, kw_only=True)
class Recommender(ABC):
    """Base class for latent factor recommenders.

    ``users`` and ``movies`` hold an id, ``bias`` and ``factors``. ``popular`` holds popularity ranks and scores.

    A ``long_lived`` model materializes its per-user ranking inputs on first use, which pays off over many batches.
    ``lacking`` lists the tables missing at load time; operations that need them raise an error. ``few_movies`` enables
    a broadcast join of the movies during prediction, and ``compiled_factors`` unrolls dot products of that length.
    """

    card: ModelCard
    users: DataFrame
    movies: DataFrame
    popular: DataFrame
    movies_per_block: int = MOVIES_PER_BLOCK
    long_lived: bool = False
    lacking: tuple[str, ...] = ()
    few_movies: bool = False
    compiled_factors: int | None = None

    def _require(self, *tables: str) -> None:
        if missing := [name for name in tables if name in self.lacking]:
            raise ValueError(
                f"The saved model {self.card.model_version} lacks {missing}, so it cannot answer"
            )

    @property
    @abstractmethod
    def _catalogue(self) -> Catalogue:
        """The catalogue of candidate movies, built once and cached."""

    @abstractmethod
    def _with_cold_lists(self, users: DataFrame, longest: int) -> DataFrame:
        """Add the cold-start ``movies`` column, and ``scores`` if the model provides them."""

    def cold_start(self, users: DataFrame, longest: int) -> DataFrame:
        """Return cold-start lists of length ``n`` for unknown users. ``longest`` is the upper bound on ``n``."""
        return self._with_cold_lists(users.select("user_id", "n"), longest).drop("n")

    def _timed_cold_start(self, users: DataFrame, longest: int) -> DataFrame:
        """Return cold-start lists with per-row timings.

        The timings are valid because Spark builds the lists row by row and never reorders the monotonic clock reads
        relative to other work.
        """
        nano_time = expr("bigint(java_method('java.lang.System', 'nanoTime'))")
        cold_start_lists = self._with_cold_lists(
            users.select("user_id", "n", nano_time.alias("began")), longest
        )
        timed = cold_start_lists.withColumn(
            "response_seconds", (nano_time - col("began")) / 1e9
        )
        return timed.withColumn("list_seconds", col("response_seconds")).drop(
            "n", "began"
        )

    def _ranking_inputs(self, among: DataFrame | None) -> DataFrame:
        """Return users with the columns needed for ranking. If ``among`` is given, only those need to be complete."""
        return self.users

    @cached_property
    def _stored_audience(self) -> DataFrame:
        return materialize(self._ranking_inputs(None))

    def _audience(self, among: DataFrame | None) -> DataFrame:
        return self._stored_audience if self.long_lived else self._ranking_inputs(among)

    def get_ready(self) -> Catalogue:
        """Warm up the catalogue ahead of the first request. Raise if any model table is missing."""
        self._require(*self.lacking)
        return self._catalogue

    def _scored(
        self,
        pairs: DataFrame,
        users: DataFrame,
        movies: DataFrame,
        hot_users: HotKeys | None,
    ) -> DataFrame:
        """Join the parameters to the pairs and add the unclipped ``_score``, which is null for an unknown id."""
        dot_product = unrolled_dot(
            "_user_factors", "_movie_factors", self.compiled_factors
        )
        score = self.card.global_mean + expr("_user_bias + _movie_bias") + dot_product
        movies = broadcast(movies) if self.few_movies else movies
        return salted_lookup_join(
            salted_lookup_join(pairs, users, "user_id", hot=hot_users),
            movies,
            "movie_id",
        ).withColumn("_score", score)

    def for_many_pairs(self) -> Recommender:
        """Return a copy tuned for bulk prediction: slower to plan but faster per pair. Triggers a count of the movies.

        If the movies fit in one block they are broadcast, which avoids reshuffling pairs with user factors attached.
        """
        few_movies = self.movies.count() <= self.movies_per_block
        return replace(
            self,
            few_movies=few_movies,
            compiled_factors=self.card.hyperparams.get("n_factors"),
        )

    def predict(
        self, pairs: DataFrame, *extra_cols: str, hot_users: HotKeys | None = None
    ) -> DataFrame:
        """Add the ``predicted`` rating and whether both ids are ``known``.

        Unknown ids and NaN scores fall back to the global mean. If pairs repeat, pass ``hot_users`` so that their rows
        are salted across tasks to avoid skew.
        """
        users = self.users.selectExpr(
            "user_id", "bias AS _user_bias", "factors AS _user_factors"
        )
        movies = self.movies.selectExpr(
            "movie_id", "bias AS _movie_bias", "factors AS _movie_factors"
        )
        score = col("_score")
        predicted = when(
            score.isNull() | isnan(score), self.card.global_mean
        ).otherwise(clip_rating(score))
        return self._scored(pairs, users, movies, hot_users).select(
            *pairs.columns,
            score.isNotNull().alias("known"),
            predicted.alias("predicted"),
            *extra_cols,
        )

    def timed_top_movies(
        self, n: int = DEFAULT_LIST_LENGTH, among: DataFrame | None = None
    ) -> DataFrame:
        """Return :meth:`top_movies` with the scoring and ranking time, measured inside the Spark task.

        ``response_seconds`` is the latency of the small batch that a list was computed in, and ``list_seconds`` is that
        time amortized per list. Neither includes model loading or task scheduling delay.
        """
        users = (
            self._audience(None)
            if among is None
            else self._audience(among).join(among, "user_id", "left_semi")
        )
        return self._catalogue.rank(users.withColumn("n", lit(n)))

    def top_movies(
        self, n: int = DEFAULT_LIST_LENGTH, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the top ``n`` ``movies`` and their ``scores`` for all known users, or only those in ``among``."""
        return self.timed_top_movies(n, among).drop(*TIMING_COLUMNS)

    def unknown(self, users: DataFrame) -> DataFrame:
        """Return the ``users`` that are not in the model. The input must have distinct user ids."""
        return salted_lookup_join(
            users, self.users.select("user_id"), "user_id", "left_anti"
        )

    def recommend(self, users: DataFrame, longest: int, *timing_cols: str) -> DataFrame:
        """Return ``movies``, ``scores`` and a ``known`` flag per user, using cold-start lists for unknown users.

        ``users`` must be distinct, each with a requested list length ``n`` of at most ``longest``. ``timing_cols``
        selects which timing columns of :meth:`timed_top_movies` to include.
        """
        users = users.select("user_id", "n")
        personalized = self.get_ready().rank(
            self._audience(users).join(users, "user_id")
        )
        fallback = self._timed_cold_start(self.unknown(users), longest)
        recommendations = union_by_name(
            [
                personalized.withColumn("known", lit(True)),
                fallback.withColumn("known", lit(False)),
            ]
        )
        return recommendations.select(
            "user_id", "known", "movies", "scores", *timing_cols
        )

    def popular_list(self, column: str = "movie_id") -> Column:
        """Return the popular movie ids, or their scores, as a rank-ordered array column usable in any DataFrame."""
        self._require("popular")
        return _ranking_as_array(self.popular, column)

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables to save alongside the model card, keyed by name."""
        return {"users": self.users, "movies": self.movies, "popular": self.popular}

    def _counted(self) -> dict[str, DataFrame]:
        return {"n_users": self.users, "n_movies": self.movies}

    def describe(self) -> dict[str, Any]:
        """Return the model's version, type, hyperparameters and row counts."""
        counts = (
            df.agg(count("*").alias(name)) for name, df in self._counted().items()
        )
        return {**vars(self.card), **collect_records(combine_summaries(*counts))[0]}


@dataclass(frozen=True, kw_only=True)
class SvdModel(Recommender):
    """Recommender that ranks by biases and factors only. Movies that a user has already seen are not excluded."""

    @cached_property
    def _catalogue(self) -> Catalogue:
        mean = self.card.global_mean
        bound = ScoreBound(self.users, mean + col("bias"), col("bias"))
        return Catalogue(
            self.movies,
            partial(FactorRanker, global_mean=mean),
            self.movies_per_block,
            bound,
        )

    def approximate_top_movies(
        self, n: int = DEFAULT_LIST_LENGTH, recall: float = 0.97
    ) -> DataFrame:
        """Approximate :meth:`top_movies` at roughly the target ``recall`` by scoring only a subset of the movies."""
        mean = self.card.global_mean
        catalogue = build_approximate_catalogue(
            self.movies, self.users, mean, n, recall, self.movies_per_block
        )
        return catalogue.rank(self.users.withColumn("n", lit(n))).drop(*TIMING_COLUMNS)

    def _with_cold_lists(self, users: DataFrame, longest: int) -> DataFrame:
        """Sample ``n`` popular movies deterministically by user id, or use all of them if there are at most ``n``."""
        pool = col("pool")
        hashed_pool = transform(
            pool,
            lambda movie: struct(xxhash64("user_id", movie), movie.alias("movie_id")),
        )
        sampled = when(
            size(pool) > col("n"),
            F.slice(sort_array(hashed_pool)["movie_id"], 1, col("n")),
        )
        return (
            users.withColumn("pool", self.popular_list())
            .withColumn("movies", sampled.otherwise(pool))
            .drop("pool")
        )


@dataclass(frozen=True)
class ContentFeatures:
    """Side data of the hybrid model: user profiles, movie features and seen user-movie pairs.

    ``interactions`` holds the source rows of the profiles until the profiles are materialized.
    """

    profiles: DataFrame
    features: DataFrame
    seen: DataFrame
    interactions: DataFrame | None = None

    @classmethod
    def of(
        cls, interactions: DataFrame, seen: DataFrame | None = None
    ) -> ContentFeatures:
        """Build profiles, features and seen pairs from ``interactions``. If given, ``seen`` supplies the seen pairs."""
        seen_pairs = drop_null_ids(interactions if seen is None else seen).select(
            *PAIR_KEYS
        )
        return cls(
            build_user_profiles(interactions),
            build_movie_features(interactions),
            seen_pairs,
            interactions,
        )

    def among(self, users: DataFrame) -> ContentFeatures:
        """Restrict to the given users, to avoid aggregating other users' rows."""
        user_ids = users.select("user_id").distinct()
        seen = salted_lookup_join(self.seen, user_ids, "user_id", "left_semi")
        if self.interactions is None:
            return ContentFeatures(self.profiles, self.features, seen)
        return ContentFeatures(
            build_user_profiles(
                salted_lookup_join(self.interactions, user_ids, "user_id", "left_semi")
            ),
            self.features,
            seen,
        )

    def stored(self) -> ContentFeatures:
        """Materialize the profiles and features so that repeated reads do not recompute them."""
        interactions = self.interactions
        jobs = (
            lambda: materialize(
                self.profiles
                if interactions is None
                else build_user_profiles(with_genre_list(interactions))
            ),
            lambda: materialize(
                self.features
                if interactions is None
                else build_movie_features(keep_earliest_movie_rows(interactions))
            ),
        )
        return ContentFeatures(
            *run_concurrently(self.seen.sparkSession, *jobs), self.seen
        )

    def score(self, pairs: DataFrame, hot_users: HotKeys | None = None) -> DataFrame:
        """Add the content score and its components to user-movie pairs."""
        with_profiles = salted_lookup_join(
            pairs, pack_user_profiles(self.profiles), "user_id", hot=hot_users
        )
        return with_content_score(
            salted_lookup_join(
                with_profiles, pack_movie_features(self.features), "movie_id"
            )
        )

    def attach(
        self, users: DataFrame, movies: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Join profiles to users and features to movies, so that pairs need only one join per side."""
        with_profiles = users.join(pack_user_profiles(self.profiles), "user_id", "left")
        return with_profiles, movies.join(
            pack_movie_features(self.features), "movie_id", "left"
        )


@dataclass(frozen=True, kw_only=True)
class HybridModel(Recommender):
    """Recommender that adds a content score to biases and factors.

    Recommendations exclude seen movies and penalize popular ones. Setting ``noise_seed`` adds a small amount of
    deterministic noise to the scores, which diversifies the lists among near-ties.
    """

    content: ContentFeatures
    content_weight: float = CONTENT_WEIGHT
    popularity_penalty: float = 0.2
    exclude_seen: bool = True
    noise_seed: int | None = None

    def _noise_key(self, key: str) -> Column:
        return xxhash64(lit(self.noise_seed), key).alias("noise_key")

    @cached_property
    def _candidates(self) -> DataFrame:
        self._require("movies", "profiles", "features", "seen")
        features = self.content.features.select(
            "movie_id", "genres", "popularity", "vote_average"
        )
        return materialize(
            self.movies.join(features, "movie_id").select(
                "*", self._noise_key("movie_id")
            )
        )

    @cached_property
    def _catalogue(self) -> Catalogue:
        noise_stddev = 0.0 if self.noise_seed is None else SCORE_NOISE
        make_ranker = partial(
            HybridRanker,
            global_mean=self.card.global_mean,
            content_weight=self.content_weight,
            popularity_penalty=self.popularity_penalty,
            noise=noise_stddev,
        )
        genre_weight_sum = expr(
            "zeroifnull(aggregate(favourites, 0D, (total, genre) -> total + abs(genre.weight)))"
        )
        content_bound = abs(self.content_weight) * (
            GENRE_WEIGHT * genre_weight_sum + QUALITY_WEIGHT + POPULARITY_WEIGHT
        )
        user_part = (
            self.card.global_mean
            + col("bias")
            + content_bound
            + _MAX_NOISE_STDDEVS * noise_stddev
        )
        movie_part = col("bias") - self.popularity_penalty * expr(
            "log1p(greatest(popularity, 0))"
        )
        return Catalogue(
            self._candidates,
            make_ranker,
            self.movies_per_block,
            ScoreBound(self.users, user_part, movie_part),
        )

    def _profiles(self, content: ContentFeatures) -> DataFrame:
        """Return the user profiles, materializing them concurrently with the catalogue if neither is computed yet."""
        if content.interactions is None or "_catalogue" in vars(self):
            return content.profiles
        profiles, _ = run_concurrently(
            self.users.sparkSession,
            partial(materialize, content.profiles),
            lambda: self._catalogue,
        )
        return profiles

    def _ranking_inputs(self, among: DataFrame | None) -> DataFrame:
        content = self.content if among is None else self.content.among(among)
        profiles = self._profiles(content)
        candidates = broadcast_if_small(
            self._candidates.select("movie_id"), self._catalogue.size
        )
        seen = salted_lookup_join(
            content.seen.filter(lit(self.exclude_seen)),
            candidates,
            "movie_id",
            "left_semi",
        )
        # Each set holds only candidates, so it is bounded by the catalogue size however many rows the user has.
        seen_by_user = seen.groupBy("user_id").agg(
            collect_set("movie_id").alias("seen")
        )
        enriched_users = self.users.join(profiles, "user_id", "left").join(
            seen_by_user, "user_id", "left"
        )
        return enriched_users.select("*", self._noise_key("user_id"))

    def _scored(
        self,
        pairs: DataFrame,
        users: DataFrame,
        movies: DataFrame,
        hot_users: HotKeys | None,
    ) -> DataFrame:
        self._require("profiles", "features")
        scored = with_content_score(
            super()._scored(pairs, *self.content.attach(users, movies), hot_users)
        )
        return scored.withColumn(
            "_score", col("_score") + self.content_weight * col("content_score")
        )

    def explain(self, pairs: DataFrame) -> DataFrame:
        """Add the prediction and ``matching_genres``, the movie's genres that are among the user's favourites."""
        return self.predict(pairs, "matching_genres")

    def _with_cold_lists(self, users: DataFrame, longest: int) -> DataFrame:
        """Give every user the top ``n`` movies by metadata popularity, using that popularity as the score."""
        ranked = rank_top_n(
            self._candidates.select("movie_id", "popularity"),
            [-col("popularity"), "movie_id"],
            longest,
        )
        entries = ranked.select("rank", struct("movie_id", "popularity").alias("entry"))
        with_top_n = users.withColumn(
            "best", F.slice(_ranking_as_array(entries, "entry"), 1, col("n"))
        )
        return with_top_n.selectExpr(
            *users.columns, "best.movie_id AS movies", "best.popularity AS scores"
        )

    def tables(self) -> dict[str, DataFrame]:
        content_tables = {
            "profiles": self.content.profiles,
            "features": self.content.features,
        }
        return {
            **super().tables(),
            **content_tables,
            "seen": self.content.seen.distinct(),
        }

    def _counted(self) -> dict[str, DataFrame]:
        profiles_with_genres = self.content.profiles.filter(isnotnull("favourites"))
        movies_with_features = self.movies.join(
            self.content.features, "movie_id", "left_semi"
        )
        return {
            **super()._counted(),
            "n_user_profiles": profiles_with_genres,
            "n_movies_with_features": movies_with_features,
        }
