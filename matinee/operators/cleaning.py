"""Clean an interaction file, or derive training ratings from its explicit ratings and watch times."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    floor,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from matinee.functions.numbers import finite, zero_if_null
from matinee.functions.ratings import (
    clip_rating,
    is_valid_rating,
    rating_from_completion,
)
from matinee.operators.interactions import (
    PAIR_KEYS,
    get_file_order_columns,
    time_order,
    drop_null_ids,
)
from matinee.operators.ordering import keep_last
from matinee.operators.sparsity import drop_sparse_jointly
from matinee.runtime.scratch import materialize

STRATEGIES = ("explicit_only", "implicit_only", "hybrid")


def clean_interactions(interactions: DataFrame) -> DataFrame:
    """Return the latest row per user-movie pair, with integer minutes (0 if missing) and rating (1 if missing)."""
    minutes = zero_if_null("watch_minutes")
    cleaned_df = drop_null_ids(interactions).select(
        *dict.fromkeys([*PAIR_KEYS, *get_file_order_columns(interactions)]),
        "ts",
        when(minutes < 0, ceil(minutes))
        .otherwise(floor(minutes))
        .alias("watch_minutes"),
        clip_rating(finite("rating")).cast("int").alias("rating"),
    )
    return keep_last(cleaned_df, PAIR_KEYS, time_order(cleaned_df))


class DerivedRatings(NamedTuple):
    """``ratings`` has one row per strategy and pair; ``conversions`` counts the watch times converted by each rule."""

    ratings: DataFrame
    conversions: DataFrame


def derive_ratings(
    interactions: DataFrame, strategies: Sequence[str] = ("hybrid",), min_pairs: int = 3
) -> DerivedRatings:
    """Derive a rating per user-movie pair from explicit ratings, watch completion, or both (explicit preferred).

    Drops out-of-range ratings, keeps the last remaining row per pair, and filters out sparse users and movies.
    All strategies are computed in a single pass over the data.
    """
    unknown = sorted(set(strategies) - set(STRATEGIES))
    if unknown:
        raise ValueError(f"Unknown strategies {unknown}; expected some of {STRATEGIES}")
    explicit_rating = finite("rating")
    minutes = col("watch_minutes")
    runtime = col("runtime")
    signals_df = drop_null_ids(interactions).select(
        *PAIR_KEYS,
        (
            col("row_no")
            if "row_no" in interactions.columns
            else time_order(interactions)[0]
        ).alias("order"),
        explicit_rating.alias("stars"),
        when(minutes > 0, rating_from_completion(minutes, runtime)).alias("implied"),
        (runtime > 0).eqNullSafe(True).alias("by_runtime"),
    )

    def build_agg(strategy: str) -> Column:
        """Build one strategy's aggregate, using only primitive types so that Spark can use hash aggregation."""
        is_explicit = (
            isnotnull("stars")
            if strategy == "hybrid"
            else lit(strategy == "explicit_only")
        )
        rating = when(is_explicit, col("stars")).otherwise(col("implied"))
        is_valid = is_valid_rating(rating)
        order = when(is_valid, col("order"))
        rule = when(max_by(is_explicit, order), "explicit").when(
            max_by("by_runtime", order), "runtime"
        )
        return struct(
            lit(strategy).alias("strategy"),
            max_by(rating, order).alias("rating"),
            rule.otherwise("minutes").alias("rule"),
            count_if(is_valid & ~is_explicit & col("by_runtime")).alias("by_runtime"),
            count_if(is_valid & ~is_explicit & ~col("by_runtime")).alias("by_minutes"),
        )

    agg_df = materialize(
        signals_df.groupBy(*PAIR_KEYS).agg(
            array(*map(build_agg, strategies)).alias("outcomes")
        )
    )
    pairs_df = agg_df.select(*PAIR_KEYS, inline("outcomes")).filter(isnotnull("rating"))
    return DerivedRatings(
        drop_sparse_jointly(
            pairs_df.select("strategy", *PAIR_KEYS, "rating", "rule"),
            min_pairs,
            within=["strategy"],
        ),
        pairs_df.groupBy("strategy").agg(
            *(F.sum(name).alias(name) for name in ("by_runtime", "by_minutes"))
        ),
    )
