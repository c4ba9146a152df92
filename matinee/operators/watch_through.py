"""Watch-through rate from the bronze layer: the fraction of recommended movies that users went on to watch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    floor,
    lit,
    posexplode,
    shiftrightunsigned,
    when,
    xxhash64,
)

from matinee.functions.numbers import safe_divide
from matinee.functions.text import comma_items
from matinee.functions.times import (
    EPOCH,
    MICROS_PER_DAY,
    micros_between,
    week_number,
    week_start,
)
from matinee.operators.interactions import PAIR_KEYS
from matinee.operators.joins import salted_lookup_join
from matinee.operators.ordering import exact_median
from matinee.runtime.frames import create_local_df, collect_records

# Timestamps outside this range come from misconfigured clocks.
VALID_TIMESTAMP_RANGE = (EPOCH, datetime(2100, 1, 1, tzinfo=UTC))


@dataclass(frozen=True)
class WatchRule:
    """Minimum watch duration and attribution window for crediting a watch to a recommendation."""

    min_minutes: float = 20
    window_days: float = 7

    def is_long_enough(self, minutes_col: str) -> Column:
        return col(minutes_col) >= self.min_minutes

    def is_in_window(
        self, recommended_at_col: str, watched_at_col: str, allow_earlier: bool = False
    ) -> Column:
        delay_micros = micros_between(recommended_at_col, watched_at_col)
        within_max_delay = delay_micros <= round(self.window_days * MICROS_PER_DAY)
        return (
            within_max_delay
            if allow_earlier
            else within_max_delay & (delay_micros >= 0)
        )


def has_valid_timestamp() -> Column:
    """Return a predicate that checks whether ``ts`` is within ``VALID_TIMESTAMP_RANGE``."""
    return col("ts").between(*VALID_TIMESTAMP_RANGE)


def explode_impressions(requests: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each served list into one row per movie, keeping duplicates and ignoring the request status."""
    items = posexplode(comma_items("result_raw")).alias("position", "movie_id")
    exploded = requests.select(
        *passthrough_cols, "user_id", col("ts").alias("recommended_at"), items
    )
    return exploded.withColumn("position", col("position") + 1)


def watch_agg_exprs() -> list[Column]:
    """Return aggregate expressions for minutes watched (including rewatches) and the first and last timestamps."""
    return [
        count("minute").alias("watch_minutes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ]


def aggregate_watches(watches: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate watch events per user-movie pair with :func:`watch_agg_exprs`. Supports streaming DataFrames."""
    return watches.groupBy(*PAIR_KEYS, *extra_keys).agg(*watch_agg_exprs())


def attribute_watches(
    impressions: DataFrame,
    watch_totals: DataFrame,
    rule: WatchRule = WatchRule(),
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Label each impression with its user-movie pair's watch, if that watch meets the minimum duration.

    A single watch can be attributed to multiple impressions.
    """
    qualifying_watches = watch_totals.filter(
        rule.is_long_enough("watch_minutes")
    ).selectExpr(
        *PAIR_KEYS,
        *extra_keys,
        "watch_minutes AS minutes_watched",
        "first_ts AS first_watch_ts",
    )
    return salted_lookup_join(
        impressions, qualifying_watches, [*PAIR_KEYS, *extra_keys]
    ).withColumns(
        {
            "delay_seconds": micros_between("recommended_at", "first_watch_ts") / 1e6,
            "watched_through": rule.is_in_window(
                "recommended_at", "first_watch_ts"
            ).eqNullSafe(True),
        }
    )


def label_impressions(
    requests: DataFrame, watches: DataFrame, rule: WatchRule = WatchRule()
) -> DataFrame:
    """Label the impressions of all requests, excluding events with invalid timestamps."""
    return attribute_watches(
        explode_impressions(requests.filter(has_valid_timestamp())),
        aggregate_watches(watches.filter(has_valid_timestamp())),
        rule,
    )


def rate_percent(
    numerator_col: str = "watched_through", denominator_col: str = "impressions"
) -> Column:
    return (100 * safe_divide(numerator_col, denominator_col)).alias("rate_percent")


def summarize_watch_through(labelled_impressions: DataFrame) -> DataFrame:
    """Return a single-row watch-through summary. The input is scanned several times, so it should be persisted."""
    is_watched_through = col("watched_through")
    summary = labelled_impressions.agg(
        count("*").alias("impressions"),
        count_if(is_watched_through).alias("watched_through"),
        count_distinct("user_id").alias("users"),
        count_distinct("movie_id").alias("movies"),
        avg(when(is_watched_through, col("minutes_watched"))).alias("avg_minutes"),
    )
    (summary_row,) = collect_records(summary)
    median_delay = exact_median(
        labelled_impressions.filter(is_watched_through),
        "delay_seconds",
        summary_row["watched_through"],
    )
    return create_local_df(
        labelled_impressions.sparkSession, [summary_row], summary.schema
    ).select(
        "impressions",
        "watched_through",
        rate_percent(),
        "users",
        "movies",
        safe_divide("impressions", "users").alias("impressions_per_user"),
        "avg_minutes",
        lit(median_delay).cast("double").alias("median_delay_seconds"),
    )


def _filter_week_range(events: DataFrame, first_week: int, last_week: int) -> DataFrame:
    return events.filter(
        (col("ts") >= week_start(first_week)) & (col("ts") < week_start(last_week + 1))
    )


def _label_impressions_by_week(
    impressions: DataFrame, watches: DataFrame, weeks: range, rule: WatchRule
) -> DataFrame:
    """Label each impression for its own week and the following week, using only the watches from each week."""
    impression_week = week_number("recommended_at")
    weekly_impressions = impressions.withColumn(
        "week", explode(array(impression_week, impression_week + 1))
    )
    weekly_watches = _filter_week_range(
        watches, weeks.start, weeks.stop - 1
    ).withColumn("week", week_number("ts"))
    impressions_in_range = weekly_impressions.filter(
        col("week").between(weeks.start, weeks.stop - 1)
    )
    labelled = attribute_watches(
        impressions_in_range,
        aggregate_watches(weekly_watches, ["week"]),
        rule,
        ["week"],
    )
    return labelled.withColumn("week_start", date_from_unix_date(col("week") * 7))


def compute_weekly_rates(
    requests: DataFrame, watches: DataFrame, weeks: range, rule: WatchRule = WatchRule()
) -> DataFrame:
    """Compute the watch-through rate for each week number that has impressions, in a single pass over the events."""
    impressions = explode_impressions(
        _filter_week_range(requests, weeks.start - 1, weeks.stop - 1)
    )
    counts = (
        _label_impressions_by_week(impressions, watches, weeks, rule)
        .groupBy("week_start")
        .agg(
            count("*").alias("impressions"),
            count_if("watched_through").alias("watched_through"),
        )
    )
    return counts.select("*", rate_percent())


def estimate_weekly_rates(
    requests: DataFrame,
    watches: DataFrame,
    weeks: range,
    share: float = 0.3,
    seed: int = 42,
    rule: WatchRule = WatchRule(),
) -> DataFrame:
    """Estimate :func:`compute_weekly_rates` by sampling a fraction (``share``) of the impressions.

    Watches are not sampled, as that would undercount minutes and bias the rate downward. Sampling uses a seeded hash
    of the impression. Duplicate requests have the same hash, so they are counted first and the sampling fraction is
    applied to that count.
    """
    request_counts = (
        _filter_week_range(requests, weeks.start - 1, weeks.stop - 1)
        .groupBy("ts", "user_id", "result_raw")
        .count()
    )
    impression_hash = xxhash64(
        lit(seed), "user_id", "recommended_at", "position", "movie_id"
    )
    uniform_draw = shiftrightunsigned(impression_hash, 11) / 2**53
    impressions = explode_impressions(request_counts, "count").withColumn(
        "taken", floor(col("count") * share + uniform_draw)
    )
    # Keep each list's first impression, even with weight 0, so that a week with an empty sample still gets a row.
    sample = impressions.filter((col("taken") > 0) | (col("position") == 1))
    counts = (
        _label_impressions_by_week(sample, watches, weeks, rule)
        .groupBy("week_start")
        .agg(
            F.sum("taken").alias("sampled_impressions"),
            expr("sum(if(watched_through, taken, 0)) AS sampled_watched_through"),
        )
    )
    return counts.select(
        "*", rate_percent("sampled_watched_through", "sampled_impressions")
    )
