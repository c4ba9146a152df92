"""Per-arm A/B test metrics from the experiment logs: clicks, ranking quality, watch-through, volume and assignment.

Most results have a row for 'A', 'B' and 'all'. Only responses labelled with an arm are attributed to that arm,
while 'all' uses every response, so it is not the sum of the arms.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    log2,
    min_by,
    sqrt,
    struct,
    when,
)

from matinee.functions.arms import VARIANTS
from matinee.functions.numbers import (
    divide_half_even,
    zero_if_null,
    percent,
    population_variance,
    safe_divide,
    round_half_even,
)
from matinee.functions.times import as_utc, utc_date
from matinee.operators.interactions import PAIR_KEYS
from matinee.operators.joins import salted_lookup_join, union_by_name
from matinee.operators.log_records import parse_records
from matinee.operators.ordering import keep_last
from matinee.operators.tracking import parse_event_records, explode_served_items
from matinee.operators.watch_through import WatchRule
from matinee.runtime.frames import create_local_df

SCOPES = (*VARIANTS, "all")
LATENCY_BUDGET_MS = 600
# NDCG relevance gain for each response type.
WATCH_GAIN, CLICK_GAIN, OTHER_GAIN = GAINS = (1.0, 0.5, 0.3)


def _group_by_model(df: DataFrame, models: Sequence[str]) -> GroupedData:
    """Group by the given models, adding a placeholder row for each so that all of them appear in the result."""
    placeholder_df = create_local_df(
        df.sparkSession, [{"model": model} for model in models], "model string"
    )
    return union_by_name(
        [df.filter(col("model").isin(*models)), placeholder_df]
    ).groupBy("model")


def _arm_or_null() -> Column:
    return when(col("model").isin(*VARIANTS), col("model"))


def sample_moments(value: Column) -> Column:
    """Aggregate the inputs of a t-test into a struct: ``n``, ``mean`` and the population ``variance``."""
    return struct(
        count(value).alias("n"),
        zero_if_null(avg(value)).alias("mean"),
        population_variance(value).alias("variance"),
    )


def _join_item_responses(
    request_lines: DataFrame, interaction_lines: DataFrame
) -> DataFrame:
    """Return served items with ``clicked`` and ``gain``, once for the list's arm and once for 'all'."""
    interaction_type = col("interaction_type")
    gain = (
        when(interaction_type == "watch", WATCH_GAIN)
        .when(interaction_type == "click", CLICK_GAIN)
        .otherwise(OTHER_GAIN)
    )

    def aggregate_responses(condition: Column) -> Column:
        clicked = bool_or(when(condition, interaction_type == "click"))
        return struct(
            clicked.alias("clicked"), F.max(when(condition, gain)).alias("gain")
        )

    responses_df = (
        parse_event_records(
            interaction_lines, "interaction", "model", "interaction_type"
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            *(aggregate_responses(col("model") == arm).alias(arm) for arm in VARIANTS),
            aggregate_responses(lit(True)).alias("overall"),
        )
    )
    items_df = salted_lookup_join(
        explode_served_items(request_lines, "user_id", "model"), responses_df, PAIR_KEYS
    )
    # Items without a response add no gain, so drop them, except at position 1 so that every list is still counted.
    filtered_df = items_df.filter(
        isnotnull("overall") | (col("position") == 1)
    ).withColumn("arm", _arm_or_null())
    unpivot_expr = (
        "stack(2, arm, if(arm = 'A', A, B), 'all', overall) AS (model, response)"
    )
    return filtered_df.selectExpr("line_id", "length", "position", unpivot_expr).select(
        "line_id", "length", "position", "model", "response.*"
    )


def compute_list_metrics(
    request_lines: DataFrame, interaction_lines: DataFrame, k: int = 10
) -> DataFrame:
    """Compute each served list's clicks, and its hits, precision and NDCG at ``k``, for its arm and for 'all'.

    Responses count regardless of their timestamp. The ideal DCG is computed from the list's own gains.
    """
    gain = when(col("position") <= k, col("gain"))
    cumulative_discounts = lit(
        [0.0, *accumulate(1 / math.log2(position + 1) for position in range(1, k + 1))]
    )
    # In the ideal ranking, the items at or above each gain level occupy the top positions.
    ideal_dcg = sum(
        (level - lower_level)
        * get(cumulative_discounts, count_if(gain >= level).cast("int"))
        for level, lower_level in zip(GAINS, (*GAINS[1:], 0.0))
    )
    return (
        _join_item_responses(request_lines, interaction_lines)
        .groupBy("line_id", "model", "length")
        .agg(
            count_if("clicked").alias("clicked"),
            count(gain).alias("hits"),
            (count(gain) / k).alias("precision"),
            F.round(
                safe_divide(F.sum(gain / log2(col("position") + 1)), ideal_dcg), 14
            ).alias("ndcg"),
        )
    )


def compute_arm_metrics(
    request_lines: DataFrame, interaction_lines: DataFrame, k: int = 10
) -> DataFrame:
    """Compute CTR, precision and NDCG per scope: rounded for reports, and as moments for significance tests."""
    totals_df = _group_by_model(
        compute_list_metrics(request_lines, interaction_lines, k), SCOPES
    ).agg(
        count("length").alias("lists"),
        zero_if_null(F.sum("length")).alias("impressions"),
        zero_if_null(F.sum("clicked")).alias("clicked"),
        F.sum("hits").alias("hits"),
        *(
            sample_moments(col(metric)).alias(metric)
            for metric in ("precision", "ndcg")
        ),
    )
    return totals_df.withColumns(
        {
            "ctr_percent": zero_if_null(percent(col("clicked"), col("impressions"))),
            "avg_precision": zero_if_null(
                divide_half_even(col("hits") * 10_000, col("lists") * k) / 10_000
            ),
            "std_precision": round_half_even(sqrt("precision.variance"), 4),
            "avg_ndcg": round_half_even(col("ndcg.mean"), 4),
            "std_ndcg": round_half_even(sqrt("ndcg.variance"), 4),
        }
    )


def get_longest_watches(watch_lines: DataFrame) -> DataFrame:
    """Return the longest watch for each user-movie pair, breaking ties by the first logged."""
    watches_df = parse_event_records(
        watch_lines, "watch", "timestamp", "watch_duration_minutes"
    ).selectExpr(
        *PAIR_KEYS,
        "timestamp AS watched_at",
        "watch_duration_minutes AS minutes",
        "line_id",
    )
    return keep_last(watches_df.dropna(), PAIR_KEYS, ["minutes", -col("line_id")])


def compute_arm_watch_through(
    impression_lines: DataFrame,
    watch_lines: DataFrame,
    rule: WatchRule = WatchRule(),
    allow_earlier: bool = True,
) -> DataFrame:
    """Compute watch-through per scope, labelling each impression by the longest watch of its user-movie pair.

    If ``allow_earlier`` is true, a watch from before the impression counts as within the window.
    """
    impressions_df = parse_event_records(
        impression_lines, "recommendation", "timestamp", "model"
    ).filter(isnotnull("timestamp"))
    long_watches_df = (
        get_longest_watches(watch_lines)
        .filter(rule.is_long_enough("minutes"))
        .drop("line_id")
    )
    scoped_df = salted_lookup_join(
        impressions_df, long_watches_df, PAIR_KEYS
    ).withColumn("model", explode(array(_arm_or_null(), lit("all"))))
    impression_count = count("timestamp")
    watched_count = count("minutes")
    in_window_count = count_if(
        rule.is_in_window("timestamp", "watched_at", allow_earlier)
    )
    return _group_by_model(scoped_df, SCOPES).agg(
        impression_count.alias("impressions"),
        watched_count.alias("watched"),
        in_window_count.alias("watched_in_window"),
        zero_if_null(percent(watched_count, impression_count)).alias(
            "watch_rate_percent"
        ),
        zero_if_null(percent(in_window_count, impression_count)).alias("wtr_percent"),
        zero_if_null(round_half_even(avg("minutes"), 2)).alias("avg_watch_minutes"),
    )


def _value_if_successful(col_name: str) -> Column:
    return when(col("success"), col(col_name))


def compute_arm_request_stats(
    request_lines: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Compute volume, success rate, latency and list length per arm, optionally from the reset time ``since``."""
    requests_df = parse_records(
        request_lines, "timestamp", "model", "success", "response_time_ms", "n_returned"
    )
    if since is not None:
        requests_df = requests_df.filter(col("timestamp") >= as_utc(since))
    total_count = count("success")
    success_count = count_if("success")
    return _group_by_model(requests_df, VARIANTS).agg(
        total_count.alias("total_requests"),
        success_count.alias("successful_requests"),
        (total_count - success_count).alias("failed_requests"),
        zero_if_null(percent(success_count, total_count)).alias("success_percent"),
        zero_if_null(
            round_half_even(avg(_value_if_successful("response_time_ms")), 2)
        ).alias("avg_response_ms"),
        zero_if_null(round_half_even(avg(_value_if_successful("n_returned")), 2)).alias(
            "avg_items"
        ),
    )


def compute_arm_latency_moments(request_lines: DataFrame) -> DataFrame:
    """Compute the moments of each arm's response times over successful requests, as ``latency``."""
    requests_df = parse_records(request_lines, "model", "success", "response_time_ms")
    return _group_by_model(requests_df, VARIANTS).agg(
        sample_moments(_value_if_successful("response_time_ms")).alias("latency")
    )


def compute_daily_arm_counters(request_lines: DataFrame) -> DataFrame:
    """Aggregate requests, failures and latency per arm and UTC day. Also supports streaming DataFrames."""
    requests_df = parse_records(
        request_lines, "timestamp", "model", "success", "response_time_ms"
    )
    latency = _value_if_successful("response_time_ms")
    return (
        requests_df.filter(
            col("model").isin(*VARIANTS) & isnotnull("success") & isnotnull("timestamp")
        )
        .groupBy("model", utc_date("timestamp").alias("request_date"))
        .agg(
            count("*").alias("total_requests"),
            count_if(~col("success")).alias("failed_requests"),
            avg(latency).alias("avg_response_ms"),
            count_if(latency > LATENCY_BUDGET_MS).alias("slow_requests"),
        )
    )


def audit_arm_assignments(request_lines: DataFrame) -> DataFrame:
    """Return one row reporting whether every user was served by a single arm, as a valid experiment requires."""
    successful_df = parse_records(request_lines, "user_id", "model", "success").filter(
        "success"
    )
    per_user_df = (
        successful_df.dropna(subset=["user_id", "model"])
        .groupBy("user_id")
        .agg(
            *(count_if(col("model") == arm).alias(arm) for arm in VARIANTS),
            (count_distinct("model") > 1).alias("inconsistent"),
        )
    )
    return per_user_df.agg(
        count("*").alias("users"),
        *(count_if(col(arm) > 0).alias(f"users_{arm.lower()}") for arm in VARIANTS),
        *(
            zero_if_null(F.sum(arm)).alias(f"requests_{arm.lower()}")
            for arm in VARIANTS
        ),
        count_if("inconsistent").alias("inconsistent_users"),
        (count_if("inconsistent") == 0).alias("passed"),
    )


def get_logged_fields(request_lines: DataFrame) -> DataFrame:
    """Return one row listing the non-null analysis fields in the first successful record of arm A, or else B."""
    fields = ("user_id", "model", "recommendations", "timestamp")
    successful_df = parse_records(request_lines, "success", *fields).filter(
        col("success") & col("model").isin(*VARIANTS)
    )
    present_fields = concat_ws(",", *(when(isnotnull(name), name) for name in fields))
    return successful_df.agg(
        min_by(present_fields, struct("model", "line_id")).alias("fields_logged")
    )
