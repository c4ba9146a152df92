"""Reports on the prediction log: latency, catalogue coverage and the lineage of each request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    percentile,
    percentile_approx,
    posexplode_outer,
    try_divide,
    when,
    xxhash64,
)

from matinee.operators.joins import salted_lookup_join
from matinee.operators.log_records import parse_records
from matinee.operators.online_metrics import LATENCY_BUDGET_MS
from matinee.operators.ordering import keep_first
from matinee.runtime.scratch import materialize

TRACED_FIELDS = (
    "model_version",
    "latency_ms",
    "serving_image",
    "feature_schema_version",
    "experiment_id",
    "ab_arm",
)

# 2**14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
_SKETCH_BITS = 14


def _model_version_or_unknown() -> Column:
    return coalesce("model_version", lit("unknown")).alias("model_version")


def _explode_recommended_movies(lines: DataFrame, *fields: str) -> DataFrame:
    """Explode to one row per recommended movie, at least one per record; ``opens_record`` flags each record's first row."""
    items_df = parse_records(lines, "topk", *fields).select(
        "log_file",
        *fields,
        posexplode_outer("topk.item_id").alias("position", "movie_id"),
    )
    return items_df.withColumn("opens_record", coalesce("position", lit(0)) == 0)


def summarize_latency(
    lines: DataFrame, budget_ms: int = LATENCY_BUDGET_MS
) -> DataFrame:
    """Compute exact latency statistics per model version from a histogram of integer milliseconds."""
    latency_df = parse_records(lines, "model_version", "latency_ms").filter(
        isnotnull("latency_ms")
    )
    latency = col("latency_ms")
    frequency = col("count")
    mean = F.sum(latency.cast("double") * frequency) / F.sum(frequency)
    return (
        latency_df.groupBy(_model_version_or_unknown(), latency)
        .count()
        .groupBy("model_version")
        .agg(
            F.sum(frequency).alias("requests"),
            mean.alias("mean_ms"),
            percentile(latency, 0.95, frequency).alias("p95_ms"),
            when(mean > 0, 1000 / mean).otherwise(0).alias("requests_per_second"),
            F.sum(when(latency > budget_ms, frequency).otherwise(0)).alias(
                "slow_requests"
            ),
        )
    )


def summarize_response_times(
    prediction_lines: DataFrame, ab_lines: DataFrame, budget_ms: int = LATENCY_BUDGET_MS
) -> DataFrame:
    """Compute request counts, item counts and exact latency statistics per log and ``model`` (a version or an arm)."""
    predictions_df = parse_records(
        prediction_lines, "model_version", "topk", "latency_ms"
    ).select(
        "log_name",
        _model_version_or_unknown().alias("model"),
        array_size("topk").alias("items"),
        expr("double(latency_ms) AS ms"),
    )
    ab_requests_df = parse_records(
        ab_lines, "model", "success", "n_returned", "response_time_ms"
    ).filter(isnotnull("success"))
    requests_df = predictions_df.union(
        ab_requests_df.select("log_name", "model", "n_returned", "response_time_ms")
    )
    histogram_df = requests_df.groupBy("log_name", "model", "ms").agg(
        count("*").alias("n"), F.sum("items").alias("items")
    )
    latency, frequency = col("ms"), col("n")
    timed_count = F.sum(when(latency.isNotNull(), frequency).otherwise(0))
    return histogram_df.groupBy("log_name", "model").agg(
        F.sum(frequency).alias("requests"),
        timed_count.alias("timed_requests"),
        F.sum("items").alias("items"),
        F.min(latency).alias("min_ms"),
        try_divide(F.sum(latency * frequency), timed_count).alias("mean_ms"),
        percentile(latency, 0.95, frequency).alias("p95_ms"),
        F.max(latency).alias("max_ms"),
        F.sum(when(latency > budget_ms, frequency).otherwise(0)).alias("slow_requests"),
    )


def compute_recommendation_diversity(lines: DataFrame) -> DataFrame:
    """Count the distinct movies recommended per model version and across all versions."""
    per_movie_df = materialize(
        _explode_recommended_movies(lines, "model_version")
        .groupBy(_model_version_or_unknown(), "movie_id")
        .agg(count_if("opens_record").alias("lists"), count("movie_id").alias("items"))
    )
    per_version_df = per_movie_df.groupBy("model_version").agg(
        F.sum("lists").alias("lists"),
        F.sum("items").alias("items"),
        count("movie_id").alias("distinct_movies"),
    )
    return per_version_df.withColumn(
        "overall_distinct_movies", per_movie_df.agg(count_distinct("movie_id")).scalar()
    )


def compute_approx_summary(lines: DataFrame) -> DataFrame:
    """Estimate distinct users, distinct movies and p95 latency per log file, using fixed-size sketches to avoid shuffling IDs."""

    def approx_distinct(value: Column) -> Column:
        # Hash the value first, because the HLL sketch ignores empty strings.
        return hll_sketch_estimate(
            hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS)
        )

    def value_if_first_row(col_name: str) -> Column:
        return when(col("opens_record"), col(col_name))

    return (
        _explode_recommended_movies(lines, "user_id", "latency_ms")
        .groupBy("log_file")
        .agg(
            count_if("opens_record").alias("requests"),
            approx_distinct(value_if_first_row("user_id")).alias("approx_users"),
            approx_distinct(col("movie_id")).alias("approx_movies"),
            percentile_approx(value_if_first_row("latency_ms"), 0.95).alias(
                "approx_p95_ms"
            ),
        )
    )


def trace_requests(
    lines: DataFrame, model_cards: DataFrame, request_ids: DataFrame | None = None
) -> DataFrame:
    """Join each request's first record to its model's training lineage, optionally only for the distinct ``request_ids``."""
    records_df = parse_records(lines, "request_id", "ts", *TRACED_FIELDS).filter(
        isnotnull("request_id")
    )
    if request_ids is not None:
        records_df = salted_lookup_join(
            records_df, request_ids, "request_id", "left_semi"
        )
    first_records_df = keep_first(
        records_df.drop("log_name"), ["request_id"], ["log_file", "line_id"]
    ).selectExpr("request_id", "log_file", "ts AS logged_ts", *TRACED_FIELDS)
    lineage_df = model_cards.selectExpr(
        "model_version",
        "true AS card_found",
        "training_commit",
        "artifact_hash",
        "manifest.window_start",
        "manifest.window_end",
    )
    return salted_lookup_join(first_records_df, lineage_df, "model_version").withColumn(
        "card_found", isnotnull("card_found")
    )
