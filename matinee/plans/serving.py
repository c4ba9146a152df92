"""Named queries for serving recommendation requests and analysing the prediction log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs import serving
from matinee.operators import prediction_log
from matinee.plans import inputs
from matinee.plans.inputs import CHALLENGER_VERSION, HYBRID_VERSION, SVD_VERSION
from matinee.runtime import storage
from matinee.runtime.scratch import create_scratch_dir
from matinee.sources.tables import table_path


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate pending requests, normalising the valid ones and assigning an error code to the rest."""
    requests_df = serving.screen_requests(
        spark, table_path(data_dir, "serve_requests"), create_scratch_dir(spark, "logs")
    )
    return inputs.flatten_list_columns(
        requests_df.drop("ts", "raw_user_id", "params"), ",", "unexpected_params"
    )


def batch_recommend(
    spark: SparkSession, data_dir: str, version: str = HYBRID_VERSION
) -> DataFrame:
    """Return a response for each pending request, containing either recommendations or an error code."""
    requests_path = table_path(data_dir, "serve_requests")
    logs_dir = create_scratch_dir(spark, "logs")
    return serving.recommend(
        spark, requests_path, data_dir, logs_dir, version=version
    ).selectExpr(
        "request_no",
        "if(accepted, 200, 400) AS http_status",
        "error_code",
        "user_id",
        "array_join(recommendations, ',') AS recommendations",
        "array_size(recommendations) AS n_returned",
    )


def ab_recommend(
    spark: SparkSession,
    data_dir: str,
    version_a: str = HYBRID_VERSION,
    version_b: str = CHALLENGER_VERSION,
) -> DataFrame:
    """Serve each valid request with the model for the user's A/B arm, and return the experiment log records."""
    requests_path = table_path(data_dir, "serve_requests")
    logs_dir = create_scratch_dir(spark, "logs")
    experiment_log_df = serving.recommend_by_arm(
        spark, requests_path, data_dir, version_a, version_b, logs_dir
    )
    return inputs.flatten_list_columns(
        experiment_log_df, ",", "recommendations"
    ).selectExpr(
        "request_no",
        "timestamp AS ts",
        "user_id",
        "model",
        "n_requested",
        "n_returned",
        "recommendations",
    )


def serving_latency_report(
    spark: SparkSession,
    data_dir: str,
    version_a: str = HYBRID_VERSION,
    version_b: str = CHALLENGER_VERSION,
) -> DataFrame:
    """Serve pending requests in both single-model and A/B mode, and report the logged latencies."""
    requests_path = table_path(data_dir, "serve_requests")
    logs_dir = create_scratch_dir(spark, "logs")
    serving.recommend(spark, requests_path, data_dir, logs_dir, version=version_a)
    serving.recommend_by_arm(
        spark, requests_path, data_dir, version_a, version_b, logs_dir
    )
    return serving.report_latency(spark, logs_dir)


def model_inference_time(
    spark: SparkSession,
    data_dir: str,
    versions: Sequence[str] = (SVD_VERSION, HYBRID_VERSION, CHALLENGER_VERSION),
) -> DataFrame:
    """Measure each released model's mean and tail inference time per list, and its throughput, over all its users."""
    report_path = storage.join(create_scratch_dir(spark, "inference"), "report.json")
    return serving.time_models(spark, data_dir, report_path, versions=versions)


def trace_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage of each served request: log file, model version, training commit and training window."""
    return serving.trace(spark, table_path(data_dir, "service_logs"), data_dir).requests


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise serving latency per model version against the 600 ms budget."""
    return prediction_log.summarize_latency(
        inputs.read_service_log(spark, data_dir, "prediction")
    )


def recommendation_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct movies recommended by each model version in the prediction log."""
    return prediction_log.compute_recommendation_diversity(
        inputs.read_service_log(spark, data_dir, "prediction")
    )


def approx_serving_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, catalogue coverage and tail latency for each daily log file."""
    return prediction_log.compute_approx_summary(
        inputs.read_service_log(spark, data_dir, "prediction")
    )
