"""A/B experiment metrics and significance tests computed from the service logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from matinee.functions import arms
from matinee.jobs import experiments as experiment_jobs
from matinee.operators import experiments, online_metrics, tracking
from matinee.operators.watch_through import WatchRule
from matinee.plans.inputs import read_service_log
from matinee.runtime import storage
from matinee.runtime.scratch import create_scratch_dir
from matinee.sources.bronze import Bronze
from matinee.sources.logs import read_archive
from matinee.sources.tables import table_path


def load_served_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per movie served by a successful experiment request."""
    detail_columns = ("n_requested", "n_returned", "response_time_ms")
    items_df = tracking.explode_served_items(
        read_service_log(spark, data_dir, "ab"),
        "timestamp",
        "user_id",
        "model",
        *detail_columns,
    )
    return items_df.selectExpr(
        "line_id",
        "position",
        "timestamp AS ts",
        "user_id",
        "model",
        "movie_id",
        *detail_columns,
    )


def load_response_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the interaction, impression, watch and feedback events into one typed DataFrame."""
    log_lines_df = read_archive(spark, table_path(data_dir, "service_logs"))
    return tracking.parse_response_events(
        log_lines_df.filter(
            col("log_name").isin(*tracking.LOG_NAME_BY_EVENT_TYPE.values())
        )
    )


def _load_arm_metrics(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return online_metrics.compute_arm_metrics(
        read_service_log(spark, data_dir, "ab"),
        read_service_log(spark, data_dir, "interaction"),
        k,
    )


def click_through_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate (CTR) of recommended movies, per arm and overall."""
    return _load_arm_metrics(spark, data_dir).select(
        "model", "impressions", "clicked", "ctr_percent"
    )


def online_precision_at_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Compute precision@k of the served lists from user interactions, per arm and overall."""
    return _load_arm_metrics(spark, data_dir, k).select(
        "model", "lists", "avg_precision", "std_precision"
    )


def online_ndcg_at_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Compute NDCG@k of the served lists from user interactions, per arm and overall."""
    return _load_arm_metrics(spark, data_dir, k).select(
        "model", "lists", "avg_ndcg", "std_ndcg"
    )


def assign_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assigned arm and request count for each user who requested recommendations."""
    request_counts_df = (
        Bronze(spark, data_dir)
        .read("request")
        .groupBy("user_id")
        .agg(count("*").alias("requests"))
    )
    return request_counts_df.withColumn("model", arms.assign_arm("user_id"))


def longest_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest logged watch for each user-movie pair, as used for per-arm watch-through."""
    return online_metrics.get_longest_watches(
        read_service_log(spark, data_dir, "watch")
    ).drop("line_id")


def arm_watch_through(
    spark: SparkSession, data_dir: str, rule: WatchRule = WatchRule()
) -> DataFrame:
    """Compute the watch-through rate per arm and overall from the impression and watch logs."""
    impressions_df = read_service_log(spark, data_dir, "impression")
    watches_df = read_service_log(spark, data_dir, "watch")
    return online_metrics.compute_arm_watch_through(impressions_df, watches_df, rule)


def compare_watch_through(
    spark: SparkSession, data_dir: str, rule: WatchRule = WatchRule()
) -> DataFrame:
    """Compare watch-through rates between arms and report which arm performs better."""
    logs_path = table_path(data_dir, "service_logs")
    return experiment_jobs.compare_watch_through(spark, logs_path, logs_path, rule=rule)


def arm_request_stats(
    spark: SparkSession, data_dir: str, since: datetime | None = None
) -> DataFrame:
    """Compute request volume, success rate, latency and list length per arm."""
    return online_metrics.compute_arm_request_stats(
        read_service_log(spark, data_dir, "ab"), since
    )


def assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether every user was served by exactly one arm."""
    return online_metrics.audit_arm_assignments(read_service_log(spark, data_dir, "ab"))


def latency_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test on the difference in response time between arms."""
    return experiments.latency_t_test(
        online_metrics.compute_arm_latency_moments(
            read_service_log(spark, data_dir, "ab")
        )
    )


def ctr_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a z-test on the difference in click-through rate between arms."""
    return experiments.ctr_z_test(_load_arm_metrics(spark, data_dir))


def ranking_t_test(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Run t-tests on the differences in per-list precision and NDCG between arms."""
    return experiments.ranking_t_test(_load_arm_metrics(spark, data_dir, k))


def experiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the experiment report and return its key metrics and deployment decision."""
    logs_path = table_path(data_dir, "service_logs")
    report_path = storage.join(create_scratch_dir(spark, "experiment"), "report.json")
    return experiment_jobs.report_experiment(
        spark, logs_path, logs_path, report_path
    ).select(
        *("users", "requests_a", "requests_b", "assignment_passed"),
        *("ctr_percent_a", "ctr_percent_b", "precision_a", "precision_b"),
        *("ctr_p_value", "latency_p_value", "faster_arm", "fields_logged", "decision"),
    )
