"""Data drift queries that compare recent training data against an older baseline."""

from __future__ import annotations

from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.jobs import drift as drift_jobs
from matinee.operators import drift
from matinee.plans import inputs
from matinee.plans.inputs import DRIFT_CUTOFF
from matinee.runtime import storage
from matinee.runtime.frames import create_local_df
from matinee.runtime.scratch import create_scratch_dir
from matinee.sources.metric_store import MetricStore
from matinee.sources.tables import table_path


def _split_at_cutoff(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    interactions = inputs.interactions(spark, data_dir)
    return interactions.filter(col("ts") < cutoff), interactions.filter(
        col("ts") >= cutoff
    )


def _compare_distributions(
    spark: SparkSession, data_dir: str, cutoff: datetime, distribution: str
) -> DataFrame:
    split_dfs = _split_at_cutoff(spark, data_dir, cutoff)
    return drift.align_histograms(
        *(
            drift.build_histograms(drift.compute_row_counts(df, [distribution]))
            for df in split_dfs
        )
    )


def compute_baseline_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training data, save the profile as a drift baseline and return its statistics."""
    statistics = drift_jobs.profile(
        spark,
        table_path(data_dir, "interactions"),
        create_scratch_dir(spark, "baseline"),
    )
    return create_local_df(spark, statistics, drift_jobs.STATISTICS_SCHEMA)


def drift_ratings_ks(
    spark: SparkSession, data_dir: str, cutoff: datetime = DRIFT_CUTOFF
) -> DataFrame:
    """Run a Kolmogorov-Smirnov test for drift in the rating distribution."""
    return drift.run_ks_tests(
        _compare_distributions(spark, data_dir, cutoff, drift.RATING)
    ).drop("distribution")


def drift_activity_ks(
    spark: SparkSession, data_dir: str, cutoff: datetime = DRIFT_CUTOFF
) -> DataFrame:
    """Run a Kolmogorov-Smirnov test for drift in the number of interactions per user."""
    return drift.run_ks_tests(
        _compare_distributions(spark, data_dir, cutoff, drift.USER_ACTIVITY)
    ).drop("distribution")


def drift_popularity_psi(
    spark: SparkSession, data_dir: str, cutoff: datetime = DRIFT_CUTOFF
) -> DataFrame:
    """Compute the population stability index (PSI) of interactions per movie, with one row per bin."""
    return drift.compute_psi(
        _compare_distributions(spark, data_dir, cutoff, drift.MOVIE_POPULARITY)
    ).drop("distribution")


def _run_drift_check(
    spark: SparkSession, data_dir: str, cutoff: datetime, level: float
) -> tuple[dict[str, Any], str]:
    scratch_dir = create_scratch_dir(spark, "drift")
    baseline_dir = storage.join(scratch_dir, "baseline")
    report_path = storage.join(scratch_dir, "drift_report.json")
    baseline_df, recent_df = _split_at_cutoff(spark, data_dir, cutoff)
    drift_jobs.save_histograms(drift.compute_row_counts(baseline_df), baseline_dir)
    return (
        drift_jobs.check_drift(recent_df, baseline_dir, report_path, level),
        report_path,
    )


def drift_report(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DRIFT_CUTOFF,
    level: float = drift.SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run all three drift tests against a saved baseline and return the report, with one row per test."""
    report, _ = _run_drift_check(spark, data_dir, cutoff, level)
    schema = (
        "test string, statistic double, p_value double, drift_detected boolean, message string, "
        "baseline_rows bigint, recent_rows bigint, any_drift boolean"
    )
    return create_local_df(
        spark, [{**report, **test_result} for test_result in report["tests"]], schema
    )


def drift_gauges(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DRIFT_CUTOFF,
    run_date: date = inputs.MONITORING_DATE,
) -> DataFrame:
    """Publish the drift report to a metric store and read the gauges back."""
    _, report_path = _run_drift_check(spark, data_dir, cutoff, drift.SIGNIFICANCE_LEVEL)
    metrics_dir = create_scratch_dir(spark, "metrics")
    drift_jobs.publish_drift(spark, report_path, metrics_dir, run_date)
    return (
        MetricStore(spark, metrics_dir)
        .gauges()
        .selectExpr("metric", "date(labels.date) AS label_date", "value")
    )
