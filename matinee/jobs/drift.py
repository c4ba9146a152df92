"""Jobs that save a training data baseline, test new data for drift and publish the results as gauges."""

from __future__ import annotations

import logging
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import drift
from matinee.runtime import storage
from matinee.runtime.concurrency import run_concurrently
from matinee.runtime.frames import create_local_df, collect_records
from matinee.runtime.scratch import materialize
from matinee.sources.interactions import read_interactions
from matinee.sources.metric_store import GAUGE_SCHEMA, MetricStore
from matinee.sources.replaced_table import (
    current_data_path,
    table_exists,
    replace_table,
)

log = logging.getLogger(__name__)

STATISTICS_SCHEMA = "section string, name string, value double"


class Baseline(NamedTuple):
    """Materialized histograms of the three distributions, and summary records matching ``STATISTICS_SCHEMA``."""

    histograms: DataFrame
    statistics: list[dict[str, Any]]


def _histograms_path(baseline_folder: str) -> str:
    return storage.join(baseline_folder, "histograms")


def _read_histograms(spark: SparkSession, baseline_folder: str) -> DataFrame:
    if not has_baseline(spark, baseline_folder):
        raise FileNotFoundError(f"No drift baseline at {baseline_folder}")
    return spark.read.schema(drift.HISTOGRAM_SCHEMA).parquet(
        current_data_path(spark, _histograms_path(baseline_folder))
    )


def has_baseline(spark: SparkSession, baseline_folder: str) -> bool:
    return table_exists(spark, _histograms_path(baseline_folder))


def save_histograms(counts: DataFrame, baseline_folder: str) -> None:
    """Replace the baseline histograms used by the drift tests. A failed write leaves the previous ones in place."""
    replace_table(drift.build_histograms(counts), _histograms_path(baseline_folder))


def prepare_baseline(interactions: DataFrame) -> Baseline:
    """Eagerly compute a baseline from the interactions without publishing it."""
    counts = materialize(drift.compute_row_counts(interactions))
    histograms = materialize(drift.build_histograms(counts))
    return Baseline(
        histograms,
        collect_records(drift.compute_baseline_statistics(counts, histograms)),
    )


def publish_baseline(baseline: Baseline, baseline_folder: str) -> None:
    """Publish a prepared baseline. A failed histogram write leaves the previous distributions in place."""
    histograms, statistics = baseline
    replace_table(histograms, _histograms_path(baseline_folder))
    storage.write_json(
        histograms.sparkSession,
        storage.join(baseline_folder, "statistics.json"),
        statistics,
    )


def save_baseline(
    interactions: DataFrame, baseline_folder: str
) -> list[dict[str, Any]]:
    """Replace the baseline with the interactions' three full distributions and statistics. Return the statistics."""
    baseline = prepare_baseline(interactions)
    publish_baseline(baseline, baseline_folder)
    return baseline.statistics


def check_drift(
    recent_df: DataFrame,
    baseline_folder: str,
    report_path: str,
    level: float = drift.SIGNIFICANCE_LEVEL,
) -> dict[str, Any]:
    """Test recent interactions for drift against the saved baseline, then write and return the report."""
    spark = recent_df.sparkSession
    baseline = _read_histograms(spark, baseline_folder)
    aligned_df = materialize(
        drift.align_histograms(
            baseline, drift.build_histograms(drift.compute_row_counts(recent_df))
        )
    )
    tests, (sample_sizes,) = run_concurrently(
        spark,
        lambda: collect_records(drift.run_drift_tests(aligned_df, level)),
        lambda: collect_records(drift.compute_sample_sizes(aligned_df)),
    )
    tests.sort(key=lambda test: drift.DISTRIBUTIONS.index(test["distribution"]))
    messages = [test["message"] for test in tests if test["drift_detected"]]
    if messages:
        log.warning("Drift detected: %s", "; ".join(messages))
    report = {
        **sample_sizes,
        "significance_level": level,
        "any_drift": bool(messages),
        "tests": tests,
    }
    storage.write_json(spark, report_path, report)
    return report


def profile(
    spark: SparkSession, data_path: str, baseline_folder: str
) -> list[dict[str, Any]]:
    """Save an interaction table's distributions and statistics as the baseline for drift checks."""
    return save_baseline(read_interactions(spark, data_path), baseline_folder)


def report_drift(
    spark: SparkSession,
    data_path: str,
    baseline_folder: str,
    report_path: str,
    *,
    significance_level: float = drift.SIGNIFICANCE_LEVEL,
) -> dict[str, Any]:
    """Test an interaction table for drift in ratings, user activity and movie popularity, and write the report."""
    return check_drift(
        read_interactions(spark, data_path),
        baseline_folder,
        report_path,
        significance_level,
    )


def publish_drift(
    spark: SparkSession, report_path: str, metrics_folder: str, run_date: date
) -> dict[str, float]:
    """Publish a saved drift report as gauges labelled with the run date. Publish nothing if the report is missing."""
    if not storage.exists(spark, report_path):
        log.warning("No drift report at %s", report_path)
        return {}
    gauges = drift.extract_drift_gauges(storage.read_json(spark, report_path))
    labels = {"date": run_date.isoformat()}
    rows = [
        {"metric": metric, "labels": labels, "value": value}
        for metric, value in gauges.items()
    ]
    MetricStore(spark, metrics_folder).publish(
        create_local_df(spark, rows, GAUGE_SCHEMA).coalesce(1)
    )
    return gauges
