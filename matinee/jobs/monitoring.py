"""Export gauges from the metric store to a monitoring system."""

from __future__ import annotations

from pyspark.sql import SparkSession

from matinee.runtime import storage
from matinee.runtime.frames import collect_records
from matinee.sources.metric_store import MetricStore


def export_gauges(spark: SparkSession, metrics_folder: str, output_path: str) -> None:
    """Write all gauges to a single file in the Prometheus text format.

    Gauges are collected to the driver, as there are only a few dozen per day of monitoring.
    """
    lines = sorted(
        gauge["line"]
        for gauge in collect_records(MetricStore(spark, metrics_folder).exposition())
    )
    storage.write_text(spark, output_path, "".join(f"{line}\n" for line in lines))
