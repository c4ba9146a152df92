"""Jobs that analyse an A/B experiment from its logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import experiments, online_metrics
from matinee.operators.watch_through import WatchRule
from matinee.runtime import storage
from matinee.runtime.frames import create_local_df, collect_records
from matinee.sources.logs import read_log


def report_experiment(
    spark: SparkSession,
    request_log: str,
    interaction_log: str,
    report_path: str,
    *,
    significance_level: float = experiments.SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Write the assignment check, both significance tests, confidence intervals and a deployment decision as JSON."""
    report_df = experiments.build_experiment_report(
        read_log(spark, request_log, "ab", required=True),
        read_log(spark, interaction_log, "interaction"),
        significance_level,
    )
    (report,) = collect_records(report_df)
    storage.write_json(spark, report_path, report)
    return create_local_df(spark, [report], report_df.schema)


def compare_watch_through(
    spark: SparkSession,
    impression_log: str,
    watch_log: str,
    *,
    rule: WatchRule = WatchRule(),
) -> DataFrame:
    """Compare watch-through rates between the arms and report the winning arm."""
    impressions = read_log(spark, impression_log, "impression")
    watches = read_log(spark, watch_log, "watch")
    return experiments.compare_watch_through(
        online_metrics.compute_arm_watch_through(impressions, watches, rule)
    )
