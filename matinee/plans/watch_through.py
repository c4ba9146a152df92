"""Watch-through metrics from the bronze layer: how often users watch the movies recommended to them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matinee.functions.times import last_complete_week
from matinee.jobs.watch_through import (
    publish_weekly_watch_through,
    report_watch_through,
)
from matinee.operators import watch_through
from matinee.operators.watch_through import WatchRule
from matinee.plans.inputs import MONITORING_DATE
from matinee.runtime.scratch import create_scratch_dir
from matinee.sources.bronze import Bronze


def explode_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each served recommendation list into one impression per movie."""
    return watch_through.explode_impressions(Bronze(spark, data_dir).read("request"))


def watch_minutes(
    spark: SparkSession, data_dir: str, rule: WatchRule = WatchRule()
) -> DataFrame:
    """Aggregate watch minutes and first and last timestamps per user and movie, flagging totals that qualify."""
    totals_df = watch_through.aggregate_watches(Bronze(spark, data_dir).read("watch"))
    return totals_df.withColumn("qualified", rule.is_long_enough("watch_minutes"))


def attribute_watch_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each impression with whether, when and for how long the user went on to watch the movie."""
    bronze = Bronze(spark, data_dir)
    return watch_through.label_impressions(bronze.read("request"), bronze.read("watch"))


def watch_through_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall watch-through rate (impressions watched for at least 20 minutes) and related metrics."""
    return report_watch_through(
        spark, data_dir, create_scratch_dir(spark, "watch-through")
    ).drop("unreadable_files")


def weekly_watch_through(
    spark: SparkSession, data_dir: str, run_date: date = MONITORING_DATE
) -> DataFrame:
    """Publish and return the watch-through rate for the last complete week."""
    return publish_weekly_watch_through(
        spark, data_dir, create_scratch_dir(spark, "metrics"), run_date
    )


def weekly_watch_through_backfill(
    spark: SparkSession, data_dir: str, run_date: date = MONITORING_DATE
) -> DataFrame:
    """Publish and return the watch-through rate for every complete week."""
    return publish_weekly_watch_through(
        spark, data_dir, create_scratch_dir(spark, "metrics"), run_date, backfill=True
    )


def sampled_watch_through(
    spark: SparkSession, data_dir: str, run_date: date = MONITORING_DATE
) -> DataFrame:
    """Return an unbiased estimate of the last complete week's rate from a 30% sample of its impressions."""
    bronze = Bronze(spark, data_dir)
    week = last_complete_week(run_date)
    return watch_through.estimate_weekly_rates(
        bronze.read("request"), bronze.read("watch"), range(week, week + 1)
    )
