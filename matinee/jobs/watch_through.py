"""Report the watch-through rate over the whole bronze layer and publish it as a weekly gauge metric."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, expr, lit

from matinee.functions.times import last_complete_week, week_start
from matinee.operators import watch_through
from matinee.operators.interactions import PAIR_KEYS
from matinee.operators.watch_through import WatchRule
from matinee.runtime.concurrency import run_concurrently
from matinee.runtime.scratch import materialize
from matinee.sources.bronze import Bronze, latest_files, sample_files
from matinee.sources.logs import NAIVE_TIMESTAMP_FORMAT
from matinee.sources.metric_store import MetricStore

log = logging.getLogger(__name__)

GAUGE_NAME = "model_watch_through_rate"

_JOIN_SIDES = ("request", "watch")


def _label_impressions(
    requests_df: DataFrame, watches_df: DataFrame, rule: WatchRule
) -> tuple[DataFrame, int]:
    """Return materialized impression labels and the count of events with invalid timestamps, in one scan per input."""
    has_valid_ts = coalesce(watch_through.has_valid_timestamp(), lit(False)).alias(
        "plausible"
    )
    watch_totals_df = materialize(
        watches_df.groupBy(*PAIR_KEYS, has_valid_ts).agg(
            *watch_through.watch_agg_exprs(), count("*").alias("n_rows")
        )
    )
    # Replace an invalid request's results with a single placeholder so it is counted once after the explode.
    results_df = requests_df.select(
        "ts",
        "user_id",
        has_valid_ts,
        expr("if(plausible, result_raw, '-') AS result_raw"),
    )
    impressions_df = watch_through.explode_impressions(results_df, "plausible")
    labelled_df = materialize(
        watch_through.attribute_watches(
            impressions_df, watch_totals_df.filter("plausible"), rule
        )
    )
    row_counts_df = watch_totals_df.selectExpr(
        "if(plausible, 'watches', 'dropped') AS kind", "n_rows"
    ).union(labelled_df.selectExpr("if(plausible, 'impressions', 'dropped')", "1"))
    counts = dict(row_counts_df.groupBy("kind").sum("n_rows").collect())
    if "watches" not in counts:
        raise ValueError("Bronze has no watch events")
    if "impressions" not in counts:
        raise ValueError("Bronze has no request that recommended a movie")
    return labelled_df.filter("plausible").drop("plausible"), counts.get("dropped", 0)


def report_watch_through(
    spark: SparkSession,
    bronze_folder: str,
    detail_path: str,
    *,
    rule: WatchRule = WatchRule(),
    newest_files: int | None = None,
) -> DataFrame:
    """Label every impression, write the labelled rows as CSV and return a one-row summary.

    Corrupt files are skipped and counted. ``newest_files`` limits the read to the latest N files per event type.
    """
    bronze = Bronze(spark, bronze_folder, skip_unreadable=True)
    requests_df, watches_df = (
        bronze.read(
            event_type,
            (
                None
                if newest_files is None
                else latest_files(bronze.files(event_type), newest_files)
            ),
        )
        for event_type in _JOIN_SIDES
    )
    (labelled_df, rows_dropped), *unreadable_counts = run_concurrently(
        spark,
        lambda: _label_impressions(requests_df, watches_df, rule),
        *(partial(bronze.count_unreadable, event_type) for event_type in _JOIN_SIDES),
    )
    n_unreadable = sum(unreadable_counts)
    writer = labelled_df.write.mode("overwrite").options(
        header=True, escape='"', timeZone="UTC"
    )
    summary_df, _ = run_concurrently(
        spark,
        lambda: watch_through.summarize_watch_through(labelled_df),
        lambda: writer.csv(detail_path, timestampFormat=NAIVE_TIMESTAMP_FORMAT),
    )
    if n_unreadable:
        log.warning("Skipped %d unreadable files in %s", n_unreadable, bronze_folder)
    return summary_df.selectExpr(
        "*", f"{rows_dropped}L AS rows_dropped", f"{n_unreadable}L AS unreadable_files"
    )


def publish_weekly_watch_through(
    spark: SparkSession,
    bronze_folder: str,
    metrics_folder: str,
    run_date: date,
    *,
    rule: WatchRule = WatchRule(),
    backfill: bool = False,
    file_share: float | None = None,
) -> DataFrame:
    """Publish the watch-through gauge for the last complete week, or for every complete week with ``backfill``.

    ``file_share`` samples a random fraction of the files. This is cheaper on a large bronze layer, but it misses
    some watches of the sampled impressions and so underestimates the rate.
    """
    last_week = last_complete_week(run_date)
    weeks = range(0 if backfill else last_week, last_week + 1)
    period = (week_start(weeks.start - 1), week_start(weeks.stop))
    bronze = Bronze(spark, bronze_folder, skip_unreadable=True, period=period)
    requests_df, watches_df = (
        bronze.read(
            event_type,
            (
                None
                if file_share is None
                else sample_files(bronze.files(event_type), file_share)
            ),
        )
        for event_type in _JOIN_SIDES
    )
    rates_df = materialize(
        watch_through.compute_weekly_rates(requests_df, watches_df, weeks, rule)
    )
    MetricStore(spark, metrics_folder).publish(
        rates_df.selectExpr(
            f"'{GAUGE_NAME}' AS metric",
            "map('week', string(week_start)) AS labels",
            "rate_percent AS value",
        )
    )
    return rates_df
