from __future__ import annotations

from collections import Counter
from datetime import date

import numpy as np
import pytest

from matinee.jobs import drift as jobs
from matinee.operators import drift
from matinee.sources.metric_store import MetricStore
from tests.builders import make_df, single_row, ratings, rows_of


def compare_histograms(spark, baseline, recent):
    histograms = (
        [("d", value, n) for value, n in Counter(values).items()]
        for values in (baseline, recent)
    )
    return drift.align_histograms(
        *(make_df(spark, drift.HISTOGRAM_SCHEMA, histogram) for histogram in histograms)
    )


def test_ks_test_handles_tied_values(spark):
    shifted = single_row(
        drift.run_ks_tests(compare_histograms(spark, [1, 2, 2, 3], [2, 2, 3, 3]))
    )
    assert (shifted["ks_statistic"], shifted["mean_shift"]) == (0.25, 0.5)
    assert (
        single_row(drift.run_ks_tests(compare_histograms(spark, [1, 2], [1, 2, 1, 2])))[
            "p_value"
        ]
        == 1
    )
    assert (
        single_row(drift.run_ks_tests(compare_histograms(spark, [1] * 50, [2] * 50)))[
            "p_value"
        ]
        == 0
    )


def test_high_cardinality_ratings_stay_partitioned_and_give_exact_statistics(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    baseline, recent = (
        np.sort(np.random.default_rng(size).normal(3, 0.002, size))
        for size in (1000, 700)
    )
    aligned_df = compare_histograms(spark, baseline.tolist(), recent.tolist())
    assert aligned_df.selectExpr("spark_partition_id()").distinct().count() > 1
    cdfs = [
        np.searchsorted(sample, [*baseline, *recent], "right") / len(sample)
        for sample in (baseline, recent)
    ]
    assert single_row(drift.run_ks_tests(aligned_df))["ks_statistic"] == pytest.approx(
        np.abs(cdfs[0] - cdfs[1]).max()
    )

    statistics = jobs.save_baseline(
        ratings(spark, [("u", "m", rating) for rating in baseline.tolist()]),
        str(tmp_path),
    )
    actual = {
        row["name"]: row["value"]
        for row in statistics
        if row["section"] == drift.RATING
    }
    expected = {
        f"p{percentile}": np.percentile(baseline, percentile)
        for percentile in drift.PERCENTILES
    }
    expected |= {
        "median": np.median(baseline),
        "mean": baseline.mean(),
        "std": baseline.std(ddof=1),
    }
    assert actual == pytest.approx(expected, rel=1e-10)


def test_psi_excludes_out_of_range_values_from_bins_but_not_from_total(spark):
    bins = rows_of(
        drift.compute_psi(
            compare_histograms(spark, range(1, 11), [1, 1, 2, 5, 10, 12])
        ),
        "bin",
        "recent_share",
        "psi",
    )
    assert [share * 6 for _, share, _ in bins] == pytest.approx(
        [2, 1, 0, 0, 1, 0, 0, 0, 0, 1], abs=1e-5
    )
    assert bins[0][2] == pytest.approx(7.290778)


def test_psi_puts_constant_baseline_in_middle_bin(spark):
    bins = rows_of(
        drift.compute_psi(compare_histograms(spark, [4, 4], [4])),
        "bin",
        "baseline_share",
        "drift_level",
    )
    assert bins == [(i, 1 if i == 5 else 1e-6, "no_drift") for i in range(10)]


@pytest.mark.parametrize("sides", [([], [1]), ([1], [])])
def test_drift_tests_are_skipped_when_either_sample_is_empty(spark, sides):
    assert drift.run_ks_tests(compare_histograms(spark, *sides)).isEmpty()
    assert drift.compute_psi(compare_histograms(spark, *sides)).isEmpty()


@pytest.mark.parametrize(("triples", "defined"), [([], 3), ([("u", "m", None)], 13)])
def test_undefined_statistics_are_null(spark, tmp_path, triples, defined):
    statistics = jobs.save_baseline(ratings(spark, triples), str(tmp_path))
    assert len(statistics) == 21 + len(triples)
    assert sum(row["value"] is not None for row in statistics) == defined


def test_publishing_drift_report_as_gauges_is_idempotent_per_date(spark, tmp_path):
    baseline_path, report_path, metrics_path = (
        str(tmp_path / name) for name in ("baseline", "report.json", "metrics")
    )
    assert jobs.publish_drift(spark, report_path, metrics_path, date(2025, 4, 1)) == {}
    baseline_df, recent_df = (
        ratings(spark, [(f"u{user}", "m", rating) for user in range(4)])
        for rating in (2, 5)
    )
    with pytest.raises(FileNotFoundError):
        jobs.check_drift(recent_df, baseline_path, report_path)
    jobs.save_baseline(baseline_df, baseline_path)
    assert not jobs.check_drift(recent_df, baseline_path, report_path, level=0.01)[
        "any_drift"
    ]
    report = jobs.check_drift(recent_df, baseline_path, report_path)
    assert [test["message"] for test in report["tests"]] == [
        "Rating distribution has drifted",
        None,
        None,
    ]
    for day in (1, 2, 2):
        gauges = jobs.publish_drift(
            spark, report_path, metrics_path, date(2025, 4, day)
        )
    assert (
        gauges["data_drift_detected"],
        gauges["data_drift_rating_mean_shift_pct"],
    ) == (1, 150)
    assert MetricStore(spark, metrics_path).gauges().count() == 2 * 22


def test_failed_write_does_not_create_or_corrupt_baseline(spark, tmp_path):
    baseline_path = str(tmp_path / "baseline")
    report_path = str(tmp_path / "report.json")
    baseline_df, recent_df = (
        ratings(spark, [(f"u{user}", "m", rating) for user in range(4)])
        for rating in (2, 5)
    )

    def simulate_failed_write():
        with pytest.raises(Exception, match="disk full"):
            jobs.save_histograms(
                drift.compute_row_counts(
                    recent_df.filter("isnull(raise_error('disk full'))")
                ),
                baseline_path,
            )

    simulate_failed_write()
    assert not jobs.has_baseline(spark, baseline_path)
    jobs.save_baseline(baseline_df, baseline_path)
    report_before = jobs.check_drift(recent_df, baseline_path, report_path)
    simulate_failed_write()
    assert (
        report_before["any_drift"]
        and jobs.check_drift(recent_df, baseline_path, report_path) == report_before
    )


def test_baseline_statistics_match_hand_computed_values(spark, tmp_path):
    ratings_df = ratings(
        spark, [("u", "a", 1), ("u", "b", 2), ("u", "a", 4.5), ("v", "a", 4.5)]
    )
    actual = {
        (row["section"], row["name"]): row["value"]
        for row in jobs.save_baseline(ratings_df, str(tmp_path))
    }
    expected = {
        ("size", "rows"): 4,
        ("size", "sparsity"): 0,
        (drift.RATING, "mean"): 3,
        (drift.RATING, "std"): (9.5 / 3) ** 0.5,
        (drift.RATING, "median"): 3.25,
        (drift.RATING, "p25"): 1.75,
        (drift.USER_ACTIVITY, "p90"): 2.8,
        (drift.MOVIE_POPULARITY, "std"): 2**0.5,
        ("rating_histogram", "4"): 2,
        ("top_movie", "a"): 3,
    }
    assert {key: actual[key] for key in expected} == pytest.approx(expected)
