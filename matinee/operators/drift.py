"""Baseline statistics for the training data, and drift tests against that baseline.

Rows are aggregated into histograms (``distribution``, ``value``, ``n``) of ratings, rows per user and rows per
movie. All statistics and tests use only these histograms and are exact. N rows yield at most sqrt(2N) distinct counts,
but fractional ratings may all be distinct, so cumulative sums are partitioned into narrow value buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from matinee.functions.distributions import kolmogorov_p_value
from matinee.functions.numbers import zero_if_null
from matinee.functions.ratings import is_valid_rating
from matinee.operators.interactions import drop_null_ids
from matinee.operators.joins import union_by_name
from matinee.runtime.frames import create_local_df

RATING, USER_ACTIVITY, MOVIE_POPULARITY = DISTRIBUTIONS = (
    "rating",
    "user_activity",
    "movie_popularity",
)
HISTOGRAM_SCHEMA = "distribution string, value double, n bigint"
SIDES = ("baseline", "recent")

SIGNIFICANCE_LEVEL = 0.05
PERCENTILES = (25, 50, 75, 90)
TOP_MOVIES = 10
PSI_BINS = 10
PSI_MIN_SHARE = 1e-6
# Conventional population stability index (PSI) levels, and the thresholds for moderate and significant drift.
PSI_LEVELS = ("no_drift", "moderate_drift", "significant_drift")
PSI_MODERATE, PSI_SIGNIFICANT = 0.1, 0.2

TEST_NAMES = {
    RATING: "rating_distribution_ks",
    USER_ACTIVITY: "user_activity_ks",
    MOVIE_POPULARITY: "movie_popularity_psi",
}
_BANDS_PER_UNIT = 10_000
_MESSAGES = {
    RATING: "Rating distribution has drifted",
    USER_ACTIVITY: "User activity pattern has drifted",
    MOVIE_POPULARITY: "Movie popularity has",
}


def _is_distribution(distribution: str) -> Column:
    return col("distribution") == distribution


def compute_row_counts(
    interactions: DataFrame, distributions: Sequence[str] = DISTRIBUTIONS
) -> DataFrame:
    """Count rows per rating, user and movie in a single pass."""
    key_exprs = {
        RATING: "NULL, rating",
        USER_ACTIVITY: "user_id, NULL",
        MOVIE_POPULARITY: "movie_id, NULL",
    }
    stack_args = ", ".join(f"'{name}', {key_exprs[name]}" for name in distributions)
    stacked_df = drop_null_ids(interactions).selectExpr(
        f"stack({len(distributions)}, {stack_args}) AS (distribution, entity_id, rating)"
    )
    valid_df = stacked_df.filter(
        ~_is_distribution(RATING) | is_valid_rating(col("rating"))
    )
    return valid_df.groupBy("distribution", "entity_id", "rating").agg(
        F.count("*").alias("n_rows")
    )


def build_histograms(counts_df: DataFrame) -> DataFrame:
    """Build histograms of ratings, rows per user and rows per movie from :func:`compute_row_counts` output."""
    value = (
        when(_is_distribution(RATING), col("rating"))
        .otherwise(col("n_rows"))
        .cast("double")
    )
    n = when(_is_distribution(RATING), col("n_rows")).otherwise(1)
    return counts_df.groupBy("distribution", value.alias("value")).agg(
        F.sum(n).alias("n")
    )


def _with_running_totals(histogram_df: DataFrame, *columns: str) -> DataFrame:
    """Add each column's cumulative sum by value (``<name>_up_to``) and total (``<name>_in_all``) per distribution."""
    banded_df = histogram_df.withColumn("band", floor(col("value") * _BANDS_PER_UNIT))
    distribution_window = Window.partitionBy("distribution")
    preceding_window = distribution_window.orderBy("band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    band_totals_df = banded_df.groupBy("distribution", "band").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offsets_df = band_totals_df.select(
        "distribution",
        "band",
        *(
            zero_if_null(F.sum(name).over(preceding_window)).alias(f"{name}_before")
            for name in columns
        ),
        *(
            F.sum(name).over(distribution_window).alias(f"{name}_in_all")
            for name in columns
        ),
    )
    band_window = Window.partitionBy("distribution", "band").orderBy("value")
    return banded_df.join(offsets_df, ["distribution", "band"]).withColumns(
        {
            f"{name}_up_to": col(f"{name}_before") + F.sum(name).over(band_window)
            for name in columns
        }
    )


def _interpolated_percentile(quantile: float) -> Column:
    """Return an aggregate that computes a linearly interpolated percentile from the running totals of ``n``."""
    position = quantile * (col("n_in_all") - 1)
    low, high = (
        F.min(when(col("n_up_to") > round_fn(position), col("value")))
        for round_fn in (floor, ceil)
    )
    return low + (high - low) * F.max(position % 1)


def _unpivot_statistics(
    df: DataFrame, section: Column, columns: Sequence[str]
) -> DataFrame:
    values_df = df.select(
        section.alias("section"), *(col(name).cast("double") for name in columns)
    )
    return values_df.unpivot("section", list(columns), "name", "value")


def compute_baseline_statistics(
    counts_df: DataFrame, histogram_df: DataFrame
) -> DataFrame:
    """Profile the data as rows of ``section``, ``name`` and ``value``. Percentiles are exact."""
    value, n = col("value"), col("n")
    sizes_df = histogram_df.agg(
        zero_if_null(F.sum(when(_is_distribution(USER_ACTIVITY), value * n))).alias(
            "rows"
        ),
        zero_if_null(F.sum(when(_is_distribution(USER_ACTIVITY), n)))
        .cast("double")
        .alias("users"),
        zero_if_null(F.sum(when(_is_distribution(MOVIE_POPULARITY), n))).alias(
            "movies"
        ),
    ).withColumn("sparsity", expr("1 - try_divide(rows, users * movies)"))

    # Placeholder rows ensure that empty distributions still appear in the output, with null statistics.
    placeholder_rows = [{"distribution": name} for name in DISTRIBUTIONS]
    placeholder_df = create_local_df(
        counts_df.sparkSession, placeholder_rows, HISTOGRAM_SCHEMA
    )
    cumulative_df = _with_running_totals(
        histogram_df.withColumn("mass", value * n), "n", "mass"
    )
    with_mean_df = union_by_name(
        [
            cumulative_df.withColumn("mean", expr("mass_in_all / n_in_all")),
            placeholder_df,
        ]
    )
    stats_df = with_mean_df.groupBy("distribution").agg(
        F.max("mean").alias("mean"),
        sqrt(try_divide(F.sum(n * (value - col("mean")) ** 2), F.sum(n) - 1)).alias(
            "std"
        ),
        _interpolated_percentile(0.5).alias("median"),
        *(
            _interpolated_percentile(percentile / 100).alias(f"p{percentile}")
            for percentile in PERCENTILES
        ),
    )
    summary_df = _unpivot_statistics(
        stats_df, col("distribution"), stats_df.columns[1:]
    ).filter((col("section") != MOVIE_POPULARITY) | ~col("name").startswith("p"))

    rating_counts_df = (
        histogram_df.filter(_is_distribution(RATING))
        .groupBy(floor(value).alias("stars"))
        .agg(F.sum(n).alias("n"))
    )
    top_movies_df = (
        counts_df.filter(_is_distribution(MOVIE_POPULARITY))
        .orderBy(desc("n_rows"), "entity_id")
        .limit(TOP_MOVIES)
    )
    return union_by_name(
        [
            _unpivot_statistics(sizes_df, lit("size"), sizes_df.columns),
            summary_df,
            rating_counts_df.selectExpr(
                "'rating_histogram' AS section",
                "string(stars) AS name",
                "double(n) AS value",
            ),
            top_movies_df.selectExpr(
                "'top_movie' AS section", "entity_id AS name", "double(n_rows) AS value"
            ),
        ]
    )


def align_histograms(baseline_df: DataFrame, recent_df: DataFrame) -> DataFrame:
    """Align two sets of histograms: one row per distribution and value, with ``n_baseline`` and ``n_recent``."""
    union_df = union_by_name(
        [
            baseline_df.withColumnRenamed("n", "n_baseline"),
            recent_df.withColumnRenamed("n", "n_recent"),
        ]
    )
    totals = (zero_if_null(F.sum(f"n_{side}")).alias(f"n_{side}") for side in SIDES)
    return union_df.groupBy("distribution", "value").agg(*totals)


def run_ks_tests(aligned_df: DataFrame, alpha: float = SIGNIFICANCE_LEVEL) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test for each distribution that has both baseline and recent values."""
    baseline_cdf, recent_cdf = (
        try_divide(f"n_{side}_up_to", f"n_{side}_in_all") for side in SIDES
    )
    results_df = (
        _with_running_totals(aligned_df, "n_baseline", "n_recent")
        .withColumn("gap", F.abs(baseline_cdf - recent_cdf))
        .groupBy("distribution")
        .agg(
            *(F.sum(f"n_{side}").alias(f"n_{side}") for side in SIDES),
            F.max("gap").alias("ks_statistic"),
            *(
                expr(f"try_divide(sum(value * n_{side}), sum(n_{side})) AS {side}_mean")
                for side in SIDES
            ),
        )
        .filter(isnotnull("ks_statistic"))
        .withColumn(
            "scaled", expr("ks_statistic / sqrt(1 / n_baseline + 1 / n_recent)")
        )
        .withColumn("p_value", kolmogorov_p_value(col("scaled")))
    )
    return results_df.select(
        "distribution",
        "n_baseline",
        "n_recent",
        "ks_statistic",
        "p_value",
        (col("p_value") < alpha).alias("drift_detected"),
        "baseline_mean",
        "recent_mean",
        expr("recent_mean - baseline_mean AS mean_shift"),
    )


def compute_psi(aligned_df: DataFrame, n_bins: int = PSI_BINS) -> DataFrame:
    """Compute the PSI of count distributions, returning one row per bin with the overall result repeated on each.

    Bins are equal-width over the baseline's range. Recent values outside that range are not binned, but still count
    in the denominator. A distribution with an empty baseline or recent sample produces no rows.
    """
    distribution_window = Window.partitionBy("distribution")
    count = col("value").cast("long")
    baseline_value = when(col("n_baseline") > 0, count)
    with_bounds_df = aligned_df.withColumns(
        {
            "value": count,
            "low": F.min(baseline_value).over(distribution_window),
            "high": F.max(baseline_value).over(distribution_window),
        }
    )
    bin_index = expr(
        f"""CASE WHEN value NOT BETWEEN low AND high THEN NULL
                 WHEN low = high THEN {n_bins // 2}
                 ELSE least({n_bins} * (value - low) DIV (high - low), {n_bins - 1}) END"""
    )

    def compute_bin_shares(side: str) -> Column:
        share_exprs = (
            f"try_divide(sum(if(bin = {i}, n_{side}, 0)), sum(n_{side}))"
            for i in range(n_bins)
        )
        return array(*map(expr, share_exprs)).alias(side)

    shares_df = (
        with_bounds_df.withColumn("bin", bin_index)
        .groupBy("distribution")
        .agg(*map(compute_bin_shares, SIDES))
        .select("distribution", posexplode(arrays_zip(*SIDES)).alias("bin", "share"))
        .filter(isnotnull("share.baseline") & isnotnull("share.recent"))
        .withColumns(
            {
                f"{side}_share": greatest(f"share.{side}", lit(PSI_MIN_SHARE))
                for side in SIDES
            }
        )
        .drop("share")
    )
    psi_term = expr(
        "(recent_share - baseline_share) * ln(recent_share / baseline_share)"
    )
    psi = col("psi")
    stable, moderate, significant = PSI_LEVELS
    drift_level = (
        when(psi < PSI_MODERATE, stable)
        .when(psi < PSI_SIGNIFICANT, moderate)
        .otherwise(significant)
    )
    return shares_df.withColumn(
        "psi", F.sum(psi_term).over(distribution_window)
    ).withColumns({"drift_level": drift_level, "drift_detected": psi >= PSI_MODERATE})


def run_drift_tests(
    aligned_df: DataFrame, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Return one row per test that could be run: KS for ratings and user activity, PSI for movie popularity."""

    def lookup_label(labels: Mapping[str, str]) -> Column:
        return coalesce(
            *(
                when(_is_distribution(distribution), label)
                for distribution, label in labels.items()
            )
        )

    ks_df = run_ks_tests(
        aligned_df.filter(~_is_distribution(MOVIE_POPULARITY)), alpha
    ).withColumnRenamed("ks_statistic", "statistic")
    psi_df = compute_psi(
        aligned_df.filter(_is_distribution(MOVIE_POPULARITY))
    ).withColumnRenamed("psi", "statistic")
    return union_by_name([ks_df, psi_df.filter(col("bin") == 0)]).select(
        lookup_label(TEST_NAMES).alias("test"),
        "statistic",
        "p_value",
        "drift_detected",
        when(
            col("drift_detected"),
            concat_ws(" ", lookup_label(_MESSAGES), "drift_level"),
        ).alias("message"),
        "distribution",
        "drift_level",
        "baseline_mean",
        "recent_mean",
        "mean_shift",
    )


def compute_sample_sizes(aligned_df: DataFrame) -> DataFrame:
    """Return a single row with the number of interactions in the baseline and recent samples."""
    row_counts = (
        zero_if_null(expr(f"sum(bigint(value) * n_{side})")).alias(f"{side}_rows")
        for side in SIDES
    )
    return aligned_df.filter(_is_distribution(USER_ACTIVITY)).agg(*row_counts)


def extract_drift_gauges(report: Mapping[str, Any]) -> dict[str, float]:
    """Extract the monitoring gauges from a drift report, keyed by metric name."""
    baseline_rows = report["baseline_rows"]
    recent_rows = report["recent_rows"]
    gauges = {
        "detected": report["any_drift"],
        "recent_data_size": recent_rows,
        "baseline_data_size": baseline_rows,
        "sample_size_ratio": recent_rows / baseline_rows if baseline_rows else 0,
        "tests_performed_count": len(report["tests"]),
    }
    for test in report["tests"]:
        if test["distribution"] == MOVIE_POPULARITY:
            metrics = {
                "psi": test["statistic"],
                "level": PSI_LEVELS.index(test["drift_level"]),
            }
        else:
            metrics = {
                "pvalue": test["p_value"],
                "ks_statistic": test["statistic"],
                "mean_baseline": test["baseline_mean"],
                "mean_recent": test["recent_mean"],
                "mean_shift": test["mean_shift"],
            }
            if test["baseline_mean"]:
                metrics["mean_shift_pct"] = (
                    100 * test["mean_shift"] / test["baseline_mean"]
                )
        metrics["detected"] = test["drift_detected"]
        gauges |= {
            f"{test['distribution']}_{name}": value for name, value in metrics.items()
        }
    return {f"data_drift_{name}": float(value) for name, value in gauges.items()}
