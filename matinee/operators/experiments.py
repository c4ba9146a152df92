"""A/B test analysis: significance tests between the two arms, and a report with a deployment decision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, isnotnull, sqrt, struct, when

from matinee.functions.arms import VARIANTS
from matinee.functions.distributions import (
    normal_p_value,
    student_critical_value,
    student_p_value,
)
from matinee.functions.numbers import zero_if_null, percent, safe_divide
from matinee.operators import online_metrics
from matinee.operators.joins import combine_summaries
from matinee.operators.log_records import parse_records
from matinee.runtime.scratch import materialize

SIGNIFICANCE_LEVEL = 0.05
Z_FOR_95_PERCENT = 1.96
MIN_EFFECT_POINTS = 2


def _pivot_arms(
    metrics_df: DataFrame, *columns: str, within: tuple[str, ...] = ()
) -> DataFrame:
    """Pivot the given columns of both arms into one row per group, as the structs ``a`` and ``b``."""
    arm_structs = (
        first(when(col("model") == arm, struct(*columns)), True).alias(arm.lower())
        for arm in VARIANTS
    )
    return metrics_df.groupBy(*within).agg(*arm_structs)


def _pooled_t_test(arms_df: DataFrame) -> DataFrame:
    """Run Student's t-test on A minus B; t and p are null if either arm has n < 2 or the pooled variance is zero."""
    pooled_variance = "(a.n * a.variance + b.n * b.variance) / (a.n + b.n - 2)"
    t_statistic = (
        f"try_divide(a.mean - b.mean, sqrt({pooled_variance} * (1 / a.n + 1 / b.n)))"
    )
    t_test_df = arms_df.selectExpr(
        "*",
        "a.n AS n_a",
        "b.n AS n_b",
        "a.mean AS mean_a",
        "b.mean AS mean_b",
        "if(least(a.n, b.n) >= 2, a.n + b.n - 2, NULL) AS degrees",
        f"if(least(a.n, b.n) >= 2, {t_statistic}, NULL) AS t_statistic",
    )
    return t_test_df.withColumn(
        "p_value", student_p_value(col("t_statistic"), col("degrees"))
    )


def latency_t_test(
    latencies_df: DataFrame, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Test for a latency difference, with a confidence interval for B minus A. Empty if either arm has n < 2."""
    t_test_df = _pooled_t_test(_pivot_arms(latencies_df, "latency.*")).filter(
        isnotnull("degrees")
    )
    margin = student_critical_value(alpha, col("degrees")) * expr(
        "sqrt(a.variance / n_a + b.variance / n_b)"
    )
    difference = expr("mean_b - mean_a")
    return t_test_df.select(
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        difference.alias("difference"),
        "t_statistic",
        "p_value",
        (difference - margin).alias("ci_low"),
        (difference + margin).alias("ci_high"),
        when(col("p_value") < alpha, expr("if(mean_a < mean_b, 'A', 'B')")).alias(
            "faster_arm"
        ),
    )


def ranking_t_test(
    metrics_df: DataFrame, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Test whether the arms differ in per-list precision and NDCG; p is 1 when the test is undefined."""
    samples_df = metrics_df.unpivot("model", ["precision", "ndcg"], "metric", "sample")
    t_test_df = _pooled_t_test(
        _pivot_arms(samples_df, "sample.*", within=("metric",))
    ).fillna({"p_value": 1.0})
    is_significant = (col("p_value") < alpha).alias("significant")
    return t_test_df.select(
        "metric",
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        "t_statistic",
        "p_value",
        is_significant,
    )


def _two_proportion_z_test(arms_df: DataFrame, alpha: float) -> DataFrame:
    rates_df = arms_df.select(
        "*",
        col("a.impressions").alias("n_a"),
        col("b.impressions").alias("n_b"),
        safe_divide("a.clicked", "a.impressions").alias("rate_a"),
        safe_divide("b.clicked", "b.impressions").alias("rate_b"),
    ).withColumn("difference", expr("rate_b - rate_a"))
    pooled_rate = expr("try_divide(a.clicked + b.clicked, n_a + n_b)")
    standard_error = sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * expr("try_divide(1, n_a) + try_divide(1, n_b)")
    )
    margin = Z_FOR_95_PERCENT * expr(
        "sqrt(try_divide(rate_a * (1 - rate_a), n_a) + try_divide(rate_b * (1 - rate_b), n_b))"
    )
    return (
        rates_df.withColumn("z_statistic", safe_divide("difference", standard_error))
        .withColumn("p_value", normal_p_value(col("z_statistic")))
        .withColumns(
            {
                "significant": col("p_value") < alpha,
                "ci_low": col("difference") - margin,
                "ci_high": col("difference") + margin,
            }
        )
    )


def ctr_z_test(metrics_df: DataFrame, alpha: float = SIGNIFICANCE_LEVEL) -> DataFrame:
    """Run a two-proportion z-test on B's click-through rate minus A's, with a 95% confidence interval."""
    return _two_proportion_z_test(
        _pivot_arms(metrics_df, "impressions", "clicked"), alpha
    ).drop("a", "b")


def compare_watch_through(metrics_df: DataFrame) -> DataFrame:
    """Compare B's watch-through rate with A's, using the published rates in integer basis points."""
    rate_a_bps = expr("bigint(round(a.wtr_percent * 100))")
    diff_bps = expr("bigint(round(b.wtr_percent * 100))") - rate_a_bps
    return _pivot_arms(metrics_df, "impressions", "wtr_percent").select(
        *(
            col(f"{arm}.{name}").alias(f"{name}_{arm}")
            for name in ("impressions", "wtr_percent")
            for arm in "ab"
        ),
        (diff_bps / 100).alias("difference"),
        zero_if_null(percent(diff_bps, rate_a_bps)).alias("lift_percent"),
        when(diff_bps > 0, "B")
        .when(diff_bps < 0, "A")
        .otherwise("tie")
        .alias("better_model"),
        (F.abs(diff_bps) > MIN_EFFECT_POINTS * 100).alias("meaningful"),
    )


def build_experiment_report(
    request_lines: DataFrame,
    interaction_lines: DataFrame,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Build a single-row report that recommends the arm with a significantly higher click-through rate, if any."""
    fields = (
        "timestamp",
        "user_id",
        "model",
        "success",
        "response_time_ms",
        "recommendations",
    )
    requests_df = materialize(
        parse_records(request_lines.select("line_id", "line"), *fields)
    )
    metrics_df = online_metrics.compute_arm_metrics(requests_df, interaction_lines)
    ctr_test_df = _two_proportion_z_test(
        _pivot_arms(
            metrics_df, "impressions", "clicked", "ctr_percent", "avg_precision"
        ),
        alpha,
    )
    return combine_summaries(
        online_metrics.audit_arm_assignments(requests_df).selectExpr(
            "users", "requests_a", "requests_b", "passed AS assignment_passed"
        ),
        ctr_test_df.selectExpr(
            "a.ctr_percent AS ctr_percent_a",
            "b.ctr_percent AS ctr_percent_b",
            "a.avg_precision AS precision_a",
            "b.avg_precision AS precision_b",
            "p_value AS ctr_p_value",
            "ci_low AS ctr_ci_low",
            "ci_high AS ctr_ci_high",
            "CASE WHEN NOT significant THEN 'continue' WHEN difference > 0 THEN 'deploy_b' ELSE 'deploy_a' END"
            " AS decision",
        ),
        latency_t_test(
            online_metrics.compute_arm_latency_moments(requests_df), alpha
        ).selectExpr(
            "p_value AS latency_p_value",
            "ci_low AS latency_ci_low",
            "ci_high AS latency_ci_high",
            "faster_arm",
        ),
        online_metrics.get_logged_fields(requests_df),
    )
