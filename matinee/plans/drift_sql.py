"""DuckDB reference SQL for the drift queries."""

from matinee.plans.common_sql import ROWS_WITH_IDS, RATED_ROWS


def _with_recent_flag(source_sql: str) -> str:
    return f"SELECT *, ts >= TIMESTAMPTZ '2024-12-16 00:00:00Z' AS recent FROM ({source_sql}) WHERE ts IS NOT NULL"


def _count_rows_by(key: str) -> str:
    return f"SELECT recent, count(*) AS value FROM ({_with_recent_flag(ROWS_WITH_IDS)}) GROUP BY recent, {key}"


def _unpivot_metrics(metric_exprs: dict[str, str], source_sql: str) -> str:
    """Return SQL that evaluates metric expressions over a query and unpivots them into ``(name, value)`` rows."""
    columns = ", ".join(
        f'({expr})::DOUBLE AS "{name}"' for name, expr in metric_exprs.items()
    )
    return f"FROM (SELECT {columns} FROM ({source_sql})) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))"


_SIZE_STATS = {
    "rows": "count(*)",
    "users": "count(DISTINCT user_id)",
    "movies": "count(DISTINCT movie_id)",
    "sparsity": "1 - count(*) / nullif(count(DISTINCT user_id) * count(DISTINCT movie_id), 0)",
}
_BASIC_STATS = {"mean": "avg(x)", "std": "stddev_samp(x)", "median": "median(x)"}
_STATS_WITH_PERCENTILES = _BASIC_STATS | {
    f"p{percentile}": f"quantile_cont(x, {percentile / 100})"
    for percentile in (25, 50, 75, 90)
}
_BASELINE_SECTIONS = {
    "size": _unpivot_metrics(_SIZE_STATS, ROWS_WITH_IDS),
    "rating": _unpivot_metrics(
        _STATS_WITH_PERCENTILES, f"SELECT rating AS x FROM ({RATED_ROWS})"
    ),
    "user_activity": _unpivot_metrics(
        _STATS_WITH_PERCENTILES,
        f"SELECT count(*) AS x FROM ({ROWS_WITH_IDS}) GROUP BY user_id",
    ),
    "movie_popularity": _unpivot_metrics(
        _BASIC_STATS, f"SELECT count(*) AS x FROM ({ROWS_WITH_IDS}) GROUP BY movie_id"
    ),
    "rating_histogram": f"SELECT floor(rating)::INT::TEXT, count(*) FROM ({RATED_ROWS}) GROUP BY 1",
    "top_movie": f"SELECT movie_id, count(*) FROM ({ROWS_WITH_IDS}) GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10",
}

BASELINE_STATISTICS = " UNION ALL ".join(
    f"SELECT '{section}' AS section, * FROM ({section_sql})"
    for section, section_sql in _BASELINE_SECTIONS.items()
)


def _ks_test(sample_sql: str) -> str:
    return f"""
        WITH sample AS ({sample_sql}), steps AS (
            SELECT abs(count(*) FILTER (recent) OVER (ORDER BY value) / count(*) FILTER (recent) OVER ()
                       - count(*) FILTER (NOT recent) OVER (ORDER BY value) / count(*) FILTER (NOT recent) OVER ())
                   AS gap
            FROM sample
        ), summary AS (
            SELECT count(*) FILTER (NOT recent) AS n_baseline, count(*) FILTER (recent) AS n_recent,
                   (SELECT max(gap) FROM steps) AS ks_statistic,
                   avg(value) FILTER (NOT recent) AS baseline_mean, avg(value) FILTER (recent) AS recent_mean
            FROM sample HAVING least(n_baseline, n_recent) > 0
        ), tested AS (
            SELECT *, if(x < 0.05, 1, list_sum(list_transform(range(1, 200),
                         lambda k: 2 * (-1) ** (k - 1) * exp(-2 * k * k * x * x)))) AS tail
            FROM (SELECT *, ks_statistic * sqrt(n_baseline * n_recent / (n_baseline + n_recent)) AS x FROM summary)
        )
        SELECT n_baseline, n_recent, ks_statistic, if(tail < 1e-12, 0, tail) AS p_value, tail < 0.05 AS drift_detected,
               baseline_mean, recent_mean, recent_mean - baseline_mean AS mean_shift
        FROM tested"""


RATING_DRIFT = _ks_test(
    f"SELECT recent, rating AS value FROM ({_with_recent_flag(RATED_ROWS)})"
)
ACTIVITY_DRIFT = _ks_test(_count_rows_by("user_id"))

POPULARITY_DRIFT = f"""
WITH binned AS (
    SELECT recent, CASE WHEN value NOT BETWEEN lo AND hi THEN NULL WHEN lo = hi THEN 5
                        ELSE least(10 * (value - lo) // (hi - lo), 9) END AS own_bin
    FROM (SELECT *, min(value) FILTER (NOT recent) OVER () AS lo, max(value) FILTER (NOT recent) OVER () AS hi
          FROM ({_count_rows_by("movie_id")}))
), shares AS (
    SELECT bin::INT AS bin,
           greatest((SELECT avg((own_bin IS NOT DISTINCT FROM bin)::INT) FROM binned WHERE NOT recent), 1e-6) AS b,
           greatest((SELECT avg((own_bin IS NOT DISTINCT FROM bin)::INT) FROM binned WHERE recent), 1e-6) AS r
    FROM range(10) bins(bin) WHERE (SELECT count(DISTINCT recent) FROM binned) = 2
)
SELECT bin, b AS baseline_share, r AS recent_share, sum((r - b) * ln(r / b)) OVER () AS psi,
       CASE WHEN psi < 0.1 THEN 'no_drift' WHEN psi < 0.2 THEN 'moderate_drift' ELSE 'significant_drift' END
           AS drift_level,
       psi >= 0.1 AS drift_detected
FROM shares
"""

_DRIFT_TESTS = f"""
SELECT 'rating_distribution_ks' AS test, ks_statistic AS statistic, p_value, drift_detected,
       'Rating distribution has drifted' AS message
FROM ({RATING_DRIFT})
UNION ALL
SELECT 'user_activity_ks', ks_statistic, p_value, drift_detected, 'User activity pattern has drifted'
FROM ({ACTIVITY_DRIFT})
UNION ALL
SELECT 'movie_popularity_psi', psi, NULL, drift_detected, 'Movie popularity has ' || drift_level
FROM ({POPULARITY_DRIFT}) WHERE bin = 0
"""
_SAMPLE_SIZES = f"""
SELECT count(*) FILTER (NOT recent) AS baseline_rows, count(*) FILTER (recent) AS recent_rows
FROM ({_with_recent_flag(ROWS_WITH_IDS)})
"""

DRIFT_REPORT = f"""
WITH sizes AS ({_SAMPLE_SIZES})
SELECT * REPLACE (if(drift_detected, message, NULL) AS message), (SELECT baseline_rows FROM sizes) AS baseline_rows,
       (SELECT recent_rows FROM sizes) AS recent_rows, bool_or(drift_detected) OVER () AS any_drift
FROM ({_DRIFT_TESTS})
"""

_KS_GAUGES = {
    "pvalue": "p_value",
    "ks_statistic": "ks_statistic",
    "detected": "drift_detected",
    "mean_baseline": "baseline_mean",
    "mean_recent": "recent_mean",
    "mean_shift": "mean_shift",
    "mean_shift_pct": "100 * mean_shift / nullif(baseline_mean, 0)",
}
_SIZE_GAUGES = {
    "recent_data_size": "recent_rows",
    "baseline_data_size": "baseline_rows",
    "sample_size_ratio": "if(baseline_rows = 0, 0, recent_rows / baseline_rows)",
}
_PSI_GAUGES = {
    "psi": "psi",
    "detected": "drift_detected",
    "level": "(psi >= 0.1)::INT + (psi >= 0.2)::INT",
}
_GAUGE_GROUPS = (
    (
        "",
        {
            "detected": "count(*) FILTER (drift_detected) > 0",
            "tests_performed_count": "count(*)",
        },
        _DRIFT_TESTS,
    ),
    ("", _SIZE_GAUGES, _SAMPLE_SIZES),
    ("rating_", _KS_GAUGES, RATING_DRIFT),
    ("user_activity_", _KS_GAUGES, ACTIVITY_DRIFT),
    ("movie_popularity_", _PSI_GAUGES, f"FROM ({POPULARITY_DRIFT}) WHERE bin = 0"),
)

DRIFT_GAUGES = " UNION ALL ".join(
    f"""SELECT 'data_drift_{prefix}' || name AS metric, DATE '2025-04-11' AS label_date, value
        FROM ({_unpivot_metrics(gauges, source_sql)}) WHERE value IS NOT NULL"""
    for prefix, gauges, source_sql in _GAUGE_GROUPS
)
