"""P-values and critical values for test statistics aggregated in Spark."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, exp, lit, when

from matinee.kernels import tails

MIN_P_VALUE = 1e-12


def _flush_to_zero(p_value: Column) -> Column:
    return when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)


def _apply_arrow_udf(func: Callable[..., float], *args: Column) -> Column:
    return arrow_udf(tails.vectorize_arrow(func), "double")(*args)


def kolmogorov_p_value(x: Column) -> Column:
    """Return the upper-tail probability of the limiting Kolmogorov distribution.

    Uses whichever of its two series expansions converges faster at ``x``.
    """
    x_squared = x * x
    small_x_series = sum(exp(-((k * math.pi) ** 2) / 8 / x_squared) for k in (1, 3, 5))
    large_x_series = sum(
        2 * (-1) ** (k - 1) * exp(-2 * k * k * x_squared) for k in (1, 2, 3, 4)
    )
    return _flush_to_zero(
        when(x < 0.1, 1.0)
        .when(x < 1, 1 - math.sqrt(2 * math.pi) / x * small_x_series)
        .otherwise(large_x_series)
    )


def normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value under the standard normal distribution."""
    return _flush_to_zero(_apply_arrow_udf(tails.normal_two_sided, z))


def student_p_value(t: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value under Student's t distribution."""
    return _flush_to_zero(
        _apply_arrow_udf(tails.student_two_sided, t, degrees_of_freedom)
    )


def student_critical_value(alpha: float, degrees_of_freedom: Column) -> Column:
    """Return the two-sided critical t value at significance level ``alpha``."""
    return _apply_arrow_udf(tails.student_critical, lit(alpha), degrees_of_freedom)
