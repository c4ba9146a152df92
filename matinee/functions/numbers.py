"""Numeric expressions: null handling, safe division, rounding and dot products."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bround,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    size,
    try_divide,
    var_pop,
    when,
    zip_with,
)

_DENOISE_DIGITS = 11
# Limit unrolling, since each term makes the expression tree one level deeper.
_MAX_UNROLLED_TERMS = 128


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < float("inf"), value)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``. Null becomes ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return zero_if_null(try_divide(numerator, denominator))


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide integers and round half to even, without floating-point error.

    Returns null if the divisor is 0.
    """
    decimal_type = "decimal(19,0)"
    return bround(
        try_divide(dividend.cast(decimal_type), divisor.cast(decimal_type))
    ).cast("long")


def percent(count: Column, total: Column, digits: int = 2) -> Column:
    """Return ``count`` as a percentage of ``total`` with exact half-even rounding, or null if ``total`` is 0."""
    return divide_half_even(count * 10 ** (digits + 2), total) / 10**digits


def round_half_even(value: Column, digits: int) -> Column:
    """Round an aggregate half to even, first removing floating-point noise so summation order cannot affect ties."""
    return bround(F.round(value, _DENOISE_DIGITS), digits)


def population_variance(value: Column) -> Column:
    """Return the population variance: exactly 0 for empty or constant input, avoiding ``var_pop`` rounding error."""
    return when(F.min(value) < F.max(value), var_pop(value)).otherwise(0.0)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of equal length."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def unrolled_dot(left: str, right: str, expected_length: int | None) -> Column:
    """Compute :func:`dot` with a fast path for arrays of ``expected_length``.

    The unrolled sum is much faster because Spark generates code for it, but not for higher-order functions.
    """
    if not 0 < (expected_length or 0) <= _MAX_UNROLLED_TERMS:
        return dot(left, right)
    terms = (f"double(`{left}`[{i}] * `{right}`[{i}])" for i in range(expected_length))
    has_expected_length = (size(left) == expected_length) & (
        size(right) == expected_length
    )
    return when(has_expected_length, expr(" + ".join(["0D", *terms]))).otherwise(
        dot(left, right)
    )
