"""Tail probabilities of the normal and Student's t distributions, for which Spark has no built-in function."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

import pyarrow as pa

# Above this threshold, the corrected normal approximation is more accurate than subtracting huge log-gamma values.
_LARGE_DEGREES_OF_FREEDOM = 1e6


def vectorize_arrow(func: Callable[..., float]) -> Callable[..., pa.Array]:
    """Wrap a scalar function to apply element-wise to Arrow arrays, returning null where any argument is null."""

    def vectorized(*arrays: pa.Array) -> pa.Array:
        rows = zip(*(array.to_pylist() for array in arrays))
        return pa.array(
            [None if None in row else func(*row) for row in rows], pa.float64()
        )

    return vectorized


def normal_two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _incomplete_beta(a: float, b: float, x: float, complement: float) -> float:
    """Evaluate the regularised incomplete beta function using the continued fraction in DLMF 8.17.22."""
    if x == 0:
        return 0.0
    if x * (b + 1) > complement * (a + 1):
        return 1 - _incomplete_beta(b, a, complement, x)
    fraction = 1.0
    numerator_ratio = 1.0
    denominator_ratio = math.inf
    for step in itertools.count(1):
        m = step // 2
        coefficient = -(a + m) * (a + b + m) if step % 2 else m * (b - m)
        term = coefficient * x / ((a + step - 1) * (a + step))
        numerator_ratio = 1 + term / numerator_ratio
        denominator_ratio = 1 + term / denominator_ratio
        fraction *= numerator_ratio / denominator_ratio
        if not abs(numerator_ratio / denominator_ratio - 1) > 1e-15:
            break
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log(complement) - log_beta) / (
        a * fraction
    )


def student_two_sided(t: float, degrees: float) -> float:
    t_squared = t * t
    if degrees > _LARGE_DEGREES_OF_FREEDOM:
        return normal_two_sided(
            math.sqrt((degrees - 0.5) * math.log1p(t_squared / degrees))
        )
    return _incomplete_beta(
        degrees / 2,
        0.5,
        degrees / (degrees + t_squared),
        t_squared / (degrees + t_squared),
    )


def student_critical(level: float, degrees: float) -> float:
    """Find the two-sided critical value by bisecting on arctan(t), which covers every t from 0 to infinity."""
    low, high = 0.0, math.pi / 2
    for _ in range(52):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if student_two_sided(math.tan(mid), degrees) > level
            else (low, mid)
        )
    return math.tan(high)
