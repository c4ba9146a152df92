"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct, transform


def with_optimizer_barrier(**columns: Column) -> Column:
    """Project columns through a generator so that Spark cannot inline their expressions into downstream filters."""
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def let(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used repeatedly or inside branches or loops."""
    return transform(array(value), func)[0]
