"""Exact ranks and order statistics, computed without sorting a whole table in a single task."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
)

from matinee.runtime.frames import create_local_df
from matinee.runtime.scratch import materialize

MAX_SORT_KEYS = 100_000
# monotonically_increasing_id stores the row number in this many low bits and the partition ID in the bits above.
_ROW_BITS = 33

Order = Sequence[Column | str]


def _deduplicate_by(
    agg_func, df: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(values, struct(*order)).alias("_kept"))
        .select(*keys, "_kept.*")
    )


def keep_first(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Keep the first row per key. Partial aggregation runs before the shuffle, so hot keys do not cause skew."""
    return _deduplicate_by(min_by, df, keys, order)


def keep_last(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Keep the last row per key; see :func:`keep_first`."""
    return _deduplicate_by(max_by, df, keys, order)


def rank_top_n(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order``, with a 1-based ``rank``."""
    keyed_df = df.select(struct(*order).alias("key"), struct("*").alias("row"))
    top_n_df = (
        keyed_df.orderBy("key")
        .limit(n)
        .agg(sort_array(collect_list(struct("key", "row"))).alias("rows"))
    )
    ranked_df = top_n_df.select(posexplode("rows.row").alias("place", "row"))
    return ranked_df.select((col("place") + 1).alias("rank"), "row.*")


def with_row_index(
    df: DataFrame, order: Sequence[str], index_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a contiguous 0-based row index that restarts for each group of the low-cardinality ``within`` columns.

    The rows are range-sorted and checkpointed, which fixes their partitioning. A row's index is then its position
    in its partition plus the row count of the preceding partitions.
    """
    sorted_df = materialize(
        df.orderBy(*within, *order).withColumn("_place", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_partition", shiftright("_place", _ROW_BITS))
    group_keys = ["_partition", *within]
    partition_stats_df = sorted_df.groupBy(*group_keys).agg(
        F.min("_place").alias("_shift"), count("*").alias("_rows")
    )
    running_counts, offsets = Counter(), []
    for partition, *group, first_id, row_count in sorted(partition_stats_df.collect()):
        offsets.append(
            dict(
                zip(
                    partition_stats_df.columns,
                    (
                        partition,
                        *group,
                        running_counts[tuple(group)] - first_id,
                        row_count,
                    ),
                )
            )
        )
        running_counts[tuple(group)] += row_count
    # Safe to broadcast: one row per partition and group, regardless of the input size.
    offsets_df = broadcast(
        create_local_df(df.sparkSession, offsets, partition_stats_df.schema)
    )
    return sorted_df.join(offsets_df, group_keys).select(
        *df.columns, (col("_place") + col("_shift")).alias(index_col)
    )


def _sorts_before(order: Sequence[Column], key: Sequence, or_equals: bool) -> Column:
    """Compare lexicographically, column by column, which is much cheaper than comparing structs."""
    condition = lit(or_equals)
    for column, value in reversed(list(zip(order, key))):
        condition = (column < value) | ((column == value) & condition)
    return condition


def _keys_at_quantiles(keys_df: DataFrame, quantiles: Sequence[float]) -> list[Row]:
    """Sort a bounded number of keys and return those at the given quantiles."""
    sorted_df = keys_df.agg(sort_array(collect_list(struct("*"))).alias("keys"))
    quantile_keys_df = sorted_df.selectExpr(
        *(f"get(keys, int(size(keys) * {quantile!r}D))" for quantile in quantiles)
    )
    return [key for key in quantile_keys_df.first() if key is not None]


def _select_order_statistics(
    keys_df: DataFrame, positions: Sequence[int], row_count: int, sortable: int
) -> list[Row]:
    if row_count <= sortable:
        return _keys_at_quantiles(
            keys_df, [(position + 0.5) / row_count for position in positions]
        )
    margin = 1.5 / math.sqrt(sortable)
    quantiles = sorted(
        min(max(position / row_count + offset, 0), 1 - 1e-9)
        for position in positions
        for offset in (-margin, margin)
    )
    pivots = list(
        dict.fromkeys(
            _keys_at_quantiles(keys_df.sample(sortable / row_count), quantiles)
        )
    )
    order = [col(name) for name in keys_df.columns]
    boundary_conditions = [
        lit(False),
        *(
            _sorts_before(order, pivot, inclusive)
            for pivot in pivots
            for inclusive in (False, True)
        ),
        lit(True),
    ]
    cumulative_counts = keys_df.agg(*map(count_if, boundary_conditions)).first()
    selected_keys = []
    # Even segments hold the keys between two pivots; odd segments hold the keys equal to a pivot.
    for segment, (start, end) in enumerate(
        zip(cumulative_counts, cumulative_counts[1:])
    ):
        segment_positions = [
            position - start for position in positions if start <= position < end
        ]
        if segment % 2:
            selected_keys += [pivots[segment // 2]] * len(segment_positions)
        elif segment_positions:
            segment_df = keys_df.filter(
                ~boundary_conditions[segment] & boundary_conditions[segment + 1]
            )
            selected_keys += _select_order_statistics(
                materialize(segment_df) if end - start > sortable else segment_df,
                segment_positions,
                end - start,
                sortable,
            )
    return selected_keys


def _as_columns(order: Order) -> list[Column]:
    return [col(column) if isinstance(column, str) else column for column in order]


def get_keys_at_positions(
    df: DataFrame,
    order: Order,
    positions: Sequence[int],
    row_count: int,
    sortable: int = MAX_SORT_KEYS,
) -> list[Row]:
    """Return the values of ``order`` (non-null numbers or strings) at ascending 0-based positions in ``row_count`` rows.

    Based on Floyd-Rivest selection (1975): a sample gives bounds for each position, exact counts verify the bounds,
    and the search recurses between them. Each step keeps about 1% of the rows, without a shuffle, and the
    result is exact regardless of the sample. No task sorts more than about ``sortable`` keys.
    """
    keys_df = df.select(
        *(
            column.alias(f"part_{index}")
            for index, column in enumerate(_as_columns(order))
        )
    )
    return (
        _select_order_statistics(keys_df, positions, row_count, sortable)
        if positions
        else []
    )


def first_n_conditions(
    df: DataFrame, order: Order, sizes: Sequence[int], row_count: int
) -> list[Column]:
    """For each n in the ascending ``sizes``, return a filter condition matching the first n rows of a total order."""
    cutoff_keys = get_keys_at_positions(
        df, order, [size - 1 for size in sizes if size], row_count
    )
    false_conditions = [lit(False)] * (len(sizes) - len(cutoff_keys))
    return false_conditions + [
        _sorts_before(_as_columns(order), cutoff_key, or_equals=True)
        for cutoff_key in cutoff_keys
    ]


def exact_median(df: DataFrame, col_name: str, row_count: int) -> float | None:
    """Return the interpolated median of a non-null column with ``row_count`` values, regardless of its cardinality."""
    if not row_count:
        return None
    (low,), (high,) = get_keys_at_positions(
        df, [col_name], [(row_count - 1) // 2, row_count // 2], row_count
    )
    return (low + high) / 2


def exact_quantile(
    df: DataFrame, col_name: str, row_count: int, quantile: float
) -> float:
    """Return the linearly interpolated quantile of a non-null column with ``row_count`` values (at least one)."""
    position = quantile * (row_count - 1)
    (low,), (high,) = get_keys_at_positions(
        df, [col_name], [math.floor(position), math.ceil(position)], row_count
    )
    return low + (high - low) * (position % 1)
