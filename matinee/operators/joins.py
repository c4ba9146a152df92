"""Join helpers that handle data skew caused by hot keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    explode,
    first,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import NumericType, StringType, TimestampType

from matinee.runtime.concurrency import get_target_parallelism

BROADCAST_ROWS = 200_000
HOT_KEY_ROW_THRESHOLD = 50_000

_SAMPLE_FRACTION = 0.002
_SALTS_PER_THRESHOLD = 4
_HASHED_TYPES = (NumericType, StringType, TimestampType)

HotKeys = Mapping[str | int, int]


def find_hot_keys(
    fact_df: DataFrame, key: str, min_rows: int = HOT_KEY_ROW_THRESHOLD
) -> HotKeys:
    """Estimate from a sample which keys have at least ``min_rows`` rows, and map each to its salt count."""
    counts_df = (
        fact_df.select(key)
        .sample(_SAMPLE_FRACTION, seed=0)
        .dropna()
        .groupBy(key)
        .count()
    )
    return salts_by_size(counts_df, key, col("count") / _SAMPLE_FRACTION, min_rows)


def salts_by_size(
    counts_df: DataFrame,
    key: str,
    n_rows: Column,
    min_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> HotKeys:
    """Map each key with at least ``min_rows`` rows to its salt count, using precomputed row counts.

    Only the largest keys are collected, up to twice the number of tasks. Any other key holds less than half of an
    average task's rows, so salting it would not help.
    """
    n_tasks = get_target_parallelism(counts_df.sparkSession)
    hot_keys_df = counts_df.select(key, n_rows.alias("n_rows")).filter(
        col("n_rows") >= min_rows
    )
    return {
        key_value: min(
            n_tasks,
            2 ** math.ceil(math.log2(_SALTS_PER_THRESHOLD * row_count / min_rows)),
        )
        for key_value, row_count in hot_keys_df.orderBy(desc("n_rows"))
        .limit(2 * n_tasks)
        .collect()
    }


def _salt_count(key: str, hot: HotKeys) -> Column:
    salt_counts = sorted(set(hot.values()))
    cases = [
        when(col(key).isin([value for value in hot if hot[value] == count]), count)
        for count in salt_counts
    ]
    return coalesce(*cases, lit(1))


def salted_lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table with one row per key, mitigating skew. Null keys never match.

    Values of the first join key that are listed in ``hot`` are salted: their fact rows are distributed by a hash of
    their numeric, string and timestamp columns and source partition id, and their lookup rows are replicated per salt.

    Any other skew is left to adaptive query execution (AQE), which broadcasts a table that it measures as small and
    otherwise splits skewed partitions. AQE only splits a join that reads directly from two shuffles of its own and
    whose output partitioning is not reused, which excludes the common case of a table just aggregated by the join key.
    Joining on a computed copy of the first key forces the join to have its own shuffles.
    """
    first_key, *other_keys = [keys] if isinstance(keys, str) else keys
    if hot:
        n_salts = _salt_count(first_key, hot)
        hash_columns = [
            field.name
            for field in fact_df.schema
            if isinstance(field.dataType, _HASHED_TYPES)
        ]
        salt = when(
            n_salts > 1, pmod(F.hash(*hash_columns, spark_partition_id()), n_salts)
        ).otherwise(0)
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        return salted_lookup_join(
            fact_df.withColumn("_salt", salt),
            replicated_df,
            [first_key, *other_keys, "_salt"],
            how,
        ).drop("_salt")

    def derive_join_key(name: str) -> Column:
        return concat(name, lit(""))

    key_aliases = {key: f"_table_{key}" for key in (first_key, *other_keys)}
    join_conditions = [
        derive_join_key(first_key) == derive_join_key(key_aliases[first_key])
    ]
    join_conditions += [col(key) == col(key_aliases[key]) for key in other_keys]
    return fact_df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it has few enough rows, avoiding a shuffle."""
    return (
        broadcast(df)
        if (df.count() if n_rows is None else n_rows) <= BROADCAST_ROWS
        else df
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine DataFrames with at most one row each and disjoint column names into exactly one row."""
    union_df = union_by_name(summaries)
    return union_df.agg(
        *(first(name, ignorenulls=True).alias(name) for name in union_df.columns)
    )
