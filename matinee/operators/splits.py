"""Exact-size train/test splits. Each finds the cutoff key and filters on it, so the table is never sorted or shuffled."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from matinee.operators.interactions import get_file_order_columns, time_order
from matinee.operators.joins import HotKeys, salted_lookup_join
from matinee.operators.ordering import Order, first_n_conditions
from matinee.runtime.scratch import materialize

TEST_FRACTION = 0.2


def _train_row_count(row_count: int, holdout_fraction: float) -> int:
    if not 0 <= holdout_fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {holdout_fraction}")
    return math.floor(row_count * (1 - Fraction(str(holdout_fraction))))


def random_order(rows: DataFrame, seed: int = 42) -> list[Column | str]:
    """Return a pseudorandom sort order that depends on the seed and the rows, not on the table's physical layout."""
    key_cols = get_file_order_columns(rows)
    return [xxhash64(lit(seed), *key_cols), *key_cols]


def _ensure_total_order(
    rows: DataFrame, order: Order | None
) -> tuple[DataFrame, Order]:
    """Without ``row_no``, break ties between duplicate pairs by content hash, then by a materialized unique ID."""
    order = order or time_order(rows)
    if "row_no" in rows.columns:
        return rows, order
    content_hash = xxhash64(to_json(struct("*"), {"timeZone": "UTC"}))
    tie_breakers = {"_content": content_hash, "_copy": monotonically_increasing_id()}
    return materialize(rows.withColumns(tie_breakers)), [*order, *tie_breakers]


def split_rows(
    rows: DataFrame, test_share: float = TEST_FRACTION, order: Order | None = None
) -> DataFrame:
    """Label the last ``test_share`` of the whole table 'test' and the rest 'train'.

    The order is chronological by default, so that future data does not leak into training.
    """
    keyed_df, order = _ensure_total_order(rows, order)
    row_count = keyed_df.count()
    (is_train,) = first_n_conditions(
        keyed_df, order, [_train_row_count(row_count, test_share)], row_count
    )
    return keyed_df.withColumn("split", when(is_train, "train").otherwise("test")).drop(
        "_content", "_copy"
    )


def split_with_validation(
    rows: DataFrame, test_share: float = TEST_FRACTION, order: Order | None = None
) -> DataFrame:
    """Split like :func:`split_rows`, then split the training rows the same way into 'fit' and 'validation'."""
    keyed_df, order = _ensure_total_order(rows, order)
    row_count = keyed_df.count()
    train_count = _train_row_count(row_count, test_share)
    is_fit, is_train = first_n_conditions(
        keyed_df,
        order,
        [_train_row_count(train_count, test_share), train_count],
        row_count,
    )
    split = when(is_fit, "fit").when(is_train, "validation").otherwise("test")
    return keyed_df.withColumn("split", split).drop("_content", "_copy")


def rows_of(labelled_df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows in the given splits, without the ``split`` column."""
    return labelled_df.filter(col("split").isin(*splits)).drop("split")


def flag_known_rows(
    rows: DataFrame, train_df: DataFrame, hot_users: HotKeys | None = None
) -> DataFrame:
    """Add ``known``: whether the row's user and its movie both occur in the training set."""
    for join_key, hot_keys in (("user_id", hot_users), ("movie_id", None)):
        rows = salted_lookup_join(
            rows,
            train_df.select(join_key)
            .distinct()
            .withColumn(f"_has_{join_key}", lit(True)),
            join_key,
            hot=hot_keys,
        )
    is_known = isnotnull("_has_user_id") & isnotnull("_has_movie_id")
    return rows.withColumn("known", is_known).drop("_has_user_id", "_has_movie_id")
