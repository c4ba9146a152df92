"""Tests for the utilities that mitigate data skew and avoid single-partition operations."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, lit, spark_partition_id

from matinee.models.sharded import assign_shards, build_examples
from matinee.operators import joins, ordering
from matinee.runtime.concurrency import run_concurrently
from matinee.runtime.scratch import materialize
from tests.builders import make_df, single_row, make_synthetic_ratings, ratings, rows_of
from tests.comparison import assert_same_rows


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_join_splits_hot_key_that_skews_plain_join(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    facts_df = spark.range(90_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id % 997)) AS key"
    )
    totals_df = facts_df.groupBy("key").agg(F.sum("id").alias("total"))
    assert (
        largest_task_share(materialize(facts_df.join(totals_df, "key", "left"))) > 1 / 3
    )
    joined_df = materialize(joins.salted_lookup_join(facts_df, totals_df, "key"))
    assert largest_task_share(joined_df) < 0.1
    assert joined_df.filter("total IS NOT NULL").count() == 90_000


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salting_spreads_hot_keys_without_adaptive_execution(spark, settings, how):
    settings(
        {"spark.sql.shuffle.partitions": 32, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    settings({"spark.sql.adaptive.enabled": False})
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN 'hot and unknown' ELSE string(id % 997) END AS key"
    facts_df = spark.range(90_000, numPartitions=16).selectExpr("id", key_expr)
    lookup_df = (
        facts_df.filter("key NOT LIKE '%unknown'")
        .groupBy("key")
        .agg(F.sum("id").alias("total"))
    )
    hot_keys = joins.find_hot_keys(facts_df, "key", min_rows=10_000)
    assert sorted(hot_keys) == ["hot", "hot and unknown"]
    joined_df = materialize(
        joins.salted_lookup_join(facts_df, lookup_df, "key", how, hot_keys)
    )
    assert largest_task_share(joined_df) < 0.25
    assert_same_rows(
        joined_df, facts_df.join(lookup_df, "key", how).select(joined_df.columns)
    )


def test_salting_spreads_hot_key_from_single_input_partition(spark, settings):
    settings(
        {"spark.sql.shuffle.partitions": 32, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    settings({"spark.sql.adaptive.enabled": False})
    facts_df = spark.range(90_000, numPartitions=3).selectExpr(
        "id", "if(id < 30000, 'hot', string(id % 997)) AS key"
    )
    joined_df = joins.salted_lookup_join(
        facts_df,
        facts_df.groupBy("key").count(),
        "key",
        hot=joins.find_hot_keys(facts_df, "key", 10_000),
    )
    assert largest_task_share(materialize(joined_df)) < 0.15


def test_salted_key_count_scales_with_partitions_and_salt_count_with_key_frequency(
    spark, settings
):
    settings({"spark.sql.shuffle.partitions": 400})
    key_counts_df = spark.range(300).selectExpr(
        "string(id) AS key", "if(id = 0, 1000000, 100 * id) AS n_rows"
    )
    salt_counts = joins.salts_by_size(
        key_counts_df, "key", col("n_rows"), min_rows=1000
    )
    assert (
        len(salt_counts),
        salt_counts["0"],
        salt_counts["10"],
        salt_counts["40"],
    ) == (291, 400, 4, 16)


def test_lookup_join_does_not_match_null_keys(spark):
    facts_df = make_df(
        spark, "a string, b int", [("x", 1), ("x", None), (None, 1), ("", 1)]
    )
    lookup_df = make_df(
        spark, "a string, b int, c int", [("x", 1, 10), ("x", None, 20), (None, 1, 30)]
    )
    assert rows_of(joins.salted_lookup_join(facts_df, lookup_df, ["a", "b"]), "c") == [
        (None,),
        (None,),
        (None,),
        (10,),
    ]


def test_broadcast_if_small_respects_row_threshold(spark, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    for n_rows, is_broadcast in (
        (joins.BROADCAST_ROWS, True),
        (joins.BROADCAST_ROWS + 1, False),
    ):
        spark.range(10).join(
            joins.broadcast_if_small(spark.range(n_rows)), "id"
        ).explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_combine_summaries_returns_one_row_when_an_input_is_empty(spark):
    combined_df = joins.combine_summaries(
        make_df(spark, "a int", [(1,)]), make_df(spark, "b string", [])
    )
    assert single_row(combined_df) == {"a": 1, "b": None}


def test_get_keys_at_positions_is_exact_with_many_ties(spark):
    rng = random.Random(1)
    keys = [
        (5, "tied") if i % 3 == 0 else (rng.randrange(10), f"é{rng.random()}")
        for i in range(3000)
    ]
    positions = [0, 1500, 1501, 2400, 2999]
    df = make_df(spark, "major bigint, minor string", keys)
    actual = ordering.get_keys_at_positions(
        df, ["major", "minor"], positions, len(keys), sortable=150
    )
    assert [tuple(key) for key in actual] == [
        sorted(keys)[position] for position in positions
    ]


@pytest.mark.parametrize("values", [[], [2.5], [4.0, 1.0, 1.0, 9.5]])
def test_median(spark, values):
    df = make_df(spark, "value double", [(value,) for value in values])
    assert ordering.exact_median(df, "value", len(values)) == (
        statistics.median(values) if values else None
    )


def test_row_index_is_contiguous_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    names = [
        "10",
        "9",
        "Z",
        "a",
        "\N{FULLWIDTH TILDE}",
        "\N{GRINNING FACE}",
        *map(str, range(100, 300)),
    ]
    df = make_df(
        spark,
        "kind string, name string",
        [(kind, name) for name in names for kind in "xy"],
    )
    indexed_df = ordering.with_row_index(df, ["name"], "idx", within=["kind"])
    assert rows_of(indexed_df) == [
        (kind, name, idx) for kind in "xy" for idx, name in enumerate(sorted(names))
    ]


def test_shards_are_balanced_with_skewed_user(spark):
    ratings_df = ratings(
        spark, make_synthetic_ratings(12_000, n_users=2000, hot_share=1 / 3)
    )
    sharded_df = assign_shards(
        build_examples(ratings_df, array(), lit(True)), 12_000, 12
    )
    assert (
        max(row["count"] for row in sharded_df.groupBy("shard").count().collect())
        < 1.3 * 1000
    )
    split_users_df = (
        sharded_df.groupBy("user_id")
        .agg(count_distinct("shard").alias("shards"))
        .filter("shards > 1")
    )
    assert rows_of(split_users_df) == [("1", 12)]


def test_run_concurrently_preserves_order_and_scheduler_pool_and_propagates_errors(
    spark,
):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        assert run_concurrently(
            spark, lambda: sc.getLocalProperty("spark.scheduler.pool"), lambda: 2
        ) == ["nightly", 2]
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
