"""Tests for the data shuffled between epochs of sharded training."""

from __future__ import annotations

import numpy as np

from matinee.kernels import shards
from matinee.kernels.factors import FactorLearner
from matinee.runtime.blocks import partition_into_blocks, join_messages_to_blocks


def test_joining_messages_does_not_reshuffle_blocks(spark):
    df = spark.range(30)
    blocks_rdd = partition_into_blocks(df, df.id % 3, 3, np.dtype([("id", "i8")]))
    totals_rdd = blocks_rdd.mapValues(
        lambda block: {"total": int(block["rows"]["id"].sum())}
    )
    joined_rdd = join_messages_to_blocks(
        spark.sparkContext.parallelize([(2, ("step",))]), 3, [blocks_rdd, totals_rdd]
    )
    actual = (
        joined_rdd.mapValues(
            lambda pair: (len(pair[0]["rows"]), pair[0]["total"], pair[1])
        )
        .glom()
        .collect()
    )
    assert actual == [
        [(0, (10, 135, []))],
        [(1, (10, 145, []))],
        [(2, (10, 155, [("step",)]))],
    ]
    lineage = joined_rdd.toDebugString().decode()
    assert lineage.index("PartitionerAwareUnionRDD") < lineage.index("ShuffledRDD")


def test_shard_sends_deltas_only_for_shared_vectors_after_epoch():
    learner = FactorLearner(4, 0.015, 0.005, 0.2, 0.01, (1, 5))
    n_users = 500
    replicas = np.array(
        [(0, slot, slot, True, slot == n_users) for slot in range(n_users + 1)],
        shards.REPLICA_DTYPE,
    )
    examples = np.array(
        [(user, n_users, 1, 5, [3]) for user in range(n_users)],
        shards.example_dtype(learner),
    )
    shard = shards.assemble_shard(
        learner, ({"rows": replicas}, [(0, examples.tobytes())])
    )
    ((_, (sent_replicas, deltas, _)),) = shards.send_changes(
        8, shards.train_shard(learner, 42, 1, (shard, []))
    )
    assert sent_replicas["slot"].tolist() == [n_users]
    assert deltas.shape == (1, 5) and deltas[0, 0] > 0
