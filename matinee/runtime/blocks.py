"""Blocks keyed by ID that keep their partitioning across iterations, so that only messages are shuffled.

Blocks are stored in pair RDDs because a DataFrame loses its partitioning after a grouped Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame

from matinee.kernels.blocks import cut_rows, gather, join_pieces


def join_messages_to_blocks(
    messages: RDD, n_blocks: int, block_parts: Sequence[RDD] = ()
) -> RDD:
    """Return each block ID with its block, merged from the co-partitioned ``block_parts``, and its list of messages."""
    combined_rdd = reduce(RDD.union, [*block_parts, messages.partitionBy(n_blocks)])
    return combined_rdd.mapPartitions(gather, preservesPartitioning=True)


def partition_into_blocks(
    df: DataFrame, block_id: Column, n_blocks: int, dtype: np.dtype
) -> RDD:
    """Partition a DataFrame by ``block_id``, which must be below ``n_blocks``. Each block's ``rows`` are unordered."""
    keyed_df = df.select(block_id.alias("block"), *dtype.names)
    chunks_df = keyed_df.mapInArrow(
        partial(cut_rows, dtype), "block long, piece binary"
    )
    return join_messages_to_blocks(chunks_df.rdd, n_blocks).mapValues(
        partial(join_pieces, dtype)
    )
