"""Build a trie of conversation turns to measure the savings from prefix caching or tree-structured training batches.

Conversations are sorted by their turns and split into shards of bounded size. This avoids skew: a prefix or an entire
conversation shared by a third of the rows simply spans many shards. Each shard builds its own double-array trie, and
only the few nodes that adjacent shards may share are then merged.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    expr,
    first,
    isnotnull,
    isnull,
    length,
    lit,
    lpad,
    row_number,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
)

from matinee.llm.columns import sanitize_text
from matinee.llm.kernels import double_array
from matinee.llm.kernels.double_array import DIGEST_BYTES, LENGTH_BYTES
from matinee.operators.joins import (
    broadcast_if_small,
    salted_lookup_join,
    union_by_name,
)
from matinee.runtime.scratch import materialize

TURNS_PER_SHARD = 200_000

_SUM_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_OUTPUT_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    *_SUM_COLUMNS,
    "ends_sha256",
    "n_ends",
    "n_chars",
]


def collect_messages(turns: DataFrame, *group_cols: str) -> DataFrame:
    """Group ``(conv_id, turn, role, text)`` rows by conversation into a ``messages`` array of ``role`` and ``text``.

    Null roles and texts become empty strings. Messages are sorted by ``turn`` (nulls first), then by role and text,
    and duplicates are kept. ``group_cols`` are added to the grouping key; other columns are ignored.
    """
    message = struct(
        "turn", sanitize_text("role").alias("role"), sanitize_text("text").alias("text")
    )
    messages = transform(
        sort_array(collect_list(message)), lambda msg: msg.dropFields("turn")
    )
    return turns.groupBy(*group_cols, "conv_id").agg(messages.alias("messages"))


def _prefix_sort_key() -> Column:
    """Encode the messages as a binary key that sorts each conversation immediately before its continuations."""

    def encode_message(message: Column) -> Column:
        role, text = (coalesce(message[name], lit("")) for name in ("role", "text"))
        digest = sha2(concat_ws(":", length(role).cast("string"), role, text), 256)
        return concat(
            substring(digest, 1, 2 * DIGEST_BYTES),
            lpad(F.hex(length(text)), 2 * LENGTH_BYTES, "0"),
        )

    return unhex(concat_ws("", transform("messages", encode_message)))


def _compute_boundary_corrections(shared_nodes: DataFrame) -> DataFrame:
    """Compute additive corrections to the per-shard metrics for each path of nodes that continues into the next shard.

    Both shards count such a node as a child, and both treat one of its members as the first occurrence, which saves
    no tokens. If the path ends in a leaf, the next shard counts either that leaf again or its descendants instead.
    """
    last_shards = shared_nodes.groupBy("node").agg(F.max("shard").alias("last_shard"))
    bottom_up_window = Window.partitionBy("shard").orderBy(desc("depth"))
    spanning_nodes = salted_lookup_join(shared_nodes, last_shards, "node").filter(
        "shard < last_shard"
    )
    return spanning_nodes.select(
        "node",
        (-(row_number().over(bottom_up_window) > 1).cast("long")).alias("n_children"),
        (-(first("n_children").over(bottom_up_window) == 0).cast("long")).alias(
            "n_leaves"
        ),
        F.sum("n_chars").over(bottom_up_window).alias("saved_tokens"),
    )


def _merge_shared_nodes(shared_nodes: DataFrame) -> DataFrame:
    """Merge nodes that may appear in multiple shards into one row per node."""
    sum_aggs = [F.sum(name).alias(name) for name in (*_SUM_COLUMNS, "n_ends")]
    min_aggs = [
        F.min(name).alias(name) for name in ("conv_id", "depth", "n_chars", "parent")
    ]
    nodes = (
        union_by_name([shared_nodes, _compute_boundary_corrections(shared_nodes)])
        .groupBy("node")
        .agg(*sum_aggs, *min_aggs)
    )
    ends = shared_nodes.filter(isnotnull("ends")).select("node", "shard", "ends")
    sorted_ends = ends.repartition("node").sortWithinPartitions("node", "shard")
    digests = sorted_ends.mapInArrow(double_array.digest_ends, double_array.ENDS_SCHEMA)
    return nodes.join(digests, "node", "left").withColumn(
        "ends_sha256", expr("nvl(ends_sha256, sha2('', 256))")
    )


def build_prefix_trie(
    conversations: DataFrame, shard_turns: int = TURNS_PER_SHARD
) -> DataFrame:
    """Return one trie node per distinct message prefix of the ``(conv_id, messages)`` rows, including the empty prefix.

    A node's *members* are the conversations that start with its prefix. Each node has ``conv_id`` (smallest member
    id), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs`` (member count), ``n_children`` and ``n_chars``
    (code points in its last message). ``n_leaves`` and ``saved_tokens``, the sum of ``(n_convs - 1) * n_chars``, cover
    its subtree, including the node itself. ``n_ends`` counts the members that end at the node, and ``ends_sha256``
    hashes their comma-separated ids in ascending order. Messages are compared by 128 bits of their SHA-256, so the
    text itself is never shuffled.

    Null messages, roles and texts are treated as empty, and a conversation with no messages ends at the root. Rows
    with a null id are dropped, duplicate rows are all counted, and empty input has no root. Extra columns are ignored.
    """
    paths = conversations.select(
        col("conv_id").cast("long"), _prefix_sort_key().alias("path")
    ).filter("conv_id IS NOT NULL")
    build_fn = partial(double_array.trie_nodes, shard_turns=shard_turns)
    nodes = materialize(
        materialize(paths)
        .orderBy("path", "conv_id")
        .mapInArrow(build_fn, double_array.NODE_SCHEMA)
    )
    shared_nodes = materialize(_merge_shared_nodes(nodes.filter(isnotnull("node"))))
    parents = broadcast_if_small(
        shared_nodes.selectExpr("node AS parent", "conv_id AS merged_conv_id")
    )
    local_nodes = nodes.filter(isnull("node"))
    with_parents = salted_lookup_join(
        union_by_name([shared_nodes, local_nodes.filter(isnotnull("parent"))]),
        parents,
        "parent",
    )
    output_dfs = [
        local_nodes.filter(isnull("parent")),
        with_parents.withColumn("parent_conv_id", col("merged_conv_id")),
    ]
    return union_by_name([df.select(_OUTPUT_COLUMNS) for df in output_dfs])
