"""Exact deduplication by hierarchical dictionary encoding, using only DataFrame operations.

Each text is split into fixed-size blocks, which are sorted so that equal blocks get the same integer id (the ``name``
column). Adjacent ids are then paired and encoded in the same way, level by level, until a single id remains. That id
and its level identify the text. Ids are assigned by comparing values rather than hashes, so collisions are impossible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    greatest,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    size,
    substring,
    transform,
    when,
    xxhash64,
)

from matinee.llm.columns import document_id, doc_id_sort_key, sanitize_text
from matinee.operators.joins import salted_lookup_join, salts_by_size, union_by_name
from matinee.runtime.concurrency import get_target_parallelism
from matinee.runtime.scratch import materialize

BLOCK_BYTES = 4096

# The pattern skips single spaces because replacing them would be a no-op.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_SAMPLE_FRACTION = 0.02
_HOT_VALUE_MIN_COUNT = 200
_HOT_VALUES_PER_TASK = 2
_BROADCAST_BYTES = 32 << 20


def _blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Split normalized text into ``(row, position, value)`` blocks. Only the first block has the doc id and digest."""
    # Sort first so row ids stay deterministic across task retries.
    ordered = documents.select(
        document_id(), sanitize_text().alias("text")
    ).sortWithinPartitions("doc_id", "text")
    content = regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ").cast("binary")
    rows = ordered.select(
        monotonically_increasing_id().alias("row"), "doc_id", content.alias("content")
    )
    starts = sequence(lit(1), greatest(length("content"), lit(1)), lit(block_bytes))
    chunked = rows.select(
        "row",
        "doc_id",
        sha2("content", 256).alias("text_sha256"),
        size(starts).alias("n_blocks"),
        transform(starts, lambda start: substring("content", start, block_bytes)).alias(
            "blocks"
        ),
    )
    blocks = chunked.select(
        "*", posexplode_outer("blocks").alias("position", "value")
    ).drop("blocks")
    return blocks.withColumns(
        {
            name: when(col("position") == 0, col(name))
            for name in ("doc_id", "text_sha256")
        }
    )


def _assign_hot_value_ids(values: DataFrame, min_count: float, limit: int) -> DataFrame:
    """Assign negative ids to up to ``limit`` of the most frequent values. The result is small enough to broadcast."""
    counts = values.groupBy("value").count().filter(col("count") >= min_count)
    top_values = counts.orderBy(desc("count"), "value").limit(limit)
    return materialize(
        top_values.select(
            "value", (-1 - monotonically_increasing_id()).alias("frequent_name")
        )
    )


def _dictionary_encode(blocks: DataFrame, hot_values: DataFrame) -> DataFrame:
    """Replace each ``value`` with an integer id, ``name``, that is equal if and only if the values are equal.

    The id is the rank of a value's first occurrence after hash partitioning and sorting. Hot values already have an id
    and are partitioned by row and position instead, which avoids skew from sending all their copies to one task.
    """
    is_rare = isnull("frequent_name")
    keyed = blocks.join(broadcast(hot_values), "value", "left").withColumns(
        {
            "route": when(is_rare, xxhash64("value")).otherwise(
                xxhash64("row", "position")
            ),
            "value": when(is_rare, col("value")),
        }
    )
    ordered = keyed.repartition("route").sortWithinPartitions("route", "value")
    ranked = ordered.withColumn("rank", monotonically_increasing_id())
    value_id = coalesce(
        "frequent_name", F.min("rank").over(Window.partitionBy("route", "value"))
    )
    return ranked.select(*blocks.drop("value").columns, value_id.alias("name"))


def _pairs(encoded: DataFrame) -> DataFrame:
    """Build the next level's values by pairing adjacent ids within each document. An odd last id stays unpaired."""
    pair_members = encoded.withColumns(
        {"side": col("position") % 2, "position": shiftright("position", 1)}
    )
    left, right = (F.max(when(col("side") == side, col("name"))) for side in (0, 1))
    return pair_members.groupBy("row", "n_blocks", "position").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("text_sha256").alias("text_sha256"),
        concat_ws(" ", left, right).alias("value"),
    )


def assign_text_identities(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each document's ``doc_id``, ``text_sha256`` and an ``identity`` that matches if and only if the texts do.

    Identities are only comparable within a single result. The text is shuffled once; each later level processes half
    as many ids, and only for documents long enough to need that level.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    max_hot_values = min(
        _HOT_VALUES_PER_TASK * get_target_parallelism(documents.sparkSession),
        _BROADCAST_BYTES // block_bytes,
    )
    sampled = _blocks(documents.sample(_SAMPLE_FRACTION, seed=0), block_bytes)
    hot_values = _assign_hot_value_ids(
        sampled, _HOT_VALUE_MIN_COUNT * _SAMPLE_FRACTION, max_hot_values
    )
    encoded = materialize(
        _dictionary_encode(_blocks(documents, block_bytes), hot_values)
    )
    max_level = ((encoded.agg(F.max("n_blocks")).first()[0] or 1) - 1).bit_length()
    level_results = []
    for level in range(max_level + 1):
        is_complete = col("n_blocks") <= 2**level
        identity = concat_ws(":", lit(level), "name").alias("identity")
        level_results.append(
            encoded.filter(is_complete).select("row", "doc_id", "text_sha256", identity)
        )
        if level < max_level:
            # A pair can only be hot if both of its halves are.
            hot_values = _assign_hot_value_ids(
                _pairs(encoded.filter(~is_complete & (col("name") < 0))),
                _HOT_VALUE_MIN_COUNT,
                max_hot_values,
            )
            encoded = materialize(
                _dictionary_encode(_pairs(encoded.filter(~is_complete)), hot_values)
            )
    return union_by_name(level_results)


def find_exact_duplicate_groups(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to a single space. Text is not
    trimmed, null is treated as empty, and ``text_sha256`` is the digest of the normalized text. Exactly one row per
    group is ``kept``: the one with the smallest ``doc_id`` (nulls last), even if several rows share that id.

    Texts are never truncated, empty input returns no rows, and extra columns are ignored.
    """
    identities = assign_text_identities(documents, block_bytes)
    canonical_row = F.min(doc_id_sort_key("row")).alias("keeper")
    groups = identities.groupBy("identity").agg(
        canonical_row, count("*").alias("group_size")
    )
    duplicate_groups = materialize(groups.filter("group_size > 1"))
    joined = salted_lookup_join(
        identities,
        duplicate_groups,
        "identity",
        hot=salts_by_size(duplicate_groups, "identity", col("group_size")),
    )
    return joined.select(
        "doc_id",
        coalesce("keeper.doc_id", "doc_id").alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (coalesce("keeper.row", "row") == col("row")).alias("kept"),
        "text_sha256",
    )
