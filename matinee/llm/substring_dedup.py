"""Exact substring deduplication (Lee et al., 2022) by merging Burrows-Wheeler transforms (BWTs).

Building one BWT of the whole corpus would shuffle every suffix on each merge pass. Instead, the corpus is first
partitioned so that all copies of a window land in the same bounded-size group, and text that cannot be a duplicate is
not shuffled. Each shard of a group is then transformed independently, with identical passages collapsed into one
string, and the group's BWTs are merged. Hashes are only used for partitioning: duplicates are confirmed by comparing
bytes.

The copies of a very frequent passage are spread across many groups. The text that each of those groups retains is
reprocessed until every window has been compared with its earliest occurrence.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from matinee.llm.columns import document_id, sanitize_text
from matinee.llm.kernels import anchors, repeats
from matinee.operators.joins import (
    broadcast_if_small,
    salted_lookup_join,
    union_by_name,
)
from matinee.runtime.concurrency import get_target_parallelism
from matinee.runtime.scratch import materialize

MAX_WINDOW_BYTES = 10_000

_KEYS_PER_BUCKET = 500_000
_UNITS_PER_TASK = 4
_PIECE_COLUMNS = ["id_order", "text_order", "row", "start", "text"]


@dataclass(frozen=True)
class SubstringSettings:
    """Settings for substring deduplication.

    ``min_bytes`` is the minimum length of a duplicate to remove. The other settings only affect performance.

    Texts are stored in blocks of ``block_bytes``, and passages are split after ``stretch_windows`` windows. A merge
    combines ``shards_per_group`` BWTs of ``shard_bytes`` each and needs about 150 times their size in memory.
    """

    min_bytes: int = 100
    block_bytes: int = 4 << 20
    stretch_windows: int = 2048
    shard_bytes: int = 128 << 10
    shards_per_group: int = 4


class _TextBlocks(NamedTuple):
    """A materialized table of text blocks, with its block count and total size in bytes."""

    table: DataFrame
    n_blocks: int
    n_bytes: int

    @classmethod
    def of(cls, pieces_df: DataFrame, block_bytes: int) -> _TextBlocks:
        pack_batches = partial(repeats.pack_blocks, block_bytes=block_bytes)
        blocks_df = materialize(
            pieces_df.mapInArrow(pack_batches, repeats.BLOCK_SCHEMA)
        )
        return cls(
            blocks_df,
            *blocks_df.selectExpr("count(*)", "zeroifnull(sum(n_bytes))").first(),
        )

    def grouped(self, rows: DataFrame) -> GroupedData:
        return rows.repartition(
            _compute_task_count(rows, self.n_blocks), "block"
        ).groupBy("block")


def _compute_task_count(rows: DataFrame, n_units: int) -> int:
    """Return the task count for ``n_units`` blocks, buckets or groups, scaling with the data to bound task size."""
    return max(
        1,
        min(n_units, get_target_parallelism(rows.sparkSession)),
        n_units // _UNITS_PER_TASK,
    )


def _dealt(rows: DataFrame, number: str, n_units: int) -> DataFrame:
    return rows.repartitionById(_compute_task_count(rows, n_units), number)


def _find_candidate_passages(
    blocks: _TextBlocks, n_choices: int, settings: SubstringSettings
) -> DataFrame:
    """Return passages covering all windows whose key occurs more than once. Identical windows share a ``family``."""
    window_bytes = settings.min_bytes
    stretch_windows = settings.stretch_windows
    find_runs = partial(
        anchors.keyed_runs,
        length=window_bytes,
        n_choices=n_choices,
        stretch_windows=stretch_windows,
    )
    n_buckets = 1 + 2 * blocks.n_bytes // (n_choices + 1) // _KEYS_PER_BUCKET
    build_key_requests = partial(
        repeats.cast_ballots, find_runs=find_runs, n_buckets=n_buckets
    )
    requests_df = _dealt(
        blocks.table.mapInArrow(build_key_requests, anchors.KEY_REQUEST_SCHEMA),
        "bucket",
        n_buckets,
    )
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        anchors.elect_families, anchors.KEY_RESPONSE_SCHEMA
    )
    cogrouped = blocks.grouped(blocks.table).cogroup(blocks.grouped(responses_df))
    return cogrouped.applyInArrow(
        lambda block, responses: repeats.extract_passages(
            block, responses, find_runs, window_bytes
        ),
        repeats.PASSAGE_SCHEMA,
    )


def _merge_in_groups(passages_df: DataFrame, settings: SubstringSettings) -> DataFrame:
    """Partition materialized passages into groups by family, build each shard's BWT, and merge the BWTs per group."""
    window_bytes = settings.min_bytes
    n_bytes = F.sum(length("text"))
    # Once keys are whole windows, a family has at most ``stretch_windows`` distinct windows, so this cap ensures that
    # each part shrinks by at least half.
    max_parts = (n_bytes - count("*") * (window_bytes - 1)) / (
        2 * settings.stretch_windows
    )
    n_parts = floor(least(n_bytes / settings.shard_bytes, max_parts))
    families_df = materialize(
        passages_df.groupBy("family").agg(
            n_bytes.alias("n_bytes"), n_parts.alias("n_parts")
        )
    )
    total_bytes, n_skewed = families_df.selectExpr(
        "zeroifnull(sum(n_bytes))", "count_if(n_parts > 1)"
    ).first()
    skewed_families_df = broadcast_if_small(
        families_df.filter("n_parts > 1").drop("n_bytes"), n_skewed
    )

    n_groups = max(
        1, math.ceil(total_bytes / settings.shard_bytes / settings.shards_per_group)
    )
    salt = pmod(xxhash64("row", "start", "n_parts"), "n_parts")
    assigned_df = salted_lookup_join(passages_df, skewed_families_df, "family").select(
        *_PIECE_COLUMNS,
        isnotnull("n_parts").alias("is_split"),
        pmod(xxhash64("family", salt), lit(n_groups)).cast("int").alias("group"),
        pmod(F.hash("text"), lit(settings.shards_per_group)).alias("shard"),
    )
    shards = assigned_df.repartition(
        _compute_task_count(assigned_df, n_groups), "group", "shard"
    ).groupBy("group", "shard")
    bwt_df = _dealt(
        shards.applyInArrow(repeats.transform_shard, repeats.SHARD_SCHEMA),
        "group",
        n_groups,
    )
    return bwt_df.groupBy("group").applyInArrow(
        lambda group: repeats.merge_shards(group, window_bytes),
        repeats.REPEAT_SPAN_SCHEMA,
    )


def _find_repeated_spans(corpus: _TextBlocks, settings: SubstringSettings) -> DataFrame:
    """Return possibly overlapping spans (``row``, ``start``, ``end``) that together cover all duplicate windows."""
    # Reserve at least a third of the window for the minimizer, so that few keys collide by chance.
    blocks = corpus
    n_choices = 2 ** (settings.min_bytes // 3).bit_length()
    span_dfs = []
    while True:
        merged_df = materialize(
            _merge_in_groups(
                materialize(_find_candidate_passages(blocks, n_choices, settings)),
                settings,
            )
        )
        span_dfs.append(merged_df.filter(isnull("text")).select("row", "start", "end"))
        unresolved_df = merged_df.filter(isnotnull("text")).select(_PIECE_COLUMNS)
        if unresolved_df.isEmpty():
            return union_by_name(span_dfs)
        # Later passes use one key per window, which needs more memory per byte, so use smaller blocks.
        blocks = _TextBlocks.of(unresolved_df, math.ceil(settings.block_bytes / 4))
        n_choices = 1


def remove_repeated_substrings(
    documents: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Remove duplicate substrings of at least ``min_bytes`` bytes, keeping the first occurrence.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans``, the ``kept`` bytes
    and their decoded ``text``.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` that also occurs earlier: in a document with a
    smaller id, or at a lower offset in the same document. Matches may overlap but never cross document boundaries, and
    are all evaluated against the original input. ``spans`` are the maximal removed byte ranges, with exclusive ends.
    Where a span splits a character, ``text`` contains a replacement character.

    Null texts are treated as empty, texts are never truncated, and empty input returns no rows. Null ids sort last, and
    rows with the same id are ordered by text hash; among identical rows, one is treated as the first. Other columns are
    ignored.
    """
    if not 1 <= settings.min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_WINDOW_BYTES}")
    pieces_df = documents.select(
        document_id(), sanitize_text().cast("binary").alias("text")
    ).withColumns(
        {
            "id_order": coalesce("doc_id", lit(2**63 - 1)),
            "text_order": shiftrightunsigned(xxhash64("text"), 2)
            + isnull("doc_id").cast("long") * 2**62,
            "start": lit(0).cast("long"),
        }
    )
    corpus = _TextBlocks.of(pieces_df, settings.block_bytes)
    spans_df = _find_repeated_spans(corpus, settings).withColumn(
        "block", shiftright("row", anchors.MEMBER_BITS)
    )
    cogrouped = corpus.grouped(corpus.table).cogroup(corpus.grouped(spans_df))
    return cogrouped.applyInArrow(
        repeats.remove_spans, repeats.REMAINDER_SCHEMA
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        "spans",
        "kept",
        sanitize_text("kept").alias("text"),
    )
