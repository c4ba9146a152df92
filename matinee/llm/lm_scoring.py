"""Score documents by prediction by partial matching (PPM), with a unigram word model as the baseline.

Both models are trained on every training document and are never pruned or broadcast. Documents are packed into
compressed blocks. Each block emits its distinct words and byte n-grams once, joins look up their weights, and the
weights are summed per document within the block. This limits skew: even the most frequent word has one row per block.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from matinee.kernels.arrays import as_numpy
from matinee.llm.columns import document_id, sanitize_text
from matinee.llm.kernels.blocks import (
    census,
    pack_blocks,
    score_block,
    tally_grams,
    tally_words,
)
from matinee.llm.kernels.ppm import (
    TRUNK_ORDER,
    gram_mask,
    extend_trie,
    compute_branch_weights,
)
from matinee.operators.joins import broadcast_if_small, union_by_name
from matinee.operators.ordering import with_row_index
from matinee.runtime.scratch import materialize

ORDER = 4
BLOCK_BYTES = 32 << 20
SMOOTHING = 0.1

_SUPPORTED_ORDERS = range(TRUNK_ORDER + 1, 7)
_DOCUMENT_TOTALS_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, n_bytes long, score double"


def is_holdout_fold(n_folds: int = 10) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string is divisible by ``n_folds``. A null id hashes to 0."""
    return crc32(sanitize_text("doc_id").cast("binary")) % n_folds == 0


def _sum_counts(counts: DataFrame, key: Column | str) -> DataFrame:
    return counts.groupBy(key).agg(F.sum("count").alias("count"))


def _assign_block_ids(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the blocks and add a zero-based ``block`` id without shuffling them. Also return the block count."""
    materialized = materialize(
        blocks.withColumn("place", monotonically_increasing_id())
    )
    block_ids = with_row_index(materialized.select("place"), ["place"], "block")
    n_blocks = block_ids.count()
    return (
        materialized.join(broadcast_if_small(block_ids, n_blocks), "place").drop(
            "place"
        ),
        n_blocks,
    )


def _partition_by_block(df: DataFrame, n_blocks: int) -> GroupedData:
    """Group by block, one per partition. Blocks are large and few, so hash partitioning would be skewed."""
    with_int_ids = df.withColumn("block", col("block").cast("int"))
    return with_int_ids.repartitionById(max(1, n_blocks), "block").groupBy("block")


def compute_ngram_weights(counts: DataFrame, order: int) -> DataFrame:
    """Build a trie from materialized ``(gram, count)`` rows and return each n-gram's log10 probability as ``weight``.

    Below its trunk, the trie is partitioned by the last two bytes of the context. The alphabet bounds both parts
    regardless of corpus size: the trunk, which is sent to every task, has at most ``256 ** 2`` counts, and a branch at
    most ``256 ** (order - 1)``.
    """
    trunk_counts = _sum_counts(
        counts, col("gram").bitwiseAND(gram_mask(TRUNK_ORDER)).alias("gram")
    ).toArrow()
    trunk = extend_trie(
        None,
        TRUNK_ORDER,
        as_numpy(trunk_counts["gram"]),
        as_numpy(trunk_counts["count"]),
    )
    branches = counts.withColumn(
        "branch", shiftright("gram", 8).bitwiseAND(gram_mask(TRUNK_ORDER))
    ).groupBy("branch")
    return branches.applyInArrow(
        lambda branch: compute_branch_weights(branch, trunk, order),
        "gram long, weight double",
    )


def score_documents(
    documents: DataFrame,
    held_out: Column,
    order: int = ORDER,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    Text is tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token. Returns one row per
    document with ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (total
    training tokens), ``base_score`` (unigram log10 probability with add-0.1 smoothing), ``score`` (PPM log10
    probability over contexts of up to ``order`` bytes, with each word terminated by a space) and ``bits_per_byte``.

    Null or blank text yields only the end token. Duplicate rows are each trained on and scored, and a null
    ``held_out`` is treated as true. With no training text, every byte has probability 1/256. To score one corpus with
    a model trained on another, pass their union and hold out the corpus to be scored.

    Text is never truncated, empty input returns no rows, and extra columns are ignored.
    """
    if order not in _SUPPORTED_ORDERS:
        raise ValueError(
            f"order must lie between {_SUPPORTED_ORDERS[0]} and {_SUPPORTED_ORDERS[-1]}"
        )
    rows = documents.select(
        document_id(),
        coalesce(held_out, lit(True)).alias("held_out"),
        sanitize_text().alias("text"),
    )
    packed = rows.mapInArrow(
        partial(pack_blocks, block_bytes=block_bytes), "documents binary"
    )
    blocks, n_blocks = _assign_block_ids(packed)

    word_counts = blocks.mapInArrow(
        partial(census, key="word", tally=tally_words),
        "block long, word binary, count long",
    )
    ngram_counts = blocks.mapInArrow(
        partial(census, key="gram", tally=partial(tally_grams, order=order)),
        "block long, gram long, count long",
    )
    vocabulary = materialize(_sum_counts(word_counts.filter("count > 0"), "word"))
    n_train_tokens, vocab_size = vocabulary.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    word_weights = vocabulary.select(
        "word", col("count").cast("double").alias("weight")
    )
    block_weights = [
        word_counts.drop("count").join(word_weights.hint("merge"), "word"),
        ngram_counts.drop("count").join(
            compute_ngram_weights(
                materialize(_sum_counts(ngram_counts, "gram")), order
            ).hint("merge"),
            "gram",
        ),
    ]
    cogrouped = _partition_by_block(blocks, n_blocks).cogroup(
        _partition_by_block(union_by_name(block_weights), n_blocks)
    )
    doc_totals = cogrouped.applyInArrow(
        lambda block, weights: score_block(block, weights, order, SMOOTHING),
        _DOCUMENT_TOTALS_SCHEMA,
    )

    log_normalizer = math.log10(n_train_tokens + SMOOTHING * (vocab_size + 1))
    return doc_totals.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_normalizer).alias("base_score"),
        "score",
        (-math.log2(10) * col("score") / col("n_bytes")).alias("bits_per_byte"),
    )
