"""Pack tokenized documents into training sequences by concatenating and chunking."""

from __future__ import annotations

from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    spark_partition_id,
    struct,
    transform,
    when,
)

from matinee.llm.bpe import token_count
from matinee.llm.columns import document_id
from matinee.llm.kernels.tokens import ID_TYPE, cut_pieces
from matinee.runtime.scratch import materialize

SEQUENCE_LENGTH = 4096
END_ID = 2

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _token_id_literal(token_id: int) -> Column:
    return lit(token_id.to_bytes(ID_TYPE.itemsize, "little"))


def pack_documents(
    encoded: DataFrame, sequence_length: int = SEQUENCE_LENGTH, end_id: int = END_ID
) -> DataFrame:
    """Concatenate ``(doc_id, ids)`` rows, each terminated by ``end_id``, and split them into fixed-length sequences.

    Returns one boundary record per document piece: ``doc_id``, the piece's ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids``. Sequences
    are numbered from 0 and all but the last are full. Every row is packed, including duplicates. Null or empty ``ids``
    yield only the end token.

    Documents are packed in partition order, so sort or shuffle beforehand to control it. The ids are materialized to
    keep that order stable across retries. The first pass counts the tokens in each partition, and the prefix sums of
    those counts give the second pass each partition's start offset. No tokens are shuffled.

    Documents are never truncated, empty input returns no rows, and extra columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    terminated_ids = concat(coalesce("ids", lit(b"")), _token_id_literal(end_id)).alias(
        "ids"
    )
    materialized = materialize(
        encoded.select(document_id(), terminated_ids)
    ).withColumn("part", spark_partition_id())
    token_counts = dict(
        sorted(materialized.groupBy("part").agg(F.sum(token_count())).collect())
    )
    partition_offsets = encoded.sparkSession.sparkContext.broadcast(
        dict(zip(token_counts, accumulate(token_counts.values(), initial=0)))
    )
    return materialized.mapInArrow(
        partial(cut_pieces, starts=partition_offsets, window=sequence_length),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Assemble the pieces from :func:`pack_documents` into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``ids`` and the piece ``boundaries``. A short sequence is padded to
    ``sequence_length``, unless its length is a power of two.
    """
    piece_struct = struct("offset", "length", "doc_id", "start", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_sort(collect_list(piece_struct)).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(
            ids,
            (padded_length * ID_TYPE.itemsize).cast("int"),
            _token_id_literal(pad_id),
        ).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
    )
