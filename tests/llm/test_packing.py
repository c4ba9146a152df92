from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from matinee.llm import bpe, queries
from matinee.llm.packing import assemble_sequences, pack_documents
from matinee.runtime.frames import collect_records
from tests.builders import make_df, rows_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    numbered,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.llm.test_bpe import as_bytes


def sort_by_stream_position(pieces_df, sequence_length):
    """Collect pieces in (sequence_id, offset) order and assert that they fill the sequences without gaps."""
    sorted_pieces = collect_records(pieces_df.orderBy("sequence_id", "offset"))
    position = 0
    for piece in sorted_pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            position, sequence_length
        )
        assert 0 < piece["length"] <= sequence_length - piece["offset"]
        position += piece["length"]
    return sorted_pieces


def count_unpacked_documents(pieces_df, sequence_length):
    """Reassemble documents from their pieces and count each (doc_id, token ids) pair."""
    doc_counts, ids = Counter(), b""
    for piece in sort_by_stream_position(pieces_df, sequence_length):
        assert 4 * piece["start"] == len(ids)
        ids += piece["ids"]
        if len(ids) == 4 * piece["doc_tokens"]:
            doc_counts[piece["doc_id"], ids] += 1
            ids = b""
    return doc_counts


def encode_with_eos(tokenizer, text):
    return as_bytes([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])


def test_query_packs_every_token_exactly_once(spark, data_dir, library_tokenizer):
    texts = dict(rows_of(queries.read_documents(spark, data_dir), "doc_id", "text"))
    ids_by_doc = {
        doc_id: encode_with_eos(library_tokenizer, text)
        for doc_id, text in texts.items()
    }
    packed_counts = Counter()
    for piece in sort_by_stream_position(queries.packed_pieces(spark, data_dir), 4096):
        token_ids = ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids) // 4,
        )
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[4 * piece["start"] :][: 4 * piece["length"]]
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(token_ids) // 4 for doc_id, token_ids in ids_by_doc.items()
    }


def test_edge_case_rows_round_trip_across_partitions_and_batches(
    spark, settings, library_tokenizer
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    pieces_df = pack_documents(
        bpe.encode(
            make_edge_case_documents(spark), queries.load_production_tokenizer()
        ),
        sequence_length=100,
    )
    expected = Counter(
        (doc_id, encode_with_eos(library_tokenizer, text))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert count_unpacked_documents(pieces_df, 100) == expected


@pytest.mark.parametrize(
    ("last", "last_sequence"), [([], [8, 2]), ([(4, None)], [8, 2, 2, 0, 0])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, last, last_sequence
):
    rows = [
        (1, as_bytes([5, 5, 5, 5])),
        (2, as_bytes([6])),
        (3, as_bytes([7, 7, 7, 8])),
        *last,
    ]
    encoded_df = make_df(spark, "doc_id long, tokens binary", rows)
    pieces_df = pack_documents(
        with_conflicting_columns(encoded_df).withColumn("ids", encoded_df.tokens),
        sequence_length=5,
    )
    sequences = rows_of(
        assemble_sequences(pieces_df, sequence_length=5),
        "sequence_id",
        "ids",
        "boundaries",
    )
    actual = [list(np.frombuffer(ids, "<u4")) for _, ids, _ in sequences]
    assert actual == [[5, 5, 5, 5, 2], [6, 2, 7, 7, 7], last_sequence]
    assert [tuple(boundary.values()) for boundary in sequences[1][2]] == [
        (0, 2, 2, 0),
        (2, 3, 3, 0),
    ]


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_documents(
                bpe.encode(numbered(spark, []), queries.load_production_tokenizer())
            )
        ).count()
        == 0
    )
