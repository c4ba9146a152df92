from __future__ import annotations

import hashlib
import json
import random
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from matinee.llm import bpe, queries
from matinee.llm.kernels import tokens
from matinee.llm.kernels.texts import lengths_to_offsets
from matinee.llm.kernels.token_automaton import WORD_END, TokenAutomaton, compile_merges
from tests.builders import make_df, rows_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    numbered,
    make_edge_case_documents,
    prose,
)

LOSSLESS_TOKENIZER_FILE = "byte_bpe_50k.json"


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def round_trip_with_library(tokenizer, rows):
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    return sort_rows(
        [
            (doc_id, as_bytes(ids), tokenizer.decode(ids, skip_special_tokens=False))
            for doc_id, ids in encoded
        ]
    )


def round_trip_with_automaton(documents_df, tokenizer_file=queries.TOKENIZER_FILE):
    tokenizer = bpe.compile_tokenizer(bpe.tokenizer_path(tokenizer_file))
    return rows_of(bpe.decode(bpe.encode(documents_df, tokenizer), tokenizer))


def random_merges(seed):
    rng = random.Random(seed)
    vocab = {symbol: (symbol,) for symbol in range(2 * WORD_END)}
    merges = []
    left_candidates = [0, 1]
    right_candidates = [0, 1, WORD_END, WORD_END + 1]
    while len(merges) < 25:
        left = rng.choice(left_candidates)
        right = rng.choice(right_candidates)
        merged = len(vocab)
        if (symbols := vocab[left] + vocab[right]) not in vocab.values():
            vocab[merged] = symbols
            merges.append((left, right, merged))
            right_candidates.append(merged)
            left_candidates += [merged] * (symbols[-1] < WORD_END)
    return vocab, merges


def apply_merges_in_order(word, merges):
    symbols = [*word[:-1], word[-1] + WORD_END]
    for left, right, merged in merges:
        i = 0
        while i < len(symbols) - 1:
            if symbols[i : i + 2] == [left, right]:
                symbols[i : i + 2] = [merged]
            i += 1
    return symbols


@pytest.mark.parametrize("seed", range(12))
def test_automaton_matches_applying_merges_in_order(seed):
    vocab, merges = random_merges(seed)
    words = [word for length in range(1, 10) for word in product((0, 1), repeat=length)]
    words += [(0,) * 301, tuple(random.Random(seed).choices((0, 1), k=400))]
    automaton = TokenAutomaton(compile_merges(vocab, merges))
    ids, counts = automaton.encode(
        np.concatenate(words), lengths_to_offsets(np.array(list(map(len, words))))
    )
    assert list(map(list, np.split(ids, np.cumsum(counts)[:-1]))) == [
        apply_merges_in_order(word, merges) for word in words
    ]


@pytest.mark.parametrize("file", [queries.TOKENIZER_FILE, LOSSLESS_TOKENIZER_FILE])
def test_round_trip_matches_library_on_edge_case_texts(spark, file):
    rng = random.Random(3)
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    stable_code_points = [
        cp for first, last in tokens.STABLE_RANGES for cp in range(first, last + 1)
    ]
    texts = [
        "It's they'RE ''s !'s 'twas we'll've 12½³ x</w> </w>y",
        "a<|endoftext|>b <|startoftext|><|endoftext|≯ <|ENDOFTEXT|> <|endoftext|",
        "ΟΔΟΣ İstanbul ǅ ẞ é ́ 한 Å a\u0085b c d　e​f\x1cg᠎h",
        "  two  gaps\t\tand\r\n\r\n \x0b\x0c more   \n",
        "a" * 3001 + " " + prose("one word", 3000).replace(" ", "") + " " + "=" * 1000,
        " ".join(f"a{chr(cp)}'s{chr(cp)}{chr(cp)}." for cp in stable_code_points),
    ]
    for _ in range(60):
        texts.append(
            "".join(
                chr(rng.choice(code_points)) + rng.choice(["", "a", " ", "."])
                for _ in range(300)
            )
        )
    expected = round_trip_with_library(
        Tokenizer.from_file(bpe.tokenizer_path(file)), enumerate(texts)
    )
    assert round_trip_with_automaton(numbered(spark, texts), file) == expected


def test_lossless_tokenizer_round_trips_edge_case_rows(spark):
    actual = [
        (doc_id, decoded)
        for doc_id, _, decoded in round_trip_with_automaton(
            make_edge_case_documents(spark), LOSSLESS_TOKENIZER_FILE
        )
    ]
    assert sort_rows(actual) == sort_rows(
        [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    )
    assert round_trip_with_automaton(
        numbered(spark, [None]), LOSSLESS_TOKENIZER_FILE
    ) == [(0, b"", "")]


def test_decode_matches_library_on_partial_utf8_sequences(spark):
    path = bpe.tokenizer_path(LOSSLESS_TOKENIZER_FILE)
    reference_tokenizer = Tokenizer.from_file(path)
    ids = reference_tokenizer.encode("a 😀 漢字 한").ids
    id_slices = [ids[start:end] for end in range(len(ids) + 1) for start in range(end)]
    encoded_df = make_df(
        spark, "doc_id long, ids binary", list(enumerate(map(as_bytes, id_slices)))
    )
    decoded_df = bpe.decode(encoded_df, bpe.compile_tokenizer(path))
    assert rows_of(decoded_df, "doc_id", "decoded") == list(
        enumerate(map(reference_tokenizer.decode, id_slices))
    )


def test_edge_case_rows_match_library_when_word_cache_fills_up(
    spark, library_tokenizer, monkeypatch
):
    monkeypatch.setattr(tokens, "_ENCODED_SLICE_BYTES", 300)
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 4000)
    expected = round_trip_with_library(
        library_tokenizer, [row[:2] for row in EDGE_CASE_ROWS]
    )
    assert (
        round_trip_with_automaton(make_edge_case_documents(spark).coalesce(1))
        == expected
    )


def test_query_matches_library(spark, data_dir, library_tokenizer):
    reference_rows = round_trip_with_library(
        library_tokenizer,
        rows_of(queries.read_documents(spark, data_dir), "doc_id", "text"),
    )
    assert rows_of(queries.token_digests(spark, data_dir)) == [
        (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )
        for doc_id, ids, decoded in reference_rows
    ]


def test_decode_skips_null_and_unknown_ids(spark):
    encoded_df = make_df(
        spark, "doc_id long, ids binary", [(1, None), (2, as_bytes([0, 2**31, 49407]))]
    )
    decoded_df = bpe.decode(encoded_df, queries.load_production_tokenizer())
    assert rows_of(decoded_df, "doc_id", "decoded") == [(1, ""), (2, "! <|endoftext|>")]


def test_empty_input_returns_no_tokens(spark):
    assert round_trip_with_automaton(numbered(spark, [])) == []


@pytest.mark.parametrize(
    "change",
    [{"normalizer": {"type": "NFKC"}}, {"pre_tokenizer": None}, {"decoder": None}],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, change):
    config = json.loads(
        Path(bpe.tokenizer_path(LOSSLESS_TOKENIZER_FILE)).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(json.dumps(config | change))
    with pytest.raises(ValueError, match="word ends"):
        bpe.compile_tokenizer(str(tmp_path / "other.json"))
