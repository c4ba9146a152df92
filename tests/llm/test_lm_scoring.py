from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import lit

from matinee.llm import queries, queries_sql
from matinee.llm.kernels import blocks, ppm
from matinee.llm.lm_scoring import is_holdout_fold, score_documents
from tests.builders import rows_of
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    numbered,
    make_edge_case_documents,
    prose,
    split_words,
)

SCORE_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
]


def events(text, order):
    data = (
        b"\xfe" * order
        + "".join(f"{word} " for word in split_words(text, lower=True)).encode()
        + b"\xff"
    )
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def reference_ppm(training_texts, order):
    """Return a log10 probability scorer using textbook PPM (escape method C with exclusion)."""
    context_counts = defaultdict(Counter)
    for (context, byte), count in Counter(
        event for text in training_texts for event in events(text, order)
    ).items():
        for start in range(order + 1):
            context_counts[context[start:]][byte] += count

    @cache
    def probability(context, byte):
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                symbol: count
                for symbol, count in context_counts[context[start:]].items()
                if symbol not in excluded
            }
            if byte in counts:
                return escape_prob * counts[byte] / (sum(counts.values()) + len(counts))
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
                excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        math.log10(probability(*event)) for event in events(text, order)
    )


def assert_scores_match_reference(scores_df, rows, order):
    is_held_out = [
        zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % 10 == 0
        for doc_id, _ in rows
    ]
    training_texts = [
        text for (_, text), held_out in zip(rows, is_held_out) if not held_out
    ]
    counts = Counter(
        token
        for text in training_texts
        for token in (*split_words(text, lower=True), None)
    )
    total = counts.total()
    score = reference_ppm(training_texts, order)
    expected = []
    for (doc_id, text), held_out in zip(rows, is_held_out):
        token_counts = [
            counts[token] for token in (*split_words(text, lower=True), None)
        ]
        base_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                base_score,
                score(text),
            )
        )
    for actual_row, expected_row in zip(
        rows_of(scores_df, *SCORE_COLUMNS), sort_rows(expected), strict=True
    ):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5:] == pytest.approx(expected_row[5:], rel=1e-9)


def test_edge_case_scores_match_reference(spark):
    assert_scores_match_reference(
        score_documents(make_edge_case_documents(spark), is_holdout_fold(10)),
        [row[:2] for row in EDGE_CASE_ROWS],
        order=4,
    )


@pytest.mark.parametrize("order", [2, 6])
def test_scores_are_independent_of_block_and_batch_size(spark, monkeypatch, order):
    monkeypatch.setattr(blocks, "_GRAMS_AT_ONCE", 101)
    texts = [f"{prose(i, 30)} {chr(0x3B1 + i)}{i}" for i in range(40)]
    scores_df = score_documents(
        numbered(spark, texts), is_holdout_fold(10), order, block_bytes=700
    )
    assert_scores_match_reference(scores_df, list(enumerate(texts)), order)


@pytest.mark.parametrize("context", [b"abra", b"xbra", b"xxxa", b"xxxx"])
def test_conditional_probabilities_sum_to_one(context):
    ngram_counts = Counter(
        int.from_bytes(prefix + bytes([byte]))
        for prefix, byte in events("abracadabra barbara", 4)
    )
    trie = ppm.extend_trie(
        None, 4, np.array(list(ngram_counts)), np.array(list(ngram_counts.values()))
    )
    ngrams = int.from_bytes(context) * 256 + np.arange(256)
    assert np.sum(10 ** ppm.log10_probabilities(trie, ngrams)) == pytest.approx(1)


def test_query_matches_sql_and_compresses_held_out_text(spark, data_dir):
    scores = queries.language_model_scores(spark, data_dir).toArrow()
    assert_same_rows(
        scores.select(SCORE_COLUMNS[:-1]),
        run_sql(queries_sql.WORD_FREQUENCY_SCORES, data_dir),
    )
    assert np.median(scores.filter(scores["held_out"])["bits_per_byte"]) < 2.7


def test_byte_distribution_is_uniform_without_training_data(spark):
    (row,) = rows_of(
        score_documents(numbered(spark, ["ab"]), lit(None)), *SCORE_COLUMNS
    )
    assert row == pytest.approx((0, True, 2, 0, 0, 0.0, 4 * math.log10(1 / 256)))


def test_empty_input_returns_no_scores(spark):
    assert score_documents(numbered(spark, []), is_holdout_fold(10)).count() == 0
