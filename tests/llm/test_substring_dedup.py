from __future__ import annotations

import hashlib
import os
import random
from dataclasses import replace

import numpy as np
import pytest

from matinee.llm import queries, substring_dedup
from matinee.llm.kernels import bwt
from matinee.llm.kernels.texts import lengths_to_offsets
from matinee.llm.substring_dedup import SubstringSettings, remove_repeated_substrings
from tests.builders import rows_of
from tests.comparison import run_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    numbered,
    make_edge_case_documents,
    prose,
)

SMALL_SETTINGS = SubstringSettings(
    min_bytes=20,
    block_bytes=20_000,
    stretch_windows=64,
    shard_bytes=1500,
    shards_per_group=3,
)


def reference_substring_dedup(rows, length):
    """Return ``(doc_id, n_bytes, spans, kept)`` for each ``(doc_id, text)`` row by brute force over all byte windows."""
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) not in seen:
                seen.add(window)
            elif spans and start <= spans[-1][1]:
                spans[-1][1] = start + length
            else:
                spans.append([start, start + length])
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])),
            )
        )
    return sort_rows(results)


def run_substring_dedup(df, settings=SubstringSettings()):
    result = remove_repeated_substrings(df, settings)
    return rows_of(
        result.selectExpr(
            "doc_id",
            "n_bytes",
            "transform(spans, s -> array(s.start, s.end)) AS s",
            "kept",
        )
    )


@pytest.mark.parametrize("depth", [1, 2, 5, 16, 100])
def test_bwt_merge_matches_brute_force_suffix_order_and_lcp(depth):
    rng = random.Random(depth)
    lengths = [rng.choices(range(150), k=n_strings) for n_strings in (1, 9, 4)]
    shards = [
        [bytes(rng.choices(b"\x00a\xff", [1, 20, 1], k=length)) for length in shard]
        for shard in lengths
    ]
    shards[1] += [b"", shards[0][0], shards[0][0]]
    strings = [string for shard in shards for string in shard]
    buffers = [
        (
            np.frombuffer(b"".join(shard), np.uint8),
            lengths_to_offsets(list(map(len, shard))),
        )
        for shard in shards
    ]
    rows = bwt.TransformRows([bwt.transform(*shard) for shard in buffers])
    order, lcp = bwt.merge_transforms(rows, depth)

    suffixes = [
        string[start:][:depth] for string in strings for start in range(len(string) + 1)
    ]
    merged = [
        suffixes[pos]
        for pos in rows.positions(np.array(list(map(len, strings))))[order]
    ]
    assert merged == sorted(suffixes)
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:])),
    ]
    shard_ids = np.searchsorted(
        np.cumsum([len(data) + len(offsets) - 1 for data, offsets in buffers]),
        order,
        "right",
    )
    assert all(
        (np.diff(order[shard_ids == shard]) == 1).all() for shard in range(len(shards))
    )


def test_removes_repeats_of_at_least_min_length_without_crossing_documents(spark):
    passage = prose("passage", 60)[:200]
    texts = [
        f"<{passage}>",
        f"[{passage[:99]}]",
        f"({passage[:100]})",
        passage[:50],
        passage[50:100],
    ]
    texts += ["ab" * 51, "é" * 51, "z" * 99, "z" * 101]
    actual = rows_of(
        remove_repeated_substrings(numbered(spark, texts)),
        "doc_id",
        "n_removed",
        "text",
    )
    assert [row[1:] for row in actual] == [
        (0, texts[0]),
        (0, texts[1]),
        (100, "()"),
        (0, texts[3]),
        (0, texts[4]),
        (100, "ab"),
        (100, "é"),
        (0, texts[7]),
        (100, "z"),
    ]


@pytest.mark.parametrize("length", [1, 7, 20])
def test_overlapping_repeats_in_a_small_alphabet_match_brute_force(spark, length):
    rng = random.Random(length)
    rows = [
        (rng.randrange(10**6), "".join(rng.choices("aé", [6, 1], k=rng.randrange(300))))
        for _ in range(60)
    ]
    df = make_documents(spark, [(*row, "en", "site") for row in rows]).repartition(3)
    assert run_substring_dedup(
        df, replace(SMALL_SETTINGS, min_bytes=length)
    ) == reference_substring_dedup(rows, length)


def test_skewed_duplicates_keep_group_sizes_bounded_and_match_brute_force(
    spark, monkeypatch
):
    original = prose("original", 60)
    boilerplate = "one line of a site, 24 B"
    rng = random.Random(1)
    near_duplicates = [
        original[:pos] + prose(pos, 1) + original[pos:]
        for pos in rng.choices(range(len(original)), k=150)
    ]
    texts = [
        *[original] * 300,
        *near_duplicates,
        *(f"{prose(n, 8)}{boilerplate}{prose(-n, 8)}" for n in range(1, 400)),
    ]
    rng.shuffle(texts)
    max_group_sizes = []
    original_fn = substring_dedup._dealt

    def record_max_group_size(df, key_col, n_units):
        if key_col == "group":
            group_sizes = (
                df.selectExpr("group", "length(preceding) AS n_bytes")
                .groupBy("group")
                .sum("n_bytes")
            )
            max_group_sizes.append(
                max((n_bytes for _, n_bytes in group_sizes.collect()), default=0)
            )
        return original_fn(df, key_col, n_units)

    monkeypatch.setattr(substring_dedup, "_dealt", record_max_group_size)
    assert run_substring_dedup(
        numbered(spark, texts).repartition(4), SMALL_SETTINGS
    ) == reference_substring_dedup(enumerate(texts), SMALL_SETTINGS.min_bytes)
    assert len(max_group_sizes) > 1 and max(max_group_sizes) < 300 * len(original) / 4


def test_edge_case_rows_match_brute_force(spark):
    assert run_substring_dedup(
        make_edge_case_documents(spark)
    ) == reference_substring_dedup([row[:2] for row in EDGE_CASE_ROWS], 100)


@pytest.mark.parametrize("texts", [[], [None, "", "short"]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, texts):
    assert run_substring_dedup(numbered(spark, texts)) == reference_substring_dedup(
        enumerate(texts), 100
    )


def test_repeated_substrings_query_matches_brute_force(spark, data_dir):
    rows = zip(
        *run_sql("SELECT doc_id, text FROM documents", data_dir).to_pydict().values()
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_substring_dedup(rows, 100)
    ]
    assert rows_of(queries.repeated_substrings(spark, data_dir)) == expected
    assert any(row[2] for row in expected)
