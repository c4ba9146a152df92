from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from matinee.llm import queries
from matinee.llm.components import connected_components
from matinee.llm.kernels.fingerprints import find_hamming_pairs
from matinee.llm.simhash import (
    SimHashSettings,
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.builders import make_df, rows_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    numbered,
    make_edge_case_documents,
    prose,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(text, lower=True)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return groups


def reference_fingerprint_groups(fingerprints, radius=3):
    edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return reference_connected_components(fingerprints, edges)


def reference_simhash_dedup(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_fingerprint_groups(fingerprints)

    def get_component_id(fingerprint):
        ids = (
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in groups[fingerprint] and doc_id is not None
        )
        return min(ids, default=None)

    return sort_rows(
        [
            (doc_id, fingerprint, get_component_id(fingerprint))
            for (doc_id, _), fingerprint in zip(rows, fingerprints)
        ]
    )


def make_clustered_fingerprints(n_fingerprints):
    rng, fingerprints = random.Random(5), [0, -1]
    while len(fingerprints) < n_fingerprints:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4, 4, 5, 30]))
        )
        fingerprints.append(
            (rng.choice(fingerprints) % 2**64 ^ flip_mask ^ 2**63) - 2**63
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_hamming_search_matches_popcount(radius):
    fingerprints = np.array([*make_clustered_fingerprints(300), 0, 0])
    ends = np.where(np.arange(len(fingerprints)) < 130, 130, len(fingerprints))
    actual = {
        pair
        for left, right in find_hamming_pairs(fingerprints, ends, radius)
        for pair in zip(left, right)
    }
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    assert actual == {
        (i, j) for i, j in zip(*np.nonzero(distances <= radius)) if i < j < ends[i]
    }


@pytest.mark.parametrize("tile_rows", [7, 8192])
def test_bucket_tiling_and_batching_preserve_connectivity(spark, settings, tile_rows):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    fingerprints = make_clustered_fingerprints(600)
    fingerprints_df = make_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = rows_of(
        find_near_duplicate_edges(fingerprints_df, SimHashSettings(tile_rows=tile_rows))
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_fingerprint_groups(fingerprints)


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    edges_df = find_near_duplicate_edges(spark.range(1024).toDF("fingerprint"))
    assert edges_df.count() < 10 * 1024


def test_connected_components_of_chain_star_and_pair(spark):
    edges = [
        *zip(range(200), range(1, 201)),
        *((1000, leaf) for leaf in range(1001, 1300)),
    ]
    edges += [(-5, -6), (-6, -5), (-9, -9)]
    roots = dict(rows_of(connected_components(make_df(spark, "a long, b long", edges))))
    actual = {
        node: {other for other in roots if roots[other] == root}
        for node, root in roots.items()
    }
    assert actual == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_query_matches_all_pairs_reference(spark, data_dir):
    expected = reference_simhash_dedup(
        rows_of(queries.read_documents(spark, data_dir), "doc_id", "text")
    )
    actual = rows_of(
        queries.near_duplicates(spark, data_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    ]


def test_groups_near_duplicates_with_different_fingerprints(spark):
    texts = [f"{prose('original', 1500)} {prose(i, 2 * i)}" for i in range(25)]
    actual = rows_of(
        find_near_duplicate_groups(numbered(spark, texts)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in actual
    ] == reference_simhash_dedup([*enumerate(texts)])
    assert len({component for _, _, component in actual}) < len(
        {fingerprint for _, fingerprint, _ in actual}
    )


def test_edge_case_groups_match_reference(spark):
    actual = rows_of(
        find_near_duplicate_groups(make_edge_case_documents(spark)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    expected = reference_simhash_dedup([row[:2] for row in EDGE_CASE_ROWS])
    assert (
        sort_rows(
            [
                (doc_id, fingerprint % 2**64, component)
                for doc_id, fingerprint, component in actual
            ]
        )
        == expected
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    deduplicated_df = drop_near_duplicates(make_edge_case_documents(spark))
    assert deduplicated_df.columns == make_edge_case_documents(spark).columns
    assert [doc_id for (doc_id,) in rows_of(deduplicated_df, "doc_id")] == [
        None,
        -(2**63),
        0,
        3,
        4,
        6,
        7,
        8,
        9,
        10,
        20,
        20,
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(numbered(spark, [])).count() == 0
