"""All chat turns in these tests are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from matinee.llm.kernels.double_array import FREE, ROOT, DoubleArrayTrie
from matinee.llm.prefix_trie import TURNS_PER_SHARD, collect_messages, build_prefix_trie
from tests.builders import make_df, rows_of
from tests.llm.corpora import with_conflicting_columns
from tests.llm.tries import reference_prefix_trie

CONVERSATIONS_SCHEMA = "conv_id long, messages array<struct<role string, text string>>"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SAMPLE_MESSAGES = [
    ("user", "hi"),
    ("assistant", "hi"),
    ("user", ""),
    ("use", "rhi"),
    ("user", "😀 ok é"),
]


def test_double_array_stores_exactly_the_added_arcs_and_stays_compact():
    rng, trie, frontier, arcs = random.Random(0), DoubleArrayTrie(), [ROOT], {}
    for _ in range(5):
        new_arcs = [
            (state, turn)
            for state in frontier
            for turn in rng.sample(range(50), rng.choice([1, 1, 1, 2, 12]))
        ]
        trie.add(*np.array(new_arcs).T)
        frontier = trie.follow(*np.array(new_arcs).T).tolist()
        arcs |= zip(new_arcs, frontier)
    assert len({ROOT, FREE, *arcs.values()}) == len(arcs) + 2
    lookups = [(state, turn) for state in (ROOT, *arcs.values()) for turn in range(50)]
    assert trie.follow(*np.array(lookups).T).tolist() == [
        arcs.get(arc, FREE) for arc in lookups
    ]
    assert max(arcs.values()) < 3 * len(arcs)


@pytest.mark.parametrize("shard_turns", [1, 200, TURNS_PER_SHARD])
def test_skewed_prefixes_and_conversations_match_reference_for_any_shard_size(
    spark, shard_turns
):
    rng = random.Random(shard_turns)
    random_messages = [
        rng.choices(SAMPLE_MESSAGES, k=rng.randrange(6)) for _ in range(200)
    ]
    messages = [
        *random_messages[:100],
        *(SAMPLE_MESSAGES[:3] + suffix for suffix in random_messages[100:]),
        *[SAMPLE_MESSAGES[:2]] * 100,
    ]
    rows = list(zip(rng.sample(range(-500, 2000), len(messages)), messages))
    assert rows_of(
        build_prefix_trie(
            make_df(spark, CONVERSATIONS_SCHEMA, rows).repartition(3), shard_turns
        )
    ) == reference_prefix_trie(rows)


def test_shards_are_merged_in_order_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 11,
        }
    )
    rows = [(conv_id, SAMPLE_MESSAGES[: conv_id % 3]) for conv_id in range(150)]
    assert rows_of(
        build_prefix_trie(make_df(spark, CONVERSATIONS_SCHEMA, rows), shard_turns=100)
    ) == reference_prefix_trie(rows)


def test_edge_case_turns_match_reference(spark):
    long_text = "x" * 300_000
    turns = [
        (1, 5, "b", "z"),
        (1, 5, "a", "z"),
        (1, None, None, None),
        *[(2, 0, "", "")] * 2,
        (None, 0, "a", "b"),
    ]
    turns += [
        (2**63 - 1, 0, "user", long_text),
        (-(2**63), 0, "user", long_text),
        (3, 0, "user", f"{long_text}!"),
    ]
    turns += [
        (conv_id, turn, "user", str(turn % 7))
        for conv_id in (8, 9)
        for turn in range(3000 + conv_id)
    ]
    expected = [
        (1, [("", ""), ("a", "z"), ("b", "z")]),
        (2, [("", "")] * 2),
        (3, [("user", f"{long_text}!")]),
        *((conv_id, [("user", long_text)]) for conv_id in (2**63 - 1, -(2**63))),
        *(
            (conv_id, [("user", str(turn % 7)) for turn in range(3000 + conv_id)])
            for conv_id in (8, 9)
        ),
    ]
    conversations_df = collect_messages(
        with_conflicting_columns(make_df(spark, TURNS_SCHEMA, turns))
    )
    assert rows_of(
        build_prefix_trie(with_conflicting_columns(conversations_df), shard_turns=2000)
    ) == reference_prefix_trie(expected)


def test_conversations_without_messages_end_at_root_node(spark):
    rows = [(10, None), (9, []), (9, []), (4, [None]), (5, [(None, None)])]
    expected = [(10, []), (9, []), (9, []), (4, [("", "")]), (5, [("", "")])]
    assert rows_of(
        build_prefix_trie(make_df(spark, CONVERSATIONS_SCHEMA, rows))
    ) == reference_prefix_trie(expected)


def test_empty_input_returns_no_nodes(spark):
    assert (
        rows_of(build_prefix_trie(collect_messages(make_df(spark, TURNS_SCHEMA, []))))
        == []
    )
