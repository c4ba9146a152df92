from __future__ import annotations

import hashlib
import re
from itertools import product

import pytest

from matinee.llm import exact_dedup, queries, queries_sql
from matinee.llm.exact_dedup import find_exact_duplicate_groups
from tests.builders import rows_of
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    numbered,
    make_edge_case_documents,
)
from tests.test_scaling import largest_task_share


def reference_duplicate_groups(rows):
    groups = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(
            doc_id
        )
    return sort_rows(
        [
            (
                doc_id,
                ids[0],
                len(ids),
                rank == 0,
                hashlib.sha256(text.encode()).hexdigest(),
            )
            for text, ids in groups.items()
            for rank, doc_id in enumerate(ids)
        ]
    )


def test_query_matches_sql(spark, data_dir):
    assert_same_rows(
        queries.exact_duplicates(spark, data_dir),
        run_sql(queries_sql.EXACT_DUPLICATES, data_dir),
    )


def test_distinguishes_texts_sharing_blocks_prefixes_or_partial_utf8_sequences(spark):
    texts = [
        "".join(chars) for length in range(7) for chars in product("aé ", repeat=length)
    ]
    texts += ["è", "aè", "a\t\na"]
    groups_df = find_exact_duplicate_groups(numbered(spark, texts), block_bytes=2)
    assert rows_of(groups_df) == reference_duplicate_groups(list(enumerate(texts)))


def test_edge_case_rows_match_reference(spark):
    groups_df = find_exact_duplicate_groups(
        make_edge_case_documents(spark), block_bytes=65_536
    )
    assert rows_of(groups_df) == reference_duplicate_groups(
        [row[:2] for row in EDGE_CASE_ROWS]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicate_groups(numbered(spark, [])).count() == 0


def test_large_duplicate_group_avoids_task_skew_and_python_udfs(
    spark, settings, monkeypatch
):
    settings(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    materialized_dfs = []
    plans = []
    original_materialize = exact_dedup.materialize

    def spy_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(exact_dedup, "materialize", spy_materialize)
    documents_df = spark.range(9000).selectExpr(
        "id AS doc_id", "md5(string(if(id % 3 = 1, 1, id))) AS text"
    )
    groups_df = find_exact_duplicate_groups(documents_df, block_bytes=12)
    duplicate_counts_df = (
        groups_df.where("keep_id = 1").groupBy("group_size", "kept").count()
    )
    assert rows_of(duplicate_counts_df) == [(3000, False, 2999), (3000, True, 1)]
    assert groups_df.where("kept").count() == 6001
    assert (
        max(largest_task_share(df) for df in materialized_dfs if "name" in df.columns)
        < 0.1
    )
    assert not re.search("Python|Arrow|Pandas", "".join(plans))


def test_rejects_zero_block_bytes(spark):
    with pytest.raises(ValueError, match="block_bytes"):
        find_exact_duplicate_groups(numbered(spark, []), block_bytes=0)
