from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from tests.builders import make_df, rows_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_packing import encode_with_eos, count_unpacked_documents

BOILERPLATE_LINE = "baba bane bari"


def write_tables(spark, input_dir, rows, trusted_ids):
    with_conflicting_columns(make_documents(spark, rows)).write.parquet(
        str(input_dir / "documents.parquet")
    )
    labels_df = make_df(
        spark,
        "doc_id long, quality int, toxic int",
        [(doc_id, 1, 0) for doc_id in trusted_ids],
    )
    labels_df.write.parquet(str(input_dir / "labels.parquet"))
    return str(input_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library_tokenizer):
    clean_texts = {doc_id: prose(doc_id) for doc_id in range(100, 180)}
    original = prose("original", 2000)
    # The low-quality text and the password are synthetic test data.
    dirty_texts = {
        200: prose("junk").replace(" ", "$$$ "),
        201: original,
        202: f"{original} baba",
        203: f"{BOILERPLATE_LINE}\n{clean_texts[100]}",
        204: f"{prose('leak')} password=made-up-123\n{BOILERPLATE_LINE}",
        205: f"{BOILERPLATE_LINE}\n{prose('menu')}",
    }
    rows = [
        (doc_id, text, "en", "site")
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    pieces_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows, clean_texts), str(tmp_path / "out")
    )

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [df.count() for df in stage_dfs] == [85, 85, 83, 83]
    assert all(df.dtypes == make_documents(spark, []).dtypes for df in stage_dfs)
    assert stage_dfs[-1].filter("n_chars <> length(text)").isEmpty()
    expected_texts = clean_texts | {
        201: original,
        204: f"{prose('leak')} password=[SECRET]",
        205: prose("menu"),
    }
    expected_counts = Counter(
        (doc_id, encode_with_eos(library_tokenizer, text))
        for doc_id, text in expected_texts.items()
    )
    assert count_unpacked_documents(pieces_df, 4096) == expected_counts


def test_keeps_one_intact_copy_of_heavily_duplicated_text(spark, tmp_path):
    docs_df = make_documents(
        spark, [(doc_id, prose(max(doc_id, 9)), "en", "site") for doc_id in range(12)]
    )
    for stage in (
        corpus_pipeline.strip_boilerplate,
        corpus_pipeline.keep_one_of_near_duplicates,
    ):
        docs_df = stage(spark, docs_df, str(tmp_path))
    assert rows_of(docs_df, "doc_id", "text") == [
        (0, prose(9)),
        (10, prose(10)),
        (11, prose(11)),
    ]


def test_keeps_one_intact_article_per_near_duplicate_group_and_strips_boilerplate(
    spark, tmp_path
):
    rare_article, common_article = (
        "\n".join(prose((name, line), 100) for line in range(20))
        for name in ("few", "many")
    )
    texts = [
        f"{article}\nviews {count}"
        for count, article in enumerate([rare_article] * 3 + [common_article] * 300)
    ]
    texts += ["brief", *map(prose, range(190))]
    docs_df = make_documents(
        spark,
        [
            (doc_id, f"{BOILERPLATE_LINE}\n{text}", "en", "site")
            for doc_id, text in enumerate(texts)
        ],
    )
    # The three copies share a source with fewer than 300 documents, where three occurrences make a line frequent.
    docs_df = docs_df.withColumn(
        "source", expr("if(doc_id < 3 OR doc_id > 400, 'small', 'large')")
    )
    for stage in (
        corpus_pipeline.strip_boilerplate,
        corpus_pipeline.keep_one_of_near_duplicates,
    ):
        docs_df = stage(spark, docs_df, str(tmp_path))
    assert rows_of(docs_df, "doc_id", "text") == [
        (doc_id, texts[doc_id]) for doc_id in (0, 3, *range(303, len(texts)))
    ]


def test_classifier_stage_scores_edge_case_rows(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, prose(doc_id), "en", "site") for doc_id in range(100, 180)),
    ]
    input_dir = write_tables(spark, tmp_path, rows, range(100, 180))
    filtered_df = corpus_pipeline.keep_fluent_documents(
        spark, with_conflicting_columns(make_documents(spark, rows)), input_dir
    )
    assert [
        doc_id
        for (doc_id,) in rows_of(
            filtered_df.filter("doc_id BETWEEN 0 AND 99"), "doc_id"
        )
    ] == [9, 10, 20, 20, 20]


@pytest.mark.parametrize(
    ("name", "n_documents"),
    [
        ("quality_classifier", 15),
        ("line_dedup", 19),
        ("simhash_near_dedup", 12),
        ("secret_scan", 19),
        ("packing", 19),
    ],
)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, n_documents
):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(
        spark,
        make_edge_case_documents(spark),
        write_tables(spark, tmp_path, EDGE_CASE_ROWS, []),
    )
    if name == "packing":
        assert result_df.filter("start = 0").count() == n_documents
    else:
        assert (result_df.columns, len(rows_of(result_df))) == (
            corpus_pipeline.COLUMNS,
            n_documents,
        )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
