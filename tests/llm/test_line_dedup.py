from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest

from matinee.llm import line_dedup, queries, queries_sql
from matinee.llm.line_dedup import find_boilerplate_lines, drop_boilerplate_lines
from tests.builders import rows_of
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    numbered,
    make_edge_case_documents,
)


def reference_line_dedup(rows, max_share, min_pages):
    """Remove boilerplate lines from ``(doc_id, text, source)`` rows and return ``(doc_id, text)`` rows.

    Each line is counted at most once per page.
    """

    def split_keyed_lines(text, source):
        return [
            (line, (source or "", line.strip(" \t\x0b\x0c\r")))
            for line in (text or "").split("\n")
        ]

    pages_per_site = Counter(source or "" for *_, source in rows)
    pages_per_line = Counter(
        key
        for _, *page in rows
        for key in {key for _, key in split_keyed_lines(*page) if key[1]}
    )
    boilerplate_keys = {
        key
        for key, count in pages_per_line.items()
        if count >= min_pages and count > max_share * pages_per_site[key[0]]
    }
    return sort_rows(
        (
            doc_id,
            text
            and "\n".join(
                line
                for line, key in split_keyed_lines(text, source)
                if key not in boilerplate_keys
            ),
        )
        for doc_id, text, source in rows
    )


def test_query_matches_reference(spark, data_dir):
    rows = rows_of(queries.read_documents(spark, data_dir), "doc_id", "text", "source")
    actual = rows_of(
        queries.texts_without_boilerplate(spark, data_dir), "doc_id", "text"
    )
    assert actual == reference_line_dedup(rows, Fraction(1, 100), 3)


@pytest.mark.parametrize("max_share", [Fraction(1, 16), Fraction(1, 4)])
def test_lines_near_threshold_match_reference(spark, max_share):
    rng = random.Random(7)
    lines = [
        "",
        " ",
        "é",
        "É",
        *(f"line {n}{suffix}" for n in range(12) for suffix in ("", "\r")),
    ]
    texts = [
        None,
        *(
            "\n".join(rng.choices(lines, range(len(lines), 0, -1), k=rng.randrange(6)))
            for _ in range(300)
        ),
    ]
    rows = [
        (doc_id, text, rng.choice(["a", "a", "a", "A", "", None]))
        for doc_id, text in enumerate(texts)
    ]
    pages_df = make_documents(
        spark, [(doc_id, text, "en", source) for doc_id, text, source in rows]
    ).repartition(3)
    cleaned_df = drop_boilerplate_lines(pages_df, max_share=float(max_share))
    assert rows_of(cleaned_df, "doc_id", "text") == reference_line_dedup(
        rows, max_share, 3
    )


def test_query_matches_sql(spark, data_dir):
    actual = queries.texts_without_boilerplate(spark, data_dir).toArrow()
    assert_same_rows(actual, run_sql(queries_sql.TEXTS_WITHOUT_BOILERPLATE, data_dir))
    assert sum(actual["n_lines_removed"].to_pylist()) > 100


def test_result_is_unchanged_when_boilerplate_exceeds_broadcast_threshold(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(line_dedup, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(line_dedup, "salts_by_size", lambda *_: {"src0": 4})
    actual = queries.texts_without_boilerplate(spark, data_dir)
    assert_same_rows(actual, run_sql(queries_sql.TEXTS_WITHOUT_BOILERPLATE, data_dir))


def test_line_frequency_is_per_site_and_must_exceed_max_share(spark):
    news_texts = [
        "menu\n\nfirst\nhalf",
        " menu\r\nsecond\nhalf\nmenu",
        "menu",
        "often\noften\noften\n",
    ]
    rows = [(doc_id, text, "en", "news") for doc_id, text in enumerate(news_texts)]
    rows += [
        (4, "menu\nfifth", "en", "blog"),
        (5, "ad\nsixth", "en", None),
        (6, "seventh\nad", "en", ""),
    ]
    cleaned_df = drop_boilerplate_lines(
        make_documents(spark, rows), max_share=0.5, min_pages=2
    )
    assert rows_of(cleaned_df, "doc_id", "text", "n_lines_removed") == [
        (0, "\nfirst\nhalf", 1),
        (1, "second\nhalf", 2),
        (2, "", 1),
        (3, "often\noften\noften\n", 0),
        (4, "menu\nfifth", 0),
        (5, "sixth", 1),
        (6, "seventh", 1),
    ]


def test_duplicate_and_empty_rows_count_as_pages(spark):
    rows = [(1, "same", "en", "site")] * 3 + [
        (2, None, "en", "site"),
        (3, "", "en", "site"),
    ]
    assert rows_of(
        find_boilerplate_lines(make_documents(spark, rows)),
        "site",
        "n_pages",
        "site_pages",
    ) == [("site", 3, 5)]


def test_duplicate_pages_count_once_when_count_copies_is_false(spark):
    texts = ["menu\ncopied"] * 5 + [
        "menu \n\ncopied",
        "menu\nsecond",
        "menu\nthird",
        None,
        "",
    ]
    pages_df = make_documents(
        spark, [(doc_id, text, "en", "site") for doc_id, text in enumerate(texts)]
    )
    assert rows_of(
        find_boilerplate_lines(pages_df, count_copies=False), "n_pages", "site_pages"
    ) == [(3, 4)]
    cleaned_rows = rows_of(
        drop_boilerplate_lines(pages_df, count_copies=False), "doc_id", "text"
    )
    assert [text for _, text in cleaned_rows] == ["copied"] * 5 + [
        "\ncopied",
        "second",
        "third",
        None,
        "",
    ]


def test_removes_any_number_of_lines_from_one_document(spark):
    line_counts = [*range(10), 15, 16, 17, 200_000]
    rows = [
        (
            n_lines,
            "\n".join([f"first {page}", *map(str, range(n_lines)), "", f"last {page}"]),
            "en",
            f"site {n_lines}",
        )
        for n_lines in line_counts
        for page in range(3)
    ]
    cleaned_rows = rows_of(
        drop_boilerplate_lines(make_documents(spark, rows)), "n_lines_removed", "text"
    )
    assert cleaned_rows == [
        (n_lines, f"first {page}\n\nlast {page}")
        for n_lines in line_counts
        for page in range(3)
    ]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    cleaned_df = drop_boilerplate_lines(make_edge_case_documents(spark))
    assert cleaned_df.dtypes == [
        *make_edge_case_documents(spark).dtypes,
        ("n_lines_removed", "bigint"),
    ]
    assert rows_of(cleaned_df, "doc_id", "text", "lang", "source") == sort_rows(
        EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate_lines(numbered(spark, [])).count() == 0
