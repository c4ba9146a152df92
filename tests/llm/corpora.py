"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from matinee.llm.queries import DOCUMENT_SCHEMA
from tests.builders import make_df

_SYLLABLES = "ba ne ri to mu ka le so vi da po gu".split()
_VOCABULARY = [
    first + second + suffix
    for suffix in ("", "n", "s", "th")
    for first in _SYLLABLES
    for second in _SYLLABLES
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(_VOCABULARY) + 1)]
_TO_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row row_key digest fingerprint root count value name position site lines keys host group blocks rings ids part "
    "offset start length spans kept n_words held_out block shard gram perplexity threshold _salt"
).split()


def prose(seed: object, n_words: int = 120) -> str:
    return " ".join(
        random.Random(str(seed)).choices(_VOCABULARY, _ZIPF_WEIGHTS, k=n_words)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER_CASE if lower else {})
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "two\t\twords\n",
    "École ÉCOLE no break space \x1c \x00 😀 漢字 é",
    "a b c a b c\na b c a b c\n\n\na b c a b c\r\n<#> $%&|*",
    "x" * 70_000,
    prose("long", 60_000),
    prose("short"),
]
EDGE_CASE_ROWS = [
    *((doc_id, text, "en", "site") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (20, prose("repeated"), "en", "site"),
    (20, prose("repeated"), "en", "site"),
    (20, prose("same id"), "de", "other"),
    (None, prose("no id"), None, None),
    (None, prose("short"), "en", "site"),
    (None, None, None, None),
    (-(2**63), prose("lowest id"), "", ""),
    (2**63 - 1, prose("lowest id"), "en", "site"),
]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text, lang, source)`` rows."""
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(*row, None if row[1] is None else len(row[1])) for row in rows],
    )


def numbered(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_documents(
        spark, [(doc_id, text, "en", "site") for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMN_NAMES}
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls in every column, blank and very long texts, duplicate rows and IDs, and
    conflicting column names.
    """
    return with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
