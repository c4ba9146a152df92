"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    make_valid_utf8,
    struct,
)


def sanitize_text(column: str = "text") -> Column:
    """Cast to string, converting null to an empty string and invalid UTF-8 bytes to replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def row_struct() -> Column:
    """Pack all input columns into a ``row`` struct so their names cannot collide with intermediate columns."""
    return struct("*").alias("row")


def row_join_key(doc_id: Column, digest: Column) -> Column:
    """Build a non-null join key, using a content ``digest`` to distinguish rows with duplicate or null ids."""
    return concat_ws(":", doc_id.cast("string"), F.hex(digest)).alias("row_key")


def doc_id_sort_key(*tie_breakers: str) -> Column:
    """Build a sort key that orders by ``doc_id`` ascending with nulls last, then by ``tie_breakers``."""
    return struct(isnull("doc_id").alias("has_no_id"), "doc_id", *tie_breakers)
