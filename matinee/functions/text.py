"""Text cleaning expressions: Unicode whitespace stripping, comma-separated lists and genre parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
)

# Characters with the Unicode White_Space property, in code point order.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

_LIST_ITEM_PATTERN = rf"[^,{WHITESPACE_PATTERN}](?:[^,]*[^,{WHITESPACE_PATTERN}])?"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITESPACE_CHARS))


def comma_items(text: Column | str) -> Column:
    """Split on commas into stripped, non-empty items, preserving order. Return null for null input."""
    return regexp_extract_all(text, lit(_LIST_ITEM_PATTERN), 0)


def first_match(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of the first match, or null. The group must not match the empty string."""
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def genre_names(text: Column | str) -> Column:
    """Parse genres from ``['A', 'B']``, ``["A", "B"]`` or ``A, B``. Keeps order, duplicates and case; never null."""
    unbracketed = btrim(coalesce(text, lit("")), lit("[]"))
    return comma_items(replace(replace(unbracketed, lit("'")), lit('"')))
