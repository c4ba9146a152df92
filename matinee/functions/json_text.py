"""Strict JSON parsing.

``from_json`` stops after the first value and ignores trailing content, so two records concatenated on one line
would parse as one. To detect this, the text is wrapped in an envelope whose last field is only reached when the
text is exactly one complete value. That field holds a hash of the text, so the input cannot spoof it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, lit, size, when, xxhash64

from matinee.functions.once import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def _parse_single_value(text: Column | str, data_type: str) -> Column:
    """Parse ``text`` into a single-element array, or return null if it is malformed or not of ``data_type``."""
    envelope = from_json(
        concat(
            lit('{"content":['),
            text,
            lit('],"seal":'),
            xxhash64(text).cast("string"),
            lit("}"),
        ),
        f"content array<{data_type}>, seal bigint, damage string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_content(parsed: Column) -> Column:
        is_valid = (
            (parsed["seal"] == xxhash64(text))
            & parsed["damage"].isNull()
            & (size(parsed["content"]) == 1)
        )
        return when(is_valid, parsed["content"])

    return let(envelope, extract_content)


def parse_object(text: Column | str, fields_ddl: str) -> Column:
    """Parse ``text`` into a struct with the given fields, or return null unless it is exactly one valid JSON object."""
    return _parse_single_value(text, f"struct<{fields_ddl}>")[0]


def is_json(text: Column | str) -> Column:
    """Return whether ``text`` is exactly one valid JSON value of any type, including ``null``."""
    return _parse_single_value(text, "string").isNotNull()
