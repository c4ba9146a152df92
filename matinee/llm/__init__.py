"""Operators that turn web pages and raw documents into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns; some operators also read ``lang`` or ``source``. The following
rules apply to all operators, and each operator's docstring lists any additional ones:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Ids may be null or duplicated. Every input row is treated as a separate document, including duplicate rows.
- An empty input produces an empty result with the usual schema.
- Columns that an operator does not reference never affect its result. They are passed through unchanged if the
  operator returns the documents themselves, and dropped otherwise.

Nothing else in the library imports this package.
"""
