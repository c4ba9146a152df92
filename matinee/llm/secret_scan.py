"""Detect and redact secrets using pattern matching and grammars inferred from labelled credentials.

Patterns only match secrets that have a sensitive key name or a well-known format. Their matches serve as training
examples for automata, which then detect the same formats where no pattern applies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    isnotnull,
    octet_length,
    row_number,
    shiftrightunsigned,
    sort_array,
    transform,
    xxhash64,
)

from matinee.llm.columns import document_id, sanitize_text, row_struct
from matinee.llm.kernels.secret_spans import (
    N_PAIRS,
    SecretFormat,
    SecretScanner,
    gather_evidence,
    compute_bigram_costs,
)
from matinee.operators.joins import broadcast_if_small, salted_lookup_join
from matinee.runtime.scratch import materialize

MAX_EXAMPLES = 1000
MAX_EXAMPLE_BYTES = 256 << 10
MIN_ODDS_BITS = 20.0
REPLACEMENT = "[SECRET]"

_EXTRA_EXAMPLES = 50


def _sample_examples(
    labelled_df: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Return one row per kind with a hash-based sample of its valid values, capped by count and total bytes."""
    valid_df = materialize(
        labelled_df.dropna()
        .filter(octet_length("value").between(1, max_bytes))
        .distinct()
    )
    counted_df = salted_lookup_join(
        valid_df, broadcast_if_small(valid_df.groupBy("kind").count()), "kind"
    )
    sample_key = shiftrightunsigned(xxhash64("value"), 11) / 2**53
    # Pre-filter to about twice the sample size, so window partitions stay small however many values a kind has.
    candidates_df = counted_df.filter(
        sample_key * col("count") < 2 * max_examples + _EXTRA_EXAMPLES
    )
    kind_window = Window.partitionBy("kind")
    value_bytes = octet_length("value")
    ranked_df = candidates_df.withColumn(
        "rank", row_number().over(kind_window.orderBy(sample_key, "value"))
    )
    sampled_df = ranked_df.filter(col("rank") <= max_examples)
    cumulative_df = sampled_df.withColumn(
        "n_bytes", F.sum(value_bytes).over(kind_window.orderBy(value_bytes, "rank"))
    )
    return (
        cumulative_df.filter(col("n_bytes") <= max_bytes)
        .groupBy("kind")
        .agg(sort_array(collect_list("value")))
    )


def fit_scanner(
    documents: DataFrame,
    credentials: DataFrame | None = None,
    max_examples: int = MAX_EXAMPLES,
    min_odds_bits: float = MIN_ODDS_BITS,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
) -> SecretScanner:
    """Infer a format for each kind of credential and fit a background bigram model on all documents.

    Training examples are the pattern matches in the documents, plus optional ``credentials`` rows of ``(kind,
    value)``. For each kind, up to ``max_examples`` distinct non-empty values are sampled by hash, then kept shortest
    first up to a total of ``max_example_bytes``. These limits only apply to training; secrets of any length are
    detected. Without examples, the scanner falls back to pattern matching alone.
    """
    texts_df = documents.select(sanitize_text().alias("text"))
    evidence_df = materialize(
        texts_df.mapInArrow(
            gather_evidence, "kind string, value string, pair long, count long"
        )
    )
    bigram_counts = np.zeros(N_PAIRS, np.int64)
    for bigram, count in (
        evidence_df.filter(isnotnull("pair")).groupBy("pair").sum("count").collect()
    ):
        bigram_counts[bigram] = count

    labelled_df = evidence_df.select("kind", "value")
    if credentials is not None:
        labelled_df = labelled_df.unionByName(credentials.select("kind", "value"))
    examples_by_kind = sorted(
        _sample_examples(labelled_df, max_examples, max_example_bytes).collect()
    )
    formats = {kind: SecretFormat.infer(values) for kind, values in examples_by_kind}
    return SecretScanner(formats, compute_bigram_costs(bigram_counts), min_odds_bits)


def find_secrets(
    documents: DataFrame, scanner: SecretScanner, with_names: bool = False
) -> DataFrame:
    """Return each document's ``doc_id`` and the ``spans`` of the secrets detected in its text.

    A span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points. Kinds are ``assign`` (six
    or more characters assigned to a password, secret, token or API key), ``access`` (an access key id), ``hex`` (24 or
    more lowercase hexadecimal digits) and ``learned`` (a candidate that matches an inferred format and is not contained
    in another span). Spans of different kinds may overlap; they are sorted by start, then by kind in the order above.
    Rows are scanned independently, and a null or empty text has no spans.

    By default, an ``assign`` span covers only the value, which is what redaction replaces. If ``with_names`` is set, it
    covers the whole assignment, from the key name to the end of the value.

    Texts are never truncated, empty input returns no rows, and other columns are ignored.
    """

    @arrow_udf("array<struct<kind string, start long, end long>>")
    def find_spans(texts: pa.Array) -> pa.Array:
        return scanner.spans(texts, with_names)

    return documents.select(document_id(), find_spans(sanitize_text()).alias("spans"))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def redact_secrets(
    documents: DataFrame, scanner: SecretScanner, replacement: str = REPLACEMENT
) -> DataFrame:
    """Replace each text range reported by :func:`find_secrets` exactly once, preserving all rows and columns.

    Null texts and texts without secrets are returned unchanged.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return scanner.redacted(texts, replacement)

    redacted_df = documents.select(
        row_struct(), coalesce(redact(sanitize_text()), "text").alias("text")
    )
    return redacted_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
