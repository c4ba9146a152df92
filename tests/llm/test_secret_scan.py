"""All credentials in these tests are fake."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
import time

import pyarrow as pa
import pytest

from matinee.llm import queries
from matinee.llm.kernels.formats import infer_format
from matinee.llm.secret_scan import (
    format_spans,
    find_secrets,
    fit_scanner,
    redact_secrets,
)
from tests.builders import make_df, rows_of, write_parquet_file
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    numbered,
    make_edge_case_documents,
    prose,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
HEX_DIGITS = "0123456789abcdef"


def make_fake_secret(seed, alphabet, length, prefix=""):
    return prefix + "".join(
        random.Random(f"{prefix}{seed}").choices(alphabet, k=length)
    )


def access_key(seed):
    return make_fake_secret(seed, string.ascii_uppercase + string.digits, 16, "AKIA")


def make_vendor_key(seed):
    return make_fake_secret(seed, string.ascii_letters + string.digits, 24, "demo_")


def plain_spans(text, whole=False):
    spans = [
        (
            start := match.start(0 if whole else group),
            rank,
            f"{kind}:{start}:{match.end(group)}",
        )
        for rank, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return ",".join(span for *_, span in sorted(spans))


def find_secret_spans(spark, scanner, texts):
    findings_df = find_secrets(numbered(spark, texts), scanner)
    return [
        spans
        for _, spans in rows_of(
            findings_df.select("doc_id", format_spans(findings_df.spans).alias("spans"))
        )
    ]


@pytest.fixture(scope="module")
def scanner(spark):
    texts = [
        f"{prose(n)} password={make_fake_secret(n, HEX_DIGITS, 18)} {make_fake_secret(n, string.digits, 19)}"
        for n in range(150)
    ]
    known_secrets = [("vendor", make_vendor_key(n)) for n in range(300)] + [
        (None, "x"),
        ("vendor", None),
        ("vendor", ""),
    ]
    return fit_scanner(
        numbered(spark, texts),
        make_df(spark, "kind string, value string", known_secrets),
        max_examples=200,
    )


def test_state_merging_keeps_fixed_prefix_and_collapses_random_suffix_into_loop():
    automaton = infer_format(map(access_key, range(500)))
    assert [set(arcs) for arcs in automaton.arcs[:4]] == [{"A"}, {"K"}, {"I"}, {"A"}]
    assert len(automaton.arcs) == 5
    assert all(
        sum(2**-cost for cost, _ in arcs.values()) == pytest.approx(1)
        for arcs in automaton.arcs
    )
    assert automaton.bits(access_key("unseen")) < 16 * math.log2(36) + 10
    assert automaton.bits("ZZZZ" + access_key("unseen")[4:]) == math.inf


def test_detects_unseen_credentials_without_keyword_context(spark, scanner):
    secrets = [
        key
        for n in range(50)
        for key in (
            make_vendor_key(f"unseen {n}"),
            make_fake_secret(f"unseen {n}", HEX_DIGITS, 18),
        )
    ]
    actual = find_secret_spans(spark, scanner, [f"é😀 {secret}." for secret in secrets])
    assert (
        sum(
            spans == f"learned:3:{3 + len(secret)}"
            for spans, secret in zip(actual, secrets)
        )
        >= 97
    )


@pytest.mark.parametrize(
    "shape", ["k_{0:.10}", "v1.{0:.8}.{1:.8}.{2:.8}", "{0:.22}==", "long_{0}{1}"]
)
def test_detects_full_span_of_short_dotted_padded_and_long_credentials(spark, shape):
    def make_key(seed):
        return shape.format(
            *(
                make_fake_secret(
                    (seed, part), string.ascii_letters + string.digits, 100
                )
                for part in range(3)
            )
        )

    # The background text must cover every letter and digit, or a short key would not be distinguishable from it.
    background_text = " ".join(
        [*(f"{letter}ane" for letter in string.ascii_letters), string.digits] * 20
    )
    fitted_scanner = fit_scanner(
        numbered(
            spark,
            [f"{prose(n)} {background_text} token={make_key(n)}" for n in range(200)],
        )
    )
    secrets = [make_key(f"unseen {n}") for n in range(50)]
    cases = [(prefix, secret) for secret in secrets for prefix in ("use ", "x=")]
    actual = find_secret_spans(
        spark,
        fitted_scanner,
        [
            *(f"{prefix}{secret}. Done" for prefix, secret in cases),
            prose("plain", 2000),
        ],
    )
    expected = [
        f"learned:{len(prefix)}:{len(prefix + secret)}" for prefix, secret in cases
    ]
    assert (
        sum(spans == expected_spans for spans, expected_spans in zip(actual, expected))
        >= 97
    )
    assert actual[-1] == ""


def test_learned_spans_match_brute_force_scoring_of_dotted_segments(spark):
    def make_key(seed):
        return ".".join(
            [
                "v1",
                *(
                    make_fake_secret((seed, part), string.ascii_uppercase, 9)
                    for part in range(3)
                ),
            ]
        )

    fitted_scanner = fit_scanner(
        numbered(spark, [f"{prose(n)} token={make_key(n)}" for n in range(200)])
    )
    automaton = fitted_scanner.formats["assign"].automaton
    for n in range(40):
        text = ".".join(
            [
                *prose(n, n % 4).split(),
                make_key(f"unseen {n}"),
                *prose(-n, n % 3).split(),
            ]
        )
        segments = [match.span() for match in re.finditer(r"\w+", text)]
        candidates = [
            (start, end) for start, _ in segments for _, end in segments if start < end
        ]
        log_odds = [
            fitted_scanner.ordinary_bits(text[start:end])
            - automaton.bits(text[start:end])
            for start, end in candidates
        ]
        expected_positions = {
            i
            for candidate, bits in zip(candidates, log_odds)
            if bits >= 20
            for i in range(*candidate)
        }
        (spans,) = fitted_scanner.spans(pa.array([text])).to_pylist()
        assert expected_positions and expected_positions == {
            i for span in spans for i in range(span["start"], span["end"])
        }


def test_detects_full_span_of_megabyte_credentials_in_linear_time(spark):
    def make_dotted_secret(n_parts):
        digits = make_fake_secret(n_parts, HEX_DIGITS, 7 * n_parts)
        return ".".join(digits[i : i + 7] for i in range(0, len(digits), 7))

    texts = [
        "token=a1b2c3",
        f"token={make_dotted_secret(200)}",
        f"token={make_dotted_secret(125_000)}",
        make_fake_secret(0, HEX_DIGITS, 10**6),
    ]
    start_time = time.monotonic()
    assert find_secret_spans(spark, fit_scanner(numbered(spark, texts)), texts) == list(
        map(plain_spans, texts)
    )
    assert time.monotonic() - start_time < 120


def test_does_not_flag_long_words_numbers_or_paths(spark, scanner):
    benign_texts = [
        prose(n, 6).replace(" ", separator)
        for n in range(30)
        for separator in ("", "-", "/", "_")
    ]
    benign_texts += [
        make_fake_secret(f"number {n}", string.digits, 20) for n in range(30)
    ] + ["Donaudampfschifffahrt", "-" * 80]
    assert set(find_secret_spans(spark, scanner, benign_texts)) == {""}


def test_patterns_match_leftmost_and_rejected_matches_still_consume_input(spark):
    texts = [
        "token: token: abcdefgh",
        "😀 API_KEY\" = 'abc.def=' apikey:12345 Passwd=123456",
        "ſecret=abcdefgh toKen=abcdefgh token\t=abcdefgh",
        f"secret={access_key(1)} {access_key(2)[:-1]} x{access_key(3)}AKIA",
        f'token = "{make_fake_secret(1, HEX_DIGITS, 40)}" {make_fake_secret(2, HEX_DIGITS, 23)} G{make_fake_secret(3, HEX_DIGITS, 24)}G',
    ]
    untrained_scanner = fit_scanner(numbered(spark, []))
    assert find_secret_spans(spark, untrained_scanner, texts) == list(
        map(plain_spans, texts)
    )
    assert find_secrets(numbered(spark, []), untrained_scanner).count() == 0


def test_query_matches_regex_reference(spark, data_dir):
    texts = rows_of(queries.read_documents(spark, data_dir), "doc_id", "text")
    expected = [(doc_id, plain_spans(text, whole=True)) for doc_id, text in texts]
    actual = rows_of(queries.secret_findings(spark, data_dir))
    assert [row[:5] for row in actual] == [
        (
            doc_id,
            *(spans.count(kind) for kind, *_ in PATTERNS),
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        for doc_id, spans in expected
    ]
    assert [row[5] for row in actual] == [spans for _, spans in expected]


def test_reported_assignment_span_covers_name_and_value(spark, tmp_path):
    texts = [
        "😀 API_KEY = 'abcdef' password=12345",
        f"secret={access_key(1)}",
        f"token:{'0a' * 12}",
        None,
    ]
    write_parquet_file(
        tmp_path / "documents.parquet",
        "doc_id long, text string",
        list(enumerate(texts)),
    )
    expected = ["assign:2:19", "assign:0:27,access:7:27", "assign:0:30,hex:6:30", ""]
    assert rows_of(queries.secret_findings(spark, str(tmp_path)).drop("spans")) == [
        (
            doc_id,
            *(spans.count(kind) for kind, *_ in PATTERNS),
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        for doc_id, spans in enumerate(expected)
    ]


def test_overlapping_spans_are_redacted_once(spark, scanner):
    texts = [
        f'é token = "{make_fake_secret(1, HEX_DIGITS, 40)}" and {make_vendor_key("new")}!',
        "nothing here",
        None,
    ]
    redacted = rows_of(
        redact_secrets(numbered(spark, texts), scanner), "doc_id", "text"
    )
    assert redacted == [
        (0, 'é token = "[SECRET]" and [SECRET]!'),
        (1, "nothing here"),
        (2, None),
    ]


def test_preserves_edge_case_rows_and_other_columns(spark, scanner):
    edge_case_df = make_edge_case_documents(spark)
    assert fit_scanner(edge_case_df).formats == {}
    assert rows_of(find_secrets(edge_case_df, scanner)) == sort_rows(
        [(doc_id, []) for doc_id, *_ in EDGE_CASE_ROWS]
    )
    redacted_df = redact_secrets(edge_case_df, scanner)
    assert redacted_df.dtypes == edge_case_df.dtypes
    assert rows_of(redacted_df, "doc_id", "text", "lang", "source") == sort_rows(
        EDGE_CASE_ROWS
    )
