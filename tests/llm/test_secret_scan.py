"""Secret scans. Every credential here is made up for the test and opens nothing."""

import random
import re
import string

import pytest

from orderflow.llm.secret_scan import find_secrets
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_documents_df

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    ("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    ("hex", "[0-9a-f]+", lambda match: len(match[0]) >= 24),
]


def collect_secret_spans(spark, texts):
    return [
        [*map(tuple, spans)]
        for spans in collect_by_id(
            find_secrets(make_documents_df(spark, texts)), "secrets"
        )
    ]


def test_pattern_spans_match_python_regex_reference(spark):
    parts = [
        "token",
        "PassWd",
        "api_key",
        "apikey",
        "ſecret",
        "toKen",
        "=",
        " : ",
        '"',
        "'",
    ]
    parts += [" ", "\n", "🙂é", "AKIA", "TESTONLY", "0123456789ab", "c0ffee", "x"]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=200)) for _ in range(300)),
    ]
    expected = [
        sorted(
            (
                (kind, *match.span())
                for kind, pattern, is_valid in REFERENCE_PATTERNS
                for match in filter(is_valid, re.finditer(pattern, text or ""))
            ),
            key=lambda span: span[1],
        )
        for text in texts
    ]
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert [
        [s for s in spans if s[0] != "random"]
        for spans in collect_secret_spans(spark, texts)
    ] == expected


def test_detects_random_strings_without_keyword(spark):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(200)
    ]
    spans = collect_secret_spans(spark, [f"🙂 use {key} to log in" for key in keys])
    assert spans.count([("random", 6, 38)]) >= 196


@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_uppercase])
@pytest.mark.parametrize("form", ["{}", "{}42", "ab-{}", "X{}"])
def test_detects_single_case_random_strings(spark, letters, form):
    # These keys are synthetic test data.
    rng = random.Random(2)
    keys = [form.format("".join(rng.choices(letters, k=32))) for _ in range(200)]
    spans = collect_secret_spans(spark, [f"use {key} to log in" for key in keys])
    assert spans.count([("random", 4, 4 + len(keys[0]))]) >= 190


def test_tokenization_distinguishes_long_words_from_keys(spark):
    assert collect_secret_spans(
        spark, ["electroencephalography docs/electroencephalography/index"]
    ) == [[]]


def test_words_identifiers_and_digests_are_not_flagged(spark):
    non_secrets = [
        "internationalization Donaudampfschifffahrtsgesellschaft",
        "getHTTPResponseCode2 MAX_RETRY_COUNT_EXCEEDED usr/lib/x86_64-linux-gnu/libz",
        "3f2b8c1e-9a4d-4e7b-b1c6-5d8e2f7a9c30 01ARZ3NDEKTSV4RRFFQ69G5FAV 20250101T000000Z",
        "9F86D081884C7D659A2FEAA0C55AD015 sha256-n4bQgYhMfWWaL+qgxVrQFaO/TxsrC4Is0V1sFbDwCgg=",
        "a" * 23 + "-" * 50_000 + "Z9q",
    ]
    assert collect_secret_spans(spark, [*non_secrets, *EDGE_CASE_TEXTS]) == [[]] * (
        len(non_secrets) + len(EDGE_CASE_TEXTS)
    )


def test_random_string_inside_pattern_match_is_reported_once(spark):
    assert collect_secret_spans(spark, ["secret=q8Zk2LmW9xVb4TnR7yJd"]) == [
        [("assign", 0, 27)]
    ]
