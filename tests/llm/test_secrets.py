"""Tests for secret detection and redaction. All credentials are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.llm.corpora import assert_columns_preserved, documents, make_edge_case_rows
from zoneflow.llm.secrets import DEFAULT_RULES, Rule, find_secrets, redact_secrets
from zoneflow.llm.trigram_index import find_matching_documents, build_trigram_postings
from zoneflow.llm.trigram_query import MATCH_ALL, build_trigram_query

FRAGMENTS = [
    *(
        "PassWord",
        "token",
        "api_key",
        "APIKEY",
        "secret",
        "to\u212aen",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "😀é",
        "AKIA",
    ),
    *(
        "abc",
        "0123456789ab",
        "ABCDEFG",
        "deadbeef",
        "ghp_" + "x" * 36,
        "xoxb-" + "1" * 20,
    ),
]
PATTERNS = [
    "ab(cd|e+fgh)ij",
    "(abc)?de{2,3}f",
    "x[a-c]yz|[^q]long",
    "(?i)Ab\\.C(?:d|)e",
    "(abc)+.{0,9}def",
    "aébcd",
]


def brute_force_secret_spans(text, rules=DEFAULT_RULES):
    """Run every rule over the text and return ``(start, end, kind, start_byte, end_byte)`` for each secret."""
    matches = sorted(
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [
        (start, end, kind, len(text[:start].encode()), len(text[:end].encode()))
        for start, _, end, kind in matches
    ]


@pytest.mark.parametrize(
    ("pattern", "alternatives"),
    [
        ("AKIA[A-Z0-9]+", ["aki kia"]),
        (
            "(token|api_?key)=?",
            ["tok oke ken", "api pik ike key", "api pi_ i_k _ke key"],
        ),
        (r"\babc.*d[ef]g", ["abc deg", "abc dfg"]),
    ],
)
def test_query_contains_required_trigrams(pattern, alternatives):
    assert build_trigram_query(pattern) == {
        frozenset(trigrams.split()) for trigrams in alternatives
    }


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{16,}", "abc|x", "(abc)*", r"abc\p{L}", "[a-c&&[^b]]xyz", "(?iu)key"],
)
def test_pattern_without_required_trigrams_falls_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


@settings(deadline=None, database=None, derandomize=True)
@given(st.data())
def test_trigram_query_has_no_false_negatives(data):
    pattern = data.draw(st.sampled_from(PATTERNS + [DEFAULT_RULES[0].pattern]))
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII))).lower()
    assert any(
        all(trigram in text for trigram in trigrams)
        for trigrams in build_trigram_query(pattern)
    )


def test_find_secrets_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [(i % 390, "".join(rng.choices(FRAGMENTS, k=25))) for i in range(400)]
    rows += [
        (None, "é token=secret: abcdefghijklmnop"),
        (None, "ß passwd=0123456789abcdef " * 700),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows)
    actual = find_secrets(docs)
    assert_columns_preserved(actual, docs, ["secrets"])
    actual = actual.select("text", "secrets").collect()
    assert len(actual) == len(rows)
    assert all(
        [tuple(secret) for secret in secrets] == brute_force_secret_spans(text)
        for text, secrets in actual
    )
    assert {secret.kind for _, secrets in actual for secret in secrets} == {
        "assign",
        "access",
        "hex",
        "github",
        "slack",
    }


def test_prebuilt_index_supports_new_rule_and_prunes_candidates(spark):
    docs = documents(spark, [(1, "a PIN-1234"), (2, "pin-x"), (3, "spin"), (4, None)])
    postings = build_trigram_postings(docs)
    rule = Rule("pin", r"PIN-\d{4}")
    assert (
        find_matching_documents(
            postings, {"pin": build_trigram_query(rule.pattern)}
        ).count()
        == 2
    )
    actual = find_secrets(docs, [rule], postings).select("doc_id", "secrets.start")
    assert_rows_equal(actual, [(1, [2]), (2, []), (3, []), (4, [])])
    assert (
        find_secrets(docs, [Rule("digits", r"\d+")]).filter("size(secrets) > 0").count()
        == 1
    )


def test_redaction_replaces_each_merged_span_once_and_preserves_clean_texts(
    spark, without_broadcasts
):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    rows = [
        (1, "é token=0123456789abcdef01 ß"),
        (2, "AKIA" + "B" * 16 + "f" * 16),
        (3, f"{private_key} and {'a' * 20}"),
    ]
    expected = [(1, "é # ß"), (2, "#"), (3, "# and #")]
    redacted_df = redact_secrets(
        documents(spark, rows + make_edge_case_rows()), filler="#"
    )
    assert to_sorted_rows(redacted_df) == to_sorted_rows(
        documents(spark, expected + make_edge_case_rows())
    )


def test_redact_secrets_handles_empty_input(spark):
    assert redact_secrets(documents(spark, [])).isEmpty()
