"""Tests that keyword prefiltering matches a plain regex scan and that checksums reject false positives."""

import string
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixledger.llm.secret_rules import DEFAULT_RULES, passes_bech32
from pixledger.llm.secret_scan import Scanner, redact_secrets, scan_secrets
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
)
from tests.support import make_df, rows


def access_token(body: str) -> str:
    digits = string.digits + string.ascii_uppercase + string.ascii_lowercase
    checksum = zlib.crc32(body.encode())
    return f"ghp_{body}" + "".join(
        digits[checksum // 62**exponent % 62] for exponent in range(5, -1, -1)
    )


# All credentials in this file are fake test values and grant no access.
HEX = "0123456789abcdef"
TOKEN = access_token("MadeUp" * 5)
AGE_KEY = "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"
CARD = "4111 1111 1111 1111"
FRAGMENTS = [
    *(
        "password",
        "PassWD",
        "secret",
        "ſecret",
        "toKen",
        "to\u212aen",
        "API_KEY",
        "apikey",
        "AKIA",
        "akia",
    ),
    *(
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
        "🙂",
        "-",
        "ABCDEFG",
        "abcdef01",
        "zzzzzz",
        HEX,
        TOKEN,
        AGE_KEY,
        CARD,
    ),
]


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_prefiltered_scan_matches_plain_regex_scan(text):
    expected = sorted(
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(DEFAULT_RULES)
        for match in rule.pattern.finditer(text)
        if rule.valid(match.groupdict().get("secret", match[0]))
    )
    assert [secret[:3] for secret in Scanner(DEFAULT_RULES).find(text)] == [
        (kind, start, end) for start, _, end, kind in expected
    ]


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        (f"token={'z' * 12}", ["assign"]),
        (f"token={'z' * 11}", []),
        (f"token=secret: {'z' * 12}", []),
        (f"AKIA{'Z' * 14}", ["access"]),
        (f"AKIA{'Z' * 13}", []),
        (f"FF{HEX}", ["hex"]),
        (f"{HEX[1:]} {HEX.upper()}", []),
        (TOKEN, ["access_token"]),
        (TOKEN.replace("M", "N", 1), []),
        (AGE_KEY, ["age_key"]),
        (AGE_KEY.replace("JZ", "JQ", 1), []),
        (CARD, ["card"]),
        (CARD.replace(" ", ""), ["hex", "card"]),
        (f"{CARD[:-1]}2 0.{CARD}", []),
    ],
)
def test_validates_lengths_and_checksums(text, kinds):
    assert [secret.kind for secret in Scanner(DEFAULT_RULES).find(text)] == kinds


def test_bech32_accepts_spec_test_vectors():
    assert passes_bech32("A12UEL5L") and passes_bech32(
        "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    )


def test_reports_code_point_offsets_at_end_of_long_text(spark):
    prefix = f"🙂é {random_text(1, 200_000, 'xyz')} "
    docs_df = make_df(
        spark,
        [(None, f'{prefix}token = "{HEX}"', "old")] * 2,
        f"{DOCUMENT_SCHEMA}, secrets STRING",
    )
    start = len(prefix)
    expected = [
        ("assign", start, start + 25, start + 9),
        ("hex", start + 9, start + 25, start + 9),
    ]
    assert [row.secrets for row in scan_secrets(docs_df).collect()] == [expected] * 2


def test_redaction_removes_all_secrets_and_preserves_other_text(spark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, f'{TOKEN} api_key: "{HEX}" and {CARD}.']
    )
    redacted_df = redact_secrets(docs_df)
    expected_last_row = (
        len(EDGE_CASE_TEXTS),
        '[REDACTED] api_key: "[REDACTED]" and [REDACTED].',
        4,
    )
    assert rows(redacted_df) == [
        *((n, text, 0) for n, text in enumerate(EDGE_CASE_TEXTS)),
        expected_last_row,
    ]
    assert rows(scan_secrets(redacted_df).select("secrets").distinct()) == [([],)]
    assert rows(scan_secrets(redact_secrets(docs_df.limit(0)))) == []
