"""Tests for secret scanning. All credentials are fake."""

import base64
import random
import textwrap

import pytest

from farelake.llm import secret_scan
from tests.llm.corpus import make_documents, collect_sorted, prose

RANDOM_STRING = "q7Zk2Rv9Xw4Lm8Tb3Ny6Hs1J"
EXPECTED_FINDINGS = {
    "😀 API_KEY = 'abcdefghijkl'": [("assign", 2, 25)],
    "token: elevenchars": [],
    "AKIAXXXXXXXXXXXXXX AKIAXXXXXXXXXXXXX": [("access", 0, 18)],
    "secret=0123456789abcdef": [("assign", 0, 23), ("hex", 7, 23)],
    f"Bearer {RANDOM_STRING}": [("novel", 7, 31)],
    f"the parcel {RANDOM_STRING}": [],
    "Bearer YOUR_ACCESS_TOKEN_placeholder": [],
    prose(0): [],
}


def test_reports_pattern_matches_and_incompressible_strings_in_sensitive_context(spark):
    rows = collect_sorted(
        secret_scan.find_secrets(make_documents(spark, EXPECTED_FINDINGS))
    )
    assert {
        row.text: [secret[:3] for secret in row.secrets] for row in rows
    } == EXPECTED_FINDINGS


def test_dictionary_identifiers_have_low_novelty():
    def compute_novelty(identifiers):
        return secret_scan.SecretScanner(identifiers, 0).novelty(
            RANDOM_STRING, 0, len(RANDOM_STRING)
        )

    assert (
        compute_novelty([RANDOM_STRING])
        < 0.5
        < secret_scan.MIN_NOVELTY
        <= compute_novelty([])
    )


def scan_secret_strings(text):
    return [
        text[start:end]
        for _, start, end, _ in secret_scan.SecretScanner(
            [], secret_scan.MIN_NOVELTY
        ).scan(text)
    ]


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\n    ", "\\n"])
@pytest.mark.parametrize(
    "headers",
    [[], ["Proc-Type: 4,ENCRYPTED", "Comment: a key that is made up for the test", ""]],
)
def test_reports_every_line_of_private_key(line_break, headers):
    lines = textwrap.wrap(
        base64.b64encode(random.Random(0).randbytes(48 * 6 + 4)).decode(), 64
    )
    text = line_break.join(
        ["-----BEGIN PRIVATE KEY-----", *headers, *lines, "-----END PRIVATE KEY-----"]
    )
    assert line_break.join(scan_secret_strings(text)) == line_break.join(lines)


def test_sensitive_context_covers_all_jwt_segments_but_not_following_text():
    raw_segments = [
        b'{"alg":"HS256","typ":"JWT"}',
        b'{"sub":"4711","name":"Nobody"}',
        random.Random(0).randbytes(32),
    ]
    segments = [
        base64.urlsafe_b64encode(raw_segment).decode().rstrip("=")
        for raw_segment in raw_segments
    ]
    assert (
        scan_secret_strings(
            f"Bearer {'.'.join(segments)}\nand the parcel {RANDOM_STRING}"
        )
        == segments
    )


def test_single_character_class_strings_are_classified_by_compressibility():
    for secret in (
        "qzkvxwjmtbnyhsfd",
        "QZKVXWJMTBNYHSFD",
        "Qzkvxwjmtbnyhsfd",
        "83920571649203",
    ):
        assert scan_secret_strings(f"pwd={secret}") == [secret]
    for placeholder in (
        "x" * 16,
        "*" * 16,
        "0" * 14,
        "placeholderpassword",
        "your_password_here",
    ):
        assert scan_secret_strings(f"pwd={placeholder}") == []


def test_ignores_ordinary_words_after_sensitive_keyword():
    for word in (
        "internationalization",
        "recommendations",
        "getAccessTokenProvider",
        "IMPLEMENTATION",
    ):
        assert scan_secret_strings(f"the key {word}") == []


def test_reports_last_line_of_private_key_at_any_length():
    for size in range(96, 288):
        body = "\n".join(
            textwrap.wrap(
                base64.b64encode(random.Random(size).randbytes(size)).decode(), 64
            )
        )
        assert (
            "\n".join(
                scan_secret_strings(
                    f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----"
                )
            )
            == body
        )
