"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import math
import random
import re

import pytest

from farelake.llm import pii
from farelake.sources.tables import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, collect_sorted, prose


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def test_detected_entities_match_reference_patterns(spark):
    fragments = [
        "ann@example.org",
        "10.0.0.255",
        "1.2.3.256",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        *"😀 @.-+07a\n",
    ]
    rng = random.Random(0)
    texts = (
        ["".join(rng.choices(fragments, k=25)) for _ in range(300)]
        + EDGE_CASE_TEXTS[:-1]
        + ["1 " * 20_000]
    )
    empty_terms_df = create_literal_df(spark, [], "term string, replacement string")
    for row in pii.sanitise(
        make_documents(spark, texts), terms=empty_terms_df
    ).collect():
        assert [(span.kind, span.start, span.end) for span in row.pii_spans] == [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, row.text or "")
            if is_valid(match[0])
        ]


def test_disclosing_terms_are_generalised_or_removed(spark):
    disclosing_texts = [
        f"ask Zyxwvut of Marbleton at zy@example.org now {i}" for i in range(3)
    ]
    clean_texts = [f"ask at the market now {prose(seed)}" for seed in range(30)]
    rows = collect_sorted(
        pii.sanitise(make_documents(spark, disclosing_texts + clean_texts))
    )
    assert rows[0].sanitised_text == "ask  of mar* at [email] now 0"
    assert [row.sanitised_text for row in rows[3:]] == clean_texts


def test_disclosing_term_is_redacted_at_any_distance_from_entity(spark):
    filler = "the usual words " * 40
    disclosing_texts = [
        f"Zyxwvut {filler * repeats}zy@example.org" for repeats in (0, 1, 2, 3)
    ]
    rows = collect_sorted(
        pii.sanitise(make_documents(spark, disclosing_texts + [filler] * 30))
    )
    assert [row.sanitised_text for row in rows[:4]] == [
        f" {filler * repeats}[email]" for repeats in (0, 1, 2, 3)
    ]
    assert [span.kind for span in rows[3].pii_spans] == ["email", "term"]


def test_protects_rare_entities_and_entities_in_duplicate_documents(spark):
    texts = [
        "ask Zyxwvut at zy@example.org",
        "ask Qwopt at qw@example.org",
        "ask Qwopt at qw@example.org ",
    ]
    texts += ["ask Jixby at ji@example.org"] * 5
    duplicate_rows = [(-1, "ask Vulkry at vu@example.org")] * 2
    rows = [*duplicate_rows, *enumerate(texts + ["ask at the desk"] * 30)]
    sanitised_rows = collect_sorted(
        pii.sanitise(create_literal_df(spark, rows, "doc_id long, text string"))
    )
    assert [row.sanitised_text.strip() for row in sanitised_rows] == [
        "ask  at [email]"
    ] * 10 + ["ask at the desk"] * 30


def test_disclosure_scores_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(200)]
    addresses = [f"10.0.0.{i}" for i in range(40)]
    texts = [
        " ".join(rng.sample(words, 6) + rng.sample(addresses, rng.randint(0, 3)))
        for _ in range(70)
    ]
    texts += texts[:10] * 2
    inverted_index = {}
    for doc_id, text in enumerate(texts):
        for token in text.split() + re.findall(r"\w+", text):
            inverted_index.setdefault(token, set()).add(doc_id)

    def compute_disclosure(entity_docs, term_docs):
        cooccurrences = len(entity_docs & term_docs)
        information_content = math.log(len(texts) / len(entity_docs))
        smoothed_count = len(term_docs) + pii.SMOOTHING * (
            1 - cooccurrences / len(entity_docs)
        )
        return (
            1 + math.log(cooccurrences / smoothed_count) / information_content
            if cooccurrences
            else 0
        )

    entity_doc_sets = [
        inverted_index.pop(address)
        for address in addresses
        if address in inverted_index
    ]
    max_scores = {
        term: max(
            compute_disclosure(entity_docs, term_docs)
            for entity_docs in entity_doc_sets
        )
        for term, term_docs in inverted_index.items()
    }
    rows = pii.find_disclosing_terms(
        make_documents(spark, texts), max_disclosure=0.7
    ).collect()
    expected = {term: score for term, score in max_scores.items() if score >= 0.7}
    assert 0 < len(expected) < len(max_scores)
    assert {row.term: row.disclosure for row in rows} == pytest.approx(expected)
