"""Test PII detection against reference regexes. All addresses, numbers and secrets are fake."""

import hashlib
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, read_rows
from tests.support.compare import row_multiset
from tillwatch.llm.personal_data import CORE_KINDS, mask_personal_data, detect_spans
from tillwatch.llm.queries import personal_data_scan

CARD = "4111111111111111"
TEXT_FRAGMENTS = [*"a_.@ -+()é😀1", "b.c", "@d.e", "25", "00", ".7.8", "+1234", CARD]


def extract_digits(found: str) -> list[int]:
    return [int(char) for char in found if char.isdigit()]


def is_card(found: str) -> bool:
    digits = extract_digits(found)[::-1]
    luhn_sum = sum(
        d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 8 <= len(extract_digits(found)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_matches(text: str) -> list[tuple[str, str]]:
    return [(span.kind, text[span.start : span.end]) for span in detect_spans(text)]


def test_query_matches_brute_force(spark, corpus):
    expected = Counter()
    for doc_id, text in read_rows(corpus):
        spans = reference_spans(text or "")
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected[
            doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()
        ] += 1
    assert (
        row_multiset(personal_data_scan(spark, corpus).drop("spans", "score"))
        == expected
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)))
def test_core_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in detect_spans(text) if span.kind in CORE_KINDS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "pay GB82 WEST 1234 5698 7654 32 now",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("pay GB82 WEST 1234 5698 7654 33 now", []),
        ("amex 378282246310005", [("short_card", "378282246310005")]),
        ("amex 378282246310006", []),
        ("about 378282246310005 stars", []),
        ("SSN: 123-45-6789", [("ssn", "123-45-6789")]),
        ("SSN: 666-45-6789", []),
        ("part 123-45-6789", []),
        ("call (017) 555-0100", [("local_phone", "(017) 555-0100")]),
        ("call +1 (017) 555-0100", [("phone", "+1 (017) 555-0100")]),
        ("from 2001:db8::8a2e:7334 at 12:30:45", [("ipv6", "2001:db8::8a2e:7334")]),
        ('token = "0a1b2c3d4e5f"', [("secret", "0a1b2c3d4e5f")]),
        ("password: ********** or key: something", []),
        ("1.2.3.256.4 and 001.2.3.4", [("ip", "001.2.3.4")]),
    ],
)
def test_validates_matches_by_checksum_and_context(text, expected):
    assert detect_matches(text) == expected


@pytest.mark.parametrize(
    "text, kind, expected",
    [
        ("IBAN BE68 5390 0754 7034 BIC TESTBEBB", "iban", ["BE68 5390 0754 7034"]),
        (
            "BE68 5390 0754 7034 BE68 5390 0754 7034 101 EUR",
            "iban",
            ["BE68 5390 0754 7034"] * 2,
        ),
        ("visa 4111 1111 1111 1111 12/25", "run_on_card", ["4111 1111 1111 1111"]),
        ("visa 4111 1111 1111 1112 12/25", "run_on_card", []),
        (f"card 2 {CARD} {CARD} 123", "run_on_card", [CARD] * 2),
        ("amex 3782 822463 10005 1234", "run_on_card", ["3782 822463 10005"]),
        ("scores 4111 1111 1111 1111 1111", "run_on_card", []),
        ("call +44 20 7946 0958 (9.00-17.00)", "run_on_phone", ["+44 20 7946 0958"]),
        ("+1 (017) 555-0100 4111111111111112", "run_on_phone", ["+1 (017) 555-0100"]),
        ("+12345678901234567890", "run_on_phone", []),
    ],
)
def test_detects_numbers_adjacent_to_other_digits(text, kind, expected):
    assert detect_matches(text) == [(kind, value) for value in expected]


def test_context_adjusts_score_without_dropping_core_span():
    scores = [
        detect_spans(f"{word} {CARD}")[0].score for word in ("Visa", "some", "serial")
    ]
    assert scores == [1.0, 0.7, 0.4]


def test_scans_long_character_runs_in_linear_time():
    start_time = time.process_time()
    assert (
        detect_matches(f"{'a' * 200_000} {'7' * 200_000} {'0' * 5_000}1.2.3.999 @")
        == []
    )
    assert time.process_time() - start_time < 5


def test_handles_millions_of_digit_groups():
    assert detect_matches(f"{'1 ' * 4_000_000}or {CARD}") == [("card", CARD)]


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    docs = documents(
        spark, [(1, "😀 a@1.2.3.4, +49 30 5550100!"), (2, None), (None, "")]
    )
    masked_df = mask_personal_data(docs)
    assert masked_df.columns == docs.columns
    assert set(row_multiset(masked_df.select("doc_id", "text"))) == {
        (1, "😀 <EMAIL>, <PHONE>!"),
        (2, None),
        (None, ""),
    }
