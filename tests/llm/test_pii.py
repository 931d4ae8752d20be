"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwright.llm import queries
from loadwright.llm.pii import PII_TYPES, find_personal_data, scan_pii
from loadwright.llm.tables import read_corpus_table
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_document

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PIECES = st.sampled_from(
    [*".@ -+(_a0😀​", "1.", "256.", "a.b", "4111", "00000", " at ", " dot ", "two "]
)


def is_valid(kind: str, match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(digits)
    )
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(st.lists(PIECES, min_size=10, max_size=50).map("".join))
def test_base_spans_match_reference_and_all_spans_are_in_bounds(text):
    spans = find_personal_data(text)
    assert [span[:3] for span in spans if span.is_base] == reference_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "jo [at] example [dot] com"),
        ("email", "jo(AT)example.org"),
        ("email", "jo dot ann at example dot co dot uk"),
        ("email", "jo at example[.]org"),
        ("email", "jo @ example.org"),
        ("email", "ｊｏ＠ехample．com"),
        ("email", "jo​@​oﬃce.example"),
        ("ip", "192[.]0[.]2[.]1"),
        ("ip", "one nine two dot zero dot two dot ١٧"),
        ("card", "Four one one one 1111 1111 one-one-one-one"),
        ("card", "𝟜𝟙𝟙𝟙–1111–1111–111①"),
        ("phone", "plus vier neun 555 null eins zwei drei 45"),
    ],
)
def test_obfuscated_pii_maps_back_to_original_offsets(kind, disguised):
    text = f"😀 ﬁrst​ one two, then {disguised}, done…"
    assert [
        (span.kind, text[span.start : span.end]) for span in find_personal_data(text)
    ] == [(kind, disguised)]


@pytest.mark.parametrize(
    "text",
    [
        "look at example.com",
        "meet at five. Dot your i",
        "one two three four",
        "the dot com boom at home",
    ],
)
def test_no_false_positives_on_ordinary_text(text):
    assert find_personal_data(text) == []


@pytest.mark.parametrize("run", ["a", "9", "1 ", "one ", " at ", "["])
def test_scans_long_repetitive_input_in_linear_time(run):
    assert [
        span.kind for span in find_personal_data(run * 200_000 + " ! jo@example.org")
    ] == ["email"]


def test_handles_edge_case_documents_and_empty_input(documents):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        make_document(20, "+1 555 010 0199 or jo (at) 192.0.2.1 now"),
    ]
    expected = [
        *((doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_DOCUMENTS),
        (20, "[PHONE] or [EMAIL] now"),
    ]
    assert_same_rows(scan_pii(documents(*rows)).select("doc_id", "redacted"), expected)
    assert scan_pii(documents()).isEmpty()


def test_query_hashes_base_findings_without_false_positives(spark, medium_dir):
    def build_expected_row(doc) -> tuple:
        spans = reference_spans(doc.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PII_TYPES)
        return (
            doc.doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    docs = read_corpus_table(spark, medium_dir, "documents").collect()
    assert_same_rows(
        queries.personal_data_findings(spark, medium_dir), map(build_expected_row, docs)
    )
