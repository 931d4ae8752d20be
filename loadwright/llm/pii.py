"""Detection and redaction of personally identifiable information (PII), including obfuscated forms.

Each text is scanned twice for emails, IP addresses, card numbers and phone numbers: once as written,
and once after transducers have normalized homoglyphs, spelled-out digits and "at"/"dot" obfuscation.
Spans from the second scan are mapped back to offsets in the original text. Rows are processed
independently, with no shuffle.
"""

import re
from collections.abc import Iterator

import regex
from pyspark.sql import DataFrame

from loadwright.llm.deobfuscation import DeobfuscatedText
from loadwright.llm.spans import Span, filter_uncovered_spans, findings
from loadwright.llm.texts import sanitize_text, expand_struct

PII_TYPES = ("email", "ip", "card", "phone")

# After a failed match, (*SKIP) resumes past the consumed characters, which keeps matching linear on long runs.
_EMAIL = regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = regex.compile(r"[0-9]++(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def scan_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the PII ``spans``, ordered by ``PII_TYPES`` and then by start offset, and the ``redacted`` text.

    Matches of the same type are leftmost and non-overlapping. An IP address must have no octet above 255,
    a card number must have 13 to 19 digits and pass the Luhn check, and a phone number must have a leading
    plus and 9 to 15 digits. Matches that fail validation are dropped and not rescanned. An obfuscated
    match is added unless plain-text matches of the same type already cover it. Spans of different types
    may overlap, in which case they are merged for redaction.

    A null text is treated as empty and has no spans. Texts are never truncated. Duplicate rows get the
    same result, and empty input gives empty output. Other columns pass through unless their names
    collide with an added column.
    """
    pii_struct = findings(
        sanitize_text(text),
        lambda texts: list(map(find_personal_data, texts)),
        lambda span: f"[{span.kind.upper()}]",
    )
    return expand_struct(docs, pii_struct)


def find_personal_data(text: str) -> list[Span]:
    plain_spans = [Span(*match, True) for match in _find_pii_matches(text)]
    deobfuscated = DeobfuscatedText(text)
    if deobfuscated.text == text:
        return plain_spans
    deobfuscated_spans = [
        Span(pii_type, *deobfuscated.source_span(start, end), False)
        for pii_type, start, end in _find_pii_matches(deobfuscated.text)
    ]
    all_spans = []
    for pii_type in PII_TYPES:
        base_spans, candidates = (
            [span for span in group if span.kind == pii_type]
            for group in (plain_spans, deobfuscated_spans)
        )
        all_spans += sorted(
            base_spans + filter_uncovered_spans(base_spans, candidates, len(text))
        )
    return all_spans


def _find_pii_matches(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        yield from (("email", *match.span()) for match in _EMAIL.finditer(text))
    if any(digit in text for digit in "0123456789"):
        for pii_type, pattern, is_valid in (
            ("ip", _IP, _is_valid_ip),
            ("card", _CARD, _is_valid_card),
            ("phone", _PHONE, _is_valid_phone),
        ):
            yield from (
                (pii_type, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def _is_valid_ip(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_valid_card(match: str) -> bool:
    digits = _NOT_DIGITS.sub("", match)
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_valid_phone(match: str) -> bool:
    return 9 <= len(_NOT_DIGITS.sub("", match)) <= 15
