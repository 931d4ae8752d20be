"""Span detection and redaction helpers. Offsets are in code points, with an exclusive end."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat_ws,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from loadwright.llm.batches import chunk_texts


class Span(NamedTuple):
    """A detected span. ``is_base`` is true if a plain pattern matched it in the original text."""

    kind: str
    start: int
    end: int
    is_base: bool


_SPANS_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("is_base", pa.bool_()),
        ]
    )
)
_FINDINGS_TYPE = pa.struct([("spans", _SPANS_TYPE), ("redacted", pa.string())])


def findings(
    text: Column,
    detector: Callable[[list[str]], list[list[Span]]],
    placeholder: Callable[[Span], str],
    get_redaction_span: Callable[[str, Span], Span] = lambda text, span: span,
) -> Column:
    """Return a struct of the ``spans`` that ``detector`` finds in a non-null text and the ``redacted`` text.

    ``get_redaction_span`` selects the part of each span to redact.
    """

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def find_spans(texts: pa.Array) -> pa.Array:
        results = []
        for chunk in chunk_texts(texts):
            docs = texts[chunk].to_pylist()
            # Return null for texts without findings to avoid sending them back to the JVM.
            rows = [
                (
                    spans,
                    (
                        redact(
                            doc,
                            [get_redaction_span(doc, span) for span in spans],
                            placeholder,
                        )
                        if spans
                        else None
                    ),
                )
                for doc, spans in zip(docs, detector(docs), strict=True)
            ]
            results.append(pa.array(rows, _FINDINGS_TYPE))
        return pa.concat_arrays(results)

    result = find_spans(text)
    return struct(
        result["spans"].alias("spans"),
        coalesce(result["redacted"], text).alias("redacted"),
    )


def redact(text: str, spans: Sequence[Span], placeholder: Callable[[Span], str]) -> str:
    """Replace spans with placeholders. Overlapping spans merge and use that of the earliest, then longest, span."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], placeholder(span)]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def filter_uncovered_spans(
    base_spans: Sequence[Span], candidates: Sequence[Span], text_length: int
) -> list[Span]:
    """Return the ``candidates`` that have at least one character not covered by ``base_spans``."""
    if not candidates:
        return []
    covered = bytearray(text_length)
    for span in base_spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return [span for span in candidates if covered.find(0, span.start, span.end) >= 0]


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
