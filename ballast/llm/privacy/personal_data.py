"""Detect PII with offset-preserving deobfuscation: normalise the text, find identifiers, and map back to source offsets.

Both operators run in a single pass without a shuffle. Each row is processed independently and in full, so duplicate
rows are preserved and empty input returns no rows. Other columns pass through unless an output column overwrites them.
"""

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

from ballast.llm.batches import make_batch_udf
from ballast.llm.frames import text_or_empty
from ballast.llm.privacy.identifiers import (
    IDENTIFIER_KINDS,
    Span,
    extract_digits,
    find_identifiers,
)
from ballast.llm.privacy.transducers import (
    DEOBFUSCATION_STEPS,
    Normalised,
    set_numbers_apart,
)

# Up to this many digit words (like 'one') next to a complete number are treated as prose, not as part of the number.
MAX_EXTRA_DIGITS = 2

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )
)


class Finding(NamedTuple):
    """An identifier in the source text. `disguised` is true if it was only detected after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a `spans` column with each identifier's kind, start, end and `disguised` flag.

    Spans are sorted in `IDENTIFIER_KINDS` order, then by start. Offsets are in code points of the source text, and the
    end is exclusive. Unobfuscated identifiers are always included, and obfuscated ones may overlap them. Null or empty
    text produces an empty array.
    """
    scan_udf = make_batch_udf(
        lambda texts: pa.array(map(scan_text, texts.to_pylist()), _SPANS_ARROW_TYPE),
        SPANS_TYPE,
    )
    return docs.withColumn("spans", scan_udf(text_or_empty(text_column)))


def redact_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each identifier with a placeholder such as [EMAIL]. Overlapping spans are merged and nulls preserved."""
    redact_udf = make_batch_udf(
        lambda texts: pa.array(map(redact_text, texts.to_pylist()), pa.string()),
        "string",
    )
    return docs.withColumn(
        text_column,
        when(isnotnull(text_column), redact_udf(text_or_empty(text_column))),
    )


def scan_text(text: str) -> list[Finding]:
    """Return the plain and obfuscated identifiers in `text`."""
    plain_spans = sorted(find_identifiers(text))
    obfuscated_spans = {
        span
        for span, value in _find_deobfuscated_identifiers(text)
        if _is_new_finding(span, value, plain_spans, text)
    }
    findings = [Finding(*span, False) for span in plain_spans] + [
        Finding(*span, True) for span in obfuscated_spans
    ]
    return sorted(
        findings,
        key=lambda finding: (
            IDENTIFIER_KINDS.index(finding.kind),
            finding.start,
            finding.end,
        ),
    )


def redact_text(text: str) -> str:
    """Return `text` with its identifiers replaced by placeholders."""
    parts, offset = [], 0
    for kind, start, end, _ in sorted(
        scan_text(text), key=lambda finding: (finding.start, -finding.end)
    ):
        if start >= offset:
            parts += (text[offset:start], f"[{kind.upper()}]")
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


def _find_deobfuscated_identifiers(text: str) -> Iterator[tuple[Span, str]]:
    """Yield the source span and deobfuscated value of each identifier found in the normalised text."""
    source = normalised = Normalised(text)
    for transducer in DEOBFUSCATION_STEPS:
        normalised = normalised.through(transducer)
    for previous, current in (
        (source, normalised),
        (normalised, normalised.through(set_numbers_apart)),
    ):
        if current is not previous:
            for kind, start, end in find_identifiers(current.text):
                yield Span(kind, *current.original_span(start, end)), current.text[
                    start:end
                ]


def _is_new_finding(
    span: Span, normalised_value: str, plain_spans: list[Span], text: str
) -> bool:
    """Return whether `span` overlaps no plain span of the same kind, or extends the last one that it overlaps."""
    index = bisect_left(plain_spans, Span(span.kind, span.end, 0))
    existing = plain_spans[index - 1] if index else None
    if existing is None or existing.kind != span.kind or existing.end <= span.start:
        return True
    if span.kind == "email":
        return span.start < existing.start or span.end > existing.end
    return (
        len(extract_digits(normalised_value))
        > len(extract_digits(text[existing.start : existing.end])) + MAX_EXTRA_DIGITS
    )
