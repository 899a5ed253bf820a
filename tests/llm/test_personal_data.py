"""Tests for personal data (PII) detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from ballast.llm import queries
from ballast.llm.privacy.personal_data import (
    find_personal_data,
    redact_personal_data,
    redact_text,
    scan_text,
)
from tests.llm.corpus import (
    index_by_id,
    make_documents_from_texts,
    read_table_rows,
    with_extra_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid_match(kind, match):
    digits = [int(character) for character in match if character.isdigit()]
    luhn = sum(digits[::-2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
    )
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    return {
        "email": True,
        "card": 16 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def find_reference_spans(text):
    """Find PII spans with backtracking regexes, which are simple but slow on long character runs."""
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


def test_unobfuscated_spans_match_reference_patterns():
    rng = random.Random(2)
    fragments = [
        *"ab@@...  --+(_é😀",
        "1",
        "07",
        "255",
        "256",
        "4111",
        "1111",
        "4" + "1" * 15,
        "+1 555",
        "a@b.c",
        " at ",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        findings = scan_text(text)
        assert [
            finding[:3] for finding in findings if not finding.disguised
        ] == find_reference_spans(text), text
        assert all(
            0 <= finding.start < finding.end <= len(text) for finding in findings
        ), text


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo.ann [at] example [dot] com"),
        ("email", "jo(at)example(dot)co(.)uk"),
        ("email", "jo dot ann at mail dot example dot org"),
        ("email", "joann AT example.com"),
        ("email", "jo77 at example.com"),
        ("email", "jo_at_example_dot_com"),
        ("email", "jo @ example . com"),
        ("email", "juana arroba ejemplo punto es"),
        ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
        ("email", "j\N{CYRILLIC SMALL LETTER O}@ex\N{CYRILLIC SMALL LETTER A}mple.com"),
        ("email", "o\N{LATIN SMALL LIGATURE FFI}ce\u200b@\u200bexample.com"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("ip", "𝟏𝟗𝟐.𝟎.𝟐.𝟏"),
        ("card", "four one one one 1111 1111 one, one, one, one"),
        ("card", "4l11 1111 1I11 1111"),
        ("card", "٤١١١‑1111‑1111\u00a01111"),
        ("phone", "plus one 202 five five five 0l23"),
        ("phone", "+49 drei null FÜNF fünf fünf null eins zwei"),
        ("phone", "＋１ (202) ５５５-０１２３"),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguise):
    prefix = "😀 ﬁne\u200b, write: "
    suffix = "; thanks [at] all"
    spans = [
        finding[:3]
        for finding in scan_text(prefix + disguise + suffix)
        if finding.disguised
    ]
    assert spans == [(kind, len(prefix), len(prefix) + len(disguise))]
    assert (
        redact_text(prefix + disguise + suffix) == f"{prefix}[{kind.upper()}]{suffix}"
    )


@pytest.mark.parametrize(
    "text",
    [
        "Shop at example.com, or look at the dot com years.",
        "One or two of the nine left at 5.30 . Then three came.",
        "It costs 12 plus 10 000 000 in version 1.2.3, build 300.1.2.3",
        "Привет, это обычный текст.",
        "Order 4111 1111 1111 1112 of 2020-01-01",
    ],
)
def test_text_without_pii_is_unchanged(text):
    assert redact_text(text) == text


def test_adjacent_numbers_do_not_hide_or_extend_matches():
    assert redact_text("192.0.2.61 4111111111111111") == "[IP] [CARD]"
    assert redact_text("+1 (202) 555-0123 4111 1111 1111 1111") == "[PHONE] [CARD]"
    assert redact_text("+1 (202) 555-0123 one day") == "[PHONE] one day"


def test_handles_edge_case_rows(spark):
    very_long = (
        "a" * 500_000 + " " + "1" * 500_000 + " " + "1." * 50_000 + " jo@example.com"
    )
    texts = [None, "", "mail jo@example.com", "mail jo@example.com", very_long]
    docs = with_extra_columns(make_documents_from_texts(spark, texts), "spans", "kind")
    actual = index_by_id(find_personal_data(docs))
    assert [len(actual[i].spans) for i in range(4)] == [0, 0, 1, 1]
    assert (tuple(actual[4].spans[0]), actual[4].kind) == (
        ("email", len(very_long) - 14, len(very_long), False),
        "kind",
    )
    redacted = index_by_id(redact_personal_data(docs))
    assert [redacted[i].text for i in range(4)] == [
        None,
        "",
        "mail [EMAIL]",
        "mail [EMAIL]",
    ]
    assert redacted[4].text.endswith(" [EMAIL]")
    assert find_personal_data(docs.limit(0)).isEmpty()


def test_personal_data_spans_query_matches_reference(spark, medium_data):
    actual = index_by_id(queries.personal_data_spans(spark, medium_data))
    for document in read_table_rows(medium_data, "documents"):
        spans, row = find_reference_spans(document["text"]), actual.pop(
            document["doc_id"]
        )
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PATTERNS
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
    assert not actual
