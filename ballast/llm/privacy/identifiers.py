"""Detect unobfuscated email addresses, IP addresses, card numbers and phone numbers.

Matches of each kind are leftmost and non-overlapping, and those that fail validation are dropped. Every search runs
in linear time, even on long runs of letters or digits.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
CARD_DIGITS = range(16, 20)
PHONE_DIGITS = range(8, 16)

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


class Span(NamedTuple):
    """An identifier's `kind` and its code point offsets, from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> list[str]:
    """Return the ASCII digits in `text`."""
    return _DIGIT.findall(text)


def find_identifiers(text: str) -> Iterator[Span]:
    """Yield all identifiers in `text`, ordered by kind and then by position."""
    yield from _find_emails(text)
    if _DIGIT.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def _find_emails(text: str) -> Iterator[Span]:
    """Find email addresses by matching each @domain and extending left over the local part."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Validate the length and Luhn checksum of a candidate card number."""
    digits = extract_digits(match)
    if len(digits) not in CARD_DIGITS:
        return False
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def _is_phone(match: str) -> bool:
    return len(extract_digits(match)) in PHONE_DIGITS
