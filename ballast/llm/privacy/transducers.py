"""Transducers that deobfuscate text while mapping every output character back to its source offsets."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# Cyrillic, Greek and punctuation homoglyphs that Unicode normalisation does not map to ASCII.
LOOKALIKES = (
    ("асеһіјорѕхуԁ", "acehijopsxyd"),
    ("АВСЕНІЈКМОРЅТХУ", "ABCEHIJKMOPSTXY"),
    ("αικορυν", "aikopuv"),
    ("ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "ABEHIKMNOPTXYZ"),
    ("。｡·−", "...-"),
)


class Edit(NamedTuple):
    """A `replacement` for the source characters from `start` (inclusive) to `end` (exclusive)."""

    start: int
    end: int
    replacement: str


Transducer = Callable[[str], Iterable[Edit]]


@dataclass(frozen=True)
class Normalised:
    """Text produced by applying `edits` to `source`. `written_at` holds the output offset of each edit."""

    text: str
    source: "Normalised | None" = None
    edits: Sequence[Edit] = ()
    written_at: Sequence[int] = ()

    def through(self, transducer: Transducer) -> "Normalised":
        """Apply a transducer, which must yield its edits in offset order. Return `self` if there are no edits."""
        edits = list(transducer(self.text))
        if not edits:
            return self
        parts = []
        output_offsets = []
        read_offset = 0
        write_offset = 0
        for edit in edits:
            output_offsets.append(write_offset + edit.start - read_offset)
            parts += (self.text[read_offset : edit.start], edit.replacement)
            read_offset = edit.end
            write_offset = output_offsets[-1] + len(edit.replacement)
        return Normalised(
            "".join([*parts, self.text[read_offset:]]), self, edits, output_offsets
        )

    def original_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of this text back through all edits to its offsets in the original text."""
        if self.source is None:
            return start, end
        return self.source.original_span(
            self._behind(start)[0], self._behind(end - 1)[1]
        )

    def _behind(self, position: int) -> tuple[int, int]:
        edit_index = bisect_right(self.written_at, position) - 1
        if edit_index < 0:
            return position, position + 1
        edit = self.edits[edit_index]
        offset_after_edit = (
            position - self.written_at[edit_index] - len(edit.replacement)
        )
        return (
            (edit.start, edit.end)
            if offset_after_edit < 0
            else (edit.end + offset_after_edit, edit.end + offset_after_edit + 1)
        )


def _to_ascii_form(character: str) -> str:
    replacement = {"Cf": "", "Pd": "-", "Zs": " "}.get(unicodedata.category(character))
    if replacement is not None:
        return replacement
    return (
        str(unicodedata.digit(character))
        if character.isdigit()
        else unicodedata.normalize("NFKC", character)
    )


_HOMOGLYPHS = {
    chr(code): form
    for code in range(0xA0, 0x20000)
    if (form := _to_ascii_form(chr(code))).isascii()
} | {
    homoglyph: ascii_char
    for row in LOOKALIKES
    for homoglyph, ascii_char in zip(*row, strict=True)
}
_NON_LATIN = re.compile(r"[^\x00-\x7f\xc0-\u024f]+")

_DIGIT_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_KEYWORDS = frozenset(
    spelling.encode().lower()
    for name in _DIGIT_BY_NAME
    for spelling in (name, name.upper())
)
_LETTERS_ONLY = bytes(
    code if code > 0x7F or chr(code).isalpha() else 0x20 for code in range(256)
)
_LETTER_RUN = re.compile(r"[^\W\d_]+")
_DIGIT_SEPARATORS = frozenset({" ", "-", ",", ", "})

_NUMBER = re.compile(r"[0-9](?<!\w[0-9])[0-9OoIl]*+(?!\w)")
_LETTER_TO_DIGIT = {"O": "0", "o": "0", "I": "1", "l": "1"}

_BRACKETED = re.compile(
    r"[\[({<] ?(?:(at|ät|@|arroba|arobase)|(dot|\.|punkt|point|punto)|plus) ?[\])}>]",
    re.I,
)
_BARE_DOT = r"(?:[ _-](?i:dot|punkt|punto)[ _-](?=\w)| \. (?=[a-z0-9])| point (?=[0-9]|(?:com|org|net|fr)\b))"
_BRACKETED_DOT = r" ?[\[({<] ?(?i:dot|\.|punkt|point|punto) ?[\])}>]"
_BARE_SIGN = re.compile(
    rf"(?=[ _-])(?<=\w)(?:( @ |_at_|-at-| arroba | arobase )(?=\w)|{_BARE_DOT})"
)
_WORD_AT = re.compile(
    rf" (?:at|At|AT) (?!(?:the|a|an|this|that) )[\w-]++(?:({_BARE_DOT}|{_BRACKETED_DOT})|(?:\.[\w-]++)*?\.[a-z]{{2}})"
)
_USERNAME_LIKE_SUFFIX = re.compile(r"[A-Za-z][._0-9][A-Za-z0-9]+$")
_PLUS = re.compile(
    r"(?:plus|Plus|PLUS) ?(?=[1-9][0-9]{7}|[1-9][0-9]{0,2}[ .-](?!000)[0-9(])"
)
_MAX_LOCAL_PART_LENGTH = 64

_STANDALONE_IDENTIFIER = re.compile(
    r"[0-9](?<![0-9.+-][0-9])(?:[0-9]{15,18}|[0-9]{3}(?:[ -][0-9]{4}){3}|[0-9]{0,2}(?:\.[0-9]{1,3}){3})(?!\.?[0-9])"
)


def fold_homoglyphs(text: str) -> Iterator[Edit]:
    """Replace full-width, styled and non-Latin homoglyphs with ASCII, and remove invisible characters."""
    for run in _NON_LATIN.finditer(text):
        for position, character in enumerate(run[0], run.start()):
            if character in _HOMOGLYPHS:
                yield Edit(position, position + 1, _HOMOGLYPHS[character])


def read_spelled_digits(text: str) -> Iterator[Edit]:
    """Convert spelled-out digits to numerals, e.g. 'one nine two' to '192'."""
    if _DIGIT_KEYWORDS.isdisjoint(
        text.encode().lower().translate(_LETTERS_ONLY).split()
    ):
        return
    last_end = None
    for word in _LETTER_RUN.finditer(text):
        digit = _DIGIT_BY_NAME.get(word[0].lower())
        if digit is not None:
            if (
                last_end is not None
                and text[last_end : word.start()] in _DIGIT_SEPARATORS
            ):
                yield Edit(last_end, word.start(), "")
            yield Edit(*word.span(), digit)
        last_end = None if digit is None else word.end()


def read_letters_as_digits(text: str) -> Iterator[Edit]:
    """Convert lookalike letters within numbers to digits, e.g. '4l1O' to '4110'."""
    for number in _NUMBER.finditer(text):
        for position, character in enumerate(number[0], number.start()):
            if character in _LETTER_TO_DIGIT:
                yield Edit(position, position + 1, _LETTER_TO_DIGIT[character])


def read_word_at(text: str) -> Iterator[Edit]:
    """Replace the word 'at' before a domain with @ when the context suggests an email address.

    To avoid false positives like 'shop at example.com', this requires an obfuscated dot, an uppercase AT after
    lowercase text, or a preceding username like 'jo.ann' or 'jo77'.
    """
    for match in _WORD_AT.finditer(text):
        prefix = text[max(0, match.start() - _MAX_LOCAL_PART_LENGTH) : match.start()]
        if (
            match[1]
            or (match[0].startswith(" AT") and prefix[-1:].islower())
            or _USERNAME_LIKE_SUFFIX.search(prefix)
        ):
            yield Edit(match.start(), match.start() + len(" at "), "@")


def read_bracketed_signs(text: str) -> Iterator[Edit]:
    """Replace bracketed forms such as ' [at] ', '(dot)' and '[.]' with their symbols, removing surrounding spaces."""
    last_end = 0
    for match in _BRACKETED.finditer(text):
        symbol = "@" if match[1] else "." if match[2] else "+"
        start = match.start() - (
            symbol != "+"
            and match.start() > last_end
            and text[match.start() - 1] == " "
        )
        last_end = match.end() + text.startswith(" ", match.end())
        yield Edit(start, last_end, symbol)


def read_bare_signs(text: str) -> Iterator[Edit]:
    """Replace unbracketed forms such as ' dot ', '_at_' and ' @ ' between two words with their symbols."""
    return (
        Edit(*match.span(), "@" if match[1] else ".")
        for match in _BARE_SIGN.finditer(text)
    )


def read_word_plus(text: str) -> Iterator[Edit]:
    """Replace 'plus' before a country code with +."""
    return (Edit(*match.span(), "+") for match in _PLUS.finditer(text))


def set_numbers_apart(text: str) -> Iterator[Edit]:
    """Wrap candidate card numbers and IP addresses in delimiters so that adjacent digits are not matched with them."""
    return (
        Edit(*match.span(), f"|{match[0]}|")
        for match in _STANDALONE_IDENTIFIER.finditer(text)
    )


DEOBFUSCATION_STEPS: tuple[Transducer, ...] = (
    fold_homoglyphs,
    read_spelled_digits,
    read_letters_as_digits,
    read_word_at,
    read_bracketed_signs,
    read_bare_signs,
    read_word_plus,
)
