"""Parser for licence signature rules. See the header of signatures.txt for the syntax."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from importlib import resources

NO_LABEL = "-"

_HEADING = re.compile(r"\[(\w+) ([\d.]+)\]")
_KEYWORDS = re.compile(r"<([^<>]+)>")
_SHORTHAND = re.compile(r"<([^<>]+)>|\blicense|_| ")
# Rules are matched against words suffixed with their index, e.g. " the:7 mit:8 license:9".
_EXPANSIONS = {"license": "licen[cs]e", "_": "[^ :]++", " ": r"(?::\d++ )"}


@dataclass(frozen=True)
class Rule:
    """A `signature` that provides evidence of type `kind` for the licence `label`, or for no licence if `label` is None."""

    label: str | None
    kind: str
    confidence: float
    signature: str

    def __post_init__(self):
        if not self.keywords:
            raise ValueError(f"The signature marks no keyword: {self.signature}")

    @property
    def keywords(self) -> list[list[str]]:
        """Required keyword groups. A text can only match if it contains a word from each group."""
        return [
            alternatives.split("|")
            for alternatives in _KEYWORDS.findall(self.signature)
        ]

    @property
    def pattern(self) -> str:
        """The regular expression that matches the signature against index-suffixed words."""
        body = _SHORTHAND.sub(
            lambda match: f"(?:{match[1]})" if match[1] else _EXPANSIONS[match[0]],
            self.signature,
        )
        return rf" (?:{body}):\d++"


def parse_rules(text: str) -> Iterator[Rule]:
    """Parse the contents of a signature file and yield its rules in order."""
    kind, confidence = "name", 1.0
    for line in map(str.strip, text.splitlines()):
        if heading := _HEADING.fullmatch(line):
            kind, confidence = heading[1], float(heading[2])
        elif line and not line.startswith("#"):
            label, signature = line.split(maxsplit=1)
            yield Rule(
                None if label == NO_LABEL else label, kind, confidence, signature
            )


@cache
def standard_rules() -> tuple[Rule, ...]:
    """Load the rules bundled with the library."""
    return tuple(
        parse_rules(
            (resources.files(__package__) / "signatures.txt").read_text("utf-8")
        )
    )
