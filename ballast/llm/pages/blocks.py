"""Parse HTML into text blocks, each linked to its enclosing element. Malformed markup is always tolerated."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

CONTAINER_TAGS = frozenset(
    "article aside body center details div footer form header html main nav td th".split()
)
PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary td th".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | PROSE_TAGS
    | frozenset(
        "address dialog dl fieldset figure hgroup hr menu ol section table tbody tfoot thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# These tags are often misnested, so their end tags must not close a block that was opened inside them.
_FORMATTING_TAGS = frozenset("b big code em font i s small strike strong tt u".split())
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Every branch also matches at end of input, which avoids backtracking and keeps parsing linear in time.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^<>]*/>).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*+(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)
      | [!?][^>]*(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with the `Page.elements` indices of its parent, nearest block and nearest container."""

    tag: str
    attributes: str
    parent: int
    block: int
    container: int
    in_link: bool


class Block(NamedTuple):
    """Text between two block-level tags: the enclosing `element` index and `runs` of (element index, text) pairs."""

    element: int
    runs: list[tuple[int, str]]


class Page:
    """A parsed page: `elements` in document order with the root at index 0, and text `blocks` in reading order."""

    def __init__(self, markup: str):
        self.elements = [Element("html", "", 0, 0, 0, False)]
        self.blocks: list[Block] = []
        self._current = 0
        self._open: dict[str, list[int]] = defaultdict(list)
        self._runs: list[tuple[int, str]] = []

        offset = 0
        for match in _MARKUP.finditer(markup):
            self._add_text(markup[offset : match.start()])
            offset = match.end()
            if match["closing"]:
                self._end(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"])
        self._add_text(markup[offset:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text:
            self._runs.append((self._current, _decode_references(text)))

    def _end_block(self) -> None:
        if any(text.strip() for _, text in self._runs):
            self.blocks.append(Block(self.elements[self._current].block, self._runs))
        self._runs = []

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                self.elements[block := self.elements[self._current].block].tag, ()
            ):
                self._close(block)
        elif tag == "a":
            self._end(tag)
        if tag in _VOID_TAGS or (
            tag not in BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        parent = self.elements[self._current]
        index = len(self.elements)
        in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
        block = index if tag in BLOCK_TAGS else parent.block
        container = index if tag in CONTAINER_TAGS else parent.container
        self.elements.append(
            Element(tag, attributes, self._current, block, container, in_link)
        )
        self._open[tag].append(index)
        self._current = index

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if self._open[tag]:
            index = self._open[tag][-1]
            if (
                tag not in _FORMATTING_TAGS
                or self.elements[self._current].block < index
            ):
                self._close(index)

    def _close(self, index: int) -> None:
        """Close the element at `index` and all of its open descendants."""
        if self.elements[self._current].block >= index:
            self._end_block()
        while self._current >= index:
            element = self.elements[self._current]
            self._open[element.tag].pop()
            self._current = element.parent


def _decode_references(text: str) -> str:
    """Decode character references, first replacing overlong ones, which are invalid and can exceed `int`'s digit limit."""
    return (
        html.unescape(re.sub(r"&#[0-9]{99,};?", "\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
