"""Detect a page's boilerplate regions and headline from its tags and attributes."""

import re
from enum import IntEnum
from typing import NamedTuple

from ballast.llm.pages.blocks import Element, Page

# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav select svg template".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies dialog disclaimer disqus foot footer gdpr login masthead
    menu menubar modal nav navbar navigation newsletter notice overlay pager pagination popup promo recommended
    related replies reply share sharing side sidebar signup skip social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
HEADER_WORDS = frozenset({"head", "header"})
ARTICLE_WORDS = frozenset({"article", "entry", "main", "post", "story"})

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Classes like 'has-sidebar' and 'tag-cookies' are modifiers and do not identify the element's role.
_MODIFIER_PREFIXES = ("has-", "is-", "no-", "with-", "tag-", "category-")
_TITLED_TAGS = frozenset("a h1 h2 h3 h4 h5 h6 span".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class PageRegion(IntEnum):
    """The region an element belongs to. `FURNITURE` is boilerplate; in a `HEADER`, only the headline can be content."""

    BODY = 0
    HEADER = 1
    FURNITURE = 2


class ElementHint(NamedTuple):
    """Hints from an element's own tag. `step` is its tag path segment, and `doubtful` means it may just be a wrapper."""

    step: str
    part: PageRegion
    doubtful: bool
    is_article: bool


class Landmarks(NamedTuple):
    """Per-element path segments (`steps`) and regions (`parts`), plus the `headline` element's index or None."""

    steps: list[str]
    parts: list[PageRegion]
    headline: int | None


def find_landmarks(page: Page) -> Landmarks:
    """Assign a region to each element and locate the headline.

    A region hint from a form tag or keyword is ignored if the element wraps an `h1` or `main` and most of the text.
    """
    hints = [_get_element_hint(element) for element in page.elements]
    text_lengths = [0] * len(hints)
    for block in page.blocks:
        for index, text in block.runs:
            text_lengths[index] += len(text)
    contains_heading = [element.tag in ("h1", "main") for element in page.elements]
    for index in range(len(hints) - 1, 0, -1):
        parent = page.elements[index].parent
        text_lengths[parent] += text_lengths[index]
        contains_heading[parent] |= contains_heading[index]

    regions = [PageRegion.BODY]
    in_article = [False]
    headline_candidates = []
    for index, (element, hint) in enumerate(
        zip(page.elements[1:], hints[1:], strict=True), 1
    ):
        is_wrapper = (
            hint.doubtful
            and contains_heading[index]
            and 2 * text_lengths[index] > text_lengths[0]
        )
        regions.append(
            max(regions[element.parent], PageRegion.BODY if is_wrapper else hint.part)
        )
        in_article.append(in_article[element.parent] or hint.is_article)
        if (
            element.tag == "h1"
            and text_lengths[index]
            and regions[index]
            <= (PageRegion.HEADER if in_article[index] else PageRegion.BODY)
        ):
            headline_candidates.append(index)
    headline = min(
        headline_candidates, key=lambda index: not in_article[index], default=None
    )
    return Landmarks([hint.step for hint in hints], regions, headline)


def _get_element_hint(element: Element) -> ElementHint:
    tag = element.tag
    if tag in ("html", "head", "body"):
        return ElementHint(tag, PageRegion.BODY, False, False)
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(element.attributes)
    }
    if (
        tag in BOILERPLATE_TAGS
        or "hidden" in attributes
        or _HIDING_STYLE.search(attributes.get("style", ""))
    ):
        return ElementHint(tag, PageRegion.FURNITURE, False, False)

    names = f"{attributes.get('class', '')} {attributes.get('role', '')}".split()
    # Skip heading ids: they are generated from the title, so they can contain any word.
    if tag not in _TITLED_TAGS:
        names += attributes.get("id", "").split()
    words = [tag]
    for name in names:
        if not name.startswith(_MODIFIER_PREFIXES):
            words += map(str.lower, _NAME_WORD.findall(name))

    if tag == "form" or not BOILERPLATE_WORDS.isdisjoint(words):
        region = PageRegion.FURNITURE
    else:
        region = (
            PageRegion.BODY if HEADER_WORDS.isdisjoint(words) else PageRegion.HEADER
        )
    return ElementHint(
        ".".join(words), region, True, not ARTICLE_WORDS.isdisjoint(words)
    )
