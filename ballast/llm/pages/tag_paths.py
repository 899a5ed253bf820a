"""Select a page's main content using tag path ratios (based on Wu, Li, Hu and Wu, 2013).

Blocks with the same tag path from the root serve the same role in a page. Article paths have high text and
punctuation density, both per container and per block. The two features are computed per path, smoothed across
neighbouring paths so that headings and lists inherit the scores of nearby paragraphs, then combined and thresholded.
"""

import math
from dataclasses import dataclass, field
from typing import NamedTuple

from ballast.llm.pages.blocks import BLOCK_TAGS, CONTAINER_TAGS, PROSE_TAGS, Page
from ballast.llm.pages.landmarks import Landmarks, PageRegion, find_landmarks

# Minimum score for a path to count as content, as a fraction of the page's best score.
THRESHOLD = 0.5
MAX_LINK_SHARE = 0.6
# Decay factor applied per nesting level when smoothing propagates scores into inner containers.
NESTING_DECAY = 0.6
# Articles follow their headline, so a path's weight is halved at HALVING_DISTANCE characters after it. The distance
# factor is squared for paths with repeated containers, such as comments. Paths entirely before the headline are
# weighted by BEFORE_HEADLINE.
HALVING_DISTANCE = 300
BEFORE_HEADLINE = 0.2
PUNCTUATION = ".,;:!?。，、！？"


class TextNode(NamedTuple):
    """A block's `text`, its tag `path`, and whether it is part of the headline."""

    text: str
    path: "TagPath"
    is_headline: bool


@dataclass(eq=False, slots=True)
class TagPath:
    """Aggregate statistics for the blocks on one tag path, with their text and punctuation scores in `measures`.

    `region` is the nearest ancestor path that ends in a container, or None for the root. `distance` is the text
    length between the headline and the path's first block after it, or None if there is no such block.
    """

    tag: str
    region: "TagPath | None"
    in_article: bool
    nodes: int = 0
    length: int = 0
    link_length: int = 0
    punctuation: int = 0
    containers: set[int] = field(default_factory=set)
    distance: int | None = None
    measures: tuple[float, float] = (0.0, 0.0)
    children: dict[tuple[str, bool], "TagPath"] = field(default_factory=dict)


def main_blocks(markup: str, threshold: float = THRESHOLD) -> list[str]:
    """Return the article's text blocks in reading order, with whitespace collapsed."""
    page = Page(markup)
    landmarks = find_landmarks(page)
    element_paths = _build_tag_paths(page, landmarks)
    nodes = _aggregate_path_stats(page, landmarks, element_paths)
    paths = list(dict.fromkeys(element_paths))
    _compute_path_scores(paths)
    scores = {
        path: math.sqrt(text_score * punct_score)
        for path, (text_score, punct_score) in _smooth_path_scores(paths).items()
    }
    min_score = threshold * max(scores.values(), default=0.0)
    return [
        node.text
        for node in nodes
        if node.is_headline or scores.get(node.path, -1.0) >= min_score
    ]


def _build_tag_paths(page: Page, landmarks: Landmarks) -> list[TagPath]:
    """Return each element's tag path.

    Inline tags add no segment. An `article` or `td` containing the headline gets a separate path from its siblings.
    """
    headline_ancestors, index = [], landmarks.headline
    while index:
        headline_ancestors.append(index)
        index = page.elements[index].parent
    headline_containers = {
        index
        for index in headline_ancestors
        if page.elements[index].tag in ("article", "td")
    }
    article_index = next(
        (
            index
            for index in headline_ancestors
            if page.elements[index].tag == "article"
        ),
        None,
    )

    paths = [TagPath("html", None, False)]
    for index, element in enumerate(page.elements[1:], 1):
        path = parent = paths[element.parent]
        if element.tag in BLOCK_TAGS:
            child_key = (landmarks.steps[index], index in headline_containers)
            if child_key not in parent.children:
                in_article = (
                    index == article_index
                    if element.tag == "article"
                    else parent.in_article
                )
                parent.children[child_key] = TagPath(
                    element.tag, _get_container_path(parent), in_article
                )
            path = parent.children[child_key]
        paths.append(path)
    return paths


def _get_container_path(path: TagPath) -> TagPath:
    """Return the path of the nearest container, which may be `path` itself."""
    return path if path.tag in CONTAINER_TAGS else path.region


def _aggregate_path_stats(
    page: Page, landmarks: Landmarks, element_paths: list[TagPath]
) -> list[TextNode]:
    """Strip boilerplate from each block, update its path's statistics in place, and return the text nodes."""
    nodes, headline_distance = [], None
    for block in page.blocks:
        is_headline = block.element == landmarks.headline
        max_region = PageRegion.HEADER if is_headline else PageRegion.BODY
        runs = [
            (index, text)
            for index, text in block.runs
            if landmarks.parts[index] <= max_region
        ]
        text = " ".join("".join(text for _, text in runs).split())
        if not text:
            continue
        path = element_paths[block.element]
        nodes.append(TextNode(text, path, is_headline))
        if is_headline:
            headline_distance = 0
            continue

        link_length = sum(
            len(" ".join(text.split()))
            for index, text in runs
            if page.elements[index].in_link
        )
        path.nodes += 1
        path.length += len(text)
        path.link_length += link_length
        path.punctuation += sum(map(text.count, PUNCTUATION))
        path.containers.add(page.elements[block.element].container)
        if headline_distance is not None:
            path.distance = (
                headline_distance if path.distance is None else path.distance
            )
            headline_distance += len(text) - link_length
    return nodes


def _compute_path_scores(paths: list[TagPath]) -> None:
    """Set each score to the geometric mean of its per-container and per-block ratios, skipping link-heavy paths."""
    candidates = [
        path
        for path in paths
        if path.nodes and path.link_length <= MAX_LINK_SHARE * path.length
    ]
    for path in [path for path in candidates if path.in_article] or candidates:
        weight = BEFORE_HEADLINE
        if path.distance is not None:
            weight = (HALVING_DISTANCE / (HALVING_DISTANCE + path.distance)) ** min(
                len(path.containers), 2
            )
        scale = weight / math.sqrt(path.nodes * len(path.containers))
        path.measures = (
            scale * (path.length - path.link_length),
            scale * (path.punctuation + 1),
        )


def _smooth_path_scores(paths: list[TagPath]) -> dict[TagPath, tuple[float, ...]]:
    """Raise each scored path's scores to the maximum within its container.

    Prose paths also inherit scores from enclosing containers, except page-level ones, and from their entire article.
    """

    def elementwise_max(*scores: tuple[float, ...]) -> tuple[float, ...]:
        return tuple(map(max, (0.0, 0.0), (0.0, 0.0), *scores))

    scored_paths = [path for path in paths if any(path.measures)]
    container_scores = dict.fromkeys(map(_get_container_path, paths), (0.0, 0.0))
    for path in scored_paths:
        container_scores[_get_container_path(path)] = elementwise_max(
            container_scores[_get_container_path(path)], path.measures
        )
    article_scores = elementwise_max(
        *(path.measures for path in scored_paths if path.in_article)
    )

    prose_scores = {}
    for container, own_scores in container_scores.items():
        parent, is_cell = container.region, container.tag in PROSE_TAGS
        prose_scores[container] = (
            elementwise_max(own_scores, article_scores)
            if container.in_article
            else own_scores
        )
        if parent is not None and (is_cell or parent.tag not in ("html", "body")):
            decay = 1.0 if is_cell else NESTING_DECAY
            prose_scores[container] = elementwise_max(
                prose_scores[container],
                tuple(decay * score for score in prose_scores[parent]),
            )
    return {
        path: (prose_scores if path.tag in PROSE_TAGS else container_scores)[
            _get_container_path(path)
        ]
        for path in scored_paths
    }
