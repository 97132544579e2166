"""Main text extraction from web pages by scoring the element tree.

Paragraphs are scored by length and comma count, and their scores propagate to ancestors with a weight that
decays at each level. Each element's score is discounted by its link density. The highest-scoring container
is kept, along with any siblings that appear to continue the article.
"""

from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairday.llm.frames import text_or_empty
from fairday.llm.furniture import extract_hints, flag_boilerplate_elements, is_article
from fairday.llm.html_tree import HEADING_TAGS, PARAGRAPH_TAGS, Element, Page

# Class and id keywords that indicate article content, and tags that are dropped when their link density is high.
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
LINK_LISTS = frozenset("div dl ol section table ul".split())
COMMAS = ",，、،"

# Fraction of a paragraph's points propagated to its container and each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CHARS_PER_POINT = 100
SHORT_PARAGRAPH = 25
LONG_PARAGRAPH = 80
ARTICLE_POINTS = 10
ARTICLE_FACTOR = 2
CONTENT_FACTOR = 1.5
SIBLING_SCORE_RATIO = 0.2
SIBLING_POINTS = 10
MAX_LINK_DENSITY = 0.5


class _Block(NamedTuple):
    owner: Element
    text: str
    link_chars: int


@dataclass
class _ElementStats:
    """Text statistics for an element. ``best_inside`` is the highest score in its subtree, before markup bonuses."""

    chars: int = 0
    link_chars: int = 0
    prose_chars: int = 0
    points: float = 0.0
    score: float = 0.0
    best_inside: float = 0.0
    block_tags: frozenset[str] = frozenset()

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)


def _blocks(page: Page, is_boilerplate: list[bool]) -> list[_Block]:
    blocks = []
    content_fragments = (
        fragment
        for fragment in page.fragments
        if not is_boilerplate[fragment.element.number]
    )
    for _, group in groupby(content_fragments, attrgetter("run")):
        fragments = list(group)
        if text := " ".join("".join(fragment.text for fragment in fragments).split()):
            link_chars = sum(
                len(fragment.text.strip())
                for fragment in fragments
                if fragment.element.in_link
            )
            blocks.append(
                _Block(fragments[0].element.block, text, min(link_chars, len(text)))
            )
    return blocks


def _score(
    elements: list[Element], hints: list[set[str]], blocks: list[_Block]
) -> list[_ElementStats]:
    stats = [_ElementStats() for _ in elements]
    for owner, text, link_chars in blocks:
        stats[owner.number].chars += len(text)
        stats[owner.number].link_chars += link_chars
        stats[owner.number].prose_chars += 0 if owner.tag in HEADING_TAGS else len(text)
        stats[owner.number].block_tags = frozenset([owner.tag])
        points = (
            min(1, len(text) / SHORT_PARAGRAPH)
            + sum(map(text.count, COMMAS))
            + len(text) / CHARS_PER_POINT
        )
        ancestor = owner.parent if owner.tag in PARAGRAPH_TAGS else owner
        for weight in ANCESTOR_WEIGHTS:
            if ancestor is None:
                break
            stats[ancestor.number].points += (
                weight * points * (1 - link_chars / len(text))
            )
            ancestor = ancestor.parent

    for element in reversed(elements):
        element_stats = stats[element.number]
        element_stats.score = element_stats.points * (1 - element_stats.link_density)
        element_stats.best_inside = max(element_stats.best_inside, element_stats.score)
        if element_stats.points and is_article(element):
            element_stats.score = (
                ARTICLE_FACTOR * element_stats.score
                + ARTICLE_POINTS * (1 - element_stats.link_density)
            )
        elif element.tag == "main" or not hints[element.number].isdisjoint(
            CONTENT_WORDS
        ):
            element_stats.score *= CONTENT_FACTOR
        if element.parent:
            parent_stats = stats[element.parent.number]
            parent_stats.chars += element_stats.chars
            parent_stats.link_chars += element_stats.link_chars
            parent_stats.prose_chars += element_stats.prose_chars
            parent_stats.block_tags |= element_stats.block_tags
            parent_stats.best_inside = max(
                parent_stats.best_inside, element_stats.best_inside
            )
    return stats


def _has_wrapper_parent(element: Element, stats: list[_ElementStats]) -> bool:
    """Return whether the element's parent adds no text, or is a section that adds only a heading."""
    element_stats = stats[element.number]
    parent_stats = stats[element.parent.number]
    return parent_stats.chars == element_stats.chars or (
        element.parent.tag == "section"
        and parent_stats.prose_chars == element_stats.prose_chars
    )


def _find_article_container(
    elements: list[Element], stats: list[_ElementStats]
) -> Element:
    """Return the highest-scoring element, expanded to its enclosing article or else to its outermost wrapper."""
    best = ancestor = max(elements, key=lambda element: stats[element.number].score)
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor:
        return ancestor
    while best.parent and (
        _has_wrapper_parent(best, stats) or best.tag in ("blockquote", "li", "ol", "ul")
    ):
        best = best.parent
    return best


def _is_article_continuation(
    sibling: Element, container: Element, stats: list[_ElementStats]
) -> bool:
    """Return whether a sibling of the container belongs to the article. Siblings before the headline never do."""
    sibling_stats = stats[sibling.number]
    container_stats = stats[container.number]
    precedes_container = sibling.number < container.number
    if sibling_stats.link_density > MAX_LINK_DENSITY / 2 or (
        precedes_container and "h1" in container_stats.block_tags
    ):
        return False
    if sibling_stats.block_tags <= HEADING_TAGS:
        return precedes_container

    def get_signature(element: Element) -> tuple:
        return (
            element.tag,
            element.attributes.get("class"),
            "p" in stats[element.number].block_tags,
        )

    is_similar = get_signature(sibling) == get_signature(container)
    is_long = sibling_stats.chars >= LONG_PARAGRAPH
    is_substantial = is_long and sibling_stats.best_inside >= max(
        SIBLING_SCORE_RATIO * container_stats.best_inside,
        0 if is_similar else SIBLING_POINTS,
    )
    if container.tag in ("article", "main"):
        return is_similar and is_substantial
    return (
        is_substantial
        or (is_similar and "class" in sibling.attributes)
        or (sibling.tag == "p" and is_long)
    )


def extract_article_text(html: str) -> str:
    """Return the article's text in document order, with whitespace collapsed to single spaces."""
    page = Page(html)
    hints = [extract_hints(element) for element in page.elements]
    blocks = _blocks(page, flag_boilerplate_elements(page, hints))
    stats = _score(page.elements, hints, blocks)
    if not stats[0].best_inside:
        return ""
    container = _find_article_container(page.elements, stats)
    article_elements = set()
    for element, element_stats in zip(page.elements, stats):
        if element.parent is container.parent:
            in_article = element is container or _is_article_continuation(
                element, container, stats
            )
        else:
            in_article = element.parent in article_elements and not (
                element.tag in LINK_LISTS
                and element_stats.link_density > MAX_LINK_DENSITY
            )
        if in_article:
            article_elements.add(element)
    return " ".join(block.text for block in blocks if block.owner in article_elements)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``text``: each page's article without menus, headers, footers, sidebars, adverts, forms and comments.

    Each page is parsed independently and in full, even if it is long, deeply nested or malformed, so
    duplicate rows get the same text and no shuffle is needed. Score ties go to the first container. A page
    that is null, empty or has no article yields an empty string, and empty input produces empty output.
    Other columns pass through, except that an existing ``text`` column is overwritten.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(html.as_py()) for html in html_batch], pa.string()
        )

    return pages.withColumn("text", extract(text_or_empty(html_column)))
