"""Classify HTML elements into page regions, such as content, menus, adverts or comments, based on their markup."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

from staycast.llm.dom import HEADING_TAGS, Block, Element, Page

CONTENT, COMMENTS = "content", "comments"
# Page regions implied by semantic HTML tags.
REGION_BY_TAG = {
    "article": CONTENT,
    "main": CONTENT,
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "dialog": "notice",
    "form": "form",
    "button": "form",
    "label": "form",
}
# Keywords that commonly identify each region in class names, ids and roles.
KEYWORDS_BY_REGION = {
    CONTENT: "article content entry main post prose story",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toc topnav",
    "header": "header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsense advert advertisement advertising adverts banner promo promotion sponsor sponsored",
    "form": "login newsletter search signup subscribe",
    "social": "byline meta share sharing social tags",
    COMMENTS: "comment comments discussion disqus feedback replies reply respond responses",
}
# Region keywords that title a boilerplate block far more often than a content section.
_BOILERPLATE_TITLES = frozenset(
    "ad ads advert advertisement comment comments disqus footer newsletter promo replies reply respond sidebar "
    "signup sponsored subscribe toc".split()
)
_REGION_BY_KEYWORD = {
    word: region
    for region, words in KEYWORDS_BY_REGION.items()
    for word in words.split()
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes, such as "has-sidebar", describe an element's topic or layout rather than its role.
_QUALIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|topic|with|without)[-_]\S+")


class ElementContext(NamedTuple):
    """The page regions (``parts``) that contain an element.

    ``signs`` lists the hint sources (tag, class, id or anchor) on the nearest element with a non-content hint, which
    is ``distance`` levels up. ``named`` is true if the element has a class or a non-anchor id.
    """

    parts: frozenset[str] = frozenset()
    signs: tuple[str, ...] = ()
    distance: int = 0
    named: bool = False

    @property
    def is_plain(self) -> bool:
        """Whether the element is outside all boilerplate regions."""
        return self.parts <= {CONTENT}


def get_element_contexts(page: Page, headline: int | None) -> list[ElementContext]:
    """Return the context of each element, derived from its own and its ancestors' region hints.

    Three rules override the hints. An element containing the headline is not boilerplate if it is an article or holds
    most of the text. A section's anchor id names a topic rather than a region. An article that neither is nor
    contains the main article is treated as a comment or teaser.
    """
    text_lengths = subtree_totals(page, (len(block.text) for block in page.blocks))
    headline_path = (
        set()
        if headline is None
        else set(ancestors(page, page.blocks[headline].element))
    )
    main_article = _find_main_article(page, headline, headline_path)
    article_path = set(ancestors(page, main_article or 0))
    anchors = _find_anchors(page, text_lengths, main_article)
    contexts = [ElementContext()]
    for index, element in enumerate(page.elements[1:], start=1):
        parent_context, hints = contexts[element.parent], _get_region_hints(
            element, index in anchors
        )
        if index in headline_path and (
            element.tag == "article" or 2 * text_lengths[index] > text_lengths[0]
        ):
            hints = {source: regions & {CONTENT} for source, regions in hints.items()}
        elif element.tag == "article" and index not in article_path:
            hints["tag"] = frozenset([COMMENTS])
        regions = parent_context.parts.union(
            *(regions for source, regions in hints.items() if source != "anchor")
        )
        sources = tuple(
            source for source, regions in hints.items() if regions - {CONTENT}
        )
        nearest_hint = (
            (sources, 0)
            if sources
            else (parent_context.signs, parent_context.distance + 1)
        )
        contexts.append(
            ElementContext(
                regions, *nearest_hint, named="class" in hints or "id" in hints
            )
        )
    return contexts


def find_headline(page: Page) -> int | None:
    """Return the index of the block best matching the title, else the last ``<h1>``. Links and plain text rank last."""
    candidates = []
    for index, block in enumerate(page.blocks):
        tag = _box_tag(page, block)
        overlap = len(block.text) if block.text in page.title else 0
        if (
            tag == "h1"
            or (overlap and tag in HEADING_TAGS)
            or 2 * overlap > len(page.title)
        ):
            candidates.append(
                (
                    block.link_share < 0.5,
                    tag in HEADING_TAGS,
                    overlap,
                    -index if overlap else index,
                    index,
                )
            )
    return max(candidates)[-1] if candidates else None


def subtree_totals(page: Page, block_values: Iterable[float]) -> list[float]:
    """Sum the per-block values over each element's subtree."""
    totals = [0] * len(page.elements)
    for block, value in zip(page.blocks, block_values):
        totals[block.element] += value
    for index in range(len(totals) - 1, 0, -1):
        totals[page.elements[index].parent] += totals[index]
    return totals


def ancestors(page: Page, element_index: int) -> list[int]:
    """Return the indices of an element and its ancestors, innermost first."""
    path = [element_index]
    while path[-1]:
        path.append(page.elements[path[-1]].parent)
    return path


def subtree_mask(page: Page, ancestor: int | None) -> list[bool]:
    """Return a per-element mask selecting ``ancestor`` and its descendants."""
    mask = [ancestor == 0]
    for index, element in enumerate(page.elements[1:], start=1):
        mask.append(index == ancestor or mask[element.parent])
    return mask


def _get_region_hints(element: Element, is_anchor: bool) -> dict[str, frozenset[str]]:
    """Map each of an element's own hint sources (tag, class, id or anchor) to the regions it suggests."""
    names = {"class": element.names, "anchor" if is_anchor else "id": element.id}
    hints = {
        source: _regions_from_names(name)
        for source, name in names.items()
        if name and element.tag not in ("html", "body")
    }
    if element.tag in REGION_BY_TAG:
        hints["tag"] = frozenset([REGION_BY_TAG[element.tag]])
    return hints


@lru_cache(maxsize=1 << 14)
def _regions_from_names(names: str) -> frozenset[str]:
    return frozenset(
        _REGION_BY_KEYWORD[word]
        for word in _words(_QUALIFIER.sub("", names)) & _REGION_BY_KEYWORD.keys()
    )


def _words(text: str) -> set[str]:
    return set(map(str.lower, _NAME_WORD.findall(text)))


def _box_tag(page: Page, block: Block) -> str:
    return page.elements[page.elements[block.element].box].tag


def _find_main_article(
    page: Page, headline: int | None, headline_path: set[int]
) -> int | None:
    """Return the index of the ``<article>`` containing the headline, else the first after it that is not in a listing.

    ``headline_path`` holds the elements containing the headline. Without a headline, the longest article is used.
    """
    articles = [
        index for index, element in enumerate(page.elements) if element.tag == "article"
    ]
    if enclosing_articles := headline_path.intersection(articles):
        return max(enclosing_articles)
    if headline is None or len(articles) < 2:
        return max(
            articles,
            key=subtree_totals(
                page, (len(block.text) for block in page.blocks)
            ).__getitem__,
            default=None,
        )
    n_child_articles = [0] * len(page.elements)
    for index in articles:
        n_child_articles[page.elements[index].parent] += 1
    for index in articles:
        parent = page.elements[index].parent
        is_standalone = (
            n_child_articles[parent] == 1 and page.elements[parent].tag != "li"
        )
        if index > page.blocks[headline].element and (
            parent in headline_path or is_standalone
        ):
            return index
    return None


def _find_anchors(
    page: Page, text_lengths: list[float], main_article: int | None
) -> set[int]:
    """Return the indices of body-text headings and sections whose id is a link anchor.

    An anchor id repeats words from the heading, or belongs to a heading or ``<section>`` in the main article.
    """
    link_lengths = subtree_totals(
        page, (len(block.text) * block.link_share for block in page.blocks)
    )
    in_article = subtree_mask(page, main_article)
    first_blocks = {}
    anchors = set()
    for block in page.blocks:
        index = block.element
        while index not in first_blocks:
            first_blocks[index], index = block, page.elements[index].parent
    for index, first_block in first_blocks.items():
        element = page.elements[index]
        if (
            not element.id
            or 2 * link_lengths[index] > text_lengths[index]
            or (words := _words(element.id)) & _BOILERPLATE_TITLES
        ):
            continue
        is_section = element.tag == "section" or element.tag in HEADING_TAGS
        id_in_heading = _box_tag(page, first_block) in HEADING_TAGS and words <= _words(
            first_block.text
        )
        if (
            (is_section or id_in_heading)
            if in_article[index]
            else (is_section and id_in_heading and main_article is None)
        ):
            anchors.add(index)
    return anchors
