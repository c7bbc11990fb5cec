"""Parse a web page into leaf blocks: the runs of visible text between block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML elements, grouped by how they affect text flow.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio canvas datalist iframe noembed noframes noscript object script select style svg template textarea title "
    "video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
    **dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element(NamedTuple):
    """A DOM element with the indices of its ``parent`` and its ``box``, the nearest block-level ancestor or itself.

    ``names`` holds its classes and roles. ``label`` is its own or inherited ``data-label`` attribute.
    """

    tag: str
    parent: int
    box: int
    names: str
    unseen: bool
    linked: bool
    label: str | None
    id: str = ""


class Block(NamedTuple):
    """A leaf block's ``text``, its link density, and the index of the ``element`` that contains all of it."""

    text: str
    link_share: float
    element: int


class Page(NamedTuple):
    """A parsed page with elements and blocks in document order. Element 0 is the document root."""

    title: str
    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse HTML, even if malformed or deeply nested, decoding character references and collapsing whitespace."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return Page(" ".join(parser.title.split()), parser.elements, parser.blocks)


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.title, self.blocks = "", []
        self.elements = [Element("", 0, 0, "", False, False, None)]
        self._current = 0
        self._open = Counter()
        self._runs = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        hidden = (
            tag in HIDDEN_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        )
        if tag == "a":
            self.handle_endtag(tag)
        elif tag not in INLINE_TAGS and tag not in HIDDEN_TAGS:
            if not self.elements[self._current].unseen:
                self.end_block()
            if tag not in VOID_TAGS:
                self._close_implied(_IMPLIED_END_TAGS.get(tag, ()))
        if tag in VOID_TAGS:
            return
        parent = self.elements[self._current]
        index = len(self.elements)
        names = " ".join(
            filter(None, map(attributes.get, ("class", "role", "itemprop")))
        )
        in_link = parent.linked or (tag == "a" and "href" in attributes)
        container_index = parent.box if tag in INLINE_TAGS else index
        label = attributes.get("data-label", parent.label)
        invisible = parent.unseen or hidden
        element_id = attributes.get("id") or ""
        self.elements.append(
            Element(
                tag,
                self._current,
                container_index,
                names,
                invisible,
                in_link,
                label,
                element_id,
            )
        )
        self._current = index
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        container = self.elements[self.elements[self._current].box]
        if tag in HEADING_TAGS and container.tag in HEADING_TAGS:
            tag = container.tag
        if (
            tag not in INLINE_TAGS
            and not self.elements[self._current].unseen
            and (self._open[tag] or tag in ("p", "br"))
        ):
            self.end_block()
        # An inline end tag does not close a block-level element that is still open inside it.
        if self._open[tag] and (
            tag not in INLINE_TAGS or self.elements[self._current].tag in INLINE_TAGS
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self.elements[self._current]
        if not element.unseen:
            self._runs.append((data, self._current))
        elif element.tag == "title" and not self.title:
            self.title = data

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a bogus comment, as browsers do. Some base class versions raise on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the buffered text into a new block, unless it is all whitespace."""
        runs, self._runs = self._runs, []
        if nonblank_runs := [
            (len(data.strip()), index) for data, index in runs if data.strip()
        ]:
            first_index = nonblank_runs[0][1]
            link_chars = sum(
                length for length, index in nonblank_runs if self.elements[index].linked
            )
            element_index = (
                first_index
                if all(index == first_index for _, index in nonblank_runs)
                else self.elements[first_index].box
            )
            text = " ".join("".join(data for data, _ in runs).split())
            self.blocks.append(
                Block(
                    text,
                    link_chars / sum(length for length, _ in nonblank_runs),
                    element_index,
                )
            )

    def _close_implied(self, implied_tags: frozenset[str]) -> None:
        while (
            tag := self.elements[self.elements[self._current].box].tag
        ) == "p" or tag in implied_tags:
            self._close(tag)

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self._current = self.elements[self._current][:2]
            self._open[closed_tag] -= 1
