"""Block features for the content extraction model, based on DOM ancestors, text and position in the page."""

from __future__ import annotations

import re

from staycast.llm.dom import HEADING_TAGS, Block, Element, Page
from staycast.llm.page_parts import (
    ancestors,
    find_headline,
    subtree_mask,
    get_element_contexts,
    subtree_totals,
)

_SENTENCE_ENDS = tuple(".!?…。！？\"”»')")
_NUMBER = re.compile(r"\d")
# Tags that only structure the blocks within their enclosing container.
_TEXT_STRUCTURE_TAGS = (
    frozenset("blockquote dd dl dt figure li ol p pre tbody thead tr ul".split())
    | HEADING_TAGS
)
# Placeholder box for text that sits directly inside its container.
_BARE_TEXT = Element("text", 0, 0, "", False, False, None)
# Ancestor distances are capped at this many levels.
_MAX_DISTANCE = 3


def block_features(page: Page) -> list[list[str]]:
    """Return the feature names for each block. All features are language-independent."""
    elements, blocks = page.elements, page.blocks
    headline = find_headline(page)
    contexts = get_element_contexts(page, headline)
    is_plain = [contexts[block.element].is_plain for block in blocks]
    containers = _find_containers(page)
    main_mask = subtree_mask(page, _find_main_container(page, containers, is_plain))
    after_headline = range(0 if headline is None else headline + 1, len(blocks))
    lead = next(
        (
            index
            for index in after_headline
            if is_plain[index] and _is_prose(blocks[index])
        ),
        None,
    )
    article_mask = subtree_mask(
        page,
        None if None in (headline, lead) else _common_ancestor(page, headline, lead),
    )
    boxes = [elements[block.element].box for block in blocks]
    boxes = [
        _BARE_TEXT if box == container else elements[box]
        for box, container in zip(boxes, containers)
    ]
    lead_tag = lead is not None and boxes[lead].tag

    features = []
    for index, block in enumerate(blocks):
        box, (enclosing_parts, hints, distance, _) = (
            boxes[index],
            contexts[block.element],
        )
        named = contexts[box.box].named
        headline_order = (
            None if headline is None else (index > headline) - (index < headline)
        )
        context_type = (
            ("content" if enclosing_parts else "unmarked")
            if is_plain[index]
            else "furniture"
        )
        region = f"{main_mask[block.element]:d}{article_mask[block.element]:d}"
        in_lead_container = lead is not None and containers[index] == containers[lead]
        link_feature = f"links={round(3 * block.link_share)}"
        features.append(
            [
                f"tag={box.tag}",
                f"container={elements[containers[index]].tag}",
                *[f"within={part}" for part in sorted(enclosing_parts)],
                *[
                    f"sign={hint},distance={min(distance, _MAX_DISTANCE)}"
                    for hint in hints
                ],
                f"setting={context_type}",
                f"{context_type},headline={headline_order}",
                f"{context_type},region={region}",
                f"{context_type},beside_lead={in_lead_container},like_lead={box.tag == lead_tag}",
                f"region={region},tag={box.tag},named={named}",
                f"tag={box.tag},named={named},like_lead={box.tag == lead_tag}",
                f"region={region},{link_feature}",
                link_feature,
                *_text_features(block.text),
            ]
        )
    return features


def _text_features(text: str) -> list[str]:
    length_bucket = min(len(text).bit_length(), 9)
    features = [f"length={length_bucket}", f"sentence={text.endswith(_SENTENCE_ENDS)}"]
    if length_bucket < 8:
        features += [
            f"short,copyright={'©' in text}",
            f"short,number={bool(_NUMBER.search(text))}",
        ]
    return features


def _is_prose(block: Block) -> bool:
    return block.link_share < 0.5 and (
        len(block.text) >= 80 or block.text.endswith(_SENTENCE_ENDS)
    )


def _find_containers(page: Page) -> list[int]:
    """Return each block's nearest container, skipping text structure tags and single-block wrappers."""
    n_blocks = subtree_totals(page, [1] * len(page.blocks))
    nearest = [0]
    for index, element in enumerate(page.elements[1:], start=1):
        is_container = (
            element.box == index
            and element.tag not in _TEXT_STRUCTURE_TAGS
            and n_blocks[index] > 1
        )
        nearest.append(index if is_container else nearest[element.parent])
    return [nearest[block.element] for block in page.blocks]


def _find_main_container(
    page: Page, containers: list[int], is_plain: list[bool]
) -> int:
    """Return the element with the most non-link text. Text in its child containers gets half weight."""
    scores = [0.0] * len(page.elements)
    for block, container, is_counted in zip(page.blocks, containers, is_plain):
        score = is_counted * len(block.text) * (1 - block.link_share)
        scores[container] += score
        scores[page.elements[container].parent] += score / 2
    return scores.index(max(scores))


def _common_ancestor(page: Page, *block_indices: int) -> int:
    return max(
        set.intersection(
            *(
                set(ancestors(page, page.blocks[index].element))
                for index in block_indices
            )
        )
    )
