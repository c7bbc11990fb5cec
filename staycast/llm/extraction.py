"""Extract the main text of web pages with a conditional random field over their leaf blocks.

A labelled page is HTML in which ``data-label="main"`` marks the elements containing the article, and
``data-label="other"`` marks any boilerplate nested inside them. The attribute is never used as a feature.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from importlib import resources
from itertools import compress, product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length, xxhash64

from staycast.llm.arrays import RaggedArray
from staycast.llm.batches import Columns, decoded, map_texts
from staycast.llm.block_features import block_features
from staycast.llm.corpus import bounded_sample, null_to_empty
from staycast.llm.crf import LinearChainCRF
from staycast.llm.dom import Page, parse_page
from staycast.llm.page_parts import REGION_BY_TAG, find_headline, get_element_contexts
from staycast.sources import files

MAIN_LABEL = "main"
# Keep batches small: blocks and features are Python objects, which use far more memory than the raw HTML.
_BATCH_BYTES = 1 << 18


def load_seed_pages() -> list[str]:
    """Load the bundled hand-labelled pages, which cover common layouts and contain synthetic text."""
    seed_dir = resources.files(__package__) / "starter_pages"
    return [
        path.read_text(encoding="utf-8")
        for path in sorted(seed_dir.iterdir(), key=lambda path: path.name)
    ]


def train_extractor(
    pages: DataFrame,
    labelled: Iterable[str] | None = None,
    max_pages: int = 24,
    max_page_bytes: int = 100_000,
) -> LinearChainCRF:
    """Train a CRF on ``labelled`` pages (the seed pages by default) and a sample of the ``html`` in ``pages``.

    The hash-based sample contains at most ``max_pages`` pages of up to ``max_page_bytes`` each. An unlabelled page
    is used only if labels can be inferred from its markup: it must have exactly one ``<article>``, whose blocks
    count as main content unless the markup indicates otherwise.
    """
    eligible_df = pages.where(
        octet_length(null_to_empty("html")).between(1, max_page_bytes)
    ).select("page_id", "html")
    sample_df = bounded_sample(
        eligible_df, max_pages, xxhash64("page_id", "html"), pages.count()
    )
    sample_htmls = [row.html for row in sample_df.collect()]
    labelled_htmls = load_seed_pages() if labelled is None else labelled
    training_pages = [
        _infer_missing_labels(parse_page(html))
        for html in dict.fromkeys([*labelled_htmls, *sample_htmls])
    ]
    variants = [
        variant
        for page in training_pages
        if any(_block_labels(page))
        for variant in _augment_page(page)
    ]
    if not variants:
        raise ValueError("No page has a label or an <article> to learn from.")
    return LinearChainCRF.fit(
        [block_features(page) for page in variants],
        [_block_labels(page) for page in variants],
    )


def predict_main_texts(model: LinearChainCRF, htmls: Iterable[str]) -> list[str]:
    """Return each page's main content under the most likely label sequence, one block per line."""
    pages = [parse_page(html) for html in htmls]
    labels = model.decode([block_features(page) for page in pages])
    return [
        "\n".join(block.text for block in compress(page.blocks, is_main))
        for page, is_main in zip(pages, labels)
    ]


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``, without a shuffle.

    The text is empty if the HTML is null, empty or has no main block. Malformed markup is parsed on a best-effort
    basis. Null IDs, null URLs and duplicate rows are preserved, other columns are ignored, and empty input produces
    empty output. Even a very long page is parsed in full by a single task.
    """

    def extract_batch(htmls: RaggedArray) -> Columns:
        return {"main_text": predict_main_texts(model, map(decoded, htmls))}

    html_df = pages.select("page_id", "url", null_to_empty("html").alias("text"))
    return map_texts(
        html_df, extract_batch, "main_text string", _BATCH_BYTES
    ).withColumnRenamed("main_text", "text")


def save_extractor(spark: SparkSession, model: LinearChainCRF, path: str) -> None:
    """Write a model to a new JSON file."""
    weights = dict(zip(model.features, model.weights.tolist()))
    files.write_json(
        spark, path, {"weights": weights, "transitions": model.transitions.tolist()}
    )


def load_extractor(spark: SparkSession, path: str) -> LinearChainCRF:
    """Load a model written by ``save_extractor``."""
    payload = files.read_json(spark, path)
    features = {name: index for index, name in enumerate(payload["weights"])}
    return LinearChainCRF(
        features,
        np.array(list(payload["weights"].values())),
        np.array(payload["transitions"]),
    )


def _block_labels(page: Page) -> list[bool]:
    return [page.elements[block.element].label == MAIN_LABEL for block in page.blocks]


def _infer_missing_labels(page: Page) -> Page:
    """Infer labels for an unlabelled page with exactly one ``<article>``. Return other pages unchanged."""
    if (
        any(_block_labels(page))
        or [element.tag for element in page.elements].count("article") != 1
    ):
        return page
    elements = []
    in_article = [False] * len(page.elements)
    for index, (element, context) in enumerate(
        zip(page.elements, get_element_contexts(page, find_headline(page)))
    ):
        in_article[index] = element.tag == "article" or in_article[element.parent]
        is_content = context.is_plain or page.elements[element.box].tag == "h1"
        elements.append(
            element._replace(
                label=MAIN_LABEL if in_article[index] and is_content else None
            )
        )
    return page._replace(elements=elements)


def _augment_page(page: Page) -> Iterator[Page]:
    """Yield the original, restyled and truncated page, each with and without its semantic tags and attributes.

    This trains the model to use each kind of feature when the others are missing.
    """
    main_counts = np.cumsum(_block_labels(page))
    truncated_blocks = [
        block
        for block, is_main, count in zip(page.blocks, _block_labels(page), main_counts)
        if not is_main or count <= 2
    ]
    variants = page, _restyle_page(page), page._replace(blocks=truncated_blocks)
    for variant, mask_tags, mask_names in product(
        variants, (False, True), (False, True)
    ):
        elements = [
            element._replace(
                tag=(
                    "div" if mask_tags and element.tag in REGION_BY_TAG else element.tag
                ),
                names="x" if mask_names and element.names else element.names,
                id="x" if mask_names and element.id else element.id,
            )
            for element in variant.elements
        ]
        yield variant._replace(elements=elements)


def _restyle_page(page: Page) -> Page:
    """Return a copy of the page with its main-content paragraphs randomly truncated and retagged."""
    rng = random.Random(page.title)
    elements = list(page.elements)
    blocks = list(page.blocks)
    for index, block in compress(enumerate(page.blocks), _block_labels(page)):
        element = elements[block.element]
        if element.tag == "p":
            tag = rng.choice(["p", "div", "li", "h2", "blockquote", None])
            length = rng.choice([8, 30, None, None])
            elements[block.element] = element._replace(tag=tag or "p")
            blocks[index] = block._replace(
                text=block.text[:length],
                element=block.element if tag else element.parent,
            )
    return Page(page.title, elements, blocks)
