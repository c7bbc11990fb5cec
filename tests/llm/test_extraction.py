"""Test main-text extraction on synthetic pages with layouts that the model was not trained on."""

import random
import re
from html import unescape
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staycast.llm import jobs
from staycast.llm.block_features import block_features
from staycast.llm.corpus import read_corpus
from staycast.llm.crf import LinearChainCRF
from staycast.llm.dom import parse_page
from staycast.llm.extraction import (
    extract_main_text,
    load_extractor,
    predict_main_texts,
    save_extractor,
    train_extractor,
)
from staycast.sources.tables import create_small_df
from tests.llm.corpora import sort_rows, generate_text, collect_sorted_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string"
MARKUP_FRAGMENTS = "<p> </p> <div> </div> <b> </b> <a href=x> </a> <h1> </h2> <li> <br> <svg> <script> <!-- <![x &# x".split()
OTHER_BLOCK_TEMPLATES = [
    "<h2>{}</h2>",
    "<ul><li>{}</li></ul>",
    "<blockquote>{}</blockquote>",
]
SECTION_TAGS = {
    "menu": "nav",
    "masthead": "header",
    "story": "article",
    "sidebar": "aside",
    "footer": "footer",
}

TITLE = "Sorting a shelf of books"
OPENING_PARAGRAPH = "Most people sort a shelf by picking up one book at a time and sliding it in where it belongs."
CLOSING_PARAGRAPH = "That is quick for a dozen books, but a whole library calls for halving the work again and again."
READER_COMMENT = "I tried this with my own books last weekend, and it took far longer than the writer seems to believe it should."
START = f"<h1>{TITLE}</h1><p>{OPENING_PARAGRAPH}</p>"
END = f"<p>{CLOSING_PARAGRAPH}</p>"
NAMED_REMARKS = f'<div class="comment"><p>{READER_COMMENT}</p></div>' * 6
BARE_REMARKS = f"<article><p>{READER_COMMENT}</article>" * 6
# Markup with misleading tags, IDs or classes, paired with the heading (if any) between the article's two paragraphs.
MISLEADING_PAGES = [
    (
        f'<article>{START}<section id="discussion"><h2>Discussion</h2>{END}</section></article>',
        "Discussion",
    ),
    (
        f'<article>{START}<section id="related-work"><h2>Related work</h2>{END}</section></article>',
        "Related work",
    ),
    (
        f'<article>{START}<section id="discussion"><h2>What it means</h2>{END}</section></article>',
        "What it means",
    ),
    (
        f'<article>{START}<h2 id="binary-search">Binary search</h2>{END}</article>',
        "Binary search",
    ),
    (
        f'<div>{START}<h2 id="binary-search">Binary search</h2>{END}</div>',
        "Binary search",
    ),
    (
        f'<article class="post category-social">{START}{END}</article>{NAMED_REMARKS}',
        None,
    ),
    (f'<article class="social">{START}{END}</article>{NAMED_REMARKS}', None),
    (f'<div class="post tag-cookies">{START}{END}</div>{NAMED_REMARKS}', None),
    (f"<article>{START}{END}</article><section>{BARE_REMARKS}</section>", None),
    (f"<article>{START}{END}<section>{BARE_REMARKS}</section></article>", None),
    (f"<div>{START}{END}</div><section>{BARE_REMARKS}</section>", None),
    (
        f'<article>{START}{END}<section id="comments"><h2>Comments</h2><p>{READER_COMMENT}</p></section></article>',
        None,
    ),
    (
        f'<article>{START}{END}</article><section id="discussion"><h2>Discussion</h2><p>{READER_COMMENT}</p></section>',
        None,
    ),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(create_small_df(spark, [], PAGE_SCHEMA))


@pytest.fixture(scope="module")
def corpus_model(spark, sample_dir):
    return train_extractor(read_corpus(spark, sample_dir, "pages"))


def random_page(seed, style):
    """Return a random page's HTML and main text.

    `style` sets how sections are marked: semantic tags ('tags'), class names ('names') or not at all ('nothing').
    """
    rng = random.Random(seed)

    def random_text(min_words, max_words):
        return " ".join(
            generate_text(rng.random(), rng.randint(min_words, max_words)).split()
        ).rstrip(".,")

    def render_section(name, inner_html):
        if style == "tags" and name in SECTION_TAGS:
            return f"<{SECTION_TAGS[name]}>{inner_html}</{SECTION_TAGS[name]}>"
        return f'<div class="{"k7" if style == "nothing" else name}">{inner_html}</div>'

    def render_links():
        return (
            "<ul>"
            + "".join(
                f'<li><a href="/">{random_text(1, 5)}</a></li>'
                for _ in range(rng.randint(2, 6))
            )
            + "</ul>"
        )

    def maybe_include(html):
        return html * (rng.random() < 0.6)

    title = random_text(3, 9)
    paragraphs = [
        random_text(2, 90) + rng.choice(["."] * 6 + [""])
        for _ in range(rng.randint(1, 9))
    ]
    default_template = rng.choice(
        ["<p>{}</p>"] * 4 + ["<div>{}</div>", "{}<br><br>", "<div><p>{}</p></div>"]
    )
    templates = [
        default_template,
        *rng.choices(
            [default_template, *OTHER_BLOCK_TEMPLATES],
            [12, 1, 1, 1],
            k=len(paragraphs) - 1,
        ),
    ]
    body = [
        template.format(paragraph) for template, paragraph in zip(templates, paragraphs)
    ]
    body.insert(
        rng.randint(1, len(body)),
        maybe_include(render_section("promo", random_text(5, 20) + ".")),
    )
    replies = "".join(
        render_section(
            "reply", f"<b>{random_text(1, 2)}</b><p>{random_text(5, 80)}.</p>"
        )
        for _ in range(rng.randint(1, 6))
    )
    story = render_section(
        "story",
        f"<h1>{title}</h1>{''.join(body)}{maybe_include(render_section('related', render_links()))}",
    )
    columns = [
        story + maybe_include(render_section("discussion", replies)),
        maybe_include(
            render_section(
                "sidebar",
                f"<h3>{random_text(1, 3)}</h3><p>{random_text(10, 40)}.</p>{render_links()}",
            )
        ),
    ]
    rng.shuffle(columns)
    header = (
        maybe_include(render_section("consent", f"<p>{random_text(15, 30)}.</p>"))
        + render_section("masthead", random_text(2, 4))
        + render_section("menu", render_links())
    )
    html = f"<title>{title}</title><body>{header}<div>{''.join(columns)}</div>{render_section('footer', f'<p>{random_text(5, 25)}.</p>')}"
    return html, "\n".join([title, *paragraphs])


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp;amp; b&nbsp;&#233;&eacute;\n\t c </p>", ["a &amp; b éé c"]),
        (
            "<p>un<b>broken</b> <a href=x>link</a>.<p>next<br>line",
            ["unbroken link.", "next", "line"],
        ),
        ("<div>before<p>inside</p>after</div>", ["before", "inside", "after"]),
        (
            '<title>t</title><style>p{}</style><p>a<script>"</p>"</script><!-- c -->b',
            ["ab"],
        ),
        (
            '<p hidden>a<p>b<span style="display: none">c</span><noscript><p>d</p></noscript>',
            ["b"],
        ),
        ("<ul><li hidden>a<li>b</ul></div></p>c", ["b", "c"]),
    ],
)
def test_parse_page_splits_visible_text_at_block_tags(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


@settings(deadline=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=40).map(" ".join))
def test_block_features_handles_malformed_html(html):
    page = parse_page(html)
    assert len(block_features(page)) == len(page.blocks)


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    chains = [[["a"], ["b", "c"], [], ["a", "unseen"]], [], [["c"]], [["b"], ["a"]]]
    crf = LinearChainCRF(
        {"a": 0, "b": 1, "c": 2}, rng.normal(size=(3, 3)), rng.normal(size=(3, 3))
    )
    for chain, decoded in zip(chains, crf.decode(chains)):
        emissions = (
            np.array(
                [[name in features for name in "abc"] for features in chain]
            ).reshape(-1, 3)
            @ crf.weights
        )
        paths = list(product(range(3), repeat=len(chain)))
        transition_scores = [
            sum(crf.transitions[step] for step in pairwise(path)) for path in paths
        ]
        weights = np.exp(
            np.add(
                transition_scores,
                [sum(emissions[index] for index in enumerate(path)) for path in paths],
            )
        )
        assert tuple(decoded) == paths[weights.argmax()]
        marginals, transition_counts = crf.expectations(
            emissions, np.array([0, len(chain)])
        )
        states = np.eye(3)[np.array(paths, int)]
        assert marginals == pytest.approx(np.average(states, axis=0, weights=weights))
        assert transition_counts * weights.sum() == pytest.approx(
            np.einsum("p,pta,ptb", weights, states[:, :-1], states[:, 1:])
        )


@pytest.mark.parametrize(
    ("style", "least_exact"), [("tags", 0.98), ("names", 0.98), ("nothing", 0.8)]
)
def test_exact_match_rate_on_held_out_layouts(model, style, least_exact):
    htmls, expected = zip(*(random_page(seed, style) for seed in range(200)))
    assert (
        np.mean(
            [
                predicted == target
                for predicted, target in zip(predict_main_texts(model, htmls), expected)
            ]
        )
        >= least_exact
    )


@pytest.mark.parametrize(
    ("body", "heading"), MISLEADING_PAGES, ids=range(len(MISLEADING_PAGES))
)
def test_keeps_article_and_drops_comments_despite_misleading_markup(
    model, corpus_model, body, heading
):
    html = f'<title>{TITLE}</title><nav><a href="/">Home</a></nav>{body}<footer>All rights reserved.</footer>'
    expected = "\n".join(
        filter(None, [TITLE, OPENING_PARAGRAPH, heading, CLOSING_PARAGRAPH])
    )
    assert (
        predict_main_texts(model, [html])
        == predict_main_texts(corpus_model, [html])
        == [expected]
    )


def test_learns_site_specific_layout_from_labelled_pages(spark):
    def make_page(seed):
        return f'<h1>{generate_text(seed, 4)}</h1><p data-label="main">kept {seed}.</p><pre>{generate_text(seed, 30)}</pre>'

    site_model = train_extractor(
        create_small_df(
            spark, [(n, None, make_page(n)) for n in range(10)], PAGE_SCHEMA
        ),
        labelled=[],
    )
    assert predict_main_texts(
        site_model, [make_page(99).replace(' data-label="main"', "")]
    ) == ["kept 99."]
    with pytest.raises(ValueError, match="to learn from"):
        train_extractor(create_small_df(spark, [], PAGE_SCHEMA), labelled=[])


def test_saved_model_handles_edge_case_pages(spark, model, tmp_path):
    save_extractor(spark, model, str(tmp_path / "model.json"))
    html, text = random_page(0, "tags")
    lines = [f"This is sentence {n} of a very long article." for n in range(5_000)]
    long_html = "<div>" * 5_000 + "<article><p>" + "<p><b>".join(lines)
    cases = [
        (1, "u", None, ""),
        (2, "u", "", ""),
        (3, None, "<p> </p>", ""),
        (4, "u", long_html, "\n".join(lines)),
    ]
    cases += [(None, "u", html, text)] * 2
    pages = create_small_df(spark, cases, f"{PAGE_SCHEMA}, text string").selectExpr(
        "*", "1 AS main_text"
    )
    extracted = extract_main_text(
        pages, load_extractor(spark, str(tmp_path / "model.json"))
    )
    assert collect_sorted_tuples(extracted) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract_main_text(create_small_df(spark, [], PAGE_SCHEMA), model).isEmpty()


def test_job_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_corpus(spark, sample_dir, "pages").collect():
        article = page.html.partition("<article>")[2].partition("</article>")[0]
        blocks = [
            re.sub("<[^>]*>", "", block)
            for block in re.split(r"</?(?:p|h\d|li|div|br)\b[^>]*>", article)
        ]
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert collect_sorted_tuples(jobs.html_extraction(spark, sample_dir)) == sort_rows(
        expected
    )
