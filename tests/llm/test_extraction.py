"""Tests for main text extraction. All pages defined here are synthetic."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    collect_sorted_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tillstar.llm.extraction import (
    PRIOR_SHAPE_LOG_ODDS,
    BlockModel,
    extract_main_text,
    fit_block_model,
)
from tillstar.llm.jobs import page_texts
from tillstar.llm.mincut import find_min_cut_source_side
from tillstar.llm.page_blocks import parse_page

FIRST_PARAGRAPH = "The harbour froze over in the second week of January, and the ferries stayed where they were."
SECOND_PARAGRAPH = "By March the ice had gone, although the timetable took until the summer to recover from it."
ASIDE_TEXT = "This sentence is as long as any in the story, and just as well made, but it is no part of the story."
ARTICLE_HTML = (
    f"<h1>A cold year</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"A cold year\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"
LINK_LIST_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Another story, number {n}</a>' for n in range(5))
    + "</ul>"
)

PAGE_LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside><p>{ASIDE_TEXT}</p></aside><footer>{ASIDE_TEXT}</footer>",
    "class names": f'<div id="topNav">{LINK_LIST_HTML}</div><div class="cookie-notice">{ASIDE_TEXT}</div><div class="x">{ARTICLE_HTML}</div>'
    f'<div class="sidebar"><p>{ASIDE_TEXT}</div>',
    "no names": f"<div>{LINK_LIST_HTML}</div><div>{ARTICLE_HTML}</div><div>{LINK_LIST_HTML}</div><div>All rights reserved</div>",
    "table": f"<table><tr><td>{LINK_LIST_HTML}<td>{ARTICLE_HTML}<tr><td>Contact us</table>",
    "furniture inside": f'<article><header><h1>A cold year</h1></header><p>{FIRST_PARAGRAPH}<div class="ad">{ASIDE_TEXT}</div><p>Yes.'
    f"<form><label>{ASIDE_TEXT}</label></form><p>{SECOND_PARAGRAPH}</p>{LINK_LIST_HTML}<footer>{ASIDE_TEXT}</footer></article>",
    "long comments": f'<article>{ARTICLE_HTML}</article><section id="comments">'
    + f"<article><p>{ASIDE_TEXT}</article>" * 9,
    "wrapped in a form": f'<body class="sidebar"><form><div class="has-ads">{ARTICLE_HTML}</div><footer>Bye</footer></form>',
    "unseen": f'<title>T</title><style>p{{}}</style><script>"</p>"</script><!-- {ASIDE_TEXT} -->'
    f"<div>{ARTICLE_HTML}<p hidden>{ASIDE_TEXT}</p>"
    f'<p style="display: none">{ASIDE_TEXT}</p><noscript><p>{ASIDE_TEXT}</noscript><button>Go</button></div>',
}


def main_text(page_html, model=BlockModel()):
    return model.main_text(parse_page(page_html))


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(PAGE_LAYOUTS[layout]) == ARTICLE_TEXT


def test_decodes_entities_and_collapses_whitespace():
    page_html = "<article><p> caf&eacute; &#x41;&amp;lt;\n\t<b>bo</b>ld<br>on&nbsp;one</i><br> <br>next<li>item</article>"
    assert main_text(page_html) == "café A&lt; bold on one\nnext\nitem"


def test_neighboring_blocks_override_classifier():
    page_html = f'<article><p>{FIRST_PARAGRAPH}<p><a href="/map">See the map</a><p>{SECOND_PARAGRAPH}</article>'
    assert (
        main_text(page_html, BlockModel(adjacency=0, kinship=0))
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )
    assert main_text(page_html) == f"{FIRST_PARAGRAPH}\nSee the map\n{SECOND_PARAGRAPH}"


HTML_FRAGMENTS = "<p>|</p>|<div>|</div>|<li>|<td>|<tr>|<a href>|</a>|<br>|<svg>|<nav>|<article>|<script>".split(
    "|"
)
HTML_FRAGMENTS += ["<!--", "<![", "<", "&", "&#0", "&#9", "x"]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, " ", "9" * 5000]) | st.text(max_size=3),
        max_size=30,
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    assert all(
        line == " ".join(line.split())
        for line in main_text("".join(fragments)).split("\n")
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(*[st.integers(0, 6)] * 3), max_size=14),
)
def test_min_cut_finds_optimal_labeling(gains, edges):
    def score_labeling(labels):
        cut_capacity = sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )
        return sum(
            gain for gain, selected in zip(gains, labels) if selected
        ) - cut_capacity, sum(labels)

    assert score_labeling(find_min_cut_source_side(gains, edges)) == max(
        map(score_labeling, product([False, True], repeat=7))
    )


def test_job_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page_html in read_table_rows(sample_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        text_blocks = (html.unescape(re.sub("<.*?>", "", block)) for block in blocks)
        text = "\n".join(
            " ".join(block.split()) for block in text_blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(page_texts(spark, sample_dir)) == sorted(expected)


def test_returns_text_for_every_edge_case_page(spark):
    long_page = "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000
    deep_page = "<div>" * 20_000 + FIRST_PARAGRAPH
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", ARTICLE_HTML),
        (2, "u", ARTICLE_HTML),
        (3, "u", long_page),
    ]
    rows += [
        (4, "u", deep_page),
        (5, "u", f"<nav>{LINK_LIST_HTML}</nav><footer>{ASIDE_TEXT}</footer>"),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    pages = with_conflicting_columns(pages).selectExpr("*", "0 AS text")
    actual = [
        row.text for row in extract_main_text(pages, fit_block_model(pages)).collect()
    ]
    assert actual == [
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "\n".join([FIRST_PARAGRAPH] * 20_000),
        FIRST_PARAGRAPH,
        "",
    ]
    assert extract_main_text(pages.limit(0), fit_block_model(pages.limit(0))).isEmpty()


def test_fit_learns_content_block_shapes_from_semantic_markup(spark):
    page_html = f"<main>haiku</main><nav>{ASIDE_TEXT}</nav>"
    pages = spark.range(200).selectExpr(
        "id AS page_id", "'u' AS url", f"'{page_html}' AS html"
    )
    assert fit_block_model(pages).shape_odds[0] > 0 > PRIOR_SHAPE_LOG_ODDS[0]
