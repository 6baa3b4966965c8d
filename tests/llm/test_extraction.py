"""Tests for main-text extraction. All HTML pages here, including the malformed ones, are synthetic."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from goalmart.llm.extraction import (
    DEFAULT_WEIGHTS,
    max_subarray,
    extract_main_text,
    fit_weights,
    learn_weights,
    main_text,
)
from goalmart.llm.queries import page_texts
from goalmart.llm.queries_sql import MARKED_ARTICLES
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_prose,
)

MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{index}">Section {index}</a></li>' for index in range(6))
    + "</ul>"
)


def page(body: str, wrapper: str = "article") -> str:
    return f"<html><body><div>{MENU}</div><{wrapper}>{body}</{wrapper}><div>{MENU}</div><div>Imprint</div></html>"


@pytest.fixture(scope="module")
def weights():
    return fit_weights(
        [
            page(f"<h1>{generate_prose(4, seed)}</h1><p>{generate_prose(60, seed)}</p>")
            for seed in range(20)
        ]
    )


@settings(deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=30))
def test_max_subarray_matches_brute_force(scores):
    max_sum = max(
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[index] for index in max_subarray(scores)) == max_sum


def test_learned_weights_are_positive_only_for_words(weights):
    assert weights != DEFAULT_WEIGHTS
    assert all(
        (weight > 0) == ("word" in token_type) for token_type, weight in weights.items()
    )


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
def test_extracts_article_with_or_without_semantic_markup(weights, wrapper):
    blocks = ["A title", generate_prose(50, 1), "Short.", generate_prose(40, 2)]
    html = page(
        f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}</p>" for block in blocks[1:]),
        wrapper,
    )
    assert main_text(html, weights).split("\n") == blocks


def test_removes_boilerplate_inside_article(weights):
    boilerplate = """<div class="ad-slot">Buy now</div><script>let end = "</p>";</script><!-- <p>note</p> -->
        <form><label>Mail</label><input></form><aside><p>Related</p></aside><style>p {}</style>"""
    comments = f'<section id="comments"><article><p>{generate_prose(500, 3)}</p></article></section>'
    assert (
        main_text(
            page(f"<h1>Title</h1><p>one</p>{boilerplate}<p>two</p>{comments}"), weights
        )
        == "Title\none\ntwo"
    )


BODY = generate_prose(40, 4)
CHATTER = generate_prose(120, 5)
STORY = f"<p>{BODY}</p><p>End.</p>"
TEASER = '<article><h3><a href="/next">Next story</a></h3><p>Read what happened then.</p></article>'
LAYOUTS = {
    "named header": f'<div class="post"><div class="post-header"><h1>Title</h1></div><div>{STORY}</div></div>',
    "two headers": f'<header><h1>Site</h1></header><div id="content"><header><h1>Title</h1></header>{STORY}</div>',
    "closing list": f"<div><h1>Title</h1><div><p>{BODY}</p><ul><li>End.</li></ul></div>{MENU}</div>",
    "boxes as paragraphs": f"<div><h1>Title</h1><div>{BODY}</div><div>End.</div></div>",
    "loose in the page": f"{MENU}<h1>Title</h1><p>{BODY}</p><table><tr><td>End.</td></tr></table><div>Imprint</div>",
    "layout table": f"<table><tr><td>{MENU}</td><td><h1>Title</h1>{STORY}</td><td>About us</td></tr></table>",
    "unnamed neighbours": f"<div>{generate_prose(15, 6)}</div><div><h1>Title</h1>{STORY}</div><div>{generate_prose(15, 7)}</div>",
    "teasers": f"{TEASER}<article><h1>Title</h1>{STORY}</article><h2>More</h2>{TEASER * 9}",
    "text after the article": f"<article><h1>Title</h1>{STORY}</article><p>{CHATTER * 100}</p>",
    "topic classes": f'<article class="post tag-social category-search"><h2>Title</h2>{STORY}</article>',
    "form around all": f"<form><nav>{MENU}</nav><article><h2>Title</h2>{STORY}</article></form>",
    "misnamed wrapper": f'<div class="sidebar-left"><h1>Title</h1>{STORY}</div><div id="comments">{CHATTER}</div>',
    "header left open": f"<header>{MENU}<article><h1>Title</h1>{STORY}</article>",
    "comments as articles": f'<div><h2>Title</h2>{STORY}</div><div id="comments"><article>{CHATTER}</article></div>',
    "anchored heading": f'<article><h2 id="related-work">Title</h2>{STORY}</article>',
    "compound names": f"""<article><h1>Title<i aria-hidden="true">icon</i></h1><div class="cookiebar">Accept</div>
        {STORY}<div class="adslot">Buy</div><ol class="commentlist"><li>{CHATTER}</li></ol></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text_from_common_layouts(weights, layout):
    assert (
        main_text(f"<html><body>{LAYOUTS[layout]}</body></html>", weights)
        == f"Title\n{BODY}\nEnd."
    )


def test_empty_article_does_not_fall_back_to_site_header(weights):
    assert (
        main_text(
            "<header><h1>Site</h1><p>All the news</p></header><article></article>",
            weights,
        )
        == ""
    )


def test_handles_html_entities_whitespace_and_unclosed_tags(weights):
    body = '<p title="a>b"> Caf&eacute;\n\t&amp;amp;  <b>b</b>old &#x1F600; 1 < 2<br>next<p><i>open<li>item'
    assert (
        main_text(page(body), weights) == "Café &amp; bold 😀 1 < 2\nnext\nopen\nitem"
    )


@pytest.mark.parametrize(
    "piece", ["<div>", "</b>", "<a ", "<!--", '<p x="', "<script>", "&#1"]
)
def test_parses_repeated_malformed_markup_in_linear_time(weights, piece):
    assert main_text("word<hr>" + piece * 50_000, weights).startswith("word")


def test_handles_edge_case_rows_and_column_name_collisions(spark, weights):
    pages_df = make_edge_case_documents(spark).selectExpr("*", "text AS html")
    extracted_df = extract_main_text(pages_df, weights)
    assert extracted_df.columns == pages_df.columns
    assert [row.text for row in extracted_df.collect()] == [
        " ".join((row[1] or "").split()) for row in EDGE_CASE_ROWS
    ]


def test_handles_empty_input(spark):
    empty_df = documents(spark, []).withColumnRenamed("text", "html")
    assert (
        learn_weights(empty_df) == DEFAULT_WEIGHTS
        and extract_main_text(empty_df).collect() == []
    )


def test_report_matches_marked_articles_sql(spark, small_tables):
    assert_matches_sql(page_texts(spark, small_tables), MARKED_ARTICLES, small_tables)


def test_weights_generalize_to_held_out_pages_without_semantic_markup(medium_tables):
    pages = pq.read_table(f"{medium_tables}/pages.parquet")["html"].to_pylist()
    learned_weights = fit_weights(pages[::2])
    num_matched = 0
    num_predicted = 0
    num_expected = 0
    for html in pages[1::2]:
        non_semantic_html = re.sub(
            r"<(/?)(article|nav|footer|aside|div)\b[^>]*>", r"<\1div>", html
        )
        predicted, expected = (
            Counter(main_text(variant, learned_weights).split())
            for variant in (non_semantic_html, html)
        )
        num_matched = num_matched + (predicted & expected).total()
        num_predicted = num_predicted + predicted.total()
        num_expected = num_expected + expected.total()
    assert num_matched > 0.95 * num_predicted and num_matched > 0.99 * num_expected
