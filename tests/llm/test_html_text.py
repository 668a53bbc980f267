"""Tests for main text extraction from synthetic HTML pages in several layouts and from the sample pages."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbsight.llm import queries
from kerbsight.llm.html_text import extract_main_text, main_text
from tests.building import read_rows
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import random_text

A, B, C = (random_text(seed, 40).replace(" ", ", ", 3) for seed in range(3))
LINKS = "".join(
    f'<li><a href="/{n}">{random_text(n, 30)}, more, more</a>' for n in range(8)
)
HTML_FRAGMENTS = "< > </ <p> </p> <div </div> <a <li> <!-- --> <script> <h1> </h2> <br> = ' & x /".split()
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav>"
    f"<main><article><p>{A}<p>{B}<aside>{C}</aside></article>"
    f"<section id=comments><article><p>{C}<p>{C}<p>{C}</article></section></main><footer>{C}</footer>",
    "unnamed": f"<div><ul>{LINKS}</ul></div><div><p>{A}</p><p>{B}</p></div><div>Buy now, pay later.</div>",
    "named": f'<div class="page has-sidebar"><div id="cookie-notice">{C}</div><div class="post"><div>{A}</div>'
    f'<div class="ad">{C}</div><div>{B}</div><form><p>Sign up</p></form></div><div class="sidebar">{C}</div></div>',
    "siblings": f"<div class=x><p>{A}</p></div><div>Advert</div><div class=x><p>{B}</p></div><ul>{LINKS}</ul>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{A}<br> <br>{B}<tr><td>All rights reserved</table>",
    "wrapped in a form": f"<form><main><p>{A}<p hidden>{C}<p>{B}<span style='display: none'>{C}</span></main></form>",
    "all in a form": f"<form><div><p>{A}<p>{B}</div><div class=footer>Imprint</div></form>",
    "sections": f"<article><section><p>{A}</section><ul>{LINKS}</ul><section><div><p>{B}</section></article><p>{C}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        main_text(
            f"<!DOCTYPE html><html><head><title>T</title></head><body>{LAYOUTS[layout]}"
        )
        == f"{A}\n\n{B}"
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<h1>Hi</h1><p>a&amp;b &lt;p&gt; &#233;&#x20AC;\n\t c<br>d",
            "Hi\n\na&b <p> é€ c d",
        ),
        (
            "<p>un<b>break</b><a href='x>y'>able</a> 1 < 2<p><b>open<p>next",
            "unbreakable 1 < 2\n\nopen\n\nnext",
        ),
        (
            '<p>a<script>var t="</p><p>x";</script><!-- <p>y --><STYLE>p{}</STYLE>b',
            "ab",
        ),
        (
            "<header><h1>Title</h1></header>loose<ul><li>one<li>two</ul>end",
            "Title\n\nloose\n\none\n\ntwo\n\nend",
        ),
        (
            "<h2 class=header>Code</h2><pre>x <i class=comment># y</i></pre>",
            "Code\n\nx # y",
        ),
        ("<p>cut off <a href='", "cut off"),
        (f"<p>&#{'9' * 5000};", "�"),
    ],
    ids=[
        "references",
        "inline",
        "scripts",
        "blocks",
        "listing",
        "cut off",
        "huge reference",
    ],
)
def test_converts_article_markup_to_text(markup, text):
    assert (
        main_text(f"<nav>Home</nav><div class='ad'>{A}</div><article>{markup}") == text
    )


def test_long_deeply_nested_page_is_not_truncated():
    assert main_text("<div>" * 20_000 + "<p>word" * 20_000) == "\n\n".join(
        ["word"] * 20_000
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_for_malformed_html(fragments):
    assert all(
        block == " ".join(block.split())
        for block in main_text("".join(fragments)).split("\n\n")
    )


def test_query_extracts_article_from_each_sample_page(spark, sample_dir):
    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        texts = (
            " ".join(
                html.unescape(block.replace("<b>", "").replace("<br>", " ")).split()
            )
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = [
        (page["page_id"], page["url"], extract_article(page["html"]))
        for page in read_rows(sample_dir, "pages")
    ]
    assert collect_sorted_tuples(queries.page_articles(spark, sample_dir)) == sorted(
        (*row, len(row[2])) for row in expected
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "<p>🙂", "old"),
        (1, None, None),
        (2, "", "old"),
        *[(3, "<nav>Home</nav>", "old")] * 2,
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, html string, text string"
    ).coalesce(1)
    assert collect_sorted_tuples(extract_main_text(pages_df)) == [
        (None, "🙂", 1),
        (1, "", 0),
        (2, "", 0),
        (3, "", 0),
        (3, "", 0),
    ]
