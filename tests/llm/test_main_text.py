"""Tests for main text extraction. All HTML defined here, including the malformed pages, is synthetic."""

import html
import re
import time

import pytest
from corpus_rows import preserves_conflicting_columns, with_conflicting_columns
from hypothesis import given, settings
from hypothesis import strategies as st

from fairday.llm import queries
from fairday.llm.main_text import extract_main_text, extract_article_text

FIRST_PARAGRAPH = "The harbour froze in January, for the first time in years, and the ferries stayed at the quay for a week."
SECOND_PARAGRAPH = "Walkers crossed to the islands, carrying shopping, skates and children, while the pilots waited for a thaw."
THIRD_PARAGRAPH = "By March, the ice had gone, the timetable was back, and only the photographs were left to prove it."
UNRELATED_PARAGRAPH = "Someone else wrote this, at some length, with commas, opinions and very little bearing on the story."
LINKS_HTML = "".join(
    f'<li><a href="/{word}">More about {word}, and so on</a>'
    for word in ("ships", "ice", "towns")
)
ARTICLE_HTML = (
    f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH} {THIRD_PARAGRAPH}"


@pytest.mark.parametrize(
    "page",
    [
        f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>All rights reserved.</div>",
        f"<header><h1>Site</h1></header><nav>{UNRELATED_PARAGRAPH}</nav><main>{ARTICLE_HTML}</main><aside><p>{UNRELATED_PARAGRAPH}</aside><footer>{UNRELATED_PARAGRAPH}",
        f'<div class="post">{ARTICLE_HTML}</div><div id="comments">{f"<p>{UNRELATED_PARAGRAPH}</p>" * 20}</div>',
        f"<div>{ARTICLE_HTML}</div><section><h3>20 comments</h3>{f'<p>{UNRELATED_PARAGRAPH}</p>' * 20}</section>",
        f'<article><p>{FIRST_PARAGRAPH}<div class="adSlot">{UNRELATED_PARAGRAPH}</div><p>{SECOND_PARAGRAPH}<ul>{LINKS_HTML}</ul><p>{THIRD_PARAGRAPH}<form>{UNRELATED_PARAGRAPH}</form>',
        f'<div><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><div class="promo">{UNRELATED_PARAGRAPH}</div><div><p>{THIRD_PARAGRAPH}</div><div>{LINKS_HTML}',
        f"<article><section><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></section><section><div><p>{THIRD_PARAGRAPH}</div></section></article>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br/>{THIRD_PARAGRAPH}<tr><td>Imprint</table>",
        f"<div><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div><div>{THIRD_PARAGRAPH}</div></div><div>Imprint</div>",
        f'<form><div class="has-sidebar"><main>{ARTICLE_HTML}<p hidden>{UNRELATED_PARAGRAPH}</main></div><p style="display: none">{UNRELATED_PARAGRAPH}',
        f"<title>{UNRELATED_PARAGRAPH}</title><script>'<p>{UNRELATED_PARAGRAPH}'</script><!-- <p>{UNRELATED_PARAGRAPH} --><div title='a>b'>{ARTICLE_HTML}</div><p cla",
        f'<div class="css-1ad4f">{ARTICLE_HTML}</div><div class="cookie-notice"><p>{UNRELATED_PARAGRAPH}</div>',
        f'<div class="post-with-comments">{ARTICLE_HTML}<div id="sitefooter">{UNRELATED_PARAGRAPH}</div></div>',
        f"<div>{UNRELATED_PARAGRAPH}</div><div>{ARTICLE_HTML}</div><div>{UNRELATED_PARAGRAPH}</div>",
        f'<div class="layout-sidebar"><div class="post">{ARTICLE_HTML}</div><div class="sidebar"><p>{UNRELATED_PARAGRAPH}</div></div>',
        f'<div class="content-sidebar-wrap"><article>{ARTICLE_HTML}</article><aside><p>{UNRELATED_PARAGRAPH}</aside></div><p>Imprint',
        f'<form id="page"><ul class="menu">{LINKS_HTML}</ul><div>{ARTICLE_HTML}</div></form>',
        f'<article class="post comments-open">{ARTICLE_HTML}</article><div class="comments"><p>{UNRELATED_PARAGRAPH}</div>',
        f'<div>{ARTICLE_HTML}</div><div class="sidebar"><h3 class="sidebar-title">About</h3>{f"<p>{UNRELATED_PARAGRAPH}</p>" * 20}</div>',
        ARTICLE_TEXT,
    ],
)
def test_extracts_article_from_varied_layouts(page):
    assert extract_article_text(page) == ARTICLE_TEXT


def test_handles_inline_markup_entities_and_whitespace():
    page = """<article><header><h1>Fish &amp; chips</h1><p>By someone</header>
        <p>Un<b>believ<i>ably</b></i>\n\t good,&nbsp;<a href="/x">they</a> say: 1 < 2 &lt;p&gt; &#x1F600;
        <pre><span class="comment"># kept</span></pre><ol><li>Fry<li>Eat</ol></article>"""
    assert (
        extract_article_text(page)
        == "Fish & chips Unbelievably good, they say: 1 < 2 <p> 😀 # kept Fry Eat"
    )


def test_keeps_adjacent_headline_and_drops_preceding_text():
    assert (
        extract_article_text(
            f"<div><h1>Ice</h1></div><div>{ARTICLE_HTML}</div><div><h2>Most read</h2></div>"
        )
        == f"Ice {ARTICLE_TEXT}"
    )
    assert (
        extract_article_text(
            f"<div><p>{UNRELATED_PARAGRAPH}</div><div><h1>Ice</h1>{ARTICLE_HTML}</div>"
        )
        == f"Ice {ARTICLE_TEXT}"
    )


def test_keeps_titled_sections_and_h2_headline():
    first_section = (
        f"<h2>Frost</h2><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>"
    )
    second_section = f"<h2>Thaw</h2><div><p>{THIRD_PARAGRAPH}</div>"
    assert (
        extract_article_text(
            f"<section>{first_section}</section><section>{second_section}</section>"
        )
        == f"Frost {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} Thaw {THIRD_PARAGRAPH}"
    )
    comment = f'<article class="comment"><header><h2>A reader</h2></header><p>{UNRELATED_PARAGRAPH}</article>'
    assert (
        extract_article_text(
            f"<article><header><h2>Ice</h2><p>By someone</header>{ARTICLE_HTML}{comment}</article>"
        )
        == f"Ice {ARTICLE_TEXT}"
    )


def test_page_without_article_returns_empty_string():
    assert (
        extract_article_text(
            f'<nav>{LINKS_HTML}</nav><form><p>{UNRELATED_PARAGRAPH}</form><div class="sidebar">{ARTICLE_HTML}{ARTICLE_HTML}</div>'
        )
        == ""
    )
    assert (
        extract_article_text(
            f"<nav>{UNRELATED_PARAGRAPH}</nav><ul>{LINKS_HTML}</ul><footer>{UNRELATED_PARAGRAPH}</footer>"
        )
        == ""
    )


TAGS = "p div b a li td tr article form h1 script nav span".split()
FUZZ_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "<a href=x>",
    "<",
    ">",
    '="',
    "<!--",
    "word, ",
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=30).map("".join))
def test_normalizes_whitespace_for_arbitrary_markup(page):
    text = extract_article_text(page)
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<b>",
        "</i>",
        "<a ",
        '<a b="',
        "<!--",
        "<",
        "9",
        "<p><b>x",
        "<li><span>",
    ],
)
def test_parses_deeply_nested_and_malformed_html_in_linear_time(unit):
    start_time = time.process_time()
    assert (
        extract_article_text(
            f"<article>{ARTICLE_HTML}</article><footer><b><p>&#{unit * 30_000}"
        )
        == ARTICLE_TEXT
    )
    assert time.process_time() - start_time < 3


def test_query_extracts_article_from_every_page(spark, tables):
    rows_by_page_id = {
        row.page_id: row for row in queries.page_main_texts(spark, tables).collect()
    }
    for page in spark.read.parquet(f"{tables}/pages.parquet").collect():
        article_html = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        expected_text = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article_html)).split()
        )
        assert rows_by_page_id.pop(page.page_id) == (
            page.page_id,
            page.url,
            expected_text,
            len(expected_text),
        )
    assert not rows_by_page_id


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(make):
    schema = "page_id long, html string, text int"
    pages = [None, "", ARTICLE_HTML, ARTICLE_HTML, ARTICLE_HTML * 3000]
    rows = extract_main_text(
        with_conflicting_columns(make(schema, [{"html": page} for page in pages]))
    ).collect()
    assert [row.text for row in rows] == [
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        " ".join([ARTICLE_TEXT] * 3000),
    ]
    assert preserves_conflicting_columns(rows)
    assert extract_main_text(make(schema, [])).collect() == []
