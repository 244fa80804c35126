"""Tests for main-text extraction on synthetic HTML pages."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthgrid.llm.extraction import Page, extract_main_text
from hearthgrid.llm.queries import main_texts
from hearthgrid.sources.tables import create_local_df
from tests.compare import assert_rows
from tests.llm.support import prose

TITLE = prose(0, 6)
A = prose(1, 90)
B = prose(2, 60)
C = prose(3, 120)
SHORT = "So it is."
ARTICLE = "\n".join([TITLE, A, SHORT, B, C])
BODY = f"<p>{A}</p><p>{SHORT}</p><p>{B}</p><p>{C}</p>"
BODY_WITH_TITLE = f"<h1>{TITLE}</h1>{BODY}"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{prose(i, 2)}</a>' for i in range(8))
    + "</ul>"
)
NOTE = prose(4, 25)
LONG_COMMENTS = "".join(
    f"<article><p>{prose(i, 200)}</p></article>" for i in range(5, 11)
)
BARE_COMMENTS = "".join(
    f'<div><a href="/u">reader</a><p>{prose(i, 30)}</p></div>' for i in range(3)
)
LONG_THREAD = "".join(
    f"<div><b>reader {i}</b><p>{prose(i, 300)}</p></div>" for i in range(9)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{BODY_WITH_TITLE}</article>
        <aside>{NOTE}</aside></main><form>{NOTE}<input></form><footer>{NOTE}</footer>""",
    "nameless boxes": f"""<div>{MENU}</div><div>{NOTE}</div><div><div>{BODY_WITH_TITLE}</div>
        <div><h3>More</h3>{MENU}</div></div><div>{BARE_COMMENTS}</div><div><p>{NOTE}</p></div>""",
    "meaningless names": f"""<div class=k1>{MENU}</div><div class=k2><div class=k3>{BODY_WITH_TITLE}</div>
        <h2>Responses</h2><div class=k4>{BARE_COMMENTS}</div></div><p class=k5>{NOTE}</p>""",
    "layout table": f"<table><tr><td>{MENU}<td>{BODY_WITH_TITLE}<td>{NOTE}<tr><td>{NOTE}</table>",
    "longer comments": f"<div class=post>{BODY_WITH_TITLE}</div><div id=commentList>{LONG_COMMENTS}</div>",
    "nameless thread": f"<div>{BODY_WITH_TITLE}</div><div><h3>Replies</h3>{LONG_THREAD}</div>",
    "title apart": f"<div>{MENU}</div><div><div><h1>{TITLE}</h1></div><div>{BODY}</div></div>",
    "own header": f"<article><header><h1>{TITLE}</h1></header><div>{BODY}</div></article>",
    "split by an advert": f"""<div>{MENU}</div><div><h1>{TITLE}</h1>
        <div class="text"><p>{A}<p>{SHORT}</div><div class="ad-slot">{NOTE}</div>
        <div class="text"><p>{B}<p>{C}</div></div>""",
    "sections": f"""{MENU}<div><h1>{TITLE}</h1><section><p>{A}</section>
        <section><h2>{SHORT}</h2><p>{B}<blockquote>{C}</blockquote></section></div>""",
    "furniture inside": f"""<div><h1>{TITLE}</h1><p>{A}<div class="share">Share</div><p>{SHORT}
        {MENU}<p hidden>{NOTE}<p>{B}<div style="DISPLAY: none">{NOTE}</div><p>{C}</div>""",
    "misleading wrappers": f"""<body class="sidebar-left"><form><div class="page has-sidebar">
        {MENU}<div class="entry comments-open">{BODY_WITH_TITLE}</div></div></form>""",
    "line breaks": f"<div>{MENU}</div><div>{TITLE}<br>{A}<br><br>{SHORT}<br/>{B}<br>{C}</div>",
    "list": f"""<div>{MENU}</div>
        <div><h1>{TITLE}</h1><ol><li>{A}<li>{SHORT}<li>{B}<li>{C}</ol></div>""",
    "advert in the article": f"""<article><h1>{TITLE}</h1><div>{BODY}</div>
        <div><b>Big sale today</b> <a href="/buy">buy</a></div></article>""",
    "comments in the article": f"""<article><h1>{TITLE}</h1><div>{BODY}</div>
        <div>{BARE_COMMENTS}</div></article>""",
    "bare": BODY_WITH_TITLE,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert Page(LAYOUTS[layout]).text() == ARTICLE


def test_filters_article_element_siblings_by_text_density():
    page = f"{MENU}<article>{BODY_WITH_TITLE}</article><article><p>{A}<p>{B}</article><article>{SHORT}"
    assert Page(page).text() == "\n".join([ARTICLE, A, B])


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p> a\n\t<b>b</b>c&nbsp;<a href='>'>d</a> e f </p>", "a bc d e f"),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600; &amp &am 1 < 2",
            "<p> &amp; é😀 & &am 1 < 2",
        ),
        (
            "<TITLE>t</TITLE><script>s = '</p><!--'</SCRIPT >a<!-- <p>b -->c<style>p{}",
            "ac",
        ),
        ("<p>a</span></div>b<p><b>c<p>d<img src='x", "ab\nc\nd"),
        ("<svg/>a<svg><text>b</text></svg>", "a"),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA"),
        ('<pre>a <span class="comment"># b</span></pre>', "a # b"),
        (f"<nav>{MENU}</nav><footer>{NOTE}</footer>", ""),
    ],
    ids=[
        "space",
        "references",
        "raw text",
        "unclosed",
        "drawings",
        "numbers",
        "code",
        "no article",
    ],
)
def test_html_parsing_matches_browser_behavior(page, text):
    assert Page(page).text() == text


HTML_FRAGMENTS = [
    "<a href=x>",
    "</a>",
    "<p>",
    "<div>",
    "</div>",
    "<td>",
    "ab",
    *'<>="&/ ',
]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = Page("".join(fragments)).text()
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_pages(spark):
    nested_html = "<div>" * 20_000 + A
    long_html = f"<p>{B}" * 5_000
    rows = [
        (1, None),
        (2, ""),
        (None, nested_html),
        (4, long_html),
        (5, "😀"),
        (5, "😀"),
    ]
    pages = create_local_df(spark, rows, "page_id long, html string").withColumn(
        "text", F.lit(0)
    )
    texts = ["", "", A, "\n".join([B] * 5_000), "😀", "😀"]
    assert_rows(
        extract_main_text(pages), [(i, t, len(t)) for (i, _), t in zip(rows, texts)]
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_query_returns_article_element_text_for_each_page(spark, folder):
    expected = []
    for page in pq.read_table(f"{folder}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(main_texts(spark, folder), expected)
