"""Tests for main-text extraction, using synthetic sites with known article text."""

from __future__ import annotations

import pytest

from hearthstat.llm.html_outline import parse_outline
from hearthstat.llm.main_text import extract_article
from tests.llm.support import generate_text

PAGE_SCHEMA = "page_id long, url string, html string"

NAMED_LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{head}
        </h1></header>{body}<footer>Filed under news</footer></article><section id="comments">
        {replies}</section></main><aside>{side}</aside><footer>Imprint</footer>""",
    "classes": """<div class="cookie-banner">We use cookies</div><div class="page has-sidebar">
        <div class="post"><h1>{head}</h1><div class="entry-content">{body}<div class="adSlot">{side}
        </div></div><form><p>Sign up</p></form></div><div class="comment-list">{replies}</div>""",
    "table": """<table><tr><td>{menu}<td><h2>{head}</h2>{body}<td>{side}</table><div>Imprint""",
}
UNNAMED_LAYOUTS = {
    "opaque": """<div class="c1"><h1>Site</h1>{menu}</div><div class="c2"><div class="c3">
        <h1>{head}</h1>{body}<p>Reprints need our permission.</p><div class="c4">{stock}</div>
        <ul><li><a href="/more">{side}</a></ul></div><div class="c5">{replies}</div></div>
        <div class="c6"><p>{legal}</p></div>""",
    "bare": """<div>{menu}</div><div><p>{legal}</div><div><h3>{head}</h3>{body}</div>
        <div>{side}</div>""",
}


def make_site_page(layout: str, n: int) -> tuple[str, str]:
    """Return the HTML of a site's n-th page and its expected article text."""
    title = generate_text(5, n)
    paragraphs = [generate_text(40, 1000 * n + i + 100) for i in range(2 + n % 4)]
    body_html = layout.format(
        head=title,
        body="".join(f"<p>{text}</p>" for text in paragraphs),
        menu="<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a></ul>",
        replies="".join(
            f"<div><p>{generate_text(50, 77 * n + i + 50)}</p></div>"
            for i in range(n % 7)
        ),
        side=generate_text(15, n + 5000),
        stock=generate_text(12, 9000 + n % 2),
        legal=generate_text(300, 9999),
    )
    page_html = f"<html><head><title>{title} | Site</title></head><body>{body_html}</body></html>"
    return page_html, "\n".join([title, *paragraphs])


def test_keeps_unlabelled_boilerplate_without_template():
    html, _ = make_site_page(UNNAMED_LAYOUTS["opaque"], 1)
    assert "Reprints need our permission." in extract_article(parse_outline(html), [])


@pytest.mark.parametrize("layout", NAMED_LAYOUTS)
def test_extracts_article_without_template(layout):
    for n in range(8):
        html, expected_text = make_site_page(NAMED_LAYOUTS[layout], n)
        assert extract_article(parse_outline(html), []) == expected_text


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just  text", "just text"),
        ("<p>a &amp;lt; &#x1F600;&#0065;&nbsp;b&eacute; 1 < 2", "a &lt; 😀A bé 1 < 2"),
        (
            "<P title='a>b'>un<b>bro</b>ken<br>line<p>next\n\t one",
            "unbroken line\nnext one",
        ),
        ("<p>a<script>x = '</p>'</script><!-- <p>b --><style>p {}</style>c", "ac"),
        ("<p>a <span hidden>b<span>c</span>d</span>e<button>f</button></p>", "a e"),
        ("<div><p>a</p><div style='display: none'><p>b</p></div></i><p>c", "a\nc"),
        (
            "<article><h1>a</h1><ul><li>b<li>c</ul><table><tr><td>d<td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<article><p>some words<p><a href=x>a whole link</a>",
            "some words\na whole link",
        ),
        (
            "<form><nav>m</nav><div><h1>a</h1><p>all in a form</p></div></form>",
            "a\nall in a form",
        ),
        ("<header><h1>Site</h1></header><h2><a href=#a>a</a></h2><p>words", "a\nwords"),
        (
            "<div class=wide-sidebar-layout><div class=story>wrapped</div></div>",
            "wrapped",
        ),
        ("<div>one<br>line<br> <br>another</div>", "one line\nanother"),
        (
            "<div>top</div><h1>a</h1><p>some words<div>b</div><p>c<div>end",
            "a\nsome words\nb\nc",
        ),
        (
            "<main><h1>a</h1><div><p>first part</div><div><p>rest</div>",
            "a\nfirst part\nrest",
        ),
        (
            "<div class=commentary>a<div class=commentlist>many more words</div></div>",
            "a",
        ),
        ("<nav>menu</nav><footer>only</footer>", ""),
        ("<p>cut<!-- never closed <p>x", "cut"),
    ],
)
def test_handles_markup_edge_cases(html, text):
    assert extract_article(parse_outline(html), []) == text


@pytest.mark.parametrize(
    "unit", ["<div>x", "<a b='", "<p><b>x", "</p>", "<script ", "&#99999"]
)
def test_parses_very_long_malformed_pages(unit):
    assert extract_article(
        parse_outline("<article><p>start</p>" + unit * 30_000), []
    ).startswith("start")
