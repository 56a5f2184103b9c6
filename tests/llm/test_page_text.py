"""Main texts of made-up pages of many shapes."""

import time

import pytest

from tickbars.llm.page_text import extract_main_text, main_text

LONG = "This sentence runs on for a while so that it counts as text and not as a label of something else."

PAGES = {
    "article between the usual parts": (
        f"<html><head><title>t</title><style>p{{}}</style><script>var a='</p>';</script></head><body><nav><a href=x>Home</a></nav><div class='ad'>Buy {LONG}</div>"
        f"<article><h1>Head&amp;line</h1><p>Short.</p><p><b>{LONG}<br><p>End &lt;3</p></article><footer>&copy; us</footer>", f"Head&line\nShort.\n{LONG}\nEnd <3"),
    "parts inside the article": (
        f"<article><header><h1>Title</h1></header><p>{LONG}</p><aside>More</aside><div class='share-bar'>Tweet</div><form>Mail <input></form><p>Last\n  \t&nbsp;words</p>"
        f"<section id=comments><article><p>{LONG * 9}</p></article></section></article>", f"Title\n{LONG}\nLast words"),
    "a nested article is a reader's comment": (f"<article><p>{LONG}</p><article><p>I disagree.</p></article><p>End</p></article>", f"{LONG}\nEnd"),
    "the longest of several articles": (f"<aside><article>teaser</article></aside><article>Teaser</article><article><p>{LONG}</p></article>", LONG),
    "no article element": (
        f"<body><div><a href=1>Home</a> <a href=2>News</a></div><div><h1>Title</h1><div><p>{LONG}</p></div><div class=banner>Sale</div><div><p>{LONG}</p></div></div><div>Imprint</div>",
        f"Title\n{LONG}\n{LONG}"),
    "an element named like an article": (f"<div class=top>{LONG}</div><div class='post'><h2>T</h2><div><p>a</p></div><div>{LONG}</div></div>", f"T\na\n{LONG}"),
    "main without article": (f"<main><h1>T</h1><div>{LONG}</div><div>short</div></main><div>x</div>", f"T\n{LONG}\nshort"),
    "navigation never closed": (f"<nav><a href=1>Home</a><article><p>{LONG}</p></article>", LONG),
    "the whole page in a form": (f"<form><div><p>{LONG}</p></div></form>", LONG),
    "a paragraph that is left out and not closed": (f"<article><p class=notice>Cookies!<p>{LONG}</p></article>", LONG),
    "comments, unclosed script and odd attributes": (f"<article><!-- <p>no</p> --><p title='a > b' data-x=\"<p>\">{LONG}</p></article><script>if (a<b) {{", LONG),
    "inline elements join words": ("<article><p>w<b>or</b>d <a href=x>link</a>ed</p></article>", "word linked"),
    "plain text": ("just text", "just text"), "only a menu": ("<ul><li><a href=x>a</a></li></ul>", ""), "empty": ("", ""), "null": (None, ""), "blank": (" \n ", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, text = PAGES[name]
    assert main_text(html) == text


def test_table_with_clashing_and_repeated_rows(spark):
    pages = spark.createDataFrame([(1, "x", h) for h, _ in PAGES.values()] * 2, "page_id int, text string, html string")
    assert [r["text"] for r in extract_main_text(pages).select("text").collect()] == [t for _, t in PAGES.values()] * 2
    assert extract_main_text(pages.limit(0)).collect() == []


def test_time_grows_with_the_length():
    """Long pages of unclosed elements, quotes and brackets take no more than their share."""
    for piece in ("<p>a", "<b>", "<a \"", "<", "<div class='ad'>", "<article>", "&lt", "<!-", "</div>", "<script", "<p class=notice>x"):
        started = time.perf_counter()
        main_text(piece * 100_000)
        assert time.perf_counter() - started < 20, piece
