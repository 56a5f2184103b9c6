"""The main text of web pages, found by the distribution of text over their lines.

Markup is stripped first: parts around the article, known by their element or its
names, go with all they contain, every block of text becomes a line, and the edges
of containers leave blank lines.  The text lengths of neighbouring lines are then
summed over a sliding window.  The sums surge where running text begins and dive to
nothing where it ends; the text between is kept.

Inside an article element containers leave no blank lines, so its short paragraphs
stay with the long ones.  On pages without one the text may surge several times;
what lies between the first and the last high stretch is kept, but for menu lines.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.tables import read_table

WINDOW_LINES = 3
#: A stretch of lines is running text if it has this share of the text of the fullest one.
HIGH_STRETCH = 0.25

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|iframe|template)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)>|</?[a-z!?][^>]*(?:>|\Z)", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORDS = re.compile(r"[a-z]+")

# Elements that stand around an article or hold no running text.
AROUND = frozenset("nav aside header footer form button select svg object dialog menu".split())
# Words in the class, id or role of an element that mark it as such a part.
AROUND_NAMES = frozenset(
    "ad ads advert advertisement advertising banner sponsor sponsored promo cookie cookies consent gdpr notice popup modal menu nav navbar navigation breadcrumb "
    "breadcrumbs sidebar footer header masthead comment comments disqus share sharing social related recommended newsletter subscribe complementary contentinfo".split())
# Words in the names of an element that holds the article where there is no article element.
ARTICLE_NAMES = frozenset("article articlebody post entry story".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("html body main article section div table td ul ol dl".split())
BLOCKS = CONTAINERS | HEADINGS | frozenset("p li dt dd tr th pre blockquote address figure figcaption hr caption center details summary".split())


class Line(NamedTuple):
    text: str = ""
    own: int = 0
    in_article: bool = False


def text_lines(html: str, around: frozenset[str] = AROUND) -> list[Line]:
    """The page's lines with their characters outside of links; blank ones at the edges of containers."""
    lines: list[Line] = []
    pieces: list[str] = []
    linked, in_link, after_heading = 0, False, False
    # the element that is being left out, and the one that holds the article, with how many of its kind are open
    dropped, article = ["", 0], ["", 0]
    has_article = re.search(r"<article\b", html, re.I) is not None
    at = 0

    def read(text: str) -> None:
        nonlocal linked
        if not dropped[1]:
            pieces.append(text)
            linked += len(text) if in_link else 0

    def end_line(heading: bool = False) -> None:
        nonlocal linked, after_heading
        if text := " ".join(unescape("".join(pieces)).split()):
            lines.append(Line(text, max(0, len(text) - linked), article[1] > 0))
            after_heading = heading
        pieces.clear()
        linked = 0

    for token in TOKEN.finditer(html):
        read(html[at:token.start()])
        at = token.end()
        tag, ends = (token[3] or "").lower(), bool(token[2])
        if dropped[1]:
            # the first article, or the next block after a paragraph, shows that the element before it was never closed
            if not ends and ((tag == "article" and not any(line.in_article for line in lines)) or (dropped[0] == "p" and tag in BLOCKS)):
                dropped[1] = 0
            else:
                dropped[1] += (tag == dropped[0]) * (-1 if ends else 1)
                continue
        if tag == "br":
            read(" ")
        elif tag == "a":
            in_link = not ends
        names = set(WORDS.findall(" ".join(map("".join, NAMES.findall(token[4]))).lower())) if tag and "=" in token[4] else set()
        inside = article[1] > 0
        known = names & AROUND_NAMES if tag not in ("html", "body", "main") else set()
        own_header = "header" in (tag, *known) and (inside or names & ARTICLE_NAMES) and known <= {"header"}
        if not ends and not own_header and (tag in around or known or (tag == "article" and inside)):
            end_line()
            dropped = [tag, 1]
            continue
        if tag in BLOCKS:
            end_line(tag in HEADINGS)
            in_link = False
        if article[1] and tag == article[0]:
            article[1] += -1 if ends else 1
        elif not ends and not inside and (tag == "article" or (not has_article and tag in CONTAINERS and (tag == "main" or names & ARTICLE_NAMES))):
            article = [tag, 1]
        if (article[1] > 0) != inside or (tag in CONTAINERS and not inside and not after_heading):
            lines.extend([Line()] * WINDOW_LINES)
    read(html[at:])
    end_line()
    return lines


def main_lines(lines: list[Line]) -> list[Line]:
    """The lines between the surge and the dive of the text's distribution."""
    if not lines:
        return []
    own = np.array([line.own for line in lines])
    filled = np.convolve([bool(line.text) for line in lines], np.ones(WINDOW_LINES, np.int64))[:len(lines)] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[0], filled, [0]])))
    stretches = [(int(own[a:b].sum()), a, b) for a, b in zip(edges[::2], edges[1::2])]
    if articles := [s for s in stretches if lines[s[1]].in_article]:
        _, start, end = max(articles, key=lambda s: (s[0], -s[1]))
        return [line for line in lines[start:end] if line.text]
    high = [s for s in stretches if s[0] > 0 and s[0] >= HIGH_STRETCH * max(stretches)[0]]
    return [line for line in lines[high[0][1]:high[-1][2]] if 2 * line.own > len(line.text)] if high else []


def main_text(html: str | None) -> str:
    """The page's article, one line a block; empty if there is none."""
    # some pages stand in a form as a whole
    found = main_lines(text_lines(html or "")) or main_lines(text_lines(html or "", AROUND - {"form"}))
    return "\n".join(line.text for line in found)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page, instead of its markup.

    Character references are decoded, white space inside a block becomes one space,
    and blocks are joined by a line break.  A page without markup or text, null
    included, has an empty text.  Repeated rows have equal results; a column named
    ``text`` is replaced.
    """
    text = F.pandas_udf(lambda pages: pd.Series([main_text(p) for p in pages], dtype="str"), "string")
    return pages.withColumn("text", text(html_col)).drop(*({html_col} - {"text"}))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
