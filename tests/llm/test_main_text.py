"""Main text of pages in several layouts. All pages are made up for the tests."""

from __future__ import annotations

import random
import re
import time
from html import unescape

import pytest

from tabletext.llm.main_text import extract_main_text, main_text, pages_main_text

LONG = ["The ferry left the harbour at dawn, an hour late, with forty people on board.",
        "Nobody had told them that the bridge was closed; the captain learned it by radio, halfway across.",
        "“We turned round,” she said, “and went home.” The line will run again on Monday, if the weather holds."]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in LONG)
MENU = "<ul>" + "".join(f'<li><a href="/{k}">Section {k}</a></li>' for k in range(9)) + "</ul>"
COMMENT = "<p>I was on that ferry, and it was awful: two hours of waiting, no coffee, and not one word of excuse.</p>"
NOTICE = "We use cookies to improve this site. By going on, you agree to our terms, our partners and their partners."
TITLE = "Ferry turns back"

LAYOUTS = {
    "semantic": f"""<header><h1>The Daily Example</h1>{MENU}</header><nav>{MENU}</nav><main><article><header><h1>{TITLE}</h1></header>
        {PARAGRAPHS}<aside>Read more about ferries, harbours and ships in our large special.</aside></article>
        <section id="comments"><h2>Comments</h2>{COMMENT * 5}</section></main><footer>(c) Example, all rights reserved.</footer>""",
    "classes": f"""<div id="header">The Daily Example, founded in 1901.</div><div class="nav-bar">{MENU}</div><div class="cookie-notice">{NOTICE}</div>
        <div class="wrapper has-menu2"><div class="post-content"><h1>{TITLE}</h1>{PARAGRAPHS}<div class="ad-slot">Buy boats, new and used, today!</div></div>
        <div class="sideBar"><p>{NOTICE}</p></div><div class="comment-list">{COMMENT * 9}</div></div><div class=footer>{NOTICE}</div>""",
    "plain": f"""<div>{MENU}</div><div><div><h1>{TITLE}</h1>{PARAGRAPHS}</div></div><div>{MENU}</div>
        <form action="/s"><label>Search this site, or ask us</label><input name=q><button>Go</button></form>""",
    "old": f"""<table><tr><td>{MENU}<td><h1>{TITLE}</h1>{"".join("<p>" + text for text in LONG)}</table>""",
    "form around the page": f"""<form id="f"><nav>{MENU}</nav><article><h1>{TITLE}</h1>{PARAGRAPHS}</article></form>""",
    "articles as comments": f"""<article><h1>{TITLE}</h1>{PARAGRAPHS}</article><article class="comment">{COMMENT}</article>""",
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_layouts(name):
    page = f"<!DOCTYPE html><html><head><title>x</title><style>p {{}}</style></head><body>{LAYOUTS[name]}</body></html>"
    assert main_text(page) == "\n".join([TITLE, *LONG])


def test_text_inside_blocks():
    page = f"""<article>{PARAGRAPHS}<p>A&amp;B &lt;i&gt;&nbsp; caf&eacute; &#8364;5,<br>one<b>word</b>
        <a href='/x>y'>linked</a> text.<script>if (a < b) "</p>"</script><!-- no > text --><ul><li>one<li>two</ul>rest<h2>Cut o"""
    assert main_text(page).split("\n")[3:] == ["A&B <i> café €5, oneword linked text.", "one", "two", "rest", "Cut o"]


def test_pages_table(spark, sf_small):
    pages = {row.page_id: row for row in spark.read.parquet(f"{sf_small}/pages.parquet").collect()}
    found = pages_main_text(spark, sf_small).collect()
    assert len(found) == len(pages)
    for row in found:
        article = re.search("<article>(.*)</article>", pages[row.page_id].html, re.S)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", " ", block)).split()) for block in re.split("</?(?:p|h1)>", article)]
        assert row.text == "\n".join(filter(None, blocks)) and row.n_chars == len(row.text)


def test_odd_rows(spark):
    rows = [(1, None, "mine"), (1, "", "mine"), (2, "no markup", "mine"), (2, "no markup", "mine"), (None, "<nav>a</nav>", "mine")]
    pages = spark.createDataFrame(rows, "page_id long, html string, main_text string").selectExpr("*", "'mine' AS text")
    found = extract_main_text(pages).collect()
    assert sorted(row.main_text for row in found) == ["", "", "", "no markup", "no markup"]
    assert {row.text for row in found} == {"mine"}
    assert extract_main_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize("part", ["<a ", "<p>", "<div>", "</b>", "<script>", "<!--", "<!", "<li>", "<a '\"", "<ul><li>", "&amp;", "<b></i>",
                                  "<a><p>", "word "])
def test_very_long_pages_take_time_in_proportion(part):
    began = time.process_time()
    main_text(part * 100_000)
    assert time.process_time() - began < 20


def test_random_markup_never_fails():
    rng = random.Random(12)
    parts = ["<p>", "</p>", "<a>", "</a>", "<td", ">", "<table>", "</table>", "<li>", "<ul>", "</ul>", "text, ", "<!--", "-->", "'", '"', "<b>", "</b>"]
    for _ in range(2000):
        main_text("".join(rng.choice(parts) for _ in range(rng.randint(0, 60))))
