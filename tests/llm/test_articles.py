"""Main texts of made-up web pages: with and without an article element, broken and odd ones."""

from __future__ import annotations

import random

import pytest

from cropmart.llm.articles import extract_articles, main_text

LONG = ("The harvest came late this year, after a wet spring; farmers near the river, "
        "who had sown early, lost most of it.")
FURNITURE = """
<header class="site"><a href="/">Home</a> <h1>The Daily Crop</h1></header>
<nav><ul><li><a href="/a">News, every day.</a></li><li><a href="/b">Prices</a></li></ul></nav>
<div class="cookie-notice">We use cookies, as everyone does. By reading on you agree, fully, to all of it.</div>
<div id="sidebar"><p>Most read, most shared: ten long stories, which nobody should miss, about maize.</p></div>
<form action="/s"><label>Search</label><input name="q"><button>Go</button></form>"""
AFTER = """
<section id="comments"><article class="comment"><p>I disagree, strongly; this is a comment, and a very long one,
about nothing much at all, as comments are.</p></article></section>
<div class="ad">Buy seeds, now. Cheap, good, fast!</div><script>var x = "<p>not text</p>";</script>
<footer>&copy; 2024 The Daily Crop, all rights reserved.</footer>"""
BODY = f"""<h1>Late&nbsp;harvest &amp; prices</h1><p>{LONG}</p><p>Short.</p>
<ul><li>maize<li>beans &lt; peas</ul><p>First line<br>second  <b>bold</b>
line<!-- hidden --><p>{LONG}"""
TEXT = "\n\n".join(["Late harvest & prices", LONG, "Short.", "maize", "beans < peas",
                    "First line second bold line", LONG])


@pytest.mark.parametrize("start,end", [
    ("<article>", "</article>"), ("<main><article class='post'>", "</article></main>"),
    ("<div class='wrap'><div class='content no-sidebar'>", "</div></div>"),
    ("<table><tr><td>", "</td></tr></table>")])
@pytest.mark.parametrize("close", ["</body></html>", ""])
def test_article_without_furniture(start, end, close):
    page = f"<html><head><title>T</title><style>p{{}}</style></head><body>{FURNITURE}{start}{BODY}{end}{AFTER}{close}"
    assert main_text(page) == TEXT


def test_unmarked_box_beside_the_article():
    box = "<div><span>Write to us</span></div><div><ul><li><a href='/x'>Jobs</a></li></ul></div>"
    assert main_text(f"<body><div>{BODY}</div>{box}</body>") == TEXT


def test_broken_markup_never_fails():
    chance = random.Random(1)
    page = f"<html><body>{FURNITURE}<article>{BODY}</article>{AFTER}</body></html>"
    for _ in range(300):
        at, size = chance.randrange(len(page)), chance.randrange(40)
        main_text(page[:at] + page[at + size:])
    assert main_text("<div>" * 5000 + "deep" + "</div>" * 5000) == "deep"


def test_odd_rows(spark):
    rows = [(2**60 + 1, "u", "<p>one &#233; two"), (None, None, None), (3, "v", ""), (4, "w", "<nav>menu</nav>"),
            (5, "x", "plain text"), (5, "x", "plain text"), (6, "y", f"<p>{LONG} " * 3000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS text")
    got = {r.page_id: (r.url, r.text, r.n_chars) for r in extract_articles(pages).collect()}
    assert got.pop(6) == ("y", "\n\n".join([LONG] * 3000), 3000 * len(LONG) + 2 * 2999)
    assert got == {2**60 + 1: ("u", "one é two", 9), None: (None, "", 0), 3: ("v", "", 0),
                   4: ("w", "", 0), 5: ("x", "plain text", 10)}
    assert extract_articles(pages).count() == 7
    assert extract_articles(pages.limit(0)).count() == 0
