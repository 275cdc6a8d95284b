"""Main text of pages made up for these tests, and minimum cuts against brute force."""

from __future__ import annotations

from itertools import product
from random import Random

from placeflow.llm.main_text import content_blocks, main_text
from placeflow.llm.min_cut import minimum_cut

STORY = "The river rose again, and the old mill stood in water."
PAGE = f"""<!DOCTYPE html><html><head><title>Mill &amp; river</title><style>p {{ }}</style>
<script>var x = "<p>no text</p>";</script></head><body class="has-sidebar search-page">
<header id="masthead"><a href="/">Daily News</a></header>
<nav><ul><li><a href="/a">Home</a><li><a href="/b">Sport</a></ul></nav>
<div class="cookie-notice">We use cookies. They help us to improve this site for you.</div>
<div class="layout with-sidebar"><article><header><h1>Mill   &amp;&nbsp;river</h1></header>
<!-- <p>old version</p> --><p><b>{STORY}<br>a &lt; b<p>Yes.</p>
<div class="ad">Buy new boots today, they are warm and dry and last for many years.</div>
<ul><li>First<li>Second</ul><p>Read <a href="/c">the report</a>.<button>Share</button></p>
<section id="comments"><h2>Comments</h2><article><p>I saw it myself, it was a sad sight.</p></article></section>
</article><aside><p>{STORY}</p></aside></div>
<form><label>Your mail</label><input name="m"></form><footer>&copy; Daily News</footer>"""
MAIN = ["Mill & river", STORY + " a < b", "Yes.", "First", "Second", "Read the report."]


def test_article_without_its_surroundings():
    assert content_blocks(PAGE) == MAIN


def test_pages_without_an_article_element():
    plain = f"""<div class="navbar"><a href="/">Home</a></div><div><a href="/1">One</a> | <a href="/2">Two</a></div>
    <div><h2>Mill</h2>{STORY}<p>{STORY}</p><p>Short</p><p>{STORY}</p></div>
    <div class="comment-list"><p>{STORY}</p></div><div>© 2024 Daily News</div>"""
    assert content_blocks(plain) == ["Mill", STORY, STORY, "Short", STORY]
    assert content_blocks("no markup at all") == ["no markup at all"]


def test_broken_and_very_long_pages():
    assert content_blocks("<p>open <b>and <a href='x") == ["open and"]
    assert content_blocks("</div></p>1 < 2 <3<article><p>" + "word " * 10) == ["word" + " word" * 9]
    many = "<article>" + "<p>one</p><div>" * 30_000
    assert len(content_blocks(many)) == 30_000
    # Every other block is a link, and none is a sentence.
    assert content_blocks("<div>x</div><div><a>link</a></div>" * 20_000) == []
    assert content_blocks("<p>" + "long text " * 200_000)[0].count("long") == 200_000


def test_one_row_per_page(spark):
    rows = [(1, "a", PAGE, "x", 7), (1, "a", PAGE, "x", 7), (2, None, None, None, None), (3, "b", "", "y", 0)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string, depth int")
    found = main_text(pages)
    assert found.columns == ["page_id", "url", "depth", "text", "n_chars"]
    text = "\n".join(MAIN)
    expected = [(1, "a", 7, text, len(text))] * 2 + [(2, None, None, "", 0), (3, "b", 0, "", 0)]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == expected
    assert main_text(pages.limit(0)).count() == 0


def test_cut_is_the_cheapest_labelling():
    draw = Random(5)
    for _ in range(500):
        n = draw.randint(1, 7)
        costs = [draw.randint(-9, 9) for _ in range(n)]
        edges = {(i, j): draw.randint(0, 6) for i in range(n) for j in range(i) if draw.random() < 0.6}

        def price(labels):
            own = sum(-min(c, 0) if label else max(c, 0) for c, label in zip(costs, labels))
            return own + sum(w for (i, j), w in edges.items() if labels[i] != labels[j]), -sum(labels)

        assert price(minimum_cut(costs, edges)) == min(map(price, product([False, True], repeat=n)))
