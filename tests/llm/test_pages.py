from __future__ import annotations

import os
import re
import time
from html import unescape

import pytest

from brewlake.llm.pages import article, main_text

TEXT = "The long first paragraph of the article, with several words. "


@pytest.mark.parametrize("page, text", [
    ("", ""),
    ("no markup &amp; one line", "no markup & one line"),
    ("<nav>Menu</nav>", ""),
    ("<body><div class='top-menu'>Home</div><h1>Title</h1><p>One <b>bold</b>\n word<p>Two<br>three<footer>(c)</footer>", "Title One bold word Two three"),
    ("<article><h1>T</h1><p>x</p><aside>Ad</aside><p>y</p></article><p>" + TEXT * 3 + "</p>", "T x y"),
    ("<article><header><h1>T</h1></header>a<script>if (a<b) '</p>'</script>b<!-- <p> -->c</article>", "T abc"),
    ("<p>" + TEXT + "</p><section id=comments><p>" + TEXT * 4 + "</p></section>", TEXT.strip()),
    ("<div class=shadow>kept</div><div class='ad slot'>gone</div><form><p>Sign up</p></form>", "kept"),
    ("<article>a &lt;b&gt; &eacute;&#8364;&nbsp;c<style>p{}", "a <b> é€ c"),
    ("<p>x</p><span class='share-buttons'>Tweet</span><p>y</p>", "x y"),
    ("<article><p>Teaser</p></article><p>" + TEXT * 9 + "</p><p>End</p>", "Teaser " + TEXT * 9 + "End"),
    ("<p>" + TEXT * 2 + "</p>" + "<p><a href=x>Source</a></p>" * 4 + "<p>" + TEXT * 3 + "</p>", TEXT * 2 + "Source " * 4 + TEXT.strip() + (" " + TEXT.strip()) * 2),
    ("<p>Short</p>" + "<p><a href=x>Menu</a></p>" * 4 + "<p>" + TEXT * 3 + "</p>", (TEXT * 3).strip()),
    ("<div class='layout has-sidebar'><article><p>x</p></article><div class=sidebar-left>Ad</div></div>", "x"),
    ("<div class='no-comments'><p>x</p></div><div class='comment-list'>Me too</div>", "x"),
    ("<div class=sidebar><main><p>" + TEXT + "</p></main>More</div><p>y</p>", TEXT.strip()),
    ("<p>" + TEXT + "</p><div class=related><article>Other</article><article>News</article></div>", TEXT.strip()),
    *(("<article><p>x</p><div class='" + name + "'><p>gone</p></div><p>y</p></article>", "x y") for name in (
        "reader-comments", "comment-thread", "related-articles", "newsletter-signup", "share-this", "ad-300x250", "story-comments-v2 comments")),
    ("<article class=post><div class='entry-header'><h1>T</h1></div><div class='has-sidebar'>x</div><div class='no-comments'>y</div></article>", "T x y"),
    ("<p>x</p><div class='reader-comments'><p>" + TEXT * 3 + "</p></div>", "x"),
    ('<article>a<img alt="12" wide">b <a title="1 > 0">c</a><p data-x=\'"\'>d</article>', "ab c d"),
    ("<article>a <p class=\"x>b</article>", "a b"),
    ("<p>A short start here.</p>" + "<p><a href=x>Source</a></p>" * 4 + "<p>" + TEXT * 3 + "</p>" + "<p><a href=x>Source</a></p>" * 4 + "<p>That was all.</p><p>(c) 2020 by us.</p>",
     "A short start here. " + "Source " * 4 + TEXT * 3 + "Source " * 4 + "That was all. (c) 2020 by us."),
    ("<p>" + TEXT * 3 + "</p>" + "<p><a href=x>Menu</a></p>" * 4 + "<p>Copyright 2020 by us.</p>", (TEXT * 3).strip()),
    ("2 <b and 3", "2 <b and 3"),
    ("a &#" + "1" * 5000 + "; b", "a \ufffd b"),
])
def test_article(page, text):
    assert article(page) == text


@pytest.mark.parametrize("part", ["<div ", "<div>", "<", "</", "<!", "<a b=\">\"", "<script ", "<script>", "<p class='", "<div a=\"", "<!--", "&#1"])
def test_malformed_pages_take_linear_time(part):
    start = time.perf_counter()
    article(part * (1_000_000 // len(part)))
    article("".join(f"<x{i}>" for i in range(100_000)))
    assert time.perf_counter() - start < 5


def test_odd_rows(spark):
    columns = "page_id long, url string, html string, text string, n_chars string"
    page = (1, "u", "<p>x y</p>", "own text", "own count")
    rows = [page, page, (None, None, "<p>z", None, None), (2, "v", None, None, None)]
    found = sorted(map(tuple, main_text(spark.createDataFrame(rows, columns)).collect()), key=str)
    assert found == [(1, "u", "x y", 3), (1, "u", "x y", 3), (2, "v", "", 0), (None, None, "z", 1)]
    assert main_text(spark.createDataFrame([], columns)).count() == 0


def test_every_page_of_a_table(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "odd", "pages.parquet"))
    want = {}
    for r in pages.collect():
        body = re.search(r"<article>(.*)</article>", r.html or "", re.S)
        blocks = re.split(r"</?(?:p|h1|br)>", re.sub(r"</?b>", "", body[1])) if body else []
        text = " ".join(x for x in (" ".join(unescape(b).split()) for b in blocks) if x)
        want[r.page_id] = (text, len(text))
    assert {r.page_id: (r.text, r.n_chars) for r in main_text(pages).collect()} == want
