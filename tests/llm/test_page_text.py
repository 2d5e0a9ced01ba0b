"""Main texts of web pages made up for the test, and the labeller on layouts that it hasn't seen."""

from __future__ import annotations

import random

import numpy as np
import pytest

from talkshelf.llm import page_text
from talkshelf.llm.page_blocks import Blocks, made_up_page

PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{}</style></head><body>
<div class="cookie-banner"><p>We use cookies on this site, as everyone does.</p></div>
<nav><ul><li><a href="/">Start</a></li><li><a href="/b">News</a></li></ul></nav>
<article><h1>Salt &amp; sea</h1><p>The first&nbsp;paragraph
 has a <b>bold</b> word.<p>The second one<br>has a break &#8211; and more to say.</p>
<div class="ad">Buy these shoes today.</div><p>The last one ends the story.</p></article>
<section id="comments"><div class="comment"><p>I liked this story very much, thank you.</p></div></section>
<footer>&copy; Somebody</footer><script>var t = "<p>no</p>";</script></body></html>"""
MAIN = "Salt & sea\n\nThe first paragraph has a bold word.\n\nThe second one has a break – and more to say.\n\nThe last one ends the story."


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 9))) for _ in range(500)]
    return [" ".join(draw.choices(words, k=draw.choice([1, 3, 8, 20, 50]))) for _ in range(800)]


@pytest.fixture(scope="module")
def labeller(texts):
    return page_text.trained(texts)


def test_blocks_keep_all_text_once():
    page = Blocks("<p>a <i>b</i>c<ul><li>d<li>e &am</ul>f<template>x</template><div><br>g")
    assert page.texts == ["a bc", "d", "e &am", "f", "g"]
    assert Blocks("<div>" * 5000 + "deep").texts == ["deep"] and Blocks("").texts == [] and Blocks("a < b").texts == ["a < b"]


def test_blocks_of_unseen_pages_are_told_apart(texts, labeller):
    draw = random.Random(77)
    pages = [Blocks(made_up_page(texts, draw)) for _ in range(300)]
    labels = np.array([label for page in pages for label in page.labels])
    assert ((labeller.scores(page_text.Sequences.of(pages)) > 0) == labels).mean() > 0.99


def test_main_text_of_pages(spark, labeller):
    long = "<article>" + "<p>a long page goes on and on</p>" * 20_000 + "</article>"
    rows = [(1, PAGE, "clash"), (2, None, None), (3, "", None), (4, "<nav><a>Home</a></nav>", None), (5, long, None), (None, PAGE, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = {r.page_id: r.text for r in page_text.with_main_text(pages, labeller).collect()}
    assert found[1] == found[None] == MAIN and found[2] == found[3] == found[4] == ""
    assert found[5].count("a long page goes on and on") == 20_000
    assert page_text.with_main_text(pages.limit(0), labeller).count() == 0
    assert page_text.sample_texts(pages.limit(0), "page_id") == []
