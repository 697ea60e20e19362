"""Main text of web pages: the reader, the decoder against all choices, and accuracy on pages not learned from."""

import itertools
import os

import numpy as np
import pytest

from tabsight.llm import page_text
from tabsight.llm.page_layouts import invent_page

# Invented pages in layouts that the training pages don't have.
PARAGRAPH = "The mill by the river was closed for nine years, and nobody in the village could say why. "
PAGES = {
    "plain article": (f"<body><nav><a href=/a>Home</a><a href=/b>News</a></nav><article><h1>Mill&nbsp;  reopens &amp; runs</h1><p>{PARAGRAPH}<p>It <i>turns</i>\n"
                      f"again.<br></article><footer>&copy; The Paper</footer>", ["Mill reopens & runs", PARAGRAPH.strip(), "It turns again."]),
    "classes only": (f"<div class=cookie-banner><p>We use cookies. Do you agree?</p></div><div class='main-content'><p>{PARAGRAPH}</p><p>{PARAGRAPH * 2}</p>"
                     f"<script>if (a < b) document.write('<p>no</p>')</script><p>{PARAGRAPH}</p></div><div class='comments'><p>First! {PARAGRAPH}</p></div>",
                     [PARAGRAPH.strip(), (PARAGRAPH * 2).strip(), PARAGRAPH.strip()]),
}


@pytest.fixture(scope="module")
def pages(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "pages.parquet"))


@pytest.fixture(scope="module")
def trees(pages):
    return page_text.learn_trees(pages)


def texts_of(html):
    return [node.text for node in page_text.Page(html).nodes if node.text]


def test_reader_survives_broken_markup():
    assert texts_of("a < b <p>c<li>d</ul>e<!-- f --><b title='>'>g</p></div>h &lt;i&gt; &#233;") == ["a < b", "c", "d", "eg", "h <i> é"]
    assert texts_of("<title>no</title><script>no</scripty></script>yes<style>no") == ["yes"]
    assert texts_of("") == texts_of("<p> \n </p><!--") == []
    assert texts_of("<p \"x>y") == ["y"]  # the quote never ends
    assert len(texts_of("<div>" * 30_000 + "deep" + "</p>" * 30_000)) == 1
    assert page_text.main_texts(["x" * 10 ** 6], page_text.Trees(*(np.zeros((1, 1), int),) * 4, np.ones((1, 1)), 1)) == ["x" * 10 ** 6]


def test_decoder_finds_the_likeliest_consistent_choice():
    page = page_text.Page("<div><p>a</p><p>b</p></div><ul><li>c</li></ul>")
    chooser = np.random.default_rng(5)
    for _ in range(50):
        odds = chooser.normal(0, 2, len(page.nodes))

        def likelihood(choice):
            return -sum(np.logaddexp(0, -x if kept else x) for x, kept in zip(odds, choice))

        allowed = [choice for choice in itertools.product([False, True], repeat=len(odds))
                   if all(choice[node.parent] or not kept for node, kept in zip(page.nodes[1:], choice[1:]))]
        assert page_text.keep_nodes(page, odds) == list(max(allowed, key=likelihood))


def test_given_pages(pages, trees):
    """The pages mark their article, which tells what is right."""
    rows = page_text.extract_texts(pages.union(pages.limit(1)), trees).collect()
    html = {row.page_id: row.html for row in pages.collect()}
    assert len(rows) == len(html) + 1
    for row in rows:
        article = html[row.page_id].split("<article>")[1].split("</article>")[0]
        assert row.text == "\n".join(texts_of(article)) and row.n_chars == len(row.text)


def test_unseen_layouts(trees):
    for html, blocks in PAGES.values():
        assert page_text.main_texts([html], trees) == ["\n".join(blocks)]
    words, right, kept, wanted = (PARAGRAPH * 60).split(), 0, 0, 0
    for seed in range(200):
        page = page_text.Page(invent_page(words, -seed - 1))
        found = page_text.keep_nodes(page, trees.log_odds(page_text.node_features([page])))
        blocks = [(choice, node.marked) for choice, node in zip(found, page.nodes) if node.text]
        right, kept, wanted = right + sum(a and b for a, b in blocks), kept + sum(a for a, _ in blocks), wanted + sum(b for _, b in blocks)
    assert right / kept > 0.95 and right / wanted > 0.95


def test_odd_rows(spark, trees):
    table = spark.createDataFrame([(1, None, "kept"), (2, "", "kept"), (None, "<nav><a>x</a></nav>", "kept")], "page_id long, html string, text string")
    rows = page_text.extract_texts(table, trees, keep=("page_id", "text")).collect()
    assert [(row.page_id, row.text, row.n_chars) for row in rows] == [(1, "", 0), (2, "", 0), (None, "", 0)]
    nothing = page_text.learn_trees(table.limit(0))
    assert page_text.extract_texts(table.limit(0), nothing, keep=("page_id",)).collect() == []
