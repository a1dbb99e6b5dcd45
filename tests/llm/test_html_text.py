"""Main text of web pages. All pages are made up for the test; sentences marked [in] are the article."""

from __future__ import annotations

import re

import pytest

from cohortlab.llm.html_text import blocks_of, grow_tree, labelled_blocks, main_blocks, main_text

LONG = "[in] " + "The river carried more water than anyone in the village could remember. " * 4
MORE = "[in] " + "Engineers opened the second gate before noon, and the level fell slowly. " * 5

#: Layouts that the table of examples was not made from.
PAGES = {
    "semantic": f"""<!doctype html><html><head><title>Flood</title><style>p > a {{}}</style></head><body>
        <header><a href=/>Home</a> <p>The daily paper</header><nav><ul><li><a href=a>News<li><a href=b>Sport</ul></nav>
        <main><article><header><h1>[in] Flood</h1><p>[in] By A. Writer</header><p>{LONG}<p>[in] Yes.<aside>Read on: more floods of
        the last ten years in pictures and words</aside><p>{MORE}<ul><li>[in] One gate<li>[in] Two boats</ul></article>
        <section id=comments><h2>Comments</h2><article><p>I saw the river myself and it was much higher than they say.</article></section></main>
        <footer><p>All rights reserved</footer>""",
    "classes": f"""<html><body class="has-sidebar"><div class="cookie-notice"><p>We use cookies to make this page better for you,
        and for our partners. You can change this at any time.</p></div><div id="topNav"><a href="/">Start</a></div>
        <div class="page"><div class="post-content"><h2>[in] Notes</h2><p>{LONG}</p><div class="ad">Buy one boat and get a second
        boat for free, only this week</div><p>{MORE}</p></div><div class="sidebar"><p>About me: I write about rivers and bridges.</p></div>
        <form action="/s"><label>Your mail address</label><input><button>Send</button></form></div></body></html>""",
    "plain": f"""<body><div><a href=1>Home</a></div><div><a href=2>All rivers</a></div><div>[in] A river in spring and summer</div>
        <div>{LONG}</div><div>{MORE}</div><div>{LONG}</div><div><a href=3>Next page</a></div><div><a href=4>Imprint</a></div>""",
}


@pytest.fixture(scope="module")
def tree(spark):
    return grow_tree(spark)


@pytest.mark.parametrize("name", PAGES)
def test_pages_keep_the_article_only(tree, name):
    blocks = blocks_of(PAGES[name])
    assert [b.text for b in main_blocks(blocks, tree)] == [b.text for b in blocks if b.text.startswith("[in]")]


def test_tree_fits_its_examples(tree):
    rows = labelled_blocks()
    right = 0
    for *values, label in rows:
        node = tree
        while not isinstance(node, bool):
            node = node[2] if values[node[0]] <= node[1] else node[3]
        right += node == bool(label)
    assert right / len(rows) > 0.97


def test_blocks():
    page = """<p title="a > b">Fish &amp; chips&nbsp;&#x2014;<b>ho</b>t<br>now<!-- <p>no --> 2 < 3</p><script>"</p><p>x"</script >
        <textarea><p>no</textarea><P>caf&eacute; &lt;b&gt; &unknown; <a href=x>one two</a>\n\t three</p><div cla"""
    assert [b.text for b in blocks_of(page)] == ["Fish & chips — hot now 2 < 3".replace("— hot", "—hot"), "café <b> &unknown; one two three"]
    assert blocks_of(page)[1].linked == pytest.approx(2 / 6)
    assert blocks_of("") == blocks_of("<p><div></p>") == blocks_of("<script>never closed <p>text") == []


def test_rows(spark):
    rows = [(1, "u", PAGES["plain"], "x"), (1, "u", PAGES["plain"], "x"), (2, None, None, "x"), (None, "v", "", None),
            (3, "w", "<article>" + "<p>word 'quote" * 40_000, "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = main_text(df).collect()
    assert main_text(df).columns == ["page_id", "url", "text", "n_chars"]
    assert sorted((r.page_id or 0, r.url or "", r.n_chars) for r in got)[:2] == [(0, "v", 0), (1, "u", got[0].n_chars)]
    assert all(r.n_chars == len(r.text) for r in got)
    assert next(r for r in got if r.page_id == 3).text == "\n".join(["word 'quote"] * 40_000)
    plain = next(r for r in got if r.page_id == 1)
    assert len(re.findall(r"\[in\]", plain.text)) == 4 and "Home" not in plain.text
    assert main_text(df.limit(0)).collect() == []
