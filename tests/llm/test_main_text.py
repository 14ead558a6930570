import itertools
import random
import time

import pytest

from tablerank.llm import cuts
from tablerank.llm.main_text import main_text, main_texts

LONG = "The river rises in the hills, and after a long bend it meets the sea near the old harbour."


def test_labels_equal_those_of_all_labellings():
    rng = random.Random(1)
    for _ in range(400):
        n = rng.randint(1, 9)
        gains = [rng.randint(-9, 9) for _ in range(n)]
        edges = [(*rng.sample(range(n), 2), rng.randint(0, 8)) for _ in range(rng.randint(0, 2 * n))] if n > 1 else []

        def won(labels, gains=gains, edges=edges):
            return sum(g for g, x in zip(gains, labels, strict=True) if x) - sum(w for a, b, w in edges if labels[a] != labels[b])

        assert won(cuts.best_labels(gains, edges)) == max(map(won, itertools.product([False, True], repeat=n)))


def test_article_without_what_surrounds_it():
    page = f"""<!DOCTYPE html><html><head><title>Rivers | Site</title><style>p {{ margin: 0 }}</style>
    <script>var t = "</p><article>no";</script></head><body class="has-sidebar">
    <header><h1>Site name</h1><p>{LONG}</p></header>
    <nav><ul><li><a href="/">Home</a><li><a href="/news">News</a></ul></nav>
    <div class="cookie-notice"><p>{LONG} We use cookies.</p></div>
    <article class="post"><header><h1>Rivers &amp; seas</h1></header>
    <p>{LONG}<p>Short.<p>a &lt; b&nbsp;and<br>c <a href="x">with a link</a>, {LONG}
    <div class="ad">{LONG}</div><ul><li>one</li><li>two</li></ul>
    <form><label>Mail</label><input><button>Send</button></form>
    <table><tr><td>cell 1<td>cell 2</table><!-- <p>hidden</p> -->
    <footer>Filed under rivers</footer></article>
    <aside><p>{LONG}</p></aside>
    <section id="comments"><article class="comment"><p>{LONG}</p></article></section>
    <footer>&copy; Site. {LONG}</footer></body></html>"""
    assert main_text(page).split("\n\n") == [
        "Rivers & seas", LONG, "Short.", f"a < b and c with a link, {LONG}", "one", "two", "cell 1", "cell 2",
    ]


def test_page_without_article_element():
    page = f"""<body><div id="top-menu"><a href=a>One</a> <a href=b>Two</a></div><div class=wrap>
    <h2>Harbours</h2><p>{LONG}</p><p>So it is.</p><p>{LONG}</p></div>
    <div><a href=c>More harbours</a> <a href=d>More rivers</a></div><div>© 2026 Site</div></body>"""
    assert main_text(page).split("\n\n") == ["Harbours", LONG, "So it is.", LONG]


def test_wrapper_around_the_whole_page_is_not_beside_it():
    page = f'<form id=aspnet><div class="content-sidebar-wrap"><article><h1>Title</h1><p>{LONG}</p></article></div></form>'
    assert main_text(page) == f"Title\n\n{LONG}"


@pytest.mark.parametrize(
    "page", [None, "", " \n", "<", "<p", "<!--", "<a href='x>", "<nav><a href=/>Home</a></nav>", "<script>", "</p></div>"]
)
def test_pages_without_an_article(page):
    assert main_text(page) == ""


def test_odd_markup_takes_linear_time():
    started = time.monotonic()
    for part in ("<div>", "<b>", "<p>x", "<li>x", "</div>", "<a href='", "<!", "<!--", "a &lt; ", "<p>short</p>"):
        main_text(part * 20_000)
    assert time.monotonic() - started < 60


def test_table_of_pages(spark):
    rows = [(1, "u", f"<article>{LONG}</article>", 7, "old"), (1, "u", f"<article>{LONG}</article>", 7, "old"), (2, None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int, text string")
    found = main_texts(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "u", LONG, len(LONG))] * 2 + [(2, None, "", 0)]
    assert main_texts(pages.limit(0)).count() == 0
