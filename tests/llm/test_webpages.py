"""Main text of small pages made up for the test."""

import random

import pytest

from clockfix.llm import webpages

LONG = "A long enough sentence of the article. " * 12
TEXT = LONG.strip()


def test_linked_text_of_an_article_is_kept():
    row = "".join(f"<li><a href='/{i}'>Reference {i}</a></li>" for i in range(5))
    page = (f"<nav><a href='/'>Home</a></nav><article><h1><a href='/x'>Headline</a></h1><p>First part.</p><ul>{row}</ul>"
            f"<p>Second part.</p><ul>{row}</ul></article><footer>Imprint</footer>")
    listed = [f"Reference {i}" for i in range(5)]
    assert webpages.main_text(page).split("\n") == ["Headline", "First part.", *listed, "Second part.", *listed]


def test_short_part_behind_links_is_kept_without_an_article_element():
    menu = "".join(f"<div><a href='/{i}'>Page {i}</a></div>" for i in range(4))
    page = f"<body>{menu}<p>{'Long text. ' * 50}</p>{menu}<p>Short end.</p>{menu}</body>"
    found = webpages.main_text(page).split("\n")
    assert found == [("Long text. " * 50).strip(), *[f"Page {i}" for i in range(4)], "Short end."]


def test_pages_without_text():
    assert [webpages.main_text(p) for p in (None, "", "<a href='/'>Home</a>", "<article></article>")] == [""] * 4


@pytest.mark.parametrize("page, expected", [
    (f"<div class='content has-sidebar'><p>{LONG}</p></div>", [TEXT]),
    (f"<section class='ad-free'><p>{LONG}</p></section><div class='site-footer'><p>Imprint</p></div>", [TEXT]),
    (f"<form action='/'><div>Menu</div><div>{LONG}</div></form>", [TEXT]),
    (f"<article>{LONG}</article><section id='comments'><article>{LONG * 3}</article></section>", [TEXT]),
    (f"<aside class='related'><article>Teaser</article></aside><article>{LONG}</article>", [TEXT]),
    (f"<div class='ad'>Buy<article>{LONG}</article>", [TEXT]),  # the advert is never closed
    (f"<div>Welcome, dear reader!</div><h2>Title</h2><div>{LONG}</div><div>One more line</div><div>{LONG}</div><div>Copyright 2020</div>",
     ["Title", TEXT, "One more line", TEXT]),
    (f"<p>Short start.</p><div>{LONG}</div><p>Short end.</p><p>&copy; 2020</p>", ["Short start.", TEXT, "Short end."]),
])
def test_what_stands_round_the_text(page, expected):
    assert webpages.main_text(page).split("\n") == expected


def _page(rng: random.Random, article: bool) -> tuple[str, list[str]]:
    """A made-up page, and the lines that its author wrote as text."""
    noise = ["<nav><a href='/'>Home</a> here</nav>", "<div class='ad'>Buy <b>now</b></div>", "<script>if (a < b) { p('</p>') }</script>",
             "<!-- <p>old</p> -->", "<div><a href='/x'>More</a></div>" if not article else "", "<footer><p>Imprint</p></footer>",
             "<ul class='menu'><li>First<li>Second</ul>", "<form><input name=q><button>Go</button></form>"]
    texts, parts = [], []
    for _ in range(rng.randrange(1, 12)):
        words = " ".join(rng.choice(["one", "two &amp; three", "<b>four</b>", "<a href='/5'>five</a>,", "s\u00e9pt", "eight\n\n nine"])
                         for _ in range(rng.choice([1, 4, 60])))
        tag = rng.choice(["p", "h2", "blockquote", "pre"])
        parts.append(f"<{tag}>{words} end.</{tag}>" + (rng.choice(noise[1:4]) if rng.random() < 0.3 else ""))
        plain = words.replace("&amp;", "&").replace("<b>", "").replace("</b>", "").replace("<a href='/5'>", "").replace("</a>", "")
        texts.append(" ".join(f"{plain} end.".split()))
    body = "".join(parts)
    before, after = ("".join(rng.choices(noise, k=3)) for _ in range(2))
    return f"<html><body>{before}{f'<article>{body}</article>' if article else f'<div>{body}</div>'}{after}</body></html>", texts


@pytest.mark.parametrize("article", [True, False])
def test_written_text_is_found_again(article):
    rng = random.Random(8)
    for _ in range(300):
        page, texts = _page(rng, article)
        assert webpages.main_text(page).split("\n") == texts, page


def test_window_sums_choose_the_lines():
    def span(*lengths):
        return webpages.edges([webpages.Line("x", n, False, False) for n in lengths])

    assert span(5, 0, 400, 10, 300, 0, 4) == (2, 5)
    assert span(30, 30, 30) == (0, 3)
    assert span(0, 0) == span() == (0, 0)


def test_broken_markup_takes_linear_time():
    for piece in ("<a ", "</div>", "<div>", "<a '", "<!--", "<script>", "<p title=it's>"):
        assert webpages.main_text(piece * 100_000) == "", piece


def test_every_row_of_a_table_gets_its_text(spark):
    schema = "page_id long, html string, text string, found string"
    rows = [(1, "<p>One</p>", "a", "b"), (1, "<p>One</p>", "a", "b"), (None, None, None, None), (3, "", "a", None)]
    found = webpages.extract(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.row.page_id or 0, r.row.text or "", r.text) for r in found) == [(0, "", ""), (1, "a", "One"), (1, "a", "One"), (3, "a", "")]
    assert webpages.extract(spark.createDataFrame([], schema)).count() == 0
