"""Main text of made-up web pages."""

from __future__ import annotations

import html
import random
import time

import pytest

from quarry.llm import html_text
from tests.llm.rows import prose

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<div id="menu"><a href="/a">One</a> <a href="/b">Two</a></div><div class="cookie-notice">We use cookies to make this site better for you.</div>
<ARTICLE><h2>Title</h2><p>First &amp; <b>bold</b>
 text<br>here.<p>Second&nbsp;&lt;p&gt; <a href='x>y'>link</a><div class="ad">Buy this now</div><ul><li>one<li>two</ul>
<section class="comments"><p>What a great article, thank you so much for it!</p></section></ARTICLE>
<script>if (a < b) "</p><p>no";</script><form><label>Mail</label></form><aside>More</aside><footer>&copy; us</footer></body></html>"""


def test_the_article_stays_and_the_rest_goes(spark):
    long = "<article>" + "".join(f"<p>word {i}</p>" for i in range(30_000)) + "</article>"
    unmarked = "<div>" + "<p>Some words of a paragraph that stands on a page without marks, and goes on for quite a while, so that it must be text.</p>" * 3
    pages = [PAGE, None, "", "<", "<a '<b \"", long, unmarked]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")
    texts = [r[0] for r in rows.orderBy("page_id").select(html_text.extract("html")).collect()]
    assert texts[0] == "Title\nFirst & bold text here.\nSecond <p> link\none\ntwo"
    assert texts[1:4] == ["", "", ""]
    assert texts[5].count("\n") == 29_999
    assert texts[6].count("\n") == 2
    assert rows.limit(0).select(html_text.extract("html")).count() == 0


def test_the_tree_fits_its_table():
    x, y = html_text.labelled_blocks()
    assert (html_text.train_tree(x, y).keeps(x) == (y == 1)).all()


PARAGRAPH = "Some words of a paragraph that stands on a page and goes on for quite a while, so that it must be text."
TEXT, LINES = f"<p>{PARAGRAPH}</p>" * 3, "\n".join([PARAGRAPH] * 3)
PRAISE = "<p>What a great article, thank you so much for writing it for all of us!</p>"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (f"<html><head><title>No</title><body>{TEXT}", LINES),
        (f"<head><title>No</title><p>{PARAGRAPH}", PARAGRAPH),
        (f'<div class="page has-sidebar">{TEXT}</div>', LINES),
        (f'<div class="post no-comments tag-search">{TEXT}</div>', LINES),
        (f'<form id="page"><nav><a href="/">Home</a></nav><div>{TEXT}</div><footer>Imprint</footer></form>', LINES),
        (f'<div class="header-fixed"><article>{TEXT}</article></div>', LINES),
        (f'<article>{TEXT}</article><div id="talk"><article class="comment-body">{PRAISE}</article></div>', LINES),
        (f'<article>{TEXT}<section id="comments"><article>{PRAISE}</article></section></article>', LINES),
        (f'<article><p class="advert">Buy this wonderful thing today.</p>{TEXT}<p id="cookie-notice">We use cookies.<p>End.</article>', LINES + "\nEnd."),
        (f'<article>{TEXT}<p>One <span class="ad">buy now</span></p></article>', LINES + "\nOne"),
        (f"""<article><div data-x='{"a>b<c " * 3000}'>{TEXT}</div></article>""", LINES),
    ],
)
def test_ordinary_markup(page, expected):
    assert html_text.main_texts([page], html_text.train_tree(*html_text.labelled_blocks())) == [expected]


def test_articles_put_into_pages_come_out_again():
    """Each page holds known paragraphs among made-up menus, adverts, comments and the like."""
    pick, pages, expected = random.Random(5), [], []
    around = [
        '<nav><ul><li><a href="/a">{0}</a><li><a href="/b">More</a></ul></nav>',
        '<div class="ad-box"><b>{0}</b></div>',
        "<script>var a = '</p><p>{0}';</script>",
        '<aside class="related"><article><h3>{0}</h3></article></aside>',
        '<div class="comments-area"><div class="comment-text"><p>{0}</p></div></div>',
        "<!-- <p>{0}</p> -->",
        '<form action="/find"><label>{0}</label><input name="q"></form>',
    ]
    for n in range(200):
        paragraphs = [prose(100 * n + i, pick.randint(3, 60)).replace(" ", " & ", 1) for i in range(pick.randint(1, 8))]
        inside = ""
        for text in paragraphs:
            inside += f"<p>{html.escape(text)}</p>" + pick.choice(["", "", pick.choice(around).format(prose(n, pick.randint(2, 30)))])
        before, after = ("".join(part.format(prose(n + 7, 9)) for part in pick.sample(around, 3)) for _ in range(2))
        pages.append(f"<html><body>{before}<main>{inside}</main>{after}</body></html>")
        expected.append("\n".join(paragraphs))
    assert html_text.main_texts(pages, html_text.train_tree(*html_text.labelled_blocks())) == expected


@pytest.mark.parametrize("part", ["<li>item", "<div>", "<p>text", "<td>cell", "<b class=ad>buy", '<a b="', "<a b='x", "</div>", "<option>a<dd>"])
def test_time_grows_with_the_length_of_unclosed_elements(part):
    began = time.process_time()
    html_text.page_blocks(part * 100_000)
    assert time.process_time() - began < 10
