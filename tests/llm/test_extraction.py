"""Page text and personal data on small made-up inputs."""

from __future__ import annotations

import re
import time
import tracemalloc

import pytest

from staylens.llm import html_text, personal_data
from tests.llm.conftest import DOCS, documents

LONG = "A paragraph that is long enough, with commas, to be the text of an article."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        (f"<article><h1>Title &amp; more</h1><p>{LONG}<p>Short.</article>", f"Title & more\n{LONG}\nShort."),
        (
            f"<header>Site name, since 1999.</header><div class='content'><p>{LONG}</p><p>{LONG} <b>Bold</b>\n text</p></div>"
            "<div id=comments><p>Nice text, thanks for it, I liked it a lot, really.</p></div><form>Your name, please.</form>",
            f"{LONG}\n{LONG} Bold text",
        ),
        (f"<script>if (a<b) x='</p>';</script><main><p title='a>b'>{LONG}</p><!-- <p>no</p> --><p>cut &am", f"{LONG}\ncut &am"),
        ("<nav><a href=x>Home</a></nav><footer>All rights reserved.</footer>", ""),
    ],
)
def test_main_text(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div class='content'>{}</div>", "{}"])
def test_short_blocks_stay_with_their_paragraphs(around):
    body = f"<p>{LONG * 4}</p>" * 5
    items = "<ul><li>First short item<li>Second</ul><table><caption>Sizes</caption><tr><th>Name<td>12 cm</table>"
    figure = "<figure><img src=a><figcaption>A small house</figcaption></figure>"
    menu = "<div><ul><li><a href=a>Start</a><li><a href=b>Contact us</a></ul></div>"
    text = html_text.main_text(f"<body>{menu}{around.format(body + items + figure + body)}</body>")
    short = ["First short item", "Second", "Sizes", "Name", "12 cm", "A small house"]
    assert text.split("\n") == [LONG * 4] * 5 + short + [LONG * 4] * 5


@pytest.mark.parametrize(
    "around",
    [
        "<div class='content has-sidebar'><article>{}</article></div>", "<div class='text-widget'>{}</div>",
        "<div class='post comments-open'><main>{}</main></div>", "<div id='social'><div class='content'>{}</div></div>",
    ],
)
def test_names_of_wrappers_and_headings_lose_no_article(around):
    article = f"<h2 class='section-header'>Title</h2><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p>"
    rest = "<div class=sidebar><p>Read this, too.</p></div><div id=comments><p>Nice text, thanks for it.</p></div>"
    assert html_text.main_text(around.format(article) + rest).split("\n") == ["Title", LONG, LONG, LONG]


def test_many_comments_are_no_article():
    comments = "<article class=comment><p>Nice text, thanks for it.</p></article>" * 40
    page = f"<article><p>{LONG * 2}</p><p>{LONG}</p></article><div id=comments>{comments}</div>"
    assert html_text.main_text(page) == f"{LONG * 2}\n{LONG}"


def test_pages_keep_every_row(spark):
    rows = [(1, "u", f"<p>{LONG}</p>"), (1, "u", f"<p>{LONG}</p>"), (None, None, None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert sorted(r.text for r in html_text.extract_text(table).collect()) == ["", LONG, LONG]
    assert html_text.extract_text(table.limit(0)).collect() == []


# All addresses and numbers are made up for the test.
TEXTS = [
    "x@y a.b@c.example.com,d@e.org@f.g.h", "1.2.3.4.5 and 256.1.1.1 or 001.2.3.255", "4539 1488 0343 6467 9 4539148803436467",
    "+1 (212) 555-0147, +12 3 and ++49 30 1234567-", "é 4539-1488-0343-6467 😀 q@w.e", "no data at all", "@ @a.b .@a.b.",
]


def _slow_spans(text):
    """The four patterns applied as they read."""
    found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        total = sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits)))
        if 12 <= len(digits) <= 19 and total % 10 == 0:
            found.append((*m.span(), "card"))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found)


@pytest.mark.parametrize("text", [*TEXTS, " ".join(TEXTS), "\n".join(TEXTS)])
def test_pattern_spans(text):
    assert sorted(personal_data.pattern_spans(text)) == _slow_spans(text)


def test_tagger_adds_forms_without_a_pattern_and_leaves_numbers_alone(spark):
    texts = [
        "please ring 312-555-0175 today", "card 9807915762804491 was used", "in 2015 about 420 of them, version 3.1.",
        None, "", "1 " * 5000, "a1" * 60_000,
    ]
    rows = {r.doc_id: r.spans for r in personal_data.personal_data(documents(spark, texts, "base spans")).collect()}
    assert rows[0] == "phone:12:24" and rows[1] == "card:5:21"
    assert rows[2] == rows[3] == rows[4] == ""
    assert personal_data.personal_data(spark.createDataFrame([], DOCS)).collect() == []
    masked = documents(spark, ["write to ann@mail.example.com.", None]).select(personal_data.masked("text").alias("t")).collect()
    assert [r.t for r in masked] == ["write to [email].", None]


def test_tagger_reads_long_listings_and_long_words_whole():
    tagger = personal_data.ShapeTagger()
    # The phone numbers are made up for the test.
    for before in (20, 253, 254, 255):
        listing = "1,250.00 " * before
        assert tagger.spans(listing + "+1 312 555 0175")[-1] == (len(listing), len(listing) + 15, "phone")
    assert tagger.spans("call " + "*" * 90 + "312-555-0175 now") == [(95, 107, "phone")]


@pytest.mark.parametrize("name", ["comments", "newsletter", "cookie-notice", "advert", "sponsored"])
@pytest.mark.parametrize(
    "page",
    [
        "<article><h1>Title</h1>{article}{other}</article>",
        "<article><h1>Title</h1>{article}</article>{other}",
        "<div class='content'><h1>Title</h1>{article}</div>{other}",
        "<div class='content has-sidebar'><h1>Title</h1>{article}{other}</div>",
        "<h1>Title</h1>{article}{other}",
    ],
)
def test_foreign_blocks_stay_out_however_long(page, name):
    """Made-up comments, adverts and notices, three times as long as the article."""
    text = "".join(f"<p>{f'Article part {i}, and so it goes on. ' * 3}</p>" for i in range(5))
    other = "".join(f"<p>{f'Foreign part {i}, and so it goes on. ' * 9}</p>" for i in range(5))
    found = html_text.main_text(f"<body>{page.format(article=text, other=f'<div class={name!r}>{other}</div>')}</body>")
    assert "Foreign" not in found and len(found.split("\n")) == 6


def test_unclosed_tags_cost_no_more_than_others():
    started = time.process_time()
    assert html_text.main_text("<section>words" * 40_000 + "</b></div>" * 40_000)
    assert time.process_time() - started < 20


def test_many_numbers_are_tagged_in_bounded_memory():
    """A made-up listing of single numbers with one long run among them."""
    text = " word ".join(["7"] * 20_000) + " word " + " ".join(["123"] * 250) + " word call 555 0100 now"
    tracemalloc.start()
    personal_data.ShapeTagger(steps=5).spans(text)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 100 << 20
