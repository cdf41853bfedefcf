"""Main text of pages made up for the tests."""

import time

import pytest

from stopledger.llm.html_text import extract_main_text, main_text

LINE = "Words, and more words, in a paragraph that goes on for a while, as articles do."
ARTICLE = f"<h1>Title &amp; more</h1><p>{LINE}\n  <b>bold</b>,<p>{LINE} <a href='q>'>link</a><ul><li>one<li>two</ul>"
TEXT = f"Title & more\n{LINE} bold,\n{LINE} link\none\ntwo"
AROUND = [
    "<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>menu</a></nav><article>%s</article><footer>(c)</footer>",
    "<body class='has-sidebar'><header>Site</header><div class=content>%s<form>f<input></form><script>'</p>'</script></div><aside>side, side</aside>",
    "<body><div class='cookie-notice'>We use cookies, many cookies.</div><main>%s<div class=ad>BUY</div></main><div id=comments><p>A comment, long, long, long.</div>",
]


@pytest.mark.parametrize("page", AROUND)
def test_article_without_what_surrounds_it(page):
    assert main_text(page % ARTICLE) == TEXT


NAMED = [
    "<body><article class='post category-advertising tag-search sponsored'>%s</article>",
    "<body><div class='content-sidebar-wrap'><div>%s</div></div><div class='site-footer'>Imprint, and more</div>",
    "<body><div class='sidebar-left'><main id='search'>%s</main></div>",
    "<body><div class='widget'><article>%s</article><div id='comments'><article class='comment-body'><p>A comment, long, long, long.</article></div></div>",
]


@pytest.mark.parametrize("page", NAMED)
def test_names_that_mention_boilerplate_do_not_drop_the_article(page):
    assert main_text(page % ARTICLE) == TEXT


@pytest.mark.parametrize("around", ["<main>%s</main>", "<div>%s</div>", "<div><div>%s</div></div>"])
def test_short_sections_beside_a_long_one_stay(around):
    sections = f"<section>{f'<p>{LINE}</p>' * 8}</section>Loose <b>text</b>.<section><p>Short end.</p></section><ul><li><a href=x>menu</a></ul>"
    found = main_text(f"<body><nav>menu</nav>{around % sections}<footer>(c)</footer>").split("\n")
    assert found[:10] == [LINE] * 8 + ["Loose text.", "Short end."]


SECTIONS = ["class=related-work", "id=notice-periods", "class='side-by-side'", "class=share-price"]


@pytest.mark.parametrize("name", SECTIONS)
def test_sections_named_after_their_subject_stay(name):
    page = f"<body><article><h2 id=advertising-revenue>Adverts</h2><section {name}><p>{LINE}</p></section><div class=ad>BUY</div></article>"
    assert main_text(page) == f"Adverts\n{LINE}"
    links = f"<body><article><p>{LINE}</p><section {name}><a href=x>Another story</a></section><ul class=share-buttons><li>Tell</ul></article>"
    assert main_text(links) == LINE


@pytest.mark.parametrize("inside", ["<article>%s</article>", "<div>%s</div>"])
def test_a_form_around_the_page_is_only_a_wrapper(inside):
    form = "<form><label>Your address</label><input><button>Send</button></form>"
    page = f"<body><form action=x><input type=hidden>{inside % (f'<p>{LINE}</p>' * 3 + form)}<button>Go</button></form>"
    assert main_text(page) == "\n".join([LINE] * 3)


@pytest.mark.parametrize("comment", ["<!-->", "<!--->", "<!-- a > b -->", "<!-- x --!>"])
def test_comments_end_where_browsers_end_them(comment):
    assert main_text(f"<article><p>One{comment} two</p></article>") == "One two"


@pytest.mark.parametrize("unit", ["<div></span>", "<article></x>", "<b><i></u>", "<p><b></i>", "<li><b></ul>", "<form class=related-x>", "</div>"])
def test_time_grows_with_the_page_only(unit):
    page = "<p>start</p><u>" + unit * (400_000 // len(unit)) + "end"
    started = time.process_time()
    assert main_text(page).startswith("start")
    assert time.process_time() - started < 20


def test_odd_pages(spark):
    pages = [None, "", "plain  &lt;text", "<p>a<p>b", "<" * 500, "<div>" * 3000 + "deep", "<!-- never closed", "<script>only"]
    texts = ["", "", "plain <text", "a\nb", "<" * 500, "deep", "", ""]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")
    assert {r["doc"]["page_id"]: r["text"] for r in extract_main_text(df, ["page_id"]).collect()} == dict(enumerate(texts))
    assert extract_main_text(df.limit(0), ["page_id"]).count() == 0
