"""Main texts of small made-up pages."""

import time

import pytest

from reelstats.llm.main_text import main_text, page_texts

STORY = "A long sentence of the story that goes on for a while, so that it is dense."
PAGES = {
    "marked": (
        f"""<html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body><nav><ul><li><a>Home</a></ul></nav>
        <div class="ad">Buy now, it is cheap and good and you will like it very much indeed.</div>
        <article><h1>Title &amp; more</h1><p><b>{STORY}<br><p>Short.</p><aside>Aside</aside><form>Mail <input></form></article>
        <section id="reader-comments"><article><p>{STORY} I liked it.</p></article></section><footer>&copy; us</footer></body></html>""",
        f"Title & more {STORY} Short.",
    ),
    "unmarked": (
        f"""<div class=siteHeader><h1>Site</h1></div><table><tr><td><ul><li><a>one</a><li><a>two</a><li><a>three</a></ul>
        <td><div>{STORY}</div><div>Short.</div><p>{STORY}</table><div class="cookie-notice">{STORY}</div>""",
        f"{STORY} Short. {STORY}",
    ),
    "title before the region": (f"<div><h1>Title</h1><div><p>{STORY}<p>{STORY}</div></div>", f"Title {STORY} {STORY}"),
    "page in a form": (f"<form class='no-sidebar'><main><p>{STORY}</p></main>Send</form>", STORY),
    "article in a form": (f"<form><article><p>{STORY}</p></article>Send</form>", STORY),
    "sections of an article": (f"<article><section>{STORY * 9}</section><section>End</section></article>", f"{STORY * 9} End"),
    "readers under a heading": (f"<article><h1>T</h1><p>{STORY}</p><div><h3>12 Comments</h3><ul><li>{STORY}</ul></div></article>", f"T {STORY}"),
    "names in one word": (f"<main><ol class=commentlist><li>{STORY}</ol><p class=commerce>{STORY}</p><div class=topnav>Up</div></main>", STORY),
    "an article on comments": (f"<div><h1>T</h1><p>{STORY}</p><h2>Comments</h2><p>{STORY}</p></div>", f"T {STORY} Comments {STORY}"),
    "spaces": ("<p> a\n\t b&nbsp;c<i>d</i>  </p>", "a b cd"),
    "plain": ("no tags &lt; here", "no tags < here"),
    "menus only": ("<nav>a</nav><footer>b</footer>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, text = PAGES[name]
    assert main_text(html) == text


@pytest.mark.parametrize("part", ["<", "<!--", "<a ", "</", '<p x="', "<div>", "<script>", "<![x y]]>", "&#xD800;", "<li><p>"])
def test_broken_pages_of_any_length_are_read(part):
    begin = time.monotonic()
    main_text(part * 30_000)
    assert time.monotonic() - begin < 20


def test_rows_and_other_columns_stay(spark):
    rows = [(1, "old", "<p>é</p>", 5), (1, "old", "<p>é</p>", 5), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, text string, html string, `odd name` int")
    found = page_texts(pages)
    assert found.columns == ["page_id", "odd name", "text", "n_chars"]
    assert sorted(map(tuple, found.collect()), key=repr) == [(1, 5, "é", 1), (1, 5, "é", 1), (None, None, "", 0)]
    assert page_texts(pages.where("false")).count() == 0
