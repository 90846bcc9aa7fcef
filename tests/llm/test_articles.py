"""Extracting the main text of pages. All pages are made up for the tests."""

import pytest

from eventwide.llm.articles import main_texts, read_page

SCHEMA = "page_id long, url string, html string, host string, blocks int"

PAGES = {
    # Left-open tags, a script with a tag in a string, and references.
    '<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body><nav><ul>'
    '<li><a href="/a">menu</a></li></ul></nav><!-- ad --><div class="ad">Buy</div><article><h1>A &amp; B</h1><p><b>One'
    "\n  two.<br><p>Three&nbsp;four &lt;5</p></article><footer>&copy; us": ["A & B", "One two.", "Three four <5"],
    # An article with its own header, and comments that are articles.
    '<body class="has-sidebar"><header><h1>Site</h1></header><main><article><header><h2>Title</h2></header><p>Body '
    '<span class="ad">Ad</span>text.</p><aside>More</aside><form><p>Mail</p></form></article><section id="comments">'
    "<article><p>Nice!</p></article></section></main></body>": ["Title", "Body text."],
    # No element names the article.
    '<div class="siteHeader">Top</div><ul><li><a>x</a><li><a>y</a></ul><div><p>Just <a>a link</a> here.</p>'
    "<ul><li>item <i>one</i><li>two</ul></div><div class='cookie-notice'>OK?</div>": ["Just a link here.", "item one", "two"],
    # A form around everything, and an advert left open before the article.
    '<form><div id="page"><div class="ad">Ad<article><p>Text</p></article></div></form>': ["Text"],
    "plain": ["plain"],
    "": [],
    "<p>a < b and <": ["a < b and <"],
}


@pytest.mark.parametrize("html", PAGES)
def test_articles_of_single_pages(html):
    assert read_page(html)[0] == PAGES[html]


def page(number, *parts):
    return f"<body>{''.join(parts)}<div><p>Text number {number}, which is longer than all that the site repeats.</p></div></body>"


def test_repeated_containers_go_but_copied_articles_stay(spark):
    box, copy = "<div><p>Read our <i>other</i> news</p></div>", page(99, "<div><p>Said on page</p></div>")
    rows = [(i, f"http://a.org/{i}", page(i, box, "<p>A common line</p>")) for i in range(4)]
    rows += [(10 + i, f"http://b.org/{i}", page(i, box)) for i in range(2)]
    rows += [(20 + i, f"http://c.org/{i}", copy) for i in range(9)]
    rows += [(30, None, None), (31, "no host", page(1, box)), (31, "no host", page(1, box)), (32, "http://a.org/", "x " * 500_000)]
    table = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    got = {r.page_id: r for r in main_texts(table).collect()}
    text = "Text number {}, which is longer than all that the site repeats."
    assert [got[i].text for i in range(4)] == ["A common line\n" + text.format(i) for i in range(4)]
    assert [got[10 + i].text for i in range(2)] == ["Read our other news\n" + text.format(i) for i in range(2)]
    assert {got[20 + i].text for i in range(9)} == {"Said on page\n" + text.format(99)}
    assert (got[30].text, got[30].n_chars, got[32].n_chars) == ("", 0, 999_999)
    assert main_texts(table).count() == len(rows)
    assert main_texts(spark.createDataFrame([], SCHEMA)).collect() == []
