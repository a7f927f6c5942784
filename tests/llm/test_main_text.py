"""The main text of made-up pages of several layouts."""

from __future__ import annotations

import pytest

from hitrank.llm.main_text import extract_text, main_text

LONG = "A long paragraph, with commas, and more words that make it look like the text of an article."
MENU = '<div id="x1"><a href="/">Home</a> <a href="/a">News</a> <a href="/b">Sport</a></div>'

PAGES = {
    "article element": (
        f'<head><title>T</title><script>var a="</p>";</script></head><nav><ul><li><a href="/a">A</a></li></ul></nav><div class="ad">Buy, buy.</div>'
        f"<article><h1>Title</h1><p><b>First&amp;<br>line.<p>{LONG}</p><p>End.</p></article><footer>&copy; us</footer>",
        ["Title", "First& line.", LONG, "End."],
    ),
    "plain containers": (
        f'{MENU}<div class="wrap"><h1>Title</h1><div><p>{LONG}</p><p>Short.</p><h2>More</h2><p>{LONG}</p></div>'
        f'<div class="comments"><p>{LONG * 5}</p></div><div>Copyright</div></div>',
        ["Title", LONG, "Short.", "More", LONG],
    ),
    "sections, form and comments": (
        f"<main><section><p>{LONG}</p></section><section><p>Tiny.</p></section><aside>Side</aside><form><label>Mail</label><input></form>"
        f'<section id="comments"><article class="comment"><p>{LONG * 4}</p></article></section></main>',
        [LONG, "Tiny."],
    ),
    "headers and notices": (
        '<header><h1>Site</h1></header><div class="cookie-notice"><p>We use cookies, yes, really, here.</p></div>'
        "<article><header><h1>Title</h1></header><div><p>x, <a href=/q>y</a>\n z<!-- a > b --></p></div><footer>By me</footer></article>",
        ["Title", "x, y z"],
    ),
    "a whole page in a form": (f'<form id="main"><div><p>{LONG}</p><p>{LONG}</p></div></form>', [LONG, LONG]),
    "open tags": ("<p>One.<p>Two &lt;b&gt;<ul><li>a<li>b</ul><table><tr><td>x<td>y</table>", ["One.", "Two <b>", "a", "b", "x", "y"]),
    "broken markup": ('<p>a < b and c > d <a href="x>y</p>', ["a < b and c > d y"]),
    "no markup": ("just text", ["just text"]),
    "open comment": ("<div><p>hi <!-- no end <p>there", ["hi"]),
    "nothing but a script": ("<script>x</script>", []),
}


@pytest.mark.parametrize("layout", PAGES)
def test_only_the_article_stays(layout):
    html, blocks = PAGES[layout]
    assert main_text(html).split("\n\n") == (blocks or [""])


def test_every_row_keeps_its_other_columns(spark):
    very_long = "<article>" + f"<p>{LONG}</p>" * 20_000 + "</article>"
    rows = [(1, None, "old"), (1, None, "old"), (None, "", "old"), (2, very_long, "old")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = extract_text(pages)
    assert found.columns == ["page_id", "text"]
    assert sorted((r["page_id"] or 0, len(r["text"])) for r in found.collect()) == [(0, 0), (1, 0), (1, 0), (2, 20_000 * (len(LONG) + 2) - 2)]
    assert extract_text(pages.limit(0)).collect() == []
