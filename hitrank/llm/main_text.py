"""The main text of a web page, found by scoring its tree.

Every paragraph passes points to the elements around it: one for itself, one
a comma, and up to three for its length.  The parent gets all of them,
those further up ever fewer.  An element's points shrink by the share of its
text that lies in links.  The best element is the container of the article,
and those of its siblings that read like text are kept with it.  Parts whose
tag, role or name says that they are no article text never take part.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from hitrank.llm.batches import bounded

_MARKUP = re.compile(
    r"""<(?:
        (?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>
        |!--(?:-?>|.*?(?:--!?>|\Z))
        |[!?/][^>]*(?:>|\Z)
    )""",
    re.DOTALL | re.VERBOSE,
)
_NAMES = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style|href)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.IGNORECASE)
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: What follows the start tag is text, up to the end tag.
RAW = frozenset("script style textarea title noscript iframe noembed noframes xmp".split())

#: Elements without article text.
DROPPED = frozenset("nav footer aside button select datalist dialog menu head template object canvas svg audio video map".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar toolbar form".split())

#: Words in a class or id that name such parts.
DROPPED_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices notification notifications alert overlay "
    "pager pagination popup promo promos promotion recommended recommendations related replies reply respond share sharing sidebar signup "
    "social sponsor sponsored sponsors subscribe subscription teaser teasers toolbar topbar trending widget widgets".split()
)
ARTICLE_NAMES = frozenset("article content entry main post story text body".split())

#: A start tag ends an open element of these, up to the element that holds them.
ENDED_BY = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset("p pre li dd dt td th blockquote figcaption caption summary".split())


def is_dropped_name(value: str) -> bool:
    """Whether classes or an id name a part that is no article text, such as ``site-header`` or ``adBox``."""
    found = False
    for name in value.split():
        words = [w.lower() for w in _WORD.findall(name)]
        if not words or words[0] in ("has", "with", "no", "without"):
            continue
        if len(words) == 1 and words[0] in ARTICLE_NAMES:
            return False
        found |= words[0] in DROPPED_NAMES or words[-1] in DROPPED_NAMES
    return found


class Page:
    """The elements of one page that bear blocks, and the blocks in page order."""

    def __init__(self, html: str) -> None:
        self.tags, self.parents, self.dropped = ["#page"], [-1], [False]
        self.blocks: list[tuple[int, str, int, int]] = []  # element, text, characters in links, links
        self._open = [0]
        self._parts: list[str] = []
        self._linked = self._links = 0
        self._link = 0  # how many elements were open when the current link began
        self._read(html)

    def _read(self, html: str) -> None:
        place = 0
        while match := _MARKUP.search(html, place):
            self._text(html[place : match.start()])
            place = match.end()
            if match["tag"]:
                tag = match["tag"].lower()
                if match["end"]:
                    self._end(tag)
                else:
                    self._start(tag, match["attributes"])
                    if tag in RAW:
                        end = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(html, place)
                        place = end.start() if end else len(html)
        self._text(html[place:])
        self._flush()

    def _text(self, raw: str) -> None:
        if raw and not self.dropped[self._open[-1]]:
            text = unescape(raw) if "&" in raw else raw
            self._parts.append(text)
            if self._link:
                self._linked += len(text.strip())

    def _flush(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            if text:
                self.blocks.append((self._open[-1], text, min(self._linked, len(text)), self._links))
            self._parts = []
        self._linked = self._links = 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._parts.append(" ")
        if tag in BLOCKS:
            self._flush()
            # No block lies in a paragraph, so it ends one that is still open.
            self._close(("p",), ("div", "article", "section", "td", "th", "li", "blockquote", "body"))
            if tag in ENDED_BY:
                self._close(*ENDED_BY[tag])
        if tag in VOID:
            return
        found = {k.lower(): a or b or c or "" for k, a, b, c in _NAMES.findall(attributes)} if attributes else {}
        if tag == "a":
            self._link = len(self._open) if "href" in found else 0
            self._links += "href" in found
        dropped = self.dropped[self._open[-1]] or self._is_dropped(tag, found)
        if tag in BLOCKS or dropped and tag not in RAW:
            if dropped and not self.dropped[self._open[-1]] and tag not in BLOCKS:
                self._parts.append(" ")
            self.tags.append(tag)
            self.parents.append(self._open[-1])
            self.dropped.append(dropped)
            self._open.append(len(self.tags) - 1)

    def _is_dropped(self, tag: str, found: dict[str, str]) -> bool:
        if tag in ("html", "body", "main"):
            return False
        if tag in DROPPED or "hidden" in found or found.get("aria-hidden") == "true" or _HIDDEN.search(found.get("style", "")):
            return True
        around = {self.tags[i] for i in self._open}
        if tag == "header":
            return not around & {"article", "main"}  # an article's own header has its title
        return found.get("role", "").lower() in DROPPED_ROLES or any(is_dropped_name(found.get(k, "")) for k in ("class", "id"))

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link = 0
        if tag in BLOCKS and not self.dropped[self._open[-1]]:
            self._flush()
        self._close((tag,), ("td", "th", "article") if tag not in ("table", "tr", "td", "th", "article", "body", "html") else ())

    def _close(self, tags: tuple[str, ...], within: tuple[str, ...]) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` holds it off."""
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[depth]]
            if tag in tags:
                del self._open[depth:]
                if self._link > depth:
                    self._link = 0
                return
            if tag in within:
                return

    def article(self) -> list[str]:
        """The blocks of the article, in page order."""
        n = len(self.tags)
        chars, linked, links, points, prose = [0] * n, [0] * n, [0] * n, [0.0] * n, [False] * n
        for element, text, in_links, n_links in self.blocks:
            worth = 1 + text.count(",") + min(len(text) // 100, 3)
            is_paragraph = self.tags[element] in PARAGRAPHS
            level = 0 if is_paragraph else 1
            while element >= 0:
                chars[element] += len(text)
                linked[element] += in_links
                links[element] += n_links
                prose[element] |= is_paragraph and 2 * in_links < len(text)
                if level:
                    points[element] += worth / (1, 2, 6, 9)[min(level, 4) - 1]
                level += 1
                element = self.parents[element]

        def is_menu(i: int) -> bool:
            return links[i] > 2 and 2 * linked[i] > chars[i] and self.tags[i] not in PARAGRAPHS

        # A form is left out with its text, but some pages lie in one as a whole.
        gone = [False] * n
        for i in range(1, n):
            is_form = self.tags[i] in ("form", "fieldset") and 2 * chars[i] < chars[0]
            gone[i] = gone[self.parents[i]] or is_form or is_menu(i)
        score = [0.0 if gone[i] or not chars[i] else points[i] * (1 - linked[i] / chars[i]) for i in range(n)]
        best = max(range(n), key=score.__getitem__)
        if not score[best]:
            return []
        # Sections of one article belong together.
        around = best
        while around > 0 and self.tags[around] not in ("article", "main"):
            around = self.parents[around]
        kept = {around if around > 0 else best}
        if around <= 0:
            for i in range(1, n):
                if self.parents[i] == self.parents[best] and not gone[i] and chars[i] and 4 * linked[i] < chars[i]:
                    if prose[i] or score[i] >= 0.2 * score[best]:
                        kept.add(i)
        inside = [False] * n
        for i in range(n):
            inside[i] = not gone[i] and (i in kept or i > 0 and inside[self.parents[i]])
        return [text for element, text, _, _ in self.blocks if inside[element]]


def main_text(html: str | None) -> str:
    """The article of a page: blocks in page order with an empty line between them, or an empty text."""
    return "\n\n".join(Page(html).article()) if html else ""


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the main text of the whole page; other columns stay as they are.

    Pages without html, or without text of their own, have an empty ``text``.
    A column ``text`` that exists already is replaced.  Repeated rows give
    repeated results.
    """
    others = [c for c in pages.columns if c not in ("html", "text")]

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "html"):
            texts = pa.array(map(main_text, batch.column("html").to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), texts], [*others, "text"])

    schema = "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in others)
    return pages.select(*others, "html").mapInArrow(extract, f"{schema}text string")
