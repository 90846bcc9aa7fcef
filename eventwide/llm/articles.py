"""Extracting the main text of web pages, without what a site repeats around it.

Each page is read once. Elements whose tag, role or class says that they are no part of the article (menus,
footers, adverts, forms, reader comments) are left out at once. What a site builds without such names is
found by counting: the text of each remaining container is hashed, and where a host repeats it on several
pages beside other, longer text, it belongs to the site's template and is deleted from all of them.
A copied article is no template: its pages have no longer text beside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwide.llm.staging import written
from eventwide.llm.urls import host_of

# Elements that flow within a line of text. All others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q ruby rb rp rt s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are never part of an article's text.
LEFT_OUT = frozenset(
    "head title script style noscript template nav aside footer iframe object svg canvas audio video map "
    "button select textarea datalist menu dialog".split()
)
# Left out unless the article lies inside; a header inside an article is its own.
AROUND = frozenset(("form", "header"))
_IN_HEAD = frozenset("title meta link style script base noscript template".split())
# An element of these ends one of the same tag that was left open.
_ITEMS = frozenset("li dt dd td th tr option".split())
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr tbody thead blockquote pre html body article main".split())

# Words in a class, id or role that mark parts beside the article, even where those have articles of their own.
BESIDE = frozenset(
    "comment comments disqus discussion replies respond related recommended recommendations nav navbar navigation menu "
    "breadcrumb breadcrumbs footer sidebar pagination pager complementary contentinfo teaser teasers".split()
)
# Words that mark them unless the article lies inside.
MARKED = frozenset(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo promotion banner cookie cookies "
    "consent gdpr notice notices popup modal overlay newsletter subscribe subscription signup login share sharing social "
    "search toolbar widget form dialog alert hidden".split()
)
# A class of only these words is the page's header.
_HEADER = frozenset("header site page main top global masthead".split())
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class _Element:
    __slots__ = ("tag", "beside", "marked", "lo", "hi", "block", "end")

    def __init__(self, tag: str, names: set[str], hidden: bool, at: int, block: int):
        self.tag = tag
        self.beside = bool(names & BESIDE)
        self.marked = hidden or bool(names & MARKED) or ("header" in names and names <= _HEADER)
        self.lo, self.hi, self.block, self.end = at, None, block, None

    def holds(self, other: _Element) -> bool:
        return self is not other and self.lo <= other.lo and other.hi <= self.hi and self.block <= other.block


def _names(attributes: list[tuple[str, str | None]]) -> tuple[set[str], bool]:
    """The words of an element's classes, id and role, and whether it is hidden.

    Classes that begin with ``has``, ``with`` or ``no`` tell about the page, not the element.
    """
    names: set[str] = set()
    hidden = False
    for name, value in attributes:
        if name in ("class", "id", "role"):
            for one in (value or "").split():
                words = [w.lower() for w in _WORD.findall(one)]
                if words and words[0] not in ("has", "with", "no"):
                    names.update(words)
        elif name == "hidden" or (name == "style" and _HIDDEN.search(value or "")):
            hidden = True
    return names, hidden


class _Page(HTMLParser):
    """The text pieces of a page, each with its block's number, and the elements around them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.pieces: list[str] = []
        self.blocks: list[int] = []
        self.linked: list[bool] = []
        self.block = 0
        self.links = 0
        self.elements: list[_Element] = []
        self.open: list[_Element] = []
        self.feed(html)
        self.close()
        self._close_from(0)

    def _close_from(self, place: int) -> None:
        for element in self.open[place:]:
            element.hi, element.end = len(self.pieces), self.block
        del self.open[place:]

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.block += 1
            if self.open and self.open[-1].tag == "p":
                self._close_from(-1)
            if tag in _ITEMS and self.open and self.open[-1].tag == tag:
                self._close_from(-1)
            if self.open and self.open[-1].tag == "head" and tag not in _IN_HEAD:
                self._close_from(-1)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.links += 1
        if tag in VOID:
            return
        names, hidden = _names(attrs)
        # Plain lines and paragraphs need no record: they go or stay with what holds them.
        if names or hidden or not (tag in INLINE or (tag in _PROSE and tag not in ("article", "main"))):
            element = _Element(tag, names, hidden, len(self.pieces), self.block)
            self.elements.append(element)
            self.open.append(element)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.block += 1
        elif tag == "a":
            self.links = max(0, self.links - 1)
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place].tag == tag:
                self._close_from(place)
                break
            if tag in INLINE or tag == "p":
                # A line's end tag closes nothing beyond its block.
                if self.open[place].tag not in INLINE:
                    break
        if tag not in INLINE:
            self.block += 1

    def handle_data(self, data):
        self.pieces.append(data)
        self.blocks.append(self.block)
        self.linked.append(self.links > 0)


def _spans(elements: list[_Element], size: int) -> np.ndarray:
    """Which pieces lie in at least one of the elements."""
    change = np.zeros(size + 1, np.int64)
    for e in elements:
        change[e.lo] += 1
        change[e.hi] -= 1
    return np.cumsum(change[:-1]) > 0


def _left_out(page: _Page) -> tuple[np.ndarray, list[_Element]]:
    """Which pieces are no part of the article, and the elements that may hold it."""
    beside = [e for e in page.elements if e.tag in LEFT_OUT or (e.beside and e.tag not in ("html", "body", "main"))]
    size = len(page.pieces)
    out = _spans(beside, size)
    roots = [e for e in page.elements if e.tag in ("article", "main") and e.lo < e.hi and not out[e.lo : e.hi].all()]
    first = next((e for e in roots if e.tag == "article" and not e.marked), None) or next(iter(roots), None)
    weak = []
    for e in page.elements:
        if (e.marked or e.tag in AROUND) and e is not first and e.tag not in ("html", "body", "main"):
            inside = first is not None and first.holds(e)
            if not (first is not None and e.holds(first)) and not (inside and e.tag == "header" and not e.marked):
                weak.append(e)
    if first is None:
        # Lists of nothing but links are menus where no element names the article.
        for e in page.elements:
            if e.tag in ("ul", "ol", "div", "table", "section"):
                links = [bool(t.strip()) and linked for t, linked in zip(page.pieces[e.lo : e.hi], page.linked[e.lo : e.hi])]
                texts = sum(bool(t.strip()) for t in page.pieces[e.lo : e.hi])
                if texts > 1 and sum(links) == texts:
                    weak.append(e)
    out |= _spans(weak, size)
    kept = [e for e in roots if e.tag == "article"] or roots
    if kept:
        out |= ~_spans(kept, size)
    return out, kept


def read_page(html: str | None) -> tuple[list[str], list[tuple[int, int | None, int, int]]]:
    """The article's blocks of text, and the containers among them.

    A container is ``(its hash, the longest block beside it, first block, end)``. The second is a hash too,
    and null where the container has the longest block itself.
    """
    page = _Page(html or "")
    if not page.pieces:
        return [], []
    out, roots = _left_out(page)
    lines: dict[int, list[str]] = {}
    for text, block, gone in zip(page.pieces, page.blocks, out):
        if not gone:
            lines.setdefault(block, []).append(text)
    found = [(block, " ".join("".join(texts).split())) for block, texts in lines.items()]
    found = [(block, text) for block, text in found if text]
    texts = [text for _, text in found]
    numbers = np.array([block for block, _ in found], np.int64)
    hashes = np.array([xxhash.xxh3_64_intdigest(t) for t in texts], np.uint64).view(np.int64)
    by_length = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    containers = []
    for e in page.elements:
        if e.tag in INLINE or e in roots:
            continue
        lo, hi = (int(i) for i in np.searchsorted(numbers, (e.block, e.end + 1)))
        if lo == hi:
            continue
        beside = None
        if not lo <= by_length[0] < hi:
            beside = int(hashes[by_length[0]])
        digest = xxhash.xxh3_64_intdigest(e.tag.encode() + hashes[lo:hi].tobytes())
        containers.append((int(np.uint64(digest).view(np.int64)), beside, lo, hi))
    return texts, containers


_CONTAINER = pa.struct([("subtree", pa.int64()), ("beside", pa.int64()), ("lo", pa.int32()), ("hi", pa.int32())])
_COLUMNS = "page_id bigint, url string, host string, blocks array<string>, containers array<struct<subtree:bigint,beside:bigint,lo:int,hi:int>>"


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        read = [read_page(html.as_py()) for html in batch.column(3)]
        containers = [[dict(zip(("subtree", "beside", "lo", "hi"), c)) for c in found] for _, found in read]
        yield pa.RecordBatch.from_arrays(
            [
                *batch.columns[:3],
                pa.array([texts for texts, _ in read], pa.list_(pa.string())),
                pa.array(containers, pa.list_(_CONTAINER)),
            ],
            names=["page_id", "url", "host", "blocks", "containers"],
        )


def main_texts(pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages(page_id, url, html)``.

    Blocks of text come in page order, one a line, each with its white space as single blanks and character
    references decoded. A container goes where its host repeats it beside ``min_pages`` different, longer
    texts. Pages without a host share no template. A null or empty page has an empty text.
    """
    rows = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), host_of(F.col("url").cast("string")).alias("host"), F.col("html").cast("string")
    )
    read = written(rows.mapInArrow(_read, _COLUMNS).withColumn("row", F.monotonically_increasing_id()), "pages")
    nested = (F.size("containers") > 0) & (F.col("host") != "")
    containers = read.where(nested).select("row", "host", F.inline("containers"))
    template = (
        containers.where("beside is not null").groupBy("host", "subtree").agg(F.count_distinct("beside").alias("pages"))
        .where(F.col("pages") >= min_pages).select("host", "subtree")
    )
    gone = containers.join(template, ["host", "subtree"]).groupBy("row").agg(F.collect_set(F.struct("lo", "hi")).alias("gone"))
    stays = "filter(blocks, (b, i) -> not exists(gone, g -> i >= g.lo and i < g.hi))"
    cleaned = read.where(nested).join(gone, "row", "left").withColumn(
        "blocks", F.when(F.col("gone").isNull(), F.col("blocks")).otherwise(F.expr(stays))
    )
    columns = ["page_id", "url", F.array_join("blocks", "\n").alias("text")]
    texts = read.where(~nested).select(*columns).union(cleaned.select(*columns))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
