"""Main text of web pages from tag-path ratios.

Every piece of text stands at the end of a path of tags from the root.  In a page's article
the paths that carry paragraphs hold much text and punctuation in few pieces, while menus and
notices have short pieces with little punctuation.  For each path both are added up and divided
by its pieces.  The ratios are smoothed over neighbouring pieces, fused by multiplication and
compared with the page's mean, which selects content pieces.  The article is the innermost
<article> or <main> that holds nearly all of the selected text, or else the innermost container
that holds all of it.  It is returned whole, short headings included.

Parts named as menus, notices, sidebars, adverts or comments are left out first, inside the
article and beside it, however much prose they hold.  The names of what lies around the article
say nothing: a page may well stand in one large "widget".

A page is read once from start to end, and its elements know only their parents, so that time
and memory grow with its length, however deeply it is nested.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Markup: a comment or declaration, or a tag with its name and attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.DOTALL
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

RAW_TEXT = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "br", "img", "wbr",
}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "center"}
ARTICLES = {"article", "main"}
#: Elements closed by the start of one of their own kind, within the nearest list or table.
REPEATED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}
BORDERS = {"ul", "ol", "dl", "table"}
#: Elements that never hold article text.
ASIDE = {"head", "nav", "footer", "aside", "select", "button", "dialog", "menu", "svg", "template", "object", "canvas", "audio",
         "video", *RAW_TEXT}
#: Elements that are not judged by their names: ids of headings tell what the text is about.
UNNAMED = {"html", "body", "main", "h1", "h2", "h3", "h4", "h5", "h6"}
#: Words of class, id and role that name such parts.
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
#: Share of the selected text that an <article> or <main> must hold to be the article.
CONTAINED = 0.9
#: Text of so many characters with a full stop, question or exclamation mark counts as prose.
PROSE_CHARS = 60


class Element(NamedTuple):
    """An element of a page.  Others are named by their numbers in page order; 0 is the page itself."""

    tag: str
    parent: int
    #: Number of its path of tags.
    path: int
    #: The innermost element named as not article, up to this one; 0 if there is none.
    part: int
    aside: bool


class Piece(NamedTuple):
    """Text of one block and the element that it stands in."""

    text: str
    element: int


def text_pieces(html: str) -> tuple[list[Element], list[Piece]]:
    """A page's elements and the texts of its blocks, without those of elements that never hold an article's."""
    elements = [Element("", 0, 0, 0, False)]
    pieces: list[Piece] = []
    stack = [0]
    depths: defaultdict[str, list[int]] = defaultdict(list)
    paths: dict[tuple[int, str, bool], int] = {}
    words: list[str] = []
    at = 0

    def flush() -> None:
        text = " ".join(unescape("".join(words)).split())
        if text and not elements[stack[-1]].aside:
            pieces.append(Piece(text, stack[-1]))
        words.clear()

    def innermost(tags: set[str]) -> int:
        return max((depths[t][-1] for t in tags if depths[t]), default=0)

    def close(tags: set[str], borders: set[str]) -> None:
        depth = innermost(tags)
        if depth > innermost(borders):
            flush()
            for number in stack[depth:]:
                depths[elements[number].tag].pop()
            del stack[depth:]

    while (found := MARKUP.search(html, at)) is not None:
        words.append(html[at:found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                words.append(" ")
            continue
        if found[1]:
            close({tag}, set())
            continue
        close({"p"}, CONTAINERS | BORDERS)
        flush()
        if tag in REPEATED:
            close(REPEATED[tag], BORDERS)
        if tag == "body":
            close({"head"}, set())
        if tag in VOID:
            continue
        if tag in RAW_TEXT:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        named = {w for m in NAMES.finditer(found[3]) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
        # a heading block is part of the article that it stands in
        header = tag == "header" and not innermost(ARTICLES)
        apart = header or tag == "form" or (tag not in UNNAMED and bool(named & ASIDE_NAMES))
        above = elements[stack[-1]]
        # a part named so has ratios of its own
        path = paths.setdefault((above.path, tag, apart), len(paths) + 1)
        number = len(elements)
        elements.append(Element(tag, stack[-1], path, number if apart else above.part, above.aside or tag in ASIDE))
        depths[tag].append(len(stack))
        stack.append(number)
    words.append(html[at:])
    flush()
    return elements, pieces


def article_parts(elements: list[Element], pieces: list[Piece]) -> set[int]:
    """The parts that the article stands in, from the page (0) inwards.

    An <article> or <main> outside all named parts settles it, and so does a single one inside of
    them.  Otherwise the way leads from the page into the part with most prose, until one has
    prose of its own.
    """
    within = [False] * len(elements)
    for n, e in enumerate(elements[1:], 1):
        within[n] = within[e.parent] or elements[e.parent].tag in ARTICLES
    filled = {p.element for p in pieces}
    for n in range(len(elements) - 1, 0, -1):
        if n in filled:
            filled.add(elements[n].parent)
    marked = [e.part for n, e in enumerate(elements) if e.tag in ARTICLES and n in filled and e.part != n and not within[n]]
    if 0 in marked:
        return {0}
    outer = lambda part: elements[elements[part].parent].part
    if len(marked) == 1:
        home = marked[0]
    else:
        prose = [len(p.text) if len(p.text) >= PROSE_CHARS and re.search(r"[.!?\u3002]", p.text) else 0 for p in pieces]
        own = defaultdict(int)
        for piece, size in zip(pieces, prose if any(prose) else [len(p.text) for p in pieces]):
            own[elements[piece.element].part] += size
        total, largest = defaultdict(int, own), {}
        for part in sorted({e.part for e in elements} - {0}, reverse=True):
            total[outer(part)] += total[part]
            if total[part] >= total[largest.get(outer(part), -1)]:
                largest[outer(part)] = part
        home = 0
        while not own[home] and home in largest:
            home = largest[home]
    around = {0}
    while home:
        around.add(home)
        home = outer(home)
    return around


def content_pieces(elements: list[Element], pieces: list[Piece]) -> list[bool]:
    """Which pieces stand at content paths, by smoothed and fused ratios of their path.

    Neighbours do not lend their ratio across the border of a part named as not article.
    """
    chars, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    paths = [elements[p.element].path for p in pieces]
    for path, (text, _) in zip(paths, pieces):
        chars[path] += len(text)
        marks[path] += sum(map(text.count, ".,;:!?"))
        count[path] += 1
    part = [elements[p.element].part for p in pieces]
    before = [max(i - 1, 0) if part[max(i - 1, 0)] == part[i] else i for i in range(len(pieces))]
    after = [i + 1 if part[i + 1:i + 2] == [part[i]] else i for i in range(len(pieces))]

    def smoothed(total: dict[int, int]) -> list[float]:
        ratio = [total[p] / count[p] for p in paths]
        return [(ratio[a] + 2 * r + ratio[b]) / 4 for a, r, b in zip(before, ratio, after)]

    fused = [c * (1 + m) for c, m in zip(smoothed(chars), smoothed(marks))]
    limit = sum(fused) / len(fused) / 2
    return [f >= limit for f in fused]


def main_text(html: str | None) -> str:
    """The article's text, blocks joined by one space; empty for a null page or one without text."""
    elements, pieces = text_pieces(html or "")
    if not pieces:
        return ""
    around = article_parts(elements, pieces)
    pieces = [p for p in pieces if elements[p.element].part in around]
    held, last = [0] * len(elements), list(range(len(elements)))
    for piece, content in zip(pieces, content_pieces(elements, pieces)):
        held[piece.element] += len(piece.text) if content else 0
    for n in range(len(elements) - 1, 0, -1):
        parent = elements[n].parent
        held[parent] += held[n]
        last[parent] = max(last[parent], last[n])
    # markup that names the article settles how far it reaches
    named = [n for n, e in enumerate(elements) if e.tag in ARTICLES and held[n] >= CONTAINED * held[0]]
    whole = [n for n, e in enumerate(elements) if (e.tag in CONTAINERS or not e.tag) and held[n] == held[0]]
    root = max(named or whole)
    return " ".join(p.text for p in pieces if root <= p.element <= last[root])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text`` and ``n_chars`` (its code points); other columns stay."""
    rest = [c for c in pages.columns if c != "html"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(texts, pa.string())], [*rest, "text"])

    kinds = "".join(f"`{n}` {t}, " for n, t in pages.dtypes if n != "html")
    return pages.mapInArrow(run, f"{kinds}text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
