"""The main text of web pages, without menus, adverts, comments and other boilerplate.

A page is cut into blocks of text. What a block looks like and which elements it lies in
say what it would cost to call it boilerplate or content; neighbouring blocks, and blocks
of the same parent, cost something if they are called differently. A minimum cut through
this graph gives the cheapest choice for the page as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from placeflow.llm.common import read, slices
from placeflow.llm.min_cut import minimum_cut

#: Elements that begin a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li "
    "main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split()
)
#: Elements whose text is not shown, or is no text of the page.
MUTED = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object option script select "
    "style svg template textarea title video".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SPACED = frozenset(("br", "td", "th", "img", "input"))
#: An element of the first kind ends where one of the second kind begins.
ENDS_BEFORE = {
    "li": {"li"}, "tr": {"tr", "tbody", "tfoot"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
    "option": {"option"}, "title": BLOCKS, "p": BLOCKS,
}

FIRM_BOILERPLATE, BOILERPLATE, UNKNOWN, CONTENT = -2, -1, 0, 1
TAG_HINTS = {
    "nav": FIRM_BOILERPLATE, "aside": FIRM_BOILERPLATE, "footer": FIRM_BOILERPLATE,
    "menu": FIRM_BOILERPLATE, "search": FIRM_BOILERPLATE, "dialog": FIRM_BOILERPLATE,
    "header": BOILERPLATE, "form": BOILERPLATE, "article": CONTENT, "main": CONTENT,
}
ROLE_HINTS = {
    "navigation": FIRM_BOILERPLATE, "complementary": FIRM_BOILERPLATE, "search": FIRM_BOILERPLATE,
    "contentinfo": FIRM_BOILERPLATE, "dialog": FIRM_BOILERPLATE, "alertdialog": FIRM_BOILERPLATE,
    "alert": FIRM_BOILERPLATE, "banner": BOILERPLATE, "form": BOILERPLATE,
    "main": CONTENT, "article": CONTENT,
}
#: Words in class names and ids that mark boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense alert banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies copyright disclaimer disqus footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup "
    "promo promoted promotion recommended related replies respond search share sharing sidebar "
    "signup skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Words that mark content, unless a word for boilerplate stands beside them.
CONTENT_NAMES = frozenset("article articlebody content entry main post story".split())
#: Names such as "has-sidebar" say what the page has, not what the element is.
ABOUT_LAYOUT = frozenset("has with without no layout page wrapper container".split())

#: What calling a block boilerplate costs more than calling it content.
HINT_COSTS = {FIRM_BOILERPLATE: -10_000, BOILERPLATE: -10_000, CONTENT: 60}
BASE_COST, WORD_COST, MOST_WORDS, SENTENCE_COST = 4, 1, 30, 6
LINK_COST, NOTICE_COST, OUTSIDE_COST = -40, -25, -40
#: What it costs to call two blocks differently that follow each other, divided by
#: their distance in the page's tree, and two blocks next to each other in one parent.
NEIGHBOUR_COST, SIBLING_COST = 8, 4

_NAME = re.compile(r"[A-Za-z][a-z]*")
_SENTENCE_ENDS = (".", "!", "?", "…", ":", "。", "！", "？", '."', ".”", ".)")


def _name_hint(names: str) -> int:
    """What class names or an id say about an element."""
    found = UNKNOWN
    for name in names.split():
        words = {w.lower() for w in _NAME.findall(name)}
        if words & ABOUT_LAYOUT and len(words) > 1:
            continue
        if words & CONTENT_NAMES and not words & {"comment", "comments", "related"}:
            found = found or CONTENT
        elif words & BOILERPLATE_NAMES:
            return FIRM_BOILERPLATE if len(words) == 1 else BOILERPLATE
    return found


class PageBlocks(HTMLParser):
    """The blocks of a page: ``texts``, and for each text how much of it is link text
    (``linked``), the hint of the elements around it, and the path to its parent."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.linked: list[int] = []
        self.hints: list[int] = []
        self.parents: list[tuple[int, int]] = []
        self.has_article = False
        # Open elements: name, hint, whether muted, number, depth among blocks.
        self.open: list[tuple[str, int, bool, int, int]] = [("", UNKNOWN, False, 0, 0)]
        self.numbered = 0
        self.link_level = 0
        self.parts: list[str] = []
        self.link_chars = 0

    def read(self, html: str) -> PageBlocks:
        # A tag that the end of the page cuts off is no text.
        last = html.rfind("<")
        if last >= 0 and ">" not in html[last:] and re.match("/?[A-Za-z]", html[last + 1 : last + 3]):
            html = html[:last]
        self.feed(html)
        self.close()
        self.end_block()
        return self

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                _, hint, _, number, depth = self.open[-1]
                self.texts.append(text)
                self.linked.append(self.link_chars)
                self.hints.append(hint)
                self.parents.append((number, depth))
            self.parts = []
            self.link_chars = 0

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.parts.append(data)
            if self.link_level:
                self.link_chars += len(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.link_level = len(self.open)
            return
        if tag in SPACED:
            self.parts.append(" ")
            return
        block = tag in BLOCKS
        if not block and tag not in MUTED:
            return
        if block:
            self.end_block()
        while tag in ENDS_BEFORE.get(self.open[-1][0], ()):
            self.pop()
        if tag in VOID:
            return
        _, hint, muted, _, depth = self.open[-1]
        if block:
            hint = self.hint(tag, dict(attrs), hint)
        self.numbered += 1
        self.open.append((tag, hint, muted or tag in MUTED, self.numbered, depth + block))

    def hint(self, tag: str, attrs: dict[str, str | None], around: int) -> int:
        """What is known about an element's text, given the hint ``around`` it."""
        own = TAG_HINTS.get(tag, UNKNOWN)
        if tag not in ("html", "body"):
            if "hidden" in attrs or attrs.get("aria-hidden") == "true":
                return FIRM_BOILERPLATE
            named = _name_hint(f"{attrs.get('class') or ''} {attrs.get('id') or ''}")
            own = min(own, named) if min(own, named) < 0 else own
            own = own or ROLE_HINTS.get(attrs.get("role") or "", UNKNOWN) or named
        article = own == CONTENT and (tag in ("article", "main") or "role" in attrs)
        if around == FIRM_BOILERPLATE or (around == BOILERPLATE and not article):
            return min(own, around)
        if tag == "header" and around == CONTENT:
            return around
        self.has_article |= article
        return own or around

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link_level = 0
        elif tag in BLOCKS or tag in MUTED:
            if tag in BLOCKS:
                self.end_block()
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] == tag:
                    while len(self.open) > at:
                        self.pop()
                    break

    def pop(self) -> None:
        self.open.pop()
        if self.link_level > len(self.open):
            self.link_level = 0


def block_cost(text: str, link_chars: int, hint: int, outside: bool) -> int:
    """What calling a block boilerplate costs more than calling it content.

    ``outside``: the page has an article, and the block isn't in it.
    """
    if hint in HINT_COSTS:
        return HINT_COSTS[hint]
    words = text.count(" ") + 1
    cost = BASE_COST + WORD_COST * min(words, MOST_WORDS)
    cost += SENTENCE_COST if text.endswith(_SENTENCE_ENDS) else 0
    cost += LINK_COST * min(link_chars, len(text)) // len(text)
    cost += NOTICE_COST if "©" in text[:200] else 0
    return cost + (OUTSIDE_COST if outside else 0)


def content_blocks(html: str) -> list[str]:
    """The blocks of a page's main text, in page order."""
    page = PageBlocks().read(html)
    costs = [
        block_cost(text, linked, hint, page.has_article)
        for text, linked, hint in zip(page.texts, page.linked, page.hints, strict=True)
    ]
    edges: dict[tuple[int, int], int] = {}
    last_in: dict[int, int] = {}
    for i, (parent, depth) in enumerate(page.parents):
        if i:
            before, depth_before = page.parents[i - 1]
            apart = 1 if before == parent else 1 + abs(depth - depth_before)
            edges[i - 1, i] = NEIGHBOUR_COST // apart
        if parent in last_in:
            key = last_in[parent], i
            edges[key] = edges.get(key, 0) + SIBLING_COST
        last_in[parent] = i
    keep = minimum_cut(costs, edges)
    return [text for text, kept in zip(page.texts, keep, strict=True) if kept]


def main_text(pages: DataFrame) -> DataFrame:
    """Pages with their main text in place of their HTML.

    ``text`` holds the kept blocks of ``html``, joined by line feeds, with character
    references decoded and white space inside a block turned into one space; ``n_chars``
    is its length. A null or empty page, or one of nothing but boilerplate, has an empty
    text. All other columns stay; columns named ``text`` or ``n_chars`` are replaced.
    Repeated rows are read each on its own. An empty table gives no rows. Each page is
    read where it lies, whole and without a shuffle.
    """
    others = pages.drop("html", "text", "n_chars")
    kept = others.columns
    schema = T.StructType(
        [*others.schema.fields, T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = ["\n".join(content_blocks(x)) if x else "" for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept]
                + [pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())],
                [*kept, "text", "n_chars"],
            )

    return pages.select(*kept, "html").mapInArrow(extract, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every landed web page."""
    return main_text(read(spark, data_dir, "pages").select("page_id", "url", "html"))
