"""Extract the article text of web pages by minimum cut.

A page is a row of text blocks.  A small linear classifier gives each block its
log-odds of being content, which become capacities to the two terminals.
Neighbouring blocks are tied together, the more so the closer they sit in the
document tree.  The minimum cut labels all blocks at once, so a short paragraph
follows the text around it while a menu stays apart.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import slices
from tessera.session import ship_package

#: Elements that never hold article text, whatever is around them.
BOILERPLATE_TAGS = frozenset("head nav footer aside menu dialog button select textarea iframe noscript template svg object script style".split())
#: Words in class, id or role that mark boilerplate.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright dialog disqus footer form header login masthead menu modal nav navbar navigation newsletter notice notification pager pagination
    popup promo promotion recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe
    toolbar widget""".split()
)
#: Further words that may follow one of those in a name without changing what it marks, as in `share-buttons`.
LAYOUT_NAMES = frozenset(
    "area bar block box btn button buttons col column container content group inner item items links list outer panel section slot text title unit wrap wrapper".split()
)
#: Marks that stand even on the element with most of a page's prose.
READERS_NAMES = frozenset("comment comments disqus replies reply respond".split())
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements that end the block of text before them.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul""".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag that ends an open element of these names.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_NAME = re.compile(r"[a-z]+")

#: Log-odds of content by feature.
IN_ARTICLE, IN_BOILERPLATE, PROSE, SHORT, HEADING, ALL_LINKS = 5.0, -12.0, 1.5, -0.5, 1.0, -4.0
#: Tie between neighbouring blocks, and its further part for blocks of one parent.
ADJACENT, SAME_PARENT = 0.4, 0.6


class Block(NamedTuple):
    """Text with white space collapsed, its log-odds of content, and its parent element's number."""

    text: str
    odds: float
    parent: int


class _Element(NamedTuple):
    tag: str
    number: int
    article: bool
    hard: bool
    marks: tuple[int, ...]


def _marking(name: str) -> str | None:
    """The word by which a class, id or role marks boilerplate: its last, or its first if only words of layout follow."""
    words = _NAME.findall(name.lower())
    if words and words[-1] in BOILERPLATE_NAMES:
        return words[-1]
    return words[0] if words and words[0] in BOILERPLATE_NAMES and LAYOUT_NAMES.issuperset(words[1:]) else None


class _Blocks(HTMLParser):
    """Cuts a page into blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack = [_Element("", 0, False, False, ())]
        #: Text, log-odds without marks, place in the page and length of prose.
        self.found: list[tuple[str, float, _Element, int]] = []
        #: For each marked element whether more prose may overrule the mark.
        self.marks: list[bool] = []
        self.text: list[str] = []
        self.linked, self.links, self.count = 0, 0, 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            place = self.stack[-1]
            words, linked = text.count(" ") + 1, min(1.0, self.linked / len(text))
            odds = IN_ARTICLE * place.article + ALL_LINKS * linked + HEADING * (place.tag in ("h1", "h2", "h3"))
            odds += PROSE if words >= 10 else SHORT if words < 4 else 0.0
            self.found.append((text, odds, place, len(text) if words >= 10 and linked < 0.5 and not place.hard else 0))
        self.text, self.linked = [], 0

    def blocks(self) -> list[Block]:
        """The blocks with all their evidence.

        A mark is overruled if its element holds more than half of the prose,
        as a form around the whole page does, and no article lies outside it.
        """
        prose, articles = [0] * len(self.marks), [0] * len(self.marks)
        for _, _, place, size in self.found:
            for m in place.marks:
                prose[m] += size
                articles[m] += place.article and not place.hard
        total, all_articles = sum(size for *_, size in self.found), sum(p.article and not p.hard for _, _, p, _ in self.found)
        stands = [not weak or 2 * prose[m] <= total or articles[m] < all_articles for m, weak in enumerate(self.marks)]
        return [Block(t, odds + IN_BOILERPLATE * (p.hard or any(stands[m] for m in p.marks)), p.number) for t, odds, p, _ in self.found]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD and any(e.tag == "head" for e in self.stack):
            # The head's closing tag may be left out.
            self.handle_endtag("head")
        if tag in BLOCK_TAGS:
            self.end_block()
            if self.stack[-1].tag in _ENDS.get(tag, ()):
                self.stack.pop()
        elif tag == "br":
            self.text.append(" ")
        if tag in _VOID:
            return
        self.links += tag == "a"
        up = self.stack[-1]
        names = [n for key, value in attrs if key in ("class", "id", "role") and value for n in value.split()]
        opens = tag in ("article", "main") or "main" in names
        found = {m for n in names if (m := _marking(n))} if tag not in ("html", "body", "main") else set()
        # An article is no boilerplate because of what is wrapped around it.
        marks = () if opens and not up.article else up.marks
        if found or tag == "form" or (tag == "header" and not up.article):
            marks = (*marks, len(self.marks))
            self.marks.append(not found & READERS_NAMES)
        self.count += 1
        number = self.count if tag in BLOCK_TAGS and tag not in ("p", "li") else up.number
        self.stack.append(_Element(tag, number, up.article or opens, up.hard or tag in BOILERPLATE_TAGS, marks))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                self.links -= sum(e.tag == "a" for e in self.stack[depth:])
                del self.stack[depth:]
                break

    def handle_data(self, data: str) -> None:
        if self.stack[-1].tag not in ("script", "style"):
            self.text.append(data)
            self.linked += len(data.strip()) * (self.links > 0)


def page_blocks(html: str) -> list[Block]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks()


def label_blocks(blocks: list[Block]) -> list[bool]:
    """Which blocks are content, by the minimum cut."""
    ties: list[dict[int, float]] = [{} for _ in blocks]
    last_of: dict[int, int] = {}
    for i, block in enumerate(blocks):
        near = {i - 1: ADJACENT} if i else {}
        if (sibling := last_of.get(block.parent)) is not None:
            near[sibling] = near.get(sibling, 0.0) + SAME_PARENT
        for j, strength in near.items():
            ties[i][j] = ties[j][i] = strength
        last_of[block.parent] = i
    # A block whose odds outweigh all its ties keeps its side in every minimum
    # cut, so its neighbours' ties to it are ties to that terminal.
    content = [b.odds > 0 for b in blocks]
    open_blocks = {i for i, b in enumerate(blocks) if abs(b.odds) < sum(ties[i].values())}
    odds = {i: blocks[i].odds + sum(w if content[j] else -w for j, w in ties[i].items() if j not in open_blocks) for i in open_blocks}
    side = _source_side(odds, {i: {j: w for j, w in ties[i].items() if j in open_blocks} for i in open_blocks})
    return [i in side if i in open_blocks else c for i, c in enumerate(content)]


def _source_side(odds: dict[int, float], ties: dict[int, dict[int, float]]) -> set[int]:
    """Nodes still reachable from the source once the flow is at its maximum.

    Positive odds are capacity from the source, negative ones to the sink; the
    ties are changed to residual capacities.  Blocking flows by distance.
    """
    supply = {i: o for i, o in odds.items() if o > 0}
    demand = {i: -o for i, o in odds.items() if o < 0}
    while True:
        level = dict.fromkeys((i for i, s in supply.items() if s > 1e-9), 0)
        queue, met = deque(level), False
        while queue:
            i = queue.popleft()
            met |= demand.get(i, 0) > 1e-9
            for j, capacity in ties[i].items():
                if capacity > 1e-9 and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if not met:
            return set(level)
        edges = {i: iter(list(ties[i])) for i in level}
        for start in [i for i, d in level.items() if d == 0]:
            path = [start]
            while path and supply[start] > 1e-9:
                i = path[-1]
                if demand.get(i, 0) > 1e-9:
                    flow = min([supply[start], demand[i], *(ties[a][b] for a, b in zip(path, path[1:]))])
                    supply[start] -= flow
                    demand[i] -= flow
                    for a, b in zip(path, path[1:]):
                        ties[a][b] -= flow
                        ties[b][a] += flow
                    path, edges[start] = [start], iter(list(ties[start]))
                    continue
                step = next((j for j in edges[i] if ties[i][j] > 1e-9 and level.get(j) == level[i] + 1), None)
                if step is None:
                    path.pop()
                else:
                    path.append(step)


def article_text(html: str | None) -> str:
    """The text of the page's content blocks in page order, joined by spaces."""
    blocks = page_blocks(html or "")
    return " ".join(b.text for b, content in zip(blocks, label_blocks(blocks), strict=True) if content)


def add_article_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """The rows of `pages` with the article text of the whole html instead of the html.

    Null or empty html, and pages without an article, give an empty text.  An
    existing column of the new name is replaced.
    """
    ship_package(pages.sparkSession)
    kept = [c for c in pages.columns if c not in (html, text)]
    out = pages.select(*[F.col(f"`{c}`") for c in kept]).schema.add(text, "string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, html):
                texts = [article_text(page) for page in part.column(html).to_pylist()]
                columns = [part.column(c) for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], [*kept, text])

    return pages.select(*[F.col(f"`{c}`") for c in kept], html).mapInArrow(extract, out)


def page_articles(spark: SparkSession, tables: str) -> DataFrame:
    """The article text of every page of a tables folder, and its length in code points."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return add_article_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
