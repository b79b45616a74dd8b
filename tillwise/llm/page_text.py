"""Main text of web pages by site style trees.

All pages of a host are merged into one tree of style nodes: elements with the
same tag, class and role under the same parents.  A node whose text and layout
vary from page to page carries content; one that repeats itself is part of the
site's frame.  Both are measured as entropy over pages that differ in their main
text, so that one article under many addresses counts once, and branches below a
limit are cut from each page.  Elements whose tag, class or role names them as frame (menus, footers, adverts, comments ...) need no
statistics, and neither does anything outside ``<article>`` or ``<main>`` if a page has one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.storage import WorkFolder
from tillwise.llm.text_arrays import pieces

FRAME_TAGS = frozenset("head script style noscript template button select textarea "
                       "input iframe object svg canvas dialog menu".split())
#: Frame by their tag, unless the page's article turns out to be inside.
FRAME_BOXES = frozenset("nav footer aside form".split())
#: What a head can hold; any other tag ends it.
HEAD_TAGS = frozenset("head title meta link base style script noscript template".split())
_FRAME_WORD = (
    r"(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo|banner|nav|navbar|navigation|menu|breadcrumbs?|"
    r"header|masthead|footer|sidebar|aside|complementary|contentinfo|widget|cookies?|consent|notice|alert|popup|modal|"
    r"newsletter|subscribe|signup|login|share|sharing|social|related|comments?|commentlist|disqus|replies|search|form)")
#: Whole names made of frame words, with a place before or a kind of box after them: not ``with-sidebar`` or ``has-comments``.
#: Comments and adverts may have any word before them (``reader-comments``).
FRAME_NAMES = re.compile(
    r"(?<!\S)(?:(?!(?:has|with|without|no)[_-])(?:\w+-)*(?:comments?|commentlist|replies|ads?|adverts?|advertisements?)|"
    r"(?:(?:site|main|page|global|top|bottom|left|right|primary|secondary)[_-])*" + _FRAME_WORD
    + r")(?:[_-](?:" + _FRAME_WORD + r"|top|bottom|left|right|area|bar|block|box|container|inner|item|links|list|section|slot|unit|wrap|wrapper|\d+))*(?!\S)",
    re.IGNORECASE)
#: Frames that often hold articles other than the page's own.
OTHER_ARTICLES = re.compile(r"ads?\b|advert|sponsor|promo|sidebar|aside|complementary|related|comment|disqus|replies", re.IGNORECASE)
MAIN_TAGS = frozenset(("article", "main"))
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong "
                        "sub sup time tt u var wbr".split())
#: Elements that an opening tag of the same kind closes if no end tag did.
SELF_CLOSING = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
                "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Tags that no unclosed element reaches out of.
LIMITS = frozenset("article main section div table ul ol dl body html td th".split())

PAGE_SCHEMA = ("page_id long, url string, host string, page long, "
               "blocks array<struct<text: string, nodes: array<long>>>, "
               "texts array<struct<text: long, length: long>>, "
               "nodes array<struct<node: long, inside: boolean, text: long, layout: long>>")


def _hash(*parts: object) -> int:
    """A signed 64-bit hash."""
    return xxhash.xxh3_64_intdigest("\x00".join(map(str, parts))) - (1 << 63)


class _Element(NamedTuple):
    """An open element."""

    tag: str
    node: int
    frame: bool  # in an element whose tag is frame
    inside: bool  # in an article or main element
    named: tuple[int, ...]  # numbers of the elements around it that are frame by their name or as a box


@dataclass
class _Frame:
    """An element that is frame by its name or as a box, unless it holds the page's article."""

    tag: str
    other_articles: bool  # articles in it are rarely the page's own
    box: bool
    closed: bool = False


class _Page(HTMLParser):
    """Text blocks of one page, each with the style nodes above it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.blocks: list[tuple[str, list[_Element]]] = []
        self.layout: list[tuple[int, int, tuple[int, ...]]] = []  # parent, node, named
        self.named: list[_Frame] = []
        self.articles: list[tuple[int, ...]] = []  # named of each article or main element
        self.words: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words = []
        if text and not (self.open and self.open[-1].frame):
            self.blocks.append((text, list(self.open)))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            self._end_block()
        if tag in VOID_TAGS:
            return
        if tag in SELF_CLOSING:
            self._close(SELF_CLOSING[tag])
        if tag not in HEAD_TAGS and any(element.tag == "head" for element in self.open):
            self.handle_endtag("head")
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        parent, frame, inside, named = self.open[-1][1:] if self.open else (0, False, False, ())
        node = _hash(parent, tag, re.sub(r"\d+", "", names))
        inside = inside or tag in MAIN_TAGS
        frame = frame or tag in FRAME_TAGS
        box = tag in FRAME_BOXES or (tag == "header" and not inside)
        if tag in MAIN_TAGS:
            self.articles.append(named)
        elif box or tag not in ("html", "body") and FRAME_NAMES.search(names):
            named = (*named, len(self.named))
            found = FRAME_NAMES.search(names)
            other = (box and tag != "form") or bool(found and OTHER_ARTICLES.search(found[0]))
            self.named.append(_Frame(tag, other, box))
        if not frame:
            self.layout.append((parent, node, named))
        self.open.append(_Element(tag, node, frame, inside, named))

    def _close(self, tags: tuple[str, ...]) -> None:
        """Close the innermost open element of these tags, and what is open inside it."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in LIMITS:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self._end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                for number in self.open[i].named[-1:]:
                    self.named[number].closed |= self.named[number].tag == tag
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        self.words.append(data)

    def _layout_boxes(self) -> set[int]:
        """Boxes that are no frame: forms, and boxes that were never closed, around most of the page's text."""
        lengths = [0] * len(self.named)
        for text, above in self.blocks:
            for i in above[-1].named if above else ():
                lengths[i] += len(text)
        most = sum(len(text) for text, _ in self.blocks) / 2
        return {i for i, frame in enumerate(self.named)
                if frame.box and lengths[i] > most and (frame.tag == "form" or not frame.closed)}

    def contents(self) -> tuple[list[dict], list[dict]]:
        """The blocks to choose from, each with the nodes that can be cut, and text and layout of each style node.

        An element that holds the page's article is no frame, whatever its name.
        Nodes that hold an article or all text of the page can't be cut.
        """
        layout_boxes = self._layout_boxes()
        own = [named for named in self.articles
               if not any(self.named[i].other_articles for i in named if i not in layout_boxes)] or self.articles
        holders = layout_boxes.union(*own)
        blocks = [(text, above) for text, above in self.blocks if not above or holders.issuperset(above[-1].named)]
        if any(above and above[-1].inside for _, above in blocks):
            blocks = [(text, above) for text, above in blocks if above and above[-1].inside]
        layout: dict[int, list[int]] = {}
        for parent, node, named in self.layout:
            if holders.issuperset(named):
                layout.setdefault(parent, []).append(node)
        texts: dict[int, list[str]] = {}
        inside: dict[int, bool] = {}
        for text, above in blocks:
            for element in above:
                inside[element.node] = element.inside
            for node in dict.fromkeys(e.node for e in above):
                texts.setdefault(node, []).append(text)
        chosen = []
        for text, above in blocks:
            article = max((i for i, e in enumerate(above) if e.tag in MAIN_TAGS), default=-1)
            chosen.append({"text": text, "nodes": [e.node for e in above[article + 1:] if len(texts[e.node]) < len(blocks)]})
        return chosen, [{"node": node, "inside": inside[node], "text": _hash(*parts), "layout": _hash(*layout.get(node, ()))}
                        for node, parts in texts.items()]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("host", pa.string()), ("page", pa.int64()),
        ("blocks", pa.list_(pa.struct([("text", pa.string()), ("nodes", pa.list_(pa.int64()))]))),
        ("texts", pa.list_(pa.struct([("text", pa.int64()), ("length", pa.int64())]))),
        ("nodes", pa.list_(pa.struct([("node", pa.int64()), ("inside", pa.bool_()), ("text", pa.int64()),
                                      ("layout", pa.int64())])))])
    for batch in pieces(batches, "html"):
        rows = []
        for row in batch.to_pylist():
            blocks, nodes = _Page(row["html"] or "").contents()
            host = re.match(r"\s*(?:[a-zA-Z][\w+.-]*:)?//([^/?#\s]*)", row["url"] or "")
            rows.append({"page_id": row["page_id"], "url": row["url"], "host": host[1].lower() if host else "",
                         "page": _hash(row["html"]), "blocks": blocks, "nodes": nodes,
                         "texts": [{"text": _hash(text), "length": len(text)} for text in {b["text"] for b in blocks}]})
        yield pa.RecordBatch.from_pylist(rows, schema)


def _different_pages(parsed: DataFrame, work: WorkFolder) -> DataFrame:
    """One page of each main text of a host: ``host``, ``page``.

    The main text is the longest of the page's texts, less so the more of the
    host's pages have it; texts on equally many pages count together.
    """
    texts = parsed.select("host", "page", F.explode("texts").alias("t")).select("host", "page", "t.*").distinct()
    # stored first, so that Spark knows their size and can split the rows of a very common text
    shared = work.save(texts.groupBy("host", "text").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared")
    hosts = work.save(parsed.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages")), "hosts")
    rarity = F.greatest(F.lit(0.2), 1 - F.log("n") / F.log(F.col("pages") + 1))  # adverts differ, but are short
    main = (texts.join(shared, ["host", "text"], "left").withColumn("n", F.coalesce("n", F.lit(1)))
            .groupBy("host", "page", "n").agg(F.sum("length").alias("length"), F.max(F.struct("length", "text")).alias("longest"))
            .join(hosts, "host")
            .groupBy("host", "page").agg(F.max(F.struct((F.col("length") * rarity).alias("weight"), "longest")).alias("main")))
    return main.groupBy("host", "main.longest.text").agg(F.min("page").alias("page")).select("host", "page")


def main_text(pages: DataFrame, least_pages: int = 20, least_importance: float = 0.4) -> DataFrame:
    """Extract the article text of every whole page.

    A style node's importance is the larger of the entropies of its text and of
    its layout over the host's pages with different main texts, divided by the
    entropy of all pages being different.  Nodes with an importance under
    ``least_importance`` are cut with all they hold, if they are on at least
    ``least_pages`` such pages or, outside articles, on two and half of a smaller host's.
    A node that holds the page's article or all its text is never cut.

    Returns one row per input row: ``page_id``, ``url`` and ``text``: the blocks
    that stay, in page order, joined by a space, with character references
    decoded and white space in a block made one space.  A null or empty page
    has an empty text.  A null url counts as a host of its own.  Repeated rows
    get equal results.  Other columns of ``pages`` are ignored.
    """
    work = WorkFolder(pages.sparkSession, "page-text")
    parsed = work.save(pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(_parse, PAGE_SCHEMA),
                       "parsed")
    different = work.save(_different_pages(parsed, work), "different")
    enough = work.save(different.groupBy("host").agg(
        F.least(F.lit(least_pages), F.greatest(F.lit(2), F.ceil(F.count(F.lit(1)) / 2))).alias("enough")), "enough")
    seen = (parsed.select("host", "page", F.explode("nodes").alias("n")).select("host", "page", "n.*").distinct()
            .join(different, ["host", "page"]))

    def entropy(column: str) -> DataFrame:
        counts = seen.groupBy("host", "node", "inside", column).agg(F.count(F.lit(1)).alias("n"))
        total, weighted = F.sum("n"), F.sum(F.col("n") * F.log("n"))
        return (counts.groupBy("host", "node", "inside").agg(total.alias("pages"), weighted.alias("weighted"))
                .join(enough, "host")
                .where(F.col("pages") >= F.when(F.col("inside"), least_pages).otherwise(F.col("enough")))
                .select("host", "node", (1 - F.col("weighted") / (F.col("pages") * F.log("pages"))).alias(column)))

    # stored first, so that Spark knows its size when it picks the join with the pages
    frame = work.save(entropy("text").join(entropy("layout"), ["host", "node"])
                      .where(F.greatest("text", "layout") < least_importance)
                      .groupBy("host").agg(F.collect_list("node").alias("frame")), "frame")
    stay = F.filter("blocks", lambda b: ~F.coalesce(F.arrays_overlap(b["nodes"], F.col("frame")), F.lit(False)))
    return (parsed.select("page_id", "url", "host", "blocks").join(frame, "host", "left")
            .select("page_id", "url", F.array_join(F.transform(stay, lambda b: b["text"]), " ").alias("text")))
