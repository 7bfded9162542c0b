"""Main text of web pages: the article without the site's template.

Templates are found by what recurs on a host.  The subtree of every box of a
page (menus, footers and other elements that hold blocks) is hashed, with its
text and by its slot, the path of elements that leads to it.  Two things go:

* subtrees that many pages of the host share;
* all subtrees in a slot whose content is the same on some pages and hardly ever
  holds a page's main text.  So a menu or notice goes that varies by page.

Pages that show the same text are copies of one page and count once.  A page's
longest paragraph stands for its main text.  A paragraph is never a template by
itself, since authors repeat sentences; the box around it may be.

A host with few pages shows little of its template, so elements that are
boilerplate by what they are (forms, adverts, comments) go as well, and all that
stands outside the article where a page has one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from restweave.llm.tables import small_batches, written
from restweave.llm.url_filter import url_host

#: A subtree is a template if so many different pages of its host share it, or
#: half of them (and three) where the host has fewer.
PAGES = 20
#: A slot belongs to the template if this share of its subtrees recurs and it
#: holds the main text on less than that share of the host's pages.
RECURRING, HOLDING_MAIN = 0.05, 0.25
#: Rows of a table that is sent to all executors instead of being shuffled.
BROADCAST_ROWS = 200_000

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
HIDDEN = RAW | set("head nav header footer aside form button select dialog menu object video audio canvas".split())
#: What of these never is text that a reader sees.
UNSEEN = RAW | {"head", "object", "video", "audio", "canvas"}
#: What can stand in a head; anything else ends it, since </head> is optional.
IN_HEAD = set("base link meta noscript script style template title".split())
MAIN = {"article", "main"}
CONTAINERS = set("div section ul ol dl table figure details center".split())
BLOCKS = CONTAINERS | HIDDEN | MAIN | set(
    "address blockquote body caption dd dt fieldset figcaption h1 h2 h3 h4 h5 h6 hgroup hr html li p pre summary tbody td tfoot th thead tr".split()
)
#: Class names, ids and roles of boilerplate.
BOILERPLATE = set(
    "ad ads adsense advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer header menu nav navbar navigation newsletter notice popup promo related search share sharing "
    "sidebar social sponsored subscribe toolbar widget "
    "ad-banner ad-container ad-slot comment-list comments-area comments-section cookie-banner cookie-consent cookie-notice main-menu main-nav "
    "post-comments share-buttons site-footer site-header site-nav".split()
)
#: Elements that say with such a name what page they are, not what they hold.
PAGE = {"html", "body"}

TAG = re.compile(
    r"<(?:!--(?:.*?-->|.*)|[!?][^>]*+(?:>|$)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|/?[a-zA-Z][^>]*+(?:(>)|$))", re.S
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Page:
    """``blocks`` of text in page order, those of menus and the like included,
    and ``boxes``: hash, slot, first block and block behind the last of every
    container with text.  Without ``rules``, names of elements say nothing."""

    def __init__(self, html: str, rules: bool = True):
        self.rules = rules
        self.blocks: list[str] = []
        self.boilerplate: list[bool] = []
        self.boxes: list[tuple[int, int, int, int]] = []
        self.main: list[tuple[int, int]] = []
        self._text: list[str] = []
        # Open elements: tag, names, slot, first block, and whether it is seen
        # (0), boilerplate (1) or never text (2).
        self._open: list[tuple[str, str, int, int, int]] = []
        at = 0
        while match := TAG.search(html, at):
            self._add(html[at : match.start()])
            at = match.end()
            if not (tag := (match[2] or "").lower()):
                continue
            if tag in BLOCKS:
                self._end_block()
            elif tag == "br":
                self._text.append(" ")
            if match[1]:
                self._close(tag)
            elif tag not in VOID:
                if tag not in IN_HEAD:
                    self._end_head()
                names = " ".join(a or b or c for a, b, c in NAMES.findall(match[3])).lower() if match[3] else ""
                if tag in BLOCKS and any(t == "p" for t, *_ in self._open[-4:]):
                    self._close("p")
                if tag in RAW:
                    end = re.compile(f"</{re.escape(tag)}(?=[\\s/>]|$)", re.I).search(html, at)
                    at = end.start() if end else len(html)
                slot = xxh64_intdigest(f"{self._open[-1][2] if self._open else 0} {tag} {names}")
                self._open.append((tag, names, slot, len(self.blocks), max(self._hidden(), self._hides(tag, names))))
        self._add(html[at:])
        self._end_block()
        while self._open:
            self._close(self._open[-1][0])

    def _hides(self, tag: str, names: str) -> int:
        if tag in UNSEEN:
            return 2
        if not self.rules or tag not in HIDDEN and (tag in PAGE or BOILERPLATE.isdisjoint(names.split())):
            return 0
        return 1 if tag in BLOCKS else 2  # inside a paragraph nothing of it stays

    def _hidden(self) -> int:
        return self._open[-1][4] if self._open else 0

    def _end_head(self) -> None:
        if self._open and self._open[-1][0] == "head":
            self._close("head")

    def _add(self, text: str) -> None:
        if text and not text.isspace():
            self._end_head()
        if text and self._hidden() < 2:
            self._text.append(text)

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join(unescape("".join(self._text)).split()):
                self.blocks.append(text)
                self.boilerplate.append(self._hidden() > 0)
            self._text.clear()

    def _close(self, tag: str) -> None:
        """Closes the innermost open ``tag`` and what is open inside it."""
        if not any(t == tag for t, *_ in self._open):
            return
        while True:
            name, names, slot, first, hides = self._open.pop()
            last = len(self.blocks)
            if last > first:
                if name in MAIN and not hides:
                    self.main.append((first, last))
                elif name in CONTAINERS or name in HIDDEN:
                    content = "\n".join([name, names, *self.blocks[first:last]])
                    self.boxes.append((xxh64_intdigest(content) - (1 << 63), slot - (1 << 63), first, last))
            if name == tag:
                return

    def shown(self) -> list[str]:
        """The blocks; boilerplate, and what stands outside the article where the
        page has one, is empty."""
        keep = [not self.main or not self.rules] * len(self.blocks)
        for first, last in self.main:
            keep[first:last] = [True] * (last - first)
        return [b if kept and not hidden else "" for b, kept, hidden in zip(self.blocks, keep, self.boilerplate)]

    def text(self, templates: set[int]) -> str:
        return remaining(self.shown(), [(first, last) for box, _, first, last in self.boxes if box in templates])


def parsed_page(html: str, rules: bool) -> tuple[int, list[str], list[list[int]]]:
    """What a page adds to the search for templates: a hash of all that it shows,
    which copies share; its blocks; and its boxes, each with whether the longest
    block that is shown lies in it."""
    page = Page(html, rules)
    blocks = page.shown()
    longest = max(range(len(blocks)), key=lambda i: len(blocks[i]), default=0)
    content = xxh64_intdigest("\n".join(filter(None, blocks))) - (1 << 63)
    return content, blocks, [[box, slot, int(first <= longest < last), first, last] for box, slot, first, last in page.boxes]


def remaining(blocks: list[str], cuts: list[tuple[int, int]]) -> str:
    """The text of ``blocks`` without those from first to last of each cut."""
    blocks = list(blocks)
    for first, last in cuts:
        blocks[first:last] = [""] * (last - first)
    return "\n".join(filter(None, blocks))


def site_templates(pages: DataFrame, boxes: DataFrame, least: int = PAGES) -> tuple[DataFrame, DataFrame]:
    """The templates of each host: ``host`` and ``box`` of subtrees that recur,
    and ``host`` and ``slot`` of slots that hold no content.

    ``pages`` has ``host`` and ``content``; ``boxes`` has these and ``box``,
    ``slot`` and ``main``.  Only counts are shuffled, added up beforehand."""
    sizes = pages.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    seen = boxes.groupBy("host", "slot", "box", "content").agg(F.max("main").alias("main"))
    counted = seen.groupBy("host", "slot", "box").agg(F.count("*").alias("on"), F.sum("main").alias("main"))
    enough = F.least(F.lit(least), F.greatest(F.ceil(F.col("pages") / 2), F.lit(3)))
    shared = counted.groupBy("host", "box").agg(F.sum("on").alias("on")).join(sizes, "host").filter(F.col("on") >= enough)
    recurring = F.sum(F.when(F.col("on") > 1, F.col("on")).otherwise(0))
    slots = counted.groupBy("host", "slot").agg(F.sum("on").alias("on"), recurring.alias("recurring"), F.sum("main").alias("main"))
    empty = slots.join(sizes, "host").filter(
        (F.col("recurring") > 0) & (F.col("recurring") >= RECURRING * F.col("on")) & (F.col("main") < HOLDING_MAIN * F.col("pages"))
    )
    return shared.select("host", "box"), empty.select("host", "slot")


def _kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once, and broadcast in joins if it is small."""
    df = written(df, name)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def main_texts(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", least: int = PAGES, rules: bool = True) -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``url`` and ``text``, the
    blocks of main text joined by line feeds.

    Character references are decoded and white space in a block becomes one
    space.  A null or empty page, or one of boilerplate alone, has an empty
    text.  Pages without a host share the empty host.  Without ``rules`` only
    templates are removed, whatever elements are called."""
    small_batches(pages.sparkSession)

    @F.pandas_udf("content long, blocks array<string>, boxes array<array<long>>")
    def parsed(html: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([parsed_page(h, rules) for h in html], columns=["content", "blocks", "boxes"])

    @F.pandas_udf("string")
    def text(blocks: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([remaining(b, [] if c is None else c) for b, c in zip(blocks, cuts)], dtype="object")

    # Written, so that pages are parsed once and keep their row numbers.
    source = written(
        pages.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(f"`{page_id}`").alias("page_id"),
            F.col(f"`{url}`").alias("url"),
            url_host(F.col(f"`{url}`")).alias("host"),
            parsed(F.coalesce(F.col(f"`{html}`"), F.lit(""))).alias("page"),
        ),
        "parsed_pages",
    )
    boxes = source.select("row", "host", "page.content", F.explode("page.boxes").alias("at")).select(
        "*", *[F.col("at")[i].alias(name) for i, name in enumerate(("box", "slot", "main"))]
    )
    shared, slots = site_templates(source.select("host", "page.content"), boxes, least)
    found = [boxes.join(_kept(t, name), ["host", name]).select("row", F.slice("at", 4, 2).alias("cut")) for t, name in ((shared, "box"), (slots, "slot"))]
    cuts = found[0].unionByName(found[1]).groupBy("row").agg(F.collect_set("cut").alias("cuts"))
    return source.join(_kept(cuts, "cuts"), "row", "left").select("page_id", "url", text("page.blocks", "cuts").alias("text"))
