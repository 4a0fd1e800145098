"""The main text of web pages, by the container that each host's pages agree on.

Every page scores its containers by the text they hold outside links and page
furniture.  The pages of a host vote for tag-and-class paths, with numbers in
names left out so that generated names agree, and each page is then extracted
from the path that won.  A page uses its own best container instead if the path
is missing there or holds less than half as much text, or if it has no host.
Titles, introductions and other text around that container are taken in too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.session import ship_package
from lendscope.sources.tables import read_table

# Tags that hold no text of the article.
FURNITURE = {"nav", "header", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe",
             "button", "select", "textarea", "svg", "head", "title", "dialog", "menu", "object", "canvas"}
#: Tags that a page's head may hold; any other one ends a head that was left open.
HEAD_TAGS = {"base", "head", "html", "link", "meta", "noscript", "object", "script", "style", "template", "title"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_WORDS = (
    r"(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|"
    r"subscribe|signup|login|comments?|replies|respond|disqus|sidebar|side|widget|related|recommend\w*|share|social|"
    r"nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|header|masthead|footer|copyright|search|toolbar|"
    r"complementary|contentinfo|tags|skip)")
# A class or role marks page furniture or reader comments with any of its words.  An id is often made from a title,
# so it does only if all its other words tell no more than what or where the element is.
FURNITURE_NAMES = re.compile(rf"(?:^|[\s_-]){_WORDS}(?:$|[\s_-])", re.I)
_PLACES = r"(?:site|page|main|global|top|bottom|left|right|area|bar|box|container|form|links|list|section|wrapper|\d+)"
FURNITURE_IDS = re.compile(rf"(?:{_PLACES}[_-])*{_WORDS}(?:[_-](?:{_PLACES}|{_WORDS}))*", re.I)
BLOCKS = {"address", "article", "blockquote", "body", "dd", "details", "div", "dl", "dt", "figcaption", "figure", "h1",
          "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table",
          "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | FURNITURE
CONTAINERS = {"article", "body", "div", "main", "section", "td"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: An open tag of the first kind ends where one of the second begins.
ENDED_BY = {"p": BLOCKS - {"html", "body"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
            "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_NUMBER = re.compile(r"\d+")


def _step(above: str, step: str) -> str:
    """A container's path as a digest, so that deeply nested ones stay short."""
    return blake2b(f"{above}/{step}".encode(), digest_size=8).hexdigest()


class PageBlocks(HTMLParser):
    """Text blocks of a page and the tree of containers around them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool]] = []  # tag, path so far, inside furniture
        self.n_open: Counter[str] = Counter()
        self.blocks: list[tuple[str, int, int]] = []  # text, innermost container or -1, characters in links
        self.paths: list[str] = []  # of every container, in page order; '' inside furniture
        self.parents: list[int] = []  # the container around each container, -1 for none
        self.around: list[int] = []
        self.text: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.around[-1] if self.around else -1, self.linked))
        self.text, self.linked = [], 0

    def pop(self) -> None:
        tag = self.open.pop()[0]
        self.n_open[tag] -= 1
        if tag in BLOCKS:
            self.end_block()
        if tag in CONTAINERS:
            self.around.pop()

    def end_head(self) -> None:
        while self.n_open["head"]:
            self.pop()

    def is_furniture(self, tag: str, own: dict[str, str]) -> bool:
        if "hidden" in own or tag in FURNITURE and not (tag == "header" and self.n_open["article"]):
            return True
        if tag in HEADINGS or tag in ("html", "body", "main", "article"):
            return False
        return bool(FURNITURE_NAMES.search(f"{own.get('class', '')} {own.get('role', '')}")
                    or FURNITURE_IDS.fullmatch(own.get("id", "").strip()))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self.end_head()
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCKS:
            self.end_block()
            for k in range(len(self.open) - 1, -1, -1):
                before = self.open[k][0]
                if tag in ENDED_BY.get(before, ()):
                    while len(self.open) > k:
                        self.pop()
                    break
                if before in BLOCKS:
                    break
        if tag in VOID:
            return
        own = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")}
        classes = ".".join(sorted({_NUMBER.sub("", c) for c in own.get("class", "").split()} - {""}))
        above = self.open[-1] if self.open else ("", "", False)
        path = _step(above[1], f"{tag}.{classes}") if tag in BLOCKS else above[1]
        self.open.append((tag, path, above[2] or self.is_furniture(tag, own)))
        self.n_open[tag] += 1
        if tag in CONTAINERS:
            self.parents.append(self.around[-1] if self.around else -1)
            self.around.append(len(self.paths))
            self.paths.append("" if self.open[-1][2] else path)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.n_open[tag]:
            while self.open[-1][0] != tag:
                self.pop()
            self.pop()

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.end_head()
        if not (self.open and self.open[-1][2]):
            self.text.append(data)
            if self.n_open["a"]:
                self.linked += len(data)

    def votes(self) -> dict[str, float]:
        """Score of each container path: text outside links that stands in it and not in a smaller container.

        A container also gets most of what its children hold, so the smallest one
        around the whole article wins over both its parts and the whole page.
        """
        score = [0.0] * len(self.paths)
        for text, at, linked in self.blocks:
            if at >= 0:
                score[at] += max(len(text) - 2 * linked, 0)
        for at in range(len(score) - 1, -1, -1):  # a container follows the one around it
            if self.parents[at] >= 0:
                score[self.parents[at]] += 0.9 * score[at]
        out: dict[str, float] = {}
        for path, value in zip(self.paths, score, strict=True):
            if path and value:
                out[path] = out.get(path, 0.0) + value
        return out

    def held(self, path: str) -> int:
        """Characters outside links in containers of ``path``."""
        inside: list[bool] = []
        for own, parent in zip(self.paths, self.parents, strict=True):
            inside.append(own == path or parent >= 0 and inside[parent])
        return sum(len(text) - linked for text, at, linked in self.blocks if at >= 0 and inside[at])

    def widen(self, path: str) -> list[str]:
        """Blocks in the containers of ``path`` and the article's text around them.

        Each container further out adds its text, except from containers that hold
        mostly links, until one would add more than there is already.
        """
        children: list[list[int]] = [[] for _ in self.paths]
        own: list[list[int]] = [[] for _ in self.paths]
        for at, parent in enumerate(self.parents):
            if parent >= 0:
                children[parent].append(at)
        for block, (_, at, _) in enumerate(self.blocks):
            if at >= 0:
                own[at].append(block)
        seen = [False] * len(self.paths)

        def unseen(tops: set[int]) -> Iterator[list[int]]:
            """The blocks of each container in and below ``tops`` that no earlier call gave."""
            todo = list(tops)
            while todo:
                at = todo.pop()
                if not seen[at]:
                    seen[at] = True
                    todo += children[at]
                    yield own[at]

        inside = {at for at, p in enumerate(self.paths) if p == path}
        kept = [block for group in unseen(inside) for block in group]
        size = sum(len(self.blocks[i][0]) for i in kept)
        while inside := {self.parents[at] for at in inside} - {-1}:
            more = [i for group in unseen(inside) for i in group
                    if 2 * sum(self.blocks[k][2] for k in group) <= sum(len(self.blocks[k][0]) for k in group)]
            added = sum(len(self.blocks[i][0]) for i in more)
            if added > size:
                break
            kept += more
            size += added
        return [self.blocks[i][0] for i in sorted(kept)]

    def extract(self, path: str | None) -> str:
        """The article in and around containers of ``path``, or of the page's best one, or all blocks.

        ``path`` counts only if it holds at least half as much text as the best one.
        """
        votes = self.votes()
        best = max(votes, key=lambda p: (votes[p], p)) if votes else None
        if path not in self.paths or best and path != best and 2 * self.held(path) < self.held(best):
            path = best
        if path is None:
            return "\n".join(text for text, *_ in self.blocks)
        return "\n".join(self.widen(path))


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page gives its host one vote, split over its container paths by their scores."""
    for batch in batches:
        totals: dict[tuple[str, str], float] = {}
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            votes = PageBlocks(html).votes()
            best = max(votes.values(), default=1)
            for path, value in votes.items():
                totals[host, path] = totals.get((host, path), 0.0) + value / best
        yield pa.RecordBatch.from_arrays([
            pa.array([h for h, _ in totals], pa.string()), pa.array([p for _, p in totals], pa.string()),
            pa.array(list(totals.values()), pa.float64())], names=["host", "path", "votes"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [PageBlocks(html).extract(path) for html, path in
                 zip(batch.column("html").to_pylist(), batch.column("path").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         names=["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page (page_id, url, html): page_id, url, text and n_chars.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a line break.  Nothing else in the article is
    dropped or shortened.  A NULL or empty page gives an empty text; pages without a host
    in their URL are judged alone.  Repeated rows and rows without an id come back like others.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.coalesce("html", F.lit("")).alias("html"),
                        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/]*//([^/?#]*)", 1)).alias("host"))
    votes = (rows.filter("host != ''").select("host", "html").mapInArrow(_vote, "host string, path string, votes double")
             .groupBy("host", "path").agg(F.round(F.sum("votes"), 6).alias("votes")))
    winners = votes.groupBy("host").agg(F.max(F.struct("votes", "path")).alias("best")) \
        .select("host", F.col("best.path").alias("path"))
    return (rows.join(winners, "host", "left").select("page_id", "url", "html", "path")
            .mapInArrow(_extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_text(read_table(spark, data_dir, "pages"))
