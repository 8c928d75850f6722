"""Main text of web pages by consensus host paths.

Each page's containers are scored by how much running text they hold. A
container is known by its path of tags and classes with digits generalised,
which pages of one template share, so the pages of a host vote for a path with
their scores. Every page is then read again, and the text under its host's
winning path is taken; a page without that path uses its own best container.
Outside articles, the container around it that adds headings or sibling sections
is taken instead.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import compress

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import store_once

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("html body main article section div table tbody td form ul ol dl".split())
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre tr th figure figcaption header footer nav aside address details hr".split())
# Elements that never hold the page's own text.
DROPPED = frozenset(
    "head script style noscript template nav footer aside button select textarea iframe object svg canvas dialog menu".split())
# Words in a class, id or role that mark an element as no part of the article.
MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|respond|disqus|cookies?|consent|footer|header|masthead|"
    r"menu|nav|navbar|navigation|newsletter|notice|alert|popup|modal|promo\w*|related|share|sharing|sidebar|social|"
    r"sponsor\w*|subscribe|widget|contentinfo|complementary|search)(?:$|[\s_-])", re.I)
# Parts of classes that only tell what stands beside the text, or does not (with-sidebar, no-ads), or that name the article's own header.
LAYOUT = re.compile(r"(?<![^\s_-])(?:(?:with|has|no)[_-]\S*|(?:post|entry|article|story)[_-]+header(?!\S))", re.I)
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}
CLOSES = {tag: [name for name, by in CLOSED_BY.items() if tag in by] for tag in set().union(*CLOSED_BY.values())}


def running(text: str, linked: int) -> int:
    """Characters of running text in a block; links do not count."""
    return max(0, len(text) - 2 * linked)


def is_article(path: str) -> bool:
    """Whether a path ends at an article or main element."""
    return path.rsplit("/", 1)[-1].split(".")[0] in ("article", "main")


class Page(HTMLParser):
    """Reads a page into text blocks, each with the innermost container that it lies in.

    ``blocks`` holds (text, characters inside links, container). Containers are
    numbered as they open; ``around`` gives the one outside each, or -1, and
    ``paths`` its generalised path: a digest of the path outside, then its own tag
    and classes. Elements that are dropped give no blocks, nor do marked ones and
    forms beside the page's own text.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int | None, int | None]] = []
        self.n_open: Counter = Counter()
        self.paths: list[str] = []
        self.around: list[int] = []
        self.place = -1
        self.blocks: list[tuple[str, int, int]] = []
        self.text: list[str] = []
        # Marked elements are numbered like containers; each block, article and main element notes the innermost one.
        self.mark_around: list[int] = []
        self.mark = -1
        self.marks: list[int] = []
        # Whether each block is a main heading.
        self.titles: list[bool] = []
        self.articles: dict[int, int] = {}
        self.mains: list[int] = []
        self.dropped = self.links = self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()
        self.drop_marked()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Pass over a section like <![if x]>, of whatever kind, as browsers do."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.linked, self.place))
            self.marks.append(self.mark)
            self.titles.append(self.n_open["h1"] > 0)
        self.text, self.linked = [], 0

    def drop_marked(self) -> None:
        """Leave out what lies in marked elements.

        One that holds a main element or the longest article stays, and so does
        one with most of the running text where no article has any.
        """
        sizes = [running(text, linked) for text, linked, _ in self.blocks]
        in_place = summed(self.around, [b[2] for b in self.blocks], sizes)
        kept, holders = set(), list(self.mains)
        longest = max(self.articles, key=in_place.__getitem__, default=None)
        if longest is not None and in_place[longest]:
            holders.append(self.articles[longest])
        else:
            half = sum(sizes) / 2
            kept.update(m for m, size in enumerate(summed(self.mark_around, self.marks, sizes)) if size > half)
        for mark in holders:
            while mark >= 0 and mark not in kept:
                kept.add(mark)
                mark = self.mark_around[mark]
        stays = [True] * (len(self.mark_around) + 1)  # the last one, number -1, stands for no mark
        for mark, outer in enumerate(self.mark_around):
            stays[mark] = mark in kept and stays[outer]
        stay = [stays[m] for m in self.marks]
        self.blocks, self.titles = list(compress(self.blocks, stay)), list(compress(self.titles, stay))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        # Some elements end where the next one starts.
        ends_some = any(self.n_open[name] for name in CLOSES.get(tag, ()))
        for i in range(len(self.open) - 1, -1, -1) if ends_some else ():
            name = self.open[i][0]
            if tag in CLOSED_BY.get(name, ()):
                self.shut(i)
                break
            if name in CONTAINERS:
                break
        names = dict(attrs)
        style = " ".join(filter(None, (names.get("class"), names.get("id"), names.get("role"))))
        own = LAYOUT.sub("", style)
        marked = bool(own and MARKED.search(own)) and tag not in ("html", "body", "main", "article")
        # A header outside the article is the site's, unless its class says otherwise.
        drop = tag in DROPPED or tag == "header" and own == style and not (self.n_open["article"] or self.n_open["main"])
        place = mark = None
        if marked or tag == "form":
            mark = len(self.mark_around)
            self.mark_around.append(self.mark)
            self.mark = mark
        if tag in CONTAINERS:
            classes = re.sub(r"\d+", "0", ".".join((names.get("class") or "").split())).replace("/", "|")
            above = xxhash.xxh64_hexdigest(self.paths[self.place]) if self.place >= 0 else ""
            place = len(self.paths)
            self.paths.append(f"{above}/{tag}" + (f".{classes}" if classes else ""))
            self.around.append(self.place)
            self.place = place
            if tag == "main":
                self.mains.append(self.mark)
            elif tag == "article" and not (own and MARKED.search(own)):
                self.articles[place] = self.mark
        self.open.append((tag, drop, place, mark))
        self.n_open[tag] += 1
        self.dropped += drop
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if not self.n_open[tag]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.shut(i)
                return
            # An inline end tag without a start closes nothing outside its block.
            if tag not in BLOCKS and self.open[i][0] in BLOCKS:
                return

    def shut(self, to: int) -> None:
        """Close the open elements from number ``to`` on."""
        for tag, drop, place, mark in reversed(self.open[to:]):
            self.n_open[tag] -= 1
            self.dropped -= drop
            self.links -= tag == "a"
            if place is not None:
                self.place = self.around[place]
            if mark is not None:
                self.mark = self.mark_around[mark]
        del self.open[to:]

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.text.append(data)
            if self.links:
                self.linked += len(data.strip())

    def sizes(self, share: float = 1.0) -> list[float]:
        """Characters of running text in each container, where each level further down counts ``share`` of the one above."""
        return summed(self.around, [b[2] for b in self.blocks], [running(t, k) for t, k, _ in self.blocks], share)

    def scores(self) -> dict[str, float]:
        """Score of each path: characters of running text, where text further down counts less and less.

        Links do not count, and a block's characters count fully for its own
        container, so that the narrowest container with most of the text wins.
        """
        out: dict[str, float] = {}
        for path, size in zip(self.paths, self.sizes(0.8), strict=True):
            if size:
                out[path] = out.get(path, 0.0) + size * (1.5 if is_article(path) else 1.0)
        return out

    def within(self, path: str) -> list[bool]:
        """Whether each container, and last of all none, lies in one of this path."""
        out = [False] * (len(self.around) + 1)
        for place, outer in enumerate(self.around):
            out[place] = self.paths[place] == path or out[outer]
        return out

    def under(self, path: str) -> str:
        """The blocks that belong to containers of this path, in page order.

        The narrowest container with most of the text may lack its heading or
        a section beside it. So the nearest container around it that adds
        running text and holds the page's first main heading is taken; an
        article or main element is whole and ends the search.
        """
        inside = self.within(path)
        place = next((p for _, _, p in self.blocks if inside[p]), None)
        if place is None:
            return ""
        size: Counter = Counter()
        for own, n in zip(self.paths, self.sizes(), strict=True):
            size[own] += n
        at, title = next((b[2] for b, t in zip(self.blocks, self.titles, strict=True) if t), -1), set()
        while at >= 0:
            title.add(self.paths[at])
            at = self.around[at]
        while self.paths[place] != path:
            place = self.around[place]
        while place >= 0:
            wider = self.paths[place]
            if is_article(wider) or size[wider] > size[path] and (not title or wider in title):
                inside = self.within(wider)
                break
            place = self.around[place]
        return "\n\n".join(t for t, _, p in self.blocks if inside[p])


def summed(around: list[int], places: list[int], sizes: list[int], share: float = 1.0) -> list[float]:
    """The sizes at each place of a tree and, each level down counting ``share``, below it."""
    out = [0.0] * (len(around) + 1)
    for place, size in zip(places, sizes, strict=True):
        out[place] += size
    for place in range(len(around) - 1, -1, -1):  # outer places have smaller numbers
        if around[place] >= 0:
            out[around[place]] += share * out[place]
    return out[:-1]


def container_scores(html: pd.Series) -> pd.Series:
    """Paths and scores of a page's containers."""
    return html.fillna("").map(lambda h: [{"path": p, "score": s} for p, s in Page(h).scores().items()])


def text_under(html: pd.Series, path: pd.Series) -> pd.Series:
    """The text under ``path``; where the page has none there, under its own best path."""
    def take(h: str, wanted: str | None) -> str:
        page = Page(h)
        found = page.under(wanted) if wanted else ""
        if found:
            return found
        own = page.scores()
        if not own:
            return "\n\n".join(t for t, _, _ in page.blocks)
        return page.under(max(sorted(own), key=own.__getitem__))

    return pd.Series([take(h, p) for h, p in zip(html.fillna(""), path, strict=True)], dtype=object)


def host_of(url: Column) -> Column:
    """The lower-case host of a URL; empty where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def winning_paths(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(host, path): the container path with the highest sum of scores over a host's pages."""
    scores = F.pandas_udf(container_scores, "array<struct<path: string, score: double>>")
    votes = pages.select(host_of(F.col(url)).alias("host"), F.explode(scores(F.col(html))).alias("c"))
    sums = votes.groupBy("host", "c.path").agg(F.sum("c.score").alias("score"))
    best = F.max(F.struct("score", "path"))["path"]
    return sums.where("host != ''").groupBy("host").agg(best.alias("path"))


def main_text(pages: DataFrame, url: str = "url", html: str = "html", to: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in column ``to``.

    Blocks are joined by two line ends; white space within a block is one
    space. A NULL or empty page gives an empty text; a page without host
    uses its own best container. A column named ``to`` is replaced.
    """
    paths = store_once(winning_paths(pages, url, html), "host_paths")
    rows = pages.select(F.struct("*").alias("row"), host_of(F.col(url)).alias("host"))
    take = F.pandas_udf(text_under, "string")
    found = rows.join(paths, "host", "left").select("row", take(F.col("row")[html], F.col("path")).alias("found"))
    return found.select(*[F.col("row")[c].alias(c) for c in pages.columns if c != to], F.col("found").alias(to))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
