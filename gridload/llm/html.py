"""Main text of web pages, found with the help of all pages of the same host.

Pages of one site share a template. Every page scores its containers by how much
running text they hold and votes for the best one, named by its path of tags and
classes with numbers left out. The path with most votes on a host then picks the
text on all its pages, so one odd page cannot mislead the extraction.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.llm.urls import url_host
from gridload.sources.sinks import materialize

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp
    small span strike strong sub sup time tt u var""".split())
# Elements that never hold an article's text, whatever their class.
DROPPED = frozenset("""applet aside audio button canvas datalist dialog footer form frameset head header iframe map math menu
    nav noframes noscript object script select style svg template textarea title video""".split())
# Words in a class, id or role that mark page furniture.
FURNITURE = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs byline comment comments complementary
    contentinfo cookie cookies disqus footer form header login masthead menu menus modal nav navbar navigation newsletter
    notice notices notification pager pagination popup promo promoted promotion recommended related replies respond search
    share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget widgets""".split())
WHOLE = frozenset(("html", "body", "main", "article"))  # never furniture; main and article are never taken apart


class PageBlocks(HTMLParser):
    """Text blocks of a page outside its furniture: (container path, text, characters in links)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []
        self._open: list[tuple[str, str, bool]] = []  # tag, path step, whether its text is dropped
        self._text: list[str] = []
        self._links = self._linked = 0
        self.feed(html)
        self.close()
        self._end_block()

    def _dropping(self) -> bool:
        return bool(self._open) and self._open[-1][2]

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            steps = [(tag, step) for tag, step, _ in self._open]
            last = max((i for i, (tag, _) in enumerate(steps) if tag in ("article", "main")), default=len(steps) - 2)
            self.blocks.append((tuple(step for _, step in steps[:last + 1]), text, self._linked))
        self._text, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "a":
            self._links += 1
        if tag in INLINE:
            return
        if tag in VOID:
            self._text.append(" ")
            return
        self._end_block()
        if tag == "body" or tag == "p" and self._open and self._open[-1][0] == "p":
            while self._open and self._open[-1][0] != "html" and (tag == "body" or self._open[-1][0] == "p"):
                self._open.pop()
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        words = re.findall(r"[a-z]+", names)
        marked = any(w in FURNITURE and (not i or words[i - 1] not in ("has", "with", "no")) for i, w in enumerate(words))
        drop = self._dropping() or tag in DROPPED or marked and tag not in WHOLE
        classes = sorted(set(re.findall(r"[a-z]+", " ".join(v for k, v in attrs if k == "class" and v).lower())))
        self._open.append((tag, ".".join([tag, *classes]), drop))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "math"):  # elsewhere HTML ignores the closing slash
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._links = max(0, self._links - 1)
        if tag in INLINE or tag in VOID or not any(tag == x for x, _, _ in self._open):
            return
        self._end_block()
        while self._open.pop()[0] != tag:
            pass
        self._links = 0

    def handle_data(self, data: str) -> None:
        if not self._dropping():
            self._text.append(data)
            self._linked += len(data) * bool(self._links)


def best_container(blocks: list[tuple[tuple[str, ...], str, int]]) -> tuple[str, ...] | None:
    """The container with most running text; an outer one gets half of what an inner one holds."""
    scores: Counter = Counter()
    for path, text, linked in blocks:
        for depth in range(len(path), -1, -1):
            scores[path[:depth]] += (len(text) - 2 * linked) / 2 ** (len(path) - depth)
    return max(scores, key=lambda p: (scores[p], len(p), p), default=None)


def widened(blocks: list[tuple[tuple[str, ...], str, int]], path: tuple[str, ...]) -> tuple[str, ...]:
    """The outermost container around ``path`` that can be reached without taking in text that is mostly links.

    So headings and sibling parts beside the largest part stay. An article or main element is whole already.
    """
    if any(step.split(".")[0] in ("article", "main") for step in path):
        return path
    for depth in range(len(path) - 1, -1, -1):
        added = [(len(text), linked) for own, text, linked in blocks if own[:depth] == path[:depth] and own[:depth + 1] != path[:depth + 1]]
        if 2 * sum(linked for _, linked in added) > sum(size for size, _ in added):
            return path[:depth + 1]
    return ()


def main_text(blocks: list[tuple[tuple[str, ...], str, int]], path: tuple[str, ...]) -> str:
    """The blocks in and around ``path``, or the page's own best container if it has no such path."""
    for chosen in (path, best_container(blocks)):
        if chosen is not None and any(own[:len(chosen)] == chosen for own, _, _ in blocks):
            chosen = widened(blocks, chosen)
            return "\n".join(text for own, text, _ in blocks if own[:len(chosen)] == chosen)
    return ""


def _paths(batches):
    for batch in batches:
        best = [best_container(PageBlocks(html or "").blocks) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array([None if p is None else list(p) for p in best],
                                                                         pa.list_(pa.string()))], names=["host", "path"])


def _texts(batches):
    for batch in batches:
        texts = [main_text(PageBlocks(html or "").blocks, None if path is None else tuple(path))
                 for html, path in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         names=["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    Blocks are joined by one newline, white space inside a block becomes one space.
    A null or empty page, or one without text outside its furniture, gives an empty
    text. Pages without a host vote together. Repeated pages each keep their row.
    """
    pages = pages.select(F.col("page_id").cast("bigint"), "url", "html", url_host(F.col("url")).alias("host"))
    votes = (pages.select("host", "html").mapInArrow(_paths, "host string, path array<string>")
             .filter("path is not null").groupBy("host", "path").count())
    winners = votes.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path"))
    # Written first, so that the planner knows its size and need not move the pages if it is small.
    return (pages.join(materialize(winners, "host-paths"), "host", "left").select("page_id", "url", "html", "path")
            .mapInArrow(_texts, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("bigint")))
