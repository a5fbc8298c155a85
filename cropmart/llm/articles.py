"""The main text of web pages, found by the ratios of text to tag paths.

Every block of text has a tag path from the root of its page.  Article text gathers on few
paths, with long blocks and much punctuation; menus and notices have many short blocks on
theirs.  Per path the text and the punctuation of a block are averaged, smoothed over
neighbouring blocks and fused into one score.  Paths well above the page's spread hold the
article.  It is whole: whatever else lies in the element around those blocks belongs to it
as well, such as headings, lists and short paragraphs.

Elements that by their tag, role or class are page furniture are left out beforehand.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cropmart.llm.tables import read

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label "
                   "mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is never article text.
FURNITURE = frozenset("head nav footer aside form script style noscript template iframe object svg "
                      "canvas audio video button select textarea dialog menu title".split())
#: Words in a class, id or role that mark page furniture, adverts, notices or reader comments.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav "
    "navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent "
    "gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login "
    "search share sharing social related recommended recommendations comment comments commentlist "
    "respond disqus replies reply pager pagination toolbar skip copyright disclaimer "
    "contentinfo complementary".split())
#: Words that turn such a mark into a statement about the layout, as in "no-sidebar".
LAYOUT = frozenset("no has with without".split())
PAGE_HEADERS = frozenset("header page-header site-header pageheader siteheader topbar".split())
#: Starting one of these elements ends an open one of the named kinds, up to a boundary.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"},
        "th": {"td", "th"}}
BOUNDARY = frozenset("ul ol dl table div section article main body blockquote td th".split())
#: Elements that cannot lie in a paragraph and so end it.
AFTER_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 "
                            "h5 h6 header hr main nav ol p pre section table ul".split())
#: Elements that can hold a whole article, beside all else.
CONTAINERS = frozenset("html body div section article main center table tbody tr td".split())
NAME_PARTS = re.compile(r"[a-z]+")
PUNCTUATION = re.compile(r"[.,;:!?\u2026\u3001\u3002\uff0c\uff01\uff1f\u060c\u061f]")
#: Weights of a block's neighbours at either side, nearest first.
NEIGHBOURS = (0.5, 0.25)
#: An element holds the article if this share of the content lies in it.
MOST_CONTENT = 0.6


@dataclass(frozen=True)
class Block:
    """A block of text: the element it lies in, and how many characters are link text."""

    element: int
    text: str
    linked: int


class PageReader(HTMLParser):
    """Collects the text blocks of a page and the elements around them.

    Elements are numbered as they open, the page itself being 0.  ``parents`` and ``tags``
    describe them; ``paths`` numbers their tag paths.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.paths = [0], [""], [0]
        self.path_numbers: dict[tuple[int, str], int] = {}
        self.open = [("", 0)]
        self.articles = self.links = 0
        self.hidden_from = 0
        self.blocks: list[Block] = []
        self.line: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        """Finish the text gathered since the last block element began or ended."""
        if self.line:
            text = " ".join("".join(self.line).split())
            if text:
                self.blocks.append(Block(self.open[-1][1], text, self.linked))
            self.line, self.linked = [], 0

    def _is_furniture(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool:
        if tag in FURNITURE or tag == "header" and not self.articles:
            return True
        if tag in ("html", "body", "main") or not attributes:
            return False
        names = " ".join(v for k, v in attributes if v and k in ("class", "id", "role")).lower()
        if not self.articles and not PAGE_HEADERS.isdisjoint(names.split()):
            return True
        return any(not MARKS.isdisjoint(parts) and LAYOUT.isdisjoint(parts)
                   for parts in map(NAME_PARTS.findall, names.split())
                   ) or any(k == "hidden" for k, _ in attributes)

    def _close(self, depth: int) -> None:
        """Close the open elements from ``depth`` on."""
        if any(tag not in INLINE for tag, _ in self.open[depth:]):
            self.end_block()
        for tag, _ in self.open[depth:]:
            self.links -= tag == "a"
            self.articles -= tag in ("article", "main")
        del self.open[depth:]
        if len(self.open) <= self.hidden_from:
            self.hidden_from = 0

    def _close_nearest(self, kinds: frozenset[str] | set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in kinds:
                return self._close(depth)
            if self.open[depth][0] in BOUNDARY:
                return

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in AFTER_PARAGRAPH:
            self._close_nearest({"p"})
        elif tag in ENDS:
            self._close_nearest(ENDS[tag])
        if tag == "br":
            self.line.append(" ")
        element = self.open[-1][1]
        if tag not in INLINE:
            self.end_block()
            if tag not in VOID:
                step = (self.paths[element], tag)
                self.parents.append(element)
                self.tags.append(tag)
                self.paths.append(self.path_numbers.setdefault(step, len(self.path_numbers) + 1))
                element = len(self.tags) - 1
        if tag in VOID:
            return
        if not self.hidden_from and self._is_furniture(tag, attributes):
            self.hidden_from = len(self.open)
        self.open.append((tag, element))
        self.links += tag == "a"
        self.articles += tag in ("article", "main")

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                return self._close(depth)
            if tag in INLINE and self.open[depth][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden_from:
            self.line.append(data)
            self.linked += len(data) if self.links else 0


def content_blocks(page: PageReader) -> np.ndarray:
    """Which blocks lie on tag paths with much text and punctuation for their blocks."""
    path = np.unique([page.paths[b.element] for b in page.blocks], return_inverse=True)[1]
    blocks = np.bincount(path)
    scores = np.ones(len(path))
    for amounts in ([len(b.text) - min(b.linked, len(b.text)) for b in page.blocks],
                    [len(PUNCTUATION.findall(b.text)) for b in page.blocks]):
        ratio = (np.bincount(path, amounts) / blocks)[path]
        smooth, weights = ratio.copy(), np.ones(len(ratio))
        for distance, weight in enumerate(NEIGHBOURS, 1):
            smooth[distance:] += weight * ratio[:-distance]
            smooth[:-distance] += weight * ratio[distance:]
            weights[distance:] += weight
            weights[:-distance] += weight
        scores *= 1 + (np.bincount(path, smooth / weights) / blocks)[path]
    scores = np.sqrt(scores)
    return scores >= min(scores.std(), scores.max())


def _sums(page: PageReader, amounts: Iterable[float]) -> list[float]:
    """For every element, the sum of ``amounts`` (one per block) over the blocks inside it."""
    inside = [0.0] * len(page.tags)
    for block, amount in zip(page.blocks, amounts):
        inside[block.element] += amount
    for element in range(len(inside) - 1, 0, -1):
        inside[page.parents[element]] += inside[element]
    return inside


def article_element(page: PageReader, content: list[float]) -> int:
    """The innermost element that holds most of the ``content`` and the heading above it."""
    headings = _sums(page, [page.tags[b.element] == "h1" for b in page.blocks])
    children: dict[int, list[int]] = {}
    for element in range(1, len(page.tags)):
        if content[element] and page.tags[element] in CONTAINERS:
            children.setdefault(page.parents[element], []).append(element)
    chosen = 0
    while chosen in children and page.tags[chosen] != "article":
        largest = max(children[chosen], key=content.__getitem__)
        if content[largest] < MOST_CONTENT * content[chosen] or headings[largest] < headings[chosen]:
            break
        chosen = largest
    return chosen


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, separated by empty lines."""
    page = PageReader()
    page.feed(html)
    page.close()
    page.end_block()
    if not page.blocks:
        return ""
    content = _sums(page, [len(b.text) * c for b, c in zip(page.blocks, content_blocks(page))])
    article = article_element(page, content)
    links = _sums(page, [min(b.linked, len(b.text)) for b in page.blocks])
    texts = _sums(page, [len(b.text) for b in page.blocks])
    # An element belongs to the article if its parent does; outside of a marked-up article,
    # boxes without any content and lists of mere links do not.
    marked = page.tags[article] == "article"
    belongs = [False] * len(page.tags)
    belongs[article] = True
    for element in range(article + 1, len(page.tags)):
        box = page.tags[element] in CONTAINERS and not content[element]
        belongs[element] = belongs[page.parents[element]] and (
            marked or not box and links[element] < 0.8 * max(texts[element], 1))
    return "\n\n".join(b.text for b in page.blocks if belongs[b.element])


def extract_articles(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by an empty line.  A NULL or empty page, or one without text, gives an
    empty text; repeated rows are read each by itself, other columns ignored.  Markup may be
    broken or cut off.  Returns ``page_id, url, text, n_chars`` (code points of the text).
    """
    types = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}

    def read_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py() or "") for h in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        read_pages, f"page_id {types['page_id']}, url {types['url']}, text string, n_chars long")


def page_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`extract_articles` over the whole table ``pages``."""
    return extract_articles(read(spark, source_dir, "pages"))
