"""Main text of web pages by tag-path ratios.

Text nodes are grouped by their path of tags from the root. A path scores by
the length and the punctuation of its text per node: prose has long nodes with
sentence marks, menus have short ones without. Scores are smoothed over
neighbouring paths in page order and fused with those of the paths around them,
and the paths above the threshold are prose. The article is the stretch of the
page with the most prose and least other text, widened to the element around it
if that is mostly prose too, and its heading. Short paragraphs there are kept,
but not elements whose tag or name says that they are something else, such as
menus, adverts, forms or comments. An ``article`` or ``main`` tag only tells how
far the article reaches around the prose.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Comments, elements that hold no text of the page, and tags. Outside its quotes, a tag has 5,000 characters at most.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">]){0,5000}+)>|<[!?/][^>]*>", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
             "sub sup time tt u var wbr".split())
#: Elements beside the article, and names in class, id or role, or last parts of such names, that say the same.
OTHER = set("head nav footer aside form button select dialog menu".split())
OTHER_NAMES = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs "
                  "complementary consent contentinfo cookie cookies footer login masthead menu modal nav navbar "
                  "navigation newsletter notice notices pagination popup promo promotion related search share sharing "
                  "sidebar social sponsor sponsored subscribe toolbar widget".split())
#: What readers wrote. Only these names exclude an ``article`` or a part around all prose.
READERS = set("comment comments commentlist disqus replies reply respond".split())
#: First parts of names that only tell whether a page has such a part.
ABOUT = {"no", "has", "with", "without"}
WHOLE = {"html", "body", "main", "article"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
MARKS = re.compile(r"[.,;:!?…。，、؟]")
#: Score from which on a path is prose: about that of 40 characters with half a sentence mark per node.
PROSE = 4.0


class Element(NamedTuple):
    """An element of a page: the one around it, its tag, and the number of its tag path.

    ``beside`` is the nearest element, itself or around it, whose tag or name says
    that it isn't part of the article, or 0. The rest tells whether it lies in
    an article or main part, in a list item, and in a heading.
    """

    parent: int
    name: str
    path: int
    beside: int
    whole: bool
    listed: bool
    heading: bool


class Page:
    """The elements of a page in page order, and its blocks of text with the element that each lies in."""

    def __init__(self, html: str):
        self.elements = [Element(0, "", 0, 0, False, False, False)]
        self.forms: set[int] = set()
        self.paths: dict[tuple[int, str], int] = {}
        self.blocks: list[tuple[int, str]] = []
        self.ends: dict[int, int] = {}
        self.starts: dict[int, int] = {0: 0}
        self._read(html)

    def _read(self, html: str) -> None:
        stack, opened, parts = [0], Counter(), []
        close = html.rfind(">") + 1

        def close_block() -> None:
            text = " ".join(unescape("".join(parts)).split())
            parts.clear()
            if text:
                self.blocks.append((stack[-1], text))

        def leave(name: str) -> None:
            while True:
                left = stack.pop()
                opened[self.elements[left].name] -= 1
                self.ends[left] = len(self.blocks)
                if self.elements[left].name == name:
                    return

        at = 0
        for found in MARKUP.finditer(html, 0, close):
            parts.append(html[at:found.start()])
            at = found.end()
            end, name, attributes = found.group(2), (found.group(3) or "").lower(), found.group(4)
            if name == "br":
                parts.append(" ")
            if not name or name in VOID:
                continue
            if end:
                if opened[name]:
                    if name not in INLINE or self.elements[stack[-1]].beside:
                        close_block()
                    leave(name)
                elif name not in INLINE:
                    close_block()
                continue
            number, own = len(self.elements), self._is_beside(name, attributes, self.elements[stack[-1]].whole)
            if name not in INLINE or own:
                close_block()
            if name not in INLINE and opened["p"]:
                # A new block ends an open paragraph and what is still open in it.
                leave("p")
            around = self.elements[stack[-1]]
            path = around.path if name in INLINE else self.paths.setdefault((around.path, name), len(self.paths) + 1)
            self.starts[number] = len(self.blocks)
            self.elements.append(Element(stack[-1], name, path, number if own else around.beside,
                                         around.whole or name in ("article", "main"), around.listed or name == "li",
                                         around.heading or name in HEADINGS))
            if name in ("h1", "main", "article") and self.elements[around.beside].name == "form":
                self.forms.add(around.beside)
            stack.append(number)
            opened[name] += 1
        parts.append(html[at:])
        close_block()
        for left in stack:
            self.ends[left] = len(self.blocks)

    def _is_beside(self, name: str, attributes: str, whole: bool) -> bool:
        names = ["".join(x).lower() for x in NAMES.findall(attributes)]
        parts = [re.split(r"[^a-z]+", x.rstrip("-_0123456789")) for own in names for x in own.split()]
        names = {x for own in names for x in own.split()} | {x[-1] for x in parts}
        if name not in ("html", "body") and any(x[0] in READERS or x[-1] in READERS and x[0] not in ABOUT for x in parts):
            return True
        return name in OTHER or name == "header" and not whole or name not in WHOLE and bool(names & OTHER_NAMES)

    def _free(self, element: int) -> bool:
        """Whether nothing around an element says that it isn't part of the article. A form may be around all of it."""
        beside = self.elements[element].beside
        return not beside or beside in self.forms and not self.elements[self.elements[beside].parent].beside

    def article(self) -> list[str]:
        """The texts of the article's blocks."""
        free = [i for i, (element, _) in enumerate(self.blocks) if self._free(element)]
        if not free:
            self.forms.update(x for x, own in enumerate(self.elements) if own.beside == x and own.name == "form")
            free = [i for i, (element, _) in enumerate(self.blocks) if self._free(element)]
        return [self.blocks[i][1] for i in self._reach(free)] if free else []

    def _scores(self, free: list[int]) -> dict[int, float]:
        """Text and punctuation per node of each path, smoothed over the paths before and after it and fused with its parent's."""
        ratios: dict[int, np.ndarray] = {}
        around = {number: parent for (parent, _), number in self.paths.items()}
        for i in free:
            element, text = self.blocks[i]
            ratios.setdefault(self.elements[element].path, np.zeros(3))
            ratios[self.elements[element].path] += (len(text), len(MARKS.findall(text)), 1)
        values = [np.log1p(length / nodes) + np.log1p(marks / nodes) for length, marks, nodes in ratios.values()]
        smooth = np.convolve(np.pad(values, 1, mode="edge"), [0.1, 0.8, 0.1], mode="valid").tolist()
        best: dict[int, float] = {}
        for path, value in zip(ratios, smooth, strict=True):
            best[around.get(path, 0)] = max(best.get(around.get(path, 0), 0), value)
        return {path: (value + best[around.get(path, 0)]) / 2 for path, value in zip(ratios, smooth, strict=True)}

    def _reach(self, free: list[int]) -> list[int]:
        """The blocks of the article among those in ``free``."""
        scores = self._scores(free)
        highest = max(scores.values())
        least = PROSE if highest >= PROSE else highest / 2
        sizes = [len(self.blocks[i][1]) for i in free]
        prose = [scores[self.elements[self.blocks[i][0]].path] >= least for i in free]
        # The stretch with the largest sum, where prose counts for its length and other text against it.
        sums = [0, *accumulate(size if good else -size for size, good in zip(sizes, prose, strict=True))]
        lowest = list(accumulate(range(len(sums)), lambda low, i: i if sums[i] < sums[low] else low))
        end = max(range(1, len(sums)), key=lambda i: sums[i] - sums[lowest[i - 1]])
        start = lowest[end - 1]

        around = self._around(free[start], free[end - 1])
        inside = [at for at, i in enumerate(free) if self.starts[around] <= i < self.ends[around]]
        if self.elements[around].whole or sum(sizes[at] for at in inside) < 2 * sum(sizes[start:end]):
            start, end = min(start, inside[0]), max(end, inside[-1] + 1)
        for at in range(start - 1, -1, -1):
            block = self.elements[self.blocks[free[at]][0]]
            if block.listed or self.elements[around].whole:
                break
            if block.heading:
                start = at
                break
        return free[start:end]

    def _around(self, first: int, last: int) -> int:
        """The element around two blocks and all between them: an article or main part, if they lie in one."""
        element = self.blocks[first][0]
        while self.ends[element] <= last or self.elements[element].name in INLINE or self.elements[element].name in ("p", *HEADINGS):
            element = self.elements[element].parent
        own = element
        while self.elements[own].whole and self.elements[own].name not in ("article", "main"):
            own = self.elements[own].parent
        return own


def main_text(html: str | None) -> str:
    """The article's blocks, joined by one space."""
    return " ".join(Page(html).article()) if html else ""


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, white space in a block is one space, and
    blocks are joined by one space in page order. Null or empty pages, and
    pages of nothing but menus and the like, have an empty text. Repeated rows
    come back repeated; other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x) for x in batch["html"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    return pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "cast(html as string) html").mapInArrow(
        extract, "page_id long, url string, text string")
