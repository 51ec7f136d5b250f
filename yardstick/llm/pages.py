"""Main text of web pages by a tree-structured graphical model.

Each node of a page's element tree is either main text or furniture.  A
node's own signs (tag, names, text length, share of links) and its parent's
state both speak for one or the other; one pass of messages up the tree and
one down gives every node's exact probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstick.llm.labelled_pages import labelled_pages

#: Elements whose content is never shown as text, or only inside controls; of formulas only the annotations.
HIDDEN = frozenset(
    "script style noscript template title svg iframe object select textarea button canvas audio video annotation annotation-xml".split()
)
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "html head body address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot"
    " th thead tr ul caption".split()
)
VOID = frozenset("hr".split())
#: Elements that an element of the same kind ends, unless one of the others lies between.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
}
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class PageTree(HTMLParser):
    """Block elements and text blocks of a page, parents before children.

    ``nodes`` holds for each its parent's position and its signs; ``texts``
    the text of each text block by position; ``marks`` the training labels.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes: list[tuple[int, tuple]] = [(-1, ("root",))]
        self.texts: dict[int, str] = {}
        self.marks = [False]
        self.open: list[tuple[str, int]] = [("", 0)]
        #: How many elements of each name are open, so that stray end tags cost no search.
        self.counts: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.linked = self.in_link = 0
        #: Open hidden elements of one name, and the elements opened since the first of them.
        self.hidden: list[str] = []
        self.within: Counter[str] = Counter()
        self.feed(html)
        self.close()
        self.end_block()

    def add(self, signs: tuple, mark: str | None = None) -> int:
        parent = self.open[-1][1]
        self.nodes.append((parent, signs))
        self.marks.append(self.marks[parent] if mark is None else mark == "yes")
        return len(self.nodes) - 1

    def end_block(self) -> None:
        """Turn the text gathered so far into a text block, if there is any."""
        text = " ".join("".join(self.pieces).split())
        if text:
            length = min(10, len(text).bit_length())
            at = self.add(("text", f"length {length}, links {round(3 * min(1, self.linked / len(text)))}"))
            self.texts[at] = text
        self.pieces, self.linked = [], 0

    def end_elements(self, first: int) -> None:
        """End the open elements from position ``first`` on."""
        self.counts.subtract(tag for tag, _ in self.open[first:])
        del self.open[first:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.append(tag)
            elif tag in BLOCKS and tag not in VOID:
                self.within[tag] += 1
        elif tag in HIDDEN:
            self.hidden.append(tag)
        elif tag == "br":
            self.pieces.append(" ")
        elif tag == "a":
            self.in_link = 1
        elif tag in BLOCKS:
            self.end_block()
            self.in_link = 0
            if self.open[-1][0] == "p":
                self.end_elements(len(self.open) - 1)
            if tag in SIBLINGS and any(self.counts[name] for name in SIBLINGS[tag][0]):
                ended, limits = SIBLINGS[tag]
                for i in range(len(self.open) - 1, 0, -1):
                    if self.open[i][0] in limits:
                        break
                    if self.open[i][0] in ended:
                        self.end_elements(i)
            values = dict(attrs)
            names = " ".join(values.get(k) or "" for k in ("class", "id", "role", "itemprop"))
            at = self.add((f"<{tag}>", *_names(names)), values.get("data-main"))
            if tag not in VOID:
                self.open.append((tag, at))
                self.counts[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HIDDEN:  # <svg/> hides nothing that follows
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.pop()
            elif self.within[tag]:
                self.within[tag] -= 1
            elif tag in BLOCKS and self.counts[tag]:  # an element around the hidden one ends, and so does that
                self.hidden = []
            if not self.hidden:
                self.within.clear()
        if self.hidden or tag in HIDDEN:
            return
        if tag == "a":
            self.in_link = 0
        elif tag in BLOCKS:
            self.end_block()
            if self.counts[tag]:
                self.end_elements(next(i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag))

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append(data)
            self.linked += self.in_link * len(data)


@lru_cache(maxsize=10_000)
def _names(text: str) -> tuple[str, ...]:
    """The distinct words in class names and the like."""
    return tuple(dict.fromkeys(word.lower() for word in _NAME.findall(text)))


class PageModel:
    """Potentials of nodes and of parent-child pairs, counted from labelled pages."""

    def __init__(self, pages: Iterable[str]):
        signs, totals, pairs = (Counter(), Counter()), [0, 0], Counter()
        for page in pages:
            tree = PageTree(page)
            for (parent, own), mark in zip(tree.nodes[1:], tree.marks[1:]):
                signs[mark].update(own)
                totals[mark] += 1
                pairs[own[0] == "text", tree.marks[parent], mark] += 1
        #: How much likelier each sign is on a main node than on a furniture node.
        self.odds = {
            sign: (signs[1][sign] + 0.02) / (totals[1] + 1) * (totals[0] + 1) / (signs[0][sign] + 0.02)
            for sign in {*signs[0], *signs[1]} - {"<html>", "<body>"}
        }
        #: Chance of a child's state given its parent's, for elements and for text blocks.
        self.follow = {
            kind: [
                [(pairs[kind, up, down] + 0.5) / (pairs[kind, up, 0] + pairs[kind, up, 1] + 1) for down in (0, 1)]
                for up in (0, 1)
            ]
            for kind in (False, True)
        }

    def evidence(self, signs: tuple) -> float:
        """Odds of main text by the node's own signs; unknown signs say nothing.

        A text block's state follows from its place more than from its length,
        so its signs count by half.
        """
        odds = math.prod(self.odds.get(sign, 1.0) for sign in signs if sign != "text")
        return min(1e6, max(1e-6, math.sqrt(odds) if signs[0] == "text" else odds))

    def marginals(self, nodes: list[tuple[int, tuple]]) -> list[float]:
        """Probability of main text for each node, by sum-product message passing."""
        known: dict[tuple, float] = {}
        main = [known[s] if s in known else known.setdefault(s, self.evidence(s)) for _, s in nodes]
        other = [1.0] * len(nodes)
        main[0] = 1.0  # the root stands outside the page and may be either
        sent = [(1.0, 1.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):  # up: what each subtree says about its parent
            parent, signs = nodes[i]
            (stay, enter), (leave, keep) = self.follow[signs[0] == "text"]
            a, b = other[i], main[i]
            up = (stay * a + enter * b, leave * a + keep * b)
            total = up[0] + up[1]
            sent[i] = up = (up[0] / total, up[1] / total)
            a, b = other[parent] * up[0], main[parent] * up[1]
            total = a + b
            other[parent], main[parent] = a / total, b / total
        for i in range(1, len(nodes)):  # down: what the rest of the page says about each node
            parent, signs = nodes[i]
            (stay, enter), (leave, keep) = self.follow[signs[0] == "text"]
            a, b = other[parent] / sent[i][0], main[parent] / sent[i][1]
            own = other[i] * (stay * a + leave * b), main[i] * (enter * a + keep * b)
            total = own[0] + own[1]
            other[i], main[i] = own[0] / total, own[1] / total
        return main

    def text(self, html: str | None) -> str:
        """Main text: its blocks in page order, two line breaks apart."""
        if not html:
            return ""
        tree = PageTree(html)
        main = self.marginals(tree.nodes)
        return "\n\n".join(text for at, text in tree.texts.items() if main[at] > 0.5)


def extract_text(pages: DataFrame, html_column: str = "html", output: str = "text", model: PageModel | None = None) -> DataFrame:
    """``pages`` with the main text of each whole page; null and empty pages give an empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(model or PageModel(labelled_pages()))

    @F.pandas_udf("string")
    def extracted(batch: pd.Series) -> pd.Series:
        return pd.Series([shared.value.text(html) for html in batch], dtype=object)

    return pages.withColumn(output, extracted(F.col(html_column)))
