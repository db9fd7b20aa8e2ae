"""Main text of web pages, from flat blocks that a decision tree tells apart.

A page is cut into blocks at the tags that start a new line or box. What counts for a block is
its number of words and its share of linked words, the same of the blocks before and after it,
and what the elements around it say about themselves by tag, class or id. The tree is trained
here on a small table of labelled blocks.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.shared import by_slices

# A comment, declaration or tag. An unclosed tag ends at the next one; a quoted value may hold any sign.
ATTRIBUTES = r"""(?>(?:[^<>=]+|=\s*+(?:"[^"]*"|'[^']*')|=)*)"""
TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/<>]*)({ATTRIBUTES})(?:>|(?=<)|\Z)", re.DOTALL)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
# Elements whose content isn't text to read.
HIDDEN = frozenset("script style noscript template svg iframe object canvas select textarea button title math video audio map datalist".split())
# Among them, those in which tags don't count.
RAW = frozenset("script style textarea title iframe noscript".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
ARTICLE = frozenset("article main".split())
AROUND = frozenset("nav header footer aside menu dialog form".split())
# Elements that end where one of these begins, unless one of the second group has been opened in between.
ENDS = {
    "li": ("li", "ul ol menu"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "td": ("td th", "table"),
    "th": ("td th", "table"),
    "tr": ("td th tr", "table"),
    "tbody": ("td th tr thead tbody", "table"),
    "tfoot": ("td th tr thead tbody", "table"),
    "option": ("option", "select datalist"),
}
ENDS = {tag: (ended.split(), within.split()) for tag, (ended, within) in ENDS.items()}
# Words in class names, ids and roles of parts that stand around the article, or that hold it.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent contentinfo "
    "cookie cookies copyright disqus footer gdpr header legal login masthead menu modal nav navbar navigation newsletter notice "
    "overlay pager pagination popup promo promoted promotion related recommended replies reply respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe tags toc toolbar widget".split()
)
TEXT_WORDS = frozenset("article body content entry main post story text".split())
# First words of names that only tell what a part has or belongs to, such as has-sidebar or tag-search.
TELLS_OTHER = frozenset("category has have hide is no not show tag type with without".split())

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "in_article", "set_aside")
# Labelled blocks, made up to show each kind of block: the features in order, then 1 for main text.
LABELLED = """
 60 0.0  45 0.0  80 0.0 1 0 1 |  12 0.0   0 0.0  60 0.0 1 0 1 |   4 0.0  30 0.0  70 0.0 1 0 1 |   1 0.0  40 0.0  20 0.0 1 0 1
  8 0.0   9 0.0   0 0.0 1 0 1 |  25 0.3  60 0.0  50 0.1 1 0 1 |   5 1.0  50 0.0  45 0.0 1 0 1 |  90 0.1   6 0.0   2 1.0 1 0 1
  2 0.0   3 0.0   0 0.0 1 0 1 |   1 0.0   2 0.0   1 0.0 1 0 1 |   1 0.0   1 0.0   6 0.0 1 0 1 |   9 0.0  70 0.0   0 0.0 1 0 1
  6 0.0   8 0.0   5 0.0 1 0 1 |   3 1.0   4 1.0   3 1.0 1 0 1 |   2 1.0   2 1.0   0 0.0 1 0 1 |   5 0.5   1 1.0   4 0.9 1 0 1
  4 0.0   0 0.0   2 0.0 1 0 1 |  22 0.0   6 0.0   5 0.0 1 0 1 |   7 0.2   3 0.0   2 1.0 1 0 1 |   1 1.0   0 0.0   2 0.0 1 0 1
  2 0.0   3 0.0   2 0.0 1 0 1 |   3 0.0   5 1.0  80 0.0 1 0 1 |  15 0.0   1 1.0   9 0.0 1 0 1 |   1 1.0   9 0.0   8 0.0 1 0 1
 55 0.0  40 0.0  65 0.0 0 0 1 |  70 0.1   8 0.0  50 0.0 0 0 1 |  40 0.0   2 1.0  45 0.0 0 0 1 |  30 0.0  60 0.0   3 1.0 0 0 1
 18 0.0  50 0.0  40 0.0 0 0 1 |  14 0.1  35 0.0  60 0.1 0 0 1 |   7 0.0  44 0.0  52 0.0 0 0 1 |   6 0.0   3 1.0  75 0.0 0 0 1
 24 0.0  26 0.0  22 0.0 0 0 1 |  22 0.0   0 0.0  25 0.0 0 0 1 |  25 0.0  23 0.0   0 0.0 0 0 1 |  16 0.0  30 0.0   0 0.0 0 0 1
  1 1.0   1 1.0   1 1.0 0 0 0 |   2 1.0   3 1.0   2 1.0 0 0 0 |   6 0.9   2 1.0   5 1.0 0 0 0 |   3 0.0   1 1.0   2 1.0 0 0 0
  8 0.0   2 1.0   4 0.5 0 0 0 |   5 0.2   4 1.0   0 0.0 0 0 0 |  12 0.8   9 0.9  10 0.9 0 0 0 |   4 0.0   0 0.0   1 1.0 0 0 0
 20 0.7  30 0.0   2 1.0 0 0 0 |   9 1.0  60 0.0  50 0.0 0 0 0 |   2 0.0   2 0.0   3 0.0 0 0 0 |   5 0.0   6 0.0   0 0.0 0 0 0
  1 1.0   1 1.0   1 1.0 0 1 0 |  30 0.0   5 0.0  60 0.0 0 1 0 |  12 0.0   1 1.0  70 0.0 0 1 0 |  80 0.0  50 0.0  60 0.0 0 1 0
 45 0.0   3 0.0  50 0.0 1 1 0 |  10 0.2  60 0.0  12 0.1 1 1 0 |   3 1.0   2 1.0   9 0.0 1 1 0 |   6 0.0  80 0.0   0 0.0 1 1 0
 14 0.0  70 0.0   0 0.0 0 1 0 |   8 0.0   9 0.0  10 0.0 0 1 0 |  25 0.1  20 0.0  22 0.0 1 1 0 |   1 0.0  33 0.0  28 0.0 1 1 0
"""


@dataclass(frozen=True)
class Tree:
    """A decision tree as arrays by node: feature (-1 at a leaf), threshold, node for larger values, share of label 1."""

    feature: np.ndarray
    threshold: np.ndarray
    larger: np.ndarray
    share: np.ndarray

    def keeps(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), np.int64)
        while (inner := self.feature[node] >= 0).any():
            above = x[np.arange(len(x)), np.maximum(self.feature[node], 0)] > self.threshold[node]
            node = np.where(inner, np.where(above, self.larger[node], node + 1), node)
        return self.share[node] >= 0.5


def train_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> Tree:
    """Splits by the lowest Gini impurity until nodes are pure or ``depth`` is reached."""
    nodes: list[list[float]] = []

    def grow(rows: np.ndarray, left: int) -> None:
        node, best = len(nodes), (len(rows) * y[rows].mean() * (1 - y[rows].mean()) - 1e-9, -1, 0.0)
        nodes.append([-1, 0.0, 0, y[rows].mean()])
        for f in range(x.shape[1]) if left else ():
            values = np.unique(x[rows, f])
            for cut in (values[1:] + values[:-1]) / 2:
                sides = [y[rows[x[rows, f] > cut]], y[rows[x[rows, f] <= cut]]]
                best = min(best, (sum(len(s) * s.mean() * (1 - s.mean()) for s in sides), f, cut))
        if best[1] >= 0:
            above = x[rows, best[1]] > best[2]
            grow(rows[~above], left - 1)
            nodes[node][:3] = best[1], best[2], len(nodes)
            grow(rows[above], left - 1)

    grow(np.arange(len(x)), depth)
    feature, threshold, larger, share = np.array(nodes).T
    return Tree(feature.astype(np.int64), threshold, larger.astype(np.int64), share)


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    rows = np.array([[float(v) for v in row.split()] for row in LABELLED.replace("|", "\n").split("\n") if row.strip()])
    return rows[:, :-1], rows[:, -1]


def _says(tag: str, attributes: str) -> int:
    """1 for an element that holds an article, 2 for one that stands aside, 0 for any other."""
    if tag in AROUND:
        return 2
    if tag in ("body", "html"):
        return 0
    article = tag in ARTICLE
    for value in NAMED.findall(attributes) if attributes else ():
        for name in value.strip("\"'").split():
            words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
            if words and words[0] not in TELLS_OTHER:
                if tag != "main" and not ASIDE_WORDS.isdisjoint(words):
                    return 2
                article = article or tag not in INLINE and not TEXT_WORDS.isdisjoint(words)
    return int(article)


@dataclass
class Aside:
    """An element that stands aside, the one around it (-1: none), and what it holds."""

    tag: str
    around: int
    words: int = 0
    holds_article: bool = False

    def is_page(self, words: int) -> bool:
        """Whether it is rather a wrapper around the whole page, of ``words`` words."""
        wraps = self.tag == "form" or self.holds_article and self.tag not in AROUND
        return wraps and 2 * self.words > words


def page_blocks(page: str) -> list[tuple[str, int, bool, bool]]:
    """Text, number of linked words, and whether it is in an article and set aside, for each block of a page.

    Character references are decoded; white space within a block is one space. Everything in a
    part that stands aside does so too, unless the part turns out to hold the article.
    """
    blocks: list[tuple[str, int, bool, int]] = []
    asides: list[Aside] = []
    # Open elements: tag, whether hidden, whether in an article, number of the innermost aside. And where each tag is open.
    around: list[tuple[str, bool, bool, int]] = [("", False, False, -1)]
    places: dict[str, list[int]] = {}
    parts, linked, in_link, at = [], 0, False, 0

    def close_block() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(parts)).split()):
            _, _, article, aside = around[-1]
            blocks.append((text, linked, article, aside))
            if aside >= 0:
                asides[aside].words += text.count(" ") + 1
        parts.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if text and not around[-1][1]:
            parts.append(text)
            linked += len(text.split()) if in_link else 0

    def close(place: int) -> None:
        while len(around) > place:
            places[around.pop()[0]].pop()

    last = lambda tags: max((places[tag][-1] for tag in tags if places.get(tag)), default=0)

    while at < len(page):
        match = TAG.search(page, at)
        take(page[at : match.start()] if match else page[at:])
        if not match:
            break
        at = match.end()
        if match[2] is None:
            continue
        tag, closing = match[2].lower(), bool(match[1])
        if tag == "br":
            take(" ")
        elif tag == "a":
            in_link = not closing
        inline = tag in INLINE
        if parts and not inline:
            close_block()
        if closing:
            if place := last([tag]):
                # What stands aside within a line is a block of its own.
                if parts and around[place][3] != around[place - 1][3]:
                    close_block()
                close(place)
            continue
        if not inline and (place := last(["p"])) and place == len(around) - 1:
            close(place)
        if tag in ENDS:
            ended, within = ENDS[tag]
            if (place := min((places[t][-1] for t in ended if places.get(t) and places[t][-1] > last(within)), default=0)):
                close(place)
        if tag in EMPTY:
            continue
        _, hidden, article, aside = around[-1]
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
        says = 0 if hidden else _says(tag, match[3])
        if inline and says != 2 and tag not in HIDDEN:
            continue
        if says == 2:
            if inline and parts:
                close_block()
            asides.append(Aside(tag, aside))
            aside = len(asides) - 1
        elif aside >= 0 and (tag in ARTICLE or tag == "h1"):
            asides[aside].holds_article = True
        places.setdefault(tag, []).append(len(around))
        around.append((tag, hidden or tag in HIDDEN, article or says == 1, aside))
    close_block()
    words = sum(text.count(" ") + 1 for text, *_ in blocks)
    for part in reversed(asides):
        if part.around >= 0:
            asides[part.around].words += part.words
            asides[part.around].holds_article |= part.holds_article and part.is_page(words)
    set_aside: list[bool] = []
    for part in asides:
        set_aside.append(not part.is_page(words) or part.around >= 0 and set_aside[part.around])
    return [(text, links, article, aside >= 0 and set_aside[aside]) for text, links, article, aside in blocks]


def block_features(pages: list[list[tuple[str, int, bool, bool]]]) -> np.ndarray:
    """The features of all blocks of several pages: a row for each block, and one of zeros in front of each page."""
    rows = [row for blocks in pages for row in [(0, 0, 0, 0), *[(text.count(" ") + 1, *rest) for text, *rest in blocks]]]
    own = np.array([*rows, (0, 0, 0, 0)], np.float64)
    own[:, 1] = np.minimum(1, own[:, 1] / np.maximum(own[:, 0], 1))
    near = own[:, :2]
    return np.hstack([near, np.roll(near, 1, axis=0), np.roll(near, -1, axis=0), own[:, 2:]])[:-1]


def main_texts(pages: list[str], tree: Tree) -> list[str]:
    """The main text of each page: its kept blocks in order, a line each."""
    found = [page_blocks(page) for page in pages]
    x = block_features(found)
    keep, marked, at, out = tree.keeps(x).tolist(), (x[:, 6] > 0).tolist(), 0, []
    for blocks in found:
        at, end = at + 1, at + 1 + len(blocks)
        rows = [row for row in zip(blocks, keep[at:end], marked[at:end], strict=True) if row[1]]
        # Where a page marks its article, text outside of it isn't part of it.
        article = any(inside for *_, inside in rows)
        out.append("\n".join(block[0] for block, _, inside in rows if inside or not article))
        at = end
    return out


def extract(page: Column | str) -> Column:
    """Main text of HTML pages as a string; empty for null pages and pages without any."""
    tree = train_tree(*labelled_blocks())

    @F.arrow_udf(T.StringType())
    def texts(pages: pa.Array) -> pa.Array:
        return by_slices(pages, lambda part: pa.array(main_texts(part.to_pylist(), tree), pa.string()), pa.string())

    return texts(page)
