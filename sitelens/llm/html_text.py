"""The main text of web pages, without menus, headers, footers, adverts, forms and comments.

A page is read as a flat list of text blocks.  Each block is described by its number of
words and its share of words inside links, by the same two figures of the blocks before
and after it, and by what the elements around it say they are.  A decision tree, learned
from the few marked pages in `example_pages`, then tells main text from the rest.

A null, empty or textless page gives an empty text.  Unclosed comments, scripts and tags
reach to the end of the page, as in browsers.
"""

from __future__ import annotations

import bisect
import html
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.example_pages import EXAMPLES
from sitelens.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?:\s(?:[^>\"'/]|\"[^\"]*+\"|'[^']*+'|/(?!>))*+)?/>"
    r"|<(script|style|template|noscript|svg|textarea|select|iframe|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"(?:^|\s)(?:class|id|role|data-main)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements before which an open paragraph, list item or table cell ends without an end tag.
ENDS = dict.fromkeys(
    "address article aside blockquote center details dialog div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split(),
    frozenset("p"),
) | {
    "li": frozenset(("p", "li")), "dt": frozenset(("p", "dt", "dd")), "dd": frozenset(("p", "dt", "dd")),
    "td": frozenset(("p", "td", "th")), "th": frozenset(("p", "td", "th")), "tr": frozenset(("p", "td", "th", "tr")),
}
MAIN_ELEMENTS = frozenset(["article", "main"])
OTHER_ELEMENTS = frozenset("nav footer aside form button menu dialog".split())
#: Names that pages commonly give to elements around the main text, and around anything else.
MAIN_NAMES = re.compile(r"^(main|article|content|post|entry|story)([-_]?(main|body|content|text|article))?$", re.IGNORECASE)
_OTHER = (
    "comment|sidebar|cookie|consent|newsletter|subscribe|breadcrumb|footer|masthead|navigation"
    "|nav|menu|header|notice|login|search|popup|modal|social|share|related|widget|replies|respond"
)
OTHER_NAMES = re.compile(
    r"^(ads?|adverts?|advertisement|banner|sponsor(ed)?|promo)([-_]|$)"
    rf"|(^|[-_]|site|page|left|right|main|post)({_OTHER})s?([-_0-9]|list|form|area|box|bar|banner|text|body|wrap|$)",
    re.IGNORECASE,
)
#: Names that leave no doubt, so that an article inside is a comment or a teaser.
WHOLE_NAMES = re.compile(rf"^({_OTHER})s?$", re.IGNORECASE)
#: Names such as has-sidebar and comments-open tell how a page is set up, not what an element holds.
STATE_NAMES = re.compile(r"(^|[-_])(has|with|without|no|is|open|opened|closed|enabled|disabled|on|off)([-_]|$)", re.IGNORECASE)
WINDOW = ("words", "links", "words_before", "links_before", "words_after", "links_after", "in_main", "in_other", "heading")


class Block(NamedTuple):
    text: str
    words: int
    links: float
    in_main: bool
    in_other: bool
    heading: bool
    marked: bool


class Node(NamedTuple):
    """Goes to `low` where feature < cut, else to `high`; a leaf has no feature and `main` as its answer."""

    main: bool
    feature: int = -1
    cut: float = 0.0
    low: Node | None = None
    high: Node | None = None


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page; inline elements don't end a block."""
    found: list[Block] = []
    stack: list[tuple[str, bool, int, bool]] = [("", False, 0, False)]  # element, in main, in other (1 by a part of a name only), marked
    pieces: list[str] = []
    linked = links = 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            words = text.count(" ") + 1
            _, main, other, marked = stack[-1]
            heading = any(re.fullmatch("h[1-6]", x[0]) for x in stack[-3:])
            found.append(Block(text, words, min(1.0, linked / words), main, other > 0, heading, marked))
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        text = html.unescape(raw)
        pieces.append(text)
        linked += len(text.split()) if links else 0

    page, at = page or "", 0
    form_ends = [m.start() for m in re.finditer("</form", page, re.IGNORECASE)]
    for token in TOKEN.finditer(page):
        if token.start() > at:
            add(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name == "a":
            links = 0 if token[2] else 1
        if name == "br":
            pieces.append(" ")
        if name in INLINE:
            continue
        close()
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                del stack[depth:]
        while not token[2] and stack[-1][0] in ENDS.get(name, ()):
            stack.pop()
        if not token[2] and name not in VOID:
            _, main, other, marked = stack[-1]
            names = [] if name in ("html", "body") else [x for value in NAMED.findall(token[4]) for x in value.strip("\"'").split()]
            main = main or name in MAIN_ELEMENTS or any(map(MAIN_NAMES.search, names))
            if name == "main" or name == "article" and other == 1 and all(x[0] != "article" for x in stack):
                other = 0  # it was only the name of a wrapper
            if name == "form" and _reach(form_ends, at, len(page)) > len(page) / 2:
                names = []  # some platforms wrap the whole page in a form
            elif name in OTHER_ELEMENTS or name == "header" and not main or any(map(WHOLE_NAMES.search, names)):
                other = 2
            elif name not in MAIN_ELEMENTS and any(OTHER_NAMES.search(x) and not STATE_NAMES.search(x) for x in names):
                other = max(other, 1)
            stack.append((name, main, other, marked or "marked-main" in names))
    if at < len(page):
        add(page[at:])
    close()
    return found


def _reach(ends: list[int], at: int, end: int) -> int:
    """How far it is from `at` to the next of `ends`, or else to `end`."""
    i = bisect.bisect_left(ends, at)
    return (ends[i] if i < len(ends) else end) - at


def features(found: list[Block]) -> np.ndarray:
    """One row per block with the figures named in WINDOW; outside the page everything is 0."""
    own = np.array([(b.words, b.links, b.in_main, b.in_other, b.heading) for b in found], float).reshape(-1, 5)
    padded = np.pad(own[:, :2], ((1, 1), (0, 0)))
    return np.hstack([own[:, :2], padded[:-2], padded[2:], own[:, 2:]])


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Node:
    """A binary decision tree; each cut leaves the least Gini impurity, the first such cut on ties."""
    answer = bool(2 * labels.sum() >= len(labels))
    if not depth or labels.all() or not labels.any():
        return Node(answer)
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for cut in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] < cut
            impurity = sum(side.sum() * (1 - side.mean()) for side in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = (impurity, feature, cut, low)
    if best is None:
        return Node(answer)
    _, feature, cut, low = best
    return Node(answer, feature, float(cut), grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1))


@lru_cache(maxsize=1)
def learned_tree() -> Node:
    """The tree learned from the marked example pages."""
    pages = [blocks(page) for page in EXAMPLES]
    return grow(np.vstack([features(x) for x in pages]), np.array([b.marked for x in pages for b in x]))


def main_text(page: str | None) -> str:
    """The main blocks of one page in order, one per line."""
    found = blocks(page)
    kept = []
    for block, row in zip(found, features(found)):
        node = learned_tree()
        while node.low and node.high:
            node = node.low if row[node.feature] < node.cut else node.high
        if node.main:
            kept.append(block.text)
    return "\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) per row of `pages` (page_id, url, html)."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = pa.array([main_text(page.as_py()) for page in part.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string")


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
