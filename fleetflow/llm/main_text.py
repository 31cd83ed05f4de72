"""The main text of web pages: flat text blocks, classified by a small decision tree.

A page is cut into blocks at block-level tags.  Each block is described by its
words and link density, those of its neighbours, and whether it stands in an
article or in an element that serves navigation, advertising, forms or comments.
An element that holds an article is layout, whatever its name, unless it lists
comments or other pages.
A decision tree learnt from a small labelled table tells text from the rest.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetflow.llm.shared import over_texts

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|math|iframe|object|textarea|select|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)

INLINE = set("a abbr acronym b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = set("nav header footer aside form button dialog menu head".split())
ARTICLE = {"article", "main"}
PAGE = {"html", "body", "main", "article"}     # their names describe the layout
LISTS = {"aside", "nav", "footer", "dialog", "menu"}  # articles in these are not the page's own
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}  # their ids name what they are about

# Parts of class names, ids and roles: of lists of other pages or comments, of other elements around an article, and of
# elements in general.  A name counts if all of its parts are among them, so ``related-posts`` does and ``related-work`` doesn't.
LIST_PARTS = r"ads?|advert\w*|sponsor\w*|promo\w*|related|recommended|comments?|replies|disqus"
ASIDE_PARTS = (r"banner|sidebar|side|nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer|cookies?|consent|notice|popup|modal|newsletter|"
               r"subscribe|signup|login|search|share|sharing|social|widget|toolbar|complementary|contentinfo")
PLAIN_PARTS = (r"site|page|main|global|primary|secondary|top|bottom|left|right|inner|outer|wrap|wrapper|container|box|bar|area|block|section|column|col|"
               r"row|list|item|items|link|links|button|buttons|icons?|form|post|posts|article|articles|stories|content|text|panel|slot|unit|\d+")


def whole_names(parts: str) -> re.Pattern:
    plain = f"(?:{ASIDE_PARTS}|{LIST_PARTS}|{PLAIN_PARTS})"
    return re.compile(rf"(?:^|\s)(?:{plain}[_-]+)*(?:{parts})\d*(?:[_-]+{plain})*(?:$|\s)", re.I)


LIST_NAMES, ASIDE_NAMES = whole_names(LIST_PARTS), whole_names(f"{ASIDE_PARTS}|{LIST_PARTS}")
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Labelled blocks: words, link density, words and link density of the block before, the same of
# the block after, whether it is in an article, whether it is in an aside element, and whether it is text.
LABELLED = np.array([
    (6, 0.0, 0, 0.0, 80, 0.0, 1, 0, 1), (80, 0.0, 6, 0.0, 60, 0.1, 1, 0, 1), (1, 0.0, 45, 0.0, 70, 0.0, 1, 0, 1),
    (120, 0.05, 90, 0.0, 3, 0.0, 1, 0, 1), (4, 1.0, 50, 0.0, 60, 0.0, 1, 0, 1), (2, 0.0, 2, 0.0, 2, 0.0, 1, 0, 1),
    (5, 1.0, 6, 1.0, 4, 1.0, 1, 0, 1), (3, 1.0, 70, 0.0, 5, 1.0, 1, 0, 1), (9, 1.0, 4, 1.0, 40, 0.0, 1, 0, 1),
    (40, 0.0, 5, 0.0, 35, 0.0, 0, 0, 1), (90, 0.1, 40, 0.0, 70, 0.0, 0, 0, 1), (25, 0.0, 60, 0.0, 4, 1.0, 0, 0, 1),
    (7, 0.0, 2, 1.0, 55, 0.0, 0, 0, 1), (14, 0.0, 70, 0.0, 80, 0.0, 0, 0, 1), (30, 0.2, 20, 0.0, 25, 0.0, 0, 0, 1),
    (6, 1.0, 5, 0.0, 60, 0.1, 0, 0, 1), (15, 0.9, 80, 0.0, 4, 0.0, 0, 0, 1), (3, 1.0, 2, 0.1, 2, 0.0, 0, 0, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0), (2, 1.0, 1, 1.0, 2, 1.0, 0, 1, 0), (30, 0.0, 2, 1.0, 50, 0.0, 0, 1, 0),
    (12, 0.0, 70, 0.0, 0, 0.0, 0, 1, 0), (45, 0.0, 60, 0.0, 40, 0.0, 0, 1, 0), (8, 0.3, 90, 0.0, 0, 0.0, 1, 1, 0),
    (60, 0.0, 10, 0.0, 55, 0.0, 1, 1, 0), (3, 0.0, 80, 0.0, 60, 0.0, 1, 1, 0), (5, 1.0, 6, 1.0, 4, 1.0, 0, 0, 0),
    (12, 0.9, 8, 0.9, 15, 0.8, 0, 0, 0), (3, 0.8, 1, 1.0, 60, 0.0, 0, 0, 0), (40, 0.9, 3, 1.0, 5, 1.0, 0, 0, 0),
    (4, 1.0, 70, 0.0, 6, 1.0, 0, 0, 0), (9, 1.0, 3, 0.0, 30, 0.9, 0, 0, 0), (2, 1.0, 40, 0.9, 2, 0.0, 0, 0, 0),
])

Tree = tuple[int, float, "Tree", "Tree"] | float


def grow(rows: np.ndarray, depth: int = 5) -> Tree:
    """A decision tree by least Gini impurity; leaves are the share of text."""
    target = rows[:, -1]
    if depth == 0 or target.min() == target.max():
        return float(target.mean())
    best = None
    for feature in range(rows.shape[1] - 1):
        values = np.unique(rows[:, feature])
        for cut in (values[1:] + values[:-1]) / 2:
            left = rows[:, feature] <= cut
            impurity = sum(part.sum() * part_target.mean() * (1 - part_target.mean())
                           for part, part_target in ((left, target[left]), (~left, target[~left])))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(cut), left
    if best is None:
        return float(target.mean())
    _, feature, cut, left = best
    return feature, cut, grow(rows[left], depth - 1), grow(rows[~left], depth - 1)


def is_text(tree: Tree, block: tuple[float, ...]) -> bool:
    while isinstance(tree, tuple):
        feature, cut, low, high = tree
        tree = low if block[feature] <= cut else high
    return tree >= 0.5


def named(names: re.Pattern, tag: str, attributes: str) -> bool:
    return "=" in attributes and any(names.search("".join(value)) for name, *value in NAMES.findall(attributes)
                                     if not (tag in HEADINGS and name.lower() == "id"))


def in_aside(tag: str, attributes: str) -> bool:
    return tag in ASIDE or tag not in PAGE and named(ASIDE_NAMES, tag, attributes)


def blocks(page: str) -> list[tuple[str, float, bool, bool]]:
    """Text, link density, in an article and in an aside element, for each non-empty block."""
    out, parts, linked, length = [], [], 0, 0
    open_elements: list[tuple[str, bool, int]] = []
    article = link = False
    asides = [(0, False)]      # the aside around each one, and whether it lists comments or other pages
    layout = {0}               # those that turn out to hold an article, and the page itself
    aside = 0

    def close() -> None:
        nonlocal linked, length
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                out.append((text, linked / max(1, length), article, aside))
            parts.clear()
        linked = length = 0

    def add(text: str) -> None:
        nonlocal linked, length
        if text:
            parts.append(text)
            length += len(text)
            linked += len(text) * link

    at = 0
    for m in MARKUP.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        tag = m["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                link = not m["end"]
            elif tag == "br":
                add(" ")
            if not in_aside(tag, m["attributes"]) or m["end"] or tag in VOID:
                continue
        close()
        link = False
        if m["end"]:
            for k in range(len(open_elements) - 1, -1, -1):
                if open_elements[k][0] == tag:
                    _, article, aside = open_elements[k]
                    del open_elements[k:]
                    break
        elif tag not in VOID:
            if tag in ("p", "li") and open_elements and open_elements[-1][0] == tag:
                _, article, aside = open_elements.pop()
            open_elements.append((tag, article, aside))
            if tag in ARTICLE:
                article = True
                around = aside
                while around not in layout and not asides[around][1]:
                    layout.add(around)
                    around = asides[around][0]
            if in_aside(tag, m["attributes"]):
                asides.append((aside, tag in LISTS or named(LIST_NAMES, tag, m["attributes"])))
                aside = len(asides) - 1
    add(page[at:])
    close()
    serves = [False]
    for k, (around, _) in enumerate(asides[1:], 1):
        serves.append(serves[around] or k not in layout)
    return [(text, density, inside, serves[k]) for text, density, inside, k in out]


def main_text(page: str, tree: Tree) -> str:
    """The text blocks of a page, joined by empty lines."""
    found = blocks(page)
    sizes = [(0, 0.0), *((len(text.split()), density) for text, density, _, _ in found), (0, 0.0)]
    return "\n\n".join(text for k, (text, _, article, aside) in enumerate(found)
                       if is_text(tree, (*sizes[k + 1], *sizes[k], *sizes[k + 2], article, aside)))


def extract_main_text(pages: DataFrame, carry: list[str], column: str = "html") -> DataFrame:
    """``row`` (struct of the carried columns), the main text of each page and its n_chars.

    Null, empty and text-free pages give an empty text; cut-off markup ends with the page.
    """
    tree = grow(LABELLED)

    def run(column: pa.Array) -> list[pa.Array]:
        texts = [main_text(page.as_py() or "", tree) for page in column]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return over_texts(pages, carry, "text string, n_chars long", run, text=column)
