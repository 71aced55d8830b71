"""Main text of web pages by shallow text features.

A page is cut into flat text blocks at its block-level tags. Each block is
described by its number of words and its link density (the share of its
characters inside links), by those of the blocks before and after it, and by
whether the page marks it: as part of an article, as furniture, or not at all. A
decision tree trained on a small labelled table tells main text from the rest.

An article counts as one inside a form, a header or a box that is named like
furniture, but not inside another article's furniture or among comments. A form
around most of a page's words is the page's frame and marks nothing.

A null page counts as empty and gives an empty text. Unclosed tags, scripts and
comments end with the page. Pages are independent: repeated rows give repeated
results, and an empty table an empty result.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Markup: comments, elements whose content is never prose, declarations, tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|select|button|svg|iframe|object)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<[!?][^>]*+>"
    r"""|<(/?)([a-z][^\s/>]*+)((?>[^'">]|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-z][^>]*+>",
    re.S | re.I,
)

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that never hold the article, and those that may be put around it.
FURNITURE_TAGS = frozenset("nav footer aside menu dialog".split())
ARTICLE_TAGS = frozenset("article main".split())

# A class, id or role names furniture if all its parts are one of these words, or
# say where or what kind of box it is: "site-footer" does, "has-sidebar" and
# "share-price" do not.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs consent contentinfo cookie cookies footer header "
    "menu nav navbar navigation newsletter notice popup promo promotion related share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())
BOX_WORDS = frozenset(
    "area bar block bottom box buttons container global inner left links list main mobile outer page posts primary right "
    "secondary section signup site slot top unit wrap wrapper".split()
)
NAMES = re.compile(r"""(?<![^\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Elements that end where the next of their kind begins, if not before.
UNCLOSED = frozenset("li dt dd tr td th option p".split())

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "marked")

# Among equally good splits: the block itself, then its neighbours, then the markup.
SPLIT_ORDER = (0, 1, 2, 3, 4, 5, 6)

# Labelled blocks, as FEATURES say (marked: 1 as an article, -1 as furniture), and
# whether the block is main text.
LABELLED_BLOCKS = [
    # inside an article: headings, paragraphs of any length, last lines
    (9, 0.0, 12, 0.0, 60, 0.0, 1, 1), (60, 0.0, 9, 0.0, 80, 0.0, 1, 1), (2, 0.0, 80, 0.0, 45, 0.0, 1, 1),
    (45, 0.1, 2, 0.0, 5, 0.0, 1, 1), (5, 0.0, 45, 0.0, 20, 0.0, 1, 1), (1, 0.0, 3, 0.0, 2, 0.0, 1, 1),
    (120, 0.0, 8, 1.0, 0, 0.0, 1, 1), (14, 0.3, 70, 0.0, 66, 0.0, 1, 1), (3, 0.0, 1, 1.0, 4, 0.0, 1, 1),
    (7, 0.0, 10, 0.0, 12, 0.2, 1, 1), (25, 0.4, 30, 0.0, 12, 0.0, 1, 1), (300, 0.0, 5, 0.0, 11, 0.0, 1, 1),
    (6, 0.0, 4, 0.0, 5, 0.0, 1, 1), (4, 0.0, 4, 0.0, 0, 0.0, 1, 1), (2, 0.0, 1, 1.0, 2, 1.0, 1, 1),
    (50, 0.0, 4, 0.0, 3, 1.0, 1, 1), (8, 0.0, 70, 0.0, 2, 1.0, 1, 1), (3, 0.0, 0, 0.0, 0, 0.0, 1, 1),
    (11, 0.0, 6, 0.0, 1, 1.0, 1, 1), (16, 0.0, 4, 0.9, 6, 0.8, 1, 1), (70, 0.0, 3, 0.8, 9, 1.0, 1, 1),
    # inside an article, but lists of links
    (4, 1.0, 60, 0.0, 5, 1.0, 1, 0), (5, 1.0, 4, 1.0, 4, 1.0, 1, 0), (3, 0.9, 5, 1.0, 12, 0.0, 1, 0),
    # marked as furniture, wherever it stands and however long it is
    (1, 1.0, 0, 0.0, 1, 1.0, -1, 0), (1, 1.0, 1, 1.0, 1, 1.0, -1, 0), (8, 0.0, 1, 1.0, 9, 0.0, -1, 0),
    (12, 0.0, 60, 0.0, 0, 0.0, -1, 0), (40, 0.0, 55, 0.0, 42, 0.0, -1, 0), (42, 0.0, 40, 0.0, 3, 0.0, -1, 0),
    (90, 0.0, 60, 0.0, 30, 0.0, -1, 0), (30, 0.1, 120, 0.0, 4, 0.0, -1, 0), (6, 0.0, 30, 0.0, 50, 0.0, -1, 0),
    (75, 0.0, 20, 0.0, 80, 0.0, -1, 0), (2, 0.5, 80, 0.0, 3, 1.0, -1, 0), (15, 0.2, 3, 0.0, 0, 0.0, -1, 0),
    # unmarked pages: long blocks with few links, and short ones between them
    (55, 0.0, 6, 0.0, 70, 0.0, 0, 1), (70, 0.1, 55, 0.0, 30, 0.0, 0, 1), (30, 0.0, 70, 0.1, 24, 0.0, 0, 1),
    (24, 0.0, 30, 0.0, 4, 0.6, 0, 1), (6, 0.0, 3, 1.0, 55, 0.0, 0, 1), (4, 0.0, 55, 0.0, 48, 0.0, 0, 1),
    (18, 0.0, 40, 0.0, 35, 0.0, 0, 1), (150, 0.2, 2, 1.0, 2, 1.0, 0, 1), (35, 0.0, 2, 0.0, 3, 0.0, 0, 1),
    # pages that begin or end with prose
    (60, 0.0, 0, 0.0, 0, 0.0, 1, 1), (40, 0.0, 0, 0.0, 30, 0.0, 1, 1), (9, 0.0, 0, 0.0, 60, 0.0, 1, 1), (12, 0.1, 0, 0.0, 0, 0.0, 1, 1),
    (60, 0.0, 0, 0.0, 0, 0.0, 0, 1), (120, 0.0, 0, 0.0, 50, 0.0, 0, 1), (30, 0.0, 0, 0.0, 40, 0.0, 0, 1), (25, 0.0, 30, 0.0, 0, 0.0, 0, 1),
    (9, 0.0, 0, 0.0, 55, 0.0, 0, 1), (6, 0.0, 0, 0.0, 35, 0.0, 0, 1), (2, 0.0, 0, 0.0, 1, 1.0, 0, 0), (4, 0.0, 0, 0.0, 3, 0.9, 0, 0),
    # unmarked pages: short last lines, and first lines, of prose
    (5, 0.0, 60, 0.0, 0, 0.0, 0, 1), (3, 0.0, 45, 0.0, 2, 1.0, 0, 1), (9, 0.0, 35, 0.1, 4, 0.8, 0, 1), (8, 0.0, 2, 1.0, 40, 0.0, 0, 1),
    (12, 0.0, 18, 0.0, 0, 0.0, 0, 1), (2, 0.0, 30, 0.0, 1, 1.0, 0, 1), (7, 0.2, 50, 0.0, 50, 0.0, 0, 1), (14, 0.0, 9, 0.0, 20, 0.0, 0, 1),
    # unmarked pages: menus, notes and captions away from prose
    (2, 1.0, 3, 1.0, 2, 1.0, 0, 0), (3, 1.0, 2, 1.0, 6, 0.0, 0, 0), (4, 0.6, 24, 0.0, 5, 0.8, 0, 0),
    (5, 0.8, 4, 0.6, 0, 0.0, 0, 0), (3, 0.0, 2, 1.0, 4, 0.9, 0, 0), (6, 0.0, 4, 0.0, 5, 0.0, 0, 0),
    (7, 0.0, 24, 0.0, 0, 0.0, 0, 1), (20, 0.9, 22, 0.8, 18, 0.9, 0, 0), (40, 0.7, 30, 0.8, 45, 0.9, 0, 0),
    (8, 0.0, 0, 0.0, 2, 1.0, 0, 0), (50, 0.0, 3, 0.0, 2, 1.0, 0, 1), (90, 0.0, 4, 0.0, 0, 0.0, 0, 1),
]


def grow(rows: list[tuple], depth: int = 6):
    """A decision tree over rows that end in their label: a label, or
    (feature, limit, tree at or below the limit, tree above it). Splits are
    the purest by Gini impurity; equally pure ones go to the first in SPLIT_ORDER."""
    labels = [r[-1] for r in rows]
    if not depth or len(set(labels)) == 1:
        return int(2 * sum(labels) >= len(labels))

    def impurity(part):
        ones = sum(r[-1] for r in part)
        return ones * (len(part) - ones) / len(part)

    best = None
    for feature in SPLIT_ORDER:
        values = sorted({r[feature] for r in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            sides = [r for r in rows if r[feature] <= limit], [r for r in rows if r[feature] > limit]
            cost = sum(map(impurity, sides))
            if best is None or cost < best[0] - 1e-9:
                best = cost, feature, limit, sides
    if best is None:
        return int(2 * sum(labels) >= len(labels))
    return best[1], best[2], grow(best[3][0], depth - 1), grow(best[3][1], depth - 1)


@lru_cache(maxsize=1)
def tree():
    """The tree of the labelled blocks, grown once per Python worker."""
    return grow(LABELLED_BLOCKS)


def is_main(features: tuple, node) -> bool:
    while isinstance(node, tuple):
        node = node[2] if features[node[0]] <= node[1] else node[3]
    return bool(node)


def furniture_name(attributes: str) -> str | None:
    """Whether a class, id or role names its element "furniture" or "comments"."""
    for quoted in NAMES.findall(attributes):
        for name in "".join(quoted).split():
            parts = {part.lower() for part in NAME_PARTS.findall(name)}
            rest = parts - BOX_WORDS
            if rest and rest <= FURNITURE_WORDS | COMMENT_WORDS:
                return "comments" if rest & COMMENT_WORDS else "furniture"
    return None


class Place(NamedTuple):
    """Where a block stands: ``marked`` as in FEATURES, whether that is ``fixed``
    for all inside, and the form around it."""

    marked: int = 0
    fixed: bool = False
    form: int | None = None

    def inside(self, name: str, attributes: str, forms: list[int]) -> Place:
        """The place within an element that opens here."""
        if name in ARTICLE_TAGS and not self.fixed and furniture_name(attributes) != "comments":
            return Place(1)
        named = furniture_name(attributes) if attributes and name not in ("html", "body") else None
        if name in FURNITURE_TAGS or named == "comments" or self.marked > 0 and (named or name == "form"):
            return Place(-1, True)
        if named or name == "header" and self.marked == 0:
            return self._replace(marked=-1)
        if name == "form":
            forms.append(0)
            return self._replace(form=len(forms) - 1)
        return self


def blocks(page: str) -> list[tuple[str, int, float, int]]:
    """The text blocks of a page: text, words, link density, and how marked."""
    found: list[tuple[str, int, float, Place]] = []
    parts: list[str] = []
    open_tags: list[tuple[str, Place]] = []
    opened: Counter[str] = Counter()
    forms: list[int] = []  # words in each form
    place, linked, in_link, at = Place(), 0, False, 0

    def end_block():
        nonlocal linked
        words = "".join(parts).split()
        if words:
            text = " ".join(words)
            found.append((text, len(words), min(1.0, linked / len(text)), place))
            if place.form is not None:
                forms[place.form] += len(words)
        parts.clear()
        linked = 0

    def add(raw: str):
        nonlocal linked
        if raw:
            text = html.unescape(raw)
            parts.append(text)
            linked += len(text.strip()) if in_link else 0

    def close(name: str):
        nonlocal place
        while opened[name]:
            last, place = open_tags.pop()
            opened[last] -= 1
            if last == name:
                break

    for token in MARKUP.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name == "br":
            parts.append(" ")
        if name == "a":
            in_link = not token[2]
        if not name or name in INLINE and name != "span":
            continue
        if name != "span":
            end_block()
        if token[2]:
            if name == "span" and place is not (open_tags[-1][1] if open_tags else place):
                end_block()
            close(name)
        elif name not in VOID and not token[4].endswith("/"):
            if open_tags and open_tags[-1][0] in UNCLOSED and (open_tags[-1][0] in (name, "p") and name != "span"):
                close(open_tags[-1][0])
            within = place.inside(name, token[4], forms)
            if name == "span" and within is not place:
                end_block()
            open_tags.append((name, place))
            opened[name] += 1
            place = within
    add(page[at:])
    end_block()
    total = sum(words for _, words, _, _ in found)
    framed = [2 * words > total for words in forms]
    return [
        (text, words, links, -1 if where.form is not None and not framed[where.form] else where.marked)
        for text, words, links, where in found
    ]


def main_text(page: str | None) -> str:
    """The blocks of main text, one per line."""
    found = blocks(page or "")
    shape = [(0, 0.0), *((words, links) for _, words, links, _ in found), (0, 0.0)]
    return "\n".join(
        text
        for n, (text, _, _, marked) in enumerate(found)
        if is_main((*shape[n + 1], *shape[n], *shape[n + 2], marked), tree())
    )


def extracted(page: Column) -> Column:
    """The main text of a column of pages."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return extract(page)
