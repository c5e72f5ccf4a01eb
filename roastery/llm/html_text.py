"""Main text of web pages: flat text blocks, kept or dropped by a decision tree.

A page is cut into blocks of text. A block's features are its words and share
of linked words, those of its neighbours, and whether the nearest telling
element around it is an article or page furniture. The tree is grown from the
labelled blocks below, which are made up for this purpose.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from roastery.llm.textscan import text_slices

#: Elements whose content is never text of the page. The head is not among them, as its end tag may be left out:
#: all that it may hold is hidden or empty, and anything else belongs to the body.
HIDDEN = "script|style|noscript|template|svg|title|iframe|object|textarea|select|annotation|annotation-xml"
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr "
                   "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle "
                   "msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(("article", "main"))
FURNITURE = frozenset("nav header footer aside form menu dialog button".split())
#: Words in a class or id that mark page furniture.
FURNITURE_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header "
                            "masthead menu nav navbar navigation newsletter notice popup promo related share sidebar social sponsor "
                            "sponsored subscribe toolbar widget".split())
#: Those of them that mark text beside the article, so that an article inside is none of the page's own.
ASIDE_WORDS = frozenset("ad ads advert advertisement comment comments newsletter promo related share sidebar social sponsor sponsored".split())
ASIDE = frozenset("aside nav footer form".split())
#: Words that only tell where a page's title stands, and words that make such a place part of the article.
TITLE_WORDS, ARTICLE_WORDS = frozenset("header masthead banner".split()), frozenset("article entry post story".split())
#: Words before the name of furniture that a page has or lacks elsewhere, as in has-sidebar.
ABOUT_WORDS = frozenset("has no with without".split())
#: Elements that end an open paragraph; a list item ends the one before.
ENDS_PARAGRAPH = FURNITURE | ARTICLE | frozenset("address blockquote details div dl fieldset figure h1 h2 h3 h4 h5 h6 hr ol p pre section table ul".split())

#: Labelled blocks: in an article, in furniture, outside the page's article, then words and linked share
#: of the block, of the one before and of the one after; last, whether it is main text.
LABELLED = [
    (1, 0, 0, 9, 0.0, 0, 0.0, 60, 0.0, 1), (1, 0, 0, 1, 0.0, 60, 0.0, 45, 0.0, 1), (1, 0, 0, 80, 0.1, 1, 0.0, 0, 0.0, 1),
    (1, 0, 0, 3, 1.0, 40, 0.0, 30, 0.1, 1), (1, 0, 0, 2, 0.0, 0, 0.0, 0, 0.0, 1), (1, 0, 0, 25, 0.5, 4, 1.0, 4, 1.0, 1),
    (0, 1, 0, 1, 1.0, 1, 1.0, 1, 1.0, 0), (0, 1, 0, 12, 0.0, 1, 1.0, 9, 0.0, 0), (0, 1, 0, 70, 0.0, 60, 0.0, 0, 0.0, 0),
    (0, 1, 0, 30, 0.2, 80, 0.0, 4, 1.0, 0), (0, 1, 0, 5, 0.0, 50, 0.0, 50, 0.0, 0), (0, 1, 0, 150, 0.0, 90, 0.0, 120, 0.0, 0),
    (0, 1, 0, 1, 1.0, 0, 0.0, 1, 1.0, 0), (0, 1, 0, 1, 1.0, 1, 1.0, 8, 0.0, 0), (0, 1, 0, 9, 0.0, 1, 1.0, 10, 0.0, 0),
    (0, 1, 0, 14, 0.0, 40, 0.0, 0, 0.0, 0), (0, 1, 0, 10, 0.1, 25, 0.0, 0, 0.0, 0), (0, 1, 0, 2, 0.0, 0, 0.0, 12, 0.0, 0),
    (1, 0, 0, 10, 0.0, 9, 0.0, 10, 0.0, 1), (1, 0, 0, 3, 0.0, 1, 1.0, 12, 0.0, 1), (1, 0, 0, 2, 0.5, 50, 0.0, 8, 0.0, 1),
    (0, 0, 1, 8, 0.0, 3, 1.0, 50, 0.0, 0), (0, 0, 1, 60, 0.0, 45, 0.0, 2, 1.0, 0), (0, 0, 1, 2, 1.0, 2, 1.0, 2, 1.0, 0),
    (0, 0, 0, 60, 0.0, 5, 0.0, 70, 0.1, 1), (0, 0, 0, 25, 0.1, 60, 0.0, 3, 1.0, 1), (0, 0, 0, 12, 0.0, 40, 0.0, 50, 0.0, 1),
    (0, 0, 0, 7, 0.0, 2, 1.0, 45, 0.0, 1), (0, 0, 0, 16, 0.1, 2, 1.0, 2, 1.0, 1), (0, 0, 0, 110, 0.2, 0, 0.0, 0, 0.0, 1),
    (0, 0, 0, 2, 1.0, 2, 1.0, 2, 1.0, 0), (0, 0, 0, 40, 0.9, 2, 1.0, 30, 0.8, 0), (0, 0, 0, 15, 0.7, 60, 0.0, 50, 0.0, 0),
    (0, 0, 0, 3, 0.0, 2, 1.0, 2, 1.0, 0), (0, 0, 0, 4, 0.0, 50, 0.0, 2, 1.0, 0), (0, 0, 0, 5, 0.5, 1, 1.0, 6, 1.0, 0),
    (0, 0, 0, 3, 0.0, 0, 0.0, 0, 0.0, 1), (0, 0, 0, 12, 0.0, 0, 0.0, 0, 0.0, 1),
]

_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z) | <({HIDDEN})(?![\w:-])(?:"[^"]*"|'[^']*'|[^'"<>])*>.*?(?:</\1\s*>|\Z) | <[!?][^>]*>
    | <(/?)([a-z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'"<>])*)> | (<?[^<]*)""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _role(tag: str, attributes: str, in_article: bool, beside: bool) -> str | None:
    """What an element makes of its content; ``beside`` tells that it stands in text beside the article."""
    if tag in ("html", "body", "main"):
        return "article" if tag == "main" else None
    words = {w for found in _NAMES.findall(attributes) for w in re.split(r"[^a-z0-9]+", "".join(found).lower())} if attributes else set()
    marks = words & FURNITURE_WORDS if not words & ABOUT_WORDS else set()
    titled = in_article or words & ARTICLE_WORDS
    if titled:
        marks = marks - TITLE_WORDS
    if tag == "article":
        return "beside" if beside or marks & ASIDE_WORDS else "article"
    if tag in ASIDE or marks & ASIDE_WORDS:
        return "beside"
    return "furniture" if marks or tag in FURNITURE and not (tag == "header" and titled) else None


def text_blocks(html: str) -> list[tuple[str, str | None, int, float]]:
    """The text blocks of a page in order: text, nearest role (article, furniture or None), words and linked share."""
    blocks, text, linked, in_link = [], [], 0, False
    opened = [("", None, False, False)]  # open elements: name, nearest role, inside an article, beside it
    names: Counter[str] = Counter()

    def close_block() -> None:
        nonlocal linked
        whole = " ".join("".join(text).split())
        if whole:
            words = whole.count(" ") + 1
            blocks.append((whole, opened[-1][1], words, min(linked / words, 1.0)))
        text.clear()
        linked = 0

    for _, ends, tag, attributes, plain in _TOKEN.findall(html):
        if not tag:
            if plain:
                plain = unescape(plain) if "&" in plain else plain
                text.append(plain)
                linked += len(plain.split()) if in_link else 0
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not ends
        if tag in ("br", "mtd"):
            text.append(" ")
        over = None if ends else "p" if tag in ENDS_PARAGRAPH else "li" if tag == "li" else None
        if over and names[over] and opened[-1][0] == over:
            close_block()
            opened.pop()
            names[over] -= 1
        role = None if ends or tag in VOID else _role(tag, attributes, *opened[-1][2:])
        if tag in INLINE and not role:
            continue
        close_block()
        if ends:
            closing = names[tag] > 0
            while closing:
                name = opened.pop()[0]
                names[name] -= 1
                closing = name != tag
        elif role or tag in ("div", "section", "ul", "ol", "table", "body", "span"):
            beside, role = role == "beside", "furniture" if role == "beside" else role
            opened.append((tag, role or opened[-1][1], opened[-1][2] or role == "article", opened[-1][3] or beside))
            names[tag] += 1
    close_block()
    return blocks


def grow_tree(rows: list[tuple]) -> tuple | float:
    """A decision tree (feature, limit, at most, above) or the share of positive rows in a leaf, split by least impurity."""
    share = sum(r[-1] for r in rows) / len(rows)
    best = None
    for feature in range(len(rows[0]) - 1):
        values = sorted({r[feature] for r in rows})
        for low, high in zip(values, values[1:]):
            sides = [[r for r in rows if (r[feature] > (low + high) / 2) == above] for above in (False, True)]
            impurity = sum(len(s) * (p := sum(r[-1] for r in s) / len(s)) * (1 - p) for s in sides)
            if best is None or impurity < best[0]:
                best = (impurity, feature, (low + high) / 2, *sides)
    if share in (0, 1) or best is None:
        return share
    return best[1], best[2], grow_tree(best[3]), grow_tree(best[4])


_tree = cache(lambda: grow_tree(LABELLED))


def main_text(html: str | None) -> str:
    """The main text of a page: its kept blocks, one a line; empty if there is none."""
    blocks = text_blocks(html or "")
    has_article = any(role == "article" for _, role, _, _ in blocks)
    sizes, kept = [(0, 0.0), *((words, linked) for _, _, words, linked in blocks), (0, 0.0)], []
    for k, (text, role, _, _) in enumerate(blocks):
        features = (role == "article", role == "furniture", has_article and role is None, *sizes[k + 1], *sizes[k], *sizes[k + 2])
        node = _tree()
        while isinstance(node, tuple):
            node = node[3 if features[node[0]] > node[1] else 2]
        if node >= 0.5:
            kept.append(text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with their main text instead of column ``html``, and its length n_chars in code points.

    Every page is read whole. Null and empty pages have an empty text. Columns
    text and n_chars that ``pages`` has already are replaced.
    """
    kept = pages.drop(*{"text", "n_chars"} - {html})
    names = [c for c in kept.columns if c != html]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch[html]):
                part = batch.slice(low, high - low)
                texts = [main_text(page) for page in part[html].to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in names), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                                 names=[*names, "text", "n_chars"])

    kinds = "".join(f"`{c}` {kept.schema[c].dataType.simpleString()}, " for c in names)
    return kept.mapInArrow(of_batches, f"{kinds}text string, n_chars long")
