"""Main text of web pages, found by tag-path ratios.

Every block of text on a page has a path of block elements from the root.  Blocks with one path
are judged together: by the mean length of their text and their mean count of punctuation marks,
each smoothed over the neighbouring blocks and multiplied.  The path's share of text outside links
and its markup weigh in: an ``article`` or ``main`` element around it speaks for a path.  Paths are
kept that reach a share of the best path's score.  So a one-word paragraph is kept when its siblings
are prose, a list of links in an article is not, and prose beside the article is.  Elements that by
their name, class, id or role hold menus, notices and the like are left out beforehand, except those
marked by class or id, and forms, that enclose the page's article or most of its prose.

All steps take time in proportion to the page, however damaged or deeply nested it is.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.storage import read_documents

RAW_ELEMENTS = {"script", "style", "noscript", "template", "iframe", "svg", "textarea", "title"}
VOID_ELEMENTS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
    "track", "wbr",
}
INLINE_ELEMENTS = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em",
    "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike",
    "strong", "sub", "sup", "time", "tt", "u", "var",
}
BOILERPLATE_ELEMENTS = {
    "nav", "header", "footer", "aside", "button", "select", "menu", "dialog", "object",
    "canvas", "video", "audio",
}
BOILERPLATE_ROLES = {
    "navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu",
    "menubar", "form",
}
BOILERPLATE_NAMES = {
    "ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "banner",
    "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus",
    "footer", "gdpr", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "notification", "pagination", "paywall", "popup", "promo",
    "promotion", "related", "respond", "share", "sharing", "sidebar", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget",
}
#: Words that a class or id may have besides; with any other word it names something else.
NEUTRAL_NAMES = {
    "area", "bar", "block", "bottom", "box", "container", "global", "inner", "left", "links", "list",
    "main", "page", "primary", "right", "secondary", "section", "site", "top", "wrap", "wrapper",
}
#: Names of adverts, which are also left out inside a line of text.
ADVERT_NAMES = {
    "ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "promo", "promotion",
    "sponsor", "sponsored",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTENT_ELEMENTS = {"article", "main"}
#: Elements whose start tag ends an open element of the same group.
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
                  "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
                  "option": {"option"}}
#: Block elements inside which an open paragraph cannot continue.
SCOPES = {"ul", "ol", "dl", "table", "div", "section", "article", "main", "body", "blockquote"}

TAG_START = re.compile(r"<(?:(!--)|([!?/]?)([a-zA-Z][^\s/<>]*)|[!?/])")
#: Up to the tag's end, or in a damaged page up to the next tag; a quote that nothing closes is a letter.
TAG_REST = re.compile(r"""(?:[^<>"']++|"[^"]*"|'[^']*'|["'])*+""")
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?…、。，！？]")
WHITE_SPACE = re.compile(r"\s+")
SMOOTHING = np.array([0.25, 0.5, 0.25])
THRESHOLD = 0.2
#: What an ``article`` or ``main`` element around a path multiplies its score by.
CONTENT_WEIGHT = 1000


def _is_boilerplate(name: str, attributes: str) -> bool:
    return name in BOILERPLATE_ELEMENTS or (
        name not in ("html", "body") and "=" in attributes
        and any(kind.lower() == "role" and "".join(values).lower() in BOILERPLATE_ROLES
                for kind, *values in ATTRIBUTE.findall(attributes))
    )


def _may_be_boilerplate(name: str, attributes: str, names: set[str] = BOILERPLATE_NAMES) -> bool:
    """Whether the element is a form, or a whole class name or the id stands for boilerplate."""
    if name == "form":
        return True
    if name in ("html", "body") or "=" not in attributes:
        return False
    for kind, *values in ATTRIBUTE.findall(attributes):
        for value in "".join(values).split() if kind.lower() != "role" else ():
            parts = {part.lower() for part in NAME_PARTS.findall(value)}
            if parts & names and parts <= BOILERPLATE_NAMES | NEUTRAL_NAMES:
                return True
    return False


class Block(NamedTuple):
    """A block of text; ``path`` is the number of its tag path."""

    path: int
    in_content: bool
    text: str
    linked: int  # characters inside links
    mark: int  # number of the innermost element around it that may be boilerplate, 0 for none


class _Element(NamedTuple):
    name: str
    hidden: bool
    mark: int
    path: int
    in_content: bool


def _outside_boilerplate(blocks: list[Block], parents: list[int], contents: list[int]) -> list[Block]:
    """Blocks that no marked element holds, but for those that enclose the page's article or,
    without one, most of its prose.  ``parents`` has the next marked element around each."""
    depths, enclosing = [0] * len(parents), {0}
    for mark in range(1, len(parents)):
        depths[mark] = depths[parents[mark]] + 1
    if contents:
        fewest = min(depths[mark] for mark in contents)
        for mark in {mark for mark in contents if depths[mark] == fewest}:
            while mark not in enclosing:
                enclosing.add(mark)
                mark = parents[mark]
    else:
        prose = [0] * len(parents)
        for block in blocks:
            prose[block.mark] += len(block.text) * len(PUNCTUATION.findall(block.text))
        total = sum(prose)
        for mark in range(len(parents) - 1, 0, -1):  # inner elements come after outer ones
            prose[parents[mark]] += prose[mark]
            if 2 * prose[mark] > total:
                enclosing.add(mark)
    kept = [True] * len(parents)
    for mark in range(1, len(parents)):
        kept[mark] = mark in enclosing and kept[parents[mark]]
    return [block for block in blocks if kept[block.mark]]


def text_blocks(page: str) -> list[Block]:
    """The page's blocks of text outside boilerplate elements."""
    blocks: list[Block] = []
    contents: list[int] = []  # for each article or main, the marked element around it
    parents = [0]
    paths: dict[tuple[int, str], int] = {}
    open_elements = [_Element("", False, 0, 0, False)]
    open_names: Counter[str] = Counter()
    pieces: list[str] = []
    linked = 0
    link = advert = None  # number of open elements where a link or an inline advert began
    advert_name, advert_depth = "", 0

    def end_block() -> None:
        nonlocal linked
        if pieces:
            text = WHITE_SPACE.sub(" ", html.unescape("".join(pieces))).strip()
            pieces.clear()
            if text:
                around = open_elements[-1]
                blocks.append(Block(around.path, around.in_content, text, linked, around.mark))
        linked = 0

    def add_text(text: str) -> None:
        nonlocal linked
        if text and advert is None and not open_elements[-1].hidden:
            pieces.append(text)
            if link is not None:
                linked += len(text)

    def close(names: set[str], scopes: set[str]) -> None:
        """Close the innermost of these elements, if it is open within the innermost scope."""
        nonlocal link, advert
        if not any(open_names[name] for name in names):
            return
        for k in range(len(open_elements) - 1, 0, -1):
            if open_elements[k].name in names:
                open_names.subtract(element.name for element in open_elements[k:])
                del open_elements[k:]
                link = None if link is not None and link > k else link
                advert = None if advert is not None and advert > k else advert
                return
            if open_elements[k].name in scopes:
                return

    at, size = 0, len(page)
    lower = None
    while at < size:
        found = TAG_START.search(page, at)
        if found is None:
            add_text(page[at:])
            break
        add_text(page[at : found.start()])
        at = found.end()
        if found[1]:
            end = page.find("-->", at)
            at = size if end < 0 else end + 3
            continue
        rest = TAG_REST.match(page, at)
        at = rest.end()
        if at == size:  # a tag that the page's end cuts off
            break
        at += page[at] == ">"
        if found[3] is None or found[2] in ("!", "?"):
            continue
        name, closing, attributes = found[3].lower(), found[2] == "/", rest[0]
        if name in RAW_ELEMENTS and not closing:
            lower = page.lower() if lower is None else lower
            if len(lower) == size:
                end = lower.find(f"</{name}", at)
            else:  # some letters change their length in lower case
                tail = re.compile(f"</{name}", re.I).search(page, at)
                end = tail.start() if tail else -1
            at = size if end < 0 else end
            continue
        if name in INLINE_ELEMENTS:
            if advert is not None:
                advert_depth += (not closing) - closing if name == advert_name else 0
                advert = advert if advert_depth else None
            elif not closing and _may_be_boilerplate(name, attributes, ADVERT_NAMES):
                advert, advert_name, advert_depth = len(open_elements), name, 1
            if name == "a":
                link = len(open_elements) if not closing and "href" in attributes.lower() else None
            continue
        if name in RAW_ELEMENTS:
            continue
        if name in VOID_ELEMENTS:
            if name == "hr":
                end_block()
            if name == "br":
                add_text(" ")
            continue
        end_block()
        if closing:
            close({name}, set())
            continue
        close(CLOSED_BY_NEXT.get(name, {"p"}), SCOPES)
        around = open_elements[-1]
        hidden = around.hidden
        if name in HEADINGS and hidden and around.in_content and around.name == "header":
            hidden = False  # the headline of an article
        hidden = hidden or _is_boilerplate(name, attributes)
        mark = around.mark
        if not hidden and _may_be_boilerplate(name, attributes):
            parents.append(mark)
            mark = len(parents) - 1
        if not hidden and name in CONTENT_ELEMENTS:
            contents.append(mark)
        path = paths.setdefault((around.path, name), len(paths) + 1)
        open_elements.append(_Element(name, hidden, mark, path, around.in_content or name in CONTENT_ELEMENTS))
        open_names[name] += 1
    end_block()
    return _outside_boilerplate(blocks, parents, contents)


def main_text(page: str | None) -> str:
    """The page's main text, its blocks joined by line ends; empty for NULL or no text."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    _, paths = np.unique([block.path for block in blocks], return_inverse=True)
    sizes = np.bincount(paths)

    def path_means(values: np.ndarray) -> np.ndarray:
        return np.bincount(paths, values) / sizes

    def smoothed(values: np.ndarray) -> np.ndarray:
        return np.convolve(np.pad(path_means(values)[paths], 1, mode="edge"), SMOOTHING, mode="valid")

    lengths = np.array([len(block.text) for block in blocks], dtype=float)
    marks = np.array([len(PUNCTUATION.findall(block.text)) for block in blocks], dtype=float)
    unlinked = np.array([max(0, len(block.text) - block.linked) for block in blocks], dtype=float)
    in_content = np.array([block.in_content for block in blocks])
    scores = path_means(smoothed(lengths) * (1 + smoothed(marks))) * path_means(unlinked) / path_means(lengths)
    # markup makes a path likelier, but prose outside the article is measured against prose
    kept = scores * np.where(path_means(in_content) > 0, CONTENT_WEIGHT, 1) >= THRESHOLD * scores.max()
    return "\n".join(block.text for block, path in zip(blocks, paths) if kept[path])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (``page_id, url, html``).

    NULL and empty pages give an empty text; repeated rows are kept; other columns are ignored.
    """

    @F.pandas_udf("string")
    def text_of(column: pd.Series) -> pd.Series:
        return column.map(main_text, na_action=None).astype(object)

    found = pages.select("page_id", "url", text_of("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_main_text(read_documents(spark, tables_dir, "pages"))
