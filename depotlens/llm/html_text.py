"""Main text of web pages by composite text density.

Each page is parsed into a tree. Elements that are never part of an article (scripts, menus, headers,
comment threads ...) are left out by tag, role, or class name, and so are forms, sidebars, adverts and
the like, unless one of them holds most of the page's text and so must be wrapped around the article. For the rest, the density of an
element is its characters per tag, lowered by the share of them inside links. The element whose children
have the largest total density holds the article, except for its thin blocks of links; siblings of it and of
its ancestors that are denser than the thinnest element on its path to the body belong to it as well. An
<article> or <main> around it ends that path.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm.text import read

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", *VOID - {"hr"},
}
# Elements that are no article text whatever their density.
SKIPPED_TAGS = {
    "head", "title", "script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "audio", "video", "map",
    "nav", "menu", "header", "footer", "aside", "button", "select", "textarea", "dialog", "datalist", "fieldset",
}
SKIPPED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "form"}
SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|notices?|alert"
    r"|popup|modal|newsletter|subscribe|signup|login|nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|sidebar|side-bar|widget"
    r"|header|masthead|footer|share|sharing|social|related|recommended|toolbar|skip)(?:$|[\s_-])",
    re.I,
)
# Reader comments can be longer than the article, so their names decide; "no-comments" says that there are none.
COMMENT_NAMES = re.compile(r"(?:^|(?<!\bno)(?<!\bhas)(?<!\bwith)[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.I)
# An element with more than this share of the page's unlinked text is left out by tag or role only.
WRAPPER_SHARE = 0.5
# Class names that mark the article itself, even beside one of the names above.
ARTICLE_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|post|entry|story|main)(?:$|[\s_-])", re.I)
# What an opening tag closes when it is still open: the tag's own kind, up to the nearest container.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
# Thin blocks beside the paragraphs of an article are lists of links or teasers if more of their text is linked.
LINK_SHARE = 1 / 3
HEAD_TAGS = {"head", "title", "meta", "link", "style", "script", "base", "noscript", "template"}
PARAGRAPH_SCOPE = {"td", "th", "table", "button", "object"}


class Node:
    """An element: its own tag, whether it is skipped, for certain or not, and its texts and child elements in page order."""

    __slots__ = ("tag", "skipped", "certain", "parts", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag: str, skipped: bool = False, certain: bool = False):
        self.tag, self.skipped, self.certain, self.parts = tag, skipped or certain, certain, []

    def children(self) -> list[Node]:
        return [x for x in self.parts if isinstance(x, Node) and not x.skipped]


class TreeBuilder(HTMLParser):
    """Builds the element tree; tags left open are closed as browsers do."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("body")
        self.open = [self.root]
        self.n_open: Counter = Counter()

    def _close(self, tags: set[str], scope: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``scope`` lies within it."""
        if not any(self.n_open[t] for t in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                self.n_open.subtract(node.tag for node in self.open[depth:])
                del self.open[depth:]
                return
            if self.open[depth].tag in scope:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag not in HEAD_TAGS:
            self._close({"head"}, set())
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        elif tag not in INLINE:
            self._close({"p"}, PARAGRAPH_SCOPE)
        node = Node(tag, *_skipped(tag, dict(attrs)))
        self.open[-1].parts.append(node)
        if tag not in VOID:
            self.open.append(node)
            self.n_open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def _skipped(tag: str, given: dict[str, str | None]) -> tuple[bool, bool]:
    """Whether an element looks like no part of an article, and whether that is certain, by its tag, role or names."""
    if tag in SKIPPED_TAGS or (given.get("role") or "").lower() in SKIPPED_ROLES or "hidden" in given:
        return True, True
    names = f"{given.get('class') or ''} {given.get('id') or ''}".strip()
    if tag in ("article", "main") or ARTICLE_NAMES.fullmatch(names):
        return False, False
    return tag == "form" or bool(SKIPPED_NAMES.search(names)), bool(COMMENT_NAMES.search(names))


def _keep_wrappers(root: Node) -> None:
    """Take elements back in that were skipped without certainty but hold most of the page's unlinked text.

    An <article> or <main> elsewhere tells that the text is there, however short.
    """
    order = [root]
    for node in order:
        order.extend(x for x in node.parts if isinstance(x, Node) and not x.certain and x.tag != "a")
    for node in reversed(order):
        inner = (x.chars for x in node.parts if isinstance(x, Node) and not x.certain and x.tag != "a")
        node.chars = sum(len(x.strip()) for x in node.parts if isinstance(x, str)) + sum(inner)
        inner = (x.tags for x in node.parts if isinstance(x, Node) and not x.certain and x.tag != "a")
        node.tags = (node.tag in ("article", "main")) + sum(inner)
    for node in order:
        node.skipped = node.skipped and (node.chars <= WRAPPER_SHARE * root.chars or node.tags < root.tags)


def _in_order(root: Node) -> list[Node]:
    """The kept elements under ``root``, parents before children."""
    order = [root]
    for node in order:
        order.extend(node.children())
    return order


def _measure(root: Node) -> None:
    """Characters, tags and composite density of every kept element, from the leaves up."""
    order = _in_order(root)
    for node in reversed(order):
        inner = node.children()
        node.chars = sum(len(x.strip()) for x in node.parts if isinstance(x, str)) + sum(x.chars for x in inner)
        node.tags = sum(1 + x.tags for x in inner)
        node.link_chars = node.chars if node.tag == "a" else sum(x.link_chars for x in inner)
        node.link_tags = sum((x.tag == "a") + x.link_tags for x in inner)
    share = root.link_chars / max(root.chars, 1)
    for node in order:
        plain = node.chars / max(node.tags, 1)
        free = max(node.chars - node.link_chars, 1)
        base = math.log(node.chars / free * node.link_chars + share * node.chars + math.e)
        ratio = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
        node.density = plain * math.log(max(ratio, 1.0)) / math.log(max(base, math.e)) if node.chars else 0.0


def _wrap_loose(root: Node) -> None:
    """Put text and inline elements that lie beside blocks into paragraphs of their own, as browsers do."""
    for node in _in_order(root):
        if all(x.tag in INLINE for x in node.children()):
            continue
        parts: list[Node | str] = []
        run: Node | None = None
        for part in node.parts:
            if isinstance(part, Node) and not part.skipped and part.tag not in INLINE:
                parts.append(part)
                run = None
            elif run is not None:
                run.parts.append(part)
            elif isinstance(part, Node) or part.strip():
                run = Node("p")
                run.parts.append(part)
                parts.append(run)
        node.parts = parts


def _article(root: Node) -> list[Node]:
    """The elements that hold the article, in page order.

    An <article> or <main> around the densest element bounds the search; what belongs to the article is
    decided by density within it as on any other page.
    """
    _keep_wrappers(root)
    _wrap_loose(root)
    _measure(root)
    parents = {id(child): node for node in _in_order(root) for child in node.children()}
    holders = [n for n in _in_order(root) if n.tag not in INLINE and n.tag not in ("p", "li", "td", "th", "tr", "pre", "blockquote")]
    best = max(holders, key=lambda n: sum(x.density for x in n.children()))
    path = [best]
    while id(path[-1]) in parents:
        path.append(parents[id(path[-1])])
    marked = [i for i, n in enumerate(path) if n.tag in ("article", "main")]
    if marked:
        path = path[: marked[-1] + 1]
    threshold = min(n.density for n in path)
    inner = best.children()
    if all(x.tag in INLINE for x in inner):
        kept = {id(best)}
    else:
        kept = {id(x) for x in inner if x.density >= threshold or x.link_chars <= LINK_SHARE * x.chars}
    for node, parent in zip(path, path[1:], strict=False):
        around = parent.children()
        at = next(i for i, x in enumerate(around) if x is node)
        dense = [i for i, x in enumerate(around) if x.density >= threshold and x.chars > x.link_chars]
        first, last = min([at, *dense]), max([at, *dense])
        while first and re.fullmatch("h[1-6]", around[first - 1].tag):  # the heading above belongs to what follows it
            first -= 1
        kept |= {id(x) for i, x in enumerate(around) if first <= i <= last and i != at and (i in dense or x.tag[0] == "h")}
    return [n for n in _walk(root) if id(n) in kept]


def _walk(root: Node) -> list[Node]:
    """The kept elements under ``root`` in page order."""
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        found.append(node)
        stack.extend(reversed(node.children()))
    return found


def _blocks(root: Node) -> list[str]:
    """Texts of the blocks under ``root``, white space evened out."""
    blocks: list[list[str]] = [[]]
    stack: list[Node | str | None] = [root]
    while stack:
        part = stack.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif part.tag == "br":
            blocks[-1].append(" ")
        elif not part.skipped:
            edge = [] if part.tag in INLINE else [None]
            stack.extend([*edge, *reversed(part.parts), *edge])
    return [line for block in blocks if (line := " ".join("".join(block).split()))]


def main_text(html: str | None) -> str:
    """Article text of a page, one block a line; empty if there is none."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return "\n".join(line for node in _article(builder.root) for line in _blocks(node))


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with a column ``text``: the main text of each page's whole markup.

    NULL or empty markup gives an empty text; unclosed and stray tags are repaired as browsers do. Every
    <header> is left out, also one inside the article, with the title it may hold.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return pages.withColumn("text", extract(F.col(html_col)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length in code points of every web page."""
    pages = extract_text(read(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
