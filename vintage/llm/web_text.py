"""The main text of web pages, by composite text density.

A page is read into a tree. Scripts, menus and the like are cut off first, then forms and what its
name says is no article, unless the article is in there. Every node
then gets a density: its characters per tag, lowered by the part of them that is link text. The
node whose children's densities add up to the most holds the article. On the way from it to the
page's body the smallest density is the threshold: what lies beside the way and reaches it belongs
to the article too, and inside the article, boxes below it that are mostly links go. An article or
main element around the found node only widens the choice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?>[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>""",
    re.DOTALL,
)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Their content is text whatever it looks like.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
#: Elements that never belong to an article.
_CUT = _RAW | {"head", "template", "nav", "footer", "aside", "button", "select", "menu", "dialog", "svg", "object", "canvas"}
_BLOCK = {
    "address", "article", "blockquote", "body", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "main", "ol", "p", "pre", "section",
    "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}
_BOX = {"div", "section", "ul", "ol", "dl", "table", "header"}
#: An open element that a new one of the same set ends.
_SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Words in a class, id or role that mark what is not the article.
_ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav\w*|"
    r"newsletter|notices?|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.IGNORECASE,
)
#: Of these, what readers wrote: it can be longer than the article.
_TALK = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?=$|[\s_-])", re.IGNORECASE)


@dataclass(eq=False)
class Node:
    tag: str
    parent: Node | None
    children: list[Node | str] = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    doubt: str = ""  # "aside" or "talk" if the element's name, or being a form, speaks against it


def parse(page: str) -> Node:
    """The tree of a page without the elements that never belong to an article.

    Missing and stray end tags are tolerated: a block ends an open paragraph, list items, rows and
    cells end their like, and an end tag closes what is open inside it.
    """
    root = here = Node("html", None)
    at, skip = 0, 0  # skip: how deep we are in an element that is cut off
    while found := _TOKEN.search(page, at):
        if found.start() > at and not skip:
            here.children.append(unescape(page[at : found.start()]))
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if found["end"]:
            node: Node | None = here
            while node is not None and node.tag.rstrip("-") != tag:
                node = node.parent
            if node is not None and node.parent is not None:
                while here is not node.parent:
                    skip -= here.tag.endswith("-")
                    here = here.parent
            continue
        ends = next((s for s in _SIBLINGS if tag in s), {"p"} if tag in _BLOCK else None)
        node = here
        while ends and node.parent is not None and node.tag not in ends and node.tag not in _BLOCK - {"p"}:
            node = node.parent
        if ends and node.tag in ends and node.parent is not None:
            here = node.parent
        if tag in _VOID:
            if not skip:
                here.children.append(Node(tag, here))
            continue
        named = " ".join("".join(x) for x in _NAMED.findall(found["attrs"]))
        cut = tag in _CUT
        if tag in _RAW:
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.IGNORECASE).search(page, at)
            at = close.end() if close else len(page)
            continue
        child = Node(tag + "-" * cut, here)
        if tag == "form" or (tag not in {"html", "body"} and _ASIDE.search(named)):
            child.doubt = "talk" if _TALK.search(named) else "aside"
        if not skip and not cut:
            here.children.append(child)
        skip += cut
        here = child
    if not skip:
        here.children.append(unescape(page[at:]))
    return root


def _in_order(root: Node) -> list[Node]:
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        out.append(node)
        stack.extend(c for c in node.children if isinstance(c, Node))
    return out


def measure(root: Node) -> None:
    """Set every node's counts and density."""
    nodes = _in_order(root)
    for node in reversed(nodes):
        own = sum(len(" ".join(c.split())) for c in node.children if isinstance(c, str))
        inner = [c for c in node.children if isinstance(c, Node)]
        node.chars = own + sum(c.chars for c in inner)
        node.tags = sum(c.tags + 1 for c in inner)
        is_link = node.tag == "a"
        node.link_chars = node.chars if is_link else sum(c.link_chars for c in inner)
        node.link_tags = sum(c.link_tags + (c.tag == "a") for c in inner)
    share = root.link_chars / max(root.chars, 1)
    for node in nodes:
        if node.chars:
            plain = max(node.chars - node.link_chars, 1)
            base = log(node.chars / plain * node.link_chars + share * node.chars + e)
            weight = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
            node.density = node.chars / max(node.tags, 1) * max(log(max(weight, 1.0)) / log(max(base, e)), 0.0)


def cut_asides(root: Node) -> None:
    """Cut off the elements in doubt, but not those around the article.

    An element is around it if it holds most of the text in article and main elements, or most of
    the page's text outside links together with a main heading. On pages without article and main
    elements most of the text is enough. Readers' comments can be that much too, so they go first,
    and without a heading stay only with nearly all of the text.
    """
    for doubt in ("talk", "aside"):
        nodes = _in_order(root)
        if not any(n.doubt == doubt for n in nodes):
            continue
        measure(root)
        told: dict[Node, int] = {}
        titled: dict[Node, bool] = {}
        for node in reversed(nodes):
            inner = [c for c in node.children if isinstance(c, Node)]
            is_story = node.tag in ("article", "main") and not node.doubt
            told[node] = node.chars - node.link_chars if is_story else sum(told[c] for c in inner)
            titled[node] = node.tag == "h1" or any(titled[c] for c in inner)
        text = root.chars - root.link_chars

        def is_around(node: Node) -> bool:
            own = node.chars - node.link_chars
            alone = not told[root] and (doubt == "aside" or 10 * own > 9 * text)
            return 2 * told[node] > told[root] or (2 * own > text and (titled[node] or alone))

        for node in nodes:
            node.children = [
                c for c in node.children
                if isinstance(c, str) or c.doubt != doubt or c.tag in ("article", "main") or is_around(c)
            ]


def _blocks(top: Node, article: Node, threshold: float, way: set[Node]) -> list[str]:
    """The text blocks of ``top``; of the nodes on the ``way`` to the article only dense parts."""

    def is_dense(part: Node | str) -> bool:
        if isinstance(part, str):
            return len(part.strip()) >= threshold
        return part.density >= threshold and 2 * part.link_chars <= part.chars

    out: list[str] = []
    line: list[str] = []

    def end() -> None:
        if text := " ".join("".join(line).split()):
            out.append(text)
        line.clear()

    stack: list[Node | str | None] = [top]
    while stack:
        item = stack.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            line.append(item)
        elif item.tag in _BOX and item is not top and item not in way and item.density < threshold and 2 * item.link_chars > item.chars:
            end()
        else:
            if item.tag in _BLOCK:
                end()
                stack.append(None)
            elif item.tag in ("br", "td", "th"):
                line.append(" ")
            parts = item.children
            if item in way:
                parts = [c for c in parts if c in way or c is article or is_dense(c)]
            stack.extend(reversed(parts))
    end()
    return out


def main_text(page: str) -> str:
    """The article of one page: its blocks in page order, joined by an empty line.

    White space within a block is one space. A page without text gives an empty string.
    """
    root = parse(page)
    cut_asides(root)
    measure(root)
    best = max(_in_order(root), key=lambda n: sum(c.density for c in n.children if isinstance(c, Node)))
    while best.parent is not None and (best.tag not in _BLOCK or best.tag == "p"):
        best = best.parent
    node = best
    while node.parent is not None:
        node = node.parent
        if node.tag in ("article", "main") and 2 * node.chars > root.chars:
            best = node  # the page says where its article is, and most of the text is there
            if node.tag == "article":
                break
    threshold, top, way = best.density, best, set()
    while top.parent is not None and top.tag != "body":
        top = top.parent
        way.add(top)
        threshold = min(threshold, top.density)
    return "\n\n".join(_blocks(top, best, threshold, way))


def extract_text(html: Column) -> Column:
    """:func:`main_text` of a column of pages; null reads as empty."""

    @F.pandas_udf("string")
    def of(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield batch.map(main_text)

    return of(F.coalesce(html, F.lit("")))
