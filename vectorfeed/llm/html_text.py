"""Main text of web pages by composite text density.

A page's element tree is scored bottom up: an element's density is its
characters per tag, lowered by the share that lies in links.  The element
whose children have the largest summed density is the core of the page.  If it
lies in an article or main element, all of that element is the text.  Beside
it, blocks of any length belong to the text if they are running text rather
than links.  Elements that are menus, forms, adverts, notices, reader comments
and the like by their tag, role, id or class do not count, unless their name is
that of a layout around the page's main element or most of its text.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from vectorfeed.session import ship_package

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\">]|[\"'])*?)(?:>|\Z)", re.DOTALL
)
_ATTRIBUTE = re.compile(r"([^\s=/\"']+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")

RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "xmp", "annotation", "annotation-xml"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
SKIPPED_TAGS = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "object", "canvas", "audio", "video"}
SKIPPED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu", "menubar"}
# Whole names only: a part of one, as in has-sidebar or related-work, says nothing about the element's own text.
_PLACE = r"(?:(?:site|page|main|top|bottom|left|right|global|primary|secondary|header|footer|post|article|entry|user|social|cookie|google|side)[_-])*"
_PART = (
    r"(?:[_-](?:bars?|box|banner|notice|consent|container|wrapper|wrap|area|section|block|list|menu|nav|links?|buttons?|icons?|form|popup|modal|inner"
    r"|outer|left|right|top|bottom|main|primary|secondary|posts?|articles?|stories|items?|widget|slot|unit|[0-9]+))*"
)
# These hold text of their own, however long it is; the others may also name a layout around the page's text.
FOREIGN_NAMES = re.compile(
    rf"{_PLACE}(?:comment[_-]\w+|disqus(?:[_-]\w+)?|(?:comments?|respond|replies|ads?|adverts?|advertisements?|advertising|sponsors?|sponsored|promos?"
    rf"|promotions?|cookies?|consent|gdpr|related|recommended|recommendations?|share|sharing|social|subscribe|newsletter|breadcrumbs?|pagination|pager){_PART})",
    re.IGNORECASE,
)
LAYOUT_NAMES = re.compile(
    rf"{_PLACE}(?:banner|notice|alert|popup|modal|nav|navbar|navigation|menu|menubar|sidebar|side-bar|footer|masthead|site-header|page-header|topbar"
    rf"|signup|login|search|toolbar|widget){_PART}",
    re.IGNORECASE,
)
# As the id of a part of the article, any other name of one word may stem from the part's headline.
NEVER_HEADLINES = {
    "comment", "comments", "respond", "replies", "disqus", "ad", "ads", "advert", "adverts", "advertisement", "advertisements", "advertising",
    "sponsor", "sponsors", "sponsored", "promo", "promos", "promotion", "promotions", "subscribe", "newsletter", "consent", "gdpr",
    "banner", "notice", "alert", "popup", "modal",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCKS = {
    "html", "body", "article", "main", "section", "div", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd",
    "table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption", "blockquote", "pre", "figure", "figcaption", "header", "address",
    "hr", "center", "details", "summary", "fieldset", *SKIPPED_TAGS,
}
# Blocks that hold running text; the page's core is never one of them alone but what contains it.
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "tr", "td", "th", "blockquote", "ul", "ol", "dl", "tbody", "table"}
# An element of these kinds ends an open one of the same group.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]


class Node:
    """A block element: its text runs and child blocks in page order, and counts of its subtree."""

    __slots__ = ("tag", "parent", "parts", "skip", "chars", "link_chars", "tags", "link_tags", "density", "in_main", "running")

    def __init__(self, tag: str, parent: Node | None, skip: int):
        self.tag, self.parent, self.skip = tag, parent, skip
        self.parts: list = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = 0.0
        self.running = 0
        self.in_main = tag in ("article", "main") or parent is not None and parent.in_main


# How surely an element is skipped: MAYBE gives way to what the element holds, UNLESS_TEXT to text that is no links.
UNLESS_TEXT, MAYBE, SURELY = 1, 2, 3


def _skipped(tag: str, attributes: str, in_main: bool) -> int:
    """Whether an element is skipped by its own tag, role or names; 0 if not."""
    if tag in SKIPPED_TAGS or tag == "header" and not in_main:
        return MAYBE if tag == "form" else SURELY
    if tag in ("html", "body", "article", "main") or "=" not in attributes:
        return 0
    found = 0
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), html.unescape("".join(values))
        if name == "role" and value.lower() in SKIPPED_ROLES:
            found = max(found, MAYBE if value.lower() == "form" else SURELY)
        elif name in ("class", "id"):
            if name == "id" and tag in HEADINGS:
                continue
            for word in value.split():
                if name == "id" and in_main and word.isalpha() and word.lower() not in NEVER_HEADLINES:
                    if FOREIGN_NAMES.fullmatch(word) or LAYOUT_NAMES.fullmatch(word):
                        found = max(found, UNLESS_TEXT)
                    continue
                if FOREIGN_NAMES.fullmatch(word):
                    return SURELY
                if LAYOUT_NAMES.fullmatch(word):
                    found = max(found, MAYBE)
    return found


def _settle_skips(nodes: list[Node]) -> None:
    """Decide on every MAYBE by the text inside, and hand the skips down; parents come before children in ``nodes``."""
    place = {id(node): at for at, node in enumerate(nodes)}
    above = [place[id(node.parent)] if node.parent else 0 for node in nodes]
    size, linked, sure = [node.chars for node in nodes], [node.link_chars for node in nodes], [False] * len(nodes)
    for at, node in enumerate(nodes):
        sure[at] = sure[above[at]] or node.skip == SURELY
    for at in range(len(nodes) - 1, 0, -1):
        if not sure[at]:
            size[above[at]] += size[at]
            linked[above[at]] += linked[at]
    for at, node in enumerate(nodes):
        if node.skip == UNLESS_TEXT and 2 * linked[at] <= size[at]:
            node.skip = 0

    def show(tag: str, least: int) -> None:
        """Skip nothing around the longest element of this tag, if it has more than ``least`` characters."""
        inner = [at for at, node in enumerate(nodes) if node.tag == tag and not sure[at] and size[at] > least]
        up = nodes[max(inner, key=lambda at: size[at])] if inner else None
        while up is not None:
            up.skip = 0
            up = up.parent

    show("main", 0)
    for at, node in enumerate(nodes):
        if node.skip == MAYBE and 2 * size[at] > size[0]:
            node.skip = 0
    shown = [True] * len(nodes)
    for at, node in enumerate(nodes):
        shown[at] = shown[above[at]] and not node.skip
    # Teasers can be articles too: one counts if the page shows less text without it.
    show("article", sum(node.chars for node, seen in zip(nodes, shown) if seen))
    for node in nodes:
        node.skip = bool(node.skip or node.parent is not None and node.parent.skip)


def parse(page: str) -> tuple[Node, list[Node]]:
    """The tree of block elements of ``page``, unclosed and stray tags repaired, and all its nodes."""
    root = Node("body", None, 0)
    nodes, node, at, links, inline_skip = [root], root, 0, 0, []
    while True:
        token = _TOKEN.search(page, at)
        run = page[at : token.start() if token else len(page)]
        if run and not inline_skip:
            text = html.unescape(run)
            node.parts.append(text)
            size = len("".join(text.split()))
            node.chars += size
            node.link_chars += size * (links > 0)
        if token is None:
            _settle_skips(nodes)
            return root, nodes
        at = token.end()
        closing, tag, attributes = token.group(1), (token.group(2) or "").lower(), token.group(3) or ""
        if not tag or tag in ("html", "body"):
            continue
        if tag in RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag not in BLOCKS:
            if tag == "br" and not inline_skip:
                node.parts.append(" ")
            if inline_skip:
                inline_skip = _inside_skipped_inline(inline_skip, tag, closing, attributes)
            elif not closing and tag not in VOID and _skipped(tag, attributes, node.in_main) > UNLESS_TEXT:
                inline_skip = [tag]
            elif tag == "a":
                links = 0 if closing else 1
                node.link_tags += not closing
            node.tags += not closing
            continue
        inline_skip = []
        if closing:
            up = node
            while up is not root and up.tag != tag:
                up = up.parent
            if up is not root:
                node, links = up.parent, 0
            continue
        node = _place_for(node, tag, root)
        new = Node(tag, node, _skipped(tag, attributes, node.in_main))
        node.parts.append(new)
        nodes.append(new)
        if tag not in VOID and not attributes.endswith("/"):
            node, links = new, 0


def _inside_skipped_inline(open_tags: list[str], tag: str, closing: str, attributes: str) -> list[str]:
    """Open inline tags below a skipped inline element; empty once that element has ended."""
    if closing:
        if tag in open_tags:
            return open_tags[: len(open_tags) - 1 - open_tags[::-1].index(tag)]
        return open_tags
    return open_tags if tag in VOID or attributes.endswith("/") else [*open_tags, tag]


def _place_for(node: Node, tag: str, root: Node) -> Node:
    """The element in which a new ``tag`` begins, after ending those that cannot contain it."""
    if node.tag == "p" or node.tag[0] == "h" and node.tag[1:].isdigit() and tag[0] == "h" and tag[1:].isdigit():
        return node.parent
    group = next((g for g in SIBLINGS if tag in g), None)
    up = node
    while group and up is not root and up.tag not in ("ul", "ol", "dl", "table"):
        if up.tag in group:
            return up.parent
        up = up.parent
    return node


def _score(nodes: list[Node]) -> None:
    """Fill the counts and densities of whole subtrees; children come after their parents in ``nodes``."""
    for node in reversed(nodes):
        if not node.skip and node.parent is not None:
            up = node.parent
            up.chars += node.chars
            up.link_chars += node.link_chars
            up.tags += node.tags + 1
            up.link_tags += node.link_tags
            up.running += node.chars if node.tag in TEXT_BLOCKS else node.running
    body = nodes[0]
    share = body.link_chars / max(body.chars, 1)
    for node in nodes:
        if node.skip or not node.chars:
            continue
        plain, linked, tags = node.chars - node.link_chars, max(node.link_chars, 1), max(node.tags, 1)
        base = math.log(node.chars * node.link_chars / max(plain, 1) + share * node.chars + math.e)
        weight = math.log(max(node.chars / linked * tags / max(node.link_tags, 1), 1.0) + 1) / max(math.log(base + 1), 1e-9)
        node.density = node.chars / tags * weight


def _text_of(node: Node, out: list[str]) -> None:
    """Append the blocks of a subtree in page order, white space inside each made one space."""
    stack, run = [iter(node.parts)], []

    def end() -> None:
        if words := " ".join("".join(run).split()):
            out.append(words)
        run.clear()

    while stack:
        part = next(stack[-1], None)
        if part is None:
            end()
            stack.pop()
        elif isinstance(part, str):
            run.append(part)
        else:
            end()
            if not part.skip:
                stack.append(iter(part.parts))


def extract(page: str | None) -> str:
    """The main text of one page, its blocks joined by line feeds; empty for null or textless pages."""
    if not page:
        return ""
    body, nodes = parse(page)
    _score(nodes)
    sums = dict.fromkeys(map(id, nodes), 0.0)
    for node in nodes[1:]:
        if not node.skip:
            sums[id(node.parent)] += node.density
    live = [n for n in nodes if not n.skip and n.chars]
    if not live:
        return ""
    core = max(live, key=lambda n: sums[id(n)])
    while core is not body and core.tag in TEXT_BLOCKS:
        core = core.parent
    core = _whole(core)
    keep = {id(core)}
    up = core
    while up.parent is not None and (up.parent.in_main or not core.in_main):
        for part in up.parent.parts:
            if isinstance(part, Node) and not part.skip and _belongs(part, beside=up is core):
                keep.add(id(part))
        up = up.parent
    out: list[str] = []
    stack = [body]
    while stack:
        node = stack.pop()
        if id(node) in keep and not _contains(node, core):
            _text_of(node, out)
        else:
            stack.extend(p for p in reversed(node.parts) if isinstance(p, Node) and not p.skip)
    return "\n".join(out)


def _whole(core: Node) -> Node:
    """The outermost article around ``core``, else the main element around it, else ``core``."""
    around, up = [], core
    while up is not None:
        around.append(up)
        up = up.parent
    articles = [n for n in around if n.tag == "article"]
    return (articles or [n for n in around if n.tag == "main"] or [core])[-1]


def _belongs(part: Node, beside: bool) -> bool:
    """Whether a block near the core is text of the page: mostly no links and, unless right beside the core, in text blocks."""
    running = part.chars if beside or part.tag in TEXT_BLOCKS else part.running
    return part.chars > 0 and 2 * part.link_chars <= part.chars and 2 * running >= part.chars


def _contains(node: Node, core: Node) -> bool:
    up = core.parent
    while up is not None and up is not node:
        up = up.parent
    return up is node


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``text`` to every page (replacing a column of that name) and drop the HTML column.

    Null and empty pages, and pages of menus only, give an empty text.
    """
    ship_package(pages.sparkSession)
    others = [c for c in pages.columns if c not in (html_column, "text")]
    source = pages.select(*others, html_column)
    schema = source.drop(html_column).schema.add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([extract(value.as_py()) for value in batch.columns[-1]], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], schema.names)

    return source.mapInArrow(run, schema)
