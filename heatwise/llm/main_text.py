"""Main text of web pages by composite text density.

Every element has a density: its characters outside links per tag inside it. An element's sum
is the densities of its children, so a container of many dense paragraphs scores far above
any one paragraph and above the page around it. The element with the highest sum is the
article. The lowest density on the way from it up to the body is the threshold at which
neighbouring elements belong to the article too, for articles split over several containers.

Parts that markup names as something else (menus, footers, adverts, comments and the like)
are left out before densities are computed. Such words also occur in names of layouts, as in
``content-sidebar-wrap``, so a part with a name like that stays if it has most of the page's text.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+)(?:>|\Z)""",
    re.S,
)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I | re.S)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea noscript iframe noembed noframes template xmp svg math object".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small span "
    "strike strong sub sup time tt u var wbr br".split()
)
CLOSES = {  # a start tag closes an open element of these kinds, unless one of the second kinds is nearer
    "li": ("li", "ul ol menu"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "tr": ("tr td th", "table"),
    "td": ("td th", "tr table"),
    "th": ("td th", "tr table"),
    "option": ("option", "select"),
}
CLOSES = {k: (frozenset(a.split()), frozenset(b.split())) for k, (a, b) in CLOSES.items()}
NOT_ARTICLE = frozenset("nav aside footer button select dialog menu".split())
ROLES = frozenset("navigation banner contentinfo search complementary dialog alertdialog alert menu menubar toolbar".split())
LABELS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar nav navbar navigation "
    "menu breadcrumb breadcrumbs footer header masthead topbar cookie cookies consent gdpr notice notification popup modal "
    "overlay newsletter subscribe signup login share sharing social related recommended comment comments disqus replies "
    "respond widget pagination pager toolbar".split()
)
READERS = frozenset("comment comments disqus replies respond".split())  # may be longer than the article
WHOLE = frozenset("html body main".split())  # their labels describe the page's layout


class _Node:
    __slots__ = ("tag", "parent", "parts", "dropped", "named", "in_link", "chars", "link_chars", "tags", "own", "own_tags", "sum")

    def __init__(self, tag: str, parent: _Node | None, dropped: bool = False, named: bool = False):
        self.tag, self.parent, self.parts, self.dropped, self.named = tag, parent, [], dropped, named
        self.in_link = tag == "a" or (parent is not None and parent.in_link)
        self.chars = self.link_chars = self.tags = self.own_tags = 0
        self.own = self.sum = 0.0

    @property
    def density(self) -> float:
        return (self.chars - self.link_chars) / max(self.tags, 1)


def _is_other(tag: str, attributes: str, parent: _Node) -> tuple[bool, bool]:
    """Whether markup names the element as something other than the article, for certain or by a
    word that may also describe a layout."""
    if tag in NOT_ARTICLE or (attributes and HIDDEN.search(attributes)):
        return True, False
    if tag == "header":  # of the page; that of an article holds its title
        while parent is not None and parent.tag not in ("article", "main"):
            parent = parent.parent
        return parent is None, False
    named = tag == "form"  # some pages are one form
    if tag in WHOLE or not attributes:
        return False, named
    for name, *values in NAMES.findall(attributes):
        for value in "".join(values).lower().split():
            words = set(re.findall(r"[a-z]+", value))
            if not words.isdisjoint(READERS) or (words and words <= (ROLES if name.lower() == "role" else LABELS)):
                return True, False
            named = named or not words.isdisjoint(LABELS)
    return False, named


def _drop_named(nodes: list[_Node]) -> None:
    """Settles which elements are dropped: those within dropped ones, and those with a telling name
    unless they hold most of the page's text."""
    sizes = {}
    for node in nodes:
        node.dropped = node.dropped or (node.parent is not None and node.parent.dropped)
    if not any(node.named for node in nodes):
        return
    for node in reversed(nodes):
        own = 0 if node.in_link or node.dropped else sum(len(p.strip()) for p in node.parts if type(p) is str)
        sizes[id(node)] = own + sizes.get(id(node), 0)
        if node.parent is not None:
            sizes[id(node.parent)] = sizes.get(id(node.parent), 0) + sizes[id(node)]
    for node in nodes:
        inside = node.parent is not None and node.parent.dropped
        node.dropped = node.dropped or inside or (node.named and 2 * sizes[id(node)] <= sizes[id(nodes[0])])


def _parse(html: str) -> list[_Node]:
    """The elements of a page in page order; the first stands for the page."""
    top = here = _Node("", None)
    nodes, opened = [top], Counter()
    at = 0

    def leave(node: _Node) -> _Node:
        """Closes all open elements up to ``node`` and returns its parent."""
        inner = here
        while inner is not node.parent:
            opened[inner.tag] -= 1
            inner = inner.parent
        return inner

    while found := TOKEN.search(html, at):
        if found.start() > at:
            here.parts.append(html[at : found.start()])
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            node = here if opened[tag] else top  # an end tag may have no start
            while node is not top and node.tag != tag and not (tag in INLINE and node.tag not in INLINE):
                node = node.parent
            if node.tag == tag:
                here = leave(node)
            continue
        if tag not in INLINE:
            ends, stops = CLOSES.get(tag, (frozenset("p"), None))
            node = here
            while node is not top and node.tag not in ends and (node.tag not in stops if stops else node.tag in INLINE):
                node = node.parent
            if node.tag in ends:
                here = leave(node)
        other, named = _is_other(tag, attributes, here)
        node = _Node(tag, here, other or tag in RAW, named)
        here.parts.append(node)
        nodes.append(node)
        if tag in RAW and not attributes.endswith("/"):
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID:
            here = node
            opened[tag] += 1
    here.parts.append(html[at:])
    _drop_named(nodes)
    return nodes


def _measure(nodes: list[_Node]) -> None:
    """Adds up characters, tags and densities from the innermost elements outwards."""
    for node in reversed(nodes):
        if node.dropped:
            continue
        direct = sum(len(" ".join(p.split())) for p in node.parts if type(p) is str)
        node.chars += direct
        node.link_chars += direct if node.in_link else 0
        node.own += 0 if node.in_link else direct
        node.sum += node.own / max(node.own_tags, 1)  # text outside any child block, as one child
        if (parent := node.parent) is not None:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + 1
            if node.tag in INLINE:
                parent.own += node.own
                parent.own_tags += node.own_tags + 1
            else:
                parent.sum += node.density


def _article(nodes: list[_Node]) -> list[_Node]:
    """The elements that make up the article, in page order."""
    blocks = [n for n in nodes if not n.dropped and n.tag not in INLINE]
    best = max(blocks, key=lambda n: n.sum)
    path, node = [], best
    while node is not None:
        path.append(node)
        node = node.parent
    threshold = min(n.density for n in path)
    chosen, on_path = {id(best)}, {id(n) for n in path}
    for above in path[1:]:
        beside = [p for p in above.parts if type(p) is not str and not p.dropped and p.tag not in INLINE]
        belongs = [id(p) in on_path or p.tag == "h1" or p.density >= threshold > 0 for p in beside]
        if above is path[1] and above.tag not in WHOLE and above.parent is not None:
            # The rest of the article's own container, such as a short last paragraph.
            belongs = [known or 2 * p.link_chars < p.chars for p, known in zip(beside, belongs)]
        if True not in belongs:
            continue
        first, last = belongs.index(True), len(belongs) - belongs[::-1].index(True)
        for i, part in enumerate(beside):
            between = first < i < last and 2 * part.link_chars < part.chars
            if id(part) not in on_path and (belongs[i] or between):
                chosen.add(id(part))
    return [n for n in blocks if id(n) in chosen]


def _blocks(node: _Node) -> list[str]:
    """The texts of a subtree, cut where a block element begins or ends."""
    out, line = [], []

    def cut():
        if text := " ".join(unescape("".join(line)).split()):
            out.append(text)
        line.clear()

    stack = [iter([node])]
    open_tags = [""]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            if open_tags.pop() not in INLINE:
                cut()
        elif type(part) is str:
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif not part.dropped:
            if part.tag not in INLINE:
                cut()
            stack.append(iter(part.parts))
            open_tags.append(part.tag)
    return out


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, two line breaks between them. White
    space inside a block becomes one space. Empty for a page without text of its own."""
    if not html:
        return ""
    nodes = _parse(html)
    _measure(nodes)
    return "\n\n".join(text for node in _article(nodes) for text in _blocks(node))


def extract_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Adds ``text_column``, the main text of each page, in place of any column of that name.
    Null and empty pages give an empty text; every row stays."""

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None).astype(object)

    return pages.withColumn(text_column, extract(F.col(html_column)))
