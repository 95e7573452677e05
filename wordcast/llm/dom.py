"""Blocks of an HTML page with the features that tell main text from the rest."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

# Elements that stay inside a line of text; all others start a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A new element of these closes an open one of the same group.
CLOSES = {tag: frozenset(group.split())
          for group in ("p h1 h2 h3 h4 h5 h6", "li", "dt dd", "td th", "tr", "option",
                        "thead tbody tfoot")
          for tag in group.split()}
# Elements that end an open paragraph.
BREAKS_P = frozenset("address article aside blockquote details div dl fieldset figure footer form "
                     "h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# What authors call the parts of a page, in tag names, classes, ids and roles.
NAMES = {
    "content": "article content post entry story main body text blog page",
    "navigation": "nav menu navbar navigation breadcrumb breadcrumbs toc pagination pager tabs",
    "header": "header banner masthead topbar logo toolbar",
    "footer": "footer copyright contentinfo colophon legal bottom",
    "sidebar": "aside sidebar complementary related widget rail recommended trending more",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay banner warning dialog",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion adsense",
    "form": "form search login signup subscribe newsletter input fieldset select button",
    "comment": "comment comments reply replies respond discussion disqus thread reader",
    "share": "share sharing social tags tag meta byline tools print",
}
GROUP_OF: dict[str, list[int]] = {}
for _number, _words in enumerate(NAMES.values()):
    for _word in _words.split():
        GROUP_OF.setdefault(_word, []).append(_number)

# Comments, elements whose content is no text of the page, and declarations.
_SKIPPED = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|title|iframe|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
_TAG = re.compile(r"<(/?)([a-z][^\s/>]*)([^>]*)>", re.IGNORECASE)
_QUOTED_TAG = re.compile(
    r"<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.IGNORECASE)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")


@dataclass(slots=True)
class Node:
    """An element that starts a block, or a run of text directly inside one (tag empty)."""

    tag: str
    parent: int
    depth: int
    groups: tuple[int, ...] = ()
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0
    children: int = 0

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.pieces)).split())


def _groups(tag: str, attributes: str) -> tuple[int, ...]:
    words = [] if tag == "body" else [tag]
    for value in _NAMED.findall(attributes):
        words += _WORD.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value).lower())
    return tuple({group for word in words for group in GROUP_OF.get(word, ())})


def _tags(page: str) -> Iterator[tuple[int, int, re.Match | None]]:
    """Start and end of all markup, with the match of a tag, in linear time for any page.

    A tag may hold ``>`` inside quotes.  Where a quote is never closed, the search
    for its end reads the rest of the page; quotes do not count from there on.
    """
    last, pattern = page.rfind(">"), _QUOTED_TAG
    start = page.find("<")
    while start >= 0 and (start < last or page.find("<!--", start) >= 0):
        if start > last:  # Only a comment can begin here; it takes the rest.
            yield page.find("<!--", start), len(page), None
            return
        tag = None
        found = _SKIPPED.match(page, start)
        if not found:
            found = tag = pattern.match(page, start)
            if not found and pattern is _QUOTED_TAG:
                found = tag = _TAG.match(page, start)
                if found:
                    pattern = _TAG
        end = found.end() if found else start + 1
        if found:
            yield start, end, tag
        start = page.find("<", end)


def parse(page: str | None) -> list[Node]:
    """Nodes of a page in page order, parents first.  The first is the page itself."""
    nodes = [Node("", -1, 0)]
    page = page or ""
    opened = [0]  # nodes of the open elements
    places = defaultdict(list)  # where in that list the open elements of each tag are
    text, links, at = -1, 0, 0  # node that takes text; depth of open links

    def add(piece: str) -> None:
        nonlocal text
        if text < 0:
            if not piece.strip():
                return
            nodes.append(Node("", opened[-1], nodes[opened[-1]].depth + 1))
            nodes[opened[-1]].children += 1
            text = len(nodes) - 1
        nodes[text].pieces.append(piece)
        if links:
            nodes[text].link_chars += len(piece.strip())

    def close(names: frozenset[str], within: frozenset[str] = frozenset()) -> None:
        """Close the innermost element of these names, unless one of ``within`` is inside it."""
        nonlocal text, links
        at, limit = (max([places[tag][-1] for tag in tags if places[tag]], default=0)
                     for tags in (names, within))
        if at and at >= limit:
            for node in opened[at:]:
                places[nodes[node].tag].pop()
            del opened[at:]
            text, links = -1, 0

    for start, end, token in _tags(page):
        if start > at:
            add(page[at:start])
        at = end
        if not token:
            continue
        tag, closing = token[2].lower(), bool(token[1])
        if tag in INLINE:
            if tag == "a":
                links = max(0, links - 1) if closing else 1
            elif tag == "br":
                add(" ")
            continue
        if closing:
            close(frozenset([tag]))
            text = -1
            continue
        if tag in BREAKS_P:
            close(frozenset(["p"]), frozenset("td th li article section div".split()))
        if tag in CLOSES and tag not in HEADINGS:
            close(CLOSES[tag], frozenset("ul ol table dl select article section div".split()))
        text, links = -1, 0
        if tag in VOID:
            continue
        parent = opened[-1]
        nodes.append(Node(tag, parent, nodes[parent].depth + 1,
                          _groups(tag, token[3])))
        nodes[parent].children += 1
        places[tag].append(len(opened))
        opened.append(len(nodes) - 1)
    if at < len(page):
        add(page[at:])
    return nodes


FEATURES = ["depth", "children", "log_chars", "chars_per_node", "link_share", "paragraph_share",
            "heading", "list_item", "share_of_page", "siblings", "sibling_chars",
            *[f"own_{name}" for name in NAMES], *[f"above_{name}" for name in NAMES]]


def features(nodes: list[Node], lengths: list[int]) -> np.ndarray:
    """A row of FEATURES for each node, given the characters of its own text."""
    n, groups = len(nodes), len(NAMES)
    parent = [node.parent for node in nodes]
    chars, links, count, prose = list(lengths), [x.link_chars for x in nodes], [1] * n, [0] * n
    for i in range(n - 1, 0, -1):
        up = parent[i]
        if nodes[up].tag == "p":
            prose[i] = lengths[i]
        chars[up] += chars[i]
        links[up] += links[i]
        count[up] += count[i]
        prose[up] += prose[i]
    own = [sum(1 << group for group in node.groups) for node in nodes]
    above = [0] * n
    for i in range(1, n):
        above[i] = above[parent[i]] | own[parent[i]]
    named = np.array([own, above])[:, :, None] >> np.arange(groups) & 1
    up = np.maximum(parent, 0)
    chars_, count_ = np.array(chars, float), np.array(count, float)
    children = np.array([node.children for node in nodes], float)
    tags = [node.tag or nodes[node.parent].tag for node in nodes]
    table = np.column_stack([
        [node.depth for node in nodes], children, np.log1p(chars_), chars_ / count_,
        np.array(links) / np.maximum(chars_, 1), np.array(prose) / np.maximum(chars_, 1),
        [int(tag[1]) if tag in HEADINGS else 0 for tag in tags], [tag in ("li", "td", "option") for tag in tags],
        chars_ / max(chars_[0], 1), children[up],
        np.log1p((chars_[up] - chars_) / np.maximum(children[up] - 1, 1))])
    return np.hstack([table, *named])
