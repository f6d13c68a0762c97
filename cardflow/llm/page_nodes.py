"""Parse HTML into block nodes and describe each by numbers."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import numpy as np

# A quote that nothing closes ends with the tag. So every tag before the page's last ">" matches, and none is read twice.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?:[\"'][^>]*)?+)>", re.S)
SILENT = {"script", "style", "template", "title", "noscript", "iframe", "svg", "textarea", "select", "object", "button"}
# What these hold is text up to their own end tag, so a "<" inside opens no tag.
RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?", re.I) for name in ("script", "style", "title", "noscript", "iframe", "textarea")}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {"html", "head", "body", "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "li", "main", "menu", "nav",
          "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
ROOTS = {"", "html", "head", "body"}
LOOSE = "#text"  # tag of the blocks made for text that lies directly in a root
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

# Tag and attribute words that pages use for each kind of part.
PARTS = {
    "menu": {"nav", "menu", "navbar", "navigation", "breadcrumb", "breadcrumbs", "pagination", "pager", "toc", "links"},
    "header": {"header", "masthead", "topbar", "logo", "branding"},
    "footer": {"footer", "copyright", "colophon", "legal"},
    "side": {"aside", "sidebar", "side", "widget", "related", "recommended", "more", "rail", "complementary"},
    "advert": {"ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "promotion", "banner", "adbox"},
    "notice": {"cookie", "cookies", "consent", "notice", "alert", "popup", "modal", "overlay", "gdpr", "dialog", "disclaimer"},
    "form": {"form", "newsletter", "subscribe", "signup", "login", "search", "fieldset"},
    "comment": {"comment", "comments", "reply", "replies", "respond", "discussion", "disqus", "reviews"},
    "share": {"share", "social", "sharing", "follow", "tags", "byline", "author"},
    "content": {"article", "main", "content", "post", "entry", "story", "body", "text", "articlebody", "prose"},
    "prose": {"p", "blockquote", "pre", "figcaption"},
    "heading": {"h1", "h2", "h3", "h4", "h5", "h6"},
    "list": {"ul", "ol", "li", "dl", "dt", "dd"},
    "table": {"table", "tbody", "thead", "tr", "td", "th"},
    "loose": {LOOSE},
}
GROUP_OF = {word: index for index, words in enumerate(PARTS.values()) for word in words}
ATTRIBUTE = re.compile(r"(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


@dataclass(slots=True)
class Node:
    tag: str
    parent: int
    depth: int
    attributes: str
    groups: frozenset
    runs: list = field(default_factory=list)  # (place in the page, text) of the text directly in this block
    linked: int = 0
    marks: int = 0


def _groups(tag: str, attributes: str) -> frozenset:
    found = {GROUP_OF[tag]} if tag in GROUP_OF else set()
    for value in ATTRIBUTE.findall(attributes):
        found |= {GROUP_OF[w] for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", value).lower()) if w in GROUP_OF}
    return frozenset(found)


def parse(html: str) -> list[Node]:
    """Block nodes in page order; the first is the page. Unclosed and stray tags are borne as browsers bear them.

    Text directly in a root forms blocks of its own, each up to the next block tag or rule. Such a
    block has the attributes of the inline element in which it starts.
    """
    nodes, stack, at, place, link = [Node("", -1, 0, "", frozenset())], [0], 0, 0, 0
    silent, loose, inline = "", 0, ""
    known: dict[tuple[str, str], frozenset] = {}

    def groups_of(*key: str) -> frozenset:
        if key not in known:
            known[key] = _groups(*key)
        return known[key]

    def say(text: str) -> None:
        nonlocal place, loose
        if not silent and text:
            node, said = nodes[loose or stack[-1]], unescape(text)
            if node.tag in ROOTS:
                if not said.strip():
                    return
                node = Node(LOOSE, stack[-1], len(stack), inline, groups_of(LOOSE, inline))
                loose = len(nodes)
                nodes.append(node)
            node.runs.append((place, said))
            place += 1
            node.linked += len(text) if link else 0

    last = html.rfind(">") + 1
    opened: Counter = Counter()
    while tag := TAG.search(html, at, last):
        say(html[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
            at = len(html)
        if name in RAW_END and not tag[1] and not tag[3].endswith("/"):
            end = RAW_END[name].search(html, at)
            at = end.end() if end else len(html)
        elif silent:
            silent = "" if tag[1] and name == silent else silent
        elif not name:
            continue
        elif name in SILENT:
            silent = "" if tag[1] or tag[3].endswith("/") else name
        elif name == "br":
            say(" ")
        elif name not in BLOCKS:
            link = (0 if tag[1] else 1) if name == "a" else link
            loose = 0 if name == "hr" else loose
            if name not in VOID:
                inline = "" if tag[1] else tag[3]
                nodes[loose or stack[-1]].marks += 1
        elif tag[1]:
            loose, inline = 0, ""
            while opened[name]:
                closed = nodes[stack.pop()].tag
                opened[closed] -= 1
                if closed == name:
                    break
            link = 0
        else:
            loose, inline = 0, ""
            closes = CLOSES.get(name, {"p"} if name not in ("html", "head", "body") else set())
            if nodes[stack[-1]].tag in closes | {"p"} or (name == "body" and nodes[stack[-1]].tag == "head"):
                opened[nodes[stack.pop()].tag] -= 1
            nodes.append(Node(name, stack[-1], len(stack), tag[3], groups_of(name, tag[3])))
            stack.append(len(nodes) - 1)
            opened[name] += 1
    say(html[at:])
    return nodes


def describe(nodes: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """(a row of features, text length of the subtree) for each node."""
    count, groups = len(nodes), len(PARTS)
    parent = [n.parent for n in nodes]
    own = [sum(len(t) for _, t in n.runs) for n in nodes]
    size, linked, marks = own[:], [n.linked for n in nodes], [n.marks for n in nodes]
    below, stops, kinds = [0] * count, [sum(t.count(".") + t.count(",") for _, t in n.runs) for n in nodes], [0] * count
    for at in range(count - 1, 0, -1):
        up = parent[at]
        size[up] += size[at]
        linked[up] += linked[at]
        marks[up] += marks[at] + 1
        stops[up] += stops[at]
        below[up] += 1
    same: dict[tuple[int, str], int] = {}
    for node in nodes:
        same[node.parent, node.tag] = same.get((node.parent, node.tag), 0) + 1
    flags = np.zeros((count, 2 * groups))
    for at, node in enumerate(nodes):
        if at:
            flags[at, groups:] = np.maximum(flags[parent[at], groups:], flags[parent[at], :groups])
        flags[at, list(node.groups)] = 1
    total, before, rows = max(1, size[0]), 0, []
    for at, node in enumerate(nodes):
        up = max(0, parent[at])
        rows.append((node.depth, size[at], size[at] / total, linked[at] / max(1, size[at]), marks[at] / max(1, size[at]),
                     stops[at] / max(1, size[at]), below[at], below[up], same[node.parent, node.tag] / max(1, below[up]),
                     size[at] / max(1, size[up]), linked[up] / max(1, size[up]), before / total, own[at] / max(1, size[at])))
        before += own[at]
    return np.hstack([np.array(rows, dtype=float), flags]), np.array(size, dtype=float)
