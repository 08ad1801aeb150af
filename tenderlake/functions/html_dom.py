"""A small element tree of an HTML page.

Page fields are defined by document structure (first element with an id, next cell after a
checkbox, next sibling row), so pages are parsed once into a flat list of elements in document
order. The tree follows the lenient rules of a plain tokenizer: void elements never hold
children, an end tag closes the nearest open element of that name (and is ignored when none is
open), and everything still open is closed at the end of input. Entities in text and attribute
values are decoded.

Plain markup, which is nearly all there is, is cut up by one regular expression. From the first place where
it is anything else, the standard library's tokenizer reads on, whose reading of plain markup is the same.
Elements know their parent by its place in the page, not by reference: a page is freed as soon as it is read,
and does not wait for the collector of cycles.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser

VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr",
})
_BLANK = r"[ \t\n\r\f]"
_ATTRIBUTE = r"""([A-Za-z][-A-Za-z0-9_:.]*)(="[^"]*"|='[^']*'|=[-A-Za-z0-9_.:#%]+(?=[ \t\n\r\f>]|$))?"""
_ATTRIBUTES = f"((?:{_BLANK}+{_ATTRIBUTE.replace('([', '(?:[', 1).replace('(=', '(?:=', 1)})*){_BLANK}*"
#: Text, an end tag, an element whose content is text alone, a start tag, or a comment or document type.
PLAIN = re.compile(
    r"([^<]+)|</([A-Za-z][A-Za-z0-9]*)>"
    rf"|<(script|style|title|textarea){_ATTRIBUTES}>([^<]*)</\3>"
    rf"|<(?!(?:script|style|title|textarea|iframe|noembed|noframes|noscript|xmp|plaintext)\b)([a-z][a-z0-9]*){_ATTRIBUTES}(/?)>"
    r"|<!--[^>]*-->|<!(?:DOCTYPE|doctype)[^>]*>")
ATTRIBUTE = re.compile(_ATTRIBUTE)


class Element:
    __slots__ = ("tag", "attrs", "children", "parent", "index", "end")

    def __init__(self, tag: str, attrs: dict, parent: int | None, index: int):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self.index = index
        self.end = index

    def get(self, name: str, default=None):
        return self.attrs.get(name, default)

    def has_class(self, name: str) -> bool:
        return name in (self.attrs.get("class") or "").split()

    def text(self) -> str:
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def elements(self) -> list[Element]:
        return [c for c in self.children if isinstance(c, Element)]


class Document:
    """Parsed page: ``nodes`` holds every element in document order (start-tag order)."""

    def __init__(self, html: str):
        builder = _Builder()
        builder.read(html or "")
        self.root = builder.root
        self.nodes: list[Element] = builder.nodes
        self.ids: dict[tuple, Element] = {}
        for node in reversed(self.nodes):
            if node.parent >= 0 and node.end > self.nodes[node.parent].end:
                self.nodes[node.parent].end = node.end
            if "id" in node.attrs:
                self.ids[node.tag, node.attrs["id"]] = node

    def find(self, tag: str, pred=None, within: Element | None = None) -> Element | None:
        lo, hi = (within.index + 1, within.end + 1) if within is not None else (0, len(self.nodes))
        for i in range(lo, hi):
            node = self.nodes[i]
            if node.tag == tag and (pred is None or pred(node)):
                return node
        return None

    def find_all(self, tag: str, pred=None, within: Element | None = None) -> list[Element]:
        lo, hi = (within.index + 1, within.end + 1) if within is not None else (0, len(self.nodes))
        return [n for n in self.nodes[lo:hi] if n.tag == tag and (pred is None or pred(n))]

    def find_next(self, node: Element, tag: str) -> Element | None:
        """First element named ``tag`` after ``node`` in document order (its descendants first)."""
        for i in range(node.index + 1, len(self.nodes)):
            if self.nodes[i].tag == tag:
                return self.nodes[i]
        return None

    def next_sibling(self, node: Element, tag: str, pred=None) -> Element | None:
        """First later sibling element of ``node`` named ``tag``."""
        if node.parent is None:
            return None
        parent = self.nodes[node.parent] if node.parent >= 0 else self.root
        seen = False
        for child in parent.children:
            if child is node:
                seen = True
            elif seen and isinstance(child, Element) and child.tag == tag and (pred is None or pred(child)):
                return child
        return None

    def by_id(self, tag: str, element_id: str) -> Element | None:
        """First element named ``tag`` with that id."""
        return self.ids.get((tag, element_id))


@lru_cache(4096)
def _values(attrs: str) -> dict[str, str | None]:
    """The plain attributes of a tag, the first of each name; a name alone has no value. Elements may share them."""
    out: dict[str, str | None] = {}
    for name, value in ATTRIBUTE.findall(attrs):
        out.setdefault(name.lower(), (value[2:-1] if value[1] in "\"'" else value[1:]) if value else None)
    return out


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None, -1)
        self.nodes: list[Element] = []
        self.stack = [self.root]

    def read(self, html: str) -> None:
        at, stack = 0, self.stack
        for piece in PLAIN.finditer(html):
            if piece.start() != at:
                break
            at, kind = piece.end(), piece.lastindex
            if kind == 1:
                text = piece[1]
                stack[-1].children.append(unescape(text) if "&" in text else text)
            elif kind == 2:
                self.handle_endtag(piece[2].lower())
            elif kind and "&" in (attrs := piece[kind - 1]):
                self.feed(piece[0])
            elif kind == 8:
                self.open(piece[6], _values(attrs))
                if piece[8] and piece[6] not in VOID_TAGS:
                    stack.pop()
            elif kind == 5:
                self.open(piece[3], _values(attrs))
                if piece[5]:
                    self.handle_data(piece[5] if piece[3] in ("script", "style") else unescape(piece[5]))
                stack.pop()
        self.feed(html[at:])
        self.close()

    def open(self, tag: str, attrs: dict) -> None:
        parent = self.stack[-1]
        node = Element(tag, attrs, parent.index, len(self.nodes))
        self.nodes.append(node)
        parent.children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_starttag(self, tag, attrs):
        values: dict = {}
        for name, value in attrs:
            if name not in values:
                values[name] = value
        self.open(tag, values)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                del self.stack[depth:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)
