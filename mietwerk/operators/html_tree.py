"""A small, tolerant HTML tree builder and the lookups the HTML jobs need.

Built on the standard library's ``html.parser``: character references are
decoded (``&copy=`` in an attribute, as in a query string, is none),
``script``, ``style``, ``title`` and ``textarea`` hold text rather than markup (a
``</p>`` inside a script does not close anything), void elements never take
children, and the common implied end tags of browsers are applied (an open
``p`` closes at the next block element, ``li``/``dt``/``dd``/``tr``/``td``
close their open siblings, an end tag closes every element opened after its
match and an end tag without a match is ignored).

Only element and text nodes are kept.  Text is the exact character data, with
adjacent chunks merged, so white-space-only nodes between tags stay nodes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from html.entities import html5
from html.parser import HTMLParser

VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link",
    "meta", "param", "source", "track", "wbr",
})
# Start tags that close an open paragraph.
CLOSES_P = frozenset({
    "address", "article", "aside", "blockquote", "center", "details", "dialog", "dir",
    "div", "dl", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3",
    "h4", "h5", "h6", "header", "hgroup", "hr", "main", "menu", "nav", "ol", "p", "pre",
    "section", "summary", "table", "ul", "li", "dd", "dt",
})
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Elements that bound the search for an element to close implicitly.
SCOPE_BOUNDARIES = frozenset({"table", "td", "th", "caption", "button", "html", "template"})

# Elements that hold text with character references, but no markup.
TEXT_ONLY = frozenset({"title", "textarea"})

_ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>"'][^\s>]*))?""")
_REFERENCE = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*[;=]?)")


def attribute_text(raw: str) -> str:
    """An attribute's value with its character references decoded.

    A name without a semicolon counts only if neither ``=``, a letter nor a digit follows.
    """
    return _REFERENCE.sub(lambda m: unescape(m[0]) if m[1][0] == "#" or m[1] in html5 else m[0], raw)


class Node:
    """An element: tag, attributes, children (``Node`` or ``str``) and parent."""

    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []
        self.parent = parent

    def elements(self) -> list[Node]:
        return [c for c in self.children if isinstance(c, Node)]

    def child_elements(self, tag: str) -> list[Node]:
        return [c for c in self.children if isinstance(c, Node) and c.tag == tag]

    def iter(self, tag: str | None = None) -> Iterator[Node]:
        """Descendant elements in document order (not including self)."""
        stack = list(reversed(self.elements()))
        while stack:
            n = stack.pop()
            if tag is None or n.tag == tag:
                yield n
            stack.extend(reversed(n.elements()))

    def texts(self) -> Iterator[str]:
        """All descendant text nodes in document order."""
        stack = list(reversed(self.children))
        while stack:
            c = stack.pop()
            if isinstance(c, str):
                yield c
            else:
                stack.extend(reversed(c.children))

    def first_text(self) -> str | None:
        """The first text node directly inside this element."""
        for c in self.children:
            if isinstance(c, str):
                return c
        return None

    def has_class(self, name: str) -> bool:
        return name in (self.attrs.get("class") or "").split()

    def labelled(self, label: str) -> bool:
        """XPath ``contains(text(), label)``: tests only the first text node."""
        t = self.first_text()
        return t is not None and label in t


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack: list[Node] = [self.root]

    def _close_in_scope(self, tags: frozenset[str] | set[str], boundaries=SCOPE_BOUNDARIES) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in tags:
                del self.stack[i:]
                return
            if t in boundaries:
                return

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag in CLOSES_P:
            self._close_in_scope({"p"})
        if tag == "li":
            self._close_in_scope({"li"}, SCOPE_BOUNDARIES | {"ul", "ol"})
        elif tag in ("dt", "dd"):
            self._close_in_scope({"dt", "dd"}, SCOPE_BOUNDARIES | {"dl"})
        elif tag == "tr":
            self._close_in_scope({"tr", "td", "th"}, {"table", "html"})
        elif tag in ("td", "th"):
            self._close_in_scope({"td", "th"}, {"tr", "table", "html"})
        elif tag in ("thead", "tbody", "tfoot"):
            self._close_in_scope({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table", "html"})
        if tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self.stack.pop()
        if "&" in self.get_starttag_text():
            attrs = self._attributes() or attrs
        parent = self.stack[-1]
        node = Node(tag, {k: (v if v is not None else "") for k, v in reversed(attrs)}, parent)
        parent.children.append(node)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)
        if tag in TEXT_ONLY and not any(n.tag == "svg" for n in self.stack):
            self.set_cdata_mode(tag)

    def _attributes(self) -> list[tuple[str, str]]:
        """The start tag's attributes, read from its source: the parser decodes references as in text."""
        found = _ATTRIBUTE.findall(re.sub(r"^<[^\s/>]+", "", self.get_starttag_text()))
        return [(k.lower(), attribute_text(v[1:-1] if v[:1] in ("'", '"') else v)) for k, v in found]

    def handle_startendtag(self, tag: str, attrs) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID_ELEMENTS:
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data: str) -> None:
        if not data:
            return
        if self.cdata_elem in TEXT_ONLY and not getattr(self, "_escapable", False):  # newer parsers decode it themselves
            data = unescape(data)
        node = self.stack[-1]
        if node.children and isinstance(node.children[-1], str):
            node.children[-1] += data
        else:
            node.children.append(data)


def parse_html(html: str) -> Node:
    """Parse a page into a tree rooted at a ``#document`` node."""
    b = _Builder()
    b.feed(html)
    b.close()
    return b.root


def release(doc: Node) -> None:
    """Take a tree apart, so that its memory is free without waiting for the garbage collector."""
    for n in doc.iter():
        n.parent = None


def first(nodes) -> Node | None:
    return next(iter(nodes), None)


def parents(nodes) -> list[Node]:
    """Distinct parents in document order (as an XPath ``/..`` step)."""
    seen: set[int] = set()
    out: list[Node] = []
    for n in nodes:
        p = n.parent
        if p is not None and p.tag != "#document" and id(p) not in seen:
            seen.add(id(p))
            out.append(p)
    return _document_order(out)


def _document_order(nodes: list[Node]) -> list[Node]:
    if len(nodes) < 2:
        return nodes
    root = nodes[0]
    while root.parent is not None:
        root = root.parent
    rank = {id(n): i for i, n in enumerate(root.iter())}
    return sorted(nodes, key=lambda n: rank.get(id(n), 0))


def head_metas(doc: Node) -> list[Node]:
    """``meta`` elements of the head (all metas outside ``body`` if no head)."""
    head = first(doc.iter("head"))
    if head is not None:
        return list(head.iter("meta"))
    out = []
    for m in doc.iter("meta"):
        p = m.parent
        while p is not None and p.tag != "body":
            p = p.parent
        if p is None:
            out.append(m)
    return out
