"""A small element tree over the standard library's HTML tokenizer, with selectors.

This is the per-row helper of the page extraction jobs.  It builds the tree
the way a forgiving HTML tree builder does: void elements close at once, an
end tag closes the most recent open element of that name together with any
elements left open inside it, and an end tag with no open element of that
name is ignored.  Script and style contents are raw text and never close
anything.  Entities are decoded; comments, declarations and processing
instructions are dropped; CDATA sections count as text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser

# HTML elements that never have content (the HTML standard's void elements,
# plus legacy ones that browsers still treat as void).
VOID_ELEMENTS = frozenset(
    [
        "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr",
        "basefont", "bgsound", "command", "frame", "image", "isindex", "keygen", "menuitem", "nextid", "param",
        "spacer",
    ]
)

# Elements whose text is not page text.
NON_TEXT_ELEMENTS = frozenset(["script", "style"])


class Element:
    __slots__ = ("tag", "attrs", "children", "kids")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.kids: list[Element] = []

    @property
    def classes(self) -> list[str] | None:
        cls = self.attrs.get("class")
        return cls.split() if cls is not None else None

    def append(self, el: "Element") -> None:
        self.children.append(el)
        self.kids.append(el)

    def get(self, name: str) -> str | None:
        return self.attrs.get(name)

    def iter_descendants(self):
        """Descendant elements in document order (the element itself excluded)."""
        stack = self.kids[::-1]
        while stack:
            node = stack.pop()
            yield node
            if node.kids:
                stack.extend(node.kids[::-1])

    def text(self) -> str:
        """Text of all descendants joined with no separator, script and style left out."""
        out: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag not in NON_TEXT_ELEMENTS:
                stack.extend(reversed(node.children))
        return "".join(out)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {})
        self.stack = [self.root]
        self.open_counts: dict[str, int] = {}

    def _push(self, el: Element):
        self.stack[-1].append(el)
        self.stack.append(el)
        self.open_counts[el.tag] = self.open_counts.get(el.tag, 0) + 1

    def _pop_to(self, tag: str):
        if not self.open_counts.get(tag):
            return
        while len(self.stack) > 1:
            el = self.stack.pop()
            self.open_counts[el.tag] -= 1
            if el.tag == tag:
                return

    def handle_starttag(self, tag, attrs):
        d: dict[str, str] = {}
        for k, v in attrs:
            d[k] = "" if v is None else v
        el = Element(tag, d)
        if tag in VOID_ELEMENTS:
            self.stack[-1].append(el)
        else:
            self._push(el)

    def handle_startendtag(self, tag, attrs):
        d: dict[str, str] = {}
        for k, v in attrs:
            d[k] = "" if v is None else v
        self.stack[-1].append(Element(tag, d))

    def handle_endtag(self, tag):
        self._pop_to(tag)

    def handle_data(self, data):
        kids = self.stack[-1].children
        if kids and isinstance(kids[-1], str):
            kids[-1] = kids[-1] + data
        else:
            kids.append(data)

    def unknown_decl(self, data):
        # A CDATA section's content is text; other declarations are dropped.
        if data.upper().startswith("CDATA["):
            self.handle_data(data[6:])


class _Unusual(Exception):
    """Markup outside the fast tokenizer's grammar."""


_START_TAG = re.compile(
    r"""<([a-zA-Z][a-zA-Z0-9-]*)((?:\s+[a-zA-Z_:@][-a-zA-Z0-9_:.@]*"""
    r"""(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'=<>`]+))?)*)\s*(/?)>"""
)
_ATTR = re.compile(r"""\s+([a-zA-Z_:@][-a-zA-Z0-9_:.@]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'=<>`]+)))?""")
_END_TAG = re.compile(r"</\s*([a-zA-Z][-.a-zA-Z0-9:_]*)\s*>")
_COMMENT_CLOSE = re.compile(r"--\s*>")
_RAW_TEXT_END = {tag: re.compile(r"</\s*%s\s*>" % tag, re.I) for tag in ("script", "style")}


def _fast_parse(html: str) -> Element:
    """Tokenize the common subset of HTML with a few regular expressions.

    Produces the same tree as the standard library tokenizer does for that
    subset, and raises ``_Unusual`` on anything else.  Tree building is
    inlined here because this loop runs once per tag of every page.
    """
    root = Element("[document]", {})
    stack = [root]
    top = root
    find = html.find
    start_match = _START_TAG.match
    end_match = _END_TAG.match
    n = len(html)
    pos = 0

    def add_text(text):
        kids = top.children
        if kids and isinstance(kids[-1], str):
            kids[-1] = kids[-1] + text
        else:
            kids.append(text)

    while pos < n:
        lt = find("<", pos)
        if lt < 0:
            chunk = html[pos:]
            add_text(unescape(chunk) if "&" in chunk else chunk)
            break
        if lt > pos:
            chunk = html[pos:lt]
            add_text(unescape(chunk) if "&" in chunk else chunk)
        if lt + 1 >= n:
            raise _Unusual
        nxt = html[lt + 1]
        if nxt == "/":
            m = end_match(html, lt)
            if m is None:
                raise _Unusual
            tag = m.group(1).lower()
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    top = stack[-1]
                    break
            pos = m.end()
        elif nxt.isascii() and nxt.isalpha():
            m = start_match(html, lt)
            if m is None:
                raise _Unusual
            tag, raw_attrs, closed = m.groups()
            tag = tag.lower()
            attrs = {}
            if raw_attrs:
                for a in _ATTR.finditer(raw_attrs):
                    name, dq, sq, bare = a.groups()
                    value = dq if dq is not None else sq if sq is not None else bare if bare is not None else ""
                    attrs[name.lower()] = unescape(value) if "&" in value else value
            el = Element(tag, attrs)
            top.children.append(el)
            top.kids.append(el)
            pos = m.end()
            if not closed and tag not in VOID_ELEMENTS:
                if tag in _RAW_TEXT_END:
                    close = _RAW_TEXT_END[tag].search(html, pos)
                    if close is None or "<!--" in html[pos : close.start()]:
                        raise _Unusual
                    if close.start() > pos:
                        el.children.append(html[pos : close.start()])
                    pos = close.end()
                else:
                    stack.append(el)
                    top = el
        elif html.startswith("<!--", lt):
            body = lt + 4
            if html.startswith(">", body) or html.startswith("->", body):
                raise _Unusual
            close = _COMMENT_CLOSE.search(html, body)
            if close is None or "--!>" in html[body : close.end()]:
                raise _Unusual
            pos = close.end()
        elif html[lt : lt + 9].lower() == "<!doctype":
            gt = find(">", lt + 9)
            if gt < 0:
                raise _Unusual
            pos = gt + 1
        elif nxt in "!?":
            raise _Unusual
        else:
            add_text("<")
            pos = lt + 1
    return root


def parse(html: str | None) -> Element:
    """Parse a page into its document element.  A null page is an empty document.

    Most pages go through a fast tokenizer; a page with markup outside its
    grammar is parsed again by the standard library's tokenizer.
    """
    if not html:
        return Element("[document]", {})
    try:
        return _fast_parse(html)
    except _Unusual:
        return parse_with_stdlib(html)


def parse_with_stdlib(html: str) -> Element:
    """Parse with the standard library's tokenizer only."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


@dataclass(frozen=True)
class Match:
    """An element test: tag name and attribute values.

    A ``class`` value matches when it is one of the element's classes, or
    when it equals the element's whole class list joined by single spaces.
    Any other attribute must equal the value exactly.
    """

    tag: str
    attrs: tuple[tuple[str, str], ...] = field(default_factory=tuple)

    @staticmethod
    def of(tag: str, **attrs: str) -> "Match":
        return Match(tag.lower(), tuple((k.rstrip("_").replace("_", "-"), v) for k, v in attrs.items()))

    def __call__(self, el: Element) -> bool:
        if el.tag != self.tag:
            return False
        for name, want in self.attrs:
            if name == "class":
                classes = el.classes
                if classes is None or (want not in classes and " ".join(classes) != want):
                    return False
            elif el.attrs.get(name) != want:
                return False
        return True


def find(el: Element | None, match: Match) -> Element | None:
    """First descendant in document order that matches, or None."""
    if el is None:
        return None
    for node in el.iter_descendants():
        if match(node):
            return node
    return None


def find_all(el: Element | None, match: Match) -> list[Element]:
    """All matching descendants in document order."""
    if el is None:
        return []
    return [node for node in el.iter_descendants() if match(node)]


def find_path(el: Element | None, path: list[Match] | tuple[Match, ...]) -> Element | None:
    """Follow a chain of first matches, each searched inside the previous one."""
    for match in path:
        el = find(el, match)
        if el is None:
            return None
    return el


def scan(el: Element | None, firsts: tuple[Match, ...], alls: tuple[Match, ...] = ()):
    """One walk of ``el``'s descendants: the first match of each of ``firsts`` and all matches of each of ``alls``."""
    first: list[Element | None] = [None] * len(firsts)
    every: list[list[Element]] = [[] for _ in alls]
    if el is None:
        return first, every
    missing = len(firsts)
    for node in el.iter_descendants():
        tag = node.tag
        for i, m in enumerate(firsts):
            if first[i] is None and m.tag == tag and m(node):
                first[i] = node
                missing -= 1
        for i, m in enumerate(alls):
            if m.tag == tag and m(node):
                every[i].append(node)
        if not missing and not alls:
            break
    return first, every
