"""Per-page HTML helpers for work that needs element structure.

Spark has no HTML parser, so link cards, headings and controls are read with
the standard library's ``html.parser`` inside Arrow-batched tasks.  Everything that can be done on plain text stays in native expressions;
these helpers only build a light element tree of one page at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
        "param", "source", "track", "wbr"}
# Opening one of these closes an open <p>, as browsers do.
CLOSES_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer",
            "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav",
            "ol", "p", "pre", "section", "table", "ul"}
HIDDEN = {"head", "script", "style", "template", "noscript", "title"}

PROGRESS_RE = re.compile(r"Menampilkan\s+\d+\s+dari\s+\d+\s+lowongan", re.IGNORECASE)


def normalize(text):
    """Collapse whitespace runs (str.isspace) to one space and trim; '' -> None."""
    if text is None:
        return None
    out = " ".join(text.split())
    return out or None


class Node:
    __slots__ = ("tag", "attrs", "parent", "children", "start")

    def __init__(self, tag, attrs, parent, start):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.children = []
        self.start = start

    def get(self, name):
        return self.attrs.get(name)

    def has_ancestor(self, tag):
        p = self.parent
        while p is not None:
            if p.tag == tag:
                return True
            p = p.parent
        return False

    def text(self):
        """Element text: content with each tag replaced by one space, normalised."""
        parts = []
        stack = [self]
        first = True
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                parts.append(item)
                continue
            if not first:
                parts.append(" ")
            first = False
            stack.append(" ")
            stack.extend(reversed(item.children))
        return normalize("".join(parts))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None, 0)
        self.cur = self.root
        self.elements = []
        self.stream = []      # document text with tags as spaces
        self.stream_len = 0

    def _emit(self, s):
        self.stream.append(s)
        self.stream_len += len(s)

    def _close(self, tag, stop=()):
        n = self.cur
        while n is not None and n.tag != "#document":
            if n.tag == tag:
                self.cur = n.parent
                return True
            if n.tag in stop:
                return False
            n = n.parent
        return False

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self._close("p", stop=("button", "article", "li", "div", "section", "main", "td"))
        if tag == "li":
            self._close("li", stop=("ul", "ol"))
        amap = {}
        for k, v in attrs:
            if k not in amap:
                amap[k] = "" if v is None else v
        self._emit(" ")
        node = Node(tag, amap, self.cur, self.stream_len)
        self.cur.children.append(node)
        self.elements.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.cur.tag == tag:
            self.cur = self.cur.parent

    def handle_endtag(self, tag):
        self._emit(" ")
        if tag in VOID:
            return
        self._close(tag)

    def handle_data(self, data):
        self.cur.children.append(data)
        self._emit(data)


@contextmanager
def parsed(html: str) -> Iterator[_TreeBuilder]:
    """The element tree of one page.  Elements forget their parents at the end, so
    the tree is freed at once and does not wait for the cycle collector."""
    b = _TreeBuilder()
    try:
        b.feed(html)
        b.close()
        yield b
    finally:
        for node in b.elements:
            node.parent = None


class _TextOnly(HTMLParser):
    """Body text: head, script and style dropped, comments dropped, tags as spaces."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts = []
        self.hidden = []

    def handle_starttag(self, tag, attrs):
        if tag == "body" and "head" in self.hidden:
            self.hidden = [t for t in self.hidden if t != "head"]
        if tag in ("head", "script", "style"):
            self.hidden.append(tag)
        if tag not in ("script", "style"):  # removed as if they had never been there
            self.parts.append(" ")

    def handle_startendtag(self, tag, attrs):
        self.parts.append(" ")

    def handle_endtag(self, tag):
        if tag in self.hidden:
            while self.hidden:
                if self.hidden.pop() == tag:
                    break
        if tag not in ("script", "style"):
            self.parts.append(" ")

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)


def html_text(html):
    """Normalised body text of a page, or None."""
    if html is None:
        return None
    p = _TextOnly()
    p.feed(html)
    p.close()
    return normalize("".join(p.parts))


def detail_links(html, marker="/magang-nasional/lowongan/"):
    """(pos, href, card_text) for every anchor linking to a listing, in document order."""
    if html is None:
        return []
    out = []
    with parsed(html) as doc:
        for node in doc.elements:
            if node.tag != "a":
                continue
            href = node.attrs.get("href")
            if href is None or marker not in href:
                continue
            out.append((len(out), href, card_text(node)))
    return out


def card_text(anchor: Node):
    own = anchor.text()
    if own is not None and len(own) > 10:
        return own
    candidates = []
    for want in ("article", "li", "card"):
        p = anchor.parent
        while p is not None and p.tag != "#document":
            if want == "card":
                if p.tag == "div" and "card" in p.attrs.get("class", ""):
                    break
            elif p.tag == want:
                break
            p = p.parent
        candidates.append(p if p is not None and p.tag != "#document" else None)
    parent = anchor.parent if anchor.parent is not None and anchor.parent.tag != "#document" else None
    candidates.append(parent)
    for c in candidates:
        if c is None:
            continue
        t = c.text()
        if t:
            return t
    return None


def heading(html, generic=("lowongan magang", "maganghub")):
    """Listing title from the page headings: main h1, main h2, h1, h2."""
    if html is None:
        return None
    selectors = [("h1", True), ("h2", True), ("h1", False), ("h2", False)]
    with parsed(html) as doc:
        for tag, in_main in selectors:
            matches = [n for n in doc.elements if n.tag == tag and (not in_main or n.has_ancestor("main"))]
            for n in matches[:5]:
                t = n.text()
                if t:
                    return None if t.lower() in generic else t
    return None


CONTROL_ATTRS = [("aria_label", "aria-label"), ("title", "title"), ("href", "href"),
                 ("role", "role"), ("type", "type"), ("aria_disabled", "aria-disabled"),
                 ("test_id", "data-testid"), ("class_name", "class"), ("elem_id", "id")]


def controls(html):
    """Every link and button of a page with its properties, in document order."""
    if html is None:
        return []
    out = []
    with parsed(html) as doc:
        stream = "".join(doc.stream)
        m = PROGRESS_RE.search(stream)
        progress_end = m.end() if m else None
        for node in doc.elements:
            if not (node.tag in ("a", "button") or node.attrs.get("role") == "button"):
                continue
            row = {"pos": len(out), "tag": node.tag, "text": node.text()}
            for name, attr in CONTROL_ATTRS:
                row[name] = node.attrs.get(attr)
            row["disabled"] = "disabled" in node.attrs
            row["after_progress"] = progress_end is not None and node.start >= progress_end
            cls = (row["class_name"] or "").lower().split()
            row["usable"] = (not row["disabled"]) and row["aria_disabled"] != "true" and "disabled" not in cls
            out.append(row)
    return out
