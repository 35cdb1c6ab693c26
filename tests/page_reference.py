"""A stdlib HTML parser reading the same parts of a well page, for tests."""

from __future__ import annotations

import re
from html.parser import HTMLParser

_WS = re.compile(r"^\s+|\s+$")


def strip(s):
    return _WS.sub("", s)


class _Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent = tag, dict(attrs), parent
        self.children = []   # _Node or str
        if parent is not None:
            parent.children.append(self)

    def text(self):
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)

    def elements(self):
        return [c for c in self.children if isinstance(c, _Node)]

    def walk(self):
        yield self
        for c in self.elements():
            yield from c.walk()


_VOID = {"meta", "br", "img", "input", "link", "hr", "area", "base", "col", "embed", "source", "wbr"}
_SKIP = {"script", "style"}


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", [], None)
        self.cur = self.root
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        if tag in _SKIP:
            self.skip += 1
            return
        if self.skip:
            return
        # An open <dd>/<dt>/<li> closes when a sibling of its kind starts.
        if tag in ("dt", "dd") and self.cur.tag in ("dt", "dd"):
            self.cur = self.cur.parent
        if tag == "li" and self.cur.tag == "li":
            self.cur = self.cur.parent
        node = _Node(tag, attrs, self.cur)
        if tag not in _VOID:
            self.cur = node

    def handle_endtag(self, tag):
        if tag in _SKIP:
            self.skip = max(0, self.skip - 1)
            return
        if self.skip:
            return
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        if not self.skip:
            self.cur.children.append(data)


def parse(html):
    b = _Builder()
    b.feed(html)
    b.close()
    return b.root


def fields(root):
    out, seen = [], set()
    for n in root.walk():
        if n.tag != "dt":
            continue
        label = strip(n.text())
        if label in seen:
            continue
        seen.add(label)
        sibs = n.parent.elements()
        i = sibs.index(n)
        nxt = sibs[i + 1] if i + 1 < len(sibs) else None
        out.append((label, strip(nxt.text()) if nxt is not None and nxt.tag == "dd" else None))
    return out


def options(root):
    for n in root.walk():
        if n.tag == "ul" and "versionList" in n.attrs.get("class", ""):
            items = []
            for li in (c for c in n.elements() if c.tag == "li"):
                items.extend(strip(s.text()) for s in li.walk() if s.tag == "span")
            return items
    return None


def selected(root):
    for n in root.walk():
        if n.tag == "span" and "selectedVersion" in n.attrs.get("class", ""):
            return strip(n.text())
    return None


def links(root):
    return [n.attrs.get("href") for n in root.walk() if n.tag == "a" and n.attrs.get("href") is not None]
