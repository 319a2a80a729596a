"""Turn captured HTML into well-formed XML pieces that Spark's ``xpath`` functions read.

Captured pages are tag soup: unclosed ``li``/``td``/``a``, truncated bodies,
control characters XML forbids. Spark's built-in ``xpath`` needs well-formed
XML, so this module does the one thing Spark cannot: it feeds the standard
library's ``html.parser`` into an ``ElementTree`` (closing implied tags the
way browsers do, never inserting ``tbody``) and serialises the parts a job
needs. Everything else - which fields, which rows, how they are cleaned - is
read from those pieces with Spark expressions.

The functions here are plain Python over one page; :mod:`harvestry.sources.pages`
runs them inside ``mapInArrow`` so the pages stay distributed.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from html.parser import HTMLParser
from urllib.parse import urljoin

# Elements that never have content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Opening the key closes an open element of these names, searching up to the first
# element named in the scope set.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "table"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "p": ({"p"}, {"div", "td", "th", "li", "table", "body"}),
    "a": ({"a"}, {"div", "td", "th", "li", "table", "body"}),
    "option": ({"option"}, {"select"}),
}
# Block elements that also close an open paragraph.
CLOSES_P = frozenset("div table ul ol h1 h2 h3 h4 h5 h6 pre form blockquote".split())

_BAD_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ud800-\udfff\ufffe\uffff]")
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_.\-]*$")


def xml_text(s: str | None) -> str:
    """``s`` without characters that XML 1.0 forbids."""
    return _BAD_XML.sub("", s) if s else (s or "")


def _first_attr(attrs, name: str) -> str | None:
    """Value of the first attribute called ``name`` (duplicates after it are ignored)."""
    for k, v in attrs:
        if k == name:
            return v or ""
    return None


def _name(n: str) -> str | None:
    n = n.replace(":", "_")
    return n if _NAME.match(n) else None


#: Elements open at once; deeper ones become siblings, so that their text stays.
MAX_DEPTH = 200


def resolve(base: str, href: str) -> str:
    """``href`` against ``base`` by the standard rules; one that can't be read as an address stays as it is."""
    try:
        return urljoin(base, href)
    except ValueError:
        return href


def base_address(url: str, base: str | None) -> str:
    """What a page's links are relative to: its ``base``, unless that can't be read as an address."""
    try:
        return url if base is None else urljoin(url, base.strip())
    except ValueError:
        return url


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = ET.Element("document")
        self.stack: list[ET.Element] = [self.root]
        self.anchors: list[ET.Element] = []
        self.raw_hrefs: list[str] = []
        self.base: str | None = None
        self.base_url: str | None = None

    def _close_implied(self, tag: str) -> None:
        names, scope = IMPLIED.get(tag, (set(), set()))
        if tag in CLOSES_P:
            names, scope = names | {"p"}, scope | {"div", "td", "th", "li", "body"}
        if not names:
            return
        # Close the outermost matching element below the nearest scope
        # boundary, with everything opened inside it (a new row closes the
        # open row and its open cell).
        cut = None
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in scope:
                break
            if t in names:
                cut = i
        if cut is not None:
            del self.stack[cut:]

    def _open(self, tag: str, attrs, void: bool) -> None:
        self._close_implied(tag)
        name = _name(tag)
        if name is None:
            return
        clean = {}
        for k, v in attrs:
            k2 = _name(k)
            if k2 and k2 not in clean:
                clean[k2] = xml_text(v or "")
        el = ET.SubElement(self.stack[-1], name, clean)
        if tag == "a" and "href" in clean:
            self.anchors.append(el)
            self.raw_hrefs.append(_first_attr(attrs, "href"))
        if tag == "base" and self.base is None and "href" in clean:
            self.base = _first_attr(attrs, "href")
        if not void and tag not in VOID and len(self.stack) < MAX_DEPTH:
            self.stack.append(el)

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, False)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, True)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        data = xml_text(data)
        parent = self.stack[-1]
        if len(parent):
            last = parent[-1]
            last.tail = (last.tail or "") + data
        else:
            parent.text = (parent.text or "") + data


def parse(html: str | None, url: str | None = None) -> _TreeBuilder:
    """Parse one page.

    The tree is ``.root`` and the anchors with an href, in document order,
    ``.anchors``. With ``url``, every such anchor also gets an ``href_abs``
    attribute: its href stripped and resolved against the page's base (the
    first ``base`` href, itself resolved against ``url``), so Spark can read
    absolute addresses straight from a fragment.
    """
    b = _TreeBuilder()
    if html:
        b.feed(html)
        b.close()
    if url is not None:
        base = base_address(url, b.base)
        b.base_url = base
        for el, raw in zip(b.anchors, b.raw_hrefs):
            el.set("href_abs", xml_text(resolve(base, raw.strip())))
    return b


def to_xml(el: ET.Element) -> str:
    """The element as a well-formed XML document (without the text that follows it)."""
    tail, el.tail = el.tail, None
    try:
        return ET.tostring(el, encoding="unicode")
    finally:
        el.tail = tail


def page_xml(html: str | None) -> str:
    """The whole page as one well-formed XML document rooted at ``<document>``."""
    return to_xml(parse(html).root)


def text_of(el: ET.Element | None) -> str | None:
    return None if el is None else "".join(el.itertext())


def anchors(html: str | None, url: str) -> list[tuple[int, int | None, str, str | None, str]]:
    """Every anchor with an href, in document order.

    Returns (n from 1, pos among usable links or None, raw href, absolute
    address, text). A link is usable unless its stripped href is empty or
    contains "javascript" in any case.
    """
    b = parse(html, url)
    out = []
    kept = 0
    for n, (el, raw) in enumerate(zip(b.anchors, b.raw_hrefs), start=1):
        h = raw.strip()
        usable = bool(h) and "javascript" not in h.lower()
        if usable:
            kept += 1
        out.append((n, kept if usable else None, raw, resolve(b.base_url, h),
                    "".join(el.itertext())))
    return out


class _HrefScanner(HTMLParser):
    """Start tags only: the hrefs of anchors and the first base, without building a tree."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=False)
        self.hrefs: list[str] = []
        self.base: str | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            h = _first_attr(attrs, "href")
            if h is not None:
                self.hrefs.append(h)
        elif tag == "base" and self.base is None:
            self.base = _first_attr(attrs, "href")

    handle_startendtag = handle_starttag


def links(html: str | None, url: str) -> list[tuple[int, str]]:
    """Usable links of a page in document order: (pos from 1, absolute address).

    Same rules as :func:`anchors`, read from start tags alone, which is
    about twice as fast as building the tree.
    """
    scan = _HrefScanner()
    if html:
        scan.feed(html)
        scan.close()
    base = base_address(url, scan.base)
    out = []
    for raw in scan.hrefs:
        h = raw.strip()
        if h and "javascript" not in h.lower():
            out.append((len(out) + 1, resolve(base, h)))
    return out


_POSITION_GT = re.compile(r"\[position\(\)\s*>\s*(\d+)\]$")


def select(root: ET.Element, path: str) -> list[ET.Element]:
    """Elements matched by a row path: an ElementTree path, optionally ending in
    ``[position()>n]`` (skip the first n siblings matched by the last step)."""
    skip = 0
    m = _POSITION_GT.search(path)
    if m:
        skip, path = int(m.group(1)), path[:m.start()]
    if path.startswith("/"):
        path = "." + path
    matched = list(root.iterfind(path))
    if not skip:
        return matched
    parent = {id(c): id(p) for p in root.iter() for c in p}
    seen: dict[int, int] = {}
    out = []
    for el in matched:
        key = parent.get(id(el), 0)
        seen[key] = seen.get(key, 0) + 1
        if seen[key] > skip:
            out.append(el)
    return out


#: What is trimmed from field texts: every Unicode white-space character.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() or c in "\x0b\x85")


def texts(el: ET.Element, path: str | None) -> list[str]:
    """Texts or attributes at a field path relative to ``el``, such as ``td[1]/a/text()``,
    ``b//text()`` (texts at any depth) or ``a/@href`` (a link's absolute address)."""
    if not path:
        return []
    steps, _, last = path.rpartition("/")
    deep = steps.endswith("/")
    found = el.iterfind(steps.rstrip("/")) if steps else [el]
    if last.startswith("@"):
        name = "href_abs" if last == "@href" else last[1:]
        return [x.get(name) for x in found if x.get(name) is not None]
    if deep:
        return [t for x in found for t in x.itertext()]
    return [t for x in found for t in (x.text, *(child.tail for child in x)) if t]


def first_text(el: ET.Element, path: str | None) -> str | None:
    """The first of :func:`texts`, trimmed; None if there is none or it is blank."""
    return next((t.strip(WHITE_SPACE) for t in texts(el, path)), None) or None


def last_cell(row: ET.Element) -> str:
    """Trimmed text of a table row's last cell."""
    cells = [cell for cell in row if cell.tag in ("td", "th")]
    return (text_of(cells[-1]) if cells else "").strip(WHITE_SPACE)


def table_rows(table: ET.Element) -> list[ET.Element]:
    """Rows of a table in document order: direct ``tr`` children, or inside thead/tbody/tfoot."""
    rows = []
    for c in table:
        if c.tag == "tr":
            rows.append(c)
        elif c.tag in ("thead", "tbody", "tfoot"):
            rows.extend(r for r in c if r.tag == "tr")
    return rows
