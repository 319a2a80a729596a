"""Distributed page parsing: ``mapInArrow`` passes that turn captured HTML into rows.

Each pass reads only the columns it needs (``page_id``, ``url``, ``html``), so
the Parquet scan prunes everything else, and callers filter pages by address
*before* the pass, where Catalyst can still push the predicate down. Inside a
task, pages are parsed one at a time with :mod:`harvestry.functions.html`;
nothing is collected to the driver.

Outputs:

* :func:`anchor_rows` - every anchor with an href (raw, resolved, text);
* :func:`link_rows`   - the usable links, ``pos`` ranked per page;
* :func:`region_links` - the links inside named parts of each page;
* :func:`fragment_arrays` / :func:`fragment_rows` - well-formed XML
  fragments selected by named row paths, for Spark's ``xpath`` functions to
  read fields from;
* :func:`document_rows` - whole pages as well-formed XML.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.functions import html as H

ANCHOR_SCHEMA = ("page_id bigint, n int, pos int, href string, url string, text string")
DOCUMENT_SCHEMA = "page_id bigint, xml string"


def _pages(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        d = batch.to_pydict()
        yield d["page_id"], d["url"], d["html"]


_ANCHOR_FIELDS = [("page_id", pa.int64()), ("n", pa.int32()), ("pos", pa.int32()),
                  ("href", pa.string()), ("url", pa.string()), ("text", pa.string())]


def _anchor_pass(batches):
    schema = pa.schema(_ANCHOR_FIELDS)
    for ids, urls, htmls in _pages(batches):
        out = {name: [] for name, _ in _ANCHOR_FIELDS}
        for pid, url, html in zip(ids, urls, htmls):
            for n, pos, raw, absolute, text in H.anchors(html, url or ""):
                out["page_id"].append(pid)
                out["n"].append(n)
                out["pos"].append(pos)
                out["href"].append(raw)
                out["url"].append(absolute)
                out["text"].append(text)
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def anchor_rows(pages: DataFrame) -> DataFrame:
    """(page_id, n, pos, href, url, text) for every anchor with an href, in document order.

    ``pos`` ranks the usable links (null for empty and javascript hrefs);
    ``url`` is the stripped href resolved against the page's base.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_anchor_pass, ANCHOR_SCHEMA)


def _link_pass(carry: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, positions, urls = [], [], []
            for i, (url, html) in enumerate(zip(batch["url"].to_pylist(), batch["html"].to_pylist())):
                for pos, absolute in H.links(html, url or ""):
                    rows.append(i)
                    positions.append(pos)
                    urls.append(absolute)
            own = batch.select(["page_id", *carry]).take(pa.array(rows, pa.int32()))
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(positions, pa.int32()), pa.array(urls, pa.string())],
                                             names=["page_id", *carry, "pos", "url"])
    return run


def link_rows(pages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """(page_id, *carry, pos, url): the usable links of each page, resolved.

    ``carry`` names columns of the page that its links keep, such as its site, so that
    links need no join back to their pages.
    """
    types = {f.name: f.dataType.simpleString() for f in pages.schema.fields}
    kept = "".join(f"`{c}` {types[c]}, " for c in carry)
    return pages.select("page_id", "url", "html", *carry).mapInArrow(_link_pass(tuple(carry)), f"page_id bigint, {kept}pos int, url string")


def link_rows_with_page(pages: DataFrame) -> DataFrame:
    """(page_id, page_url, pos, url): usable links carrying the linking page's address."""
    return link_rows(pages.withColumn("page_url", F.col("url")), ("page_url",))


REGION_SCHEMA = "page_id bigint, label string, region string, pos int, href string, url string"


def region_links(pages: DataFrame, regions: dict[str, str], label_class: str | None = None) -> DataFrame:
    """Anchors inside named parts of each page: (page_id, label, region, pos, href, url).

    ``regions`` maps a name to the row path of the elements an anchor must lie in. Anchors with an
    empty href don't count; ``pos`` ranks the others per page and region in document order. An
    element that a cut-off page leaves open holds all that follows. With ``label_class``,
    ``label`` is the text of the first element of that class, and pages without one give no row.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("label", pa.string()), ("region", pa.string()), ("pos", pa.int32()),
                            ("href", pa.string()), ("url", pa.string())])
        for ids, urls, htmls in _pages(batches):
            rows = []
            for page_id, url, html in zip(ids, urls, htmls):
                page = H.parse(html, url or "")
                label = None
                if label_class is not None:
                    labelled = (el for el in page.root.iter() if label_class in (el.get("class") or "").split())
                    label = H.text_of(next(labelled, None))
                    if label is None:
                        continue
                anchors = [(el, raw.strip()) for el, raw in zip(page.anchors, page.raw_hrefs) if raw.strip()]
                for region, path in regions.items():
                    inside = {id(a) for el in H.select(page.root, path) for a in el.iter("a")}
                    found = [(el.get("href_abs"), href) for el, href in anchors if id(el) in inside]
                    rows += [(page_id, label, region, pos, href, absolute) for pos, (absolute, href) in enumerate(found, 1)]
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return pages.select("page_id", "url", "html").mapInArrow(scan, REGION_SCHEMA)


def _matches(tree, spec):
    path, must = (spec, None) if isinstance(spec, str) else spec
    for el in H.select(tree, path):
        if must is None or el.find(must) is not None:
            yield el


def _fragment_pass(parts: dict, keyed: bool, carry: tuple[str, ...]):
    def run(batches):
        schema = None
        for batch in batches:
            if schema is None:
                schema = pa.schema([("page_id", pa.int64())]
                                   + [(c, batch.schema.field(c).type) for c in carry]
                                   + [("part", pa.string()), ("xmls", pa.list_(pa.string()))])
            d = batch.to_pydict()
            n = len(d["page_id"])
            keys = d["key"] if keyed else [None] * n
            out = {name: [] for name in schema.names}
            for i in range(n):
                specs = parts.get(keys[i]) if keyed else parts
                if not specs:
                    continue
                tree = H.parse(d["html"][i], d["url"][i] or "").root
                for name, spec in specs.items():
                    out["page_id"].append(d["page_id"][i])
                    for c in carry:
                        out[c].append(d[c][i])
                    out["part"].append(name)
                    out["xmls"].append([H.to_xml(el) for el in _matches(tree, spec)])
            yield pa.RecordBatch.from_pydict(out, schema=schema)
    return run


def fragment_arrays(pages: DataFrame, parts: dict, key: str | None = None,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """(page_id, *carry, part, xmls): per page and named row path, its matches in document order.

    ``parts`` maps a part name to a row path, or to (row path, required
    descendant path): rows without the descendant are left out. Paths are
    ElementTree paths (``.//table[@id='x']/tr``), optionally ending in
    ``[position()>n]``. With ``key``, ``parts`` maps each value of that page
    column to its own part dictionary, so each page is cut only by the paths
    of its own site. ``carry`` names columns of the page copied to every
    output row, which saves joining them back. Anchors in fragments
    carry ``href_abs``, their absolute address.

    A page's rows stay together in one array, so filtering and ranking them
    (``filter`` then ``posexplode``) needs no shuffle.
    """
    carry = tuple(carry)
    base = ["page_id", "url", "html"]
    cols = base + [c for c in carry if c not in base] + ([F.col(key).alias("key")] if key else [])
    types = {f.name: f.dataType.simpleString() for f in pages.schema.fields}
    schema = ", ".join(["page_id bigint", *[f"`{c}` {types[c]}" for c in carry],
                        "part string", "xmls array<string>"])
    return pages.select(*cols).mapInArrow(_fragment_pass(dict(parts), key is not None, carry),
                                          schema)


def fragment_rows(pages: DataFrame, parts: dict, key: str | None = None) -> DataFrame:
    """(page_id, part, pos, xml): :func:`fragment_arrays` with one row per fragment, pos from 1."""
    return (fragment_arrays(pages, parts, key)
            .select("page_id", "part", F.posexplode("xmls").alias("pos0", "xml"))
            .select("page_id", "part", (F.col("pos0") + 1).alias("pos"), "xml"))


def _document_pass(batches):
    schema = pa.schema([("page_id", pa.int64()), ("xml", pa.string())])
    for ids, urls, htmls in _pages(batches):
        xml = [H.to_xml(H.parse(h, u or "").root) for u, h in zip(urls, htmls)]
        yield pa.RecordBatch.from_pydict({"page_id": ids, "xml": xml}, schema=schema)


def document_rows(pages: DataFrame) -> DataFrame:
    """(page_id, xml): each page as one well-formed document rooted at ``<document>``."""
    return pages.select("page_id", "url", "html").mapInArrow(_document_pass, DOCUMENT_SCHEMA)
