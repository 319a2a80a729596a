"""Link jobs against plain-Python versions over the sample pages, and link reports
against SQL over the extracted links."""

from __future__ import annotations

import os
import re
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
import pytest

from harvestry.operators import links
from harvestry.plans import feeds
from harvestry.sources.tables import SCHEMAS

INSTALLER = (".iso", ".zip", ".rar", ".exe")


class _Anchors(HTMLParser):
    """Start tags only: every complete <a href> and the first <base href>."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs, self.base = [], None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "a" and "href" in a:
            self.hrefs.append(a["href"] or "")
        if tag == "base" and "href" in a and self.base is None:
            self.base = a["href"] or ""


def expected_links(captures: pd.DataFrame) -> list[tuple]:
    out = []
    for r in captures.itertuples():
        if not (pd.isna(r.status) or r.status == 200):
            continue
        p = _Anchors()
        p.feed(r.html)
        p.close()
        base = urljoin(r.url, p.base.strip()) if p.base is not None else r.url
        pos = 0
        for h in p.hrefs:
            h = h.strip()
            if not h or "javascript" in h.lower():
                continue
            pos += 1
            out.append((r.page_id, pos, urljoin(base, h)))
    return sorted(out)


def load(sf_dir, name):
    return pd.read_parquet(os.path.join(sf_dir, f"{name}.parquet"))


def _host(u):
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^:/?#]*)", u or "")
    return m.group(1).lower() if m and m.group(1) else None


def _web(u):
    return bool(re.match(r"(?i)^https?:", u or ""))


def _site_hosts(sites):
    hosts = {}
    for r in sites.itertuples():
        for part in r.domain.split(","):
            part = part.strip()
            if part and _web(part) and _host(part):
                hosts.setdefault(r.normal_id, set()).add(_host(part))
    return hosts


def expected_scope(captures, sites):
    hosts = _site_hosts(sites)
    links = expected_links(captures)
    page_site = {}
    for r in captures.itertuples():
        for nid, hs in hosts.items():
            if _host(r.url) in hs:
                page_site.setdefault(r.page_id, []).append(nid)
    out = []
    for pid, pos, url in links:
        for nid in page_site.get(pid, []):
            h = _host(url)
            on = _web(url) and h is not None and any(h == a or h.endswith("." + a) for a in hosts[nid])
            if on or url.endswith(INSTALLER):
                out.append((nid, pid, pos, url))
    return sorted(out)


def test_ics_list_crawl_matches_plain_parser(spark, sf_dir):
    captures = load(sf_dir, "captures")
    want = set()
    for r in captures.itertuples():
        if not (pd.isna(r.status) or r.status == 200):
            continue
        if _host(r.url) != "cnvd.example.net" or not re.match(r"^https?://[^/]*/flaw/typeResult(\?|#|$)", r.url):
            continue
        p = _Anchors()
        p.feed(r.html)
        p.close()
        for h in p.hrefs:
            m = re.match(r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?/flaw/show/([^?#]*)", h)
            if m:
                cid = m.group(1).rsplit("/", 1)[-1].strip()
                if re.fullmatch(r"CNVD-[0-9]{4}-[0-9]+", cid):
                    want.add(cid)
    got = {r.cnvd for r in feeds.ics_list_crawl(spark, sf_dir).collect()}
    assert got == want


HOST = r"nullif(lower(regexp_extract({x}, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^:/?#]*)', 1)), '')"

LINK_DEGREES_SQL = f"""
SELECT l.page_id, count(*) AS links, count(DISTINCT l.url) AS targets,
       count(*) FILTER (WHERE coalesce({HOST.format(x='l.url')} <> {HOST.format(x='c.url')}, true)) AS offsite
FROM links l JOIN captures c USING (page_id) GROUP BY l.page_id
"""

BROKEN_LINKS_SQL = """
WITH l AS (SELECT page_id, pos, regexp_replace(url, '#.*$', '') AS url FROM links),
t AS (SELECT url, max(status) AS status FROM captures GROUP BY url
      HAVING bool_and(coalesce(status >= 400, false)))
SELECT l.page_id, l.pos, l.url, t.status FROM l JOIN t USING (url)
"""

DISCOVER_DOWNLOADS_SQL = """
SELECT page_id, pos, url, regexp_extract(url, '[^/]*$') AS name FROM links
WHERE suffix(url, '.iso') OR suffix(url, '.zip') OR suffix(url, '.rar') OR suffix(url, '.exe')
"""

INSTALLER_EXTENSION_MIX_SQL = f"""
SELECT {HOST.format(x='url')} AS host, right(url, 4) AS extension, count(*) AS links,
       count(DISTINCT page_id) AS pages
FROM ({DISCOVER_DOWNLOADS_SQL}) GROUP BY ALL
"""


def test_frontier_counts_pages_once_and_keeps_seeds(spark):
    page = "<a href='/new#top'>n</a><a href='/new'>n</a><a href='/asked'>a</a><a href='/x.zip'>z</a><a href='http://far.example/'>f</a>"
    pages = [(1, "http://v.example/a", None, page), (2, "http://v.example/a", "http://v.example/asked", page), (3, "http://v.example/b", None, page)]
    captures = spark.createDataFrame([(i, url, asked, None, None, html) for i, url, asked, html in pages], SCHEMAS["captures"])
    sites = spark.createDataFrame([("n1", "http://v.example/a, http://v.example/start", None, None, None), ("n2", "http://V.example/b,ftp://v.example/", None, None, None)],
                                  SCHEMAS["generic_sites"])
    found = {tuple(r) for r in links.crawl_frontier(captures, sites).collect()}
    assert found == {("n1", "http://v.example/new", 2, False), ("n2", "http://v.example/new", 2, False),
                     ("n1", "http://v.example/start", 0, True), ("n2", "http://V.example/b", 0, True)}
