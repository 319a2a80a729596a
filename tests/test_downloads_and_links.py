"""Landing pages, directory files and links inside parts of pages, against plain readings of the same pages."""

from __future__ import annotations

import datetime as dt
import html as htmllib
import operator
import os
import re
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import functions as F

from harvestry.operators import links
from harvestry.sources.tables import SCHEMAS


def captures_by_url(sf_dir):
    """Landing captures of each address in order, as (page_id, status, target)."""
    pages = pd.read_parquet(os.path.join(sf_dir, "landing_captures.parquet"))
    found = {}
    for r in pages.itertuples():
        m = re.search(r"""window\.location\.href\s*=\s*(['"])(.*?)\1""", r.html)
        status = None if pd.isna(r.status) else int(r.status)
        target = urljoin(r.url, m.group(2)) if m and m.group(2) and (status or 0) < 400 else None
        place = (not pd.isna(r.fetched_at), r.fetched_at if not pd.isna(r.fetched_at) else 0, r.page_id)
        found.setdefault(r.url, []).append((place, r.page_id, status, target))
    return {url: [c[1:] for c in sorted(pages)] for url, pages in found.items()}


def software(sf_dir):
    return pd.read_parquet(os.path.join(sf_dir, "software_found.parquet"))


DIRECTORY = """<html><table id="DirectoryListing"><tr><th>Name</th><th>Size</th></tr>
<tr><td><a href="a%20b.zip"> a b.zip </a></td><td>12 KB</td></tr><tr><td><a href="old/">old</a></td><td>-</td></tr>
<tr><td><a href="void.zip">void.zip</a></td><td>0 KB</td></tr></table></html>"""


def test_links_of_a_region_on_cut_off_pages(spark):
    body = '<i class="big cve_id"> CVE-1 </i><a href="/out">o</a><div id="reference"><p><a href=" /a?x=1&amp;y=2 ">a</a><a href="">e</a><ul><li><a href="b">b'
    pages = spark.createDataFrame([(1, "https://v.example/d/", None, None, None, body), (2, "https://v.example/", None, 200, None, body + '<a href="/cut'),
                                   (3, "https://v.example/", None, 404, None, body), (4, "https://v.example/", None, 200, None, "")], SCHEMAS["captures"])
    rows = links.cve_reference_links(pages).orderBy("page_id", "pos").collect()
    assert [tuple(r) for r in rows] == [(p, "reference", i, "CVE-1", u) for p in (1, 2) for i, u in ((1, "/a?x=1&y=2"), (2, "b"))]
    found = links.extract_links(pages, region=".//ul").filter(F.col("page_id") == 1).collect()
    assert [tuple(r) for r in found] == [(1, 1, "https://v.example/d/b")]
