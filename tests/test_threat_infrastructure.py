"""Clusters, passive DNS and networks of intel pages, and profiles streamed page by page."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from collections import defaultdict

import pandas as pd
import pytest

from harvestry.operators import intel as I
from harvestry.operators.profiles import assemble_profiles
from harvestry.session import new_table_path
from harvestry.sources.tables import CAPTURES
from harvestry.streaming import jobs as J
from harvestry.streaming.epochs import EpochTable
from tests.conftest import rows_of_spark
from tests.test_intel_jobs import _rows, _table, _text

PAGE = re.compile(r"^https://intel\.example\.io/(ip|domain)/([^/?#]+)(?:/[^/?#]+)?$")


def seen_together(sf_dir):
    """(kind, indicator, other or None, day or None) by a plain regex reading of the pages."""
    pages = pd.read_parquet(os.path.join(sf_dir, "intel_captures.parquet"))
    for r in pages[pages.status.isna() | (pages.status == 200)].itertuples():
        kind, indicator = PAGE.match(r.url).groups()
        yield kind, indicator.lower(), None, None
        captured = None if pd.isna(r.fetched_at) else r.fetched_at.date().isoformat()
        for day, name in [x[:2] for x in _rows(_table(r.html, 'id="his_domain_table"') or "") if len(x) > 1]:
            yield kind, indicator.lower(), name.lower(), day
        for row in re.findall(r"<td>(.*?)</td>", _table(r.html, 'id="his_table"') or "", re.S):
            texts = [_text(t) for t in row.split("<br>")]
            yield kind, indicator.lower(), texts[1], texts[0]
        for name in re.findall(r"<a [^>]*>(.*?)</a>", _table(r.html, 'id="share_domain_table"') or "", re.S):
            yield kind, indicator.lower(), _text(name).lower(), captured
        for row in _rows(_table(r.html, 'id="ip_address_table"') or ""):
            yield kind, indicator.lower(), row[0].lower(), captured


def clusters_of(links):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b or a)
        near[b or a].add(a)
    found = {}
    for start in sorted(near):
        if start not in found:
            members, todo = {start}, [start]
            while todo:
                todo += (new := near[todo.pop()] - members)
                members |= new
            found |= {m: (start, len(members)) for m in members}
    return sorted((k, *v) for k, v in found.items())


def test_long_chains_and_hubs(spark):
    chain = [(f"d{i:04d}", f"d{i + 1:04d}") for i in range(700)]
    random.Random(1).shuffle(chain)
    links = chain + [("hub", f"h{i}") for i in range(900)] + [("alone", None), ("self", "self"), ("hub", "h3")]
    found = I.infrastructure_clusters(spark.createDataFrame(links, "a string, b string"))
    assert sorted(map(tuple, found.collect())) == clusters_of(links)


def page(key, section="", body=""):
    return f"https://intel.example.io/{key}{section}", f"<html><body>{body}</body></html>"


def brief(asn, hits=0):
    rows = "<tr><td>feed</td><td>2018-01-01</td><td>bot</td></tr>" * hits
    return (f'<table class="res_brief"><tr><td>x</td><td>place</td><td>{asn}</td><td><span>tag</span></td></tr></table>'
            f'<table id="intelli_table">{rows}</table>')


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up intel pages: a domain moves from one IP to another, and each page comes once."""
    address = '<table id="ip_address_table"><tr><td>{}</td><td>place</td></tr></table>{}'
    history = '<table id="his_domain_table"><tr><td>2018-02-0{}</td><td>{}</td></tr></table>'
    made = [page("domain/a.example", "", '<table class="res_brief"><tr><td>p</td><td>ns</td><td>7</td><td></td></tr></table>'),
            page("domain/a.example", "/address", address.format("10.0.0.1", "")),
            page("ip/10.0.0.1", "", brief("AS7 <span>First Net</span>", 2)),
            page("ip/10.0.0.1", "/history", history.format(1, "b.example")),
            page("domain/a.example", "/address", address.format("10.0.0.2", "AS9<span>Own Net</span>")),
            page("ip/10.0.0.2", "/history", history.format(2, "c.example")),
            page("https", "", "not an intel page")]
    return [(i, url, None, 200, dt.datetime(2018, 1, 1 + i), html) for i, (url, html) in enumerate(made)]


def comparable(profiles):
    return rows_of_spark(profiles.select("kind", "indicator", "token", "base", "threat", "dns", "subdomains", "whois"))


@pytest.mark.parametrize("order", [[3, 2, 1, 0, 6], [5, 4, 0, 1, 3, 2]])
def test_profiles_do_not_depend_on_the_order_of_pages(spark, pages, order):
    folder = new_table_path(spark, "arriving")
    for n, i in enumerate(order):
        spark.createDataFrame([pages[i]], CAPTURES).coalesce(1).write.parquet(f"{folder}/part={n}")
    fragments, hosts = (EpochTable(spark, new_table_path(spark, "t"), schema) for schema in (J.FRAGMENTS, J.HOSTS))
    stream = spark.readStream.schema(CAPTURES).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")
    profiles = new_table_path(spark, "profiles")
    J.profile_stream(stream, fragments, hosts, profiles, new_table_path(spark, "ck")).awaitTermination()
    batch = assemble_profiles(spark.createDataFrame([pages[i] for i in order], CAPTURES))
    assert comparable(J.current_profiles(spark, profiles)) == comparable(batch)
    domain = batch.filter("indicator = 'a.example'").first()
    assert domain.base.asn == ("AS9 Own Net" if 4 in order else "AS7 First Net")
    assert [r.domain if hasattr(r, "domain") else r for r in domain.dns.cohosted] == ["c.example" if 4 in order else "b.example"]
