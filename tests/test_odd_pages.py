"""Pages, ids and file names as they come from the web: malformed, deep, or shared."""

from __future__ import annotations

import pytest

from harvestry.functions import html
from harvestry.operators.components import connected_components
from harvestry.operators.cve_ids import repair_cve_ids
from harvestry.operators.links import links_in_scope
from harvestry.sources.tables import SCHEMAS


def test_malformed_addresses_stay_as_they_are():
    page = '<base href="http://[x"><a href="http://[bad">a</a><a href="/ok">b</a>'
    assert html.links(page, "http://h.example/p") == [(1, "http://[bad"), (2, "http://h.example/ok")]
    assert html.parse(page, "http://h.example/p").anchors[1].get("href_abs") == "http://h.example/ok"


def test_unclosed_tags_keep_their_text():
    page = html.parse("<div>" * 5000 + "words<a href='x'>y</a>", "http://h.example/")
    assert "words" in html.to_xml(page.root)
    assert len(page.anchors) == 1


def test_sites_of_one_host_have_each_link_once(spark):
    captures = spark.createDataFrame(
        [(1, "http://h.example/", None, 200, None, '<a href="/a">a</a><a href="/b">b</a>')], SCHEMAS["captures"])
    sites = spark.createDataFrame([(n, "http://h.example/", "v", None, None) for n in ("n1", "n2")],
                                  SCHEMAS["generic_sites"])
    found = [(r.normal_id, r.pos) for r in links_in_scope(captures, sites).collect()]
    assert sorted(found) == [("n1", 1), ("n1", 2), ("n2", 1), ("n2", 2)]


def test_an_id_followed_by_a_line_break_is_not_canonical(spark):
    rows = spark.createDataFrame([(1, "CVE-2015-0001\n"), (2, "CVE-2015-0001")], "seq long, cve string")
    assert {(r.seq, r.outcome, r.cve) for r in repair_cve_ids(rows).collect()} == {
        (1, "split", "CVE-2015-0001"), (2, "canonical", "CVE-2015-0001")}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    star = [(100, i) for i in range(101, 140)]
    found = connected_components(spark.createDataFrame([*chain, *star, (7, 7)], "a long, b long")).collect()
    assert {r.node: r.component for r in found} == (
        {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 140)})
