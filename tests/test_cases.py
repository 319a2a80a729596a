"""Hand-built rows for the exact rules, including awkward inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from harvestry.functions import html as H
from harvestry.operators import advisories as adv
from harvestry.operators import crawl_log, cve_ids, links, products, reports
from harvestry.operators.cvss import grade, vector_weights, word_weights
from harvestry.operators.keys import append_new
from harvestry.session import new_table_path
from harvestry.sources.tables import SCHEMAS


def captures(spark, rows):
    full = [(pid, url, None, status, None, html) for pid, url, status, html in rows]
    return spark.createDataFrame(full, SCHEMAS["captures"])


def test_links_resolve_and_drop(spark):
    page = ('<html><body><a href="../a.zip">x</a><a href="JavaScript:go()">j</a>'
            '<a href="/javascript/a.zip">k</a><a href="">e</a><a href=" b&amp;c.html ">'
            '<li><a href="mailto:x@example.com">m<li><a href="#top">t</a><a hre')
    df = links.extract_links(captures(spark, [(1, "http://example.com/x/y/", 200, page)]))
    got = [(r.pos, r.url) for r in df.orderBy("pos").collect()]
    assert got == [(1, "http://example.com/x/a.zip"), (2, "http://example.com/x/y/b&c.html"),
                   (3, "mailto:x@example.com"), (4, "http://example.com/x/y/#top")]


def test_links_use_first_base(spark):
    page = '<base href="/root/"><base href="http://other.example/"><a href="p.html">p</a>'
    df = links.extract_links(captures(spark, [(1, "http://example.com/a/b.html", None, page)]))
    assert [r.url for r in df.collect()] == ["http://example.com/root/p.html"]


def test_error_pages_give_no_links(spark):
    df = links.extract_links(captures(spark, [(1, "http://example.com/", 404, '<a href="x">x</a>')]))
    assert df.count() == 0


def test_installer_suffixes_are_case_sensitive(spark):
    page = '<a href="a.zip">1</a><a href="a.ZIP">2</a><a href="a.zip?v=1">3</a>'
    sw, edges = links.split_downloads(links.extract_links(
        captures(spark, [(1, "http://example.com/d/", 200, page)])))
    assert [r.name for r in sw.collect()] == ["a.zip"]
    assert edges.count() == 2


def test_fragments_are_well_formed_for_xpath(spark):
    # Made-up page with a forbidden control character and unclosed cells.
    page = "<table id='t'><tr><td>a\x01b<td>c<br>d</tr>stray<tr><td>e</table>"
    root = H.parse(page, "http://example.com/").root
    rows = [H.to_xml(el) for el in H.select(root, ".//table[@id='t']//tr")]
    df = spark.createDataFrame([(x,) for x in rows], "x string")
    got = df.select(F.expr("xpath(x, '/*/td/text()')").alias("t")).collect()
    assert [r.t for r in got] == [["ab", "c", "d"], ["e"]]


@pytest.mark.parametrize("line,expected", [
    ("cpe:/a:acme:panel:2.1:sp1", ("acme", "panel", "2.1", "a")),
    ("cpe:/h:acme:plc", ("acme", "plc", None, "h")),
    ("cpe:/h:acme", None),
])
def test_cpe_lines(spark, line, expected):
    r = spark.createDataFrame([(line,)], "l string").select(
        products.cpe_product(F.col("l")).alias("p")).first().p
    assert (tuple(r) if r else None) == expected


@pytest.mark.parametrize("line,expected", [
    ("Acme Panel Pro 2.1", ("Acme", "Panel Pro", "2.1")),
    ("Acme Panel", ("Acme", "Panel", None)),
    ("Acme X200", ("Acme", "", "X200")),
    ("Acme", ("Acme", None, None)),
    ("暂无", None),
    ("　 ", None),
])
def test_cnvd_lines(spark, line, expected):
    r = spark.createDataFrame([(line,)], "l string").select(
        products.cnvd_product(F.col("l")).alias("p")).first().p
    assert (tuple(r) if r else None) == expected


@pytest.mark.parametrize("line,expected", [
    ("Acme Panel Pro:2.1", ("Acme", "Panel", "2.1")),
    ("Acme", ("Acme", None, None)),
    ("暂无数据", None),
])
def test_cnnvd_lines(spark, line, expected):
    r = spark.createDataFrame([(line,)], "l string").select(
        products.cnnvd_product(F.col("l")).alias("p")).first().p
    assert (tuple(r) if r else None) == expected


def test_nest_keeps_order_and_duplicates(spark):
    lines = ["cpe:/a:b:x:1", "cpe:/a:a:y:2", "cpe:/a:b:x:1", "bad"]
    r = spark.createDataFrame([(lines,)], "l array<string>").select(
        products.nest_products(F.col("l")).alias("p")).first().p
    assert [(v.vendor, [(i.name, i.version) for i in v.items]) for v in r] == [
        ("a", [("y", "2")]), ("b", [("x", "1"), ("x", "1")])]
    empty = spark.createDataFrame([([],)], "l array<string>").select(
        products.nest_products(F.col("l")).alias("p")).first().p
    assert empty == []


def test_vector_weights(spark):
    r = spark.createDataFrame([("AV:N/AC:L/Au:N/C:P/I:P/A:C",), ("av:l/AU:M/AU:S",)], "v string") \
        .select(vector_weights(F.col("v")).alias("w")).collect()
    assert tuple(r[0].w) == (1.0, 0.71, 0.704, 0.275, 0.275, 0.66)
    assert tuple(r[1].w) == (0.395, None, 0.45, None, None, None)


def test_word_weights(spark):
    schema = SCHEMAS["cve_feed"]["cvss"].dataType
    row = (None, None, None, " adjacent network ", "MEDIUM", "single_instance", "none", "Partial", "?")
    r = spark.createDataFrame([(row,)], f"c {schema.simpleString()}").select(
        word_weights(F.col("c")).alias("w")).first().w
    assert tuple(r) == (0.646, 0.61, 0.56, 0.0, 0.275, None)


@pytest.mark.parametrize("score,severity", [("10", "危急"), ("9.9", "高危"), ("7", "高危"),
                                            ("6.9", "中危"), ("4", "中危"), ("3.9", "低危"),
                                            ("0", "低危")])
def test_grades(spark, score, severity):
    r = spark.createDataFrame([((score, None),)], "c struct<base_score:string,severity:string>") \
        .select(grade(F.col("c")).alias("g")).first().g
    assert r.severity == severity and r.readable


@pytest.mark.parametrize("score,level,readable", [("", None, True), ("5", "未评级", True),
                                                  ("n/a", None, False), ("NaN", None, False),
                                                  ("7,5", None, False)])
def test_ungraded(spark, score, level, readable):
    r = spark.createDataFrame([((score, level),)], "c struct<base_score:string,severity:string>") \
        .select(grade(F.col("c")).alias("g")).first().g
    assert r.base_score is None and r.severity is None and r.readable == readable


def test_cve_id_repair_cases(spark):
    rows = [(1, ""), (2, "CVE-2015-0001"), (3, "CVE 2015-0002"), (4, "pending"),
            (5, "CVE CVE-2015-0003"), (6, "CVE-2016-10001"), (7, None),
            (8, "CVE-2017-1510 CVE-2017-1510, CVE - 2017 - 1511")]
    df = cve_ids.repair_cve_ids(spark.createDataFrame(rows, "seq long, cve string"))
    got = sorted((r.seq, r.pos, r.outcome, r.cve) for r in df.collect())
    assert got == [(1, 1, "missing", None), (2, 1, "canonical", "CVE-2015-0001"),
                   (3, 1, "repaired", "CVE-2015-0002"), (4, 1, "invalid", None),
                   (5, 1, "split", "CVE-2015-0003"), (6, 1, "canonical", "CVE-2016-10001"),
                   (7, 1, "missing", None), (8, 1, "split", "CVE-2017-1510"),
                   (8, 2, "split", "CVE-2017-1511")]


def test_claim_split_ids(spark):
    rows = [(1, "A1 CVE-2015-0001, CVE-2015-0002"), (2, "CVE-2015-0001"),
            (3, "CVE-2015-0001 and CVE-2015-0002")]
    rep = cve_ids.repair_cve_ids(spark.createDataFrame(rows, "seq long, cve string"))
    got = sorted(((r.seq, r.cve) for r in cve_ids.claim_split_ids(rep).collect()),
                 key=lambda t: (t[0], t[1] or ""))
    assert got == [(1, "CVE-2015-0002"), (2, "CVE-2015-0001"), (3, None)]


def test_reachable_pages_ends_on_cycles(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c"), ("d", "a")], "src string, dst string")
    seeds = spark.createDataFrame([("s", "a")], "normal_id string, url string")
    out = links.reachable_pages(spark, seeds, edges)
    assert sorted((r.url, r.depth) for r in out.collect()) == [("a", 0), ("b", 1), ("c", 2)]


def test_append_new_is_idempotent(spark):
    rows = [(1, "tool", None), (2, "tool", None), (3, "tool", ""), (4, None, None)]
    batch = spark.createDataFrame(rows, "seq long, name string, version string")
    path = new_table_path(spark, "cat")
    first = append_new(spark, batch, path, ["name", "version"])
    assert sorted(r.seq for r in first.collect()) == [1, 3, 4]
    again = append_new(spark, batch.unionByName(batch), path, ["name", "version"])
    assert again.count() == 0
    assert spark.read.parquet(path).count() == 3


def test_site_status_error_is_final(spark):
    t0 = dt.datetime(2016, 1, 1)
    rows = [(1, "s", "r1", t0, "start"), (2, "s", "r1", t0 + dt.timedelta(1), "error"),
            (3, "s", "r1", t0 + dt.timedelta(2), "download"), (4, "s", "r1", t0 + dt.timedelta(3), "close"),
            (4, "s", "r1", t0 + dt.timedelta(3), "close")]
    log = spark.createDataFrame(rows, SCHEMAS["capture_log"])
    r = crawl_log.site_status(log).first()
    assert (r.state, r.events) == ("error", 4)


def test_pattern_hits_drop_blanks(spark):
    pats = spark.createDataFrame([("Acme",), ("",), ("  ",), ("Acme",), ("^a",)], "pattern string")
    vendors = spark.createDataFrame([("Acme Ltd",), ("acme",), (None,)], "vendor string")
    got = sorted((r.pattern, r.vendors) for r in reports.pattern_hits(pats, vendors).collect())
    assert got == [("Acme", 1), ("^a", 1)]


def test_merge_precedence(spark):
    schema = SCHEMAS["cve_feed"]
    def row(seq, cve, cnvd=None, cnnvd=None, name=None, description=None, vul_type=None):
        return (seq, f"r{seq}", cve, cnvd, cnnvd, None, name, vul_type, None, None, None,
                description, [], [], [], None)
    cve = spark.createDataFrame([row(1, "CVE-1", description="")], schema)
    cnvd = spark.createDataFrame([row(2, "CVE-1", cnvd="V1", description="y"),
                                  row(3, "CVE-1", cnvd="V2")], schema)
    cnnvd = spark.createDataFrame([row(4, "CVE-1", cnnvd="N1", description="x")], schema)
    ics = spark.createDataFrame([(1, "V1")], "seq long, cnvd string")
    m = adv.merge_advisories(cve, cnvd, cnnvd, ics).first()
    assert (m.description, m.cnvd, m.cnnvd, m.is_ics, m.vul_type) == ("x", "V1", "N1", True, "其他")
    left = adv.backfill_records(cve, cnvd, ics).collect()
    assert [r.cnvd for r in left] == ["V2"]


def test_read_pages_from_html_folder(spark, tmp_path):
    from harvestry.sources.tables import read_pages
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "one.html").write_text("<a href='x.zip'>x</a>", encoding="utf-8")
    (tmp_path / "two.html").write_text("<p>二</p>", encoding="utf-8")
    (tmp_path / "skip.txt").write_text("no", encoding="utf-8")
    pages = read_pages(spark, str(tmp_path), "html")
    got = sorted((r.url.rsplit("/", 1)[-1], r.html) for r in pages.collect())
    assert got == [("one.html", "<a href='x.zip'>x</a>"), ("two.html", "<p>二</p>")]
    assert links.extract_links(pages).count() == 1


def test_replace_by_key_last_wins(spark):
    from harvestry.operators.keys import replace_by_key
    first = spark.createDataFrame([(1, "k1", "a"), (2, "k2", "b")], "seq long, k string, v string")
    snap1 = replace_by_key(spark, first, None, ["k"])
    later = spark.createDataFrame([(3, "k1", "c"), (0, "k2", "old")], "seq long, k string, v string")
    snap2 = replace_by_key(spark, later, snap1, ["k"])
    assert sorted(tuple(r) for r in spark.read.parquet(snap2).collect()) == [(2, "k2", "b"), (3, "k1", "c")]
    assert spark.read.parquet(snap1).count() == 2


def test_related_domains(spark):
    from harvestry.operators.intel import extract_related_domains
    main = ("<table id='share_domain_table'><tr><td> a.example </td><td> </td>"
            "<td>b.example</td></tr></table>")
    subs = "<table id='sub_domain_table'><tr><td>x.d.example<tr><td>y.d.example</table>"
    caps = captures(spark, [(1, "https://intel.example.io/domain/d.example", 200, main),
                            (2, "https://intel.example.io/domain/d.example/subdomains", None, subs)])
    got = sorted(tuple(r) for r in extract_related_domains(caps).collect())
    assert got == [(1, "d.example", "cohosted", 1, "a.example"),
                   (1, "d.example", "cohosted", 2, "b.example"),
                   (2, "d.example", "subdomain", 1, "x.d.example"),
                   (2, "d.example", "subdomain", 2, "y.d.example")]


def _recipes(spark, rules):
    recipe = [("s1", "demo", "Demo", ["demo.example.com"], ["https://demo.example.com/d/"],
               rules, None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(recipe, SCHEMAS["site_recipes"])


def test_route_links_first_rule_and_default_follow(spark):
    rules = [(r"/download/.*page=\d+", True, True), ("/download/detail/", None, True),
             ("", None, False)]
    page = ('<a href="/download/?page=2">n</a><a href="/download/detail/7">d</a>'
            '<a href="/about">a</a>')
    caps = captures(spark, [(1, "https://www.demo.example.com/download/", 200, page)])
    got = sorted((r.pos, r.rule_no, r.follow, r.extract)
                 for r in links.route_links(caps, _recipes(spark, rules)).collect())
    assert got == [(1, 1, True, True), (2, 2, False, True), (3, 3, True, False)]


def test_pagination_takes_first_next_link(spark):
    page = ('<a href="?p=1">1</a><a href="?cur=3"> 下一页 </a><a href="?cur=9">Next</a>')
    caps = captures(spark, [(1, "https://demo.example.com/list.do?cur=2", None, page),
                            (2, "https://demo.example.com/list.do?cur=3", 200, "<p>end</p>"),
                            (3, "https://other.example.com/x", 200, '<a href="y">Next</a>')])
    got = [tuple(r) for r in links.pagination_edges(caps, _recipes(spark, [])).collect()]
    assert got == [("s1", 1, "https://demo.example.com/list.do?cur=2",
                    "https://demo.example.com/list.do?cur=3")]


def test_regex_matches_in_chunks_equals_broadcast(spark):
    pats = spark.createDataFrame([(p,) for p in ["^A", "b$", "c", "", "^A"]], "pattern string")
    vals = spark.createDataFrame([(v,) for v in ["Abc", "xb", "zzz", None]], "vendor string")
    whole = sorted(tuple(r) for r in reports.regex_matches(vals, "vendor", pats).collect())
    chunked = sorted(tuple(r) for r in reports.regex_matches(vals, "vendor", pats,
                                                             max_broadcast=1, chunk=1).collect())
    assert whole == chunked == [("^A", "Abc"), ("b$", "xb"), ("c", "Abc")]
