"""Fields of advisory pages. The pages are made up for the tests."""

from __future__ import annotations

from harvestry.operators.feed_pages import cnnvd_pages, cnvd_pages, cve_pages
from harvestry.sources.tables import SCHEMAS

CVE_PAGE = """<span class="cve_id">CVE-2015-0001</span>
<table><tr><td>released</td><td>:</td><td>2015-01-16 03:28:14</td></tr><tr><td>2015-07-27 03:28:14</td></tr></table>
<div class="summary"><p>What is wrong</p><p><a href="/x">CNNVD-201501-001</a></p></div>
<table id="cvss"><tr><td>CVSS</td><td>8.2</td><td>high</td></tr><tr><td>攻击向量:</td><td>NETWORK</td></tr></table>
<table id="cpe"><tr><td>cpe:/h:maker:thing:9.2</td></tr></table>
<div id="officialref"><a href="http://a.example/fix">r</a></div>
<div id="reference"><a href="http://a.example/1">r</a><a href="http://a.example/2">r</a></div>"""

CNVD_ROWS = ["CNVD-ID</td><td>CNVD-2015-00001", "公开日期</td><td>2015-11-13", "危害级别</td><td>低 (AV:N)",
             "影响产品</td><td>Maker Thing 4.8", "CVE ID</td><td>CVE-2015-0001", "漏洞描述</td><td>What is wrong",
             "参考链接</td><td>http://a.example/1", "漏洞解决方案</td><td>Update it", "厂商补丁</td><td>-",
             "更新时间</td><td>2016-07-22", "漏洞附件</td><td>-"]

CNNVD_PAGE = """<div class="cont_details"><table><tr><td>n</td><td>Thing flaw</td></tr>
<tr><td>id</td><td>CNNVD-201501-001</td></tr><tr><td>r</td><td><a>2015-06-18</a></td></tr>
<tr><td>u</td><td><a>2015-06-19</a></td></tr><tr><td>l</td><td><a>high</a></td></tr>
<tr><td>t</td><td><a>input</a></td></tr><tr><td>w</td><td><a>remote</a></td></tr>
<tr><td>c</td><td><a>CVE-2015-0001</a></td></tr></table></div>
<table><tr><td>summary</td></tr><tr><td>What is wrong</td></tr><tr><td>Update it</td></tr></table>
<div id="top3"><a href="http://a.example/1">ref</a></div><div class="rht_cont"><span>Maker Thing:11.7</span></div>"""


def records(spark, extract, *pages):
    rows = [(i, url, None, 200, None, html) for i, (url, html) in enumerate(pages)]
    return extract(spark.createDataFrame(rows, SCHEMAS["captures"])).orderBy("seq").collect()


def test_cve_page(spark):
    r, = records(spark, cve_pages, ("https://cve.example.org/vuln/CVE-2015-0001", CVE_PAGE))
    assert (r.cve, r.cnnvd, r.released, r.updated, r.description) == (
        "CVE-2015-0001", "CNNVD-201501-001", "2015-01-16 03:28:14", "2015-07-27 03:28:14", "What is wrong")
    assert (r.advice, r.refs) == (["http://a.example/fix"], ["http://a.example/1", "http://a.example/2"])
    assert r.product_lines == ["cpe:/h:maker:thing:9.2"]
    assert (r.cvss.base_score, r.cvss.severity, r.cvss.access_vector) == ("8.2", "high", "NETWORK")


def test_cnvd_page_cut_off_anywhere_shows_no_text_of_another_row(spark):
    pages = [("https://cnvd.example.net/flaw/show/CNVD-2015-00001",
              '<table class="gg_detail"><tbody>' + "".join(f"<tr><td>{row}</td></tr>" for row in CNVD_ROWS[:n]))
             for n in range(1, len(CNVD_ROWS) + 1)]
    for n, r in enumerate(records(spark, cnvd_pages, *pages), start=1):
        assert r.cnvd == "CNVD-2015-00001"
        assert r.cve == ("CVE-2015-0001" if n >= 5 else None)
        assert r.description == ("What is wrong" if n >= 6 else None)
        assert r.refs == (["http://a.example/1"] if n >= 7 else [])
        assert r.advice == (["Update it"] if n >= 8 else [])
        assert r.updated == ("2016-07-22" if n >= 10 else None)


def test_cnnvd_page(spark):
    r, = records(spark, cnnvd_pages, ("https://cnnvd.example.com/vuln/detail/CNNVD-201501-001", CNNVD_PAGE))
    assert (r.name, r.cnnvd, r.cve, r.released, r.updated) == (
        "Thing flaw", "CNNVD-201501-001", "CVE-2015-0001", "2015-06-18", "2015-06-19")
    assert (r.vul_type, r.threat_type, r.description, r.advice) == ("input", "remote", "What is wrong", ["Update it"])
    assert (r.refs, r.product_lines) == (["http://a.example/1"], ["Maker Thing:11.7"])
