"""Advisory detail pages (CVE, CNVD, CNNVD layouts) and the ICS list, as feed records.

Each page kind is recognised by its address. The page is normalised to a
well-formed XML document once (:func:`harvestry.sources.pages.fragment_arrays`
with the whole ``document``), and every field is one Spark ``xpath`` call with
a fixed path, so the extraction rules below read like the page layouts they
describe.

Records carry the stored feed schema: ``seq`` is the capture's page_id (its
arrival order) and ``record_id`` a hash of the page address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.functions.text import utrim
from harvestry.functions.urls import site_prefixes, starts_with_any, url_host
from harvestry.operators.captures import usable
from harvestry.operators.intel import xpath_list, xpath_string
from harvestry.sources.pages import anchor_rows, fragment_arrays

CVE_HOST, CNVD_HOST, CNNVD_HOST = "cve.example.org", "cnvd.example.net", "cnnvd.example.com"
CVE_PAGE_RE = r"^https?://cve\.example\.org/vuln/[^/?#]+$"
CNVD_PAGE_RE = r"^https?://cnvd\.example\.net/flaw/show/[^/?#]+$"
CNNVD_PAGE_RE = r"^https?://cnnvd\.example\.com/vuln/detail/[^/?#]+$"
ICS_HOST, ICS_PATH = "cnvd.example.net", "/flaw/typeResult"
SHOW_HREF_RE = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?/flaw/show/([^?#]*)(?:[?#].*)?$"
CNVD_ID_RE = r"^CNVD-[0-9]{4}-[0-9]+$"

# Sentinels on CVE pages: no CNNVD id yet, no CVSS, no product (CPE) list.
NO_CNNVD, NO_CVSS, NO_CPE = "CNNVD数据暂缺。", "CVSS暂不可用", "产品及版本信息(CPE)暂不可用"
# Row labels of the CVE page's CVSS table, by stored field.
CVSS_LABELS = {
    "conf_impact": "机密性影响:", "integ_impact": "完整性影响:", "avail_impact": "可用性影响:",
    "access_vector": "攻击向量:", "access_complexity": "攻击复杂度:", "authentication": "身份认证:",
}


def _pages(captures: DataFrame, host: str, pattern: str) -> DataFrame:
    """Usable captures of one host whose address matches ``pattern`` (prefix filter pushed down)."""
    return (usable(captures).filter(starts_with_any("url", site_prefixes(host)))
            .filter(F.col("url").rlike(pattern)))


def _documents(pages: DataFrame) -> DataFrame:
    """(page_id, url, doc): each page as one well-formed XML document."""
    frags = fragment_arrays(pages, {"doc": "."}, carry=("url",))
    return frags.select("page_id", "url", F.get("xmls", 0).alias("doc"))


def _s(path: str) -> Column:
    return xpath_string(F.col("doc"), path)


def _l(path: str) -> Column:
    return xpath_list(F.col("doc"), path)


def _text(path: str) -> Column:
    """Trimmed string value at ``path``; null when empty."""
    t = utrim(_s(path))
    return F.when(t != "", t)


def _lines(path: str) -> Column:
    """Non-blank trimmed text nodes at ``path``."""
    return F.filter(F.transform(_l(path), lambda t: utrim(t)), lambda t: t != "")


def _none() -> Column:
    return F.lit(None).cast("string")


def _record(doc: DataFrame, **fields: Column) -> DataFrame:
    """Shape extracted fields as feed records (the stored feed schema)."""
    cvss_fields = ("base_score", "severity", "vector", "access_vector", "access_complexity",
                   "authentication", "conf_impact", "integ_impact", "avail_impact")
    cvss = fields.pop("cvss", None)
    if cvss is None:
        cvss = F.lit(None).cast(
            "struct<" + ",".join(f"{c}:string" for c in cvss_fields) + ">")
    empty = F.array().cast("array<string>")
    return doc.select(
        F.col("page_id").alias("seq"), F.sha2(F.col("url"), 256).alias("record_id"),
        fields.get("cve", _none()).alias("cve"), fields.get("cnvd", _none()).alias("cnvd"),
        fields.get("cnnvd", _none()).alias("cnnvd"), F.lit(None).cast("boolean").alias("is_ics"),
        fields.get("name", _none()).alias("name"), fields.get("vul_type", _none()).alias("vul_type"),
        fields.get("threat_type", _none()).alias("threat_type"),
        fields.get("released", _none()).alias("released"),
        fields.get("updated", _none()).alias("updated"),
        fields.get("description", _none()).alias("description"),
        F.coalesce(fields.get("advice", empty), empty).alias("advice"),
        F.coalesce(fields.get("refs", empty), empty).alias("refs"),
        F.coalesce(fields.get("product_lines", empty), empty).alias("product_lines"),
        cvss.alias("cvss"))


def cve_pages(captures: DataFrame) -> DataFrame:
    """CVE detail pages as CVE-feed records."""
    doc = _documents(_pages(captures, CVE_HOST, CVE_PAGE_RE))
    cnnvd = _text("//div[@class='summary']/p[2]")
    score = _text("//table[@id='cvss']/tr[1]/td[2]")
    no_cvss = F.col("doc").contains(NO_CVSS)
    words = {k: _text(f"//table[@id='cvss']/tr[td[1]='{label}']/td[2]")
             for k, label in CVSS_LABELS.items()}
    cvss = F.when(~no_cvss & F.col("doc").contains("id=\"cvss\""), F.struct(
        score.alias("base_score"), _text("//table[@id='cvss']/tr[1]/td[3]").alias("severity"),
        _none().alias("vector"),
        *[words[k].alias(k) for k in ("access_vector", "access_complexity", "authentication",
                                      "conf_impact", "integ_impact", "avail_impact")]))
    cpe = F.filter(_lines("//table[@id='cpe']//td/text()"), lambda t: t != NO_CPE)
    return _record(
        doc,
        cve=_text("//span[@class='cve_id']"),
        cnnvd=F.when(cnnvd != NO_CNNVD, cnnvd),
        released=_text("(//table)[1]/tr[1]/td[3]"),
        updated=_text("(//table)[1]/tr[2]/td[1]"),
        description=_text("//div[@class='summary']/p[1]"),
        advice=_l("//*[@id='officialref']//a/@href"),
        refs=_l("//*[@id='reference']//a/@href"),
        product_lines=cpe,
        cvss=cvss)


def cnvd_pages(captures: DataFrame) -> DataFrame:
    """CNVD detail pages as CNVD-feed records.

    Rows after the product list vary in number and are missing where a page was cut
    off, so they are found by their labels.
    """
    doc = _documents(_pages(captures, CNVD_HOST, CNVD_PAGE_RE))
    t = "//table[@class='gg_detail']/tbody"

    def row(label: str) -> str:
        return f"{t}/tr[normalize-space(td[1])='{label}']/td[2]"

    level = _text(f"{t}/tr[3]/td[2]/text()[1]")
    vector = _text("//a[@class='showInfo']")
    cvss = F.when(vector.isNotNull() | _text("//div[@id='showDiv']/div").isNotNull(), F.struct(
        _text("//div[@id='showDiv']/div").alias("base_score"),
        F.regexp_replace(F.regexp_extract(level, r"^([^(（]*)", 1), r"\s+$", "").alias("severity"),
        vector.alias("vector"),
        *[_none().alias(k) for k in ("access_vector", "access_complexity", "authentication",
                                     "conf_impact", "integ_impact", "avail_impact")]))
    return _record(
        doc,
        cnvd=_text(f"{t}/tr[1]/td[2]"),
        name=_text("//div[@class='blkContainerSblk']/h1"),
        released=_text(f"{t}/tr[2]/td[2]"),
        cve=_text(row("CVE ID")),
        product_lines=F.filter(_lines(f"{t}/tr[4]/td[2]/text()"), lambda x: x != "暂无"),
        description=_text(row("漏洞描述")),
        refs=_lines(row("参考链接") + "//text()"),
        advice=F.filter(F.array(_text(row("漏洞解决方案"))), lambda x: x.isNotNull()),
        updated=_text(row("更新时间")),
        cvss=cvss)


def cnnvd_pages(captures: DataFrame) -> DataFrame:
    """CNNVD detail pages as CNNVD-feed records, with type, threat type and product lines."""
    doc = _documents(_pages(captures, CNNVD_HOST, CNNVD_PAGE_RE))
    t = "//div[@class='cont_details']/table"
    outer = "(//table)[2]"
    return _record(
        doc,
        name=_text(f"{t}/tr[1]/td[2]"),
        cnnvd=_text(f"{t}/tr[2]/td[2]"),
        released=_text(f"{t}/tr[3]//a"),
        updated=_text(f"{t}/tr[4]//a"),
        vul_type=_text(f"{t}/tr[6]//a"),
        threat_type=_text(f"{t}/tr[7]//a"),
        cve=_text(f"{t}/tr[8]//a"),
        description=_text(f"{outer}/tr[2]/td[1]"),
        advice=F.filter(F.array(_text(f"{outer}/tr[3]/td[1]")), lambda x: x.isNotNull()),
        refs=_l("//div[@id='top3']//a/@href"),
        product_lines=_lines("//div[@class='rht_cont']/span//text()"))


def ics_list_pages(captures: DataFrame) -> DataFrame:
    """Usable captures of the ICS list: host cnvd.example.net, path /flaw/typeResult."""
    path = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*(/[^?#]*)", 1)
    return usable(captures).filter((url_host("url") == ICS_HOST) & (path == ICS_PATH))


def ics_ids(captures: DataFrame) -> DataFrame:
    """Distinct CNVD ids linked from ICS list pages, case kept."""
    anchors = anchor_rows(ics_list_pages(captures))
    raw_id = F.regexp_extract("href", SHOW_HREF_RE, 1)
    ids = anchors.filter(F.col("href").rlike(SHOW_HREF_RE)).select(
        utrim(F.substring_index(raw_id, "/", -1)).alias("cnvd"))
    return ids.filter(F.col("cnvd").rlike(CNVD_ID_RE)).dropDuplicates(["cnvd"])
