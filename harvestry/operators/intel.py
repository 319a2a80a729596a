"""Threat-intelligence pages: one profile per IP address or domain.

A profile is spread over a main page (``/ip/<key>`` or ``/domain/<key>``) and
section pages below it (``/samples``, ``/history``, ``/subdomains``,
``/whois_history``, ``/address``). Each extractor reads one kind of page into a
long table keyed by indicator; :func:`assemble_profiles` nests them, so the
profile never depends on the order in which pages arrived.

Fields are read with Spark's ``xpath`` functions from well-formed fragments;
a page's rows arrive as one array, so keeping, ranking and exploding them
happens inside the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.functions.text import text_date, utrim
from harvestry.functions.urls import starts_with_any
from harvestry.operators.captures import usable
from harvestry.operators.components import connected_components
from harvestry.sources.pages import fragment_arrays

INTEL_PREFIX = "https://intel.example.io/"
INTEL = r"^https://intel\.example\.io/(ip|domain)/([^/?#]+)"
MAIN_RE = INTEL + "$"
SECTION_RE = INTEL + r"/([^/?#]+)$"
# Markers on a main page announcing follow-up sections: reverse lookup,
# IP analysis, WHOIS history, subdomains.
REVERSE_LOOKUP, IP_ANALYSIS, WHOIS_HISTORY, SUBDOMAINS = "IP反查", "IP分析", "历史注册信息", "子域名"
# Text of a samples page without results.
NO_SAMPLES = "无匹配样本"
TOKEN_RE = r"var\s+pattern\s*=\s*\"([^\"]*)\""


def xpath_string(frag: Column, path: str) -> Column:
    """String value of the first node at ``path`` inside a fragment ('' when none)."""
    return F.call_function("xpath_string", frag, F.lit(path))


def xpath_list(frag: Column, path: str) -> Column:
    """Values of the text or attribute nodes at ``path``."""
    return F.call_function("xpath", frag, F.lit(path))


def xpath_int(frag: Column, path: str) -> Column:
    return F.call_function("xpath_int", frag, F.lit(path))


def main_pages(captures: DataFrame) -> DataFrame:
    """Usable captures of indicator main pages with kind and indicator key."""
    return (usable(captures).filter(starts_with_any("url", [INTEL_PREFIX]))
            .filter(F.col("url").rlike(MAIN_RE))
            .withColumn("kind", F.regexp_extract("url", MAIN_RE, 1))
            .withColumn("indicator", F.regexp_extract("url", MAIN_RE, 2)))


def expected_lookups(captures: DataFrame) -> DataFrame:
    """Follow-up section pages each main page needs, and whether any capture has that url."""
    main = main_pages(captures)
    h = F.col("html")
    sections = F.filter(F.array(
        F.lit("samples"),
        F.when(h.contains(REVERSE_LOOKUP), F.lit("history"))
         .when(h.contains(IP_ANALYSIS), F.lit("address")),
        F.when(h.contains(WHOIS_HISTORY), F.lit("whois_history")),
        F.when(h.contains(SUBDOMAINS), F.lit("subdomains"))), lambda s: s.isNotNull())
    need = (main.select("page_id", "indicator", F.col("url").alias("main_url"),
                        F.explode(sections).alias("section"))
            .select("page_id", "indicator", "section",
                    F.concat("main_url", F.lit("/"), "section").alias("url")))
    # Section addresses extend intel main-page addresses, so only intel
    # captures can hold them; the prefix filter reaches the Parquet scan.
    have = (captures.filter(starts_with_any("url", [INTEL_PREFIX])).select("url")
            .dropDuplicates(["url"]).withColumn("captured", F.lit(True)))
    return (need.join(have, "url", "left")
            .select("page_id", "indicator", "section", "url",
                    F.coalesce("captured", F.lit(False)).alias("captured")))


def _cells(frag: Column, n: int) -> list[Column]:
    """Trimmed full text of cells 1..n of a row fragment; null when the cell is missing."""
    cells = []
    for i in range(1, n + 1):
        path = f"/*/*[self::td or self::th][{i}]"
        present = xpath_int(frag, f"count({path})") > 0
        cells.append(F.when(present, utrim(xpath_string(frag, path))))
    return cells


# Row paths read from each kind of intel page, by section ('main' for the page itself).
SECTION_PARTS = {
    "main": {"brief": ".//table", "hits": ".//table[@id='intelli_table']//tr",
             "whois": ".//table[@class='table-horizonal']",
             "cohosted": ".//table[@id='share_domain_table']//td"},
    "samples": {"rows": ".//table//tr"},
    "history": {"ips": ".//table[@id='his_table']//tr",
                "domains": ".//table[@id='his_domain_table']//tr"},
    "subdomains": {"cells": ".//table[@id='sub_domain_table']//td"},
    "whois_history": {"rows": ".//table[@class='table-vertical']//tr"},
    "address": {"addr": ".//table[@id='ip_address_table']//tr"},
}
# An autonomous system's number, and the name of its holder in a span.
ASN_RE = r"(AS[0-9]+)\s*(?:<span[^>]*>([^<]*)</span>)?"
ANY_RE = INTEL + r"(?:/([^/?#]+))?$"


def asn_text(html: Column) -> Column:
    """Number and holder of the first autonomous system a page names, such as ``AS3089 Holder``."""
    number, holder = (F.regexp_extract(html, ASN_RE, i) for i in (1, 2))
    return F.when(number != "", utrim(F.concat_ws(" ", number, utrim(holder))))


def intel_pages(captures: DataFrame, sections=None) -> DataFrame:
    """Usable intel captures with kind, indicator, section and the page-level facts.

    The facts read from the raw body travel with the page: the lookup token
    and section markers of main pages, the ASN of address pages and the
    no-match sentinel of samples pages. ``fetched`` is the time of the capture in microseconds.
    """
    sec = F.regexp_extract("url", ANY_RE, 3)
    pages = (usable(captures).filter(starts_with_any("url", [INTEL_PREFIX]))
             .filter(F.col("url").rlike(ANY_RE))
             .withColumn("kind", F.regexp_extract("url", ANY_RE, 1))
             .withColumn("indicator", F.regexp_extract("url", ANY_RE, 2))
             .withColumn("section", F.when(sec == "", F.lit("main")).otherwise(sec)))
    if sections is not None:
        pages = pages.filter(F.col("section").isin(*sections))
    h = F.col("html")
    return pages.select(
        "page_id", "url", "html", "kind", "indicator", "section",
        F.regexp_extract(h, TOKEN_RE, 1).alias("token"),
        F.struct(h.contains(REVERSE_LOOKUP).alias("reverse_lookup"),
                 h.contains(IP_ANALYSIS).alias("ip_analysis"),
                 h.contains(WHOIS_HISTORY).alias("whois_history"),
                 h.contains(SUBDOMAINS).alias("subdomains")).alias("markers"),
        asn_text(h).alias("asn"), h.contains(NO_SAMPLES).alias("no_samples"),
        F.unix_micros("fetched_at").alias("fetched"))


def intel_fragments(pages: DataFrame) -> DataFrame:
    """One parse per intel page: (page_id, kind, indicator, section, facts, part, xmls)."""
    return fragment_arrays(pages, SECTION_PARTS, key="section",
                           carry=("kind", "indicator", "section", "token", "markers", "asn",
                                  "no_samples", "fetched"))


def latest_fragments(frags: DataFrame) -> DataFrame:
    """Fragments of the latest capture of each (kind, indicator, section), undated captures first."""
    keys = ["kind", "indicator", "section"]
    latest = frags.groupBy(*keys).agg(F.max(F.struct(F.col("fetched").isNotNull(), "fetched", "page_id")).alias("last"))
    return frags.join(latest.select(*keys, F.col("last.page_id").alias("page_id")), [*keys, "page_id"], "left_semi")


def _part(frags: DataFrame, section: str, part: str) -> DataFrame:
    return frags.filter((F.col("section") == section) & (F.col("part") == part))


def _frags(captures: DataFrame, section: str) -> DataFrame:
    return intel_fragments(intel_pages(captures, [section]))


def _ids(with_kind: bool) -> list[str]:
    return ["page_id", "indicator"] + (["kind"] if with_kind else [])


def detections_from(frags: DataFrame, with_kind: bool = False) -> DataFrame:
    """Intelligence hits listed on main pages: source, find_time, type, ranked per page."""
    rows = F.transform("xmls", lambda x: F.struct(*[
        c.alias(n) for c, n in zip(_cells(x, 3), ("source", "find_time", "type"))]))
    kept = F.filter(rows, lambda r: ~((F.coalesce(r["source"], F.lit("")) == "")
                                      & (F.coalesce(r["find_time"], F.lit("")) == "")
                                      & (F.coalesce(r["type"], F.lit("")) == "")))
    out = _part(frags, "main", "hits").select(*_ids(with_kind),
                                              F.posexplode(kept).alias("pos0", "r"))
    return out.select(*_ids(with_kind), (F.col("pos0") + 1).alias("pos"),
                      "r.source", "r.find_time", "r.type")


def extract_detections(captures: DataFrame) -> DataFrame:
    return detections_from(_frags(captures, "main"))


SAMPLE_FIELDS = ("sha256", "family", "type", "rate", "analysis_time")


def samples_from(frags: DataFrame, with_kind: bool = False) -> DataFrame:
    """Related malware samples from samples pages: rows with exactly five cells."""
    five = F.filter("xmls", lambda x: xpath_int(x, "count(/*/td)") == 5)
    rows = F.transform(five, lambda x: F.struct(*[
        utrim(xpath_string(x, f"/*/td[{i}]")).alias(n)
        for i, n in enumerate(SAMPLE_FIELDS, start=1)]))
    out = (_part(frags, "samples", "rows").filter(~F.col("no_samples"))
           .select(*_ids(with_kind), F.posexplode(rows).alias("pos0", "r")))
    return out.select(*_ids(with_kind), (F.col("pos0") + 1).alias("pos"),
                      *[F.col(f"r.{n}").alias(n) for n in SAMPLE_FIELDS])


def extract_samples(captures: DataFrame) -> DataFrame:
    return samples_from(_frags(captures, "samples"))


def subdomains_from(frags: DataFrame, with_kind: bool = False) -> DataFrame:
    """Subdomains listed on subdomain pages, trimmed, empty cells skipped."""
    texts = F.filter(F.transform("xmls", lambda x: utrim(xpath_string(x, "/*"))),
                     lambda t: t != "")
    out = _part(frags, "subdomains", "cells").select(
        *_ids(with_kind), F.posexplode(texts).alias("pos0", "domain"))
    return out.select(*_ids(with_kind), (F.col("pos0") + 1).alias("pos"), "domain")


def extract_subdomains(captures: DataFrame) -> DataFrame:
    return subdomains_from(_frags(captures, "subdomains"))


def related_domains_from(frags: DataFrame) -> DataFrame:
    """(page_id, indicator, relation, pos, domain): co-hosted domains listed on main pages
    and subdomains from subdomain pages, stripped, empty cells skipped."""
    texts = F.filter(F.transform("xmls", lambda x: utrim(xpath_string(x, "/*"))),
                     lambda t: t != "")
    cells = frags.filter(((F.col("section") == "main") & (F.col("part") == "cohosted"))
                         | ((F.col("section") == "subdomains") & (F.col("part") == "cells")))
    out = cells.select("page_id", "indicator",
                       F.when(F.col("section") == "main", F.lit("cohosted"))
                       .otherwise(F.lit("subdomain")).alias("relation"),
                       F.posexplode(texts).alias("pos0", "domain"))
    return out.select("page_id", "indicator", "relation", (F.col("pos0") + 1).alias("pos"),
                      "domain")


def extract_related_domains(captures: DataFrame) -> DataFrame:
    return related_domains_from(intel_fragments(intel_pages(captures, ["main", "subdomains"])))


def indicators_from(frags: DataFrame) -> DataFrame:
    """Brief of each main page, its lookup token, and which section markers it shows."""
    briefs = F.filter("xmls", lambda x: F.call_function(
        "xpath_boolean", x, F.lit("/table[contains(concat(' ', @class, ' '), ' res_brief ')]")))
    x = F.try_element_at(briefs, F.lit(1))

    def cell(i: int) -> Column:
        return utrim(xpath_string(x, f"/*/tr[1]/td[{i}]"))
    none = F.lit(None).cast("string")
    tags = F.when(x.isNotNull(), xpath_list(x, "/*/tr[1]/td[4]/span/text()"))
    ip_brief = F.struct(
        cell(1).alias("ip"), cell(2).alias("address"),
        F.regexp_replace(cell(3), r"\s+", " ").alias("asn"),
        tags.alias("tags"), none.alias("domain_provider"), none.alias("domain_server"),
        none.alias("rank"))
    domain_brief = F.struct(
        none.alias("ip"), none.alias("address"), none.alias("asn"), tags.alias("tags"),
        cell(1).alias("domain_provider"), cell(2).alias("domain_server"), cell(3).alias("rank"))
    base = F.when(x.isNull(), F.lit(None)).when(F.col("kind") == "ip", ip_brief).otherwise(domain_brief)
    return _part(frags, "main", "brief").select(
        "page_id", "indicator", "kind", "token", F.col("markers").alias("sections"),
        base.alias("base"))


def extract_indicators(captures: DataFrame) -> DataFrame:
    return indicators_from(_frags(captures, "main"))


def dns_history_from(frags: DataFrame, with_kind: bool = False) -> tuple[DataFrame, DataFrame]:
    """Past IPs of domains (time, ips, country, province) and past domains of IPs (time, domain)."""
    hist = frags.filter(F.col("section") == "history")
    rows = hist.select(*_ids(with_kind), "part", F.posexplode("xmls").alias("pos0", "x"))
    nodes = xpath_list(F.col("x"), "/*/td[1]/text()")

    def node(i: int) -> Column:
        return utrim(F.try_element_at(nodes, F.lit(i)))
    past_ips = (rows.filter(F.col("part") == "ips")
                .select(*_ids(with_kind), (F.col("pos0") + 1).alias("pos"),
                        node(1).alias("time"), node(2).alias("ips"),
                        node(4).alias("country"), node(5).alias("province")))
    past_domains = (rows.filter(F.col("part") == "domains")
                    .select(*_ids(with_kind), (F.col("pos0") + 1).alias("pos"),
                            utrim(xpath_string(F.col("x"), "/*/td[1]")).alias("time"),
                            utrim(xpath_string(F.col("x"), "/*/td[2]")).alias("domain")))
    return past_ips, past_domains


def extract_dns_history(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    return dns_history_from(_frags(captures, "history"))


WHOIS_FIELDS = ("registrar", "institution", "email", "address", "phone", "re_time", "over_time",
                "update_time", "provider", "server")


def whois_from(frags: DataFrame, with_kind: bool = False) -> DataFrame:
    """Current WHOIS registration from main pages: ten positional values, not stripped.

    With more than ten values, the second is dropped first. Pages with fewer
    than ten values give a null ``current``.
    """
    x = F.try_element_at("xmls", F.lit(1))
    values = xpath_list(x, "/*//tr/td[2]/text()")
    trimmed = F.when(F.size(values) > 10, F.filter(values, lambda v, i: i != 1)).otherwise(values)
    current = F.when(F.size(trimmed) >= 10, F.struct(*[
        F.get(trimmed, i).alias(n) for i, n in enumerate(WHOIS_FIELDS)]))
    return (_part(frags, "main", "whois").filter(F.size("xmls") > 0)
            .select(*_ids(with_kind), current.alias("current")))


def extract_whois(captures: DataFrame) -> DataFrame:
    return whois_from(_frags(captures, "main"))


def whois_history_from(frags: DataFrame, with_kind: bool = False) -> DataFrame:
    """Past WHOIS registrations: date and messages (own text, then p texts, then p/span texts)."""
    rows = _part(frags, "whois_history", "rows").select(
        *_ids(with_kind), F.posexplode("xmls").alias("pos0", "x"))
    parts = F.concat(xpath_list(F.col("x"), "/*/td[2]/text()"),
                     xpath_list(F.col("x"), "/*/td[2]/p/text()"),
                     xpath_list(F.col("x"), "/*/td[2]/p/span/text()"))
    return rows.select(*_ids(with_kind), (F.col("pos0") + 1).alias("pos"),
                       utrim(xpath_string(F.col("x"), "/*/td[1]")).alias("date"),
                       F.transform(parts, lambda t: utrim(t)).alias("message"))


def extract_whois_history(captures: DataFrame) -> DataFrame:
    return whois_history_from(_frags(captures, "whois_history"))


def addresses_from(frags: DataFrame) -> DataFrame:
    """Current IP, address and ASN of indicators from their address pages."""
    x = F.try_element_at("xmls", F.lit(1))
    return _part(frags, "address", "addr").select(
        "page_id", "indicator", "kind",
        F.when(x.isNotNull(), utrim(xpath_string(x, "/*/td[1]"))).alias("ip"),
        F.when(x.isNotNull(), utrim(xpath_string(x, "/*/td[2]"))).alias("address"),
        "asn")


# Tables that name domains and IPs seen together, wherever they stand on a page.
SIGHTING_PARTS = {"past_domains": ".//table[@id='his_domain_table']//tr",
                  "past_ips": ".//table[@id='his_table']//tr",
                  "hosted": ".//table[@id='share_domain_table']//a",
                  "address": ".//table[@id='ip_address_table']//tr"}


def sightings(captures: DataFrame) -> DataFrame:
    """Every domain and IP that usable intel pages show together, older captures included.

    Returns ``kind`` and ``indicator`` of the page, ``other``, the name it lists, and ``day`` when
    they were seen together: the date in the row, or that of the capture for tables
    without dates. Names are trimmed and lower-cased. A page that lists none gives one
    row without ``other``, so that its indicator isn't lost.
    """
    pages = intel_pages(captures)
    frags = fragment_arrays(pages, SIGHTING_PARTS, carry=("kind", "indicator", "fetched"))
    captured = F.to_date(F.timestamp_micros("fetched"))

    def seen(x: Column) -> Column:
        part, first = F.col("part"), xpath_list(x, "/*/td[1]/text()")
        name = (F.when(part == "past_domains", xpath_string(x, "/*/td[2]"))
                .when(part == "past_ips", F.get(first, F.lit(1)))
                .when(part == "hosted", xpath_string(x, "/*")).otherwise(xpath_string(x, "/*/td[1]")))
        day = (F.when(part == "past_domains", text_date(utrim(xpath_string(x, "/*/td[1]"))))
               .when(part == "past_ips", text_date(utrim(F.get(first, F.lit(0))))).otherwise(captured))
        return F.struct(F.lower(utrim(name)).alias("other"), day.alias("day"))

    named = F.filter(F.transform("xmls", seen), lambda s: F.coalesce(s["other"], F.lit("")) != "")
    return frags.select("kind", F.lower(utrim(F.col("indicator"))).alias("indicator"),
                        F.inline_outer(named)).distinct()


def infrastructure_links(captures: DataFrame) -> DataFrame:
    """Links between indicators that intel pages show together (``a``, ``b``); ``b`` is null for one without any."""
    return sightings(captures).select(F.col("indicator").alias("a"), F.col("other").alias("b")).distinct()


def infrastructure_clusters(links: DataFrame) -> DataFrame:
    """The cluster of each indicator in ``links`` (``a``, ``b``), links counting both ways.

    A cluster is named after its smallest member; ``members`` is its size. A name that
    many others share is a hub, not a special case: rounds tie neighbours to the smallest
    one instead of pairing them, however long a chain of links is.
    """
    tied = connected_components(links.dropna())
    every = links.select(F.explode(F.array("a", "b")).alias("indicator")).dropna().distinct()
    clusters = (every.join(tied, F.col("indicator") == F.col("node"), "left")
                .select("indicator", F.coalesce("component", "indicator").alias("cluster")))
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("members"))
    return clusters.join(sizes, "cluster").select("indicator", "cluster", "members")


def passive_dns(captures: DataFrame) -> DataFrame:
    """When each domain was first and last seen on each IP, and whether pages of both show it."""
    is_ip = F.col("kind") == "ip"
    pairs = sightings(captures).filter("other IS NOT NULL").select(
        F.when(is_ip, F.col("other")).otherwise(F.col("indicator")).alias("domain"),
        F.when(is_ip, F.col("indicator")).otherwise(F.col("other")).alias("ip"), "day", "kind")
    return pairs.groupBy("domain", "ip").agg(
        F.min("day").alias("first_seen"), F.max("day").alias("last_seen"),
        (F.min("kind") != F.max("kind")).alias("confirmed"))


def threats_by_network(profiles: DataFrame) -> DataFrame:
    """Indicators and detections per autonomous system that profiles name, with its holders' names."""
    number, holder = (F.regexp_extract("base.asn", r"^AS([0-9]+)(.*)$", i) for i in (1, 2))
    rows = profiles.filter(number != "").select(
        F.concat(F.lit("AS"), number).alias("asn"), F.nullif(utrim(holder), F.lit("")).alias("holder"), "kind",
        F.when(F.col("threat.detections").isNotNull(), F.size("threat.detections")).otherwise(0).alias("hits"))
    return rows.groupBy("asn").agg(
        F.array_sort(F.collect_set("holder")).alias("holders"), F.count_if(F.col("kind") == "ip").alias("ips"),
        F.count_if(F.col("kind") == "domain").alias("domains"),
        F.sum("hits").alias("detections"))
