"""Nested threat profiles from the per-section extracts.

Every section is reduced to one array per (kind, indicator), ordered by
``pos`` (the rows of one indicator's page, a bounded group), and the sections
are joined on that key. Only the latest capture of each (kind, indicator, section)
counts, so recaptures replace older pages instead of duplicating rows. A
missing or empty section is null.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.operators import intel as I
from harvestry.operators.captures import latest_sections, usable
from harvestry.operators.seeds import indicator_keys


KEY = ["kind", "indicator"]


def _nest(df: DataFrame, fields: list[str], name: str) -> DataFrame:
    """(kind, indicator, name): each indicator's rows as an array ordered by pos; null when none."""
    return (df.groupBy(*KEY)
            .agg(F.array_sort(F.collect_list(F.struct("pos", *fields))).alias("__a"))
            .select(*KEY, F.transform("__a", lambda e: e.dropFields("pos")).alias(name)))


def latest_intel_fragments(captures: DataFrame) -> DataFrame:
    """Fragments of the latest capture of each (kind, indicator, section), from one parse.

    Error pages never stand in for an earlier good capture. Older captures are dropped before parsing, so each intel page is parsed
    once and only the pages that count are parsed at all.
    """
    captures = usable(captures)
    latest = latest_sections(captures).select("page_id")
    pages = I.intel_pages(captures).join(latest, "page_id", "left_semi")
    return I.intel_fragments(pages)


def enrich_from(frags: DataFrame) -> DataFrame:
    """Domains with their current IP, address and ASN, and the domains co-hosted on that IP.

    The ASN comes from the domain's address page, else from the IP's own
    main page. Co-hosted domains are the IP's past domains, whichever page
    arrived first.
    """
    domains = I.addresses_from(frags).filter(F.col("kind") == "domain")
    briefs = (I.indicators_from(frags).filter(F.col("kind") == "ip")
              .select(F.col("indicator").alias("ip"), F.col("base.asn").alias("ip_asn")))
    _, past_domains = I.dns_history_from(frags)
    cohosted = (past_domains.groupBy(F.col("indicator").alias("ip"))
                .agg(F.array_sort(F.collect_list(F.struct("pos", "domain"))).alias("__d"))
                .select("ip", F.transform("__d", lambda e: e["domain"]).alias("cohosted")))
    return (domains.select(F.col("indicator").alias("domain"), "ip", "address", "asn")
            .join(briefs, "ip", "left").join(cohosted, "ip", "left")
            .select("domain", "ip", "address", F.coalesce("asn", "ip_asn").alias("asn"),
                    "cohosted"))


def enrich_domains(captures: DataFrame) -> DataFrame:
    return enrich_from(latest_intel_fragments(captures))


def profiles_from(frags: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """One nested profile per (kind, indicator); with seed ``lines``, one per seeded key.

    A seeded key gets the kind of its captured pages (a key filed under the
    wrong kind in the seeds still finds its pages), else the seed's kind; a
    key captured under both kinds has one profile per kind.
    """
    base = I.indicators_from(frags).select(*KEY, "token", "base")
    detections = _nest(I.detections_from(frags, True), ["source", "find_time", "type"],
                       "detections")
    samples = _nest(I.samples_from(frags, True), list(I.SAMPLE_FIELDS), "samples")
    past_ips, past_domains = I.dns_history_from(frags, True)
    ips = _nest(past_ips, ["time", "ips", "country", "province"], "past_ips")
    doms = _nest(past_domains, ["time", "domain"], "past_domains")
    subs = _nest(I.subdomains_from(frags, True), ["domain"], "subs")
    whois = I.whois_from(frags, True).select(*KEY, "current")
    history = _nest(I.whois_history_from(frags, True), ["date", "message"], "history")
    enriched = enrich_from(frags).select(F.lit("domain").alias("kind"), F.col("domain").alias("indicator"), "cohosted",
                                         F.struct("ip", "address", "asn").alias("host"))

    page_keys = frags.select(*KEY).dropDuplicates(KEY)
    if seeds is not None:
        keys = indicator_keys(seeds).groupBy("indicator").agg(F.min("kind").alias("seed_kind"))
        spine = (keys.join(page_keys, "indicator", "left")
                 .select(F.coalesce("kind", "seed_kind").alias("kind"), "indicator"))
    else:
        spine = page_keys
    joined = spine.join(base, KEY, "left")
    for part in (detections, samples, ips, doms, subs, whois, history, enriched):
        joined = joined.join(part, KEY, "left")
    # What a domain's own brief lacks comes from its address page and the page of its IP.
    base, host = F.col("base"), F.col("host")
    base = F.when(host.isNull() | base.isNull(), base).otherwise(functools.reduce(
        lambda b, c: b.withField(c, F.coalesce(base[c], host[c])), ("ip", "address", "asn"), base))
    return joined.select(
        F.sha2(F.concat_ws("/", "kind", "indicator"), 256).alias("profile_id"),
        "indicator", "kind", "token", base.alias("base"),
        F.when(F.col("detections").isNotNull() | F.col("samples").isNotNull(),
               F.struct("detections", "samples")).alias("threat"),
        F.when(F.col("cohosted").isNotNull() | F.col("past_domains").isNotNull()
               | F.col("past_ips").isNotNull(),
               F.struct("cohosted", "past_domains", "past_ips")).alias("dns"),
        F.transform("subs", lambda e: e["domain"]).alias("subdomains"),
        F.when(F.col("current").isNotNull() | F.col("history").isNotNull(),
               F.struct("current", "history")).alias("whois"))


def assemble_profiles(captures: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """Profiles from captured pages: one parse of the latest intel pages, then nesting."""
    return profiles_from(latest_intel_fragments(captures), seeds)
