"""Link-level jobs: installer discovery, crawl scope, reachability and link reports.

Links come from :mod:`harvestry.sources.pages` as (page_id, pos, url) rows.
Site configuration (generic sites, recipes) is a handful of rows; it is
broadcast only after its size is checked, and every other join is a keyed
shuffle that adaptive execution may still turn into a broadcast at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.functions.text import utrim
from harvestry.functions.urls import (is_installer, is_web, last_segment, url_host, web_host,
                                      without_fragment)
from harvestry.operators.captures import usable
from harvestry.operators.keys import checked_broadcast
from harvestry.operators.seeds import generic_seeds, site_hosts
from harvestry.session import new_table_path
from harvestry.sources.pages import anchor_rows, link_rows, link_rows_with_page, region_links

# Site configuration tables are broadcast when at most this many rows.
MAX_SITE_ROWS = 100_000
# Anchor texts of a listing's "next page" link.
NEXT_TEXTS = ("下一页", "Next")


def extract_links(captures: DataFrame, region: str | None = None) -> DataFrame:
    """Usable links of every capture with status 200 or unknown, or only those inside the elements at ``region``."""
    if region is None:
        return link_rows(usable(captures))
    return region_links(usable(captures), {"region": region}).select("page_id", "pos", "url")


# Where a CVE page lists official advice and other references.
REFERENCE_REGIONS = {"advice": ".//*[@id='officialref']", "reference": ".//*[@id='reference']"}


def cve_reference_links(captures: DataFrame) -> DataFrame:
    """Links of CVE pages by role: official ``advice`` or other ``reference``; repeats are kept."""
    pages = usable(captures).filter(F.col("html").contains("cve_id"))
    return region_links(pages, REFERENCE_REGIONS, "cve_id").select(
        "page_id", F.col("region").alias("role"), "pos", utrim("label").alias("cve"), F.col("href").alias("url"))


def split_downloads(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Installer links (with ``name``, the text after the last '/') and the remaining page edges."""
    software = links.filter(is_installer("url")).withColumn("name", last_segment("url"))
    edges = links.filter(~is_installer("url"))
    return software, edges


def allowed_hosts(sites: DataFrame) -> DataFrame:
    """(normal_id, hosts array) per generic site."""
    return site_hosts(sites).groupBy("normal_id").agg(F.collect_set("host").alias("hosts"))


def scoped_links(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """(normal_id, page_id, page_url, pos, url): links of generic-site pages that stay on an allowed host
    (or a subdomain), plus installers.

    A page is read once, however many sites share its host, and its links carry the sites.
    """
    owners = site_hosts(sites).join(allowed_hosts(sites), "normal_id").groupBy("host").agg(
        F.collect_list(F.struct("normal_id", "hosts")).alias("sites"))
    pages = (usable(captures).withColumn("host", url_host("url")).withColumn("page_url", F.col("url"))
             .join(checked_broadcast(owners, MAX_SITE_ROWS), "host"))
    links = link_rows(pages, ("page_url", "sites")).withColumn("site", F.explode("sites"))
    lh = web_host("url")
    on_site = F.exists("site.hosts", lambda h: (lh == h) | lh.endswith(F.concat(F.lit("."), h)))
    return (links.filter(F.coalesce(on_site, F.lit(False)) | is_installer("url"))
            .select("site.normal_id", "page_id", "page_url", "pos", "url"))


def links_in_scope(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """Links of generic-site pages that stay on an allowed host (or a subdomain), plus installers."""
    return scoped_links(captures, sites).select("normal_id", "page_id", "pos", "url")


def link_edges(scoped: DataFrame) -> DataFrame:
    """Distinct (src, dst) edges: from a captured page's url to its in-scope non-installer links."""
    return (scoped.filter(~is_installer("url"))
            .select(F.col("page_url").alias("src"), without_fragment("url").alias("dst")).distinct())


def crawl_frontier(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """Addresses that generic sites link to or start from, but that were never captured.

    Returns (normal_id, url, pages, seed): the number of different pages of the site that link to
    the address, and whether it is one of the site's start addresses. Pages are read
    once; captured addresses are taken off after the links are counted.
    """
    linked = scoped_links(captures, sites).filter(~is_installer("url")).select("normal_id", "url", "page_url", F.lit(False).alias("seed"))
    seeds = seed_urls(sites).select("normal_id", "url", F.lit(None).cast("string").alias("page_url"), F.lit(True).alias("seed"))
    wanted = (linked.union(seeds).withColumn("url", without_fragment("url")).groupBy("normal_id", "url")
              .agg(F.count_distinct("page_url").alias("pages"), F.max("seed").alias("seed")))
    captured = captures.select(F.explode(F.array("url", "request_url")).alias("url")).dropna()
    return wanted.join(captured, "url", "left_anti").select("normal_id", "url", "pages", "seed")


def _round(frontier: DataFrame, edges: DataFrame, visited: DataFrame, depth: int) -> DataFrame:
    """Addresses first reached at ``depth``: frontier successors the site has not visited."""
    return (frontier.join(edges, frontier["url"] == edges["src"])
            .select("normal_id", F.col("dst").alias("url"))
            .dropDuplicates(["normal_id", "url"])
            .join(visited.select("normal_id", "url"), ["normal_id", "url"], "left_anti")
            .withColumn("depth", F.lit(depth)))


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = new_table_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def reachable_pages(spark: SparkSession, seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Every address reachable from each site's seeds, with its fewest edges.

    Breadth-first over distinct (src, dst) edges, one round per depth; every
    round is stored in the shared folder before the next starts, so a lost
    executor costs at most one round, and cycles end because an address is
    visited once per site. The visited set is the union of the stored rounds,
    read back together, so no round rewrites what earlier rounds stored.
    """
    edges = _stored(spark, edges.select("src", "dst").dropDuplicates(["src", "dst"]), "reach_edges")
    start = (seeds.select("normal_id", "url", F.lit(0).alias("depth"))
             .dropDuplicates(["normal_id", "url"]))
    rounds = [new_table_path(spark, "reach_round")]
    start.write.parquet(rounds[0])
    frontier, depth = spark.read.parquet(rounds[0]), 0
    while True:
        depth += 1
        visited = spark.read.parquet(*rounds)
        path = new_table_path(spark, "reach_round")
        _round(frontier, edges, visited, depth).write.parquet(path)
        frontier = spark.read.parquet(path)
        if frontier.isEmpty():
            return visited
        rounds.append(path)


def seed_urls(sites: DataFrame) -> DataFrame:
    """(normal_id, url) of the http(s) seeds of generic sites."""
    return (generic_seeds(sites).filter(is_web("seed_url"))
            .select(F.col("site_id").alias("normal_id"), F.col("seed_url").alias("url")))


def link_degrees(captures: DataFrame) -> DataFrame:
    """Per page: links, distinct targets, and links leaving the page's host."""
    links = link_rows_with_page(usable(captures))
    offsite = F.coalesce(url_host("url") != url_host("page_url"), F.lit(True))
    return links.groupBy("page_id").agg(F.count(F.lit(1)).alias("links"),
                                        F.count_distinct("url").alias("targets"),
                                        F.count_if(offsite).alias("offsite"))


def broken_links(captures: DataFrame) -> DataFrame:
    """Links to addresses whose every capture returned an error status (400 or more)."""
    links = extract_links(captures).withColumn("url", without_fragment("url"))
    targets = (captures.groupBy("url")
               .agg(F.bool_and(F.coalesce(F.col("status") >= 400, F.lit(False))).alias("broken"),
                    F.max("status").alias("status"))
               .filter("broken").select("url", "status"))
    return links.join(targets, "url").select("page_id", "pos", "url", "status")


def installer_extension_mix(captures: DataFrame) -> DataFrame:
    software, _ = split_downloads(extract_links(captures))
    return (software.select(url_host("url").alias("host"),
                            F.substring("url", -4, 4).alias("extension"), "page_id")
            .groupBy("host", "extension")
            .agg(F.count(F.lit(1)).alias("links"), F.count_distinct("page_id").alias("pages")))


def approx_links_per_host(captures: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct link targets per linking host (HyperLogLog++)."""
    links = link_rows_with_page(usable(captures))
    return (links.select(url_host("page_url").alias("host"), "url")
            .groupBy("host").agg(F.approx_count_distinct("url", rsd).cast("double")
                                 .alias("approx_targets")))


def generic_installers(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """(normal_id, download_url, name, first_page_id) of installer links on generic-site pages."""
    return (scoped_links(captures, sites).filter(is_installer("url"))
            .groupBy("normal_id", F.col("url").alias("download_url"))
            .agg(F.min("page_id").alias("first_page_id"))
            .withColumn("name", last_segment("download_url"))
            .select("normal_id", "download_url", "name", "first_page_id"))


def recipe_domains(recipes: DataFrame) -> DataFrame:
    """(site_id, domain) of vendor recipes, lower-cased."""
    return (recipes.select("site_id", F.explode("domains").alias("domain"))
            .select("site_id", F.lower("domain").alias("domain"))
            .filter(F.col("domain").isNotNull()).dropDuplicates(["site_id", "domain"]))


def listing_pages(captures: DataFrame, recipes: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """(site_id, page_id, url, html) of usable captures whose host, without 'www.', is a recipe domain.

    ``carry`` names columns of the site's recipe to keep with each page.
    """
    domains = recipe_domains(recipes)
    if carry:
        domains = domains.join(recipes.select("site_id", *carry), "site_id")
    domains = checked_broadcast(domains, MAX_SITE_ROWS)
    host = F.regexp_replace(url_host("url"), r"^www\.", "")
    return (usable(captures).withColumn("domain", host).join(domains, "domain")
            .select("site_id", "page_id", "url", "html", *carry))


def pagination_edges(captures: DataFrame, recipes: DataFrame) -> DataFrame:
    """Each listing page's first "next page" link, resolved."""
    pages = listing_pages(captures, recipes)
    anchors = anchor_rows(pages.select("page_id", "url", "html"))
    nxt = (anchors.filter(utrim("text").isin(*NEXT_TEXTS))
           .groupBy("page_id").agg(F.min(F.struct("n", "url")).alias("first"))
           .select("page_id", F.col("first.url").alias("next_url")))
    return (pages.select("site_id", "page_id", "url").join(nxt, "page_id")
            .select("site_id", "page_id", "url", "next_url"))


def route_links(captures: DataFrame, recipes: DataFrame) -> DataFrame:
    """Label each vendor-site link with the first recipe rule whose ``allow`` regex matches.

    An empty or null ``allow`` matches every link. An unset ``follow`` is true
    only for rules that do not extract.
    """
    pages = listing_pages(captures, recipes)
    links = link_rows(pages, ("site_id",))
    rules = checked_broadcast(
        recipes.select("site_id", F.posexplode("rules").alias("rule_no0", "rule"))
        .select("site_id", (F.col("rule_no0") + 1).alias("rule_no"),
                F.col("rule.allow").alias("allow"),
                F.coalesce("rule.extract", F.lit(False)).alias("extract"),
                F.coalesce("rule.follow", ~F.coalesce("rule.extract", F.lit(False))).alias("follow")),
        MAX_SITE_ROWS)
    matches = F.coalesce(F.col("allow"), F.lit("")) == ""
    matched = (links.join(rules, "site_id")
               .filter(matches | F.expr("regexp_like(url, allow)")))
    first = matched.groupBy("site_id", "page_id", "pos", "url").agg(
        F.min(F.struct("rule_no", "follow", "extract")).alias("r"))
    return first.select("site_id", "page_id", "pos", "url", F.col("r.rule_no").alias("rule_no"),
                        F.col("r.follow").alias("follow"), F.col("r.extract").alias("extract"))
