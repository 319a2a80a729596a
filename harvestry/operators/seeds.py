"""Start addresses of crawls and threat-intelligence lookups.

Generic sites store their seeds as one comma-separated text; vendor recipes as
an array. The indicator seed file holds one lookup address per line, either
``/ip/<x>`` and ``/domain/<x>`` pages or ``query?q=<key>`` searches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.functions.text import utrim
from harvestry.functions.urls import web_host

# Path /ip/<x> or /domain/<x> of an absolute address.
KIND_PATH_RE = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*/(ip|domain)/([^/?#]+)/?(?:[?#].*)?$"
QUERY_Q_RE = r"[?&]q=([^&#]*)"
IPV4_RE = r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"


def generic_seeds(sites: DataFrame) -> DataFrame:
    """(site_id, seed_url) of generic sites: comma-separated, trimmed, empty parts dropped."""
    return (sites.select(F.col("normal_id").alias("site_id"),
                         F.explode(F.split("domain", ",")).alias("part"))
            .select("site_id", utrim("part").alias("seed_url"))
            .filter(F.col("seed_url") != ""))


def recipe_seeds(recipes: DataFrame) -> DataFrame:
    """(site_id, seed_url) of vendor recipes, trimmed."""
    return (recipes.select("site_id", F.explode("start_urls").alias("u"))
            .filter(F.col("u").isNotNull())
            .select("site_id", utrim("u").alias("seed_url")))


def expand_seeds(sites: DataFrame, recipes: DataFrame) -> DataFrame:
    """One row per distinct (site_id, seed_url) with the seed's host for http(s) seeds."""
    both = generic_seeds(sites).unionByName(recipe_seeds(recipes)).dropDuplicates(
        ["site_id", "seed_url"])
    return both.withColumn("host", web_host("seed_url"))


def site_hosts(sites: DataFrame) -> DataFrame:
    """(normal_id, host): allowed hosts of generic sites, from their http(s) seeds."""
    return (generic_seeds(sites).select(F.col("site_id").alias("normal_id"),
                                        web_host("seed_url").alias("host"))
            .filter(F.col("host").isNotNull()).dropDuplicates(["normal_id", "host"]))


def indicator_keys(lines: DataFrame) -> DataFrame:
    """Distinct (indicator, kind) from seed lines, with the number of lines giving each."""
    t = lines.select(utrim("line").alias("line")).filter(F.col("line") != "")
    path_kind = F.regexp_extract("line", KIND_PATH_RE, 1)
    path_key = F.regexp_extract("line", KIND_PATH_RE, 2)
    q = F.regexp_extract("line", QUERY_Q_RE, 1)
    has_q = F.col("line").rlike(QUERY_Q_RE)
    q_key = F.try_url_decode(q)
    indicator = F.when(path_kind != "", path_key).when(has_q, q_key)
    kind = (F.when(path_kind != "", path_kind)
            .when(has_q, F.when(q_key.rlike(IPV4_RE), F.lit("ip")).otherwise(F.lit("domain"))))
    keyed = t.select(indicator.alias("indicator"), kind.alias("kind")).filter(
        F.col("indicator").isNotNull())
    return keyed.groupBy("indicator", "kind").agg(F.count(F.lit(1)).alias("lines"))
