"""Jobs over the captured-page table and the site and seed configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestry.operators import captures as cap
from harvestry.operators import seeds
from harvestry.plans.common import SQL_WS, tables, write_table
from harvestry.sources.tables import read_table

_HOST = (r"nullif(lower(regexp_extract({x}, "
         r"'^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^:/?#]*)', 1)), '')")


def _host(x: str) -> str:
    return _HOST.format(x=x)


def load_captures(spark: SparkSession, root: str) -> DataFrame:
    """Captured pages read with the declared schema, defaults applied, unusable rows set aside."""
    pages, rejects = cap.load_captures(read_table(spark, root, "captures"))
    write_table(spark, rejects, "capture_rejects")
    return pages


LOAD_CAPTURES_SQL = """
SELECT page_id, url, coalesce(request_url, url) AS request_url, status, fetched_at, html,
       page_id AS seq
FROM captures WHERE url IS NOT NULL AND html IS NOT NULL
"""


def capture_health_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Per host: pages, errors, unknown statuses, truncated bodies, urls, latest capture."""
    return cap.capture_health(tables(spark, root).captures)


CAPTURE_HEALTH_BY_HOST_SQL = f"""
SELECT {_host('url')} AS host, count(*) AS pages,
       count(*) FILTER (WHERE status >= 400) AS errors,
       count(*) FILTER (WHERE status IS NULL) AS unknown,
       count(*) FILTER (WHERE NOT suffix(lower(regexp_replace(html, '{SQL_WS}+$', '')),
                                         '</html>')) AS truncated,
       count(DISTINCT url) AS urls, max(fetched_at) AS last_fetched
FROM captures GROUP BY 1
"""


def recapture_changes(spark: SparkSession, root: str) -> DataFrame:
    """Addresses captured more than once and whether their content changed."""
    return cap.recapture_changes(tables(spark, root).captures)


RECAPTURE_CHANGES_SQL = """
SELECT url, count(*) AS captures, count(DISTINCT html) AS bodies,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
       count(DISTINCT html) > 1 AS changed
FROM captures GROUP BY url HAVING count(*) >= 2
"""


def redirect_map(spark: SparkSession, root: str) -> DataFrame:
    """Requested addresses and where they redirected."""
    return cap.redirect_map(tables(spark, root).captures)


REDIRECT_MAP_SQL = r"""
SELECT request_url, url, count(*) AS captures,
       lower(regexp_extract(request_url, '(?i)^(https?)://', 1)) <> ''
       AND lower(regexp_extract(url, '(?i)^(https?)://', 1)) <> ''
       AND lower(regexp_extract(request_url, '(?i)^(https?)://', 1))
           <> lower(regexp_extract(url, '(?i)^(https?)://', 1))
       AND regexp_replace(request_url, '(?i)^(https?)://', '')
           = regexp_replace(url, '(?i)^(https?)://', '') AS scheme_only
FROM captures WHERE request_url IS NOT NULL AND request_url <> url
GROUP BY request_url, url
"""


def latest_intel_sections(spark: SparkSession, root: str) -> DataFrame:
    """The latest capture of each indicator page and section, written as a new snapshot."""
    return write_table(spark, cap.latest_sections(tables(spark, root).captures), "intel_sections")


LATEST_INTEL_SECTIONS_SQL = r"""
WITH s AS (
  SELECT regexp_extract(url, '^https://intel\.example\.io/(ip|domain)/([^/?#]+)(?:/([^/?#]+))?$', 1) AS kind,
         regexp_extract(url, '^https://intel\.example\.io/(ip|domain)/([^/?#]+)(?:/([^/?#]+))?$', 2) AS indicator,
         coalesce(nullif(regexp_extract(url, '^https://intel\.example\.io/(ip|domain)/([^/?#]+)(?:/([^/?#]+))?$', 3), ''), 'main') AS section,
         page_id, fetched_at, status
  FROM captures
  WHERE regexp_matches(url, '^https://intel\.example\.io/(ip|domain)/([^/?#]+)(?:/([^/?#]+))?$'))
SELECT kind, indicator, section, page_id, fetched_at, status FROM s
QUALIFY row_number() OVER (PARTITION BY kind, indicator, section
                           ORDER BY fetched_at DESC NULLS LAST, page_id DESC) = 1
"""


def indicator_seed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct indicator keys and kinds from the seed lines."""
    return seeds.indicator_keys(tables(spark, root).indicator_list)


INDICATOR_SEED_KEYS_SQL = rf"""
WITH t AS (
  SELECT regexp_replace(line, '^{SQL_WS}+|{SQL_WS}+$', '', 'g') AS line FROM indicator_list),
k AS (
  SELECT line,
    regexp_extract(line, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*/(ip|domain)/([^/?#]+)/?(?:[?#].*)?$', 1) AS pk,
    regexp_extract(line, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*/(ip|domain)/([^/?#]+)/?(?:[?#].*)?$', 2) AS pv,
    regexp_matches(line, '[?&]q=([^&#]*)') AS has_q,
    url_decode(regexp_extract(line, '[?&]q=([^&#]*)', 1)) AS qv
  FROM t WHERE line <> ''),
r AS (
  SELECT CASE WHEN pk <> '' THEN pv WHEN has_q THEN qv END AS indicator,
         CASE WHEN pk <> '' THEN pk
              WHEN has_q THEN CASE WHEN regexp_full_match(qv, '[0-9]{{1,3}}(\.[0-9]{{1,3}}){{3}}')
                                   THEN 'ip' ELSE 'domain' END END AS kind
  FROM k)
SELECT indicator, kind, count(*) AS lines FROM r WHERE indicator IS NOT NULL GROUP BY ALL
"""


def expand_seeds(spark: SparkSession, root: str) -> DataFrame:
    """One row per site and seed address, with the seed's host."""
    t = tables(spark, root)
    return seeds.expand_seeds(t.generic_sites, t.site_recipes)


EXPAND_SEEDS_SQL = rf"""
WITH g AS (
  SELECT normal_id AS site_id,
         regexp_replace(unnest(string_split(domain, ',')), '^{SQL_WS}+|{SQL_WS}+$', '', 'g') AS seed_url
  FROM generic_sites),
r AS (
  SELECT site_id, regexp_replace(u, '^{SQL_WS}+|{SQL_WS}+$', '', 'g') AS seed_url
  FROM (SELECT site_id, unnest(start_urls) AS u FROM site_recipes) WHERE u IS NOT NULL),
a AS (SELECT * FROM g WHERE seed_url <> '' UNION SELECT * FROM r)
SELECT site_id, seed_url,
       CASE WHEN lower(regexp_extract(seed_url, '^([A-Za-z][A-Za-z0-9+.\-]*):', 1)) IN ('http', 'https')
            THEN {_host('seed_url')} END AS host
FROM a
"""
