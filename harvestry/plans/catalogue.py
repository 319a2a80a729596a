"""Software catalogue jobs over the rows the download extractors emitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestry.operators import software
from harvestry.operators.keys import append_new
from harvestry.plans.common import sql_blank, sql_decimal, sql_first, sql_trim, tables, write_table
from harvestry.session import new_table_path


def quarantine_software(spark: SparkSession, root: str) -> DataFrame:
    """Extracted software rows without a usable name, with the reason.

    Valid rows are written onward; the rejects table is written and returned.
    """
    valid, rejects = software.quarantine_software(tables(spark, root).software_found)
    write_table(spark, valid, "software_valid")
    return write_table(spark, rejects, "software_rejects")


QUARANTINE_SOFTWARE_SQL = f"""
SELECT seq, site_id, 'empty name' AS reason FROM software_found WHERE {sql_blank('name')}
"""


def append_to_catalogue(spark: SparkSession, rows: DataFrame, catalogue_path: str) -> DataFrame:
    """Quarantine blank names, then insert rows whose (name, version) the catalogue lacks.

    Returns the inserted rows; running again on the same rows inserts none.
    """
    valid, rejects = software.quarantine_software(rows)
    write_table(spark, rejects, "software_rejects")
    batch = valid.select(*software.CATALOGUE_COLUMNS)
    return append_new(spark, batch, catalogue_path, software.CATALOGUE_KEY)


def append_new_software(spark: SparkSession, root: str) -> DataFrame:
    """Insert extracted software rows into a new, empty catalogue; first arrival per key wins."""
    path = new_table_path(spark, "catalogue")
    return append_to_catalogue(spark, tables(spark, root).software_found, path)


APPEND_NEW_SOFTWARE_SQL = f"""
SELECT seq, site_id, name, version, vendor, download_url, seen_at
FROM software_found WHERE NOT {sql_blank('name')}
QUALIFY row_number() OVER (PARTITION BY name, version ORDER BY seq) = 1
"""


def software_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per trimmed software name: versions, sites, rows and when last seen."""
    return software.software_versions(tables(spark, root).software_found)


SOFTWARE_VERSIONS_SQL = f"""
SELECT {sql_trim('name')} AS name,
       count(DISTINCT CASE WHEN version <> '' THEN version END) AS versions,
       count(DISTINCT site_id) AS sites, count(*) AS rows, max(seen_at) AS last_seen
FROM software_found WHERE NOT {sql_blank('name')} GROUP BY 1
"""


def shared_software_names(spark: SparkSession, root: str) -> DataFrame:
    """Software names offered by two or more sites."""
    return software.shared_names(tables(spark, root).software_found)


SHARED_SOFTWARE_NAMES_SQL = f"""
SELECT {sql_trim('name')} AS name, count(DISTINCT site_id) AS sites,
       count(DISTINCT vendor) AS vendors
FROM software_found WHERE NOT {sql_blank('name')} GROUP BY 1 HAVING count(DISTINCT site_id) >= 2
"""


def vulnerable_software(spark: SparkSession, root: str) -> DataFrame:
    """Catalogued software that known CVEs affect, for certain or possibly."""
    t = tables(spark, root)
    return software.vulnerable_software(t.software_found, t.cve_feed)


_VERSION = "nullif(regexp_replace(lower({}), '^v', ''), '')"

VULNERABLE_SOFTWARE_SQL = f"""
WITH e AS (SELECT DISTINCT lower({sql_trim('name')}) AS name, {_VERSION.format(sql_trim('version'))} AS version
           FROM software_found WHERE NOT {sql_blank('name')}),
c AS (SELECT cve, product_lines,
             CASE WHEN NOT (coalesce(cvss.severity = '未评级', false) OR {sql_blank('cvss.base_score')})
                  THEN {sql_decimal('cvss.base_score')} END AS score
      FROM ({sql_first('cve_feed', 'cve', f"NOT {sql_blank('cve')}")})),
f AS (SELECT cve, score, string_split(unnest(product_lines), ':') AS f FROM c),
p AS (SELECT cve, score, lower({sql_trim("replace(f[4], '_', ' ')")}) AS name,
             {_VERSION.format(sql_trim('f[5]'))} AS version
      FROM f WHERE len(f) >= 4),
m AS (SELECT e.name, e.version, cve, max(score) AS score, bool_or(coalesce(p.version = e.version, false)) AS certain,
             bool_or(p.version IS NULL OR e.version IS NULL) AS possible
      FROM e JOIN p ON p.name = e.name AND p.name != '' GROUP BY ALL)
SELECT name, version, count(*) FILTER (certain) AS cves, count(*) FILTER (possible AND NOT certain) AS possible_cves,
       max(score) FILTER (certain) AS worst_score
FROM m WHERE certain OR possible GROUP BY ALL
"""
