"""Advisory jobs: feed records in, merged advisories, fact tables and reports out.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame. Jobs that the pipeline relies on downstream also write
their tables (valid rows, rejects, merged records) under the shared folder.

The ``*_SQL`` constants state in DuckDB SQL what the matching job returns over
the same tables registered as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.functions.text import decimal_value
from harvestry.operators import advisories as adv
from harvestry.operators import cve_ids, reports
from harvestry.operators.cvss import grade, vector_weights, word_weights
from harvestry.operators.products import (nest_record_products, product_rows, product_vendors)
from harvestry.plans import pipeline
from harvestry.plans.common import (sql_blank, sql_date, sql_decimal, sql_first, sql_trim,
                                    tables, write_table)
from harvestry.session import new_table_path
from harvestry.sources.exports import ADVISORY_EXPORT, advisories_from_export, parse_documents

# --------------------------------------------------------------------------
# Keyed selections and flags


def first_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Earliest record of each feed key in each advisory feed."""
    t = tables(spark, root)
    return adv.first_feed_records(t.cve_feed, t.cnvd_feed, t.cnnvd_feed)


FIRST_FEED_RECORDS_SQL = """
WITH f AS (
  SELECT 'cve' AS feed, seq, record_id, cve, cnvd, cnnvd FROM cve_feed
  UNION ALL SELECT 'cnvd', seq, record_id, cve, cnvd, cnnvd FROM cnvd_feed
  UNION ALL SELECT 'cnnvd', seq, record_id, cve, cnvd, cnnvd FROM cnnvd_feed)
SELECT feed, seq, record_id, cve, cnvd, cnnvd FROM f
QUALIFY row_number() OVER (PARTITION BY feed, cve, cnvd, cnnvd ORDER BY seq) = 1
"""


def ics_flag_by_id(spark: SparkSession, root: str) -> DataFrame:
    """First CNVD records flagged as industrial-control by the ICS list or at capture."""
    t = tables(spark, root)
    first = adv.first_records(t.cnvd_feed)
    return adv.flag_ics_by_id(first, t.ics_list).select("seq", "cnvd", "is_ics")


ICS_FLAG_BY_ID_SQL = """
WITH first AS (SELECT * FROM cnvd_feed
               QUALIFY row_number() OVER (PARTITION BY cve, cnvd, cnnvd ORDER BY seq) = 1)
SELECT seq, cnvd, coalesce(is_ics, false) OR cnvd IN (SELECT cnvd FROM ics_list) AS is_ics
FROM first
"""

# --------------------------------------------------------------------------
# Merge


def _merged(spark: SparkSession, root: str, outputs: list[str] | None = None) -> DataFrame:
    t = tables(spark, root)
    return adv.merge_advisories(t.cve_feed, t.cnvd_feed, t.cnnvd_feed, t.ics_list, outputs)


def merged_advisory_keys(spark: SparkSession, root: str) -> DataFrame:
    """One merged advisory per CVE id: cross-feed ids, ICS flag, type and graded score.

    Records whose score cannot be read are written to a rejects table with
    the reason; the merged table is written and returned.
    """
    merged = write_table(spark, _merged(spark, root, adv.KEY_OUTPUTS), "merged_all")
    valid, rejects = adv.split_unreadable(merged)
    write_table(spark, rejects, "merge_rejects")
    stored = write_table(spark, valid, "merged_advisories")
    return adv.merged_keys(stored)


_R = sql_first("cve_feed", "cve", f"NOT {sql_blank('cve')}")
_V = sql_first("cnvd_feed", "cve", f"NOT {sql_blank('cve')}")
_N = sql_first("cnnvd_feed", "cve", f"NOT {sql_blank('cve')}")

_MERGED_CTE = f"""
r AS ({_R}), v AS ({_V}), n AS ({_N}),
m AS (
  SELECT r.cve, v.cnvd,
         CASE WHEN r.cnnvd IS NULL OR r.cnnvd = '' THEN n.cnnvd ELSE r.cnnvd END AS cnnvd,
         (v.seq IS NOT NULL AND (coalesce(v.is_ics, false)
             OR coalesce(v.cnvd IN (SELECT cnvd FROM ics_list), false))) AS is_ics,
         CASE WHEN {sql_blank('n.vul_type')} THEN '其他' ELSE n.vul_type END AS vul_type,
         CASE WHEN r.cvss IS NOT NULL THEN r.cvss ELSE v.cvss END AS cv
  FROM r LEFT JOIN v USING (cve) LEFT JOIN n USING (cve)),
g AS (
  SELECT *, (cv IS NULL OR coalesce(struct_extract(cv, 'severity') = '未评级', false)
             OR {sql_blank("struct_extract(cv, 'base_score')")}) AS ungraded,
         {sql_decimal("struct_extract(cv, 'base_score')")} AS score
  FROM m)"""

MERGED_ADVISORY_KEYS_SQL = f"""
WITH {_MERGED_CTE}
SELECT cve, cnvd, cnnvd, is_ics, vul_type,
       CASE WHEN NOT ungraded THEN score END AS base_score,
       CASE WHEN ungraded THEN NULL WHEN score = 10 THEN '危急' WHEN score >= 7 THEN '高危'
            WHEN score >= 4 THEN '中危' ELSE '低危' END AS severity
FROM g WHERE ungraded OR score IS NOT NULL
"""


def merged_advisory_text(spark: SparkSession, root: str) -> DataFrame:
    """Name, description, dates and threat type of each merged CVE by feed precedence."""
    return adv.merged_text(_merged(spark, root, adv.TEXT_OUTPUTS))


MERGED_ADVISORY_TEXT_SQL = f"""
WITH r AS ({_R}), v AS ({_V}), n AS ({_N})
SELECT r.cve,
  CASE WHEN v.name <> '' THEN v.name WHEN n.name <> '' THEN n.name END AS name,
  CASE WHEN r.description <> '' THEN r.description WHEN n.description <> '' THEN n.description
       WHEN v.description <> '' THEN v.description END AS description,
  CASE WHEN {sql_blank('n.threat_type')} THEN NULL ELSE n.threat_type END AS threat_type,
  coalesce({sql_date('r.released')}, {sql_date('v.released')}, {sql_date('n.released')}) AS released,
  coalesce({sql_date('r.updated')}, {sql_date('v.updated')}, {sql_date('n.updated')}) AS updated
FROM r LEFT JOIN v USING (cve) LEFT JOIN n USING (cve)
"""


def backfill_cnvd_records(spark: SparkSession, root: str) -> DataFrame:
    """CNVD records the CVE-based merge did not absorb, to be added as their own advisories."""
    t = tables(spark, root)
    return adv.backfill_records(t.cve_feed, t.cnvd_feed, t.ics_list).select(
        "cnvd", "seq", "record_id", "cve", "is_ics")


_BACKFILL_CTE = f"""
v AS ({_V}),
absorbed AS (SELECT DISTINCT cnvd FROM v
             WHERE cve IN (SELECT cve FROM cve_feed WHERE NOT {sql_blank('cve')})),
bf AS (
  SELECT cnvd, seq, record_id, cve,
         coalesce(is_ics, false) OR coalesce(cnvd IN (SELECT cnvd FROM ics_list), false) AS is_ics
  FROM ({sql_first('cnvd_feed', 'cnvd', f"NOT {sql_blank('cnvd')}")})
  WHERE cnvd NOT IN (SELECT cnvd FROM absorbed))"""

BACKFILL_CNVD_RECORDS_SQL = f"""
WITH {_BACKFILL_CTE}
SELECT cnvd, seq, record_id, cve, is_ics FROM bf
"""


def conform_cnnvd_records(spark: SparkSession, root: str) -> DataFrame:
    """CNNVD records with blank types as null and date text as dates."""
    return adv.conform_records(tables(spark, root).cnnvd_feed).select(
        "seq", "cnnvd", "vul_type", "threat_type", "released", "updated")


CONFORM_CNNVD_RECORDS_SQL = f"""
SELECT seq, cnnvd,
  CASE WHEN {sql_blank('vul_type')} THEN NULL ELSE vul_type END AS vul_type,
  CASE WHEN {sql_blank('threat_type')} THEN NULL ELSE threat_type END AS threat_type,
  {sql_date('released')} AS released, {sql_date('updated')} AS updated
FROM cnnvd_feed
"""


def advisory_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """CVE-feed records the merge cannot use, one row per reason.

    Valid rows and rejects are both written; the rejects are returned.
    """
    valid, rejects = adv.quarantine_cve_feed(tables(spark, root).cve_feed)
    write_table(spark, valid, "cve_feed_valid")
    return write_table(spark, rejects, "cve_feed_rejects")


_BAD_SCORE = (f"(cvss IS NOT NULL AND coalesce(cvss.severity <> '未评级', true) "
              f"AND NOT {sql_blank('cvss.base_score')} AND {sql_decimal('cvss.base_score')} IS NULL)")

ADVISORY_QUARANTINE_SQL = f"""
SELECT seq, cve, 'empty id' AS reason FROM cve_feed WHERE {sql_blank('cve')}
UNION ALL
SELECT seq, cve, 'bad score' AS reason FROM cve_feed WHERE {_BAD_SCORE}
"""


def merge_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many CVE-feed rows the merge skipped, failed, merged, or found without id."""
    return adv.merge_audit(tables(spark, root).cve_feed)


MERGE_AUDIT_SQL = f"""
WITH o AS (
  SELECT CASE WHEN {sql_blank('cve')} THEN 'empty'
              WHEN seq > min(seq) OVER (PARTITION BY cve) THEN 'skipped'
              WHEN {_BAD_SCORE} THEN 'failed' ELSE 'merged' END AS outcome
  FROM cve_feed)
SELECT outcome, count(*) AS n FROM o GROUP BY outcome
"""


def stored_advisories(spark: SparkSession, root: str) -> DataFrame:
    """Advisories of the stored collection's export, in the flat feed layout; damaged lines are written aside."""
    lines = tables(spark, root).feed_exports.select("line_no", F.col("line").alias("text"))
    docs, rejects = parse_documents(lines, ADVISORY_EXPORT)
    write_table(spark, rejects, "export_rejects")
    return advisories_from_export(docs)


def merge_pending_advisories(spark: SparkSession, root: str) -> DataFrame:
    """Merged advisories of the CVEs that the exported store doesn't hold yet, added to a copy of it."""
    t = tables(spark, root)
    score = decimal_value("cvss.base_score")
    stored = stored_advisories(spark, root).filter("cve IS NOT NULL").select(
        "cve", "cnvd", "cnnvd", "is_ics", "vul_type", score.alias("base_score"), F.col("cvss.severity").alias("severity"))
    path = new_table_path(spark, "advisory_store")
    stored.write.parquet(path)
    added, _ = pipeline.merge_into_store(spark, t.cve_feed, t.cnvd_feed, t.cnnvd_feed, t.ics_list, path)
    return added


MERGE_PENDING_ADVISORIES_SQL = f"""
SELECT * FROM ({MERGED_ADVISORY_KEYS_SQL})
WHERE cve NOT IN (
  SELECT json_extract_string(line, '$.vulnerability.cve') FROM feed_exports
  WHERE json_valid(line) AND json_extract_string(line, '$.vulnerability.cve') IS NOT NULL)
"""


def advisory_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Feed records published again, and which fields changed between the first and the last."""
    t = tables(spark, root)
    return adv.advisory_revisions({"cve": t.cve_feed, "cnvd": t.cnvd_feed, "cnnvd": t.cnnvd_feed})


_REVISION_CHANGES = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in adv.ADVISORY_REVISION_FIELDS)
_ALL_RECORDS = " UNION ALL BY NAME ".join(f"SELECT '{f}' AS feed, * FROM {f}_feed" for f in ("cve", "cnvd", "cnnvd"))

ADVISORY_REVISIONS_SQL = f"""
WITH r AS ({_ALL_RECORDS}),
g AS (SELECT feed, cve, cnvd, cnnvd, min(seq) AS first_seq, max(seq) AS last_seq, count(*) - 1 AS revisions
      FROM r GROUP BY ALL HAVING count(*) > 1)
SELECT g.feed, first_seq, last_seq, g.cve, g.cnvd, g.cnnvd, revisions,
       list_filter([{_REVISION_CHANGES}], lambda x: x IS NOT NULL) AS changed
FROM g JOIN r a ON a.feed = g.feed AND a.seq = first_seq JOIN r b ON b.feed = g.feed AND b.seq = last_seq
"""


def advisory_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feeds into the advisory table, skipping CVEs merged before.

    Runs quarantine, merge and grading, appends only CVEs the table lacks,
    and returns the merged table with products nested by vendor.
    """
    from harvestry.plans.pipeline import merge_into_table
    from harvestry.session import new_table_path
    t = tables(spark, root)
    table = new_table_path(spark, "advisories")
    return merge_into_table(spark, t.cve_feed, t.cnvd_feed, t.cnnvd_feed, t.ics_list, table)


def advisory_backfill_and_flag(spark: SparkSession, root: str) -> DataFrame:
    """Add CNVD-only records, flag ICS records by vendor patterns, then repair CVE ids."""
    from harvestry.plans.pipeline import backfill_flag_repair
    t = tables(spark, root)
    return backfill_flag_repair(spark, t.cve_feed, t.cnvd_feed, t.cnnvd_feed, t.ics_list,
                                t.vendor_patterns)


# --------------------------------------------------------------------------
# CVE id repair


def _repaired(spark: SparkSession, root: str) -> DataFrame:
    return cve_ids.repair_cve_ids(tables(spark, root).cnvd_feed.select("seq", "cve"))


def cve_id_repair(spark: SparkSession, root: str) -> DataFrame:
    """Outcome and resulting id(s) of each CNVD record's CVE text."""
    return _repaired(spark, root).select("seq", "pos", "outcome", "cve")


CVE_ID_REPAIR_SQL = """
WITH c AS (
  SELECT seq, cve,
    list_transform(regexp_extract_all(cve, 'CVE *- *[0-9]{4} *- *[0-9]{4,}'),
                   lambda m: replace(m, ' ', '')) AS f1,
    regexp_extract_all(replace(cve, ' ', ''), 'CVE *- *[0-9]{4} *- *[0-9]{4,}') AS f2
  FROM cnvd_feed),
o AS (
  SELECT seq, cve, CASE WHEN len(f1) > 0 THEN f1 ELSE f2 END AS found FROM c),
k AS (
  SELECT seq, cve, found,
    CASE WHEN cve IS NULL OR cve = '' THEN 'missing'
         WHEN regexp_full_match(cve, 'CVE-[0-9]{4}-[0-9]{4,}') THEN 'canonical'
         WHEN regexp_full_match(cve, 'CVE [0-9]{4}-[0-9]{4,}') THEN 'repaired'
         WHEN coalesce(len(found), 0) = 0 THEN 'invalid' ELSE 'split' END AS outcome
  FROM o),
ids AS (
  SELECT seq, id, min(i) AS first_i FROM (
    SELECT seq, unnest(found) AS id, generate_subscripts(found, 1) AS i FROM k
    WHERE outcome = 'split') GROUP BY seq, id)
SELECT seq, CAST(1 AS INTEGER) AS pos, outcome,
       CASE outcome WHEN 'canonical' THEN cve WHEN 'repaired' THEN replace(cve, ' ', '-') END AS cve
FROM k WHERE outcome <> 'split'
UNION ALL
SELECT seq, CAST(row_number() OVER (PARTITION BY seq ORDER BY first_i) AS INTEGER) AS pos,
       'split' AS outcome, id AS cve
FROM ids
"""


def claim_split_ids(spark: SparkSession, root: str) -> DataFrame:
    """(seq, cve) after settling which record keeps each repaired or split-out id."""
    return cve_ids.claim_split_ids(_repaired(spark, root))


CLAIM_SPLIT_IDS_SQL = f"""
WITH rep AS ({CVE_ID_REPAIR_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cve ORDER BY
                               CASE WHEN outcome = 'split' THEN 1 ELSE 0 END, seq, pos) AS rk
  FROM rep WHERE cve IS NOT NULL),
winners AS (SELECT seq, cve FROM ranked WHERE rk = 1 AND outcome = 'split')
SELECT seq, cve FROM rep WHERE outcome IN ('canonical', 'repaired')
UNION ALL SELECT seq, cve FROM winners
UNION ALL SELECT DISTINCT seq, CAST(NULL AS VARCHAR) FROM rep
          WHERE outcome = 'split' AND seq NOT IN (SELECT seq FROM winners)
UNION ALL SELECT seq, CAST(NULL AS VARCHAR) FROM rep WHERE outcome IN ('missing', 'invalid')
"""


def repair_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per repair outcome: records in and rows out."""
    return cve_ids.repair_audit(_repaired(spark, root))


REPAIR_AUDIT_SQL = f"""
WITH rep AS ({CVE_ID_REPAIR_SQL})
SELECT outcome, count(DISTINCT seq) AS n_in, count(*) AS n_out FROM rep GROUP BY outcome
"""

# --------------------------------------------------------------------------
# Products


def cpe_products(spark: SparkSession, root: str) -> DataFrame:
    """Advisory-to-product facts from CVE-feed CPE lines."""
    return product_rows(tables(spark, root).cve_feed, "cve")


CPE_PRODUCTS_SQL = """
WITH e AS (
  SELECT seq, unnest(product_lines) AS l, generate_subscripts(product_lines, 1) AS pos
  FROM cve_feed),
f AS (SELECT seq, pos, string_split(l, ':') AS f FROM e WHERE l IS NOT NULL)
SELECT seq, CAST(pos AS INTEGER) AS pos, f[3] AS vendor, f[4] AS name,
       CASE WHEN len(f) >= 5 THEN f[5] END AS version, replace(f[2], '/', '') AS part
FROM f WHERE len(f) >= 4
"""


def cnvd_products(spark: SparkSession, root: str) -> DataFrame:
    """Advisory-to-product facts from CNVD product lines."""
    return product_rows(tables(spark, root).cnvd_feed, "cnvd")


CNVD_PRODUCTS_SQL = f"""
WITH e AS (
  SELECT seq, unnest(product_lines) AS l, generate_subscripts(product_lines, 1) AS pos
  FROM cnvd_feed),
t AS (SELECT seq, pos, string_split({sql_trim('l')}, ' ') AS tok FROM e
      WHERE l IS NOT NULL AND {sql_trim('l')} NOT IN ('', '暂无')),
u AS (SELECT seq, pos, tok, len(tok) AS n,
             len(tok) > 1 AND regexp_matches(tok[len(tok)], '[0-9]') AS has_version FROM t)
SELECT seq, CAST(pos AS INTEGER) AS pos, tok[1] AS vendor,
  CASE WHEN n = 1 THEN NULL
       WHEN has_version THEN array_to_string(tok[2:n - 1], ' ')
       ELSE array_to_string(tok[2:n], ' ') END AS name,
  CASE WHEN has_version THEN tok[n] END AS version
FROM u
"""


def cnnvd_products(spark: SparkSession, root: str) -> DataFrame:
    """Advisory-to-product facts from CNNVD product lines."""
    return product_rows(tables(spark, root).cnnvd_feed, "cnnvd")


CNNVD_PRODUCTS_SQL = f"""
WITH e AS (
  SELECT seq, unnest(product_lines) AS l, generate_subscripts(product_lines, 1) AS pos
  FROM cnnvd_feed),
f AS (SELECT seq, pos, string_split(l, ':') AS f FROM e
      WHERE NOT {sql_blank('l')} AND l NOT IN ('暂无', '暂无数据')),
w AS (SELECT seq, pos, f, regexp_split_to_array({sql_trim('f[1]')}, '[\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]+') AS words,
             {sql_trim('f[len(f)]')} AS last FROM f)
SELECT seq, CAST(pos AS INTEGER) AS pos, words[1] AS vendor, words[2] AS name,
       CASE WHEN len(f) >= 2 AND regexp_matches(last, '[0-9]') THEN last END AS version
FROM w
"""


def nest_cve_products(spark: SparkSession, root: str) -> DataFrame:
    """Each CVE record's products nested under their vendors, in line order."""
    return nest_record_products(tables(spark, root).cve_feed, "cve")


# --------------------------------------------------------------------------
# CVSS


def cve_cvss_weights(spark: SparkSession, root: str) -> DataFrame:
    """Six CVSS v2 weights from the CVE feed's labelled words."""
    cve = tables(spark, root).cve_feed.filter(F.col("cvss").isNotNull())
    return cve.select("seq", word_weights(F.col("cvss")).alias("w")).select("seq", "w.*")


def _w(word: str) -> str:
    return f"upper({sql_trim(f'cvss.{word}')})"


CVE_CVSS_WEIGHTS_SQL = f"""
SELECT seq,
  CASE WHEN {_w('access_vector')} LIKE '%LOCAL%' THEN 0.395
       WHEN {_w('access_vector')} IN ('ADJACENT NETWORK', 'ADJACENT_NETWORK') THEN 0.646
       WHEN {_w('access_vector')} = 'NETWORK' THEN 1.0 END::DOUBLE AS access_vector,
  CASE {_w('access_complexity')} WHEN 'HIGH' THEN 0.35 WHEN 'MEDIUM' THEN 0.61
       WHEN 'LOW' THEN 0.71 END::DOUBLE AS access_complexity,
  CASE WHEN {_w('authentication')} LIKE '%MULTIPLE%' THEN 0.45
       WHEN {_w('authentication')} LIKE '%SINGLE%' THEN 0.56
       WHEN {_w('authentication')} = 'NONE' THEN 0.704 END::DOUBLE AS authentication,
  CASE WHEN {_w('conf_impact')} LIKE '%NONE%' THEN 0.0 WHEN {_w('conf_impact')} LIKE '%PARTIAL%'
       THEN 0.275 WHEN {_w('conf_impact')} LIKE '%COMPLETE%' THEN 0.66 END::DOUBLE AS conf_impact,
  CASE WHEN {_w('integ_impact')} LIKE '%NONE%' THEN 0.0 WHEN {_w('integ_impact')} LIKE '%PARTIAL%'
       THEN 0.275 WHEN {_w('integ_impact')} LIKE '%COMPLETE%' THEN 0.66 END::DOUBLE AS integ_impact,
  CASE WHEN {_w('avail_impact')} LIKE '%NONE%' THEN 0.0 WHEN {_w('avail_impact')} LIKE '%PARTIAL%'
       THEN 0.275 WHEN {_w('avail_impact')} LIKE '%COMPLETE%' THEN 0.66 END::DOUBLE AS avail_impact
FROM cve_feed WHERE cvss IS NOT NULL
"""


def cnvd_cvss_weights(spark: SparkSession, root: str) -> DataFrame:
    """Six CVSS v2 weights from the CNVD feed's vector strings."""
    cnvd = tables(spark, root).cnvd_feed.filter(F.col("cvss").isNotNull())
    return cnvd.select("seq", vector_weights(F.col("cvss.vector")).alias("w")).select("seq", "w.*")


def _code(key: str) -> str:
    key_text = sql_trim("split_part(p, ':', 1)")
    part = (f"list_filter(string_split(cvss.vector, '/'), lambda p: "
            f"upper({key_text}) = '{key}' AND contains(p, ':'))[1]")
    code = f"regexp_replace({part}, '^[^:]*:', '')"
    return f"upper({sql_trim(code)})"


CNVD_CVSS_WEIGHTS_SQL = f"""
SELECT seq,
  CASE {_code('AV')} WHEN 'L' THEN 0.395 WHEN 'A' THEN 0.646 WHEN 'N' THEN 1.0 END::DOUBLE AS access_vector,
  CASE {_code('AC')} WHEN 'H' THEN 0.35 WHEN 'M' THEN 0.61 WHEN 'L' THEN 0.71 END::DOUBLE AS access_complexity,
  CASE {_code('AU')} WHEN 'M' THEN 0.45 WHEN 'S' THEN 0.56 WHEN 'N' THEN 0.704 END::DOUBLE AS authentication,
  CASE {_code('C')} WHEN 'N' THEN 0.0 WHEN 'P' THEN 0.275 WHEN 'C' THEN 0.66 END::DOUBLE AS conf_impact,
  CASE {_code('I')} WHEN 'N' THEN 0.0 WHEN 'P' THEN 0.275 WHEN 'C' THEN 0.66 END::DOUBLE AS integ_impact,
  CASE {_code('A')} WHEN 'N' THEN 0.0 WHEN 'P' THEN 0.275 WHEN 'C' THEN 0.66 END::DOUBLE AS avail_impact
FROM cnvd_feed WHERE cvss IS NOT NULL
"""


def grade_cve_severity(spark: SparkSession, root: str) -> DataFrame:
    """Typed base score and severity grade of each rated CVE-feed record."""
    cve = tables(spark, root).cve_feed.filter(F.col("cvss").isNotNull())
    return cve.select("seq", grade(F.col("cvss")).alias("g")).select("seq", "g.*")


GRADE_CVE_SEVERITY_SQL = f"""
WITH g AS (
  SELECT seq, (coalesce(cvss.severity = '未评级', false) OR {sql_blank('cvss.base_score')}) AS ungraded,
         {sql_decimal('cvss.base_score')} AS score
  FROM cve_feed WHERE cvss IS NOT NULL)
SELECT seq, CASE WHEN NOT ungraded THEN score END AS base_score,
  CASE WHEN ungraded OR score IS NULL THEN NULL WHEN score = 10 THEN '危急' WHEN score >= 7 THEN '高危'
       WHEN score >= 4 THEN '中危' ELSE '低危' END AS severity,
  ungraded OR score IS NOT NULL AS readable
FROM g
"""

# --------------------------------------------------------------------------
# Reports


def _report_set(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    outputs = ["cve", "cnvd", "is_ics", "vul_type", "vendors", "released", "cvss"]
    valid, _ = adv.split_unreadable(adv.merge_advisories(t.cve_feed, t.cnvd_feed, t.cnnvd_feed,
                                                         t.ics_list, outputs))
    backfill = adv.backfill_records(t.cve_feed, t.cnvd_feed, t.ics_list)
    return reports.report_set(valid, backfill)


def ics_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of industrial-control advisories."""
    return reports.ics_summary(_report_set(spark, root))


def ics_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Industrial-control advisories per vulnerability type."""
    return reports.ics_by_type(_report_set(spark, root))


def ics_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Industrial-control advisories per affected vendor, each record once per vendor."""
    return reports.ics_by_vendor(_report_set(spark, root))


_REPORT_CTE = f"""
keys AS ({MERGED_ADVISORY_KEYS_SQL}),
bfs AS ({BACKFILL_CNVD_RECORDS_SQL}),
cp AS ({CPE_PRODUCTS_SQL}),
vp AS ({CNVD_PRODUCTS_SQL}),
rr AS ({_R}),
rep AS (
  SELECT 'm' AS src, k.cve AS id, k.is_ics, k.vul_type FROM keys k
  UNION ALL SELECT 'b', cnvd, is_ics, CAST(NULL AS VARCHAR) FROM bfs),
rv AS (
  SELECT DISTINCT 'm' AS src, rr.cve AS id, cp.vendor FROM rr JOIN cp USING (seq)
  UNION SELECT DISTINCT 'b', bfs.cnvd, vp.vendor FROM bfs JOIN vp USING (seq)),
ics AS (SELECT * FROM rep WHERE is_ics),
iv AS (SELECT rv.* FROM rv JOIN ics USING (src, id))"""

ICS_SUMMARY_SQL = f"""
WITH {_REPORT_CTE}
SELECT (SELECT count(*) FROM ics) AS ics_records,
       (SELECT count(DISTINCT vul_type) + max(CASE WHEN vul_type IS NULL THEN 1 ELSE 0 END)
        FROM ics) AS types,
       (SELECT count(DISTINCT vendor) FROM iv) AS vendors,
       (SELECT count(*) FROM iv) AS vendor_links,
       (SELECT count(*) FROM ics WHERE NOT EXISTS (
          SELECT 1 FROM iv WHERE iv.src = ics.src AND iv.id = ics.id)) AS no_products
"""

ICS_BY_TYPE_SQL = f"""
WITH {_REPORT_CTE}
SELECT vul_type, count(*) AS n FROM ics GROUP BY vul_type
"""

ICS_BY_VENDOR_SQL = f"""
WITH {_REPORT_CTE}
SELECT vendor, count(*) AS n FROM iv GROUP BY vendor
"""


def ics_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Industrial-control advisories per release year, merged and back-filled records alike."""
    return reports.ics_by_year(_report_set(spark, root))


ICS_BY_YEAR_SQL = f"""
WITH keys AS ({MERGED_ADVISORY_KEYS_SQL}),
txt AS ({MERGED_ADVISORY_TEXT_SQL}),
bfs AS ({BACKFILL_CNVD_RECORDS_SQL}),
y AS (
  SELECT year(t.released) AS year FROM keys k JOIN txt t USING (cve) WHERE k.is_ics
  UNION ALL
  SELECT year({sql_date('f.released')}) FROM bfs b JOIN cnvd_feed f USING (seq) WHERE b.is_ics)
SELECT CAST(year AS INTEGER) AS year, count(*) AS n FROM y GROUP BY ALL
"""


def severity_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Merged advisories by release year and graded severity."""
    t = tables(spark, root)
    valid, _ = adv.split_unreadable(adv.merge_advisories(t.cve_feed, t.cnvd_feed, t.cnnvd_feed,
                                                         t.ics_list, ["cve", "released", "cvss"]))
    return reports.severity_by_year(valid)


SEVERITY_BY_YEAR_SQL = f"""
WITH k AS ({MERGED_ADVISORY_KEYS_SQL}), x AS ({MERGED_ADVISORY_TEXT_SQL})
SELECT CAST(year(x.released) AS INTEGER) AS year, k.severity, count(*) AS n
FROM k JOIN x USING (cve) GROUP BY ALL
"""


def vendor_cves_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Distinct CVE ids per CPE vendor and release year."""
    return reports.vendor_cves_by_year(tables(spark, root).cve_feed)


VENDOR_CVES_BY_YEAR_SQL = f"""
WITH cp AS ({CPE_PRODUCTS_SQL})
SELECT cp.vendor, CAST(year({sql_date('c.released')}) AS INTEGER) AS year,
       count(DISTINCT c.cve) AS cves
FROM cp JOIN cve_feed c USING (seq) WHERE NOT {sql_blank('c.cve')} GROUP BY ALL
"""


def top_vendors_by_advisories(spark: SparkSession, root: str) -> DataFrame:
    """The twenty CPE vendors named in the most distinct CVE ids."""
    return reports.top_vendors(tables(spark, root).cve_feed, 20)


TOP_VENDORS_BY_ADVISORIES_SQL = f"""
WITH cp AS ({CPE_PRODUCTS_SQL}),
c AS (SELECT cp.vendor, count(DISTINCT f.cve) AS cves FROM cp JOIN cve_feed f USING (seq)
      WHERE NOT {sql_blank('f.cve')} GROUP BY cp.vendor)
SELECT CAST(row_number() OVER (ORDER BY cves DESC, vendor ASC) AS INTEGER) AS rank, vendor, cves
FROM c ORDER BY rank LIMIT 20
"""


def approx_distinct_cves_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct CVE ids per CPE vendor (HyperLogLog++), for very large feeds."""
    return reports.approx_vendor_cves(tables(spark, root).cve_feed)


def vendor_pattern_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per ICS vendor pattern, the number of distinct CNVD product vendors it matches."""
    t = tables(spark, root)
    vendors = t.cnvd_feed.select(F.explode(product_vendors(F.col("product_lines"), "cnvd"))
                                 .alias("vendor"))
    return reports.pattern_hits(t.vendor_patterns, vendors)


VENDOR_PATTERN_HITS_SQL = f"""
WITH vp AS ({CNVD_PRODUCTS_SQL}),
v AS (SELECT DISTINCT vendor FROM vp WHERE vendor IS NOT NULL),
p AS (SELECT DISTINCT pattern FROM vendor_patterns WHERE NOT {sql_blank('pattern')})
SELECT p.pattern, count(v.vendor) AS vendors
FROM p LEFT JOIN v ON regexp_matches(v.vendor, p.pattern) GROUP BY p.pattern
"""


def feed_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct CVE ids per combination of feeds carrying them."""
    t = tables(spark, root)
    return adv.feed_coverage(t.cve_feed, t.cnvd_feed, t.cnnvd_feed)


FEED_COVERAGE_SQL = f"""
WITH ids AS (
  SELECT cve, true AS a, false AS b, false AS c FROM cve_feed WHERE NOT {sql_blank('cve')}
  UNION ALL SELECT cve, false, true, false FROM cnvd_feed WHERE NOT {sql_blank('cve')}
  UNION ALL SELECT cve, false, false, true FROM cnnvd_feed WHERE NOT {sql_blank('cve')}),
per AS (SELECT cve, bool_or(a) AS in_cve, bool_or(b) AS in_cnvd, bool_or(c) AS in_cnnvd
        FROM ids GROUP BY cve)
SELECT in_cve, in_cnvd, in_cnnvd, count(*) AS ids FROM per GROUP BY ALL
"""


def cross_reference_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """CVE records whose CNNVD cross-reference names a CNNVD record of another CVE."""
    t = tables(spark, root)
    return adv.cross_reference_conflicts(t.cve_feed, t.cnnvd_feed)


CROSS_REFERENCE_CONFLICTS_SQL = f"""
WITH r AS ({_R}), n AS ({sql_first('cnnvd_feed', 'cnnvd')})
SELECT r.cve, r.cnnvd, n.cve AS cnnvd_cve
FROM r JOIN n ON r.cnnvd = n.cnnvd
WHERE r.cnnvd <> '' AND NOT {sql_blank('n.cve')} AND n.cve <> r.cve
"""


def release_lag_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Average and largest days from CVE to CNVD publication, per CVE release year."""
    t = tables(spark, root)
    return adv.release_lag_by_year(t.cve_feed, t.cnvd_feed)


RELEASE_LAG_BY_YEAR_SQL = f"""
WITH r AS ({_R}), v AS ({_V}),
p AS (SELECT {sql_date('r.released')} AS rd, {sql_date('v.released')} AS vd
      FROM r JOIN v USING (cve))
SELECT CAST(year(rd) AS INTEGER) AS year, count(*) AS pairs, avg(vd - rd) AS avg_lag,
       CAST(max(vd - rd) AS INTEGER) AS max_lag
FROM p WHERE rd IS NOT NULL AND vd IS NOT NULL GROUP BY ALL
"""
