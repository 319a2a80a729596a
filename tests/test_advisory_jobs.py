"""Advisory jobs against SQL statements of their results, on the sample and odd tables."""

from __future__ import annotations

import pytest

from harvestry.plans import advisories as jobs
from tests.conftest import assert_same, duck

CASES = [
    (jobs.first_feed_records, jobs.FIRST_FEED_RECORDS_SQL),
    (jobs.ics_flag_by_id, jobs.ICS_FLAG_BY_ID_SQL),
    (jobs.merged_advisory_keys, jobs.MERGED_ADVISORY_KEYS_SQL),
    (jobs.merge_pending_advisories, jobs.MERGE_PENDING_ADVISORIES_SQL),
    (jobs.advisory_revisions, jobs.ADVISORY_REVISIONS_SQL),
    (jobs.merged_advisory_text, jobs.MERGED_ADVISORY_TEXT_SQL),
    (jobs.backfill_cnvd_records, jobs.BACKFILL_CNVD_RECORDS_SQL),
    (jobs.conform_cnnvd_records, jobs.CONFORM_CNNVD_RECORDS_SQL),
    (jobs.advisory_quarantine, jobs.ADVISORY_QUARANTINE_SQL),
    (jobs.merge_audit, jobs.MERGE_AUDIT_SQL),
    (jobs.cve_id_repair, jobs.CVE_ID_REPAIR_SQL),
    (jobs.claim_split_ids, jobs.CLAIM_SPLIT_IDS_SQL),
    (jobs.repair_audit, jobs.REPAIR_AUDIT_SQL),
    (jobs.cpe_products, jobs.CPE_PRODUCTS_SQL),
    (jobs.cnvd_products, jobs.CNVD_PRODUCTS_SQL),
    (jobs.cnnvd_products, jobs.CNNVD_PRODUCTS_SQL),
    (jobs.cve_cvss_weights, jobs.CVE_CVSS_WEIGHTS_SQL),
    (jobs.cnvd_cvss_weights, jobs.CNVD_CVSS_WEIGHTS_SQL),
    (jobs.grade_cve_severity, jobs.GRADE_CVE_SEVERITY_SQL),
    (jobs.ics_summary, jobs.ICS_SUMMARY_SQL),
    (jobs.ics_by_type, jobs.ICS_BY_TYPE_SQL),
    (jobs.ics_by_vendor, jobs.ICS_BY_VENDOR_SQL),
    (jobs.ics_by_year, jobs.ICS_BY_YEAR_SQL),
    (jobs.severity_by_year, jobs.SEVERITY_BY_YEAR_SQL),
    (jobs.vendor_cves_by_year, jobs.VENDOR_CVES_BY_YEAR_SQL),
    (jobs.top_vendors_by_advisories, jobs.TOP_VENDORS_BY_ADVISORIES_SQL),
    (jobs.vendor_pattern_hits, jobs.VENDOR_PATTERN_HITS_SQL),
    (jobs.feed_coverage, jobs.FEED_COVERAGE_SQL),
    (jobs.cross_reference_conflicts, jobs.CROSS_REFERENCE_CONFLICTS_SQL),
    (jobs.release_lag_by_year, jobs.RELEASE_LAG_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)
