"""Capture-log, catalogue and capture-table jobs against SQL statements of their results."""

from __future__ import annotations

import pytest

from harvestry.plans import captures, catalogue, crawl_log
from tests.conftest import assert_same, duck

CASES = [
    (crawl_log.crawl_site_status, crawl_log.CRAWL_SITE_STATUS_SQL),
    (crawl_log.crawl_run_durations, crawl_log.CRAWL_RUN_DURATIONS_SQL),
    (crawl_log.late_events, crawl_log.LATE_EVENTS_SQL),
    (catalogue.quarantine_software, catalogue.QUARANTINE_SOFTWARE_SQL),
    (catalogue.append_new_software, catalogue.APPEND_NEW_SOFTWARE_SQL),
    (catalogue.software_versions, catalogue.SOFTWARE_VERSIONS_SQL),
    (catalogue.shared_software_names, catalogue.SHARED_SOFTWARE_NAMES_SQL),
    (catalogue.vulnerable_software, catalogue.VULNERABLE_SOFTWARE_SQL),
    (captures.load_captures, captures.LOAD_CAPTURES_SQL),
    (captures.capture_health_by_host, captures.CAPTURE_HEALTH_BY_HOST_SQL),
    (captures.recapture_changes, captures.RECAPTURE_CHANGES_SQL),
    (captures.redirect_map, captures.REDIRECT_MAP_SQL),
    (captures.latest_intel_sections, captures.LATEST_INTEL_SECTIONS_SQL),
    (captures.indicator_seed_keys, captures.INDICATOR_SEED_KEYS_SQL),
    (captures.expand_seeds, captures.EXPAND_SEEDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)
