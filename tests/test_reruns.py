"""Jobs that store tables: a rerun over the same input adds nothing, rejects are kept."""

from __future__ import annotations

from pyspark.sql import functions as F

from harvestry.operators import captures as cap
from harvestry.plans import feeds, pipeline
from harvestry.session import new_table_path
from harvestry.sources.tables import SCHEMAS, Tables


def test_ics_id_crawl_rerun_adds_nothing(spark, sf_dir):
    t = Tables(spark, sf_dir)
    path = new_table_path(spark, "ics_ids")
    first = sorted(r.cnvd for r in feeds.crawl_ics_ids(spark, t.captures, path).collect())
    again = sorted(r.cnvd for r in feeds.crawl_ics_ids(spark, t.captures, path).collect())
    assert first == again and len(first) == len(set(first))


def test_merge_skips_cves_merged_before(spark, sf_dir):
    t = Tables(spark, sf_dir)
    path = new_table_path(spark, "advisories")
    first = pipeline.merge_into_table(spark, t.cve_feed, t.cnvd_feed, t.cnnvd_feed, t.ics_list, path)
    n = first.count()
    assert first.select("cve").distinct().count() == n
    again = pipeline.merge_into_table(spark, t.cve_feed, t.cnvd_feed, t.cnnvd_feed, t.ics_list, path)
    assert again.count() == n


def test_feed_crawl_rerun_adds_nothing(spark, sf_dir):
    from harvestry.operators.feed_pages import cve_pages
    t = Tables(spark, sf_dir)
    path = new_table_path(spark, "cve_records")
    inserted = feeds.crawl_feed(spark, cve_pages(t.captures), path).count()
    assert inserted > 0
    assert feeds.crawl_feed(spark, cve_pages(t.captures), path).count() == 0


def test_capture_rejects(spark):
    rows = [(1, "http://example.com/", None, 200, None, "<p>x</p>"),
            (2, None, None, 200, None, "<p>y</p>"),
            (3, "http://example.com/b", "http://example.com/a", None, None, None)]
    pages, rejects = cap.load_captures(spark.createDataFrame(rows, SCHEMAS["captures"]))
    assert [(r.page_id, r.request_url, r.seq) for r in pages.collect()] == [
        (1, "http://example.com/", 1)]
    assert sorted(tuple(r) for r in rejects.collect()) == [(2, "missing url"), (3, "missing html")]
    assert pages.filter(F.col("html").isNull()).count() == 0
