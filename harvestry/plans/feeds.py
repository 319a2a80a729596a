"""Crawl jobs for the advisory feeds: captured detail pages in, new feed records out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestry.operators import feed_pages as FP
from harvestry.operators.advisories import FEED_KEY
from harvestry.operators.keys import append_new
from harvestry.plans.common import tables
from harvestry.session import new_table_path


def crawl_feed(spark: SparkSession, records: DataFrame, table_path: str) -> DataFrame:
    """Append extracted feed records whose feed key the table lacks; returns the inserted rows."""
    return append_new(spark, records, table_path, FEED_KEY)


def cve_feed_crawl(spark: SparkSession, root: str) -> DataFrame:
    """CVE detail pages to CVE-feed records, unseen keys appended to a new record table."""
    records = FP.cve_pages(tables(spark, root).captures)
    return crawl_feed(spark, records, new_table_path(spark, "cve_records"))


def cnvd_feed_crawl(spark: SparkSession, root: str) -> DataFrame:
    """CNVD detail pages to CNVD-feed records, unseen keys appended to a new record table."""
    records = FP.cnvd_pages(tables(spark, root).captures)
    return crawl_feed(spark, records, new_table_path(spark, "cnvd_records"))


def cnnvd_feed_crawl(spark: SparkSession, root: str) -> DataFrame:
    """CNNVD detail pages to CNNVD-feed records, unseen keys appended to a new record table."""
    records = FP.cnnvd_pages(tables(spark, root).captures)
    return crawl_feed(spark, records, new_table_path(spark, "cnnvd_records"))


def crawl_ics_ids(spark: SparkSession, captures: DataFrame, table_path: str) -> DataFrame:
    """Append ICS-list ids the id table lacks; returns the whole id table."""
    ids = FP.ics_ids(captures)
    append_new(spark, ids.selectExpr("cnvd", "0L AS seq"), table_path, ["cnvd"])
    return spark.read.parquet(table_path).select("cnvd")


def ics_list_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Distinct CNVD ids linked from captured ICS list pages, written as the id table."""
    return crawl_ics_ids(spark, tables(spark, root).captures, new_table_path(spark, "ics_ids"))
