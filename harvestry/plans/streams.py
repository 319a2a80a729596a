"""Streaming jobs run to completion over the stored tables.

Each job streams a table's files (a bounded number of bytes per micro-batch), runs the
incremental rules with a checkpoint under the shared folder, waits until all
available input is consumed, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestry.operators.software import CATALOGUE_COLUMNS
from harvestry.session import new_table_path
from harvestry.sources.tables import SCHEMAS, read_table
from harvestry.streaming import jobs as J
from harvestry.streaming.epochs import EpochTable


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_ingest_feed(spark: SparkSession, root: str) -> DataFrame:
    """CVE-feed rows streamed in and appended when their feed key is unseen."""
    records = EpochTable(spark, new_table_path(spark, "cve_records"), SCHEMAS["cve_feed"])
    new_ids = EpochTable(spark, new_table_path(spark, "new_cve_ids"), J.KEY_SCHEMA)
    stream = J.file_stream(spark, _path(root, "cve_feed"), SCHEMAS["cve_feed"])
    J.ingest_feed(stream, records, new_ids, new_table_path(spark, "checkpoint")).awaitTermination()
    return records.read().select("seq", "record_id", "cve", "cnvd", "cnnvd")


STREAM_INGEST_FEED_SQL = """
SELECT seq, record_id, cve, cnvd, cnnvd FROM cve_feed
QUALIFY row_number() OVER (PARTITION BY cve, cnvd, cnnvd ORDER BY seq) = 1
"""


def stream_ingest_software(spark: SparkSession, root: str) -> DataFrame:
    """Software rows streamed into the catalogue when their (name, version) is new."""
    schema = SCHEMAS["software_found"]
    catalogue = EpochTable(spark, new_table_path(spark, "catalogue"), J.CATALOGUE)
    rejects = EpochTable(spark, new_table_path(spark, "software_rejects"), J.SOFTWARE_REJECTS)
    stream = J.file_stream(spark, _path(root, "software_found"), schema)
    J.ingest_software(stream, catalogue, rejects,
                      new_table_path(spark, "checkpoint")).awaitTermination()
    return catalogue.read().select(*CATALOGUE_COLUMNS)


def stream_merge(spark: SparkSession, root: str) -> DataFrame:
    """Each newly arriving CVE merged once with the other feeds, read whole per micro-batch."""
    merged = EpochTable(spark, new_table_path(spark, "merged_keys"), J.MERGED_KEYS)
    rejects = EpochTable(spark, new_table_path(spark, "merge_rejects"), J.MERGE_REJECTS)
    stream = J.file_stream(spark, _path(root, "cve_feed"), SCHEMAS["cve_feed"])

    def others():
        return (read_table(spark, root, "cnvd_feed"), read_table(spark, root, "cnnvd_feed"),
                read_table(spark, root, "ics_list"))
    J.merge_stream(stream, others, merged, rejects,
                   new_table_path(spark, "checkpoint")).awaitTermination()
    return merged.read()


def stream_site_status(spark: SparkSession, root: str) -> DataFrame:
    """Crawl-run state kept current from the streamed event log; each site's latest run."""
    runs = EpochTable(spark, new_table_path(spark, "run_state"), J.RUN_STATE)
    stream = J.file_stream(spark, _path(root, "capture_log"), SCHEMAS["capture_log"])
    events = EpochTable(spark, new_table_path(spark, "run_events"), J.RUN_EVENTS)
    for query in J.site_status_stream(stream, runs, events, new_table_path(spark, "checkpoint")):
        query.awaitTermination()
    return J.site_view(runs, events)


def stream_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Nested threat profiles rebuilt as their pages stream in."""
    fragments = EpochTable(spark, new_table_path(spark, "intel_fragments"), J.FRAGMENTS)
    hosts = EpochTable(spark, new_table_path(spark, "hosts"), J.HOSTS)
    profiles = new_table_path(spark, "profiles")
    stream = J.file_stream(spark, _path(root, "captures"), SCHEMAS["captures"])
    J.profile_stream(stream, fragments, hosts, profiles, new_table_path(spark, "checkpoint")).awaitTermination()
    return J.current_profiles(spark, profiles)
