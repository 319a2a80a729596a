"""Streaming jobs equal their batch counterparts, also after a restart and a replay."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from harvestry.operators.advisories import FEED_KEY
from harvestry.operators.keys import new_rows
from harvestry.plans import advisories, catalogue, crawl_log, streams
from harvestry.session import new_table_path
from harvestry.sources.tables import SCHEMAS, read_table
from harvestry.streaming import jobs as J
from harvestry.streaming.epochs import EpochTable
from tests.conftest import assert_same, duck, rows_of_spark


def test_stream_ingest_feed_equals_first_records(spark, sf_dir):
    assert_same(streams.stream_ingest_feed(spark, sf_dir), duck(sf_dir),
                streams.STREAM_INGEST_FEED_SQL)


def test_stream_ingest_software_equals_batch(spark, sf_dir):
    assert_same(streams.stream_ingest_software(spark, sf_dir), duck(sf_dir),
                catalogue.APPEND_NEW_SOFTWARE_SQL)


def test_stream_merge_equals_batch(spark, sf_dir):
    assert_same(streams.stream_merge(spark, sf_dir), duck(sf_dir),
                advisories.MERGED_ADVISORY_KEYS_SQL)


def test_stream_site_status_equals_batch(spark, sf_dir):
    assert_same(streams.stream_site_status(spark, sf_dir), duck(sf_dir),
                crawl_log.CRAWL_SITE_STATUS_SQL)


def _split_files(spark, sf_dir, name, parts):
    """Write a table as ``parts`` files in seq order, for a multi-batch stream."""
    folder = new_table_path(spark, f"{name}_split")
    df = spark.read.schema(SCHEMAS[name]).parquet(os.path.join(sf_dir, f"{name}.parquet"))
    n = df.count()
    bounded = df.withColumn("__b", (F.percent_rank().over(Window.orderBy("seq")) * parts)
                            .cast("int"))
    for b in range(parts + 1):
        (bounded.filter(F.col("__b") == b).drop("__b").coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/part={b:03d}"))
    return folder, n


def _batches(query) -> int:
    """Number of micro-batches in which ``query`` read rows."""
    query.awaitTermination()
    return sum(p["numInputRows"] > 0 for p in query.recentProgress)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_takes_small_files_in_one_batch(spark, small_dir):
    """Four files need one pass over the other feeds, and merged ids aren't sent through the driver."""
    folder, _ = _split_files(spark, small_dir, "cve_feed", 3)
    feed = J.file_stream(spark, f"{folder}/*", SCHEMAS["cve_feed"])
    merged, rejects = (EpochTable(spark, new_table_path(spark, "t"), schema) for schema in (J.MERGED_KEYS, J.MERGE_REJECTS))

    def others():
        return [read_table(spark, small_dir, name) for name in ("cnvd_feed", "cnnvd_feed", "ics_list")]
    assert _batches(J.merge_stream(feed, others, merged, rejects, new_table_path(spark, "ck"))) == 1
    assert_same(merged.read(), duck(small_dir), advisories.MERGED_ADVISORY_KEYS_SQL)
    later = read_table(spark, small_dir, "cve_feed").join(J.merged_before(merged, rejects, 1), "cve", "left_anti")
    assert "Broadcast" not in _plan(later)
    assert later.filter("trim(cve) != ''").isEmpty()


def test_ingest_takes_small_files_in_one_batch(spark, small_dir):
    """Four files need one look at the stored keys, which aren't sent through the driver."""
    folder, _ = _split_files(spark, small_dir, "cve_feed", 3)
    feed = J.file_stream(spark, f"{folder}/*", SCHEMAS["cve_feed"])
    records, ids = (EpochTable(spark, new_table_path(spark, "t"), schema) for schema in (SCHEMAS["cve_feed"], J.KEY_SCHEMA))
    assert _batches(J.ingest_feed(feed, records, ids, new_table_path(spark, "ck"))) == 1
    assert_same(records.read().select("seq", "record_id", "cve", "cnvd", "cnnvd"), duck(small_dir),
                streams.STREAM_INGEST_FEED_SQL)
    later = new_rows(read_table(spark, small_dir, "cve_feed"), J.by_shuffle(records.before(1)), FEED_KEY)
    assert "Broadcast" not in _plan(later)
    assert later.isEmpty()


def test_feed_stream_restart_and_replay(spark, sf_dir):
    """Three files as three batches; a restart from the checkpoint and a replayed epoch add nothing."""
    folder, _ = _split_files(spark, sf_dir, "cve_feed", 2)
    schema = SCHEMAS["cve_feed"]
    records = EpochTable(spark, new_table_path(spark, "recs"), schema)
    ids = EpochTable(spark, new_table_path(spark, "ids"), J.KEY_SCHEMA)
    ck = new_table_path(spark, "ck")
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")
    J.ingest_feed(src, records, ids, ck).awaitTermination()
    first = rows_of_spark(records.read())
    # Restart on the same checkpoint: no new files, nothing changes.
    J.ingest_feed(src, records, ids, ck).awaitTermination()
    assert rows_of_spark(records.read()) == first
    # Replay the last epoch by hand: it rewrites its own folder with the same rows.
    last = records.read_with_epoch().agg(F.max("epoch")).first()[0]
    batch = spark.read.schema(schema).parquet(f"{folder}/part=*")
    replay_rows = batch.join(records.before(last).select("seq"), "seq", "left_anti")
    records.write(last, new_rows(replay_rows, records.before(last), FEED_KEY))
    assert rows_of_spark(records.read()) == first
    assert_same(records.read().select("seq", "record_id", "cve", "cnvd", "cnnvd"), duck(sf_dir),
                streams.STREAM_INGEST_FEED_SQL)


def test_merge_chained_to_ingest_change_feed(spark, sf_dir):
    """Ingest publishes new CVE ids; the chained merge of those ids equals the batch merge."""
    schema = SCHEMAS["cve_feed"]
    records = EpochTable(spark, new_table_path(spark, "recs"), schema)
    ids = EpochTable(spark, new_table_path(spark, "ids"), J.KEY_SCHEMA)
    src = J.file_stream(spark, os.path.join(sf_dir, "cve_feed.parquet"), schema)
    J.ingest_feed(src, records, ids, new_table_path(spark, "ck1")).awaitTermination()
    merged = EpochTable(spark, new_table_path(spark, "merged"), J.MERGED_KEYS)
    rejects = EpochTable(spark, new_table_path(spark, "rejects"), J.MERGE_REJECTS)

    def others():
        from harvestry.sources.tables import read_table
        return (read_table(spark, sf_dir, "cnvd_feed"), read_table(spark, sf_dir, "cnnvd_feed"),
                read_table(spark, sf_dir, "ics_list"))
    J.merge_new_records(J.change_feed_stream(spark, ids), records, others, merged, rejects,
                        new_table_path(spark, "ck2")).awaitTermination()
    assert_same(merged.read(), duck(sf_dir), advisories.MERGED_ADVISORY_KEYS_SQL)


def test_run_state_is_one_row_per_run_and_ignores_replays(spark, small_dir):
    """All events come twice, the second time in other batches; a restart finds nothing new."""
    folder, _ = _split_files(spark, small_dir, "capture_log", 1)
    log = spark.read.schema(SCHEMAS["capture_log"]).parquet(os.path.join(small_dir, "capture_log.parquet"))
    log.coalesce(1).write.parquet(f"{folder}/part=again")
    stream = spark.readStream.schema(SCHEMAS["capture_log"]).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")
    runs, events = (EpochTable(spark, new_table_path(spark, "t"), schema) for schema in (J.RUN_STATE, J.RUN_EVENTS))
    checkpoint = new_table_path(spark, "ck")
    for _ in range(2):
        queries = J.site_status_stream(stream, runs, events, checkpoint)
        for query in queries:
            query.awaitTermination()
        states = [p["stateOperators"][0]["numRowsTotal"] for p in queries[0].recentProgress if p["stateOperators"]]
        assert not states or states[-1] == log.select("run_id").distinct().count()
        assert_same(J.site_view(runs, events), duck(small_dir), crawl_log.CRAWL_SITE_STATUS_SQL)


def test_run_state_takes_small_files_in_one_batch(spark, small_dir):
    """Each batch has all parts of the state report to the driver, so four files don't make four batches."""
    folder, _ = _split_files(spark, small_dir, "capture_log", 3)
    log = J.file_stream(spark, f"{folder}/*", SCHEMAS["capture_log"])
    runs, events = (EpochTable(spark, new_table_path(spark, "t"), schema) for schema in (J.RUN_STATE, J.RUN_EVENTS))
    assert [_batches(q) for q in J.site_status_stream(log, runs, events, new_table_path(spark, "ck"))] == [1, 1]
    assert_same(J.site_view(runs, events), duck(small_dir), crawl_log.CRAWL_SITE_STATUS_SQL)
