"""Streaming jobs: micro-batches of arriving rows applied to stored tables.

Each job is a ``readStream`` source, optional stateless or stateful Spark
operators, and a ``foreachBatch`` sink that writes one folder per epoch (see
:mod:`harvestry.streaming.epochs`). The stored tables are the state of the
"keys never expire" rules, so no watermark is needed and none can change an
answer; the streaming checkpoint records which files were consumed, so a
restart resumes where it stopped and a replayed epoch rewrites its own folder.

A batch looks its keys up in all that earlier batches stored. Batches are therefore
bounded by bytes, not by a number of files, so that many small files don't
make many passes over the stored keys. These keys are joined by a shuffle: they
never stop growing, and a broadcast would send them all through the driver again and again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from harvestry.functions.text import is_blank
from harvestry.operators import advisories as adv
from harvestry.operators import software as sw
from harvestry.operators.crawl_log import state_of
from harvestry.operators.intel import addresses_from, intel_fragments, intel_pages, latest_fragments
from harvestry.operators.keys import new_rows
from harvestry.operators.profiles import KEY, profiles_from
from harvestry.plans.common import write_table
from harvestry.sources.tables import SCHEMAS
from harvestry.streaming.epochs import EpochTable, latest_by_key, stream_source_path


# Bytes of files that one micro-batch takes; a larger file is a batch of its own.
BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder, pattern or single file)."""
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(stream_source_path(spark, path)))


def _run(stream: DataFrame, sink, checkpoint: str, available_now: bool = True,
         mode: str = "append") -> StreamingQuery:
    writer = (stream.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def by_shuffle(keys: DataFrame) -> DataFrame:
    """``keys``, to be joined by a shuffle whatever their size, and so never sent through the driver."""
    return keys.hint("merge")


KEY_SCHEMA = T.StructType([T.StructField("cve", T.StringType())])


def ingest_feed(stream: DataFrame, records: EpochTable, new_ids: EpochTable,
                checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append arriving feed rows whose (cve, cnvd, cnnvd) key was never appended.

    Within a batch the lowest seq wins. The CVE ids of inserted rows are
    published to ``new_ids``, the change feed the merge consumes.
    """
    spark = records.spark

    def batch(df: DataFrame, epoch: int) -> None:
        inserted = new_rows(df, by_shuffle(records.before(epoch)), adv.FEED_KEY)
        records.write(epoch, inserted)
        stored = spark.read.parquet(f"{records.path}/epoch={epoch}")
        new_ids.write(epoch, stored.filter(~is_blank("cve")).select("cve").dropDuplicates(["cve"]))
    return _run(stream, batch, checkpoint, available_now)


CATALOGUE = T.StructType([f for c in sw.CATALOGUE_COLUMNS
                          for f in SCHEMAS["software_found"].fields if f.name == c])
SOFTWARE_REJECTS = T.StructType([T.StructField("seq", T.LongType()),
                                 T.StructField("site_id", T.StringType()),
                                 T.StructField("reason", T.StringType())])


def ingest_software(stream: DataFrame, catalogue: EpochTable, rejects: EpochTable,
                    checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append arriving software rows whose (name, version) is new; blank names go to rejects."""
    def batch(df: DataFrame, epoch: int) -> None:
        valid, bad = sw.quarantine_software(df)
        rejects.write(epoch, bad)
        fresh = new_rows(valid.select(*sw.CATALOGUE_COLUMNS), by_shuffle(catalogue.before(epoch)),
                         sw.CATALOGUE_KEY)
        catalogue.write(epoch, fresh)
    return _run(stream, batch, checkpoint, available_now)


MERGED_KEYS = T.StructType([T.StructField(n, t) for n, t in (
    ("cve", T.StringType()), ("cnvd", T.StringType()), ("cnnvd", T.StringType()),
    ("is_ics", T.BooleanType()), ("vul_type", T.StringType()), ("base_score", T.DoubleType()),
    ("severity", T.StringType()))])
MERGE_REJECTS = T.StructType([T.StructField("cve", T.StringType()),
                              T.StructField("reason", T.StringType())])


def merged_before(merged: EpochTable, rejects: EpochTable, epoch: int) -> DataFrame:
    """CVEs that earlier batches merged or set aside."""
    return by_shuffle(merged.before(epoch).select("cve").unionByName(rejects.before(epoch).select("cve")))


def _merge_batch(pending: DataFrame, read_others, merged: EpochTable, rejects: EpochTable, epoch: int) -> None:
    """Merge the records of ``pending`` once, and store what is valid and what isn't."""
    spark = merged.spark
    ids = write_table(spark, pending.select("cve").distinct(), "pending_ids")
    rows = write_table(spark, adv.merge_pending(by_shuffle(ids), pending, *read_others(), adv.KEY_OUTPUTS), "merged_batch")
    valid, bad = adv.split_unreadable(rows)
    merged.write(epoch, adv.merged_keys(valid))
    rejects.write(epoch, bad)


def merge_stream(stream: DataFrame, read_others, merged: EpochTable, rejects: EpochTable,
                 checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each arriving CVE not merged (or quarantined) before with the other feeds.

    ``read_others()`` returns the (cnvd, cnnvd, ics_list) tables, narrowed to the
    batch's CVEs before they are grouped. A CVE once merged is never refreshed.
    """
    def batch(df: DataFrame, epoch: int) -> None:
        pending = df.filter(~is_blank("cve")).join(merged_before(merged, rejects, epoch), "cve", "left_anti")
        _merge_batch(pending, read_others, merged, rejects, epoch)
    return _run(stream, batch, checkpoint, available_now)


def change_feed_stream(spark: SparkSession, new_ids: EpochTable) -> DataFrame:
    """Stream the ids an ingest job publishes."""
    return (spark.readStream.schema(new_ids.schema).option("maxBytesPerTrigger", BATCH_BYTES)
            .parquet(f"{new_ids.path}/epoch=*"))


def merge_new_records(ids_stream: DataFrame, records: EpochTable, read_others,
                      merged: EpochTable, rejects: EpochTable, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Merge only the CVEs an ingest job newly inserted, reading their stored records.

    Chained after :func:`ingest_feed`: each micro-batch holds CVE ids from the
    change feed; their rows are taken from the ingested record table and
    merged as in :func:`merge_stream`. A replayed or re-delivered id finds
    its CVE already merged and adds nothing.
    """
    def batch(ids: DataFrame, epoch: int) -> None:
        rows = records.read().join(by_shuffle(ids.select("cve").dropDuplicates(["cve"])), "cve", "left_semi")
        pending = rows.join(merged_before(merged, rejects, epoch), "cve", "left_anti")
        _merge_batch(pending, read_others, merged, rejects, epoch)
    return _run(ids_stream, batch, checkpoint, available_now)


RUN_STATE = T.StructType([T.StructField(n, t) for n, t in (
    ("run_id", T.StringType()), ("site_id", T.StringType()), ("started", T.TimestampType()),
    ("failed", T.BooleanType()), ("closed", T.BooleanType()))])
RUN_EVENTS = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("seq", T.LongType())])


def site_status_stream(stream: DataFrame, runs: EpochTable, events: EpochTable, checkpoint: str,
                       available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep one state row per crawl run current as events arrive.

    A run's state is its site, earliest time, and whether it has an error and a close. Late
    and replayed events can't change these wrongly, so Spark keeps that one row per run
    and no memory of single events. Every partition of the state reports to the driver in each
    batch, so ``stream`` should have few large batches, as :func:`file_stream` makes them. A second query stores the events' numbers, which
    :func:`site_view` counts. Each batch's updated runs go to their epoch folder; the latest
    epoch of a run is its current state.
    """
    per_run = (stream.groupBy("run_id")
               .agg(F.min("site_id").alias("site_id"), F.min("ts").alias("started"),
                    F.max(F.col("event") == "error").alias("failed"),
                    F.max(F.col("event") == "close").alias("closed")))
    numbers = stream.select("run_id", "seq")
    return (_run(per_run, lambda df, epoch: runs.write(epoch, df), f"{checkpoint}/runs", available_now, mode="update"),
            _run(numbers, lambda df, epoch: events.write(epoch, df.distinct()), f"{checkpoint}/events", available_now))


def site_view(runs: EpochTable, events: EpochTable) -> DataFrame:
    """Each site's latest run (greatest started, then run_id), its state, and its number of different events."""
    current = latest_by_key(runs.read_with_epoch(), ["run_id"])
    best = (current.groupBy("site_id").agg(F.max(F.struct("started", "run_id", "failed", "closed")).alias("r"))
            .select("site_id", "r.*"))
    counts = (events.read().join(best.select("run_id"), "run_id", "left_semi").distinct()
              .groupBy("run_id").agg(F.count("*").alias("events")))
    return best.join(counts, "run_id").select(
        "site_id", "run_id", F.col("started").alias("last_started"), state_of(F.col("failed"), F.col("closed")).alias("state"), "events")


FRAGMENTS = T.StructType([T.StructField(n, t) for n, t in (
    ("page_id", T.LongType()), ("kind", T.StringType()), ("indicator", T.StringType()), ("section", T.StringType()),
    ("token", T.StringType()), ("markers", T.StructType([T.StructField(m, T.BooleanType()) for m in (
        "reverse_lookup", "ip_analysis", "whois_history", "subdomains")])),
    ("asn", T.StringType()), ("no_samples", T.BooleanType()), ("fetched", T.LongType()),
    ("part", T.StringType()), ("xmls", T.ArrayType(T.StringType())))])
HOSTS = T.StructType([T.StructField("ip", T.StringType()), T.StructField("domain", T.StringType())])


def profile_stream(stream: DataFrame, fragments: EpochTable, hosts: EpochTable, profiles_path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Rebuild the profiles that an arriving intel page changes, in whatever order pages arrive.

    A page changes the profile of its own indicator. A page of an IP also changes those of the
    domains on it: ``hosts`` keeps, for each IP, the domains whose address pages ever named
    it. New pages are parsed once and their ``fragments`` stored; the changed profiles are
    then rebuilt from the stored fragments of their indicators and those indicators' IPs.
    They go to the epoch's folder. The latest epoch of an indicator is its current profile.
    """
    spark = fragments.spark

    def keys(rows: DataFrame, kind: str, column: str) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), F.col(column).alias("indicator"))

    def batch(df: DataFrame, epoch: int) -> None:
        known = by_shuffle(fragments.before(epoch).select("page_id"))
        fresh = intel_pages(df).dropDuplicates(["page_id"]).join(known, "page_id", "left_anti")
        fragments.write(epoch, intel_fragments(fresh))
        arrived = fragments.at(epoch)
        hosts.write(epoch, addresses_from(arrived).filter("kind = 'domain' AND ip != ''")
                    .select("ip", F.col("indicator").alias("domain")).distinct())
        on_ip = hosts.before(epoch + 1)
        own = arrived.select(*KEY).distinct()
        hosted = on_ip.join(own.filter("kind = 'ip'"), F.col("ip") == F.col("indicator"), "left_semi")
        changed = own.union(keys(hosted, "domain", "domain")).distinct()
        ips = on_ip.join(changed.filter("kind = 'domain'"), F.col("domain") == F.col("indicator"), "left_semi")
        needed = changed.union(keys(ips, "ip", "ip"))
        parts = latest_fragments(fragments.before(epoch + 1).join(needed, KEY, "left_semi"))
        rebuilt = profiles_from(write_table(spark, parts, "profile_fragments")).join(changed, KEY, "left_semi")
        rebuilt.write.mode("overwrite").parquet(f"{profiles_path}/epoch={epoch}")
    return _run(stream, batch, checkpoint, available_now)


def current_profiles(spark: SparkSession, profiles_path: str) -> DataFrame:
    rows = spark.read.option("basePath", profiles_path).parquet(profiles_path)
    return latest_by_key(rows, KEY)
