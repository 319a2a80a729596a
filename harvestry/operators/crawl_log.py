"""Crawl run state from the capture event log.

Events arrive late and some are delivered twice (identical rows with the same
``seq``). The per-run flags are idempotent (``min``, ``max``, ``bool_or``), so
only counts need de-duplicated input. A run is one ``run_id``; its site is its
``site_id``. State: ``error`` if any error event, else ``finish`` if closed,
else ``crawling``; an error is never overwritten by a later close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width, in seq values, of the blocks that bound one window partition in
# :func:`late_events`. A block holds at most this many events of one run.
SEQ_BLOCK = 1 << 20


def distinct_events(log: DataFrame) -> DataFrame:
    """One row per delivered event: rows equal in ``seq`` are copies."""
    return log.dropDuplicates(["seq"])


def run_state(log: DataFrame) -> DataFrame:
    """Per run: site, started, ended, error, closed, events and downloads (distinct by seq)."""
    ev = distinct_events(log)
    return ev.groupBy("run_id").agg(
        F.first("site_id", ignorenulls=True).alias("site_id"),
        F.min("ts").alias("started"),
        F.max("ts").alias("ended"),
        F.bool_or(F.col("event") == "error").alias("failed"),
        F.bool_or(F.col("event") == "close").alias("closed"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event") == "download").alias("downloads"))


def state_of(failed, closed):
    return (F.when(failed, F.lit("error")).when(closed, F.lit("finish"))
            .otherwise(F.lit("crawling")))


def latest_runs(runs: DataFrame) -> DataFrame:
    """Each site's latest run (greatest started, ties to the greater run_id) and its state."""
    best = runs.groupBy("site_id").agg(F.max(F.struct(
        "started", "run_id", "failed", "closed", "events")).alias("r"))
    return best.select("site_id", F.col("r.run_id").alias("run_id"),
                       F.col("r.started").alias("last_started"),
                       state_of(F.col("r.failed"), F.col("r.closed")).alias("state"),
                       F.col("r.events").alias("events"))


def site_status(log: DataFrame) -> DataFrame:
    return latest_runs(run_state(log))


def run_durations(log: DataFrame) -> DataFrame:
    runs = run_state(log)
    return runs.select(
        "site_id", "run_id", "started", "ended",
        ((F.unix_micros("ended") - F.unix_micros("started")) / F.lit(1e6)).alias("seconds"),
        "downloads", "closed", "failed")


def late_events(log: DataFrame, block: int = SEQ_BLOCK) -> DataFrame:
    """Events delivered after an event of the same run that happened later.

    ``lag_seconds`` is the greatest ts among the run's smaller-seq events
    minus the event's ts. The running maximum is computed per (run, block of
    seq values), and block maxima are carried across blocks through a small
    per-run table, so a run of any size never lands in one window partition.
    """
    # Copies of an event share seq, hence run and block: de-duplicating inside
    # the (run, block) partitioning lets the window reuse it, one shuffle for both.
    ev = (log.withColumn("block", F.floor(F.col("seq") / F.lit(block)))
          .repartition("run_id", "block")
          .dropDuplicates(["run_id", "block", "seq"]))
    blocks = ev.groupBy("run_id", "block").agg(F.max("ts").alias("block_max"))
    before = Window.partitionBy("run_id").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = blocks.select("run_id", "block", F.max("block_max").over(before).alias("carried"))
    within = Window.partitionBy("run_id", "block").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = (ev.withColumn("inner_max", F.max("ts").over(within))
              .join(carried, ["run_id", "block"], "left"))
    prior = F.greatest(F.col("inner_max"), F.col("carried"))
    return (ranked.withColumn("prior", prior)
            .filter(F.col("prior") > F.col("ts"))
            .select("seq", "site_id", "run_id", "event", "ts",
                    ((F.unix_micros("prior") - F.unix_micros("ts")) / F.lit(1e6))
                    .alias("lag_seconds")))
