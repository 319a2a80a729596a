"""Jobs over the capture event log: site status, run durations, late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestry.operators import crawl_log
from harvestry.plans.common import tables


def crawl_site_status(spark: SparkSession, root: str) -> DataFrame:
    """Each site's latest crawl run, its state and number of events."""
    return crawl_log.site_status(tables(spark, root).capture_log)


_RUNS_CTE = """
ev AS (SELECT DISTINCT seq, site_id, run_id, ts, event FROM capture_log),
runs AS (
  SELECT run_id, any_value(site_id) AS site_id, min(ts) AS started, max(ts) AS ended,
         bool_or(event = 'error') AS failed, bool_or(event = 'close') AS closed,
         count(*) AS events, count(*) FILTER (WHERE event = 'download') AS downloads
  FROM ev GROUP BY run_id)"""

CRAWL_SITE_STATUS_SQL = f"""
WITH {_RUNS_CTE}
SELECT site_id, run_id, started AS last_started,
       CASE WHEN failed THEN 'error' WHEN closed THEN 'finish' ELSE 'crawling' END AS state,
       events
FROM runs
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY started DESC, run_id DESC) = 1
"""


def crawl_run_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per run: start, end, seconds, downloads, closed and failed."""
    return crawl_log.run_durations(tables(spark, root).capture_log)


CRAWL_RUN_DURATIONS_SQL = f"""
WITH {_RUNS_CTE}
SELECT site_id, run_id, started, ended,
       (epoch_us(ended) - epoch_us(started)) / 1e6 AS seconds, downloads, closed, failed
FROM runs
"""


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """Events delivered after an event of the same run that happened later."""
    return crawl_log.late_events(tables(spark, root).capture_log)


LATE_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT seq, site_id, run_id, ts, event FROM capture_log),
p AS (SELECT *, max(ts) OVER (PARTITION BY run_id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM ev)
SELECT seq, site_id, run_id, event, ts, (epoch_us(prior) - epoch_us(ts)) / 1e6 AS lag_seconds
FROM p WHERE prior > ts
"""
