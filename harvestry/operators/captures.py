"""Reports over the captured-page table itself: health per host, recaptures,
redirects, and the latest capture of each threat-intelligence page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.functions.text import urtrim
from harvestry.functions.urls import url_host
from harvestry.operators.keys import quarantine

# https://intel.example.io/<kind>/<key>[/<section>]
INTEL_RE = r"^https://intel\.example\.io/(ip|domain)/([^/?#]+)(?:/([^/?#]+))?$"


def load_captures(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable captures with defaults (request_url, seq), and rejects (page_id, reason)."""
    checks = {"missing url": F.col("url").isNull(), "missing html": F.col("html").isNull()}
    valid, rejects = quarantine(captures, checks, ["page_id"])
    pages = valid.select("page_id", "url",
                         F.coalesce("request_url", "url").alias("request_url"),
                         "status", "fetched_at", "html", F.col("page_id").alias("seq"))
    return pages, rejects


def usable(captures: DataFrame) -> DataFrame:
    """Captures whose status is 200 or unknown."""
    return captures.filter(F.col("status").isNull() | (F.col("status") == 200))


def is_truncated(html) -> F.Column:
    return ~F.lower(urtrim(html)).endswith("</html>")


def capture_health(captures: DataFrame) -> DataFrame:
    c = captures.select(url_host("url").alias("host"), "url", "status", "fetched_at",
                        is_truncated(F.col("html")).alias("truncated"))
    return c.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("status") >= 400).alias("errors"),
        F.count_if(F.col("status").isNull()).alias("unknown"),
        F.count_if("truncated").alias("truncated"),
        F.count_distinct("url").alias("urls"),
        F.max("fetched_at").alias("last_fetched"))


def recapture_changes(captures: DataFrame) -> DataFrame:
    """Addresses captured more than once, and whether the body changed.

    Bodies are compared through their SHA-256, so the shuffle moves a digest
    instead of the page.
    """
    c = captures.select("url", "fetched_at", F.sha2(F.col("html"), 256).alias("body"))
    per = c.groupBy("url").agg(F.count(F.lit(1)).alias("captures"),
                               F.count_distinct("body").alias("bodies"),
                               F.min("fetched_at").alias("first_fetched"),
                               F.max("fetched_at").alias("last_fetched"))
    return (per.filter(F.col("captures") >= 2)
            .withColumn("changed", F.col("bodies") > 1))


def redirect_map(captures: DataFrame) -> DataFrame:
    """Requested address to final address, with capture counts and whether only http/https differ."""
    moved = captures.filter(F.col("request_url").isNotNull() & (F.col("request_url") != F.col("url")))
    pairs = moved.groupBy("request_url", "url").agg(F.count(F.lit(1)).alias("captures"))
    scheme = r"(?i)^(https?)://"
    s_req = F.lower(F.regexp_extract("request_url", scheme, 1))
    s_url = F.lower(F.regexp_extract("url", scheme, 1))
    same_rest = (F.regexp_replace("request_url", scheme, "")
                 == F.regexp_replace("url", scheme, ""))
    return pairs.withColumn("scheme_only", (s_req != "") & (s_url != "") & (s_req != s_url)
                            & same_rest)


def intel_sections(captures: DataFrame) -> DataFrame:
    """Captures of intel pages with their kind, indicator key and section ('main' for the page)."""
    sec = F.regexp_extract("url", INTEL_RE, 3)
    return (captures.filter(F.col("url").startswith("https://intel.example.io/"))
            .filter(F.col("url").rlike(INTEL_RE))
            .select(F.regexp_extract("url", INTEL_RE, 1).alias("kind"),
                    F.regexp_extract("url", INTEL_RE, 2).alias("indicator"),
                    F.when(sec == "", F.lit("main")).otherwise(sec).alias("section"),
                    "page_id", "fetched_at", "status"))


def latest_sections(captures: DataFrame) -> DataFrame:
    """The latest capture per (kind, indicator, section); null fetch times count as earliest."""
    s = intel_sections(captures)
    best = s.groupBy("kind", "indicator", "section").agg(F.max(F.struct(
        F.col("fetched_at").isNotNull().alias("dated"), "fetched_at", "page_id", "status"))
        .alias("b"))
    return best.select("kind", "indicator", "section", F.col("b.page_id").alias("page_id"),
                       F.col("b.fetched_at").alias("fetched_at"), F.col("b.status").alias("status"))
