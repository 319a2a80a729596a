"""Declared schemas of the stored input tables and a reader that uses them.

Every table is read with its schema stated here, never inferred, so a file
with a drifting type fails loudly at the scan instead of deep in a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CVSS_RAW = _struct(("base_score", S), ("severity", S), ("vector", S), ("access_vector", S),
                   ("access_complexity", S), ("authentication", S), ("conf_impact", S),
                   ("integ_impact", S), ("avail_impact", S))

FEED = _struct(
    ("seq", L), ("record_id", S), ("cve", S), ("cnvd", S), ("cnnvd", S), ("is_ics", B),
    ("name", S), ("vul_type", S), ("threat_type", S), ("released", S), ("updated", S),
    ("description", S), ("advice", T.ArrayType(S)), ("refs", T.ArrayType(S)),
    ("product_lines", T.ArrayType(S)), ("cvss", CVSS_RAW))

CAPTURES = _struct(("page_id", L), ("url", S), ("request_url", S), ("status", I),
                   ("fetched_at", TS), ("html", S))

RULE = _struct(("allow", S), ("follow", B), ("extract", B))

SCHEMAS: dict[str, T.StructType] = {
    "captures": CAPTURES,
    "cve_feed": FEED,
    "cnvd_feed": FEED,
    "cnnvd_feed": FEED,
    "ics_list": _struct(("seq", L), ("cnvd", S)),
    "software_found": _struct(
        ("seq", L), ("site_id", S), ("name", S), ("version", S), ("description", S),
        ("vendor", S), ("published", S), ("seen_at", TS), ("file_name", S),
        ("download_url", S), ("page_id", L)),
    "capture_log": _struct(("seq", L), ("site_id", S), ("run_id", S), ("ts", TS), ("event", S)),
    "indicator_list": _struct(("line", S)),
    "vendor_patterns": _struct(("pattern", S)),
    "site_recipes": _struct(
        ("site_id", S), ("name", S), ("vendor", S), ("domains", T.ArrayType(S)),
        ("start_urls", T.ArrayType(S)), ("rules", T.ArrayType(RULE)), ("row_path", S),
        ("name_path", S), ("version_path", S), ("description_path", S), ("date_path", S),
        ("link_path", S), ("state", S), ("last_time", S)),
    "intel_captures": CAPTURES,
    "landing_captures": CAPTURES,
    "feed_exports": _struct(("line_no", L), ("line", S)),
    "generic_sites": _struct(("normal_id", S), ("domain", S), ("vendor", S), ("state", S),
                             ("last_time", S)),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the input tables under one folder: ``Tables(spark, root).cve_feed``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def read_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Captured pages from Parquet, JSON lines, or a folder of saved HTML files.

    Parquet and JSON are read with the declared captures schema. For
    ``fmt="html"`` every ``*.html`` file under ``path`` is one page: its
    address is the file path, its body the file decoded as UTF-8, its
    ``page_id`` a 64-bit hash of the path and ``fetched_at`` the file's
    modification time; ``status`` and ``request_url`` are unknown.
    """
    if fmt == "parquet":
        return spark.read.schema(CAPTURES).parquet(path)
    if fmt == "json":
        return spark.read.schema(CAPTURES).json(path)
    if fmt == "html":
        from pyspark.sql import functions as F
        files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.html")
                 .option("recursiveFileLookup", "true").load(path))
        return files.select(
            F.xxhash64("path").alias("page_id"), F.col("path").alias("url"),
            F.lit(None).cast("string").alias("request_url"), F.lit(None).cast("int").alias("status"),
            F.col("modificationTime").alias("fetched_at"),
            F.decode("content", "UTF-8").alias("html"))
    raise ValueError(f"unknown page format {fmt!r}")


def write_clustered_pages(pages: DataFrame, path: str, rows_per_file: int = 200_000) -> None:
    """Store captures range-partitioned and sorted by address.

    Files and their row groups then each cover a narrow range of addresses,
    so the address-prefix filters of the page jobs skip the bodies of other
    hosts from Parquet statistics alone. The number of files follows the
    row count, ``rows_per_file`` rows each.
    """
    n = pages.count()
    parts = max(1, -(-n // rows_per_file))
    (pages.repartitionByRange(parts, "url").sortWithinPartitions("url", "page_id")
     .write.mode("errorifexists").parquet(path))
