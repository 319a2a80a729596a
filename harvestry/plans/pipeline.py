"""The advisory pipeline end to end: merge into a stored table, back-fill,
flag industrial-control records by vendor pattern, repair CVE ids.

Order of the stages: quarantine and merge the three feeds into the advisory
table (skipping CVEs it already holds), add the CNVD records the merge did not
absorb, flag by vendor patterns, repair ids and settle id collisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.functions.text import non_blank, present, text_date
from harvestry.operators import advisories as adv
from harvestry.operators.cve_ids import claim_split_ids, repair_cve_ids
from harvestry.operators.cvss import WEIGHTS, grade, vector_weights
from harvestry.operators.keys import append_new, table_exists
from harvestry.operators.reports import regex_matches
from harvestry.operators.products import nest_products, product_vendors
from harvestry.plans.common import write_table

ADVISORY_COLUMNS = ["record_id", "cve", "cnvd", "cnnvd", "is_ics", "vul_type", "name",
                    "threat_type", "released", "updated", "description", "advice", "refs",
                    "products", "vendors", "cvss", "seq"]


def merge_into_table(spark: SparkSession, cve: DataFrame, cnvd: DataFrame, cnnvd: DataFrame,
                     ics: DataFrame, table_path: str) -> DataFrame:
    """Merge the feeds and append the CVEs the advisory table at ``table_path`` lacks.

    CVE-feed rows without an id, and merged records with an unreadable score,
    go to rejects tables. A CVE already in the table is never refreshed.
    Returns the whole table after the append.
    """
    _, feed_rejects = adv.quarantine_cve_feed(cve)
    write_table(spark, feed_rejects, "cve_feed_rejects")
    merged = adv.merge_advisories(cve, cnvd, cnnvd, ics)
    if table_exists(spark, table_path):
        ids = write_table(spark, adv.pending_ids(cve, spark.read.parquet(table_path)), "pending_ids")
        merged = adv.merge_pending(ids, cve, cnvd, cnnvd, ics)
    merged = write_table(spark, merged, "merged_all")
    valid, rejects = adv.split_unreadable(merged)
    write_table(spark, rejects, "merge_rejects")
    append_new(spark, valid.select(*ADVISORY_COLUMNS), table_path, ["cve"])
    return spark.read.parquet(table_path)


def merge_into_store(spark: SparkSession, cve: DataFrame, cnvd: DataFrame, cnnvd: DataFrame, ics: DataFrame,
                     store_path: str) -> tuple[DataFrame, DataFrame]:
    """Merge the CVEs that the store at ``store_path`` (:func:`advisories.merged_keys`) lacks, and add them to it.

    Returns the added advisories, and rejects (cve, reason) whose score can't be read. A stored
    CVE is never merged again, whatever the feeds say now, so a rerun adds nothing.
    """
    ids = write_table(spark, adv.pending_ids(cve, spark.read.parquet(store_path)), "pending_ids")
    merged = write_table(spark, adv.merge_pending(ids, cve, cnvd, cnnvd, ics, adv.KEY_OUTPUTS), "merged_pending")
    valid, rejects = adv.split_unreadable(merged)
    added = adv.merged_keys(valid)
    added.write.mode("append").parquet(store_path)
    return added, write_table(spark, rejects, "merge_rejects")


def backfill_advisories(cve: DataFrame, cnvd: DataFrame, ics: DataFrame) -> DataFrame:
    """CNVD-only records shaped as advisories: own id and products, graded, type null."""
    rows = adv.backfill_records(cve, cnvd, ics)
    v = F.col("cvss")
    g = grade(v)
    w = vector_weights(v["vector"])
    cvss = F.when(v.isNotNull(), F.struct(
        g["base_score"].alias("base_score"), *[w[x].alias(x) for x in WEIGHTS],
        g["severity"].alias("severity"), g["readable"].alias("readable")))
    return rows.select(
        "record_id", "cve", "cnvd", "cnnvd", F.coalesce("is_ics", F.lit(False)).alias("is_ics"),
        F.lit(None).cast("string").alias("vul_type"),
        present(F.col("name")).alias("name"),
        non_blank(F.col("threat_type")).alias("threat_type"),
        text_date("released").alias("released"), text_date("updated").alias("updated"),
        present(F.col("description")).alias("description"), "advice", "refs",
        nest_products(F.col("product_lines"), "cnvd").alias("products"),
        product_vendors(F.col("product_lines"), "cnvd").alias("vendors"),
        cvss.alias("cvss"), "seq")


def flag_by_vendor_patterns(records: DataFrame, patterns: DataFrame,
                            max_patterns: int = 10_000) -> DataFrame:
    """Set ``is_ics`` when any vendor of a record matches any non-blank pattern (unanchored)."""
    pairs = records.select("record_id", F.explode("vendors").alias("vendor"))
    vendors = pairs.select("vendor").dropDuplicates(["vendor"])
    matched = (regex_matches(vendors, "vendor", patterns, max_patterns)
               .select("vendor").dropDuplicates(["vendor"]))
    hits = (pairs.join(matched, "vendor", "left_semi")
            .select("record_id").dropDuplicates(["record_id"])
            .withColumn("__hit", F.lit(True)))
    return (records.join(hits, "record_id", "left")
            .withColumn("is_ics", F.col("is_ics") | F.coalesce("__hit", F.lit(False)))
            .drop("__hit"))


def repair_record_ids(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Replace each record's CVE text by its repaired id(s), settling collisions.

    ``rkey`` must be unique per record; it orders records when split ids
    collide. The repaired ids are stored once, since settling the claims
    reads them several times.
    """
    ids = records.select(F.col("rkey").alias("seq"), "cve")
    repaired = write_table(spark, repair_cve_ids(ids), "repaired_ids")
    claims = claim_split_ids(repaired).withColumnRenamed("seq", "rkey")
    return records.drop("cve").join(claims, "rkey")


def backfill_flag_repair(spark: SparkSession, cve: DataFrame, cnvd: DataFrame, cnnvd: DataFrame,
                         ics: DataFrame, patterns: DataFrame) -> DataFrame:
    """Merged plus back-filled advisories, ICS-flagged by vendor, with repaired CVE ids."""
    merged, _ = adv.split_unreadable(adv.merge_advisories(cve, cnvd, cnnvd, ics))
    merged = write_table(spark, merged.select(*ADVISORY_COLUMNS), "merged_advisories")
    backfill = write_table(spark, backfill_advisories(cve, cnvd, ics), "backfill_all")
    extra, extra_rejects = adv.split_unreadable(backfill)
    write_table(spark, extra_rejects, "backfill_rejects")
    both = (merged.withColumn("rkey", F.col("seq") * 2)
            .unionByName(extra.select(*ADVISORY_COLUMNS).withColumn("rkey", F.col("seq") * 2 + 1)))
    flagged = write_table(spark, flag_by_vendor_patterns(both, patterns), "flagged_advisories")
    out = repair_record_ids(spark, flagged)
    return write_table(spark, out.select(*ADVISORY_COLUMNS, "rkey"), "advisories")
