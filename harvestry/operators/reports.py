"""Reports over merged advisories and product facts.

The report set is the merged advisories (products from the CVE feed) plus the
back-filled CNVD-only records (products from their CNVD lines). Each record
carries its distinct ``vendors`` array, computed inside the row, so per-vendor
counts are a plain explode and aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestry.functions.text import is_blank, text_date
from harvestry.operators.keys import checked_broadcast
from harvestry.operators.products import product_vendors


def report_set(merged_valid: DataFrame, backfill: DataFrame) -> DataFrame:
    """(cve, cnvd, is_ics, vul_type, vendors, released) for merged and back-filled records."""
    merged = merged_valid.select("cve", "cnvd", "is_ics", "vul_type", "vendors", "released")
    extra = backfill.select("cve", "cnvd", "is_ics", F.lit(None).cast("string").alias("vul_type"),
                            product_vendors(F.col("product_lines"), "cnvd").alias("vendors"),
                            text_date("released").alias("released"))
    return merged.unionByName(extra)


def ics_records(reports: DataFrame) -> DataFrame:
    return reports.filter(F.col("is_ics"))


def ics_summary(reports: DataFrame) -> DataFrame:
    """One row: ICS records, distinct types (null counts), distinct vendors, vendor links, no products."""
    ics = ics_records(reports)
    per_record = ics.agg(
        F.count(F.lit(1)).alias("ics_records"),
        F.count_distinct(F.struct("vul_type")).alias("types"),
        F.coalesce(F.sum(F.size("vendors")), F.lit(0)).cast("bigint").alias("vendor_links"),
        F.count_if(F.size("vendors") == 0).alias("no_products"))
    vendors = ics.select(F.explode("vendors").alias("vendor")).agg(
        F.count_distinct("vendor").alias("vendors"))
    # Both sides are single-row global aggregates; joining them on a constant
    # key keeps the plan a one-row join.
    return (per_record.withColumn("__k", F.lit(1))
            .join(vendors.withColumn("__k", F.lit(1)), "__k")
            .select("ics_records", "types", "vendors", "vendor_links", "no_products"))


def ics_by_type(reports: DataFrame) -> DataFrame:
    return ics_records(reports).groupBy("vul_type").agg(F.count(F.lit(1)).alias("n"))


def ics_by_vendor(reports: DataFrame) -> DataFrame:
    return (ics_records(reports).select(F.explode("vendors").alias("vendor"))
            .groupBy("vendor").agg(F.count(F.lit(1)).alias("n")))


def ics_by_year(reports: DataFrame) -> DataFrame:
    """Industrial-control records per release year (null when the date is missing)."""
    return (ics_records(reports).select(F.year("released").alias("year"))
            .groupBy("year").agg(F.count(F.lit(1)).alias("n")))


def severity_by_year(merged_valid: DataFrame) -> DataFrame:
    return (merged_valid.select(F.year("released").alias("year"),
                                F.col("cvss.severity").alias("severity"))
            .groupBy("year", "severity").agg(F.count(F.lit(1)).alias("n")))


def vendor_cve_pairs(cve: DataFrame) -> DataFrame:
    """Distinct (vendor, cve) pairs, deduplicated per row before any shuffle."""
    rows = cve.filter(~is_blank("cve"))
    return (rows.select("cve", F.explode(product_vendors(F.col("product_lines"), "cve"))
                        .alias("vendor"))
            .dropDuplicates(["vendor", "cve"]))


def vendor_cves_by_year(cve: DataFrame) -> DataFrame:
    rows = cve.filter(~is_blank("cve"))
    pairs = rows.select("cve", F.year(text_date("released")).alias("year"),
                        F.explode(product_vendors(F.col("product_lines"), "cve")).alias("vendor"))
    return (pairs.dropDuplicates(["vendor", "year", "cve"])
            .groupBy("vendor", "year").agg(F.count(F.lit(1)).alias("cves")))


def vendor_cve_counts(cve: DataFrame) -> DataFrame:
    return vendor_cve_pairs(cve).groupBy("vendor").agg(F.count(F.lit(1)).alias("cves"))


def top_vendors(cve: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vendors named in most distinct CVE ids; ties by vendor."""
    top = vendor_cve_counts(cve).orderBy(F.col("cves").desc(), F.col("vendor").asc()).limit(k)
    w = Window.orderBy(F.col("cves").desc(), F.col("vendor").asc())
    return top.select(F.row_number().over(w).alias("rank"), "vendor", "cves")


def approx_vendor_cves(cve: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct CVE ids per vendor (HyperLogLog++, relative deviation ``rsd``)."""
    rows = cve.filter(~is_blank("cve"))
    pairs = rows.select("cve", F.explode(product_vendors(F.col("product_lines"), "cve"))
                        .alias("vendor"))
    return pairs.groupBy("vendor").agg(
        F.approx_count_distinct("cve", rsd).cast("double").alias("approx_cves"))


def regex_matches(values: DataFrame, value_col: str, patterns: DataFrame,
                  max_broadcast: int = 10_000, chunk: int = 2_000) -> DataFrame:
    """(pattern, value) for every non-blank pattern that finds a match in a value.

    Regex matching has no join key, so each value is tested against the
    pattern list. The list is broadcast when it holds at most
    ``max_broadcast`` distinct patterns; a longer list is split into bounded
    chunks, each broadcast and matched in turn, so no step holds more than one
    chunk of patterns and no step pairs rows without a broadcast side.
    """
    pats = patterns.filter(~is_blank("pattern")).select("pattern").dropDuplicates(["pattern"])
    vals = values.select(F.col(value_col).alias("__v")).filter(F.col("__v").isNotNull())
    small = checked_broadcast(pats, max_broadcast)
    if small is not pats:
        pieces = [small]
    else:
        n_chunks = pats.count() // chunk + 1
        numbered = pats.withColumn("__c", F.abs(F.xxhash64("pattern")) % F.lit(n_chunks))
        pieces = [F.broadcast(numbered.filter(F.col("__c") == i).drop("__c"))
                  for i in range(n_chunks)]
    hits = None
    for piece in pieces:
        h = vals.join(piece, F.expr("regexp_like(__v, pattern)")).select(
            "pattern", F.col("__v").alias(value_col))
        hits = h if hits is None else hits.unionByName(h)
    return hits


def pattern_hits(patterns: DataFrame, vendors: DataFrame, max_broadcast: int = 10_000,
                 chunk: int = 2_000) -> DataFrame:
    """Per non-blank pattern (as written), the number of distinct vendors it finds a match in.

    Every pattern is counted against the whole vendor list, independently of
    the others; patterns matching nothing count 0.
    """
    pats = patterns.filter(~is_blank("pattern")).select("pattern").dropDuplicates(["pattern"])
    vend = vendors.select("vendor").filter(F.col("vendor").isNotNull()).dropDuplicates(["vendor"])
    hits = regex_matches(vend, "vendor", pats, max_broadcast, chunk)
    counts = hits.groupBy("pattern").agg(F.count(F.lit(1)).alias("vendors"))
    return (pats.join(counts, "pattern", "left")
            .select("pattern", F.coalesce("vendors", F.lit(0)).cast("bigint").alias("vendors")))
