"""The software catalogue: rows extracted from vendor listings and installer links.

The catalogue key is (name, version), compared exactly as stored with null
equal to null; first arrival (lowest ``seq``) wins. Rows without a usable
name are set aside with the reason before anything is inserted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.functions.text import is_blank, utrim
from harvestry.operators.advisories import first_by_cve
from harvestry.operators.cvss import grade
from harvestry.operators.keys import quarantine
from harvestry.operators.products import product_rows

CATALOGUE_KEY = ("name", "version")
CATALOGUE_COLUMNS = ["seq", "site_id", "name", "version", "vendor", "download_url", "seen_at"]


def quarantine_software(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows, and rejects (seq, site_id, reason) for blank names."""
    return quarantine(rows, {"empty name": is_blank("name")}, ["seq", "site_id"])


def named_rows(rows: DataFrame) -> DataFrame:
    """Rows with a usable name, the name trimmed of white space (case kept)."""
    return rows.filter(~is_blank("name")).withColumn("name", utrim("name"))


def software_versions(rows: DataFrame) -> DataFrame:
    named = named_rows(rows)
    version = F.when(F.col("version") != "", F.col("version"))
    return named.groupBy("name").agg(
        F.count_distinct(version).alias("versions"),
        F.count_distinct("site_id").alias("sites"),
        F.count(F.lit(1)).alias("rows"),
        F.max("seen_at").alias("last_seen"))


def shared_names(rows: DataFrame) -> DataFrame:
    named = named_rows(rows)
    per = named.groupBy("name").agg(F.count_distinct("site_id").alias("sites"),
                                    F.count_distinct("vendor").alias("vendors"))
    return per.filter(F.col("sites") >= 2)


def product_key(name: Column | str, version: Column | str) -> list[Column]:
    """``name`` and ``version`` as catalogue and advisories can be compared by them: trimmed and
    lower-cased, the version without one leading 'v'. Empty ones are null."""
    version = F.regexp_replace(F.lower(utrim(version)), "^v", "")
    return [F.nullif(F.lower(utrim(name)), F.lit("")).alias("name"), F.nullif(version, F.lit("")).alias("version")]


def vulnerable_software(software: DataFrame, cve: DataFrame) -> DataFrame:
    """Catalogued (name, version) pairs that CVEs affect for certain or possibly, and the worst score.

    A CVE affects an entry if it names the same version of a product of that name. It possibly
    does if either version is unknown. CVEs are counted per product and version first, and
    entries then meet those counts, so the versions and CVEs of a popular product are
    never paired.
    """
    entries = software.select(*product_key("name", "version")).dropna(subset=["name"]).distinct()
    first = first_by_cve(cve, ["product_lines", "cvss"])
    score = first.select("cve", "seq", grade(F.col("cvss"))["base_score"].alias("score"))
    products = product_rows(first.select("seq", "product_lines"), "cve")
    named = (products.select("seq", *product_key(F.translate("name", "_", " "), F.col("version")))
             .dropna(subset=["name"]).distinct())
    # For each name and CVE, whether some product of it has no version.
    open_ = named.groupBy("name", "seq").agg(F.bool_or(F.col("version").isNull()).alias("open"))
    by_name = open_.groupBy("name").agg(F.count("*").alias("all"), F.count_if("open").alias("unversioned"))
    by_version = (named.dropna().join(open_, ["name", "seq"]).join(score, "seq").groupBy("name", "version")
                  .agg(F.count("*").alias("cves"), F.count_if("open").alias("shared"), F.max("score").alias("worst_score")))
    met = entries.join(by_name, "name").join(by_version, ["name", "version"], "left")
    possible = F.when(F.col("version").isNull(), F.col("all")).otherwise(F.col("unversioned") - F.coalesce("shared", F.lit(0)))
    return (met.select("name", "version", F.coalesce("cves", F.lit(0)).alias("cves"), possible.alias("possible_cves"), "worst_score")
            .filter("cves + possible_cves > 0"))
