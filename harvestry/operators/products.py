"""Advisory-to-product facts from the feeds' raw product lines.

Each feed writes affected products in its own line format:

* CVE:   ``cpe:/<part>:<vendor>:<product>[:<version>[:...]]``
* CNVD:  ``Vendor Product Words Version`` separated by single spaces
* CNNVD: ``Vendor Product:Version``

A line is parsed by Spark expressions inside the row (``transform`` over the
array), so the fact table and the nested per-vendor form need no shuffle: a
record's products never leave the task that read the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.functions.text import contains_digit, is_blank, let, utrim, ws_split

# Lines meaning "no product information yet".
NONE_YET = ("暂无", "暂无数据")


def cpe_product(line: Column) -> Column:
    """struct(vendor, name, version, part) of a CPE line, or null when it has under four fields."""
    return let(F.split(line, ":"), lambda f: F.when(line.isNotNull() & (F.size(f) >= 4), F.struct(
        F.get(f, 2).alias("vendor"), F.get(f, 3).alias("name"), F.get(f, 4).alias("version"),
        F.regexp_replace(F.get(f, 1), "/", "").alias("part"))))


def cnvd_product(line: Column) -> Column:
    """struct(vendor, name, version) of a CNVD line, or null for blank and placeholder lines."""
    def parse(t: Column, tok: Column) -> Column:
        n = F.size(tok)
        last = F.get(tok, n - 1)
        has_version = (n > 1) & contains_digit(last)
        name = (F.when(n == 1, F.lit(None).cast("string"))
                .when(has_version, F.array_join(F.slice(tok, 2, F.greatest(n - 2, F.lit(0))), " "))
                .otherwise(F.array_join(F.slice(tok, 2, F.greatest(n - 1, F.lit(0))), " ")))
        return F.when(t.isNotNull() & (t != "") & (t != NONE_YET[0]), F.struct(
            F.get(tok, 0).alias("vendor"), name.alias("name"),
            F.when(has_version, last).alias("version")))
    return let(utrim(line), lambda t: let(F.split(t, " "), lambda tok: parse(t, tok)))


def cnnvd_product(line: Column) -> Column:
    """struct(vendor, name, version) of a CNNVD line, or null for blank and placeholder lines."""
    def parse(f: Column) -> Column:
        words = ws_split(utrim(F.get(f, 0)))
        return let(utrim(F.get(f, F.size(f) - 1)), lambda last: F.struct(
            F.get(words, 0).alias("vendor"), F.get(words, 1).alias("name"),
            F.when((F.size(f) >= 2) & contains_digit(last), last).alias("version")))
    keep = ~is_blank(line) & ~line.isin(*NONE_YET)
    return F.when(keep, let(F.split(line, ":"), parse))


PARSERS = {"cve": cpe_product, "cnvd": cnvd_product, "cnnvd": cnnvd_product}


def parsed_products(lines: Column, dialect: str) -> Column:
    """array<struct(pos, vendor, name, version[, part])> of the producing lines, in line order."""
    parse = PARSERS[dialect]
    with_pos = F.transform(lines, lambda x, i: F.struct(
        (i + 1).alias("pos"), parse(x).alias("p")))
    kept = F.filter(with_pos, lambda e: e["p"].isNotNull())
    return F.transform(kept, lambda e: e["p"].withField("pos", e["pos"]))


def product_rows(feed: DataFrame, dialect: str) -> DataFrame:
    """One row per producing product line: seq, pos, vendor, name, version (and part for CPE)."""
    cols = ["seq", "pos", "vendor", "name", "version"] + (["part"] if dialect == "cve" else [])
    return (feed.select("seq", F.explode(parsed_products(F.col("product_lines"), dialect)).alias("p"))
            .select(*[F.col(f"p.{c}").alias(c) if c != "seq" else F.col("seq") for c in cols]))


def product_vendors(lines: Column, dialect: str) -> Column:
    """Distinct non-null vendors named by a record's product lines (never null)."""
    vendors = F.transform(parsed_products(lines, dialect), lambda p: p["vendor"])
    return F.coalesce(F.array_distinct(F.filter(vendors, lambda v: v.isNotNull())),
                      F.array().cast("array<string>"))


def nest_products(lines: Column, dialect: str = "cve") -> Column:
    """Products grouped by vendor (sorted), each vendor's items in line order, duplicates kept.

    Items are (name, version, part); ``part`` is null outside CPE lines. A
    record with no product gives ``[]``.
    """
    def item(p: Column) -> Column:
        part = p["part"] if dialect == "cve" else F.lit(None).cast("string")
        return F.struct(p["name"].alias("name"), p["version"].alias("version"), part.alias("part"))

    def by_vendor(parsed: Column) -> Column:
        vendors = F.array_sort(F.array_distinct(F.transform(parsed, lambda p: p["vendor"])))
        return F.transform(vendors, lambda v: F.struct(
            v.alias("vendor"),
            F.transform(F.filter(parsed, lambda p: p["vendor"].eqNullSafe(v)), item).alias("items")))
    nested = let(parsed_products(lines, dialect), by_vendor)
    return F.coalesce(nested, F.array().cast(
        "array<struct<vendor:string,items:array<struct<name:string,version:string,part:string>>>>"))


def nest_record_products(feed: DataFrame, dialect: str = "cve") -> DataFrame:
    """seq and its products nested by vendor, one row per feed row."""
    return feed.select("seq", nest_products(F.col("product_lines"), dialect).alias("products"))


__all__ = ["cpe_product", "cnvd_product", "cnnvd_product", "parsed_products", "product_rows",
           "product_vendors", "nest_products", "nest_record_products"]
