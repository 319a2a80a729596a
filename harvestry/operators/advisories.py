"""Reconcile the three advisory feeds (CVE, CNVD, CNNVD) into one record per CVE id.

Vocabulary used throughout:

* *blank*   - null or only Unicode white space;
* *present* - neither null nor ``''`` (white space counts as present);
* *R, V, N* - for one CVE id, the lowest-``seq`` row of the CVE, CNVD and CNNVD
  feed carrying exactly that id.

Every "lowest seq per key" is an aggregate, combined map-side, and the three
per-CVE selections come out hash-partitioned on ``cve``, so joining R, V and N
shuffles nothing further.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.functions.text import is_blank, let, non_blank, present, text_date
from harvestry.operators.cvss import bad_score, grade, vector_weights, word_weights
from harvestry.operators.keys import first_per_key, quarantine
from harvestry.operators.products import nest_products, product_vendors

FEED_KEY = ("cve", "cnvd", "cnnvd")
# Default vulnerability type ("other") when the CNNVD feed gives none.
OTHER_TYPE = "其他"


def first_records(feed: DataFrame) -> DataFrame:
    """Earliest row of each feed key (cve, cnvd, cnnvd); null equals null, exact strings."""
    return first_per_key(feed, FEED_KEY)


def first_feed_records(cve: DataFrame, cnvd: DataFrame, cnnvd: DataFrame) -> DataFrame:
    """Earliest row per feed and feed key, from all three feeds in one aggregation."""
    cols = ["seq", "record_id", *FEED_KEY]
    tagged = (cve.select(F.lit("cve").alias("feed"), *cols)
              .unionByName(cnvd.select(F.lit("cnvd").alias("feed"), *cols))
              .unionByName(cnnvd.select(F.lit("cnnvd").alias("feed"), *cols)))
    return first_per_key(tagged, ("feed", *FEED_KEY)).select("feed", *cols)


def ics_ids(ics_list: DataFrame) -> DataFrame:
    """Distinct CNVD ids of the ICS list, with a marker column ``listed``."""
    return ics_list.select("cnvd").dropDuplicates(["cnvd"]).withColumn("listed", F.lit(True))


def flag_ics_by_id(cnvd_rows: DataFrame, ics: DataFrame) -> DataFrame:
    """Set ``is_ics`` to true when flagged at capture or listed; otherwise false, never null.

    Listed ids without a record add no row.
    """
    ids = ics_ids(ics)
    return (cnvd_rows.join(ids, "cnvd", "left")
            .withColumn("is_ics", F.coalesce(F.col("is_ics"), F.lit(False))
                        | F.coalesce(F.col("listed"), F.lit(False)))
            .drop("listed"))


def first_by_cve(feed: DataFrame, cols: list[str]) -> DataFrame:
    """Lowest-seq row per distinct non-blank ``cve`` (exact), keeping ``cols``."""
    keep = ["seq", "cve", *[c for c in cols if c not in ("seq", "cve")]]
    return first_per_key(feed.filter(~is_blank("cve")).select(*keep), ["cve"])


def _prefixed(df: DataFrame, prefix: str, key: str = "cve") -> DataFrame:
    return df.select(F.col(key), *[F.col(c).alias(prefix + c) for c in df.columns if c != key])


def _first_present(*cols: Column) -> Column:
    return F.coalesce(*[present(c) for c in cols])


def _first_array(*cols: Column) -> Column:
    return F.coalesce(*[F.when(F.size(c) > 0, c) for c in cols])


# Input columns each merged output needs, by feed (r: CVE, v: CNVD, n: CNNVD).
MERGE_INPUTS = {
    "record_id": {}, "cve": {},
    "cnvd": {"v": ["cnvd"]},
    "cnnvd": {"r": ["cnnvd"], "n": ["cnnvd"]},
    "is_ics": {"v": ["cnvd", "is_ics"]},
    "vul_type": {"n": ["vul_type"]},
    "name": {"v": ["name"], "n": ["name"]},
    "threat_type": {"n": ["threat_type"]},
    "released": {"r": ["released"], "v": ["released"], "n": ["released"]},
    "updated": {"r": ["updated"], "v": ["updated"], "n": ["updated"]},
    "description": {"r": ["description"], "v": ["description"], "n": ["description"]},
    "advice": {"r": ["advice"], "v": ["advice"], "n": ["advice"]},
    "refs": {"r": ["refs"], "v": ["refs"], "n": ["refs"]},
    "products": {"r": ["product_lines"]},
    "vendors": {"r": ["product_lines"]},
    "cvss": {"r": ["cvss"], "v": ["cvss"]},
    "seq": {},
}
MERGED_COLUMNS = list(MERGE_INPUTS)


def _merge_fields(outputs: list[str]) -> dict[str, Column]:
    rc, vc = F.col("r_cvss"), F.col("v_cvss")
    fields = {
        "record_id": lambda: F.sha2(F.col("cve"), 256),
        "cve": lambda: F.col("cve"),
        "cnvd": lambda: F.col("v_cnvd"),
        "cnnvd": lambda: F.coalesce(present(F.col("r_cnnvd")), F.col("n_cnnvd")),
        "is_ics": lambda: (F.col("v_seq").isNotNull()
                           & (F.coalesce(F.col("v_is_ics"), F.lit(False))
                              | F.coalesce(F.col("v_listed"), F.lit(False)))),
        "vul_type": lambda: F.coalesce(non_blank(F.col("n_vul_type")), F.lit(OTHER_TYPE)),
        "name": lambda: _first_present(F.col("v_name"), F.col("n_name")),
        "threat_type": lambda: non_blank(F.col("n_threat_type")),
        "released": lambda: F.coalesce(text_date("r_released"), text_date("v_released"),
                                       text_date("n_released")),
        "updated": lambda: F.coalesce(text_date("r_updated"), text_date("v_updated"),
                                      text_date("n_updated")),
        "description": lambda: _first_present(F.col("r_description"), F.col("n_description"),
                                              F.col("v_description")),
        "advice": lambda: F.coalesce(_first_array(F.col("n_advice"), F.col("v_advice")),
                                     F.col("r_advice")),
        "refs": lambda: F.coalesce(_first_array(F.col("r_refs"), F.col("v_refs"), F.col("n_refs")),
                                   F.array().cast("array<string>")),
        "products": lambda: nest_products(F.col("r_product_lines"), "cve"),
        "vendors": lambda: product_vendors(F.col("r_product_lines"), "cve"),
        "cvss": lambda: _merged_cvss(rc, vc),
        "seq": lambda: F.col("r_seq"),
    }
    return {o: fields[o]().alias(o) for o in outputs}


def _merged_cvss(rc: Column, vc: Column) -> Column:
    """The CVE feed's CVSS if present, else the CNVD feed's, with weights and grade.

    The chosen raw struct, its six weights and its grade are each computed
    once (bound with :func:`let`) and then assembled.
    """
    def assemble(c: Column) -> Column:
        g = c["grade"]
        w = c["weights"]
        return F.when(c["raw"].isNotNull(), F.struct(
            g["base_score"].alias("base_score"),
            *[w[x].alias(x) for x in ("access_vector", "access_complexity", "authentication",
                                       "conf_impact", "integ_impact", "avail_impact")],
            g["severity"].alias("severity"), g["readable"].alias("readable")))
    chosen = F.when(rc.isNotNull(), rc).otherwise(vc)
    weights = F.when(rc.isNotNull(), word_weights(rc)).when(vc.isNotNull(),
                                                            vector_weights(vc["vector"]))
    staged = let(chosen, lambda raw: F.struct(raw.alias("raw"), grade(raw).alias("grade")))
    return let(F.struct(staged["raw"].alias("raw"), staged["grade"].alias("grade"),
                        weights.alias("weights")), assemble)


def merge_advisories(cve: DataFrame, cnvd: DataFrame, cnnvd: DataFrame,
                     ics: DataFrame, outputs: list[str] | None = None) -> DataFrame:
    """One merged advisory per distinct non-blank CVE id, fields chosen by feed precedence.

    ``outputs`` names the merged columns wanted (all of :data:`MERGED_COLUMNS`
    by default); each feed is read for only the columns those outputs need,
    since the lowest-seq selection packs its columns into one struct that
    column pruning cannot see through. Keeps every merged record, including
    those whose score is unreadable (``cvss.readable`` false);
    :func:`split_unreadable` sets those aside. Products come from the CVE
    feed only, nested by vendor; ``vendors`` lists their distinct vendors.
    """
    outputs = list(outputs or MERGED_COLUMNS)
    need = {"r": set(), "v": set(), "n": set()}
    for o in outputs:
        for feed, cols in MERGE_INPUTS[o].items():
            need[feed].update(cols)
    if "is_ics" in outputs:
        need["v"].add("cnvd")
    r = _prefixed(first_by_cve(cve, sorted(need["r"])), "r_")
    joined = r
    if need["v"] or "is_ics" in outputs:
        first = first_by_cve(cnvd, sorted(need["v"]))
        if "is_ics" in outputs:  # before the join, so that CVEs without a CNVD id don't meet under one null
            first = first.join(ics_ids(ics), "cnvd", "left")
        joined = joined.join(_prefixed(first, "v_"), "cve", "left")
    if need["n"]:
        joined = joined.join(_prefixed(first_by_cve(cnnvd, sorted(need["n"])), "n_"), "cve", "left")
    return joined.select(*_merge_fields(outputs).values())


def pending_ids(cve: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct non-blank CVE ids of the CVE feed that ``stored`` (``cve``) doesn't hold, as exact strings."""
    return cve.filter(~is_blank("cve")).select("cve").distinct().join(stored.select("cve"), "cve", "left_anti")


def merge_pending(ids: DataFrame, cve: DataFrame, cnvd: DataFrame, cnnvd: DataFrame, ics: DataFrame,
                  outputs: list[str] | None = None) -> DataFrame:
    """:func:`merge_advisories` of the CVEs in ``ids`` only.

    The feeds are narrowed to these ids before they are grouped, so a small
    number of new CVEs costs one pass over the feeds' ids, not a shuffle of their records.
    """
    own = ids.select("cve").distinct()
    cve, cnvd, cnnvd = (feed.join(own, "cve", "left_semi") for feed in (cve, cnvd, cnnvd))
    return merge_advisories(cve, cnvd, cnnvd, ics, outputs)


ADVISORY_REVISION_FIELDS = ("advice", "cvss", "description", "name", "product_lines", "refs", "released", "threat_type",
                            "updated", "vul_type")


def advisory_revisions(feeds: dict[str, DataFrame]) -> DataFrame:
    """Feed keys that were published more than once, and which fields their first and last record differ in.

    One aggregation over all feeds keeps a record's hash per field, so descriptions and
    lists aren't shuffled. Null equals null and differs from an empty string; lists
    are compared in their order.
    """
    def digests(feed: DataFrame) -> Column:
        # A struct is never null, so that a null field has a text of its own.
        return F.struct(*[F.sha2(F.to_json(F.struct(F.col(c).alias("v")), {"ignoreNullFields": "false"}), 256).alias(c)
                          for c in ADVISORY_REVISION_FIELDS])

    rows = functools.reduce(DataFrame.unionByName, [
        feed.select(F.lit(name).alias("feed"), *FEED_KEY, F.struct("seq", digests(feed).alias("fields")).alias("r"))
        for name, feed in feeds.items()])
    ends = rows.groupBy("feed", *FEED_KEY).agg(F.min("r").alias("first"), F.max("r").alias("last"),
                                               (F.count("*") - 1).alias("revisions")).filter("revisions > 0")
    changed = F.filter(F.array(*[F.when(F.col(f"first.fields.{c}") != F.col(f"last.fields.{c}"), F.lit(c))
                                 for c in ADVISORY_REVISION_FIELDS]), lambda c: c.isNotNull())
    return ends.select("feed", F.col("first.seq").alias("first_seq"), F.col("last.seq").alias("last_seq"), *FEED_KEY,
                       "revisions", changed.alias("changed"))


def split_unreadable(merged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid merged records, and rejects (cve, reason) whose score cannot be read."""
    unreadable = F.coalesce(~F.col("cvss.readable"), F.lit(False))
    return quarantine(merged, {"bad score": unreadable}, ["cve"])


KEY_OUTPUTS = ["cve", "cnvd", "cnnvd", "is_ics", "vul_type", "cvss"]
TEXT_OUTPUTS = ["cve", "name", "description", "threat_type", "released", "updated"]


def merged_keys(merged: DataFrame) -> DataFrame:
    """Keys, cross-feed ids, ICS flag, type and graded score of merged records."""
    return merged.select("cve", "cnvd", "cnnvd", "is_ics", "vul_type",
                         F.col("cvss.base_score").alias("base_score"),
                         F.col("cvss.severity").alias("severity"))


def merged_text(merged: DataFrame) -> DataFrame:
    return merged.select("cve", "name", "description", "threat_type", "released", "updated")


def merged_cnvd_ids(cve: DataFrame, cnvd: DataFrame) -> DataFrame:
    """CNVD ids absorbed by the CVE-based merge: V.cnvd for every non-blank CVE-feed id."""
    r = cve.filter(~is_blank("cve")).select("cve").dropDuplicates(["cve"])
    v = first_by_cve(cnvd, ["cnvd"])
    return r.join(v, "cve").select("cnvd").dropDuplicates(["cnvd"])


def backfill_records(cve: DataFrame, cnvd: DataFrame, ics: DataFrame) -> DataFrame:
    """First CNVD row of each non-blank CNVD id the merge did not absorb, ICS-flagged."""
    absorbed = merged_cnvd_ids(cve, cnvd)
    first = first_per_key(cnvd.filter(~is_blank("cnvd")), ["cnvd"])
    left = first.join(absorbed, "cnvd", "left_anti")
    return flag_ics_by_id(left, ics)


def conform_records(feed: DataFrame) -> DataFrame:
    """Blank types to null and date text to dates, everything else as stored."""
    return feed.select(
        "seq", "record_id", "cve", "cnvd", "cnnvd",
        non_blank(F.col("vul_type")).alias("vul_type"),
        non_blank(F.col("threat_type")).alias("threat_type"),
        text_date("released").alias("released"),
        text_date("updated").alias("updated"))


def cve_feed_checks() -> dict[str, Column]:
    """Reasons a CVE-feed row cannot be merged, as failing conditions."""
    return {"empty id": is_blank("cve"), "bad score": bad_score(F.col("cvss"))}


def quarantine_cve_feed(cve: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid CVE-feed rows, and rejects (seq, cve, reason), one per failed check."""
    return quarantine(cve, cve_feed_checks(), ["seq", "cve"])


def merge_audit(cve: DataFrame) -> DataFrame:
    """Outcome counts of merging the CVE feed into an empty table.

    Per row: ``empty`` (blank id), else ``skipped`` (a lower seq has the same
    id), else ``failed`` (bad score), else ``merged``. One aggregation by id
    settles it: every row but the first of an id is skipped.
    """
    per_id = (cve.filter(~is_blank("cve")).groupBy("cve")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.min(F.struct("seq", bad_score(F.col("cvss")).alias("bad"))).alias("first")))
    first_outcome = F.when(F.col("first.bad"), F.lit("failed")).otherwise(F.lit("merged"))
    from_ids = per_id.select(F.explode(F.array(
        F.struct(F.lit("skipped").alias("outcome"), (F.col("rows") - 1).alias("n")),
        F.struct(first_outcome.alias("outcome"), F.lit(1).cast("bigint").alias("n")))).alias("o"))
    empty = cve.filter(is_blank("cve")).select(
        F.struct(F.lit("empty").alias("outcome"), F.lit(1).cast("bigint").alias("n")).alias("o"))
    return (from_ids.unionByName(empty).select("o.*")
            .groupBy("outcome").agg(F.sum("n").alias("n"))
            .filter(F.col("n") > 0))


def cross_reference_conflicts(cve: DataFrame, cnnvd: DataFrame) -> DataFrame:
    """CVE records whose CNNVD cross-reference names a CNNVD record for another CVE."""
    r = first_by_cve(cve, ["cnnvd"]).filter(present(F.col("cnnvd")).isNotNull())
    n = first_per_key(cnnvd.select("seq", "cnnvd", "cve"), ["cnnvd"]).select(
        "cnnvd", F.col("cve").alias("cnnvd_cve"))
    return (r.join(n, "cnnvd")
            .filter(~is_blank("cnnvd_cve") & (F.col("cnnvd_cve") != F.col("cve")))
            .select("cve", "cnnvd", "cnnvd_cve"))


def release_lag_by_year(cve: DataFrame, cnvd: DataFrame) -> DataFrame:
    """Days from CVE to CNVD publication of the same id, averaged per CVE release year."""
    r = first_by_cve(cve, ["released"]).select("cve", text_date("released").alias("r_date"))
    v = first_by_cve(cnvd, ["released"]).select("cve", text_date("released").alias("v_date"))
    pairs = (r.join(v, "cve").filter(F.col("r_date").isNotNull() & F.col("v_date").isNotNull())
             .select(F.year("r_date").alias("year"),
                     F.datediff("v_date", "r_date").alias("lag")))
    return pairs.groupBy("year").agg(F.count(F.lit(1)).alias("pairs"),
                                     F.avg("lag").alias("avg_lag"),
                                     F.max("lag").alias("max_lag"))


def feed_coverage(cve: DataFrame, cnvd: DataFrame, cnnvd: DataFrame) -> DataFrame:
    """Number of distinct CVE ids per combination of feeds carrying them."""
    def ids(df: DataFrame, name: str) -> DataFrame:
        return df.filter(~is_blank("cve")).select(
            "cve", *[F.lit(name == f).alias(f"in_{f}") for f in ("cve", "cnvd", "cnnvd")])
    per_id = (ids(cve, "cve").unionByName(ids(cnvd, "cnvd")).unionByName(ids(cnnvd, "cnnvd"))
              .groupBy("cve").agg(*[F.bool_or(f"in_{f}").alias(f"in_{f}")
                                    for f in ("cve", "cnvd", "cnnvd")]))
    return per_id.groupBy("in_cve", "in_cnvd", "in_cnnvd").agg(F.count(F.lit(1)).alias("ids"))
