"""Repair the free-text CVE field of advisory records and settle id collisions.

The CNVD feed stores the CVE id as typed: padded, with a space instead of the
first hyphen, several ids in one field, or junk. Repair classifies each value
and gives one row per resulting id; :func:`claim_split_ids` then makes sure an
id split out of a list never duplicates a record that already holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CANONICAL_RE = r"^CVE-[0-9]{4}-[0-9]{4,}\z"
ONE_SPACE_RE = r"^CVE [0-9]{4}-[0-9]{4,}\z"
# An id inside longer text; spaces are allowed around the hyphens.
EMBEDDED_RE = r"CVE *- *[0-9]{4} *- *[0-9]{4,}"

OUTCOMES = ("missing", "canonical", "repaired", "invalid", "split")


def repair_cve_ids(df: DataFrame, id_col: str = "cve") -> DataFrame:
    """One row per resulting id: all columns of ``df`` but ``id_col``, then pos, outcome, cve.

    Cases, first match wins: null or ``''`` is missing (null id); an exact
    ``CVE-dddd-dddd+`` is canonical; ``CVE dddd-dddd+`` is repaired with a
    hyphen; otherwise every embedded id (spaces removed) is split out, in
    order of first appearance, retrying on the space-free text when the raw
    text has none; nothing found is invalid (null id).
    """
    raw = F.col(id_col)
    found = F.transform(F.regexp_extract_all(raw, F.lit(EMBEDDED_RE), 0),
                        lambda m: F.regexp_replace(m, " ", ""))
    found_nospace = F.regexp_extract_all(F.regexp_replace(raw, " ", ""), F.lit(EMBEDDED_RE), 0)
    ids = F.array_distinct(F.when(F.size(found) > 0, found).otherwise(found_nospace))
    outcome = (F.when(raw.isNull() | (raw == ""), F.lit("missing"))
               .when(raw.rlike(CANONICAL_RE), F.lit("canonical"))
               .when(raw.rlike(ONE_SPACE_RE), F.lit("repaired"))
               .when(F.size(ids) == 0, F.lit("invalid"))
               .otherwise(F.lit("split")))
    single = (F.when(outcome == "canonical", raw)
              .when(outcome == "repaired", F.regexp_replace(raw, " ", "-")))
    results = F.when(outcome == "split", ids).otherwise(F.array(single))
    rest = [c for c in df.columns if c != id_col]
    return (df.select(*rest, outcome.alias("outcome"), F.posexplode(results).alias("pos0", "cve"))
            .select(*rest, (F.col("pos0") + 1).alias("pos"), "outcome", "cve"))


def claim_split_ids(repaired: DataFrame) -> DataFrame:
    """Settle who keeps which id after repair: one (seq, cve) row per kept id.

    Canonical and repaired rows always keep their id. A split id goes to the
    split row with the lowest (seq, pos), unless a canonical or repaired row
    holds it. A record whose split ids are all lost, and every missing or
    invalid record, is kept once with a null id, so no record is lost.

    The claim is one aggregation per id, combined map-side, so an id shared by
    many records does not gather them in one task.
    """
    holders = repaired.filter(F.col("cve").isNotNull())
    rank = F.when(F.col("outcome") == "split", 1).otherwise(0)
    claims = (holders.groupBy("cve")
              .agg(F.min(F.struct(rank.alias("rank"), F.col("seq"), F.col("pos"))).alias("w")))
    split_winners = (claims.filter(F.col("w.rank") == 1)
                     .select(F.col("w.seq").alias("seq"), F.col("cve")))
    kept = (repaired.filter(F.col("outcome").isin("canonical", "repaired"))
            .select("seq", "cve"))
    split_seqs = repaired.filter(F.col("outcome") == "split").select("seq").dropDuplicates(["seq"])
    losers = (split_seqs.join(split_winners.select("seq").dropDuplicates(["seq"]), "seq", "left_anti")
              .select("seq", F.lit(None).cast("string").alias("cve")))
    unset = (repaired.filter(F.col("outcome").isin("missing", "invalid"))
             .select("seq", F.lit(None).cast("string").alias("cve")))
    return kept.unionByName(split_winners).unionByName(losers).unionByName(unset)


def repair_audit(repaired: DataFrame) -> DataFrame:
    """Per outcome: distinct source records in, rows out."""
    return repaired.groupBy("outcome").agg(F.count_distinct("seq").alias("n_in"),
                                           F.count(F.lit(1)).alias("n_out"))
