"""Merging only what a store lacks, stored exports, revisions and products without versions."""

from __future__ import annotations

import json
import os

import pandas as pd
from pyspark.sql import functions as F

from harvestry.operators import advisories as adv
from harvestry.operators import software
from harvestry.plans import advisories as jobs
from harvestry.plans import pipeline
from harvestry.session import new_table_path
from harvestry.sources.exports import ADVISORY_EXPORT, read_export
from harvestry.sources.tables import FEED, SCHEMAS, Tables
from tests.conftest import rows_of_spark


def feeds(spark, sf_dir):
    t = Tables(spark, sf_dir)
    return t.cve_feed, t.cnvd_feed, t.cnnvd_feed, t.ics_list


def test_a_rerun_adds_nothing(spark, small_dir):
    whole = jobs.merged_advisory_keys(spark, small_dir)
    path = new_table_path(spark, "store")
    kept = whole.filter(F.crc32("cve") % 3 == 0).withColumn("severity", F.lit("as stored"))
    kept.write.parquet(path)
    first, rejects = pipeline.merge_into_store(spark, *feeds(spark, small_dir), path)
    assert rows_of_spark(first) == rows_of_spark(whole.filter(F.crc32("cve") % 3 != 0))
    second, _ = pipeline.merge_into_store(spark, *feeds(spark, small_dir), path)
    assert second.count() == 0 and rejects.columns == ["cve", "reason"]
    stored = spark.read.parquet(path)
    assert stored.count() == whole.count() and stored.filter("severity = 'as stored'").count() == kept.count()


def test_only_pending_ids_reach_the_merge(spark, small_dir):
    cve, *others = feeds(spark, small_dir)
    everything = spark.createDataFrame([], "cve string")
    assert (rows_of_spark(adv.merge_pending(adv.pending_ids(cve, everything), cve, *others, ["cve", "is_ics", "name"]))
            == rows_of_spark(adv.merge_advisories(cve, *others, ["cve", "is_ics", "name"])))


def test_exported_lines(spark, sf_dir, tmp_path):
    lines = pd.read_parquet(os.path.join(sf_dir, "feed_exports.parquet")).line
    documents = []
    for line in lines:
        try:
            document = json.loads(line)
        except ValueError:
            continue
        if isinstance(document, dict):
            documents.append(document)
    want = sorted((d["_id"]["$oid"], (d.get("vulnerability") or {}).get("cve") or "", len(d.get("product") or [])) for d in documents)
    got = jobs.stored_advisories(spark, sf_dir).select("record_id", F.coalesce("cve", F.lit("")), F.coalesce(F.size("products"), F.lit(0)))
    assert sorted((a, b, max(c, 0)) for a, b, c in got.collect()) == want
    (tmp_path / "lines.json").write_text("\n".join([*lines, "[1, 2]"]), encoding="utf-8")
    docs, rejects = read_export(spark, str(tmp_path / "lines.json"), ADVISORY_EXPORT)
    assert docs.count() == len(documents)
    assert rejects.count() == sum(1 for x in lines if x.strip()) + 1 - len(documents)


def test_revisions_tell_null_from_empty_and_keep_order(spark):
    base = dict.fromkeys(f.name for f in FEED) | {"cve": "CVE-1", "advice": [], "refs": ["a", "b"], "product_lines": []}
    records = [base | {"seq": 1, "name": None, "description": "same"}, base | {"seq": 5, "name": "between"},
               base | {"seq": 9, "name": "", "refs": ["b", "a"], "description": "same", "record_id": "other"},
               base | {"seq": 2, "cnvd": "once"}]
    feed = spark.createDataFrame([tuple(r[f.name] for f in FEED) for r in records], FEED)
    rows = adv.advisory_revisions({"cve": feed}).collect()
    assert [tuple(r) for r in rows] == [("cve", 1, 9, "CVE-1", None, None, 2, ["name", "refs"])]


def test_versions_unknown_on_either_side(spark):
    entry = dict.fromkeys(SCHEMAS["software_found"].fieldNames())
    names = [("Web  Tool", "1"), ("web_tool", "1"), ("Tool", " V1.0 "), ("tool ", None), ("TOOL", ""), ("tool", "2"), (None, "1"), (" ", "1")]
    found = spark.createDataFrame([tuple((entry | {"name": n, "version": v}).values()) for n, v in names], SCHEMAS["software_found"])
    record = dict.fromkeys(f.name for f in FEED) | {"advice": [], "refs": []}

    def cve(seq, name, score, *lines):
        cvss = (score, *[None] * 8)
        return tuple((record | {"seq": seq, "cve": name, "cvss": cvss, "product_lines": [f"cpe:/a:v:{x}" for x in lines]}).values())

    feed = spark.createDataFrame([cve(1, "A", "5", "tool:1.0", "tool"), cve(2, "B", "9.5", "tool:V1.0"), cve(3, "C", "n/a", "Tool"),
                                  cve(4, "B", "1", "tool:2"), cve(5, " ", "10", "tool:2")], FEED)
    rows = {tuple(r) for r in software.vulnerable_software(found, feed).collect()}
    assert rows == {("tool", "1.0", 2, 1, 9.5), ("tool", None, 0, 3, None), ("tool", "2", 0, 2, None)}
