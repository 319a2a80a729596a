"""Properties over generated rows: partitioning does not change results, and
id settlement and product nesting lose nothing."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from harvestry.operators import cve_ids, products
from harvestry.operators.keys import first_per_key

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from([None, "", "a", "A", " a"])
ids = st.sampled_from(["", None, "CVE-2015-0001", "CVE 2015-0002", "pending",
                       "CVE-2015-0001, CVE-2015-0003", "CVE CVE-2015-0003",
                       "cve-2015-0004", "CVE-2015-00005 CVE-2015-0001"])
lines = st.lists(st.sampled_from(["cpe:/a:b:x:1", "cpe:/h:a:y", "cpe:/a:b:z:2:sp", "bad", None]),
                 max_size=5)


@SETTINGS
@given(st.lists(st.tuples(keys, keys), min_size=1, max_size=12))
def test_first_per_key_ignores_partitioning(spark, rows):
    data = [(i, a, b) for i, (a, b) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, a string, b string")
    one = sorted(tuple(r) for r in first_per_key(df.repartition(1), ["a", "b"]).collect())
    many = sorted(tuple(r) for r in first_per_key(df.repartition(7), ["a", "b"]).collect())
    assert one == many
    assert len(one) == len({(a, b) for _, a, b in data})
    assert all(s == min(i for i, a, b in data if (a, b) == (ka, kb)) for s, ka, kb in one)


@SETTINGS
@given(st.lists(ids, min_size=1, max_size=10))
def test_claims_lose_no_record(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "seq long, cve string")
    claims = cve_ids.claim_split_ids(cve_ids.repair_cve_ids(df)).collect()
    assert {r.seq for r in claims} == set(range(len(texts)))
    held = [r.cve for r in claims if r.cve is not None]
    split_held = [r.cve for r in claims if r.cve is not None
                  and texts[r.seq] is not None and "," in texts[r.seq]]
    assert len(split_held) == len(set(split_held))
    assert len(held) >= len(set(held))


@SETTINGS
@given(st.lists(lines, min_size=1, max_size=6))
def test_nesting_keeps_every_product(spark, records):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(records)],
                               "seq long, product_lines array<string>")
    facts = products.product_rows(df, "cve").count()
    nested = products.nest_record_products(df, "cve").select(
        F.aggregate("products", F.lit(0), lambda acc, v: acc + F.size(v["items"])).alias("n"))
    assert nested.agg(F.sum("n")).first()[0] == facts
