"""Mixtures against targets dealt out round by round, and times against an integral taken in small steps."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from harvestry.llm import queries
from harvestry.llm.curriculum import SCHEDULES, mix, running_totals, training_order


def dealt_out(sizes, weights, share, repeats):
    """Targets by sharing out again what sources at their most can't give."""
    left, open_, targets = share * sum(sizes.values()), set(sizes), {}
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > repeats * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in open_}
        targets |= {s: repeats * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def check(rows, weights):
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
    sizes = {s: sum(r.size for r in found) for s, found in by_source.items()}
    targets = dealt_out(sizes, weights, 1.5, 2)
    for source, found in by_source.items():
        assert {r.source_size for r in found} == {sizes[source]}
        assert [r.target for r in found] == pytest.approx([targets[source]] * len(found))
        assert abs(sum(r.taken for r in found) - targets[source]) <= 1
        assert all(r.taken <= 2 * r.size for r in found)


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Made-up documents: one source has most of them, one a single long text, one no words."""
    choose = random.Random(3)
    rows = [(i, f"s{min(9, int(choose.expovariate(0.7)))}", "w " * choose.randrange(60)) for i in range(3000)]
    rows += [(5000, "long", "w " * 40_000), (5001, "empty", None), (5002, None, "a b\tc\n"), (5003, None, ""), (5004, "Z", "x")]
    folder = tmp_path_factory.mktemp("mixture")
    spark.createDataFrame([(*r, "extra", 1) for r in rows], "doc_id long, source string, text string, target string, before int") \
        .write.parquet(f"{folder}/documents.parquet")
    return str(folder), {i: s for i, s, _ in rows}


def test_every_source_meets_its_target(spark, docs):
    folder, source_of = docs
    found = queries.mixed_documents(spark, folder)
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == sorted(source_of)
    order = sorted({s for s in source_of.values() if s is not None}) + [None]
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    check([r for r in found.withColumn("source", F.udf(source_of.get)("doc_id")).collect()], weights)
    first = [r.times[0] for r in rows if r.times]
    assert first == sorted(first) and not any(r.times for r in rows[len(first):])
    assert rows == queries.mixed_documents(spark, folder).collect()


def test_documents_come_when_the_schedule_asks(spark):
    sizes = spark.createDataFrame([(i, "ab"[i % 2], 10) for i in range(2000)], "doc_id long, source string, size long")
    points = {"a": [(0.0, 0.0), (0.5, 4.0), (1.0, 0.0)], "b": [(0.0, 3.0), (1.0, 1.0)]}
    schedules = spark.createDataFrame(list(points.items()), SCHEDULES)
    rows = training_order(mix(sizes, schedules, share=1.0)).collect()
    times = np.linspace(0, 1, 100_001)
    for source, schedule in points.items():
        weight = np.interp(times, *zip(*schedule))
        asked = np.cumsum(weight) / weight.sum() * 10_000
        due = [r.time for r in rows if "ab"[r.doc_id % 2] == source]
        assert np.interp(due, times, asked) == pytest.approx(np.arange(1000) * 10, abs=1)
    assert [r.time for r in rows] == sorted(r.time for r in rows)


def test_running_totals_over_equal_rows(spark):
    rows = spark.createDataFrame([(i % 3, i) for i in range(500)], "kind int, n long").repartition(7)
    found = running_totals(rows, [F.col("kind"), F.col("n")], before="n").collect()
    total = 0
    for r in sorted(found):
        assert r.before == total
        total += r.n


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mix(none, spark.createDataFrame([], SCHEDULES)).count() == 0
