"""Each stage of the corpus pipeline on sample documents with columns of clashing names."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from harvestry.llm.queries import table
from harvestry.plans.common import write_table
from tests.conftest import data_root

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_rows_and_columns_apart(spark):
    # The smallest tables have too few labels to fit the toxicity model on.
    folder = os.path.join(data_root(), "sf0.01")
    docs = table(spark, folder, "documents").withColumn("toxic", F.lit("own")).withColumn("n_hit", F.lit(-1))
    labels = {r.doc_id: r.toxic for r in table(spark, folder, "labels").collect()}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES, 1):
        kept = write_table(spark, stage(spark, docs, folder), "stage")
        before, after = ({r.doc_id: r for r in rows.collect()} for rows in (docs, kept))
        assert set(after) <= set(before) and after, name
        if number == 1:
            wrong = [i for i, toxic in labels.items() if (i in after) == bool(toxic)]
            assert len(wrong) <= 0.05 * len(labels)
        if number == len(corpus_pipeline.STAGES):
            assert kept.columns == ["doc_id", "lang", "source", "ids"] and set(after) == set(before)
        else:
            assert kept.columns == docs.columns
            assert {(r.toxic, r.n_hit) for r in after.values()} == {("own", -1)}
        docs = kept
