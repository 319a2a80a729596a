"""A corpus made ready for training, stage by stage.

Each stage takes the documents that the one before has kept and returns those it
keeps, with the same columns; the last returns them as tokens. ``run`` applies all
stages to the documents of a folder and stores what each returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm.bpe import BytePairEncoder
from harvestry.llm.decontamination import drop_contaminated
from harvestry.llm.jaccard_join import keep_one_of_each
from harvestry.llm.personal_data import mask_personal_data
from harvestry.llm.queries import table, vocabulary_path
from harvestry.llm.toxicity import fit_severity, score_toxicity
from harvestry.plans.common import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = fit_severity(docs, table(spark, sf_dir, "labels"))
    # Documents may have columns of the same names as the scores.
    whole = docs.select(F.struct("*").alias("document"), "text")
    return score_toxicity(whole, model).filter("NOT toxic").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each class of near-duplicates."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold ten words in a row of a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind in brackets in place of personal data."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts as token ids; a null text has none."""
    ids = BytePairEncoder(spark, vocabulary_path()).encode(F.coalesce("text", F.lit("")))
    return docs.select("doc_id", "lang", "source", ids.alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_people),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
