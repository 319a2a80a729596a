"""The operators of this package over the corpus tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm.bpe import BytePairEncoder
from harvestry.llm.chat_format import format_conversations, loss_text, turns_of
from harvestry.llm.curriculum import mix, running_totals, source_sizes
from harvestry.llm.decontamination import find_items
from harvestry.llm.jaccard_join import jaccard_classes
from harvestry.llm.nearest import nearest
from harvestry.llm.periodic_runs import periodic_runs
from harvestry.llm.personal_data import BASE_KINDS, personal_data, span_list
from harvestry.llm.repeats import repeated_passages
from harvestry.llm.secret_scan import BASE_KINDS as SECRET_KINDS
from harvestry.llm.secret_scan import secrets
from harvestry.llm.token_alignment import TokenAligner
from harvestry.llm.toxicity import fit_severity, score_toxicity
from harvestry.plans.common import write_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def digest(text: Column | str) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents."""
    return repeated_passages(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 100 = 0"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = table(spark, folder, "documents")
    model = fit_severity(docs, table(spark, folder, "labels"))
    return score_toxicity(docs, model).select("doc_id", "expected_severity", "toxic_chance", "toxic")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose four-word shingles agree to at least 85 hundredths."""
    return jaccard_classes(table(spark, folder, "documents"), size=4, percent=85)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in benchmark items, ten or more in a row."""
    found = find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        digest(F.concat_ws(",", "items")).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("bigint").alias("n_near_items"))


def span_report(found: DataFrame, kinds: tuple[str, ...], plain: Column) -> DataFrame:
    """Counts and a digest of the spans of ``kinds`` among ``plain``, and all of ``found`` as text."""
    base = F.filter(plain, lambda s: s["kind"].isin(*kinds))
    found_kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(found_kinds) - F.size(F.array_remove(found_kinds, kind))).cast("bigint").alias(f"n_{kind}")
              for kind in kinds]
    return found.select("doc_id", *counts, digest(span_list(base)).alias("base_sha256"),
                        span_list(F.col("found")).alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    found = table(spark, folder, "documents").select("doc_id", personal_data("text").alias("found"))
    return span_report(found, BASE_KINDS, F.col("found"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document. Those found only below layers of encoding are in ``spans`` alone."""
    found = table(spark, folder, "documents").select("doc_id", secrets("text").alias("found"))
    return span_report(found, SECRET_KINDS, F.filter("found", lambda s: s["via"] == ""))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for training, checked by what can be read back from them."""
    texts = format_conversations(conversations)
    read = texts.select("conv_id", turns_of("text").alias("turns"), loss_text().alias("learnt"),
                        F.length("text").cast("bigint").alias("formatted_chars"), "rewrites_history")
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), digest(spoken).alias("turns_sha256"),
                       F.length("learnt").cast("bigint").alias("loss_chars"), digest("learnt").alias("loss_sha256"),
                       "formatted_chars", "rewrites_history")


def encoded_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document as token ids, and decoded again."""
    encoder = BytePairEncoder(spark, vocabulary or vocabulary_path())
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return token_report(docs.select("doc_id", encoder.encode("text").alias("ids")), encoder)


def token_report(encoded: DataFrame, encoder: BytePairEncoder) -> DataFrame:
    """Size and digests of ``ids`` and of the text they give."""
    return encoded.withColumn("decoded", encoder.decode("ids")).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        digest(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias("ids_sha256"),
        digest("decoded").alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens in two vocabularies matched up, and how usual its matches are."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    aligner = TokenAligner(spark, os.path.join(tokenizers, "byte_bpe_50k.json"),
                           os.path.join(tokenizers, "piece_bpe_32k.model"))
    docs = table(spark, folder, "documents").select("doc_id", aligner.align("text").alias("found")).select("doc_id", "found.*")
    groups = F.when(F.col("groups") == "", "").otherwise(digest("groups"))
    stored = write_table(spark, docs.select("doc_id", "n_a", "n_b", groups.alias("groups_sha256"), "links"), "alignments")
    scores = aligner.link_scores("links", aligner.link_counts(stored))
    links = F.size("links").cast("bigint")  # one for each group
    return stored.select("doc_id", "n_a", "n_b", links.alias("n_groups"), links.alias("n_links"), scores.alias("scores"),
                         "groups_sha256").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "scores.*", "groups_sha256")


def run_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of ``docs`` (``doc_id``, ``text``): how many, the longest, and digests of all and of the text without repeats."""
    found = docs.select("doc_id", periodic_runs("text").alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    length, start, period = (longest[name].cast("bigint") for name in ("length", "start", "period"))
    lines = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    return found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-start).alias("start"), length.alias("length"),
                        (-period).alias("period"), F.floor(1000 * length / -period).alias("exponent_milli"),
                        digest(lines).alias("runs_sha256"), digest("collapsed").alias("collapsed_sha256"))


#: Weights of the sources in turn, and what part of its weight a source has at the start of
#: training; at the end it has as much above its weight as below it at the start.
SOURCE_WEIGHTS, FIRST_PART = (3.0, 1.0, 2.0), (0.5, 1.0, 1.5)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in a mixture of half as many words again, no source more than twice."""
    sizes = write_table(spark, source_sizes(table(spark, folder, "documents")), "sizes")
    sources = sizes.select("source").distinct().withColumn("one", F.lit(1))
    turn = (F.col("turn") % len(SOURCE_WEIGHTS) + 1).cast("int")
    weight, part = (F.element_at(F.array(*map(F.lit, x)), turn) for x in (SOURCE_WEIGHTS, FIRST_PART))
    schedules = running_totals(sources, [F.col("source").asc_nulls_last()], turn="one").select("source", F.array(
        F.struct(F.lit(0.0).alias("time"), (weight * part).alias("weight")),
        F.struct(F.lit(1.0).alias("time"), (weight * (2 - part)).alias("weight"))).alias("schedule"))
    mixed = mix(sizes, schedules, share=1.5, repeats=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", F.transform("visits", lambda v: v["time"]).alias("times"))
