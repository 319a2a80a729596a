"""Near-duplicate texts: an exact similarity join in the metric space of the Jaccard distance.

Texts are sets of word shingles. The join works in regions around pivots, and uses
the triangle inequality to keep comparisons few:

1. All shingles have one order, rare before frequent. Linked texts share one of their
   first few shingles, so texts that have one of these in common make a region.
2. Within a region, texts lie in rings, by their distances from the empty set and from
   the set of all shingles that come before the region's own. Two texts that first meet
   in this region share none of those, which tells the least distance between them.
   Only rings that may hold linked texts form a window and are compared.
3. The text with the smallest share of such shingles is nearest to the others and
   becomes the pivot. All texts in its window are compared with it. Texts linked to a
   pivot are linked with each other, so most classes are known after this.
4. Then only texts of different classes are compared, again within their windows.
5. Before two sets are compared, their distances to fixed reference sets are; if
   these differ by more than the radius allows, so do the texts.

Groups of copies are never paired out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType

from harvestry.llm.words import SPACES, distinct, mixed, shingles, word_numbers
from harvestry.operators.components import connected_components
from harvestry.plans.common import write_table

#: Most shingles that are known as frequent; they are broadcast, eight bytes each.
MOST_FREQUENT = 1_000_000
#: A shingle counts as frequent from this many texts on in one batch of ``BATCH_SHINGLES``.
FREQUENT = 2
BATCH_SHINGLES = 1_000_000
REFERENCES = 64

#: Bits of the filter that picks the texts to compare in full.
FILTER_BITS = 1 << 23

SETS = "doc_id bigint, n_shingles bigint, node bigint, profile binary, first array<bigint>"


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Distinct shingles of a text, ascending."""
    return distinct(shingles(word_numbers(text, SPACES), size))


def profile(found: np.ndarray, references: int = REFERENCES) -> np.ndarray:
    """Shingles that a set shares with each of ``references`` sets, a power of two; 255 at most."""
    which = (found % np.uint64(references)).astype(np.int64)
    return np.minimum(np.bincount(which, minlength=references), 255).astype(np.uint8)


def detailed_profile(found: np.ndarray) -> np.ndarray:
    """A profile with a reference set for every two to four shingles, so that it tells long texts apart."""
    return profile(found, max(REFERENCES, 1 << len(found).bit_length() >> 2))


def least_difference(left: np.ndarray, right: np.ndarray) -> int:
    """At least how many shingles are in one set alone, by two profiles of any length."""
    references = min(len(left), len(right))
    a, b = (x.reshape(-1, references).sum(axis=0, dtype=np.int64) for x in (left, right))
    return int(np.abs(a - b).sum())


def frequent_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Shingles of many texts, rarest first. What is missed here only costs time."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, total = [], 0

        def often() -> pa.RecordBatch:
            found, texts = np.unique(np.concatenate(sets), return_counts=True)
            kept = texts >= FREQUENT
            return pa.RecordBatch.from_arrays([pa.array(found[kept].view(np.int64)), pa.array(texts[kept])],
                                              names=["shingle", "texts"])

        for batch in batches:
            for text in batch["text"]:
                sets.append(shingles(word_numbers(text.as_py(), SPACES), size))
                total += len(sets[-1])
                if total >= BATCH_SHINGLES:
                    yield often()
                    sets, total = [], 0
        if sets:
            yield often()

    counts = docs.select("text").mapInArrow(counted, "shingle bigint, texts bigint")
    most = (counts.groupBy("shingle").agg(F.sum("texts").alias("texts"))
            .orderBy(F.desc("texts"), "shingle").limit(MOST_FREQUENT).toArrow())
    return most["shingle"].to_numpy().view(np.uint64)[::-1]


def text_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each text's set in short: its size, a digest as its ``node``, its profile, and in
    order the shingles into whose regions it is copied. Texts of equal sets share a node."""
    frequent = frequent_shingles(docs, size)
    order = np.argsort(frequent)
    shared = docs.sparkSession.sparkContext.broadcast((frequent[order], order))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = shared.value
        for batch in batches:
            sizes, nodes, profiles, firsts = [], [], [], []
            for text in batch["text"]:
                found = shingle_set(text.as_py(), size)
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                often = known[at] == found if len(known) else np.zeros(len(found), bool)
                regions = len(found) - -(-percent * len(found) // 100) + 1 if len(found) else 0
                first = found[~often][:regions]
                if len(first) < regions:
                    later = found[often][np.argsort(rank[at[often]])]
                    first = np.concatenate((first, later[:regions - len(first)]))
                sizes.append(len(found))
                nodes.append(mixed(found).sum(dtype=np.uint64))
                profiles.append(detailed_profile(found).tobytes())
                firsts.append(first.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(np.array(nodes, np.uint64).view(np.int64)),
                 pa.array(profiles, pa.binary()), pa.array(firsts, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "node", "profile", "first"])

    return docs.select(F.col("doc_id").cast(LongType()), "text").mapInArrow(described, SETS)


def text_regions(sets: DataFrame) -> DataFrame:
    """The regions where texts of ``sets`` first meet: a row per ``region`` and ``node``.

    ``rarer`` tells how many shingles of the text come before the region's own, and
    ``previous`` is the last of these, or the node if there is none. Texts with the same
    one have met before. ``pivot``, ``pivot_n`` and ``pivot_rarer`` describe the region's pivot.
    """
    both = F.arrays_zip(F.col("first").alias("region"), F.concat(F.array("node"), "first").alias("previous"))
    copies = (sets.select("node", "n_shingles", F.posexplode(both).alias("rarer", "of"))
              .select("of.region", "node", "n_shingles", "rarer", "of.previous").filter("region IS NOT NULL"))
    by_nearness = Window.partitionBy("region").orderBy(F.col("rarer") / F.col("n_shingles"), "node")
    whole = by_nearness.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (copies.select("*", F.first("node").over(by_nearness).alias("pivot"),
                          F.first("n_shingles").over(by_nearness).alias("pivot_n"),
                          F.first("rarer").over(by_nearness).alias("pivot_rarer"),
                          (F.min("previous").over(whole) != F.max("previous").over(whole)).alias("meet"))
            .filter("meet").drop("meet").distinct())


def in_window(percent: int, n: str, rarer: str, other_n: str, other_rarer: str) -> Column:
    """Whether texts of two rings may be linked if they share no shingle rarer than their region's."""
    most_common = F.least(F.col(n) - F.col(rarer), F.col(other_n) - F.col(other_rarer))
    return most_common * (100 + percent) >= percent * (F.col(n) + F.col(other_n))


def pairs_between_classes(regions: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Texts (``node``, ``pivot``) of different classes that lie in each other's window in one of ``regions``."""
    ring = ["region", "class", "n_shingles", "rarer", "previous"]
    other = ["region", "other_class", "other_n", "other_rarer", "other_previous"]
    texts = write_table(regions.sparkSession, regions.join(classes, "node", "left").select(
        "region", F.coalesce("component", "node").alias("class"), "n_shingles", "rarer", "previous",
        "node"), "regions")
    rings = texts.select(ring).distinct()
    near = (rings.join(rings.toDF(*other), "region").filter("class < other_class AND previous != other_previous")
            .filter(in_window(percent, "n_shingles", "rarer", "other_n", "other_rarer")))
    return near.join(texts, ring).join(texts.toDF(*other, "pivot"), other).select("node", "pivot")


def may_link(left: str, right: str, percent: int) -> Column:
    """Whether two sets' distances to the reference sets, in these columns, leave them within the radius."""
    @F.arrow_udf(LongType())
    def difference(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        profiles = ((np.frombuffer(x, np.uint8) for x in side.to_pylist()) for side in (lefts, rights))
        return pa.array(map(least_difference, *profiles), pa.int64())

    return difference(left, right) * (100 + percent) <= (100 - percent) * (F.col("n_shingles") + F.col("pivot_n"))


def among(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` whose id is in ``wanted``, and a few others.

    A Bloom filter of fixed size: one bit for each hash of a wanted id. It spares the
    other texts the way to the join that follows, which settles who is wanted.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    words = (wanted.select(F.shiftright(slot, 6).alias("word"),
                           F.expr(f"shiftleft(1L, CAST(pmod(xxhash64(doc_id), {FILTER_BITS}) & 63 AS INT))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf(BooleanType())
    def marked(slots: pa.Array) -> pa.Array:
        at = slots.to_numpy()
        return pa.array((shared.value[at >> 6] >> (at & 63)) & 1 == 1)

    return docs.filter(marked(slot))


def linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``node``, ``pivot``) whose whole sets are within the radius."""
    @F.arrow_udf(ArrayType(LongType()))
    def whole_set(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py(), size).view(np.int64) for t in texts], pa.list_(pa.int64()))

    spark = pairs.sparkSession
    pairs = write_table(spark, pairs.select(F.greatest("node", "pivot").alias("node"),
                                            F.least("node", "pivot").alias("pivot")).distinct(), "pairs")
    either = pairs.select("node").union(pairs.select("pivot")).distinct()
    nodes = write_table(spark, sets.select("node", "doc_id", "n_shingles", "profile").join(either, "node")
                        .dropDuplicates(["node"]), "nodes")
    pivots = nodes.toDF("pivot", "pivot_doc", "pivot_n", "pivot_profile")
    pairs = write_table(spark, pairs.join(nodes, "node").join(pivots, "pivot")
                        .filter(may_link("profile", "pivot_profile", percent)).drop("profile", "pivot_profile"), "pairs")
    wanted = pairs.select("node", "doc_id").union(pairs.select("pivot", "pivot_doc")).distinct()
    texts = among(docs.select(F.col("doc_id").cast(LongType()), "text").filter("doc_id IS NOT NULL"), wanted)
    whole = write_table(spark, texts.join(wanted, "doc_id").dropDuplicates(["node"])
                        .select("node", whole_set("text").alias("shingles")), "sets")
    common = F.size(F.array_intersect("shingles", "pivot_shingles"))
    return (pairs.join(whole, "node").join(whole.toDF("pivot", "pivot_shingles"), "pivot")
            .filter(common * 100 >= percent * (F.col("n_shingles") + F.col("pivot_n") - common))
            .select(F.col("node").alias("a"), F.col("pivot").alias("b")))


def jaccard_classes(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Classes of texts linked by similarity, for ``docs`` (``doc_id``, ``text``).

    Two texts are linked when their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths. A text of fewer words is one
    shingle. Returns a row per document: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to. Null and empty texts and
    texts of white space have no shingles and are linked with nothing. ``doc_id``
    should be unique; a document without one can't be linked to, but takes the
    class of its copies.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    sets = write_table(spark, text_sets(docs, size, percent), "text-sets")
    some = sets.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    regions = write_table(spark, text_regions(some), "regions")
    around = regions.filter("node != pivot").filter(in_window(percent, "n_shingles", "rarer", "pivot_n", "pivot_rarer"))
    links = write_table(spark, linked(around.select("node", "pivot"), some, docs, size, percent), "links")
    classes = connected_components(links)
    others = linked(pairs_between_classes(regions, classes, percent), some, docs, size, percent)
    classes = connected_components(write_table(spark, links.union(others), "links"))
    found = sets.filter("n_shingles > 0").select("doc_id", "n_shingles", "node")
    known = found.select("node", "doc_id").groupBy("node").agg(F.min("doc_id").alias("least"))
    known = known.join(classes, "node", "left").select("node", "least", F.coalesce("component", "node").alias("class"))
    least = known.groupBy("class").agg(F.min("least").alias("component_id"))
    found = (found.join(known.join(least, "class").select("node", "component_id"), "node")
             .select("doc_id", "n_shingles", "component_id"))
    alone = sets.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.union(alone)


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without texts that are linked to a document of smaller id, directly or not.

    Rows without a ``doc_id`` stay, and so does a repeated row of a document that stays.
    """
    extra = jaccard_classes(docs, size, percent).filter("doc_id != component_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
