"""A training mixture whose sources come and go as training proceeds.

Each source has a schedule, its weight over training time from 0 to 1. The area under
it is the source's weight in the whole mixture, and so gives the number of words to take
from it. The area up to a moment is what training has asked of the source by then;
inverted, it tells when the word at any place of the source's stream is due. A
document is thus placed in time by the words that stand before it in its source, and
the mixture is sorted by that time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from harvestry.plans.common import write_table

WORD = r"[^\x20\x09-\x0D]+"
SCHEDULES = "source string, schedule array<struct<time: double, weight: double>>"


def running_totals(rows: DataFrame, order: list[Column], **sums: str) -> DataFrame:
    """``rows`` with sums over all rows before each, in a total order: ``name="column"``.

    Rows are dealt out by range and summed up within each part, so neither a common value
    nor the whole table passes through one task; only the parts' sums are put in one order.
    """
    columns = list(sums.items())

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [0] * len(columns)
        for batch in batches:
            for i, (name, column) in enumerate(columns):
                after = pc.add(pc.cumulative_sum(batch[column]), pa.scalar(totals[i], batch[column].type))
                before = pc.subtract(after, batch[column])
                totals[i] = after[-1].as_py() if len(after) else totals[i]
                batch = batch.append_column(name, before)
            yield batch

    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    schema = StructType([*dealt.schema, *(StructField(name, rows.schema[column].dataType) for name, column in columns)])
    stored = write_table(rows.sparkSession, dealt.mapInArrow(summed, schema), "running-totals")
    # One row for each part, of which there are as many as the session has shuffle partitions.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(*[F.sum(column).alias(name) for name, column in columns])
    known = parts.select("part", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_first") for name, _ in columns])
    joined = stored.join(F.broadcast(known), "part")
    return joined.select(*rows.columns, *[(F.col(name) + F.col(f"{name}_first")).alias(name) for name, _ in columns])


def segments(schedule: Column | str) -> Column:
    """The straight pieces of a schedule: where each starts, its length, weight and slope, and the area before it."""
    piece = F.expr("""transform(sequence(1, size(schedule) - 1), i -> struct(
        schedule[i - 1].time AS start, schedule[i].time - schedule[i - 1].time AS length,
        schedule[i - 1].weight AS weight,
        (schedule[i].weight - schedule[i - 1].weight) / (schedule[i].time - schedule[i - 1].time) AS slope))""")
    start = F.expr("""struct(CAST(0 AS DOUBLE) AS area, CAST(array() AS
        array<struct<start: double, length: double, weight: double, slope: double, area: double>>) AS pieces)""")
    return F.aggregate(piece, start, lambda done, p: F.struct(
        (done["area"] + p["length"] * (p["weight"] + p["slope"] * p["length"] / 2)).alias("area"),
        F.concat(done["pieces"], F.array(p.withField("area", done["area"]))).alias("pieces")))


def due(pieces: Column, area: Column) -> Column:
    """The time by which ``area`` lies under a schedule."""
    piece = F.try_element_at(F.filter(pieces, lambda p: p["area"] <= area), F.lit(-1))
    rest = area - piece["area"]
    speed = piece["weight"] + F.sqrt(F.greatest(piece["weight"] ** 2 + 2 * piece["slope"] * rest, F.lit(0.0)))
    return piece["start"] + F.coalesce(F.try_divide(2 * rest, speed), F.lit(0.0))


def targets(sources: DataFrame, share: float, repeats: float) -> DataFrame:
    """``target`` words for each of ``sources`` (``source``, ``source_size``, ``weight``).

    The mixture has ``share`` times all words, dealt out by weight. No source gives more
    than ``repeats`` times its words; what it can't give is dealt out among the others.
    """
    most = sources.withColumn("most", F.col("source_size") * F.lit(float(repeats)))
    ratio = F.try_divide("most", "weight").asc_nulls_last()
    ranked = running_totals(most, [ratio, F.col("source")], most_before="most", weight_before="weight")
    total = F.sum("source_size") * F.lit(float(share))
    whole = ranked.agg(total.alias("total"), F.sum("weight").alias("weights"))
    # With sources up to some ratio at their most, the others get this much for each unit of
    # weight. It is highest where exactly those are at their most that should be.
    level = F.max(F.try_divide(F.col("total") - F.col("most_before"), F.col("weights") - F.col("weight_before")))
    level = ranked.crossJoin(F.broadcast(whole)).agg(level.alias("level"))
    return (ranked.crossJoin(F.broadcast(level))
            .withColumn("target", F.least("most", F.greatest(F.col("level") * F.col("weight"), F.lit(0.0))))
            .drop("most", "most_before", "weight_before", "level"))


def source_sizes(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``text``) without their texts: ``doc_id``, ``source``, and ``size`` in words."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))


def mix(sizes: DataFrame, schedules: DataFrame, share: float = 1.0, repeats: float = 1.0, seed: int = 0) -> DataFrame:
    """Place documents in a mixture of ``share`` times their words.

    ``sizes`` has ``doc_id``, ``source`` and ``size``; ``schedules`` has each source's weight at
    ascending times from 0 to 1, straight in between. Documents of a source follow each
    other in an order drawn by ``seed``, as often as its target asks, and the last one is
    cut off there. Returns a row per document, sorted by the first time it is due:
    ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken``, and ``visits``, the ``time`` and number of
    ``words`` each time it is taken.

    A null source is a source of its own. Sources without a schedule, or whose weights are 0,
    and texts without words are never due and come last. Rows with equal ids are
    documents of their own. The same rows give the same mixture in every run.
    """
    spark = sizes.sparkSession
    drawn = sizes.select("doc_id", "source", "size", F.xxhash64("doc_id", F.lit(seed)).alias("draw"))
    placed = running_totals(drawn, [F.col("source").asc_nulls_last(), F.col("draw"), F.col("doc_id"), F.col("size")],
                            before="size")
    totals = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("before").alias("source_start"))
    planned = schedules.select(F.col("source").alias("planned"), segments("schedule").alias("under"))
    weighed = (totals.join(planned, F.col("source").eqNullSafe(F.col("planned")), "left")
               .select("source", "source_size", "source_start", F.coalesce("under.area", F.lit(0.0)).alias("weight"), "under.pieces"))
    sources = write_table(spark, targets(weighed, share, repeats), "mixture-sources")
    own = sources.select(F.col("source").alias("own"), "source_size", "source_start", "weight", "pieces", "target")
    rows = placed.join(own, F.col("source").eqNullSafe(F.col("own")))

    def visit(turn: Column) -> Column:
        place = F.col("before") - F.col("source_start") + turn * F.col("source_size")
        words = F.least(F.greatest(F.round("target").cast("bigint") - place, F.lit(0)), F.col("size"))
        return F.struct(due(F.col("pieces"), F.try_divide(place * F.col("weight"), F.col("target"))).alias("time"), words.alias("words"))

    turns = F.array(*[visit(F.lit(turn)) for turn in range(math.ceil(repeats))])
    visits = F.filter(turns, lambda v: v["words"] > 0)
    taken = F.aggregate("visits", F.lit(0).cast("bigint"), lambda n, v: n + v["words"])
    mixed = rows.withColumn("visits", visits).select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "visits")
    return mixed.orderBy(F.get("visits", F.lit(0))["time"].asc_nulls_last(), "doc_id")


def training_order(mixed: DataFrame) -> DataFrame:
    """A row for each time a document is taken, in order: ``time``, ``doc_id``, ``words``."""
    return mixed.select("doc_id", F.inline("visits")).select("time", "doc_id", "words").orderBy("time", "doc_id")
