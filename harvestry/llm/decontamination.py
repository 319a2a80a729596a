"""Benchmark passages in training texts, by a distributed positional inverted index.

The index is dealt out by document: each stored row is a segment that lists, for
every term, where it stands in that segment's documents. Nothing is shuffled, and
a term found in every document is spread over all segments. A test item is asked
of every segment: the postings of its rarest terms give the places where it may
begin, and the postings of the other terms, shifted by their offsets, are
intersected with these.

Test items are taken in blocks of at most ``BLOCK_CHARACTERS``, each with an index
of the terms it asks for, so what is broadcast has a bound however long the
benchmark is.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from harvestry.llm.words import SIGNS, word_numbers
from harvestry.plans.common import write_table

BLOCK_CHARACTERS = 20_000_000
SEGMENT_WORDS = 2_000_000

SEGMENT = ("doc_ids array<bigint>, lengths array<int>, terms array<int>, counts array<int>, "
           "positions array<int>")
MATCHES = ("doc_id bigint, n_words bigint, n_hit bigint, items array<string>, near_items array<string>, "
           "spans array<struct<start:int,end:int>>")


class TestItems(NamedTuple):
    """A block of test items: their ids, and their words as terms of ``terms``."""

    ids: list[str]
    words: list[list[int]]
    terms: dict[int, int]


def item_blocks(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> Iterator[TestItems]:
    """The items in blocks of bounded size. Items without words are left out."""
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"),
                             F.col(text).alias("text")).dropna()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_CHARACTERS))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).distinct().collect()
        terms: dict[int, int] = {}
        ids, words = [], []
        for row in sorted(rows):
            if found := word_numbers(row.text, SIGNS).tolist():
                ids.append(row.id)
                words.append([terms.setdefault(w, len(terms)) for w in found])
        yield TestItems(ids, words, terms)


def build_index(docs: DataFrame, terms: dict[int, int], gap: int) -> DataFrame:
    """Positions of ``terms`` in ``docs`` (``doc_id``, ``text``), a row per segment.

    Positions count the words of a segment, with ``gap`` empty places after each
    document, so that no phrase reaches from one document into the next.
    """
    numbers = np.sort(np.array([*terms], np.uint64))
    shared = docs.sparkSession.sparkContext.broadcast(
        (numbers, np.array([terms[n] for n in numbers.tolist()], np.int32)))

    kind = np.min_scalar_type(len(terms))

    def segment(ids: list[int | None], lengths: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
        starts = np.cumsum([0, *(n + gap for n in lengths)])
        term = np.concatenate(found)
        position = np.arange(len(term)) + np.repeat(starts[:-1] - np.cumsum([0, *lengths[:-1]]), lengths)
        known = term >= 0
        term, position = term[known], position[known].astype(np.int32)
        order = np.argsort(term.astype(kind), kind="stable")
        present, counts = np.unique(term[order], return_counts=True)
        columns = [pa.array(ids, pa.int64()), pa.array(lengths, pa.int32()), pa.array(present, pa.int32()),
                   pa.array(counts, pa.int32()), pa.array(position[order])]
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns],
            names=["doc_ids", "lengths", "terms", "counts", "positions"])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, term = shared.value
        ids, lengths, found, total = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                words = word_numbers(text.as_py(), SIGNS)
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                ids.append(doc_id)
                lengths.append(len(words))
                found.append(np.where(known[at] == words, term[at], -1) if len(known) else np.full(len(words), -1))
                total += len(words) + gap
                if total >= SEGMENT_WORDS:
                    yield segment(ids, lengths, found)
                    ids, lengths, found, total = [], [], [], 0
        if ids:
            yield segment(ids, lengths, found)

    return docs.select(F.col("doc_id").cast(LongType()), "text").mapInArrow(segments, SEGMENT)


def term_counts(index: DataFrame, terms: int) -> np.ndarray:
    """How often each term stands in the whole corpus."""
    pairs = F.explode(F.arrays_zip("terms", "counts")).alias("pair")
    rows = (index.select(pairs).groupBy("pair.terms").agg(F.sum("pair.counts").alias("n"))).collect()
    counts = np.zeros(terms, np.int64)
    for term, n in rows:
        counts[term] = n
    return counts


class Probe(NamedTuple):
    """Windows ``first`` to ``last`` (exclusive) of an item, whose rarest word stands at ``anchor``."""

    item: int
    anchor: int
    first: int
    last: int


def probes(items: TestItems, counts: np.ndarray, window: int) -> list[Probe]:
    """Each item's windows, gathered by the place of their rarest word."""
    found = []
    for item, words in enumerate(items.words):
        size = min(window, len(words))
        rarity = counts[words]
        for start in range(len(words) - size + 1):
            anchor = start + int(rarity[start:start + size].argmin())
            if found and found[-1][:2] == (item, anchor):
                found[-1] = found[-1]._replace(last=start + 1)
            else:
                found.append(Probe(item, anchor, start, start + 1))
    return found


def complete(present: np.ndarray, size: int) -> np.ndarray:
    """For each row and start, whether ``size`` columns from there on are all true."""
    sums = np.pad(np.cumsum(present, axis=1), ((0, 0), (1, 0)))
    return sums[:, size:] - sums[:, :-size] == size


def find_items(docs: DataFrame, benchmark: DataFrame, window: int = 10, reach: int = 20) -> DataFrame:
    """Where test items occur in ``docs`` (``doc_id``, ``text``), a row per document.

    A *phrase* match is a run of ``window`` words of an item, word for word; an item
    of fewer words is one run. ``n_hit`` counts the document's words inside such
    runs, ``spans`` has them as word positions, ``items`` names the items. A
    *proximity* match, in ``near_items``, has all words of a run within ``reach``
    words of the rarest of them, in any order, without being a phrase match.
    ``doc_id`` should be unique. Null and empty texts have no words; without test
    items, or with items that have no words, nothing matches.
    """
    blocks = item_blocks(benchmark)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return _find_block(docs, first, window, reach)
    # What the blocks find is put together by row, as ids may be missing or repeated.
    rows = write_table(docs.sparkSession, docs.select(F.monotonically_increasing_id().alias("row"),
                                                      F.col("doc_id").cast(LongType()), "text"), "documents")
    numbered = rows.select(F.col("row").alias("doc_id"), "text")
    found = _find_block(numbered, first, window, reach)
    for items in itertools.chain([second], blocks):
        found = found.union(_find_block(numbered, items, window, reach))
    joined = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
              for c in ("items", "near_items", "spans")]
    merged = found.withColumnRenamed("doc_id", "row").groupBy("row").agg(F.max("n_words").alias("n_words"), *joined)
    # Words inside any span: each span adds what lies beyond the end of those before it.
    hit = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"),
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("n")))["n"]
    merged = merged.join(rows.select("row", "doc_id"), "row")
    return merged.select("doc_id", "n_words", hit.cast("bigint").alias("n_hit"), "items",
                         F.array_except("near_items", "items").alias("near_items"), "spans")


def _find_block(docs: DataFrame, items: TestItems, window: int, reach: int) -> DataFrame:
    spark = docs.sparkSession
    index = write_table(spark, build_index(docs, items.terms, reach), "postings")
    asked = spark.sparkContext.broadcast(
        (items.ids, items.words, probes(items, term_counts(index, len(items.terms)), window)))

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield from match_segment(*(batch[c][row].values for c in
                                           ("doc_ids", "lengths", "terms", "counts", "positions")))

    def match_segment(ids: pa.Array, lengths: pa.Array, terms: pa.Array, counts: pa.Array,
                      positions: pa.Array) -> Iterator[pa.RecordBatch]:
        names, words, asking = asked.value
        ends = np.cumsum(counts.to_numpy())
        lists = np.split(positions.to_numpy(), ends[:-1]) if len(ends) else []
        postings = dict(zip(terms.to_pylist(), lists, strict=True))
        sizes = lengths.to_numpy()
        starts = np.cumsum(np.concatenate(([0], sizes[:-1] + reach)))
        hits: list[tuple[np.ndarray, int, int]] = []  # where runs begin, their length, the item
        near: list[tuple[np.ndarray, int]] = []
        none = np.empty(0, np.int32)
        for probe in asking:
            places = postings.get(words[probe.item][probe.anchor], none)
            size = min(window, len(words[probe.item]))
            span = range(probe.first, probe.last - 1 + size)
            if not len(places):
                continue
            exact = np.ones((len(places), len(span)), bool)
            close = np.ones((len(places), len(span)), bool)
            for column, offset in enumerate(span):
                if offset != probe.anchor:
                    at = postings.get(words[probe.item][offset], none)
                    wanted = places + (offset - probe.anchor)
                    following = np.searchsorted(at, wanted)
                    exact[:, column] = np.append(at, -1)[following] == wanted
                    close[:, column] = (np.searchsorted(at, places + reach, "right")
                                        > np.searchsorted(at, places - reach))
            runs = complete(exact, size)
            row, start = np.nonzero(runs)
            if len(row):
                hits.append((places[row] - probe.anchor + probe.first + start, size, probe.item))
            close = complete(close, size).any(axis=1)
            if close.any():
                near.append((places[close], probe.item))
        yield from summed(ids, sizes, starts, hits, near, names)

    def summed(ids: pa.Array, sizes: np.ndarray, starts: np.ndarray, hits: list, near: list,
               names: list[str]) -> Iterator[pa.RecordBatch]:
        spans: dict[int, list[dict[str, int]]] = {}
        found: dict[int, set[str]] = {}
        beside: dict[int, set[str]] = {}
        covered = np.zeros(len(ids), np.int64)
        if hits:
            begin = np.concatenate([h[0] for h in hits])
            end = np.concatenate([h[0] + h[1] for h in hits])
            order = np.argsort(begin, kind="stable")
            begin, end = begin[order], np.maximum.accumulate(end[order])
            first = np.concatenate(([True], begin[1:] > end[:-1]))
            begin, end = begin[first], end[np.append(np.nonzero(first)[0][1:] - 1, len(end) - 1)]
            doc = np.searchsorted(starts, begin, "right") - 1
            np.add.at(covered, doc, end - begin)
            for d, a, b in zip(doc.tolist(), (begin - starts[doc]).tolist(), (end - starts[doc]).tolist(),
                               strict=True):
                spans.setdefault(d, []).append({"start": a, "end": b})
        for target, pairs in ((found, ((h[0], h[2]) for h in hits)), (beside, near)):
            for places, item in pairs:
                for d in np.unique(np.searchsorted(starts, places, "right") - 1).tolist():
                    target.setdefault(d, set()).add(names[item])
        rows = range(len(ids))
        columns = [ids.cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(covered),
                   pa.array([sorted(found.get(d, ())) for d in rows], pa.list_(pa.string())),
                   pa.array([sorted(beside.get(d, set()) - found.get(d, set())) for d in rows],
                            pa.list_(pa.string())),
                   pa.array([spans.get(d, []) for d in rows],
                            pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]
        yield pa.RecordBatch.from_arrays(
            columns, names=["doc_id", "n_words", "n_hit", "items", "near_items", "spans"])

    return index.mapInArrow(matches, MATCHES)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without those in which a test item's words occur. Rows without a ``doc_id`` stay."""
    hit = find_items(docs, benchmark, window).filter("n_hit > 0").select("doc_id")
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)
