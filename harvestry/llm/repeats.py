"""Passages that several texts share, by a sparse suffix array.

Of all places in a text, only minimisers are kept: those where the next ``GRAM``
words have the smallest number among ``length - GRAM + 1`` places in a row. Two texts
that share a passage of ``length`` words keep the same places in it. The suffixes
that begin there are sorted over the whole corpus, so those that begin alike lie
side by side; their matches are extended to the right and to the left.

Suffixes are dealt out by range, so a passage found in every text is spread over
many tasks. Suffixes whose first words also begin some in another task are compared
across tasks by a number for each passage they may be part of.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from harvestry.llm.words import SPACES, mixed, shingles, word_numbers
from harvestry.plans.common import write_table

#: Words that two suffixes must share for sure, by a 64-bit number. The words around
#: them are compared by one byte each, so a passage may seem a word longer once in 255 cases.
GRAM = 20

SUFFIXES = "gram bigint, after binary, before binary, doc_id bigint, at int, n_words int"
#: A passage of ``doc_id``. With a ``key``, the number of its words, it is repeated only if
#: another document has that key; the task has seen it in ``doc_id`` to ``last_doc``.
MATCHES = "key bigint, doc_id bigint, last_doc bigint, start int, end int"
ORDER = ["gram", "after", "before", "doc_id", "at"]


def minimisers(grams: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest of every ``window`` numbers in a row, the first if there are several."""
    if len(grams) < window:
        return np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(grams, window)
    found = [np.argmin(windows[i:i + 100_000], axis=1) + np.arange(i, min(i + 100_000, len(windows)))
             for i in range(0, len(windows), 100_000)]
    return np.unique(np.concatenate(found))


def suffixes(docs: DataFrame, length: int) -> DataFrame:
    """The kept suffixes: their first words, and one byte for each word after and before these."""
    around = length - GRAM

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[np.ndarray, ...]] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                words = word_numbers(text.as_py(), SPACES)
                if len(words) < length:
                    continue
                grams = shingles(words, GRAM)
                at = minimisers(grams, around + 1)
                # Bytes 1 to 255; zeros stand for what lies outside the text.
                signs = np.pad((words % np.uint64(255)).astype(np.uint8) + np.uint8(1), around)
                after = np.lib.stride_tricks.sliding_window_view(signs, around)[at + around + GRAM]
                before = np.lib.stride_tricks.sliding_window_view(signs, around)[at][:, ::-1]
                rows.append((grams[at].view(np.int64), after, before, np.full(len(at), doc_id), at,
                             np.full(len(at), len(words))))
            if rows:
                gram, after, before, ids, at, sizes = map(np.concatenate, zip(*rows, strict=True))
                fixed = pa.binary(around)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram),
                     *(pa.Array.from_buffers(fixed, len(gram), [None, pa.py_buffer(np.ascontiguousarray(x))])
                       .cast(pa.binary()) for x in (after, before)),
                     pa.array(ids), pa.array(at.astype(np.int32)), pa.array(sizes.astype(np.int32))],
                    names=["gram", "after", "before", "doc_id", "at", "n_words"])

    return docs.mapInArrow(kept, SUFFIXES)


def running_numbers(signs: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """A number for the first 0, 1, ... ``width`` bytes of each row."""
    columns = np.frombuffer(b"".join(signs.to_pylist()), np.uint8).reshape(-1, width).T
    numbers = [np.zeros(len(signs), np.uint64)]
    for column in columns:
        numbers.append(mixed(numbers[-1] + column))
    return numbers


def passages(*columns: np.ndarray | None) -> pa.RecordBatch:
    """Columns of ``MATCHES`` as a batch; None stands for nulls."""
    n = next(len(c) for c in columns if c is not None)
    types = pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()
    return pa.RecordBatch.from_arrays(
        [pa.nulls(n, t) if c is None else pa.array(c.astype(t.to_pandas_dtype())) for c, t in zip(columns, types, strict=True)],
        names=["key", "doc_id", "last_doc", "start", "end"])


def matched(rows: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Compare sorted suffixes with others that begin alike, and extend their matches.

    A suffix is part of a repeated passage if another text agrees with it in
    ``length`` words around its first ones. For every division of these words into
    some before and some after, suffixes are sorted by both and neighbours compared.
    Returns the widest passage of each such suffix. Those that begin like the first or
    the last row may have their like in other tasks: each passage that only one
    document has here is returned with its key, and each of several documents once.
    """
    around = length - GRAM
    gram, doc, at, size = (rows[c].to_numpy() for c in ("gram", "doc_id", "at", "n_words"))
    n = len(gram)
    first = np.flatnonzero(np.concatenate(([True], gram[1:] != gram[:-1])))
    several = np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first)
    several[[0, -1]] = True
    which = np.flatnonzero(np.repeat(several, np.diff(np.append(first, n))))
    border = (gram[which] == gram[0]) | (gram[which] == gram[-1])
    after, before = (running_numbers(rows[c].take(pa.array(which)), around) for c in ("after", "before"))
    least, most = np.full(len(which), around + 1), np.full(len(which), -1)
    for left in range(around + 1):
        # Suffixes that agree in ``left`` words before and the rest of the passage after.
        fits = np.flatnonzero((at[which] >= left) & (size[which] - at[which] >= length - left))
        if not len(fits):
            continue
        key = mixed(mixed(gram[which[fits]].view(np.uint64) + before[left][fits]) + after[around - left][fits])
        order = np.lexsort((doc[which[fits]], key))
        key, owner, fits = key[order], doc[which[fits]][order], fits[order]
        group = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        sizes = np.diff(np.append(group, len(key)))
        last = np.repeat(owner[group + sizes - 1], sizes)
        met = np.repeat(owner[group], sizes) != last
        shared = fits[met]
        least[shared], most[shared] = np.minimum(least[shared], left), left
        met[group] = False
        open_ = np.flatnonzero(border[fits] & ~met)
        if len(open_):
            start = at[which[fits[open_]]] - left
            yield passages(key[open_].view(np.int64), owner[open_], last[open_], start, start + length)
    met = most >= 0
    which = which[met]
    yield passages(None, doc[which], None, at[which] - most[met], at[which] - least[met] + length)


SPANS = ArrayType(StructType().add("start", IntegerType()).add("end", IntegerType()))


@F.arrow_udf(SPANS)
def merged(spans: pa.Array) -> pa.Array:
    """Column function: overlapping and touching spans as one."""
    rows = []
    for row in spans.to_pylist():
        joined: list[dict[str, int]] = []
        for span in sorted(row, key=lambda s: s["start"]):
            if joined and span["start"] <= joined[-1]["end"]:
                joined[-1]["end"] = max(joined[-1]["end"], span["end"])
            else:
                joined.append(span)
        rows.append(joined)
    return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Passages of at least ``length`` words that also stand in another of ``docs`` (``doc_id``, ``text``).

    Returns a row for each document that has any: ``doc_id``, ``n_repeated``, the
    number of words in such passages, and ``spans``, the passages as word positions.
    Words are set apart by white space, and A to Z count as a to z. Null texts,
    texts of fewer words and documents without an id have none; ``doc_id`` should be
    unique, as repeats within one document don't count.
    """
    spark = docs.sparkSession

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if part := list(batches):
            yield from matched(pa.Table.from_batches(part), length)

    rows = suffixes(docs.select(F.col("doc_id").cast(LongType()), "text").dropna(), length)
    near = write_table(spark, rows.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
                       .mapInArrow(compare, MATCHES), "repeats")
    # A task returns a key once, or as often as its only document has it, so no key fills a task.
    alone = F.when(F.col("doc_id") == F.col("last_doc"), F.struct("doc_id", "start", "end"))
    across = (near.filter("key IS NOT NULL").groupBy("key")
              .agg(F.min("doc_id").alias("first"), F.max("last_doc").alias("last"), F.collect_list(alone).alias("found"))
              .filter("first < last").select(F.inline("found")))
    spans = (near.filter("key IS NULL").select("doc_id", "start", "end").union(across)
             .groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    spans = spans.select("doc_id", merged("spans").alias("spans"))
    words = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return spans.select("doc_id", words.alias("n_repeated"), "spans")
