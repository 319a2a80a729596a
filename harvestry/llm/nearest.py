"""Nearest vectors by multi-index hashing.

A rotation learned from the vectors turns each into a 64-bit code whose Hamming
distances follow the vectors' distances. Codes are split into eight substrings of
a byte, each with an index of its own. Two codes within ``radius`` bits of each
other agree in some substring to within an eighth of that, so probing each index
with all bytes that close retrieves every such code. The vectors found are then
ranked by their real distance.

The index is dealt out in segments, a stored row each. Queries are taken in
blocks, each of which is broadcast to all segments.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestry.plans.common import write_table

#: Most vectors that the rotation is learned from, on the driver.
MOST_EXAMPLES = 20_000
SEGMENT_VECTORS = 20_000
BLOCK_QUERIES = 20_000
BITS, PARTS = 64, 8

BYTES = np.arange(256, dtype=np.uint8)
#: Differing bits of every two bytes.
APART = np.bitwise_count(BYTES[:, None] ^ BYTES)

SEGMENT = ("ids array<bigint>, vectors array<double>, codes array<bigint>, members array<int>, "
           "ends array<int>")
FOUND = "query_id bigint, vec_id bigint, score double"


class Coder(NamedTuple):
    """Bit i of a code is the sign of ``(vector - center) @ directions[:, i]``."""

    center: np.ndarray
    directions: np.ndarray

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors - self.center) @ self.directions > 0
        return np.packbits(bits, axis=1).view(np.uint64).ravel()


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Rows ``id``, ``vector`` without null, zero and non-finite vectors."""
    values = F.col(vector).cast("array<double>")
    fine = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (vectors.select(F.col(vec_id).cast("bigint").alias("id"), values.alias("vector"))
            .filter(F.col("id").isNotNull() & fine & F.exists("vector", lambda x: x != 0)))


def learn_codes(rows: DataFrame, most_examples: int = MOST_EXAMPLES, rounds: int = 30) -> Coder | None:
    """A rotation of the vectors' main directions that brings them close to the corners of a cube.

    Learned from the ``most_examples`` rows with the smallest hashes of their id;
    None if there are no rows. Vectors of fewer than 64 numbers get random directions besides.
    """
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(most_examples).toArrow()
    if not sample.num_rows:
        return None
    vectors = np.stack(sample["vector"].to_numpy())
    center = vectors.mean(axis=0)
    main = np.linalg.eigh(np.cov(vectors.T, bias=True).reshape(vectors.shape[1], -1))[1].T[::-1]
    width = min(BITS, vectors.shape[1])
    flat = (vectors - center) @ main[:width].T
    random = np.random.default_rng(0)
    turn = np.linalg.qr(random.normal(size=(width, width)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(flat @ turn).T @ flat)
        turn = right.T @ left.T
    more = random.normal(size=(vectors.shape[1], BITS - width))
    return Coder(center, np.hstack([main[:width].T @ turn, more]))


def build_index(rows: DataFrame, coder: Coder) -> DataFrame:
    """Segments of the vectors, with the members of each substring's 256 buckets."""
    shared = rows.sparkSession.sparkContext.broadcast(coder)

    def segment(ids: list[np.ndarray], vectors: list[np.ndarray]) -> pa.RecordBatch:
        flat = np.concatenate(vectors)
        codes = shared.value.codes(flat)
        parts = codes.view(np.uint8).reshape(-1, PARTS)
        members = np.argsort(parts, axis=0, kind="stable").T
        ends = np.stack([np.bincount(p, minlength=256).cumsum() for p in parts.T])
        columns = [pa.array(np.concatenate(ids)), pa.array(flat.ravel()), pa.array(codes.view(np.int64)),
                   pa.array(members.ravel().astype(np.int32)), pa.array(ends.ravel().astype(np.int32))]
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns],
            names=["ids", "vectors", "codes", "members", "ends"])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [], []
        for batch in batches:
            for start in range(0, batch.num_rows, SEGMENT_VECTORS):
                part = batch.slice(start, SEGMENT_VECTORS)
                ids.append(part["id"].to_numpy())
                vectors.append(part["vector"].flatten().to_numpy().reshape(part.num_rows, -1))
                if sum(map(len, ids)) >= SEGMENT_VECTORS:
                    yield segment(ids, vectors)
                    ids, vectors = [], []
        if ids:
            yield segment(ids, vectors)

    return rows.mapInArrow(segments, SEGMENT)


def probed(code: np.uint64, codes: np.ndarray, members: np.ndarray, ends: np.ndarray,
           radius: int) -> np.ndarray:
    """Members of a segment whose codes are within ``radius`` bits of ``code``."""
    met = np.zeros(len(codes), bool)
    starts = np.pad(ends, ((0, 0), (1, 0)))
    for part, byte in enumerate(np.array([code]).view(np.uint8)):
        for bucket in np.nonzero(APART[byte] <= radius // PARTS)[0]:
            met[members[part, starts[part, bucket]:starts[part, bucket + 1]]] = True
    near = np.nonzero(met)[0]
    return near[np.bitwise_count(codes[near] ^ code) <= radius]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, radius: int = 31,
            vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``, leaving out the query's own id.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean
    distance; ties go to the smaller id. Vectors that are null, zero, of another
    length than most, or that hold null or non-finite numbers take no part. A query
    with fewer than ``k`` codes in its radius within a segment is compared with all
    of that segment, so it has ``k`` results if there are as many other vectors.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, vec_id, vector)
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = common.width if common else 0
    rows = rows.filter(F.size("vector") == width)
    asked = usable(queries, vec_id, vector).filter(F.size("vector") == width)
    coder = learn_codes(rows)
    if coder is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    segments = math.ceil(common["count"] / SEGMENT_VECTORS)
    index = write_table(spark, build_index(rows.repartition(segments), coder), "vector-index")
    blocks = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    found = None
    for block in range(blocks):
        part = asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if part.num_rows:
            hits = _search(index, coder, part, k, radius)
            found = hits if found is None else found.union(hits)
    if found is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(index: DataFrame, coder: Coder, queries: pa.Table, k: int, radius: int) -> DataFrame:
    """Each segment's ``k`` nearest for each query of a block."""
    wanted = np.stack(queries["vector"].to_numpy())
    shared = index.sparkSession.sparkContext.broadcast(
        (queries["id"].to_numpy(), wanted, coder.codes(wanted)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, vectors, codes, members, ends = (
                    batch[c][row].values.to_numpy() for c in ("ids", "vectors", "codes", "members", "ends"))
                yield in_segment(ids, vectors.reshape(len(ids), -1), codes.view(np.uint64),
                                 members.reshape(PARTS, -1), ends.reshape(PARTS, -1))

    def in_segment(ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, members: np.ndarray,
                   ends: np.ndarray) -> pa.RecordBatch:
        hits = []
        squares = (vectors ** 2).sum(axis=1)
        for query_id, query, code in zip(*shared.value, strict=True):
            near = probed(code, codes, members, ends, radius)
            near = near[ids[near] != query_id]
            if len(near) < k:
                near = np.nonzero(ids != query_id)[0]
            if len(near) > k:  # rough distances rule most out; rounding is allowed for
                rough = squares[near] - 2 * (vectors @ query)[near]
                least = np.partition(rough, k - 1)[k - 1]
                near = near[rough <= least + 1e-9 * (abs(least) + squares.max() + query @ query)]
            score = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], score))[:k]
            hits.append((np.full(len(best), query_id), ids[near[best]], score[best]))
        columns = (np.concatenate(c) for c in zip(*hits, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    return index.mapInArrow(search, FOUND)
