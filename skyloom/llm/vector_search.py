"""Exact nearest vectors by inner product over a bit-sliced index.

Vectors are scaled to integers. For a block of rows, slice b of an attribute is a bitmap of
the rows whose value has bit b. A query's scores for all rows of the block come out as bit
slices too: its attributes' slices, each shifted by the bits of the query's own value, are
added with carry-save adders made of bitmap operations. Walking those slices from the most
significant one down finds the k-th largest sum and the rows that can reach it.

The lowest LOW_BITS of each attribute are left out of the slices. What they can add to a
score is bounded, so rows within that bound of the k-th sum are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skyloom.llm.store import table

SCALE = 1024
NEAREST = 10
LOW_BITS = 5
BLOCK_ROWS = 1 << 16
BLOCK_QUERIES = 4096  # queries sent to the tasks at once

Slices = dict[int, list[np.ndarray]]


def add_slices(columns: Slices) -> list[np.ndarray | None]:
    """Sum of bitmaps, those stacked in ``columns[b]`` counting 2^b each: the sum's bit slices, lowest first.

    Three stacks of bitmaps of one weight become a sum of that weight and a carry of the next.
    """
    out: list[np.ndarray | None] = []
    weight = 0
    stacks = {b: np.concatenate(maps) for b, maps in columns.items()}
    while stacks:
        maps = stacks.pop(weight, None)
        carries = []
        while maps is not None and len(maps) > 1:
            third = max(len(maps) // 3, 1)
            if len(maps) == 2:
                a, b = maps[:1], maps[1:]
                carries.append(a & b)
                maps = a ^ b
                break
            a, b, c = maps[:third], maps[third:2 * third], maps[2 * third:3 * third]
            half = a ^ b
            carries.append((a & b) | (half & c))
            maps = np.concatenate([half ^ c, maps[3 * third:]])
        out.append(maps[0] if maps is not None else None)
        weight += 1
        if carries:
            stacks[weight] = np.concatenate([*carries, *([stacks[weight]] if weight in stacks else [])])
    return out


def _count(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


def kth_largest(slices: list[np.ndarray | None], rows: np.ndarray, k: int) -> int:
    """The k-th largest sum among ``rows`` (a bitmap of k rows at least), from the top slice down."""
    above, level, value = 0, rows, 0
    for bit in range(len(slices) - 1, -1, -1):
        if slices[bit] is None:
            continue
        ones = level & slices[bit]
        n = _count(ones)
        if above + n >= k:
            level, value = ones, value | 1 << bit
        else:
            above, level = above + n, level & ~slices[bit]
    return value


def at_least(slices: list[np.ndarray | None], rows: np.ndarray, bound: int) -> np.ndarray:
    """Bitmap of the ``rows`` whose sum is ``bound`` or more."""
    if bound <= 0:
        return rows
    if bound >> len(slices):
        return np.zeros_like(rows)
    larger, equal = np.zeros_like(rows), rows
    for bit in range(len(slices) - 1, -1, -1):
        here = slices[bit] if slices[bit] is not None else np.zeros_like(rows)
        if bound >> bit & 1:
            equal = equal & here
        else:
            larger, equal = larger | equal & here, equal & ~here
    return larger | equal


class SlicedBlock:
    """Bit slices of up to BLOCK_ROWS integer vectors of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, low_bits: int = LOW_BITS):
        self.ids, self.vectors, self.low = ids, vectors, low_bits
        self.base = vectors.min() >> low_bits
        high = (vectors >> low_bits) - self.base
        self.bits = max(int(high.max()).bit_length(), 1)
        self.top = (1 << self.bits) - 1
        self.words = -(-len(ids) // 64)
        self.slices = np.stack([self._pack((high.T >> b & 1).astype(bool)) for b in range(self.bits)], 1)
        self.everyone = self._pack(np.ones((1, len(ids)), bool))[0]

    def _pack(self, bits: np.ndarray) -> np.ndarray:
        packed = np.zeros((len(bits), self.words * 8), np.uint8)
        data = np.packbits(bits, axis=1, bitorder="little")
        packed[:, :data.shape[1]] = data
        return packed.view(np.uint64)

    def nearest(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the k largest inner products, ties to smaller ids, without the id ``own``."""
        rows = self.everyone
        mine = np.flatnonzero(self.ids == own)
        if len(mine):
            rows = rows.copy()
            for i in mine:
                rows[i >> 6] &= ~np.uint64(1 << int(i & 63))
        if len(self.ids) - len(mine) > k:
            # A negative factor takes the complement of the value, which keeps all sums positive.
            size = np.abs(query)
            columns: Slices = {}
            for bit in range(int(size.max()).bit_length()):
                for sign, flip in ((query > 0, False), (query < 0, True)):
                    chosen = self.slices[sign & (size >> bit & 1).astype(bool)]
                    for b in range(self.bits) if len(chosen) else ():
                        columns.setdefault(bit + b, []).append(~chosen[:, b] if flip else chosen[:, b])
            sums = add_slices(columns)
            # A score is 2^low times its sum, a constant, and at most this much from the low bits.
            spread = int(size.sum()) * ((1 << self.low) - 1)
            bound = kth_largest(sums, rows, k) - -(-spread >> self.low) - 1
            rows = at_least(sums, rows, bound)
        at = np.flatnonzero(np.unpackbits(rows.view(np.uint8), bitorder="little")[:len(self.ids)])
        ids, scores = self.ids[at], self.vectors[at] @ query
        best = np.lexsort((ids, -scores))[:k]
        return ids[best], scores[best]


def integer_vectors(vectors: DataFrame, key: str, vector: str, scale: int = SCALE) -> DataFrame:
    """(key, v): floor(scale * x) of each component; rows with null or non-finite components are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))
    return (vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite))
            .select(F.col(key).cast("long").alias("key"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")))


def _matrices(ids: np.ndarray, column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch by vector length."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    for n in np.unique(lengths):
        same = np.flatnonzero(lengths == n)
        yield ids[same], column.take(pa.array(same)).flatten().to_numpy(zero_copy_only=False).reshape(-1, n)


def search(queries: DataFrame, vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = NEAREST) -> DataFrame:
    """(query_id, rank, key, score): each query's k largest integer inner products with other rows.

    Fewer than k rows come back where there are fewer candidates. Queries meet vectors of their own length
    only. Of several queries with one id the largest vector counts; repeated rows are repeated candidates.
    """
    asked = integer_vectors(queries, key, vector).groupBy("key").agg(F.max("v").alias("v"))
    rows = integer_vectors(vectors, key, vector)
    blocks = math.ceil(asked.count() / BLOCK_QUERIES)
    best = vectors.sparkSession.createDataFrame([], "query_id long, key long, score long")
    for block in range(blocks):
        # About BLOCK_QUERIES vectors, whatever the number of queries.
        part = [(r["key"], np.array(r["v"], np.int64)) for r in asked.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).collect()]

        def compare(batches: Iterator[pa.RecordBatch], part=part) -> Iterator[pa.RecordBatch]:
            held: list[pa.RecordBatch] = []
            for batch in [*batches, None]:
                if batch is not None:
                    held.append(batch)
                if held and (batch is None or sum(b.num_rows for b in held) >= BLOCK_ROWS):
                    merged = pa.Table.from_batches(held).combine_chunks()
                    held = []
                    for ids, matrix in _matrices(merged["key"].to_numpy(), merged["v"].combine_chunks()):
                        sliced = SlicedBlock(ids, matrix)
                        found = [(q, *sliced.nearest(q, v, k)) for q, v in part if len(v) == matrix.shape[1]]
                        if found:
                            yield pa.RecordBatch.from_arrays([
                                pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found])),
                                pa.array(np.concatenate([i for _, i, _ in found])), pa.array(np.concatenate([s for *_, s in found]))],
                                ["query_id", "key", "score"])

        best = best.unionAll(rows.mapInArrow(compare, best.schema))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "key"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("key").alias(key), "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = table(spark, folder, "embeddings")
    return search(vectors.where("vec_id % 100 = 0"), vectors)
