"""Training batches of similar lengths with the least padding.

A histogram of all lengths goes to a dynamic programme that chooses the bucket
boundaries with the least padding overall. Inside a bucket every sequence is padded to
the bucket's boundary, so a batch takes as many sequences as fit the token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.llm.ranks import rank_within
from skyloom.llm.store import table, written

LONGEST = 8192
BUCKETS = 12
BATCH_TOKENS = 65_536


def bucket_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """The at most ``buckets`` lengths to pad to, rising, that waste the fewest tokens.

    ``waste[j]`` is the least padding of all sequences up to the j-th different length when that length
    is a boundary; each round allows one boundary more. An empty histogram has no boundaries.
    """
    lengths = np.array(sorted(histogram), np.float64)
    counts = np.array([histogram[int(n)] for n in lengths], np.float64)
    n = len(lengths)
    if not n:
        return []
    rows, tokens = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(counts * lengths))
    waste = lengths * rows[1:] - tokens[1:]
    came = [np.zeros(n, int)]
    for _ in range(min(buckets, n) - 1):
        before = np.append(0, waste)
        now, back = np.empty(n), np.empty(n, int)
        for j in range(n):
            cost = before[:j + 1] + lengths[j] * (rows[j + 1] - rows[:j + 1]) - (tokens[j + 1] - tokens[:j + 1])
            back[j] = cost.argmin()
            now[j] = cost[back[j]]
        waste = now
        came.append(back)
    out, j = [], n
    for back in reversed(came):
        if j:
            out.append(int(lengths[j - 1]))
            j = int(back[j - 1])
    return out[::-1]


def pack(rows: DataFrame, key: str, length: str, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS,
         longest: int = LONGEST) -> DataFrame:
    """(key, part, start, length, padded_length, batch, slot): where each sequence goes in training.

    A sequence over ``longest`` tokens is cut into parts, numbered from 0, that start at token ``start``;
    nothing is dropped. ``batch`` is unique within a ``padded_length`` and holds at most ``batch_tokens``
    tokens with padding, ``slot`` is the row in the batch. A null length counts as 0, and a sequence
    without tokens takes a row of padding. Repeated rows are packed as often as they occur.
    """
    if longest > batch_tokens:
        raise ValueError("a batch must have room for the longest sequence")
    size = F.greatest(F.coalesce(F.col(length), F.lit(0)).cast("long"), F.lit(0).cast("long"))
    last = F.greatest(F.ceil(size / longest) - 1, F.lit(0))
    parts = rows.select(F.col(key).alias(key), size.alias("_size"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("part"))
    start = F.col("part") * longest
    parts = written(parts.select(key, "part", start.alias("start"), F.least(F.col("_size") - start, F.lit(longest)).cast("int").alias("length")), "sequence-parts")
    histogram = {r["length"]: r["count"] for r in parts.groupBy("length").count().collect()}  # at most longest + 1 rows
    padded = F.lit(None).cast("int")
    for boundary in reversed(bucket_boundaries(histogram, buckets)):
        padded = F.when(F.col("length") <= boundary, F.lit(boundary)).otherwise(padded)
    ranked = rank_within(parts.withColumn("padded_length", padded), "padded_length", sum(histogram.values()))
    fit = F.floor(F.lit(batch_tokens) / F.greatest(F.col("padded_length"), F.lit(1))).cast("long")
    return (ranked.withColumn("batch", F.floor(F.col("_rank") / fit)).withColumn("slot", F.col("_rank") - F.col("batch") * fit)
            .select(key, "part", "start", "length", "padded_length", "batch", "slot"))


def pack_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``pack`` with the length of a text counted in words."""
    return pack(docs.select(key, F.regexp_count(text, F.lit(r"[^ \t-\r]+")).alias("length")), key, "length")


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in length buckets and batches of at most 65,536 words."""
    return pack_texts(table(spark, folder, "documents"))
