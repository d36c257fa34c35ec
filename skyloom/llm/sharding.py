"""Shards along a Hilbert curve over document metadata.

Each dimension is cut at its quantiles into 2^BITS levels, so a document falls into one
cell of a small grid. A Hilbert curve visits the cells so that neighbours on the curve
are neighbours in every dimension. Rows ordered by curve position are cut into runs of
equal count; each run covers a compact box, and a filter on any dimension can skip the
files of most other runs by their minimum and maximum values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skyloom.llm.ranks import ROWS_PER_GROUP, rank_within
from skyloom.llm.store import table, written

BITS = 3
SHARDS = 8


def hilbert_positions(dimensions: int, bits: int) -> list[int]:
    """Curve position of each grid cell; a cell's number has ``bits`` bits per dimension, the first on top.

    Descends from the largest subcubes to single cells. ``entry`` is the corner at which the curve
    enters the current subcube and ``turn`` the axis along which it leaves.
    """
    corners, full = 1 << dimensions, (1 << dimensions) - 1
    rotate = lambda x, by: ((x << by % dimensions) | (x >> (dimensions - by % dimensions))) & full
    gray = lambda i: i ^ (i >> 1)
    trailing_ones = lambda i: (~i & (i + 1)).bit_length() - 1
    rank = {gray(i): i for i in range(corners)}
    out = []
    for cell in range(1 << dimensions * bits):
        levels = [(cell >> bits * (dimensions - 1 - d)) & ((1 << bits) - 1) for d in range(dimensions)]
        position = entry = turn = 0
        for bit in reversed(range(bits)):
            corner = sum(((level >> bit) & 1) << d for d, level in enumerate(levels))
            step = rank[rotate(corner ^ entry, dimensions - (turn + 1) % dimensions)]
            position = position << dimensions | step
            start = 0 if step == 0 else gray(2 * ((step - 1) // 2))
            entry ^= rotate(start, turn + 1)
            along = 0 if step == 0 else trailing_ones(step - 1 if step % 2 == 0 else step)
            turn = (turn + along + 1) % dimensions
        out.append(position)
    return out


def _numbers(df: DataFrame, dimensions: list[str]) -> list[Column]:
    """Each dimension as a number of the same order; texts by the seven bytes after their common start."""
    texts = [d for d in dimensions if df.schema[d].dataType.simpleString() == "string"]
    ends = df.agg(*[f(F.col(d)).alias(f"{n}{i}") for i, d in enumerate(texts) for n, f in (("lo", F.min), ("hi", F.max))]).first() if texts else None
    out = []
    for d in dimensions:
        if d not in texts:
            out.append(F.coalesce(F.col(d).cast("double"), F.lit(-math.inf)))
            continue
        lo, hi = ((ends[f"{n}{texts.index(d)}"] or "").encode() for n in ("lo", "hi"))
        shared = next((i for i, (a, b) in enumerate(zip(lo, hi)) if a != b), min(len(lo), len(hi)))
        rest = F.rpad(F.hex(F.substring(F.col(d).cast("binary"), shared + 1, 7)), 14, "0")
        out.append(F.coalesce(F.conv(rest, 16, 10).cast("double"), F.lit(-1.0)))
    return out


def curve_order(df: DataFrame, dimensions: list[str], bits: int = BITS) -> DataFrame:
    """``df`` with ``curve``: each row's position on the Hilbert curve. Null values come first in a dimension."""
    numbers = {f"_dim{i}": n for i, n in enumerate(_numbers(df, dimensions))}
    wide = df.withColumns(numbers)
    parts = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = wide.agg(*[F.percentile_approx(c, parts, 10_000).alias(c) for c in numbers]).first()
    cell = F.lit(0)
    for c in numbers:
        level = sum(((F.col(c) > F.lit(cut)).cast("int") for cut in cuts[c] or []), F.lit(0))
        cell = cell * (1 << bits) + level
    curve = F.array(*map(F.lit, hilbert_positions(len(dimensions), bits)))
    return wide.withColumn("curve", F.element_at(curve, cell + 1)).drop(*numbers)


def curve_shards(df: DataFrame, dimensions: list[str], shards: int = SHARDS, bits: int = BITS,
                 group_rows: int = ROWS_PER_GROUP) -> DataFrame:
    """``df`` with ``curve``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Rows are ranked by curve position, ties by a hash of all columns, and cut into runs whose
    counts differ by at most one. A cell may hold any share of the rows: ranks are counted in
    groups of about ``group_rows`` rows.
    Equal rows are interchangeable, and columns of
    ``df`` with the new names are replaced. An empty table gives an empty result.
    """
    df = df.drop("curve", "shard", "slot")
    total = df.count()
    ranked = rank_within(curve_order(df, dimensions, bits), "curve", total, group_rows)
    # At most 2^(bits * dimensions) cells, whatever the input.
    cells = ranked.groupBy("curve").agg(F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(W.orderBy("curve").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    placed = ranked.join(F.broadcast(cells.select("curve", before.alias("_cell"))), "curve").withColumn("_rank", F.col("_rank") + F.col("_cell"))
    shard = F.expr(f"cast(_rank * {shards} div {max(total, 1)} as int)")
    slot = F.expr(f"_rank - (shard * {total}L + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).withColumn("slot", slot).select(*df.columns, "curve", "shard", "slot")


def write_shards(sharded: DataFrame, path: str, files: int) -> None:
    """Write rows in curve order as about ``files`` Parquet files under one folder per shard."""
    (sharded.repartitionByRange(files, "shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal count, near each other in source, language, size and id."""
    docs = table(spark, folder, "documents").select(
        "doc_id", "source", "lang", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return curve_shards(written(docs, "document-sizes"), ["source", "lang", "size", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
