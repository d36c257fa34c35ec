"""Global arrival sequence numbers without funnelling rows through one task.

A plain ``row_number().over(Window.orderBy(...))`` sorts the whole table in a
single task. Instead rows are cut into ``blocks`` contiguous ranges of arrival
time. The range bounds are quantiles of the arrival time (a few numbers,
computed by ``approxQuantile`` over one column), so every block holds about
the same number of rows and the assignment of a row to a block is a fixed,
deterministic expression: a retried task recomputes exactly the same numbers,
with no checkpoint needed.

The rows are hash-partitioned on the block once. Inside a block a window
numbers the rows; a table of block sizes (one row per block, so bounded by the
block count, not the data) is prefix-summed and broadcast back. That one
exchange also serves every later step keyed by block: de-duplication of
copies (they share their arrival keys), the running watermark, and the
per-aircraft scans that split hot aircraft along the blocks.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyloom.session import shuffle_partitions

BLOCK = "arrival_block"
_TIME = "_arrival_micros"
# Rows per arrival block when the block count is derived from the data: each
# block is sorted by one task, so this bounds a task's sort.
ROWS_PER_BLOCK = 4_000_000


def default_blocks(df: DataFrame) -> int:
    """Enough blocks for ``ROWS_PER_BLOCK`` rows each, and at least one per shuffle partition.

    Counting a Parquet table reads only file footers.
    """
    rows = df.count()
    return max(shuffle_partitions(df.sparkSession), -(-rows // ROWS_PER_BLOCK), 1)


def block_bounds(df: DataFrame, time_col: str, blocks: int) -> list[float]:
    """Inner bounds of ``blocks`` equal-count ranges of ``time_col`` (sorted, distinct)."""
    if blocks <= 1:
        return []
    probs = [i / blocks for i in range(1, blocks)]
    micros = df.select(F.unix_micros(time_col).cast("double").alias("t")).where(F.col("t").isNotNull())
    cuts = micros.approxQuantile("t", probs, 1.0 / (4 * blocks))
    return sorted(set(cuts))


def assign_blocks(df: DataFrame, time_col: str, bounds: list[float]) -> DataFrame:
    """Add ``arrival_block``: the index of the time range holding the row."""
    if not bounds:
        return df.withColumn(BLOCK, F.lit(0))
    timed = df.withColumn(_TIME, F.coalesce(F.unix_micros(time_col).cast("double"), F.lit(float("-inf"))))
    splits = [float("-inf"), *bounds, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=_TIME, outputCol="_block_d").transform(timed)
    # Never null: no null filter is inferred below the exchange, so every
    # branch reading the blocked rows shares one exchange.
    block = F.coalesce(F.col("_block_d").cast("int"), F.lit(0))
    return bucketed.withColumn(BLOCK, block).drop("_block_d", _TIME)


def partition_by_block(df: DataFrame, order: list[str], blocks: int | None = None) -> DataFrame:
    """Assign arrival blocks on the leading order column and hash-partition by block (the shuffle)."""
    n = blocks or default_blocks(df)
    bounds = block_bounds(df, order[0], n)
    return assign_blocks(df, order[0], bounds).repartition(n, BLOCK)


def number_blocks(blocked: DataFrame, order: list[str], seq_col: str = "seq",
                  block_max: dict | None = None) -> DataFrame:
    """Assign ``seq`` 1..n in ``order`` over a frame partitioned by ``partition_by_block``.

    ``block_max`` maps names to column expressions whose per-block maximum is
    computed alongside the block sizes; every row then carries
    ``<name>_before``, the maximum over all earlier blocks (null for the first).
    The order columns must identify a row.
    """
    stats = dict(block_max or {})
    sizes = blocked.groupBy(BLOCK).agg(F.count(F.lit(1)).alias("_block_rows"),
                                       *[F.max(v).alias(k) for k, v in stats.items()])
    before = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_block_base", F.coalesce(F.sum("_block_rows").over(before), F.lit(0)))
    keep = [BLOCK, "_block_base"]
    for name in stats:
        sizes = sizes.withColumn(f"{name}_before", F.max(name).over(before))
        keep.append(f"{name}_before")
    # One row per block, joined on the block partitioning the rows already
    # have; a merge join keeps both sides in one plan, so the blocked rows are
    # exchanged once and the size table is computed from that same exchange.
    sizes = sizes.select(*keep).hint("merge")
    in_block = F.row_number().over(Window.partitionBy(BLOCK).orderBy(*order))
    return (blocked.withColumn("_in_block", in_block).join(sizes, BLOCK)
            .withColumn(seq_col, F.col("_block_base") + F.col("_in_block"))
            .drop("_block_base", "_in_block"))


def with_arrival_seq(df: DataFrame, order: list[str], seq_col: str = "seq",
                     blocks: int | None = None) -> DataFrame:
    """``df`` plus ``seq`` (1..n in ``order``) and ``arrival_block``."""
    return number_blocks(partition_by_block(df, order, blocks), order, seq_col)
