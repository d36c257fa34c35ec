"""Exact ranks and exact largest rows without sorting a whole table in one task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

ROWS_PER_GROUP = 50_000
_BEFORE = (W.unboundedPreceding, -1)


def rank_within(df: DataFrame, by: str, total: int, group_rows: int = ROWS_PER_GROUP) -> DataFrame:
    """``df`` with ``_rank``: gapless from 0 among the rows of one ``by`` value, in hash order.

    One value may hold any share of the ``total`` rows: its rows are ranked in groups of about
    ``group_rows``, and the groups' sizes give each group's first rank. Equal rows are interchangeable.
    """
    groups = max(1, math.ceil(total / group_rows))
    spread = df.withColumn("_hash", F.xxhash64(*df.columns)).withColumn("_group", F.pmod("_hash", F.lit(groups)).cast("int"))
    sizes = spread.groupBy(by, "_group").agg(F.count("*").alias("_n"))
    first = F.coalesce(F.sum("_n").over(W.partitionBy(by).orderBy("_group").rowsBetween(*_BEFORE)), F.lit(0))
    place = F.row_number().over(W.partitionBy(by, "_group").orderBy("_hash")) - 1
    return (spread.withColumn("_place", place).join(sizes.select(by, "_group", first.alias("_first")), [by, "_group"])
            .select(*df.columns, (F.col("_first") + F.col("_place")).cast("long").alias("_rank")))


def largest(df: DataFrame, value: str, ties: str, k: int, total: int, slack: float = 3e-5) -> DataFrame:
    """The ``k`` rows of a written table with the largest ``value``, ties to the smaller ``ties``.

    Quantiles enclose the k-th value between two bounds. Rows above them are in; only the narrow band
    between them is sorted. The band widens until it holds the k-th row, so the result is exact.
    """
    if k >= total:
        return df
    if k <= 0:
        return df.limit(0)
    while True:
        share = 1 - k / total
        low, high = df.agg(F.percentile_approx(value, [max(0.0, share - slack), min(1.0, share + slack)], 100_000)).first()[0]
        above, inside = df.agg(F.count_if(F.col(value) > high), F.count_if(F.col(value).between(low, high))).first()
        if above <= k <= above + inside:
            break
        slack *= 8
    band = df.where(F.col(value).between(low, high)).withColumn("_row", F.row_number().over(W.orderBy(F.desc(value), ties)))
    return df.where(F.col(value) > high).unionByName(band.where(F.col("_row") <= k - above).drop("_row"))
