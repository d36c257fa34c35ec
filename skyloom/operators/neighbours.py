"""Each row's neighbours in time within its key, for keys of any size.

A plain ``lag`` over one window per aircraft sorts all rows of a hot aircraft in one task. Here rows are
sorted per (key, stretch of time). Each stretch also gets the last row of the key's stretch before it and the
first row of the one after it, so its edge rows see their neighbours, however long the silence between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRETCH_SECONDS = 3600
_GUEST = "_from_next_door"


def with_neighbours(df: DataFrame, key: str, order: str, values: list[str], seconds: int = STRETCH_SECONDS) -> DataFrame:
    """Add ``before`` and ``after``: structs of ``order`` and ``values`` of the rows next to each row (null at the ends).

    ``order`` is a whole number of seconds that identifies a row within its key.
    """
    placed = df.withColumn("_stretch", F.col(order) - F.pmod(order, F.lit(seconds)))
    row = F.struct(order, *[v for v in values if v != order])
    edges = placed.groupBy(key, "_stretch").agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
    by_time = Window.partitionBy(key).orderBy("_stretch")
    next_door = F.array(F.lag("_last").over(by_time), F.lead("_first").over(by_time))
    guests = (edges.select(key, "_stretch", next_door.alias("_rows")).select(key, "_stretch", F.explode("_rows").alias("_row"))
              .where("_row is not null").select(key, "_stretch", "_row.*", F.lit(True).alias(_GUEST)))
    both = placed.withColumn(_GUEST, F.lit(False)).unionByName(guests, allowMissingColumns=True)
    inside = Window.partitionBy(key, "_stretch").orderBy(order)
    return (both.withColumn("before", F.lag(row).over(inside)).withColumn("after", F.lead(row).over(inside))
            .where(~F.col(_GUEST)).drop(_GUEST, "_stretch"))
