"""Event-time windows and the global watermark of the snapshot stream.

The watermark seen by a message is the greatest event time among all messages
that arrived before it, minus the allowed delay. That is a running maximum in
arrival order across every aircraft. Instead of one ordered window over the
whole table, it is computed block by block: ``arrival_messages`` already
carries, for each arrival block, the maximum over all earlier blocks, so each
block only needs a running maximum over its own rows, on the partitioning the
messages already have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyloom.functions.timeutil import add_seconds, floor_time
from skyloom.operators.sequence import BLOCK


def with_windows(df: DataFrame, size: int = 5, time_col: str = "event_time") -> DataFrame:
    """Tumbling, epoch-aligned, half-open ``[window_start, window_end)`` of ``size`` seconds."""
    return (df.withColumn("window_start", floor_time(time_col, size))
            .withColumn("window_end", add_seconds("window_start", size)))


def with_watermark_flags(arrival: DataFrame, delay: int = 10, size: int = 5) -> DataFrame:
    """Add ``window_start``, ``window_end``, ``watermark`` and ``late``.

    ``late`` is true once the message's window has closed under the watermark
    (``window_end <= watermark``); a message behind the watermark whose window
    is still open counts. The first message has no watermark.
    """
    earlier_in_block = (Window.partitionBy(BLOCK).orderBy("seq")
                        .rowsBetween(Window.unboundedPreceding, -1))
    running = F.greatest(F.col("block_max_event_before"),
                         F.max("event_time").over(earlier_in_block))
    out = with_windows(arrival, size)
    out = out.withColumn("watermark", add_seconds(running, -delay))
    late = F.coalesce(F.col("watermark").isNotNull() & (F.col("window_end") <= F.col("watermark")),
                      F.lit(False))
    return out.withColumn("late", late)


def drop_late(arrival: DataFrame, delay: int = 10, size: int = 5) -> DataFrame:
    """Per accepted message: its window, the watermark it met and whether it is late."""
    return (with_watermark_flags(arrival, delay, size)
            .select("seq", "icao", "event_time", "window_start", "window_end", "watermark", "late"))


def late_messages(arrival: DataFrame, delay: int = 10, size: int = 5) -> DataFrame:
    """The side output: messages dropped from the snapshots, and by how much."""
    flagged = with_watermark_flags(arrival, delay, size).where("late")
    lag = F.unix_seconds("watermark") - F.unix_seconds("window_end")
    return flagged.select("seq", "kafka_partition", "kafka_offset", "kafka_timestamp", "icao",
                          "event_time", "watermark", lag.cast("bigint").alias("lag_seconds"))
