"""Sketch-based dashboards: distinct counts, heavy hitters and lag quantiles.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary (``percentile_approx``); both merge partial
sketches map-side, so each group's state stays a few kilobytes however many
messages it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyloom.functions.timeutil import floor_time, seconds_between
from skyloom.operators.windows import check_window_multiples, sliding_window_starts
from skyloom.plans.day import FlightDay

HOUR = 3600
# Relative standard deviation of the distinct-count sketches: 1%, so a 5% bound is 5 sigma.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_airspace_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct aircraft per airspace window."""
    day = FlightDay(spark, folder)
    check_window_multiples(day.size, day.airspace_size, day.airspace_slide)
    snaps = day.snapshots()
    starts = sliding_window_starts(F.unix_seconds("window_start"), day.airspace_size,
                                   day.airspace_slide)
    per_window = (snaps.select("icao", F.explode(starts).alias("_w")).groupBy("_w")
                  .agg(F.approx_count_distinct("icao", DISTINCT_RSD).cast("double")
                       .alias("approx_aircraft")))
    return per_window.select(F.timestamp_seconds("_w").alias("window_start"),
                             F.timestamp_seconds(F.col("_w") + day.airspace_size).alias("window_end"),
                             "approx_aircraft")


def approx_distinct_aircraft_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct aircraft per event hour and partition, plus all partitions together."""
    acc = FlightDay(spark, folder).accepted.withColumn("hour", floor_time("event_time", HOUR))
    rolled = (acc.rollup("hour", "kafka_partition")
              .agg(F.approx_count_distinct("icao", DISTINCT_RSD).cast("double").alias("approx_aircraft"),
                   F.grouping("hour").alias("_gh")))
    return rolled.where(F.col("_gh") == 0).select("kafka_partition", "hour", "approx_aircraft")


def approx_top_talkers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per event hour, the ``k`` heaviest senders with their message counts.

    Counting per (hour, aircraft) is one partial aggregation whose groups are
    bounded by the aircraft heard in an hour, so the counts are exact and well
    within the allowed error; the top ``k`` per hour are then kept.
    """
    acc = FlightDay(spark, folder).accepted
    counts = acc.groupBy(floor_time("event_time", HOUR).alias("hour"), "icao").agg(
        F.count(F.lit(1)).cast("double").alias("est_messages"))
    rank = F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("est_messages"), "icao"))
    return counts.withColumn("_rank", rank).where(F.col("_rank") <= k).select(
        "hour", "icao", "est_messages")


def approx_ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile arrival delay per partition and arrival hour."""
    acc = FlightDay(spark, folder).accepted
    lag = seconds_between("kafka_timestamp", "event_time")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (acc.groupBy("kafka_partition", floor_time("kafka_timestamp", HOUR).alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
            .select("kafka_partition", "hour", "messages", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))
