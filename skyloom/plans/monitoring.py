"""Feed-health jobs: redelivery, rejects, composition, lateness, lag and anomalies.

All are aggregations whose groups are small (per partition, hour, minute or
window), so each runs as a partial aggregation before its shuffle; shares are
computed over the already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyloom.functions.coerce import is_number_text
from skyloom.functions.timeutil import floor_time, seconds_between, whole_seconds_between
from skyloom.operators.carry import scan_per_key
from skyloom.operators.enrich import bounded_broadcast
from skyloom.operators.windows import MILITARY_PREFIX
from skyloom.plans import messages
from skyloom.plans.day import FlightDay
from skyloom.schemas import RECORD_KEY

HOUR = 3600


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition and arrival hour: records, rows, extra copies and repeated records."""
    raw = FlightDay(spark, folder).raw
    per_record = raw.groupBy(*RECORD_KEY, "kafka_timestamp").agg(F.count(F.lit(1)).alias("copies"))
    return (per_record.groupBy("kafka_partition", floor_time("kafka_timestamp", HOUR).alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"), F.sum("copies").alias("rows"),
                 F.sum(F.col("copies") - 1).alias("extra_copies"),
                 F.count(F.when(F.col("copies") > 1, True)).alias("repeated_records")))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per partition and reason, with their share of the partition's records."""
    decoded = messages.decoded(FlightDay(spark, folder).raw)
    counts = decoded.groupBy("kafka_partition", "reason").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("kafka_partition"))
    return (counts.withColumn("_total", total).where(F.col("reason").isNotNull())
            .select("kafka_partition", "reason", F.col("n").alias("rejects"),
                    (F.col("n") / F.col("_total")).alias("share")))


def msg_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages per partition and message type, with each type's share."""
    acc = FlightDay(spark, folder).accepted
    counts = acc.groupBy("kafka_partition", "msg_type").agg(F.count(F.lit(1)).alias("messages"))
    total = F.sum("messages").over(Window.partitionBy("kafka_partition"))
    return counts.withColumn("share", F.col("messages") / total)


def ingest_lag_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition and arrival minute: delay from event time to the broker."""
    acc = FlightDay(spark, folder).accepted
    lag = seconds_between("kafka_timestamp", "event_time")
    return (acc.withColumn("lag", lag)
            .groupBy("kafka_partition", floor_time("kafka_timestamp", 60).alias("minute"))
            .agg(F.count(F.lit(1)).alias("messages"), F.min("lag").alias("min_lag"),
                 F.avg("lag").alias("avg_lag"), F.max("lag").alias("max_lag"),
                 F.count(F.when(F.col("lag") > 10, True)).alias("over_10s")))


def late_rate_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: accepted messages, those the snapshots drop as late, and the share."""
    flagged = FlightDay(spark, folder).flagged
    return (flagged.groupBy("kafka_partition")
            .agg(F.count(F.lit(1)).alias("accepted"), F.count(F.when(F.col("late"), True)).alias("late"))
            .withColumn("late_share", F.col("late") / F.col("accepted")))


def timestamp_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose event time is before 2000 or more than 5 s ahead of their arrival."""
    arrival = FlightDay(spark, folder).arrival
    ancient = F.col("event_time") < F.lit("2000-01-01 00:00:00").cast("timestamp")
    ahead = seconds_between("event_time", "kafka_timestamp") > 5
    kind = F.when(ancient, F.lit("ancient")).when(ahead, F.lit("future"))
    return (arrival.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("seq", "icao", "kafka_partition", "kafka_timestamp", "event_time", "kind",
                    whole_seconds_between("event_time", "kafka_timestamp").alias("skew_seconds")))


def out_of_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages older than an earlier-arrived message of the same aircraft."""
    day = FlightDay(spark, folder)
    scanned = scan_per_key(day.arrival.select("seq", "icao", "kafka_partition", "timestamp",
                                              "arrival_block"),
                           "icao", max_before={"prior_max": F.col("timestamp")},
                           partitions=day.partitions)
    return (scanned.where(F.col("timestamp") < F.col("prior_max"))
            .select("seq", "icao", "kafka_partition", "timestamp", "prior_max",
                    (F.col("prior_max") - F.col("timestamp")).alias("behind_seconds")))


def zero_position_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Position messages whose coordinates are blank or unreadable (merged as 0, 0)."""
    day = FlightDay(spark, folder)
    arrival = messages.arrival_messages(day.raw, day.blocks, extra_text=("lat", "lon", "altitude"))
    bad = ~is_number_text("lat_text") | ~is_number_text("lon_text")
    return (arrival.where((F.col("msg_type") == 3) & bad)
            .select("seq", "icao", "kafka_partition", "kafka_offset", "lat_text", "lon_text",
                    "altitude_text"))


def _equipment_code():
    return F.upper(F.regexp_replace("equipment", r"^\s+|\s+$", ""))


def registry_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of snapshots: with equipment, with Unknown, without, and coverage."""
    snaps = FlightDay(spark, folder).snapshots()
    code = _equipment_code()
    unknown = F.col("equipment").isNotNull() & (code == "UNKNOWN")
    known = F.col("equipment").isNotNull() & (code != "UNKNOWN")
    return (snaps.groupBy(floor_time("window_start", HOUR).alias("hour"))
            .agg(F.count(F.lit(1)).alias("snapshots"),
                 F.count(F.when(known, True)).alias("with_equipment"),
                 F.count(F.when(unknown, True)).alias("unknown"),
                 F.count(F.when(F.col("equipment").isNull(), True)).alias("without"))
            .withColumn("coverage", F.col("with_equipment") / F.col("snapshots")))


def window_traffic_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per 5 s window: messages, aircraft, late messages, snapshots and military snapshots.

    Messages are first counted per (window, aircraft), so the distinct-aircraft
    count is a plain count of those rows: no row expansion for distinct counts.
    """
    day = FlightDay(spark, folder)
    per_pair = day.flagged.groupBy("window_start", "icao").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("late"), True)).alias("_late"))
    per_window = per_pair.groupBy("window_start").agg(
        F.sum("_n").alias("messages"), F.count(F.lit(1)).alias("aircraft"), F.sum("_late").alias("late"))
    snaps = day.snapshots().groupBy("window_start").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count(F.when(F.col("icao").startswith(MILITARY_PREFIX), True)).alias("military_snapshots"))
    return (per_window.join(snaps, "window_start", "left")
            .select("window_start", "messages", "aircraft", "late",
                    F.coalesce("snapshots", F.lit(0)).alias("snapshots"),
                    F.coalesce("military_snapshots", F.lit(0)).alias("military_snapshots")))


def hourly_traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per event hour: messages, aircraft, military activity, late drops, registered aircraft.

    Two exact aggregation levels, per (hour, aircraft) then per hour, instead
    of several distinct counts (which would copy every row once per count).
    """
    day = FlightDay(spark, folder)
    known = bounded_broadcast(day.registry.select("icao").distinct()
                              .withColumn("_registered", F.lit(True)), day.max_broadcast_rows)
    per_pair = (day.flagged.groupBy(floor_time("event_time", HOUR).alias("hour"), "icao")
                .agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("late"), True)).alias("_late"))
                .join(known, "icao", "left"))
    military = F.col("icao").startswith(MILITARY_PREFIX)
    return (per_pair.groupBy("hour")
            .agg(F.sum("_n").alias("messages"), F.count(F.lit(1)).alias("aircraft"),
                 F.coalesce(F.sum(F.when(military, F.col("_n"))), F.lit(0)).alias("military_messages"),
                 F.count(F.when(military, True)).alias("military_aircraft"),
                 F.sum("_late").alias("late"),
                 F.count(F.when(F.col("_registered"), True)).alias("registered_aircraft")))
