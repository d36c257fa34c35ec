"""Per-aircraft and per-hour analysis of the day's traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyloom.functions.coerce import is_number_text
from skyloom.functions.timeutil import add_seconds, floor_time, whole_seconds_between
from skyloom.operators import tracks
from skyloom.operators.windows import MILITARY_PREFIX, stale_positions
from skyloom.plans import messages
from skyloom.plans.day import FlightDay

HOUR = 3600
# White space removed around call signs: the characters of Java's \s class.
_SPACE_CLASS = r"[ \t\n\x0B\f\r]"


def aircraft_presence(spark: SparkSession, folder: str) -> DataFrame:
    """When each aircraft was first and last heard, by event time and arrival, and how much."""
    acc = FlightDay(spark, folder).accepted
    # Distinct windows and partitions of one aircraft are bounded by the day's
    # windows and the topic's partitions, so small sets replace distinct counts.
    return acc.groupBy("icao").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"),
        F.min("kafka_timestamp").alias("first_arrival"), F.max("kafka_timestamp").alias("last_arrival"),
        F.size(F.collect_set(floor_time("event_time", 5))).cast("bigint").alias("windows"),
        F.size(F.collect_set("kafka_partition")).cast("bigint").alias("partitions"))


def _hourly_counts(acc: DataFrame) -> DataFrame:
    return acc.groupBy(floor_time("event_time", HOUR).alias("hour"), "icao").agg(
        F.count(F.lit(1)).alias("messages"))


def top_talkers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per event hour, the ``k`` aircraft that sent the most messages (ties by address)."""
    counts = _hourly_counts(FlightDay(spark, folder).accepted)
    rank = F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("messages"), "icao"))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("hour", "rank", "icao", "messages"))


def aircraft_sessions(spark: SparkSession, folder: str, gap: int = 60) -> DataFrame:
    """Visits of each aircraft: runs of messages with no more than ``gap`` s of silence.

    Messages are first collapsed to one row per (aircraft, event second), so the
    per-aircraft ordered window runs over at most the seconds of the day, not
    over the aircraft's message volume.
    """
    acc = FlightDay(spark, folder).accepted
    per_second = acc.groupBy("icao", "event_time").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("msg_type") == 3, True)).alias("positions"))
    w = Window.partitionBy("icao").orderBy("event_time")
    prev = F.lag("event_time").over(w)
    starts = F.when(prev.isNull() | (F.unix_seconds("event_time") - F.unix_seconds(prev) > gap), 1)
    sessions = per_second.withColumn("_start", F.coalesce(starts, F.lit(0)))
    sessions = sessions.withColumn("_session", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    return (sessions.groupBy("icao", "_session")
            .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
                 F.sum("messages").alias("messages"), F.sum("positions").alias("positions"))
            .select("icao", "session_start", "session_end", "messages", "positions"))


def _callsigns(arrival: DataFrame) -> DataFrame:
    sign = F.regexp_replace("flight", f"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$", "")
    return (arrival.where(F.col("msg_type") == 1).withColumn("callsign", sign)
            .where(F.col("callsign").isNotNull() & (F.col("callsign") != "")))


def callsign_history(spark: SparkSession, folder: str) -> DataFrame:
    """Call signs each aircraft broadcast, with the first and last message setting each."""
    signs = _callsigns(FlightDay(spark, folder).arrival)
    return signs.groupBy("icao", "callsign").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.min_by("kafka_timestamp", "seq").alias("first_arrival"),
        F.count(F.lit(1)).alias("messages"))


def military_sightings(spark: SparkSession, folder: str, prefix: str = MILITARY_PREFIX) -> DataFrame:
    """Per military-prefixed aircraft: when heard, how much, snapshots, call signs, registry data."""
    day = FlightDay(spark, folder)
    mil = day.arrival.where(F.col("icao").startswith(prefix))
    heard = mil.groupBy("icao").agg(
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"),
        F.count(F.lit(1)).alias("messages"))
    snaps = (day.snapshots().where(F.col("icao").startswith(prefix))
             .groupBy("icao").agg(F.count(F.lit(1)).alias("snapshots")))
    signs = (_callsigns(mil).groupBy("icao")
             .agg(F.sort_array(F.collect_set("callsign")).alias("callsigns")))
    latest = day.latest().where(F.col("icao").startswith(prefix)).select("icao", "equipment", "tail")
    out = (heard.join(snaps, "icao", "left").join(signs, "icao", "left")
           .join(latest, "icao", "left"))
    return out.select(
        "icao", "first_event", "last_event", "messages",
        F.coalesce("snapshots", F.lit(0)).alias("snapshots"),
        F.coalesce("callsigns", F.array().cast("array<string>")).alias("callsigns"),
        "equipment", "tail")


def flight_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Each aircraft's readable positions in arrival order, as one path.

    The path is the job's output row, so its length is the aircraft's number of
    readable position messages.
    """
    day = FlightDay(spark, folder)
    arrival = messages.arrival_messages(day.raw, day.blocks, extra_text=("lat", "lon"))
    points = arrival.where((F.col("msg_type") == 3) & is_number_text("lat_text")
                           & is_number_text("lon_text"))
    point = F.struct(F.col("seq"), F.col("event_time"), F.col("lat"), F.col("lon"),
                     F.col("altitude"))
    return (points.groupBy("icao")
            .agg(F.array_sort(F.collect_list(point)).alias("points"))
            .select("icao", F.size("points").cast("bigint").alias("n_points"), "points"))


def equipment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft heard today per normalised equipment code, from their current records."""
    latest = FlightDay(spark, folder).latest()
    code = F.upper(F.regexp_replace("equipment", r"^\s+|\s+$", ""))
    return (latest.groupBy(code.alias("equipment_code"))
            .agg(F.count(F.lit(1)).alias("aircraft"),
                 F.count(F.when(F.col("icao").startswith(MILITARY_PREFIX), True)).alias("military")))


def unregistered_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft heard that neither the start registry nor any write of the day knew."""
    day = FlightDay(spark, folder)
    known = day.registry.select("icao").unionByName(day.changes.select("icao"))
    per_icao = day.accepted.groupBy("icao").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("kafka_timestamp").alias("first_arrival"), F.max("kafka_timestamp").alias("last_arrival"))
    return (per_icao.join(known, "icao", "left_anti")
            .withColumn("military", F.col("icao").startswith(MILITARY_PREFIX)))


def stale_position_snapshots(spark: SparkSession, folder: str, max_age: int = 60) -> DataFrame:
    """Snapshots that show an aircraft where it was more than ``max_age`` seconds before."""
    day = FlightDay(spark, folder)
    return stale_positions(tracks.positioned_rows(day.flagged, day.partitions), max_age)


def silent_aircraft(spark: SparkSession, folder: str, as_of=None, silence: int = 60) -> DataFrame:
    """Aircraft whose record is kept although silent for more than ``silence`` s at ``as_of``."""
    day = FlightDay(spark, folder)
    as_of = day.final_watermark() if as_of is None else as_of
    at = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    last = day.accepted.groupBy("icao").agg(F.max("event_time").alias("last_event"))
    quiet = last.where(F.col("last_event") < add_seconds(at, -silence))
    latest = day.latest().select("icao", "altitude", "lat", "lon")
    return (quiet.join(latest, "icao")
            .select("icao", "last_event",
                    whole_seconds_between(at, "last_event").alias("silent_seconds"),
                    "altitude", "lat", "lon"))
