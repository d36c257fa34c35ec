"""Batch jobs of the core dataflow, each a function of (spark, folder).

Every function reads the day's tables from ``folder`` and returns a lazy
DataFrame; the arrival-ordered message table is the only materialised stage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyloom.functions.report import airspace_line, snapshot_line
from skyloom.operators import lateness, tracks, windows
from skyloom.operators.enrich import enrich_registry as _enrich_registry
from skyloom.operators.enrich import enrich_sticky as _enrich_sticky
from skyloom.plans import messages
from skyloom.plans.day import FlightDay
from skyloom.schemas import LATEST_COLUMNS
from skyloom.sources import registry as reg


def message_source(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct landed records in arrival order, numbered from 1, nothing parsed."""
    return messages.message_source(FlightDay(spark, folder).raw)


def dedup_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly one row per topic record."""
    return messages.distinct_records(FlightDay(spark, folder).raw)


def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records with their twelve payload fields as text, for inspection and replay."""
    return messages.parse_messages(FlightDay(spark, folder).raw)


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine: every distinct record that cannot be used, with why (malformed, missing_key, null_icao)."""
    return messages.message_rejects(FlightDay(spark, folder).raw)


def coerce_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages with every field converted by the lenient number rules (blank or unreadable is 0)."""
    return messages.coerce_fields(FlightDay(spark, folder).raw)


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted message's event time (epoch seconds of its timestamp) and arrival number."""
    day = FlightDay(spark, folder)
    return day.arrival.select("kafka_partition", "kafka_offset", "icao", "timestamp", "event_time",
                              "seq")


def route_by_msg_type(spark: SparkSession, folder: str) -> DataFrame:
    """Typed messages keeping only the attributes each message type owns, so updates stay type-correct."""
    return FlightDay(spark, folder).accepted.select(
        "kafka_partition", "kafka_offset", "icao", "msg_type", "timestamp", "timestamp_verbose",
        "counter", "set_flight", "flight", "altitude", "lat", "lon", "speed")


def typed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The validated, typed message table in arrival order, the input of every per-aircraft job."""
    return messages.typed_messages(FlightDay(spark, folder).arrival)


def registry_source(spark: SparkSession, folder: str) -> DataFrame:
    """The start-of-day registry as a lookup, refused (no rows) if an address occurs twice."""
    return reg.registry_source(FlightDay(spark, folder).registry)


def registry_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Registry entries that break the lookup's assumptions: repeated, malformed or empty."""
    return reg.registry_violations(FlightDay(spark, folder).registry)


def registry_as_of(spark: SparkSession, folder: str, at=None) -> DataFrame:
    """Entries in effect at ``at``; by default after the last registry write."""
    day = FlightDay(spark, folder)
    if at is None:
        at = day.changes.agg(F.max("changed_at")).first()[0] or datetime(1970, 1, 1)
    return reg.registry_as_of(day.registry, day.changes, at)


def registry_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The registry after all of the day's writes, last write per address winning."""
    day = FlightDay(spark, folder)
    return reg.registry_upsert(day.registry, day.changes)


def track_state(spark: SparkSession, folder: str) -> DataFrame:
    """One merged aircraft record per message: each attribute from the latest message that set it."""
    day = FlightDay(spark, folder)
    return tracks.track_state(day.arrival, day.partitions).select(*tracks.TRACK_COLUMNS)


def enrich_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Merged records with tail and equipment from the start-of-day registry (misses kept)."""
    day = FlightDay(spark, folder)
    merged = tracks.track_state(day.arrival, day.partitions)
    return _enrich_registry(merged, day.registry, day.max_broadcast_rows, day.partitions).select(
        *tracks.TRACK_COLUMNS, "equipment", "tail")


def enrich_sticky(spark: SparkSession, folder: str) -> DataFrame:
    """Per message, the tail and equipment of the sticky lookup against the changing registry."""
    day = FlightDay(spark, folder)
    return _enrich_sticky(day.arrival, day.registry, day.changes, day.max_broadcast_rows,
                          day.partitions).select(
        "seq", "icao", "kafka_timestamp", "equipment", "tail")


def enrichment_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Points where an aircraft's sticky tail or equipment changed, in arrival order."""
    day = FlightDay(spark, folder)
    rows = _enrich_sticky(day.arrival, day.registry, day.changes, day.max_broadcast_rows, day.partitions)
    w = Window.partitionBy("icao", "arrival_block").orderBy("seq")
    prev = rows.select(
        "icao", "seq", "arrival_block", "kafka_timestamp", "tail", "equipment",
        F.lag("tail").over(w).alias("old_tail"), F.lag("equipment").over(w).alias("old_equipment"),
        F.row_number().over(w).alias("_rn"))
    # The first row of a block compares with the last row of the aircraft's previous block.
    last_of_block = rows.groupBy("icao", "arrival_block").agg(
        F.max(F.struct("seq", "tail", "equipment")).alias("_last"))
    bw = Window.partitionBy("icao").orderBy("arrival_block")
    carry = last_of_block.select("icao", "arrival_block",
                                 F.lag("_last").over(bw).alias("_prev_block"))
    joined = prev.join(carry, ["icao", "arrival_block"], "left")
    first_in_block = F.col("_rn") == 1
    old_tail = F.when(first_in_block, F.col("_prev_block.tail")).otherwise(F.col("old_tail"))
    old_eq = F.when(first_in_block, F.col("_prev_block.equipment")).otherwise(F.col("old_equipment"))
    has_prev = ~first_in_block | F.col("_prev_block").isNotNull()
    changed = has_prev & ~(old_tail.eqNullSafe(F.col("tail")) & old_eq.eqNullSafe(F.col("equipment")))
    return joined.where(changed).select(
        "icao", "seq", "kafka_timestamp", old_tail.alias("old_tail"), old_eq.alias("old_equipment"),
        F.col("tail").alias("new_tail"), F.col("equipment").alias("new_equipment"))


def latest_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """The current record of every aircraft heard, late messages included: the queryable state as a table."""
    return FlightDay(spark, folder).latest()


def aircraft_lookup(spark: SparkSession, folder: str, icao: str | None = None) -> DataFrame:
    """Point lookup by exact address; by default the busiest aircraft's."""
    day = FlightDay(spark, folder)
    latest = day.latest()
    if icao is None:
        top = day.accepted.groupBy("icao").count().orderBy(F.desc("count"), "icao").first()
        icao = top["icao"] if top else ""
    return latest.where(F.col("icao") == F.lit(icao)).select(*LATEST_COLUMNS)


def military_latest(spark: SparkSession, folder: str, prefix: str = windows.MILITARY_PREFIX) -> DataFrame:
    """Current records of aircraft whose address starts with the military prefix."""
    return windows.military_filter(FlightDay(spark, folder).latest(), prefix)


def resume_from_saved_state(spark: SparkSession, folder: str) -> DataFrame:
    """Latest records when the merge continues from records saved before a stop."""
    day = FlightDay(spark, folder)
    return tracks.resume_from_saved_state(day.arrival, day.prior, day.registry, day.changes,
                                          day.max_broadcast_rows, day.partitions)


def drop_late(spark: SparkSession, folder: str) -> DataFrame:
    """Per message: its 5 s window, the global watermark it met, and whether it is dropped as late."""
    day = FlightDay(spark, folder)
    return lateness.drop_late(day.arrival, day.delay, day.size)


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The side output of messages the snapshots drop as late, with how far behind they were."""
    day = FlightDay(spark, folder)
    return lateness.late_messages(day.arrival, day.delay, day.size)


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Per aircraft and 5 s event-time window: counted messages and the merged, enriched record at the last."""
    return FlightDay(spark, folder).snapshots()


def snapshots_all_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots with no message dropped as late, for batch analysis of the whole table."""
    return FlightDay(spark, folder).snapshots(drop_late=False)


def military_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots of aircraft whose address starts with the military prefix (after the windows)."""
    return FlightDay(spark, folder).military()


def airspace(spark: SparkSession, folder: str) -> DataFrame:
    """Every 5 s, the sorted set of aircraft with a snapshot in the last 60 s."""
    return FlightDay(spark, folder).airspace()


def military_airspace(spark: SparkSession, folder: str) -> DataFrame:
    """The airspace sets restricted to military-prefixed aircraft."""
    day = FlightDay(spark, folder)
    return day.airspace(windows.military_filter(day.snapshot_keys, day.prefix))


def airspace_entries_exits(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft that entered or left the airspace picture from one 5 s step to the next."""
    day = FlightDay(spark, folder)
    return windows.airspace_entries_exits(day.airspace(), day.airspace_slide)


def airspace_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding sets straight from every accepted message, none dropped as late."""
    day = FlightDay(spark, folder)
    return windows.airspace_of_messages(day.accepted, day.airspace_size, day.airspace_slide)


def current_airspace(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The set in force at ``as_of``; by default at the final watermark."""
    day = FlightDay(spark, folder)
    as_of = day.final_watermark() if as_of is None else as_of
    return windows.current_airspace(day.airspace(), as_of)


def snapshot_report(spark: SparkSession, folder: str) -> DataFrame:
    """The printed line of every snapshot, for the full and the military feeds."""
    return FlightDay(spark, folder).snapshots().select("window_start", "icao",
                                                       snapshot_line().alias("line"))


def airspace_report(spark: SparkSession, folder: str) -> DataFrame:
    """The printed line of every airspace window, addresses in brackets."""
    return FlightDay(spark, folder).airspace().select("window_end", airspace_line().alias("line"))
