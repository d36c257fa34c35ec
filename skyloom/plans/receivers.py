"""Jobs over the landed feeds of several receivers whose ranges overlap.

Each job reads ``receiver_feeds`` (and the registry tables) from ``folder``. Jobs that write put their tables
into ``out``, a folder that must not hold them yet; by default a new one below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyloom.functions.timeutil import seconds_to_timestamp
from skyloom.operators import positions
from skyloom.plans import messages
from skyloom.plans.runs import run_folder
from skyloom.schemas import MESSAGE_FIELDS, RAW_SCHEMA
from skyloom.sources import registry as reg

# The landed record layout; these feeds number their partitions with 64 bits.
FEED_SCHEMA = T.StructType([T.StructField(f.name, T.LongType() if f.name == "kafka_partition" else f.dataType) for f in RAW_SCHEMA])
OWN_FIELDS = ["counter", "timestamp_verbose"]  # set by each receiver, so they differ between copies of a transmission


def read_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(messages.table_path(folder, "receiver_feeds"))


def typed_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages of all receivers with typed fields, and the texts of their coordinates and altitude."""
    return messages.accepted_messages(read_feeds(spark, folder), extra_text=("lat", "lon", "altitude"))


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fused_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One message table that holds each transmission once, however many receivers heard it.

    Writes ``messages`` and ``rejects``, the records that are no messages, with their reason.
    """
    out = out or run_folder(spark, "fused-feed")
    decoded = _save(messages.decoded(read_feeds(spark, folder)).select(*messages.KAFKA_COLUMNS, "value", "payload", "reason"), f"{out}/decoded")
    _save(decoded.where("reason is not null").select(*messages.KAFKA_COLUMNS, "value", "reason"), f"{out}/rejects")
    accepted = decoded.where("reason is null").select(*messages.KAFKA_COLUMNS, "payload.*")
    fused = positions.fused_messages(accepted, OWN_FIELDS, [f for f in MESSAGE_FIELDS if f not in OWN_FIELDS])
    return _save(fused.select(*messages.KAFKA_COLUMNS, *MESSAGE_FIELDS, "receivers", "copies"), f"{out}/messages")


def _clean_table(typed: DataFrame, out: str, max_speed: float) -> DataFrame:
    """Write ``positions`` and ``implausible`` (with both speeds); return the clean positions."""
    judged = _save(positions.judged_positions(positions.candidate_positions(typed), max_speed), f"{out}/judged")
    _save(judged.where("implausible").drop("implausible"), f"{out}/implausible")
    return _save(judged.where("not implausible").select("icao", "timestamp", seconds_to_timestamp("timestamp").alias("event_time"),
                                                        "lat", "lon", "altitude", "kafka_partition", "kafka_offset"), f"{out}/positions")


def clean_positions(spark: SparkSession, folder: str, out: str | None = None, max_speed: float = positions.MAX_SPEED_KMH) -> DataFrame:
    """Positions of all receivers without those that the aircraft cannot have reached, which are set aside with their speeds."""
    return _clean_table(typed_feeds(spark, folder), out or run_folder(spark, "clean-positions"), max_speed).drop("timestamp")


def flight_log(spark: SparkSession, folder: str, out: str | None = None, silence: int = positions.SILENCE_SECONDS) -> DataFrame:
    """The day's flight log (table ``flights``): who flew when and under which call sign, how far and how high."""
    out = out or run_folder(spark, "flight-log")
    typed = _save(typed_feeds(spark, folder), f"{out}/typed")
    clean, flown = _clean_table(typed, out, positions.MAX_SPEED_KMH), _save(positions.flights(typed, silence), f"{out}/spans")
    registry = reg.read_registry(spark, messages.table_path(folder, "aircraft_registry"))
    changes = reg.read_registry_changes(spark, messages.table_path(folder, "registry_changes"))
    return _save(positions.flight_log(typed, clean, flown, registry, changes), f"{out}/flights")


def aircraft_positions_gaps(spark: SparkSession, folder: str, max_seconds: int = 60, max_km: float = 20.0) -> DataFrame:
    """Where aircraft in flight were out of every receiver's reach for a while."""
    out = run_folder(spark, "position-gaps")
    typed = _save(typed_feeds(spark, folder), f"{out}/typed")
    return positions.position_gaps(_clean_table(typed, out, positions.MAX_SPEED_KMH), _save(positions.flights(typed), f"{out}/spans"), max_seconds, max_km)


def close_approaches(spark: SparkSession, folder: str, max_km: float = 9.26, max_feet: int = 1000) -> DataFrame:
    """Pairs of aircraft that came closer than 5 nautical miles and 1,000 feet within the same 5 seconds."""
    clean = _clean_table(typed_feeds(spark, folder), run_folder(spark, "close-approaches"), positions.MAX_SPEED_KMH)
    return positions.close_approaches(clean, max_km, max_feet)


def receiver_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of what one receiver hears another one hears too."""
    return positions.receiver_overlap(typed_feeds(spark, folder).select("icao", "timestamp", "kafka_partition"))
