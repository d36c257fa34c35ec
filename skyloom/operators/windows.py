"""Snapshots, the military feed and the sliding airspace picture.

A snapshot is one row per aircraft and tumbling event-time window: the number
of counted messages and the merged record at the last-arrived of them. The
airspace is built from snapshots (two-level windows): each snapshot falls into
``size / slide`` sliding windows, so the fan-out runs over snapshots, not over
messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyloom.functions.timeutil import add_seconds
from skyloom.schemas import RECORD_FIELDS, SNAPSHOT_COLUMNS

MILITARY_PREFIX = "AE"
AIRSPACE_KEY = "AIRPLANES"

_SNAPSHOT_RECORD = [c for c in RECORD_FIELDS if c != "icao"]


def snapshots(rows: DataFrame, size: int = 5, drop_late: bool = True) -> DataFrame:
    """Snapshots from merged rows carrying ``window_start``, ``seq`` and ``late``.

    With ``drop_late`` the messages whose window had closed are neither
    counted nor selected; their updates still show through the merged record
    of later messages.
    """
    kept = rows.where(~F.col("late")) if drop_late else rows
    last = F.max_by(F.struct(*_SNAPSHOT_RECORD), "seq").alias("_rec")
    agg = kept.groupBy("icao", "window_start").agg(F.count(F.lit(1)).alias("msg_count"), last)
    out = agg.withColumn("window_end", add_seconds("window_start", size))
    for c in _SNAPSHOT_RECORD:
        out = out.withColumn(c, F.col("_rec")[c])
    return out.select(*SNAPSHOT_COLUMNS)


def stale_positions(positioned: DataFrame, max_age: int = 60) -> DataFrame:
    """Snapshots whose position is more than ``max_age`` seconds older than their record.

    ``positioned`` are the rows of ``tracks.positioned_rows`` with lateness flags. Times are taken as sent.
    """
    last = F.max_by(F.struct("timestamp", "position"), "seq").alias("_rec")
    snaps = positioned.where(~F.col("late")).groupBy("icao", "window_start").agg(last)
    age = F.col("_rec.timestamp") - F.col("_rec.position.timestamp")
    return snaps.where(age > max_age).select(
        "window_start", "icao", F.col("_rec.position.lat").alias("lat"), F.col("_rec.position.lon").alias("lon"),
        F.col("_rec.position.timestamp").alias("position_timestamp"), age.alias("age_seconds"))


def military_filter(snaps: DataFrame, prefix: str = MILITARY_PREFIX) -> DataFrame:
    """Rows whose address starts with ``prefix``, case-sensitive and untrimmed."""
    return snaps.where(F.col("icao").startswith(prefix))


def check_window_multiples(snapshot_size: int, size: int, slide: int) -> None:
    if size % slide or slide % snapshot_size or size % snapshot_size:
        raise ValueError("airspace size and slide must be multiples of the snapshot size, "
                         "and size a multiple of slide")


def sliding_window_starts(start_seconds, size: int, slide: int) -> F.Column:
    """Starts ``w`` (multiples of ``slide``) of every window ``[w, w + size)`` holding the instant."""
    s = F.col(start_seconds) if isinstance(start_seconds, str) else start_seconds
    first = F.floor((s - size) / slide) * slide + slide
    last = F.floor(s / slide) * slide
    return F.sequence(first, last, F.lit(slide).cast("bigint"))


def airspace(snaps: DataFrame, size: int = 60, slide: int = 5, snapshot_size: int = 5) -> DataFrame:
    """Per sliding window with a snapshot: the sorted distinct set of aircraft.

    Pairs are de-duplicated by the shuffle first (map-side), so each window's
    set is built from distinct addresses only; the set is bounded by the
    address space (2^24) whatever the message volume.
    """
    check_window_multiples(snapshot_size, size, slide)
    pairs = (snaps.select("icao", F.explode(sliding_window_starts(F.unix_seconds("window_start"),
                                                                  size, slide)).alias("_w"))
             .distinct())
    sets = pairs.groupBy("_w").agg(F.sort_array(F.collect_list("icao")).alias("icaos"),
                                   F.count(F.lit(1)).alias("n_aircraft"))
    return sets.select(F.timestamp_seconds("_w").alias("window_start"),
                       F.timestamp_seconds(F.col("_w") + size).alias("window_end"),
                       "icaos", "n_aircraft")


def airspace_of_messages(messages: DataFrame, size: int = 60, slide: int = 5) -> DataFrame:
    """Per sliding window with a message: the sorted distinct set of aircraft and the number of messages.

    An aircraft enters a window with its first step there, which its step before tells. So no table of all
    pairs of window and aircraft is held to find the distinct ones.
    """
    heard = F.unix_seconds("event_time")
    steps = (messages.where("event_time is not null").groupBy("icao", (heard - F.pmod(heard, F.lit(slide))).alias("_step"))
             .agg(F.count(F.lit(1)).alias("_n")))
    before = F.lag("_step").over(Window.partitionBy("icao").orderBy("_step"))
    spread = steps.withColumn("_before", before).select("icao", "_before", "_n", F.explode(sliding_window_starts("_step", size, slide)).alias("_w"))
    entered = F.when(F.col("_before").isNull() | (F.col("_w") > F.col("_before")), F.col("icao"))
    # Each window is gathered where its rows meet; gathering parts of it earlier would sort every task's rows.
    sets = (spread.select("_w", "_n", entered.alias("icao")).repartition("_w").groupBy("_w")
            .agg(F.sort_array(F.collect_list("icao")).alias("icaos"), F.count("icao").alias("n_aircraft"), F.sum("_n").alias("messages")))
    return sets.select(F.timestamp_seconds("_w").alias("window_start"), F.timestamp_seconds(F.col("_w") + size).alias("window_end"),
                       "icaos", "n_aircraft", "messages")


def current_airspace(air: DataFrame, as_of) -> DataFrame:
    """The set in force at ``as_of``: the window with the greatest end at or before it."""
    at = as_of if hasattr(as_of, "_jc") else F.lit(as_of).cast("timestamp")
    latest = air.where(F.col("window_end") <= at).orderBy(F.desc("window_end")).limit(1)
    return latest.select(F.lit(AIRSPACE_KEY).alias("key"), "window_start", "window_end", "icaos")


def airspace_entries_exits(air: DataFrame, slide: int = 5) -> DataFrame:
    """Aircraft that entered or left the picture from one step to the next.

    Each window's set is compared with the one ``slide`` seconds earlier, a
    missing window being empty. Done on (window, icao) pairs with a full outer
    join shifted by one step, so no set is rebuilt on the driver.
    """
    pairs = air.select(F.unix_seconds("window_start").alias("w"), F.explode("icaos").alias("icao"))
    prev = pairs.select((F.col("w") + slide).alias("w"), "icao", F.lit(True).alias("_before"))
    cur = pairs.select("w", "icao", F.lit(True).alias("_now"))
    joined = cur.join(prev, ["w", "icao"], "full_outer")
    entered = F.when(F.col("_now") & F.col("_before").isNull(), F.col("icao"))
    exited = F.when(F.col("_before") & F.col("_now").isNull(), F.col("icao"))
    steps = joined.groupBy("w").agg(F.sort_array(F.collect_list(entered)).alias("entered"),
                                    F.sort_array(F.collect_list(exited)).alias("exited"))
    return steps.select(F.timestamp_seconds("w").alias("window_start"), "entered", "exited")
