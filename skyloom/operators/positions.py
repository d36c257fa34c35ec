"""Clean positions, flights, coverage gaps and close approaches from typed receiver messages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyloom.functions.coerce import is_number_text
from skyloom.functions.geo import great_circle_km, grid_cell
from skyloom.functions.timeutil import seconds_to_timestamp
from skyloom.operators.enrich import MAX_BROADCAST_ROWS, bounded_broadcast, lookup_in_effect
from skyloom.operators.neighbours import with_neighbours

MAX_SPEED_KMH = 2000.0
SILENCE_SECONDS = 900
_ARRIVAL = ["kafka_timestamp", "kafka_partition", "kafka_offset"]
_PLACE = ["lat", "lon"]


def candidate_positions(typed: DataFrame) -> DataFrame:
    """Readable positions on the globe, the first-arrived one per aircraft and second.

    ``typed`` needs the texts of ``lat``, ``lon`` and ``altitude`` beside the typed fields.
    """
    readable = (F.col("msg_type") == 3) & is_number_text("lat_text") & is_number_text("lon_text")
    placed = typed.where(readable & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    altitude = F.when(is_number_text("altitude_text"), F.col("altitude")).alias("altitude")
    first = F.min(F.struct(*_ARRIVAL, "lat", "lon", altitude)).alias("p")
    return placed.groupBy("icao", "timestamp").agg(first).select(
        "icao", "timestamp", "p.lat", "p.lon", "p.altitude", "p.kafka_partition", "p.kafka_offset")


def _speed(other: str) -> Column:
    """km/h between a position and the one next to it."""
    km = great_circle_km("lat", "lon", F.col(other)["lat"], F.col(other)["lon"])
    return km * 3600 / F.abs(F.col("timestamp") - F.col(other)["timestamp"])


def judged_positions(candidates: DataFrame, max_speed: float = MAX_SPEED_KMH) -> DataFrame:
    """Candidates with the speeds from the position before and to the one after, and whether both are too high."""
    near = with_neighbours(candidates, "icao", "timestamp", _PLACE)
    speeds = near.withColumn("speed_before", _speed("before")).withColumn("speed_after", _speed("after"))
    implausible = F.coalesce((F.col("speed_before") > max_speed) & (F.col("speed_after") > max_speed), F.lit(False))
    return speeds.withColumn("implausible", implausible).drop("before", "after")


def flights(typed: DataFrame, silence: int = SILENCE_SECONDS) -> DataFrame:
    """(icao, start, end) in epoch seconds: runs of an aircraft's messages without a longer silence."""
    heard = with_neighbours(typed.select("icao", "timestamp").distinct(), "icao", "timestamp", [])
    now = F.col("timestamp")
    starts = F.coalesce(now - F.col("before.timestamp") > silence, F.lit(True))
    ends = F.coalesce(F.col("after.timestamp") - now > silence, F.lit(True))
    # Only the first and last second of each flight are left, so one window per aircraft is small.
    edges = heard.select("icao", "timestamp", starts.alias("starts"), ends.alias("ends")).where("starts or ends")
    end = F.when(F.col("ends"), now).otherwise(F.lead("timestamp").over(Window.partitionBy("icao").orderBy("timestamp")))
    return edges.select("icao", now.alias("start"), end.alias("end"), "starts").where("starts").drop("starts")


def in_flights(rows: DataFrame, flown: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Rows of an aircraft with the ``start`` of the flight that their ``timestamp`` lies in."""
    spans = bounded_broadcast(flown.select(F.col("icao").alias("_icao"), "start", "end"), max_broadcast_rows)
    inside = (F.col("icao") == F.col("_icao")) & F.col("timestamp").between(F.col("start"), F.col("end"))
    return rows.join(spans, inside).drop("_icao", "end")


def position_steps(clean: DataFrame, flown: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Clean positions with their flight's ``start``, and ``before`` and ``km``: the flight's position before and its distance."""
    near = with_neighbours(clean, "icao", "timestamp", [*_PLACE, "kafka_partition"]).drop("after")
    placed = in_flights(near, flown, max_broadcast_rows)
    placed = placed.withColumn("before", F.when(F.col("before.timestamp") >= F.col("start"), F.col("before")))
    return placed.withColumn("km", great_circle_km("before.lat", "before.lon", "lat", "lon"))


def flight_log(typed: DataFrame, clean: DataFrame, flown: DataFrame, registry: DataFrame, changes: DataFrame,
               max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """One row per flight: call sign, registry entry at its start, times, distance flown and greatest altitude."""
    sign = F.regexp_replace("flight", r"^\s+|\s+$", "")
    signs = (in_flights(typed.where("msg_type = 1").withColumn("callsign", sign).where("callsign != ''"), flown, max_broadcast_rows)
             .groupBy("icao", "start").agg(F.max_by("callsign", F.struct(*_ARRIVAL)).alias("callsign")))
    flown_km = position_steps(clean, flown, max_broadcast_rows).groupBy("icao", "start").agg(
        F.count("*").alias("positions"), F.sum("km").alias("distance_km"), F.max("altitude").alias("max_altitude"))
    log = (flown.join(signs, ["icao", "start"], "left").join(flown_km, ["icao", "start"], "left")
           .withColumn("flight_start", seconds_to_timestamp("start")))
    log = lookup_in_effect(log, registry, changes, at="flight_start", max_broadcast_rows=max_broadcast_rows)
    return log.select("icao", "flight_start", seconds_to_timestamp("end").alias("flight_end"), "callsign",
                      F.col("_reg_tail").alias("tail"), F.col("_reg_equipment").alias("equipment"),
                      F.coalesce("positions", F.lit(0)).cast("long").alias("positions"),
                      F.coalesce("distance_km", F.lit(0.0)).alias("distance_km"), "max_altitude")


def position_gaps(clean: DataFrame, flown: DataFrame, max_seconds: int = 60, max_km: float = 20.0,
                  max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Consecutive positions of one flight that are more than ``max_seconds`` or ``max_km`` apart."""
    seconds = F.col("timestamp") - F.col("before.timestamp")
    steps = position_steps(clean, flown, max_broadcast_rows).where((seconds > max_seconds) | (F.col("km") > max_km))
    return steps.select(
        "icao", seconds_to_timestamp("start").alias("session_start"), seconds_to_timestamp(F.col("before.timestamp")).alias("gap_start"),
        seconds_to_timestamp("timestamp").alias("gap_end"), seconds.alias("seconds"), "km",
        F.col("before.lat").alias("from_lat"), F.col("before.lon").alias("from_lon"), F.col("before.kafka_partition").alias("from_partition"),
        F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), F.col("kafka_partition").alias("to_partition"))


def close_approaches(clean: DataFrame, max_km: float = 9.26, max_feet: int = 1000, size: int = 5) -> DataFrame:
    """Pairs of aircraft less than ``max_km`` and ``max_feet`` apart in one window of ``size`` seconds.

    Each aircraft is where its latest position in the window puts it. Aircraft meet in cubes of ``max_km`` that
    are equal or touch, so only near ones are compared. Of two touching cubes one is looked up from the other,
    which gives each pair once.
    """
    window = F.col("timestamp") - F.pmod("timestamp", F.lit(size))
    at = (clean.where("altitude is not null").groupBy(window.alias("window"), "icao")
          .agg(F.max(F.struct("timestamp", "lat", "lon", "altitude")).alias("p"))
          .select("window", "icao", "p.lat", "p.lon", "p.altitude", grid_cell("p.lat", "p.lon", max_km).alias("cell")))
    steps = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1) if (x, y, z) >= (0, 0, 0)]
    shifted = F.array(*[F.struct((F.col("cell.x") + x).alias("x"), (F.col("cell.y") + y).alias("y"), (F.col("cell.z") + z).alias("z")) for x, y, z in steps])
    side = lambda df, name: df.select("window", "cell", *[F.col(c).alias(f"{c}_{name}") for c in ("icao", "lat", "lon", "altitude")], F.col("home").alias(f"home_{name}"))
    here = side(at.withColumn("home", F.col("cell")), "a")
    there = side(at.withColumn("home", F.col("cell")).withColumn("cell", F.explode(shifted)), "b")
    plain = lambda c: F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))
    apart = great_circle_km("lat_a", "lon_a", "lat_b", "lon_b")
    vertical = F.abs(F.col("altitude_a").cast("long") - F.col("altitude_b").cast("long"))
    met = here.join(there, ["window", "cell"]).where((F.col("home_a") != F.col("home_b")) | (F.col("icao_a") < F.col("icao_b")))
    close = met.where((plain("icao_a") != plain("icao_b")) & (apart < max_km) & (vertical < max_feet))
    return close.select(seconds_to_timestamp("window").alias("window_start"), F.least("icao_a", "icao_b").alias("icao_a"),
                        F.greatest("icao_a", "icao_b").alias("icao_b"), apart.alias("distance_km"), vertical.cast("int").alias("vertical_feet"))


def receiver_overlap(typed: DataFrame, size: int = 5) -> DataFrame:
    """Per pair of receivers, how many aircraft and (aircraft, window) sightings they share.

    The receivers that heard an aircraft in a window form one small set, whose pairs are counted; messages are never joined.
    """
    sets = typed.groupBy("icao", (F.col("timestamp") - F.pmod("timestamp", F.lit(size))).alias("window")).agg(F.array_sort(F.collect_set("kafka_partition")).alias("heard"))
    sightings = sets.select(F.explode("heard").alias("partition")).groupBy("partition").agg(F.count("*").alias("sightings"))
    later = F.transform("heard", lambda p, i: F.transform(F.slice("heard", i + 2, F.size("heard")), lambda q: F.struct(p.alias("partition_a"), q.alias("partition_b"))))
    pairs = (sets.where(F.size("heard") > 1).select("icao", F.explode(F.flatten(later)).alias("pair")).groupBy("pair.partition_a", "pair.partition_b", "icao")
             .agg(F.count("*").alias("n")).groupBy("partition_a", "partition_b").agg(F.count("*").alias("aircraft"), F.sum("n").alias("shared")))
    of = lambda name: sightings.select(F.col("partition").alias(f"partition_{name}"), F.col("sightings").alias(f"sightings_{name}"))
    return (pairs.join(of("a"), "partition_a").join(of("b"), "partition_b")
            .select("partition_a", "partition_b", "aircraft", "shared", "sightings_a", "sightings_b",
                    (F.col("shared") / (F.col("sightings_a") + F.col("sightings_b") - F.col("shared"))).alias("overlap")))


def fused_messages(accepted: DataFrame, own_fields: list[str], shared_fields: list[str]) -> DataFrame:
    """Each transmission once: messages equal in all ``shared_fields`` (null equals null), with the first arrival's ``own_fields``."""
    first = F.min(F.struct(*_ARRIVAL, *own_fields)).alias("f")
    grouped = accepted.groupBy(*shared_fields).agg(first, F.size(F.collect_set("kafka_partition")).cast("long").alias("receivers"), F.count("*").alias("copies"))
    return reduce(lambda df, c: df.withColumn(c, F.col("f")[c]), [*_ARRIVAL, *own_fields], grouped).drop("f")
