"""The per-aircraft merge: partial messages folded into a running record.

Aircraft are keyed by their exact address text. In arrival order each message
keeps its own header (type, timestamp, counter) and, for every attribute it
does not own, the value from the latest earlier message that owned it. Event
time is never compared and nothing expires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyloom.operators.carry import scan_per_key
from skyloom.operators.enrich import (MAX_BROADCAST_ROWS, lookup_in_effect, resolve_sticky,
                                      sticky_hit)
from skyloom.schemas import LATEST_COLUMNS, RECORD_FIELDS

NUMERIC_ATTRIBUTES = ["altitude", "lat", "lon", "speed"]
TRACK_COLUMNS = ["seq", "kafka_partition", "kafka_offset", "event_time", "icao", "flight",
                 "timestamp_verbose", "msg_type", "track", "timestamp", "altitude", "counter",
                 "lat", "lon", "speed"]


def attribute_updates() -> dict[str, Column]:
    """One struct per attribute, non-null where the message sets it."""
    specs = {"_set_flight": F.when(F.col("set_flight"), F.struct("seq", "flight"))}
    for a in NUMERIC_ATTRIBUTES:
        specs[f"_set_{a}"] = F.when(F.col(a).isNotNull(), F.struct("seq", a))
    return specs


def _resolve_attributes(df: DataFrame) -> DataFrame:
    for a in ["flight", *NUMERIC_ATTRIBUTES]:
        df = df.withColumn(a, F.col(f"_set_{a}")[a])
    return (df.withColumn("track", F.lit(None).cast("int"))
            .drop(*[f"_set_{a}" for a in ["flight", *NUMERIC_ATTRIBUTES]]))


def track_state(arrival: DataFrame, partitions: int | None = None) -> DataFrame:
    """One merged row per accepted message (``arrival`` is ``arrival_messages`` output)."""
    scanned = scan_per_key(arrival, "icao", last=attribute_updates(), partitions=partitions)
    return _resolve_attributes(scanned)


def positioned_rows(arrival: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every message with ``position``: the latest position message of its aircraft (seq, timestamp, lat, lon)."""
    placed = {"position": F.when(F.col("msg_type") == 3, F.struct("seq", "timestamp", "lat", "lon"))}
    return scan_per_key(arrival.select("icao", "seq", "arrival_block", "msg_type", "timestamp", "lat", "lon", "window_start", "late"),
                        "icao", last=placed, partitions=partitions)


def merged_rows(arrival: DataFrame, registry: DataFrame, changes: DataFrame,
                max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                partitions: int | None = None) -> DataFrame:
    """Merged and sticky-enriched rows, one per accepted message, in one scan.

    Keeps every column of ``arrival`` (lateness flags included) and replaces
    the attributes with their merged values, adding ``tail`` and ``equipment``.
    """
    looked = lookup_in_effect(arrival, registry, changes, max_broadcast_rows=max_broadcast_rows, partitions=partitions)
    scanned = scan_per_key(looked, "icao", last=attribute_updates(),
                           first={"_first_hit": sticky_hit()}, partitions=partitions)
    return resolve_sticky(_resolve_attributes(scanned))


_HEADER = ["seq", "icao", "msg_type", "timestamp", "timestamp_verbose", "counter",
           "_reg_tail", "_reg_equipment"]


def _latest_from_lookups(looked: DataFrame) -> DataFrame:
    """Latest record per aircraft straight from looked-up messages, as one aggregation.

    The latest value of each attribute is the maximum of its update struct,
    the header comes from the greatest-seq message, and the sticky equipment
    from the earliest hit; map-side partial aggregation keeps hot aircraft cheap.
    """
    aggs = [F.max(F.struct(*_HEADER)).alias("_last")]
    aggs += [F.max(c).alias(n) for n, c in attribute_updates().items()]
    aggs.append(F.min(sticky_hit()).alias("_first_hit"))
    latest = looked.groupBy("icao").agg(*aggs)
    for c in _HEADER:
        if c != "icao":
            latest = latest.withColumn(c, F.col("_last")[c])
    latest = resolve_sticky(_resolve_attributes(latest.drop("_last")))
    return latest.withColumnRenamed("seq", "last_seq")


def latest_aircraft(arrival: DataFrame, registry: DataFrame, changes: DataFrame,
                    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                    partitions: int | None = None) -> DataFrame:
    """The latest merged, enriched record of each aircraft heard, late messages included."""
    looked = lookup_in_effect(arrival, registry, changes, max_broadcast_rows=max_broadcast_rows, partitions=partitions)
    return _latest_from_lookups(looked).select(*LATEST_COLUMNS)


_FOLD_COLUMNS = ["seq", "icao", "msg_type", "timestamp", "timestamp_verbose", "counter", "set_flight",
                 "flight", "altitude", "lat", "lon", "speed", "_reg_tail", "_reg_equipment"]


def records_as_rows(records: DataFrame, seq) -> DataFrame:
    """Saved aircraft records as merge input rows placed at ``seq``.

    Every non-null attribute counts as set; the saved tail and equipment act
    as the row's registry lookup, so known equipment is a sticky hit and a
    null one leaves the next message to look the registry up again.
    """
    seq_col = seq if hasattr(seq, "_jc") else F.lit(seq).cast("bigint")
    return records.select(
        seq_col.alias("seq"), "icao", "msg_type", "timestamp", "timestamp_verbose", "counter",
        F.col("flight").isNotNull().alias("set_flight"), "flight", "altitude", "lat", "lon", "speed",
        F.col("tail").alias("_reg_tail"), F.col("equipment").alias("_reg_equipment"))


def fold_records(saved_rows: DataFrame, looked: DataFrame) -> DataFrame:
    """Latest record per aircraft after merging looked-up messages over saved records."""
    both = saved_rows.select(*_FOLD_COLUMNS).unionByName(looked.select(*_FOLD_COLUMNS))
    return _latest_from_lookups(both)


def resume_from_saved_state(arrival: DataFrame, prior: DataFrame, registry: DataFrame,
                            changes: DataFrame,
                            max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                            partitions: int | None = None) -> DataFrame:
    """Continue the merge from records saved before a stop.

    Each saved record acts as the row before the aircraft's first message
    (``seq`` 0): unset attributes carry from it, and its equipment and tail are
    kept without a lookup when its equipment is known.
    """
    looked = lookup_in_effect(arrival, registry, changes, max_broadcast_rows=max_broadcast_rows, partitions=partitions)
    latest = fold_records(records_as_rows(prior, 0), looked)
    resumed = prior.select("icao", F.lit(True).alias("resumed"))
    return (latest.join(resumed, "icao", "left")
            .withColumn("resumed", F.coalesce("resumed", F.lit(False)))
            .select(*RECORD_FIELDS, "resumed"))
