"""One day of landed messages and its registry, with the batch stages built on it.

``FlightDay`` wires the operators together for a folder holding the tables
``adsb_raw``, ``aircraft_registry``, ``registry_changes`` and ``prior_state``.
Stages are built lazily. The arrival-ordered typed table is persisted, so the
branches of a job read it once decoded; ``release()`` drops it when done.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.operators import lateness, tracks, windows
from skyloom.operators.enrich import MAX_BROADCAST_ROWS
from skyloom.operators.sequence import default_blocks
from skyloom.plans import messages
from skyloom.schemas import PRIOR_STATE_COLUMNS
from skyloom.sources import registry as reg


class FlightDay:
    """Batch view of one folder of tables.

    Parameters default to the classic feed: 5 s snapshots, a 10 s
    out-of-order allowance, a 60 s airspace every 5 s and the ``AE`` prefix.
    ``blocks`` is the number of arrival blocks (equal-count ranges of arrival
    time, one hash partition each); by default one per few million landed rows,
    and at least ``spark.sql.shuffle.partitions``.
    """

    def __init__(self, spark: SparkSession, folder: str, *, blocks: int | None = None,
                 size: int = 5, delay: int = 10, airspace_size: int = 60, airspace_slide: int = 5,
                 prefix: str = windows.MILITARY_PREFIX,
                 max_broadcast_rows: int = MAX_BROADCAST_ROWS):
        self.spark = spark
        self.folder = folder
        self.blocks = blocks
        self.size = size
        self.delay = delay
        self.airspace_size = airspace_size
        self.airspace_slide = airspace_slide
        self.prefix = prefix
        self.max_broadcast_rows = max_broadcast_rows

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(messages.table_path(self.folder, name))

    @cached_property
    def raw(self) -> DataFrame:
        return messages.read_landed(self.spark, messages.table_path(self.folder, "adsb_raw"))

    @cached_property
    def registry(self) -> DataFrame:
        return reg.read_registry(self.spark, messages.table_path(self.folder, "aircraft_registry"))

    @cached_property
    def changes(self) -> DataFrame:
        return reg.read_registry_changes(self.spark, messages.table_path(self.folder, "registry_changes"))

    @cached_property
    def prior(self) -> DataFrame:
        return self.table("prior_state").select(*PRIOR_STATE_COLUMNS)

    # Messages -------------------------------------------------------------

    @cached_property
    def accepted(self) -> DataFrame:
        """Typed accepted messages, unordered (no numbering shuffle)."""
        return messages.accepted_messages(self.raw)

    @cached_property
    def arrival(self) -> DataFrame:
        """Typed accepted messages with ``seq``, partitioned by arrival block."""
        return messages.arrival_messages(self.raw, self.partitions)

    @cached_property
    def partitions(self) -> int:
        """Hash partitions (by arrival block) of the arrival table."""
        return self.blocks or default_blocks(self.raw)

    def release(self) -> None:
        """Drop the persisted arrival table (after the jobs that read it have run)."""
        if "arrival" in self.__dict__:
            self.arrival.unpersist()

    @cached_property
    def flagged(self) -> DataFrame:
        """Arrival messages with window bounds, watermark and ``late``."""
        return lateness.with_watermark_flags(self.arrival, self.delay, self.size)

    @cached_property
    def merged(self) -> DataFrame:
        """Merged, sticky-enriched rows with lateness flags, one per message."""
        return tracks.merged_rows(self.flagged, self.registry, self.changes, self.max_broadcast_rows,
                                  self.partitions)

    def final_watermark(self) -> Column:
        """Greatest accepted event time minus the allowance (null without messages).

        Kept as microseconds: a damaged message can lie beyond the years that Python dates know.
        """
        latest = self.arrival.agg(F.unix_micros(F.max("event_time"))).first()[0]
        return F.timestamp_micros(F.lit(None if latest is None else latest - self.delay * 1_000_000).cast("long"))

    # Outputs ----------------------------------------------------------------

    def snapshots(self, drop_late: bool = True) -> DataFrame:
        return windows.snapshots(self.merged, self.size, drop_late)

    def military(self) -> DataFrame:
        return windows.military_filter(self.snapshots(), self.prefix)

    @cached_property
    def snapshot_keys(self) -> DataFrame:
        """(icao, window_start) of every snapshot, without merging or looking up its record."""
        return self.flagged.where(~F.col("late")).select("icao", "window_start").distinct()

    def airspace(self, snaps: DataFrame | None = None) -> DataFrame:
        snaps = self.snapshot_keys if snaps is None else snaps
        return windows.airspace(snaps, self.airspace_size, self.airspace_slide, self.size)

    def latest(self) -> DataFrame:
        return tracks.latest_aircraft(self.arrival, self.registry, self.changes,
                                      self.max_broadcast_rows, self.partitions)
