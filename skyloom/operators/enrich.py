"""Registry enrichment of merged aircraft rows.

Lookups are by exact address. The registry grows with the number of aircraft
(at most 2^24 addresses), so it is broadcast only after its row count has been
checked against ``max_broadcast_rows``. Above that the entries travel instead:
each arrival block gets those that its aircraft need, and the messages stay on
their blocks, so a hot aircraft is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyloom.operators.carry import scan_per_key
from skyloom.operators.sequence import BLOCK
from skyloom.sources.registry import registry_versions

MAX_BROADCAST_ROWS = 1_000_000


def is_small(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``table`` has at most ``max_rows`` rows."""
    return table.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``max_rows`` rows."""
    return F.broadcast(small) if is_small(small, max_rows) else small


def _in_effect(valid_from, valid_to, first, last=None):
    """Whether an entry is in effect at ``first``, or at some time from ``first`` to ``last``."""
    last = first if last is None else last
    return (valid_from.isNull() | (valid_from <= last)) & (valid_to.isNull() | (first < valid_to))


def _entries_on_blocks(rows: DataFrame, versions: DataFrame, at: str, partitions: int | None) -> DataFrame:
    """Join ``rows`` to the version in effect at ``at`` without moving them from their arrival blocks.

    One row per aircraft and block asks for the versions that the block needs. These are laid out like the
    messages, and a window per aircraft and block carries the latest one to each message.
    """
    heard = (rows.groupBy(F.col("icao").alias("_v_icao"), BLOCK)
             .agg(F.min(at).alias("_first"), F.max(at).alias("_last")))
    needed = (versions.join(heard, "_v_icao")
              .where(_in_effect(F.col("valid_from"), F.col("valid_to"), F.col("_first"), F.col("_last")))
              .select(F.col("_v_icao").alias("icao"), BLOCK, F.col("valid_from").alias(at),
                      F.struct(*[c for c in versions.columns if c != "_v_icao"]).alias("_entry")))
    needed = needed.repartition(partitions, BLOCK) if partitions else needed.repartition(BLOCK)
    both = (rows.withColumn("_asks", F.lit(True))
            .unionByName(needed.withColumn("_asks", F.lit(False)), allowMissingColumns=True))
    upto_row = Window.partitionBy("icao", BLOCK).orderBy(at, "_asks").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_entry", F.last("_entry", ignorenulls=True).over(upto_row)).where("_asks")
    valid = _in_effect(F.col("_entry.valid_from"), F.col("_entry.valid_to"), F.col(at))
    return found.select(*rows.columns, *[F.when(valid, F.col("_entry")[c]).alias(c) for c in versions.columns
                                         if c not in ("_v_icao", "valid_from", "valid_to")])


def enrich_registry(tracks: DataFrame, registry: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                    partitions: int | None = None) -> DataFrame:
    """Add ``tail`` and ``equipment`` from the start-of-day registry; a miss keeps the row.

    ``partitions`` is the number of hash partitions of ``tracks`` on its arrival block, if it has one.
    """
    lookup = registry.select("icao", F.col("tailnumber").alias("tail"), "equipment")
    small = is_small(lookup, max_broadcast_rows)
    if BLOCK in tracks.columns and not small:
        always = F.lit(None).cast("bigint")
        versions = lookup.withColumnRenamed("icao", "_v_icao").withColumns({"valid_from": always, "valid_to": always})
        return _entries_on_blocks(tracks, versions, "seq", partitions)
    return tracks.join(F.broadcast(lookup) if small else lookup, "icao", "left")


def lookup_in_effect(rows: DataFrame, registry: DataFrame, changes: DataFrame,
                     at: str = "kafka_timestamp",
                     max_broadcast_rows: int = MAX_BROADCAST_ROWS, change_id: bool = False,
                     partitions: int | None = None) -> DataFrame:
    """Add ``_reg_tail`` and ``_reg_equipment``: the entry in effect at the row's ``at`` time.

    With ``change_id`` also ``_reg_change_id``, the write that made the entry. The registry has one entry
    per address. ``partitions`` is the number of hash partitions of ``rows`` on their arrival block.
    """
    versions = registry_versions(registry, changes).select(
        F.col("icao").alias("_v_icao"), "valid_from", "valid_to",
        F.col("tailnumber").alias("_reg_tail"), F.col("equipment").alias("_reg_equipment"),
        *([F.col("change_id").alias("_reg_change_id")] if change_id else []))
    small = is_small(versions, max_broadcast_rows)
    if BLOCK in rows.columns and not small:
        return _entries_on_blocks(rows, versions, at, partitions)
    cond = (F.col("icao") == F.col("_v_icao")) & _in_effect(F.col("valid_from"), F.col("valid_to"), F.col(at))
    return (rows.join(F.broadcast(versions) if small else versions, cond, "left")
            .drop("_v_icao", "valid_from", "valid_to"))


def sticky_hit() -> F.Column:
    """A lookup that found equipment, as a struct ordered by arrival."""
    return F.when(F.col("_reg_equipment").isNotNull(),
                  F.struct(F.col("seq"), F.col("_reg_tail").alias("tail"),
                           F.col("_reg_equipment").alias("equipment")))


def resolve_sticky(df: DataFrame) -> DataFrame:
    """Turn ``_first_hit`` and the row's own lookup into ``tail`` and ``equipment``.

    Until an aircraft's first lookup with equipment, every message looks the
    registry up again (a miss clears the tail); from that hit on, its tail and
    equipment are kept for good.
    """
    hit = F.col("_first_hit")
    return (df.withColumn("tail", F.when(hit.isNotNull(), hit["tail"]).otherwise(F.col("_reg_tail")))
            .withColumn("equipment", F.when(hit.isNotNull(), hit["equipment"])
                        .otherwise(F.col("_reg_equipment")))
            .drop("_first_hit", "_reg_tail", "_reg_equipment"))


def enrich_sticky(rows: DataFrame, registry: DataFrame, changes: DataFrame,
                  max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                  partitions: int | None = None) -> DataFrame:
    """Sticky enrichment of arrival-ordered rows (needs ``seq``, ``arrival_block``, ``kafka_timestamp``)."""
    looked = lookup_in_effect(rows, registry, changes, max_broadcast_rows=max_broadcast_rows, partitions=partitions)
    scanned = scan_per_key(looked, "icao", first={"_first_hit": sticky_hit()}, partitions=partitions)
    return resolve_sticky(scanned)
