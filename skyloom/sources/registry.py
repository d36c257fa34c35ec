"""The aircraft registry: start-of-day table, its changes, and versions in time.

A registry entry gives the tail number and equipment of an exact ICAO address.
Writes during the day replace both fields of an address (or add it); a write
applies to messages arriving at or after ``changed_at``, and of two writes to
one address in the same second the higher ``change_id`` is later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyloom.schemas import REGISTRY_CHANGE_COLUMNS, REGISTRY_COLUMNS

_HEX6 = "^[0-9A-F]{6}$"


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*REGISTRY_COLUMNS)


def read_registry_changes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*REGISTRY_CHANGE_COLUMNS)


def has_repeated_keys(registry: DataFrame, key: str = "icao") -> bool:
    """True when some key occurs more than once (stops at the first repeat found)."""
    return not registry.groupBy(key).count().where(F.col("count") > 1).isEmpty()


def registry_source(registry: DataFrame) -> DataFrame:
    """The registry as a lookup with one entry per address, validated unique.

    Values are kept exactly as stored. When an address occurs twice the lookup
    is refused: the result has no rows.
    """
    if has_repeated_keys(registry):
        return registry.select(*REGISTRY_COLUMNS).limit(0)
    return registry.select(*REGISTRY_COLUMNS)


def registry_violations(registry: DataFrame) -> DataFrame:
    """Entries that break the lookup's assumptions, one row per (icao, problem)."""
    per_key = registry.groupBy("icao").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("tailnumber").isNull() & F.col("equipment").isNull()).alias("_no_fields"))
    problems = F.array_compact(F.array(
        F.when(F.col("rows") > 1, F.lit("repeated")),
        F.when(~F.coalesce(F.col("icao").rlike(_HEX6), F.lit(False)), F.lit("not_upper_hex")),
        F.when(F.col("_no_fields"), F.lit("no_fields"))))
    return (per_key.select("icao", "rows", F.explode(problems).alias("problem"))
            .select("icao", "problem", "rows"))


def latest_change_per_second(changes: DataFrame) -> DataFrame:
    """Of several writes to one address in the same second, only the highest id takes effect."""
    last = F.max(F.struct("change_id", "tailnumber", "equipment")).alias("w")
    return (changes.groupBy("icao", "changed_at").agg(last)
            .select("icao", "changed_at", "w.change_id", "w.tailnumber", "w.equipment"))


def registry_versions(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Validity ranges of every entry: ``[valid_from, valid_to)``, nulls meaning unbounded.

    The start-of-day row is valid until the address's first write; each write
    until the next one. Addresses are exact text.
    """
    writes = latest_change_per_second(changes)
    by_time = Window.partitionBy("icao").orderBy("changed_at")
    write_versions = writes.select(
        "icao", F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(by_time).alias("valid_to"),
        "tailnumber", "equipment", F.lit("change").alias("source"), "change_id")
    first_write = writes.groupBy("icao").agg(F.min("changed_at").alias("valid_to"))
    base_versions = (registry.join(first_write, "icao", "left")
                     .select("icao", F.lit(None).cast("timestamp").alias("valid_from"), "valid_to",
                             "tailnumber", "equipment", F.lit("base").alias("source"),
                             F.lit(None).cast("bigint").alias("change_id")))
    return base_versions.unionByName(write_versions)


def registry_as_of(registry: DataFrame, changes: DataFrame, at) -> DataFrame:
    """The entry in effect for every address at instant ``at``."""
    at_col = F.lit(at).cast("timestamp") if not hasattr(at, "_jc") else at
    versions = registry_versions(registry, changes)
    live = ((F.col("valid_from").isNull() | (F.col("valid_from") <= at_col))
            & (F.col("valid_to").isNull() | (at_col < F.col("valid_to"))))
    return versions.where(live).select("icao", "tailnumber", "equipment", "source", "change_id")


def registry_upsert(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """The registry as it stands after every write of the day: the last write wins."""
    last = F.max(F.struct("changed_at", "change_id", "tailnumber", "equipment")).alias("w")
    final_writes = (changes.groupBy("icao").agg(last)
                    .select("icao", F.col("w.tailnumber").alias("tailnumber"),
                            F.col("w.equipment").alias("equipment"), F.lit(True).alias("_written")))
    base = registry.select("icao", F.col("tailnumber").alias("_base_tail"),
                           F.col("equipment").alias("_base_equipment"))
    merged = base.join(final_writes, "icao", "full_outer")
    written = F.coalesce(F.col("_written"), F.lit(False))
    return merged.select(
        "icao",
        F.when(written, F.col("tailnumber")).otherwise(F.col("_base_tail")).alias("tailnumber"),
        F.when(written, F.col("equipment")).otherwise(F.col("_base_equipment")).alias("equipment"))
