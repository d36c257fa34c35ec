"""Corrections of published snapshot and airspace tables by messages that came too late for them.

A published table is a folder with one ``revision=N`` part for each correction; revision 0 is what was first
published. Nothing written is ever changed: a row replaces those of earlier revisions with its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.operators import windows
from skyloom.plans.day import FlightDay
from skyloom.plans.runs import run_folder
from skyloom.schemas import SNAPSHOT_COLUMNS

SNAPSHOT_KEY = ["icao", "window_start"]
AIRSPACE_KEY = ["window_start"]


def publish(df: DataFrame, table: str, revision: int = 0) -> DataFrame:
    """Add ``df`` to the table as one revision and read it back; fails if that revision exists."""
    part = f"{table.rstrip('/')}/revision={revision}"
    df.write.parquet(part)
    return df.sparkSession.read.schema(df.schema).parquet(part)


def published_rows(spark: SparkSession, table: str, key: list[str]) -> DataFrame:
    """The table as it stands: for each key the row of its newest revision.

    Only corrected keys are joined, so the published rows are not shuffled while corrections are few.
    """
    rows = spark.read.parquet(table)
    newest = rows.where("revision > 0").groupBy(*key).agg(F.max("revision").alias("_newest"))
    return rows.join(newest, key, "left").where(F.col("revision") == F.coalesce("_newest", "revision")).drop("_newest", "revision")


def _next_revision(spark: SparkSession, *tables: str) -> int:
    return 1 + max(spark.read.parquet(t).agg(F.max("revision")).first()[0] or 0 for t in tables)


def corrected_snapshots(merged: DataFrame, published: DataFrame, size: int = 5) -> DataFrame:
    """Snapshots with late messages, counted in full, where they differ from the published ones.

    ``merged`` are merged rows with lateness flags; only windows that a late message touches are worked out anew.
    """
    touched = merged.where("late").select(*SNAPSHOT_KEY).distinct()
    full = windows.snapshots(merged.join(touched, SNAPSHOT_KEY, "left_semi"), size, drop_late=False)
    known = published.select(*SNAPSHOT_KEY, F.col("msg_count").alias("_published"))
    joined = full.join(known, SNAPSHOT_KEY, "left").withColumn("published_count", F.coalesce("_published", F.lit(0).cast("long")))
    action = F.when(F.col("_published").isNull(), "insert").otherwise("update").alias("action")
    return joined.where("published_count != msg_count").select("window_start", "window_end", "icao", action, "published_count", *SNAPSHOT_COLUMNS[3:])


def corrected_airspace(inserted: DataFrame, published: DataFrame, size: int = 60, slide: int = 5) -> DataFrame:
    """Airspace windows that gain aircraft from newly inserted snapshots."""
    gained = windows.airspace(inserted, size, slide).select("window_start", "window_end", F.col("icaos").alias("_new"))
    known = published.select("window_start", F.col("icaos").alias("_known"))
    none = F.array().cast("array<string>")
    joined = gained.join(known, "window_start", "left").withColumn("icaos", F.array_sort(F.array_union(F.coalesce("_known", none), "_new")))
    return (joined.where(F.size("icaos") > F.size(F.coalesce("_known", none)))
            .select("window_start", "window_end", "icaos", F.size("icaos").cast("long").alias("n_aircraft")))


def repair_published(day: FlightDay, snapshot_table: str, airspace_table: str) -> DataFrame:
    """Correct both published tables with the day's late messages; returns the snapshots written, with what was published before.

    A second run finds nothing to correct. The airspace is written first, so a run that stops between the
    two writes is completed by the next one.
    """
    spark = day.spark
    revision = _next_revision(spark, snapshot_table, airspace_table)
    run = run_folder(spark, "corrections")
    # Written, not cached: a cached table would be taken for that of the next repair, whose plan is the same.
    found = publish(corrected_snapshots(day.merged, published_rows(spark, snapshot_table, SNAPSHOT_KEY), day.size), f"{run}/snapshots")
    air = publish(corrected_airspace(found.where("action = 'insert'"), published_rows(spark, airspace_table, AIRSPACE_KEY),
                                     day.airspace_size, day.airspace_slide), f"{run}/airspace")
    # A revision is found by its rows, so none is written without any.
    if not air.isEmpty():
        publish(air, airspace_table, revision)
    if not found.isEmpty():
        publish(found.select(*SNAPSHOT_COLUMNS), snapshot_table, revision)
    return found
