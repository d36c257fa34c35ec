"""Registry maintenance jobs that write tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.plans import messages
from skyloom.plans.runs import read_or_none
from skyloom.sources import registry as reg


def registry_upsert_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Merge the day's registry writes into the registry and add the result to ``out`` as its newest version.

    The merge is keyed by icao and the last write wins, so running it again over
    the same writes gives the same table. Earlier versions are kept.
    """
    base = reg.read_registry(spark, messages.table_path(folder, "aircraft_registry"))
    changes = reg.read_registry_changes(spark, messages.table_path(folder, "registry_changes"))
    held = read_or_none(spark, out)
    last = held.agg(F.max("version")).first()[0] if held is not None else None
    target = f"{out.rstrip('/')}/version={(last or 0) + 1}"
    reg.registry_upsert(base, changes).write.parquet(target)
    return spark.read.parquet(target)
