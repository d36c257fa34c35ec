"""Enrichment of the message stream from a registry that is written to while the stream runs.

Messages and registry writes are two streams that meet in one query. Each micro-batch first keeps its
writes, then looks its messages up at their own arrival times in all writes so far, so a write applies to
exactly the messages that arrived at or after it, wherever the micro-batches begin and end. An aircraft's
first lookup with equipment is kept for good, in a table with one row per aircraft. Writes that arrive in
a later micro-batch than messages after them come too late for those messages.

Aircraft are scanned in blocks of arrival, as in the batch job, so a hot one is split among tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyloom.operators.carry import scan_per_key
from skyloom.operators.enrich import MAX_BROADCAST_ROWS, bounded_broadcast, lookup_in_effect
from skyloom.operators.sequence import with_arrival_seq
from skyloom.plans.messages import KAFKA_COLUMNS
from skyloom.plans.runs import read_or_none
from skyloom.schemas import ARRIVAL_ORDER, REGISTRY_CHANGE_COLUMNS
from skyloom.session import start_stateful
from skyloom.streaming.jobs import BatchLog, Trigger, committed_batches, decoded_stream, write_batch_partition

ENRICHED_COLUMNS = [*KAFKA_COLUMNS, "icao", "equipment", "tail", "change_id"]
WRITES = "change_id long, icao string, tailnumber string, equipment string, changed_at timestamp, batch_id int"
HITS = "icao string, hit struct<tail: string, equipment: string, change_id: long>, batch_id int"


def registry_writes(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of registry-write Parquet files as a stream."""
    reader = spark.readStream.schema(WRITES.removesuffix(", batch_id int"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _before(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """Rows that earlier micro-batches have kept; a batch that is run again doesn't see its own."""
    kept = read_or_none(spark, path, schema)
    return spark.createDataFrame([], schema) if kept is None else kept.where(F.col("batch_id") < batch_id)


def start_live_enrichment(records: DataFrame, writes: DataFrame, registry: DataFrame, out_dir: str, checkpoint: str,
                          trigger: Trigger = Trigger(), blocks: int | None = None,
                          max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> StreamingQuery:
    """Append every accepted message with its sticky tail, equipment and their registry write to ``enriched``.

    ``registry`` is the table before the first write. Read the result with ``read_enriched``.
    """
    spark = records.sparkSession
    log = BatchLog(spark, out_dir)
    messages = decoded_stream(records).select(F.struct(*KAFKA_COLUMNS, F.col("payload.icao").alias("icao"), "reason").alias("message"))
    both = messages.unionByName(writes.select(F.struct(*REGISTRY_CHANGE_COLUMNS).alias("write")), allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        stamp = F.lit(batch_id).alias("batch_id")
        write_batch_partition(batch.where("write is not null").select("write.*", stamp), f"{out_dir}/writes")
        known = _before(spark, f"{out_dir}/writes", WRITES, batch_id + 1).drop("batch_id")
        accepted = batch.where("message is not null and message.reason is null").select("message.*").drop("reason")
        looked = lookup_in_effect(with_arrival_seq(accepted, ARRIVAL_ORDER, blocks=blocks), registry, known,
                                  max_broadcast_rows=max_broadcast_rows, change_id=True)
        own = F.struct(F.col("_reg_tail").alias("tail"), F.col("_reg_equipment").alias("equipment"), F.col("_reg_change_id").alias("change_id"))
        found = F.when(F.col("_reg_equipment").isNotNull(), F.struct("seq", own.alias("hit")))
        held = bounded_broadcast(_before(spark, f"{out_dir}/hits", HITS, batch_id).select("icao", F.col("hit").alias("_held")), max_broadcast_rows)
        scanned = scan_per_key(looked, "icao", first={"_found": found}).join(held, "icao", "left")
        scanned = scanned.withColumn("_entry", F.coalesce(F.col("_held"), F.col("_found.hit"), own)).persist()
        write_batch_partition(scanned.select(*KAFKA_COLUMNS, "icao", "_entry.*", stamp), f"{out_dir}/enriched")
        new = scanned.where("_held is null and _found is not null").groupBy("icao").agg(F.first("_found.hit").alias("hit"))
        write_batch_partition(new.select("icao", "hit", stamp), f"{out_dir}/hits")
        log.commit(batch_id, finished=True)
        scanned.unpersist()
        batch.unpersist()

    return start_stateful(spark, trigger.apply(both.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)))


def read_enriched(spark: SparkSession, out_dir: str) -> DataFrame:
    return committed_batches(spark, out_dir, "enriched").select(*ENRICHED_COLUMNS)
