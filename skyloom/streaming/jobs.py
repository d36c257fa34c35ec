"""The continuous job as Structured Streaming queries: one writer and its readers.

* ``start_typed_messages``: landed records -> de-duplicated, decoded, numbered
  typed messages and a quarantine of rejects (exactly once per micro-batch).
* ``start_snapshots``: landed records -> merge per aircraft in a stateful
  processor -> 10 s watermark -> 5 s tumbling windows -> append-only
  snapshot table. The watermark is declared after the merge, so a late
  message still updates the state (and later snapshots) although it is not
  counted.
* ``start_airspace`` and ``start_military`` read the snapshot table as it
  grows, so every output agrees on which messages were late; the military
  filter never sees the watermark.
* ``start_current_airspace`` keeps a one-row table of the latest airspace set.
* ``start_latest_aircraft`` upserts one row per aircraft after each batch. It can go on from the typed
  messages of the first query.
* ``start_reports`` writes the printed feeds as text.

Each query has its own checkpoint, so a stop and restart continues where it
left off without loss or repeats. Outputs go to folders given by the caller.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyloom.functions.report import airspace_line, snapshot_line
from skyloom.functions.timeutil import seconds_to_timestamp
from skyloom.operators import tracks
from skyloom.operators.enrich import MAX_BROADCAST_ROWS, enrich_registry, lookup_in_effect
from skyloom.operators.parse import decode, typed_fields
from skyloom.operators.sequence import BLOCK, ROWS_PER_BLOCK, with_arrival_seq
from skyloom.operators.windows import AIRSPACE_KEY, MILITARY_PREFIX, check_window_multiples
from skyloom.plans.messages import KAFKA_COLUMNS, TYPED_COLUMNS
from skyloom.plans.runs import read_or_none
from skyloom.session import start_stateful
from skyloom.schemas import (AIRSPACE_SCHEMA, ARRIVAL_ORDER, LATEST_COLUMNS, RECORD_KEY,
                             SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA)
from skyloom.streaming.state import MERGED_SCHEMA, NUMBERS, PackedMerge, merge_group, packed


# A table as it was when the query started, or a function that reads it anew for every micro-batch.
Table = DataFrame | Callable[[], DataFrame]


@dataclass
class Trigger:
    """How often a query runs: ``available_now`` processes what exists, then stops."""
    available_now: bool = True
    processing_time: str | None = None

    def apply(self, writer):
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        return writer.trigger(availableNow=True)


def _now(table: Table) -> DataFrame:
    return table() if callable(table) else table


class BatchLog:
    """Per-batch commit records of a foreachBatch writer.

    A batch's outputs are written into their own ``batch_id`` partitions, then
    its record here; a replayed batch rewrites exactly its own partitions, and
    readers trust only batches with a record.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/_batches"

    def committed(self) -> DataFrame | None:
        return read_or_none(self.spark, self.path)

    def before(self, batch_id: int) -> dict:
        """The latest committed record of a batch before ``batch_id`` (empty when none)."""
        log = self.committed()
        if log is None:
            return {}
        row = log.where(F.col("batch_id") < batch_id).orderBy(F.desc("batch_id")).limit(1).first()
        return row.asDict() if row else {}

    def commit(self, batch_id: int, **values) -> None:
        cols = {"batch_id": batch_id, **values}
        row = self.spark.createDataFrame([tuple(cols.values())], list(cols.keys()))
        write_batch_partition(row, self.path)


def write_batch_partition(df: DataFrame, path: str, partition: str = "batch_id") -> None:
    """Write ``df`` into its own partitions of ``path``, replacing only those partitions."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def committed_batches(spark: SparkSession, root: str, table: str, schema=None) -> DataFrame | None:
    """Rows of ``table`` written by committed batches only."""
    data = read_or_none(spark, f"{root.rstrip('/')}/{table}", schema)
    log = BatchLog(spark, root).committed()
    if data is None or log is None:
        return data
    return data.join(log.select("batch_id"), "batch_id", "left_semi").drop("batch_id")


# Typed messages and rejects -----------------------------------------------

def decoded_stream(records: DataFrame) -> DataFrame:
    """Distinct records of a landed stream with payload and reject reason.

    Copies of a record (same topic, partition, offset) collapse; the record
    keys seen are kept in the state store (RocksDB recommended for large state).
    """
    return decode(records.dropDuplicates(RECORD_KEY))


def accepted_stream(records: DataFrame) -> DataFrame:
    """Typed, routed accepted messages of a landed stream."""
    return decoded_stream(records).where(F.col("reason").isNull()).select(*KAFKA_COLUMNS, *typed_fields())


def start_typed_messages(records: DataFrame, out_dir: str, checkpoint: str,
                         trigger: Trigger = Trigger(), blocks: int | None = None) -> StreamingQuery:
    """Typed messages numbered across batches, and rejects with their reason.

    Tables under ``out_dir``: ``typed`` and ``rejects``; read them with
    ``committed_batches``.
    """
    spark = records.sparkSession
    log = BatchLog(spark, out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        base = int(log.before(batch_id).get("accepted_total") or 0)
        accepted = batch.where(F.col("reason").isNull()).select(
            *[F.col(c) for c in KAFKA_COLUMNS], *typed_fields())
        numbered = with_arrival_seq(accepted, ARRIVAL_ORDER, blocks=blocks)
        typed = (numbered.withColumn("seq", F.col("seq") + F.lit(base))
                 .select(*TYPED_COLUMNS).withColumn("batch_id", F.lit(batch_id)))
        write_batch_partition(typed, f"{out_dir}/typed")
        rejects = (batch.where(F.col("reason").isNotNull())
                   .select(*KAFKA_COLUMNS, "value", "reason").withColumn("batch_id", F.lit(batch_id)))
        write_batch_partition(rejects, f"{out_dir}/rejects")
        log.commit(batch_id, accepted_total=base + accepted.count())
        batch.unpersist()

    writer = (decoded_stream(records).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return start_stateful(spark, trigger.apply(writer))


@dataclass
class TypedMessages:
    """The tables that ``start_typed_messages`` writes under ``root``, as the input of another query.

    Their messages are decoded, numbered and free of copies already. Each of the reader's micro-batches holds
    those of one committed batch, so they keep their arrival order.
    """
    sparkSession: SparkSession
    root: str

    def batches(self) -> DataFrame:
        """The commit records as a stream, one in each micro-batch."""
        return (self.sparkSession.readStream.schema("accepted_total long, batch_id long")
                .option("maxFilesPerTrigger", "1").parquet(BatchLog(self.sparkSession, self.root).path))

    def committed_in(self, batches: DataFrame) -> DataFrame | None:
        """The messages of the given commit records; None while no batch has had an accepted message."""
        typed = read_or_none(self.sparkSession, f"{self.root.rstrip('/')}/typed")
        numbers = [row["batch_id"] for row in batches.select("batch_id").collect()]
        return None if typed is None else typed.where(F.col("batch_id").isin(numbers)).drop("batch_id")


def start_numbered_records(records: DataFrame, out_dir: str, checkpoint: str,
                           trigger: Trigger = Trigger(), blocks: int | None = None) -> StreamingQuery:
    """Distinct records numbered 1..n in arrival order across batches (``records`` table)."""
    spark = records.sparkSession
    log = BatchLog(spark, out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        base = int(log.before(batch_id).get("records_total") or 0)
        numbered = with_arrival_seq(batch.select(*KAFKA_COLUMNS, "value"), ARRIVAL_ORDER, blocks=blocks)
        out = (numbered.withColumn("seq", F.col("seq") + F.lit(base))
               .select(*KAFKA_COLUMNS, "value", "seq").withColumn("batch_id", F.lit(batch_id)))
        write_batch_partition(out, f"{out_dir}/records")
        log.commit(batch_id, records_total=base + batch.count())
        batch.unpersist()

    writer = (records.dropDuplicates(RECORD_KEY).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return start_stateful(spark, trigger.apply(writer))


# Snapshots ------------------------------------------------------------------

def merged_stream(records: DataFrame, registry: DataFrame, changes: DataFrame,
                  prior: DataFrame | None = None,
                  max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Merged, enriched rows of accepted messages, one per message, from a landed stream.

    ``changes`` may be a stream too. A write then applies to the messages that arrived at or after it,
    unless they were in an earlier micro-batch than the write.
    """
    live = changes.isStreaming
    # The merge drops copies of a record itself.
    accepted = decode(records).where(F.col("reason").isNull()).select("topic", *KAFKA_COLUMNS, *typed_fields())
    if live:
        looked = (enrich_registry(accepted, registry, max_broadcast_rows)
                  .withColumnsRenamed({"tail": "reg_tail", "equipment": "reg_equipment"}).withColumn("is_write", F.lit(False)))
        writes = changes.where("icao is not null").select(
            "icao", F.col("tailnumber").alias("reg_tail"), F.col("equipment").alias("reg_equipment"),
            F.lit(True).alias("is_write"), F.col("changed_at").alias("kafka_timestamp"), F.lit(0).alias("kafka_partition"),
            F.coalesce("change_id", F.lit(0)).alias("kafka_offset"))
        looked = looked.unionByName(writes, allowMissingColumns=True)
    else:
        looked = (lookup_in_effect(accepted, registry, changes, max_broadcast_rows=max_broadcast_rows)
                  .withColumnsRenamed({"_reg_tail": "reg_tail", "_reg_equipment": "reg_equipment"}))
    arrived = F.coalesce(F.unix_micros("kafka_timestamp"), F.lit(-2**63)).alias("arrived")
    numbers = {name: F.col(name).cast("double") for name in NUMBERS}
    grouped = packed(looked.select("*", arrived, merge_group()).drop("kafka_timestamp", "event_time").withColumns(numbers)).groupBy("merge_group")
    initial = None
    if prior is not None:
        initial = prior.select("icao", "flight", *NUMBERS, "equipment", "tail", merge_group()).groupBy("merge_group")
    merged = grouped.transformWithStateInPandas(
        statefulProcessor=PackedMerge(follows_writes=live), outputStructType=MERGED_SCHEMA, outputMode="Append",
        timeMode="None", initialState=initial)
    return merged.withColumns({"kafka_timestamp": F.timestamp_micros("arrived"), "track": F.lit(None).cast("int"),
                               "event_time": seconds_to_timestamp("timestamp")}).drop("arrived")


def snapshot_stream(merged: DataFrame, size: int = 5, delay: int = 10) -> DataFrame:
    """Tumbling event-time snapshots of merged rows, closed under the watermark."""
    record = [c for c in SNAPSHOT_COLUMNS[4:]]
    arrival = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    snaps = (merged.withWatermark("event_time", f"{delay} seconds")
             .groupBy("icao", F.window("event_time", f"{size} seconds"))
             .agg(F.count(F.lit(1)).alias("msg_count"),
                  F.max_by(F.struct(*record), arrival).alias("_rec")))
    return snaps.select(F.col("window.start").alias("window_start"),
                        F.col("window.end").alias("window_end"), "icao", "msg_count",
                        *[F.col("_rec")[c].alias(c) for c in record])


def start_snapshots(records: DataFrame, registry: DataFrame, changes: DataFrame, table: str,
                    checkpoint: str, trigger: Trigger = Trigger(), size: int = 5,
                    delay: int = 10, prior: DataFrame | None = None) -> StreamingQuery:
    """Append each aircraft's snapshot to ``table`` once its window closes.

    With ``changes`` as a stream of registry writes (``live_registry.registry_writes``), a write that lands
    while the query runs reaches the snapshots after it.

    ``prior`` (saved aircraft records) seeds the per-aircraft state on the
    query's first run, so the merge continues from where a previous system
    stopped.
    """
    snaps = snapshot_stream(merged_stream(records, registry, changes, prior), size, delay)
    writer = (snaps.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table))
    return start_stateful(records.sparkSession, trigger.apply(writer))


def snapshot_table_stream(spark: SparkSession, table: str) -> DataFrame:
    return spark.readStream.schema(SNAPSHOT_SCHEMA).parquet(table)


def start_military(spark: SparkSession, snapshot_table: str, table: str, checkpoint: str,
                   trigger: Trigger = Trigger(), prefix: str = MILITARY_PREFIX) -> StreamingQuery:
    """Stateless copy of the prefix-matching rows of the snapshot table."""
    mil = snapshot_table_stream(spark, snapshot_table).where(F.col("icao").startswith(prefix))
    writer = (mil.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table))
    return trigger.apply(writer).start()


def start_airspace(spark: SparkSession, snapshot_table: str, table: str, checkpoint: str,
                   trigger: Trigger = Trigger(), size: int = 60, slide: int = 5,
                   snapshot_size: int = 5) -> StreamingQuery:
    """Sliding airspace sets over the snapshot table, appended as windows close.

    A zero-second watermark on ``window_start`` closes a window once a snapshot
    of a later window is written. Each step's aircraft are gathered once, and the sliding windows are put
    together from the sets of their steps, so no snapshot is copied into every window that holds it.
    """
    check_window_multiples(snapshot_size, size, slide)
    snaps = snapshot_table_stream(spark, snapshot_table).withWatermark("window_start", "0 seconds")
    steps = snaps.groupBy(F.window("window_start", f"{slide} seconds").alias("step")).agg(F.collect_set("icao").alias("_step_set"))
    sets = (steps.groupBy(F.window("step", f"{size} seconds", f"{slide} seconds"))
            .agg(F.array_distinct(F.flatten(F.collect_list("_step_set"))).alias("_set")))
    out = sets.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      F.sort_array("_set").alias("icaos"), F.size("_set").cast("bigint").alias("n_aircraft"))
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table))
    return start_stateful(spark, trigger.apply(writer))


def start_current_airspace(spark: SparkSession, airspace_table: str, table: str, checkpoint: str,
                           trigger: Trigger = Trigger()) -> StreamingQuery:
    """One-row table under key AIRPLANES: the written window with the greatest end.

    After each batch the row is replaced when the batch holds a later window;
    a window never replaces a later one.
    """
    air = spark.readStream.schema(AIRSPACE_SCHEMA).parquet(airspace_table)

    def write(batch: DataFrame, batch_id: int) -> None:
        end = F.unix_micros("window_end")
        latest = batch.agg(F.max(end)).first()[0]
        if latest is None:
            return
        current = read_or_none(spark, table)
        if current is not None:
            held = current.agg(F.max(end)).first()[0]
            if held is not None and held >= latest:
                return
        row = batch.where(end == latest).limit(1).select("window_start", "window_end", "icaos", F.lit(AIRSPACE_KEY).alias("key"))
        write_batch_partition(row, table, partition="key")

    writer = air.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def read_current_airspace(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select("key", "window_start", "window_end", "icaos")


# Latest aircraft ------------------------------------------------------------

def start_latest_aircraft(records: DataFrame | TypedMessages, registry: Table, changes: Table, out_dir: str,
                          checkpoint: str, trigger: Trigger = Trigger(), blocks: int | None = None,
                          max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> StreamingQuery:
    """Upsert one row per aircraft after each micro-batch (``latest`` table, one version per batch).

    Each batch's messages are merged over the previous version's records,
    which act as the rows before them, so carried attributes and sticky
    equipment survive batch boundaries and restarts. Given as functions,
    ``registry`` and ``changes`` are read again for every batch, so registry
    writes that land while the query runs apply to the messages after them.

    ``records`` are landed records, or the tables of a typed-messages query, which spare this one the decoding.
    """
    spark = records.sparkSession
    log = BatchLog(spark, out_dir)

    def upsert(numbered: DataFrame, before: dict, batch_id: int, total: int) -> None:
        looked = lookup_in_effect(numbered, _now(registry), _now(changes), max_broadcast_rows=max_broadcast_rows)
        written = read_or_none(spark, f"{out_dir}/latest")  # none until a batch has had an accepted message
        if before and written is not None:
            prev = written.where(F.col("batch_id") == before["batch_id"]).drop("batch_id")
            latest = tracks.fold_records(tracks.records_as_rows(prev, F.col("last_seq")), looked)
        else:
            latest = tracks.fold_records(looked.limit(0), looked)
        out = latest.select(*LATEST_COLUMNS).withColumn("batch_id", F.lit(batch_id))
        write_batch_partition(out, f"{out_dir}/latest")
        log.commit(batch_id, accepted_total=total)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        before = log.before(batch_id)
        base = int(before.get("accepted_total") or 0)
        numbered = with_arrival_seq(batch, ARRIVAL_ORDER, blocks=blocks)
        upsert(numbered.withColumn("seq", F.col("seq") + F.lit(base)), before, batch_id, base + batch.count())
        batch.unpersist()

    def write_typed(batch: DataFrame, batch_id: int) -> None:
        before = log.before(batch_id)
        base = int(before.get("accepted_total") or 0)
        total = batch.agg(F.max("accepted_total")).first()[0]
        typed = records.committed_in(batch)
        # A batch that was written again has its old numbers, and is known already.
        if typed is not None and total is not None and total > base:
            block = F.floor(F.col("seq") / ROWS_PER_BLOCK).cast("int").alias(BLOCK)
            upsert(typed.where(F.col("seq") > base).select("*", block), before, batch_id, total)

    if isinstance(records, TypedMessages):
        writer = records.batches().writeStream.foreachBatch(write_typed)
        return trigger.apply(writer.option("checkpointLocation", checkpoint)).start()
    writer = (accepted_stream(records).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return start_stateful(spark, trigger.apply(writer))


def read_latest_aircraft(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current-state table: the version written by the last committed batch."""
    log = BatchLog(spark, out_dir).committed()
    latest = spark.read.parquet(f"{out_dir}/latest")
    last = log.agg(F.max("batch_id").alias("batch_id"))
    return latest.join(last, "batch_id", "left_semi").select(*LATEST_COLUMNS)


# Reports --------------------------------------------------------------------

def start_reports(spark: SparkSession, snapshot_table: str, airspace_table: str, out_dir: str,
                  checkpoint_dir: str, trigger: Trigger = Trigger(),
                  prefix: str = MILITARY_PREFIX) -> list[StreamingQuery]:
    """Three text outputs with one line per row: snapshots, military snapshots and airspace."""
    snaps = snapshot_table_stream(spark, snapshot_table)
    air = spark.readStream.schema(AIRSPACE_SCHEMA).parquet(airspace_table)
    feeds = {
        "snapshots": snaps.select(snapshot_line().alias("value")),
        "military": snaps.where(F.col("icao").startswith(prefix)).select(snapshot_line().alias("value")),
        "airspace": air.select(airspace_line().alias("value")),
    }
    started = []
    for name, lines in feeds.items():
        writer = (lines.writeStream.format("text").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint_dir}/{name}")
                  .option("path", f"{out_dir}/{name}"))
        started.append(trigger.apply(writer).start())
    return started


def read_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = [spark.read.text(f"{out_dir}/{name}").select(F.lit(name).alias("feed"),
                                                         F.col("value").alias("line"))
             for name in ("snapshots", "military", "airspace")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_to_end(queries) -> None:
    """Wait for ``availableNow`` queries to finish; re-raise a failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception():
            raise RuntimeError(str(q.exception()))
