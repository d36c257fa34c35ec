"""From landed topic records to typed messages in arrival order.

The landing is at-least-once, so a record (topic, partition, offset) can be
held several times; all copies are identical. Every job starts from the
distinct records. Jobs that need arrival order get it from ``arrival_messages``:
one shuffle on the arrival block serves both de-duplication (copies share their
keys, so they land in the same block) and the global ``seq`` numbering.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.operators.parse import coerced_fields, decode, payload_fields, typed_fields
from skyloom.operators.sequence import BLOCK, number_blocks, partition_by_block
from skyloom.schemas import ARRIVAL_ORDER, RAW_SCHEMA, RECORD_KEY

KAFKA_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_timestamp"]

# Typed message columns, in the order of the typed message table.
TYPED_COLUMNS = ["seq", "kafka_partition", "kafka_offset", "kafka_timestamp", "event_time", "icao",
                 "msg_type", "timestamp", "timestamp_verbose", "counter", "set_flight", "flight",
                 "altitude", "lat", "lon", "speed"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The landed topic table, read with its fixed schema (no inference)."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per topic record; copies from redelivery collapse, producer retries stay."""
    return raw.dropDuplicates(RECORD_KEY)


def decoded(raw: DataFrame) -> DataFrame:
    return decode(distinct_records(raw))


def parse_messages(raw: DataFrame) -> DataFrame:
    """Accepted records with the twelve payload fields as text."""
    return (decoded(raw).where(F.col("reason").isNull())
            .select(*KAFKA_COLUMNS, *payload_fields()))


def message_rejects(raw: DataFrame) -> DataFrame:
    """Every distinct record that cannot be used as a message, with its reason."""
    return (decoded(raw).where(F.col("reason").isNotNull())
            .select(*KAFKA_COLUMNS, "value", "reason"))


def coerce_fields(raw: DataFrame) -> DataFrame:
    """Accepted messages with every field converted by the lenient number rules."""
    return decoded(raw).where(F.col("reason").isNull()).select(*KAFKA_COLUMNS, *coerced_fields())


def accepted_messages(raw: DataFrame, extra_text: tuple[str, ...] = ()) -> DataFrame:
    """Typed, routed accepted messages without arrival numbering (no ordering shuffle)."""
    cols = [F.col(c) for c in KAFKA_COLUMNS] + typed_fields()
    cols += [F.col(f"payload.{f}").alias(f"{f}_text") for f in extra_text]
    return decoded(raw).where(F.col("reason").isNull()).select(*cols)


def arrival_messages(raw: DataFrame, blocks: int | None = None,
                     extra_text: tuple[str, ...] = (), materialize: bool = True) -> DataFrame:
    """Typed accepted messages numbered 1..n in arrival order.

    Adds ``seq`` and ``arrival_block`` (a contiguous seq range) and
    ``block_max_event_before``, the greatest event time of all earlier blocks,
    which global running computations such as the watermark start from. The
    rows stay hash-partitioned by block, so block-keyed steps downstream need
    no further exchange of the messages.

    With ``materialize`` the typed table is persisted (memory, spilling to
    disk) the first time a job runs, so the several branches of a job read
    narrow typed columns instead of each decoding the JSON payloads again. A
    persisted table keeps its partitioning by block, so block-keyed steps still
    need no exchange; partitions lost with an executor are recomputed from the
    deterministic lineage.
    """
    ranged = partition_by_block(raw, ARRIVAL_ORDER, blocks)
    # Copies share every key column and so their block: no further exchange.
    distinct = ranged.dropDuplicates([BLOCK, *RECORD_KEY, "kafka_timestamp"])
    cols = [F.col(BLOCK)] + [F.col(c) for c in KAFKA_COLUMNS] + typed_fields()
    cols += [F.col(f"payload.{f}").alias(f"{f}_text") for f in extra_text]
    accepted = decode(distinct).where(F.col("reason").isNull()).select(*cols)
    numbered = number_blocks(accepted, ARRIVAL_ORDER,
                             block_max={"block_max_event": F.col("event_time")})
    if materialize:
        numbered = numbered.persist(StorageLevel.MEMORY_AND_DISK)
    return numbered


def typed_messages(arrival: DataFrame) -> DataFrame:
    """The typed message table: one row per accepted record, in arrival order."""
    return arrival.select(*TYPED_COLUMNS)


def message_source(raw: DataFrame, blocks: int | None = None) -> DataFrame:
    """Every distinct record, numbered 1..n in arrival order; nothing parsed or filtered."""
    ranged = partition_by_block(raw, ARRIVAL_ORDER, blocks)
    distinct = ranged.dropDuplicates([BLOCK, *RECORD_KEY, "kafka_timestamp"])
    numbered = number_blocks(distinct.select(BLOCK, *KAFKA_COLUMNS, "value"), ARRIVAL_ORDER)
    return numbered.select(*KAFKA_COLUMNS, "value", "seq")


__all__ = ["BLOCK", "TYPED_COLUMNS", "accepted_messages", "arrival_messages", "coerce_fields",
           "distinct_records", "message_rejects", "message_source", "parse_messages",
           "read_landed", "table_path", "typed_messages"]
