"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


# State store that spills to local disk and supports the stateful processor's column families.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# A micro-batch saves its changes, not its whole state, and writes a key without looking it up to count it.
ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def use_rocksdb_state(spark: SparkSession) -> None:
    """Make new streaming queries keep their state in RocksDB (needed by the merge processor)."""
    for key, value in ROCKSDB_SETTINGS.items():
        if spark.conf.get(key, "") != value:
            spark.conf.set(key, value)


def start_stateful(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query that keeps state, in RocksDB and at most two partitions for each core.

    Every micro-batch opens, saves and runs all partitions of the state, however few rows it has, and a
    checkpoint fixes their number. Settings made for large tables would let each micro-batch pay for hundreds.
    """
    use_rocksdb_state(spark)
    name = "spark.sql.shuffle.partitions"
    wanted = spark.conf.get(name)
    spark.conf.set(name, str(min(int(wanted), max(12, 2 * spark.sparkContext.defaultParallelism))))
    try:
        return writer.start()
    finally:
        spark.conf.set(name, wanted)


def build_session(master: str | None = None, app_name: str = "skyloom",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session configured the way the jobs expect it.

    Time is UTC, adaptive execution is on (runtime coalescing and skew-join
    splitting), the web UI is off. ``master`` is left to spark-submit when None.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        **ROCKSDB_SETTINGS,
        # Joins keyed by (aircraft, arrival block) may reuse the messages' partitioning by block.
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext) and registers it for ``DataFrame.checkpoint``. Without the
    setting a session that runs in one local process gets a temporary folder; on a
    cluster, where executors would not share it, the jobs stop with an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured and re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        configured = tempfile.mkdtemp(prefix="skyloom-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
