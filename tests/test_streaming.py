"""Streaming jobs on hand-built landed files, checked against the batch jobs."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyloom.plans import core
from skyloom.sources import registry as reg
from skyloom.streaming import jobs
from tests.days import ARRIVAL, RAW, T, edge_messages, payload, write_day


def _write_files(folder: str, chunks: list[list[tuple[int, str]]]) -> None:
    """One landed file per chunk of (offset, value), with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks):
        table = pa.table({"topic": ["adsb.raw.v1"] * len(chunk), "kafka_partition": [0] * len(chunk),
                          "kafka_offset": [o for o, _ in chunk], "kafka_timestamp": [ARRIVAL] * len(chunk),
                          "value": [v for _, v in chunk]}, schema=RAW)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def _edge_chunks(with_flush: bool = True):
    rows = list(enumerate(edge_messages(), start=1))
    chunks = [rows[0:7], [], rows[7:9], rows[9:10]]
    if with_flush:
        chunks.append([(11, payload(11, "FFFFFF", T + 1000, 8))])
    return chunks


@pytest.fixture(scope="module")
def edge_stream(tmp_path_factory):
    root = tmp_path_factory.mktemp("stream")
    day = write_day(str(root / "day"), edge_messages())
    _write_files(str(root / "landed"), _edge_chunks())
    return str(root), day


def _registry(spark, day):
    return (reg.read_registry(spark, f"{day}/aircraft_registry.parquet"),
            reg.read_registry_changes(spark, f"{day}/registry_changes.parquet"))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


KEY_COLS = ["icao", "window_start", "msg_count", "counter", "flight", "altitude", "lat", "speed"]


def test_airspace_military_and_current_from_snapshot_table(spark, edge_stream):
    root, day = edge_stream
    snaps = f"{root}/snapshots"
    if not os.path.exists(snaps):
        pytest.skip("needs the snapshot table of the previous test")
    jobs.run_to_end([jobs.start_airspace(spark, snaps, f"{root}/airspace", f"{root}/_ck/air"),
                     jobs.start_military(spark, snaps, f"{root}/military", f"{root}/_ck/mil")])
    jobs.run_to_end(jobs.start_current_airspace(spark, f"{root}/airspace", f"{root}/current",
                                                f"{root}/_ck/cur"))
    air = spark.read.parquet(f"{root}/airspace")
    batch_air = core.airspace(spark, day)
    # Windows close once a later snapshot is written: every written window equals batch.
    def sets(df):
        return {(r["window_start"], tuple(r["icaos"])) for r in df.collect()}

    assert sets(air) <= sets(batch_air)
    # Every window ending at or before the latest written snapshot start is present.
    latest_start = spark.read.parquet(snaps).agg({"window_start": "max"}).first()[0]
    closed = batch_air.where(batch_air.window_end <= latest_start)
    assert sets(air) == sets(closed) and air.count() == 15
    mil = spark.read.parquet(f"{root}/military")
    assert {r["icao"] for r in mil.collect()} == {"AE0001"}
    cur = jobs.read_current_airspace(spark, f"{root}/current").collect()
    last = air.orderBy("window_end", ascending=False).first()
    assert len(cur) == 1 and cur[0]["key"] == "AIRPLANES" and cur[0]["window_end"] == last["window_end"]


def test_current_airspace_is_written_without_collecting_its_set(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    columns = ["timestamp_seconds(id * 5) window_start", "timestamp_seconds(id * 5 + 60) window_end", "array('A', string(id)) icaos", "2L n_aircraft"]
    collected = []
    collect = type(spark.range(0)).collect
    monkeypatch.setattr(type(spark.range(0)), "collect", lambda df: collected.append(df.columns) or collect(df))
    for ids in ((0, 3), (1, 2), (3, 5)):  # the second batch holds no later window
        spark.range(*ids).selectExpr(*columns).write.mode("append").parquet(f"{root}/airspace")
        jobs.run_to_end(jobs.start_current_airspace(spark, f"{root}/airspace", f"{root}/current", f"{root}/_ck"))
    assert collected and not any("icaos" in names for names in collected)
    assert [r["icaos"] for r in collect(jobs.read_current_airspace(spark, f"{root}/current"))] == [["A", "4"]]
