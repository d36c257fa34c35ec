"""Small day folders built by the tests, written with pyarrow."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc
T = 1508452900  # a multiple of 5, so windows start at T
ARRIVAL = dt.datetime(2017, 10, 19, 22, 41, 0, tzinfo=UTC)

RAW = pa.schema([("topic", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
                 ("kafka_timestamp", pa.timestamp("ms", tz="UTC")), ("value", pa.string())])
REGISTRY = pa.schema([("icao", pa.string()), ("tailnumber", pa.string()), ("equipment", pa.string())])
CHANGES = pa.schema([("change_id", pa.int64()), ("icao", pa.string()), ("tailnumber", pa.string()),
                     ("equipment", pa.string()), ("changed_at", pa.timestamp("us", tz="UTC"))])
PRIOR = pa.schema([("icao", pa.string()), ("flight", pa.string()), ("timestamp_verbose", pa.string()),
                   ("msg_type", pa.int32()), ("track", pa.int32()), ("timestamp", pa.int64()),
                   ("altitude", pa.int32()), ("counter", pa.int64()), ("lat", pa.float64()),
                   ("lon", pa.float64()), ("speed", pa.int32()), ("equipment", pa.string()),
                   ("tail", pa.string()), ("saved_at", pa.timestamp("us", tz="UTC"))])

FIELDS = ["flight", "timestamp_verbose", "msg_type", "track", "timestamp", "altitude", "counter",
          "lon", "icao", "vr", "lat", "speed"]


def payload(counter: int, icao, ts: int, msg_type, **fields) -> str:
    """A well-formed payload: every key present, blanks where the message carries nothing."""
    body = {f: "" for f in FIELDS}
    body.update({"icao": icao, "timestamp": ts, "counter": counter, "msg_type": str(msg_type),
                 "timestamp_verbose": f"2017-10-19 17:41:{counter % 60:02d}.000000"})
    body.update(fields)
    return json.dumps({f: body[f] for f in FIELDS} | {k: v for k, v in body.items() if k not in FIELDS})


def write_day(folder: str, values: list, registry=(), changes=(), prior=(), arrivals=None) -> str:
    """Landed records with offsets 1..n (arrival order), plus the registry tables."""
    os.makedirs(folder, exist_ok=True)
    n = len(values)
    arrivals = arrivals or [ARRIVAL] * n
    raw = pa.table({"topic": ["adsb.raw.v1"] * n, "kafka_partition": [0] * n,
                    "kafka_offset": list(range(1, n + 1)), "kafka_timestamp": arrivals,
                    "value": values}, schema=RAW)
    pq.write_table(raw, os.path.join(folder, "adsb_raw.parquet"))
    pq.write_table(pa.Table.from_pylist([dict(zip(REGISTRY.names, r)) for r in registry], schema=REGISTRY),
                   os.path.join(folder, "aircraft_registry.parquet"))
    pq.write_table(pa.Table.from_pylist([dict(zip(CHANGES.names, r)) for r in changes], schema=CHANGES),
                   os.path.join(folder, "registry_changes.parquet"))
    pq.write_table(pa.Table.from_pylist([dict(zip(PRIOR.names, r)) for r in prior], schema=PRIOR),
                   os.path.join(folder, "prior_state.parquet"))
    return folder


def sample_messages() -> list:
    """The five sample messages of the message format description (types 3, 4, 8, 5, 7)."""
    return [
        payload(47988, "AA2E7C", T + 2, 3, altitude="34250", lat="30.80342", lon="-97.36628"),
        payload(47993, "0D0A16", T + 2, 7, altitude="36975"),
        payload(48001, "AAD32F", T + 2, 8),
        payload(48019, "AA2E7C", T + 3, 4, speed="454", track="199", vr="-1920"),
        payload(48023, "AAD32F", T + 3, 5, altitude="10775"),
    ]


def edge_messages() -> list:
    """Ten messages exercising ownership, arrival order, blanks, lateness and silence."""
    return [
        payload(1, "AE0001", T + 0, 1, flight="RCH401"),
        payload(2, "AE0001", T + 1, 3, altitude="30000", lat="30.5", lon="-97.5"),
        payload(3, "AE0001", T + 4, 4, speed="400", altitude="999"),
        payload(4, "AE0001", T + 3, 5, altitude="31000"),
        payload(5, "ae0002", T + 4, 8),
        payload(6, "AE0001", T + 5, 3),
        payload(7, "A00003", T + 17, 7, altitude="12000.7"),
        payload(8, "AE0001", T + 2, 1, flight="LATE1"),
        payload(9, "AE0001", T + 6, 2, altitude="5", speed="7"),
        payload(10, "A00003", T + 100, 1),
    ]
