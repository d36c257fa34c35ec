"""The merge processor handles all aircraft of a group in one call and keeps them apart."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa

from skyloom.session import start_stateful


class _State:
    def __init__(self):
        self.rows = []

    def exists(self):
        return bool(self.rows)

    def get(self):
        return iter(self.rows)

    def put(self, rows):
        self.rows = list(rows)

    def clear(self):
        self.rows = []


class _Map(dict):
    containsKey, getValue, updateValue = dict.__contains__, dict.get, dict.__setitem__


class _Handle:
    def getListState(self, name, schema):
        return _State()

    def getMapState(self, name, key, value):
        return _Map()


def _messages(*rows):
    """Rows of (arrival, icao, flight, altitude, registry equipment); a flight marks a call-sign message."""
    return pd.DataFrame([{
        "arrived": at, "kafka_partition": 0, "kafka_offset": at, "icao": icao, "timestamp_verbose": "v", "msg_type": 1, "timestamp": 2**60 + at,
        "counter": at, "set_flight": flight is not None, "flight": flight, "altitude": altitude, "lat": None, "lon": None, "speed": None,
        "reg_tail": equipment and "N-" + equipment, "reg_equipment": equipment} for at, icao, flight, altitude, equipment in rows])


def _merged(merge, *chunks):
    out = pd.concat(merge.handleInputRows((1,), iter(chunks), None))
    known = out.astype(object).where(out.notna(), None).sort_values("arrived")
    assert [t - 2**60 for t in known["timestamp"]] == list(known["arrived"])
    return list(known[["arrived", "icao", "flight", "altitude", "equipment", "tail"]].itertuples(index=False, name=None))


def test_state_has_no_more_partitions_than_the_cores_need(spark):
    class Writer:
        def start(self):
            return int(spark.conf.get("spark.sql.shuffle.partitions"))

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5000")
    try:
        assert start_stateful(spark, Writer()) == max(12, 2 * spark.sparkContext.defaultParallelism)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
