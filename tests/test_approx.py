"""Sketch-based jobs stay within their error bounds of brute-force exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from skyloom.functions.timeutil import floor_time, seconds_between
from skyloom.plans import approx, core
from skyloom.plans.day import FlightDay
from tests.conftest import data_root


def _within(est: float, exact: int) -> bool:
    return abs(est - exact) <= 1 if exact < 20 else abs(est - exact) <= 0.05 * exact


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_airspace_size(spark, folder):
    exact = {r["window_start"]: r["n_aircraft"] for r in core.airspace(spark, folder).collect()}
    est = {r["window_start"]: r["approx_aircraft"] for r in approx.approx_airspace_size(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[k], exact[k]) for k in exact)


def test_distinct_aircraft_per_hour(spark, folder):
    acc = FlightDay(spark, folder).accepted.withColumn("hour", floor_time("event_time", 3600))
    per_part = {(r["kafka_partition"], r["hour"]): r["n"] for r in
                acc.groupBy("kafka_partition", "hour").agg(F.count_distinct("icao").alias("n")).collect()}
    per_hour = {(None, r["hour"]): r["n"] for r in
                acc.groupBy("hour").agg(F.count_distinct("icao").alias("n")).collect()}
    exact = {**per_part, **per_hour}
    est = {(r["kafka_partition"], r["hour"]): r["approx_aircraft"]
           for r in approx.approx_distinct_aircraft_per_hour(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[k], exact[k]) for k in exact)


def test_top_talkers_bounds(spark, folder, k=10):
    acc = FlightDay(spark, folder).accepted.withColumn("hour", floor_time("event_time", 3600))
    counts = {}
    for r in acc.groupBy("hour", "icao").count().collect():
        counts.setdefault(r["hour"], {})[r["icao"]] = r["count"]
    listed = {}
    for r in approx.approx_top_talkers(spark, folder, k).collect():
        listed.setdefault(r["hour"], {})[r["icao"]] = r["est_messages"]
    for hour, c in counts.items():
        n = sum(c.values())
        ranked = sorted(c.values(), reverse=True)
        ck = ranked[min(k, len(ranked)) - 1]
        got = listed.get(hour, {})
        assert len(got) <= k
        assert all(abs(est - c[icao]) <= 0.01 * n for icao, est in got.items())
        assert all(icao in got for icao, v in c.items() if v > ck + 0.01 * n)
        assert all(c[icao] >= ck - 0.01 * n for icao in got)


def test_ingest_lag_quantile_ranks(spark, folder):
    acc = FlightDay(spark, folder).accepted
    lags = (acc.select("kafka_partition", floor_time("kafka_timestamp", 3600).alias("hour"),
                       seconds_between("kafka_timestamp", "event_time").alias("lag")).collect())
    groups = {}
    for r in lags:
        groups.setdefault((r["kafka_partition"], r["hour"]), []).append(r["lag"])
    got = {(r["kafka_partition"], r["hour"]): r for r in approx.approx_ingest_lag_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row["messages"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = values[min(max(math.floor((q - 0.01) * n), 1), n) - 1]
            hi = values[min(max(math.ceil((q + 0.01) * n), 1), n) - 1]
            assert lo <= row[col] <= hi
