"""Sliding sets built straight from messages."""

from __future__ import annotations

import contextlib
import io

from skyloom.operators.windows import airspace_of_messages


def test_windows_count_each_aircraft_once_without_a_table_of_pairs(spark):
    heard = [("A", 100), ("A", 103), ("A", 130), ("A", 300), ("B", 131), ("B", None)]
    messages = spark.createDataFrame(heard, "icao string, at long").selectExpr("icao", "timestamp_seconds(at) event_time")
    air = airspace_of_messages(messages)
    expected = {}
    for start in range(0, 400, 5):
        inside = [icao for icao, at in heard if at is not None and start <= at < start + 60]
        if inside:
            expected[start] = (sorted(set(inside)), len(set(inside)), len(inside))
    found = air.selectExpr("unix_seconds(window_start) w", "unix_seconds(window_end) - 60 e", "icaos", "n_aircraft", "messages").collect()
    assert {r.w: (r.icaos, r.n_aircraft, r.messages) for r in found} == expected and all(r.w == r.e for r in found)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        air.explain()
    keys = [line.split("keys=[")[1].split("]")[0] for line in plan.getvalue().splitlines() if "keys=[" in line]
    assert keys and not any("_w#" in k and "icao#" in k for k in keys)
