"""Receiver jobs against their SQL statements, and their operators on hand-built positions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skyloom.operators import positions
from skyloom.operators.neighbours import with_neighbours
from skyloom.plans import analytics, receivers
from skyloom.plans import expected_receivers_sql as sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_root, duck

CASES = [
    (receivers.fused_feed, sql.FUSED_FEED_SQL),
    (receivers.clean_positions, sql.CLEAN_POSITIONS_SQL),
    (receivers.flight_log, sql.FLIGHT_LOG_SQL),
    (receivers.aircraft_positions_gaps, sql.AIRCRAFT_POSITIONS_GAPS_SQL),
    (receivers.close_approaches, sql.CLOSE_APPROACHES_SQL),
    (receivers.receiver_overlap, sql.RECEIVER_OVERLAP_SQL),
    (analytics.stale_position_snapshots, sql.STALE_POSITION_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, statement", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, folder, job, statement):
    path = os.path.join(data_root(), folder)
    found = job(spark, path)
    # Distances are rounded to metres: the two engines' sines differ in the last digits.
    columns = [F.round(c, 3).alias(c) if c in ("km", "distance_km") else F.col(c) for c in found.columns]
    rounded = ", ".join(f"round({c}, 3) AS {c}" if c in ("km", "distance_km") else c for c in found.columns)
    expected = rows_of_duck(duck(path), f"SELECT {rounded} FROM ({statement})", found.columns)
    assert expected or folder == "sf0.001"
    assert_same_rows(rows_of_spark(found.select(*columns), found.columns), expected)


def test_neighbours_cross_stretches_of_time(spark):
    seconds = [0, 5, 9, 10, 11, 500, 501, 9999]
    rows = spark.createDataFrame([("A", t, float(t)) for t in seconds] + [("B", 7, 1.0)], "icao string, timestamp long, lat double")
    near = with_neighbours(rows, "icao", "timestamp", ["lat"], seconds=10).where("icao = 'A'").orderBy("timestamp").collect()
    assert [r.before and r.before.timestamp for r in near] == [None, *seconds[:-1]]
    assert [r.after and r.after.lat for r in near] == [*map(float, seconds[1:]), None]


def placed(spark, *rows):
    return spark.createDataFrame([(icao, t, lat, lon, alt) for icao, t, lat, lon, alt in rows],
                                 "icao string, timestamp long, lat double, lon double, altitude int")


def test_aircraft_meet_across_the_date_line_and_at_the_pole(spark):
    clean = placed(spark, ("A", 0, 10.0, 179.99, 1000), ("B", 4, 10.0, -179.99, 1500), ("C", 2, 89.99, 0.0, 0), ("D", 1, 89.99, 180.0, 999),
                   ("E", 2, 10.0, 179.99, 2000), ("b ", 3, 10.0, -179.99, 1500), ("F", 5, 10.0, 179.99, 1000), ("G", 3, 10.0, 179.99, None))
    found = {(r.icao_a, r.icao_b): r.vertical_feet for r in positions.close_approaches(clean).collect()}
    assert found == {("A", "B"): 500, ("A", "b "): 500, ("B", "E"): 500, ("E", "b "): 500, ("C", "D"): 999}


def test_only_the_outlier_is_implausible(spark):
    clean = placed(spark, ("A", 0, 0.0, 0.0, 1), ("A", 10, 0.01, 0.0, 1), ("A", 20, 9.0, 0.0, 1), ("A", 30, 0.03, 0.0, 1), ("A", 40, 0.04, 0.0, 1), ("A", 50, 50.0, 0.0, 1))
    judged = positions.judged_positions(clean).where("implausible").collect()
    assert [r.timestamp for r in judged] == [20] and judged[0].speed_before > 2000 < judged[0].speed_after
