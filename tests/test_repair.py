"""Published tables corrected by late messages, and days with a damaged, far-off event time."""

from __future__ import annotations
from skyloom.plans.day import FlightDay
from skyloom.plans.repair import AIRSPACE_KEY, SNAPSHOT_KEY, publish, published_rows, repair_published
from skyloom.schemas import SNAPSHOT_COLUMNS
from tests.days import T, payload, write_day


def late_day(folder):
    """Made-up messages: two late for windows that A has, one late for a window and aircraft without a snapshot."""
    times = [("A", 0), ("A", 1), ("B", 7), ("C", 100), ("A", 2), ("A", 3), ("D", 20), ("C", 101)]
    return write_day(folder, [payload(i, icao, T + t, 5, altitude=str(1000 * i)) for i, (icao, t) in enumerate(times)])


def _rows(df):
    return sorted(map(str, df.collect()))


def test_repair_gives_the_tables_without_lateness_and_can_be_repeated(spark, tmp_path):
    day = FlightDay(spark, late_day(str(tmp_path / "day")), blocks=2)
    snaps, air = str(tmp_path / "snapshots"), str(tmp_path / "airspace")
    publish(day.snapshots(), snaps)
    publish(day.airspace(), air)
    found = repair_published(day, snaps, air)
    assert sorted((r.icao, r.action, r.published_count, r.msg_count, r.altitude) for r in found.collect()) == [("A", "update", 2, 4, 5000), ("D", "insert", 0, 1, 6000)]
    full = day.snapshots(drop_late=False)
    for _ in range(2):
        assert _rows(published_rows(spark, snaps, SNAPSHOT_KEY).select(*SNAPSHOT_COLUMNS)) == _rows(full)
        sets = published_rows(spark, air, AIRSPACE_KEY)
        assert _rows(sets.select("window_start", "window_end", "icaos", "n_aircraft")) == _rows(day.airspace(full))
        assert repair_published(day, snaps, air).count() == 0
