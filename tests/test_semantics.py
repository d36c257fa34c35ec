"""Merge, lateness, windows and report semantics on small hand-built days."""

from __future__ import annotations

import pytest

from skyloom.plans import core
from tests.days import T, edge_messages, payload, sample_messages, write_day


@pytest.fixture(scope="module")
def sample_day(tmp_path_factory):
    return write_day(str(tmp_path_factory.mktemp("sample")), sample_messages())


@pytest.fixture(scope="module")
def edge_day(tmp_path_factory):
    return write_day(str(tmp_path_factory.mktemp("edge")), edge_messages())


def test_sample_snapshot_lines(spark, sample_day):
    lines = sorted(r["line"] for r in core.snapshot_report(spark, sample_day).collect())
    assert lines == [
        "(1,ICAO: 0D0A16 Flight: null Timestamp: 1508452902 Msg_type: 7 Altitude: 36975 Speed: null "
        "Lat: null Lon: null Counter: 47993 Equipment: null Tail: null)",
        "(2,ICAO: AA2E7C Flight: null Timestamp: 1508452903 Msg_type: 4 Altitude: 34250 Speed: 454 "
        "Lat: 30.803420 Lon: -97.366280 Counter: 48019 Equipment: null Tail: null)",
        "(2,ICAO: AAD32F Flight: null Timestamp: 1508452903 Msg_type: 5 Altitude: 10775 Speed: null "
        "Lat: null Lon: null Counter: 48023 Equipment: null Tail: null)",
    ]


def test_sample_airspace(spark, sample_day):
    rows = core.airspace_report(spark, sample_day).collect()
    ends = sorted(int(r["window_end"].timestamp()) for r in rows)
    assert ends == [T + 5 * k for k in range(1, 13)]
    assert {r["line"] for r in rows} == {"[0D0A16, AA2E7C, AAD32F]"}


def _snap(rows):
    return {(r["icao"], int(r["window_start"].timestamp()) - T): r for r in rows}


def test_edge_snapshots_drop_late(spark, edge_day):
    snaps = _snap(core.snapshots(spark, edge_day).collect())
    assert set(snaps) == {("AE0001", 0), ("ae0002", 0), ("AE0001", 5), ("A00003", 15), ("A00003", 100)}
    first = snaps[("AE0001", 0)]
    assert (first["msg_count"], first["counter"], first["flight"], first["altitude"], first["lat"],
            first["lon"], first["speed"]) == (4, 4, "RCH401", 31000, 30.5, -97.5, 400)
    second = snaps[("AE0001", 5)]
    # The late call sign still updates the state the next window sees; a blank position is 0, 0.
    assert (second["msg_count"], second["counter"], second["flight"], second["altitude"], second["lat"],
            second["lon"], second["speed"]) == (2, 9, "LATE1", 0, 0.0, 0.0, 400)
    assert snaps[("ae0002", 0)]["altitude"] is None
    assert snaps[("A00003", 15)]["altitude"] == 12000
    last = snaps[("A00003", 100)]
    assert (last["flight"], last["altitude"], last["msg_count"]) == ("", 12000, 1)


def test_edge_snapshots_keep_late(spark, edge_day):
    snaps = _snap(core.snapshots_all_rows(spark, edge_day).collect())
    first = snaps[("AE0001", 0)]
    assert (first["msg_count"], first["counter"], first["flight"], first["altitude"], first["lat"],
            first["lon"]) == (5, 8, "LATE1", 0, 0.0, 0.0)
    assert sum(r["msg_count"] for r in snaps.values()) == 10


def test_edge_late_messages(spark, edge_day):
    late = core.late_messages(spark, edge_day).collect()
    assert [(r["seq"], r["lag_seconds"]) for r in late] == [(8, 2)]


def test_edge_airspace_windows(spark, edge_day):
    rows = {int(r["window_end"].timestamp()) - T: r["icaos"] for r in core.airspace(spark, edge_day).collect()}
    assert len(rows) == 27
    for end in range(5, 16, 5):
        assert rows[end] == ["AE0001", "ae0002"]
    for end in range(20, 61, 5):
        assert rows[end] == ["A00003", "AE0001", "ae0002"]
    assert rows[65] == ["A00003", "AE0001"]
    assert rows[70] == rows[75] == ["A00003"]
    assert all(end not in rows for end in range(80, 101, 5))
    assert all(rows[end] == ["A00003"] for end in range(105, 161, 5))


def test_current_airspace_keeps_last_set_through_silence(spark, edge_day):
    row = core.current_airspace(spark, edge_day, as_of=_ts(T + 95)).collect()
    assert len(row) == 1 and row[0]["key"] == "AIRPLANES"
    assert int(row[0]["window_end"].timestamp()) == T + 75 and row[0]["icaos"] == ["A00003"]


def test_military_filter_is_case_sensitive(spark, edge_day):
    mil = core.military_filter(spark, edge_day).collect()
    assert {r["icao"] for r in mil} == {"AE0001"} and len(mil) == 2


def test_track_state_one_row_per_message(spark, edge_day):
    rows = {r["seq"]: r for r in core.track_state(spark, edge_day).collect()}
    assert sorted(rows) == list(range(1, 11))
    # Type 4 owns speed only: its altitude 999 is ignored.
    assert rows[3]["altitude"] == 30000 and rows[3]["speed"] == 400
    # The last to arrive wins even though it is older.
    assert rows[4]["altitude"] == 31000 and rows[4]["timestamp"] == T + 3
    assert rows[9]["speed"] == 400 and rows[9]["altitude"] == 0


def _ts(seconds):
    import datetime as dt
    return dt.datetime.fromtimestamp(seconds, tz=dt.timezone.utc).replace(tzinfo=None)


def test_results_do_not_depend_on_block_count(spark, edge_day, tmp_path):
    from skyloom.plans.day import FlightDay
    from skyloom.operators import windows

    values = edge_messages() + [payload(100 + i, "ADFFF0", T + 20 + i, 2 if i % 3 else 3,
                                        altitude=str(i), lat="1.5", lon="2.5") for i in range(60)]
    folder = write_day(str(tmp_path / "blocks"), values)
    results = []
    for blocks in (1, 3, 7):
        day = FlightDay(spark, folder, blocks=blocks)
        snaps = windows.snapshots(day.merged, 5).collect()
        seqs = sorted(r["seq"] for r in day.arrival.select("seq").collect())
        assert seqs == list(range(1, len(values) + 1))
        results.append(sorted(tuple(r) for r in snaps))
    assert results[0] == results[1] == results[2]
