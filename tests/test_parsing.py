"""Reject reasons and lenient conversion on hand-built records, including broken ones."""

from __future__ import annotations

import json

import pytest

from skyloom.plans import core
from tests.days import T, payload, write_day

# Made up for the test: deliberately broken payloads next to good ones.
BROKEN = {
    "bad_json": "{bad",
    "array": "[1]",
    "empty": "",
    "no_icao": json.dumps({"timestamp": T, "timestamp_verbose": "x", "msg_type": "8", "counter": 1}),
    "null_icao": json.dumps({"icao": None, "timestamp": T, "timestamp_verbose": "x", "msg_type": "8",
                             "counter": 1}),
    "position_without_lat": json.dumps({"icao": "A1", "timestamp": T, "timestamp_verbose": "x",
                                        "msg_type": "3", "counter": 1, "altitude": "1", "lon": "2"}),
}


@pytest.fixture(scope="module")
def broken_day(tmp_path_factory):
    values = list(BROKEN.values()) + [
        json.dumps({"icao": "A2", "timestamp": T, "timestamp_verbose": "x", "msg_type": "4", "counter": 2,
                    "speed": "300"}),
        payload(3, "A3", T, 5, altitude="x"),
        payload(4, "A4", T, 5, altitude=None),
        payload(5, "A5", T, ""),
        payload(6, "A6", T, 1, flight=None),
        payload(7, "A7", T, 3, altitude=" 12000.7 ", lat=" ", lon="-3.9", extra="ignored"),
        payload(8, "A8", T, 1, flight=123),
        payload(9, "A9", f"{T}", 4, speed="-3.9"),
        None,
    ]
    return write_day(str(tmp_path_factory.mktemp("broken")), values)


def test_reject_reasons(spark, broken_day):
    rejects = {r["value"]: r["reason"] for r in core.message_rejects(spark, broken_day).collect()}
    assert rejects[BROKEN["bad_json"]] == "malformed"
    assert rejects[BROKEN["array"]] == "malformed"
    assert rejects[BROKEN["empty"]] == "malformed"
    assert rejects[None] == "malformed"
    assert rejects[BROKEN["no_icao"]] == "missing_key"
    assert rejects[BROKEN["position_without_lat"]] == "missing_key"
    assert rejects[BROKEN["null_icao"]] == "null_icao"
    assert len(rejects) == 7


def test_accepted_and_rejected_cover_all(spark, broken_day):
    accepted = core.parse_messages(spark, broken_day).count()
    rejected = core.message_rejects(spark, broken_day).count()
    assert accepted == 8 and accepted + rejected == 15


def test_lenient_conversion(spark, broken_day):
    rows = {r["icao"]: r for r in core.route_by_msg_type(spark, broken_day).collect()}
    assert rows["A2"]["speed"] == 300 and rows["A2"]["altitude"] is None
    assert rows["A3"]["altitude"] == 0
    assert rows["A4"]["altitude"] == 0
    assert rows["A5"]["msg_type"] == 0 and rows["A5"]["altitude"] is None
    assert rows["A6"]["set_flight"] is True and rows["A6"]["flight"] is None
    assert (rows["A7"]["altitude"], rows["A7"]["lat"], rows["A7"]["lon"]) == (12000, 0.0, -3.9)
    assert rows["A8"]["flight"] == "123"
    assert rows["A9"]["timestamp"] == T and rows["A9"]["speed"] == -3


def test_text_fields_keep_their_text(spark, broken_day):
    rows = {r["icao"]: r for r in core.parse_messages(spark, broken_day).collect()}
    assert rows["A7"]["altitude"] == " 12000.7 "
    assert rows["A9"]["timestamp"] == str(T)
    assert rows["A4"]["altitude"] is None


def test_only_whole_json_values_are_accepted(spark, tmp_path):
    good = payload(1, "B1", T, 8)
    # Made up for the test: text after a complete object.
    day = write_day(str(tmp_path), [good, good + " trailing", good + good, good + ",", "  " + good + "\n"])
    assert core.parse_messages(spark, day).count() == 2
    assert [r["reason"] for r in core.message_rejects(spark, day).collect()] == ["malformed"] * 3


def test_numbers_keep_their_text_and_are_cut_not_rounded(spark, tmp_path):
    raw = payload(1, "B1", T, 3, altitude="ALT", lat="LAT", lon="1.50")
    raw = raw.replace('"ALT"', "11.9999999999").replace('"LAT"', "30.50")
    day = write_day(str(tmp_path), [raw, payload(2, "B2", T, 5, altitude="-11.9999999999"), payload(3, "B3", T, 5, altitude="1.2e3"),
                                    payload(4, "B4", T, 4, speed="NaN"), payload(5, "B5", T * 1000, 8)])
    text = {r["icao"]: r for r in core.parse_messages(spark, day).collect()}
    assert (text["B1"]["lat"], text["B1"]["lon"], text["B1"]["altitude"]) == ("30.50", "1.50", "11.9999999999")
    rows = {r["icao"]: r for r in core.route_by_msg_type(spark, day).select("icao", "altitude", "speed", "lat").collect()}
    assert [rows[k]["altitude"] for k in ("B1", "B2", "B3")] == [11, -11, 1200]
    assert rows["B4"]["speed"] == 0 and rows["B1"]["lat"] == 30.5
    seconds = core.event_time(spark, day).selectExpr("icao", "unix_seconds(event_time) AS s").where("icao = 'B5'").first()["s"]
    assert seconds == T * 1000
