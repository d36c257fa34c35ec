"""Registry lookups that change during the day: sticky enrichment, as-of entries and upserts."""

from __future__ import annotations

import datetime as dt

import pytest

from skyloom.plans import core
from tests.days import ARRIVAL, T, payload, write_day

UTC = dt.timezone.utc


def at(k: int) -> dt.datetime:
    return ARRIVAL + dt.timedelta(seconds=k)


HEARD = [  # (icao, arrival second)
    ("AAA001", 0), ("AAA002", 1), ("AAA003", 2), ("AAA004", 3),
    ("AAA001", 6), ("AAA002", 7), ("AAA003", 8), ("AAA004", 9), ("AAA005", 6),
]
REGISTRY = [("AAA001", "N1", "B738"), ("AAA002", "N2", "Unknown"), ("AAA003", "N3", None),
            ("aaa004", "LOWER", "X")]
# Every aircraft gets a second version at second 5; AAA001 gets two writes in that second.
CHANGES = ([(10 + i, f"AAA00{i}", f"M{i}", "V2", at(5)) for i in range(1, 6)]
           + [(9, "AAA001", "EARLY", "E1", at(5)), (30, "AAA006", None, None, at(5))])
PRIOR = [
    ("AAA001", "OLD1", "v", 3, None, T - 100, 500, 1000, 10.0, 20.0, 300, "OLDEQ", "OLDTAIL", at(-60)),
    ("AAA003", None, "v", 5, None, T - 100, 700, 2000, None, None, None, None, "PRIORTAIL", at(-60)),
    ("AAA009", "GONE", "v", 4, None, T - 200, None, 5, None, None, 250, "C17", "N9", at(-60)),
]


@pytest.fixture(scope="module")
def registry_day(tmp_path_factory):
    heard = sorted(HEARD, key=lambda h: h[1])
    values = [payload(i + 1, icao, T + i, 8) for i, (icao, _) in enumerate(heard)]
    arrivals = [at(k) for _, k in heard]
    return write_day(str(tmp_path_factory.mktemp("registry")), values, registry=REGISTRY,
                     changes=CHANGES, prior=PRIOR, arrivals=arrivals)


def _sticky(spark, folder):
    rows = core.enrich_sticky(spark, folder).collect()
    return {(r["icao"], int((r["kafka_timestamp"].replace(tzinfo=UTC) - ARRIVAL).total_seconds())):
            (r["tail"], r["equipment"]) for r in rows}


def test_sticky_enrichment(spark, registry_day):
    got = _sticky(spark, registry_day)
    assert got[("AAA001", 0)] == got[("AAA001", 6)] == ("N1", "B738")
    assert got[("AAA002", 1)] == got[("AAA002", 7)] == ("N2", "Unknown")
    assert got[("AAA003", 2)] == ("N3", None) and got[("AAA003", 8)] == ("M3", "V2")
    assert got[("AAA004", 3)] == (None, None) and got[("AAA004", 9)] == ("M4", "V2")
    assert got[("AAA005", 6)] == ("M5", "V2")


def test_enrichment_changes_stop_after_equipment(spark, registry_day):
    changes = core.enrichment_changes(spark, registry_day).collect()
    assert {(r["icao"], r["new_tail"], r["new_equipment"]) for r in changes} == {
        ("AAA003", "M3", "V2"), ("AAA004", "M4", "V2")}


def test_registry_as_of(spark, registry_day):
    before = {r["icao"]: (r["tailnumber"], r["source"]) for r in
              core.registry_as_of(spark, registry_day, at=at(4)).collect()}
    assert before == {"AAA001": ("N1", "base"), "AAA002": ("N2", "base"), "AAA003": ("N3", "base"),
                      "aaa004": ("LOWER", "base")}
    after = {r["icao"]: (r["tailnumber"], r["equipment"], r["change_id"]) for r in
             core.registry_as_of(spark, registry_day, at=at(5)).collect()}
    # Of two writes in one second, the higher id is later.
    assert after["AAA001"] == ("M1", "V2", 11)
    assert after["AAA006"] == (None, None, 30)
    assert after["aaa004"] == ("LOWER", "X", None)
    assert len(after) == 7


def test_registry_upsert(spark, registry_day):
    rows = {r["icao"]: (r["tailnumber"], r["equipment"]) for r in core.registry_upsert(spark, registry_day).collect()}
    assert rows["AAA001"] == ("M1", "V2") and rows["AAA006"] == (None, None)
    assert rows["aaa004"] == ("LOWER", "X") and len(rows) == 7


def test_registry_violations(spark, tmp_path):
    folder = write_day(str(tmp_path / "dups"), [payload(1, "A1", T, 8)],
                       registry=[("A1B2C3", "N1", "B738"), ("A1B2C3", "N2", None), ("a1b2c3", None, None),
                                 (" AB123", "N3", "X")])
    got = {(r["icao"], r["problem"]): r["rows"] for r in core.registry_violations(spark, folder).collect()}
    assert got == {("A1B2C3", "repeated"): 2, ("a1b2c3", "not_upper_hex"): 1, ("a1b2c3", "no_fields"): 1,
                   (" AB123", "not_upper_hex"): 1}
    assert core.registry_source(spark, folder).count() == 0


def test_resume_from_saved_state(spark, registry_day):
    rows = {r["icao"]: r for r in core.resume_from_saved_state(spark, registry_day).collect()}
    # Known saved equipment is kept without a lookup; saved attributes carry.
    assert (rows["AAA001"]["equipment"], rows["AAA001"]["tail"]) == ("OLDEQ", "OLDTAIL")
    assert rows["AAA001"]["flight"] == "OLD1" and rows["AAA001"]["altitude"] == 500
    assert rows["AAA001"]["msg_type"] == 8 and rows["AAA001"]["resumed"] is True
    # Null saved equipment: looked up again, so the later registry write applies.
    assert (rows["AAA003"]["equipment"], rows["AAA003"]["tail"]) == ("V2", "M3")
    # Saved but not heard: returned unchanged.
    gone = rows["AAA009"]
    assert (gone["flight"], gone["speed"], gone["equipment"], gone["resumed"]) == ("GONE", 250, "C17", True)
    assert rows["AAA005"]["resumed"] is False
    assert core.latest_aircraft(spark, registry_day).count() == 5 and len(rows) == 6


def test_upsert_job_can_run_again(spark, sf_small, tmp_path):
    from skyloom.plans.registry_jobs import registry_upsert_job

    first, second = (registry_upsert_job(spark, sf_small, str(tmp_path / "registry")) for _ in range(2))
    assert first.count() > 0 and first.exceptAll(second).count() == 0 == second.exceptAll(first).count()
