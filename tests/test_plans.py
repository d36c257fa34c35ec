"""The snapshots plan keeps the messages on their block partitioning."""

from __future__ import annotations

import re

import pytest

from skyloom.operators import enrich, tracks
from skyloom.plans.day import FlightDay


def _exchanges(node) -> list[tuple[str, int]]:
    """First line and rows written of the exchanges of a physical plan, not entering cached tables' own plans."""
    found = []
    if node.nodeName() == "Exchange":
        found.append((node.toString().split("\n")[0], node.metrics().apply("shuffleRecordsWritten").value()))
    if "QueryStage" in node.nodeName():
        return found + _exchanges(node.plan())
    children = node.children().iterator()
    while children.hasNext():
        found += _exchanges(children.next())
    return found


def _final_exchanges(df) -> list[tuple[str, int]]:
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan()
    return _exchanges(plan.finalPhysicalPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan)


def test_snapshots_need_no_second_exchange_of_messages(spark, sf_small):
    day = FlightDay(spark, sf_small, blocks=4)
    by_block = [e for e, _ in _final_exchanges(day.snapshots()) if "hashpartitioning(arrival_block" in e]
    # The only exchange keyed by block carries the per-(aircraft, block) carry rows; the messages
    # themselves are read from the persisted table on its block partitioning.
    assert len(by_block) == 1 and "REPARTITION_BY_NUM" in by_block[0]
    day.release()


LOOKUPS = {
    "snapshots": lambda day: day.snapshots(),
    "latest aircraft": lambda day: day.latest(),
    "sticky entries": lambda day: enrich.enrich_sticky(day.arrival, day.registry, day.changes, day.max_broadcast_rows, day.partitions),
    "start-of-day entries": lambda day: enrich.enrich_registry(tracks.track_state(day.arrival, day.partitions), day.registry,
                                                               day.max_broadcast_rows, day.partitions),
}


@pytest.mark.parametrize("name", LOOKUPS)
def test_a_large_registry_comes_to_the_messages(spark, sf_small, name):
    """Beyond the broadcast bound the result is the same, and messages stay on their blocks."""
    small, large = FlightDay(spark, sf_small, blocks=4), FlightDay(spark, sf_small, blocks=4, max_broadcast_rows=0)
    expected, got = LOOKUPS[name](small), LOOKUPS[name](large)
    got = got.select(*expected.columns)
    by_aircraft = [rows for e, rows in _final_exchanges(got) if re.search(r"hashpartitioning\((icao|_v_icao)#\d+, \d+\)", e)]
    # Only registry entries and one row per aircraft and block travel by aircraft.
    most = max(large.registry.count() + large.changes.count(), large.arrival.select("icao", "arrival_block").distinct().count())
    assert by_aircraft and max(by_aircraft) <= most < large.arrival.count()
    assert got.count() == expected.count() and got.exceptAll(expected).isEmpty()
    small.release()
    large.release()
