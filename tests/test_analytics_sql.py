"""Monitoring and analysis jobs equal their SQL statements."""

from __future__ import annotations

import os

import pytest

from skyloom.plans import analytics, core, expected_sql, monitoring
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_root, duck

CASES = [
    ("duplicate_deliveries", monitoring.duplicate_deliveries, expected_sql.DUPLICATE_DELIVERIES_SQL),
    ("reject_summary", monitoring.reject_summary, expected_sql.REJECT_SUMMARY_SQL),
    ("msg_type_mix", monitoring.msg_type_mix, expected_sql.MSG_TYPE_MIX_SQL),
    ("ingest_lag_by_minute", monitoring.ingest_lag_by_minute, expected_sql.INGEST_LAG_BY_MINUTE_SQL),
    ("late_rate_by_partition", monitoring.late_rate_by_partition, expected_sql.LATE_RATE_BY_PARTITION_SQL),
    ("timestamp_anomalies", monitoring.timestamp_anomalies, expected_sql.TIMESTAMP_ANOMALIES_SQL),
    ("out_of_order_messages", monitoring.out_of_order_messages, expected_sql.OUT_OF_ORDER_MESSAGES_SQL),
    ("zero_position_reports", monitoring.zero_position_reports, expected_sql.ZERO_POSITION_REPORTS_SQL),
    ("registry_coverage", monitoring.registry_coverage, expected_sql.REGISTRY_COVERAGE_SQL),
    ("window_traffic_totals", monitoring.window_traffic_totals, expected_sql.WINDOW_TRAFFIC_TOTALS_SQL),
    ("hourly_traffic_summary", monitoring.hourly_traffic_summary, expected_sql.HOURLY_TRAFFIC_SUMMARY_SQL),
    ("aircraft_presence", analytics.aircraft_presence, expected_sql.AIRCRAFT_PRESENCE_SQL),
    ("top_talkers", analytics.top_talkers, expected_sql.TOP_TALKERS_SQL),
    ("aircraft_sessions", analytics.aircraft_sessions, expected_sql.AIRCRAFT_SESSIONS_SQL),
    ("callsign_history", analytics.callsign_history, expected_sql.CALLSIGN_HISTORY_SQL),
    ("military_sightings", analytics.military_sightings, expected_sql.MILITARY_SIGHTINGS_SQL),
    ("flight_paths", analytics.flight_paths, expected_sql.FLIGHT_PATHS_SQL),
    ("equipment_counts", analytics.equipment_counts, expected_sql.EQUIPMENT_COUNTS_SQL),
    ("unregistered_aircraft", analytics.unregistered_aircraft, expected_sql.UNREGISTERED_AIRCRAFT_SQL),
    ("silent_aircraft", analytics.silent_aircraft, expected_sql.SILENT_AIRCRAFT_SQL),
    ("airspace_from_messages", core.airspace_from_messages, expected_sql.AIRSPACE_FROM_MESSAGES_SQL),
    ("airspace_entries_exits", core.airspace_entries_exits, expected_sql.AIRSPACE_ENTRIES_EXITS_SQL),
    ("registry_as_of", core.registry_as_of, expected_sql.REGISTRY_AS_OF_END_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder_name, name, job, sql):
    folder = os.path.join(data_root(), folder_name)
    df = job(spark, folder)
    cols = df.columns
    expected = rows_of_duck(duck(folder), sql, cols)
    actual = rows_of_spark(df, cols)
    assert_same_rows(actual, expected)
