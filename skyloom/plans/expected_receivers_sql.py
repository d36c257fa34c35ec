"""What the jobs over overlapping receivers return, as plain SQL for DuckDB over views named after the tables."""

from __future__ import annotations

from skyloom.plans.expected_sql import _ACCEPTED, _DECODED, _FIELDS, _MERGED, _dec, _snapshots_cte

_MESSAGES = _ACCEPTED.replace("adsb_raw", "receiver_feeds")


def _km(a: str, b: str) -> str:
    """Great-circle distance of the points of rows ``a`` and ``b``."""
    return (f"2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians({b}lat - {a}lat) / 2), 2)"
            f" + cos(radians({a}lat)) * cos(radians({b}lat)) * pow(sin(radians({b}lon - {a}lon) / 2), 2))))")


# Candidates with the position before (b_) and after (a_), and the clean ones among them.
_CLEAN = _MESSAGES + f""",
cand AS (
  SELECT DISTINCT ON (icao, timestamp) icao, timestamp, event_time, lat, lon, kafka_partition, kafka_offset,
         CASE WHEN {_dec('t_altitude')} IS NOT NULL THEN altitude END AS altitude
  FROM acc
  WHERE msg_type = 3 AND {_dec('t_lat')} BETWEEN -90 AND 90 AND {_dec('t_lon')} BETWEEN -180 AND 180
  ORDER BY icao, timestamp, seq
),
near AS (
  SELECT *, lag(timestamp) OVER t AS b_timestamp, lag(lat) OVER t AS b_lat, lag(lon) OVER t AS b_lon,
         lead(timestamp) OVER t AS a_timestamp, lead(lat) OVER t AS a_lat, lead(lon) OVER t AS a_lon
  FROM cand WINDOW t AS (PARTITION BY icao ORDER BY timestamp)
),
clean AS (
  SELECT icao, timestamp, event_time, lat, lon, altitude, kafka_partition, kafka_offset FROM near
  WHERE NOT coalesce({_km('b_', '')} * 3600 / (timestamp - b_timestamp) > 2000
                     AND {_km('', 'a_')} * 3600 / (a_timestamp - timestamp) > 2000, false)
)"""

# Flights, numbered per aircraft, and each clean position with the one before it in its flight (p_).
_FLIGHTS = _CLEAN + f""",
marked AS (
  SELECT *, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY icao ORDER BY timestamp) > 900, true) AS starts FROM acc
),
flown AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY icao ORDER BY timestamp) AS flight_no FROM marked
),
flights AS (
  SELECT icao, flight_no, min(timestamp) AS first_second, max(timestamp) AS last_second,
         min(event_time) AS flight_start, max(event_time) AS flight_end
  FROM flown GROUP BY icao, flight_no
),
placed AS (
  SELECT c.*, f.flight_no, f.flight_start FROM clean c JOIN flights f ON f.icao = c.icao AND c.timestamp BETWEEN f.first_second AND f.last_second
),
steps0 AS (
  SELECT *, lag(timestamp) OVER t AS p_timestamp, lag(event_time) OVER t AS p_event_time, lag(lat) OVER t AS p_lat,
         lag(lon) OVER t AS p_lon, lag(kafka_partition) OVER t AS p_partition
  FROM placed WINDOW t AS (PARTITION BY icao, flight_no ORDER BY timestamp)
),
steps AS (SELECT *, CASE WHEN p_lat IS NOT NULL THEN {_km('p_', '')} END AS km FROM steps0)"""

CLEAN_POSITIONS_SQL = "WITH " + _CLEAN + """
SELECT icao, event_time, lat, lon, altitude, kafka_partition, kafka_offset FROM clean"""

_TEXTS = [f"t_{f}" for f in _FIELDS if f not in ("counter", "timestamp_verbose")]
FUSED_FEED_SQL = "WITH " + _DECODED.replace("adsb_raw", "receiver_feeds") + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(_TEXTS)} ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS place,
         count(*) OVER (PARTITION BY {', '.join(_TEXTS)}) AS copies
  FROM decoded WHERE reason IS NULL
),
heard AS (SELECT {', '.join(_TEXTS)}, count(DISTINCT kafka_partition) AS receivers FROM ranked GROUP BY ALL)
SELECT r.kafka_partition, r.kafka_offset, r.kafka_timestamp, {', '.join(f'r.t_{f} AS {f}' for f in _FIELDS)}, h.receivers, r.copies
FROM ranked r JOIN heard h ON {' AND '.join(f'r.{t} IS NOT DISTINCT FROM h.{t}' for t in _TEXTS)} WHERE place = 1"""

FLIGHT_LOG_SQL = "WITH " + _FLIGHTS + """,
signs AS (
  SELECT f.icao, f.flight_no, arg_max(regexp_replace(m.flight, '^\\s+|\\s+$', '', 'g'), m.seq) AS callsign
  FROM flown m JOIN flights f USING (icao, flight_no) WHERE m.msg_type = 1 AND regexp_replace(m.flight, '^\\s+|\\s+$', '', 'g') <> '' GROUP BY ALL
),
km AS (SELECT icao, flight_no, count(*) AS positions, coalesce(sum(km), 0) AS distance_km, max(altitude) AS max_altitude FROM steps GROUP BY ALL),
writes AS (
  SELECT f.icao, f.flight_no, c.tailnumber, c.equipment,
         row_number() OVER (PARTITION BY f.icao, f.flight_no ORDER BY c.changed_at DESC, c.change_id DESC) AS place
  FROM flights f JOIN registry_changes c ON c.icao = f.icao AND epoch_us(c.changed_at) <= epoch_us(f.flight_start)
)
SELECT f.icao, f.flight_start, f.flight_end, s.callsign,
       CASE WHEN w.place = 1 THEN w.tailnumber ELSE r.tailnumber END AS tail,
       CASE WHEN w.place = 1 THEN w.equipment ELSE r.equipment END AS equipment,
       coalesce(k.positions, 0) AS positions, coalesce(k.distance_km, 0) AS distance_km, k.max_altitude
FROM flights f LEFT JOIN signs s USING (icao, flight_no) LEFT JOIN km k USING (icao, flight_no)
LEFT JOIN writes w ON w.icao = f.icao AND w.flight_no = f.flight_no AND w.place = 1 LEFT JOIN aircraft_registry r ON r.icao = f.icao"""

AIRCRAFT_POSITIONS_GAPS_SQL = "WITH " + _FLIGHTS + """
SELECT icao, flight_start AS session_start, p_event_time AS gap_start, event_time AS gap_end, timestamp - p_timestamp AS seconds, km,
       p_lat AS from_lat, p_lon AS from_lon, p_partition AS from_partition, lat AS to_lat, lon AS to_lon, kafka_partition AS to_partition
FROM steps WHERE timestamp - p_timestamp > 60 OR km > 20"""

CLOSE_APPROACHES_SQL = "WITH " + _CLEAN + f""",
stands AS (
  SELECT DISTINCT ON (icao, w) *, timestamp - (timestamp % 5 + 5) % 5 AS w, upper(regexp_replace(icao, '^\\s+|\\s+$', '', 'g')) AS address
  FROM clean WHERE altitude IS NOT NULL ORDER BY icao, w, timestamp DESC
),
pairs AS (
  SELECT a.w, a.icao AS icao_a, b.icao AS icao_b, {_km('a.', 'b.')} AS distance_km, abs(a.altitude - b.altitude) AS vertical_feet
  FROM stands a JOIN stands b ON a.w = b.w AND a.icao < b.icao AND a.address <> b.address
)
SELECT make_timestamp(w * 1000000) AS window_start, icao_a, icao_b, distance_km, vertical_feet FROM pairs
WHERE distance_km < 9.26 AND vertical_feet < 1000"""

RECEIVER_OVERLAP_SQL = "WITH " + _MESSAGES + """,
heard AS (SELECT DISTINCT icao, window_start AS w, kafka_partition AS p FROM flagged),
n AS (SELECT p, count(*) AS sightings FROM heard GROUP BY p),
both_heard AS (
  SELECT a.p AS partition_a, b.p AS partition_b, count(DISTINCT a.icao) AS aircraft, count(*) AS shared
  FROM heard a JOIN heard b ON a.icao = b.icao AND a.w = b.w AND a.p < b.p GROUP BY ALL
)
SELECT s.*, a.sightings AS sightings_a, b.sightings AS sightings_b, shared / (a.sightings + b.sightings - shared) AS overlap
FROM both_heard s JOIN n a ON a.p = partition_a JOIN n b ON b.p = partition_b"""

STALE_POSITION_SNAPSHOTS_SQL = "WITH " + _MERGED + "," + _snapshots_cte(True) + """,
aged AS (
  SELECT s.window_start, s.icao, s.lat, s.lon, s.timestamp,
         (SELECT arg_max(m.timestamp, m.seq) FROM merged m WHERE m.icao = s.icao AND m.msg_type = 3 AND m.seq <= k.last_seq) AS position_timestamp
  FROM snaps s JOIN snap_keys k ON k.icao = s.icao AND k.window_start = s.window_start
)
SELECT window_start, icao, lat, lon, position_timestamp, timestamp - position_timestamp AS age_seconds
FROM aged WHERE timestamp - position_timestamp > 60"""
