"""What the batch jobs return, stated as plain SQL over the day's tables.

These statements are written for DuckDB over views named after the tables
(``adsb_raw``, ``aircraft_registry``, ``registry_changes``, ``prior_state``).
They are a second, independent statement of each job's result, used to test
the Spark jobs on small data; they sort whole tables in one process and are
not meant to run at scale.
"""

from __future__ import annotations

_WS = "chr(32) || chr(9) || chr(10) || chr(13)"


def _dec(x: str) -> str:
    return f"TRY_CAST(trim({x}, {_WS}) AS DECIMAL(38,9))"


def _int(x: str) -> str:
    return f"COALESCE(TRY_CAST(trunc({_dec(x)}) AS INTEGER), 0)"


def _long(x: str) -> str:
    return f"COALESCE(TRY_CAST(trunc({_dec(x)}) AS BIGINT), 0)"


def _double(x: str) -> str:
    return f"COALESCE(CASE WHEN {_dec(x)} IS NOT NULL THEN TRY_CAST(trim({x}, {_WS}) AS DOUBLE) END, 0.0)"


def _ts(micros: str) -> str:
    return f"make_timestamp({micros})"


_FIELDS = ["flight", "timestamp_verbose", "msg_type", "track", "timestamp", "altitude", "counter",
           "lon", "icao", "vr", "lat", "speed"]

# Distinct records, their decoded fields and reject reasons.
_DECODED = f"""
rec AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset)
         topic, kafka_partition, kafka_offset, {_ts('epoch_us(kafka_timestamp)')} AS kafka_timestamp, value
  FROM adsb_raw
),
dec0 AS (
  SELECT *,
         CASE WHEN value IS NOT NULL AND json_valid(value)
              THEN (CASE WHEN json_type(value) = 'OBJECT' THEN json_keys(value) END) END AS keys,
         {', '.join(f"CASE WHEN json_valid(value) THEN json_extract_string(value, '$.{f}') END AS t_{f}" for f in _FIELDS)}
  FROM rec
),
dec AS (
  SELECT *, {_int('t_msg_type')} AS mt,
    CASE
      WHEN keys IS NULL THEN 'malformed'
      WHEN NOT (list_contains(keys, 'icao') AND list_contains(keys, 'timestamp')
                AND list_contains(keys, 'timestamp_verbose') AND list_contains(keys, 'msg_type')
                AND list_contains(keys, 'counter')) THEN 'missing_key'
      WHEN {_int('t_msg_type')} = 1 AND NOT list_contains(keys, 'flight') THEN 'missing_key'
      WHEN {_int('t_msg_type')} = 3 AND NOT (list_contains(keys, 'altitude') AND list_contains(keys, 'lat')
                                   AND list_contains(keys, 'lon')) THEN 'missing_key'
      WHEN {_int('t_msg_type')} = 4 AND NOT list_contains(keys, 'speed') THEN 'missing_key'
      WHEN {_int('t_msg_type')} IN (5, 7) AND NOT list_contains(keys, 'altitude') THEN 'missing_key'
      WHEN t_icao IS NULL THEN 'missing_key_never' END AS reason0
  FROM dec0
),
decoded AS (
  SELECT *, CASE WHEN reason0 = 'missing_key_never' THEN 'null_icao' ELSE reason0 END AS reason FROM dec
)"""

# Accepted messages, typed and routed, numbered in arrival order.
_ACCEPTED = _DECODED + f""",
acc AS (
  SELECT row_number() OVER (ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS seq,
         kafka_partition, kafka_offset, kafka_timestamp,
         t_icao AS icao, mt AS msg_type, {_long('t_timestamp')} AS timestamp,
         {_ts(_long('t_timestamp') + ' * 1000000')} AS event_time,
         t_timestamp_verbose AS timestamp_verbose, {_long('t_counter')} AS counter,
         (mt = 1) AS set_flight,
         CASE WHEN mt = 1 THEN t_flight END AS flight,
         CASE WHEN mt IN (3, 5, 7) THEN {_int('t_altitude')} END AS altitude,
         CASE WHEN mt = 3 THEN {_double('t_lat')} END AS lat,
         CASE WHEN mt = 3 THEN {_double('t_lon')} END AS lon,
         CASE WHEN mt = 4 THEN {_int('t_speed')} END AS speed,
         t_lat, t_lon, t_altitude
  FROM decoded WHERE reason IS NULL
),
wm AS (
  SELECT *,
    {_ts('(floor(epoch(event_time) / 5) * 5)::BIGINT * 1000000')} AS window_start,
    {_ts('(floor(epoch(event_time) / 5) * 5 + 5)::BIGINT * 1000000')} AS window_end,
    max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      - INTERVAL 10 SECOND AS watermark
  FROM acc
),
flagged AS (
  SELECT *, COALESCE(watermark IS NOT NULL AND window_end <= watermark, false) AS late FROM wm
)"""

_REGISTRY = """
reg AS (SELECT icao, tailnumber, equipment FROM aircraft_registry),
chg AS (
  SELECT icao, {ts} AS changed_at, change_id, tailnumber, equipment FROM registry_changes
),
cand AS (
  SELECT f.seq, c.tailnumber, c.equipment,
         row_number() OVER (PARTITION BY f.seq ORDER BY c.changed_at DESC, c.change_id DESC) AS rn
  FROM flagged f JOIN chg c ON c.icao = f.icao AND c.changed_at <= f.kafka_timestamp
),
lk AS (
  SELECT f.*,
         CASE WHEN cd.seq IS NOT NULL THEN cd.tailnumber ELSE r.tailnumber END AS reg_tail,
         CASE WHEN cd.seq IS NOT NULL THEN cd.equipment ELSE r.equipment END AS reg_equipment
  FROM flagged f
  LEFT JOIN cand cd ON cd.seq = f.seq AND cd.rn = 1
  LEFT JOIN reg r ON r.icao = f.icao
),
fh AS (SELECT icao, min(seq) AS hit_seq FROM lk WHERE reg_equipment IS NOT NULL GROUP BY icao),
hv AS (SELECT lk.icao, fh.hit_seq, lk.reg_tail AS hit_tail, lk.reg_equipment AS hit_equipment
       FROM fh JOIN lk ON lk.seq = fh.hit_seq),
sticky AS (
  SELECT lk.*,
         CASE WHEN hv.hit_seq <= lk.seq THEN hv.hit_tail ELSE lk.reg_tail END AS tail,
         CASE WHEN hv.hit_seq <= lk.seq THEN hv.hit_equipment ELSE lk.reg_equipment END AS equipment
  FROM lk LEFT JOIN hv ON hv.icao = lk.icao
)""".replace("{ts}", _ts("epoch_us(changed_at)"))

_W = "OVER (PARTITION BY icao ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

# Merged rows: each attribute from the latest message (at or before) that set it.
_MERGED = _ACCEPTED + "," + _REGISTRY + f""",
merged AS (
  SELECT seq, kafka_partition, kafka_offset, kafka_timestamp, event_time, icao,
         (last_value(CASE WHEN set_flight THEN {{'v': flight}} END IGNORE NULLS) {_W}).v AS flight,
         timestamp_verbose, msg_type, CAST(NULL AS INTEGER) AS track, timestamp,
         last_value(altitude IGNORE NULLS) {_W} AS altitude, counter,
         last_value(lat IGNORE NULLS) {_W} AS lat, last_value(lon IGNORE NULLS) {_W} AS lon,
         last_value(speed IGNORE NULLS) {_W} AS speed, equipment, tail,
         window_start, window_end, late
  FROM sticky
)"""

_REC = ("flight, timestamp_verbose, msg_type, track, timestamp, altitude, counter, lat, lon, speed, "
        "equipment, tail")


def _snapshots_cte(drop_late: bool) -> str:
    cond = "WHERE NOT late" if drop_late else ""
    return f"""
kept AS (SELECT * FROM merged {cond}),
snap_keys AS (SELECT icao, window_start, count(*) AS msg_count, max(seq) AS last_seq
              FROM kept GROUP BY icao, window_start),
snaps AS (
  SELECT k.window_start, m.window_end, k.icao, k.msg_count, {', '.join('m.' + c for c in _REC.split(', '))}
  FROM snap_keys k JOIN merged m ON m.seq = k.last_seq
)"""


PARSE_MESSAGES_SQL = "WITH " + _DECODED + f"""
SELECT kafka_partition, kafka_offset, kafka_timestamp,
       {', '.join(f't_{f} AS {f}' for f in _FIELDS)}
FROM decoded WHERE reason IS NULL"""

MESSAGE_REJECTS_SQL = "WITH " + _DECODED + """
SELECT kafka_partition, kafka_offset, kafka_timestamp, value, reason FROM decoded WHERE reason IS NOT NULL"""

MESSAGE_SOURCE_SQL = "WITH " + _DECODED + """
SELECT kafka_partition, kafka_offset, kafka_timestamp, value,
       row_number() OVER (ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS seq
FROM rec"""

DEDUP_DELIVERIES_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, make_timestamp(epoch_us(kafka_timestamp)) AS kafka_timestamp, value
FROM adsb_raw"""

COERCE_FIELDS_SQL = "WITH " + _DECODED + f"""
SELECT kafka_partition, kafka_offset, kafka_timestamp, t_icao AS icao, t_flight AS flight,
       t_timestamp_verbose AS timestamp_verbose, mt AS msg_type, {_long('t_timestamp')} AS timestamp,
       {_long('t_counter')} AS counter, {_int('t_altitude')} AS altitude, {_double('t_lat')} AS lat,
       {_double('t_lon')} AS lon, {_int('t_speed')} AS speed
FROM decoded WHERE reason IS NULL"""

EVENT_TIME_SQL = "WITH " + _ACCEPTED + """
SELECT kafka_partition, kafka_offset, icao, timestamp, event_time, seq FROM acc"""

ROUTE_BY_MSG_TYPE_SQL = "WITH " + _ACCEPTED + """
SELECT kafka_partition, kafka_offset, icao, msg_type, timestamp, timestamp_verbose, counter,
       set_flight, flight, altitude, lat, lon, speed FROM acc"""

TYPED_MESSAGES_SQL = "WITH " + _ACCEPTED + """
SELECT seq, kafka_partition, kafka_offset, kafka_timestamp, event_time, icao, msg_type, timestamp,
       timestamp_verbose, counter, set_flight, flight, altitude, lat, lon, speed FROM acc"""

DROP_LATE_SQL = "WITH " + _ACCEPTED + """
SELECT seq, icao, event_time, window_start, window_end, watermark, late FROM flagged"""

LATE_MESSAGES_SQL = "WITH " + _ACCEPTED + """
SELECT seq, kafka_partition, kafka_offset, kafka_timestamp, icao, event_time, watermark,
       CAST(epoch(watermark) - epoch(window_end) AS BIGINT) AS lag_seconds
FROM flagged WHERE late"""

TRACK_STATE_SQL = "WITH " + _MERGED + """
SELECT seq, kafka_partition, kafka_offset, event_time, icao, flight, timestamp_verbose, msg_type,
       track, timestamp, altitude, counter, lat, lon, speed FROM merged"""

ENRICH_REGISTRY_SQL = "WITH " + _MERGED + """
SELECT m.seq, m.kafka_partition, m.kafka_offset, m.event_time, m.icao, m.flight, m.timestamp_verbose,
       m.msg_type, m.track, m.timestamp, m.altitude, m.counter, m.lat, m.lon, m.speed,
       r.equipment, r.tailnumber AS tail
FROM merged m LEFT JOIN aircraft_registry r ON r.icao = m.icao"""

ENRICH_STICKY_SQL = "WITH " + _ACCEPTED + "," + _REGISTRY + """
SELECT seq, icao, kafka_timestamp, equipment, tail FROM sticky"""

ENRICHMENT_CHANGES_SQL = "WITH " + _ACCEPTED + "," + _REGISTRY + """,
prev AS (
  SELECT seq, icao, kafka_timestamp, tail, equipment,
         lag(tail) OVER (PARTITION BY icao ORDER BY seq) AS old_tail,
         lag(equipment) OVER (PARTITION BY icao ORDER BY seq) AS old_equipment,
         row_number() OVER (PARTITION BY icao ORDER BY seq) AS rn
  FROM sticky
)
SELECT icao, seq, kafka_timestamp, old_tail, old_equipment, tail AS new_tail, equipment AS new_equipment
FROM prev
WHERE rn > 1 AND (old_tail IS DISTINCT FROM tail OR old_equipment IS DISTINCT FROM equipment)"""

LATEST_AIRCRAFT_SQL = "WITH " + _MERGED + """,
last AS (SELECT icao, max(seq) AS last_seq FROM merged GROUP BY icao)
SELECT m.icao, m.flight, m.timestamp_verbose, m.msg_type, m.track, m.timestamp, m.altitude, m.counter,
       m.lat, m.lon, m.speed, m.equipment, m.tail, l.last_seq
FROM last l JOIN merged m ON m.seq = l.last_seq"""

MILITARY_LATEST_SQL = ("SELECT * FROM (" + LATEST_AIRCRAFT_SQL + ") x WHERE starts_with(icao, 'AE')")

SNAPSHOTS_SQL = "WITH " + _MERGED + "," + _snapshots_cte(True) + """
SELECT * FROM snaps"""

SNAPSHOTS_ALL_ROWS_SQL = "WITH " + _MERGED + "," + _snapshots_cte(False) + """
SELECT * FROM snaps"""

MILITARY_FILTER_SQL = "WITH " + _MERGED + "," + _snapshots_cte(True) + """
SELECT * FROM snaps WHERE starts_with(icao, 'AE')"""

def _airspace_cte(source: str = "snaps") -> str:
    """Sliding 60 s windows every 5 s over the snapshots in ``source``."""
    return f"""
win AS (
  SELECT DISTINCT s.icao, w AS ws
  FROM {source} s,
       range(CAST(epoch(s.window_start) AS BIGINT) - 55, CAST(epoch(s.window_start) AS BIGINT) + 1, 5) t(w)
),
air AS (
  SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 60) * 1000000) AS window_end,
         list_sort(list(icao)) AS icaos, count(*) AS n_aircraft
  FROM win GROUP BY ws
)"""


_AIRSPACE_CTE = _airspace_cte()

AIRSPACE_SQL = "WITH " + _MERGED + "," + _snapshots_cte(True) + "," + _AIRSPACE_CTE + """
SELECT * FROM air"""

MILITARY_AIRSPACE_SQL = ("WITH " + _MERGED + "," + _snapshots_cte(True)
                         + ", msnaps AS (SELECT * FROM snaps WHERE starts_with(icao, 'AE')),"
                         + _airspace_cte("msnaps") + """
SELECT * FROM air""")

AIRSPACE_REPORT_SQL = "WITH " + _MERGED + "," + _snapshots_cte(True) + "," + _AIRSPACE_CTE + """
SELECT window_end, '[' || array_to_string(icaos, ', ') || ']' AS line FROM air"""

CURRENT_AIRSPACE_SQL = "WITH " + _MERGED + "," + _snapshots_cte(True) + "," + _AIRSPACE_CTE + """,
cutoff AS (SELECT max(event_time) - INTERVAL 10 SECOND AS t FROM acc)
SELECT 'AIRPLANES' AS key, window_start, window_end, icaos
FROM air, cutoff WHERE window_end <= cutoff.t
ORDER BY window_end DESC LIMIT 1"""

_NUL = "COALESCE(CAST({c} AS VARCHAR), 'null')"


def _fmt_double(c: str) -> str:
    return f"COALESCE(printf('%.6f', round({c}, 6)), 'null')"


SNAPSHOT_REPORT_SQL = "WITH " + _MERGED + "," + _snapshots_cte(True) + f"""
SELECT window_start, icao,
  '(' || msg_count || ',ICAO: ' || {_NUL.format(c='icao')} || ' Flight: ' || {_NUL.format(c='flight')}
  || ' Timestamp: ' || {_NUL.format(c='timestamp')} || ' Msg_type: ' || {_NUL.format(c='msg_type')}
  || ' Altitude: ' || {_NUL.format(c='altitude')} || ' Speed: ' || {_NUL.format(c='speed')}
  || ' Lat: ' || {_fmt_double('lat')} || ' Lon: ' || {_fmt_double('lon')}
  || ' Counter: ' || {_NUL.format(c='counter')} || ' Equipment: ' || {_NUL.format(c='equipment')}
  || ' Tail: ' || {_NUL.format(c='tail')} || ')' AS line
FROM snaps"""

REGISTRY_SOURCE_SQL = """
SELECT icao, tailnumber, equipment FROM aircraft_registry
WHERE (SELECT count(*) = count(DISTINCT icao) FROM aircraft_registry)"""

REGISTRY_VIOLATIONS_SQL = """
WITH k AS (
  SELECT icao, count(*) AS rows, bool_or(tailnumber IS NULL AND equipment IS NULL) AS no_fields
  FROM aircraft_registry GROUP BY icao
)
SELECT icao, 'repeated' AS problem, rows FROM k WHERE rows > 1
UNION ALL SELECT icao, 'not_upper_hex', rows FROM k WHERE NOT COALESCE(regexp_full_match(icao, '[0-9A-F]{6}'), false)
UNION ALL SELECT icao, 'no_fields', rows FROM k WHERE no_fields"""

REGISTRY_UPSERT_SQL = """
WITH last AS (
  SELECT icao, tailnumber, equipment,
         row_number() OVER (PARTITION BY icao ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM registry_changes
)
SELECT COALESCE(l.icao, r.icao) AS icao,
       CASE WHEN l.icao IS NOT NULL THEN l.tailnumber ELSE r.tailnumber END AS tailnumber,
       CASE WHEN l.icao IS NOT NULL THEN l.equipment ELSE r.equipment END AS equipment
FROM (SELECT * FROM last WHERE rn = 1) l FULL OUTER JOIN aircraft_registry r ON r.icao = l.icao"""

RESUME_FROM_SAVED_STATE_SQL = "WITH " + _ACCEPTED + "," + _REGISTRY + f""",
saved AS (
  SELECT 0::BIGINT AS seq, icao, msg_type, timestamp, timestamp_verbose, counter,
         flight IS NOT NULL AS set_flight, flight, altitude, lat, lon, speed,
         tail AS reg_tail, equipment AS reg_equipment
  FROM prior_state
),
allrows AS (
  SELECT * FROM saved
  UNION ALL
  SELECT seq, icao, msg_type, timestamp, timestamp_verbose, counter, set_flight, flight, altitude,
         lat, lon, speed, reg_tail, reg_equipment FROM lk
),
fh2 AS (SELECT icao, min(seq) AS hit_seq FROM allrows WHERE reg_equipment IS NOT NULL GROUP BY icao),
m2 AS (
  SELECT a.*,
    (last_value(CASE WHEN set_flight THEN {{'v': flight}} END IGNORE NULLS) {_W}).v AS m_flight,
    last_value(altitude IGNORE NULLS) {_W} AS m_altitude,
    last_value(lat IGNORE NULLS) {_W} AS m_lat, last_value(lon IGNORE NULLS) {_W} AS m_lon,
    last_value(speed IGNORE NULLS) {_W} AS m_speed,
    row_number() OVER (PARTITION BY icao ORDER BY seq DESC) AS rn_desc
  FROM allrows a
),
hitv AS (SELECT f.icao, a.reg_tail AS hit_tail, a.reg_equipment AS hit_equipment
         FROM fh2 f JOIN allrows a ON a.icao = f.icao AND a.seq = f.hit_seq)
SELECT m.icao, m.m_flight AS flight, m.timestamp_verbose, m.msg_type, CAST(NULL AS INTEGER) AS track,
       m.timestamp, m.m_altitude AS altitude, m.counter, m.m_lat AS lat, m.m_lon AS lon, m.m_speed AS speed,
       CASE WHEN h.icao IS NOT NULL THEN h.hit_equipment ELSE m.reg_equipment END AS equipment,
       CASE WHEN h.icao IS NOT NULL THEN h.hit_tail ELSE m.reg_tail END AS tail,
       m.icao IN (SELECT icao FROM prior_state) AS resumed
FROM m2 m LEFT JOIN hitv h ON h.icao = m.icao
WHERE m.rn_desc = 1"""


def _hour(c: str) -> str:
    return f"make_timestamp((floor(epoch({c}) / 3600) * 3600)::BIGINT * 1000000)"


def _minute(c: str) -> str:
    return f"make_timestamp((floor(epoch({c}) / 60) * 60)::BIGINT * 1000000)"


_LAG = "(epoch_us(kafka_timestamp) - epoch_us(event_time)) / 1000000.0"

DUPLICATE_DELIVERIES_SQL = f"""
WITH per_record AS (
  SELECT kafka_partition, make_timestamp(epoch_us(kafka_timestamp)) AS kafka_timestamp, count(*) AS copies
  FROM adsb_raw GROUP BY topic, kafka_partition, kafka_offset, kafka_timestamp
)
SELECT kafka_partition, {_hour('kafka_timestamp')} AS hour, count(*) AS records, sum(copies) AS rows,
       sum(copies - 1) AS extra_copies, count(*) FILTER (WHERE copies > 1) AS repeated_records
FROM per_record GROUP BY ALL"""

REJECT_SUMMARY_SQL = "WITH " + _DECODED + """,
per_part AS (SELECT kafka_partition, count(*) AS n FROM decoded GROUP BY kafka_partition)
SELECT d.kafka_partition, d.reason, count(*) AS rejects, count(*) / any_value(p.n) AS share
FROM decoded d JOIN per_part p USING (kafka_partition)
WHERE d.reason IS NOT NULL GROUP BY d.kafka_partition, d.reason"""

MSG_TYPE_MIX_SQL = "WITH " + _ACCEPTED + """
SELECT kafka_partition, msg_type, count(*) AS messages,
       count(*) / sum(count(*)) OVER (PARTITION BY kafka_partition) AS share
FROM acc GROUP BY kafka_partition, msg_type"""

INGEST_LAG_BY_MINUTE_SQL = "WITH " + _ACCEPTED + f"""
SELECT kafka_partition, {_minute('kafka_timestamp')} AS minute, count(*) AS messages,
       min({_LAG}) AS min_lag, avg({_LAG}) AS avg_lag, max({_LAG}) AS max_lag,
       count(*) FILTER (WHERE {_LAG} > 10) AS over_10s
FROM acc GROUP BY ALL"""

LATE_RATE_BY_PARTITION_SQL = "WITH " + _ACCEPTED + """
SELECT kafka_partition, count(*) AS accepted, count(*) FILTER (WHERE late) AS late,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM flagged GROUP BY kafka_partition"""

TIMESTAMP_ANOMALIES_SQL = "WITH " + _ACCEPTED + """,
k AS (
  SELECT *, CASE WHEN event_time < TIMESTAMP '2000-01-01 00:00:00' THEN 'ancient'
                 WHEN epoch_us(event_time) - epoch_us(kafka_timestamp) > 5000000 THEN 'future' END AS kind
  FROM acc
)
SELECT seq, icao, kafka_partition, kafka_timestamp, event_time, kind,
       CAST(trunc((epoch_us(event_time) - epoch_us(kafka_timestamp)) / 1000000.0) AS BIGINT) AS skew_seconds
FROM k WHERE kind IS NOT NULL"""

OUT_OF_ORDER_MESSAGES_SQL = "WITH " + _ACCEPTED + """,
p AS (
  SELECT seq, icao, kafka_partition, timestamp,
         max(timestamp) OVER (PARTITION BY icao ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM acc
)
SELECT seq, icao, kafka_partition, timestamp, prior_max, prior_max - timestamp AS behind_seconds
FROM p WHERE timestamp < prior_max"""

ZERO_POSITION_REPORTS_SQL = "WITH " + _ACCEPTED + f"""
SELECT seq, icao, kafka_partition, kafka_offset, t_lat AS lat_text, t_lon AS lon_text,
       t_altitude AS altitude_text
FROM acc
WHERE msg_type = 3 AND ({_dec('t_lat')} IS NULL OR {_dec('t_lon')} IS NULL)"""

_CODE = "upper(regexp_replace(equipment, '^\\s+|\\s+$', '', 'g'))"

REGISTRY_COVERAGE_SQL = "WITH " + _MERGED + "," + _snapshots_cte(True) + f"""
SELECT {_hour('window_start')} AS hour, count(*) AS snapshots,
       count(*) FILTER (WHERE equipment IS NOT NULL AND {_CODE} <> 'UNKNOWN') AS with_equipment,
       count(*) FILTER (WHERE equipment IS NOT NULL AND {_CODE} = 'UNKNOWN') AS unknown,
       count(*) FILTER (WHERE equipment IS NULL) AS without,
       count(*) FILTER (WHERE equipment IS NOT NULL AND {_CODE} <> 'UNKNOWN') / count(*) AS coverage
FROM snaps GROUP BY ALL"""

WINDOW_TRAFFIC_TOTALS_SQL = "WITH " + _MERGED + "," + _snapshots_cte(True) + """,
w AS (SELECT window_start, count(*) AS messages, count(DISTINCT icao) AS aircraft,
             count(*) FILTER (WHERE late) AS late FROM flagged GROUP BY window_start),
s AS (SELECT window_start, count(*) AS snapshots,
             count(*) FILTER (WHERE starts_with(icao, 'AE')) AS military_snapshots
      FROM snaps GROUP BY window_start)
SELECT w.window_start, messages, aircraft, late, COALESCE(snapshots, 0) AS snapshots,
       COALESCE(military_snapshots, 0) AS military_snapshots
FROM w LEFT JOIN s USING (window_start)"""

HOURLY_TRAFFIC_SUMMARY_SQL = "WITH " + _ACCEPTED + f"""
SELECT {_hour('event_time')} AS hour, count(*) AS messages, count(DISTINCT icao) AS aircraft,
       count(*) FILTER (WHERE starts_with(icao, 'AE')) AS military_messages,
       count(DISTINCT icao) FILTER (WHERE starts_with(icao, 'AE')) AS military_aircraft,
       count(*) FILTER (WHERE late) AS late,
       count(DISTINCT icao) FILTER (WHERE icao IN (SELECT icao FROM aircraft_registry)) AS registered_aircraft
FROM flagged GROUP BY ALL"""

AIRCRAFT_PRESENCE_SQL = "WITH " + _ACCEPTED + """
SELECT icao, count(*) AS messages, min(event_time) AS first_event, max(event_time) AS last_event,
       min(kafka_timestamp) AS first_arrival, max(kafka_timestamp) AS last_arrival,
       count(DISTINCT floor(epoch(event_time) / 5)) AS windows,
       count(DISTINCT kafka_partition) AS partitions
FROM acc GROUP BY icao"""

TOP_TALKERS_SQL = "WITH " + _ACCEPTED + f""",
c AS (SELECT {_hour('event_time')} AS hour, icao, count(*) AS messages FROM acc GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY messages DESC, icao) AS rank FROM c)
SELECT hour, rank, icao, messages FROM r WHERE rank <= 10"""

AIRCRAFT_SESSIONS_SQL = "WITH " + _ACCEPTED + """,
g AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch(event_time) - epoch(lag(event_time) OVER w) > 60 THEN 1 ELSE 0 END AS st
  FROM acc WINDOW w AS (PARTITION BY icao ORDER BY event_time, seq)
),
s AS (SELECT *, sum(st) OVER (PARTITION BY icao ORDER BY event_time, seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT icao, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS messages,
       count(*) FILTER (WHERE msg_type = 3) AS positions
FROM s GROUP BY icao, sid"""

_SIGN = "regexp_replace(flight, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')"

CALLSIGN_HISTORY_SQL = "WITH " + _ACCEPTED + f""",
s AS (SELECT *, {_SIGN} AS callsign FROM acc WHERE msg_type = 1)
SELECT icao, callsign, min(seq) AS first_seq, max(seq) AS last_seq,
       arg_min(kafka_timestamp, seq) AS first_arrival, count(*) AS messages
FROM s WHERE callsign IS NOT NULL AND callsign <> '' GROUP BY icao, callsign"""

MILITARY_SIGHTINGS_SQL = "WITH " + _MERGED + "," + _snapshots_cte(True) + f""",
h AS (SELECT icao, min(event_time) AS first_event, max(event_time) AS last_event, count(*) AS messages
      FROM acc WHERE starts_with(icao, 'AE') GROUP BY icao),
sn AS (SELECT icao, count(*) AS n FROM snaps GROUP BY icao),
cs AS (SELECT icao, list_sort(list(DISTINCT {_SIGN})) AS callsigns FROM acc
       WHERE msg_type = 1 AND {_SIGN} IS NOT NULL AND {_SIGN} <> '' GROUP BY icao),
lastseq AS (SELECT icao, max(seq) AS s FROM merged GROUP BY icao),
lt AS (SELECT m.icao, m.equipment, m.tail FROM lastseq l JOIN merged m ON m.seq = l.s)
SELECT h.icao, h.first_event, h.last_event, h.messages, COALESCE(sn.n, 0) AS snapshots,
       COALESCE(cs.callsigns, []::VARCHAR[]) AS callsigns, lt.equipment, lt.tail
FROM h LEFT JOIN sn USING (icao) LEFT JOIN cs USING (icao) LEFT JOIN lt USING (icao)"""

FLIGHT_PATHS_SQL = "WITH " + _ACCEPTED + f""",
p AS (SELECT * FROM acc WHERE msg_type = 3 AND {_dec('t_lat')} IS NOT NULL AND {_dec('t_lon')} IS NOT NULL)
SELECT icao, count(*) AS n_points,
       list({{'seq': seq, 'event_time': event_time, 'lat': lat, 'lon': lon, 'altitude': altitude}} ORDER BY seq) AS points
FROM p GROUP BY icao"""

EQUIPMENT_COUNTS_SQL = "WITH " + _MERGED + f""",
lastseq AS (SELECT icao, max(seq) AS s FROM merged GROUP BY icao),
lt AS (SELECT m.icao, m.equipment FROM lastseq l JOIN merged m ON m.seq = l.s)
SELECT {_CODE} AS equipment_code, count(*) AS aircraft,
       count(*) FILTER (WHERE starts_with(icao, 'AE')) AS military
FROM lt GROUP BY ALL"""

UNREGISTERED_AIRCRAFT_SQL = "WITH " + _ACCEPTED + """
SELECT icao, count(*) AS messages, min(kafka_timestamp) AS first_arrival, max(kafka_timestamp) AS last_arrival,
       starts_with(icao, 'AE') AS military
FROM acc
WHERE icao NOT IN (SELECT icao FROM aircraft_registry) AND icao NOT IN (SELECT icao FROM registry_changes)
GROUP BY icao"""

SILENT_AIRCRAFT_SQL = "WITH " + _MERGED + """,
cutoff AS (SELECT max(event_time) - INTERVAL 10 SECOND AS t FROM acc),
lastseq AS (SELECT icao, max(seq) AS s, max(event_time) AS last_event FROM merged GROUP BY icao),
lt AS (SELECT m.icao, l.last_event, m.altitude, m.lat, m.lon FROM lastseq l JOIN merged m ON m.seq = l.s)
SELECT icao, last_event, CAST(trunc((epoch_us(cutoff.t) - epoch_us(last_event)) / 1000000.0) AS BIGINT) AS silent_seconds,
       altitude, lat, lon
FROM lt, cutoff WHERE last_event < cutoff.t - INTERVAL 60 SECOND"""

AIRSPACE_FROM_MESSAGES_SQL = "WITH " + _ACCEPTED + """,
win AS (
  SELECT a.icao, w AS ws
  FROM acc a, range(CAST(floor(epoch(a.event_time) / 5) * 5 AS BIGINT) - 55,
                    CAST(floor(epoch(a.event_time) / 5) * 5 AS BIGINT) + 1, 5) t(w)
)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 60) * 1000000) AS window_end,
       list_sort(list(DISTINCT icao)) AS icaos, count(DISTINCT icao) AS n_aircraft, count(*) AS messages
FROM win GROUP BY ws"""

AIRSPACE_ENTRIES_EXITS_SQL = "WITH " + _MERGED + "," + _snapshots_cte(True) + "," + _AIRSPACE_CTE + """,
pairs AS (SELECT window_start, unnest(icaos) AS icao FROM air),
cur AS (SELECT epoch(window_start)::BIGINT AS w, icao FROM pairs),
prev AS (SELECT epoch(window_start)::BIGINT + 5 AS w, icao FROM pairs),
steps AS (SELECT w FROM cur UNION SELECT w FROM prev)
SELECT make_timestamp(s.w * 1000000) AS window_start,
       COALESCE((SELECT list_sort(list(c.icao)) FROM cur c WHERE c.w = s.w
                 AND c.icao NOT IN (SELECT p.icao FROM prev p WHERE p.w = s.w)), []::VARCHAR[]) AS entered,
       COALESCE((SELECT list_sort(list(p.icao)) FROM prev p WHERE p.w = s.w
                 AND p.icao NOT IN (SELECT c.icao FROM cur c WHERE c.w = s.w)), []::VARCHAR[]) AS exited
FROM steps s"""

REGISTRY_AS_OF_END_SQL = """
WITH c AS (
  SELECT r.*, row_number() OVER (PARTITION BY icao ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM registry_changes r
)
SELECT icao, tailnumber, equipment, 'change' AS source, change_id FROM c WHERE rn = 1
UNION ALL
SELECT icao, tailnumber, equipment, 'base', CAST(NULL AS BIGINT) FROM aircraft_registry
WHERE icao NOT IN (SELECT icao FROM c)"""

AIRCRAFT_LOOKUP_SQL = ("WITH busiest AS (" + "WITH " + _ACCEPTED + """
SELECT icao FROM acc GROUP BY icao ORDER BY count(*) DESC, icao LIMIT 1)
SELECT * FROM (""" + LATEST_AIRCRAFT_SQL + ") la WHERE icao IN (SELECT icao FROM busiest)")
