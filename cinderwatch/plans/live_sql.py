"""DuckDB SQL equivalents of the queries in `live`."""

from cinderwatch.plans.common_sql import (
    ABNORMAL_PREDICATE,
    FINITE_PREDICATE,
    MESSAGE_CTES,
    RISK_PREDICATE,
)

STREAM_DEDUP_MESSAGES = """
SELECT message_id, received_at, payload FROM sensor_messages
QUALIFY payload IS NULL OR coalesce(received_at > INTERVAL 600 SECOND
    + lag(received_at) OVER (PARTITION BY payload ORDER BY received_at, message_id), true)
"""

_PREVIOUS_MAX_TS = """
max(ts) OVER (PARTITION BY device_id ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

STREAM_LATE_READINGS = f"""
SELECT reading_id, device_id, ts, {_PREVIOUS_MAX_TS} AS newest_before, {RISK_PREDICATE} AS is_fire_risk
FROM sensor_readings QUALIFY ts < newest_before - INTERVAL 600 SECOND
"""

STREAM_ALARM_HYSTERESIS = f"""
WITH fresh AS (
    SELECT reading_id, device_id, ts, {RISK_PREDICATE} AS risk FROM sensor_readings
    QUALIFY coalesce(ts > {_PREVIOUS_MAX_TS}, true)),
third_in_a_row AS (
    SELECT * FROM fresh WINDOW w AS (PARTITION BY device_id ORDER BY reading_id)
    QUALIFY risk = lag(risk) OVER w AND risk = lag(risk, 2) OVER w),
changes AS (
    SELECT * FROM third_in_a_row
    QUALIFY risk <> lag(risk, 1, false) OVER (PARTITION BY device_id ORDER BY reading_id))
SELECT reading_id, device_id, ts, if(risk, 'raised', 'cleared') AS transition,
    count(*) FILTER (risk) OVER (PARTITION BY device_id ORDER BY reading_id) AS alarm_no
FROM changes
"""

STREAM_DEVICE_STATE = f"""
SELECT device_id, reading_id, ts, temperature, humidity, smoke, if({RISK_PREDICATE}, 'HIGH', 'NORMAL') AS alert_level,
    count(*) OVER (PARTITION BY device_id) AS readings,
    max(ts) FILTER ({RISK_PREDICATE}) OVER (PARTITION BY device_id) AS last_risk_at
FROM sensor_readings QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, reading_id DESC) = 1
"""

STREAM_LOCATION_WINDOWS = f"""
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - INTERVAL 5 MINUTE * unnest([0, 1]) AS window_start
    FROM sensor_readings LEFT JOIN devices USING (device_id) WHERE {FINITE_PREDICATE})
SELECT location, window_start, count(*) AS readings, count(*) FILTER ({RISK_PREDICATE}) AS risk_readings,
    count(DISTINCT device_id) FILTER ({RISK_PREDICATE}) AS devices_at_risk,
    max(temperature) AS max_temperature, max(smoke) AS max_smoke
FROM windowed GROUP BY location, window_start
"""

STREAM_RISK_SESSIONS = f"""
WITH risks AS (
    SELECT location, device_id, ts,
        ts > lag(ts) OVER (PARTITION BY location ORDER BY ts) + INTERVAL 600 SECOND AS opens
    FROM sensor_readings JOIN devices USING (device_id) WHERE location IS NOT NULL AND {RISK_PREDICATE}),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY location ORDER BY ts) AS number FROM risks)
SELECT location, min(ts) AS started_at, max(ts) AS last_risk_at, count(*) AS readings,
    count(DISTINCT device_id) AS device_count
FROM numbered GROUP BY location, number
"""

STREAM_SILENT_DEVICES = """
SELECT device_id, ts AS last_seen_at, lead(ts) OVER (PARTITION BY device_id ORDER BY ts) AS resumed_at
FROM (SELECT DISTINCT device_id, ts FROM sensor_readings)
QUALIFY coalesce(resumed_at, max(ts) OVER ()) > ts + INTERVAL 7200 SECOND
"""

STREAM_REPLY_TIMEOUTS = f"""
WITH {MESSAGE_CTES}
SELECT m.message_id, received_at, reply_id, replied_at, reply_id IS NULL AS timed_out
FROM (FROM decoded WHERE error IS NULL AND {ABNORMAL_PREDICATE}) m
LEFT JOIN (FROM model_replies WHERE endpoint = 'score' AND status = 200) r
    ON r.message_id = m.message_id AND replied_at BETWEEN received_at AND received_at + INTERVAL 120 SECOND
QUALIFY row_number() OVER (PARTITION BY m.message_id ORDER BY replied_at, reply_id) = 1
"""
