"""DuckDB SQL equivalents of the queries in `messages`."""

from cinderwatch.plans.common_sql import (
    ABNORMAL_PREDICATE,
    MESSAGE_CTES,
    RESULT_CTES,
    RISK_PREDICATE,
    json_field,
    strict_json,
    text_or_default,
)

DECODE_READINGS = f"""
WITH {MESSAGE_CTES}
SELECT message_id, timestamp_text, device_id, temperature, humidity, smoke FROM decoded WHERE error IS NULL
"""

FILL_DEFAULTS = f"""
WITH {MESSAGE_CTES}
SELECT message_id,
    array_to_string(list_filter(['timestamp', 'device_id', 'temperature', 'humidity', 'smoke'],
        lambda k: NOT list_contains(json_keys(doc), k)), ',') AS absent_keys,
    timestamp_text, device_id, temperature, humidity, smoke
FROM decoded WHERE error IS NULL AND absent_keys <> ''
"""

COERCE_NUMERIC = f"""
WITH {MESSAGE_CTES}
SELECT message_id, temperature, humidity, smoke FROM decoded WHERE json_type(doc) = 'OBJECT'
"""

PARSE_EVENT_TIME = f"""
WITH {MESSAGE_CTES}
SELECT message_id, timestamp_text, j_timestamp IS NOT NULL AS has_timestamp, ts
FROM decoded WHERE error IS NULL
"""

VALIDATE_READINGS = f"WITH {MESSAGE_CTES} SELECT message_id, reason IS NULL AS is_valid, reason FROM validated"

ERROR_RECORDS = f"""
WITH {MESSAGE_CTES} SELECT message_id, error, payload AS original_data FROM decoded WHERE error IS NOT NULL
"""

INGEST_QUARANTINE = f"""
WITH {MESSAGE_CTES} SELECT message_id, received_at, reason, payload FROM validated WHERE reason IS NOT NULL
"""

REPAIR_QUOTED_JSON = f"""
WITH swapped AS (
    SELECT *, if(starts_with(payload, '{{''') AND ends_with(payload, '''}}'),
        replace(payload, '''', '"'), payload) AS candidate
    FROM sensor_messages)
SELECT message_id,
    CASE WHEN {strict_json("candidate")} IS NULL THEN 'unreadable'
        WHEN candidate = payload THEN 'intact' ELSE 'repaired' END AS state,
    CASE WHEN state <> 'unreadable' THEN candidate END AS json_text
FROM swapped
"""

STAMP_METADATA = f"""
WITH uploads AS (SELECT *, {strict_json("body")} AS doc FROM device_uploads)
SELECT upload_id,
    {text_or_default(json_field("doc", "timestamp"), "strftime(taken_at, '%Y-%m-%d %H:%M:%S')")} AS timestamp_text,
    {text_or_default(json_field("doc", "device_id"), "printf('device_%03d', device_no)")} AS device_id,
    len(list_distinct(json_keys(doc) || ['timestamp', 'device_id']))::INT AS key_count
FROM uploads WHERE json_type(doc) = 'OBJECT'
"""

PAYLOAD_FIELD_PROFILE = f"""
WITH {MESSAGE_CTES},
objects AS (FROM documents WHERE json_type(doc) = 'OBJECT'),
entries AS (
    SELECT message_id, received_at, unnest(json_keys(doc)) AS field_name,
        unnest(json_extract(doc, '$.*')) AS item, generate_subscripts(json_keys(doc), 1) AS place
    FROM objects),
typed AS (
    SELECT *, CASE WHEN json_type(item) = 'VARCHAR' THEN 'string'
        WHEN json_type(item) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(item)) END AS json_type
    FROM entries QUALIFY place = max(place) OVER (PARTITION BY message_id, field_name))
SELECT field_name, json_type, count(*) AS messages, count(*) / (SELECT count(*) FROM objects) AS share,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM typed GROUP BY field_name, json_type
"""

DELIVERY_LAG_REPORT = f"""
WITH {MESSAGE_CTES},
lags AS (
    SELECT date_trunc('hour', received_at) AS hour_start, date_diff('second', ts, received_at) AS lag
    FROM decoded WHERE j_timestamp IS NOT NULL AND ts IS NOT NULL)
SELECT hour_start, count(*) AS messages, count(*) FILTER (lag < 0) AS early_messages,
    count(*) FILTER (lag > 60) AS late_messages,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS p50_seconds,
    list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_seconds, max(lag) AS max_seconds
FROM lags GROUP BY hour_start
"""

APPROX_HEAVY_SENDERS = f"""
WITH {MESSAGE_CTES}
SELECT device_id, count(*) AS estimated_messages, (sum(count(*)) OVER ())::BIGINT AS total_messages
FROM decoded WHERE json_type(doc) = 'OBJECT' AND (j_device_id IS NULL OR json_type(j_device_id) = 'VARCHAR')
GROUP BY device_id QUALIFY estimated_messages * 400 >= total_messages
"""

FLOW_RECONCILIATION = f"""
WITH {RESULT_CTES}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS received,
    count(*) FILTER (reason IS NULL) AS stored, count(reason) AS rejected,
    count(*) FILTER (reason IS NULL AND {RISK_PREDICATE}) AS flagged,
    count(*) FILTER (reason IS NULL AND c.confirmed) AS confirmed,
    count(*) FILTER (reason IS NULL AND {ABNORMAL_PREDICATE}) AS abnormal,
    count(*) FILTER (reason IS NULL AND model_failed) AS model_failures
FROM validated
LEFT JOIN (SELECT message_id, confirmed FROM confirmations) c USING (message_id)
LEFT JOIN (SELECT message_id, model_failed FROM model_results) USING (message_id)
GROUP BY hour_start
"""
